"""Pack documents into training sequences by cutting-stock column generation.

Documents are tokenized and only those longer than a sequence are cut.  What is left to pack is a
histogram of piece lengths, which stays small at any corpus size.  A linear program over packing
patterns is solved on it: a knapsack dynamic program proposes the pattern worth most at the current
dual prices until none improves the plan.  The rounded pattern counts say which ranks of each
length go to which sequence, so pieces find their sequence by their rank alone.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm import tables
from sentiflow.llm.bytewords import SPACED, Texts, chunks, words

SEQUENCE_TOKENS = 4096
#: Piece lengths are planned in units of this many tokens; a piece wastes less than one unit.
UNIT = 16
END_ID = 2
#: Words, and parts of words, whose ids a task remembers.
KNOWN_WORDS = 300_000

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, units int, part int, place bigint"


#: What the tokenizer's own pattern never joins with its surroundings: letters with an apostrophe
#: before them, single digits, and runs of everything else but white space.
#: The separators 1C to 1F are white space to Python alone.
PARTS = re.compile(r"'?[^\W\d_]+|\d|(?:[^\w\s]|[_\x1c-\x1f])+")
#: The letters by which the model knows bytes: visible Latin-1 characters stand for themselves, the
#: other bytes are numbered from 256 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - VISIBLE))}


def _normal(word: str) -> str:
    """``word`` as the tokenizer normalizes it."""
    # Python lower-cases a capital sigma by what follows it, the tokenizer doesn't.
    return word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()


class WordTokenizer:
    """Ids of whole texts from a tokenizer that never joins words, and encodes their parts one by one.

    Spaced words are found for many texts at once and told apart by their hash.  What was encoded
    once, a word or a part of one, is remembered.
    """

    def __init__(self, path: str):
        # A task has one core; threads of its own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[int, bytes] = {}
        self.earlier: dict[int, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each text, as numbers of type ``kind``."""
        found = words(texts, SPACED)
        hashes, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        # Half of what is remembered goes at a time, the half that wasn't used of late.
        if len(self.words) > KNOWN_WORDS // 2:
            self.words, self.earlier = {}, self.words
        if len(self.parts) > KNOWN_WORDS:
            self.parts.clear()
        coded = list(map(self.words.get, keys))
        missing = [k for k, value in enumerate(coded) if value is None]
        for k in missing:
            coded[k] = self.earlier.get(keys[k])
        new = [k for k in missing if coded[k] is None]
        data = texts.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist())]
        for k, value in zip(new, self._encoded(spelled)):
            coded[k] = value
        self.words.update((keys[k], coded[k]) for k in missing)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // self.kind.itemsize
        begins, own = np.cumsum(sizes) - sizes, sizes[kind]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = np.frombuffer(b"".join(coded), self.kind)[np.arange(ends[-1]) + np.repeat(begins[kind] - ends[:-1], own)]
        result = np.split(ids, ends[found.bounds[1:-1]])
        if b"<|" in data:
            # Names of special tokens are the only strings whose case matters.
            for k, (begin, end) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:])):
                if b"<|" in data[begin:end]:
                    result[k] = np.array(self.tokenizer.encode(data[begin:end].decode(), add_special_tokens=False).ids, self.kind)
        return result

    def _encoded(self, new: list[str]) -> list[bytes]:
        """The ids of ``new`` words, put together from those of their parts."""
        split = [[word] if word.isalpha() else PARTS.findall(word) for word in map(_normal, new)]
        unknown = [part for part in set(chain.from_iterable(split)) if part not in self.parts]
        # Letters alone are one piece to the tokenizer and can go straight to its model.
        others = [part for part in unknown if not part.isalpha()]
        ids = {part: coded.ids for part, coded in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False))}
        for part in unknown:
            if part not in ids:
                letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids[part] = [token.id for token in self.model.tokenize(letters)]
            self.parts[part] = array(self.kind.char, ids[part]).tobytes()
        known = self.parts
        return [known[parts[0]] if len(parts) == 1 else b"".join([known[part] for part in parts]) for parts in split]


def tokenized_pieces(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and cut what exceeds a sequence; every document ends with ``END_ID``.

    ``units`` is a piece's length class, ``part`` and ``place`` number the pieces of a class.
    """

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), Counter()
        for frame in frames:
            for texts in chunks(pa.array(frame["text"], pa.string(), from_pandas=True)):
                rows = []
                for doc_id, ids in zip(frame["doc_id"].iloc[texts.rows], encoder.encode(texts)):
                    ids = np.append(ids, np.array([END_ID], ids.dtype))
                    for start in range(0, len(ids), SEQUENCE_TOKENS):
                        piece = ids[start:start + SEQUENCE_TOKENS]
                        units = -(-len(piece) // UNIT)
                        row = (doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), units, part, seen[units])
                        rows.append((*row, piece.tobytes()) if keep_ids else row)
                        seen[units] += 1
                yield pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")])

    schema = PIECE_SCHEMA + (", ids binary" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The knapsack of size ``room`` worth most; ``prices[k]`` is paid for each item of size k + 1."""
    worth, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for size in range(1, room + 1):
        offers = prices[:size] + worth[size - 1::-1][:size]
        best = int(np.argmax(offers))
        worth[size], last[size] = (offers[best], best + 1) if offers[best] > worth[size - 1] else (worth[size - 1], 0)
    pattern, size = np.zeros(room, int), room
    while size:
        if last[size]:
            pattern[last[size] - 1] += 1
        size -= last[size] or 1
    return worth[room], pattern


def solve_plan(demand: np.ndarray, room: int, rounds: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size) and how often to use them, so that all of ``demand`` is packed.

    ``demand[k]`` items have size k + 1.  The simplex method starts from patterns of one size each;
    ``rounds`` bounds the number of columns generated, and any stop leaves a valid plan.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    columns = np.diag(room // (sizes + 1)).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    used = inverse @ demand[sizes]
    for step in range(rounds):
        prices = np.zeros(room)
        prices[sizes] = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, room)
        if worth <= 1 + 1e-7:
            break
        change = inverse @ pattern[sizes]
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(np.argmin(ratio))
        columns[:, leaves] = pattern[sizes]
        if step % 100 == 99:
            inverse = np.linalg.inv(columns)
            used = inverse @ demand[sizes]
            continue
        used -= ratio[leaves] * change
        used[leaves] = ratio[leaves]
        inverse[leaves] /= change[leaves]
        rest = np.arange(len(sizes)) != leaves
        inverse[rest] -= np.outer(change[rest], inverse[leaves])
    plan, left = [], demand[sizes].astype(int)
    for column, times in zip(columns.T.astype(int), np.floor(used + 1e-6).astype(int)):
        times = min(times, *(left[column > 0] // column[column > 0])) if times > 0 else 0
        if times > 0:
            plan.append((column, times))
            left = left - times * column
    return [(_spread(sizes, column, room), times) for column, times in plan + _first_fit(sizes, left, room)]


def _spread(sizes: np.ndarray, column: np.ndarray, room: int) -> np.ndarray:
    pattern = np.zeros(room, int)
    pattern[sizes] = column
    return pattern


def _first_fit(sizes: np.ndarray, left: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Pack the few items that rounding leaves over, largest first, each pattern as often as it fits."""
    plan, left = [], left.copy()
    while left.any():
        column, free = np.zeros(len(sizes), int), room
        for k in range(len(sizes) - 1, -1, -1):
            column[k] = min(left[k], free // (sizes[k] + 1))
            free -= column[k] * (sizes[k] + 1)
        times = int(min(left[column > 0] // column[column > 0]))
        plan.append((column, times))
        left -= times * column
    return plan


def pack(docs: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``SEQUENCE_TOKENS``.

    Returns one row a piece: ``start`` and ``length`` in its document, the CRC of its ids, its
    ``sequence_id`` and its ``offset`` there; ``keep_ids`` adds the ``ids``, little-endian numbers of two
    bytes each (four for a vocabulary of over 65,536).  Null and empty texts are a
    single end token.  Repeated rows are packed as often as they occur.
    """
    tokenized = tables.written(tokenized_pieces(docs, tokenizer, keep_ids), "token-pieces")
    pieces = tokenized.drop("ids")
    counts = pieces.groupBy("units", "part").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    room = SEQUENCE_TOKENS // UNIT
    demand = np.zeros(room, int)
    for units, n in pieces.groupBy("units").count().collect():
        demand[units - 1] = n
    slots: list[tuple[int, int, int, int, int]] = []
    taken, sequences = np.zeros(room, int), 0
    for pattern, times in solve_plan(demand, room):
        for k in np.flatnonzero(pattern):
            slots.append((int(k) + 1, int(taken[k]), int(taken[k] + pattern[k] * times), int(pattern[k]), sequences))
            taken[k] += pattern[k] * times
        sequences += int(times)
    plan = pieces.sparkSession.createDataFrame(slots, "units int, low long, high long, copies long, base long")
    by_units = plan.groupBy("units").agg(F.sort_array(F.collect_list(F.struct("low", "high", "copies", "base"))).alias("slots"))
    ranked = (pieces.join(before.select("units", "part", F.coalesce("before", F.lit(0)).alias("before")), ["units", "part"])
              .withColumn("rank", F.col("before") + F.col("place"))
              .join(F.broadcast(by_units), "units")
              .withColumn("slot", F.filter("slots", lambda s: (s["low"] <= F.col("rank")) & (F.col("rank") < s["high"]))[0]))
    placed = ranked.withColumn("sequence_id", F.expr("slot.base + (rank - slot.low) div slot.copies"))
    row = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    result = placed.withColumn("offset", F.coalesce(F.sum("length").over(row), F.lit(0)))
    if keep_ids:
        # Places are found on narrow rows, so the ids move once.
        result = result.join(tokenized.select("units", "part", "place", "ids"), ["units", "part", "place"])
    return result.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the word tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return pack(tables.read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
