"""A hidden Markov language model trained and applied on Spark.

Words are counted over all training documents.  The most frequent ones are emitted by the latent
states themselves; the states emit all others as one class, inside which a word is as likely as its
count says.  Each Baum-Welch round sums expected counts over the partitions.  A text's likelihood is
exact: the scaled forward recursion runs over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import chains, tables
from sentiflow.llm.bytewords import CHUNK_BYTES, SPACED, chunks, words

STATES = 8
#: Words with emissions of their own; ids are stored in 16 bits, the last two being "other word" and "end".
HEAD_WORDS = 65_534
ROUNDS = 6
#: Training sequences are cut to this many words; scored texts never are.
TRAIN_WORDS = 256


@dataclass
class Model:
    """Probabilities of the first state, of moves between states, and of each id in each state (ids x states)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (its hash) occurs in ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0), 16 * CHUNK_BYTES):
                found, times = np.unique(np.concatenate([words(part, SPACED).hashes for part in _parts(texts)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(texts):
    """A group of texts in smaller groups, which keeps the arrays behind word hashing small."""
    column = pa.Array.from_buffers(pa.large_binary(), len(texts.bounds) - 1, [None, pa.py_buffer(texts.bounds), pa.py_buffer(texts.data)])
    return chunks(column, CHUNK_BYTES)


def encode(docs: DataFrame, head: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Texts as 16-bit ids of ``head`` words (sorted hashes), with the hashes of all other words beside them.

    ``row`` numbers the rows, ``logs`` sums log10(count + 1) over the head words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        gains = np.log10(counts + 1.0)
        for batch in batches:
            for texts in chunks(batch.column(2)):
                found = words(texts, SPACED)
                at = np.minimum(np.searchsorted(head, found.hashes), max(len(head) - 1, 0))
                known = head[at] == found.hashes if len(head) else np.zeros(len(at), bool)
                ids = np.where(known, at, HEAD_WORDS).astype("<u2")
                sums = np.concatenate([[0.0], np.cumsum(np.where(known, gains[at] if len(head) else 0, 0))])
                others = np.concatenate([[0], np.cumsum(~known)])[found.bounds].astype(np.int32)
                n = len(found.bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column(0)[texts.rows], batch.column(1)[texts.rows],
                    pa.array([ids[a:b].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:])], pa.binary()),
                    pa.array(sums[found.bounds[1:]] - sums[found.bounds[:-1]]),
                    pa.ListArray.from_arrays(others, pa.array(found.hashes[~known].view(np.int64))),
                ], ["row", "doc_id", "held_out", "ids", "logs", "others"])
                row += n

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        rows, "row bigint, doc_id bigint, held_out boolean, ids binary, logs double, others array<bigint>")


def _sequences(column: pa.Array, most: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Groups of texts of about ``most`` ids: their rows, their ids with an end after each text, and bounds."""
    sizes = np.concatenate([[0], np.cumsum([len(x.as_buffer()) // 2 + 1 for x in column])])
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + most, "right")) - 1)
        end = np.array([HEAD_WORDS + 1], "<u2").tobytes()
        ids = np.frombuffer(b"".join(x for text in column[first:last].to_pylist() for x in (text, end)), "<u2")
        yield slice(first, last), ids, sizes[first:last + 1] - sizes[first]
        first = last


def train(encoded: DataFrame, head_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS, seed: int = 7) -> Model:
    """Baum-Welch over all rows of ``encoded`` (ids); expected counts are summed per task, then over tasks."""
    random = np.random.default_rng(seed)
    size = HEAD_WORDS + 2
    share = np.ones(size)
    share[:len(head_counts)] += head_counts
    emits = share[:, None] * np.exp(random.normal(0, 0.7, (size, states)))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))
    for _ in range(rounds):
        # Counting needs no more than single precision, which halves the memory that each step moves.
        lean = Model(*(x.astype(np.float32) for x in (model.start, model.moves, model.emits)))

        def expect(batches: Iterator[pa.RecordBatch], model: Model = lean) -> Iterator[pa.RecordBatch]:
            start, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
            for batch in batches:
                for _, ids, bounds in _sequences(batch.column(0), 1 << 18):
                    bounds = chains.cut(bounds, TRAIN_WORDS)
                    fits = model.emits[ids]
                    now, factors = chains.forward(model.start, model.moves, fits, bounds)
                    after = chains.backward(model.moves, fits, bounds, factors)
                    moves += chains.move_counts(now, after, model.moves, fits, bounds, factors)
                    now *= after
                    start += now[bounds[:-1]].sum(axis=0)
                    for state in range(states):
                        emits[:, state] += np.bincount(ids, now[:, state], size)
            values = np.vstack([start, moves, emits]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), *map(pa.array, values.T)], names)

        names = ["line", *(f"s{k}" for k in range(states))]
        summed = (encoded.select("ids").mapInArrow(expect, "line int, " + ", ".join(f"{x} float" for x in names[1:]))
                  .groupBy("line").agg(*(F.sum(x).alias(x) for x in names[1:])).toPandas())
        if summed.empty:
            break
        values = summed.sort_values("line")[names[1:]].to_numpy(float)
        start, moves, emits = values[0] + 1, values[1:states + 1] + 1, values[states + 1:]
        # Each word keeps a little of its overall share in every state, so no text has probability 0.
        emits = emits + 50 * share[:, None] / share.sum()
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def forward_scores(encoded: DataFrame, model: Model) -> DataFrame:
    """log10 of each text's likelihood, other words counting as their class, and its number of tokens."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, bounds in _sequences(batch.column(3), 1 << 19):
                _, factors = chains.forward(model.start, model.moves, model.emits[ids], bounds)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k)[rows] for k in (0, 1, 2, 4)), pa.array(np.add.reduceat(np.log10(factors), bounds[:-1])),
                     pa.array(np.diff(bounds))], ["row", "doc_id", "held_out", "logs", "forward", "n_tokens"])

    return encoded.select("row", "doc_id", "held_out", "ids", "logs").mapInArrow(
        score, "row bigint, doc_id bigint, held_out boolean, logs double, forward double, n_tokens bigint")


def language_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model that never saw rows where ``held_out`` is true.

    ``score`` is the model's log10 probability of the whole text and its end; ``base_score`` that of
    an add-one unigram model over the same counts.  Null text counts as empty: only an end.
    """
    marked = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    learned = marked.where("not held_out")
    counts = tables.written(count_words(learned), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas()
    head = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(head)
    head, head_counts = head[order], top["n"].to_numpy(np.int64)[order]
    encoded = tables.written(encode(marked, head, head_counts), "encoded-texts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = learned.count()
    tokens, kinds = totals[0] + ends, totals[1] + (ends > 0)
    head_counts_all = np.zeros(HEAD_WORDS + 2)
    head_counts_all[:len(head)] = head_counts
    head_counts_all[-2:] = totals[0] - head_counts.sum(), ends
    model = train(encoded.where("not held_out"), head_counts_all)
    rare = counts.join(counts.sparkSession.createDataFrame(top[["word"]], "word bigint"), "word", "left_anti")
    others = (encoded.select("row", F.explode("others").alias("word")).join(rare, "word", "left").groupBy("row")
              .agg(F.count("*").alias("others"), F.count("n").alias("others_known"),
                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("others_logs")))
    room = float(np.log10(max(totals[0] - head_counts.sum() + totals[1] - len(head), 0) + 1))
    zero = {"others": 0, "others_known": 0, "others_logs": 0.0}
    return forward_scores(encoded, model).join(others, "row", "left").fillna(zero).select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - F.col("others") + F.col("others_known") - int(ends == 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("others_logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("forward") + F.col("others_logs") - F.col("others") * room).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likelihood; one document in seven is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_scores(tables.read(spark, folder, "documents"), held_out)
