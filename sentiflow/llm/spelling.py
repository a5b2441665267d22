"""Group spelling variants: frequent words and the rarer words within one edit of them.

Sorted words are compared by dynamic programming: neighbours in the list share a prefix, whose rows of
the edit matrix are kept, and a prefix that already needs two edits rules out all words that begin
with it.  Only the three cells around the diagonal matter for one edit.

The list is dealt out to tasks by what near words must have in common.  If two words first differ at
some place in a range, they agree before the range and, counted from the end, after it.  Ranges are
halved until few words share those parts, so no task ever holds a large group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm import tables

#: Shortest word that is grouped, and the least number of its occurrences.
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times as frequent the usual form must be.
FORM_RATIO = 10
#: Words that a task compares at once; larger groups are split further.
MOST_WORDS = 2000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GROUP = ["size", "low", "high", "head", "tail"]
_ROWS = "word string, n long, size int, low int, high int, head string, tail string, n_near long, near_n long, near string"
_FAR = 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of each run of letters in ``docs`` that is long enough, A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  Null texts have none; repeated rows count each.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.when(F.col("word").rlike("[A-Z]"), F.translate("word", _UPPER, _LOWER)).otherwise(F.col("word")))


def near_pairs(words: list[str], size: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Index pairs of sorted ``words`` that are one edit apart and first differ from ``low`` on but before ``high``.

    All words share their first ``low`` characters and have ``size`` or ``size + 1``; the first of a
    pair has ``size``, and pairs of that size come both ways.
    """
    shared = [low] * len(words)
    for k in range(1, len(words)):
        same, least = low, min(len(words[k - 1]), len(words[k]))
        while same < least and words[k - 1][same] == words[k][same]:
            same += 1
        shared[k] = same
    for k, own in enumerate(words):
        if len(own) != size:
            continue
        # rows[d]: edits from the first d characters of a listed word to the first d - 1, d and d + 1 of its own.
        rows = {low: (1, 0, 1 if low < size else _FAR)}
        at, depth = 0, low
        while at < len(words):
            other, depth = words[at], min(depth, shared[at])
            before, same, after = rows[depth]
            while depth < len(other) and min(before, same, after) < _FAR:
                letter = other[depth]
                below = min(before + (depth < 1 or letter != own[depth - 1]), same + 1)
                level = min(same + (letter != own[depth]), after + 1, below + 1) if depth < size else _FAR
                above = min(after + (letter != own[depth + 1]), level + 1) if depth + 1 < size else _FAR
                before, same, after = below, level, above
                depth += 1
                rows[depth] = before, same, after
            if min(before, same, after) >= _FAR:
                at = bisect_left(words, other[:depth] + "\U0010ffff", at + 1)
                continue
            if at != k and (same if len(other) == size else before) == 1:
                first = next((i for i, (a, b) in enumerate(zip(own, other)) if a != b), size)
                if low <= first < high:
                    yield k, at
            at += 1


def _compared(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Find near words in groups that arrive one after the other; rows of groups of over ``most`` words pass through."""
    names = [column.split()[0] for column in _ROWS.split(", ")]
    kinds = [pa.string() if " string" in column else pa.int32() if " int" in column else pa.int64() for column in _ROWS.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(columns, kinds)], names)

    def found(group: tuple, held: list[tuple[str, int]]) -> Iterator[tuple]:
        size, low, high, *_ = group
        near: dict[int, list[int]] = defaultdict(list)
        for a, b in near_pairs([word for word, _ in held], size, low, high):
            near[a].append(b)
            if len(held[b][0]) > size:
                near[b].append(a)
        for k, others in near.items():
            best_n, best = min((-held[other][1], held[other][0]) for other in others)
            yield (*held[k], *[None] * 5, len(others), -best_n, best)

    group, held, out, passing = None, [], [], False
    for batch in batches:
        for word, n, *key in zip(*(column.to_pylist() for column in batch.columns)):
            key = tuple(key)
            if key != group:
                if group and not passing:
                    out += found(group, held)
                group, held, passing = key, [], False
            held.append((word, n))
            # A range of one place can't be halved; the alphabet bounds how many words share all else.
            if passing or len(held) > most and key[2] - key[1] > 1:
                out += [(*row, *group, None, None, None) for row in held]
                held, passing = [], True
        yield table(out)
        out = []
    if group and not passing:
        out += found(group, held)
    yield table(out)


def near_words(vocabulary: DataFrame, most: int = MOST_WORDS) -> DataFrame:
    """For each word of ``vocabulary`` (word, n; no word twice) that has near ones: ``n_near``, and the most frequent, ``near``, with ``near_n``.

    Near words differ by exactly one inserted, deleted or replaced character.  Ties go to the first
    word in code-point order.  A task compares ``most`` words at once.
    """
    length = F.char_length("word")
    open_ranges = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).withColumns(
        {"low": F.lit(0), "high": F.col("size") + 1})
    results = []
    while True:
        middle = F.expr("(low + high) div 2").cast("int")
        halves = open_ranges.withColumn("half", F.explode(F.array(
            F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))))
        groups = halves.select("word", "n", "size", "half.low", "half.high").where("low < high").withColumns({
            "head": F.expr("left(word, low)"), "tail": F.expr("right(word, greatest(size - high, 0))")})
        sorted_groups = groups.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "word")
        found = tables.written(sorted_groups.mapInArrow(partial(_compared, most=most), _ROWS), "near-words")
        results.append(found.where("near is not null").select("word", "n_near", "near_n", "near"))
        open_ranges = found.where("near is null").select("word", "n", "size", "low", "high")
        if open_ranges.isEmpty():
            break
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return every.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")).select(
        "word", "n_near", (-F.col("best.col1")).alias("near_n"), "best.near")


def group_variants(occurrences: DataFrame) -> DataFrame:
    """Count the words of ``occurrences`` (word) and lead rare variants back to their usual form.

    A word's ``form`` is its most frequent near word if that occurs ``FORM_RATIO`` times as often, and its
    ``root`` the last form on the way from word to form.  Null and short words, and words that occur
    less than ``LEAST_COUNT`` times, are left out.  Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.
    """
    counts = occurrences.where(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = tables.written(counts.where(F.col("n") >= LEAST_COUNT), "vocabulary")
    usual = F.col("near_n") >= FORM_RATIO * F.col("n")
    words = tables.written(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n")), "word-forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each pass follows twice as many steps as the one before.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return words.join(roots.select("word", "root"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
