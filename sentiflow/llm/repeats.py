"""Remove long byte strings that occur more than once in a corpus, found with suffix arrays.

Every window of ``least`` bytes is assigned to its anchor, the short string in it with the smallest
hash.  Equal windows have equal anchors, so the corpus falls into blocks (runs of windows with one
anchor) that need comparing only with blocks of the same anchor string, wherever they lie.

The blocks of an anchor form an enhanced suffix array: suffixes sorted from the anchor on, with the
lengths of their common prefixes.  A stack scan lists its interval tree, each interval being all
suffixes that share a prefix.  Inside an interval the same scan over the texts before the anchor
tells how far which members agree to the left as well.  What results are the maximal repeats, each
with all of its occurrences.

An anchor may be crowded: a common phrase, or the edge of a passage that thousands of texts quote.  Its
blocks are cut into bands, runs of windows that begin at about the same distance before the anchor.  All
windows of a band hold the same stretch of text around the anchor, so only bands with an equal stretch are compared.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tables
from sentiflow.llm.bytewords import _BYTE_CODES, _ODD, Texts, chunks, mix

LEAST_BYTES = 200
ANCHOR_BYTES = 40
#: Bytes of one text handled at once.
SECTION_BYTES = 2 << 20
#: Different blocks of one anchor that are compared in one suffix array; more are cut into bands.
MOST_BLOCKS = 400
#: Bands into which a block of the greatest length is cut.
BANDS = 4
#: Different bands around one stretch that are compared in one suffix array, which takes little time as they differ
#: near their ends only; more are compared window by window.
MOST_BANDS = 10_000

BLOCK_SCHEMA = "doc bigint, start bigint, windows int, anchor int, key bigint, digest bigint"
PART_SCHEMA = "key bigint, digest bigint, times bigint, shift int, stretch bigint, part bigint, anchor int, body binary"
REPEAT_SCHEMA = "stretch bigint, part bigint, first int, last int"
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string"

_CODES = mix(np.arange(256, dtype=np.uint64) + _BYTE_CODES)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))


def _blocks(texts: Texts, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of some texts: text, start, number of windows, anchor place, anchor hash, hash of the whole block."""
    for begin in range(0, len(texts.data), SECTION_BYTES):
        data = texts.data[begin:begin + SECTION_BYTES + least - 1]
        if len(data) < least:
            break
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _ODD)]))
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), _INVERSE)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[data] * powers[:-1])])
        grams = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * back[:-ANCHOR_BYTES])
        lowest = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        reach, span = least - ANCHOR_BYTES + 1, 1
        while span < reach:
            step = min(span, reach - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        bounds = np.clip(texts.bounds - begin, 0, len(data))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        inside = np.arange(len(lowest)) + least <= bounds[text[:len(lowest)] + 1]
        changes = inside.copy()
        changes[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(changes)
        last = inside.copy()
        last[:-1] &= (lowest[1:] != lowest[:-1]) | ~inside[1:]
        ends = np.flatnonzero(last) + 1
        anchors = (lowest[starts] & np.uint64(0xFFFFFF)).astype(np.int64)
        digests = mix((sums[ends + least - 1] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
        yield text[starts], starts + begin - texts.bounds[text[starts]], ends - starts, anchors - starts, grams[anchors], digests


def find_blocks(docs: DataFrame, least: int) -> DataFrame:
    """The blocks of all texts (doc, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                for text, *columns, keys, digests in _blocks(texts, least):
                    start, windows, anchor = columns
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[texts.rows].take(pa.array(text)), pa.array(start), pa.array(windows.astype(np.int32)),
                         pa.array(anchor.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64))],
                        [x.split()[0] for x in BLOCK_SCHEMA.split(", ")])

    return docs.select("doc", "text").mapInArrow(rows, BLOCK_SCHEMA)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    return bisect_left(range(min(len(a), len(b))), True, key=lambda n: a[:n + 1] != b[:n + 1])


def prefix_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The interval tree of sorted ``suffixes``: (first, end, depth) of each group that shares ``depth`` bytes and no more.

    Children come before their parents; groups of one are left out.
    """
    open_intervals = [(0, 0)]
    for at in range(1, len(suffixes) + 1):
        depth = common_prefix(suffixes[at - 1], suffixes[at]) if at < len(suffixes) else -1
        first = at - 1
        while open_intervals and open_intervals[-1][1] > depth:
            first, inner = open_intervals.pop()
            yield first, at, inner
        if not open_intervals or open_intervals[-1][1] < depth:
            open_intervals.append((first, depth))


def maximal_repeats(before: list[bytes], after: list[bytes], least: int) -> Iterator[tuple[list[int], int, int]]:
    """Maximal repeats of at least ``least`` bytes around a common anchor: (members, bytes before it, bytes from it on).

    ``before`` holds the reversed texts before the anchor, ``after`` the texts from it on.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    for first, end, right in prefix_intervals([after[k] for k in order]):
        members = sorted(order[first:end], key=before.__getitem__)
        if max(len(before[k]) for k in members) + right < least:
            continue
        for low, high, left in prefix_intervals([before[k] for k in members]):
            if left + right < least:
                continue
            chosen = members[low:high]
            # If all members go on alike to the right, the repeat is part of a longer one.
            if common_prefix(min(after[k] for k in chosen), max(after[k] for k in chosen)) == right:
                yield chosen, left, right


def _joined(runs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The same windows in as few runs (first, last) as possible."""
    first, last = min(runs)
    for begin, end in sorted(runs):
        if begin > last + 1:
            yield first, last
            first = begin
        last = max(last, end)
    yield first, last


def _compare(parts: DataFrame, least: int) -> DataFrame:
    """The windows of each part (stretch, part, times, anchor, body) that occur again among parts of the same stretch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found: list[tuple] = []
        for stretch, group in groupby(listed(), lambda row: row[0]):
            members = list(group)
            runs = [[(0, len(body) - least)] if times > 1 else [] for _, _, times, _, body in members]
            before = [body[:anchor][::-1] for *_, anchor, body in members]
            after = [body[anchor:] for *_, anchor, body in members]
            for chosen, left, right in maximal_repeats(before, after, least):
                for k in chosen:
                    runs[k].append((members[k][3] - left, members[k][3] + right - least))
            found += [(stretch, member[1], *run) for member, own in zip(members, runs) if own for run in _joined(own)]
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)

    names, types = [x.split()[0] for x in REPEAT_SCHEMA.split(", ")], [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return (parts.select("stretch", "part", "times", "anchor", "body").repartition("stretch").sortWithinPartitions("stretch")
            .mapInArrow(rows, REPEAT_SCHEMA))


def _compare_windows(parts: DataFrame, least: int) -> DataFrame:
    """As ``_compare``, by a digest of each window, so that parts of one stretch needn't meet in one task."""
    windows = parts.select("stretch", "part", "times", "body", F.explode(F.sequence(F.lit(0), F.length("body") - least)).alias("at")).select(
        "stretch", "part", "times", "at", F.xxhash64(F.substring("body", F.col("at") + 1, F.lit(least))).alias("window"))
    again = windows.groupBy("stretch", "window").agg(F.sum("times").alias("total")).where("total > 1").drop("total")
    return tables.join_hot(windows, again, ["stretch", "window"]).select("stretch", "part", F.col("at").alias("first"), F.col("at").alias("last"))


def _digest(*values: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(b"".join(values), digest_size=8).digest(), "little", signed=True)


def _cut(texts: DataFrame, least: int) -> DataFrame:
    """Cut the listed blocks (cuts) out of each text, those of a crowded anchor in bands.

    ``shift`` is a part's place in its block.  Equal windows around an anchor lie in parts of the same ``stretch``.
    """
    width = (least - ANCHOR_BYTES) // BANDS + 1

    def parts(data: bytes, cut: dict) -> Iterator[tuple]:
        start, size, anchor, head = cut["start"], cut["windows"], cut["anchor"], (cut["key"], cut["digest"], cut["times"])
        if cut["blocks"] <= MOST_BLOCKS:
            yield (*head, 0, cut["key"], cut["digest"], anchor, data[start:start + size + least - 1])
            return
        # A window that begins so many bytes before the anchor belongs to the band of that number.
        for band in range((anchor - size + 1) // width, anchor // width + 1):
            first, last = max(anchor - (band + 1) * width + 1, 0), min(anchor - band * width, size - 1)
            begin = start + anchor - band * width
            stretch = data[begin:begin + least - width + 1]
            body = data[start + first:start + last + least]
            place = b"%d %d " % (cut["key"], band)
            yield *head, first, _digest(place, stretch), _digest(b"%d " % (anchor - first), body), anchor - first, body

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for text, cuts in zip(batch.column(0), batch.column(1)):
                data = text.as_buffer().to_pybytes()
                for cut in cuts.as_py():
                    found += parts(data, cut)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], names)

    names = [x.split()[0] for x in PART_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    return texts.select("text", "cuts").mapInArrow(rows, PART_SCHEMA)


def _remove(texts: DataFrame, least: int) -> DataFrame:
    """Take the listed windows (spans: first and last start) out of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(1)):
                result = []
                for row, (begin, end) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:]), texts.first):
                    data, spans = texts.data[begin:end], batch.column(2)[row].values
                    edges = np.zeros(len(data) + 1, np.int32)
                    if spans is not None and len(spans):
                        np.add.at(edges, spans.field("first").to_numpy(), 1)
                        np.add.at(edges, spans.field("last").to_numpy() + least, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    kept = data[~gone].tobytes()
                    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    result.append((batch.column(0)[row].as_py(), len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(),
                                   kept.decode(errors="ignore")))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*result)], [x.split()[0] for x in RESULT_SCHEMA.split(", ")])

    return texts.select("doc_id", "text", "spans").mapInArrow(rows, RESULT_SCHEMA)


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) covered by a string of ``least`` bytes that also starts elsewhere.

    "Elsewhere" is any other place in the corpus, the same text included; matches never cross texts.
    Returns sizes, the number of removed runs, the SHA-256 of the remaining bytes and ``kept_text``, in
    which characters that a run cut in two are left out.  Null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    # The id and text together name a document, so rows that share an id stay apart.
    keyed = docs.select(F.xxhash64("doc_id", text).alias("doc"), F.col("doc_id").cast("long"), text.alias("text")).repartition("doc")
    blocks = tables.written(find_blocks(docs.select(F.xxhash64("doc_id", text).alias("doc"), text.alias("text")), least), "text-blocks")
    shared = (blocks.groupBy("key").agg(F.count("*").alias("n"), (F.min("digest") == F.max("digest")).alias("alike"))
              .where("n > 1").drop("n"))
    repeated = tables.written(tables.join_hot(blocks, shared, ["key"]), "shared-blocks")
    alike = repeated.where("alike").select("doc", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last"))
    mixed = repeated.where("not alike")
    different = mixed.groupBy("key", "digest").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "start", "windows", "anchor")).alias("one"))
    crowds = different.groupBy("key").agg(F.count("*").alias("blocks"))
    cuts = (tables.join_hot(different, crowds, ["key"])
            .groupBy("one.doc").agg(F.collect_list(F.struct("key", "digest", "times", "blocks", "one.start", "one.windows", "one.anchor")).alias("cuts")))
    parts = tables.written(_cut(keyed.join(cuts, "doc").select(F.encode("text", "UTF-8").alias("text"), "cuts"), least), "block-texts")
    whole = F.col("stretch") == F.col("key")
    bands = tables.written(parts.where(~whole).groupBy("stretch", "part").agg(
        F.sum("times").alias("times"), F.first("anchor").alias("anchor"), F.first("body").alias("body")), "block-bands")
    crowded = bands.groupBy("stretch").agg(F.count("*").alias("bands"))
    bands = tables.join_hot(bands, crowded, ["stretch"])
    few = parts.where(whole).select("stretch", "part", "times", "anchor", "body").unionByName(bands.where(F.col("bands") <= MOST_BANDS).drop("bands"))
    repeats = _compare(few, least).unionByName(_compare_windows(bands.where(F.col("bands") > MOST_BANDS), least))
    of_part = repeats.groupBy("stretch", "part").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    of_block = (tables.join_hot(parts.select("key", "digest", "shift", "stretch", "part"), of_part, ["stretch", "part"])
                .groupBy("key", "digest").agg(F.flatten(F.collect_list(F.transform("found", lambda run: F.struct(
                    (F.col("shift") + run["first"]).alias("first"), (F.col("shift") + run["last"]).alias("last"))))).alias("runs")))
    placed = (tables.join_hot(mixed, of_block, ["key", "digest"])
              .select("doc", "start", F.explode("runs").alias("run"))
              .select("doc", (F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.last")).alias("last")))
    spans = alike.unionByName(placed).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return _remove(keyed.join(spans, "doc", "left"), least)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size before and after removing repeated strings of 200 bytes."""
    return remove_repeats(tables.read(spark, folder, "documents")).drop("kept_text")
