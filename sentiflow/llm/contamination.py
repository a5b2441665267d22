"""Find passages of test items in a corpus with a positional inverted index.

The corpus is indexed in segments of a few megabytes.  A segment lists, for every word, all places
where it stands in the segment's running word count.  A phrase is found by taking the places of its
rarest word, shifting them to where the phrase would begin, and keeping those that the next-rarest
word agrees with, until all words agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm import tables
from sentiflow.llm.bytewords import ALPHANUMERIC, chunks, words

#: Consecutive words of an item that count as leaked.
WINDOW_WORDS = 10
#: Text bytes that one segment of the index covers.
SEGMENT_BYTES = 2 << 20
#: Text bytes of items that are searched for, and sent to the executors, at once.
BLOCK_BYTES = 8 << 20

INDEX_SCHEMA = ("doc_ids array<bigint>, word_bounds array<int>, terms array<bigint>, term_bounds array<int>, "
                "places array<int>, hit_from array<int>, hit_to array<int>, hit_item array<string>")
RESULT_SCHEMA = ("doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                 "contaminated boolean, item_ids array<string>")

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _chained(*steps: Step) -> Step:
    """Several steps as one, which hand each other a batch at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:
            batches = step(batches)
        return batches

    return run


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows (doc_id, text), one segment a batch."""
    for batch in batches:
        ids = batch.column(0)
        for texts in chunks(batch.column(1), SEGMENT_BYTES):
            found = words(texts, ALPHANUMERIC)
            order = np.argsort(found.hashes, kind="stable").astype(np.int32)
            terms, first = np.unique(found.hashes[order], return_index=True)
            lists = [found.bounds, terms.view(np.int64), np.append(first, len(order)), order, [], [], []]
            types = [pa.int32(), pa.int64(), *[pa.int32()] * 4, pa.string()]
            columns = [pa.array([ids[texts.rows].to_pylist()], pa.list_(pa.int64()))]
            columns += [pa.ListArray.from_arrays([0, len(x)], pa.array(x, t)) for x, t in zip(lists, types)]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in INDEX_SCHEMA.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text), one row a segment; documents without words are listed too."""
    return docs.select("doc_id", "text").mapInArrow(_segments, INDEX_SCHEMA)


class Segment:
    """One segment of the index, ready for searching."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        column = {name: batch.column(name)[row].values for name in batch.schema.names}
        self.column = column
        self.word_bounds = column["word_bounds"].to_numpy()
        self.terms = column["terms"].to_numpy().view(np.uint64)
        self.term_bounds = column["term_bounds"].to_numpy()
        self.places = column["places"].to_numpy()

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last index in ``places`` of each term; equal where the segment lacks it."""
        if not len(self.terms):
            return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        return np.where(known, self.term_bounds[at], 0), np.where(known, self.term_bounds[at + 1], 0)

    def search(self, first: np.ndarray, last: np.ndarray, slack: int = 0) -> np.ndarray:
        """Where a phrase begins, given the lists of its words in order.

        With ``slack`` above 0 every word may stand that many places before or after its own
        place relative to the phrase's rarest word: a proximity match, always within one document.
        """
        rare = np.argsort(last - first, kind="stable")
        found = self.places[first[rare[0]]:last[rare[0]]]
        document = np.searchsorted(self.word_bounds, found, "right")
        begins, low, high = found - rare[0], self.word_bounds[document - 1], self.word_bounds[document]
        inside = high - low >= len(first)
        for word in rare[1:]:
            begins, low, high = begins[inside], low[inside], high[inside]
            if not len(begins):
                return begins
            places = self.places[first[word]:last[word]]
            at = np.searchsorted(places, np.maximum(begins + word - slack, low))
            inside = (at < len(places)) & (places[np.minimum(at, len(places) - 1)] < np.minimum(begins + word + slack + 1, high))
        return np.clip(begins, low, high - len(first))[inside]


def _search(items: list[tuple[str, str]], window: int, slack: int = 0) -> Step:
    """The step that adds to each segment the places of every ``window``-word passage of ``items``."""
    found = words(next(chunks(pa.array([text for _, text in items]), 1 << 62)), ALPHANUMERIC)
    ids, hashes, bounds = [item for item, _ in items], found.hashes, found.bounds

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment(batch, row)
                first, last = segment.lists(hashes)
                lacking = np.concatenate([[0], np.cumsum(first == last)])
                hits: list[tuple[int, int, str]] = []
                for item, begin, end in zip(ids, bounds[:-1], bounds[1:]):
                    size = min(window, end - begin)
                    starts = np.arange(begin, end - size + 1) if size else np.zeros(0, int)
                    for k in starts[lacking[starts + size] == lacking[starts]]:
                        hits += [(x, x + size, item) for x in segment.search(first[k:k + size], last[k:k + size], slack).tolist()]
                column = dict(segment.column)
                for name, values in zip(("hit_from", "hit_to", "hit_item"), zip(*hits) if hits else ([], [], [])):
                    column[name] = pa.concat_arrays([column[name], pa.array(values, column[name].type)])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in column.values()], list(column))

    return search


def find_items(index: DataFrame, items: list[tuple[str, str]], window: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Add to each segment the places of every ``window``-word passage of ``items`` (id, text).

    An item with fewer words, but not none, is one passage.
    """
    return index.mapInArrow(_search(items, window, slack), INDEX_SCHEMA)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of searched segments, with what was found in them."""
    for batch in batches:
        for row in range(batch.num_rows):
            segment = Segment(batch, row)
            bounds = segment.word_bounds
            starts, stops = (segment.column[x].to_numpy() for x in ("hit_from", "hit_to"))
            edges = np.bincount(starts, minlength=bounds[-1] + 1) - np.bincount(stops, minlength=bounds[-1] + 1)
            covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
            items: dict[int, set[str]] = {}
            for document, item in zip((np.searchsorted(bounds, starts, "right") - 1).tolist(), segment.column["hit_item"].to_pylist()):
                items.setdefault(document, set()).add(item)
            named = [sorted(items.get(k, ())) for k in range(len(bounds) - 1)]
            hit = covered[bounds[1:]] - covered[bounds[:-1]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": segment.column["doc_ids"], "n_words": np.diff(bounds).astype(np.int64), "n_hit": hit,
                "n_items": pa.array([len(x) for x in named], pa.int64()),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in named],
                "contaminated": hit > 0, "item_ids": pa.array(named, pa.list_(pa.string()))})


def summarise(index: DataFrame) -> DataFrame:
    """Per document: its words, the words inside a found passage, and the items found."""
    return index.mapInArrow(_documents, RESULT_SCHEMA)


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The distinct ``items`` (item_id, text) in blocks of about ``BLOCK_BYTES``."""
    block: list[tuple[str, str]] = []
    size = 0
    for item, text in items.selectExpr("cast(item_id as string)", "text").dropna().distinct().toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The step that changes nothing."""
    return batches


def _clean(find: Step) -> Step:
    """The step that passes on the rows whose ``text`` holds nothing that ``find`` looks for."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text")], ["doc_id", "text"])
            # Segments follow the order of the rows.
            leaked = [found.column("contaminated") for found in find(iter([texts]))]
            yield batch.filter(pc.invert(pa.concat_arrays(leaked))) if leaked else batch

    return clean


def uncontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that ``contamination`` finds clean, each judged where it is read: nothing is shuffled."""
    for block in _blocks(items):
        docs = docs.mapInArrow(_clean(_chained(_segments, _search(block, window), _documents)), docs.schema)
    return docs


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that repeat ``window`` words of ``items`` (item_id, text).

    Both sides are lower-cased (A-Z); words are runs of ASCII letters, digits and characters beyond
    ASCII.  Null or empty text has no words and no hits.  Items without an id or words are passed
    over; rows that share an id count as one item.  The items are searched for in blocks of
    ``BLOCK_BYTES``, so a test set of any size works.

    A segment is indexed, searched and summed up before the next one is begun, so a task holds one
    segment at a time, however many documents it reads.
    """
    source, steps = docs.select("doc_id", "text"), [_segments]
    for block in _blocks(items):
        if len(steps) > 1:
            source, steps = source.mapInArrow(_chained(*steps), INDEX_SCHEMA), [_passed]
        steps.append(_search(block, window))
    return source.mapInArrow(_chained(*steps, _documents), RESULT_SCHEMA)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and benchmark items that leaked into it."""
    return contamination(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark")).drop("item_ids")
