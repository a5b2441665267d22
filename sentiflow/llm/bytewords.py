"""Words of whole Arrow batches as 64-bit hashes, found on the UTF-8 bytes with numpy.

All texts of a batch lie in one buffer, so finding, lower-casing (A-Z) and hashing their words takes
a few array passes rather than a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = (np.random.default_rng(20110601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1))[_LOWER]


def _byte_class(outside: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in outside:
        table[first:last + 1] = False
    return table


#: Bytes of words parted by ASCII white space.
SPACED = _byte_class([(0x09, 0x0D), (0x20, 0x20)])
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``, their bytes, and where each begins."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self.bounds) - 1)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into groups of whole texts of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """Words of several texts: hash, place in the bytes, and the first word of each text (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text (its index) that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and find the longest runs of ``word_bytes`` in each text."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts.bounds), np.int64))
    inside = word_bytes[data]
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[heads] = inside[heads]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, texts.bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, bounds)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    places = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.add.reduceat(_BYTE_CODES[data[inside]] * powers[places], np.cumsum(lengths) - lengths)
    return Words(mix(sums + lengths.astype(np.uint64)), starts, ends, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _ODD + hashes[k:k + n]
    return mix(total)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of words, and the whole word, as (bucket, index of the word) pairs.

    Words are lower-cased (A-Z) and wrapped in marks, so n-grams at their ends are affixes of their own.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = ends - starts + 2
    owners = np.repeat(np.arange(len(starts)), lengths)
    first = np.cumsum(lengths) - lengths
    places = np.arange(len(owners)) - first[owners]
    wrapped = _BYTE_CODES[data[np.minimum(np.maximum(starts[owners] + places - 1, 0), len(data) - 1)]]
    wrapped[first], wrapped[first + lengths - 1] = np.uint64(3), np.uint64(5)
    left = lengths[owners] - places
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    buckets_of = [np.add.reduceat(wrapped * powers[places], first)]
    owned = [np.arange(len(starts))]
    gram = wrapped.copy()
    for size in range(2, max(sizes) + 1):
        gram[:len(gram) - size + 1] = gram[:len(gram) - size + 1] * _ODD + wrapped[size - 1:]
        if size in sizes:
            whole = left >= size
            buckets_of.append(gram[whole] + np.uint64(size))
            owned.append(owners[whole])
    return (mix(np.concatenate(buckets_of)) % np.uint64(buckets)).astype(np.int64), np.concatenate(owned)
