"""Exact nearest neighbours and distance-threshold joins in TF-IDF space, block by block.

Rows are sorted by the length of their vector and packed into blocks, which are stored.  Each task
reads some blocks of both sides and compares them pair by pair, so no block is shuffled or sent
through the driver.  A task remembers the nearest rows that it found for a query and reports only
nearer ones (or the pairs within reach), so what leaves it is small however many pairs it looked at.
Lengths also tell which blocks can be skipped: vectors are at least as far apart as their lengths differ.

Equal vectors are exactly 0 apart, and distances that differ by rounding alone count as ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.features import vector_entries
from sentiflow.operators.reports import arrival_positions
from sentiflow.session import written

#: Rows packed into one block, and rows whose vectors a task opens at once.
BLOCK_ROWS = 2048
CHUNK_ROWS = 1024
#: What a block holds of its rows: keys, numbers of entries, and the entries of all.
PACKED = ("keys", "sizes", "buckets", "weights")
#: Squared distances are compared after rounding to this many decimal places.
TIE_DECIMALS = 6


def squared_norms(df: DataFrame, key: str, vec_col: str = "tfidf") -> DataFrame:
    """(key, sq) for every row, zero vectors included."""
    return df.select(key, F.aggregate(vector_entries(vec_col), F.lit(0.0),
                                      lambda acc, e: acc + e["value"] * e["value"]).alias("sq"))


def _blocks(df: DataFrame, key: str, vec_col: str, rows: int) -> DataFrame:
    """(block, least, most, keys, sizes, buckets, weights): rows of similar length, packed."""
    opened = df.select(key, vector_entries(vec_col).alias("entries")).withColumn(
        "length", F.sqrt(F.aggregate("entries", F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"])))
    placed = arrival_positions(opened, ["length", key], "pos").withColumn("block", F.floor(F.col("pos") / rows).cast("int"))
    packed = placed.groupBy("block").agg(F.min("length").alias("least"), F.max("length").alias("most"),
                                         F.collect_list(F.struct(key, "entries")).alias("rows"))
    # As many files as cores on each side make enough pairs of files to keep all cores busy.
    return written(packed.repartition(df.sparkSession.sparkContext.defaultParallelism).select(
        "block", "least", "most", F.col(f"rows.{key}").alias("keys"), F.transform("rows", lambda row: F.size(row["entries"])).alias("sizes"),
        F.flatten(F.transform("rows", lambda row: row["entries"]["bucket"])).alias("buckets"),
        F.flatten(F.transform("rows", lambda row: row["entries"]["value"])).alias("weights")), "vector-blocks")


def _opened(sizes: np.ndarray, buckets: np.ndarray, weights: np.ndarray, width: int, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """A block's vectors as columns, in chunks: the place of the first one, the vectors, and room for ``k`` distances of each."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    opened = []
    for first in range(0, len(sizes), CHUNK_ROWS):
        own = sizes[first:first + CHUNK_ROWS]
        part = slice(ends[first], ends[first + len(own)])
        vectors = np.zeros((width, len(own)))
        vectors[buckets[part], np.repeat(np.arange(len(own)), own)] = weights[part]
        opened.append((first, vectors, np.full((len(own), k), np.inf)))
    return opened


def _squared_distances(vectors: np.ndarray, ends: np.ndarray, buckets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Squared distances of each column of ``vectors`` to each sparse row; those that rounding could spoil come from the differences."""
    rows = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
    products = np.array([weights[row] @ vectors[buckets[row]] for row in rows])
    lengths = np.einsum("ij,ij->j", vectors, vectors)[:, None] + [weights[row] @ weights[row] for row in rows]
    squared = lengths - 2 * products.T
    for i, j in zip(*np.nonzero(squared < 1e-6 * lengths)):
        difference = vectors[:, i].copy()
        difference[buckets[rows[j]]] -= weights[rows[j]]
        squared[i, j] = difference @ difference
    return np.maximum(squared, 0)


def _compared(met: DataFrame, schema: str, width: int, threshold: float, k: int | None) -> DataFrame:
    """Pairs of each two blocks that met: the ``k`` nearest of every query, or all closer than ``threshold``."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in schema.split(", ")]
        block, queries = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                keys, others = (batch.column(name)[at].values for name in ("q_keys", "n_keys"))
                sizes, buckets, weights, n_sizes, n_buckets, n_weights = (
                    batch.column(side + name)[at].values.to_numpy() for side in ("q_", "n_") for name in PACKED[1:])
                if block != batch.column("block")[at].as_py():
                    block, queries = batch.column("block")[at].as_py(), _opened(sizes, buckets, weights, width, k or 0)
                ends = np.concatenate([[0], np.cumsum(n_sizes)])
                for start in range(0, len(n_sizes), CHUNK_ROWS):
                    for first, vectors, nearest_yet in queries:
                        squared = _squared_distances(vectors, ends[start:start + CHUNK_ROWS + 1], n_buckets, n_weights).round(TIE_DECIMALS if k else 12)
                        close = squared < threshold * threshold
                        if k:
                            # Ties with the k-th are kept; they are settled by key.
                            nearest_yet[:] = np.partition(np.hstack([nearest_yet, squared]), k - 1, axis=1)[:, :k]
                            close &= squared <= nearest_yet.max(axis=1, keepdims=True)
                        i, j = np.nonzero(close)
                        yield pa.RecordBatch.from_arrays([keys.take(pa.array(first + i)), others.take(pa.array(start + j)), pa.array(squared[i, j])], names)

    return met.mapInArrow(pairs, schema)


def _met(queries: DataFrame, neighbors: DataFrame, reach: Column) -> DataFrame:
    """Each query block beside every block of neighbours whose shortest vector is within ``reach``."""
    q = queries.select("block", reach.alias("reach"), *[F.col(c).alias("q_" + c) for c in PACKED])
    n = neighbors.select("least", *[F.col(c).alias("n_" + c) for c in PACKED])
    return q.join(n.hint("shuffle_replicate_nl"), F.col("least") <= F.col("reach")).drop("reach", "least")


def _width(df: DataFrame, vec_col: str) -> int:
    first = df.select(vec_col).first()
    return first[0].size if first else 0


def nearest(queries: DataFrame, neighbors: DataFrame, q_key: str, n_key: str, k: int = 5,
            threshold: float = 100.0, vec_col: str = "tfidf", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(q_key, n_key, distance, rank): the ``k`` nearest neighbours closer than ``threshold``.

    Exact; ties go to the smaller neighbour key.  Of neighbours with equal vectors only the ``k``
    smallest keys can be among the nearest, so copies are dropped before any comparison.
    """
    entries = F.xxhash64(vector_entries(vec_col))
    copy = F.row_number().over(Window.partitionBy("_vector").orderBy(n_key))
    pool = neighbors.select(n_key, vec_col, entries.alias("_vector")).withColumn("_copy", copy).where(F.col("_copy") <= k)
    q, n = _blocks(queries, q_key, vec_col, block_rows), _blocks(pool, n_key, vec_col, block_rows)
    # The k shortest neighbours are within sqrt(|q|^2 + |n|^2), as weights are never negative.
    shortest = F.coalesce(F.lit(squared_norms(pool, n_key, vec_col).orderBy("sq").limit(k).agg(F.max("sq")).first()[0]), F.lit(0.0))
    reach = F.col("most") + F.sqrt(F.col("most") * F.col("most") + shortest) + 1e-6
    schema = f"{q_key} {queries.schema[q_key].dataType.simpleString()}, {n_key} {neighbors.schema[n_key].dataType.simpleString()}, squared double"
    found = _compared(_met(q, n, reach), schema, _width(queries, vec_col), threshold, k)
    rank = F.row_number().over(Window.partitionBy(q_key).orderBy("squared", n_key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(q_key, n_key, F.sqrt("squared").alias("distance"), "rank")


def upper_median_vote(nearest_rows: DataFrame, q_key: str, label_col: str, out_col: str = "vote") -> DataFrame:
    """Per query: element floor(m/2) (from 0) of the sorted neighbour labels, and m."""
    votes = F.array_sort(F.collect_list(label_col))
    return nearest_rows.groupBy(q_key).agg(votes.alias("_votes")).select(
        q_key, F.get("_votes", F.floor(F.size("_votes") / 2).cast("int")).alias(out_col),
        F.size("_votes").alias("neighbours"))


def pairs_within(queries: DataFrame, neighbors: DataFrame, q_key: str, n_key: str,
                 threshold: float = 100.0, vec_col: str = "tfidf", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(q_key, n_key, distance) of every pair closer than ``threshold``, exactly."""
    q, n = _blocks(queries, q_key, vec_col, block_rows), _blocks(neighbors, n_key, vec_col, block_rows)
    schema = f"{q_key} {queries.schema[q_key].dataType.simpleString()}, {n_key} {neighbors.schema[n_key].dataType.simpleString()}, squared double"
    found = _compared(_met(q, n, F.col("most") + threshold), schema, _width(queries, vec_col), threshold, None)
    return found.select(q_key, n_key, F.sqrt("squared").alias("distance"))
