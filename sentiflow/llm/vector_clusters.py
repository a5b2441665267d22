"""Cluster vectors exactly, with bitwise arithmetic on packed components.

A vector's 64 whole-number components are stored as bit planes: one 64-bit word holds the same bit
of every component.  The dot product with a centroid is then a weighted sum of the ones that their
planes have in common, so distances are exact and a round reads a few words a vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tables

COMPONENTS = 64
#: Components are multiplied by this before they are rounded down.
SCALE = 1024
#: Planes stored of each vector, the last one for the sign.  Squared distances then fit a long.
PLANES = 28


def to_planes(values: np.ndarray) -> np.ndarray:
    """Pack rows of ``COMPONENTS`` integers into ``PLANES`` words each, in two's complement."""
    bits = (values[:, None, :] >> np.arange(PLANES)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(width: int) -> np.ndarray:
    """What a one in each of ``width`` planes is worth."""
    weights = 1 << np.arange(width)
    weights[-1] *= -1
    return weights


def narrowed(planes: np.ndarray, width: int) -> np.ndarray:
    """The planes of numbers that fit ``width`` bits; those above repeat the sign."""
    return planes[:, [*range(width - 1), PLANES - 1]]


def dot_products(planes: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact dot products of packed vectors with one packed vector, all of the same width."""
    weights = plane_weights(len(centroid))
    common = np.zeros(planes.shape, np.int64)
    for plane, weight in zip(centroid, weights):
        common += np.bitwise_count(planes & plane) * weight
    return common @ weights


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of packed vectors, component by component."""
    ones = np.zeros((planes.shape[1], COMPONENTS), np.int64)
    for at in range(0, len(planes), 4096):
        octets = np.ascontiguousarray(planes[at:at + 4096]).view(np.uint8).reshape(-1, planes.shape[1], 8)
        ones += np.unpackbits(octets, axis=2, bitorder="little").sum(axis=0, dtype=np.int64)
    return plane_weights(planes.shape[1]) @ ones


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack ``vectors`` (vec_id, embedding): ``planes``, the squared length ``square``, and the ``width`` in bits.

    Only vectors of exactly ``COMPONENTS`` finite numbers are kept; numbers beyond ``PLANES`` bits
    after scaling count as not finite.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.filter(pc.equal(pc.list_value_length(batch.column("embedding")), COMPONENTS))
            numbers = whole.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            scaled = np.floor(SCALE * numbers)
            fits = (np.abs(scaled) < 1 << PLANES - 1).all(axis=1)
            values = scaled[fits].astype(np.int64)
            largest = np.maximum(values, ~values).max(axis=1, initial=0)
            yield pa.RecordBatch.from_arrays(
                [whole.column("vec_id").filter(pa.array(fits)), pa.array([row.tobytes() for row in to_planes(values)], pa.binary()),
                 pa.array((values * values).sum(axis=1)), pa.array(np.frexp(largest)[1] + 1, pa.int32())],
                ["vec_id", "planes", "square", "width"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        packed, "vec_id long, planes binary, square long, width int")


def _unpacked(batch: pa.RecordBatch, width: int) -> np.ndarray:
    words = np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8")
    return narrowed(words.reshape(-1, PLANES), width)


def _nearest(planes: np.ndarray, square: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed vector (ties: the first), and its squared distance."""
    packed = narrowed(to_planes(centroids), planes.shape[1])
    distances = np.stack([square - 2 * dot_products(planes, own) + int(c @ c) for own, c in zip(packed, centroids)], axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _moved(packed: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after one round; a task sends at most one sum per centroid and component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = _unpacked(batch, width)
            nearest, _ = _nearest(planes, batch.column("square").to_numpy(), centroids)
            for k in np.unique(nearest):
                totals[k] += component_sums(planes[nearest == k])
            counts += np.bincount(nearest, minlength=len(centroids))
        cluster, component = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, component, totals.ravel(), counts[cluster])],
                                         ["cluster", "component", "total", "n"])

    found = packed.select("planes", "square").mapInArrow(sums, "cluster long, component long, total long, n long")
    moved = centroids.copy()
    for cluster, component, total, n in found.groupBy("cluster", "component").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            moved[cluster, component] = total // n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign each vector (vec_id, embedding) to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Components become ``floor(SCALE * x)``.  Centroids start as the vectors with the smallest SHA-256
    of ``seed:vec_id`` and move to their vectors' mean, rounded down; empty ones stay.  Ties go to the
    centroid with the smaller number.  Returns ``vec_id``, ``cluster``, the squared ``distance``, its
    sums over the cluster and over all, and the SHA-256 of the centroid.  Vectors that can't be packed
    are left out; with fewer vectors than ``clusters`` each is a centroid, and without any there are no rows.
    """
    packed = tables.written(pack_vectors(vectors), "packed-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(clusters).collect()
    width = packed.agg(F.max("width")).first()[0] or 1
    start = np.frombuffer(b"".join(row.planes for row in first), "<u8").reshape(-1, PLANES)
    centroids = np.array([component_sums(row[None]) for row in start], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if first else 0):
        centroids = _moved(packed, centroids, width)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, distance = _nearest(_unpacked(batch, width), batch.column("square").to_numpy(), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    found = tables.written(packed.select("vec_id", "planes", "square").mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    inertia = sum(row.cluster_inertia for row in sums)
    facts = found.sparkSession.createDataFrame([(row.cluster, row.cluster_inertia, inertia, digests[row.cluster]) for row in sums],
                                               "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return cluster_vectors(tables.read(spark, folder, "embeddings"))
