"""Seeded, partition-independent sampling: splits, class balancing and samples.

Spark's ``randomSplit`` and ``sample`` depend on how rows fall into
partitions, so reruns on a re-partitioned input differ.  Here every decision
is a hash of the seed and the row's content (``xxhash64``), so the same row
always lands in the same split or sample, on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.operators.reports import arrival_positions
from sentiflow.schema import REVIEW_FIELDS

SPLIT_NAMES = ("train", "validation", "test")


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) fixed by the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def assign_split(df: DataFrame, weights: tuple[float, ...] = (0.8, 0.1, 0.1), seed: int = 42,
                 names: tuple[str, ...] = SPLIT_NAMES, fields: list[str] = REVIEW_FIELDS,
                 output_col: str = "split") -> DataFrame:
    """Tag each row with a split by a hash of ``fields``: rows equal in them share a split."""
    if len(weights) != len(names):
        raise ValueError("one weight per split name")
    total = float(sum(weights))
    u = hash_uniform(seed, *fields)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names[:-1]))):
        expr = F.when(u < edge, F.lit(name)).otherwise(expr)
    return df.withColumn(output_col, expr)


def split_dataset(df: DataFrame, weights: tuple[float, ...] = (0.8, 0.1, 0.1), seed: int = 42,
                  names: tuple[str, ...] = SPLIT_NAMES, fields: list[str] = REVIEW_FIELDS) -> list[DataFrame]:
    """The row sets of ``assign_split``, one frame per split name; no row is in two."""
    tagged = assign_split(df, weights, seed, names, fields, "_split")
    return [tagged.filter(F.col("_split") == name).drop("_split") for name in names]


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, decided by a hash of ``key``."""
    cols = key or df.columns
    return df.filter(hash_uniform(seed, *cols) < fraction)


def class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    """Rows per class and the majority size ``_m`` (ties: alphabetically first label is the majority)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_c"))
    majority = Window.orderBy(F.desc("_c"), F.asc(label_col)).rowsBetween(Window.unboundedPreceding,
                                                                          Window.unboundedFollowing)
    return counts.withColumn("_m", F.first("_c").over(majority)).withColumn(
        "_is_majority", F.col(label_col) == F.first(label_col).over(majority))


def oversample(df: DataFrame, label_col: str = "label", seed: int = 42, method: str = "hash",
               key: list[str] | None = None, copy_col: str | None = None) -> DataFrame:
    """Resample every class to about the majority size ``m``; the majority's rows appear once.

    ``method="hash"``: a row of a class of size ``c`` appears ``m div c`` times
    plus once more with probability ``(m mod c) / c`` (a seeded hash decides),
    so a class ends within a few sqrt(m) of ``m``.  ``method="exact"``: the
    first ``m mod c`` rows in hash order get the extra copy, so every class
    has exactly ``m`` rows; hash order is found with distributed positions.
    The class table is one row per class and is broadcast.  ``copy_col`` adds
    a column that numbers a row's copies from 1.
    """
    if method not in ("hash", "exact"):
        raise ValueError("method must be 'hash' or 'exact'")
    cols = key or [c for c in df.columns if c != label_col]
    sizes = class_sizes(df, label_col)
    u = hash_uniform(seed, *cols)
    tagged = df.join(F.broadcast(sizes), label_col).withColumn("_u", u)
    whole = F.floor(F.col("_m") / F.col("_c"))
    rest = F.col("_m") - whole * F.col("_c")
    if method == "hash":
        extra = F.when(F.col("_u") < rest / F.col("_c"), 1).otherwise(0)
        copies = F.when(F.col("_is_majority"), F.lit(1)).otherwise(whole + extra)
        placed = tagged
    else:
        tie = F.xxhash64(F.lit(seed + 1), *cols)
        placed = arrival_positions(tagged.withColumn("_tie", tie), [label_col, "_u", "_tie"], "_pos")
        offsets = sizes.select(label_col, F.coalesce(F.sum("_c").over(
            Window.orderBy(label_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
        placed = placed.join(F.broadcast(offsets), label_col).withColumn("_rank", F.col("_pos") - F.col("_start"))
        copies = F.when(F.col("_is_majority"), F.lit(1)).otherwise(
            whole + F.when(F.col("_rank") < rest, 1).otherwise(0))
    out = placed.withColumn("_copies", copies.cast("int")).filter(F.col("_copies") > 0)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return out.select(*df.columns, *([F.col("_copy").alias(copy_col)] if copy_col else []))


def shuffle_rows(df: DataFrame, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Rows in a seeded hash order (a full sort; use only when order matters)."""
    return df.orderBy(hash_uniform(seed, *(key or df.columns)))
