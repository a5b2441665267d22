"""Small preparation steps of the training data: fill, select, slice, count and combine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_text(df: DataFrame, value: str = "Missing", col: str = "reviewText") -> DataFrame:
    """Fill null review bodies, and no other column."""
    return df.fillna({col: value})


def training_columns(df: DataFrame, keep: list[str]) -> DataFrame:
    """Keep only the named columns that exist, in the given order; absent names are ignored."""
    present = set(df.columns)
    return df.select(*[c for c in keep if c in present])


def class_slice(df: DataFrame, label: str, label_col: str = "label") -> DataFrame:
    """Rows of one class that have no null in any column."""
    return df.filter(F.col(label_col) == label).na.drop()


def class_distribution(df: DataFrame, col: str = "label", by_index: str | None = None) -> DataFrame:
    """Rows per label, largest first, or in the order of an index column when ``by_index`` is given."""
    if by_index:
        counts = df.groupBy(col, by_index).agg(F.count(F.lit(1)).alias("count"))
        return counts.orderBy(by_index)
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc(col))


def label_mapping(df: DataFrame, label_col: str = "label", index_col: str = "label_index") -> DataFrame:
    """Distinct (label, index) pairs."""
    return df.select(label_col, index_col).distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name (class samples, splits)."""
    return reduce(lambda a, b: a.unionByName(b), frames)
