"""Review files: headed CSV, JSON Lines, and writers for exports."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.schema import REVIEW
from sentiflow.session import written
from sentiflow.sources import messages

#: Column that holds the text of a broken entry while a file is read.
CORRUPT = "_corrupt_entry"


class Imported(NamedTuple):
    """Typed review rows of a file, and its broken entries (``source``, ``entry``)."""

    rows: DataFrame
    rejects: DataFrame


def _typed(column: Column, kind: T.DataType) -> Column:
    """Text as ``kind``; what is no number becomes null."""
    if isinstance(kind, T.StringType):
        return column
    number = F.when(F.trim(column).rlike(messages.NUMBER), F.trim(column))
    if isinstance(kind, T.LongType):
        return F.coalesce(number.try_cast("bigint"), number.try_cast("double").try_cast("bigint"))
    return number.try_cast(kind)


def _imported(entries: DataFrame, source: str, schema: T.StructType) -> Imported:
    """Cut read ``entries`` into rows of ``schema``, by field name, and rejects; the file is read once."""
    columns = [_typed(F.col(f"`{field.name}`"), field.dataType) if field.name in entries.columns else F.lit(None).cast(field.dataType) for field in schema]
    kept = written(entries.select(*(column.alias(field.name) for column, field in zip(columns, schema)), CORRUPT), "imported-reviews")
    return Imported(kept.where(F.col(CORRUPT).isNull()).drop(CORRUPT),
                    kept.where(F.col(CORRUPT).isNotNull()).select(F.lit(source).alias("source"), F.col(CORRUPT).alias("entry")))


def import_reviews_csv(spark: SparkSession, path: str, schema: T.StructType = REVIEW) -> Imported:
    """Reviews of headed CSV files: fields are found by the header's names, unknown ones ignored, absent ones null.

    Quotes inside quoted fields are doubled and quoted fields may span lines.  An empty field is null,
    a quoted empty one ``''``.  A row with too few or too many fields is broken.  Files of one folder
    share their header; such a file is read by one task, as only its start tells what is quoted.
    """
    header = spark.read.text(path).where("value != ''").first()
    if header is None:
        return _imported(spark.createDataFrame([], f"{CORRUPT} string"), path, schema)
    # Missing values come back as a word that no file holds, so that '' stays ''.
    reader = spark.read.options(header=True, quote='"', escape='"', multiLine=True, nullValue=uuid.uuid4().hex, emptyValue="", encoding="UTF-8")
    names = reader.csv(path).columns
    text = T.StructType([T.StructField(name, T.StringType()) for name in [*names, CORRUPT]])
    entries = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, enforceSchema=False, columnPruning=False).schema(text).csv(path)
    return _imported(entries, path, schema)


def import_reviews_json(spark: SparkSession, path: str, schema: T.StructType = REVIEW) -> Imported:
    """Reviews of JSON Lines files, by field name; a line that isn't one whole JSON object is broken."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    whole = messages.is_json_object("value")
    found = F.from_json("value", T.StructType([T.StructField(field.name, T.StringType()) for field in schema]))
    entries = lines.select(F.when(whole, found).alias("found"), F.when(~whole, F.col("value")).alias(CORRUPT))
    return _imported(entries.select("found.*", CORRUPT), path, schema)


def texts_to_frame(spark: SparkSession, texts: list[str] | DataFrame, col: str = "text") -> DataFrame:
    """Accept a list of strings or a frame with a ``text`` column; rows get an ``id``."""
    if isinstance(texts, DataFrame):
        return texts
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("id", T.LongType()),
                                                      T.StructField(col, T.StringType())]))


def write_json(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write JSON Lines to ``path``; one file only when asked, since that funnels into one task."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Headed CSV; vector columns must already be text (see ``vector_json``)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV with a declared schema; quoted fields may span lines."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').option(
        "multiLine", True).csv(path)


def vector_json(col: str) -> F.Column:
    """An ML vector as JSON text holding its size, indices and values."""
    return F.to_json(F.col(col))
