"""Load the review tables of a data folder as DataFrames.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentiflow.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def files_state(spark: SparkSession, root: str, names: tuple[str, ...]) -> tuple:
    """Name, size and modification time of every file of the tables, which differ once a table is rewritten."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        for file in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            found.append((name, file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def review_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw review file."""
    return load_table(spark, root, "review_records")


def review_messages(spark: SparkSession, root: str) -> DataFrame:
    """The review topic as (msg_offset, msg_partition, msg_time, msg_key, value)."""
    return load_table(spark, root, "review_messages")


def review_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored, scored reviews."""
    return load_table(spark, root, "review_store")


def word_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four fixed word tables: lemmas, lexicon, spell_words, stop_words."""
    return {name: load_table(spark, root, name)
            for name in ("lemmas", "lexicon", "spell_words", "stop_words")}


def stream_path(root: str, name: str) -> str:
    """Path a file stream source can watch for table ``name``.

    A streaming file source needs a folder or a glob; the one-character
    class glob matches exactly ``<name>.parquet``, whether it is one file or
    a folder of files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"
