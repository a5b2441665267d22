"""Reading tables, cutting lineage, joining on keys that may be hot and sampling by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.session import run_folder
from sentiflow.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder that all executors share, and read back.

    Later steps then read finished files, so a lost executor never repeats the work behind them.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_hot(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join many ``rows`` to ``facts``, which hold each key once, though one key may own a third of the rows.

    Adaptive execution splits the rows of such a key over several tasks.  That needs a shuffled join
    with the rows on the left, so a merge join is asked for.
    """
    return rows.join(facts.hint("merge"), keys, how)


def sample_by_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` different texts of every ``label`` in ``rows`` (text, label), chosen by a hash of the text.

    Adds ``n_texts``, the number of different texts that have the label.  Only hashes are ranked,
    first within 64 parts of a label, so no task ranks all of a frequent one.
    """
    hashed = rows.withColumn("_hash", F.xxhash64("text"))
    part = F.pmod("_hash", F.lit(64))
    different = hashed.select("_hash", label).distinct()
    first = different.withColumn("_n", F.row_number().over(Window.partitionBy(label, part).orderBy("_hash"))).where(F.col("_n") <= most)
    chosen = first.withColumn("_n", F.row_number().over(Window.partitionBy(label).orderBy("_hash"))).where(F.col("_n") <= most).drop("_n")
    counted = chosen.join(different.groupBy(label).agg(F.count("*").alias("n_texts")), label)
    return hashed.join(F.broadcast(counted), ["_hash", label]).dropDuplicates(["_hash", label]).orderBy("_hash", label).drop("_hash")
