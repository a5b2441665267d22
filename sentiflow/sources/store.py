"""The review store: a Parquet folder of versioned review rows, written batch by batch.

Each write goes to its own ``batch=<name>`` sub-folder and replaces only that
sub-folder, so retrying a batch rewrites the same files instead of adding
rows: writes are idempotent without a table format.  Reading resolves the
newest scored version of every review with one aggregation on the review id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.operators.reports import arrival_positions
from sentiflow.schema import REVIEW_FIELD_TYPES
from sentiflow.session import written

STORE_COLUMNS = T.StructType(
    [T.StructField("review_id", T.StringType()), T.StructField("ingest_seq", T.LongType()),
     T.StructField("version", T.LongType()), T.StructField("msg_partition", T.IntegerType()),
     T.StructField("msg_offset", T.LongType()), T.StructField("record_seq", T.LongType())]
    + REVIEW_FIELD_TYPES
    + [T.StructField("predicted_sentiment", T.StringType()), T.StructField("polarity", T.DoubleType()),
       T.StructField("timestamp", T.TimestampType())])

#: Columns that tell in what order new messages arrived.
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")

STORE_SCHEMA = T.StructType(STORE_COLUMNS.fields + [T.StructField("batch", T.StringType())])


def store_id(*parts: Column | str) -> Column:
    """A stable 24-hex-character id from the given parts (for example a message position)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.substring(F.sha2(F.concat_ws(":", *[c.cast("string") for c in cols]), 256), 1, 24)


def next_arrival(versions: DataFrame) -> int:
    """The first arrival number after those of the stored ``versions``."""
    highest = versions.agg(F.max("ingest_seq")).first()[0]
    return 0 if highest is None else highest + 1


def with_arrival(rows: DataFrame, versions: DataFrame, order: list[str], start: int | None = None) -> DataFrame:
    """``rows`` (one per ``review_id``) with their arrival number ``ingest_seq``.

    Reviews that ``versions`` hold keep their number; the others follow the store's highest one (or
    begin at ``start``) in the order of the given columns.
    """
    ids = rows.select("review_id", *order)
    kept = versions.join(ids.select("review_id"), "review_id", "left_semi").groupBy("review_id").agg(F.min("ingest_seq").alias("ingest_seq"))
    kept = written(kept, "kept-arrivals")
    first = next_arrival(versions) if start is None else start
    new = arrival_positions(ids.join(kept, "review_id", "left_anti"), [*order, "review_id"], "_pos")
    numbers = kept.unionByName(new.select("review_id", (F.col("_pos") + first).alias("ingest_seq")))
    return rows.join(numbers, "review_id")


def conform(df: DataFrame) -> DataFrame:
    """Select the store columns, filling absent ones with nulls."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in STORE_COLUMNS.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (asked of the driver's Hadoop client)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_batch(df: DataFrame, store: str, batch: str) -> None:
    """Replace the store's ``batch`` sub-folder with ``df`` (idempotent on retry)."""
    rows = conform(df).sortWithinPartitions("msg_partition", "msg_offset", "record_seq")
    rows.write.mode("overwrite").parquet(f"{store.rstrip('/')}/batch={batch}")


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version, with its batch name; empty when the store has no batch yet."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).option("basePath", store).parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current review rows: the newest scored version of each review id, or the newest one if none is scored.

    A raw review written again, by a retry or a replay, so never hides scores that are stored already.
    """
    versions = read_versions(spark, store)
    newest = versions.groupBy("review_id").agg(
        F.max_by(F.struct(*[c for c in versions.columns if c != "review_id"]),
                 F.struct(F.col("predicted_sentiment").isNotNull(), "version", "batch")).alias("_row"))
    return newest.select("review_id", "_row.*")


def seed_from_table(review_store: DataFrame) -> DataFrame:
    """Store rows from a table of already stored reviews (``_id``, ``ingest_seq`` and fields)."""
    return (review_store.withColumnRenamed("_id", "review_id")
            .withColumn("version", F.lit(0).cast("bigint")))


def bulk_load(records: DataFrame, spark: SparkSession, store: str, batch: str) -> DataFrame:
    """Append records not yet in the store, without scoring; returns the rows added.

    A record is identified by ``record_seq``: one already stored, or repeated
    in the input, is skipped, so reloading the same file adds nothing.  New rows
    follow the store's last one in the order of the file.
    """
    fresh = records.dropDuplicates(["record_seq"])
    existing = read_versions(spark, store).filter(F.col("batch") != batch).select("record_seq").where(
        F.col("record_seq").isNotNull())
    new = (fresh.join(existing, "record_seq", "left_anti")
           .withColumn("review_id", store_id(F.lit("record"), "record_seq"))
           .withColumn("version", F.lit(0).cast("bigint")))
    write_batch(written(with_arrival(new, read_versions(spark, store), ["record_seq"]), "arrived-reviews"), store, batch)
    return read_versions(spark, store).filter(F.col("batch") == batch)


def upsert_scores(scored: DataFrame, store: str, batch: str, version: int) -> None:
    """Merge scored messages into the store, keyed by (partition, offset).

    The raw review is written first (sub-folder ``<batch>-raw``), then the
    version carrying sentiment and polarity (``<batch>-scored``).  Each write
    replaces its own sub-folder, so a retried batch replaces rather than adds,
    and a review whose scoring failed stays stored without scores.  New reviews
    arrive in the order of message time, known ones keep their place.
    """
    order = [name for name in MESSAGE_ORDER if name in scored.columns]
    keyed = written(with_arrival(scored.withColumn("review_id", store_id("msg_partition", "msg_offset")),
                                 read_versions(scored.sparkSession, store), order), "arrived-reviews")
    raw = keyed.drop("predicted_sentiment", "polarity")
    write_batch(raw.withColumn("version", F.lit(2 * version).cast("bigint")), store, f"{batch}-raw")
    write_batch(keyed.withColumn("version", F.lit(2 * version + 1).cast("bigint")), store, f"{batch}-scored")



def compact_store(spark: SparkSession, store: str, target: str) -> str:
    """Write the current rows (newest version per review) of ``store`` as one batch of a new store.

    Reads of a compacted store resolve no older versions, so the per-read
    aggregation on the review id has one row per review to combine.
    """
    current = read_store(spark, store).drop("batch")
    write_batch(current, target, "compacted")
    return target


SCORES_SCHEMA = "_id string, predicted_sentiment string, polarity double, batch string"


def add_scores(scored: DataFrame, path: str) -> str:
    """Add sentiment and polarity of stored reviews as a new batch of narrow rows; returns the batch's name."""
    batch = uuid.uuid4().hex
    scored.select("_id", "predicted_sentiment", "polarity").write.parquet(f"{path}/batch={batch}")
    return batch


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The scores added to ``path`` so far; a batch that was cut off isn't among them."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCORES_SCHEMA)
    return spark.read.schema(SCORES_SCHEMA).option("basePath", path).parquet(path)


def with_scores(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """``reviews`` whose missing sentiment and polarity are taken from ``scores``, with the ``batch`` they came from."""
    added = scores.select("_id", F.col("predicted_sentiment").alias("_sentiment"), F.col("polarity").alias("_polarity"), "batch")
    joined = reviews.join(added, "_id", "left")
    missing = F.col("predicted_sentiment").isNull() & F.col("batch").isNotNull()
    return joined.withColumns({"polarity": F.when(missing, F.col("_polarity")).otherwise(F.col("polarity")),
                               "predicted_sentiment": F.coalesce("predicted_sentiment", "_sentiment")}).drop("_sentiment", "_polarity")
