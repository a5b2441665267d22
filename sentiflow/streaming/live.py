"""Live dashboard totals kept current by streaming aggregations.

The totals are all-time (no window, no watermark), so Spark keeps them in
its state store: one row for the sentiment totals, one row per product for
the product counts.  The checkpoint holds that state, so a restarted query
resumes its totals instead of recounting.  Each trigger writes the complete
result to its output folder, replacing the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.ratings import rating_label
from sentiflow.operators import reports
from sentiflow.schema import REVIEW_STORE
from sentiflow.sources import messages


def read_store_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New stored rows as a stream (a folder or file of the store's Parquet rows)."""
    reader = spark.readStream.schema(REVIEW_STORE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def live_sentiment_counts(stream: DataFrame, col: str = "predicted_sentiment") -> DataFrame:
    """All-time positive, negative and neutral (case ignored) and total rows."""
    return stream.agg(*reports.sentiment_count_columns(col, ignore_case=True),
                      F.count(F.lit(1)).alias("total"))


def live_product_counts(stream: DataFrame, product: str = "asin", seq: str = "ingest_seq") -> DataFrame:
    """All-time rows and first arrival per non-empty product."""
    return (stream.filter(F.col(product).isNotNull() & (F.col(product) != ""))
            .groupBy(product).agg(F.count(F.lit(1)).alias("reviews"), F.min(seq).alias("first_seq")))


def _complete_writer(result: DataFrame, output: str, checkpoint: str, shape, available_now: bool,
                     interval: str) -> StreamingQuery:
    def write(batch: DataFrame, epoch: int) -> None:
        shape(batch).write.mode("overwrite").parquet(output)

    writer = (result.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_sentiment_counts(stream: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                           interval: str = "2 seconds") -> StreamingQuery:
    """Keep the all-time sentiment totals in ``output``, replaced at every trigger."""
    return _complete_writer(live_sentiment_counts(stream), output, checkpoint, lambda b: b, available_now,
                            interval)


def top_of(counts: DataFrame, k: int = 10, product: str = "asin") -> DataFrame:
    """Rank the complete per-product counts: most rows first, ties to the earlier first arrival."""
    order = [F.desc("reviews"), F.asc("first_seq")]
    return reports.rank_rows(counts.orderBy(*order).limit(k), order).select(
        F.col("rank").cast("int").alias("rank"), product, "reviews")


def start_top_products(stream: DataFrame, output: str, checkpoint: str, k: int = 10,
                       available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Keep the ``k`` most reviewed products in ``output``, replaced at every trigger."""
    return _complete_writer(live_product_counts(stream), output, checkpoint, lambda b: top_of(b, k),
                            available_now, interval)


def windowed_sentiment(topic: DataFrame, window: str = "1 hour", lateness: str = "2 hours",
                       product: str = "asin") -> DataFrame:
    """Reviews and rating sentiment per product and event-time window of the topic.

    Messages later than ``lateness`` behind the newest event time seen are
    dropped, and redeliveries are dropped within the same lateness bound, so
    the state stays bounded.
    """
    timed = topic.withWatermark("msg_time", lateness).dropDuplicatesWithinWatermark(messages.MESSAGE_KEY)
    parsed = messages.decode_reviews(timed).withColumn("_label", F.lower(rating_label("overall")))
    return (parsed.groupBy(F.window("msg_time", window).alias("w"), product)
            .agg(F.count(F.lit(1)).alias("reviews"),
                 *[F.count_if(F.col("_label") == s).alias(s) for s in ("positive", "neutral", "negative")])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), product,
                    "reviews", "positive", "neutral", "negative"))


def start_windowed_sentiment(topic: DataFrame, output: str, checkpoint: str, window: str = "1 hour",
                             lateness: str = "2 hours", available_now: bool = False,
                             interval: str = "2 seconds") -> StreamingQuery:
    """Write the windows that each micro-batch changed, open ones included; read them with ``read_windowed_sentiment``.

    A batch replaces only its own sub-folder, so a batch that runs again after a failure adds nothing.
    """

    def write(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch={epoch}")

    writer = (windowed_sentiment(topic, window, lateness).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_windowed_sentiment(spark: SparkSession, output: str, product: str = "asin") -> DataFrame:
    """The latest state of every window and product; counts only grow, so the latest is the largest."""
    return spark.read.parquet(output).groupBy("window_start", "window_end", product).agg(
        *[F.max(name).alias(name) for name in ("reviews", "positive", "neutral", "negative")])
