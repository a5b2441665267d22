"""Read the review topic as a stream and keep the review store and prediction log current.

Each micro-batch is handled by ``foreachBatch``: redeliveries are dropped,
malformed values go to a reject folder, messages already stored are skipped
(an anti join on the message position), the raw reviews are written, then
(when a scorer is given) their scores and the prediction log.  Every write
replaces a folder named after the checkpoint and the batch id, so a batch
that Spark re-runs after a failure rewrites the same files.  The checkpoint
records progress, so a restart resumes where the last committed batch
ended; a replay of the whole topic adds nothing because stored positions
are skipped, and scores what is still unscored.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.schema import REVIEW_MESSAGES
from sentiflow.sources import messages, store

log = logging.getLogger(__name__)

Scorer = Callable[[DataFrame], DataFrame]

#: Messages that may fail to be scored one by one before a batch without any success is given up.
MOST_LONE_FAILURES = 4


def read_topic(spark: SparkSession, source: str, fmt: str = "parquet", options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming frame of (msg_offset, msg_partition, msg_time, msg_key, value).

    ``fmt="kafka"`` subscribes from the earliest offset (``source`` is the
    topic, ``options`` must name the bootstrap servers); any file format
    reads a folder of message files carrying the same envelope.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return messages.kafka_envelope(reader.load())
    reader = spark.readStream.format(fmt).schema(REVIEW_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)


def _run_tag(checkpoint: str) -> str:
    return "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def log_rows(scored: DataFrame) -> DataFrame:
    """Prediction-log records of scored reviews with text; missing ids read ``N/A``."""
    return scored.filter(F.col("reviewText").isNotNull()).select(
        "msg_partition", "msg_offset",
        F.coalesce("reviewerID", F.lit("N/A")).alias("reviewerID"),
        F.coalesce("asin", F.lit("N/A")).alias("asin"),
        "reviewText", "predicted_sentiment", "polarity")


def _position_filter(batch: DataFrame) -> F.Column:
    """Stored rows that can collide with the batch: same topic partition, offset within its range.

    The ranges are one row per topic partition; as a filter on the store scan
    they prune files by their offset statistics instead of reading every key.
    """
    bounds = batch.groupBy("msg_partition").agg(F.min("msg_offset").alias("lo"),
                                                F.max("msg_offset").alias("hi")).collect()
    cond = F.lit(False)
    for b in bounds:
        cond = cond | ((F.col("msg_partition") == b["msg_partition"]) & F.col("msg_offset").between(b["lo"], b["hi"]))
    return cond


def score_parts(rows: DataFrame, save: Callable[[DataFrame, str], None]) -> None:
    """Call ``save(part, name)`` on all of ``rows``; when it fails, halve them until only failing messages are left out.

    A message that fails alone is reported and passed over.  If
    ``MOST_LONE_FAILURES`` messages fail alone before any part succeeds, the
    fault isn't theirs: the error is raised, so that Spark runs the batch again.
    """
    lone, saved = 0, False

    def attempt(part: DataFrame, name: str) -> None:
        nonlocal lone, saved
        try:
            save(part, name)
            saved = True
            return
        except Exception:
            if part.count() > 1:
                log.warning("scoring failed for part %r; trying its halves", name)
            else:
                lone += 1
                if not saved and lone >= MOST_LONE_FAILURES:
                    raise
                log.exception("scoring failed for one message; it stays stored without scores")
                return
        half = F.pmod(F.xxhash64(F.lit(len(name)), *messages.MESSAGE_KEY), F.lit(2))
        for side in (0, 1):
            chosen = part.filter(half == side)
            if not chosen.isEmpty():
                attempt(chosen, f"{name}{side}")

    attempt(rows, "")


def batch_handler(store_path: str, rejects_path: str, checkpoint: str, scorer: Scorer | None = None,
                  log_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that stores, scores and logs one micro-batch."""
    tag = _run_tag(checkpoint)
    done = F.lit(True) if scorer is None else F.col("predicted_sentiment").isNotNull() | F.col("reviewText").isNull()

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        name = f"{tag}-{epoch:012d}"
        distinct = messages.distinct_messages(batch).persist()
        try:
            messages.malformed_messages(distinct).write.mode("overwrite").parquet(f"{rejects_path}/batch={name}")
            parsed = messages.decode_reviews(distinct)
            versions = store.read_versions(spark, store_path)
            stored = versions.filter(_position_filter(distinct))
            known = stored.filter(~F.col("batch").startswith(name) & done).select("msg_partition", "msg_offset")
            new = parsed.join(known, messages.MESSAGE_KEY, "left_anti").persist()
            keyed = store.with_arrival(new.withColumn("review_id", store.store_id("msg_partition", "msg_offset")), stored,
                                       list(store.MESSAGE_ORDER), store.next_arrival(versions)).persist()
            store.write_batch(keyed.withColumn("version", F.lit(2 * epoch).cast("bigint")), store_path, f"{name}-raw")
            if scorer is not None:
                def save(part: DataFrame, part_name: str) -> None:
                    scored = scorer(part).persist()
                    try:
                        store.write_batch(scored.withColumn("version", F.lit(2 * epoch + 1).cast("bigint")),
                                          store_path, f"{name}-scored{part_name}")
                        if log_path:
                            log_rows(scored).write.mode("overwrite").json(f"{log_path}/batch={name}{part_name}")
                    finally:
                        scored.unpersist()

                score_parts(keyed, save)
            keyed.unpersist()
            new.unpersist()
        finally:
            distinct.unpersist()

    return handle


def start_ingest(stream: DataFrame, store_path: str, rejects_path: str, checkpoint: str,
                 scorer: Scorer | None = None, log_path: str | None = None,
                 available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Start the ingestion (and scoring) stream; ``available_now`` drains the topic and stops."""
    writer = (stream.writeStream.foreachBatch(batch_handler(store_path, rejects_path, checkpoint, scorer, log_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

