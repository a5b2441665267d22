"""Streams equal their batch counterparts, however the input is cut, and restarts add nothing."""

import tempfile
import time

from pyspark.sql import functions as F

from sentiflow.operators import reports
from sentiflow.schema import REVIEW_MESSAGES, REVIEW_STORE
from sentiflow.sources import messages, store
from sentiflow.streaming import ingest, live


def _cut_into_files(df, folder, pieces, key):
    """Write ``df`` as ``pieces`` separate files in ``folder`` so a stream sees several batches."""
    for i in range(pieces):
        df.filter(F.pmod(F.col(key), F.lit(pieces)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_equals_batch_and_survives_restart(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    topic = spark.read.schema(REVIEW_MESSAGES).parquet(f"{mid_dir}/review_messages.parquet")
    _cut_into_files(topic, f"{base}/topic", 4, "msg_offset")
    for checkpoint in ("ck", "ck", "ck-replay"):
        q = ingest.start_ingest(ingest.read_topic(spark, f"{base}/topic", max_files_per_trigger=1),
                                f"{base}/store", f"{base}/rejects", f"{base}/{checkpoint}", available_now=True)
        q.awaitTermination()
    stored = store.read_store(spark, f"{base}/store").select("msg_partition", "msg_offset", "reviewText")
    batch = messages.parse_review_messages(topic).select("msg_partition", "msg_offset", "reviewText")
    assert stored.count() == batch.count()
    assert stored.exceptAll(batch).count() == 0
    rejects = spark.read.parquet(f"{base}/rejects").select("msg_partition", "msg_offset").distinct()
    assert rejects.count() == messages.malformed_messages(topic).count()


def test_live_totals_equal_batch(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    rows = spark.read.schema(REVIEW_STORE).parquet(f"{mid_dir}/review_store.parquet")
    _cut_into_files(rows, f"{base}/store", 3, "ingest_seq")
    for _ in range(2):
        live.start_sentiment_counts(live.read_store_stream(spark, f"{base}/store", 1), f"{base}/counts",
                                    f"{base}/ck-counts", available_now=True).awaitTermination()
        live.start_top_products(live.read_store_stream(spark, f"{base}/store", 1), f"{base}/top",
                                f"{base}/ck-top", available_now=True).awaitTermination()
    counts = spark.read.parquet(f"{base}/counts").first()
    batch = reports.sentiment_counts(rows).filter("mode = 'ignore_case'").first()
    assert (counts.positive, counts.negative, counts.neutral, counts.total) == \
        (batch.positive, batch.negative, batch.neutral, batch.total)
    top = [tuple(r) for r in spark.read.parquet(f"{base}/top").orderBy("rank").collect()]
    want = [tuple(r) for r in reports.top_products_live(rows).orderBy("rank").collect()]
    assert top == want


def test_trend_drops_late_messages(spark):
    base = tempfile.mkdtemp(prefix="trend-", dir="/tmp")
    value = '{"asin": "P1", "overall": 5.0}'
    # Made-up topic in four files: on time, far ahead (moves the watermark), then two late ones.
    # Spark drops rows older than the watermark of the previous batch, so the first late row
    # still counts and the second, one batch later, is dropped.
    batches = [[(0, "2026-03-01 00:10:00"), (1, "2026-03-01 00:20:00")],
               [(2, "2026-03-01 06:00:00")],
               [(3, "2026-03-01 00:30:00")],
               [(4, "2026-03-01 00:40:00")]]
    for rows in batches:
        df = spark.createDataFrame([(o, 0, t, None, value) for o, t in rows],
                                   "msg_offset long, msg_partition int, msg_time string, msg_key string, value string")
        df.withColumn("msg_time", F.to_timestamp("msg_time")).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        time.sleep(1.1)
    q = live.start_windowed_sentiment(ingest.read_topic(spark, f"{base}/topic", max_files_per_trigger=1),
                                      f"{base}/out", f"{base}/ck", "1 hour", "1 hour", available_now=True)
    q.awaitTermination()
    out = {str(r.window_start): r.reviews for r in live.read_windowed_sentiment(spark, f"{base}/out").collect()}
    assert out == {"2026-03-01 00:00:00": 3, "2026-03-01 06:00:00": 1}
    dropped = sum(o.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for o in p["stateOperators"])
    assert dropped >= 1


def test_trend_holds_every_message_while_none_is_late(spark, small_dir):
    from sentiflow.plans import streams
    topic = spark.read.schema(REVIEW_MESSAGES).parquet(f"{small_dir}/review_messages.parquet")
    counted = streams.stream_sentiment_trend(spark, small_dir).agg(F.sum("reviews")).first()[0]
    assert counted == messages.parse_review_messages(topic).count()


def test_scoring_stream_equals_batch_scoring(spark, small_dir):
    from sentiflow.operators import models
    from sentiflow.plans import streams, training
    streamed = streams.score_review_stream(spark, small_dir)
    model = models.load_model(training.saved_sentiment_model(spark, small_dir))
    parsed = messages.parse_review_messages(spark.read.schema(REVIEW_MESSAGES).parquet(
        f"{small_dir}/review_messages.parquet")).withColumn("_k", F.concat_ws(":", "msg_partition", "msg_offset"))
    lexicon = spark.read.parquet(f"{small_dir}/lexicon.parquet")
    batch = models.score_reviews(parsed, model, lexicon, key="_k").select(
        "msg_partition", "msg_offset", "predicted_sentiment", "polarity")
    got = {(r.msg_partition, r.msg_offset): (r.predicted_sentiment, r.polarity) for r in streamed.collect()}
    want = {(r.msg_partition, r.msg_offset): (r.predicted_sentiment, r.polarity) for r in batch.collect()}
    assert got.keys() == want.keys()
    for key, (sentiment, polarity) in want.items():
        assert got[key][0] == sentiment
        assert (got[key][1] is None and polarity is None) or abs(got[key][1] - polarity) < 1e-12
    log = {(r.msg_partition, r.msg_offset) for r in streams.prediction_log(spark, small_dir).collect()}
    assert log == {k for k, (s, _) in want.items() if s is not None}
