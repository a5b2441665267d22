"""Streaming jobs: ingest and score the review topic, and keep the live dashboard current.

Each job runs its stream to the end of the available input
(``availableNow``) and returns what the sink holds.  In service the same
queries run with a two-second processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.operators import models
from sentiflow.plans.training import TRAINING_TABLES, saved_sentiment_model
from sentiflow.session import run_folder
from sentiflow.sources import store
from sentiflow.sources.tables import files_state, load_table, stream_path
from sentiflow.streaming import alerts, ingest, live

LOG_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("reviewerID", T.StringType()), T.StructField("asin", T.StringType()),
    T.StructField("reviewText", T.StringType()), T.StructField("predicted_sentiment", T.StringType()),
    T.StructField("polarity", T.DoubleType())])


def _drain(start, *args, **kwargs) -> None:
    query = start(*args, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_ingestion(spark: SparkSession, root: str, scorer: ingest.Scorer | None = None) -> dict[str, str]:
    """Drain the topic into a new store."""
    base = run_folder(spark, "review-stream")
    paths = {"store": f"{base}/store", "rejects": f"{base}/rejects", "log": f"{base}/prediction-log"}
    topic = ingest.read_topic(spark, stream_path(root, "review_messages"))
    _drain(ingest.start_ingest, topic, paths["store"], paths["rejects"], f"{base}/checkpoint", scorer=scorer,
           log_path=paths["log"] if scorer else None)
    return paths


def ingest_review_stream(spark: SparkSession, root: str) -> DataFrame:
    """Store every distinct, well-formed message of the topic once, unscored."""
    paths = run_ingestion(spark, root)
    current = store.read_store(spark, paths["store"])
    return current.select("msg_partition", "msg_offset", "reviewerID", "asin", "reviewText", "overall",
                          "unixReviewTime", "predicted_sentiment", "polarity")


def model_scorer(spark: SparkSession, root: str) -> ingest.Scorer:
    """Score new stored messages with the saved sentiment pipeline trained on ``root``."""
    model = models.load_model(saved_sentiment_model(spark, root))
    lexicon = load_table(spark, root, "lexicon")

    def score(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_msg", F.concat_ws(":", "msg_partition", "msg_offset"))
        return models.score_reviews(keyed, model, lexicon, key="_msg").drop("_msg", "prediction", "probability")

    return score


_SCORED: dict[tuple, tuple[tuple, dict[str, str]]] = {}


def _scored_run(spark: SparkSession, root: str) -> dict[str, str]:
    """Where the topic's scored reviews lie; the stream runs again once a table it reads has changed."""
    key = (spark.sparkContext.applicationId, root)
    state = files_state(spark, root, (*TRAINING_TABLES, "review_messages", "lexicon"))
    if key not in _SCORED or _SCORED[key][0] != state:
        _SCORED[key] = state, run_ingestion(spark, root, model_scorer(spark, root))
    return _SCORED[key][1]


def score_review_stream(spark: SparkSession, root: str) -> DataFrame:
    """Store and score the topic with the saved model, surviving bad messages and restarts."""
    current = store.read_store(spark, _scored_run(spark, root)["store"])
    return current.select("msg_partition", "msg_offset", "reviewerID", "asin", "reviewText",
                          "predicted_sentiment", "polarity")


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only log of every scored review with text."""
    log = spark.read.schema(LOG_SCHEMA).json(_scored_run(spark, root)["log"])
    return log.select(*LOG_SCHEMA.fieldNames())


def _store_source(root: str) -> str:
    return stream_path(root, "review_store")


def stream_sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time live sentiment totals of the store, kept by a streaming aggregation."""
    base = run_folder(spark, "live-sentiment")
    _drain(live.start_sentiment_counts, live.read_store_stream(spark, _store_source(root)), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


STREAM_SENTIMENT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE lower(predicted_sentiment) = 'positive') AS positive,
       count(*) FILTER (WHERE lower(predicted_sentiment) = 'negative') AS negative,
       count(*) FILTER (WHERE lower(predicted_sentiment) = 'neutral') AS neutral,
       count(*) AS total
FROM review_store
"""


def stream_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The live ten most reviewed products, kept by a streaming aggregation."""
    base = run_folder(spark, "live-top-products")
    _drain(live.start_top_products, live.read_store_stream(spark, _store_source(root)), f"{base}/out", f"{base}/checkpoint", k)
    return spark.read.parquet(f"{base}/out")


STREAM_TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, first_seq) AS INTEGER) AS rank, asin, reviews
FROM (SELECT asin, count(*) AS reviews, min(ingest_seq) AS first_seq FROM review_store
      WHERE asin IS NOT NULL AND asin <> '' GROUP BY asin)
ORDER BY reviews DESC, first_seq LIMIT 10
"""


def stream_sentiment_trend(spark: SparkSession, root: str, window: str = "1 hour",
                           lateness: str = "2 hours") -> DataFrame:
    """Hourly reviews and rating sentiment per product over the topic, late data dropped."""
    base = run_folder(spark, "live-trend")
    _drain(live.start_windowed_sentiment, ingest.read_topic(spark, stream_path(root, "review_messages")),
           f"{base}/out", f"{base}/checkpoint", window, lateness)
    return live.read_windowed_sentiment(spark, f"{base}/out")


def stream_negative_alerts(spark: SparkSession, root: str, watched: int = 10, least: int = 3) -> DataFrame:
    """Alerts of products whose latest reviews turned negative, raised while the store's reviews stream in."""
    base = run_folder(spark, "negative-alerts")
    _drain(alerts.start_negative_alerts, live.read_store_stream(spark, _store_source(root)), f"{base}/out", f"{base}/checkpoint", watched, least)
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{base}/out")
