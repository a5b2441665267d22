"""The dashboard's questions over the review store.

Each job reads ``review_store`` from ``root`` and returns the frame the
dashboard shows.  Parameters have the dashboard's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import display
from sentiflow.functions.ratings import iso_timestamp, rating_label
from sentiflow.operators import metrics, reports
from sentiflow.schema import REVIEW_FIELDS
from sentiflow.session import run_folder
from sentiflow.sources import files
from sentiflow.sources.tables import review_store

PAGE_COLUMNS = ["position", "_id", "reviewerID", "asin", "reviewText", "predicted_sentiment", "polarity"]


def offline_dashboard_page(spark: SparkSession, root: str, page: int = 1) -> DataFrame:
    """Ten stored reviews of page ``page`` in arrival order, numbered 1 to 10."""
    rows = reports.page(review_store(spark, root), page)
    return rows.select(F.col("position").cast("int").alias("position"), *PAGE_COLUMNS[1:])


OFFLINE_DASHBOARD_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingest_seq) AS INTEGER) AS position,
       _id, reviewerID, asin, reviewText, predicted_sentiment, polarity
FROM review_store ORDER BY ingest_seq LIMIT 10
"""


def page_navigation(spark: SparkSession, root: str, page: int = 1) -> DataFrame:
    """Header of a dashboard page: totals, page count, nearby pages, exact sentiment counts."""
    return reports.page_info(review_store(spark, root), page)


PAGE_NAVIGATION_SQL = """
WITH t AS (
  SELECT count(*) AS total_reviews,
         count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative,
         count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral
  FROM review_store)
SELECT CAST(1 AS INTEGER) AS page, total_reviews,
       CAST(ceil(total_reviews / 10.0) AS BIGINT) AS total_pages,
       CASE WHEN least(CAST(ceil(total_reviews / 10.0) AS BIGINT), 3) >= 1
            THEN CAST(range(1, least(CAST(ceil(total_reviews / 10.0) AS BIGINT), 3) + 1) AS INTEGER[])
            ELSE CAST([] AS INTEGER[]) END AS nearby_pages,
       positive, negative, neutral
FROM t
"""


def sorted_page(spark: SparkSession, root: str, page: int = 1, column: str = "polarity") -> DataFrame:
    """The rows of one page only, re-sorted ascending by a clicked column (nulls first)."""
    rows = reports.page(review_store(spark, root), page).drop("position")
    ordered = reports.sort_page(rows, column)
    return ordered.select(F.col("position").cast("int").alias("position"), *PAGE_COLUMNS[1:])


SORTED_PAGE_SQL = """
WITH p AS (SELECT * FROM review_store ORDER BY ingest_seq LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY polarity ASC NULLS FIRST, ingest_seq) AS INTEGER) AS position,
       _id, reviewerID, asin, reviewText, predicted_sentiment, polarity
FROM p
"""


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative, neutral and total, matched exactly and ignoring case."""
    return reports.sentiment_counts(review_store(spark, root))


SENTIMENT_COUNTS_SQL = """
SELECT 'exact' AS mode,
       count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral,
       count(*) AS total
FROM review_store
UNION ALL
SELECT 'ignore_case',
       count(*) FILTER (WHERE lower(predicted_sentiment) = 'positive'),
       count(*) FILTER (WHERE lower(predicted_sentiment) = 'negative'),
       count(*) FILTER (WHERE lower(predicted_sentiment) = 'neutral'),
       count(*)
FROM review_store
"""


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored reviews per predicted sentiment value, unknown and unscored included."""
    return reports.sentiment_distribution(review_store(spark, root))


SENTIMENT_DISTRIBUTION_SQL = """
SELECT predicted_sentiment, count(*) AS reviews FROM review_store GROUP BY predicted_sentiment
"""


def store_preview(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The first ``n`` stored reviews in arrival order."""
    return reports.preview(review_store(spark, root), n).select(
        "_id", "ingest_seq", "reviewerID", "asin", "reviewText", "predicted_sentiment", "polarity")


STORE_PREVIEW_SQL = """
SELECT _id, ingest_seq, reviewerID, asin, reviewText, predicted_sentiment, polarity
FROM review_store ORDER BY ingest_seq LIMIT 3
"""


def review_feed(spark: SparkSession, root: str, cursor: int = 0) -> DataFrame:
    """The live feed after poll ``cursor``: the last ten reviews shown, latest in slot 1."""
    return reports.review_feed(review_store(spark, root), cursor)


REVIEW_FEED_SQL = """
WITH n AS (SELECT count(*) AS n FROM review_store),
     s AS (SELECT *, row_number() OVER (ORDER BY ingest_seq) - 1 AS pos FROM review_store),
     polls AS (SELECT range AS poll FROM range(0, 1))
SELECT CAST(0 - poll + 1 AS INTEGER) AS slot,
       CASE WHEN asin IS NULL OR asin = '' THEN 'N/A' ELSE asin END AS asin,
       CASE WHEN reviewerID IS NULL OR reviewerID = '' THEN 'N/A' ELSE reviewerID END AS reviewerID,
       CASE WHEN reviewText IS NULL OR reviewText = '' THEN 'N/A' ELSE substring(reviewText, 1, 100) || '...' END AS text,
       CASE WHEN predicted_sentiment IS NULL OR predicted_sentiment = '' THEN 'neutral' ELSE predicted_sentiment END AS sentiment
FROM polls, n, s WHERE n.n > 0 AND s.pos = polls.poll % n.n
"""


def top_products(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most reviewed products; null and '' count as products."""
    return reports.top_products(review_store(spark, root), k).select(
        F.col("rank").cast("int").alias("rank"), "asin", "total_reviews")


TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, asin ASC NULLS FIRST) AS INTEGER) AS rank,
       asin, total_reviews
FROM (SELECT asin, count(*) AS total_reviews FROM review_store GROUP BY asin)
ORDER BY total_reviews DESC, asin ASC NULLS FIRST LIMIT 3
"""


def top_products_live(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The live dashboard's ``k`` products: non-empty ids, ties to the product seen first."""
    return reports.top_products_live(review_store(spark, root), k).select(
        F.col("rank").cast("int").alias("rank"), "asin", "reviews")


TOP_PRODUCTS_LIVE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, first_seq) AS INTEGER) AS rank, asin, reviews
FROM (SELECT asin, count(*) AS reviews, min(ingest_seq) AS first_seq FROM review_store
      WHERE asin IS NOT NULL AND asin <> '' GROUP BY asin)
ORDER BY reviews DESC, first_seq LIMIT 10
"""


def top_products_details(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Sentiment counts and shares of the three most reviewed products."""
    out = reports.top_product_details(review_store(spark, root), k)
    return out.withColumn("rank", F.col("rank").cast("int"))


TOP_PRODUCTS_DETAILS_SQL = """
WITH c AS (
  SELECT asin, count(*) AS total_reviews,
         count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative,
         count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral
  FROM review_store GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, asin ASC NULLS FIRST) AS INTEGER) AS rank,
       asin, total_reviews, positive, negative, neutral,
       CAST(round(CAST(100 * positive AS DECIMAL(38, 10)) / total_reviews, 1) AS DOUBLE) AS positive_pct,
       CAST(round(CAST(100 * negative AS DECIMAL(38, 10)) / total_reviews, 1) AS DOUBLE) AS negative_pct,
       CAST(round(CAST(100 * neutral AS DECIMAL(38, 10)) / total_reviews, 1) AS DOUBLE) AS neutral_pct
FROM c ORDER BY total_reviews DESC, asin ASC NULLS FIRST LIMIT 3
"""


def reviews_of_top_products(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Every stored review of the three most reviewed products."""
    return reports.reviews_of_top_products(review_store(spark, root), k).select(
        "_id", "asin", "predicted_sentiment")


REVIEWS_OF_TOP_PRODUCTS_SQL = """
WITH top AS (SELECT asin FROM review_store GROUP BY asin
             ORDER BY count(*) DESC, asin ASC NULLS FIRST LIMIT 3)
SELECT s._id, s.asin, s.predicted_sentiment
FROM review_store s SEMI JOIN top ON s.asin IS NOT DISTINCT FROM top.asin
"""


def product_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per product: total and exact positive, negative and neutral counts."""
    return reports.product_sentiment(review_store(spark, root))


_PRODUCT_COUNTS = """
  SELECT asin, count(*) AS total_reviews,
         count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative,
         count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral
  FROM review_store {where} GROUP BY asin
"""

PRODUCT_SENTIMENT_SQL = _PRODUCT_COUNTS.format(where="")

# The dashboard's default moment: the last day of the review dates (2014-07-23 UTC).
DEFAULT_AS_OF = 1_406_073_600


def recent_product_sentiment(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """``product_sentiment`` over reviews dated in the 24 hours up to ``as_of`` (both ends included)."""
    return reports.recent_product_sentiment(review_store(spark, root), as_of)


RECENT_PRODUCT_SENTIMENT_SQL = _PRODUCT_COUNTS.format(
    where=f"WHERE unixReviewTime BETWEEN {DEFAULT_AS_OF - 86400} AND {DEFAULT_AS_OF}")


def product_sentiment_scores(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Net sentiment score and mean polarity of the three most reviewed products."""
    out = reports.product_sentiment_scores(review_store(spark, root), k)
    return out.withColumn("rank", F.col("rank").cast("int"))


PRODUCT_SENTIMENT_SCORES_SQL = """
WITH c AS (
  SELECT asin, count(*) AS total_reviews,
         count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive,
         count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative,
         avg(polarity) AS mean_polarity
  FROM review_store GROUP BY asin)
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, asin ASC NULLS FIRST) AS INTEGER) AS rank,
       asin, total_reviews, (positive - negative) / total_reviews AS score, mean_polarity
FROM c ORDER BY total_reviews DESC, asin ASC NULLS FIRST LIMIT 3
"""


def product_sentiment_trend(spark: SparkSession, root: str, k: int = 3, period: str = "month") -> DataFrame:
    """Monthly (or daily, weekly) volume and sentiment of the three most reviewed products."""
    return reports.product_sentiment_trend(review_store(spark, root), k, period)


PRODUCT_SENTIMENT_TREND_SQL = """
WITH top AS (SELECT asin FROM review_store GROUP BY asin
             ORDER BY count(*) DESC, asin ASC NULLS FIRST LIMIT 3)
SELECT CAST(date_trunc('month', make_timestamp(CAST(s.unixReviewTime AS BIGINT) * 1000000)) AS DATE) AS month,
       s.asin, count(*) AS reviews,
       count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral
FROM review_store s SEMI JOIN top ON s.asin IS NOT DISTINCT FROM top.asin
WHERE s.unixReviewTime IS NOT NULL
GROUP BY 1, 2
"""


def polarity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Sign band and two-decimal display text of each stored polarity."""
    return review_store(spark, root).select(
        "_id", display.polarity_band("polarity").alias("band"), display.polarity_label("polarity").alias("label"))


POLARITY_BANDS_SQL = """
SELECT _id,
       CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS band,
       CASE WHEN polarity IS NULL THEN 'N/A'
            ELSE (CASE WHEN polarity < 0 THEN '-' ELSE '' END)
                 || printf('%.2f', round(CAST(CAST(abs(polarity) AS VARCHAR) AS DECIMAL(38, 18)), 2)) END AS label
FROM review_store
"""


def _rated_predictions(store: DataFrame) -> DataFrame:
    """Stored rows whose rating label is known and whose prediction is one of the three classes."""
    truth = F.lower(rating_label("overall"))
    predicted = F.lower(F.col("predicted_sentiment"))
    return (store.select(truth.alias("true_label"), predicted.alias("predicted_label"))
            .filter((F.col("true_label") != "unknown")
                    & F.col("predicted_label").isin("positive", "neutral", "negative")))


def stored_prediction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of stored predictions with the star-rating label: accuracy and weighted P/R/F1."""
    return metrics.weighted_metrics(_rated_predictions(review_store(spark, root)), "true_label", "predicted_label")


_RATED = """
  SELECT lower(CASE WHEN overall IS NULL THEN 'Unknown'
                    WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
                    WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive'
                    ELSE 'Negative' END) AS true_label,
         lower(predicted_sentiment) AS predicted_label
  FROM {table}
"""

STORED_PREDICTION_METRICS_SQL = """
WITH r AS (SELECT * FROM (""" + _RATED.format(table="review_store") + """)
           WHERE true_label <> 'unknown' AND predicted_label IN ('positive', 'neutral', 'negative')),
     cls AS (
       SELECT c.true_label AS cls, count(*) AS support,
              count(*) FILTER (WHERE true_label = predicted_label) AS tp,
              (SELECT count(*) FROM r r2 WHERE r2.predicted_label = c.true_label) AS predicted
       FROM r c GROUP BY c.true_label),
     m AS (
       SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p, tp / support AS rc FROM cls)
SELECT CAST(sum(support) AS BIGINT) AS rows, sum(tp) / sum(support) AS accuracy,
       sum(p * support) / sum(support) AS precision, sum(rc * support) / sum(support) AS recall,
       sum(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END * support) / sum(support) AS f1
FROM m
"""


def prediction_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (star-rating class, stored predicted class)."""
    return metrics.confusion(_rated_predictions(review_store(spark, root)), "true_label", "predicted_label")


PREDICTION_CONFUSION_SQL = """
SELECT true_label, predicted_label, count(*) AS reviews FROM (""" + _RATED.format(table="review_store") + """)
WHERE true_label <> 'unknown' AND predicted_label IN ('positive', 'neutral', 'negative')
GROUP BY 1, 2
"""

EXPORT_COLUMNS = ["_id", "ingest_seq"] + REVIEW_FIELDS + ["predicted_sentiment", "polarity"]


def export_frame(store: DataFrame) -> DataFrame:
    """Stored fields unchanged, the id as text and a readable UTC timestamp."""
    return store.select(F.col("_id").cast("string").alias("_id"), *EXPORT_COLUMNS[1:],
                        iso_timestamp("timestamp", "unixReviewTime").alias("timestamp"))


def export_reviews(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every stored review as JSON Lines for download and return what was written."""
    out = export_frame(review_store(spark, root))
    target = path or run_folder(spark, "export_reviews")
    files.write_json(out, target)
    return files.read_json(spark, target, out.schema)


EXPORT_REVIEWS_SQL = """
SELECT CAST(_id AS VARCHAR) AS _id, ingest_seq, reviewerID, asin, reviewerName, helpful, reviewText, overall,
       summary, unixReviewTime, reviewTime, predicted_sentiment, polarity,
       CASE WHEN "timestamp" IS NOT NULL THEN
              strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S')
              || CASE WHEN epoch_us("timestamp") % 1000000 <> 0
                      THEN '.' || lpad(CAST(epoch_us("timestamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END
            WHEN unixReviewTime IS NOT NULL THEN
              strftime(make_timestamp(unixReviewTime * 1000000), '%Y-%m-%dT%H:%M:%S') || '+00:00'
       END AS "timestamp"
FROM review_store
"""
