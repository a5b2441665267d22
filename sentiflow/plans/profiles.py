"""Profiles of the raw review file: who writes the reviews, how ratings are spread, what the classes look like.

The counts are aggregations combined map-side, so a reviewer or rating
value holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.ratings import NEGATIVE, NEUTRAL, POSITIVE, epoch_to_utc, period_start, rating_label, rating_to_int
from sentiflow.operators import features, prepare, reports, sampling
from sentiflow.sources.tables import review_records

_LABELS = [("positive", "Positive"), ("neutral", "Neutral"), ("negative", "Negative"), ("unknown", "Unknown")]


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer (null a group): reviews, distinct products, mean rating, label mix and date span."""
    records = review_records(spark, root).withColumn("_label", rating_label("overall"))
    return records.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("products"),
        F.avg("overall").alias("mean_rating"),
        *[F.count_if(F.col("_label") == value).alias(name) for name, value in _LABELS],
        F.min(epoch_to_utc("unixReviewTime")).cast("date").alias("first_review"),
        F.max(epoch_to_utc("unixReviewTime")).cast("date").alias("last_review"))


REVIEWER_ACTIVITY_SQL = """
WITH r AS (SELECT *, CASE WHEN overall IS NULL THEN 'Unknown' WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
                          WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label
           FROM review_records)
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS products, avg(overall) AS mean_rating,
       count(*) FILTER (WHERE label = 'Positive') AS positive, count(*) FILTER (WHERE label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE label = 'Negative') AS negative, count(*) FILTER (WHERE label = 'Unknown') AS unknown,
       CAST(min(make_timestamp(unixReviewTime * 1000000)) AS DATE) AS first_review,
       CAST(max(make_timestamp(unixReviewTime * 1000000)) AS DATE) AS last_review
FROM r GROUP BY reviewerID
"""


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw rating value (null a group) with its whole-star rating and label."""
    records = review_records(spark, root)
    return records.groupBy("overall").agg(F.count(F.lit(1)).alias("reviews")).select(
        "overall", rating_to_int("overall").alias("rating"), rating_label("overall").alias("label"), "reviews")


RATING_HISTOGRAM_SQL = """
SELECT overall, CAST(trunc(overall) AS INTEGER) AS rating,
       CASE WHEN overall IS NULL THEN 'Unknown' WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
            WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label,
       count(*) AS reviews
FROM review_records GROUP BY overall
"""


def product_rating_drift(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """Per product and calendar month (UTC) of the review date: rows, mean rating and label mix.

    Rows without a review date are left out; null and '' products are groups of their own.
    """
    records = (review_records(spark, root).filter(F.col("unixReviewTime").isNotNull())
               .withColumn("_label", rating_label("overall")))
    return records.groupBy(period_start("unixReviewTime", period).alias(period), "asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating"),
        *[F.count_if(F.col("_label") == value).alias(name) for name, value in _LABELS])


PRODUCT_RATING_DRIFT_SQL = """
WITH r AS (SELECT *, CASE WHEN overall IS NULL THEN 'Unknown' WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
                          WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label
           FROM review_records WHERE unixReviewTime IS NOT NULL)
SELECT CAST(date_trunc('month', make_timestamp(unixReviewTime * 1000000)) AS DATE) AS month, asin,
       count(*) AS reviews, avg(overall) AS mean_rating,
       count(*) FILTER (WHERE label = 'Positive') AS positive, count(*) FILTER (WHERE label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE label = 'Negative') AS negative, count(*) FILTER (WHERE label = 'Unknown') AS unknown
FROM r GROUP BY 1, 2
"""


def class_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per class of the labeled reviews: its training index, rows and share, to see how unbalanced they are."""
    labeled = features.labeled(review_records(spark, root).select("overall"))
    indexed = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(labeled).transform(labeled)
    total = reports.row_count(labeled).scalar()
    return prepare.label_mapping(indexed).join(prepare.class_distribution(indexed), "label").select(
        "label", "label_index", F.col("count").alias("reviews"), (F.col("count") / total).alias("share"))


CLASS_OVERVIEW_SQL = """
WITH l AS (SELECT CASE WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
                       WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label
           FROM review_records WHERE overall IS NOT NULL)
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index, count(*) AS reviews,
       count(*) / sum(count(*)) OVER () AS share
FROM l GROUP BY label
"""


def class_samples(spark: SparkSession, root: str, per_class: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``per_class`` reviews of each class with body and summary, drawn at random, to read before training."""
    labeled = features.labeled(prepare.fill_missing_text(review_records(spark, root)))
    rows = prepare.training_columns(labeled, ["record_seq", "label", "overall", "reviewText", "summary"])
    return prepare.union_all(*(sampling.shuffle_rows(prepare.class_slice(rows, label), seed, ["record_seq"]).limit(per_class)
                               for label in (POSITIVE, NEUTRAL, NEGATIVE)))
