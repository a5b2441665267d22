"""Jobs over the review topic and the review store: decode, quarantine, publish, load, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.schema import REVIEW_FIELDS
from sentiflow.session import run_folder
from sentiflow.sources import files, messages, store
from sentiflow.sources.tables import review_messages, review_records, review_store, table_path


def parse_review_messages(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed review rows of the topic's JSON values, one per distinct message."""
    return messages.parse_review_messages(review_messages(spark, root), strict)


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose value is null or not one JSON object, quarantined with a reason."""
    return messages.malformed_messages(review_messages(spark, root))


def publish_review_messages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every record of the review file as one JSON message, written as JSON Lines."""
    values = messages.encode_reviews(review_records(spark, root))
    target = path or run_folder(spark, "review-topic")
    messages.publish(values, target)
    return spark.read.text(target)


def import_reviews(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Make the CSV or JSON Lines reviews at ``path`` the raw review table of folder ``root``, which must not have one.

    Every review gets a number of its own; broken entries go to ``rejected_entries.parquet``.
    """
    read = files.import_reviews_csv if path.rstrip("/").endswith("csv") else files.import_reviews_json
    found = read(spark, path)
    found.rows.withColumn("record_seq", F.monotonically_increasing_id()).select("record_seq", *REVIEW_FIELDS).write.parquet(
        table_path(root, "review_records"))
    found.rejects.write.parquet(table_path(root, "rejected_entries"))
    return review_records(spark, root)


def bulk_load_reviews(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Load the review file into a store that already holds the stored reviews; returns the rows added."""
    target = store_path or run_folder(spark, "review-store")
    store.write_batch(store.seed_from_table(review_store(spark, root)), target, "seed")
    added = store.bulk_load(review_records(spark, root), spark, target, "load-000001")
    return added.select("record_seq", *REVIEW_FIELDS, "predicted_sentiment", "polarity")


_NUMBER_SQL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT ON (msg_partition, msg_offset) * FROM review_messages
"""

PARSED_MESSAGES_SQL = f"""
WITH m AS ({_DISTINCT_MESSAGES_SQL}),
g AS (SELECT * FROM m WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT')
SELECT msg_partition, msg_offset, msg_time,
       json_extract_string(value, '$.reviewerID') AS reviewerID,
       json_extract_string(value, '$.asin') AS asin,
       json_extract_string(value, '$.reviewerName') AS reviewerName,
       CASE WHEN json_type(value, '$.helpful') = 'VARCHAR' THEN json_extract_string(value, '$.helpful')
            WHEN json_type(value, '$.helpful') = 'NULL' THEN NULL
            ELSE CAST(json_extract(value, '$.helpful') AS VARCHAR) END AS helpful,
       json_extract_string(value, '$.reviewText') AS reviewText,
       CASE WHEN json_type(value, '$.overall') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                 AND regexp_full_match(trim(json_extract_string(value, '$.overall')), '{_NUMBER_SQL}')
            THEN TRY_CAST(trim(json_extract_string(value, '$.overall')) AS DOUBLE) END AS overall,
       json_extract_string(value, '$.summary') AS summary,
       CASE WHEN json_type(value, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(value, '$.unixReviewTime') AS BIGINT) END AS unixReviewTime,
       json_extract_string(value, '$.reviewTime') AS reviewTime
FROM g
"""

PARSE_REVIEW_MESSAGES_SQL = PARSED_MESSAGES_SQL

MALFORMED_MESSAGES_SQL = f"""
WITH m AS ({_DISTINCT_MESSAGES_SQL})
SELECT msg_partition, msg_offset, msg_time, msg_key, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_json_object' END AS reason
FROM m WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
"""

BULK_LOAD_REVIEWS_SQL = """
SELECT DISTINCT ON (record_seq) record_seq, reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
       unixReviewTime, reviewTime, CAST(NULL AS VARCHAR) AS predicted_sentiment, CAST(NULL AS DOUBLE) AS polarity
FROM review_records
"""

INGEST_REVIEW_STREAM_SQL = f"""
SELECT msg_partition, msg_offset, reviewerID, asin, reviewText, overall, unixReviewTime,
       CAST(NULL AS VARCHAR) AS predicted_sentiment, CAST(NULL AS DOUBLE) AS polarity
FROM ({PARSED_MESSAGES_SQL}) p
"""
