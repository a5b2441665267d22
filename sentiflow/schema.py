"""Explicit schemas of the review data.

Reading with a declared schema (never inferring one) keeps types stable
across files and makes column pruning and filter push-down reach the scan.
"""

from pyspark.sql import types as T

# The nine fields every review carries, in file order.
REVIEW_FIELDS = [
    "reviewerID", "asin", "reviewerName", "helpful", "reviewText",
    "overall", "summary", "unixReviewTime", "reviewTime",
]

REVIEW_FIELD_TYPES = [
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
]

REVIEW = T.StructType(REVIEW_FIELD_TYPES)

REVIEW_RECORDS = T.StructType([T.StructField("record_seq", T.LongType())] + REVIEW_FIELD_TYPES)

REVIEW_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

REVIEW_STORE = T.StructType(
    [T.StructField("_id", T.StringType()), T.StructField("ingest_seq", T.LongType())]
    + REVIEW_FIELD_TYPES
    + [
        T.StructField("predicted_sentiment", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ])

LEMMAS = T.StructType([T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])

SPELL_WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("list_name", T.StringType())])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TABLE_SCHEMAS = {
    "review_records": REVIEW_RECORDS,
    "review_messages": REVIEW_MESSAGES,
    "review_store": REVIEW_STORE,
    "lemmas": LEMMAS,
    "lexicon": LEXICON,
    "spell_words": SPELL_WORDS,
    "stop_words": STOP_WORDS,
}
