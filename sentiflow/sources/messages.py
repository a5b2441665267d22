"""The review topic: JSON message values decoded with a fixed schema, and their encoding.

A message is identified by (partition, offset); redeliveries are exact
copies and count once.  Decoding never infers a schema and never fails the
read: values that are not one JSON object go to a reject frame instead
(``strict=True`` raises on the first one instead).

Every field is first read as text, so a field of an unexpected JSON type
only yields a null value and never makes the whole message look malformed;
the epoch field is read a second time as a JSON integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.schema import REVIEW_FIELDS

MESSAGE_KEY = ["msg_partition", "msg_offset"]

_TEXT_FIELDS = ", ".join(f"`{f}` string" for f in REVIEW_FIELDS) + ", `_corrupt` string"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A JSON number's text, or a string holding a plain decimal number such as "4.0".
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _doc(value: Column) -> Column:
    return F.from_json(value, _TEXT_FIELDS, _JSON_OPTIONS)


def _stands_alone(value: Column) -> Column:
    """True when nothing follows the first JSON value: it is the only item of a list and fits in an object."""
    items = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", _JSON_OPTIONS)
    inner = F.from_json(F.concat(F.lit('{"w":'), value, F.lit("}")), "`w` map<string, string>, `_corrupt` string", _JSON_OPTIONS)
    return F.coalesce((F.size(items) == 1) & inner["w"].isNotNull() & inner["_corrupt"].isNull(), F.lit(False))


def is_json_object(value: str = "value") -> Column:
    """True when the value decodes as exactly one JSON object, with nothing after it."""
    doc = _doc(F.col(value))
    return F.col(value).isNotNull() & doc.isNotNull() & doc["_corrupt"].isNull() & _stands_alone(F.col(value))


def reject_reason(value: str = "value") -> Column:
    """``null_value``, ``not_json_object``, or null for a good message."""
    return (F.when(F.col(value).isNull(), F.lit("null_value"))
            .when(~is_json_object(value), F.lit("not_json_object")))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (partition, offset); redelivered copies are dropped."""
    return df.dropDuplicates(MESSAGE_KEY)


def decode_reviews(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed review rows of the messages whose value is one JSON object.

    Text fields keep case, whitespace and Unicode (escapes decoded);
    ``helpful`` keeps the field's JSON text; ``overall`` is a JSON number or a
    numeric string as a double; ``unixReviewTime`` only a JSON integer.
    """
    keep = keep if keep is not None else ["msg_partition", "msg_offset", "msg_time"]
    doc = df.select(*keep, _doc(F.col(value)).alias("_d"),
                    F.from_json(F.col(value), "`unixReviewTime` bigint", _JSON_OPTIONS).alias("_t"),
                    (F.col(value).isNotNull() & _stands_alone(F.col(value))).alias("_alone"))
    good = doc.filter(F.col("_alone") & F.col("_d").isNotNull() & F.col("_d._corrupt").isNull())
    overall = F.col("_d.overall")
    return good.select(
        *keep,
        *[F.col("_d." + f).alias(f) for f in ("reviewerID", "asin", "reviewerName", "helpful", "reviewText")],
        F.when(F.trim(overall).rlike(NUMBER), F.trim(overall).try_cast("double")).alias("overall"),
        F.col("_d.summary").alias("summary"),
        F.col("_t.unixReviewTime").alias("unixReviewTime"),
        F.col("_d.reviewTime").alias("reviewTime"),
    )


def parse_review_messages(df: DataFrame, strict: bool = False) -> DataFrame:
    """Decoded reviews of the distinct messages; ``strict`` fails on any malformed value."""
    messages = distinct_messages(df)
    if strict:
        bad = messages.filter(reject_reason().isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"malformed message at partition {bad[0]['msg_partition']}, "
                             f"offset {bad[0]['msg_offset']}")
    return decode_reviews(messages)


def malformed_messages(df: DataFrame) -> DataFrame:
    """The distinct messages whose value is null or not one JSON object, with the reason."""
    messages = distinct_messages(df)
    return (messages.withColumn("reason", reject_reason())
            .filter(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_time", "msg_key", "value", "reason"))


def encode_reviews(df: DataFrame, fields: list[str] = REVIEW_FIELDS) -> DataFrame:
    """One JSON object per row holding the review fields; null fields are omitted."""
    return df.select(F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"))


def publish(df: DataFrame, sink: str, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Write encoded messages (a ``value`` column): a folder of JSON Lines, or a topic.

    ``fmt="kafka"`` writes to the topic named by ``sink`` (``options`` must
    name the bootstrap servers); ``fmt="text"`` appends JSON Lines files.
    """
    if fmt == "kafka":
        writer = df.select("value").write.format("kafka").option("topic", sink)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    else:
        df.select("value").write.mode("append").text(sink)


def kafka_envelope(df: DataFrame) -> DataFrame:
    """Kafka source rows as (msg_offset, msg_partition, msg_time, msg_key, value)."""
    return df.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                     F.col("timestamp").alias("msg_time"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("value"))
