"""Message decoding, quarantine, publishing round trip and the review store."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import reports
from sentiflow.plans import messaging
from sentiflow.schema import REVIEW_FIELDS, REVIEW_MESSAGES
from sentiflow.sources import messages, store
from sentiflow.sources.tables import stream_path
from sentiflow.streaming import ingest

# Made-up message values: well-formed, odd field types, and several kinds of broken JSON.
VALUES = [
    (0, '{"reviewerID": "R1", "asin": "P1", "helpful": [2, 3], "reviewText": "caf\\u00e9 \\ud83d\\ude42", '
        '"overall": 4.0, "unixReviewTime": 1400000000, "reviewTime": "05 13, 2014"}'),
    (1, '{"reviewerID": null, "overall": "3.5", "unixReviewTime": "1400000000", "vote": "2", "style": {"a": 1}}'),
    (2, '{"reviewText": "", "overall": "abc"}'),
    (3, '{"asin": "P2"'),
    (4, "{'asin': 'P2'}"),
    (5, ""),
    (6, "word"),
    (7, '[{"asin": "P3"}]'),
    (8, "null"),
    (9, None),
    (10, "{}"),
    (0, '{"reviewerID": "R1", "asin": "P1", "helpful": [2, 3], "reviewText": "caf\\u00e9 \\ud83d\\ude42", '
        '"overall": 4.0, "unixReviewTime": 1400000000, "reviewTime": "05 13, 2014"}'),
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(off, 0, None, None, v) for off, v in VALUES]
    return spark.createDataFrame(rows, REVIEW_MESSAGES)


def test_decode(topic):
    got = {r.msg_offset: r for r in messages.parse_review_messages(topic).collect()}
    assert sorted(got) == [0, 1, 2, 10]
    first = got[0]
    assert (first.reviewerID, first.reviewText, first.overall, first.unixReviewTime) == ("R1", "café 🙂", 4.0, 1400000000)
    assert first.helpful.replace(" ", "") == "[2,3]"
    assert (got[1].reviewerID, got[1].overall, got[1].unixReviewTime) == (None, 3.5, None)
    assert (got[2].reviewText, got[2].overall) == ("", None)


def test_quarantine(topic):
    got = {r.msg_offset: r.reason for r in messages.malformed_messages(topic).collect()}
    assert got == {3: "not_json_object", 4: "not_json_object", 5: "not_json_object", 6: "not_json_object",
                   7: "not_json_object", 8: "not_json_object", 9: "null_value"}
    with pytest.raises(ValueError):
        messages.parse_review_messages(topic, strict=True)


def test_publish_round_trip(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/review_records.parquet")
    published = messaging.publish_review_messages(spark, odd_dir)
    envelope = published.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                                F.lit(None).cast("timestamp").alias("msg_time"), "value")
    decoded = messages.decode_reviews(envelope).select(*REVIEW_FIELDS)
    original = records.select(*REVIEW_FIELDS)
    assert decoded.count() == original.count()
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_bulk_load_is_idempotent(spark, small_dir):
    target = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    records = spark.read.parquet(f"{small_dir}/review_records.parquet")
    added = store.bulk_load(records.union(records.limit(5)), spark, target, "load-1")
    assert added.count() == records.count()
    assert store.bulk_load(records, spark, target, "load-2").count() == 0
    ids = store.read_store(spark, target).select("review_id", "ingest_seq")
    assert ids.count() == records.count() == ids.select("review_id").distinct().count()


def scored_messages(spark, folder):
    """The topic's reviews with made-up scores."""
    return messaging.parse_review_messages(spark, folder).withColumns({
        "predicted_sentiment": F.when(F.col("reviewText").isNotNull(), "positive"), "polarity": F.when(F.col("reviewText").isNotNull(), 0.5)})


def test_upsert_retries_replace(spark, small_dir):
    target = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store.write_batch(store.seed_from_table(spark.read.parquet(f"{small_dir}/review_store.parquet")), target, "seed")
    seeded = store.read_store(spark, target).drop("batch").collect()
    scored = scored_messages(spark, small_dir)
    store.upsert_scores(scored.where("msg_offset % 3 > 0"), target, "b1", 1)
    before = {r.review_id: r.ingest_seq for r in store.read_store(spark, target).collect()}
    store.upsert_scores(scored.where("msg_offset % 3 > 0"), target, "b1", 1)
    store.upsert_scores(scored.where("msg_offset % 3 < 2"), target, "b2", 2)
    after = {r.review_id: r for r in store.read_store(spark, target).drop("batch").collect()}
    assert len(after) == len(seeded) + scored.count() == len({r.ingest_seq for r in after.values()})
    assert all(after[key].ingest_seq == number for key, number in before.items())
    assert all(after[r.review_id] == r for r in seeded)
    assert all((r.predicted_sentiment is None) == (r.reviewText is None) for r in after.values() if r.msg_offset is not None)


def test_every_way_into_the_store_continues_its_numbers(spark, small_dir):
    target = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store.write_batch(store.seed_from_table(spark.read.parquet(f"{small_dir}/review_store.parquet")), target, "seed")
    last = store.next_arrival(store.read_versions(spark, target)) - 1
    records = spark.read.parquet(f"{small_dir}/review_records.parquet")
    store.bulk_load(records, spark, target, "load-1")
    topic = ingest.read_topic(spark, stream_path(small_dir, "review_messages"))
    ingest.start_ingest(topic, target, tempfile.mkdtemp(), tempfile.mkdtemp(), available_now=True).awaitTermination()
    rows = store.read_store(spark, target).orderBy("ingest_seq").collect()
    new = [r for r in rows if r.ingest_seq > last]
    assert len({r.ingest_seq for r in rows}) == len(rows)
    assert [r.ingest_seq for r in new] == list(range(last + 1, last + 1 + len(new)))
    assert [r.record_seq for r in new[:records.count()]] == sorted(r.record_seq for r in records.collect())
    pages = [r.review_id for n in range(1, len(rows) // 100 + 2) for r in reports.page(store.read_store(spark, target), n, 100).collect()]
    assert sorted(pages) == sorted(r.review_id for r in rows)


def test_compaction_keeps_current_rows(spark, small_dir):
    target = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    store.upsert_scores(scored_messages(spark, small_dir), target, "b1", 1)
    compacted = store.compact_store(spark, target, tempfile.mkdtemp(prefix="compact-", dir="/tmp"))
    before = store.read_store(spark, target).drop("batch")
    after = store.read_versions(spark, compacted).drop("batch")
    assert after.count() == before.count()
    assert after.exceptAll(before).count() == 0


def test_text_after_the_object_is_malformed(spark, tmp_path):
    """Made-up values: only exactly one JSON object is a message."""
    from sentiflow.sources.files import import_reviews_json
    good = ['{"asin":"P1"}', ' {"asin":"P2","overall":"4.0","style":{"a":[1,2]}} ', '{}']
    bad = ['{"asin":"P1"} junk', '{"asin":"P1"}{"asin":"P2"}', '{"asin":"P1"},', '{"asin":"P1"},{"asin":"P2"}', '[{"asin":"P1"}]', 'word', '', '"text"', '7']
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r.value for r in df.filter(messages.is_json_object()).collect()] == good
    (tmp_path / "reviews.json").write_text("\n".join(good + bad))
    read = import_reviews_json(spark, str(tmp_path / "reviews.json")).rows
    assert read.count() == len(read.collect()) == 3
    assert [r.overall for r in read.collect() if r.asin == "P2"] == [4.0]
