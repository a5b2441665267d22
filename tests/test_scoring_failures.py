"""Scores survive failures: of one message, of the scorer, and of a write between two steps."""

import pytest
from pyspark.sql import functions as F

from sentiflow.sources import store
from sentiflow.streaming import ingest


def message_rows(spark, n=6):
    return spark.createDataFrame([(0, k, f"text {k}") for k in range(n)], "msg_partition int, msg_offset bigint, reviewText string")


def test_only_the_failing_message_is_left_out(spark):
    saved = []

    def save(part, name):
        offsets = [r.msg_offset for r in part.collect()]
        if 3 in offsets:
            raise ValueError("made-up failure")
        saved.extend(offsets)

    ingest.score_parts(message_rows(spark), save)
    assert sorted(saved) == [0, 1, 2, 4, 5]


def test_a_broken_scorer_is_raised(spark):
    def save(part, name):
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError):
        ingest.score_parts(message_rows(spark), save)


def test_a_raw_rewrite_keeps_earlier_scores(spark, tmp_path):
    path = str(tmp_path / "store")
    scored = message_rows(spark).withColumns({"predicted_sentiment": F.lit("positive"), "polarity": F.lit(0.5)})
    store.upsert_scores(scored, path, "first", 1)
    raw = message_rows(spark).withColumn("review_id", store.store_id("msg_partition", "msg_offset"))
    store.write_batch(raw.withColumn("version", F.lit(9)), path, "second-raw")
    rows = store.read_store(spark, path).collect()
    assert len(rows) == 6 and {r.predicted_sentiment for r in rows} == {"positive"}
