"""Alerts don't depend on how the stream is cut, and a restart repeats and loses none."""

import random
import tempfile
import time
from collections import defaultdict

import numpy as np

from sentiflow.plans import streams
from sentiflow.schema import REVIEW_STORE
from sentiflow.streaming import alerts, live


def by_hand(rows, watched=10, least=3):
    latest, expected = defaultdict(list), set()
    for _id, seq, asin, sentiment in sorted(rows, key=lambda row: row[1]):
        if asin and (sentiment or "").lower() in ("positive", "neutral", "negative"):
            seen = latest[asin]
            before = [s for s, bad in seen[-watched:] if bad]
            seen.append((seq, sentiment.lower() == "negative"))
            after = [s for s, bad in seen[-watched:] if bad]
            if len(before) < least <= len(after):
                expected.add((_id, asin, seq, after[0]))
    return expected


def test_the_same_alerts_however_the_stream_is_cut(spark):
    pick = random.Random(8)
    rows = [(f"id{k}", k, pick.choice(["A", "A", "B", "a", "", None]), pick.choice(["negative", "Negative", "positive", "POSITIVE", "neutral", "neutral", "unknown", None]))
            for k in range(900)]
    expected = by_hand(rows)
    assert len(expected) > 10
    for cuts in ([900], [1, 2, 300, 301, 900]):
        base = tempfile.mkdtemp(prefix="alerts-")
        for first, last in zip([0, *cuts], cuts):
            part = spark.createDataFrame(rows[first:last], "_id string, ingest_seq long, asin string, predicted_sentiment string").repartition(1)
            part.write.mode("append").parquet(f"{base}/store")
            if last in (300, 900):  # The query stops and starts again in between.
                time.sleep(1)
            stream = live.read_store_stream(spark, f"{base}/store", max_files_per_trigger=1)
            alerts.start_negative_alerts(stream, f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination()
        found = [tuple(row) for row in spark.read.parquet(f"{base}/out").collect()]
        assert set(found) == expected and len(found) == len(expected)


def test_the_fourth_review_raises_the_only_alert():
    raised, first = alerts.alerts_among(np.array([True, False, True, True, True]), 0, 10, 3)
    assert raised.tolist() == [3] and first.tolist() == [0]


def test_alerts_of_the_stored_reviews(spark, mid_dir):
    store = spark.read.schema(REVIEW_STORE).parquet(f"{mid_dir}/review_store.parquet")
    rows = [tuple(row) for row in store.select("_id", "ingest_seq", "asin", "predicted_sentiment").collect()]
    assert {tuple(row) for row in streams.stream_negative_alerts(spark, mid_dir).collect()} == by_hand(rows)
