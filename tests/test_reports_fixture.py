"""Dashboard operators on a twelve-row store written for these tests."""

import pytest

from sentiflow.operators import reports

# A made-up store: hot and empty products, a title-case class, an unscored row and edge times.
ROWS = [
    (1, "C", "positive", 1700000000), (2, "A", "positive", 1699999999), (3, "A", "negative", 1700086400),
    (4, "C", "neutral", 1700086401), (5, "A", "unknown", 1700040000), (6, "B", "Positive", 1700040000),
    (7, None, "negative", 1700040000), (8, None, None, None), (9, "", "positive", 1700040000),
    (10, "B", "neutral", 1600000000), (11, "A", "positive", 1700040000), (12, None, "positive", 1700040000),
]


@pytest.fixture(scope="module")
def store(spark):
    data = [(f"id{s:02d}", s, a, p, t, f"text {s}", f"R{s}", 0.1 * s) for s, a, p, t in ROWS]
    return spark.createDataFrame(data, "_id string, ingest_seq long, asin string, predicted_sentiment string, "
                                       "unixReviewTime long, reviewText string, reviewerID string, polarity double")


def test_distribution(store):
    got = {r.predicted_sentiment: r.reviews for r in reports.sentiment_distribution(store).collect()}
    assert got == {"positive": 5, "negative": 2, "neutral": 2, "unknown": 1, "Positive": 1, None: 1}


def test_counts(store):
    got = {r.mode: (r.total, r.positive, r.negative, r.neutral) for r in reports.sentiment_counts(store).collect()}
    assert got == {"exact": (12, 5, 2, 2), "ignore_case": (12, 6, 2, 2)}


def test_counts_of_empty_store(store):
    got = [tuple(r) for r in reports.sentiment_counts(store.limit(0)).collect()]
    assert got == [("exact", 0, 0, 0, 0), ("ignore_case", 0, 0, 0, 0)]


def test_top_products(store):
    assert [(r.asin, r.total_reviews) for r in reports.top_products(store).orderBy("rank").collect()] == \
        [("A", 4), (None, 3), ("B", 2)]
    assert [(r.asin, r.reviews) for r in reports.top_products_live(store).orderBy("rank").collect()][:3] == \
        [("A", 4), ("C", 2), ("B", 2)]


def test_recent_and_details(store):
    recent = {r.asin: (r.total_reviews, r.positive, r.negative, r.neutral)
              for r in reports.recent_product_sentiment(store, 1700086400).collect()}
    assert recent == {"A": (3, 1, 1, 0), None: (2, 1, 1, 0), "": (1, 1, 0, 0), "B": (1, 0, 0, 0), "C": (1, 1, 0, 0)}
    details = {r.asin: (r.total_reviews, r.positive, r.negative, r.neutral, r.positive_pct, r.negative_pct,
                        r.neutral_pct) for r in reports.top_product_details(store).collect()}
    assert details == {"A": (4, 2, 1, 0, 50.0, 25.0, 0.0), None: (3, 1, 1, 0, 33.3, 33.3, 0.0),
                       "B": (2, 0, 0, 1, 0.0, 0.0, 50.0)}


def test_paging(store):
    assert [r.ingest_seq for r in reports.page(store, 2).orderBy("position").collect()] == [11, 12]
    assert reports.page(store, 3).count() == 0
    info = reports.page_info(store, 1).first()
    assert (info.total_pages, info.nearby_pages) == (2, [1, 2])
    with pytest.raises(ValueError):
        reports.page(store, 0)


def test_deep_pages_use_positions(store, monkeypatch):
    monkeypatch.setattr(reports, "TOP_K_PAGE_LIMIT", 0)
    assert [r.ingest_seq for r in reports.page(store, 2).orderBy("position").collect()] == [11, 12]
    assert [r.position for r in reports.page(store, 1).orderBy("position").collect()] == list(range(1, 11))


def test_positions_match_row_order(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "ingest_seq").repartition(5)
    got = {r.ingest_seq: r.pos for r in reports.arrival_positions(df).collect()}
    assert got == {seq: i for i, seq in enumerate(range(0, 5000, 7))}


def test_feed(store):
    first = reports.review_feed(store, 0).collect()
    assert [(r.slot, r.reviewerID) for r in first] == [(1, "R1")]
    at_11 = {r.slot: r.reviewerID for r in reports.review_feed(store, 11).collect()}
    assert at_11[1] == "R12" and len(at_11) == 10
    wrapped = {r.slot: r for r in reports.review_feed(store, 12).collect()}
    assert wrapped[1].reviewerID == "R1"
    assert wrapped[1].text == "text 1..."
    assert (wrapped[5].asin, wrapped[5].sentiment) == ("N/A", "positive")
    assert (wrapped[6].asin, wrapped[6].sentiment) == ("N/A", "neutral")
    assert reports.review_feed(store.limit(0), 3).count() == 0


def test_sort_page(store):
    rows = reports.sort_page(reports.page(store, 1).drop("position"), "asin").orderBy("position").collect()
    assert [r.ingest_seq for r in rows] == [7, 8, 9, 2, 3, 5, 6, 10, 1, 4]
    by_polarity = reports.sort_page(reports.page(store, 1).drop("position"), "polarity").orderBy("position")
    assert [r.ingest_seq for r in by_polarity.collect()] == list(range(1, 11))


def test_positions_with_several_order_columns(spark):
    from pyspark.sql import functions as F
    # One label holds most rows, as a hot class would.
    df = spark.range(3000).select(F.when(F.col("id") % 10 < 8, "P").otherwise("N").alias("label"),
                                  (F.col("id") * 7919 % 3001).alias("u")).repartition(6)
    got = sorted((r.pos, r.label, r.u) for r in reports.arrival_positions(df, ["label", "u"]).collect())
    want = sorted((r.label, r.u) for r in df.collect())
    assert [p for p, _, _ in got] == list(range(3000))
    assert [(lab, u) for _, lab, u in got] == want


def test_positions_hold_when_many_partitions_remain(spark, monkeypatch):
    """Wide rows keep several partitions of uneven size; no row is lost and deep pages equal shallow ones."""
    from pyspark.sql import functions as F
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        df = spark.range(20_000).select((F.col("id") * 3).alias("ingest_seq"), F.repeat(F.lit("x"), 200).alias("reviewText")).repartition(7)
        got = sorted((r.pos, r.ingest_seq) for r in reports.arrival_positions(df).select("pos", "ingest_seq").collect())
        assert got == [(k, 3 * k) for k in range(20_000)]
        for n in (1000, 1001):
            rows = reports.page(df, n).orderBy("position").collect()
            assert [(r.position, r.ingest_seq) for r in rows] == [(k + 1, 3 * (10 * (n - 1) + k)) for k in range(10)]
    finally:
        spark.conf.set(setting, before)
