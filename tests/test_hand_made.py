"""Jobs on a small made-up table set, with every expected row written by hand."""

import math
from datetime import datetime, timezone

import pytest

from sentiflow.plans import dashboard, review_text, term_features
from tests.tables import write_tables


def stored(k, asin, sentiment, polarity=None, **fields):
    return {"_id": f"s{k}", "ingest_seq": k, "asin": asin, "predicted_sentiment": sentiment, "polarity": polarity, **fields}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    records = [
        {"record_seq": 1, "reviewerID": "R1", "reviewText": "Waste, money! the ", "summary": "Not good"},
        {"record_seq": 2, "reviewerID": "R2", "reviewText": "The the", "summary": None},
        {"record_seq": 3, "reviewerID": "R3", "reviewText": None, "summary": None},
        {"record_seq": 4, "reviewerID": "R4", "reviewText": "strings soundd 42 soundd", "summary": ""},
        {"record_seq": 5, "reviewerID": "R5", "reviewText": "", "summary": "strings"}]
    store = [stored(5, "B", "positive", 0.5), stored(1, "B", "negative", -1.0), stored(2, None, "positive"), stored(3, None, "Positive"),
             stored(4, "", "neutral", 0.25), stored(6, "", None), stored(7, "A", "negative", unixReviewTime=1_700_000_000),
             stored(8, "A", "unknown", 0.0, unixReviewTime=1, timestamp=datetime(2026, 3, 1, 4, 5, 6, 70, timezone.utc)),
             stored(9, "b", "negative"), stored(10, "B", "positive", 0.2)]
    return write_tables(spark, tmp_path_factory.mktemp("tables"), review_records=records, review_store=store,
                        stop_words=[{"word": "the"}], lemmas=[{"form": "strings", "lemma": "string"}],
                        lexicon=[{"word": "good", "score": 0.5, "intensity": 1.0}, {"word": "waste", "score": -0.5, "intensity": 1.0}],
                        spell_words=[{"word": "strings", "list_name": "domain"}, {"word": "money", "list_name": "dictionary"}])


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_reviews_of_the_top_products(spark, folder):
    # "B" has three reviews; null, "" and "A" have two each, of which null and "" come first.
    assert rows(dashboard.reviews_of_top_products(spark, folder)) == rows_of([
        ("s5", "B", "positive"), ("s1", "B", "negative"), ("s10", "B", "positive"), ("s2", None, "positive"), ("s3", None, "Positive"),
        ("s4", "", "neutral"), ("s6", "", None)])


def rows_of(expected):
    return sorted(expected, key=str)


def test_scores_of_the_top_products(spark, folder):
    found = {r["rank"]: tuple(r)[1:] for r in dashboard.product_sentiment_scores(spark, folder).collect()}
    assert found.keys() == {1, 2, 3} and found[1][:2] == ("B", 3) and found[1][2:] == pytest.approx((1 / 3, -0.1))
    assert found[2] == (None, 2, 0.5, None) and found[3] == ("", 2, 0.0, 0.25)


def test_first_stored_reviews(spark, folder):
    assert [r._id for r in dashboard.store_preview(spark, folder).orderBy("ingest_seq").collect()] == ["s1", "s2", "s3"]


def test_exported_times(spark, folder):
    found = {r._id: r.timestamp for r in dashboard.export_reviews(spark, folder).collect()}
    assert len(found) == 10 and found["s1"] is None
    assert (found["s7"], found["s8"]) == ("2023-11-14T22:13:20+00:00", "2026-03-01T04:05:06.000070")


def test_training_tokens_are_counted(spark, folder):
    assert rows(review_text.review_text_stats(spark, folder)) == [(1, 26, 5, 4, 4), (2, 7, 2, 1, 0), (3, 7, 1, 1, 1), (4, 24, 4, 3, 3), (5, 7, 1, 1, 1)]
    assert rows(review_text.empty_lemma_reviews(spark, folder)) == [(2, "R2", "The the")]
    assert rows(review_text.lemma_coverage(spark, folder)) == [(5, 5, 4)]


def test_misspelled_words(spark, folder):
    found = {r.record_seq: (r.misspelled, r.n_misspelled) for r in review_text.misspelled_tokens(spark, folder).collect()}
    assert found == {1: (["waste"], 1), 2: ([], 0), 3: ([], 0), 4: (["soundd"], 1), 5: ([], 0)}


def test_frequent_terms_are_ranked(spark, folder):
    found = rows(term_features.frequent_terms(spark, folder, min_df=1, vocab_size=3))
    assert found == [("good", 1, 2), ("missing", 1, 3), ("string", 2, 1)]


def test_terms_fall_into_known_buckets(spark, folder):
    # Training text 1 is "waste money not good" once cleaned: "the " and "Not" stand together as "the Not".
    counts = rows(term_features.hashed_bigram_counts(spark, folder))
    assert {(1, 1888, 1.0), (1, 4426, 1.0)} <= set(counts) and {row[0] for row in counts} == {1, 4}
    idf = {r.bucket: (r.doc_freq, r.idf) for r in term_features.idf_weights(spark, folder).collect()}
    assert len(idf) == 5000 and idf[1888] == (1, pytest.approx(math.log(6 / 2))) and idf[1018] == (0, pytest.approx(math.log(6)))
    weights = {(r.record_seq, r.bucket): r.weight for r in term_features.bigram_tfidf(spark, folder).collect()}
    assert weights.keys() == {row[:2] for row in counts} and weights[1, 1888] == pytest.approx(math.log(3))
    assert sum(r["count"] for r in term_features.hashed_unigram_counts(spark, folder).collect()) == 4 + 1 + 3 + 1


def test_features_of_a_review_in_one_vector(spark, folder):
    found = {r.record_seq: r.features for r in term_features.assembled_features(spark, folder).collect()}
    assert {vector.size for vector in found.values()} == {15_003}
    # Polarity, length and words are the last three: "waste" (-0.5) and "not good" (0.5 x -0.5).
    assert found[1].toArray()[-3:].tolist() == [-0.375, 26.0, 5.0] and found[2].toArray()[:-3].sum() == 0
    assert found[1][10_000 + 1888] == pytest.approx(math.log(3))
