"""Plain texts and unscored reviews are scored by the saved model."""

import math

import pytest
from pyspark.ml import PipelineModel

from sentiflow.operators import features, models
from sentiflow.plans import scoring, training
from sentiflow.sources import store
from tests.tables import labeled_reviews, write_tables

LEXICON = [{"word": "lovely", "score": 0.5, "intensity": 1.0}, {"word": "poor", "score": -0.5, "intensity": 1.0}]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    bodies = ["lovely sound great value", "broken string poor sound", "", None, "lovely sound great value", "?"]
    stored = [{"_id": f"s{k}", "ingest_seq": k, "reviewText": body} for k, body in enumerate(bodies)]
    stored += [{"_id": "kept", "ingest_seq": 90, "reviewText": "lovely", "predicted_sentiment": "Negative", "polarity": None}]
    return write_tables(spark, tmp_path_factory.mktemp("scoring"), review_records=labeled_reviews(200), review_store=stored, lexicon=LEXICON)


def test_plain_texts_are_scored_as_reviews(spark, folder):
    texts = ["lovely sound great value", "broken string poor sound", "", None, "zzz", "!", "lovely sound great value"]
    found = [r for r in scoring.score_texts(spark, folder, texts).orderBy("id").collect()]
    assert [r.text for r in found] == texts
    assert [(r.predicted_sentiment, r.polarity) for r in found[:4]] == [("positive", 0.5), ("negative", -0.5), ("unknown", 0.0), (None, None)]
    assert found[2].prediction is found[3].probability is None
    assert found[4].probability == found[5].probability and found[0][2:] == found[6][2:]
    assert all(math.isclose(sum(r.probability), 1) and r.prediction == r.probability.index(max(r.probability)) for r in found if r.text)
    alone = scoring.score_texts(spark, folder, ["broken string poor sound"]).first()
    assert alone[2:] == found[1][2:]
    assert scoring.score_texts(spark, folder, []).collect() == []


def test_backfill_scores_what_is_open_and_goes_on_after_a_stop(spark, folder, tmp_path, monkeypatch):
    scores = str(tmp_path / "scores")
    add, calls = store.add_scores, []

    def failing(rows, path):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return add(rows, path)

    monkeypatch.setattr(store, "add_scores", failing)
    with pytest.raises(RuntimeError):
        scoring.backfill_scores(spark, folder, scores, parts=3)
    half = store.read_scores(spark, scores).count()
    assert 0 < half < 5
    second = scoring.backfill_scores(spark, folder, scores, parts=3).collect()
    assert sum(r.backfilled for r in second) == 5 - half
    result = {r._id: (r.predicted_sentiment, r.polarity) for r in second}
    assert result["s0"] == result["s4"] == ("positive", 0.5) and result["s1"] == ("negative", -0.5)
    assert result["s2"] == ("unknown", 0.0) and result["s3"] == (None, None) and result["kept"] == ("Negative", None)
    third = scoring.backfill_scores(spark, folder, scores, parts=3).collect()
    assert {r._id: (r.predicted_sentiment, r.polarity) for r in third} == result and not any(r.backfilled for r in third)


def test_phrases_explain_the_margin(spark, folder):
    model = models.load_model(training.saved_sentiment_model(spark, folder))
    text = "lovely sound lovely sound poor sound great value"
    reviews = spark.createDataFrame([("a", text), ("b", text), ("c", "word"), ("d", None), ("e", "")], "_id string, reviewText string")
    found = scoring.explained(reviews, model, k=9).collect()
    assert {r._id for r in found} == {"a", "b"}
    own = [r[1:] for r in found if r._id == "a"]
    assert sorted(own) == sorted(r[1:] for r in found if r._id == "b") and [r[1] for r in own] == list(range(1, len(own) + 1))

    def margin(bigrams, sentiment):
        counts = features.hash_terms(spark.createDataFrame([(bigrams,)], "bigrams array<string>"), "bigrams")
        row = PipelineModel(stages=model.stages[-3:]).transform(counts).first()
        logs = {name.lower(): math.log(p) for name, p in zip(model.stages[-1].getLabels(), row.probability)}
        return logs[sentiment] - sum(v for name, v in logs.items() if name != sentiment) / (len(logs) - 1)

    words = text.split()
    bigrams = [f"{a} {b}" for a, b in zip(words, words[1:])]
    effects = {}
    for phrase in set(bigrams):
        effects[phrase] = margin(bigrams, own[0][0]) - margin([b for b in bigrams if b != phrase], own[0][0])
    assert {r[2]: r[3] for r in own} == {phrase: bigrams.count(phrase) for phrase, effect in effects.items() if effect > 0}
    assert all(math.isclose(r[4], effects[r[2]], rel_tol=1e-6) for r in own)
    assert [r[4] for r in own] == sorted((r[4] for r in own), reverse=True)
