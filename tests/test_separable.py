"""Every classifier learns a corpus whose words give the label away."""

import math
import os
import random
import tempfile

import pytest
from pyspark.ml.feature import HashingTF

from sentiflow.plans import training
from sentiflow.schema import LEMMAS, LEXICON, REVIEW_RECORDS, STOP_WORDS


@pytest.fixture(scope="module")
def separable_root(spark):
    # Made-up reviews: each class has its own vocabulary, sizes 60/25/15 percent.
    rng = random.Random(7)
    vocab = {5.0: ["bright", "warm", "crisp", "sweet"], 3.0: ["plain", "fair", "middling", "okay"],
             1.0: ["broken", "harsh", "dull", "noisy"]}
    rows = []
    for i in range(600):
        rating = 5.0 if i % 20 < 12 else (3.0 if i % 20 < 17 else 1.0)
        words = [rng.choice(vocab[rating]) for _ in range(12)]
        rows.append((i, f"R{i}", f"P{i % 7}", None, "[0, 0]", " ".join(words), rating, "", 1400000000 + i, None))
    root = tempfile.mkdtemp(prefix="separable-", dir="/tmp")
    spark.createDataFrame(rows, REVIEW_RECORDS).write.parquet(os.path.join(root, "review_records.parquet"))
    spark.createDataFrame([("the",)], STOP_WORDS).write.parquet(os.path.join(root, "stop_words.parquet"))
    spark.createDataFrame([("brighter", "bright")], LEMMAS).write.parquet(os.path.join(root, "lemmas.parquet"))
    spark.createDataFrame([("warm", 0.5, 1.0)], LEXICON).write.parquet(os.path.join(root, "lexicon.parquet"))
    return root


def test_every_model_learns(spark, separable_root):
    board = {r.model: r for r in training.compare_classifiers(spark, separable_root).collect()}
    assert set(board) == {"logistic", "decision_tree", "random_forest", "naive_bayes", "knn"}
    for name, row in board.items():
        assert row.error is None, (name, row.error)
        assert row.f1 > 0.9, (name, row.f1)
    assert [r.model for r in sorted(board.values(), key=lambda r: r.rank)][0] == \
        max(board.values(), key=lambda r: (r.f1, -ord(r.model[0]))).model


def test_deployed_model_learns(spark, separable_root):
    result = {r.split: r for r in training.train_sentiment_model(spark, separable_root).collect()}
    assert sum(r.reviews for r in result.values()) == 600
    assert result["test"].accuracy > 0.9 and result["validation"].weighted_f1 > 0.9


@pytest.mark.parametrize("job", [training.fit_logistic_sentiment, training.fit_random_forest_sentiment, training.fit_linear_svc_sentiment,
                                 training.fit_gbt_sentiment], ids=lambda job: job.__name__)
def test_each_fitted_model_names_the_right_class(spark, separable_root, job):
    rows = job(spark, separable_root).collect()
    assert len(rows) == training.training_run(spark, separable_root).split_rows("test").count() > 30
    assert sum(r.prediction == r.label for r in rows) > 0.9 * len(rows)


def test_naive_bayes_parameters_follow_the_classes(spark, separable_root):
    rows = training.fit_naive_bayes_sentiment(spark, separable_root).collect()
    priors = {r.label: r.prior_log for r in rows}
    assert priors == {label: pytest.approx(math.log((n + 1) / 603)) for label, n in (("Positive", 360), ("Neutral", 150), ("Negative", 90))}
    bucket = HashingTF(numFeatures=5000).indexOf("harsh dull")
    weights = {r.label: r.log_weight for r in rows if r.bucket == bucket}
    assert max(weights, key=weights.get) == "Negative" and len(rows) == 3 * 5000
