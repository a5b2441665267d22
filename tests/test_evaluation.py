"""Jobs that predict reviews a model never saw, on invented reviews whose words tell their rating."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest

from sentiflow.operators import models
from sentiflow.plans import evaluation, training
from tests.tables import labeled_reviews, review_key, write_tables


@pytest.fixture(scope="module")
def reviews():
    rows = labeled_reviews(300)
    # One praised product with a single star: its rating contradicts its text.
    rows.append({**rows[0], "record_seq": 9001, "reviewerID": "slip", "overall": 1.0})
    return rows + [{"record_seq": 9002, "overall": None, "reviewText": "lovely sound"}, {"record_seq": 9003, "overall": 5.0}]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, reviews):
    return write_tables(spark, tmp_path_factory.mktemp("evaluation"), review_records=reviews)


def test_every_labeled_review_is_predicted_once_by_a_model_that_never_saw_it(spark, folder, reviews):
    found = {r.record_seq: r for r in evaluation.suspect_labels(spark, folder).collect()}
    assert set(found) == {r["record_seq"] for r in reviews if r["overall"] is not None}
    folds = defaultdict(set)
    for row in reviews:
        if row["overall"] is not None:
            folds[review_key({f: row.get(f) for f in evaluation.sampling.REVIEW_FIELDS})].add(found[row["record_seq"]].fold)
    assert all(len(own) == 1 for own in folds.values()) and set().union(*folds.values()) == {1, 2, 3, 4, 5}
    assert [seq for seq, r in found.items() if r.suspect and seq != 9003] == [9001]
    assert all(r.suspect == (r.prediction != r.label) and (r.label_probability <= 0.5 or not r.suspect) for r in found.values())


def test_months_are_measured_by_a_model_of_the_time_before(spark, folder, reviews):
    cutoff = datetime(2013, 8, 1, tzinfo=timezone.utc)
    months = defaultdict(list)
    for row in reviews:
        if row["overall"] is not None and (row.get("unixReviewTime") or 0) >= cutoff.timestamp():
            months[datetime.fromtimestamp(row["unixReviewTime"], timezone.utc).date().replace(day=1)].append(row["overall"])
    found = {r.month: r for r in evaluation.accuracy_over_time(spark, folder, cutoff).collect()}
    assert {month: r.reviews for month, r in found.items()} == {month: len(stars) for month, stars in months.items()}
    for month, stars in months.items():
        assert found[month].baseline_accuracy == pytest.approx(sum(s > 3 for s in stars) / len(stars))
        assert found[month].accuracy == pytest.approx(1.0)
    with pytest.raises(ValueError):
        evaluation.accuracy_over_time(spark, folder, datetime(2000, 1, 1, tzinfo=timezone.utc))


def test_a_new_model_is_deployed_only_if_it_does_better(spark, tmp_path):
    old, new = labeled_reviews(200), labeled_reviews(200, first=1000)
    for row in new:  # What the words mean has changed since.
        row.update(unixReviewTime=1_390_000_000, overall={5.0: 1.0, 1.0: 5.0}.get(row["overall"], 3.0))
    changed = write_tables(spark, tmp_path / "changed", review_records=old + new)
    same = write_tables(spark, tmp_path / "same", review_records=old + [{**row, "unixReviewTime": 1_390_000_000} for row in labeled_reviews(200, first=1000)])
    cutoff = datetime(2014, 1, 1, tzinfo=timezone.utc)
    for folder, winner in ((changed, "candidate"), (same, "current")):
        registry = str(tmp_path / f"registry-{winner}")
        found = {r.model: r for r in evaluation.retrain_and_promote(spark, folder, cutoff, registry).collect()}
        assert [name for name, r in found.items() if r.deployed] == [winner]
        assert found["current"].test_reviews == found["candidate"].test_reviews > 0
        assert found["current"].training_reviews < found["candidate"].training_reviews
        assert f"{winner}-model" in models.deployed(spark, registry)
        texts = spark.createDataFrame([("lovely sound great value",)], "text string")
        assert models.load_model(models.deployed(spark, registry)).transform(texts).first().predicted_label in ("Positive", "Negative")


def test_balancing_before_the_split_leaks_copies(spark, folder):
    found = {(r.features, r.balancing): r for r in evaluation.compare_training_recipes(spark, folder).collect()}
    assert len(found) == 4
    for name in ("bigrams", "unigrams"):
        assert found[name, "after_split"].leaked_share == 0 < found[name, "before_split"].leaked_share <= 1
    for recipe in ("after_split", "before_split"):
        assert len({(found[name, recipe].validation_rows, found[name, recipe].leaked_share) for name in ("bigrams", "unigrams")}) == 1


def test_a_changed_table_changes_the_model(spark, tmp_path):
    folder = write_tables(spark, tmp_path, review_records=labeled_reviews(60))
    before = training.train_sentiment_model(spark, folder).groupBy().sum("reviews").first()[0]
    run = training.training_run(spark, folder)
    assert training.training_run(spark, folder) is run
    write_tables(spark, tmp_path, review_records=labeled_reviews(90))
    assert before == 66 and training.train_sentiment_model(spark, folder).groupBy().sum("reviews").first()[0] == 99
    assert training.export_training_set(spark, folder).count() + training.export_test_split_csv(spark, folder).count() == 99
