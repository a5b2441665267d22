"""Write-type training jobs: sample, training-set JSON, test-split CSV, and grid search."""

import glob
import json
import math
import os
import tempfile

from sentiflow.operators import features
from sentiflow.plans import training
from sentiflow.sources.tables import review_records


def test_unlabeled_sample(spark, mid_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="sample-", dir="/tmp"), "out")
    sample = training.unlabeled_sample(spark, mid_dir, path=target)
    n = review_records(spark, mid_dir).count()
    rows = sample.collect()
    assert "overall" not in sample.columns
    assert abs(len(rows) - 0.1 * n) <= 3 * math.sqrt(0.1 * n) + 3
    assert len({r.record_seq for r in rows}) == len(rows)
    again = {r.record_seq for r in training.unlabeled_sample(
        spark, mid_dir, path=os.path.join(tempfile.mkdtemp(prefix="sample-", dir="/tmp"), "out")).collect()}
    assert again == {r.record_seq for r in rows}
    assert glob.glob(os.path.join(target, "part-*.json"))


def test_training_set_and_test_csv(spark, small_dir):
    base = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    kept = training.export_training_set(spark, small_dir, path=os.path.join(base, "train"), single_file=True)
    assert len(glob.glob(os.path.join(base, "train", "part-*.json"))) == 1
    kept_rows = {r.record_seq: (r.label, r.split) for r in kept.collect()}
    assert {s for _, s in kept_rows.values()} <= {"train", "validation"}
    test = training.export_test_split_csv(spark, small_dir, path=os.path.join(base, "test"))
    test_rows = test.collect()
    assert not set(kept_rows) & {r.record_seq for r in test_rows}
    labeled = features.labeled(review_records(spark, small_dir)).count()
    assert len(kept_rows) + len(test_rows) == labeled
    with open(glob.glob(os.path.join(base, "test", "part-*.csv"))[0]) as fh:
        assert fh.readline().strip() == "record_seq,label,features"
    for r in test_rows:
        vec = json.loads(r.features)
        assert vec["size"] == 5000 and len(vec["indices"]) == len(vec["values"])


def test_grid_search(spark, small_dir):
    grid = training.tune_logistic_cv(spark, small_dir, folds=3, reg_params=(0.01, 0.1), max_iters=(10,))
    rows = grid.collect()
    assert len(rows) == 2 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.cv_f1 == max(r.cv_f1 for r in rows) and 0.0 <= best.validation_f1 <= 1.0
