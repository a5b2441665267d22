"""Trees on sparse rows against Spark's own, and what they keep of a row."""

import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from sentiflow.operators import models, trees
from sentiflow.operators.features import vector_entries


@pytest.fixture(scope="module")
def rows(spark):
    pick = random.Random(3)
    made = []
    for _ in range(300):
        terms = {pick.randrange(30): float(pick.randint(1, 3)) for _ in range(6)}
        label = float(0 if terms.get(3, 0) > 1 or 7 in terms else 1 + (pick.random() < 0.3 + 0.4 * (11 in terms)))
        made += [(len(made), label, Vectors.sparse(40, terms))] * pick.choice((1, 1, 3))
    made.append((len(made), 1.0, Vectors.sparse(40, {})))
    return spark.createDataFrame(made, ["name", "label_index", "tfidf"]).coalesce(2)


def test_a_tree_equals_that_of_spark(rows):
    ours = models.classifier("decision_tree").fit(rows).transform(rows)
    theirs = DecisionTreeClassifier(maxDepth=5, featuresCol="tfidf", labelCol="label_index").fit(rows).transform(rows)
    pairs = zip(*([(r.name, r.prediction, *r.probability) for r in x.orderBy("name").collect()] for x in (ours, theirs)))
    assert all(a == pytest.approx(b) for a, b in pairs)


def test_rows_keep_only_the_terms_that_they_have(rows):
    entries = rows.select(rows.label_index.alias("label"), vector_entries("tfidf").alias("entries"))
    placed = trees.in_slots(entries, trees.find_slots(entries)).collect()
    assert max(len(r.slots) for r in placed) <= 6
    assert sum(r.times for r in placed) == rows.count() > len(placed)


@pytest.mark.parametrize("name", ["random_forest", "gbt"])
def test_fitted_trees_are_saved_and_loaded(rows, tmp_path, name):
    model = models.classifier(name).fit(rows)
    before = [r.prediction for r in model.transform(rows).orderBy("name").collect()]
    model.save(str(tmp_path / name))
    again = trees.SparseTreesModel.load(str(tmp_path / name)).transform(rows).orderBy("name").collect()
    assert [r.prediction for r in again] == before and len(set(before)) > 1
