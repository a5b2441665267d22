"""Term-feature jobs against their SQL statements and Spark ML."""

import pytest
from pyspark.ml.feature import HashingTF

from sentiflow.plans import term_features as tf
from tests.sql_compare import assert_same

CASES = [
    (tf.label_index, tf.LABEL_INDEX_SQL),
    (tf.frequent_terms, tf.FREQUENT_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_hashing_matches_published_buckets(spark):
    terms = {"abcd": 2100, "good sound": 1018, "not good": 4426, "waste money": 1888, "é ü": 2458, "a": 1467}
    df = spark.createDataFrame([(t, [t]) for t in terms], "t string, arr array<string>")
    out = HashingTF(inputCol="arr", outputCol="v", numFeatures=5000).transform(df).collect()
    for row in out:
        assert row.v.indices.tolist() == [terms[row.t]]


def test_idf_matches_ml_model(spark, small_dir):
    table = {r.bucket: r.idf for r in tf.idf_weights(spark, small_dir).collect()}
    hashed = tf._hashed_bigrams(spark, small_dir)
    model = tf.features.fit_idf(hashed)
    for bucket, value in enumerate(model.idf.toArray()):
        assert abs(table[bucket] - value) < 1e-9
