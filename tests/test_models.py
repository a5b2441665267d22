"""Metrics, sampling, splits, naive Bayes, saving and scoring on small inputs."""

import math

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import models, neighbors, sampling
from sentiflow.plans import training


def test_oversample_exact_and_hash(spark):
    rows = [(i, "P") for i in range(7)] + [(10 + i, "N") for i in range(3)] + [(20 + i, "U") for i in range(2)]
    df = spark.createDataFrame(rows, "k long, label string")
    exact = {r.label: r["count"] for r in sampling.oversample(df, "label", method="exact", key=["k"])
             .groupBy("label").count().collect()}
    assert exact == {"P": 7, "N": 7, "U": 7}
    big = spark.range(2000).select(F.col("id").alias("k"),
                                   F.when(F.col("id") < 1500, "P").when(F.col("id") < 1800, "N").otherwise("U").alias("label"))
    out = sampling.oversample(big, "label", key=["k"])
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts["P"] == 1500
    for label in ("N", "U"):
        assert abs(counts[label] - 1500) <= 5 * math.sqrt(1500) + 5
    again = {r.label: r["count"] for r in sampling.oversample(big.repartition(7), "label", key=["k"])
             .groupBy("label").count().collect()}
    assert again == counts
    # every output row is a copy of an input row of its own class
    assert out.join(big, ["k", "label"], "left_anti").count() == 0


def test_split_is_stable_and_disjoint(spark, small_dir):
    from sentiflow.operators import features
    from sentiflow.sources.tables import review_records
    labeled = features.labeled(review_records(spark, small_dir))
    parts = sampling.split_dataset(labeled)
    seqs = [set(r.record_seq for r in p.select("record_seq").collect()) for p in parts]
    assert sum(len(s) for s in seqs) == labeled.count()
    assert not (seqs[0] & seqs[1]) and not (seqs[0] & seqs[2]) and not (seqs[1] & seqs[2])
    tagged = sampling.assign_split(labeled)
    again = sampling.assign_split(labeled.repartition(3))
    assert tagged.select("record_seq", "split").exceptAll(again.select("record_seq", "split")).count() == 0
    copies = tagged.groupBy(*sampling.REVIEW_FIELDS).agg(F.countDistinct("split").alias("n"))
    assert copies.filter("n > 1").count() == 0


def test_split_shares(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("reviewText"))
    counts = {r.split: r["count"] for r in sampling.assign_split(df, fields=["reviewText"]).groupBy("split").count().collect()}
    n = sum(counts.values())
    for name, w in zip(sampling.SPLIT_NAMES, (0.8, 0.1, 0.1)):
        assert abs(counts[name] / n - w) <= 0.01 + 3 / math.sqrt(n)


def test_naive_bayes_table_equals_spark_model(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors
    rows = [("a", Vectors.sparse(4, [0, 2], [1.0, 2.0])), ("a", Vectors.sparse(4, [1], [3.0])),
            ("b", Vectors.sparse(4, [3], [0.5])), ("b", Vectors.sparse(4, [], [])), ("a", Vectors.sparse(4, [0], [1.5]))]
    df = spark.createDataFrame(rows, ["label", "tfidf"]).withColumn(
        "label_index", F.when(F.col("label") == "a", 0.0).otherwise(1.0))
    table = {(r.label, r.bucket): (r.prior_log, r.log_weight)
             for r in training.naive_bayes_parameters(df, num_features=4).collect()}
    model = NaiveBayes(featuresCol="tfidf", labelCol="label_index", smoothing=1.0).fit(df)
    for ci, label in enumerate(["a", "b"]):
        for b in range(4):
            prior, weight = table[(label, b)]
            assert prior == pytest.approx(model.pi[ci])
            assert weight == pytest.approx(model.theta.toArray()[ci][b])


def test_upper_median_vote(spark):
    rows = [("q1", float(v)) for v in [0, 0, 1, 2, 2]] + [("q2", float(v)) for v in [0, 0, 2, 2]]
    got = {r.q: (r.vote, r.neighbours) for r in
           neighbors.upper_median_vote(spark.createDataFrame(rows, "q string, l double"), "q", "l").collect()}
    assert got == {"q1": (1.0, 5), "q2": (2.0, 4)}


def test_scoring_pipeline_saves_and_reloads(spark, small_dir, tmp_path):
    run = training.training_run(spark, small_dir)
    fitted, _ = run.fit("logistic")
    model = models.scoring_model(run.featurizer, fitted, run.labels)
    path = models.save_model(model, str(tmp_path / "model"))
    loaded = models.load_model(path)
    texts = run.tagged.filter(F.col("split") == "test").select("record_seq", "text")
    before = {r.record_seq: (r.predicted_label, tuple(r.probability)) for r in model.transform(texts).collect()}
    after = {r.record_seq: (r.predicted_label, tuple(r.probability)) for r in loaded.transform(texts).collect()}
    assert before == after and before
    for label, prob in after.values():
        assert label in run.labels and sum(prob) == pytest.approx(1.0, abs=1e-9)


def test_fit_predictions_cover_test_split(spark, small_dir):
    run = training.training_run(spark, small_dir)
    test_rows = run.split_rows("test").count()
    out = training.fit_decision_tree_sentiment(spark, small_dir).collect()
    assert len(out) == test_rows and len({r.record_seq for r in out}) == test_rows
    assert all(r.prediction in run.labels for r in out)
    assert all(abs(sum(r.probability) - 1.0) < 1e-9 for r in out)
    order = {r.label: r.frequency_index for r in training.features.label_index(
        training.features.labeled(run.tagged.select("overall"))).collect()}
    assert [order[name] for name in run.labels] == [0.0, 1.0, 2.0][:len(run.labels)]


def test_score_batch_rules(spark, small_dir):
    out = training.score_reviews_batch(spark, small_dir)
    store = spark.read.parquet(f"{small_dir}/review_store.parquet").select("_id", "reviewText")
    rows = out.join(store, "_id").collect()
    assert len(rows) == store.count()
    for r in rows:
        if r.reviewText is None:
            assert r.predicted_sentiment is None and r.polarity is None and r.prediction is None
        elif r.reviewText == "":
            assert (r.predicted_sentiment, r.polarity, r.prediction, r.probability) == ("unknown", 0.0, None, None)
        else:
            assert r.predicted_sentiment in ("positive", "neutral", "negative")
            assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)


def test_balance_and_split_jobs(spark, mid_dir):
    exact = {r.label: (r.rows_in, r.rows_out) for r in training.balance_classes(spark, mid_dir, method="exact").collect()}
    majority = max(rows_in for rows_in, _ in exact.values())
    assert all(rows_out == majority for _, rows_out in exact.values())
    hashed = {r.label: (r.rows_in, r.rows_out) for r in training.balance_classes(spark, mid_dir).collect()}
    for rows_in, rows_out in hashed.values():
        assert rows_out == majority if rows_in == majority else abs(rows_out - majority) <= 5 * math.sqrt(majority) + 5
    splits = {r.split: r.reviews for r in training.split_reviews(spark, mid_dir).collect()}
    n = sum(splits.values())
    assert n == sum(rows_in for rows_in, _ in exact.values())
    for name, weight in zip(sampling.SPLIT_NAMES, (0.8, 0.1, 0.1)):
        assert abs(splits[name] / n - weight) <= 0.01 + 3 / math.sqrt(n)


def test_rows_for_a_fit_are_cached_by_the_model_alone(spark, small_dir):
    run = training.training_run(spark, small_dir)
    assert not run.train_balanced.storageLevel.useMemory and not run.featurized.storageLevel.useMemory
    cores = spark.sparkContext.defaultParallelism
    assert run.balanced(run.split_rows("train").repartition(3 * cores)).rdd.getNumPartitions() <= cores
