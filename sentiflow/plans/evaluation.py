"""Jobs that test the sentiment model on reviews it never saw: suspect labels, ageing, retraining, recipes.

All of them share the term counts of the training run, so the text is processed once.  Each model gets an
IDF and class balancing of its own, fitted on its own training rows only.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.ratings import period_start
from sentiflow.operators import features, metrics, models, prepare, sampling
from sentiflow.plans.training import FOLDS, TrainingRun, label_name, training_run
from sentiflow.session import run_folder, written

#: First day of the reviews that count as new.
CUTOFF = datetime(2013, 7, 1, tzinfo=timezone.utc)


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each labeled review predicted by a model trained on the other folds; suspect if its rating says otherwise.

    Copies of a review share a fold, so no model has seen what it predicts.
    """
    run = training_run(spark, root)
    own = F.coalesce(F.get(models.probabilities(), F.col("label_index").cast("int")), F.lit(0.0))
    parts = []
    for fold in range(1, FOLDS + 1):
        model = run.fit_on(run.counts.where(F.col("fold") != fold))
        parts.append(model.transform(run.counts.where(F.col("fold") == fold)).select(
            "record_seq", "label", "fold", label_name(run.labels).alias("prediction"), own.alias("label_probability")))
    return prepare.union_all(*parts).withColumn("suspect", F.col("prediction") != F.col("label"))


def accuracy_over_time(spark: SparkSession, root: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Accuracy on each month from ``cutoff`` on of a model trained on the reviews before it."""
    run = training_run(spark, root)
    start = int(cutoff.timestamp())
    older = run.counts.where(F.col("unixReviewTime") < start)
    usual = older.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    if usual is None:
        raise ValueError(f"no labeled review is dated before {cutoff:%Y-%m-%d}")
    newer = run.fit_on(older).transform(run.counts.where(F.col("unixReviewTime") >= start)).select(
        period_start("unixReviewTime", "month").alias("month"), "label", label_name(run.labels).alias("prediction")).persist()
    baseline = newer.groupBy("month").agg(F.avg((F.col("label") == usual["label"]).cast("int")).alias("baseline_accuracy"))
    measured = metrics.weighted_metrics(newer, "label", "prediction", by=["month"])
    result = written(measured.join(baseline, "month").select("month", F.col("rows").alias("reviews"), "accuracy", F.col("f1").alias("weighted_f1"),
                                                             "baseline_accuracy"), "accuracy-over-time")
    newer.unpersist()
    return result


def _measured(run: TrainingRun, model: PipelineModel, rows: DataFrame) -> tuple[int, float | None, float | None]:
    """Rows, accuracy and weighted F1 of ``model``; null without rows."""
    found = metrics.weighted_metrics(model.transform(rows), "label_index", "prediction").first()
    return found["rows"], found["accuracy"], found["f1"]


def retrain_and_promote(spark: SparkSession, root: str, cutoff: datetime = CUTOFF, registry: str | None = None) -> DataFrame:
    """Compare a model of the reviews before ``cutoff`` with one of all, and deploy the new one if it does better.

    Both are measured on held-out reviews from ``cutoff`` on.  ``registry`` is the folder that
    ``models.deployed`` reads; the old model is deployed there first.
    """
    run = training_run(spark, root)
    registry = registry or run_folder(spark, "deployed-models")
    start = int(cutoff.timestamp())
    dated = run.counts.where("unixReviewTime is not null")
    train, test = dated.where("split = 'train'"), dated.where(f"split = 'test' and unixReviewTime >= {start}")
    results, best = [], None
    for name, rows in (("current", train.where(F.col("unixReviewTime") < start)), ("candidate", train)):
        fitted = run.fit_on(rows)
        result = (name, rows.count(), *_measured(run, fitted, test))
        results.append(result)
        if best is None or (result[4] or 0) > (best[4] or 0):
            models.deploy(spark, registry, models.save_model(run.scoring_model(fitted), run_folder(spark, f"{name}-model")))
            best = result
    return spark.createDataFrame([(*result, result is best) for result in results],
                                 "model string, training_reviews bigint, test_reviews bigint, accuracy double, weighted_f1 double, deployed boolean")


def compare_training_recipes(spark: SparkSession, root: str) -> DataFrame:
    """Validation quality when classes are balanced after the split, and before it, which leaks copies into validation."""
    run = training_run(spark, root)
    results = []
    for name, counts in (("bigrams", run.counts), ("unigrams", run.unigram_counts())):
        held = counts.where("split = 'validation'")
        rows, accuracy, f1 = _measured(run, run.fit_on(counts.where("split = 'train'")), held)
        results.append((name, "after_split", rows, 0.0, accuracy, f1))
        balanced = sampling.oversample(counts.drop("split"), "label", run.config.seed, run.config.balance, ["record_seq"], copy_col="copy")
        copies = written(sampling.assign_split(balanced, run.config.weights, run.config.seed, fields=["record_seq", "copy"]), "balanced-copies")
        idf = features.fit_idf(copies)
        train, held = idf.transform(copies.where("split = 'train'")), copies.where("split = 'validation'")
        fitted = PipelineModel(stages=[idf, models.classifier("logistic").fit(train.coalesce(spark.sparkContext.defaultParallelism))])
        rows, accuracy, f1 = _measured(run, fitted, held)
        leaked = held.join(copies.where("split = 'train'").select("record_seq").distinct(), "record_seq", "left_semi").count()
        results.append((name, "before_split", rows, leaked / rows if rows else 0.0, accuracy, f1))
    return spark.createDataFrame(
        results, "features string, balancing string, validation_rows bigint, leaked_share double, accuracy double, weighted_f1 double")
