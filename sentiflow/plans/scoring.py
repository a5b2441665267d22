"""Jobs that score texts with the saved sentiment model, without training anything but that model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.operators import features, models
from sentiflow.plans.training import saved_sentiment_model
from sentiflow.session import run_folder
from sentiflow.sources import files, store
from sentiflow.sources.tables import load_table, review_store

#: Jobs into which a backfill is cut; a stopped run loses one of them at most.
BACKFILL_PARTS = 4


def score_texts(spark: SparkSession, root: str, texts: list[str] | DataFrame, model_path: str | None = None) -> DataFrame:
    """Sentiment, polarity, class index and probabilities of plain texts: a list, or a frame with ``id`` and ``text``.

    Uses the saved model at ``model_path``, or the one trained on ``root``.  Repeated texts are scored each.
    """
    model = models.load_model(model_path or saved_sentiment_model(spark, root))
    frame = files.texts_to_frame(spark, texts).select("id", F.col("text").alias("body"))
    scored = models.score_reviews(frame, model, load_table(spark, root, "lexicon"), key=None, text_col="body")
    return scored.withColumnRenamed("body", "text")


def backfill_scores(spark: SparkSession, root: str, scores: str | None = None, parts: int = BACKFILL_PARTS) -> DataFrame:
    """Score stored reviews that have text but no sentiment; returns the store's sentiment, and what this run scored.

    New scores go to the folder ``scores``, as narrow rows that complete the store when it is read.
    They are written in ``parts``, each complete or absent, so a run that is started again goes on
    where it stopped, and one with nothing to do changes nothing.
    """
    scores = scores or run_folder(spark, "backfilled-scores")
    reviews = review_store(spark, root).select("_id", "reviewText", "predicted_sentiment", "polarity")
    before = store.read_scores(spark, scores)
    open_reviews = reviews.where("predicted_sentiment is null and reviewText is not null").select("_id", "reviewText").join(
        before.select("_id"), "_id", "left_anti")
    model, lexicon = models.load_model(saved_sentiment_model(spark, root)), load_table(spark, root, "lexicon")
    written = []
    for part in range(parts):
        rows = open_reviews.where(F.pmod(F.xxhash64("_id"), F.lit(parts)) == part)
        if not rows.isEmpty():
            written.append(store.add_scores(models.score_reviews(rows, model, lexicon, key="_id"), scores))
    batches = F.coalesce(F.col("batch").isin(written), F.lit(False)) if written else F.lit(False)
    return store.with_scores(reviews, store.read_scores(spark, scores)).select(
        "_id", "predicted_sentiment", "polarity", batches.alias("backfilled"))


def _bucket_effects(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(class_index, bucket, effect): how much one occurrence of a term adds to the margin of a class.

    The margin is the class's log probability less the mean of the others'; in a logistic model it is
    linear in the term counts.  The table has one row for each class and bucket.
    """
    idf, classifier = model.stages[-3], model.stages[-2]
    weights = classifier.coefficientMatrix.toArray() * idf.idf.toArray()
    others = (weights.sum(axis=0) - weights) / (len(weights) - 1)
    return spark.createDataFrame([(float(k), bucket, float(effect)) for k, row in enumerate(weights - others) for bucket, effect in enumerate(row)],
                                 "class_index double, bucket int, effect double")


def explained(reviews: DataFrame, model: PipelineModel, k: int = 3) -> DataFrame:
    """The ``k`` phrases of each review (_id, reviewText) that did most for its predicted class.

    A phrase's ``effect`` is what the class's margin loses when all its occurrences leave the counts.
    """
    texts = reviews.where("reviewText != ''").select("_id", F.col("reviewText").alias("text"))
    phrases = model.transform(texts).select("_id", "prediction", "predicted_label", F.explode("bigrams").alias("phrase")).groupBy(
        "_id", "prediction", "predicted_label", "phrase").agg(F.count("*").alias("occurrences"))
    hashed = features.hash_terms(phrases.withColumn("_terms", F.array("phrase")), "_terms", "_counts").withColumn(
        "bucket", F.get_json_object(F.to_json(F.struct("_counts")), "$._counts.indices[0]").cast("int"))
    effects = F.broadcast(_bucket_effects(reviews.sparkSession, model))
    found = hashed.join(effects, (hashed["prediction"] == effects["class_index"]) & (hashed["bucket"] == effects["bucket"])).select(
        "_id", F.lower("predicted_label").alias("predicted_sentiment"), "phrase", "occurrences", (F.col("occurrences") * F.col("effect")).alias("effect"))
    rank = F.row_number().over(Window.partitionBy("_id").orderBy(F.desc("effect"), "phrase"))
    return found.where("effect > 0").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "_id", "predicted_sentiment", "rank", "phrase", "occurrences", "effect")


def explain_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that decided the predicted sentiment of every stored review."""
    return explained(review_store(spark, root).select("_id", "reviewText"), models.load_model(saved_sentiment_model(spark, root)))
