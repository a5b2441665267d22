"""Sentiment classifiers, the saved scoring pipeline and batch scoring.

All models are Spark ML estimators trained in parallel on the cluster
(L-BFGS and tree building aggregate per partition; see ``trees`` for the latter).  One saved
``PipelineModel`` holds the text rules, word tables, hashing, IDF, the
classifier and the label names, so training and serving cannot drift apart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, OneVsRest
from pyspark.ml.feature import IDF, HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import stages, words
from sentiflow.operators.features import BIGRAM_BUCKETS
from sentiflow.operators.trees import SparseTrees
from sentiflow.session import written


def classifier(name: str, features_col: str = "tfidf", label_col: str = "label_index", seed: int = 42):
    """The candidate models with the settings the sentiment service uses."""
    common = {"featuresCol": features_col, "labelCol": label_col}
    if name == "logistic":
        return LogisticRegression(maxIter=100, regParam=0.1, elasticNetParam=0.0, standardization=True,
                                  fitIntercept=True, family="multinomial", **common)
    if name == "decision_tree":
        return SparseTrees(kind="tree", seed=seed, **common)
    if name == "random_forest":
        return SparseTrees(kind="forest", numTrees=50, seed=seed, **common)
    if name == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    if name == "linear_svc":
        return OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.1), parallelism=3, **common)
    if name == "gbt":
        return SparseTrees(kind="boosted", seed=seed, **common)
    raise ValueError(f"unknown classifier {name!r}")


def feature_pipeline(stop_words: list[str], lemmas: DataFrame | None, text_col: str = "text",
                     num_features: int = BIGRAM_BUCKETS, n: int = 2) -> Pipeline:
    """Text rules, optional lemmas, n-grams, hashing and IDF, from ``text_col`` to ``tfidf``."""
    steps = [
        stages.CleanText(inputCol=text_col, outputCol="cleaned_text"),
        stages.StopWordFilter(inputCol="cleaned_text", outputCol="processed_text", stopWords=stop_words),
        stages.Tokens(inputCol="processed_text", outputCol="words"),
    ]
    tokens = "words"
    if lemmas is not None:
        steps.append(stages.Lemmatizer.from_table(lemmas, inputCol="words", outputCol="lemmatized"))
        tokens = "lemmatized"
    steps += [
        stages.Bigrams(inputCol=tokens, outputCol="bigrams", n=n),
        HashingTF(inputCol="bigrams", outputCol="raw_features", numFeatures=num_features),
        IDF(inputCol="raw_features", outputCol="tfidf", minDocFreq=0),
    ]
    return Pipeline(stages=steps)


def fit_featurizer(df: DataFrame, stop_words: list[str], lemmas: DataFrame | None, text_col: str = "text",
                   fit_rows: Column | None = None, num_features: int = BIGRAM_BUCKETS,
                   n: int = 2) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature pipeline with one pass of the text rules; returns (model, featurized rows).

    The hashed term counts of every row are written to the shared folder
    (this cuts the text-pipeline lineage, so later passes re-read rather than
    re-clean and re-lemmatize), the IDF is fitted on ``fit_rows`` of them
    (all rows when None), and the featurized rows are what was written, weighted
    by that IDF.  ``featurized`` holds ``df``'s columns without the text, plus
    ``raw_features`` and ``tfidf``.
    """
    estimator = feature_pipeline(stop_words, lemmas, text_col, num_features, n)
    text_stages = estimator.getStages()[:-1]
    idf = estimator.getStages()[-1]
    kept = [column for column in df.columns if column != text_col]
    hashed = written(PipelineModel(stages=text_stages).transform(df).select(*kept, "raw_features"), "term-counts")
    fitted_idf = idf.fit(hashed if fit_rows is None else hashed.filter(fit_rows))
    return PipelineModel(stages=text_stages + [fitted_idf]), fitted_idf.transform(hashed)


def scoring_model(featurizer: PipelineModel, fitted, labels: list[str]) -> PipelineModel:
    """One artefact: fitted text stages, the classifier and the index-to-name decoder."""
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return PipelineModel(stages=list(featurizer.stages) + [fitted, decoder])


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save a scoring pipeline to ``path``; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved scoring pipeline; a missing path raises."""
    return PipelineModel.load(path)


def deploy(spark: SparkSession, registry: str, model_path: str) -> None:
    """Make the saved model at ``model_path`` the one that ``deployed`` names; earlier ones stay on record."""
    row = spark.createDataFrame([(model_path,)], "model string").withColumn("deployed_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(registry)


def deployed(spark: SparkSession, registry: str) -> str:
    """Path of the model deployed last."""
    return spark.read.parquet(registry).agg(F.max_by("model", "deployed_at")).first()[0]


def probabilities(col: str = "probability"):
    """Class probabilities of an ML vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")


def score_reviews(df: DataFrame, model: PipelineModel, lexicon: DataFrame, key: str | None,
                  text_col: str = "reviewText") -> DataFrame:
    """Score review bodies with a saved pipeline: sentiment, polarity, class index and probabilities.

    Null text stays unscored (null sentiment and polarity); empty text is
    ``unknown`` with polarity 0.0; any other text gets the model's class in
    lower case, and the lexicon polarity of its processed text.
    """
    # What a row holds is shuffled with its words, so the model's inner columns are left behind.
    staged = model.transform(df.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))).select(
        *df.columns, "processed_text", "predicted_label", "prediction", "probability")
    scored = words.lexicon_polarity(staged, lexicon, "processed_text", "_polarity", key=key)
    t = F.col(text_col)
    modelled = t.isNotNull() & (t != "")
    return scored.select(
        *df.columns,
        F.when(t.isNull(), F.lit(None).cast("string")).when(t == "", F.lit("unknown"))
         .otherwise(F.lower("predicted_label")).alias("predicted_sentiment"),
        F.when(t.isNull(), F.lit(None).cast("double")).when(t == "", F.lit(0.0))
         .otherwise(F.col("_polarity")).alias("polarity"),
        F.when(modelled, F.col("prediction")).alias("prediction"),
        F.when(modelled, probabilities()).alias("probability"),
    )
