"""Training jobs: split, balance, featurize, fit, compare, tune, save and export.

Labels come from the star rating (``Unknown`` is left out).  Splits are
decided per row by a seeded hash of its nine review fields, so reruns agree
and copies of a review share a split.  The training split alone is
balanced, and the IDF is fitted on the training split before balancing, so
no copy of a held-out review ever informs the model.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions.ratings import rating_label, training_text
from sentiflow.operators import features, metrics, models, neighbors, sampling, words
from sentiflow.schema import REVIEW_FIELDS
from sentiflow.session import run_folder, written
from sentiflow.sources import files
from sentiflow.sources.tables import files_state, load_table, review_records, review_store


#: Tables that a trained model depends on.
TRAINING_TABLES = ("review_records", "stop_words", "lemmas")
#: Parts of the labeled reviews that are predicted by a model trained on the others.
FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Seed, split weights, whether to lemmatize, and the balancing method of a training run."""

    seed: int = 42
    weights: tuple[float, float, float] = (0.8, 0.1, 0.1)
    lemmatize: bool = True
    balance: str = "hash"


def labeled_reviews(records: DataFrame) -> DataFrame:
    """Records with a known label and their training text (body then summary) as ``text``."""
    return features.labeled(records).withColumn("text", training_text("reviewText", "summary"))


def fold_of(seed: int, folds: int = FOLDS) -> F.Column:
    """A fold from 1 to ``folds``, the same for reviews equal in all review fields."""
    return F.floor(sampling.hash_uniform(seed + 1, *REVIEW_FIELDS) * folds + 1).cast("int")


def index_column(labels: list[str], label_col: str = "label") -> F.Column:
    """The class index of a label name, given the fitted label order."""
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(labels))):
        expr = F.when(F.col(label_col) == name, F.lit(float(i))).otherwise(expr)
    return expr


def label_name(labels: list[str], index_col: str = "prediction") -> F.Column:
    """Label name of a class index; anything else gives null."""
    return F.get(F.array(*[F.lit(n) for n in labels]), F.col(index_col).cast("int"))


class TrainingRun:
    """One leak-free training set-up shared by every model of a comparison."""

    def __init__(self, spark: SparkSession, root: str, config: TrainingConfig = TrainingConfig()):
        self.spark, self.root, self.config = spark, root, config
        self.saved_model: str | None = None
        records = review_records(spark, root)
        self.stop_words = words.word_list(load_table(spark, root, "stop_words"))
        lemmas = load_table(spark, root, "lemmas") if config.lemmatize else None
        labeled = labeled_reviews(records)
        # Frequency order with alphabetical ties, the order label_index reports.
        self.labels = StringIndexer(inputCol="label", outputCol="label_index",
                                    stringOrderType="frequencyDesc").fit(labeled).labels
        self.tagged = sampling.assign_split(labeled, config.weights, config.seed)
        rows = self.tagged.select("record_seq", "label", "split", "text", "unixReviewTime", fold_of(config.seed).alias("fold"))
        # One text pass for all labeled rows; the IDF sees the training split only.
        self.featurizer, featurized = models.fit_featurizer(rows, self.stop_words, lemmas,
                                                            fit_rows=F.col("split") == "train")
        # These rows come from the written term counts, and the models keep what they read
        # repeatedly in a form of their own, so nothing is cached here.
        indexed = featurized.withColumn("label_index", index_column(self.labels))
        self.featurized = indexed.select("record_seq", "label", "label_index", "split", "tfidf")
        #: The same rows with their plain term counts, for models that weight terms by other rows.
        self.counts = indexed.select("record_seq", "label", "label_index", "split", "fold", "unixReviewTime", "raw_features")
        self.train_balanced = self.balanced(self.featurized.filter(F.col("split") == "train"))

    def split_rows(self, name: str) -> DataFrame:
        """Featurized rows of one split (before balancing)."""
        return self.featurized.filter(F.col("split") == name)

    def balanced(self, rows: DataFrame) -> DataFrame:
        """``rows`` with those of small classes repeated, laid out for a fit.

        Each step of a fit sends one sum of all features per partition, so there are no more
        partitions than cores.
        """
        repeated = sampling.oversample(rows, "label", self.config.seed, self.config.balance, key=["record_seq"])
        return repeated.coalesce(self.spark.sparkContext.defaultParallelism)

    def fit(self, name: str):
        """Fit a named classifier on the balanced training split; returns (model, seconds)."""
        start = time.perf_counter()
        fitted = models.classifier(name).fit(self.train_balanced)
        return fitted, time.perf_counter() - start

    def unigram_counts(self) -> DataFrame:
        """The rows of ``counts`` with single tokens counted instead of bigrams."""
        lemmas = load_table(self.spark, self.root, "lemmas") if self.config.lemmatize else None
        _, featurized = models.fit_featurizer(self.tagged.select("record_seq", "label", "split", "text"), self.stop_words, lemmas,
                                              num_features=features.UNIGRAM_BUCKETS, n=1)
        return featurized.select("record_seq", "label", index_column(self.labels).alias("label_index"), "split", "raw_features")

    def scoring_model(self, fitted: PipelineModel) -> PipelineModel:
        """The artefact that scores plain text with a model of ``fit_on``."""
        idf, classifier = fitted.stages
        return models.scoring_model(PipelineModel(stages=self.featurizer.stages[:-1] + [idf]), classifier, self.labels)

    def fit_on(self, counts: DataFrame) -> PipelineModel:
        """IDF and logistic model that see only ``counts``, some rows of ``self.counts``, which are balanced for the fit."""
        idf = features.fit_idf(counts)
        return PipelineModel(stages=[idf, models.classifier("logistic").fit(self.balanced(idf.transform(counts)))])

    def predict(self, fitted, split: str = "test", with_probability: bool = True) -> DataFrame:
        """record_seq, true label, predicted label name (and probabilities in label order)."""
        out = fitted.transform(self.split_rows(split))
        cols = ["record_seq", "label", label_name(self.labels).alias("prediction")]
        if with_probability:
            cols.append(models.probabilities().alias("probability"))
        return out.select(*cols)

    def knn(self, split: str = "validation", k: int = 5, threshold: float = 100.0) -> DataFrame:
        """record_seq, label, prediction by an upper-median vote of training-split neighbours."""
        queries = self.split_rows(split)
        pool = self.split_rows("train")
        near = neighbors.nearest(queries.select(F.col("record_seq").alias("q"), "tfidf"),
                                 pool.select("record_seq", "tfidf"), "q", "record_seq", k, threshold)
        near = near.join(pool.select("record_seq", "label_index"), "record_seq")
        votes = neighbors.upper_median_vote(near, "q", "label_index")
        return (queries.select("record_seq", "label").join(votes.withColumnRenamed("q", "record_seq"),
                                                           "record_seq", "left")
                .select("record_seq", "label", label_name(self.labels, "vote").alias("prediction")))


_RUNS: dict[tuple, tuple[tuple, TrainingRun]] = {}


def training_run(spark: SparkSession, root: str, config: TrainingConfig = TrainingConfig()) -> TrainingRun:
    """The training set-up of ``root``, reused by the model jobs until one of its tables changes."""
    key = (spark.sparkContext.applicationId, root, config)
    state = files_state(spark, root, TRAINING_TABLES)
    known = _RUNS.get(key)
    if known is None or known[0] != state:
        _RUNS[key] = state, TrainingRun(spark, root, config)
    return _RUNS[key][1]


def saved_sentiment_model(spark: SparkSession, root: str, config: TrainingConfig = TrainingConfig()) -> str:
    """Path of the saved logistic scoring pipeline trained on ``root`` (trained on first use)."""
    run = training_run(spark, root, config)
    if run.saved_model is None:
        fitted, _ = run.fit("logistic")
        model = models.scoring_model(run.featurizer, fitted, run.labels)
        run.saved_model = models.save_model(model, run_folder(spark, "sentiment-model"))
    return run.saved_model


def train_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, save and reload the deployed model; accuracy and weighted F1 per split."""
    run = training_run(spark, root)
    model = models.load_model(saved_sentiment_model(spark, root))
    scored = model.transform(run.tagged.select("record_seq", "label", "split", "text"))
    result = metrics.weighted_metrics(scored, "label", "predicted_label", by=["split"])
    return result.select("split", F.col("rows").alias("reviews"), "accuracy", F.col("f1").alias("weighted_f1"))


def _fit_and_predict(spark: SparkSession, root: str, name: str, with_probability: bool) -> DataFrame:
    run = training_run(spark, root)
    fitted, _ = run.fit(name)
    return run.predict(fitted, "test", with_probability)


def fit_logistic_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of the logistic regression model."""
    return _fit_and_predict(spark, root, "logistic", True)


def fit_decision_tree_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of a depth-5 decision tree."""
    return _fit_and_predict(spark, root, "decision_tree", True)


def fit_random_forest_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of a 50-tree, depth-5 random forest."""
    return _fit_and_predict(spark, root, "random_forest", True)


def fit_linear_svc_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of one-vs-rest linear SVMs (highest margin wins)."""
    return _fit_and_predict(spark, root, "linear_svc", False)


def fit_gbt_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of one-vs-rest gradient-boosted trees."""
    return _fit_and_predict(spark, root, "gbt", False)


def naive_bayes_parameters(featurized: DataFrame, label_col: str = "label", vec_col: str = "tfidf",
                           num_features: int = features.BIGRAM_BUCKETS) -> DataFrame:
    """Closed-form multinomial naive Bayes (smoothing 1) as (label, bucket, prior_log, log_weight).

    Weight sums per (class, bucket) are combined map-side into at most
    classes x buckets rows; the grid of every bucket per class is generated
    from the class rows, never by a cross join.
    """
    classes = featurized.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n_c"))
    n = featurized.agg(F.count(F.lit(1))).scalar()
    k = classes.agg(F.count(F.lit(1))).scalar()
    sums = (featurized.select(label_col, F.explode(features.vector_entries(vec_col)).alias("_e"))
            .groupBy(label_col, F.col("_e.bucket").alias("bucket")).agg(F.sum("_e.value").alias("_s_cb")))
    totals = sums.groupBy(label_col).agg(F.sum("_s_cb").alias("_s_c"))
    grid = classes.select(label_col, "_n_c", F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias("bucket"))
    return (grid.join(sums, [label_col, "bucket"], "left").join(totals, label_col, "left")
            .select(label_col, F.col("bucket").cast("int").alias("bucket"),
                    F.log((F.col("_n_c") + 1) / (n + k)).alias("prior_log"),
                    F.log((F.coalesce("_s_cb", F.lit(0.0)) + 1)
                          / (F.coalesce("_s_c", F.lit(0.0)) + F.lit(float(num_features)))).alias("log_weight")))


def fit_naive_bayes_sentiment(spark: SparkSession, root: str, save_to: str | None = None) -> DataFrame:
    """Naive Bayes fitted on every labeled review (no split, no balancing): its parameters.

    The fitted Spark ML model is saved as a scoring pipeline too.
    """
    stop_words = words.word_list(load_table(spark, root, "stop_words"))
    labeled = labeled_reviews(review_records(spark, root))
    labels = StringIndexer(inputCol="label", outputCol="label_index").fit(labeled).labels
    featurizer, featurized = models.fit_featurizer(labeled.select("record_seq", "label", "text"), stop_words,
                                                   load_table(spark, root, "lemmas"))
    featurized = written(featurized.select("record_seq", "label", index_column(labels).alias("label_index"), "tfidf"), "weighted-terms")
    fitted = models.classifier("naive_bayes").fit(featurized)
    models.save_model(models.scoring_model(featurizer, fitted, labels), save_to or run_folder(spark, "naive-bayes"))
    return naive_bayes_parameters(featurized)


def compare_classifiers(spark: SparkSession, root: str,
                        names: tuple[str, ...] = ("logistic", "decision_tree", "random_forest", "naive_bayes",
                                                  "knn")) -> DataFrame:
    """Fit every candidate on the same split and rank them by validation F1; failures stay visible."""
    run = training_run(spark, root)
    rows = []
    for name in names:
        try:
            start = time.perf_counter()
            if name == "knn":
                predicted = run.knn("validation").persist()
                predicted.count()
                seconds = time.perf_counter() - start
            else:
                fitted, seconds = run.fit(name)
                predicted = run.predict(fitted, "validation", with_probability=False)
            m = metrics.weighted_metrics(predicted.fillna({"prediction": ""}), "label", "prediction").first()
            rows.append((name, float(m["f1"]), float(m["precision"]), float(m["recall"]), float(m["accuracy"]),
                         float(seconds), None))
        except Exception as err:  # a failing model reports zeros and its error, the rest still run
            rows.append((name, 0.0, 0.0, 0.0, 0.0, 0.0, f"{type(err).__name__}: {err}"[:2000]))
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("f1", T.DoubleType()),
                           T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
                           T.StructField("accuracy", T.DoubleType()),
                           T.StructField("training_seconds", T.DoubleType()),
                           T.StructField("error", T.StringType())])
    board = spark.createDataFrame(rows, schema)
    rank = F.row_number().over(Window.orderBy(F.desc("f1"), F.asc("model"))).cast("int")
    return board.withColumn("rank", rank).select("model", "rank", "f1", "precision", "recall", "accuracy",
                                                 "training_seconds", "error")


def tune_logistic_cv(spark: SparkSession, root: str, folds: int = 5,
                     reg_params: tuple[float, ...] = (0.01, 0.1), max_iters: tuple[int, ...] = (30, 100)) -> DataFrame:
    """Grid search with k-fold cross-validation on the balanced training split.

    Folds come from a hash of the record, so every copy made by balancing
    stays in its original's fold and no fold sees a copy of its own rows.
    """
    run = training_run(spark, root)
    data = run.train_balanced.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(run.config.seed), "record_seq"), F.lit(folds)).cast("int"))
    lr = models.classifier("logistic")
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.maxIter, list(max_iters)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction",
                                                  metricName="f1")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold",
                        numFolds=folds, parallelism=4, seed=run.config.seed)
    fitted = cv.fit(data)
    best = fitted.bestModel
    val_f1 = evaluator.evaluate(best.transform(run.split_rows("validation")))
    rows = []
    for params, score in zip(grid, fitted.avgMetrics):
        reg = float(params[lr.regParam])
        it = int(params[lr.maxIter])
        is_best = reg == best.getRegParam() and it == best.getMaxIter()
        rows.append((reg, it, float(score), is_best, float(val_f1) if is_best else None))
    schema = "reg_param double, max_iter int, cv_f1 double, best boolean, validation_f1 double"
    return spark.createDataFrame(rows, schema)


def balance_classes(spark: SparkSession, root: str, seed: int = 42, method: str = "hash") -> DataFrame:
    """Rows in and out per label after oversampling the minority classes of all labeled reviews."""
    labeled = features.labeled(review_records(spark, root))
    balanced = sampling.oversample(labeled, "label", seed, method, key=["record_seq"])
    rows_in = labeled.groupBy("label").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = balanced.groupBy("label").agg(F.count(F.lit(1)).alias("rows_out"))
    return rows_in.join(rows_out, "label", "left").select("label", "rows_in",
                                                          F.coalesce("rows_out", F.lit(0)).alias("rows_out"))


def split_reviews(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Labeled reviews per split (80/10/10 by a per-row hash)."""
    tagged = sampling.assign_split(features.labeled(review_records(spark, root)), seed=seed)
    return tagged.groupBy("split").agg(F.count(F.lit(1)).alias("reviews"))


def unlabeled_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42,
                     path: str | None = None) -> DataFrame:
    """A seeded sample of the raw reviews without their ratings, written as JSON for labeling."""
    records = review_records(spark, root)
    sample = sampling.bernoulli_sample(records, fraction, seed, key=["record_seq"]).drop("overall")
    target = path or run_folder(spark, "unlabeled-sample")
    files.write_json(sample, target)
    return files.read_json(spark, target, sample.schema)


def export_training_set(spark: SparkSession, root: str, path: str | None = None,
                        single_file: bool = False) -> DataFrame:
    """Train and validation rows (before balancing) of the training run, written as JSON."""
    run = training_run(spark, root)
    rows = run.tagged.filter(F.col("split").isin("train", "validation")).select("record_seq", "label", "split")
    target = path or run_folder(spark, "training-set")
    files.write_json(rows, target, single_file=single_file)
    return files.read_json(spark, target, rows.schema)


def export_test_split_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Held-out test rows with label and TF-IDF vector (as JSON text) in a headed CSV file."""
    run = training_run(spark, root)
    rows = run.split_rows("test").select("record_seq", "label", features.vector_json("tfidf").alias("features"))
    target = path or run_folder(spark, "test-split-csv")
    files.write_csv(rows, target)
    return files.read_csv(spark, target, rows.schema)


def score_reviews_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored review body with the saved model: sentiment, polarity, index, probabilities."""
    model = models.load_model(saved_sentiment_model(spark, root))
    store = review_store(spark, root).select("_id", "reviewText")
    scored = models.score_reviews(store, model, load_table(spark, root, "lexicon"), key="_id")
    return scored.select("_id", "predicted_sentiment", "polarity", "prediction", "probability")


def knn_sentiment(spark: SparkSession, root: str, k: int = 5, threshold: float = 100.0) -> DataFrame:
    """Label each stored review by the upper-median class of its 5 nearest labeled reviews."""
    pool, store, labels = _neighbour_sets(spark, root)
    # Pairs are keyed by the numeric arrival sequence (unique), which hashes and shuffles
    # cheaper than the text id; the id is attached again at the end.
    near = neighbors.nearest(store.select("ingest_seq", "tfidf"), pool.select("record_seq", "tfidf"),
                             "ingest_seq", "record_seq", k, threshold)
    near = near.join(pool.select("record_seq", "label_index"), "record_seq")
    votes = neighbors.upper_median_vote(near, "ingest_seq", "label_index")
    ids = review_store(spark, root).select("_id", "ingest_seq")
    return ids.join(votes, "ingest_seq", "left").select(
        "_id", label_name(labels, "vote").alias("prediction"),
        F.coalesce("neighbours", F.lit(0)).cast("int").alias("neighbours"))


def similar_review_pairs(spark: SparkSession, root: str, threshold: float = 100.0) -> DataFrame:
    """Every (stored review, labeled review) pair closer than ``threshold`` in TF-IDF space."""
    pool, store, _ = _neighbour_sets(spark, root)
    # Nearly all pairs may be that close, so they carry the text id from the start: a join would shuffle them all.
    return neighbors.pairs_within(store.select("_id", "tfidf"), pool.select("record_seq", "tfidf"), "_id", "record_seq", threshold)


def _neighbour_sets(spark: SparkSession, root: str):
    """Labeled records and stored reviews as bigram TF-IDF with the IDF of all review records."""
    stop_words = words.word_list(load_table(spark, root, "stop_words"))
    records = review_records(spark, root).withColumn("text", training_text("reviewText", "summary"))
    records = records.withColumn("label", rating_label("overall"))
    featurizer, featurized = models.fit_featurizer(records.select("record_seq", "label", "text"), stop_words,
                                                   load_table(spark, root, "lemmas"))
    labeled = featurized.filter(F.col("label") != "Unknown")
    labels = StringIndexer(inputCol="label", outputCol="label_index").fit(labeled).labels
    pool = labeled.select("record_seq", index_column(labels).alias("label_index"), "tfidf")
    store = review_store(spark, root).withColumn("text", training_text("reviewText", "summary"))
    # The stored reviews' vectors feed several joins: write them once.
    store_vecs = written(featurizer.transform(store).select("_id", "ingest_seq", "tfidf"), "stored-vectors")
    return pool, store_vecs, labels

