"""Term features for the sentiment models: labels, hashed term counts, IDF, vocabulary.

Hashing uses Spark ML's ``HashingTF`` (MurmurHash3 x86 32-bit of the UTF-8
bytes, seed 42, signed, non-negative modulo), so report rows and model
inputs are the same numbers.  Sparse vectors are opened into
(bucket, value) rows through their JSON form, entirely in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, IDFModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.functions.ratings import UNKNOWN, rating_label

BIGRAM_BUCKETS = 5_000
UNIGRAM_BUCKETS = 10_000

_VECTOR_JSON_SCHEMA = "v struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def vector_entries(vec: Column | str) -> Column:
    """Non-zero-slot entries of an ML vector as ``array<struct<bucket:int, value:double>>``.

    Works for sparse and dense vectors (a dense vector lists every slot).
    """
    v = F.col(vec) if isinstance(vec, str) else vec
    parsed = F.from_json(F.to_json(F.struct(v.alias("v"))), _VECTOR_JSON_SCHEMA)["v"]
    dense = F.transform(parsed["values"], lambda x, i: F.struct(i.alias("bucket"), x.alias("value")))
    sparse = F.arrays_zip(parsed["indices"].alias("bucket"), parsed["values"].alias("value"))
    return F.when(parsed["type"] == 0, sparse).otherwise(dense)


def vector_json(vec: Column | str) -> Column:
    """An ML vector as JSON text: type, size, indices and values."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.get_json_object(F.to_json(F.struct(v.alias("v"))), "$.v")


def labeled(df: DataFrame, rating_col: str = "overall", label_col: str = "label") -> DataFrame:
    """Rows with a known rating label (``Unknown`` left out), label added."""
    return df.withColumn(label_col, rating_label(rating_col)).filter(F.col(label_col) != UNKNOWN)


def label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Per label: rows, index by descending frequency (ties alphabetical) and alphabetical index.

    The frequency order is the one Spark ML's ``StringIndexer`` assigns.  The
    windows run over the few distinct labels only.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("reviews"))
    by_freq = Window.orderBy(F.desc("reviews"), F.asc(label_col))
    by_name = Window.orderBy(F.asc(label_col))
    return counts.select(
        label_col, "reviews",
        (F.row_number().over(by_freq) - 1).cast("double").alias("frequency_index"),
        (F.row_number().over(by_name) - 1).cast("double").alias("alphabet_index"))


def hash_terms(df: DataFrame, input_col: str, output_col: str = "raw_features",
               num_features: int = BIGRAM_BUCKETS) -> DataFrame:
    """Term counts of an array column in ``num_features`` hashed buckets."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features).transform(df)


def term_counts(df: DataFrame, key: str, terms_col: str, num_features: int = BIGRAM_BUCKETS) -> DataFrame:
    """(key, bucket, count) rows with a positive count of the row's terms in each bucket."""
    hashed = hash_terms(df.select(key, terms_col), terms_col, "_tf", num_features)
    return (hashed.select(key, F.explode(vector_entries("_tf")).alias("_e"))
            .select(key, F.col("_e.bucket").alias("bucket"), F.col("_e.value").alias("count")))


def fit_idf(df: DataFrame, input_col: str = "raw_features", output_col: str = "tfidf") -> IDFModel:
    """IDF with ln((N + 1) / (df + 1)), no minimum document frequency."""
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0).fit(df)


def idf_table(hashed: DataFrame, vec_col: str, num_features: int = BIGRAM_BUCKETS,
              documents: DataFrame | None = None) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket, computed as a distributed aggregation.

    Document frequencies are combined map-side into at most ``num_features``
    rows per task; the bucket range is bounded by ``num_features``, so it is
    safe to broadcast.  ``documents`` (one row per document, for example the
    raw table) gives N cheaply; by default the hashed rows are counted.
    """
    spark = hashed.sparkSession
    docs = (documents if documents is not None else hashed).agg(F.count(F.lit(1))).scalar()
    freq = (hashed.select(F.explode(vector_entries(vec_col)).alias("_e"))
            .groupBy(F.col("_e.bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("doc_freq")))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return (F.broadcast(buckets).join(freq, "bucket", "left")
            .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))
            .withColumn("idf", F.log((docs + F.lit(1)) / (F.col("doc_freq") + F.lit(1)))))


def frequent_terms(df: DataFrame, tokens_col: str, min_df: int = 5, vocab_size: int = 5_000) -> DataFrame:
    """Terms by document frequency (repeats in a row count once), at least ``min_df``,
    the ``vocab_size`` most frequent kept, ties by term; ranked from 1."""
    doc_freq = (df.select(F.explode(F.array_distinct(tokens_col)).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
                .filter(F.col("doc_freq") >= min_df))
    order = [F.desc("doc_freq"), F.asc("term")]
    top = doc_freq.orderBy(*order).limit(vocab_size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def assemble_features(df: DataFrame, tokens_col: str = "lemmatized", text_col: str = "reviews",
                      polarity_col: str = "polarity", output_col: str = "features") -> DataFrame:
    """Unigram and bigram TF-IDF, polarity and text lengths in one model input vector.

    IDF weights are fitted on ``df`` itself.
    """
    staged = (df.withColumn("_bigrams", text.ngrams(tokens_col, 2))
              .withColumn("review_len", text.review_length(text_col).cast("double"))
              .withColumn("word_count", text.space_word_count(text_col).cast("double")))
    staged = hash_terms(staged, tokens_col, "_uni_tf", UNIGRAM_BUCKETS)
    staged = hash_terms(staged, "_bigrams", "_bi_tf", BIGRAM_BUCKETS)
    staged = fit_idf(staged, "_uni_tf", "_uni").transform(staged)
    staged = fit_idf(staged, "_bi_tf", "_bi").transform(staged)
    assembler = VectorAssembler(inputCols=["_uni", "_bi", polarity_col, "review_len", "word_count"],
                                outputCol=output_col, handleInvalid="keep")
    return assembler.transform(staged).drop("_bigrams", "_uni_tf", "_bi_tf", "_uni", "_bi")
