"""Jobs that build the models' term features from the raw review file.

Training tokens are the lemmatized tokens of the training text (body then
summary); terms are their adjacent pairs (bigrams) or the tokens themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.functions.ratings import training_text
from sentiflow.operators import features, textflow, words
from sentiflow.plans.review_text import _TRAINING_TEXT_SQL, _tokens_cte
from sentiflow.sources.tables import load_table, review_records


def training_token_frame(spark: SparkSession, root: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """record_seq, reviews, lemmatized (and ``columns``) of every review record."""
    records = review_records(spark, root).select("record_seq", "reviewText", "summary", *columns)
    return textflow.training_tokens(records, load_table(spark, root, "stop_words"),
                                    load_table(spark, root, "lemmas"))


def label_index(spark: SparkSession, root: str) -> DataFrame:
    """Class numbering for training: by frequency (ties alphabetical) and alphabetically."""
    return features.label_index(features.labeled(review_records(spark, root).select("overall")))


LABEL_INDEX_SQL = """
WITH l AS (SELECT CASE WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
                       WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label
           FROM review_records WHERE overall IS NOT NULL),
     c AS (SELECT label, count(*) AS reviews FROM l GROUP BY label)
SELECT label, reviews,
       CAST(row_number() OVER (ORDER BY reviews DESC, label) - 1 AS DOUBLE) AS frequency_index,
       CAST(row_number() OVER (ORDER BY label) - 1 AS DOUBLE) AS alphabet_index
FROM c
"""


def hashed_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """(record_seq, bucket, count) of training-token bigrams in 5,000 hashed buckets."""
    tokens = training_token_frame(spark, root).withColumn("bigrams", text.ngrams("lemmatized", 2))
    return features.term_counts(tokens, "record_seq", "bigrams", features.BIGRAM_BUCKETS)


def hashed_unigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """(record_seq, bucket, count) of training tokens in 10,000 hashed buckets."""
    tokens = training_token_frame(spark, root)
    return features.term_counts(tokens, "record_seq", "lemmatized", features.UNIGRAM_BUCKETS)


def _hashed_bigrams(spark: SparkSession, root: str) -> DataFrame:
    tokens = training_token_frame(spark, root).withColumn("bigrams", text.ngrams("lemmatized", 2))
    return features.hash_terms(tokens.select("record_seq", "bigrams"), "bigrams", "raw_features")


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    """Document frequency and IDF of every bigram bucket over all review records."""
    return features.idf_table(_hashed_bigrams(spark, root), "raw_features", features.BIGRAM_BUCKETS,
                              documents=review_records(spark, root).select("record_seq"))


def bigram_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """(record_seq, bucket, weight) of the bigram TF-IDF vectors, zero weights left out."""
    # The IDF fit and the weighting both read the term counts: checkpoint them once.
    hashed = _hashed_bigrams(spark, root).checkpoint()
    weighted = features.fit_idf(hashed).transform(hashed)
    return (weighted.select("record_seq", F.explode(features.vector_entries("tfidf")).alias("_e"))
            .select("record_seq", F.col("_e.bucket").alias("bucket"), F.col("_e.value").alias("weight"))
            .filter(F.col("weight") != 0))


def frequent_terms(spark: SparkSession, root: str, min_df: int = 5, vocab_size: int = 5_000) -> DataFrame:
    """The vocabulary by document frequency of training tokens."""
    return features.frequent_terms(training_token_frame(spark, root), "lemmatized", min_df, vocab_size)


def assembled_features(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and bigram TF-IDF, polarity and lengths of each record in one vector."""
    records = review_records(spark, root).select("record_seq", training_text("reviewText", "summary").alias("reviews"))
    staged = textflow.with_words(textflow.processed(records, load_table(spark, root, "stop_words"), "reviews"), bigrams_col=None)
    scored = words.lemmas_and_polarity(staged.select("record_seq", "reviews", "words"), load_table(spark, root, "lemmas"),
                                       load_table(spark, root, "lexicon"), key="record_seq")
    # Two IDF fits and the assembly read these rows: checkpoint them once.
    out = features.assemble_features(scored.checkpoint())
    return out.select("record_seq", "features")


FREQUENT_TERMS_SQL = _tokens_cte("review_records", _TRAINING_TEXT_SQL) + """
, dt AS (SELECT unnest(list_distinct(lemmatized)) AS term FROM t),
  f AS (SELECT term, count(*) AS doc_freq FROM dt GROUP BY term HAVING count(*) >= 5)
SELECT term, doc_freq, CAST(row_number() OVER (ORDER BY doc_freq DESC, term) AS INTEGER) AS rank
FROM f ORDER BY doc_freq DESC, term LIMIT 5000
"""
