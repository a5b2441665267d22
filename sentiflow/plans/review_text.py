"""Jobs over the raw review file: labels, training text, cleaning, tokens, lemmas, polarity.

Each job reads ``review_records`` (and the word tables it needs) from ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.functions.ratings import rating_label, rating_to_int, review_date_parts as date_parts
from sentiflow.functions.ratings import training_text as training_text_col
from sentiflow.operators import textflow, words
from sentiflow.schema import REVIEW_FIELDS
from sentiflow.sources.tables import load_table, review_records, review_store

# Unicode White_Space, the characters Java's (?U)\s matches, as an RE2 class body.
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _clean_sql(x: str) -> str:
    """DuckDB form of the cleaning rules (RE2 needs no inline flags or look-behind)."""
    e = f"lower({x})"
    for pattern in [r"\[.*?\]", rf"https?://[^{_WS}]+|www\.[^{_WS}]+", r"<.*?>+", r"[[:punct:]]", r"\n",
                    r"[\pL\pN_]*\p{Nd}[\pL\pN_]*"]:
        e = f"regexp_replace({e}, '{pattern}', '', 'g')"
    return f"CASE WHEN {x} IS NULL OR regexp_full_match({x}, '[{_WS}]*') THEN '' ELSE {e} END"


def _stop_sql(x: str) -> str:
    return (f"array_to_string(list_filter(regexp_split_to_array({x}, '[{_WS}]+'), "
            f"lambda w: w <> '' AND NOT list_contains(sw.l, w)), ' ')")


_WORD_TABLES_SQL = """
sw AS (SELECT list(word) AS l FROM stop_words),
lm AS (SELECT map(list(form), list(lemma)) AS m FROM lemmas),
lx AS (SELECT map(list(word), list(score)) AS sc, map(list(word), list(intensity)) AS it FROM lexicon),
sp AS (SELECT list(DISTINCT word) AS l FROM spell_words)
"""


def _tokens_cte(source: str, text_expr: str, key: str = "record_seq", extra: str = "") -> str:
    """CTE chain giving t(key, reviews, processed, words, bigrams, lemmatized) in DuckDB."""
    return f"""WITH {_WORD_TABLES_SQL},
a AS (SELECT {key}{extra}, {text_expr} AS reviews FROM {source}),
b AS (SELECT a.*, {_clean_sql('reviews')} AS cleaned FROM a),
c AS (SELECT b.*, {_stop_sql('cleaned')} AS processed FROM b, sw),
d AS (SELECT c.*, string_split(processed, ' ') AS words FROM c),
t AS (SELECT d.*,
        list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) AS bigrams,
        list_filter(list_transform(words, lambda w: coalesce(lm.m[w], w)),
                    lambda w: w <> '' AND NOT regexp_full_match(w, '\\p{{P}}+')) AS lemmatized
      FROM d, lm)
"""


_TRAINING_TEXT_SQL = "coalesce(reviewText, 'Missing') || coalesce(summary, '')"


def rating_sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whole-star rating and three-way label (Unknown for no rating) of every record."""
    return review_records(spark, root).select(
        "record_seq", rating_to_int("overall").alias("rating"), rating_label("overall").alias("label"))


RATING_SENTIMENT_LABELS_SQL = """
SELECT record_seq, CAST(trunc(overall) AS INTEGER) AS rating,
       CASE WHEN overall IS NULL THEN 'Unknown' WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
            WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label
FROM review_records
"""


def training_text(spark: SparkSession, root: str) -> DataFrame:
    """Body followed directly by summary; a missing body reads 'Missing'."""
    return review_records(spark, root).select("record_seq", training_text_col().alias("reviews"))


TRAINING_TEXT_SQL = f"SELECT record_seq, {_TRAINING_TEXT_SQL} AS reviews FROM review_records"


def clean_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased review bodies without brackets, links, tags, punctuation, newlines or digit words."""
    return review_records(spark, root).select("record_seq", text.clean_text("reviewText").alias("cleaned_text"))


CLEAN_REVIEW_TEXT_SQL = f"SELECT record_seq, {_clean_sql('reviewText')} AS cleaned_text FROM review_records"


def _processed_records(spark: SparkSession, root: str) -> DataFrame:
    records = review_records(spark, root).select("record_seq", "reviewText")
    return textflow.processed(records, load_table(spark, root, "stop_words"), "reviewText")


def strip_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bodies with the listed stop words removed, order and repeats kept."""
    return _processed_records(spark, root).select("record_seq", "processed_text")


STRIP_STOP_WORDS_SQL = _tokens_cte("review_records", "reviewText") + \
    "SELECT record_seq, processed AS processed_text FROM t"


def review_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the processed bodies and their adjacent pairs."""
    return textflow.with_words(_processed_records(spark, root)).select("record_seq", "words", "bigrams")


REVIEW_BIGRAMS_SQL = _tokens_cte("review_records", "reviewText") + "SELECT record_seq, words, bigrams FROM t"


def lemmatize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Body tokens mapped to their lemmas, empty and punctuation-only tokens dropped."""
    staged = textflow.with_words(_processed_records(spark, root), bigrams_col=None).select("record_seq", "words")
    out = words.lemmatize(staged, load_table(spark, root, "lemmas"), "words", "lemmatized", key="record_seq")
    return out.select("record_seq", "lemmatized")


LEMMATIZE_REVIEWS_SQL = _tokens_cte("review_records", "reviewText") + "SELECT record_seq, lemmatized FROM t"


def lexicon_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity of each processed body, with intensifiers and negation."""
    staged = _processed_records(spark, root).select("record_seq", "processed_text")
    out = words.lexicon_polarity(staged, load_table(spark, root, "lexicon"), key="record_seq")
    return out.select("record_seq", "polarity")


def _polarity_sql(words_expr: str) -> str:
    value = (f"CASE WHEN coalesce(lx.sc[w], 0) <> 0 THEN greatest(-1.0, least(1.0, lx.sc[w]"
             f" * coalesce(CASE WHEN i > 1 THEN lx.it[{words_expr}[i - 1]] END, 1.0)"
             f" * CASE WHEN (i > 1 AND {words_expr}[i - 1] IN ('not', 'no', 'never'))"
             f" OR (i > 2 AND lx.it[{words_expr}[i - 1]] IS NOT NULL AND {words_expr}[i - 2] IN ('not', 'no', 'never'))"
             f" THEN -0.5 ELSE 1.0 END)) END")
    return (f"coalesce(list_avg(list_filter(list_transform({words_expr}, lambda w, i: {value}), "
            f"lambda v: v IS NOT NULL)), 0.0)")


LEXICON_POLARITY_SQL = _tokens_cte("review_records", "reviewText") + \
    f"SELECT record_seq, {_polarity_sql('words')} AS polarity FROM t, lx"


def review_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length and word counts of the training text, before and after lemmatization."""
    records = review_records(spark, root).select("record_seq", training_text_col("reviewText", "summary").alias("reviews"))
    staged = textflow.with_words(textflow.processed(records, load_table(spark, root, "stop_words"), "reviews"), bigrams_col=None)
    # Texts are counted before words meet their lemmas, so that join and shuffle carry numbers only.
    counted = staged.select(
        "record_seq", text.review_length("reviews").cast("int").alias("review_len"), text.space_word_count("reviews").cast("int").alias("word_count"),
        F.size("words").cast("int").alias("words_count"), "words")
    lemmatized = words.lemmatize(counted, load_table(spark, root, "lemmas"), key="record_seq", keep_input=False)
    return lemmatized.select("record_seq", "review_len", "word_count", "words_count", F.size("lemmatized").cast("int").alias("lemmatized_count"))


REVIEW_TEXT_STATS_SQL = _tokens_cte("review_records", _TRAINING_TEXT_SQL) + """
SELECT record_seq, CAST(length(reviews) AS INTEGER) AS review_len,
       CAST(len(string_split(reviews, ' ')) AS INTEGER) AS word_count,
       CAST(len(words) AS INTEGER) AS words_count, CAST(len(lemmatized) AS INTEGER) AS lemmatized_count
FROM t
"""


def _training_tokens(spark: SparkSession, root: str) -> DataFrame:
    records = review_records(spark, root).select("record_seq", "reviewerID", "reviewText", "summary")
    return textflow.training_tokens(records, load_table(spark, root, "stop_words"),
                                    load_table(spark, root, "lemmas"))


def empty_lemma_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Records whose training tokens are empty after cleaning, stop words and lemmas."""
    return _training_tokens(spark, root).filter(F.size("lemmatized") == 0).select(
        "record_seq", "reviewerID", "reviews")


EMPTY_LEMMA_REVIEWS_SQL = _tokens_cte("review_records", _TRAINING_TEXT_SQL, extra=", reviewerID") + \
    "SELECT record_seq, reviewerID, reviews FROM t WHERE len(lemmatized) = 0"


def lemma_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Records in all, with a token list, and with at least one training token."""
    return _training_tokens(spark, root).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("lemmatized").alias("non_null_rows"),
        F.count_if(F.size("lemmatized") > 0).alias("non_empty_rows"))


LEMMA_COVERAGE_SQL = _tokens_cte("review_records", _TRAINING_TEXT_SQL) + """
SELECT count(*) AS total_rows, count(lemmatized) AS non_null_rows,
       count(*) FILTER (WHERE len(lemmatized) > 0) AS non_empty_rows
FROM t
"""


def misspelled_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct body words found in neither the dictionary nor the domain list."""
    staged = textflow.with_words(_processed_records(spark, root), bigrams_col=None).select("record_seq", "words")
    out = words.misspellings(staged, load_table(spark, root, "spell_words"), key="record_seq")
    return out.select("record_seq", "misspelled", F.col("n_misspelled").cast("int").alias("n_misspelled"))


MISSPELLED_TOKENS_SQL = _tokens_cte("review_records", "reviewText") + """
, m AS (SELECT record_seq, list_sort(list_distinct(list_filter(list_transform(words, lambda w: lower(w)),
          lambda w: length(w) >= 2 AND NOT regexp_full_match(w, '\\p{Nd}+') AND NOT list_contains(sp.l, w))))
          AS misspelled FROM t, sp)
SELECT record_seq, misspelled, CAST(len(misspelled) AS INTEGER) AS n_misspelled FROM m
"""


def featurize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Serving-time text columns of every stored review (body only, no lemmas)."""
    store = review_store(spark, root).select("_id", "reviewText")
    out = textflow.serving_features(store, load_table(spark, root, "stop_words"),
                                    load_table(spark, root, "lexicon"), "reviewText", key="_id")
    return out.select("_id", "cleaned_text", "processed_text", "polarity", "words", "bigrams")


FEATURIZE_REVIEWS_SQL = _tokens_cte("review_store", "coalesce(reviewText, '')", key="_id") + \
    f"SELECT _id, cleaned AS cleaned_text, processed AS processed_text, {_polarity_sql('words')} AS polarity, " \
    "words, bigrams FROM t, lx"


def review_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Month, day and year text of the review date and the date itself when well formed."""
    parts = date_parts("reviewTime")
    return review_records(spark, root).select("record_seq", *[c.alias(n) for n, c in parts.items()])


REVIEW_DATE_PARTS_SQL = """
SELECT record_seq,
       string_split(string_split(reviewTime, ',')[1], ' ')[1] AS month,
       CASE WHEN len(string_split(string_split(reviewTime, ',')[1], ' ')) >= 2
            THEN string_split(string_split(reviewTime, ',')[1], ' ')[2] END AS day,
       CASE WHEN len(string_split(reviewTime, ',')) >= 2 THEN trim(string_split(reviewTime, ',')[2], ' ') END AS year,
       CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}')
            THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS review_date
FROM review_records
"""


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Groups of records equal in all nine review fields (null equals null)."""
    records = review_records(spark, root)
    groups = records.groupBy(*REVIEW_FIELDS).agg(F.min("record_seq").alias("first_seq"),
                                                 F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("first_seq", "copies", "reviewerID", "asin",
                                                      "unixReviewTime")


DUPLICATE_REVIEWS_SQL = """
SELECT min(record_seq) AS first_seq, count(*) AS copies, reviewerID, asin, unixReviewTime
FROM review_records
GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
HAVING count(*) >= 2
"""


def product_rating_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per product of the review file: rows, rows per rating label and mean rating."""
    records = review_records(spark, root).withColumn("_label", rating_label("overall"))
    labels = [("positive", "Positive"), ("neutral", "Neutral"), ("negative", "Negative"), ("unknown", "Unknown")]
    return records.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("_label") == value).alias(name) for name, value in labels],
        F.avg("overall").alias("mean_rating"))


PRODUCT_RATING_SENTIMENT_SQL = """
WITH r AS (SELECT asin, overall,
                  CASE WHEN overall IS NULL THEN 'Unknown' WHEN CAST(trunc(overall) AS INTEGER) = 3 THEN 'Neutral'
                       WHEN CAST(trunc(overall) AS INTEGER) > 3 THEN 'Positive' ELSE 'Negative' END AS label
           FROM review_records)
SELECT asin, count(*) AS reviews,
       count(*) FILTER (WHERE label = 'Positive') AS positive, count(*) FILTER (WHERE label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE label = 'Negative') AS negative, count(*) FILTER (WHERE label = 'Unknown') AS unknown,
       avg(overall) AS mean_rating
FROM r GROUP BY asin
"""

