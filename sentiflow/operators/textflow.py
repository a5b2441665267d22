"""The review text pipeline as DataFrame steps: clean, strip stop words, split, bigrams, lemmas.

Training reads the body followed by the summary and lemmatizes; serving reads
the body alone and skips lemmas.  Both share these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.functions.ratings import training_text
from sentiflow.operators import words


def processed(df: DataFrame, stop_words: DataFrame | list[str], input_col: str,
              cleaned_col: str = "cleaned_text", processed_col: str = "processed_text") -> DataFrame:
    """Add the cleaned text and the stop-word-free text of ``input_col``."""
    cleaned = df.withColumn(cleaned_col, text.clean_text(input_col))
    return words.strip_stop_words(cleaned, stop_words, cleaned_col, processed_col)


def with_words(df: DataFrame, processed_col: str = "processed_text", words_col: str = "words",
               bigrams_col: str | None = "bigrams") -> DataFrame:
    """Tokens of the processed text and, when ``bigrams_col`` is given, their adjacent pairs."""
    out = df.withColumn(words_col, text.tokenize(processed_col))
    if bigrams_col:
        out = out.withColumn(bigrams_col, text.ngrams(words_col, 2))
    return out


def training_tokens(records: DataFrame, stop_words: DataFrame | list[str], lemmas: DataFrame,
                    key: str = "record_seq", output_col: str = "lemmatized", in_place: bool = False) -> DataFrame:
    """Add ``reviews`` (training text), ``words`` and the lemmatized training tokens.

    ``in_place`` looks lemmas up within each row, without a shuffle, if the lemma table is small.  A
    filter on the tokens would then work them out again.
    """
    with_text = records.withColumn("reviews", training_text("reviewText", "summary"))
    staged = with_words(processed(with_text, stop_words, "reviews"), bigrams_col=None).drop("cleaned_text", "processed_text")
    known = lemmas.select("form", "lemma").limit(words.LOOKUP_ROW_LIMIT + 1).collect() if in_place else []
    if not in_place or len(known) > words.LOOKUP_ROW_LIMIT:
        return words.lemmatize(staged, lemmas, "words", output_col, key)
    return staged.withColumn(output_col, words.lemma_lookup([row.form for row in known], [row.lemma for row in known])("words"))


def body_words(df: DataFrame, stop_words: DataFrame | list[str], text_col: str = "reviewText") -> DataFrame:
    """Add ``words`` and ``bigrams`` of a review body by the serving rules, without its polarity."""
    staged = with_words(processed(df.withColumn("_body", F.coalesce(F.col(text_col), F.lit(""))), stop_words, "_body"))
    return staged.drop("_body", "cleaned_text", "processed_text")


def serving_features(df: DataFrame, stop_words: DataFrame | list[str], lexicon: DataFrame,
                     text_col: str = "reviewText", key: str | None = None) -> DataFrame:
    """Serving-time columns of a review body: cleaned, processed, polarity, words, bigrams."""
    base = df.withColumn("_body", F.coalesce(F.col(text_col), F.lit("")))
    staged = with_words(processed(base, stop_words, "_body"))
    scored = words.lexicon_polarity(staged, lexicon, "processed_text", "polarity", key)
    return scored.drop("_body")
