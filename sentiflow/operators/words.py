"""Rules that need a word table: stop words, lemmas, lexicon polarity, spelling.

The word tables are small and fixed (a few thousand rows) while reviews grow
without bound, so each rule explodes a review's tokens, joins the word table
*broadcast* (the review side is never shuffled for the join), and gathers the
tokens back per review key.  The gather is an aggregation on the key that
Spark partially combines inside each map task (all tokens of a review sit in
the same task), so the shuffle carries one row per review.  The rest of the
review travels with its first token only, so a long review is not copied
once per token.

Every word table is size-checked before it is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions import text

# Word tables larger than this are joined with a shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Lemma tables of up to so many rows are looked up within each row instead of joined.
LOOKUP_ROW_LIMIT = 500_000
# A stop-word list is held in every task's memory; refuse absurd sizes.
STOP_LIST_LIMIT = 100_000
# Words that flip the polarity of the scored word after them.
NEGATORS = ["not", "no", "never"]


def small_side(table: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``table`` marked for broadcast when it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def word_list(table: DataFrame, col: str = "word", limit: int = STOP_LIST_LIMIT) -> list[str]:
    """The words of a small table as a Python list, refusing tables over ``limit`` rows."""
    rows = table.select(col).where(F.col(col).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"word table has more than {limit} words; it is not a stop-word list")
    return sorted(r[0] for r in rows)


def strip_stop_words(df: DataFrame, stop_words: DataFrame | list[str], input_col: str = "cleaned_text",
                     output_col: str = "processed_text") -> DataFrame:
    """Drop listed words (exact, case-sensitive), keep order and repeats, join with single spaces.

    The text is split on runs of Unicode whitespace; empty pieces are dropped.
    Matching uses Spark ML's ``StopWordsRemover`` (a hash-set lookup in the JVM).
    """
    words = stop_words if isinstance(stop_words, list) else word_list(stop_words)
    pieces = f"_{output_col}_pieces"
    kept = f"_{output_col}_kept"
    remover = StopWordsRemover(inputCol=pieces, outputCol=kept, stopWords=list(words) + [""],
                               caseSensitive=True)
    staged = df.withColumn(pieces, F.split(F.coalesce(F.col(input_col), F.lit("")), text.WHITESPACE_RUN))
    return remover.transform(staged).withColumn(output_col, F.array_join(F.col(kept), " ")).drop(pieces, kept)


def _token_rows(df: DataFrame, key: str, tokens: Column, left_out: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """One row per token (``_pos``, ``_tok``); a review without tokens keeps one null-token row.

    The review's other columns but those ``left_out`` ride along as ``_carry`` on its first row only.
    """
    others = [c for c in df.columns if c != key and c not in left_out]
    exploded = df.select(key, *others, F.posexplode_outer(tokens).alias("_pos", "_tok"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    carry = [F.when(first, F.struct(*others)).alias("_carry")] if others else []
    return exploded.select(key, *carry, "_pos", "_tok"), others


def _gather(rows: DataFrame, key: str, others: list[str], aggregates: dict[str, Column],
            order: list[str]) -> DataFrame:
    carry = [F.first("_carry", ignorenulls=True).alias("_carry")] if others else []
    gathered = rows.groupBy(key).agg(*carry, *[agg.alias(name) for name, agg in aggregates.items()])
    cols = [F.col(key)] + [F.col("_carry." + c).alias(c) for c in others] + [F.col(n) for n in aggregates]
    out = gathered.select(*cols)
    return out.select(*order)


def _keyed(df: DataFrame, key: str | None) -> tuple[DataFrame, str]:
    if key is not None:
        return df, key
    # A per-row id that is unique across tasks; it lives only inside this plan.
    return df.withColumn("_row_id", F.monotonically_increasing_id()), "_row_id"


def _with_previous(tokens: Column) -> Column:
    """Each token with the one and two tokens before it, as structs (w, p1, p2); linear in length."""
    none = F.array(F.lit(None).cast("string"))
    n = F.size(tokens)
    p1 = F.concat(none, F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))))
    p2 = F.concat(none, none, F.slice(tokens, 1, F.greatest(n - 2, F.lit(0))))
    zipped = F.arrays_zip(tokens.alias("w"), p1.alias("p1"), p2.alias("p2"))
    return F.slice(zipped, 1, n)


def _is_word(token: Column) -> Column:
    return token.isNotNull() & (token != "") & ~text.punctuation_only(token)


def lemma_lookup(forms: list[str], lemmas: list[str]) -> Callable[[Column | str], Column]:
    """The rule of ``lemmatize`` as a column function, for a word table that fits in a task's memory.

    Each row's tokens are looked up where the row is, so nothing is shuffled.  A form listed more than
    once gives all its lemmas, in alphabetical order.
    """
    pairs = sorted((form, form if lemma is None else lemma) for form, lemma in zip(forms, lemmas) if form is not None)
    known, first, times = np.unique(np.array([form for form, _ in pairs], object), return_index=True, return_counts=True)
    known, found = pa.array(known, pa.string()), pa.array([lemma for _, lemma in pairs], pa.string())
    # The last entry stands for tokens that the table lacks.
    first, times = np.append(first, 0), np.append(times, 1)

    def look_up(tokens: pa.Array) -> pa.Array:
        given = tokens.flatten().cast(pa.string())
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())])
        at = pc.fill_null(pc.index_in(given, known), -1).to_numpy()
        ends = np.concatenate([[0], np.cumsum(times[at])])
        token = np.repeat(np.arange(len(at)), times[at])
        place = np.where(at[token] < 0, len(found) + token, first[at[token]] + np.arange(len(token)) - ends[token])
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.concat_arrays([found, given]).take(pa.array(place)))

    mapped = F.arrow_udf(look_up, "array<string>")
    return lambda tokens: F.filter(mapped(tokens), _is_word)


def _with_lemmas(rows: DataFrame, lemmas: DataFrame, token: str) -> tuple[DataFrame, Column]:
    """Token rows joined to their lemma, and the aggregate that lists a review's lemmas in order."""
    table = small_side(lemmas.select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma")))
    mapped = rows.join(table, F.col(token) == F.col("_form"), "left").withColumn("_out", F.coalesce(F.col("_lemma"), F.col(token)))
    ordered = F.array_sort(F.collect_list(F.when(_is_word(F.col("_out")), F.struct("_pos", "_out"))))
    return mapped, F.transform(ordered, lambda s: s["_out"])


def lemmatize(df: DataFrame, lemmas: DataFrame, input_col: str = "words", output_col: str = "lemmatized",
              key: str | None = None, keep_input: bool = True) -> DataFrame:
    """Replace each token by its lemma (forms are unique), keep unknown tokens, then drop
    empty and punctuation-only tokens.  Order and repeats are kept; null or [] gives [].

    ``key`` must be unique per row; without one a temporary row id is used.  Without ``keep_input``
    the input tokens are left out of the result and of the shuffle.
    """
    base, k = _keyed(df, key)
    rows, others = _token_rows(base, k, F.col(input_col), () if keep_input else (input_col,))
    mapped, listed = _with_lemmas(rows, lemmas, "_tok")
    kept = [c for c in base.columns if keep_input or c != input_col]
    out = _gather(mapped, k, others, {output_col: listed}, kept + [output_col])
    return out.drop("_row_id") if key is None else out


def _with_polarity(rows: DataFrame, lexicon: DataFrame, negators: list[str]) -> tuple[DataFrame, Column]:
    """Rows of ``_with_previous`` tokens joined to the lexicon, and the aggregate that is a review's polarity."""
    lex = lexicon.select("word", "score", "intensity")
    scored = small_side(lex.filter(F.col("score") != 0).select(F.col("word").alias("_w"),
                                                               F.col("score").alias("_score")))
    before = small_side(lex.select(F.col("word").alias("_p1"), F.col("intensity").alias("_boost")))
    joined = (rows.withColumn("_w", F.col("_tok.w")).withColumn("_p1", F.col("_tok.p1"))
              .join(scored, "_w", "left").join(before, "_p1", "left"))
    negated = (F.col("_p1").isin(*negators)
               | (F.col("_boost").isNotNull() & F.col("_tok.p2").isin(*negators)))
    raw = F.col("_score") * F.coalesce(F.col("_boost"), F.lit(1.0)) * F.when(negated, F.lit(-0.5)).otherwise(1.0)
    # greatest/least skip nulls, so unscored words must stay null explicitly.
    value = F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return joined, F.coalesce(F.avg(value), F.lit(0.0))


def lexicon_polarity(df: DataFrame, lexicon: DataFrame, input_col: str = "processed_text",
                     output_col: str = "polarity", key: str | None = None,
                     negators: list[str] = NEGATORS) -> DataFrame:
    """Mean clamped lexicon score of the scored words of the text split on single spaces.

    A word is scored when its lexicon score is not 0.  Its value is the score,
    times the intensity of the word right before it when that word is in the
    lexicon, times -0.5 when a negator stands right before it or right before
    that preceding lexicon word; each value is clamped to [-1, 1].  No scored
    word (and null or empty text) gives 0.0.
    """
    base, k = _keyed(df, key)
    split = base.withColumn("_words", F.split(F.coalesce(F.col(input_col), F.lit("")), " "))
    rows, others = _token_rows(split, k, _with_previous(F.col("_words")), ("_words",))
    joined, polarity = _with_polarity(rows, lexicon, negators)
    out = _gather(joined, k, others, {output_col: polarity}, base.columns + [output_col])
    return out.drop("_row_id") if key is None else out


def lemmas_and_polarity(df: DataFrame, lemmas: DataFrame, lexicon: DataFrame, input_col: str = "words",
                        key: str = "record_seq", negators: list[str] = NEGATORS) -> DataFrame:
    """``lemmatized`` and ``polarity`` of each review's tokens from one pass over them; the tokens are left out."""
    rows, others = _token_rows(df, key, _with_previous(F.col(input_col)), (input_col,))
    joined, polarity = _with_polarity(rows, lexicon, negators)
    mapped, listed = _with_lemmas(joined, lemmas, "_w")
    return _gather(mapped, key, others, {"lemmatized": listed, "polarity": polarity},
                   [c for c in df.columns if c != input_col] + ["lemmatized", "polarity"])


def misspellings(df: DataFrame, spell_words: DataFrame, input_col: str = "words",
                 output_col: str = "misspelled", count_col: str = "n_misspelled",
                 key: str | None = None, set_limit: int = STOP_LIST_LIMIT) -> DataFrame:
    """Distinct lower-cased words of length >= 2, not all digits, found in no word list; sorted.

    When the known-word list holds at most ``set_limit`` words it is applied
    as a JVM hash set on each review's array (Spark ML's ``StopWordsRemover``),
    with no explode and no shuffle.  A larger list is joined instead (shuffle
    join beyond the broadcast bound) and the words gathered per review.
    """
    lowered = F.transform(F.col(input_col), lambda w: F.lower(w))

    def keep(w: Column) -> Column:
        return (F.char_length(w) >= 2) & ~w.rlike(r"^\p{Nd}+$")

    known_count = spell_words.select("word").distinct().limit(set_limit + 1).count()
    if known_count <= set_limit:
        known = word_list(spell_words, "word", set_limit)
        staged = df.withColumn("_lowered", F.coalesce(lowered, F.array().cast("array<string>")))
        remover = StopWordsRemover(inputCol="_lowered", outputCol="_unknown", stopWords=known, caseSensitive=True)
        out = remover.transform(staged).withColumn(
            output_col, F.array_sort(F.array_distinct(F.filter("_unknown", keep))))
        return out.drop("_lowered", "_unknown").withColumn(count_col, F.size(output_col))
    base, k = _keyed(df, key)
    rows, others = _token_rows(base, k, lowered)
    table = spell_words.select(F.col("word").alias("_tok")).distinct().withColumn("_known", F.lit(True))
    joined = rows.join(small_side(table), "_tok", "left")
    unknown = F.col("_tok").isNotNull() & keep(F.col("_tok")) & F.col("_known").isNull()
    words = F.array_sort(F.collect_set(F.when(unknown, F.col("_tok"))))
    out = _gather(joined, k, others, {output_col: words}, base.columns + [output_col])
    out = out.withColumn(count_col, F.size(output_col))
    return out.drop("_row_id") if key is None else out
