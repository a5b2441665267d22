"""Review text rules as Column expressions.

Cleaning, splitting and bigrams are plain Spark string and array functions,
so they run inside whole-stage code generation (array lambdas run in the JVM).
Rules that need a word table (stop words, lemmas, lexicon, spelling) are
DataFrame operators in ``sentiflow.operators.words``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning steps, applied in this order after lower-casing; each match is deleted.
# (?d) lets "." cross "\r" but not "\n".  \p{Punct} is ASCII punctuation only; it
# and "\n" are single characters, so one pass deletes both.  The last pattern
# is a maximal run of Unicode word characters holding a decimal digit, written
# possessively so each word is scanned once.
CLEANING_PATTERNS = [
    r"(?d)\[.*?\]",
    r"(?U)https?://\S+|www\.\S+",
    r"(?d)<.*?>+",
    r"[\p{Punct}\n]",
    r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_&&[^\p{Nd}]]*+\p{Nd}[\p{L}\p{N}_]*+",
]

BLANK = r"(?U)^\s*$"
WHITESPACE_RUN = r"(?U)\s+"
# Java's plain \s, the set Spark ML's Tokenizer splits on.
_JAVA_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case, then delete brackets, links, tags, punctuation, newlines and words with digits.

    Null or whitespace-only text gives ``""``.
    """
    t = _col(text)
    out = F.lower(t)
    for pattern in CLEANING_PATTERNS:
        out = F.regexp_replace(out, pattern, "")
    return F.when(t.isNull() | t.rlike(BLANK), F.lit("")).otherwise(out)


def split_words(text: Column | str) -> Column:
    """Pieces of the text between runs of Unicode whitespace, empty pieces dropped."""
    return F.filter(F.split(F.coalesce(_col(text), F.lit("")), WHITESPACE_RUN), lambda w: w != "")


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at each whitespace character, like Spark ML's ``Tokenizer``.

    Empty pieces at the end are dropped, leading and inner ones kept:
    ``""`` gives ``[""]``, ``"a  b"`` gives ``["a", "", "b"]``, ``"a "`` gives ``["a"]``.
    """
    t = F.lower(_col(text))
    stripped = F.regexp_replace(t, _JAVA_SPACE + "+$", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _JAVA_SPACE)))


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Runs of ``n`` neighbouring tokens joined by one space; fewer than ``n`` tokens give []."""
    arr = _col(tokens)
    if n == 1:
        return arr
    starts = F.slice(arr, 1, F.greatest(F.size(arr) - (n - 1), F.lit(0)))
    return F.transform(
        starts,
        lambda w, i: F.array_join(F.slice(arr, i + 1, n), " "),
    )


def review_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text))


def space_word_count(text: Column | str) -> Column:
    """Pieces when split at every single space, empty pieces kept (``""`` counts 1)."""
    return F.size(F.split(_col(text), " "))


def punctuation_only(word: Column) -> Column:
    """True for a token made only of Unicode punctuation characters."""
    return word.rlike(r"^\p{P}+$")
