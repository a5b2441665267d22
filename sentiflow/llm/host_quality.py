"""Drop low-quality documents by rules on their words and by the record of the host they come from.

Each document is held against a few rules.  A host's failures are counted, and its failure rate is
shrunk towards that of all hosts with a beta prior fitted to the hosts, so that a host with few
documents isn't judged by chance.  Documents of a host whose shrunk rate is too high go as well.
Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import tables

#: ASCII white space, which parts words.
BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A document may have this many symbols for each 100 words, and this share of repeated lines.
MOST_SYMBOLS_PERCENT = 10
MOST_REPEATED_LINES_PERCENT = 30
#: Shrunk failure rate from which a host's documents are dropped.
MOST_HOST_FAILURES = 0.5


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many of ``words`` lie in a ``size``-word window that occurs twice or more among them."""
    def covered(windows: Column) -> Column:
        # Sorted (window, place) pairs put equal windows side by side.
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _bind(pairs, lambda p: F.transform(F.filter(p, lambda x, i: (
            x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"]))), lambda x: x["i"]))
        return _bind(F.sort_array(again), lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(size)), F.lit(size))),
            F.lit(0), lambda total, x: total + x))

    windows = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: F.xxhash64(F.slice(words, i, size))))
    return F.coalesce(_bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0)).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each text (doc_id, source, text); null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, BLANKS, " " * len(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    return docs.select(
        "doc_id", "source",
        _bind(F.filter(F.split(spaced, " +"), lambda w: w != ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), repeated_window_words(words).alias("n_repeat_words"))).alias("of_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
    ).select("doc_id", "source", "of_words.n_words", "word_chars", "n_symbols", F.col("lines.again").alias("n_dup_lines"),
             "of_words.n_repeat_words", F.col("lines.n").alias("n_lines"))


def host_rates(judged: DataFrame) -> DataFrame:
    """Each host's documents, failures and failure rate after shrinking (source, ``failed``).

    The beta prior's mean and weight are fitted to the hosts' own rates by their moments, each host
    counted by its documents.  A null host is a host of its own.
    """
    hosts = judged.groupBy("source").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(F.sum("failures").alias("f"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * rate * rate).alias("squares")).first()
    mean = (prior["f"] or 0) / max(prior["n"] or 0, 1)
    spread = (prior["squares"] or 0) / max(prior["n"] or 0, 1) - mean * mean
    # Binomial noise explains part of the spread between hosts; the prior explains the rest.
    noise = mean * (1 - mean) * (prior["hosts"] or 0) / max(prior["n"] or 0, 1)
    weight = min(max(mean * (1 - mean) / max(spread - noise, 1e-6) - 1, 1.0), 1e4)
    return hosts.withColumn("host_rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document (doc_id, source, text).

    ``base_failed`` marks too few words or too much repetition.  ``kept`` is false for those, for
    texts full of symbols or repeated lines, and for all documents of a host that mostly fails.
    """
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    measured = text_measures(docs).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats)
    symbols = 100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > MOST_REPEATED_LINES_PERCENT * F.col("n_lines")
    judged = tables.written(measured.withColumn("failed", F.col("base_failed") | symbols | lines), "text-measures")
    rates = host_rates(judged).select(F.col("source").alias("_host"), "host_rate")
    joined = tables.join_hot(judged.withColumn("_host", F.coalesce("source", F.lit("\u0000"))),
                             rates.withColumn("_host", F.coalesce("_host", F.lit("\u0000"))), ["_host"])
    return joined.withColumn("kept", ~F.col("failed") & (F.col("host_rate") < MOST_HOST_FAILURES))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge(tables.read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
