"""Column rules on hand-written inputs: cleaning, stop words, tokens, bigrams, labels, dates."""

import pytest
from pyspark.sql import functions as F

from sentiflow.functions import display, ratings, text
from sentiflow.operators import stages, words

CLEAN_CASES = [
    ("Great [sic] cable!", "great  cable", "great cable"),
    ("See https://x.co/a?b=1 or www.y.com now", "see  or  now", "see"),
    ("<b>Loud</b> amp", "loud amp", "loud amp"),
    ("line one\nline two", "line oneline two", "line oneline two"),
    ("mp3 player 10/10", " player ", "player"),
    ("Don't buy, it's bad", "dont buy its bad", "dont buy bad"),
    ("It is not well-made, not good", "it is not wellmade not good", "not wellmade not good"),
    ("café2go naïve", " naïve", "naïve"),
    ("it’s fine", "it’s fine", "it’s fine"),
    ("[a\nb] c", "ab c", "ab c"),
    ("[a\rb] c", " c", "c"),
    ("a < b > c", "a  c", "c"),
    ("   ", "", ""),
    (None, "", ""),
]

# A small stop list for these cases; the words with apostrophes can never match cleaned text.
STOP = ["a", "it", "is", "its", "or", "the", "b", "now", "don't", "it's"]


def test_clean_and_strip(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN_CASES)], "k int, t string")
    out = words.strip_stop_words(df.withColumn("cleaned_text", text.clean_text("t")), STOP)
    got = {r.k: (r.cleaned_text, r.processed_text) for r in out.collect()}
    for i, (_, cleaned, processed) in enumerate(CLEAN_CASES):
        assert got[i] == (cleaned, processed), CLEAN_CASES[i]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("it is not  the end it",)], "cleaned_text string")
    row = words.strip_stop_words(df, ["it", "is", "the"]).first()
    assert row.processed_text == "not end"


@pytest.mark.parametrize("value,expected", [("", [""]), ("a  b", ["a", "", "b"]), ("a ", ["a"]), ("A B", ["a", "b"])])
def test_tokenize(spark, value, expected):
    assert spark.range(1).select(text.tokenize(F.lit(value)).alias("w")).first().w == expected


@pytest.mark.parametrize("tokens,expected", [(["a", "b", "c"], ["a b", "b c"]), (["a"], []), ([], [])])
def test_bigrams(spark, tokens, expected):
    df = spark.createDataFrame([(tokens,)], "t array<string>")
    assert df.select(text.ngrams("t", 2).alias("g")).first().g == expected


def test_training_text_and_labels(spark):
    df = spark.createDataFrame([("Nice tone", "Good", "5.0"), (None, "Ok", "4"), ("x", None, "3"),
                                (None, None, "3.9"), ("y", "z", "2"), ("y", "z", "0"), ("y", "z", None),
                                ("y", "z", "abc")], "reviewText string, summary string, overall string")
    rows = df.select(ratings.training_text().alias("t"), ratings.rating_label("overall").alias("l")).collect()
    assert [r.t for r in rows[:4]] == ["Nice toneGood", "MissingOk", "x", "Missing"]
    assert [r.l for r in rows] == ["Positive", "Positive", "Neutral", "Neutral", "Negative", "Negative",
                                   "Unknown", "Unknown"]


def test_text_stats(spark):
    row = spark.range(1).select(text.review_length(F.lit("")).alias("n"),
                                text.space_word_count(F.lit("")).alias("w"),
                                text.space_word_count(F.lit("a ")).alias("w2")).first()
    assert (row.n, row.w, row.w2) == (0, 1, 2)


def test_date_parts(spark):
    df = spark.createDataFrame([("09 3, 2013",), ("x",), (" 06  13, 2011",), (None,), ("13 40, 2013",)], "rt string")
    parts = ratings.review_date_parts("rt")
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert (rows[0].month, rows[0].day, rows[0].year, str(rows[0].review_date)) == ("09", "3", "2013", "2013-09-03")
    assert (rows[1].month, rows[1].day, rows[1].year, rows[1].review_date) == ("x", None, None, None)
    assert (rows[2].month, rows[2].day, rows[2].review_date) == ("", "06", None)
    assert rows[3].month is None and rows[4].review_date is None


def test_iso_timestamp_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1700000000,)], "e long").withColumn("ts", F.lit(None).cast("timestamp"))
        assert df.select(ratings.iso_timestamp("ts", "e").alias("x")).first().x == "2023-11-14T22:13:20+00:00"
        df2 = spark.range(1).select(F.expr("timestamp_micros(1700000000123456)").alias("ts"), F.lit(None).alias("e"))
        assert df2.select(ratings.iso_timestamp("ts", "e").alias("x")).first().x == "2023-11-14T22:13:20.123456"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("value,band,label", [(0.125, "positive", "0.13"), (-0.125, "negative", "-0.13"),
                                              (-0.001, "negative", "-0.00"), (0.0, "neutral", "0.00"),
                                              (None, "neutral", "N/A"), (1.0, "positive", "1.00")])
def test_polarity_display(spark, value, band, label):
    df = spark.createDataFrame([(value,)], "p double")
    row = df.select(display.polarity_band("p").alias("b"), display.polarity_label("p").alias("l")).first()
    assert (row.b, row.l) == (band, label)


def test_lexicon_polarity_examples(spark):
    # A made-up lexicon: one scored word and one intensifier.
    lexicon = spark.createDataFrame([("good", 0.7, 1.0), ("tres", 0.0, 1.5), ("bad", -0.4, 1.0)],
                                    "word string, score double, intensity double")
    df = spark.createDataFrame([(1, "not tres good"), (2, "tres good"), (3, "good"), (4, ""), (5, None),
                                (6, "no bad good")], "k long, processed_text string")
    got = {r.k: r.polarity for r in words.lexicon_polarity(df, lexicon, key="k").collect()}
    assert got[1] == pytest.approx(-0.525)
    assert got[2] == pytest.approx(1.0)
    assert got[3] == pytest.approx(0.7)
    assert got[4] == 0.0 and got[5] == 0.0
    # "good" follows the lexicon word "bad", which follows "no": both are negated.
    assert got[6] == pytest.approx((0.2 - 0.35) / 2)


def test_lemmatize_example(spark):
    lemmas = spark.createDataFrame([("wentor", "went"), ("went", "go")], "form string, lemma string")
    df = spark.createDataFrame([(1, ["wentor", "", "ok", "!!", "—"]), (2, []), (3, None)], "k long, words array<string>")
    got = {r.k: r.lemmatized for r in words.lemmatize(df, lemmas, key="k").collect()}
    assert got == {1: ["went", "ok"], 2: [], 3: []}


def test_lemmas_are_looked_up_without_a_shuffle(spark, capsys):
    lemmas = [("went", "go"), ("ears", "ear"), ("left", "leave"), ("left", "left"), ("gone", None), ("dot", "."), (None, "x"), ("ears", "ear")]
    rows = [(1, ["went", "", "left", "!!", "ears", None, "new"]), (2, []), (3, None), (4, ["gone", "dot", "é"]), (5, ["ears"])]
    df = spark.createDataFrame(rows, "k long, words array<string>").coalesce(1)
    for table in (lemmas, []):
        joined = words.lemmatize(df, spark.createDataFrame(table, "form string, lemma string"), key="k")
        stage = stages.Lemmatizer(inputCol="words", outputCol="lemmatized", forms=[f for f, _ in table if f], lemmas=[x or f for f, x in table if f])
        assert sorted(stage.transform(df).collect()) == sorted(joined.collect())
        stage.transform(df).explain()
        assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("set_limit", [100_000, 0])
def test_misspellings(spark, set_limit):
    known = spark.createDataFrame([("ok", "dictionary"), ("amp", "domain")], "word string, list_name string")
    df = spark.createDataFrame([(1, ["zz", "ok", "amp", "x", "zz", "ab", "12", "OK", "Zz"]), (2, [""]), (3, [])],
                               "k long, words array<string>")
    got = {r.k: (r.misspelled, r.n_misspelled)
           for r in words.misspellings(df, known, key="k", set_limit=set_limit).collect()}
    assert got == {1: (["ab", "zz"], 2), 2: ([], 0), 3: ([], 0)}


def test_period_start_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1406073600,), (1406159999,), (1404172800,)], "e long")
        rows = df.select(ratings.period_start("e", "month").alias("m"), ratings.period_start("e", "day").alias("d"),
                         ratings.period_start("e", "week").alias("w")).collect()
        assert [(str(r.m), str(r.d), str(r.w)) for r in rows] == [
            ("2014-07-01", "2014-07-23", "2014-07-21"), ("2014-07-01", "2014-07-23", "2014-07-21"),
            ("2014-07-01", "2014-07-01", "2014-06-30")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_timestamps_ignore_the_session_zone(spark):
    """02:30 UTC falls into the hour that Los Angeles skips on this day."""
    from pyspark.sql import functions as F
    from sentiflow.functions.ratings import iso_timestamp
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.range(1).select(F.timestamp_seconds(F.lit(1772937000)).alias("timestamp"), F.lit(1772937000).alias("unixReviewTime"))
        row = df.select(iso_timestamp().alias("a"), iso_timestamp(F.lit(None).cast("timestamp")).alias("b")).first()
        assert (row.a, row.b) == ("2026-03-08T02:30:00", "2026-03-08T02:30:00+00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
