"""Jobs that watch reviews and models: copies, complaints, unseen terms and changes in sentiment."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import text
from sentiflow.functions.ratings import NEGATIVE, epoch_to_utc, timestamp_to_utc
from sentiflow.operators import features, near_copies, textflow
from sentiflow.schema import REVIEW_FIELDS
from sentiflow.sources import messages
from sentiflow.sources.tables import load_table, review_messages, review_records, review_store


def near_copies_of(reviews: DataFrame, stop_words: DataFrame, order: str = "ingest_seq", similarity: float = 0.8) -> DataFrame:
    """The earliest near copy of each review in ``reviews`` (_id, reviewText and a unique ``order``), by the words' bigrams."""
    terms = textflow.body_words(reviews.select("_id", order, "reviewText"), stop_words).select("_id", order, "bigrams")
    return near_copies.earlier_near_copies(terms, "_id", order, "bigrams", similarity)


def near_copy_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Stored reviews posted before with small edits, each with its earliest near copy."""
    return near_copies_of(review_store(spark, root), load_table(spark, root, "stop_words"))


def unseen_live_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the topic, how many of its reviews' bigrams the training data never held.

    Terms are counted per day before they meet the known ones, so a frequent term is one row a day.
    """
    stop_words = load_table(spark, root, "stop_words")
    parsed = messages.parse_review_messages(review_messages(spark, root)).select(
        timestamp_to_utc("msg_time").cast("date").alias("day"), "reviewText")
    live = textflow.body_words(parsed, stop_words).select("day", "bigrams")
    per_term = live.select("day", F.explode_outer("bigrams").alias("term")).groupBy("day", "term").agg(
        F.count("*").alias("n"))
    training = textflow.training_tokens(review_records(spark, root).select("record_seq", "reviewText", "summary"), stop_words,
                                        load_table(spark, root, "lemmas"))
    known = training.select(F.explode(text.ngrams("lemmatized", 2)).alias("term")).distinct().withColumn("known", F.lit(True))
    counted = per_term.where("term is not null").join(known.hint("merge"), "term", "left").groupBy("day").agg(
        F.sum("n").alias("terms"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("unseen_terms"))
    days = parsed.groupBy("day").agg(F.count("*").alias("messages")).join(counted, "day", "left")
    terms, unseen = F.coalesce("terms", F.lit(0)), F.coalesce("unseen_terms", F.lit(0))
    return days.select("day", "messages", terms.alias("terms"), unseen.alias("unseen_terms"), F.try_divide(unseen, terms).alias("unseen_share"))


def complaint_terms(reviews: DataFrame, product: str, negative: str, terms: str, k: int = 10, least: int = 2) -> DataFrame:
    """For each product, the ``k`` terms that set its ``negative`` reviews most apart from its others.

    ``lift`` is the share of negative reviews with the term less that of the others.  Within a product
    lifts have one denominator, so they are ranked by whole numbers; ties go to more negative
    reviews, then to the first term.  Only counts are shuffled, already summed in each task.
    """
    flagged = reviews.select(product, F.col(negative).cast("long").alias("_bad"), F.array_distinct(terms).alias("_terms"))
    totals = flagged.groupBy(product).agg(F.sum("_bad").alias("_n1"), F.sum(1 - F.col("_bad")).alias("_n0"))
    # A plain explode drops empty lists first, which would work the terms out twice.
    counts = flagged.select(product, "_bad", F.explode_outer("_terms").alias("term")).where("term is not null").groupBy(product, "term").agg(
        F.sum("_bad").alias("negative_reviews"), F.sum(1 - F.col("_bad")).alias("other_reviews")).where(F.col("negative_reviews") >= least)
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("negative_reviews", "other_reviews", "_n0", "_n1")}
    excess = wide["negative_reviews"] * F.greatest(wide["_n0"], F.lit(1)) - wide["other_reviews"] * wide["_n1"]
    order = Window.partitionBy(product).orderBy(F.desc("_excess"), F.desc("negative_reviews"), "term")
    ranked = counts.join(totals, product).withColumn("_excess", excess).where("_excess > 0").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k)
    lift = F.col("negative_reviews") / F.col("_n1") - F.coalesce(F.try_divide("other_reviews", "_n0"), F.lit(0.0))
    return ranked.select(product, "rank", "term", "negative_reviews", "other_reviews", lift.alias("lift"))


def product_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """The words that mark each product's negative reviews; copies of a review count once."""
    records = features.labeled(review_records(spark, root).where("asin is not null")).dropDuplicates(REVIEW_FIELDS)
    tokens = textflow.training_tokens(records.select("record_seq", "asin", "label", "reviewText", "summary"), load_table(spark, root, "stop_words"),
                                      load_table(spark, root, "lemmas"), in_place=True)
    return complaint_terms(tokens.withColumn("negative", F.col("label") == NEGATIVE), "asin", "negative", "lemmatized")


def _strongest_cut(days: list[dict]) -> tuple | None:
    """Where a series of (day, n, total) splits best: day, sizes, means and strength; None if every cut leaves equal means."""
    size, total = sum(d["n"] for d in days), sum(d["total"] for d in days)
    n1 = sum1 = 0
    best = None
    for before, day in zip(days, days[1:]):
        n1, sum1 = n1 + before["n"], sum1 + before["total"]
        n2, sum2 = size - n1, total - sum1
        # Strength is this fraction; whole numbers of any size compare it exactly.
        over, under = (n1 * sum2 - n2 * sum1) ** 2, n1 * n2 * size
        if over and (best is None or over * best[1] > best[0] * under):
            best = over, under, day["day"], n1, n2, sum1, sum2
    return best and (best[2], best[3], best[4], best[5] / best[3], best[6] / best[4], best[0] / best[1])


def turning_points(reviews: DataFrame, product: str = "asin") -> DataFrame:
    """The day from which each product's reviews (``day``, ``score``) differ most from those before.

    Reviews are summed by day first, so a product of any size is a list of days.
    """
    daily = reviews.groupBy(product, "day").agg(F.count("*").alias("n"), F.sum("score").cast("long").alias("total"))
    series = daily.groupBy(product).agg(F.sort_array(F.collect_list(F.struct("day", "n", "total"))).alias("days"))

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(name, *cut) for name, days in zip(*(column.to_pylist() for column in batch.columns)) if (cut := _strongest_cut(days))]
            columns = zip(*found) if found else [[]] * 7
            kinds = [pa.string(), pa.date32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)],
                                             [product, "turning_day", "reviews_before", "reviews_after", "score_before", "score_after", "strength"])

    return series.mapInArrow(cuts, f"{product} string, turning_day date, reviews_before long, reviews_after long, "
                                   "score_before double, score_after double, strength double")


def product_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """The day from which each product's stored reviews turned better or worse."""
    sentiment = F.lower("predicted_sentiment")
    score = F.when(sentiment == "positive", 1).when(sentiment == "neutral", 0).when(sentiment == "negative", -1)
    reviews = review_store(spark, root).where("asin != '' and unixReviewTime is not null").select(
        "asin", epoch_to_utc("unixReviewTime").cast("date").alias("day"), score.alias("score"))
    return turning_points(reviews.where("score is not null"))
