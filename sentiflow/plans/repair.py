"""Jobs that mend the review store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.schema import REVIEW_FIELDS
from sentiflow.session import run_folder, written
from sentiflow.sources.tables import review_store


def review_digest(fields: list[str] = REVIEW_FIELDS) -> Column:
    """A SHA-256 that two reviews share if they are equal in all ``fields``, null being equal to null."""
    # Adding 0.0 makes one zero of the two that a double has.
    exact = [(F.col(name) + 0.0).alias(name) if name == "overall" else F.col(name) for name in fields]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def merged_copies(reviews: DataFrame) -> DataFrame:
    """One row for each group of copies in ``reviews``, with their number as ``copies``.

    The earliest copy stays, with sentiment and polarity of the copy scored last, if any is scored.
    Only digests and scores are grouped; texts stay where they are until the rest is known.
    """
    scores = F.struct("predicted_sentiment", "polarity")
    scored_at = F.when(F.col("predicted_sentiment").isNotNull(), F.col("ingest_seq"))
    groups = written(reviews.select("_id", "ingest_seq", "predicted_sentiment", "polarity", review_digest().alias("digest")).groupBy("digest").agg(
        F.min_by(F.struct("_id", scores.alias("own")), "ingest_seq").alias("first"), F.max_by(scores, scored_at).alias("latest"),
        F.count("*").alias("copies")), "review-copies")
    kept = groups.select("first._id", F.coalesce("latest", "first.own").alias("score"), "copies")
    return reviews.drop("predicted_sentiment", "polarity").join(kept, "_id").select(
        *[F.col(f"score.{name}").alias(name) if name in ("predicted_sentiment", "polarity") else F.col(name) for name in reviews.columns], "copies")


def merge_stored_copies(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write a store in which every review stands once, to ``path``; returns its ids, scores and numbers of copies."""
    path = path or run_folder(spark, "repaired-store")
    merged_copies(review_store(spark, root)).write.parquet(path)
    return spark.read.parquet(path).select("_id", "ingest_seq", "predicted_sentiment", "polarity", "copies")


MERGE_STORED_COPIES_SQL = """
SELECT arg_min(_id, ingest_seq) AS _id, min(ingest_seq) AS ingest_seq,
       arg_max(predicted_sentiment, ingest_seq) FILTER (WHERE predicted_sentiment IS NOT NULL) AS predicted_sentiment,
       CASE WHEN count(predicted_sentiment) > 0
            THEN (max(struct_pack(seq := ingest_seq, polarity := polarity)) FILTER (WHERE predicted_sentiment IS NOT NULL)).polarity
            ELSE min(struct_pack(seq := ingest_seq, polarity := polarity)).polarity END AS polarity,
       count(*) AS copies
FROM review_store
GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
"""
