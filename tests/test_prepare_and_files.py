"""Preparation helpers and the review file readers."""

import json

from pyspark.sql import functions as F

from sentiflow.operators import prepare, reports
from sentiflow.sources import files


def test_prepare_helpers(spark):
    df = spark.createDataFrame([(1, None, "x", "Positive"), (2, "b", None, "Negative"), (3, "c", "y", "Positive")],
                               "k long, reviewText string, summary string, label string")
    filled = prepare.fill_missing_text(df)
    assert [r.reviewText for r in filled.orderBy("k").collect()] == ["Missing", "b", "c"]
    assert [r.summary for r in filled.orderBy("k").collect()] == ["x", None, "y"]
    assert prepare.training_columns(df, ["label", "absent", "k"]).columns == ["label", "k"]
    assert [r.k for r in prepare.class_slice(df, "Positive").collect()] == [3]
    assert [(r.label, r["count"]) for r in prepare.class_distribution(df).collect()] == [("Positive", 2), ("Negative", 1)]
    assert prepare.union_all(df, df, df).count() == 9
    indexed = df.withColumn("label_index", F.when(F.col("label") == "Positive", 0.0).otherwise(1.0))
    assert sorted(tuple(r) for r in prepare.label_mapping(indexed).collect()) == [("Negative", 1.0), ("Positive", 0.0)]


def test_nested_product_sentiment(spark):
    df = spark.createDataFrame([("A", "positive"), ("A", "positive"), ("A", None), ("B", "neutral")],
                               "asin string, predicted_sentiment string")
    got = {r.asin: (r.total_reviews, [(s.sentiment, s["count"]) for s in r.sentiments])
           for r in reports.product_sentiment(df, nested=True).collect()}
    assert got == {"A": (3, [(None, 1), ("positive", 2)]), "B": (1, [("neutral", 1)])}


def test_csv_fields_are_found_by_name(spark, tmp_path):
    # A made-up file with columns in another order, an unknown one, and every kind of awkward field.
    (tmp_path / "a.csv").write_bytes(
        b'asin,overall,colour,reviewText,unixReviewTime,reviewerID,summary\n'
        b'P1,5.0,red,"Good\nand ""loud""\r\n, ok \\ \\",1400000000,R1,""\n'
        b'P2,five,, edge ,1400000000.0,"",\n'
        b'P3,1\n'
        b'P4,,,\xe2\x98\x83,soon,R4,"\r"\n')
    found = files.import_reviews_csv(spark, str(tmp_path / "a.csv"))
    assert {r.asin: (r.overall, r.reviewText, r.unixReviewTime, r.reviewerID, r.summary, r.helpful) for r in found.rows.collect()} == {
        "P1": (5.0, 'Good\nand "loud"\r\n, ok \\ \\', 1400000000, "R1", "", None), "P2": (None, " edge ", 1400000000, "", None, None),
        "P4": (None, "\u2603", None, "R4", "\r", None)}
    assert [tuple(r) for r in found.rejects.collect()] == [(str(tmp_path / "a.csv"), "P3,1")]
    (tmp_path / "none.csv").write_text("")
    assert files.import_reviews_csv(spark, str(tmp_path / "none.csv")).rows.collect() == []


def test_json_fields_are_found_by_name(spark, tmp_path):
    lines = [json.dumps({"shop": 1, "reviewerID": "R1", "overall": "4.0", "helpful": [0, 1], "reviewText": "a\nb"}), "{not json", '["list"]', "",
             json.dumps({"reviewerID": "R2", "overall": "good", "reviewText": ""})]
    (tmp_path / "a.json").write_text("\n".join(lines))
    found = files.import_reviews_json(spark, str(tmp_path / "a.json"))
    assert {r.reviewerID: (r.overall, r.helpful, r.reviewText, r.asin) for r in found.rows.collect()} == {
        "R1": (4.0, "[0,1]", "a\nb", None), "R2": (None, None, "", None)}
    assert {r.entry for r in found.rejects.collect()} == {"{not json", '["list"]'}
