"""Stored copies are merged, whatever way they came into the store."""

import pytest

from sentiflow.plans import repair
from tests.sql_compare import assert_same
from tests.tables import write_tables


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merged_store_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(repair.merge_stored_copies(spark, root), root, repair.MERGE_STORED_COPIES_SQL)


def test_the_earliest_copy_keeps_the_latest_score(spark, tmp_path):
    one = {"asin": "P", "reviewText": "hums", "overall": 0.0}
    rows = [{**one, "predicted_sentiment": None, "polarity": 0.9}, {**one, "predicted_sentiment": "negative"}, {**one, "predicted_sentiment": "unknown", "polarity": 0.1},
            {**one, "overall": -0.0}, {**one, "reviewText": "Hums"}, {**one, "summary": ""}, {**one, "asin": None, "polarity": 0.3}, {**one, "asin": None}]
    folder = write_tables(spark, tmp_path, review_store=[{"_id": f"s{k}", "ingest_seq": 10 + k, **row} for k, row in enumerate(rows)])
    path = str(tmp_path / "repaired")
    found = {r._id: tuple(r)[1:] for r in repair.merge_stored_copies(spark, folder, path).collect()}
    assert found == {"s0": (10, "unknown", 0.1, 4), "s4": (14, None, None, 1), "s5": (15, None, None, 1), "s6": (16, None, 0.3, 2)}
    again = repair.merged_copies(spark.read.parquet(path).drop("copies"))
    assert again.drop("copies").exceptAll(spark.read.parquet(path).drop("copies")).count() == 0 and {r.copies for r in again.collect()} == {1}
