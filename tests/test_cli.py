"""The command-line runner."""

import os
import tempfile

import pytest

from sentiflow import cli
from tests.tables import labeled_reviews, write_tables


def test_lists_and_runs_a_job(spark, small_dir, capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out
    assert "top_products_details" in listed and "train_sentiment_model" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    cli.main(["top_products", small_dir, "--out", out, "--format", "json", "--show", "0"])
    assert spark.read.json(out).count() == 3


def test_a_users_file_is_imported_trained_on_and_scored(spark, tmp_path, capsys):
    folder = write_tables(spark, tmp_path, review_store=[])
    rows = "".join(f'{r["overall"]},"{r["reviewText"]}",{r["asin"]}\n' for r in labeled_reviews(60))
    (tmp_path / "mine.csv").write_text(f"overall,reviewText,asin\n{rows}broken\n")
    cli.main(["import_reviews", folder, "--file", str(tmp_path / "mine.csv"), "--show", "0"])
    assert spark.read.parquet(f"{folder}/review_records.parquet").count() == 66
    assert spark.read.parquet(f"{folder}/rejected_entries.parquet").count() == 1
    cli.main(["score_texts", folder, "--text", "lovely sound great value", "--text", "broken string poor sound"])
    assert "positive" in (shown := capsys.readouterr().out) and "negative" in shown
    with pytest.raises(SystemExit):
        cli.main(["score_texts", folder])
