"""Small hand-made table folders for tests."""

from sentiflow.schema import REVIEW_FIELDS, TABLE_SCHEMAS
from sentiflow.sources.tables import table_path


def write_tables(spark, folder, **tables):
    """Write each table's rows (dicts of the fields that matter) as Parquet; the word tables default to empty ones."""
    for name, rows in {"lemmas": [], "lexicon": [], "stop_words": [], **tables}.items():
        schema = TABLE_SCHEMAS[name]
        frame = spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in rows], schema)
        frame.repartition(2).write.mode("overwrite").parquet(table_path(str(folder), name))
    return str(folder)


def labeled_reviews(n, first=0, months=6):
    """Invented reviews whose words tell their rating, one day apart, with a copy of every tenth."""
    kinds = [("lovely sound great value", 5.0), ("broken string poor sound", 1.0), ("average cable plain box", 3.0)]
    rows = []
    for k in range(first, first + n):
        text, stars = kinds[0 if k % 5 < 3 else k % 5 - 2]
        row = {"reviewerID": f"R{k}", "asin": f"P{k % 3}", "reviewText": f"{text} item{chr(97 + k % 26)}", "summary": text, "overall": stars,
               "unixReviewTime": 1_370_000_000 + k * months * 2_592_000 // n}
        rows += [row, row] if k % 10 == 0 else [row]
    return [{"record_seq": seq, **row} for seq, row in enumerate(rows, first * 2)]


def review_key(row):
    """What makes two rows copies of one review."""
    return tuple(row[field] for field in REVIEW_FIELDS)
