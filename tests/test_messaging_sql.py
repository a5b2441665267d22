"""Topic and store jobs against their SQL statements."""

import pytest

from sentiflow.plans import messaging as m
from sentiflow.plans import streams as s
from tests.sql_compare import assert_same

CASES = [
    (m.parse_review_messages, m.PARSE_REVIEW_MESSAGES_SQL),
    (m.malformed_messages, m.MALFORMED_MESSAGES_SQL),
    (m.bulk_load_reviews, m.BULK_LOAD_REVIEWS_SQL),
    (s.ingest_review_stream, m.INGEST_REVIEW_STREAM_SQL),
    (s.stream_sentiment_counts, s.STREAM_SENTIMENT_COUNTS_SQL),
    (s.stream_top_products, s.STREAM_TOP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
