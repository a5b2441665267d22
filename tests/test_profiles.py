"""Review-file profiles against their SQL statements."""

import pytest

from sentiflow.plans import profiles as p
from tests.sql_compare import assert_same

CASES = [(p.reviewer_activity, p.REVIEWER_ACTIVITY_SQL), (p.rating_histogram, p.RATING_HISTOGRAM_SQL),
         (p.product_rating_drift, p.PRODUCT_RATING_DRIFT_SQL), (p.class_overview, p.CLASS_OVERVIEW_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_samples_are_complete_reviews_of_each_class(spark, mid_dir):
    rows = p.class_samples(spark, mid_dir, per_class=7).collect()
    assert {label: sum(r.label == label for r in rows) for label in ("Positive", "Neutral", "Negative")} == {"Positive": 7, "Neutral": 7, "Negative": 7}
    assert all(r.reviewText is not None and r.summary is not None for r in rows)
    assert {r.record_seq for r in rows} == {r.record_seq for r in p.class_samples(spark, mid_dir, per_class=7).collect()}
