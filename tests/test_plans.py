"""Physical plans: no Python UDF in the text and dashboard jobs, filters and columns reach the scan."""

import pytest

from sentiflow.plans import dashboard, review_text, term_features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [dashboard.top_products_details, dashboard.recent_product_sentiment, dashboard.review_feed,
        dashboard.product_sentiment_trend, review_text.lemmatize_reviews, review_text.lexicon_polarity,
        review_text.misspelled_tokens, review_text.featurize_reviews, term_features.hashed_bigram_counts]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_recent_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(dashboard.recent_product_sentiment(spark, small_dir))
    assert "PushedFilters: [IsNotNull(unixReviewTime), GreaterThanOrEqual(unixReviewTime," in plan
    assert "ReadSchema: struct<asin:string,unixReviewTime:bigint,predicted_sentiment:string>" in plan


def test_word_tables_are_broadcast(spark, small_dir):
    plan = _plan(review_text.lemmatize_reviews(spark, small_dir))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_spelling_check_needs_no_shuffle(spark, small_dir):
    plan = _plan(review_text.misspelled_tokens(spark, small_dir))
    assert "Exchange" not in plan
