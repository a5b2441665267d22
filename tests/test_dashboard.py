"""Dashboard jobs against their SQL statements, on the small, medium and odd table sets."""

import pytest

from sentiflow.plans import dashboard as d
from tests.sql_compare import assert_same

CASES = [
    (d.offline_dashboard_page, d.OFFLINE_DASHBOARD_PAGE_SQL),
    (d.page_navigation, d.PAGE_NAVIGATION_SQL),
    (d.sorted_page, d.SORTED_PAGE_SQL),
    (d.sentiment_counts, d.SENTIMENT_COUNTS_SQL),
    (d.sentiment_distribution, d.SENTIMENT_DISTRIBUTION_SQL),
    (d.store_preview, d.STORE_PREVIEW_SQL),
    (d.review_feed, d.REVIEW_FEED_SQL),
    (d.top_products, d.TOP_PRODUCTS_SQL),
    (d.top_products_live, d.TOP_PRODUCTS_LIVE_SQL),
    (d.top_products_details, d.TOP_PRODUCTS_DETAILS_SQL),
    (d.reviews_of_top_products, d.REVIEWS_OF_TOP_PRODUCTS_SQL),
    (d.product_sentiment, d.PRODUCT_SENTIMENT_SQL),
    (d.recent_product_sentiment, d.RECENT_PRODUCT_SENTIMENT_SQL),
    (d.product_sentiment_scores, d.PRODUCT_SENTIMENT_SCORES_SQL),
    (d.product_sentiment_trend, d.PRODUCT_SENTIMENT_TREND_SQL),
    (d.polarity_bands, d.POLARITY_BANDS_SQL),
    (d.stored_prediction_metrics, d.STORED_PREDICTION_METRICS_SQL),
    (d.prediction_confusion, d.PREDICTION_CONFUSION_SQL),
    (d.export_reviews, d.EXPORT_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
