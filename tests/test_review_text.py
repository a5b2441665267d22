"""Review-file jobs against their SQL statements."""

import pytest

from sentiflow.plans import review_text as r
from tests.sql_compare import assert_same

CASES = [
    (r.rating_sentiment_labels, r.RATING_SENTIMENT_LABELS_SQL),
    (r.training_text, r.TRAINING_TEXT_SQL),
    (r.clean_review_text, r.CLEAN_REVIEW_TEXT_SQL),
    (r.strip_stop_words, r.STRIP_STOP_WORDS_SQL),
    (r.review_bigrams, r.REVIEW_BIGRAMS_SQL),
    (r.lemmatize_reviews, r.LEMMATIZE_REVIEWS_SQL),
    (r.lexicon_polarity, r.LEXICON_POLARITY_SQL),
    (r.review_text_stats, r.REVIEW_TEXT_STATS_SQL),
    (r.empty_lemma_reviews, r.EMPTY_LEMMA_REVIEWS_SQL),
    (r.lemma_coverage, r.LEMMA_COVERAGE_SQL),
    (r.misspelled_tokens, r.MISSPELLED_TOKENS_SQL),
    (r.featurize_reviews, r.FEATURIZE_REVIEWS_SQL),
    (r.review_date_parts, r.REVIEW_DATE_PARTS_SQL),
    (r.duplicate_reviews, r.DUPLICATE_REVIEWS_SQL),
    (r.product_rating_sentiment, r.PRODUCT_RATING_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
