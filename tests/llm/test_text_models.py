"""Language model, language identification and toxicity on invented texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import chains, language_id, language_model, toxicity


def test_forward_and_backward_match_all_paths():
    random_ = np.random.default_rng(0)
    start, moves, fits = random_.random(2), random_.random((2, 2)), random_.random((4, 2))
    paths = {p: start[p[0]] * fits[0, p[0]] * math.prod(moves[a, b] * fits[k + 1, b] for k, (a, b) in enumerate(zip(p, p[1:])))
             for p in np.ndindex(2, 2, 2)}
    total = sum(paths.values())
    bounds = np.array([0, 3, 3, 4])
    states, factors = chains.forward(start, moves, fits, bounds)
    after = chains.backward(moves, fits, bounds, factors)
    assert np.isclose(factors[:3].prod(), total) and np.isclose(factors[3], start @ fits[3])
    assert np.isclose((states * after)[1, 0], sum(v for p, v in paths.items() if p[1] == 0) / total)
    counts = chains.move_counts(states, after, moves, fits, bounds, factors)
    assert np.isclose(counts[0, 1], sum(v * ((p[0], p[1]) == (0, 1)) + v * ((p[1], p[2]) == (0, 1)) for p, v in paths.items()) / total)


def sentences(seed, alphabet, n, words=30):
    pick = random.Random(seed)
    kinds = ["".join(pick.choices(alphabet, k=pick.randint(2, 7))) for _ in range(80)]
    return [" ".join(pick.choices(kinds, k=words)) for _ in range(n)]


@pytest.fixture(scope="module")
def mixed():
    return [(t, k, lang) for lang, alphabet in (("aa", "abcdeo"), ("bb", "uvwxyzé")) for k, t in enumerate(sentences(lang, alphabet, 60), 100 * (lang == "bb"))]


def test_likelihood_beats_counts_and_base_is_exact(spark, mixed):
    rows = [(t, k) for t, k, _ in mixed] + [(None, 900), ("", 901), ("Never seen", 902), ("Never seen", 902)]
    scored = language_model.language_scores(spark.createDataFrame(rows, "text string, doc_id long"), F.col("doc_id") % 10 == 2).collect()
    tokens = {k: [*(t or "").lower().split(), None] for t, k in rows}
    counts = Counter(w for t, k in rows if k % 10 != 2 for w in tokens[k])
    total = sum(counts.values())
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("rows", [[], [("Some text", 1, None), (None, 2, None)]])
def test_without_labels_no_language_is_known(spark, tmp_path, rows):
    spark.createDataFrame(rows, "text string, doc_id long, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = language_id.document_languages(spark, str(tmp_path)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * len(rows)


def test_languages_are_told_apart(spark, mixed):
    model = language_id.fit([t for t, k, _ in mixed if k % 3], [lang for _, k, lang in mixed if k % 3])
    rows = [(t, k, lang) for t, k, lang in mixed if k % 3 == 0] + [(None, 1, "und"), ("", 2, "und"), ("12 — 3!", 4, "und")]
    found = language_id.identify(spark.createDataFrame(rows, "text string, score long, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found) and len(found) == len(rows)
    assert language_id.identify(spark.createDataFrame([], "text string"), model).collect() == []


def test_code_switched_words_get_their_own_language(mixed):
    model = language_id.fit([t for t, _, _ in mixed], [lang for _, _, lang in mixed])
    first, second = mixed[0][0].split()[:10], mixed[-1][0].split()[:10]
    texts = next(language_id.chunks(language_id.pa.array([" ".join(first + second)])))
    bounds, kind, features, kinds = language_id._distinct_words(texts)
    shares, _ = model.marginals(model.word_scores(features, kinds)[kind], bounds)
    assert (shares[:9, 0] > 0.5).all() and (shares[11:, 1] > 0.5).all()


def test_unseen_misspellings_are_toxic(spark):
    # Made-up insults in otherwise neutral made-up text.
    plain = sentences("plain", "abcdeo", 200)
    texts = [t + (" grumblefool " + t[:20] if k % 2 else "") for k, t in enumerate(plain)]
    model = toxicity.fit(texts, np.arange(200) % 2)
    rows = [(plain[0] + " grumblefoool", 1), (plain[1], 0), (None, 0), ("", 0)]
    scored = toxicity.score(spark.createDataFrame(rows, "text string, toxic int"), model).collect()
    assert scored[0].score > scored[1].score and all(0 <= r.score <= 1 for r in scored)
    assert all(r.predicted == int(r.score >= 0.3) for r in scored)


def test_rare_labels_and_copies_are_sampled(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAIN_DOCUMENTS", 10)
    monkeypatch.setattr(toxicity, "TRAIN_DOCUMENTS", 10)
    many, few = sentences("many", "abcdeo", 400), sentences("few", "uvwxyz", 3)
    texts = [(t, 0) for t in many + many[:1] * 400] + [(t, 1) for t in few]
    docs = spark.createDataFrame([(t, k, ("aa", "bb")[rare], rare) for k, (t, rare) in enumerate(texts)], "text string, doc_id long, lang string, toxic int")
    seen = []
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: seen.append((texts, labels)))
    language_id.fit_on_sample(docs)
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: seen.append((texts, labels.tolist())) or toxicity.Classifier(None, None, np.zeros(2)))
    offsets = toxicity.fit_on_sample(docs, docs).offsets
    for texts, labels in seen:
        assert len(set(texts)) == len(texts) == 13 and set(few) < set(texts) and len(set(labels)) == 2
    assert np.allclose(offsets, [np.log(40), 0])
