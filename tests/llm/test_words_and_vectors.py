"""Spelling variants, vector clusters and token counts against brute force on small tables."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import spelling, token_counts, vector_clusters


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.mark.parametrize("most", [3, 2000])
def test_near_words_equal_all_pairs(spark, most):
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(7, 9))) for _ in range(150)} | {"aaaaaaa" + c for c in "bcdefghijé"} | {"x" * 40, "x" * 41}
    counts = {w: pick.choice([2, 3, 40, 41]) for w in words}
    found = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), most).collect()
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    expected = {w: (len(o), *min((-counts[x], x) for x in o)) for w, o in near.items() if o}
    assert {r.word: (r.n_near, -r.near_n, r.near) for r in found} == expected and len(found) == len(expected)


def test_variants_lead_to_their_root(spark):
    docs = [("Receive, RECEIVE receive×", 1, 0)] * 100 + [("recieve receeive Receeive receeivee", 2, 0), (None, 3, 0), ("", None, 0), ("short Élan ÉLANCER", None, 0)] * 2
    docs += [("receeive", 4, 0)] * 20 + [("lonely1 words", 5, 0)]
    runs = spelling.letter_runs(spark.createDataFrame(docs, "text string, doc_id long, n int"))
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(runs).collect()}
    assert found == {"receive": (200, 2, None, None, "receive"), "receive×": (100, 1, None, None, "receive×"), "recieve": (2, 0, None, None, "recieve"),
                     "receeive": (24, 2, None, None, "receeive"), "receeivee": (2, 1, "receeive", 24, "receeive"), "Élancer": (2, 0, None, None, "Élancer")}
    assert spelling.group_variants(runs.limit(0)).collect() == []


def test_forms_are_followed_to_the_last(spark):
    counts = {"letters": 2000, "lettters": 200, "letttters": 20, "lettttters": 2}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    found = {r.word: (r.form, r.root) for r in spelling.group_variants(rows).collect()}
    assert found == {"letters": (None, "letters"), "lettters": ("letters", "letters"), "letttters": ("lettters", "letters"), "lettttters": ("letttters", "letters")}


def clusters_by_hand(rows, clusters, rounds):
    kept = [(i, e) for i, e in rows if e and len(e) == 64 and all(x is not None and abs(x) < 2**17 for x in e)]
    values = np.array([[int(np.floor(1024 * x)) for x in e] for _, e in kept])
    order = sorted(range(len(kept)), key=lambda k: hashlib.sha256(f"3:{kept[k][0]}".encode()).hexdigest())
    centroids = values[order[:clusters]].copy()
    for step in range(rounds + 1):
        distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for k in set(nearest) if step < rounds else ():
            centroids[k] = values[nearest == k].sum(axis=0) // (nearest == k).sum()
    return sorted((i, int(k), int(d[k]), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for (i, _), k, d in zip(kept, nearest, distances))


@pytest.mark.parametrize("scale", [0.3, 1000.0])
def test_clusters_equal_plain_arithmetic(spark, scale):
    numbers = np.random.default_rng(2).normal(0, scale, (200, 64))
    rows = [(k, row.tolist()) for k, row in enumerate(numbers)] + [(k, numbers[0].tolist()) for k in (300, 301, 301)]
    rows += [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63), (404, [float("nan")] * 64), (405, [float("inf")] * 64), (406, [1e300] * 64)]
    frame = spark.createDataFrame([(i, e, 0) for i, e in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = vector_clusters.cluster_vectors(frame, clusters=5, rounds=4).collect()
    expected = clusters_by_hand(rows, 5, 4)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == expected
    assert {r.inertia for r in found} == {sum(row[2] for row in expected)}
    assert all(r.cluster_inertia == sum(row[2] for row in expected if row[1] == r.cluster) for r in found)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5] * 64), (None, [-0.5] * 64)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in vector_clusters.cluster_vectors(frame).collect()} == {(1, 0), (None, 0)}
    assert vector_clusters.cluster_vectors(frame.limit(0)).collect() == []


def test_token_counts_equal_those_of_whole_texts(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(3)
    texts = [None, "", " ", "a ", "  two  spaces ", "<s> marks </s>", "▁ ▁x", "é" * 30_000, "no-space" * 9000, "x " * 20_000, " " * 9000]
    texts += ["".join(pick.choices(["word", " ", "  ", "\n", "é", "Grün", "1", "▁", "\t", "."], k=12_000)) for _ in range(6)]
    rows = [(text, k, 0) for k, text in enumerate(texts)] + [("again", None, 0)] * 2
    found = token_counts.count_tokens(spark.createDataFrame(rows, "text string, doc_id long, n_tokens int"), model).collect()
    whole = SentencePieceProcessor(model_file=model)
    expected = [(k, len((text or "").encode()), len(whole.encode(text or ""))) for text, k, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert max(map(len, token_counts.cut("some words " * 9000))) < 2 * token_counts.PART_CHARS
