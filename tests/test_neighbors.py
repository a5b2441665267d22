"""Exact neighbour search against a brute-force computation over every pair."""

import math

from pyspark.ml.linalg import Vectors

from sentiflow.operators import neighbors
from sentiflow.plans import training


def _frames(spark):
    # Made-up sparse vectors: some share buckets, some share none, one is all zeros.
    q = [("q1", Vectors.sparse(6, [0, 1], [3.0, 1.0])), ("q2", Vectors.sparse(6, [5], [2.0])),
         ("q3", Vectors.sparse(6, [], [])), ("q4", Vectors.sparse(6, [2, 3], [9.0, 9.0]))]
    n = [(1, Vectors.sparse(6, [0], [3.0])), (2, Vectors.sparse(6, [1, 5], [1.0, 2.0])),
         (3, Vectors.sparse(6, [4], [0.5])), (4, Vectors.sparse(6, [2], [8.0])), (5, Vectors.sparse(6, [], [])),
         (6, Vectors.sparse(6, [0, 1], [3.0, 1.0])), (7, Vectors.sparse(6, [3], [1.0]))]
    return (spark.createDataFrame(q, ["qid", "tfidf"]), spark.createDataFrame(n, ["nid", "tfidf"]), q, n)


def _brute(q, n, threshold):
    out = {}
    for qid, qv in q:
        for nid, nv in n:
            d = math.sqrt(sum((qv[i] - nv[i]) ** 2 for i in range(6)))
            if d < threshold:
                out[(qid, nid)] = d
    return out


def test_pairs_within_equals_brute_force(spark):
    qdf, ndf, q, n = _frames(spark)
    for threshold in (3.5, 100.0):
        got = {(r.qid, r.nid): r.distance for r in
               neighbors.pairs_within(qdf, ndf, "qid", "nid", threshold, block_rows=3).collect()}
        want = _brute(q, n, threshold)
        assert set(got) == set(want), threshold
        for k, d in want.items():
            assert math.isclose(got[k], d, rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_equals_brute_force(spark):
    qdf, ndf, q, n = _frames(spark)
    for k, threshold in ((3, 4.0), (5, 100.0)):
        got = {}
        for r in neighbors.nearest(qdf, ndf, "qid", "nid", k, threshold).collect():
            got.setdefault(r.qid, []).append((r.rank, r.nid))
        want = {}
        for (qid, nid), d in sorted(_brute(q, n, threshold).items(), key=lambda x: (x[0][0], x[1], x[0][1])):
            want.setdefault(qid, []).append(nid)
        for qid in want:
            assert [nid for _, nid in sorted(got.get(qid, []))] == want[qid][:k]


def test_nearest_on_reviews(spark, small_dir):
    from sentiflow.plans import training
    pool, store, _ = training._neighbour_sets(spark, small_dir)
    pool_rows = {r.record_seq: r.tfidf for r in pool.collect()}
    store_rows = {r._id: r.tfidf for r in store.collect()}
    got = {}
    for r in neighbors.nearest(store, pool.select("record_seq", "tfidf"), "_id", "record_seq").collect():
        got.setdefault(r._id, []).append((r.rank, r.record_seq, r.distance))
    for qid, qv in store_rows.items():
        dists = sorted((float(qv.squared_distance(nv)) ** 0.5, seq) for seq, nv in pool_rows.items())
        want = [seq for d, seq in dists if d < 100.0][:5]
        assert [seq for _, seq, _ in sorted(got.get(qid, []))] == want


def test_blocks_are_neither_shuffled_nor_broadcast(spark, capsys):
    qdf, ndf, *_ = _frames(spark)
    neighbors.pairs_within(qdf, ndf, "qid", "nid", 3.5, block_rows=2).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_near_pairs_are_not_shuffled_after_the_comparison(spark, small_dir, capsys):
    pairs = training.similar_review_pairs(spark, small_dir)
    pairs.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and not any(step in plan for step in ("Exchange", "HashJoin", "MergeJoin"))
