"""Near copies against all pairs."""

import random

from sentiflow.operators import near_copies
from sentiflow.plans import monitoring


def by_all_pairs(rows, least=0.8):
    expected = {}
    for key, order, terms in rows:
        for other, earlier, theirs in sorted(rows, key=lambda row: row[1]):
            a, b = set(terms or []), set(theirs or [])
            if earlier < order and a and b and len(a & b) / len(a | b) >= least:
                expected[key] = (other, len(a & b) / len(a | b))
                break
    return expected


def found(spark, rows, **options):
    frame = spark.createDataFrame(rows, "name string, at long, terms array<string>").repartition(5)
    result = near_copies.earlier_near_copies(frame, "name", "at", "terms", **options).collect()
    assert len(result) == len({r.name for r in result})
    return {r.name: (r.copy_of, r.similarity) for r in result}


def test_near_copies_equal_all_pairs(spark):
    pick = random.Random(4)
    bases = [[f"t{min(pick.randint(0, 40), pick.randint(0, 400))}" for _ in range(pick.randint(1, 30))] for _ in range(12)]
    rows = []
    for k in range(160):
        terms = [t for t in pick.choice(bases) if pick.random() > 0.06] + [f"new{pick.randint(0, 9)}"] * (pick.random() < 0.3)
        rows.append((f"r{k}", pick.randint(0, 1000) * 1000 + k, terms))
    rows += [("none", 5, None), ("empty", 6, []), ("again", 7, rows[3][2] * 2)]
    assert found(spark, rows, longest_list=2) == by_all_pairs(rows)


def test_the_earliest_near_copy_counts_even_if_a_later_one_is_closer(spark):
    ten = [f"w{k}" for k in range(10)]
    rows = [("a", 1, ten[:9]), ("b", 2, ten), ("c", 3, ten), ("d", 4, ten[:8] + ["x"]), ("e", 5, ["p", "q"]), ("f", 6, ["p", "q", "r"])]
    assert found(spark, rows) == {"b": ("a", 0.9), "c": ("a", 0.9), "d": ("a", 0.8)}


def test_stored_copies_are_found(spark, small_dir):
    from sentiflow.operators import textflow

    store = spark.read.parquet(f"{small_dir}/review_store.parquet")
    words = textflow.body_words(store, spark.read.parquet(f"{small_dir}/stop_words.parquet"))
    rows = [(r._id, r.ingest_seq, r.bigrams) for r in words.select("_id", "ingest_seq", "bigrams").collect()]
    result = monitoring.near_copy_reviews(spark, small_dir).collect()
    assert {r._id: (r.copy_of, r.similarity) for r in result} == by_all_pairs(rows)


def test_texts_that_only_share_rare_terms_are_not_compared_in_full(spark, monkeypatch):
    compared, confirmed = [], near_copies._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_copies, "_confirmed", counted)
    pick = random.Random(8)
    rows = [(f"r{k}", k, [f"t{n}" for n in pick.sample(range(100), 20)]) for k in range(60)]
    rows.append(("copy", 99, rows[7][2][:-1]))
    assert found(spark, rows) == {"copy": ("r7", 0.95)}
    assert sum(compared) < 10
