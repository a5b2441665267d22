"""Unseen terms and complaint terms against hand-made and brute-force expectations."""

import json
import random
from collections import defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction

from sentiflow.plans import monitoring
from tests.tables import write_tables


def message(offset, time, text, partition=0):
    value = text if text is None or text.startswith("{") else json.dumps({"asin": "P", "reviewText": text})
    return {"msg_partition": partition, "msg_offset": offset, "msg_time": datetime.fromisoformat(time).replace(tzinfo=timezone.utc), "value": value}


def test_unseen_terms_are_counted_by_utc_day(spark, tmp_path):
    records = [{"record_seq": 1, "reviewText": "Strings sound ", "summary": "good"}, {"record_seq": 2, "reviewText": None, "summary": "value"}]
    sent = [message(1, "2026-03-01T23:59:59", "strings sound good strings sound bad"), message(1, "2026-03-01T23:59:59", "strings sound good strings sound bad"),
            message(2, "2026-03-02T00:00:00", "one"), message(3, "2026-03-02T01:00:00", "{broken"), message(1, "2026-03-01T05:00:00", "tones sound", 1)]
    folder = write_tables(spark, tmp_path, review_records=records, review_messages=sent, lemmas=[{"form": "strings", "lemma": "string"}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        found = {r.day: tuple(r)[1:] for r in monitoring.unseen_live_terms(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    # Training holds "string sound" and "sound good": live text isn't lemmatized, so "strings sound" is new to the model.
    assert found == {date(2026, 3, 1): (2, 6, 5, 5 / 6), date(2026, 3, 2): (1, 0, 0, None)}


def test_complaint_terms_equal_exact_fractions(spark):
    pick = random.Random(6)
    rows = [(pick.choice("AAAB"), pick.random() < 0.4, pick.choices("abcdefghijklmnopé", k=pick.randint(0, 9))) for _ in range(300)]
    rows += [("only bad", True, ["x", "y", "x"]), ("only bad", True, ["x"]), ("C", False, ["x"])]
    expected = []
    for product in {row[0] for row in rows}:
        counts, sizes = defaultdict(lambda: [0, 0]), [0, 0]
        for _, bad, terms in (row for row in rows if row[0] == product):
            sizes[bad] += 1
            for term in set(terms):
                counts[term][bad] += 1
        lifts = {t: Fraction(bad, sizes[1]) - (Fraction(good, sizes[0]) if sizes[0] else 0) for t, (good, bad) in counts.items() if bad >= 2}
        best = sorted((-lift, -counts[t][1], t) for t, lift in lifts.items() if lift > 0)[:10]
        expected += [(product, rank, t, -bad, counts[t][0], float(-lift)) for rank, (lift, bad, t) in enumerate(best, 1)]
    found = monitoring.complaint_terms(spark.createDataFrame(rows, "asin string, bad boolean, terms array<string>"), "asin", "bad", "terms").collect()
    assert sorted((*r[:5], round(r.lift, 12)) for r in found) == sorted((*e[:5], round(e[5], 12)) for e in expected)


def test_copies_of_a_complaint_count_once(spark, tmp_path):
    bad = {"asin": "P", "overall": 1.0, "reviewText": "hums loudly", "summary": None}
    records = [bad, bad, {**bad, "reviewerID": "other"}, {"asin": "P", "overall": 5.0, "reviewText": "loudly good"}, {"asin": "P", "reviewText": "hums"}]
    folder = write_tables(spark, tmp_path, review_records=[{"record_seq": k, **row} for k, row in enumerate(records)])
    assert [tuple(r) for r in monitoring.product_complaint_terms(spark, folder).collect()] == [("P", 1, "hums", 2, 0, 1.0)]


def test_complaint_tokens_are_not_gathered_again(spark, small_dir, capsys):
    monitoring.product_complaint_terms(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "posexplode" not in plan


def test_turning_points_equal_every_cut_tried(spark):
    pick = random.Random(9)
    rows = [(pick.choice("AAAb"), date(2026, 1, pick.randint(1, 28)), pick.choice([-1, 0, 1, 1])) for _ in range(400)]
    rows += [("four", date(2026, 2, k), 1 if k < 3 else -1) for k in range(1, 5)] + [("one day", date(2026, 2, 1), 1), ("flat", date(2026, 2, 1), 1), ("flat", date(2026, 2, 2), 1)]
    rows += [("tie", date(2026, 2, k), k % 2) for k in range(1, 5)]
    expected = set()
    for product in {row[0] for row in rows}:
        own = sorted(row[1:] for row in rows if row[0] == product)
        cuts = []
        for day in {d for d, _ in own} - {own[0][0]}:
            before, after = [s for d, s in own if d < day], [s for d, s in own if d >= day]
            m1, m2 = Fraction(sum(before), len(before)), Fraction(sum(after), len(after))
            cuts.append((-Fraction(len(before) * len(after), len(own)) * (m2 - m1) ** 2, day, len(before), len(after), float(m1), float(m2)))
        if cuts and min(cuts)[0]:
            expected.add((product, *min(cuts)[1:], round(float(-min(cuts)[0]), 9)))
    found = monitoring.turning_points(spark.createDataFrame(rows, "asin string, day date, score int")).collect()
    assert {(*r[:6], round(r.strength, 9)) for r in found} == expected and len(found) == len(expected)
    assert ("four", date(2026, 2, 3), 2, 2, 1.0, -1.0, 4.0) in expected
