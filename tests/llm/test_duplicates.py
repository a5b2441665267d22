"""Repeat removal and near-duplicate grouping against brute force over invented texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from sentiflow.llm import repeats

SCHEMA = "text string, doc_id long, digest int, id int"


def invented(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeéß", k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    passage, base = invented(1, 60), invented(2, 120).split(" ")
    rows = [invented(10 + k, 40) + passage + invented(50 + k, 30) for k in range(12)]
    for k in range(12):
        copy = list(base)
        copy[7 * k] = "edited"
        copy[5 * k] = f"new{k}"
        rows.append(" ".join(copy))
    rows += [rows[0], rows[0], "ab" * 400, "x" * 199, "x" * 200, "", None, " \n ", "One two", "one TWO", passage, "é" * 300]
    return [(text, k, 1, 2) for k, text in enumerate(rows)] + [(rows[3], 3, 1, 2)]


def test_removed_bytes_are_those_of_repeated_strings(spark, texts, monkeypatch):
    counts = Counter()
    for text, *_ in texts:
        data = (text or "").encode()
        counts.update(data[k:k + 200] for k in range(len(data) - 199))
    expected = []
    for text, doc_id, *_ in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 199):
            if counts[data[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(texts, SCHEMA)
    assert sorted(tuple(r)[:5] for r in repeats.remove_repeats(docs).collect()) == sorted(expected)
    monkeypatch.setattr(repeats, "MOST_BLOCKS", 1)
    assert sorted(tuple(r)[:5] for r in repeats.remove_repeats(docs).collect()) == sorted(expected)


def test_blocks_of_a_crowded_anchor_are_cut_into_few_parts(spark, monkeypatch):
    passage, sizes, written = invented(6, 60), {}, repeats.tables.written

    def counted(df, name):
        result = written(df, name)
        sizes[name] = result.count()
        return result

    rows = [(f"{invented(100 + k, 30)} {passage} {invented(200 + k, 30)}", k, 0, 0) for k in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = sorted(repeats.remove_repeats(docs).collect())
    assert all(row.n_removed >= len(passage) for row in whole)
    monkeypatch.setattr(repeats.tables, "written", counted)
    monkeypatch.setattr(repeats, "MOST_BLOCKS", 5)
    assert sorted(repeats.remove_repeats(docs).collect()) == whole
    assert 0 < sizes["block-texts"] <= 5 * sizes["shared-blocks"]
    monkeypatch.setattr(repeats, "MOST_BANDS", 1)
    assert sorted(repeats.remove_repeats(docs).collect()) == whole


def test_maximal_repeats_list_all_members():
    before = [b"ab", b"ab", b"xb"]
    after = [b"12345", b"12349", b"12345"]
    found = {(tuple(sorted(members)), left, right) for members, left, right in repeats.maximal_repeats(before, after, 4)}
    assert found == {((0, 1, 2), 1, 4), ((0, 1), 2, 4), ((0, 2), 1, 5)} or found == {((0, 1, 2), 0, 4), ((0, 1), 2, 4), ((0, 2), 0, 5)}


def crowd_groups(spark, module):
    """Groups of ten pairs cut from one invented text; only the two of a pair share enough edits to be linked."""
    base, rows = invented(3, 200).split(" "), []
    for pair in range(10):
        for one in range(2):
            copy = list(base)
            for edit in range(6):
                copy[5 + 30 * edit + pair] = f"e{pair}x{edit}" if edit < 4 else f"own{pair}x{edit}x{one}"
            rows.append((" ".join(copy), 2 * pair + one, 0, 0))
    found = module.group_near_duplicates(spark.createDataFrame(rows, SCHEMA), size=4).collect()
    return [row.component_id for row in sorted(found, key=lambda row: row.doc_id)]
