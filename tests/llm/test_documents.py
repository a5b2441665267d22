"""Decontamination, packing, archives, quality rules and pseudonyms on small tables."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentiflow.llm import contamination, host_quality, packing, pseudonyms, warc
from sentiflow.llm.bytewords import chunks

PHRASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def test_leaked_windows_are_found(spark):
    docs = [("Before, ALPHA-beta gamma delta epsilon zeta eta theta iota kappa! After", 1), (PHRASE.replace("zeta", "z"), 2),
            ("so short item it is; short item", 3), (None, 4), ("", 5), (PHRASE + " " + PHRASE, 6), ("short", 7), ("item", 8)]
    items = [("7", PHRASE, 0), ("12", "Short item", 0), ("12", "Short item", 0), (None, PHRASE, 0), ("9", None, 0), ("8", "...", 0)]
    found = contamination.contamination(spark.createDataFrame(docs, "text string, doc_id long"),
                                        spark.createDataFrame(items, "item_id string, text string, n_words int")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {
        1: (12, 10, ["7"]), 2: (11, 0, []), 3: (7, 4, ["12"]), 4: (0, 0, []), 5: (0, 0, []), 6: (22, 22, ["7"]), 7: (1, 0, []), 8: (1, 0, [])}
    assert all(r.items_sha256 == hashlib.sha256(",".join(r.item_ids).encode()).hexdigest() for r in found)


def test_segments_are_searched_one_by_one_and_never_stored(spark, monkeypatch):
    docs = spark.createDataFrame([(f"{k} {PHRASE} short item", k) for k in range(40)] + [("none", 40)], "text string, doc_id long")
    items = spark.createDataFrame([("7", PHRASE), ("12", "short item"), ("5", "none")], "item_id string, text string")
    monkeypatch.setattr(contamination.tables, "written", lambda df, name: pytest.fail(f"{name} was stored"))
    whole = sorted(contamination.contamination(docs, items).collect())
    assert [(r.n_hit, r.item_ids) for r in whole] == [(13, ["12", "7"])] * 40 + [(1, ["5"])]
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 1)
    assert sorted(contamination.contamination(docs, items).collect()) == whole


def test_proximity_allows_words_to_stray(spark):
    index = contamination.build_index(spark.createDataFrame([("one x two three", 1), ("one two three", 2), ("one x y z two three", 3)], "text string, doc_id long"))
    hits = contamination.summarise(contamination.find_items(index, [("a", "one two three")], slack=1)).collect()
    assert {r.doc_id for r in hits if r.contaminated} == {1, 2}


def test_proximity_stays_within_a_document(spark):
    docs = [("a one two x", 1), ("three b", 2), ("one two three", 3), ("two one three", 4), ("three", 5), ("x one two", 6)]
    index = contamination.build_index(spark.createDataFrame(docs, "text string, doc_id long").coalesce(1))
    hits = contamination.summarise(contamination.find_items(index, [("a", "one two three")], slack=1)).collect()
    assert {r.doc_id for r in hits if r.contaminated} == {3}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = ["Hello  World\n" * k for k in range(60)] + ["tab\there <|endoftext|> É", None, "", "long text " * 9000] + ["same"] * 5
    rows = [(t, k, 0) for k, t in enumerate(texts)]
    packed = packing.pack(spark.createDataFrame(rows, "text string, doc_id long, length int"), tokenizer, keep_ids=True).toPandas()
    direct = Tokenizer.from_file(tokenizer)
    for doc_id, own in packed.sort_values("start").groupby("doc_id"):
        ids = [*direct.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(own["ids"]), "<u2").tolist() == ids and (own["doc_tokens"] == len(ids)).all()
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert packed["doc_id"].nunique() == len(texts)
    assert all(zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) == r.ids_crc32 for r in packed.itertuples())
    by_sequence = packed.sort_values("offset").groupby("sequence_id")
    assert (by_sequence["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert by_sequence["length"].sum().max() <= 4096
    assert packing.pack(spark.createDataFrame([], "text string, doc_id long"), tokenizer).collect() == []


def test_parts_have_the_ids_of_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    pick = random.Random(7)
    pieces = ["don't", "'s", "'", "''", "!'", "re", "'Sound", "ΑΣ", "Σ", "²", "x²", "½", "12", "_", "e\u0301", "\u0301", "İ", "ǅ", "漢字", "\u200b", "\xa0", "\x1c", "\x85",
              "<|endoftext|>", "<|", " ", "\n", "\t", "É", "ß", "...", "🙂", "LL", "'ll", "\u1100\u1161", "क्षि", "٣", "Ⅷ", "\x00", "\ufeff"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 12))) for _ in range(4000)]
    encoder, direct = packing.WordTokenizer(tokenizer), Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, [ids for some in chunks(pa.array(texts), 4000) for ids in encoder.encode(some)]):
        assert ids.tolist() == direct.encode(text, add_special_tokens=False).ids, text


def test_plans_pack_all_demand_tightly():
    demand = np.random.default_rng(1).integers(0, 5000, 64)
    demand[32:] = 0  # larger items leave gaps that no plan can fill
    plan = packing.solve_plan(demand, 64)
    assert (sum(times * pattern for pattern, times in plan) == demand).all()
    assert all(pattern @ np.arange(1, 65) <= 64 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.02 * (demand @ np.arange(1, 65)) / 64 + 1


def test_archives_hold_each_payload_once(spark, tmp_path):
    body = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    rows = [(5, "u 5", body), (3, None, body), (9, "u9", body), (1, "u1", "short"), (2, "u2", "short"), (4, "u4", None), (6, "u6", ""), (None, "u", body)]
    resolved = warc.resolve_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    warc.write_archives(resolved, str(tmp_path / "archives"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 3), None: ("revisit", 3), **{k: ("response", None) for k in (1, 2, 4, 6)}}
    assert found[3].payload == body and found[5].payload is None
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())


def test_quality_measures_and_host_verdicts(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(k, "good", good) for k in range(30)] + [(100 + k, "bad", "too short") for k in range(30)] + [(200, "bad", good)]
    rows += [(300, None, None), (301, "good", "a b c d e f g h " * 5), (302, "good", good + " &&" * 9), (303, "good", (good + "\n") * 2 + "\n\n")]
    found = {r.doc_id: r for r in host_quality.judge(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(found) == len(rows)
    assert found[0].kept and not found[100].kept and not found[200].kept and not found[200].base_failed
    assert (found[300].n_words, found[300].word_chars, found[300].base_failed) == (0, 0, True)
    assert found[301].n_repeat_words == 40 and found[301].base_failed
    assert found[302].n_symbols == 18 and not found[302].kept and not found[302].base_failed
    assert (found[303].n_dup_lines, found[303].n_repeat_words) == (1, 80)


def test_pseudonyms_keep_format_and_links(spark):
    # Invented addresses, numbers and keys.
    texts = ["ann.b@mail.example.com 4111 1111 1111 1111", "4111111111111111 at 10.1.2.3.", "+1 (988) 555-2485, +1 988 555 2485", "born 2001-02-03, 2001-02-30", None, "", "v1.2 in 1999"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(t, k, 1) for k, t in enumerate(texts)], "text string, doc_id int, value int"), "key").collect()
    text = {r.doc_id: r.text for r in rows}
    assert text[4] is None and text[5] == "" and text[6] == texts[6]
    card = re.search(r"(\d{4} ){3}\d{4}", text[0]).group().replace(" ", "")
    assert card != "4111111111111111" and text[1].startswith(card)
    digits = [int(c) for c in reversed(card)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    first, second = (re.sub(r"\D", "", t) for t in text[2].split(","))
    assert first == second != "19885552485" and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", text[2].split(",")[0])
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, 2001-02-30", text[3]) and "2001-02-03" not in text[3]


# Invented credentials and numbers, with the part that must go.
PRIVATE = [('TOKEN = "9233abcd77"', "9233abcd77"), ('token="abc123"', "abc123"), ("password: hunter2.", "hunter2"), ("{'api_key': 'k3y v4lue'}", "k3y v4lue"),
           ("DB_PASSWORD=s3cret,", "s3cret"), ("call (555) 123-4567 now", "(555) 123-4567"), ("555-123-4567", "555-123-4567"), ("+44 20 7946 0958", "20 7946 0958"),
           ("020 7946 0958", "20 7946 0958"), ("+33 6 12 34 56 78.", "6 12 34 56 78"), ("is 123-45-6789", "123-45-6789"), ("born 03/04/1985.", "03/04/1985"),
           ("on 12/25/1999", "12/25/1999"), ("am 3.4.1985 in", "3.4.1985")]


@pytest.mark.parametrize("form", range(len(PRIVATE)))
def test_every_form_is_replaced_within_its_place(replaced_forms, form):
    text, private = PRIVATE[form]
    found, n = replaced_forms[form]
    before, after = text.split(private)
    assert n == 1 and private not in found and found.startswith(before) and found.endswith(after)
    middle = found[len(before):len(found) - len(after)]
    assert re.sub("[a-z]", "a", re.sub(r"\d+", "0", middle)) == re.sub("[a-z]", "a", re.sub(r"\d+", "0", private))


@pytest.fixture(scope="module")
def replaced_forms(spark):
    rows = spark.createDataFrame([(t, k) for k, (t, _) in enumerate(PRIVATE)], "text string, doc_id int")
    return {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymise(rows, "key").collect()}


def test_one_value_has_one_pseudonym_in_all_spellings(spark, replaced_forms):
    assert re.sub(r"\D", "", replaced_forms[5][0]) == re.sub(r"\D", "", replaced_forms[6][0])
    assert re.sub(r"\D", "", replaced_forms[7][0])[2:] == re.sub(r"\D", "", replaced_forms[8][0])[1:]
    assert [int(x) for x in re.findall(r"\d+", replaced_forms[11][0])] == [int(x) for x in re.findall(r"\d+", replaced_forms[13][0])]


def test_other_numbers_stay(spark):
    # Impossible dates and social security numbers, versions and sums, all made up.
    texts = ["31/02/1985", "000-12-3456", "1.2.3", "10 000 000", "3/4", "token ring", "0.123456789", "2001-02-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pseudonyms.pseudonymise(rows, "key").collect()] == texts


def test_permutations_are_one_to_one(spark):
    days = spark.range(17 * 4297).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    assert pseudonyms.pseudonymise(days, "k").distinct().count() == 17 * 4297
    codes = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("code"))
    assert codes.select(pseudonyms.permute_text(F.col("code"), "k")).distinct().count() == 10_000
