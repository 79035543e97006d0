"""Every corpus operator against a plain computation of the same result, on small and odd rows."""

from __future__ import annotations

import os
import re
import zipfile
import zlib

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from examlake.llm import chunk_dedup, decontamination, licence_scan, near_dedup, personal_data
from examlake.llm import quality, repeated_passages, source_mixing, token_files, zip_warc
from examlake.session import work_dir
from tests.compare import assert_same_rows
from tests.llm.rows import SCHEMA, documents, odd_rows, prose


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_rows()).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


# Token files

@given(st.lists(st.integers(0, 2**40), max_size=700))
@settings(max_examples=60, deadline=None)
def test_elias_fano_round_trip(values):
    values = sorted(values)
    packed = token_files.EliasFano.encode(np.array(values, dtype=np.uint64))
    assert packed.decode().tolist() == values
    assert [packed.select(i) for i in range(0, len(values), 37)] == values[::37]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@given(st.text(alphabet=" \n\tab'1.,é漢<|>", max_size=60))
@settings(max_examples=1500, deadline=None)
def test_pieces_encode_like_the_whole_text(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if not hasattr(token_files, "_test_encoder"):
        token_files._test_encoder = token_files.PieceEncoder(open(path, encoding="utf-8").read(), "<u2"), Tokenizer.from_file(path)
    encoder, whole = token_files._test_encoder
    assert np.frombuffer(encoder.encode(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@given(st.lists(st.text(alphabet=" \n\0\x1c\x85\xa0\u3000\u2028ab,.'é×ж—’漢", max_size=60), max_size=6))
@settings(max_examples=800, deadline=None)
def test_texts_encoded_together_keep_their_ids(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if not hasattr(token_files, "_test_encoder"):
        token_files._test_encoder = token_files.PieceEncoder(open(path, encoding="utf-8").read(), "<u2"), Tokenizer.from_file(path)
    encoder, whole = token_files._test_encoder
    expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    for size in (25, 4_000_000):  # texts are also cut where they are too long to be joined
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(token_files, "JOINED_BYTES", size)
            assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode_all(texts)] == expected


def test_token_files_hold_every_document(odd, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = token_files.token_documents(odd, tokenizer_file).orderBy("start").collect()
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda x: (x is not None, x))
    expected = sorted((str(i), zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for i, t in odd_rows())
    assert sorted((str(r.doc_id), r.ids_crc32) for r in rows) == expected
    assert [r.start for r in rows] == np.concatenate([[0], np.cumsum([r.n_tokens for r in rows])[:-1]]).tolist()


# Exact duplicates

def sql_result(data_dir, table, statement):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.execute(statement).df()


def test_duplicates_match_sql(spark, small_dir):
    expected = sql_result(small_dir, "documents", chunk_dedup.DUPLICATE_DOCUMENTS_SQL)
    assert_same_rows(chunk_dedup.duplicate_documents(spark, small_dir), expected)


def test_archive_matches_sql(spark, small_dir):
    expected = sql_result(small_dir, "pages", zip_warc.ARCHIVED_PAGES_SQL)
    assert_same_rows(zip_warc.archived_pages(spark, small_dir).select(*expected.columns), expected)


def test_duplicates_of_odd_rows(odd):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in chunk_dedup.exact_duplicates(odd).collect()}
    assert {(1, 7, 4, False), (7, 7, 4, True), (5, 4, 2, False), (6, 6, 2, True), (None, None, 1, True)} <= rows


# Near duplicates

def test_signatures_estimate_weighted_similarity():
    chance = np.random.default_rng(3)
    elements, weights = chance.integers(1, 2**63, 400).astype(np.uint64), chance.integers(1, 4, 400)
    one, other = (near_dedup.dart_signature(elements[part], weights[part], 2000) for part in (slice(0, 340), slice(60, 400)))
    assert (one == other).mean() == pytest.approx(weights[60:340].sum() / weights.sum(), abs=0.05)


def test_near_copies_share_a_class(spark):
    base = prose(5, 300).split()
    rows = [(100 + i, prose(100 + i, 200)) for i in range(20)]
    for i in range(30):  # each copy is near the first text, not always near the other copies
        words = list(base)
        words[7 * i + 5] = words[7 * i + 6] = f"changed{i}"
        rows.append((200 + i, " ".join(words)))
    rows += [(199, " ".join(base)), (300, " ".join(base).upper())]
    found = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert {r.class_id for r in found if r.doc_id >= 199} == {199}
    assert all(r.class_id == r.doc_id and r.class_size == 1 for r in found if r.doc_id < 199)
    assert sum(r.kept for r in found) == 21


def test_near_copies_meet_among_texts_with_the_same_notice(spark):
    notice = prose(900, 100)
    # Made-up pairs of near copies; all texts share the notice, but different pairs are less than 0.8 similar.
    rows = [(i, f"{notice} {prose(10_000 + i // 2, 3)} {prose(i, 11)}") for i in range(600)]
    assert near_dedup.similarity(rows[0][1], rows[1][1]) >= near_dedup.SIMILARITY > near_dedup.similarity(rows[0][1], rows[2][1])
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: i // 2 * 2 for i in range(600)}


def test_one_document_of_each_class_stays(odd):
    kept = near_dedup.keep_one_each(odd)
    assert kept.columns == odd.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect() if (r.text or "") != "" and len(r.text) < 99 and r.text.strip()) == sorted(
        [("None", "no id"), ("6", "other"), ("6", "tie"), ("8", "é漢字 ж")])
    assert kept.filter("length(text) > 99").count() == 1


def test_one_row_stays_of_copies_that_repeat_an_id(spark):
    docs = documents(spark, [(None, prose(1, 30))] * 3 + [(7, prose(2, 30))] * 2 + [(8, prose(3, 30))]).repartition(3)
    assert sorted(str(r.doc_id) for r in near_dedup.keep_one_each(docs).collect()) == ["7", "8", "None"]
    assert near_dedup.near_duplicates(docs).filter("kept").count() == 3


# Repeated passages

def removed_by_hand(rows, length=100):
    seen, out = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                gone[at : at + length] = True
            seen.add(part)
        out[key] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@given(st.lists(st.text(alphabet="ab", min_size=30, max_size=60), min_size=1, max_size=12))
@settings(max_examples=60, deadline=None)
def test_deep_shallow_sort_orders_strings(texts):
    data = "".join(texts).encode() * 2
    starts = np.arange(len(data) - 40)
    order, group = repeated_passages.deep_shallow_sort(np.frombuffer(data, np.uint8), starts, 40)
    strings = [data[i : i + 40] for i in starts[order]]
    assert strings == sorted(strings)
    assert all((strings[i] == strings[i - 1]) == (group[i] == group[i - 1]) for i in range(1, len(strings)))


def test_repeats_are_removed_to_the_byte(spark):
    passage, other = prose(8, 40), "aé" * 130
    texts = [prose(20, 50), "x" + passage + "y", passage[30:] + other, other + passage, None, "z" * 350, prose(20, 50)[:99], passage[:120] + passage]
    rows = list(enumerate(texts))
    kept = repeated_passages.without_repeats(documents(spark, rows).repartition(4)).collect()
    assert {r.doc_id: bytes(r.kept) for r in kept} == removed_by_hand(rows)


def test_repeats_in_odd_rows(odd):
    rows = repeated_passages.without_repeats(odd).collect()
    assert len(rows) == len(odd_rows())
    assert {r.doc_id: r.n_removed == r.n_bytes for r in rows if r.doc_id in (4, 5)} == {4: False, 5: True}


# Benchmark passages

def test_benchmark_passages(spark):
    item, short = prose(50, 30), "Only Four Words here"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (3, "..."), (None, prose(51, 20))], "item_id long, text string")
    words = item.split()
    rows = [(1, prose(60, 500) + " " + " ".join(words[:13])), (2, f"so: ONLY four, words HERE"), (3, " ".join(words[:12])), (4, None), (5, "x " + item.upper())]
    for block in (decontamination.BLOCK_WINDOWS, 5):
        marked = decontamination.mark_hits(documents(spark, rows).drop("contamination"), benchmark, block_windows=block)
        got = {r.doc_id: (r.n, r.items, r.bad) for r in marked.select("doc_id", decontamination.n_hit().alias("n"), "contamination.item_ids", decontamination.is_contaminated().alias("bad")).withColumnRenamed("item_ids", "items").collect()}
        assert got == {1: (13, ["1"], False), 2: (4, ["2"], True), 3: (0, [], False), 4: (0, [], False), 5: (30, ["1"], True)}
    assert [r.doc_id for r in decontamination.remove_contaminated(documents(spark, rows), benchmark).orderBy("doc_id").collect()] == [1, 3, 4]
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(documents(spark, rows), benchmark).collect()}
    assert cut[2] == "so: " and cut[5] == "x " and cut[3] == rows[2][1]


# Quality

def test_quality_on_held_out_labels(spark, mid_dir):
    scores = quality.document_quality(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    held = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95


def test_quality_without_labels(spark, odd):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality.keep_good(odd, labels).count() == len(odd_rows())


# Web archives

def test_archived_pages(spark):
    rows = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c\r\nX: y", None), (4, "http://d", ""), (None, "http://e", "<b>"), (9, "u", "same"), (9, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = zip_warc.read_packages(zip_warc.write_packages(pages, work_dir(spark, "test-archive"), package_bytes=1)).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        ("1", "revisit", 2, 9), ("2", "response", None, 9), ("3", "revisit", 4, 0), ("4", "response", None, 0),
        ("9", "response", None, 4), ("9", "response", None, 4), ("None", "response", None, 3)]


def test_zip64_directory(tmp_path):
    path = tmp_path / "many.zip"
    with zipfile.ZipFile(path, "w") as package:  # more members than the plain directory can count
        for i in range(66_000):
            package.writestr(f"m{i}", str(i))
    with open(path, "rb") as source:
        reader = zip_warc.PackageReader(source, path.stat().st_size)
        assert len(reader.members) == 66_000
        source.seek(reader.place("m65999")[0])
        assert source.read(5) == b"65999"


# Personal data (made up for the test)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@given(st.text(alphabet="a@._-+ 0125(", max_size=80))
@settings(max_examples=500, deadline=None)
def test_patterns_match_their_plain_form(text):
    def valid(kind, part):
        digits = re.sub("[^0-9]", "", part)
        return {"email": True, "ip": all(int(x) <= 255 for x in part.split(".")) if kind == "ip" else 0, "card": personal_data.is_card(digits), "phone": 8 <= len(digits) <= 15}[kind]

    expected = [(kind, *m.span()) for kind, plain in PLAIN.items() for m in re.finditer(plain, text) if valid(kind, m[0])]
    assert personal_data.find_entities(text) == expected


def test_terms_that_give_an_entity_away(spark):
    rows = [(i, f"{prose(i, 12)} zanzibar a.b@example.com {prose(50 + i, 12)}") for i in range(5)] + [(10 + i, prose(10 + i, 30)) for i in range(40)]
    found = personal_data.find_personal_data(documents(spark, rows))
    told = {(r.doc_id, len(r.terms)) for r in found.collect() if r.terms}
    assert told == {(i, 1) for i in range(5)}
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, rows)).collect()}
    assert "zanzibar" not in clean[0] and "[email]" in clean[0] and clean[10] == rows[5][1]


def test_terms_far_from_their_entity(spark):
    rows = [(i, f"zanzibar {prose(i, 60)} a.b@example.com {prose(50 + i, 60)} Zanzibar") for i in range(5)] + [(10 + i, prose(10 + i, 30)) for i in range(40)]
    found = {r.doc_id: [rows[r.doc_id][1][x.first : x.last] for x in r.terms] for r in personal_data.find_personal_data(documents(spark, rows)).collect() if r.terms}
    assert all({"zanzibar", "Zanzibar"} <= set(found[i]) for i in range(5))
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(spark, rows)).collect()}
    assert not any("zanzibar" in text.lower() for text in clean.values())


# Licences

def test_licence_families(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, "He lost his driving license in the park."), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: [(x.paragraph, x.first, x.last, x.family) for x in r.notices] for r in licence_scan.licence_notices(documents(spark, rows)).collect()}
    assert found == {1: [(1, 6, 37, "MIT")], 2: [], 3: [], 4: [(0, 0, 28, "CC BY-NC")]}


def test_licences_within_long_lines():
    model = licence_scan.train()
    families = lambda text: {x["family"] for x in model.notices(text)}
    assert families(f"{prose(1, 200)} Released under the MIT License. {prose(2, 200)}") == {"MIT"}
    assert families("Released under the MIT License or the Apache License, Version 2.0.") == {"MIT", "Apache"}
    for family, notices in licence_scan.TEMPLATES.items():
        assert all(families(notice) == {family} for notice in notices)
        assert all(families(f"{prose(3, 40)} {notice} {prose(4, 40)}") == {family} for notice in notices)
    assert families(" ".join(licence_scan.NOT_LICENCES)) == set()


@pytest.mark.parametrize("notice,family", [
    ("GNU Affero General Public License, version 3", "AGPL"), ("Eclipse Public License 2.0", "EPL"), ("SPDX-License-Identifier: EPL-2.0", "EPL"),
    ("Creative Commons Attribution-NoDerivatives 4.0", "CC BY-ND"), ("CC BY-NC-SA 4.0", "CC BY-NC-SA"), ("MIT licensed.", "MIT"), ("ISC License", "ISC"),
    ("Released under CC0", "CC0"), ("GPLv3", "GPL"), ("Licensed under the Mylar Public License 2.0.", None), ("SPDX-License-Identifier: Sleepycat", None),
])
def test_short_notices_keep_their_own_family(notice, family):
    assert {x["family"] for x in licence_scan.train().notices(notice)} == ({family} if family else set())


def test_licences_never_seen_are_unknown():
    model = licence_scan.train()
    for notice in licence_scan.LEFT_OUT_LICENCES:
        assert model.notices(notice) == []
        chances = model.probabilities(licence_scan.ngrams(licence_scan.words_of(notice)))
        assert model.families[int(chances.argmax())] == licence_scan.UNKNOWN or chances.max() < 0.9


# Source mixing

def test_cells_reach_given_targets(spark):
    cells = spark.createDataFrame([(s, l, "general", 1000) for s in "ab" for l in ("en", "fr")], "source string, lang string, topic string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.25), ("b", 0.75)], "source string, share double")}
    got = {(r.source, r.lang): r.probability for r in source_mixing.fit_cells(cells, targets).collect()}
    assert got == pytest.approx({("a", "en"): 0.25, ("a", "fr"): 0.25, ("b", "en"): 0.75, ("b", "fr"): 0.75}, abs=1e-3)


def test_draw_repeats(odd):
    first, second = (sorted(str(r) for r in source_mixing.mixed(part).collect()) for part in (odd, odd.repartition(7)))
    assert first == second


# Every operator on an empty table and on odd rows

@pytest.mark.parametrize("operator", [
    chunk_dedup.exact_duplicates, near_dedup.near_duplicates, near_dedup.keep_one_each, repeated_passages.without_repeats,
    personal_data.find_personal_data, personal_data.sanitise, licence_scan.licence_notices, source_mixing.mixed, token_files.token_documents,
    lambda docs: decontamination.remove_contaminated(docs, docs.selectExpr("doc_id AS item_id", "text")),
    lambda docs: quality.keep_good(docs, docs.selectExpr("doc_id", "1 AS quality")),
], ids=["exact", "near", "near-stage", "passages", "personal", "sanitise", "licences", "mix", "tokens", "benchmark", "quality"])
def test_empty_tables_and_odd_rows(operator, empty, odd):
    assert operator(empty).count() == 0
    assert operator(odd).count() <= len(odd_rows())
