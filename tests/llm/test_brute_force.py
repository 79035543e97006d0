"""Corpus operators against brute force over all pairs, windows or rounds, and the whole
pipeline on a small corpus. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from examlake.llm import decontamination, near_dedup, quality, source_mixing, zip_warc
from examlake.session import work_dir
from tests.llm.rows import documents, prose


def changed(text: str, share: float, seed: int) -> str:
    chance = random.Random(seed)
    return " ".join(f"x{seed}y{i}" if chance.random() < share else word for i, word in enumerate(text.split()))


def test_near_duplicate_classes_match_all_pairs(spark):
    notice = prose(99, 60)
    bases = [f"{notice} {prose(i, 40 + 10 * i)}" for i in range(12)]
    texts = bases + [changed(bases[i % 12], 0.01 * (i % 6), i) for i in range(60)]
    rows = list(enumerate(texts))
    shingles = []
    for _, text in rows:
        words = text.lower().split()
        shingles.append(Counter(tuple(words[at : at + 5]) for at in range(len(words) - 4)))
    classes = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        both = (shingles[a] & shingles[b]).total()
        if both / (shingles[a].total() + shingles[b].total() - both) >= 0.8:
            low, high = sorted((classes[a], classes[b]))
            classes = [low if known == high else known for known in classes]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents(spark, rows)).collect()}
    assert found == dict(enumerate(classes)) and len(set(classes)) < len(rows) - 10


def test_links_of_open_buckets_match_all_pairs_in_any_chunks(spark):
    base = prose(5, 120)
    texts = [changed(base, 0.004 * (i % 12), i) for i in range(60)]
    # Two thirds are one class already, as if linked before; the others stand alone.
    classes = [b"main" if i % 3 else b"%04d" % i for i in range(60)]
    expected = {
        tuple(sorted((classes[a], classes[b])))
        for a, b in itertools.combinations(range(60), 2)
        if classes[a] != classes[b] and near_dedup.similarity(texts[a], texts[b]) >= 0.8
    }
    nodes = [bytes([i]) for i in range(60)]
    shared = spark.createDataFrame([(1, *row) for row in zip(nodes, classes)], "band long, node binary, class binary")
    held = spark.createDataFrame(list(zip(nodes, texts)), "node binary, text string")
    for chunk in (7, 100):
        links = near_dedup.open_bucket_links(shared, held, 0.8, work_dir(spark, "links"), chunk)
        assert {tuple(sorted((bytes(r.a), bytes(r.b)))) for r in links.collect()} == expected
    assert 0 < len(expected) < 20 * 40


def test_texts_with_only_a_notice_in_common_never_meet(spark):
    notice = prose(98, 90)
    rows = [(bytes([i]), b"class %03d" % i, 1, f"{notice} {prose(1000 + i, 60)}") for i in range(200)]
    table = spark.createDataFrame(rows, "node binary, class binary, kin long, text string")
    met = near_dedup.rare_groups(table.drop("text"), table.select("node", "text"), 0.8, work_dir(spark, "groups"))
    assert met.count() < 20  # all 200 texts would meet by the notice


def test_texts_with_many_rare_shingles_in_common_hardly_meet_again(spark):
    base = prose(97, 200)
    rows = [(bytes([i]), b"class %03d" % i, 1, f"{base} {prose(2000 + i, 70)}") for i in range(40)]
    table = spark.createDataFrame(rows, "node binary, class binary, kin long, text string")
    met = near_dedup.rare_groups(table.drop("text"), table.select("node", "text"), 0.5, work_dir(spark, "groups"))
    assert {bytes(r.node) for r in met.select("node").collect()} == {row[0] for row in rows}
    # Only some texts hold a shingle at the edge of the rarest, so a few may meet again.
    assert len(rows) <= met.count() < 1.5 * len(rows)


def test_hit_words_match_every_window(spark):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [("a", prose(1, 30)), ("b", "Só três palavras"), ("c", prose(3, 13)), ("d", None), ("e", "..."), ("a", prose(4, 20))]
    texts = [prose(i, 80) for i in range(6)] + [f"{prose(20, 30)}, {prose(1, 30)[40:]} {prose(21, 9)}", "SÓ TRÊS! palavras", "só três palavras só três palavras", prose(3, 12), prose(3, 13).upper(), None, ""]
    expected = {}
    for doc_id, text in enumerate(texts):
        own = words(text)
        hit, names = set(), set()
        for name, item in items:
            said = words(item)
            size = min(13, len(said))
            for at in range(len(said) - size + 1) if size else ():
                for start in range(len(own) - size + 1):
                    if own[start : start + size] == said[at : at + size]:
                        hit |= set(range(start, start + size))
                        names.add(name)
        expected[doc_id] = (len(own), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    marked = decontamination.mark_hits(documents(spark, list(enumerate(texts))), benchmark, block_windows=7)
    rows = marked.select("doc_id", "contamination.*", decontamination.n_hit().alias("n_hit")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == expected


def test_scores_match_the_density_formula():
    chance = np.random.default_rng(2)
    size = 4
    groups = [chance.normal(k, 1 + k, size=(50 + 30 * k, size)) for k in (0, 1)]
    counts = np.array([len(g) for g in groups], float)
    model = quality.Discriminant.fit(counts, np.array([g.sum(0) for g in groups]), np.array([g.T @ g for g in groups]))
    scatters = [(g - g.mean(0)).T @ (g - g.mean(0)) for g in groups]
    pooled = sum(scatters) / counts.sum()
    logs = []
    rows = chance.normal(size=(20, size))
    for group, scatter in zip(groups, scatters):
        own = 0.9 * scatter / len(group) + 0.1 * pooled
        own = 0.98 * own + 0.02 * np.diag(np.diag(pooled) + 1e-6)
        away = rows - group.mean(0)
        logs.append(np.log(len(group) / counts.sum()) - 0.5 * (np.linalg.slogdet(own)[1] + (away @ np.linalg.inv(own) * away).sum(1)))
    assert model.score(rows) == pytest.approx(1 / (1 + np.exp(logs[0] - logs[1])))


def test_raked_weights_match_plain_loops(spark):
    chance = random.Random(3)
    cells = {(s, l, t): chance.randint(100, 9_000) for s in "abc" for l in ("en", "fr", None) for t in ("general", "legal")}
    weights = dict(cells)
    targets = []
    for margin in range(3):
        held = Counter()
        for cell, tokens in cells.items():
            held[cell[margin]] += tokens
        lifted = {name: n**source_mixing.POWER for name, n in held.items()}
        targets.append({name: n / sum(lifted.values()) for name, n in lifted.items()})
    drawn = source_mixing.SHARE_DRAWN * sum(cells.values())
    for _ in range(200):
        for margin, shares in enumerate(targets):
            held = Counter()
            for cell, weight in weights.items():
                held[cell[margin]] += weight
            weights = {cell: min(weight * shares[cell[margin]] * drawn / held[cell[margin]], cells[cell]) for cell, weight in weights.items()}
    table = spark.createDataFrame([(*cell, tokens) for cell, tokens in cells.items()], "source string, lang string, topic string, tokens long")
    found = {(r.source, r.lang, r.topic): r for r in source_mixing.fit_cells(table).collect()}
    assert {cell: r.probability for cell, r in found.items()} == pytest.approx({cell: weights[cell] / cells[cell] for cell in cells}, rel=5e-3)
    assert max(r.gap for r in found.values()) <= source_mixing.SETTLED


def test_targets_that_cannot_be_met_are_reported(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "MOST_PASSES", 1)
    cells = spark.createDataFrame([("a", "en", "x", 1_000), ("b", "fr", "x", 1_000), ("b", "en", "x", 10)], "source string, lang string, topic string, tokens long")
    shares = {
        "source": spark.createDataFrame([("a", 0.9), ("b", 0.1)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.1), ("fr", 0.9)], "lang string, share double"),
    }
    with pytest.warns(UserWarning, match="not settled"):
        assert source_mixing.fit_cells(cells, shares).filter("gap > 0.001").count() > 0


def test_archive_of_no_rows_and_of_extra_columns(spark):
    schema = "page_id long, url string, html string, original long, n int"
    nothing = spark.createDataFrame([], schema)
    assert zip_warc.read_packages(zip_warc.write_packages(nothing, work_dir(spark, "archive"))).count() == 0
    pages = spark.createDataFrame([(1, "u", "é", 7, 7), (2, "u", "é", 7, 7), (3, None, None, 7, 7)], schema)
    found = {r.page_id: r for r in zip_warc.read_packages(zip_warc.write_packages(pages, work_dir(spark, "archive"))).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert {i: (r.payload_digest, r.record_type, r.refers_to) for i, r in found.items()} == {
        1: (digest("é"), "revisit", 2), 2: (digest("é"), "response", None), 3: (digest(""), "response", None)
    }


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    good = [(i, prose(i, 150)) for i in range(40)]
    copies = [(100 + i, changed(text, 0.01, i)) for i, text in good[:10]]
    junk = [(200 + i, "BUY!!! | NOW!!! | 99999 | " * (20 + i)) for i in range(20)]
    leaked = [(300, f"{prose(500, 40)} {prose(600, 30)}")]
    tables = {
        "documents": documents(spark, good + copies + junk + leaked).select("doc_id", "text", "lang", "source", "n_chars"),
        "labels": spark.createDataFrame([(i, int(i < 200)) for i, _ in good + junk], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([("q", prose(500, 40))], "item_id string, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, left = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert docs.columns == tables["documents"].columns
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["quality"] == {i for i, _ in good + copies + leaked}
    assert left["near_duplicates"] == left["quality"] - {i for i, _ in copies}
    assert left["decontamination"] == {i for i, _ in good}
    assert left["source_mix"] < left["decontamination"]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == left["source_mix"] and all(r.n_tokens > 100 for r in tokens)
