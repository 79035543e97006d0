"""Publishing with a condition, and the comparisons between like candidates and places.

Every registration number, place and score below is made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from examlake.functions.codes import CURATED_COLUMNS, CURATED_DDL, SOURCE_COLUMN_NAMES
from examlake.plans import audits, comparisons, publishing, releases
from examlake.plans.curation import curate_entries
from examlake.session import COMPILED_METHOD, METHOD_LIMIT

from .rows import BASE_TIME, raw_frame, raw_row

MANIFEST = "file_id bigint, file_name string, kind string, received_at timestamp, declared_rows bigint, encoding string, header string"
HEADER = ";".join(["NU_INSCRICAO", *SOURCE_COLUMN_NAMES])


def manifest_of(spark, *files):
    return spark.createDataFrame([(i, f"lote_{i}.csv", "regular", BASE_TIME, n, encoding, header) for i, n, encoding, header in files], MANIFEST)


def test_only_sound_files_are_published(spark, scratch):
    rows = [raw_row(1, file_id=1), raw_row(2, file_id=1, TP_PRESENCA_MT="0"), raw_row(3, file_id=2, NU_NOTA_CN="abc", TP_PRESENCA_CN="0")]
    rows += [raw_row(4, file_id=3), raw_row(5, file_id=4), raw_row(6, file_id=9)]
    raw = raw_frame(spark, rows)
    manifest = manifest_of(
        spark, (1, 2, "latin1", HEADER), (2, 1, "latin1", HEADER), (3, 7, "utf-16", HEADER), (4, 1, "latin1", "Q001"), (5, 0, "latin1", HEADER)
    )
    path = os.path.join(scratch, "store")
    found = {r.file_id: (r.faults, r.published_rows) for r in releases.publish_accepted_files(spark, raw, manifest, path, "test_db", "sound").collect()}
    assert found == {
        1: ([], 1), 2: (["bad_number"], 0), 3: (["row_count", "unknown_encoding"], 0), 4: (["missing_column"], 0), 5: ([], 0), 9: (["unlisted_file"], 0)
    }
    table = publishing.read_registered(spark, "test_db.sound").collect()
    assert table == curate_entries(raw.where("file_id = 1")).collect()
    nothing = releases.publish_accepted_files(spark, raw.where("file_id = 2"), manifest.where("file_id = 2"), path, "test_db", "sound")
    assert nothing.where("accepted").count() == 0
    assert publishing.read_registered(spark, "test_db.sound").collect() == table


def test_rows_of_sound_files_are_picked_where_they_are_read(spark, scratch, monkeypatch):
    limit, picked = "spark.sql.autoBroadcastJoinThreshold", []
    publish = releases.publish_exam_table
    monkeypatch.setattr(releases, "publish_exam_table", lambda spark, raw, *given: picked.append(raw) or publish(spark, raw, *given))
    before = spark.conf.get(limit)
    spark.conf.set(limit, "64k")
    try:
        raw, manifest = raw_frame(spark, [raw_row(1), raw_row(2, file_id=2)]), manifest_of(spark, (1, 1, "latin1", HEADER), (2, 5, "latin1", HEADER))
        releases.publish_accepted_files(spark, raw, manifest, os.path.join(scratch, "store"), "test_db", "picked")
        plan = picked[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert publishing.read_registered(spark, "test_db.picked").count() == 1


def test_one_year_is_replaced_in_every_state(spark, scratch):
    path = os.path.join(scratch, "years")
    old = curate_entries(raw_frame(spark, [raw_row(i, SG_UF_PROVA=uf, NU_ANO=ano) for i, (uf, ano) in enumerate([("SE", "2022"), ("SP", "2023"), (None, "2023"), ("SE", None)])]))
    publishing.write_partitioned(old, path, by=releases.YEAR_PARTITIONS)
    files = {folder: names for folder, _, names in os.walk(path) if "2023" not in folder and folder != path}
    delivered = raw_frame(spark, [raw_row(1), raw_row(1, hours=1, NU_NOTA_MT="900.0", NU_ANO="23"), raw_row(2, NU_ANO=None), raw_row(3, NU_ANO="2021")])

    def store():
        return Counter((r.ano, r.uf, r.nota_matematica) for r in spark.read.schema(CURATED_DDL).parquet(path).collect())

    releases.publish_exam_year(spark, delivered.where("NU_ANO = '2021'"), path, 2023)
    assert store() == {(2022, "SE", 500.0): 1, (2023, "SP", 500.0): 1, (2023, None, 500.0): 1, (None, "SE", 500.0): 1}
    for _ in range(2):
        releases.publish_exam_year(spark, delivered, path, 2023)
        assert store() == {(2022, "SE", 500.0): 1, (2023, "SE", 900.0): 1, (2023, "SE", 500.0): 1, (None, "SE", 500.0): 1}
    assert files == {folder: names for folder, _, names in os.walk(path) if "2023" not in folder and folder != path}


def test_a_year_is_parsed_in_methods_that_get_compiled(spark, scratch, monkeypatch):
    raw, seen = raw_frame(spark, [raw_row(1)]), []
    checkpoint = type(raw).checkpoint
    monkeypatch.setattr(type(raw), "checkpoint", lambda self, *given: seen.append(spark.conf.get(METHOD_LIMIT)) or checkpoint(self, *given))
    releases.publish_exam_year(spark, raw, os.path.join(scratch, "years"), 2023)
    assert seen == [COMPILED_METHOD]


def test_places_are_repaired(spark):
    places = spark.createDataFrame(
        [(10, "São João", "SE"), (11, "São João", "SP"), (12, "Única", "SP"), (13, "Dois", "SE"), (14, "DOIS", "SE")], "co_municipio bigint, nome string, uf string"
    )
    states = spark.createDataFrame([("SE", "Nordeste"), ("SP", "Sudeste")], "uf string, regiao string")
    cases = {  # code, name, state -> code, name, state
        (" 11 ", "qualquer", "SE"): (11, "São João", "SP"),
        ("99", " SAO JOÃO ", " se"): (10, "São João", "SE"),
        (None, "unica", None): (12, "Única", "SP"),
        (None, "unica", "SE"): (None, "unica", "SE"),
        (None, "são joão", "XX"): (None, "são joão", "XX"),
        ("10.0", "dois", "Se"): (None, "dois", "SE"),
        (None, None, "sp "): (None, None, "SP"),
    }
    raw = raw_frame(spark, [raw_row(i, NU_NOTA_MT=f"{i}", CO_MUNICIPIO_PROVA=c, NO_MUNICIPIO_PROVA=n, SG_UF_PROVA=s) for i, (c, n, s) in enumerate(cases)])
    found = releases.repaired_places(raw, places, states).orderBy("nota_matematica").collect()
    assert [(r.co_municipio, r.municipio, r.uf) for r in found] == list(cases.values())


@pytest.mark.parametrize("k", [1, 3, 40])
def test_anonymous_copy_hides_everyone_among_k(spark, small_dir, k):
    published = spark.read.parquet(f"{small_dir}/exam_published.parquet")
    copy = releases.anonymous_copy(published, k).cache()
    smallest = copy.groupBy(*releases.PROFILE_COLUMNS).count().agg(F.min("count")).first()[0]
    assert smallest is None or smallest >= k
    if k == 1:
        assert copy.where("nivel > 0").count() == 0
        assert copy.select(*CURATED_COLUMNS).exceptAll(published.select(*CURATED_COLUMNS)).count() == 0 and copy.count() == published.count()
    copy.unpersist()


def test_versions_do_not_depend_on_the_order_of_rows(spark):
    rows = [raw_row(1), raw_row(1), raw_row(1, file_id=2, hours=1), raw_row(1, file_id=3, hours=2, Q001=None), raw_row(1, file_id=4, hours=3, Q001="B", SG_UF_PROVA="SP")]
    for given in (rows, rows[::-1]):
        found = audits.candidate_version_history(raw_frame(spark, given)).orderBy("version").collect()
        assert [(r.version, r.file_id, r.changed_columns) for r in found] == [(1, 1, []), (2, 3, ["Q001"]), (3, 4, ["Q001", "SG_UF_PROVA"])]
        assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_versions_are_not_sorted_before_they_move(spark):
    """A sort in the scan's tasks would hold a whole split of the input in memory."""
    history = audits.candidate_version_history(raw_frame(spark, [raw_row(1)]))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange") :]


def test_gaps_between_like_candidates_ignore_what_they_share(spark, small_dir):
    published = spark.read.parquet(f"{small_dir}/exam_published.parquet")
    lifted = published.withColumn("media_geral", F.col("media_geral") + F.when(F.col("faixa_renda_ordem") > 5, 100).otherwise(0))
    before, after = ({(r.uf, r.fator): r.diferenca_iguais for r in comparisons.like_for_like_gaps(rows).collect()} for rows in (published, lifted))
    assert after == {key: None if gap is None else pytest.approx(gap) for key, gap in before.items()}


def test_peers_with_equal_candidates_go_by_name(spark, monkeypatch):
    monkeypatch.setattr(comparisons, "PEER_BLOCK", 3)  # several blocks
    columns = "uf string, municipio string, faixa_renda string, tipo_escola string, internet string, escolaridade_pai string, escolaridade_mae string, media_geral double"
    rows = [("SE", f"M{m}", "A", "Publica", "Sim", None, "B", 100.0 * m) for m in range(8) for _ in range(2)]
    rows += [("SP", "Outra", "B", "Publica", "Sim", None, "B", 1.0)] * 2 + [("SP", "Pequena", "A", "Publica", "Sim", None, "B", 1.0)]
    found = comparisons.municipality_peers(spark.createDataFrame(rows, columns), k=2, min_count=2).collect()
    peers = {(r.municipio, r.posicao): (r.municipio_par, round(r.distancia, 9), r.media_par) for r in found}
    assert len(peers) == 18
    assert peers["M0", 1] == ("M1", 0.0, 100.0) and peers["M5", 2] == ("M1", 0.0, 100.0) and peers["Outra", 1] == ("M0", 0.2, 0.0)
