"""Quarantine summary, score percentiles, and the income and school gaps per municipality.

Every registration number, place name and score below is made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from examlake.jobs import audits as audit_jobs
from examlake.plans import audits, distributions
from examlake.plans.national_reports import municipality_gap_by_school

from .conftest import data_root
from .rows import raw_frame, raw_row

PUBLISHED = "uf string, municipio string, faixa_renda_ordem int, media_geral double"


def test_quarantine_summary_counts_each_reason_per_file(spark):
    states = spark.createDataFrame([("SE", "Nordeste")], "uf string, regiao string")
    rows = [
        raw_row(1, file_id=1),
        raw_row(2, file_id=1, NU_NOTA_CN="abc"),
        raw_row(3, file_id=1, NU_NOTA_MT="1200", SG_UF_PROVA="XX"),
        raw_row(4, file_id=1),
        raw_row(5, file_id=2),
        raw_row(6, file_id=2),
        raw_row(7, file_id=3, Q006="Z"),
    ]
    # File 3 is missing from the manifest, so it has no name.
    manifest = spark.createDataFrame([(1, "entrega_1.csv"), (2, "entrega_2.csv")], "file_id bigint, file_name string")
    got = {
        (r.file_id, r.motivo): (r.file_name, r.linhas, r.linhas_arquivo, r.percentual)
        for r in audits.quarantine_summary(raw_frame(spark, rows), states, manifest).collect()
    }
    assert got == {
        (1, "bad_number"): ("entrega_1.csv", 1, 4, 25.0),
        (1, "score_out_of_range"): ("entrega_1.csv", 1, 4, 25.0),
        (1, "unknown_state"): ("entrega_1.csv", 1, 4, 25.0),
        (3, "unlisted_code"): (None, 1, 1, 100.0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_summary_matches_row_level_reasons(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    bad = audit_jobs.quarantine_bad_entries(spark, data_dir).collect()
    per_reason = Counter((r.file_id, reason) for r in bad for reason in r.reasons)
    per_file = Counter(r.file_id for r in spark.read.parquet(os.path.join(data_dir, "exam_entries.parquet")).select("file_id").collect())
    names = {r.file_id: r.file_name for r in spark.read.parquet(os.path.join(data_dir, "exam_files.parquet")).collect()}
    got = {
        (r.file_id, r.motivo): (r.file_name, r.linhas, r.linhas_arquivo)
        for r in audit_jobs.quarantine_summary(spark, data_dir).collect()
    }
    assert got == {key: (names.get(key[0]), n, per_file[key[0]]) for key, n in per_reason.items()}


def test_score_percentiles_with_ties_and_a_hot_state(spark):
    # A state with most of the rows and many ties, a one-row state and a null state.
    rows = [("SP", "A", 1, float(v)) for v in [500, 500, 500, 600, 700, 700] * 50]
    rows += [("AC", "B", 1, 410.5), (None, "C", 1, 100.0)]
    df = spark.createDataFrame(rows, PUBLISHED)
    got = {
        (r.uf, r.media_geral): (r.candidatos_com_nota, r.ate_a_nota, r.candidatos, r.percentil)
        for r in distributions.score_percentiles_by_state(df).collect()
    }
    assert got == {
        ("SP", 500.0): (150, 150, 300, 50.0),
        ("SP", 600.0): (50, 200, 300, 100.0 * 200 / 300),
        ("SP", 700.0): (100, 300, 300, 100.0),
        ("AC", 410.5): (1, 1, 1, 100.0),
    }


def test_income_gradient_of_single_band_and_single_row_municipalities_is_null(spark):
    rows = [("SE", "Reta", band, 400.0 + 10.0 * band) for band in range(5) for _ in range(12)]
    rows += [("SE", "Uma faixa", 3, 500.0 + i) for i in range(60)]
    rows += [("SE", "Mesma nota", band, 550.0) for band in range(6) for _ in range(10)]
    rows += [("SE", "Pequena", 2, 600.0)]
    rows += [("SE", "Reta", 16, 100.0)] * 30  # income not stated: left out
    df = spark.createDataFrame(rows, PUBLISHED)
    got = {
        r.municipio: (r.candidatos, r.pontos_por_faixa, r.correlacao)
        for r in distributions.municipality_gap_by_income(df, min_count=50).collect()
    }
    assert set(got) == {"Reta", "Uma faixa", "Mesma nota"}
    count, slope, r = got["Reta"]
    assert count == 60 and slope == pytest.approx(10.0) and r == pytest.approx(1.0)
    assert got["Uma faixa"] == (60, None, None)
    assert got["Mesma nota"][0] == 60 and got["Mesma nota"][1] == pytest.approx(0.0) and got["Mesma nota"][2] is None
    small = {r.municipio for r in distributions.municipality_gap_by_income(df, min_count=1).collect()}
    assert "Pequena" in small


def test_correlation_of_a_one_candidate_state_is_null(spark):
    df = spark.createDataFrame([("AC", "B", 1, 410.5), ("SE", "A", 1, 500.0), ("SE", "A", 2, 520.0)], PUBLISHED)
    got = {r.uf: r.correlacao for r in distributions.income_score_correlation_by_state(df).collect()}
    assert got["AC"] is None
    assert got["SE"] == pytest.approx(1.0)


def test_municipality_school_gap_needs_enough_of_both_types(spark):
    schema = "uf string, municipio string, tipo_escola string, media_geral double"
    rows = [("SE", "Ambas", "Publica", 500.0)] * 10 + [("SE", "Ambas", "Privada", 620.0)] * 10
    rows += [("SE", "Ambas", "Nao Respondeu", 900.0)] * 5  # other school types are left out
    rows += [("SE", "Poucas privadas", "Publica", 500.0)] * 30 + [("SE", "Poucas privadas", "Privada", 700.0)] * 9
    rows += [(None, "Sem estado", "Publica", 500.0)] * 20 + [(None, "Sem estado", "Privada", 500.0)] * 20
    got = municipality_gap_by_school(spark.createDataFrame(rows, schema)).collect()
    assert [(r.municipio, r.n_publica, r.n_privada, r.gap) for r in got] == [("Ambas", 10, 10, 120.0)]
