"""Models checked by brute force and held-out accuracy; the dashboard against the single reports."""

from __future__ import annotations

import math

import numpy as np

from examlake.jobs import models, national_reports, state_reports
from examlake.plans.models import spread_rows

from .compare import duckdb_result


def test_linear_model_matches_least_squares(spark, mid_dir):
    got = {r.term: r for r in models.score_linear_model(spark, mid_dir).collect()}
    data = duckdb_result(
        mid_dir,
        "SELECT faixa_renda_ordem, tipo_escola = 'Privada' AS p, internet = 'Sim' AS s, media_geral "
        "FROM exam_published WHERE faixa_renda_ordem < 16 AND tipo_escola IN ('Publica', 'Privada') "
        "AND internet IN ('Sim', 'Nao')",
    )
    x = np.column_stack([np.ones(len(data)), data.faixa_renda_ordem, data.p.astype(float), data.s.astype(float)])
    beta = np.linalg.lstsq(x, data.media_geral.to_numpy(), rcond=None)[0]
    for term, b in zip(("intercept", "renda_ordem", "escola_privada", "internet_sim"), beta):
        assert math.isclose(got[term].coeficiente, b, rel_tol=1e-6, abs_tol=1e-6)
        assert got[term].n == len(data)


def test_classifier_beats_majority_class(spark, mid_dir):
    metrics = {r.metric: r.value for r in models.high_score_classifier(spark, mid_dir).collect()}
    assert metrics["rows_train"] + metrics["rows_test"] == duckdb_result(
        mid_dir, "SELECT count(*) AS n FROM exam_published"
    ).n[0]
    assert metrics["accuracy"] >= metrics["majority_baseline"]
    assert metrics["auc"] > 0.6


def test_kmeans_profiles_cover_every_row(spark, mid_dir):
    rows = models.kmeans_score_profiles(spark, mid_dir, k=4).collect()
    total = duckdb_result(mid_dir, "SELECT count(*) AS n FROM exam_published").n[0]
    sizes = {r.perfil: r.tamanho_perfil for r in rows}
    assert sorted(sizes) == [0, 1, 2, 3]
    assert sum(sizes.values()) == total
    for p in sizes:
        assert math.isclose(sum(r.share for r in rows if r.perfil == p), 1.0, rel_tol=1e-9)
    means = [np.mean([rows_[k] for k in ("centro_cn", "centro_ch", "centro_lc", "centro_mt", "centro_redacao")])
             for rows_ in sorted({r.perfil: r.asDict() for r in rows}.values(), key=lambda d: d["perfil"])]
    assert means == sorted(means)


def test_bootstrap_gap_and_interval(spark, mid_dir):
    boot = {r.uf: r for r in models.bootstrap_school_gap(spark, mid_dir, replicates=50).collect()}
    plain = {r.uf: r for r in national_reports.school_gap_by_state(spark, mid_dir).collect()}
    covered = 0
    for uf, r in plain.items():
        if r.gap is None:
            continue
        assert math.isclose(boot[uf].gap, r.gap, rel_tol=1e-9, abs_tol=1e-9)
        assert boot[uf].n_privada == r.n_privada and boot[uf].n_publica == r.n_publica
        assert boot[uf].ic_inferior <= boot[uf].ic_superior
        covered += boot[uf].ic_inferior <= r.gap <= boot[uf].ic_superior
    assert covered >= 0.8 * sum(1 for r in plain.values() if r.gap is not None)


def test_dashboard_agrees_with_single_reports(spark, mid_dir):
    rows = models.state_dashboard(spark, mid_dir, "SP").collect()

    def section(name):
        return [r for r in rows if r.section == name]

    summary = {r.metric: r.value for r in section("summary")}
    single = state_reports.state_summary(spark, mid_dir, "SP").first()
    assert summary["candidatos"] == single.candidatos
    assert math.isclose(summary["media_geral"], single.media_geral, rel_tol=1e-9)
    top = [(r.item, r.value) for r in sorted(section("top_municipalities"), key=lambda r: r.ordem) if r.metric == "media_geral"]
    expected = [(r.municipio, r.media_geral) for r in state_reports.top_municipalities(spark, mid_dir, "SP").collect()]
    assert [t[0] for t in top] == [e[0] for e in expected]
    ranking = {r.item: r.ordem for r in section("ranking") if r.metric == "media_geral"}
    assert ranking == {r.uf: r.posicao for r in state_reports.state_ranking(spark, mid_dir, "SP").collect()}
    position = {r.metric: r.value for r in section("position")}
    single_position = state_reports.state_position(spark, mid_dir, "SP").first()
    assert position == {"posicao": single_position.posicao, "total_estados": single_position.total_estados}
    national = {r.metric: r.value for r in section("national")}
    vs = state_reports.state_vs_national(spark, mid_dir, "SP").first()
    assert math.isclose(national["media_nacional"], vs.media_nacional, rel_tol=1e-9)
    assert len(section("school")) == 2 and len(section("internet")) == 2


def test_models_run_after_an_observed_write(spark, small_dir, scratch):
    from examlake.jobs import publishing

    publishing.publish_exam_table(spark, small_dir, path=f"{scratch}/published").count()
    metrics = {r.metric for r in models.high_score_classifier(spark, small_dir).collect()}
    assert metrics == {"rows_train", "rows_test", "accuracy", "majority_baseline", "auc"}
    assert models.kmeans_score_profiles(spark, small_dir, k=3).count() > 0


def test_training_rows_are_spread(spark):
    rows = spark.range(1000, numPartitions=2)
    spread = spread_rows(rows, rows_per_task=100)
    assert spread.rdd.getNumPartitions() == 10 and spread.distinct().count() == 1000
    assert spread_rows(rows, rows_per_task=500) is rows
