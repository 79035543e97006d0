"""Properties: results do not depend on partitioning, ranks are 1..N, funnels never rise."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from examlake.plans import curation, distributions, national_reports, state_reports
from examlake.sources.tables import entries, published


def _rows(df):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr
    )


PLANS = [
    state_reports.state_ranking,
    national_reports.school_income_rollup,
    national_reports.top_municipalities_by_state,
    national_reports.parent_schooling_report,
    distributions.exact_quartiles_by_state,
    distributions.gini_by_state,
    distributions.score_percentiles_by_state,
    distributions.municipality_gap_by_income,
    national_reports.municipality_gap_by_school,
]


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_results_do_not_depend_on_partitioning(spark, small_dir, plan):
    base = published(spark, small_dir)
    one = plan(base.coalesce(1))
    many = plan(base.repartition(7, "municipio"))
    assert _rows(one) == _rows(many)


def test_positions_are_one_to_n(spark, mid_dir):
    ranking = state_reports.state_ranking(published(spark, mid_dir)).collect()
    assert [r.posicao for r in ranking] == list(range(1, len(ranking) + 1))
    means = [r.media_geral for r in ranking]
    assert means == sorted(means, reverse=True)


def test_funnel_never_rises(spark, mid_dir):
    f = curation.raw_funnel(entries(spark, mid_dir)).first()
    assert f.rows_read >= f.rows_present >= f.rows_complete > 0
    assert curation.curate_entries(entries(spark, mid_dir)).count() == f.rows_complete


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["SE", "SP", "se", None]), st.floats(0, 1000).map(lambda x: round(x, 2))), min_size=1, max_size=40))
def test_quartiles_match_nearest_rank(spark, rows):
    df = spark.createDataFrame(rows, "uf string, media_geral double")
    got = {r.uf: r for r in distributions.exact_quartiles_by_state(df).collect()}
    for uf in {u for u, _ in rows if u is not None}:
        values = sorted(v for u, v in rows if u == uf)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert getattr(got[uf], name) == values[max(math.ceil(p * len(values)), 1) - 1]
    assert None not in got


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["SE", "SP", "se", None]), st.sampled_from([0.0, 450.5, 450.5, 600.0, 999.99])),
        min_size=1,
        max_size=40,
    )
)
def test_score_percentiles_match_counting(spark, rows):
    df = spark.createDataFrame([(u, "M", 1, v) for u, v in rows], "uf string, municipio string, faixa_renda_ordem int, media_geral double")
    got = {(r.uf, r.media_geral): r for r in distributions.score_percentiles_by_state(df).collect()}
    expected = {(u, v) for u, v in rows if u is not None}
    assert set(got) == expected
    for uf, value in expected:
        values = [v for u, v in rows if u == uf]
        r = got[(uf, value)]
        assert r.candidatos == len(values)
        assert r.candidatos_com_nota == values.count(value)
        assert r.ate_a_nota == sum(1 for v in values if v <= value)
        assert r.percentil == pytest.approx(100.0 * r.ate_a_nota / len(values))
