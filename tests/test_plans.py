"""Physical plans: pruning, pushdown, bounded top-k and no Python evaluation."""

from __future__ import annotations

import pytest

from examlake.jobs import distributions, national_reports, state_reports
from examlake.plans import audits, comparisons

from .rows import raw_frame, raw_row


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    state_reports.state_summary,
    state_reports.school_report,
    state_reports.income_report,
    state_reports.internet_report,
    state_reports.top_municipalities,
    state_reports.state_vs_national,
    state_reports.state_ranking,
    national_reports.summary_by_state,
    national_reports.national_category_means,
    national_reports.parent_schooling_report,
    national_reports.top_municipalities_by_state,
    distributions.approx_quartiles_by_state,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_run_without_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_state_report_pushes_the_state_filter_and_prunes_columns(spark, small_dir):
    text = _formatted(state_reports.school_report(spark, small_dir, "SE"))
    assert "PushedFilters: [IsNotNull(uf), EqualTo(uf,SE)" in text
    assert "ReadSchema: struct<uf:string,media_geral:double,tipo_escola:string>" in text


def test_national_comparison_reads_two_columns(spark, small_dir):
    text = _formatted(state_reports.state_vs_national(spark, small_dir, "SE"))
    assert "ReadSchema: struct<uf:string,media_geral:double>" in text


def test_top_municipalities_is_a_bounded_top_k(spark, small_dir):
    plan = _plan(state_reports.top_municipalities(spark, small_dir, "SE"))
    assert "TakeOrderedAndProject" in plan


def test_grouped_reports_aggregate_before_the_shuffle(spark, small_dir):
    df = national_reports.summary_by_state(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan


def test_delivered_csv_scan_prunes_extra_columns(spark, scratch):
    import datetime as dt
    import os

    from examlake.plans.curation import curate_entries
    from examlake.sources.delivery import read_delivery_files

    # A made-up delivery with an extra answer-sheet column that nothing reads.
    header = (
        "NU_INSCRICAO;TX_RESPOSTAS_CN;NU_ANO;TP_ESCOLA;NO_MUNICIPIO_PROVA;SG_UF_PROVA;TP_PRESENCA_CN;"
        "TP_PRESENCA_CH;TP_PRESENCA_LC;TP_PRESENCA_MT;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;"
        "NU_NOTA_REDACAO;Q001;Q002;Q006;Q025"
    )
    path = os.path.join(scratch, "lote_9.csv")
    with open(path, "wb") as handle:
        handle.write((header + "\n1;ABCDE;2023;2;Aracaju;SE;1;1;1;1;500;500;500;500;500;B;B;C;A\n").encode("iso-8859-1"))
    raw = read_delivery_files(spark, [(9, "file://" + path, header, dt.datetime(2024, 1, 1))])
    curated = curate_entries(raw)
    text = _formatted(curated)
    assert "TX_RESPOSTAS_CN" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert curated.count() == 1


def _aggregated(df) -> str:
    """The lines of the plan that aggregate."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Aggregate(" in line)


def test_newest_rows_are_sorted_and_moved_packed(spark):
    found = _aggregated(audits.latest_entry_per_candidate(raw_frame(spark, [raw_row(1)])))
    assert "max(struct(" in found and "NU_NOTA_MT" not in found


def test_report_cards_move_before_they_are_put_together(spark):
    columns = ", ".join(f"{score} double" for score in comparisons.CARD_SCORES.values())
    candidates = spark.createDataFrame([(1, "SE", *[500.0] * len(comparisons.CARD_SCORES))], f"inscricao bigint, uf string, {columns}")
    plan = _plan(comparisons.report_cards(candidates)).splitlines()
    moved = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(inscricao" in line)
    assert not any("Aggregate(key=[inscricao" in line for line in plan[moved:])
