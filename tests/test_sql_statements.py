"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from examlake.jobs import audits, comparisons, distributions, ingest, national_reports, publishing, releases, state_reports

from .compare import assert_same_rows, duckdb_result
from .conftest import data_root

# (job, SQL statement of its result, whether row order is part of the result)
CASES = [
    (state_reports.state_partition_rows, state_reports.STATE_PARTITION_ROWS_SQL, False),
    (state_reports.state_summary, state_reports.STATE_SUMMARY_SQL, False),
    (state_reports.school_report, state_reports.SCHOOL_REPORT_SQL, True),
    (state_reports.income_report, state_reports.INCOME_REPORT_SQL, True),
    (state_reports.internet_report, state_reports.INTERNET_REPORT_SQL, True),
    (state_reports.top_municipalities, state_reports.TOP_MUNICIPALITIES_SQL, True),
    (state_reports.state_vs_national, state_reports.STATE_VS_NATIONAL_SQL, False),
    (state_reports.state_ranking, state_reports.STATE_RANKING_SQL, True),
    (state_reports.state_position, state_reports.STATE_POSITION_SQL, False),
    (state_reports.list_states, state_reports.LIST_STATES_SQL, True),
    (state_reports.mean_by_state, state_reports.MEAN_BY_STATE_SQL, False),
    (state_reports.municipality_means_in_state, state_reports.MUNICIPALITY_MEANS_IN_STATE_SQL, False),
    (state_reports.national_columns, state_reports.NATIONAL_COLUMNS_SQL, False),
    (state_reports.school_report_display, state_reports.SCHOOL_REPORT_DISPLAY_SQL, True),
    (audits.income_codes, audits.INCOME_CODES_SQL, False),
    (audits.school_codes, audits.SCHOOL_CODES_SQL, False),
    (audits.internet_codes, audits.INTERNET_CODES_SQL, False),
    (national_reports.national_summary, national_reports.NATIONAL_SUMMARY_SQL, False),
    (national_reports.summary_by_state, national_reports.SUMMARY_BY_STATE_SQL, False),
    (national_reports.school_gap_by_state, national_reports.SCHOOL_GAP_BY_STATE_SQL, False),
    (national_reports.municipality_gap_by_school, national_reports.MUNICIPALITY_GAP_BY_SCHOOL_SQL, False),
    (national_reports.internet_gap_by_state, national_reports.INTERNET_GAP_BY_STATE_SQL, False),
    (national_reports.income_curve_by_state, national_reports.INCOME_CURVE_BY_STATE_SQL, False),
    (national_reports.municipality_means, national_reports.MUNICIPALITY_MEANS_SQL, False),
    (national_reports.top_municipalities_by_state, national_reports.TOP_MUNICIPALITIES_BY_STATE_SQL, False),
    (national_reports.municipality_spread_by_state, national_reports.MUNICIPALITY_SPREAD_BY_STATE_SQL, False),
    (national_reports.national_deviation_by_state, national_reports.NATIONAL_DEVIATION_BY_STATE_SQL, False),
    (national_reports.subject_means_by_state, national_reports.SUBJECT_MEANS_BY_STATE_SQL, False),
    (national_reports.subject_means_by_school, national_reports.SUBJECT_MEANS_BY_SCHOOL_SQL, False),
    (national_reports.state_ranking_by_subject, national_reports.STATE_RANKING_BY_SUBJECT_SQL, False),
    (national_reports.income_school_matrix, national_reports.INCOME_SCHOOL_MATRIX_SQL, False),
    (national_reports.parent_schooling_report, national_reports.PARENT_SCHOOLING_REPORT_SQL, False),
    (national_reports.score_histogram_by_state, national_reports.SCORE_HISTOGRAM_BY_STATE_SQL, False),
    (national_reports.school_income_rollup, national_reports.SCHOOL_INCOME_ROLLUP_SQL, False),
    (national_reports.municipality_count_by_state, national_reports.MUNICIPALITY_COUNT_BY_STATE_SQL, False),
    (national_reports.share_above_threshold_by_state, national_reports.SHARE_ABOVE_THRESHOLD_BY_STATE_SQL, False),
    (national_reports.zero_essay_share_by_state, national_reports.ZERO_ESSAY_SHARE_BY_STATE_SQL, False),
    (national_reports.region_summary, national_reports.REGION_SUMMARY_SQL, False),
    (national_reports.national_category_means, national_reports.NATIONAL_CATEGORY_MEANS_SQL, False),
    (national_reports.published_mean_check, national_reports.PUBLISHED_MEAN_CHECK_SQL, False),
    (comparisons.like_for_like_gaps, comparisons.LIKE_FOR_LIKE_GAPS_SQL, False),
    (comparisons.municipality_year_shifts, comparisons.MUNICIPALITY_YEAR_SHIFTS_SQL, False),
    (comparisons.municipality_peers, comparisons.MUNICIPALITY_PEERS_SQL, False),
    (audits.candidate_version_history, audits.CANDIDATE_VERSION_HISTORY_SQL, False),
    (releases.publish_accepted_files, releases.PUBLISH_ACCEPTED_FILES_SQL, False),
    (releases.publish_repaired_places, releases.PUBLISH_REPAIRED_PLACES_SQL, False),
    (releases.publish_anonymous_copy, releases.PUBLISH_ANONYMOUS_COPY_SQL, False),
    (ingest.typed_entries, ingest.TYPED_ENTRIES_SQL, False),
    (ingest.curate_entries, ingest.CURATE_ENTRIES_SQL, False),
    (ingest.ingest_funnel, ingest.INGEST_FUNNEL_SQL, False),
    (ingest.funnel_by_state, ingest.FUNNEL_BY_STATE_SQL, False),
    (ingest.funnel_by_file, ingest.FUNNEL_BY_FILE_SQL, False),
    (audits.attendance_by_state, audits.ATTENDANCE_BY_STATE_SQL, False),
    (audits.essay_status_by_state, audits.ESSAY_STATUS_BY_STATE_SQL, False),
    (audits.latest_entry_per_candidate, audits.LATEST_ENTRY_PER_CANDIDATE_SQL, False),
    (audits.duplicate_registrations, audits.DUPLICATE_REGISTRATIONS_SQL, False),
    (audits.correction_impact, audits.CORRECTION_IMPACT_SQL, False),
    (audits.delivery_reconciliation, audits.DELIVERY_RECONCILIATION_SQL, False),
    (audits.file_layout_check, audits.FILE_LAYOUT_CHECK_SQL, False),
    (audits.municipality_name_mismatch, audits.MUNICIPALITY_NAME_MISMATCH_SQL, False),
    (audits.municipality_code_report, audits.MUNICIPALITY_CODE_REPORT_SQL, True),
    (audits.unknown_state_entries, audits.UNKNOWN_STATE_ENTRIES_SQL, False),
    (distributions.exact_quartiles_by_state, distributions.EXACT_QUARTILES_BY_STATE_SQL, False),
    (distributions.median_by_income, distributions.MEDIAN_BY_INCOME_SQL, False),
    (distributions.gini_by_state, distributions.GINI_BY_STATE_SQL, False),
    (
        distributions.income_score_correlation_by_state,
        distributions.INCOME_SCORE_CORRELATION_BY_STATE_SQL,
        False,
    ),
    (distributions.score_percentiles_by_state, distributions.SCORE_PERCENTILES_BY_STATE_SQL, False),
    (publishing.report_published_table, publishing.REPORT_PUBLISHED_TABLE_SQL, False),
    (comparisons.adjusted_state_ranking, comparisons.ADJUSTED_STATE_RANKING_SQL, False),
    (comparisons.state_trend_by_year, comparisons.STATE_TREND_BY_YEAR_SQL, False),
    (comparisons.answer_drift_by_year, comparisons.ANSWER_DRIFT_BY_YEAR_SQL, False),
    (comparisons.inequality_by_factor, comparisons.INEQUALITY_BY_FACTOR_SQL, False),
    (comparisons.reidentification_risk, comparisons.REIDENTIFICATION_RISK_SQL, False),
    (comparisons.overwrite_preview, comparisons.OVERWRITE_PREVIEW_SQL, False),
    (comparisons.candidate_report_cards, comparisons.CANDIDATE_REPORT_CARDS_SQL, False),
    (distributions.municipality_gap_by_income, distributions.MUNICIPALITY_GAP_BY_INCOME_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, ordered):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql), ordered=ordered)
