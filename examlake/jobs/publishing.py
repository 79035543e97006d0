"""Publishing jobs: the whole batch publish, partition refresh, incremental
publishing and the registration-keyed table of latest versions.

Each job writes under the folder it is given; without one it takes a new
folder under the session's shared checkpoint folder. Each returns the
published result read back, so its rows can be inspected or compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import DEFAULT_STATE
from ..plans import publishing as plan
from ..plans.curation import curate_entries
from ..plans.state_reports import state_sheet
from ..session import work_dir
from ..sources.published import partition_scan, read_published
from ..sources.tables import entries, files, states
from . import state_reports
from .audits import LATEST_ENTRY_PER_CANDIDATE_SQL
from .ingest import CURATE_ENTRIES_SQL

DEFAULT_DATABASE = "exam_db"
DEFAULT_TABLE = "exam_microdata"


def publish_exam_table(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Curate every delivered row, publish by state with full overwrite, register the table.

    Returns the registered table read back through the catalog.
    """
    target = path or work_dir(spark, "exam_table")
    result = plan.publish_exam_table(
        spark,
        entries(spark, data_dir),
        target,
        database,
        table,
        quarantine_path=quarantine_path,
        states=states(spark, data_dir) if quarantine_path else None,
    )
    return plan.read_registered(spark, result.table)


def published_state_rows(
    spark: SparkSession, data_dir: str, uf: str = "SE", path: str | None = None
) -> DataFrame:
    """One state's rows of the store at ``path``, from its partition only.

    Without ``path`` the deliveries are first written to a store of their own.
    Catalog tables stay as they are.
    """
    if path is None:
        path = work_dir(spark, "exam_table")
        plan.write_partitioned(plan.rebalance_by_state(curate_entries(entries(spark, data_dir))), path)
    return partition_scan(read_published(spark, path), uf)


def report_published_table(
    spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE, path: str | None = None, table: str = "exam_reported"
) -> DataFrame:
    """Publish the deliveries, then give all reports of one state from the published table."""
    return state_sheet(publish_exam_table(spark, data_dir, path, table=table), uf)


def refresh_state_partitions(spark: SparkSession, data_dir: str, path: str, table: str | None = None) -> DataFrame:
    """Republish, in the store at ``path``, only the states found in the deliveries.

    Returns the store read back afterwards.
    """
    plan.refresh_state_partitions(spark, curate_entries(entries(spark, data_dir)), path, table)
    return read_published(spark, path)


def incremental_publish(
    spark: SparkSession, data_dir: str, path: str | None = None, rows_per_batch: int = 50_000_000
) -> DataFrame:
    """Publish pending delivery files in reception order, each exactly once.

    Returns the published rows read back (``file_id`` then the curated columns).
    """
    target = path or work_dir(spark, "incremental")
    plan.incremental_publish(spark, entries(spark, data_dir), files(spark, data_dir), target, rows_per_batch=rows_per_batch)
    return plan.read_incremental(spark, target)


def upsert_latest_entries(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the deliveries into the registration-keyed table; returns its live rows."""
    target = path or work_dir(spark, "keyed")
    plan.upsert_latest(spark, entries(spark, data_dir), target)
    return plan.keyed_table(spark, target)


PUBLISH_EXAM_TABLE_SQL = CURATE_ENTRIES_SQL

INCREMENTAL_PUBLISH_SQL = CURATE_ENTRIES_SQL.replace(
    "SELECT NU_ANO AS ano,", "SELECT file_id, NU_ANO AS ano,"
)

# Each registration's latest delivered row (exact ties broken as the job
# does), kept only when it passes curation.
UPSERT_LATEST_ENTRIES_SQL = CURATE_ENTRIES_SQL.replace(
    "SELECT NU_ANO AS ano,", "SELECT NU_INSCRICAO AS inscricao, NU_ANO AS ano,"
).replace(" FROM exam_entries)", f" FROM ({LATEST_ENTRY_PER_CANDIDATE_SQL}) AS latest)", 1)

PUBLISHED_STATE_ROWS_SQL = f"SELECT * FROM ({CURATE_ENTRIES_SQL}) AS c WHERE uf = 'SE'"

REPORT_PUBLISHED_TABLE_SQL = f"""
WITH exam_published AS ({CURATE_ENTRIES_SQL}),
summary AS ({state_reports.STATE_SUMMARY_SQL}),
best AS ({state_reports.TOP_MUNICIPALITIES_SQL}),
national AS ({state_reports.STATE_VS_NATIONAL_SQL})
SELECT 'summary' AS report, 'media_geral' AS item, NULL::BIGINT AS ordem, candidatos, media_geral AS valor FROM summary
UNION ALL SELECT 'summary', 'media_redacao', NULL, candidatos, media_redacao FROM summary
UNION ALL SELECT 'summary', 'media_matematica', NULL, candidatos, media_matematica FROM summary
UNION ALL SELECT 'school', tipo_escola, NULL, NULL, media_geral FROM ({state_reports.SCHOOL_REPORT_SQL})
UNION ALL SELECT 'income', faixa_renda, faixa_renda_ordem, NULL, media_geral FROM ({state_reports.INCOME_REPORT_SQL})
UNION ALL SELECT 'internet', internet, NULL, NULL, media_geral FROM ({state_reports.INTERNET_REPORT_SQL})
UNION ALL SELECT 'municipalities', municipio, row_number() OVER (ORDER BY media_geral DESC, municipio), candidatos, media_geral FROM best
UNION ALL SELECT 'national', 'media_nacional', NULL, NULL, media_nacional FROM national
UNION ALL SELECT 'national', 'media_uf', NULL, NULL, media_uf FROM national
UNION ALL SELECT 'national', 'diferenca', NULL, NULL, diferenca FROM national
UNION ALL SELECT 'ranking', uf, posicao, NULL, media_geral FROM ({state_reports.STATE_RANKING_SQL})
"""
