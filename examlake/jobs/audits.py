"""Audit jobs over the raw deliveries, the manifest and the reference lists.

The ``*_SQL`` constants state results in plain SQL over the tables of the data
folder; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import DEFAULT_STATE, INCOME_BANDS, RAW_COLUMNS, RAW_TEXT_COLUMNS, SOURCE_COLUMN_NAMES
from ..plans import audits as plan
from ..sources.tables import entries, files, municipalities, states
from .ingest import CURATE_ENTRIES_SQL, bigint_sql, double_sql, text_sql


def attendance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present, absent, eliminated and other counts per state and test."""
    return plan.attendance_by_state(entries(spark, data_dir))


def essay_status_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Essay status breakdown per state."""
    return plan.essay_status_by_state(entries(spark, data_dir))


def latest_entry_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivered row per registration."""
    return plan.latest_entry_per_candidate(entries(spark, data_dir))


def candidate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each candidate's entry, with its period and what changed."""
    return plan.candidate_version_history(entries(spark, data_dir))


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations delivered more than once."""
    return plan.duplicate_registrations(entries(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the curated mean between first and latest version."""
    return plan.correction_impact(entries(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against received rows per delivery file."""
    return plan.delivery_reconciliation(entries(spark, data_dir), files(spark, data_dir))


def file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and charset validation of every delivery file."""
    return plan.file_layout_check(files(spark, data_dir))


def municipality_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered municipality names that differ from the reference list."""
    return plan.municipality_name_mismatch(entries(spark, data_dir), municipalities(spark, data_dir))


def municipality_code_report(
    spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE, k: int = 10, min_count: int = 50
) -> DataFrame:
    """A state's best municipalities grouped by code."""
    return plan.municipality_code_report(
        entries(spark, data_dir), municipalities(spark, data_dir), uf, k, min_count
    )


def quarantine_bad_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be used as delivered, with reasons."""
    return plan.quarantine_bad_entries(entries(spark, data_dir), states(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per delivery file and reason, with the file's rows."""
    return plan.quarantine_summary(entries(spark, data_dir), states(spark, data_dir), files(spark, data_dir))


def unknown_state_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivered state value that is not a listed state."""
    return plan.unknown_state_entries(entries(spark, data_dir), states(spark, data_dir))


def income_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every delivered income code decodes, with row counts."""
    return plan.income_codes(entries(spark, data_dir))


def school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every delivered school type code decodes, with row counts."""
    return plan.school_codes(entries(spark, data_dir))


def internet_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every delivered home internet code decodes, with row counts."""
    return plan.internet_codes(entries(spark, data_dir))


_RAW = ", ".join(RAW_COLUMNS)

ATTENDANCE_BY_STATE_SQL = " UNION ALL ".join(
    f"""SELECT SG_UF_PROVA AS uf, '{t}' AS test, count(*) AS n_rows,
       count(*) FILTER (WHERE v = 1) AS present, count(*) FILTER (WHERE v = 0) AS absent,
       count(*) FILTER (WHERE v = 2) AS eliminated,
       count(*) FILTER (WHERE v IS NULL OR v NOT IN (0, 1, 2)) AS other
FROM (SELECT SG_UF_PROVA, CASE WHEN TRY_CAST(trim(TP_PRESENCA_{t}) AS DOUBLE) = round(TRY_CAST(trim(TP_PRESENCA_{t}) AS DOUBLE))
                          THEN CAST(TRY_CAST(trim(TP_PRESENCA_{t}) AS DOUBLE) AS BIGINT) END AS v
      FROM exam_entries) AS s
GROUP BY SG_UF_PROVA"""
    for t in ("CN", "CH", "LC", "MT")
)

ESSAY_STATUS_BY_STATE_SQL = """
SELECT SG_UF_PROVA AS uf,
       CASE WHEN TRY_CAST(trim(TP_STATUS_REDACAO) AS DOUBLE) = round(TRY_CAST(trim(TP_STATUS_REDACAO) AS DOUBLE))
            THEN CAST(TRY_CAST(trim(TP_STATUS_REDACAO) AS DOUBLE) AS BIGINT) END AS status,
       count(*) AS n_rows,
       count(*) FILTER (WHERE NOT isnan(TRY_CAST(trim(NU_NOTA_REDACAO) AS DOUBLE))) AS with_score,
       count(*) FILTER (WHERE TRY_CAST(trim(NU_NOTA_REDACAO) AS DOUBLE) = 0) AS zero_score
FROM exam_entries GROUP BY ALL
"""

# Exact ties on (received_at, file_id) are broken by the other columns, largest
# first with nulls lowest, as the job does.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in RAW_COLUMNS if c not in ("NU_INSCRICAO", "received_at", "file_id"))

LATEST_ENTRY_PER_CANDIDATE_SQL = f"""
SELECT {_RAW} FROM exam_entries
QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO ORDER BY received_at DESC, file_id DESC, {_TIE_BREAK}) = 1
"""

DUPLICATE_REGISTRATIONS_SQL = f"""
SELECT NU_INSCRICAO, sum(n) AS n_rows, count(*) AS versions, count(DISTINCT file_id) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT {_RAW}, count(*) AS n FROM exam_entries GROUP BY ALL) AS d
GROUP BY NU_INSCRICAO HAVING sum(n) > 1
"""

_CURATED_MEAN = (
    "CASE WHEN coalesce(cn_p = 1 AND ch_p = 1 AND lc_p = 1 AND mt_p = 1, false) "
    "AND cn IS NOT NULL AND ch IS NOT NULL AND lc IS NOT NULL AND mt IS NOT NULL AND red IS NOT NULL "
    "THEN CAST(round_even((CAST(cn AS DECIMAL(18,6)) + CAST(ch AS DECIMAL(18,6)) + CAST(lc AS DECIMAL(18,6)) "
    "+ CAST(mt AS DECIMAL(18,6)) + CAST(red AS DECIMAL(18,6))) * 20, 0) AS DOUBLE) / 100 END"
)

CORRECTION_IMPACT_SQL = f"""
WITH v AS (
  SELECT NU_INSCRICAO, received_at, file_id, SG_UF_PROVA AS uf,
         {bigint_sql('TP_PRESENCA_CN')} AS cn_p, {bigint_sql('TP_PRESENCA_CH')} AS ch_p,
         {bigint_sql('TP_PRESENCA_LC')} AS lc_p, {bigint_sql('TP_PRESENCA_MT')} AS mt_p,
         {double_sql('NU_NOTA_CN')} AS cn, {double_sql('NU_NOTA_CH')} AS ch, {double_sql('NU_NOTA_LC')} AS lc,
         {double_sql('NU_NOTA_MT')} AS mt, {double_sql('NU_NOTA_REDACAO')} AS red
  FROM exam_entries),
m AS (SELECT NU_INSCRICAO, received_at, file_id, uf, {_CURATED_MEAN} AS media FROM v),
f AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO
        ORDER BY received_at, file_id, media ASC NULLS FIRST, uf ASC NULLS FIRST) = 1),
l AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO
        ORDER BY received_at DESC, file_id DESC, media DESC NULLS LAST, uf DESC NULLS LAST) = 1)
SELECT l.NU_INSCRICAO AS inscricao, l.uf, f.media AS media_antes, l.media AS media_depois,
       l.media - f.media AS delta
FROM f JOIN l USING (NU_INSCRICAO) WHERE f.file_id <> l.file_id
"""

DELIVERY_RECONCILIATION_SQL = """
SELECT coalesce(f.file_id, r.file_id) AS file_id, f.file_name, f.declared_rows,
       coalesce(r.actual_rows, 0) AS actual_rows,
       coalesce(f.declared_rows = coalesce(r.actual_rows, 0), false) AS matches
FROM exam_files AS f
FULL OUTER JOIN (SELECT file_id, count(*) AS actual_rows FROM exam_entries GROUP BY file_id) AS r
  ON f.file_id = r.file_id
"""

_REQUIRED = "[" + ", ".join(f"'{c}'" for c in SOURCE_COLUMN_NAMES) + "]"

FILE_LAYOUT_CHECK_SQL = f"""
SELECT file_id, missing_columns, encoding_ok, len(missing_columns) = 0 AND encoding_ok AS ok
FROM (SELECT file_id,
             list_sort(list_filter({_REQUIRED},
                 lambda x: NOT list_contains(list_transform(string_split(header, ';'), lambda y: trim(y)), x)))
               AS missing_columns,
             coalesce(lower(trim(encoding)) IN ('iso-8859-1', 'latin1', 'latin-1'), false) AS encoding_ok
      FROM exam_files) AS c
"""

MUNICIPALITY_NAME_MISMATCH_SQL = """
SELECT e.co_municipio, m.nome, e.delivered_name, count(*) AS n_rows
FROM (SELECT TRY_CAST(trim(CO_MUNICIPIO_PROVA) AS BIGINT) AS co_municipio,
             NO_MUNICIPIO_PROVA AS delivered_name FROM exam_entries) AS e
LEFT JOIN municipalities AS m ON e.co_municipio = m.co_municipio
WHERE e.co_municipio IS NOT NULL
  AND (m.nome IS NULL OR e.delivered_name IS NULL OR e.delivered_name <> m.nome)
GROUP BY e.co_municipio, m.nome, e.delivered_name
"""

MUNICIPALITY_CODE_REPORT_SQL = f"""
WITH c AS ({CURATE_ENTRIES_SQL.replace("SELECT NU_ANO AS ano,", "SELECT CO_MUNICIPIO_PROVA, NU_ANO AS ano,").replace(
    "SELECT NU_INSCRICAO, file_id, ", "SELECT NU_INSCRICAO, file_id, CO_MUNICIPIO_PROVA, ", 1)}),
g AS (SELECT TRY_CAST(trim(CO_MUNICIPIO_PROVA) AS BIGINT) AS co_municipio, count(*) AS candidatos,
             avg(media_geral) AS media_geral
      FROM c WHERE uf = 'SE' AND TRY_CAST(trim(CO_MUNICIPIO_PROVA) AS BIGINT) IS NOT NULL
      GROUP BY 1 HAVING count(*) >= 50
      ORDER BY media_geral DESC, co_municipio LIMIT 10)
SELECT g.co_municipio, m.nome, g.candidatos, g.media_geral
FROM g LEFT JOIN municipalities AS m ON g.co_municipio = m.co_municipio
ORDER BY g.media_geral DESC, g.co_municipio
"""

UNKNOWN_STATE_ENTRIES_SQL = """
SELECT SG_UF_PROVA AS uf_delivered, count(*) AS n_rows, count(DISTINCT NU_INSCRICAO) AS registrations
FROM exam_entries
WHERE SG_UF_PROVA IS NULL OR SG_UF_PROVA NOT IN (SELECT uf FROM federation_units)
GROUP BY SG_UF_PROVA
"""

_INCOME_CODES = ", ".join(f"('{code}', '{label}', {i})" for i, (code, label) in enumerate(INCOME_BANDS))

INCOME_CODES_SQL = f"""
WITH t AS (SELECT {text_sql('Q006')} AS code FROM exam_entries),
b AS (SELECT * FROM (VALUES {_INCOME_CODES}) AS b(code, label, ordem))
SELECT t.code, coalesce(b.label, 'Nao respondeu') AS label, CAST(coalesce(b.ordem, 16) AS BIGINT) AS ordem,
       count(*) AS n_rows
FROM t LEFT JOIN b ON t.code = b.code GROUP BY 1, 2, 3
"""

SCHOOL_CODES_SQL = f"""
SELECT code, CASE code WHEN 1 THEN 'Nao respondeu' WHEN 2 THEN 'Publica' WHEN 3 THEN 'Privada'
                  ELSE 'Nao respondeu' END AS label, count(*) AS n_rows
FROM (SELECT {bigint_sql('TP_ESCOLA')} AS code FROM exam_entries) AS t GROUP BY 1, 2
"""

INTERNET_CODES_SQL = f"""
SELECT code, CASE code WHEN 'A' THEN 'Sim' WHEN 'B' THEN 'Nao' ELSE 'Nao respondeu' END AS label,
       count(*) AS n_rows
FROM (SELECT {text_sql('Q025')} AS code FROM exam_entries) AS t GROUP BY 1, 2
"""

_CHANGES = ", ".join(f"CASE WHEN line.{c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in sorted(RAW_TEXT_COLUMNS))
CANDIDATE_VERSION_HISTORY_SQL = f"""
WITH lines AS (
  SELECT NU_INSCRICAO, received_at, file_id, {{{", ".join(f"'{c}': {c}" for c in RAW_TEXT_COLUMNS)}}} AS line
  FROM exam_entries
  QUALIFY row_number() OVER (PARTITION BY NU_INSCRICAO, received_at, file_id ORDER BY {", ".join(f"{c} NULLS FIRST" for c in RAW_TEXT_COLUMNS)}) = 1
), compared AS (
  SELECT *, lag(line) OVER w AS before, row_number() OVER w = 1 AS first FROM lines
  WINDOW w AS (PARTITION BY NU_INSCRICAO ORDER BY received_at, file_id)
), changes AS (
  SELECT *, CASE WHEN first THEN []::VARCHAR[] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed_columns
  FROM compared
)
SELECT NU_INSCRICAO, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       changed_columns, file_id, {", ".join(f"line.{c} AS {c}" for c in RAW_TEXT_COLUMNS)}
FROM changes WHERE first OR len(changed_columns) > 0
WINDOW w AS (PARTITION BY NU_INSCRICAO ORDER BY received_at, file_id)
"""
