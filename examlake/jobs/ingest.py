"""Jobs over the raw deliveries: typing, curation and the ingest funnel.

The ``*_SQL`` constants state each result in plain SQL over the tables of the
data folder; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import INCOME_BANDS, NULL_TOKENS, SOURCE_COLUMNS
from ..plans import curation
from ..sources.delivery import typed_entries as _typed
from ..sources.tables import entries


def typed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries read by column name and parsed into typed values."""
    return _typed(entries(spark, data_dir))


def curate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of every raw delivery."""
    return curation.curate_entries(entries(spark, data_dir))


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, present at all four tests, and complete."""
    return curation.raw_funnel(entries(spark, data_dir))


def funnel_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest funnel per delivered state value."""
    return curation.raw_funnel_by(entries(spark, data_dir), F.col("SG_UF_PROVA").alias("uf"))


def funnel_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest funnel per delivery file, with the file's reception time."""
    return entries(spark, data_dir).groupBy("file_id").agg(
        F.max("received_at").alias("received_at"), *curation.text_funnel_columns()
    )


# --- SQL statements of the results ------------------------------------------

TOKENS_SQL = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def text_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END"


def double_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ({TOKENS_SQL}) THEN NULL ELSE CAST(trim({c}) AS DOUBLE) END"


def bigint_sql(c: str) -> str:
    d = double_sql(c)
    return f"CASE WHEN ({d}) = round({d}) THEN CAST({d} AS BIGINT) END"


def parsed_sql(c: str, kind: str) -> str:
    return {"bigint": bigint_sql, "double": double_sql, "string": text_sql}[kind](c)


TYPED_ENTRIES_SQL = (
    "SELECT NU_INSCRICAO, file_id, "
    + ", ".join(f"{parsed_sql(c, k)} AS {c}" for c, k in SOURCE_COLUMNS)
    + " FROM exam_entries"
)

PRESENT_SQL = " AND ".join(f"coalesce(TP_PRESENCA_{t} = 1, false)" for t in ("CN", "CH", "LC", "MT"))
COMPLETE_SQL = " AND ".join(
    f"{c} IS NOT NULL" for c in ("NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC", "NU_NOTA_MT", "NU_NOTA_REDACAO")
)
INCOME_LABEL_SQL = (
    "CASE Q006 "
    + " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in INCOME_BANDS)
    + " ELSE 'Nao respondeu' END"
)
INCOME_ORDER_SQL = (
    "CASE Q006 "
    + " ".join(f"WHEN '{code}' THEN {i}" for i, (code, _) in enumerate(INCOME_BANDS))
    + f" ELSE {len(INCOME_BANDS) - 1} END"
)
# The mean times 100 is the exact decimal sum times 20; it is rounded half to even.
MEAN_SQL = (
    "CAST(round_even((CAST(NU_NOTA_CN AS DECIMAL(18,6)) + CAST(NU_NOTA_CH AS DECIMAL(18,6))"
    " + CAST(NU_NOTA_LC AS DECIMAL(18,6)) + CAST(NU_NOTA_MT AS DECIMAL(18,6))"
    " + CAST(NU_NOTA_REDACAO AS DECIMAL(18,6))) * 20, 0) AS DOUBLE) / 100"
)

CURATE_ENTRIES_SQL = f"""
WITH typed AS ({TYPED_ENTRIES_SQL})
SELECT NU_ANO AS ano, NO_MUNICIPIO_PROVA AS municipio, SG_UF_PROVA AS uf,
       NU_NOTA_CN AS nota_ciencias_natureza, NU_NOTA_CH AS nota_ciencias_humanas,
       NU_NOTA_LC AS nota_linguagens, NU_NOTA_MT AS nota_matematica, NU_NOTA_REDACAO AS nota_redacao,
       {MEAN_SQL} AS media_geral,
       {INCOME_LABEL_SQL} AS faixa_renda,
       CAST({INCOME_ORDER_SQL} AS BIGINT) AS faixa_renda_ordem,
       CASE TP_ESCOLA WHEN 2 THEN 'Publica' WHEN 3 THEN 'Privada' ELSE 'Nao respondeu' END AS tipo_escola,
       CASE Q025 WHEN 'A' THEN 'Sim' WHEN 'B' THEN 'Nao' ELSE 'Nao respondeu' END AS internet,
       Q001 AS escolaridade_pai, Q002 AS escolaridade_mae
FROM typed WHERE {PRESENT_SQL} AND {COMPLETE_SQL}
"""

INGEST_FUNNEL_SQL = f"""
WITH typed AS ({TYPED_ENTRIES_SQL})
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE {PRESENT_SQL}) AS rows_present,
       count(*) FILTER (WHERE {PRESENT_SQL} AND {COMPLETE_SQL}) AS rows_complete
FROM typed
"""

FUNNEL_BY_STATE_SQL = f"""
WITH typed AS ({TYPED_ENTRIES_SQL})
SELECT SG_UF_PROVA AS uf, count(*) AS rows_read,
       count(*) FILTER (WHERE {PRESENT_SQL}) AS rows_present,
       count(*) FILTER (WHERE {PRESENT_SQL} AND {COMPLETE_SQL}) AS rows_complete
FROM typed GROUP BY SG_UF_PROVA
"""

FUNNEL_BY_FILE_SQL = f"""
WITH typed AS ({TYPED_ENTRIES_SQL.replace("SELECT NU_INSCRICAO, file_id,", "SELECT NU_INSCRICAO, file_id, received_at,")})
SELECT file_id, max(received_at) AS received_at, count(*) AS rows_read,
       count(*) FILTER (WHERE {PRESENT_SQL}) AS rows_present,
       count(*) FILTER (WHERE {PRESENT_SQL} AND {COMPLETE_SQL}) AS rows_complete
FROM typed GROUP BY file_id
"""
