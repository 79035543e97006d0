"""Publishing jobs with a condition: sound files only, one exam year, repaired place
names, and an anonymous copy.

Each job writes under the folder it is given; without one it takes a new folder under
the session's shared folder. The ``*_SQL`` constants state the results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import CURATED_COLUMNS, CURATED_DDL
from ..plans import releases as plan
from ..plans.audits import NUMERIC_FIELDS
from ..session import work_dir
from ..sources.tables import entries, files, municipalities, published, states
from .audits import FILE_LAYOUT_CHECK_SQL
from .ingest import CURATE_ENTRIES_SQL, FUNNEL_BY_FILE_SQL, TOKENS_SQL
from .publishing import DEFAULT_DATABASE, UPSERT_LATEST_ENTRIES_SQL


def publish_accepted_files(
    spark: SparkSession, data_dir: str, path: str | None = None, database: str = DEFAULT_DATABASE, table: str = "exam_accepted"
) -> DataFrame:
    """Publish the rows of the delivery files without faults, and say what is wrong with the others."""
    target = path or work_dir(spark, "accepted_files")
    return plan.publish_accepted_files(spark, entries(spark, data_dir), files(spark, data_dir), target, database, table)


def publish_exam_year(spark: SparkSession, data_dir: str, path: str, ano: int = 2023, table: str | None = None) -> DataFrame:
    """Replace the year ``ano`` in the store of all years at ``path``; returns the store read back."""
    plan.publish_exam_year(spark, entries(spark, data_dir), path, ano, table)
    return spark.read.schema(CURATED_DDL).parquet(path).select(*CURATED_COLUMNS)


def publish_repaired_places(
    spark: SparkSession, data_dir: str, path: str | None = None, database: str = DEFAULT_DATABASE, table: str = "exam_places"
) -> DataFrame:
    """Publish the deliveries with municipalities and states as the reference lists name them."""
    target = path or work_dir(spark, "repaired_places")
    lists = municipalities(spark, data_dir), states(spark, data_dir)
    return plan.publish_repaired_places(spark, entries(spark, data_dir), *lists, target, database, table)


def publish_anonymous_copy(spark: SparkSession, data_dir: str, path: str | None = None, k: int = 5) -> DataFrame:
    """Write a copy of the published rows in which at least ``k`` candidates share every profile."""
    target = path or work_dir(spark, "anonymous_copy")
    copy = plan.anonymous_copy(published(spark, data_dir), k)
    copy.write.mode("overwrite").parquet(target)
    return spark.read.schema(copy.schema).parquet(target)


# --- SQL statements of the results ------------------------------------------

_BAD = " OR ".join(f"(trim({c}) NOT IN ({TOKENS_SQL}) AND TRY_CAST(trim({c}) AS DOUBLE) IS NULL)" for c in NUMERIC_FIELDS)

PUBLISH_ACCEPTED_FILES_SQL = f"""
WITH received AS (
  SELECT file_id, count(*) AS n, coalesce(bool_or({_BAD}), false) AS bad FROM exam_entries GROUP BY file_id
), judged AS (
  SELECT coalesce(f.file_id, r.file_id) AS file_id, f.file_name, coalesce(r.n, 0) AS actual_rows,
         list_filter([
           CASE WHEN r.bad THEN 'bad_number' END,
           CASE WHEN len(l.missing_columns) > 0 THEN 'missing_column' END,
           CASE WHEN f.file_id IS NOT NULL AND f.declared_rows <> coalesce(r.n, 0) THEN 'row_count' END,
           CASE WHEN NOT l.encoding_ok THEN 'unknown_encoding' END,
           CASE WHEN f.file_id IS NULL THEN 'unlisted_file' END], lambda x: x IS NOT NULL) AS faults
  FROM exam_files AS f FULL JOIN received AS r ON f.file_id = r.file_id
  LEFT JOIN ({FILE_LAYOUT_CHECK_SQL}) AS l ON l.file_id = f.file_id
)
SELECT file_id, file_name, actual_rows, faults, len(faults) = 0 AS accepted,
       CASE WHEN len(faults) = 0 THEN coalesce(rows_complete, 0) ELSE 0 END AS published_rows
FROM judged LEFT JOIN ({FUNNEL_BY_FILE_SQL}) AS funnel USING (file_id)
"""

_OTHERS = ", ".join(c for c in CURATED_COLUMNS if c != "ano")
PUBLISH_EXAM_YEAR_SQL = f"""
SELECT ano, {_OTHERS} FROM exam_history
WHERE ano IS DISTINCT FROM 2023 OR NOT EXISTS (SELECT 1 FROM ({UPSERT_LATEST_ENTRIES_SQL}) WHERE ano IS NULL OR ano IN (2023, 23))
UNION ALL
SELECT 2023, {_OTHERS} FROM ({UPSERT_LATEST_ENTRIES_SQL}) WHERE ano IS NULL OR ano IN (2023, 23)
"""

_CURATED_WITH_CODE = CURATE_ENTRIES_SQL.replace("SELECT NU_ANO AS ano,", "SELECT CO_MUNICIPIO_PROVA AS code, NU_ANO AS ano,").replace(
    "SELECT NU_INSCRICAO, file_id,", "SELECT CO_MUNICIPIO_PROVA,", 1
)
_REPAIRED = {"municipio": "coalesce(m.nome, c.municipio) AS municipio", "uf": "coalesce(m.uf, s.uf, c.uf) AS uf"}
PUBLISH_REPAIRED_PLACES_SQL = f"""
WITH c AS (
  SELECT *, strip_accents(lower(trim(municipio))) AS name, strip_accents(lower(trim(uf))) AS state FROM ({_CURATED_WITH_CODE})
), places AS (
  SELECT *, strip_accents(lower(trim(nome))) AS name,
         count(*) OVER (PARTITION BY uf, name) AS in_state, count(*) OVER (PARTITION BY name) AS in_country
  FROM municipalities
), s AS (SELECT uf, strip_accents(lower(trim(uf))) AS state FROM federation_units)
SELECT {", ".join(_REPAIRED.get(c, c) for c in CURATED_COLUMNS)}, m.co_municipio
FROM c LEFT JOIN s ON c.state = s.state
LEFT JOIN places AS p1 ON regexp_full_match(trim(c.code), '[0-9]+') AND p1.co_municipio = TRY_CAST(trim(c.code) AS BIGINT)
LEFT JOIN places AS p2 ON p2.in_state = 1 AND p2.uf = s.uf AND p2.name = c.name
LEFT JOIN places AS p3 ON p3.in_country = 1 AND s.uf IS NULL AND p3.name = c.name
LEFT JOIN municipalities AS m ON m.co_municipio = coalesce(p1.co_municipio, p2.co_municipio, p3.co_municipio)
""".replace("SELECT ano, coalesce", "SELECT c.ano, coalesce")


def _anonymous_sql(k: int = 5) -> str:
    """Each level counts the rows that the level before left over."""
    shown, steps, hidden = list(plan.PROFILE_COLUMNS), ["left0 AS (SELECT * FROM exam_published)"], set()
    for level, more in enumerate(plan.HIDDEN_BY_LEVEL):
        shown = [c for c in shown if c not in more]
        hidden |= set(more)
        columns = ", ".join(f"NULL AS {c}" if c in hidden else c for c in CURATED_COLUMNS)
        steps.append(f"counted{level} AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(shown)}) AS n FROM left{level})")
        steps.append(f"level{level} AS (SELECT {columns}, {level} AS nivel FROM counted{level} WHERE n >= {k})")
        steps.append(f"left{level + 1} AS (SELECT * EXCLUDE n FROM counted{level} WHERE n < {k})")
    return f"WITH {', '.join(steps)} " + " UNION ALL ".join(f"SELECT * FROM level{i}" for i in range(len(plan.HIDDEN_BY_LEVEL)))


PUBLISH_ANONYMOUS_COPY_SQL = _anonymous_sql()
