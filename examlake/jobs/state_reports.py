"""Per-state report jobs over the curated store of a data folder.

Each job takes the session, the data folder and its parameters, and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables named as in the data folder; the test suite checks each job
against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import DEFAULT_STATE, DISPLAY_NAMES
from ..operators.grouping import alias_columns
from ..plans import state_reports as plan
from ..sources.published import column_scan
from ..sources.tables import published


def state_partition_rows(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """All curated rows of one state."""
    return plan.state_partition_rows(published(spark, data_dir), uf)


def state_summary(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Headline figures of one state."""
    return plan.state_summary(published(spark, data_dir), uf)


def school_report(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Public versus private mean of one state."""
    return plan.school_report(published(spark, data_dir), uf)


def income_report(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Mean by income band of one state."""
    return plan.income_report(published(spark, data_dir), uf)


def internet_report(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Mean with and without home internet in one state."""
    return plan.internet_report(published(spark, data_dir), uf)


def top_municipalities(
    spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE, k: int = 10, min_count: int = 50
) -> DataFrame:
    """Best municipalities of one state."""
    return plan.top_municipalities(published(spark, data_dir), uf, k, min_count)


def state_vs_national(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """One state's mean against the national mean."""
    return plan.state_vs_national(published(spark, data_dir), uf)


def state_ranking(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """All states ranked by mean, the selected one tagged."""
    return plan.state_ranking(published(spark, data_dir), uf)


def state_position(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Position of the selected state and the number of ranked states."""
    return plan.state_position(published(spark, data_dir), uf)


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes the store holds."""
    return plan.list_states(published(spark, data_dir))


def municipality_means_in_state(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Candidates and mean overall score per municipality name of one state."""
    return plan.municipality_means_in_state(published(spark, data_dir), uf)


def national_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six columns the national comparison reads, for every row."""
    return column_scan(published(spark, data_dir))


def school_report_display(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """The school report with display column names."""
    return alias_columns(plan.school_report(published(spark, data_dir), uf), DISPLAY_NAMES)


def mean_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and mean overall score per state, no minimum size."""
    return plan.mean_by_state(published(spark, data_dir))


STATE_PARTITION_ROWS_SQL = """
SELECT ano, municipio, uf, nota_ciencias_natureza, nota_ciencias_humanas, nota_linguagens,
       nota_matematica, nota_redacao, media_geral, faixa_renda, faixa_renda_ordem,
       tipo_escola, internet, escolaridade_pai, escolaridade_mae
FROM exam_published WHERE uf = 'SE'
"""

STATE_SUMMARY_SQL = """
SELECT count(*) AS candidatos, avg(media_geral) AS media_geral,
       avg(nota_redacao) AS media_redacao, avg(nota_matematica) AS media_matematica
FROM exam_published WHERE uf = 'SE'
"""

SCHOOL_REPORT_SQL = """
SELECT tipo_escola, avg(media_geral) AS media_geral
FROM exam_published
WHERE uf = 'SE' AND tipo_escola IN ('Publica', 'Privada')
GROUP BY tipo_escola ORDER BY tipo_escola
"""

INCOME_REPORT_SQL = """
SELECT faixa_renda, faixa_renda_ordem, avg(media_geral) AS media_geral
FROM exam_published WHERE uf = 'SE'
GROUP BY faixa_renda, faixa_renda_ordem ORDER BY faixa_renda_ordem, faixa_renda
"""

INTERNET_REPORT_SQL = """
SELECT internet, avg(media_geral) AS media_geral
FROM exam_published
WHERE uf = 'SE' AND internet IN ('Sim', 'Nao')
GROUP BY internet ORDER BY internet
"""

TOP_MUNICIPALITIES_SQL = """
SELECT municipio, avg(media_geral) AS media_geral, count(*) AS candidatos
FROM exam_published
WHERE uf = 'SE' AND municipio IS NOT NULL
GROUP BY municipio HAVING count(*) >= 50
ORDER BY media_geral DESC, municipio LIMIT 10
"""

STATE_VS_NATIONAL_SQL = """
SELECT avg(media_geral) AS media_nacional,
       avg(CASE WHEN uf = 'SE' THEN media_geral END) AS media_uf,
       avg(CASE WHEN uf = 'SE' THEN media_geral END) - avg(media_geral) AS diferenca
FROM exam_published
"""

STATE_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY media_geral DESC, uf) AS BIGINT) AS posicao, uf, media_geral,
       CASE WHEN uf = 'SE' THEN 'Selecionado' ELSE 'Outros' END AS destaque
FROM (SELECT uf, avg(media_geral) AS media_geral FROM exam_published
      WHERE uf IS NOT NULL GROUP BY uf) AS s
ORDER BY posicao
"""

STATE_POSITION_SQL = """
SELECT uf, posicao, total_estados FROM (
  SELECT uf, CAST(row_number() OVER (ORDER BY media_geral DESC, uf) AS BIGINT) AS posicao,
         CAST(count(*) OVER () AS BIGINT) AS total_estados
  FROM (SELECT uf, avg(media_geral) AS media_geral FROM exam_published
        WHERE uf IS NOT NULL GROUP BY uf) AS s) AS r
WHERE uf = 'SE'
"""

LIST_STATES_SQL = """
SELECT DISTINCT uf FROM exam_published WHERE uf IS NOT NULL ORDER BY uf
"""

MEAN_BY_STATE_SQL = """
SELECT uf, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

MUNICIPALITY_MEANS_IN_STATE_SQL = """
SELECT municipio, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE uf = 'SE' AND municipio IS NOT NULL GROUP BY municipio
"""

NATIONAL_COLUMNS_SQL = """
SELECT uf, media_geral, tipo_escola, faixa_renda, faixa_renda_ordem, internet FROM exam_published
"""

SCHOOL_REPORT_DISPLAY_SQL = """
SELECT tipo_escola AS "Tipo", avg(media_geral) AS "Média Geral"
FROM exam_published
WHERE uf = 'SE' AND tipo_escola IN ('Publica', 'Privada')
GROUP BY tipo_escola ORDER BY tipo_escola
"""
