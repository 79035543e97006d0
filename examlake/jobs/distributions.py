"""Distribution jobs over the curated store of a data folder.

The ``*_SQL`` constants state the exact results in plain SQL over the tables
of the data folder; the test suite checks the jobs against them. Approximate
and sampled results are checked against their stated error bounds instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import distributions as plan
from ..sources.tables import published


def exact_quartiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the overall score per state."""
    return plan.exact_quartiles_by_state(published(spark, data_dir))


def median_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median overall score per income band."""
    return plan.median_by_income(published(spark, data_dir))


def gini_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of the overall score per state."""
    return plan.gini_by_state(published(spark, data_dir))


def income_score_correlation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income-score correlation per state."""
    return plan.income_score_correlation_by_state(published(spark, data_dir))


def approx_quartiles_by_state(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per state."""
    return plan.approx_quartiles_by_state(published(spark, data_dir), rank_error)


def approx_distinct_municipalities(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct municipality names per state."""
    return plan.approx_distinct_municipalities(published(spark, data_dir), relative_error)


def approx_heavy_municipalities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Municipalities holding a large share of all candidates."""
    return plan.approx_heavy_municipalities(published(spark, data_dir), share)


def stratified_sample_by_state(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Equal-fraction sample of every state's rows."""
    return plan.stratified_sample_by_state(published(spark, data_dir), fraction, seed)

def score_percentiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each state's candidates at or below every score reached."""
    return plan.score_percentiles_by_state(published(spark, data_dir))


def municipality_gap_by_income(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Income gradient of the overall score inside each municipality."""
    return plan.municipality_gap_by_income(published(spark, data_dir), min_count)



EXACT_QUARTILES_BY_STATE_SQL = """
WITH r AS (
  SELECT uf, media_geral, row_number() OVER (PARTITION BY uf ORDER BY media_geral) AS i,
         count(*) OVER (PARTITION BY uf) AS n
  FROM exam_published WHERE uf IS NOT NULL)
SELECT uf, max(n) AS candidatos,
       max(CASE WHEN i = greatest(ceil(0.25 * n), 1) THEN media_geral END) AS p25,
       max(CASE WHEN i = greatest(ceil(0.5 * n), 1) THEN media_geral END) AS p50,
       max(CASE WHEN i = greatest(ceil(0.75 * n), 1) THEN media_geral END) AS p75
FROM r GROUP BY uf
"""

MEDIAN_BY_INCOME_SQL = """
WITH r AS (
  SELECT faixa_renda_ordem, faixa_renda, media_geral,
         row_number() OVER (PARTITION BY faixa_renda_ordem, faixa_renda ORDER BY media_geral) AS i,
         count(*) OVER (PARTITION BY faixa_renda_ordem, faixa_renda) AS n
  FROM exam_published)
SELECT faixa_renda_ordem, faixa_renda, max(n) AS candidatos,
       max(CASE WHEN i = greatest(ceil(0.5 * n), 1) THEN media_geral END) AS mediana
FROM r GROUP BY faixa_renda_ordem, faixa_renda
"""

GINI_BY_STATE_SQL = """
WITH r AS (
  SELECT uf, media_geral AS x, row_number() OVER (PARTITION BY uf ORDER BY media_geral) AS i,
         count(*) OVER (PARTITION BY uf) AS n
  FROM exam_published WHERE uf IS NOT NULL)
SELECT uf, max(n) AS candidatos,
       CASE WHEN sum(x) <> 0 THEN sum(x * (2 * i - n - 1)) / (max(n) * sum(x)) END AS gini
FROM r GROUP BY uf
"""

INCOME_SCORE_CORRELATION_BY_STATE_SQL = """
SELECT uf, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(faixa_renda_ordem) > 0 AND var_pop(media_geral) > 0
            THEN corr(faixa_renda_ordem, media_geral) END AS correlacao
FROM exam_published WHERE uf IS NOT NULL AND faixa_renda_ordem < 16
GROUP BY uf
"""

SCORE_PERCENTILES_BY_STATE_SQL = """
WITH c AS (
  SELECT uf, media_geral, count(*) AS candidatos_com_nota
  FROM exam_published WHERE uf IS NOT NULL AND media_geral IS NOT NULL
  GROUP BY uf, media_geral),
r AS (
  SELECT uf, media_geral, candidatos_com_nota,
         sum(candidatos_com_nota) OVER (PARTITION BY uf ORDER BY media_geral
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ate_a_nota,
         sum(candidatos_com_nota) OVER (PARTITION BY uf) AS candidatos
  FROM c)
SELECT uf, media_geral, candidatos_com_nota, ate_a_nota, candidatos,
       100.0 * ate_a_nota / candidatos AS percentil
FROM r
"""

MUNICIPALITY_GAP_BY_INCOME_SQL = """
WITH g AS (
  SELECT uf, municipio, count(*) AS candidatos,
         covar_pop(faixa_renda_ordem, media_geral) AS cxy,
         var_pop(faixa_renda_ordem) AS vx, var_pop(media_geral) AS vy,
         corr(faixa_renda_ordem, media_geral) AS r
  FROM exam_published
  WHERE uf IS NOT NULL AND municipio IS NOT NULL AND faixa_renda_ordem < 16
  GROUP BY uf, municipio)
SELECT uf, municipio, candidatos,
       CASE WHEN vx > 0 THEN cxy / vx END AS pontos_por_faixa,
       CASE WHEN vx > 0 AND vy > 0 THEN r END AS correlacao
FROM g WHERE candidatos >= 50
"""
