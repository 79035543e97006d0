"""Jobs that report on every state at once, and national breakdowns.

The ``*_SQL`` constants state each result in plain SQL over the tables of the
data folder; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import national_reports as plan
from ..sources.tables import published, states


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the whole country."""
    return plan.national_summary(published(spark, data_dir))


def summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every state."""
    return plan.summary_by_state(published(spark, data_dir))


def school_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public versus private means and gap per state."""
    return plan.school_gap_by_state(published(spark, data_dir))


def municipality_gap_by_school(spark: SparkSession, data_dir: str, min_each: int = 10) -> DataFrame:
    """Private-minus-public gap inside each municipality."""
    return plan.municipality_gap_by_school(published(spark, data_dir), min_each)


def internet_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """With versus without home internet means and gap per state."""
    return plan.internet_gap_by_state(published(spark, data_dir))


def income_curve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean by income band for every state."""
    return plan.income_curve_by_state(published(spark, data_dir))


def municipality_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of every municipality within its state."""
    return plan.municipality_means(published(spark, data_dir))


def top_municipalities_by_state(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 50) -> DataFrame:
    """Best municipalities of every state."""
    return plan.top_municipalities_by_state(published(spark, data_dir), k, min_count)


def municipality_spread_by_state(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Best-to-worst municipality gap per state."""
    return plan.municipality_spread_by_state(published(spark, data_dir), min_count)


def national_deviation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's mean minus the national mean."""
    return plan.national_deviation_by_state(published(spark, data_dir))


def subject_means_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each test score per state."""
    return plan.subject_means_by_state(published(spark, data_dir))


def subject_means_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each test score per state and school type."""
    return plan.subject_means_by_school(published(spark, data_dir))


def state_ranking_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked per subject and overall."""
    return plan.state_ranking_by_subject(published(spark, data_dir))


def income_school_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mean per income band and school type."""
    return plan.income_school_matrix(published(spark, data_dir))


def parent_schooling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean by father's and mother's schooling code per state."""
    return plan.parent_schooling_report(published(spark, data_dir))


def score_histogram_by_state(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    """Overall-score distribution per state in fixed-width bins."""
    return plan.score_histogram_by_state(published(spark, data_dir), width)


def school_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means by state and school type, by state, and nationally."""
    return plan.school_income_rollup(published(spark, data_dir))


def municipality_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of municipality names per state."""
    return plan.municipality_count_by_state(published(spark, data_dir))


def share_above_threshold_by_state(spark: SparkSession, data_dir: str, threshold: float = 600.0) -> DataFrame:
    """Share of each state's candidates reaching a score threshold."""
    return plan.share_above_threshold_by_state(published(spark, data_dir), threshold)


def zero_essay_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each state's candidates with an essay score of zero."""
    return plan.zero_essay_share_by_state(published(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and mean per region."""
    return plan.region_summary(published(spark, data_dir), states(spark, data_dir))


def national_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """National school, income and internet reports in one result."""
    return plan.national_category_means(published(spark, data_dir))


def published_mean_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency audit of the stored means and income ordinals."""
    return plan.published_mean_check(published(spark, data_dir))


NATIONAL_SUMMARY_SQL = """
SELECT count(*) AS candidatos, avg(media_geral) AS media_geral,
       avg(nota_redacao) AS media_redacao, avg(nota_matematica) AS media_matematica
FROM exam_published
"""

SUMMARY_BY_STATE_SQL = """
SELECT uf, count(*) AS candidatos, avg(media_geral) AS media_geral,
       avg(nota_redacao) AS media_redacao, avg(nota_matematica) AS media_matematica
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

SCHOOL_GAP_BY_STATE_SQL = """
SELECT uf,
       count(*) FILTER (WHERE tipo_escola = 'Publica') AS n_publica,
       avg(media_geral) FILTER (WHERE tipo_escola = 'Publica') AS media_publica,
       count(*) FILTER (WHERE tipo_escola = 'Privada') AS n_privada,
       avg(media_geral) FILTER (WHERE tipo_escola = 'Privada') AS media_privada,
       avg(media_geral) FILTER (WHERE tipo_escola = 'Privada')
         - avg(media_geral) FILTER (WHERE tipo_escola = 'Publica') AS gap
FROM exam_published
WHERE uf IS NOT NULL AND tipo_escola IN ('Publica', 'Privada')
GROUP BY uf
"""

MUNICIPALITY_GAP_BY_SCHOOL_SQL = """
SELECT * FROM (
  SELECT uf, municipio,
         count(*) FILTER (WHERE tipo_escola = 'Publica') AS n_publica,
         avg(media_geral) FILTER (WHERE tipo_escola = 'Publica') AS media_publica,
         count(*) FILTER (WHERE tipo_escola = 'Privada') AS n_privada,
         avg(media_geral) FILTER (WHERE tipo_escola = 'Privada') AS media_privada,
         avg(media_geral) FILTER (WHERE tipo_escola = 'Privada')
           - avg(media_geral) FILTER (WHERE tipo_escola = 'Publica') AS gap
  FROM exam_published
  WHERE uf IS NOT NULL AND municipio IS NOT NULL AND tipo_escola IN ('Publica', 'Privada')
  GROUP BY uf, municipio)
WHERE n_publica >= 10 AND n_privada >= 10
"""

INTERNET_GAP_BY_STATE_SQL = """
SELECT uf,
       count(*) FILTER (WHERE internet = 'Sim') AS n_sim,
       avg(media_geral) FILTER (WHERE internet = 'Sim') AS media_sim,
       count(*) FILTER (WHERE internet = 'Nao') AS n_nao,
       avg(media_geral) FILTER (WHERE internet = 'Nao') AS media_nao,
       avg(media_geral) FILTER (WHERE internet = 'Sim')
         - avg(media_geral) FILTER (WHERE internet = 'Nao') AS gap
FROM exam_published
WHERE uf IS NOT NULL AND internet IN ('Sim', 'Nao')
GROUP BY uf
"""

INCOME_CURVE_BY_STATE_SQL = """
SELECT uf, faixa_renda, faixa_renda_ordem, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE uf IS NOT NULL
GROUP BY uf, faixa_renda, faixa_renda_ordem
"""

MUNICIPALITY_MEANS_SQL = """
SELECT uf, municipio, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE uf IS NOT NULL AND municipio IS NOT NULL
GROUP BY uf, municipio
"""

TOP_MUNICIPALITIES_BY_STATE_SQL = """
SELECT uf, posicao, municipio, media_geral, candidatos FROM (
  SELECT uf, municipio, media_geral, candidatos,
         CAST(row_number() OVER (PARTITION BY uf ORDER BY media_geral DESC, municipio) AS BIGINT) AS posicao
  FROM (SELECT uf, municipio, avg(media_geral) AS media_geral, count(*) AS candidatos
        FROM exam_published WHERE uf IS NOT NULL AND municipio IS NOT NULL
        GROUP BY uf, municipio HAVING count(*) >= 50) AS g) AS r
WHERE posicao <= 10
"""

MUNICIPALITY_SPREAD_BY_STATE_SQL = """
SELECT uf, count(*) AS municipios, max(media_geral) AS melhor, min(media_geral) AS pior,
       max(media_geral) - min(media_geral) AS amplitude
FROM (SELECT uf, municipio, avg(media_geral) AS media_geral
      FROM exam_published WHERE uf IS NOT NULL AND municipio IS NOT NULL
      GROUP BY uf, municipio HAVING count(*) >= 50) AS g
GROUP BY uf
"""

NATIONAL_DEVIATION_BY_STATE_SQL = """
SELECT uf, count(*) AS candidatos, avg(media_geral) AS media_uf,
       (SELECT avg(media_geral) FROM exam_published) AS media_nacional,
       avg(media_geral) - (SELECT avg(media_geral) FROM exam_published) AS diferenca
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

SUBJECT_MEANS_BY_STATE_SQL = """
SELECT uf, count(*) AS candidatos, avg(nota_ciencias_natureza) AS media_cn,
       avg(nota_ciencias_humanas) AS media_ch, avg(nota_linguagens) AS media_lc,
       avg(nota_matematica) AS media_mt, avg(nota_redacao) AS media_redacao
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

SUBJECT_MEANS_BY_SCHOOL_SQL = """
SELECT uf, tipo_escola, count(*) AS candidatos, avg(nota_ciencias_natureza) AS media_cn,
       avg(nota_ciencias_humanas) AS media_ch, avg(nota_linguagens) AS media_lc,
       avg(nota_matematica) AS media_mt, avg(nota_redacao) AS media_redacao,
       avg(media_geral) AS media_geral
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf, tipo_escola
"""

STATE_RANKING_BY_SUBJECT_SQL = """
WITH m AS (
  SELECT uf, avg(nota_ciencias_natureza) AS nota_ciencias_natureza,
         avg(nota_ciencias_humanas) AS nota_ciencias_humanas, avg(nota_linguagens) AS nota_linguagens,
         avg(nota_matematica) AS nota_matematica, avg(nota_redacao) AS nota_redacao,
         avg(media_geral) AS media_geral
  FROM exam_published WHERE uf IS NOT NULL GROUP BY uf),
l AS (
  SELECT 'nota_ciencias_natureza' AS subject, uf, nota_ciencias_natureza AS media FROM m
  UNION ALL SELECT 'nota_ciencias_humanas', uf, nota_ciencias_humanas FROM m
  UNION ALL SELECT 'nota_linguagens', uf, nota_linguagens FROM m
  UNION ALL SELECT 'nota_matematica', uf, nota_matematica FROM m
  UNION ALL SELECT 'nota_redacao', uf, nota_redacao FROM m
  UNION ALL SELECT 'media_geral', uf, media_geral FROM m)
SELECT subject, uf, media,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY media DESC, uf) AS BIGINT) AS posicao
FROM l
"""

INCOME_SCHOOL_MATRIX_SQL = """
SELECT faixa_renda_ordem, faixa_renda, tipo_escola, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published GROUP BY faixa_renda_ordem, faixa_renda, tipo_escola
"""

PARENT_SCHOOLING_REPORT_SQL = """
SELECT uf, 'pai' AS parent, escolaridade_pai AS code, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE uf IS NOT NULL AND escolaridade_pai IS NOT NULL
GROUP BY uf, escolaridade_pai
UNION ALL
SELECT uf, 'mae', escolaridade_mae, count(*), avg(media_geral)
FROM exam_published WHERE uf IS NOT NULL AND escolaridade_mae IS NOT NULL
GROUP BY uf, escolaridade_mae
"""

SCORE_HISTOGRAM_BY_STATE_SQL = """
SELECT uf, CAST(50 * floor(media_geral / 50) AS BIGINT) AS bin, count(*) AS candidatos
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf, bin
"""

SCHOOL_INCOME_ROLLUP_SQL = """
SELECT 'uf_escola' AS level, uf, tipo_escola, count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf, tipo_escola
UNION ALL
SELECT 'uf', uf, NULL, count(*), avg(media_geral)
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(media_geral) FROM exam_published
"""

MUNICIPALITY_COUNT_BY_STATE_SQL = """
SELECT uf, count(DISTINCT municipio) AS municipios, count(*) AS candidatos
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

SHARE_ABOVE_THRESHOLD_BY_STATE_SQL = """
SELECT uf, count(*) AS candidatos, count(*) FILTER (WHERE media_geral >= 600) AS acima,
       CAST(count(*) FILTER (WHERE media_geral >= 600) AS DOUBLE) / count(*) AS share
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

ZERO_ESSAY_SHARE_BY_STATE_SQL = """
SELECT uf, count(*) AS candidatos, count(*) FILTER (WHERE nota_redacao = 0) AS zero_essay,
       CAST(count(*) FILTER (WHERE nota_redacao = 0) AS DOUBLE) / count(*) AS share
FROM exam_published WHERE uf IS NOT NULL GROUP BY uf
"""

REGION_SUMMARY_SQL = """
SELECT f.regiao, count(*) AS candidatos, avg(p.media_geral) AS media_geral,
       count(DISTINCT p.uf) AS estados
FROM exam_published AS p JOIN federation_units AS f ON p.uf = f.uf
GROUP BY f.regiao
"""

NATIONAL_CATEGORY_MEANS_SQL = """
SELECT 'tipo_escola' AS dimension, tipo_escola AS label, CAST(NULL AS BIGINT) AS ordem,
       count(*) AS candidatos, avg(media_geral) AS media_geral
FROM exam_published WHERE tipo_escola IN ('Publica', 'Privada') GROUP BY tipo_escola
UNION ALL
SELECT 'internet', internet, CAST(NULL AS BIGINT), count(*), avg(media_geral)
FROM exam_published WHERE internet IN ('Sim', 'Nao') GROUP BY internet
UNION ALL
SELECT 'faixa_renda', faixa_renda, faixa_renda_ordem, count(*), avg(media_geral)
FROM exam_published GROUP BY faixa_renda, faixa_renda_ordem
"""

PUBLISHED_MEAN_CHECK_SQL = """
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE abs(media_geral - CAST(round_even(
           (CAST(nota_ciencias_natureza AS DECIMAL(16,6)) + CAST(nota_ciencias_humanas AS DECIMAL(16,6))
            + CAST(nota_linguagens AS DECIMAL(16,6)) + CAST(nota_matematica AS DECIMAL(16,6))
            + CAST(nota_redacao AS DECIMAL(16,6))) / 5, 2) AS DOUBLE)) > 0.000001) AS rows_mismatched,
       count(*) FILTER (WHERE faixa_renda_ordem IS DISTINCT FROM CAST(list_position([
           'Nenhuma renda', 'Ate R$ 1.320', 'R$ 1.320 a R$ 1.980', 'R$ 1.980 a R$ 2.640',
           'R$ 2.640 a R$ 3.300', 'R$ 3.300 a R$ 3.960', 'R$ 3.960 a R$ 5.280',
           'R$ 5.280 a R$ 6.600', 'R$ 6.600 a R$ 7.920', 'R$ 7.920 a R$ 9.240',
           'R$ 9.240 a R$ 10.560', 'R$ 10.560 a R$ 11.880', 'R$ 11.880 a R$ 13.200',
           'R$ 13.200 a R$ 15.840', 'R$ 15.840 a R$ 19.800', 'Acima de R$ 19.800',
           'Nao respondeu'], faixa_renda) - 1 AS BIGINT)) AS rows_bad_order
FROM exam_published
"""
