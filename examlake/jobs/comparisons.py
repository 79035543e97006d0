"""Jobs that compare states, years and versions of the curated store.

The ``*_SQL`` constants state the same results in plain SQL over tables named as
in the data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import CURATED_COLUMNS
from ..plans import comparisons as plan
from ..plans.curation import curate_entries
from ..plans.publishing import keyed_versions
from ..session import work_dir
from ..sources.tables import entries, published, read_table, states
from .ingest import CURATE_ENTRIES_SQL
from .publishing import UPSERT_LATEST_ENTRIES_SQL

HISTORY = "exam_history"


def adjusted_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by their mean above what their candidates' background leads one to expect."""
    return plan.adjusted_state_ranking(published(spark, data_dir), states(spark, data_dir))


def state_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean overall score per state and year, with the change from the year before."""
    return plan.state_trend_by_year(read_table(spark, data_dir, HISTORY))


def answer_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the answers to each question moved from one year to the next."""
    return plan.answer_drift_by_year(read_table(spark, data_dir, HISTORY))


def inequality_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the variation in overall scores that goes with each factor."""
    return plan.inequality_by_factor(published(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Candidates per state who stand alone or in a small group by their descriptive columns."""
    return plan.reidentification_risk(published(spark, data_dir), k)


def overwrite_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What publishing the deliveries would keep, replace and remove, per state."""
    return plan.overwrite_preview(published(spark, data_dir), curate_entries(entries(spark, data_dir)))


def candidate_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each candidate's latest scores stand within the state and the country."""
    path = work_dir(spark, "candidates")
    latest = keyed_versions(entries(spark, data_dir)).where("NOT deleted").select("inscricao", "uf", *plan.CARD_SCORES.values())
    latest.write.parquet(path)
    return plan.report_cards(spark.read.schema(latest.schema).parquet(path))


def like_for_like_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each state's score gaps between candidates of the same family background."""
    return plan.like_for_like_gaps(published(spark, data_dir))


def municipality_year_shifts(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Municipalities' changes between exam years against those of the rest of their state."""
    return plan.municipality_year_shifts(read_table(spark, data_dir, HISTORY), min_count)


def municipality_peers(spark: SparkSession, data_dir: str, k: int = 5, min_count: int = 50) -> DataFrame:
    """For every municipality the ones with the most similar candidates, with their mean scores."""
    return plan.municipality_peers(published(spark, data_dir), k, min_count)


ADJUSTED_STATE_RANKING_SQL = """
WITH profiles AS (
  SELECT uf, media_geral,
         avg(media_geral) OVER (PARTITION BY faixa_renda_ordem, tipo_escola, internet) AS esperada
  FROM exam_published
), means AS (
  SELECT uf, count(*) AS candidatos, avg(media_geral) AS media_geral, avg(esperada) AS media_esperada
  FROM profiles WHERE uf IN (SELECT uf FROM federation_units) GROUP BY uf
)
SELECT row_number() OVER (ORDER BY media_geral - media_esperada DESC, uf) AS posicao, uf, candidatos,
       media_geral, media_esperada, media_geral - media_esperada AS diferenca
FROM means
"""

STATE_TREND_BY_YEAR_SQL = """
WITH means AS (
  SELECT ano, uf, count(*) AS candidatos, avg(media_geral) AS media_geral
  FROM exam_history WHERE ano IS NOT NULL AND uf IS NOT NULL GROUP BY ano, uf
)
SELECT m.ano, m.uf, m.candidatos, m.media_geral, m.media_geral - p.media_geral AS variacao
FROM means AS m LEFT JOIN means AS p ON p.uf = m.uf AND p.ano = m.ano - 1
"""

ANSWER_DRIFT_BY_YEAR_SQL = f"""
WITH answers AS (
  {" UNION ALL ".join(f"SELECT ano, '{c}' AS coluna, {c} AS valor FROM exam_history WHERE ano IS NOT NULL" for c in plan.ANSWER_COLUMNS)}
), years AS (
  SELECT ano, coluna, count(*) AS n FROM answers GROUP BY ano, coluna
), shares AS (
  SELECT ano, coluna, valor, count(*) / any_value(n) AS share FROM answers JOIN years USING (ano, coluna)
  GROUP BY ano, coluna, valor
), pairs AS (
  SELECT coalesce(a.ano, b.ano + 1) AS ano, coalesce(a.coluna, b.coluna) AS coluna,
         coalesce(a.valor, b.valor) AS valor, a.share AS now, b.share AS past
  FROM shares AS a FULL JOIN shares AS b
    ON a.ano = b.ano + 1 AND a.coluna = b.coluna AND a.valor IS NOT DISTINCT FROM b.valor
), drift AS (
  SELECT ano, coluna, sum(abs(coalesce(now, 0) - coalesce(past, 0))) / 2 AS distancia,
         coalesce(list(valor ORDER BY valor) FILTER (past IS NULL AND valor IS NOT NULL), []) AS novos,
         coalesce(list(valor ORDER BY valor) FILTER (now IS NULL AND valor IS NOT NULL), []) AS ausentes
  FROM pairs GROUP BY ano, coluna
)
SELECT y.ano, y.coluna, y.n AS candidatos,
       CASE WHEN p.n IS NOT NULL THEN distancia END AS distancia,
       CASE WHEN p.n IS NOT NULL THEN novos END AS valores_novos,
       CASE WHEN p.n IS NOT NULL THEN ausentes END AS valores_ausentes
FROM years AS y JOIN drift AS d USING (ano, coluna)
LEFT JOIN years AS p ON p.ano = y.ano - 1 AND p.coluna = y.coluna
"""

_FACTORS = {
    "uf": ("uf", "true"),
    "municipio": ("CASE WHEN uf IS NOT NULL AND municipio IS NOT NULL THEN {'u': uf, 'm': municipio}::VARCHAR END", "true"),
    "tipo_escola": ("tipo_escola", "tipo_escola IN ('Publica', 'Privada')"),
    "faixa_renda": ("faixa_renda", "true"),
    "internet": ("internet", "internet IN ('Sim', 'Nao')"),
    "escolaridade_pai": ("escolaridade_pai", "true"),
    "escolaridade_mae": ("escolaridade_mae", "true"),
}

INEQUALITY_BY_FACTOR_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS fator, count(DISTINCT g) AS grupos, count(*) AS candidatos,
       CASE WHEN min(x) < max(x) THEN var_pop(mean) / var_pop(x) END AS parcela
FROM (SELECT g, x, avg(x) OVER (PARTITION BY g) AS mean
      FROM (SELECT {group} AS g, media_geral AS x FROM exam_published WHERE {counts}) WHERE g IS NOT NULL)"""
    for name, (group, counts) in _FACTORS.items()
)

REIDENTIFICATION_RISK_SQL = f"""
SELECT uf, sum(n)::BIGINT AS candidatos, count(*) AS perfis, count(*) FILTER (n = 1) AS unicos,
       coalesce(sum(n) FILTER (n < 5), 0)::BIGINT AS abaixo_k
FROM (SELECT uf, count(*) AS n FROM exam_published GROUP BY {", ".join(plan.IDENTIFYING_COLUMNS)})
GROUP BY uf
"""

_ROW = ", ".join(CURATED_COLUMNS)
OVERWRITE_PREVIEW_SQL = f"""
WITH new_rows AS ({CURATE_ENTRIES_SQL}),
kept AS (
  SELECT uf, count(*) AS mantidas
  FROM (SELECT {_ROW} FROM exam_published INTERSECT ALL SELECT {_ROW} FROM new_rows) GROUP BY uf
),
old_side AS (SELECT uf, count(*) AS n, avg(media_geral) AS mean FROM exam_published GROUP BY uf),
new_side AS (SELECT uf, count(*) AS n, avg(media_geral) AS mean FROM new_rows GROUP BY uf)
SELECT coalesce(o.uf, n.uf) AS uf, coalesce(o.n, 0) AS linhas_atuais, coalesce(n.n, 0) AS linhas_novas,
       coalesce(mantidas, 0) AS mantidas, o.mean AS media_atual, n.mean AS media_nova, n.n IS NULL AS desaparece
FROM old_side AS o FULL JOIN new_side AS n ON o.uf IS NOT DISTINCT FROM n.uf
LEFT JOIN kept AS k ON k.uf IS NOT DISTINCT FROM coalesce(o.uf, n.uf)
"""

CANDIDATE_REPORT_CARDS_SQL = f"""
SELECT inscricao, uf, media_geral, CASE WHEN uf IS NOT NULL THEN count(*) OVER (PARTITION BY uf) END AS candidatos_uf,
       {", ".join(f"CASE WHEN uf IS NOT NULL THEN 100 * cume_dist() OVER (PARTITION BY uf ORDER BY {c}) END AS {name}" for name, c in plan.CARD_SCORES.items())},
       100 * cume_dist() OVER (ORDER BY media_geral) AS pct_geral_pais
FROM ({UPSERT_LATEST_ENTRIES_SQL}) AS latest
"""

_ALIKE = "uf, faixa_renda, escolaridade_pai, escolaridade_mae"
LIKE_FOR_LIKE_GAPS_SQL = f"""
WITH sides AS (
  SELECT 'tipo_escola' AS fator, tipo_escola = 'Privada' AS first, internet AS other, {_ALIKE}, media_geral
  FROM exam_published WHERE uf IS NOT NULL AND tipo_escola IN ('Privada', 'Publica')
  UNION ALL
  SELECT 'internet', internet = 'Sim', tipo_escola, {_ALIKE}, media_geral
  FROM exam_published WHERE uf IS NOT NULL AND internet IN ('Sim', 'Nao')
), groups AS (
  SELECT fator, uf, avg(media_geral) FILTER (first) - avg(media_geral) FILTER (NOT first) AS gap, count(*) FILTER (NOT first) AS n
  FROM sides GROUP BY fator, other, {_ALIKE}
), alike AS (
  SELECT fator, uf, sum(gap * n) / sum(n) AS diferenca_iguais, sum(n)::BIGINT AS comparados
  FROM groups WHERE gap IS NOT NULL GROUP BY fator, uf
)
SELECT uf, fator, count(*) AS candidatos, avg(media_geral) FILTER (first) - avg(media_geral) FILTER (NOT first) AS diferenca,
       any_value(diferenca_iguais) AS diferenca_iguais, coalesce(any_value(comparados), 0) AS comparados
FROM sides LEFT JOIN alike USING (fator, uf) GROUP BY uf, fator
"""

MUNICIPALITY_YEAR_SHIFTS_SQL = """
WITH places AS (
  SELECT ano, uf, municipio, count(*) AS n, avg(media_geral) AS mean, var_samp(media_geral) AS var
  FROM exam_history WHERE ano IS NOT NULL AND uf IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL
), sides AS (
  SELECT p.*, r.n AS rest_n, r.mean AS rest_mean, r.var AS rest_var
  FROM places AS p, LATERAL (
    SELECT count(*) AS n, avg(media_geral) AS mean, var_samp(media_geral) AS var
    FROM exam_history AS h WHERE h.ano = p.ano AND h.uf = p.uf AND h.municipio <> p.municipio) AS r
  WHERE p.n >= 50 AND r.n >= 50
)
SELECT b.ano, b.uf, b.municipio, b.n AS candidatos, b.mean - a.mean AS variacao, b.rest_mean - a.rest_mean AS variacao_resto,
       ((b.mean - a.mean) - (b.rest_mean - a.rest_mean))
         / nullif(sqrt(b.var / b.n + a.var / a.n + b.rest_var / b.rest_n + a.rest_var / a.rest_n), 0) AS z
FROM sides AS b JOIN sides AS a ON a.uf = b.uf AND a.municipio = b.municipio AND a.ano = b.ano - 1
"""

MUNICIPALITY_PEERS_SQL = f"""
WITH places AS (
  SELECT uf, municipio, count(*) AS n, avg(media_geral) AS media
  FROM exam_published WHERE uf IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL HAVING count(*) >= 50
), shares AS (
  {" UNION ALL ".join(f"SELECT uf, municipio, '{c}' AS q, {c} AS a, count(*) / any_value(n) AS share FROM exam_published JOIN places USING (uf, municipio) GROUP BY ALL" for c in plan.ANSWER_COLUMNS)}
), pairs AS (
  SELECT o.uf, o.municipio, o.media, t.uf AS uf_par, t.municipio AS municipio_par, t.media AS media_par
  FROM places AS o, places AS t WHERE (o.uf, o.municipio) <> (t.uf, t.municipio)
), common AS (  -- half the summed difference of shares is 1 less the common part
  SELECT o.uf, o.municipio, t.uf AS uf_par, t.municipio AS municipio_par, sum(least(o.share, t.share)) AS part
  FROM shares AS o JOIN shares AS t ON o.q = t.q AND o.a IS NOT DISTINCT FROM t.a GROUP BY ALL
), distances AS (
  SELECT *, 1 - coalesce(part, 0) / {len(plan.ANSWER_COLUMNS)} AS distancia
  FROM pairs LEFT JOIN common USING (uf, municipio, uf_par, municipio_par)
)
SELECT uf, municipio, row_number() OVER nearest AS posicao, uf_par, municipio_par, distancia, media AS media_geral, media_par
FROM distances
WINDOW nearest AS (PARTITION BY uf, municipio ORDER BY round(distancia, 9), uf_par, municipio_par)
QUALIFY posicao <= 5
"""
