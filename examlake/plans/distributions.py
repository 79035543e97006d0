"""Distribution reports on the curated store: quantiles, medians, inequality,
correlation, heavy municipalities and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CURATED_COLUMNS, INCOME_NOT_ANSWERED_ORDINAL
from ..operators import distribution, sketches
from ..operators.grouping import non_null_keys

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def exact_quartiles_by_state(published: DataFrame) -> DataFrame:
    """Nearest-rank lower quartile, median and upper quartile of the overall score per state."""
    rows = non_null_keys(published.select("uf", "media_geral"), ["uf"])
    return distribution.nearest_rank_quantiles(
        rows, ["uf"], "media_geral", QUARTILES, QUARTILE_NAMES, count_name="candidatos"
    ).select("uf", "candidatos", *QUARTILE_NAMES)


def median_by_income(published: DataFrame) -> DataFrame:
    """Lower median of the overall score per income band, over every row."""
    rows = published.select("faixa_renda_ordem", "faixa_renda", "media_geral")
    return distribution.nearest_rank_quantiles(
        rows, ["faixa_renda_ordem", "faixa_renda"], "media_geral", [0.5], ["mediana"], count_name="candidatos"
    ).select("faixa_renda_ordem", "faixa_renda", "candidatos", "mediana")


def gini_by_state(published: DataFrame) -> DataFrame:
    """Gini coefficient of the overall score within each state."""
    rows = non_null_keys(published.select("uf", "media_geral"), ["uf"])
    return distribution.gini(rows, ["uf"], "media_geral", count_name="candidatos").select("uf", "candidatos", "gini")


def income_score_correlation_by_state(published: DataFrame) -> DataFrame:
    """Pearson correlation of income band order and overall score per state,
    leaving out candidates who did not state an income."""
    rows = non_null_keys(published, ["uf"]).where(
        F.col("faixa_renda_ordem") < F.lit(INCOME_NOT_ANSWERED_ORDINAL)
    )
    return distribution.pearson(rows, ["uf"], "faixa_renda_ordem", "media_geral")


def approx_quartiles_by_state(published: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Quartiles of the overall score per state within ``rank_error`` of the exact rank."""
    rows = non_null_keys(published.select("uf", "media_geral"), ["uf"])
    return distribution.approximate_quantiles(
        rows, ["uf"], "media_geral", QUARTILES, QUARTILE_NAMES, rank_error, count_name="candidatos"
    )


def approx_distinct_municipalities(published: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct municipality names per state, with exact row counts."""
    rows = non_null_keys(published.select("uf", "municipio"), ["uf"])
    return sketches.approximate_distinct(
        rows, ["uf"], "municipio", "municipios_aprox", relative_error, count_name="candidatos"
    )


def approx_heavy_municipalities(published: DataFrame, share: float = 0.01) -> DataFrame:
    """Municipalities (within their state) holding at least ``share`` of all rows."""
    return sketches.heavy_groups(published.select("uf", "municipio"), ["uf", "municipio"], share)


def stratified_sample_by_state(published: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The same fraction of every state's rows, drawn row by row.

    ``published`` is read from files: a row is known by its file and its place there.
    """
    place = (F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    rows = non_null_keys(published, ["uf"])
    return sketches.bernoulli_sample(rows, fraction, seed, place).select(*CURATED_COLUMNS)


def score_percentiles_by_state(published: DataFrame) -> DataFrame:
    """For every state and every overall score its candidates reached: how many
    candidates hold that score, how many scored at or below it, and that share
    of the state in percent (the cumulative distribution, for report cards).

    Ranks come from the range-partitioned running counts, so a state holding a
    third of all rows is ranked by many tasks.
    """
    rows = non_null_keys(published.select("uf", "media_geral"), ["uf"])
    ranked = distribution.running_counts(rows, ["uf"], "media_geral")
    at_or_below = F.col("_before") + F.col("_c")
    return ranked.select(
        "uf",
        "media_geral",
        F.col("_c").alias("candidatos_com_nota"),
        at_or_below.alias("ate_a_nota"),
        F.col("_n").alias("candidatos"),
        (F.lit(100.0) * at_or_below / F.col("_n")).alias("percentil"),
    )


def municipality_gap_by_income(published: DataFrame, min_count: int = 50) -> DataFrame:
    """Income gradient of the overall score inside each municipality.

    Among candidates who stated an income, per (state, municipality name): the
    least-squares slope of the overall score on the income band position
    (points per band), the Pearson correlation, and the candidate count; only
    municipalities with at least ``min_count`` such candidates. The slope is
    null when every candidate sits in one band; the correlation also when all
    scores are equal. All moments are partial aggregates, so a municipality
    holding a third of the rows is combined inside the scan tasks.
    """
    rows = non_null_keys(
        published.select("uf", "municipio", "faixa_renda_ordem", "media_geral"), ["uf", "municipio"]
    ).where(F.col("faixa_renda_ordem") < F.lit(INCOME_NOT_ANSWERED_ORDINAL))
    agg = rows.groupBy("uf", "municipio").agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.covar_pop("faixa_renda_ordem", "media_geral").alias("_cxy"),
        F.var_pop("faixa_renda_ordem").alias("_vx"),
        F.var_pop("media_geral").alias("_vy"),
    )
    spread_x = F.col("_vx") > F.lit(0.0)
    correlation = F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return agg.where(F.col("candidatos") >= F.lit(min_count)).select(
        "uf",
        "municipio",
        "candidatos",
        F.when(spread_x, F.col("_cxy") / F.col("_vx")).alias("pontos_por_faixa"),
        F.when(spread_x & (F.col("_vy") > F.lit(0.0)), correlation).alias("correlacao"),
    )
