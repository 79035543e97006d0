"""Reports over every state at once, and national breakdowns.

All of them are grouped aggregates with partial aggregation, so a state or
municipality that holds a large share of the rows is reduced inside each scan
task before the shuffle. Where a report needs several groupings of the same
rows, it aggregates the raw rows once into a small cube and derives the other
groupings from that cube, instead of scanning or expanding the raw rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import (
    CURATED_SCORES,
    HAS_INTERNET,
    INCOME_LABELS,
    NO_INTERNET,
    PRIVATE,
    PUBLIC,
)
from ..functions.decoding import label_ordinal
from ..functions.scores import overall_mean, score_bin
from ..operators.grouping import count_if, filter_min_support, grouped_mean, non_null_keys
from ..operators.ranking import rank_rows, top_k_per_group

# Short names of the subject means, in score order.
SUBJECT_MEAN_NAMES = ("media_cn", "media_ch", "media_lc", "media_mt", "media_redacao")


def _by_state(published: DataFrame) -> DataFrame:
    return non_null_keys(published, ["uf"])


def _mean_where(condition: Column, value: str = "media_geral") -> Column:
    return F.avg(F.when(condition, F.col(value)))


def national_summary(published: DataFrame) -> DataFrame:
    """One row over every row: candidates and the mean overall, essay and mathematics scores."""
    return published.agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.avg("media_geral").alias("media_geral"),
        F.avg("nota_redacao").alias("media_redacao"),
        F.avg("nota_matematica").alias("media_matematica"),
    )


def summary_by_state(published: DataFrame) -> DataFrame:
    """The state summary for every non-null state."""
    return _by_state(published).groupBy("uf").agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.avg("media_geral").alias("media_geral"),
        F.avg("nota_redacao").alias("media_redacao"),
        F.avg("nota_matematica").alias("media_matematica"),
    )


def school_gap_by_state(published: DataFrame) -> DataFrame:
    """Public and private means per state and the private-minus-public gap."""
    rows = _by_state(published).where(F.col("tipo_escola").isin(PUBLIC, PRIVATE))
    public, private = F.col("tipo_escola") == F.lit(PUBLIC), F.col("tipo_escola") == F.lit(PRIVATE)
    agg = rows.groupBy("uf").agg(
        count_if(public, "n_publica"),
        _mean_where(public).alias("media_publica"),
        count_if(private, "n_privada"),
        _mean_where(private).alias("media_privada"),
    )
    return agg.withColumn("gap", F.col("media_privada") - F.col("media_publica"))


def municipality_gap_by_school(published: DataFrame, min_each: int = 10) -> DataFrame:
    """Public and private means per (state, municipality name) and the
    private-minus-public gap, for municipalities with at least ``min_each``
    candidates of each school type.

    One partial aggregate per municipality; the size filter runs on those
    aggregated rows, so a municipality holding a third of the rows is combined
    inside the scan tasks.
    """
    rows = non_null_keys(published, ["uf", "municipio"]).where(F.col("tipo_escola").isin(PUBLIC, PRIVATE))
    public, private = F.col("tipo_escola") == F.lit(PUBLIC), F.col("tipo_escola") == F.lit(PRIVATE)
    agg = rows.groupBy("uf", "municipio").agg(
        count_if(public, "n_publica"),
        _mean_where(public).alias("media_publica"),
        count_if(private, "n_privada"),
        _mean_where(private).alias("media_privada"),
    )
    enough = (F.col("n_publica") >= F.lit(min_each)) & (F.col("n_privada") >= F.lit(min_each))
    return agg.where(enough).withColumn("gap", F.col("media_privada") - F.col("media_publica"))


def internet_gap_by_state(published: DataFrame) -> DataFrame:
    """Means with and without home internet per state and their gap."""
    rows = _by_state(published).where(F.col("internet").isin(HAS_INTERNET, NO_INTERNET))
    yes, no = F.col("internet") == F.lit(HAS_INTERNET), F.col("internet") == F.lit(NO_INTERNET)
    agg = rows.groupBy("uf").agg(
        count_if(yes, "n_sim"),
        _mean_where(yes).alias("media_sim"),
        count_if(no, "n_nao"),
        _mean_where(no).alias("media_nao"),
    )
    return agg.withColumn("gap", F.col("media_sim") - F.col("media_nao"))


def income_curve_by_state(published: DataFrame) -> DataFrame:
    """Candidates and mean overall score per state and income band."""
    return grouped_mean(
        _by_state(published), ["uf", "faixa_renda", "faixa_renda_ordem"], count_name="candidatos"
    ).select("uf", "faixa_renda", "faixa_renda_ordem", "candidatos", "media_geral")


def municipality_means(published: DataFrame) -> DataFrame:
    """Candidates and mean overall score per (state, municipality name), no minimum."""
    return grouped_mean(published, ["uf", "municipio"], count_name="candidatos")


def top_municipalities_by_state(published: DataFrame, k: int = 10, min_count: int = 50) -> DataFrame:
    """For every state, its ``k`` best municipalities among those with ``min_count`` rows.

    The ranking runs on one row per municipality, partitioned by state.
    """
    eligible = filter_min_support(municipality_means(published), "candidatos", min_count)
    ranked = top_k_per_group(eligible, ["uf"], "media_geral", k, tie_breakers=["municipio"])
    return ranked.select("uf", "posicao", "municipio", "media_geral", "candidatos")


def municipality_spread_by_state(published: DataFrame, min_count: int = 50) -> DataFrame:
    """Best and worst municipality mean per state among those with ``min_count`` rows."""
    eligible = filter_min_support(municipality_means(published), "candidatos", min_count)
    return (
        eligible.groupBy("uf")
        .agg(
            F.count(F.lit(1)).alias("municipios"),
            F.max("media_geral").alias("melhor"),
            F.min("media_geral").alias("pior"),
        )
        .withColumn("amplitude", F.col("melhor") - F.col("pior"))
    )


def national_deviation_by_state(published: DataFrame) -> DataFrame:
    """Each state's mean minus the national mean (every candidate weighs the same).

    One aggregation per state (the null state included, as it counts in the
    nation) and a national total taken over those few rows.
    """
    per_state = published.groupBy("uf").agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.sum("media_geral").alias("_soma"),
        F.avg("media_geral").alias("media_uf"),
    )
    nation = Window.partitionBy()
    with_nation = per_state.withColumn(
        "media_nacional", F.sum("_soma").over(nation) / F.sum("candidatos").over(nation)
    )
    return with_nation.where(F.col("uf").isNotNull()).select(
        "uf",
        "candidatos",
        "media_uf",
        "media_nacional",
        (F.col("media_uf") - F.col("media_nacional")).alias("diferenca"),
    )


def subject_means_by_state(published: DataFrame) -> DataFrame:
    """Candidates and the mean of each test score per state."""
    return _by_state(published).groupBy("uf").agg(
        F.count(F.lit(1)).alias("candidatos"),
        *[F.avg(c).alias(n) for c, n in zip(CURATED_SCORES, SUBJECT_MEAN_NAMES)],
    )


def subject_means_by_school(published: DataFrame) -> DataFrame:
    """Candidates and the mean of each test score and the overall mean per state and school type."""
    return _by_state(published).groupBy("uf", "tipo_escola").agg(
        F.count(F.lit(1)).alias("candidatos"),
        *[F.avg(c).alias(n) for c, n in zip(CURATED_SCORES, SUBJECT_MEAN_NAMES)],
        F.avg("media_geral").alias("media_geral"),
    )


def state_ranking_by_subject(published: DataFrame) -> DataFrame:
    """States ranked on each test score and on the overall mean, ties by state code."""
    subjects = [*CURATED_SCORES, "media_geral"]
    means = _by_state(published).groupBy("uf").agg(*[F.avg(c).alias(c) for c in subjects])
    long = means.unpivot("uf", subjects, "subject", "media")
    ranked = rank_rows(long, "media", tie_breakers=["uf"], partition_by=["subject"])
    return ranked.select("subject", "uf", "media", "posicao")


def income_school_matrix(published: DataFrame) -> DataFrame:
    """National candidates and mean per income band and school type (all rows)."""
    return grouped_mean(
        published,
        ["faixa_renda_ordem", "faixa_renda", "tipo_escola"],
        count_name="candidatos",
        drop_null_keys=False,
    ).select("faixa_renda_ordem", "faixa_renda", "tipo_escola", "candidatos", "media_geral")


def parent_schooling_report(published: DataFrame) -> DataFrame:
    """Mean overall score per state by father's and by mother's schooling code.

    The raw rows are aggregated once per (state, father, mother); both
    groupings are then re-aggregated from that small cube.
    """
    cube = _by_state(published).groupBy("uf", "escolaridade_pai", "escolaridade_mae").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("media_geral").alias("_soma")
    )
    stacked = cube.select(
        "uf",
        "_n",
        "_soma",
        F.explode(
            F.array(
                F.struct(F.lit("pai").alias("parent"), F.col("escolaridade_pai").alias("code")),
                F.struct(F.lit("mae").alias("parent"), F.col("escolaridade_mae").alias("code")),
            )
        ).alias("_g"),
    ).select("uf", "_n", "_soma", "_g.parent", "_g.code")
    return (
        stacked.where(F.col("code").isNotNull())
        .groupBy("uf", "parent", "code")
        .agg(F.sum("_n").alias("candidatos"), F.sum("_soma").alias("_soma"))
        .select("uf", "parent", "code", "candidatos", (F.col("_soma") / F.col("candidatos")).alias("media_geral"))
    )


def score_histogram_by_state(published: DataFrame, width: int = 50) -> DataFrame:
    """Candidates per state and ``width``-point bin of the overall score."""
    return (
        _by_state(published)
        .groupBy("uf", score_bin("media_geral", width).alias("bin"))
        .agg(F.count(F.lit(1)).alias("candidatos"))
    )


def school_income_rollup(published: DataFrame) -> DataFrame:
    """Counts and means at three levels: state by school type, state, and nation.

    The raw rows are aggregated once per (state, school type), null state
    included; every row of that small table is then exploded into the levels
    it belongs to and summed, so the table is scanned once.
    """
    base = published.groupBy("uf", "tipo_escola").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("media_geral").alias("_soma")
    )
    known = F.col("uf").isNotNull()
    none = F.lit(None).cast("string")
    levels = F.array(
        F.when(known, F.struct(F.lit("uf_escola").alias("level"), F.col("uf").alias("uf"), F.col("tipo_escola").alias("tipo_escola"))),
        F.when(known, F.struct(F.lit("uf").alias("level"), F.col("uf").alias("uf"), none.alias("tipo_escola"))),
        F.struct(F.lit("total").alias("level"), none.alias("uf"), none.alias("tipo_escola")),
    )
    exploded = base.select("_n", "_soma", F.explode(levels).alias("_k")).where(F.col("_k").isNotNull())
    summed = exploded.groupBy("_k.level", "_k.uf", "_k.tipo_escola").agg(
        F.sum("_n").alias("candidatos"), F.sum("_soma").alias("_soma")
    )
    return summed.select(
        "level", "uf", "tipo_escola", "candidatos", (F.col("_soma") / F.col("candidatos")).alias("media_geral")
    )


def municipality_count_by_state(published: DataFrame) -> DataFrame:
    """Distinct municipality names (exact) and candidates per state."""
    return _by_state(published).groupBy("uf").agg(
        F.count_distinct("municipio").alias("municipios"), F.count(F.lit(1)).alias("candidatos")
    )


def share_above_threshold_by_state(published: DataFrame, threshold: float = 600.0) -> DataFrame:
    """Per state: candidates, those whose overall score reaches ``threshold``, and the share."""
    agg = _by_state(published).groupBy("uf").agg(
        F.count(F.lit(1)).alias("candidatos"),
        count_if(F.col("media_geral") >= F.lit(float(threshold)), "acima"),
    )
    return agg.withColumn("share", F.col("acima") / F.col("candidatos"))


def zero_essay_share_by_state(published: DataFrame) -> DataFrame:
    """Per state: candidates, those with an essay score of 0, and the share."""
    agg = _by_state(published).groupBy("uf").agg(
        F.count(F.lit(1)).alias("candidatos"),
        count_if(F.col("nota_redacao") == F.lit(0.0), "zero_essay"),
    )
    return agg.withColumn("share", F.col("zero_essay") / F.col("candidatos"))


def region_summary(published: DataFrame, states: DataFrame) -> DataFrame:
    """Candidates, mean and states present per region.

    Rows are aggregated per state first, so the join to the state list sees
    one row per state value and no hot key.
    """
    per_state = published.groupBy("uf").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("media_geral").alias("_soma")
    )
    joined = per_state.join(states.select("uf", "regiao"), on="uf", how="inner")
    return joined.groupBy("regiao").agg(
        F.sum("_n").alias("candidatos"),
        (F.sum("_soma") / F.sum("_n")).alias("media_geral"),
        F.count_distinct("uf").alias("estados"),
    )


def national_category_means(published: DataFrame) -> DataFrame:
    """National school, income and internet reports stacked in one result.

    The raw rows are aggregated once per (school, internet, income band); each
    row of that cube of at most a few hundred rows is exploded into the
    dimensions it counts in and summed, so the table is scanned once.
    """
    cube = published.groupBy("tipo_escola", "internet", "faixa_renda", "faixa_renda_ordem").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("media_geral").alias("_soma")
    )
    none = F.lit(None).cast("bigint")
    dimensions = F.array(
        F.when(
            F.col("tipo_escola").isin(PUBLIC, PRIVATE),
            F.struct(F.lit("tipo_escola").alias("dimension"), F.col("tipo_escola").alias("label"), none.alias("ordem")),
        ),
        F.when(
            F.col("internet").isin(HAS_INTERNET, NO_INTERNET),
            F.struct(F.lit("internet").alias("dimension"), F.col("internet").alias("label"), none.alias("ordem")),
        ),
        F.struct(
            F.lit("faixa_renda").alias("dimension"),
            F.col("faixa_renda").alias("label"),
            F.col("faixa_renda_ordem").alias("ordem"),
        ),
    )
    exploded = cube.select("_n", "_soma", F.explode(dimensions).alias("_d")).where(F.col("_d").isNotNull())
    summed = exploded.groupBy("_d.dimension", "_d.label", "_d.ordem").agg(
        F.sum("_n").alias("candidatos"), F.sum("_soma").alias("_soma")
    )
    return summed.select(
        "dimension", "label", "ordem", "candidatos", (F.col("_soma") / F.col("candidatos")).alias("media_geral")
    )


def published_mean_check(published: DataFrame) -> DataFrame:
    """One row: rows checked, rows whose stored mean disagrees with the scores,
    and rows whose income ordinal is not the position of their label."""
    recomputed = overall_mean(*CURATED_SCORES)
    ordinal = label_ordinal(F.col("faixa_renda"), INCOME_LABELS)
    return published.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        count_if(
            F.coalesce(F.abs(F.col("media_geral") - recomputed) > F.lit(1e-6), F.lit(True)),
            "rows_mismatched",
        ),
        count_if(~F.col("faixa_renda_ordem").eqNullSafe(ordinal), "rows_bad_order"),
    )
