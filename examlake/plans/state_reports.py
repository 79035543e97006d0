"""Reports about one selected state and its place in the nation.

Each report reads the curated store. A state's reports filter on ``uf`` alone,
which prunes the store to one partition; the national comparison reads two
columns of every partition. Each is a pruned scan, a partial aggregate, one
small shuffle and a final aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CURATED_COLUMNS, DEFAULT_STATE, HAS_INTERNET, NO_INTERNET, PRIVATE, PUBLIC
from ..functions.scores import flag_selected, mean_difference
from ..operators.grouping import filter_in_list, filter_min_support, grouped_mean
from ..operators.ranking import rank_rows, ranked_total, sort_by, top_k
from ..sources.published import partition_scan


def state_partition_rows(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """Every curated row of one state, all 15 columns unchanged."""
    return partition_scan(published, uf).select(*CURATED_COLUMNS)


def state_summary(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """One row: candidates and mean overall, essay and mathematics scores.

    A state with no rows gives a count of 0 and null means.
    """
    return partition_scan(published, uf).agg(
        F.count(F.lit(1)).alias("candidatos"),
        F.avg("media_geral").alias("media_geral"),
        F.avg("nota_redacao").alias("media_redacao"),
        F.avg("nota_matematica").alias("media_matematica"),
    )


def school_report(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """Mean overall score of public versus private school candidates."""
    rows = filter_in_list(partition_scan(published, uf), "tipo_escola", (PUBLIC, PRIVATE))
    return sort_by(grouped_mean(rows, ["tipo_escola"]), "tipo_escola")


def income_report(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """Mean overall score per income band, bands in order, non-answers last."""
    grouped = grouped_mean(partition_scan(published, uf), ["faixa_renda", "faixa_renda_ordem"])
    return sort_by(grouped, "faixa_renda_ordem", "faixa_renda")


def internet_report(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """Mean overall score with and without home internet."""
    rows = filter_in_list(partition_scan(published, uf), "internet", (HAS_INTERNET, NO_INTERNET))
    return sort_by(grouped_mean(rows, ["internet"]), "internet")


def municipality_means_in_state(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """Candidates and mean overall score per municipality name of one state."""
    rows = partition_scan(published, uf)
    return grouped_mean(rows, ["municipio"], count_name="candidatos")


def top_municipalities(
    published: DataFrame, uf: str = DEFAULT_STATE, k: int = 10, min_count: int = 50
) -> DataFrame:
    """The ``k`` municipalities with the best mean among those with ``min_count`` rows.

    Means are compared unrounded; ties go to the lower name in byte order.
    """
    eligible = filter_min_support(municipality_means_in_state(published, uf), "candidatos", min_count)
    return top_k(eligible, "media_geral", k, tie_breakers=["municipio"]).select(
        "municipio", "media_geral", "candidatos"
    )


def state_vs_national(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """One row: national mean, the state's mean and their difference.

    The national mean weighs every candidate equally and includes the state
    and rows with a null or unlisted state. Both means come from one pass.
    """
    both = published.agg(
        F.avg("media_geral").alias("media_nacional"),
        F.avg(F.when(F.col("uf") == F.lit(uf), F.col("media_geral"))).alias("media_uf"),
    )
    return both.select(
        "media_nacional", "media_uf", mean_difference("media_uf", "media_nacional").alias("diferenca")
    )


def mean_by_state(published: DataFrame) -> DataFrame:
    """Candidates and mean overall score per non-null state (exact codes)."""
    return grouped_mean(published.select("uf", "media_geral"), ["uf"], count_name="candidatos")


def state_ranking(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """Every state ranked by mean overall score, highest first, the selected one tagged.

    Positions are 1 to N with ties broken by state code. The ranking sorts one
    row per state, after the aggregation.
    """
    means = mean_by_state(published).select("uf", "media_geral")
    ranked = rank_rows(means, "media_geral", tie_breakers=["uf"])
    return ranked.select(
        "posicao", "uf", "media_geral", flag_selected("uf", uf).alias("destaque")
    ).orderBy("posicao")


def state_position(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """The selected state's position and the number of ranked states; no row if absent."""
    means = mean_by_state(published).select("uf", "media_geral")
    ranked = ranked_total(rank_rows(means, "media_geral", tie_breakers=["uf"]), name="total_estados")
    return ranked.where(F.col("uf") == F.lit(uf)).select("uf", "posicao", "total_estados")


def list_states(published: DataFrame) -> DataFrame:
    """Distinct non-null state codes, in byte order."""
    return published.select("uf").where(F.col("uf").isNotNull()).distinct().orderBy("uf")


def state_sheet(published: DataFrame, uf: str = DEFAULT_STATE) -> DataFrame:
    """All reports of one state in one table: ``report``, ``item``, ``ordem``, ``candidatos``, ``valor``."""
    nothing = F.lit(None).cast("bigint")

    def lines(report: str, rows: DataFrame, item, value: str = "media_geral", place=nothing, count=nothing) -> DataFrame:
        return rows.select(
            F.lit(report).alias("report"), item.alias("item"), place.cast("bigint").alias("ordem"),
            count.cast("bigint").alias("candidatos"), F.col(value).alias("valor"),
        )

    def figures(report: str, row: DataFrame, names, count=nothing) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("item"), F.col(n).alias("valor")) for n in names]))
        long = row.select(count.alias("n"), pairs.alias("p")).select("n", "p.*")
        return lines(report, long, F.col("item"), "valor", count=F.col("n"))

    best = rank_rows(top_municipalities(published, uf), "media_geral", tie_breakers=["municipio"])
    parts = [
        figures("summary", state_summary(published, uf), ("media_geral", "media_redacao", "media_matematica"), F.col("candidatos")),
        lines("school", school_report(published, uf), F.col("tipo_escola")),
        lines("income", income_report(published, uf), F.col("faixa_renda"), place=F.col("faixa_renda_ordem")),
        lines("internet", internet_report(published, uf), F.col("internet")),
        lines("municipalities", best, F.col("municipio"), place=F.col("posicao"), count=F.col("candidatos")),
        figures("national", state_vs_national(published, uf), ("media_nacional", "media_uf", "diferenca")),
        lines("ranking", state_ranking(published, uf), F.col("uf"), place=F.col("posicao")),
    ]
    return reduce(DataFrame.unionByName, parts)
