"""Reports that compare states, years and versions of the curated store.

Each plan first counts rows by the few columns it compares; means, shares and
positions are formed from those counts, which stay small however many
candidates there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import CURATED_COLUMNS, HAS_INTERNET, NO_INTERNET, PRIVATE, PUBLIC
from ..operators.distribution import running_counts
from ..operators.ranking import rank_rows
from ..session import shared_dir

ANSWER_COLUMNS = ("faixa_renda", "tipo_escola", "internet", "escolaridade_pai", "escolaridade_mae")
EXPECTATION_COLUMNS = ("faixa_renda_ordem", "tipo_escola", "internet")
IDENTIFYING_COLUMNS = ("ano", "uf", "municipio", *ANSWER_COLUMNS)
CARD_SCORES = {
    "pct_cn": "nota_ciencias_natureza",
    "pct_ch": "nota_ciencias_humanas",
    "pct_lc": "nota_linguagens",
    "pct_mt": "nota_matematica",
    "pct_redacao": "nota_redacao",
    "pct_geral": "media_geral",
}


def adjusted_state_ranking(published: DataFrame, states: DataFrame) -> DataFrame:
    """States ranked by how far their mean lies above what their candidates' income,
    school type and home internet lead one to expect.

    The expectation of a profile is the mean of all candidates with it, in every state.
    """
    cells = published.groupBy("uf", *EXPECTATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("media_geral").alias("total")
    )
    profile = Window.partitionBy(*EXPECTATION_COLUMNS)
    expected = cells.withColumn("esperada", F.sum("total").over(profile) / F.sum("n").over(profile))
    by_state = (
        expected.join(states.select("uf"), "uf", "left_semi")
        .groupBy("uf")
        .agg(
            F.sum("n").alias("candidatos"),
            (F.sum("total") / F.sum("n")).alias("media_geral"),
            (F.sum(F.col("n") * F.col("esperada")) / F.sum("n")).alias("media_esperada"),
        )
        .withColumn("diferenca", F.col("media_geral") - F.col("media_esperada"))
    )
    return rank_rows(by_state, "diferenca", tie_breakers=["uf"]).select(
        "posicao", "uf", "candidatos", "media_geral", "media_esperada", "diferenca"
    )


def state_trend_by_year(history: DataFrame) -> DataFrame:
    """Candidates and mean overall score per year and state, with the change from the year before.

    A year without rows is not bridged: the change after it is null.
    """
    means = history.where(F.col("ano").isNotNull() & F.col("uf").isNotNull()).groupBy("ano", "uf").agg(
        F.count(F.lit(1)).alias("candidatos"), F.avg("media_geral").alias("media_geral")
    )
    years = Window.partitionBy("uf").orderBy("ano")
    follows = F.lag("ano").over(years) == F.col("ano") - 1
    return means.withColumn("variacao", F.when(follows, F.col("media_geral") - F.lag("media_geral").over(years)))


def answer_drift_by_year(history: DataFrame) -> DataFrame:
    """How far the answers to each question moved from one year to the next.

    ``distancia`` is half the summed difference of the answers' shares: 0 for equal
    shares, 1 for years without a common answer. New and vanished answers are listed,
    since they often mean a changed questionnaire code.
    """
    answers = F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in ANSWER_COLUMNS]))
    counts = (
        history.where(F.col("ano").isNotNull()).select("ano", answers.alias("a")).groupBy("ano", "a.coluna", "a.valor")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("ano", "coluna")))
    )
    # Every count is met twice: in its own year and as the past of the next one.
    none = F.lit(0).cast("bigint"), F.lit(0.0)

    def seen(year, now, past):
        return F.struct(year.alias("ano"), *[c.alias(n) for c, n in zip((*now, *past), ("now", "part", "past", "past_part"))])

    own = F.col("n"), F.col("share")
    sides = F.array(seen(F.col("ano"), own, none), seen(F.col("ano") + 1, none, own))
    both = counts.select("coluna", "valor", F.explode(sides).alias("s")).groupBy("s.ano", "coluna", "valor").agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("now", "part", "past", "past_part")]
    )
    compared = F.sum("past") > 0
    new = F.collect_list(F.when(F.col("past") == 0, F.col("valor")))
    gone = F.collect_list(F.when(F.col("now") == 0, F.col("valor")))
    return both.groupBy("ano", "coluna").agg(
        F.sum("now").alias("candidatos"),
        F.when(compared, F.sum(F.abs(F.col("part") - F.col("past_part"))) / 2).alias("distancia"),
        F.when(compared, F.array_sort(new)).alias("valores_novos"),
        F.when(compared, F.array_sort(gone)).alias("valores_ausentes"),
    ).where(F.col("candidatos") > 0)


def inequality_by_factor(published: DataFrame) -> DataFrame:
    """Share of the variation in overall scores that lies between the groups of each factor.

    Rows without an answer to a factor are left out of that factor only.
    """
    school = F.when(F.col("tipo_escola").isin(PUBLIC, PRIVATE), F.col("tipo_escola"))
    internet = F.when(F.col("internet").isin(HAS_INTERNET, NO_INTERNET), F.col("internet"))
    groups = {c: F.col(c) for c in ("uf", *ANSWER_COLUMNS)} | {"tipo_escola": school, "internet": internet}

    def member(name: str, first, second):
        return F.struct(F.lit(name).alias("fator"), first.alias("first"), second.alias("second"))

    factors = [member(name, group, F.lit("")) for name, group in groups.items()]
    factors.append(member("municipio", F.col("uf"), F.col("municipio")))
    moments = (
        published.select("media_geral", F.explode(F.array(*factors)).alias("f")).select("media_geral", "f.*")
        .where("first IS NOT NULL AND second IS NOT NULL").groupBy("fator", "first", "second")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("media_geral").alias("mean"),
            F.var_pop("media_geral").alias("var"),
            F.min("media_geral").alias("low"),
            F.max("media_geral").alias("high"),
        )
    )
    factor = Window.partitionBy("fator")
    overall = F.sum(F.col("n") * F.col("mean")).over(factor) / F.sum("n").over(factor)
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), F.lit(2)))
    within = F.sum(F.col("n") * F.col("var"))
    found = moments.withColumn("overall", overall).groupBy("fator").agg(
        F.count(F.lit(1)).alias("grupos"),
        F.sum("n").alias("candidatos"),
        F.when(F.min("low") < F.max("high"), between / (between + within)).alias("parcela"),
    )
    names = published.sparkSession.createDataFrame([(c,) for c in (*groups, "municipio")], "fator string")
    zero = F.lit(0).cast("bigint")
    return names.join(found, "fator", "left").select(
        "fator", F.coalesce("grupos", zero).alias("grupos"), F.coalesce("candidatos", zero).alias("candidatos"), "parcela"
    )


def reidentification_risk(published: DataFrame, k: int = 5) -> DataFrame:
    """Per state, candidates who share their descriptive columns with nobody, or with fewer than ``k`` rows."""
    profiles = published.groupBy(*IDENTIFYING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return profiles.groupBy("uf").agg(
        F.sum("n").alias("candidatos"),
        F.count(F.lit(1)).alias("perfis"),
        F.count_if(F.col("n") == 1).alias("unicos"),
        F.sum(F.when(F.col("n") < k, F.col("n")).otherwise(0)).alias("abaixo_k"),
    )


def overwrite_preview(current: DataFrame, new: DataFrame) -> DataFrame:
    """Per state, what a full overwrite of ``current`` by ``new`` would keep, and whether the state vanishes.

    Rows are compared by all their columns; repeated rows are matched one to one.
    """
    def side(rows: DataFrame, old: int) -> DataFrame:
        return rows.select(*CURATED_COLUMNS, F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    rows = side(current, 1).unionByName(side(new, 0)).groupBy(*CURATED_COLUMNS).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )

    def mean(count: str):
        return F.try_divide(F.sum(F.col(count) * F.col("media_geral")), F.sum(count))

    return rows.groupBy("uf").agg(
        F.sum("old").alias("linhas_atuais"),
        F.sum("new").alias("linhas_novas"),
        F.sum(F.least("old", "new")).alias("mantidas"),
        mean("old").alias("media_atual"),
        mean("new").alias("media_nova"),
        (F.sum("new") == 0).alias("desaparece"),
    )


def report_cards(candidates: DataFrame) -> DataFrame:
    """Per candidate, the percentage of candidates with a score at or below their own.

    ``candidates`` has one row per ``inscricao``. Scores are ranked as counts of
    distinct values, spread over all tasks, so a large state is never sorted in one.
    """
    candidates = candidates.select("inscricao", "uf", *CARD_SCORES.values())
    scores = [F.struct(F.lit(name).alias("card"), F.col("uf").alias("area"), F.col(c).alias("score")) for name, c in CARD_SCORES.items()]
    country = F.struct(F.lit("pct_geral_pais").alias("card"), F.lit("").alias("area"), F.col("media_geral").alias("score"))
    long = candidates.select("inscricao", "uf", "media_geral", F.explode(F.array(*scores, country)).alias("s"))
    long = long.select("inscricao", "uf", "media_geral", "s.*").where(F.col("area").isNotNull())
    ranks = running_counts(long, ["card", "area"], "score").select(
        "card", "area", "score", "_n", (100 * (F.col("_before") + F.col("_c")) / F.col("_n")).alias("pct")
    )
    # Moved before they are aggregated: a row of one card is much smaller than a row with room for all.
    ranked = long.join(ranks, ["card", "area", "score"]).select("inscricao", "uf", "media_geral", "card", "_n", "pct").repartition("inscricao")
    return ranked.groupBy("inscricao", "uf", "media_geral").agg(
        F.max(F.when(F.col("card") == "pct_geral", F.col("_n"))).alias("candidatos_uf"),
        *[F.max(F.when(F.col("card") == name, F.col("pct"))).alias(name) for name in (*CARD_SCORES, "pct_geral_pais")],
    )


def like_for_like_gaps(published: DataFrame) -> DataFrame:
    """Score gaps by school type and home internet in each state, as they are and between like candidates.

    Candidates are alike when they share state, income, parents' schooling and the other
    factor. ``diferenca_iguais`` averages the gap inside each group of alike candidates that
    has both sides, weighted by its candidates of the second side.
    """
    factors = {"tipo_escola": (PRIVATE, PUBLIC, "internet"), "internet": (HAS_INTERNET, NO_INTERNET, "tipo_escola")}
    family = ("faixa_renda", "escolaridade_pai", "escolaridade_mae")
    cells = published.where("uf IS NOT NULL").groupBy("uf", *family, *factors).agg(
        F.count(F.lit(1)).alias("n"), F.sum("media_geral").alias("total")
    )
    sides = F.array(*[
        F.struct(
            F.lit(name).alias("fator"), F.col(other).alias("other"),
            F.when(F.col(name) == first, 1).when(F.col(name) == second, 2).alias("side"),
        )
        for name, (first, second, other) in factors.items()
    ])

    def of(side: int, column: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    compared = cells.withColumn("s", F.explode(sides)).select("uf", *family, "n", "total", "s.*").where("side IS NOT NULL")
    alike = compared.groupBy("uf", "fator", "other", *family).agg(
        of(1, "n").alias("n1"), of(2, "n").alias("n2"), of(1, "total").alias("t1"), of(2, "total").alias("t2")
    )
    gap = F.try_divide("t1", "n1") - F.try_divide("t2", "n2")  # null where a side is empty
    weight = F.when(gap.isNotNull(), F.col("n2"))
    return alike.groupBy("uf", "fator").agg(
        F.sum(F.col("n1") + F.col("n2")).alias("candidatos"),
        (F.try_divide(F.sum("t1"), F.sum("n1")) - F.try_divide(F.sum("t2"), F.sum("n2"))).alias("diferenca"),
        F.try_divide(F.sum(gap * weight), F.sum(weight)).alias("diferenca_iguais"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("comparados"),
    )


def municipality_year_shifts(history: DataFrame, min_count: int = 50) -> DataFrame:
    """How each municipality's mean moved from one year to the next, against the rest of its state.

    ``z`` is the difference of both movements over its standard error. The rest's mean and
    variance follow from those of the state and the municipality, so no row is counted
    once per municipality. Only places and rests with ``min_count`` rows in both years count.
    """
    places = history.where("ano IS NOT NULL AND uf IS NOT NULL AND municipio IS NOT NULL").groupBy("ano", "uf", "municipio").agg(
        F.count(F.lit(1)).alias("n"), F.avg("media_geral").alias("mean"), F.var_pop("media_geral").alias("var")
    )
    state = Window.partitionBy("ano", "uf")
    n, mean = F.col("n"), F.col("mean")
    whole = places.withColumns({"state_n": F.sum("n").over(state), "state_mean": F.sum(n * mean).over(state) / F.sum("n").over(state)})
    spread = n * (F.col("var") + F.pow(mean - F.col("state_mean"), F.lit(2)))  # squared distances from the state's mean
    whole = whole.withColumns({"spread": spread, "rest_n": F.col("state_n") - n}).withColumn("rest_spread", F.sum("spread").over(state) - F.col("spread"))
    away = -n * (mean - F.col("state_mean")) / F.col("rest_n")  # the rest's mean less the state's
    rest_var = F.col("rest_spread") / F.col("rest_n") - away * away
    enough = whole.where((n >= min_count) & (F.col("rest_n") >= min_count)).select(
        "ano", "uf", "municipio", "n", "mean",
        (F.col("state_mean") + away).alias("rest"),
        # Sums of squares leave a trace of rounding where all scores are equal.
        (F.col("var") / (n - 1) + F.when(rest_var > 1e-9, rest_var).otherwise(0) / (F.col("rest_n") - 1)).alias("error"),
    )
    years = Window.partitionBy("uf", "municipio").orderBy("ano")
    before = {c: F.lag(c).over(years) for c in ("ano", "mean", "rest", "error")}
    moved = enough.withColumns({f"last_{c}": value for c, value in before.items()}).where("last_ano = ano - 1")
    return moved.select(
        "ano", "uf", "municipio", n.alias("candidatos"),
        (mean - F.col("last_mean")).alias("variacao"), (F.col("rest") - F.col("last_rest")).alias("variacao_resto"),
        F.try_divide(mean - F.col("last_mean") - F.col("rest") + F.col("last_rest"), F.sqrt(F.col("error") + F.col("last_error"))).alias("z"),
    )


PEER_BLOCK = 1_024  # municipalities that a task compares with as many others
TIE = 1e-9


def municipality_peers(published: DataFrame, k: int = 5, min_count: int = 50) -> DataFrame:
    """For each municipality the ``k`` others whose candidates answer most alike, with both means.

    The distance of two municipalities is, for each question, half the summed difference
    of the answers' shares, averaged over the questions. Municipalities are dealt into
    blocks, and tasks compare one block with another; each keeps its nearest places only.
    """
    named = published.where("uf IS NOT NULL AND municipio IS NOT NULL")
    answers = F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in ANSWER_COLUMNS]))
    counts = named.select("uf", "municipio", "media_geral", answers.alias("a")).groupBy("uf", "municipio", "a.coluna", "a.valor").agg(
        F.count(F.lit(1)).alias("n"), F.sum("media_geral").alias("total")
    )
    rows = F.sum("n") / len(ANSWER_COLUMNS)
    parts = F.collect_list(F.struct(F.to_json(F.struct("coluna", "valor")).alias("answer"), "n"))
    places = counts.groupBy("uf", "municipio").agg(rows.alias("rows"), (F.sum("total") / F.sum("n")).alias("media"), parts.alias("parts"))
    shared_dir(published.sparkSession)
    places = places.where(F.col("rows") >= min_count).checkpoint()
    blocks = max(1, -(-places.count() // PEER_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64("uf", "municipio"), F.lit(blocks)).cast("int")

    def nearest(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        known: dict[str, int] = {}

        def shares(side: pd.DataFrame) -> np.ndarray:
            cells = [(at, known.setdefault(part["answer"], len(known)), part["n"] / rows) for at, (rows, parts) in enumerate(zip(side["rows"], side["parts"])) for part in parts]
            table = np.zeros((len(side), len(known)))
            for at, answer, share in cells:
                table[at, answer] = share
            return table

        left, right = shares(ours), shares(theirs)
        left = np.pad(left, ((0, 0), (0, right.shape[1] - left.shape[1])))
        names = list(zip(theirs["uf"], theirs["municipio"], theirs["media"]))
        found = []
        for own, row in zip(zip(ours["uf"], ours["municipio"], ours["media"]), left):
            distance = np.abs(right - row).sum(axis=1) / (2 * len(ANSWER_COLUMNS))
            distance[[name[:2] == own[:2] for name in names]] = np.inf
            limit = np.partition(distance, min(k, len(distance)) - 1)[min(k, len(distance)) - 1] + TIE
            found += [(*own, *names[at], distance[at]) for at in np.flatnonzero((distance <= limit) & np.isfinite(distance))]
        return pd.DataFrame(found, columns=["uf", "municipio", "media_geral", "uf_par", "municipio_par", "media_par", "distancia"])

    theirs = places.toDF(*places.columns)  # names of its own, so that both sides can meet
    pairs = places.withColumn("ours", block).withColumn("theirs", every).groupBy("ours", "theirs").cogroup(
        theirs.withColumn("theirs", block).withColumn("ours", every).groupBy("ours", "theirs")
    ).applyInPandas(nearest, "uf string, municipio string, media_geral double, uf_par string, municipio_par string, media_par double, distancia double")
    # Distances that differ by rounding only are ties: a new step begins where the next one is clearly larger.
    own = Window.partitionBy("uf", "municipio")
    step = F.coalesce(F.col("distancia") - F.lag("distancia").over(own.orderBy("distancia")) >= TIE, F.lit(False)).cast("int")
    steps = pairs.withColumn("step", step).withColumn("step", F.sum("step").over(own.orderBy("distancia")))
    place = F.row_number().over(own.orderBy("step", "uf_par", "municipio_par")).cast("bigint")
    return steps.withColumn("posicao", place).where(F.col("posicao") <= k).select(
        "uf", "municipio", "posicao", "uf_par", "municipio_par", "distancia", "media_geral", "media_par"
    )
