"""One state's full report set in a single result.

The selected state's figures (summary, school, income, internet, top
municipalities) come from one aggregation with grouping sets over the
state's partition; the national figures (comparison, ranking, position) come
from one aggregation per state over two columns of every partition. Each
aggregate's rows are turned into report rows by a single ``explode``, with no
per-section filter, so each table is scanned once.

The result is long-form: ``section``, ``item`` (a label, state or
municipality), ``ordem`` (an order or position where one applies),
``metric`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import DEFAULT_STATE, HAS_INTERNET, NO_INTERNET, PRIVATE, PUBLIC
from ..sources.published import partition_scan

_KEYS = ("tipo_escola", "faixa_renda", "faixa_renda_ordem", "internet", "municipio")
_SETS = (["tipo_escola"], ["faixa_renda", "faixa_renda_ordem"], ["internet"], ["municipio"], [])
_ROW = "struct<section:string,item:string,ordem:bigint,metric:string,value:double>"


def _entry(section: str, item: Column, ordem: Column, metric: str, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        ordem.cast("bigint").alias("ordem"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
    )


def _when(condition: Column, entries: list[Column]) -> list[Column]:
    return [F.when(condition, e) for e in entries]


def _level(*kept: str) -> Column:
    """True on rows of the grouping set that keeps exactly ``kept``."""
    mask = (1 << len(_KEYS)) - 1
    for key in kept:
        mask &= ~(1 << (len(_KEYS) - 1 - _KEYS.index(key)))
    return F.col("_g") == F.lit(mask)


def _rows(df: DataFrame, entries: list[Column]) -> DataFrame:
    exploded = df.select(F.explode(F.array(*entries)).alias("_r")).where(F.col("_r").isNotNull())
    return exploded.select("_r.*")


def state_dashboard(published: DataFrame, uf: str = DEFAULT_STATE, k: int = 10, min_count: int = 50) -> DataFrame:
    """Every report of the selected state, stacked in long form."""
    none = F.lit(None)
    cube = partition_scan(published, uf).groupingSets([list(s) for s in _SETS], *_KEYS).agg(
        F.grouping_id(*_KEYS).alias("_g"),
        F.count(F.lit(1)).alias("candidatos"),
        F.avg("media_geral").alias("media_geral"),
        F.avg("nota_redacao").alias("media_redacao"),
        F.avg("nota_matematica").alias("media_matematica"),
    )
    eligible = _level("municipio") & F.col("municipio").isNotNull() & (F.col("candidatos") >= F.lit(min_count))
    # Municipalities are ranked among the grouping set's own rows (one row per
    # municipality of the state); other grouping sets sit in other window partitions.
    ranked = cube.withColumn(
        "_pos",
        F.row_number().over(
            Window.partitionBy("_g", eligible.alias("_eligible")).orderBy(
                F.col("media_geral").desc(), F.col("municipio").asc()
            )
        ),
    )
    top = eligible & (F.col("_pos") <= F.lit(k))
    state_entries = (
        _when(_level(), [_entry("summary", none, none, m, F.col(m)) for m in ("candidatos", "media_geral", "media_redacao", "media_matematica")])
        + _when(
            _level("tipo_escola") & F.col("tipo_escola").isin(PUBLIC, PRIVATE),
            [_entry("school", F.col("tipo_escola"), none, "media_geral", F.col("media_geral"))],
        )
        + _when(
            _level("faixa_renda", "faixa_renda_ordem"),
            [_entry("income", F.col("faixa_renda"), F.col("faixa_renda_ordem"), "media_geral", F.col("media_geral"))],
        )
        + _when(
            _level("internet") & F.col("internet").isin(HAS_INTERNET, NO_INTERNET),
            [_entry("internet", F.col("internet"), none, "media_geral", F.col("media_geral"))],
        )
        + _when(
            top,
            [
                _entry("top_municipalities", F.col("municipio"), F.col("_pos"), "media_geral", F.col("media_geral")),
                _entry("top_municipalities", F.col("municipio"), F.col("_pos"), "candidatos", F.col("candidatos")),
            ],
        )
    )
    state_rows = _rows(ranked, state_entries)

    per_state = published.select("uf", "media_geral").groupBy("uf").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("media_geral").alias("_s")
    )
    nation = Window.partitionBy()
    national = per_state.select(
        "uf",
        F.col("uf").isNotNull().alias("_ranked"),
        (F.col("_s") / F.col("_n")).alias("media_uf"),
        (F.sum("_s").over(nation) / F.sum("_n").over(nation)).alias("media_nacional"),
    )
    ranked_states = national.withColumn(
        "posicao",
        F.row_number().over(Window.partitionBy("_ranked").orderBy(F.col("media_uf").desc(), F.col("uf").asc())),
    ).withColumn("total_estados", F.count(F.lit(1)).over(Window.partitionBy("_ranked")))
    selected = F.col("_ranked") & (F.col("uf") == F.lit(uf))
    national_entries = (
        _when(
            F.col("_ranked"),
            [
                _entry("ranking", F.col("uf"), F.col("posicao"), "media_geral", F.col("media_uf")),
                _entry("ranking", F.col("uf"), F.col("posicao"), "selecionado", selected.cast("double")),
            ],
        )
        + _when(
            selected,
            [
                _entry("national", F.col("uf"), none, "media_nacional", F.col("media_nacional")),
                _entry("national", F.col("uf"), none, "media_uf", F.col("media_uf")),
                _entry("national", F.col("uf"), none, "diferenca", F.col("media_uf") - F.col("media_nacional")),
                _entry("position", F.col("uf"), F.col("posicao"), "posicao", F.col("posicao")),
                _entry("position", F.col("uf"), F.col("posicao"), "total_estados", F.col("total_estados")),
            ],
        )
    )
    return state_rows.unionByName(_rows(ranked_states, national_entries))
