"""Ranks and top-k lists over aggregated groups.

These operators run after an aggregation, on one row per group. A global rank
orders every group in one task, so it is meant for a result with one row per
state or per test subject, whose size does not grow with the data. Per-group
top-k ranks within each partition key after the aggregation, so a hot key
holds one row per sub-group, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_breakers, descending: bool) -> list[Column]:
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    return [first, *[F.col(t).asc() for t in tie_breakers]]


def rank_rows(
    df: DataFrame,
    measure: str,
    tie_breakers=(),
    partition_by=(),
    descending: bool = True,
    name: str = "posicao",
) -> DataFrame:
    """1-based position by ``measure``; ties get consecutive distinct positions.

    Ties are broken by ``tie_breakers`` ascending, so positions are exactly
    1 to N within each partition.
    """
    window = Window.partitionBy(*partition_by).orderBy(*_order(measure, tie_breakers, descending))
    return df.withColumn(name, F.row_number().over(window).cast("bigint"))


def ranked_total(df: DataFrame, partition_by=(), name: str = "total") -> DataFrame:
    """Adds the number of ranked rows in the partition (the N of "p of N")."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*partition_by)).cast("bigint"))


def top_k(df: DataFrame, measure: str, k: int, tie_breakers=(), descending: bool = True) -> DataFrame:
    """The ``k`` first rows by ``measure`` (planned as a bounded top-k, no full sort)."""
    return df.orderBy(*_order(measure, tie_breakers, descending)).limit(k)


def top_k_per_group(
    df: DataFrame,
    partition_by,
    measure: str,
    k: int,
    tie_breakers=(),
    descending: bool = True,
    name: str = "posicao",
) -> DataFrame:
    """Rows at positions 1 to ``k`` within each partition, with their position."""
    ranked = rank_rows(df, measure, tie_breakers, partition_by, descending, name)
    return ranked.where(F.col(name) <= F.lit(k))


def sort_by(df: DataFrame, *columns, descending: bool = False) -> DataFrame:
    """Rows ordered by ``columns`` (ascending unless ``descending``)."""
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in columns]
    return df.orderBy(*cols)
