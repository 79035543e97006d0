"""Summaries for profiling very large tables: distinct counts, heavy groups
and Bernoulli samples, each computed without gathering a group in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approximate_distinct(
    df: DataFrame, groups, column: str, name: str, relative_error: float = 0.01, count_name: str | None = None
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per group.

    Each task keeps one fixed-size register array per group, merged after the
    shuffle; ``relative_error`` is the sketch's standard error.
    """
    aggs = [F.approx_count_distinct(F.col(column), rsd=relative_error).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*groups).agg(*aggs)


def heavy_groups(df: DataFrame, keys, share: float, name: str = "candidatos_aprox") -> DataFrame:
    """Groups of ``keys`` (all non-null) holding at least ``share`` of all rows.

    Group counts are partial-aggregated in every task, so a hot group costs
    one row per task. The table total enters the filter as a scalar
    subquery, a count that reads no column data, so no step gathers the
    groups in one task.
    """
    keys = list(keys)
    total = df.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys])).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(name)
    )
    return counts.where(F.col(name) >= F.lit(float(share)) * total)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of ``seed`` and the ``identity`` columns, so the same
    seed gives the same rows on any cluster and with any split size; every
    group is sampled at the same rate, so a state with n rows yields about n * f.
    """
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) * F.lit(2.0**-53)
    return df.where(ticket < F.lit(float(fraction)))
