"""Grouped counts and means.

Every aggregate here is algebraic (count, sum, mean), so Spark computes it in
two phases: a partial aggregate inside each scan task, one shuffle of at most
one row per group and task, then the final merge. A hot group, such as a
state or municipality holding a third of all rows, therefore never lands in
one task as raw rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_null_keys(df: DataFrame, keys) -> DataFrame:
    """Rows whose grouping keys are all non-null (as grouped reports need)."""
    keys = list(keys)
    if not keys:
        return df
    return df.where(reduce(and_, [_col(k).isNotNull() for k in keys]))


def filter_in_list(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    return df.where(F.col(column).isin(*list(values)))


def count_rows(df: DataFrame, name: str = "candidatos") -> DataFrame:
    """One row: the number of rows (0 for no rows)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def mean_of(column: str, name: str | None = None) -> Column:
    """Arithmetic mean of a column, unrounded."""
    return F.avg(F.col(column)).alias(name or column)


def grouped_mean(
    df: DataFrame,
    keys,
    value: str = "media_geral",
    name: str | None = None,
    count_name: str | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Mean of ``value`` per group, with the group size when ``count_name`` is set."""
    keys = list(keys)
    source = non_null_keys(df, keys) if drop_null_keys else df
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(F.avg(F.col(value)).alias(name or value))
    return source.groupBy(*keys).agg(*aggs)


def filter_min_support(df: DataFrame, count_column: str = "candidatos", min_count: int = 50) -> DataFrame:
    """Groups with at least ``min_count`` rows (a HAVING clause)."""
    return df.where(F.col(count_column) >= F.lit(min_count))


def alias_columns(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename result columns to display names, keeping their order."""
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])


def count_if(condition: Column, name: str) -> Column:
    """Number of rows where ``condition`` is true (null counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False))).alias(name)
