"""Exact order statistics per group: running counts, nearest-rank quantiles, Gini.

Order statistics need each value's rank within its group. Sorting a group in
one task breaks when one group (a state, an income band) holds a third of all
rows, so ranks are computed without ever putting a whole group in one task:

1. rows are reduced to distinct (group, value) pairs with their multiplicity,
   a partial aggregate that collapses repeated values inside each scan task;
2. the pairs are range-partitioned on (group, value), so a hot group is split
   over many partitions by value, and the result is checkpointed so that
   partition numbers stay fixed;
3. a small table of per-partition, per-group totals gives each partition's
   offset within its group (one row per partition and group, so at most the
   number of partitions plus the number of groups);
4. each pair's running count is its partition offset plus the running count
   inside its own partition, a window over one partition's slice of a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def _cols(names) -> list[Column]:
    return [F.col(n) for n in names]


def value_counts(df: DataFrame, groups, value: str) -> DataFrame:
    """Distinct (groups, value) with ``_c`` = number of rows holding them."""
    return df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))


def running_counts(df: DataFrame, groups, value: str, partitions: int | None = None) -> DataFrame:
    """Distinct (groups, value) pairs with their count and rank position.

    Columns: the groups, ``value``, ``_c`` (rows with this value), ``_before``
    (rows of the group with a smaller value), ``_n`` (rows of the group) and
    ``_p`` (the range partition that ranked the pair). Null values are left out.
    """
    groups = list(groups)
    spark = df.sparkSession
    shared_dir(spark)
    counts = value_counts(df.where(F.col(value).isNotNull()), groups, value)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        counts.repartitionByRange(n_parts, *_cols(groups), F.col(value))
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_p", *groups).agg(F.sum("_c").alias("_part_total"))
    group_order = Window.partitionBy(*groups).orderBy("_p")
    offsets = per_part.select(
        "_p",
        *groups,
        (F.sum("_part_total").over(group_order) - F.col("_part_total")).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy(*groups)).alias("_n"),
    )
    inside = Window.partitionBy("_p", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_local", F.coalesce(F.sum("_c").over(inside), F.lit(0).cast("bigint")))
    joined = local.join(offsets, ["_p", *groups], "inner")
    return joined.select(
        *groups, value, "_c", (F.col("_offset") + F.col("_local")).alias("_before"), "_n", "_p"
    )


def nearest_rank_quantiles(
    df: DataFrame, groups, value: str, probabilities, names, count_name: str | None = None
) -> DataFrame:
    """Per group, the value at 1-based position ceil(p * n) of the sorted values.

    One row per group with the quantiles named by ``names`` and, with
    ``count_name``, the group's row count. Each quantile is a value of the
    data; no interpolation.
    """
    groups = list(groups)
    ranked = running_counts(df, groups, value)
    picks = []
    for p, name in zip(probabilities, names):
        target = F.greatest(F.ceil(F.lit(float(p)) * F.col("_n")), F.lit(1))
        covers = (F.col("_before") < target) & (F.col("_before") + F.col("_c") >= target)
        picks.append(F.max(F.when(covers, F.col(value))).alias(name))
    aggs = ([F.max("_n").alias(count_name)] if count_name else []) + picks
    return ranked.groupBy(*groups).agg(*aggs)


def gini(df: DataFrame, groups, value: str, name: str = "gini", count_name: str | None = None) -> DataFrame:
    """Gini coefficient of ``value`` per group: mean absolute difference over
    all ordered pairs divided by twice the mean; null when the mean is 0.

    With values sorted ascending, the sum of |x_i - x_j| over all pairs is
    2 * sum_i x_(i) * (2i - n - 1); a run of c equal values after b smaller
    ones contributes x * c * (2b + c - n) to the inner sum.
    """
    groups = list(groups)
    ranked = running_counts(df, groups, value)
    term = F.col(value) * F.col("_c") * (F.lit(2.0) * F.col("_before") + F.col("_c") - F.col("_n"))
    agg = ranked.groupBy(*groups).agg(
        F.max("_n").alias("_n"),
        F.sum(term).alias("_pairs_half"),
        F.sum(F.col(value) * F.col("_c")).alias("_total"),
    )
    coefficient = F.when(F.col("_total") != F.lit(0.0), F.col("_pairs_half") / (F.col("_n") * F.col("_total")))
    cols = [*groups] + ([F.col("_n").alias(count_name)] if count_name else []) + [coefficient.alias(name)]
    return agg.select(*cols)


def pearson(df: DataFrame, groups, x: str, y: str, name: str = "correlacao", count_name: str = "n") -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group (population form).

    Null when a group has fewer than two rows or either variable is constant.
    The coefficient is formed from the covariance and variances only where
    both variances are positive, so a constant group never divides by zero.
    """
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    valid = (F.col(count_name) >= F.lit(2)) & (F.col("_vx") > F.lit(0.0)) & (F.col("_vy") > F.lit(0.0))
    r = F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return agg.select(*groups, count_name, F.when(valid, r).alias(name))


def approximate_quantiles(
    df: DataFrame, groups, value: str, probabilities, names, rank_error: float = 0.001, count_name: str | None = None
) -> DataFrame:
    """Per group, quantiles within ``rank_error`` (relative rank) using a mergeable sketch.

    Each task keeps a small summary per group and the summaries are merged
    after the shuffle, so memory does not grow with the group's size.
    """
    accuracy = max(1, math.ceil(1.0 / rank_error))
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probabilities], accuracy).alias("_q")
    aggs = ([F.count(F.lit(1)).alias(count_name)] if count_name else []) + [sketch]
    agg = df.groupBy(*groups).agg(*aggs)
    return agg.select(
        *groups,
        *([count_name] if count_name else []),
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    )
