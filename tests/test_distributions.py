"""Order statistics under skew, and approximate results within their bounds."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from examlake.jobs import distributions
from examlake.operators.distribution import gini, nearest_rank_quantiles, running_counts
from examlake.operators.sketches import heavy_groups

from .compare import duckdb_result


def _brute_quantile(values, p):
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)), 1) - 1]


def _brute_gini(values):
    n, total = len(values), sum(values)
    if total == 0:
        return None
    return sum(abs(a - b) for a in values for b in values) / (2 * n * n * (total / n))


def _skewed(spark):
    rng = random.Random(7)
    rows = [("HOT", float(rng.randint(0, 40))) for _ in range(3000)]  # one group with most rows
    rows += [("B", float(rng.randint(0, 9))) for _ in range(200)]
    rows += [("C", 5.0)] * 7 + [("Z", 0.0)] * 3 + [("D", 1.0)]
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(5)


def test_running_counts_split_a_hot_group(spark):
    rows, df = _skewed(spark)
    ranked = running_counts(df, ["g"], "v", partitions=16)
    hot_parts = ranked.where("g = 'HOT'").select("_p").distinct().count()
    got = {(r.g, r.v): (r._c, r._before, r._n) for r in ranked.collect()}
    for (g, v), (c, before, n) in got.items():
        group = [x for k, x in rows if k == g]
        assert c == sum(1 for x in group if x == v)
        assert before == sum(1 for x in group if x < v)
        assert n == len(group)
    assert hot_parts >= 4  # the hot group's values are ranked by several tasks


def test_quantiles_and_gini_match_brute_force(spark):
    rows, df = _skewed(spark)
    q = {r.g: r for r in nearest_rank_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], "n").collect()}
    g = {r.g: r.gini for r in gini(df, ["g"], "v").collect()}
    for key in {k for k, _ in rows}:
        values = [x for k, x in rows if k == key]
        assert q[key].n == len(values)
        assert (q[key].a, q[key].b, q[key].c) == tuple(_brute_quantile(values, p) for p in (0.25, 0.5, 0.75))
        expected = _brute_gini(values)
        assert (g[key] is None) if expected is None else math.isclose(g[key], expected, rel_tol=1e-9)


def test_heavy_groups_threshold(spark):
    rows = [("SP", "Hot")] * 60 + [("SP", "Mid")] * 25 + [("SE", "Low")] * 9 + [(None, "Hot")] * 6
    df = spark.createDataFrame(rows, "uf string, municipio string")
    got = {(r.uf, r.municipio): r.candidatos_aprox for r in heavy_groups(df, ["uf", "municipio"], 0.1).collect()}
    assert got == {("SP", "Hot"): 60, ("SP", "Mid"): 25}


def test_approx_quartiles_within_rank_error(spark, mid_dir):
    got = distributions.approx_quartiles_by_state(spark, mid_dir).collect()
    values = duckdb_result(mid_dir, "SELECT uf, media_geral FROM exam_published WHERE uf IS NOT NULL")
    by_state = values.groupby("uf")["media_geral"].apply(list).to_dict()
    for row in got:
        data = by_state[row.uf]
        n = len(data)
        assert row.candidatos == n
        assert row.p25 <= row.p50 <= row.p75
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in data
            assert sum(1 for x in data if x < v) <= (p + 0.01) * n
            assert sum(1 for x in data if x <= v) >= (p - 0.01) * n


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = {r.uf: r for r in distributions.approx_distinct_municipalities(spark, mid_dir).collect()}
    exact = duckdb_result(
        mid_dir,
        "SELECT uf, count(DISTINCT municipio) AS m, count(*) AS n FROM exam_published WHERE uf IS NOT NULL GROUP BY uf",
    )
    for _, r in exact.iterrows():
        assert got[r.uf].candidatos == r.n
        assert abs(got[r.uf].municipios_aprox - r.m) <= 0.05 * r.m


def test_heavy_municipalities_bounds(spark, mid_dir):
    got = {(r.uf, r.municipio): r.candidatos_aprox for r in distributions.approx_heavy_municipalities(spark, mid_dir).collect()}
    exact = duckdb_result(
        mid_dir,
        "SELECT uf, municipio, count(*) AS c, (SELECT count(*) FROM exam_published) AS n "
        "FROM exam_published WHERE uf IS NOT NULL AND municipio IS NOT NULL GROUP BY uf, municipio",
    )
    for _, r in exact.iterrows():
        key = (r.uf, r.municipio)
        if r.c >= 0.01 * r.n:
            assert key in got and abs(got[key] - r.c) <= 0.001 * r.n
        if r.c < 0.005 * r.n:
            assert key not in got


def test_stratified_sample_rate_and_repeatability(spark, mid_dir):
    first = distributions.stratified_sample_by_state(spark, mid_dir, fraction=0.1, seed=3)
    again = distributions.stratified_sample_by_state(spark, mid_dir, fraction=0.1, seed=3)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    sizes = duckdb_result(mid_dir, "SELECT uf, count(*) AS n FROM exam_published WHERE uf IS NOT NULL GROUP BY uf")
    sampled = {r.uf: r["count"] for r in first.groupBy("uf").count().collect()}
    for _, r in sizes.iterrows():
        k = sampled.get(r.uf, 0)
        assert abs(k - r.n * 0.1) <= 4 * math.sqrt(r.n * 0.1 * 0.9) + 1
