"""Nearest vectors and hard negatives against plain loops over all pairs."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from examlake.llm import hard_negatives, vector_search, vectors
from tests.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, rank int, place int"


def table(spark, rows):
    """Rows with extra columns that the operators use as names of their own."""
    return spark.createDataFrame([(*row, "extra", 7, 9) for row in rows], SCHEMA).repartition(3)


def clustered(seed=4, count=900, width=12):
    """Vectors around a few centres, with ties, copies, large values and rows that take no part."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + 0.4 * chance.normal(size=width)).tolist(), i % 3) for i in range(count)]
    rows += [(count + i, rows[50][1], i % 3) for i in range(400)]  # copies of a query
    rows += [(2000, None, 1), (2001, [1.0] * width, None), (None, [1.0] * width, 1), (2050, [float("nan")] * width, 1)]
    rows += [(2002, [None] + [1.0] * (width - 1), 1), (2003, [float("inf")] * width, 1), (2100, [], 1), (2150, [2.0, -1.0], 2)]
    return rows + [(2200, [1e5] * width, 2), (2201, [-1e5] * width, 0)]


def whole(rows):
    fit = [(i, v, label) for i, v, label in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    return [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in fit]


def score(one, other):
    return sum(a * b for a, b in zip(one, other))


def best(anchor, rows, k):
    return sorted(((score(anchor[1], v), i) for i, v, _ in rows if i != anchor[0]), key=lambda hit: (-hit[0], hit[1]))[:k]


def test_nearest_vectors_of_odd_rows(spark):
    rows = clustered()
    found = vector_search.nearest(table(spark, rows), F.col("vec_id") % 50 == 0, 5).collect()
    expected = {(q[0], rank, i, s) for q in whole(rows) if q[0] % 50 == 0 for rank, (s, i) in enumerate(best(q, whole(rows), 5), 1)}
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_nearest_vectors_match_sql(spark, small_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'")
    assert_same_rows(vector_search.nearest_vectors(spark, small_dir), connection.execute(vector_search.NEAREST_VECTORS_SQL).df())


def test_hard_negatives_of_odd_rows(spark):
    rows = clustered()
    found = hard_negatives.hard_negatives(table(spark, rows), F.col("vec_id") % 50 == 0).collect()
    known, expected = [row for row in whole(rows) if row[2] is not None], set()
    for anchor in (row for row in known if row[0] % 50 == 0):
        others = best(anchor, [row for row in known if row[2] != anchor[2]], None)
        for positive_score, positive in best(anchor, [row for row in known if row[2] == anchor[2]], 5):
            window = [hit for hit in others if 50 * positive_score <= 100 * hit[0] <= 95 * positive_score]
            expected |= {(anchor[0], positive, rank, i, positive_score, s) for rank, (s, i) in enumerate(window[:3], 1)}
    assert len(found) == len(expected) > 100 and {tuple(row) for row in found} == expected


def test_searches_of_few_rows(spark):
    for rows in ([], [(0, None, 1)], [(0, [1.0], 1)]):
        assert vector_search.nearest(table(spark, rows), F.lit(True)).count() == 0
        assert hard_negatives.hard_negatives(table(spark, rows), F.lit(True)).count() == 0
    twice = table(spark, [(1, [1.0], 1), (1, [1.0], 1), (2, [0.5], 1)])
    hits = {tuple(row) for row in vector_search.nearest(twice, F.lit(True)).collect()}
    assert hits == {(1, 1, 2, 32768), (2, 1, 1, 32768), (2, 2, 1, 32768)}


def test_values_beyond_the_range_are_refused(spark):
    with pytest.raises(Exception, match="does not fit 32 bits"):
        vectors.whole_vectors(table(spark, [(1, [1e30], 1)])).count()


def test_curve_steps_to_neighbours():
    """Cells that follow each other on the curve differ by one step of one component."""
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 2), axis=-1).reshape(-1, 2)
    order = np.argsort(hard_negatives.hilbert_places(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_ranges_of_scores():
    ranges = vectors.score_ranges(np.array([[2, -3]]), np.array([[-1, 0]]), np.array([[4, 5]]))
    assert [r.item() for r in ranges] == [-17, 8]


def test_blocks_are_skipped():
    """Rows in the order of the curve let most blocks of clear clusters go unread."""
    chance = np.random.default_rng(1)
    centres = 5 * chance.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.05 * chance.normal(size=16)).tolist(), 1) for i in range(20_000)]
    matrix = np.array([np.floor(256 * np.array(v)) for _, v, _ in rows])
    ordered = matrix[np.argsort(hard_negatives.curve_places(matrix), kind="stable")].astype(np.int64)
    starts = np.arange(0, len(ordered), vectors.BLOCK)
    low, high = np.minimum.reduceat(ordered, starts), np.maximum.reduceat(ordered, starts)
    _, most = vectors.score_ranges(ordered[:1], low, high)
    kth = np.sort(vectors.products(ordered[:1], ordered)[0])[-5]
    assert (most >= kth).mean() < 0.2
