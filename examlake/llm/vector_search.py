"""Exact nearest vectors by inner product, block at a time.

Every component is a pair of terms, one for its positive and one for its negative
part. Consecutive rows form blocks; a block keeps the greatest weight of each term.
For a query, the sum of these maxima times its own weights is at least what any row
of the block can score. Each query visits the blocks in descending order of that
bound, scores their rows from the stored vectors, and stops when the bound falls
below its k-th best score. No hit is lost, however few blocks can be left out.

Rows without an id or vector, and vectors with a null or non-finite component, take
no part. Rows that repeat a query's id and vector ask once, and no row with the
query's own id is a hit. Other repeated rows are hits of their own, so an id can come
twice. Ties go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.vectors import Best, Segment, products, score_ranges, search, unpacked, whole_vectors, write_segments
from examlake.session import work_dir
from examlake.sources.tables import read_table

HITS = "query_id long, vec_id long, score long"


def search_segment(ids: np.ndarray, queries: np.ndarray, best: Best, segment: Segment) -> None:
    """Bring ``best`` up to date with the rows of one file."""
    _, bounds = score_ranges(queries, segment.low, segment.high)
    order = np.argsort(-bounds, axis=1, kind="stable")
    bounds = np.take_along_axis(bounds, order, axis=1)
    blocks, at, step = {}, 0, 1
    while at < order.shape[1]:
        asking, place = np.nonzero(bounds[:, at : at + step] >= best.worst[:, None])
        if not len(asking):
            return
        wanted = order[asking, at + place]
        by_block = np.argsort(wanted, kind="stable")
        numbers, first = np.unique(wanted[by_block], return_index=True)
        blocks |= segment.read([int(number) for number in numbers if number not in blocks])
        for number, rows in zip(numbers, np.split(asking[by_block], first[1:])):
            row_ids, _, vectors = blocks[int(number)]
            scores = products(queries[rows], vectors)
            query, row = np.nonzero((scores >= best.worst[rows, None]) & (row_ids != ids[rows, None]))
            best.add(rows[query], scores[query, row].astype(np.int64), row_ids[row])
        at, step = at + step, 2 * step


def nearest(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each row of ``rows`` (``vec_id``, ``embedding``) that ``is_query`` picks, its
    ``k`` best other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""

    def find(pack: pd.DataFrame, segments: Iterator[Segment]) -> pd.DataFrame:
        ids, queries, best = pack["vec_id"].to_numpy(), unpacked(pack["vector"]), Best(len(pack), k)
        if len(pack):
            for segment in segments:
                search_segment(ids, queries, best, segment)
        query, vec_id, score = best.rows()
        return pd.DataFrame({"query_id": ids[query], "vec_id": vec_id, "score": score})

    segments = write_segments(whole_vectors(rows), work_dir(rows.sparkSession, "vector-blocks"))
    queries = whole_vectors(rows.filter(is_query)).dropDuplicates(["vec_id", "vector"])
    hits = search(queries.select("vec_id", "vector"), segments, find, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other rows of every fiftieth row of ``embeddings``."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


# The same hits from all pairs of a query and a row.
NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.vector, r.vector)::BIGINT AS score
    FROM whole q, whole r
    WHERE q.vec_id % 50 = 0 AND q.vec_id <> r.vec_id
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
