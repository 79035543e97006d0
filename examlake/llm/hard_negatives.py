"""Hard negatives: rows of another label that score almost as high as a positive.

The candidates lie in Parquet files in the order of a Hilbert curve, so that rows of
one block resemble each other, and every block has a zone map: the lowest and highest
value of each component. An anchor's positives are its best rows of the same label.
Each positive opens a window of scores for its negatives. Interval arithmetic on the
zone map gives the least and greatest score any row of a block can have; a block is
read only for anchors with a window that meets this range and still lacks better
negatives. No negative is lost, however few blocks can be left out.

Rows without an id, label or vector, and vectors with a null or non-finite component,
take no part. Rows that repeat an anchor's id, label and vector ask once; a row with
the anchor's own id is never its positive. Ties go to the smaller id. An anchor without
positives, and a positive without negatives, give no row; nor does an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.vectors import NONE, Best, Segment, products, score_ranges, search, unpacked, whole_vectors, write_segments
from examlake.session import work_dir

CURVE_COMPONENTS, CURVE_BITS = 21, 3  # 63 bits: a place on the curve is a long
HITS = "anchor_id long, slot int, vec_id long, score long"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each cell of a grid with 2^``bits`` cells a side."""
    axes = list(cells.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrors of each level
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[i] = axes[i] ^ swapped
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flips) >> bit & 1)
    return place


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Place along the curve of each vector's direction, by its first components."""
    wide = vectors.astype(np.float64)
    spread = np.sqrt((wide**2).mean(axis=1, keepdims=True))
    cells = 1.5 * wide[:, :CURVE_COMPONENTS] / np.where(spread == 0, 1, spread) + 2 ** (CURVE_BITS - 1)
    return hilbert_places(np.clip(np.floor(cells), 0, 2**CURVE_BITS - 1), CURVE_BITS)


def windowed_hits(anchors: DataFrame, segments: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Per anchor and window, its ``k`` best rows of the same or of another label with a
    score from ``floors[slot]`` to ``ceilings[slot]``."""

    def find(pack: pd.DataFrame, segments: Iterator[Segment]) -> pd.DataFrame:
        slots = max(map(len, pack["floors"]), default=0)
        floors, ceilings = np.full((len(pack), slots), -NONE), np.full((len(pack), slots), NONE)
        for at, (low, high) in enumerate(zip(pack["floors"], pack["ceilings"])):
            floors[at, : len(low)], ceilings[at, : len(high)] = low, high
        ids, labels, vectors = pack["vec_id"].to_numpy(), pack["label"].to_numpy(), unpacked(pack["vector"])
        best = Best(floors.size, k)
        for segment in segments if len(pack) else ():
            least, most = score_ranges(vectors, segment.low, segment.high)

            def meets(block: slice | int) -> np.ndarray:
                needed = np.maximum(floors, best.worst.reshape(floors.shape))
                return ((most[:, block, None] >= needed[:, None]) & (least[:, block, None] <= ceilings[:, None])).any(axis=2)

            wanted = np.flatnonzero(np.concatenate([meets(slice(at, at + 16)).any(axis=0) for at in range(0, most.shape[1], 16)]))
            for block, (row_ids, row_labels, rows) in segment.read(wanted.tolist()).items():
                asking = np.flatnonzero(meets(slice(block, block + 1)))
                scores = products(vectors[asking], rows)
                allowed = (row_labels == labels[asking, None]) == same_label
                allowed &= row_ids != ids[asking, None]
                needed = np.maximum(floors, best.worst.reshape(floors.shape))[asking]
                allowed &= (scores >= needed.min(axis=1, initial=-NONE)[:, None]) & (scores <= ceilings[asking].max(axis=1, initial=NONE)[:, None])
                anchor, row = np.nonzero(allowed)
                found = scores[anchor, row].astype(np.int64)
                for slot in range(slots):
                    inside = (found >= needed[anchor, slot]) & (found <= ceilings[asking[anchor], slot])
                    best.add(asking[anchor[inside]] * slots + slot, found[inside], row_ids[row[inside]])
        window, vec_id, score = best.rows()
        return pd.DataFrame({"anchor_id": ids[window // max(1, slots)], "slot": window % max(1, slots), "vec_id": vec_id, "score": score})

    hits = search(anchors, segments, find, HITS)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each row of ``rows`` (``vec_id``, ``label``, ``embedding``) that ``is_anchor``
    picks and each of its best ``positives``, the best ``negatives`` that score between
    the two shares ``percent`` of the positive's score."""

    @F.pandas_udf("long")
    def curve_place(vectors: pd.Series) -> pd.Series:
        return pd.Series(curve_places(unpacked(vectors)))

    folder = work_dir(rows.sparkSession, "negative-blocks")
    candidates = whole_vectors(rows).filter("label IS NOT NULL").withColumn("place", curve_place("vector"))
    ordered = candidates.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")
    segments = write_segments(ordered, folder)

    anchors = whole_vectors(rows.filter(is_anchor)).filter("label IS NOT NULL").dropDuplicates(["vec_id", "label", "vector"])
    everything = anchors.withColumns({"floors": F.array(F.lit(NONE)), "ceilings": F.array(F.lit(-NONE))})
    chosen = stored(windowed_hits(everything, segments, positives, same_label=True), f"{folder}/positives")

    score, (low, high) = F.col("score"), percent
    windows = chosen.select(
        "anchor_id",
        F.struct(
            (F.col("rank") - 1).alias("slot"),
            (-F.expr(f"(-{low} * score - pmod(-{low} * score, 100)) div 100")).alias("floor"),
            F.expr(f"({high} * score - pmod({high} * score, 100)) div 100").alias("ceiling"),
        ).alias("window"),
    ).groupBy("anchor_id").agg(F.sort_array(F.collect_list("window")).alias("windows"))
    asking = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.col("windows.floor").alias("floors"), F.col("windows.ceiling").alias("ceilings")
    )
    found = windowed_hits(asking, segments, negatives, same_label=False)
    pairs = chosen.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    return found.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

