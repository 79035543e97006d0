"""What the searches over embeddings share: whole-number vectors in blocks on disk.

Components are scaled and rounded down, so inner products are exact integers and
ties are real ties. Rows lie in Parquet files whose row groups are the blocks of a
search; beside each file another one keeps the lowest and highest value of every
component per block. Queries and files are dealt out as a grid of tasks, so that no
task holds more than ``PACK`` queries and one file, however many rows there are.

Rows without an id or vector, and vectors with a null or non-finite component, take
no part. A shorter vector counts as if filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.files import new_name, open_input, open_output, stored

SCALE = 256
BLOCK = 256  # rows
FILE_ROWS = 131_072
PACK = 4_096  # queries of a task
RUN = 32  # files that one task searches at most, one after the other
NONE = -(2**63) + 1  # below every score

WHOLE = "vec_id long, label long, vector binary"
SEGMENTS = "path string, number long"


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors of a list column, and which of its rows are fit for a search."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max(initial=1))))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    with np.errstate(over="ignore"):
        matrix = np.floor(SCALE * matrix)
    fit = np.isfinite(matrix).all(axis=1)
    matrix[~fit] = 0
    if np.abs(matrix).max(initial=0) >= 2**31:
        raise ValueError(f"a component times {SCALE} does not fit 32 bits")
    return matrix.astype("<i4"), fit & column.is_valid().to_numpy(zero_copy_only=False)


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` (null if absent) and scaled ``vector`` of the rows that take part."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, fit = whole_numbers(batch.column(2))
            packed = pa.array([row.tobytes() for row in matrix[fit]], pa.binary())
            chosen = pa.array(fit)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(chosen), batch.column(1).filter(chosen), packed], ["vec_id", "label", "vector"])

    label = F.col("label") if "label" in rows.columns else F.lit(None)
    known = rows.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull())
    return known.select(F.col("vec_id").cast("long"), label.cast("long"), F.col(vector).cast("array<double>")).mapInArrow(scale, WHOLE)


def unpacked(vectors: pd.Series) -> np.ndarray:
    """The rows of a column of packed vectors, shorter ones filled up with zeros."""
    rows = [np.frombuffer(row, "<i4") for row in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=1)), dtype="<i4")
    for at, row in enumerate(rows):
        out[at, : len(row)] = row
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, in the fastest number type that holds them."""
    width = min(left.shape[1], right.shape[1])
    most = width * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else object
    return left[:, :width].astype(kind) @ right[:, :width].astype(kind).T


def score_ranges(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that any vector within each block's ranges can have."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


class Best:
    """The best ``k`` hits of each query so far; higher scores first, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NONE, dtype=np.int64)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    @property
    def worst(self) -> np.ndarray:
        """The score that a new hit must reach."""
        return self.scores[:, -1]

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        worst = self.worst[queries]
        better = (scores > worst) | ((scores == worst) & (ids < self.ids[queries, -1]))
        if not better.any():
            return
        queries, scores, ids = queries[better], scores[better], ids[better]
        touched = np.unique(queries)
        queries = np.concatenate([np.repeat(touched, self.k), queries])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, queries))
        queries = queries[order]
        starts = np.searchsorted(queries, queries)
        rank = np.arange(len(queries)) - starts
        kept = rank < self.k
        self.scores[queries[kept], rank[kept]] = scores[order][kept]
        self.ids[queries[kept], rank[kept]] = ids[order][kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of every hit."""
        queries, ranks = np.nonzero(self.scores != NONE)
        return queries, self.ids[queries, ranks], self.scores[queries, ranks]


def _packed(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix, dtype="<i4")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * data.shape[1]), len(data), [None, pa.py_buffer(data.tobytes())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    width = column.type.byte_width
    parts = [np.frombuffer(part.buffers()[1], "<i4", len(part) * width // 4, part.offset * width) for part in column.chunks]
    return np.concatenate(parts).reshape(-1, width // 4)


def _write(path: str, table: pa.Table, rows: int) -> None:
    with open_output(path) as target:
        pq.write_table(table, target, row_group_size=rows, compression="none", use_dictionary=False, write_statistics=False)


class Segment:
    """One file of blocks, read block by block."""

    def __init__(self, path: str):
        with open_input(f"{path}.ranges") as source:
            ranges = pq.read_table(source)
        self.low, self.high = _matrix(ranges["low"]), _matrix(ranges["high"])
        self.file = pq.ParquetFile(open_input(path))

    def read(self, blocks: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, labels and vectors of each of ``blocks``."""
        if not blocks:
            return {}
        table = self.file.read_row_groups(blocks)
        ids, labels, vectors = table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"])
        ends = np.cumsum([self.file.metadata.row_group(block).num_rows for block in blocks])
        return {block: (ids[a:b], labels[a:b], vectors[a:b]) for block, a, b in zip(blocks, [0, *ends], ends)}

    def close(self) -> None:
        self.file.close()


def write_segments(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` (as ``whole_vectors`` returns them) in their order, as files of
    blocks under ``folder``; returns the list of files."""

    def save(batch: pd.DataFrame) -> str:
        matrix, path = unpacked(batch["vector"]), new_name(folder, "vectors", ".parquet")
        starts = np.arange(0, len(matrix), BLOCK)
        labels = pa.array(batch["label"].fillna(NONE).astype("int64"))
        _write(path, pa.table({"vec_id": pa.array(batch["vec_id"]), "label": labels, "vector": _packed(matrix)}), BLOCK)
        ranges = {"low": np.minimum.reduceat(matrix, starts), "high": np.maximum.reduceat(matrix, starts)}
        _write(f"{path}.ranges", pa.table({name: _packed(values) for name, values in ranges.items()}), FILE_ROWS)
        return path

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, paths = [], []
        for batch in batches:
            if waiting and sum(map(len, waiting)) + len(batch) > FILE_ROWS:
                paths.append(save(pd.concat(waiting)))
                waiting = []
            if len(batch):
                waiting.append(batch)
        if waiting:
            paths.append(save(pd.concat(waiting)))
        if paths:
            yield pd.DataFrame({"path": paths, "number": TaskContext.get().partitionId() + np.arange(len(paths))})

    return stored(rows.mapInPandas(write, SEGMENTS), f"{folder}/segments")


def search(queries: DataFrame, segments: DataFrame, find: Callable[[pd.DataFrame, Iterator[Segment]], pd.DataFrame], schema: str) -> DataFrame:
    """``find`` applied to every pack of ``queries`` and every run of files; its rows are best hits within a run."""
    spark = queries.sparkSession
    n_queries, n_files = queries.count(), segments.count()
    packs = max(1, -(-n_queries // PACK))
    runs = min(max(1, n_files), max(-(-2 * spark.sparkContext.defaultParallelism // packs), -(-n_files // RUN)))

    def task(pack: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
        def opened() -> Iterator[Segment]:
            for path in files["path"]:
                segment = Segment(path)
                yield segment
                segment.close()

        return find(pack, opened())

    dealt = queries.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int"))
    dealt = dealt.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    files = segments.select("path", F.pmod("number", F.lit(runs)).cast("int").alias("run"))
    files = files.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    # A set number of partitions, as the few bytes of a pack say nothing about its work.
    dealt, files = (side.repartition(packs * runs, "pack", "run") for side in (dealt, files))
    return dealt.groupBy("pack", "run").cogroup(files.groupBy("pack", "run")).applyInPandas(task, schema)
