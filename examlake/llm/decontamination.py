"""Finds passages of benchmark items in documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowered.
Every run of 13 consecutive words of an item is a window; an item with fewer
words is one window. Tasks get the hashes of all windows, scan the windows of
each document against them, and compare the words of every hit with the item's
own. A document is contaminated when at least a twentieth of its words lie
inside such windows.

The hashes are sent out in blocks of at most ``BLOCK_WINDOWS`` windows, one
scan of the documents a block, so their size is bounded however many benchmark
items there are.

Null and empty texts have no words, hit nothing and are never contaminated.
Items without words have no window. An item without an id marks words as hit but
is not listed. Repeated items and ids count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.files import stored
from examlake.llm.rows import LOWER, as_bytes, ngram_hashes, word_bounds, word_hashes
from examlake.session import work_dir
from examlake.sources.tables import read_table

WINDOW = 13
BLOCK_WINDOWS = 1_000_000
FILTER_BITS = 22  # size of the table that rules out most windows at once


@dataclass
class Windows:
    """Benchmark windows by size and hash, with their words and items."""

    by_size: dict[int, dict[int, list[tuple[bytes, str | None]]]] = field(default_factory=dict)
    filters: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: list) -> Windows:
        found = cls()
        for row in rows:
            group = found.by_size.setdefault(row["size"], {})
            group.setdefault(row["hash"] & (2**64 - 1), []).append((bytes(row["words"]), row["item_id"]))
        found.filters = {size: found._filter(group) for size, group in found.by_size.items()}
        return found

    @staticmethod
    def _filter(group: dict) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, dtype=bool)
        table[np.array(list(group), dtype=np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        return table

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which of them are hit, and the items that hit them."""
        data = as_bytes(text)
        starts, ends = word_bounds(data)
        hit, items = np.zeros(len(starts), dtype=bool), set()
        if not len(starts) or not self.by_size:
            return len(starts), hit, items
        words, lowered = word_hashes(data, starts, ends), None
        for size, group in self.by_size.items():
            hashes = ngram_hashes(words, size)
            for at in np.flatnonzero(self.filters[size][hashes >> np.uint64(64 - FILTER_BITS)]):
                candidates = group.get(int(hashes[at]))
                if candidates is None:
                    continue
                lowered = LOWER[data].tobytes() if lowered is None else lowered
                own = b" ".join(lowered[a:b] for a, b in zip(starts[at : at + size], ends[at : at + size]))
                for expected, item_id in candidates:
                    if own == expected:
                        hit[at : at + size] = True
                        if item_id is not None:
                            items.add(item_id)
        return len(starts), hit, items


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id`` (as text), ``size``, ``hash`` and ``words`` of every distinct window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                data = as_bytes(text)
                starts, ends = word_bounds(data)
                size = min(window, len(starts))
                if not size:
                    continue
                lowered = LOWER[data].tobytes()
                words = [lowered[a:b] for a, b in zip(starts, ends)]
                for at, value in enumerate(ngram_hashes(word_hashes(data, starts, ends), size).view(np.int64)):
                    rows.append((item_id, size, int(value), b" ".join(words[at : at + size])))
            yield pd.DataFrame(rows, columns=["item_id", "size", "hash", "words"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    return items.mapInPandas(cut, "item_id string, size int, hash long, words binary").distinct()


def mark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with the columns ``n_words``, ``hit_spans`` (first word and the one
    after the last of each hit run) and ``item_ids`` in a struct ``contamination``."""
    spark = docs.sparkSession
    windows = stored(item_windows(benchmark, window), work_dir(spark, "benchmark-windows"))
    blocks = max(1, -(-windows.count() // block_windows))
    kind = T.StructType([
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
    ])
    marked = docs.withColumn("contamination", F.lit(None).cast(kind))
    for block in range(blocks):
        own = windows.filter(F.pmod("hash", F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(own)
        known: list[Windows] = []

        @F.pandas_udf(kind)
        def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
            if not known:
                known.append(Windows.of(shared.value))
            out = []
            for text, spans, ids in zip(texts, earlier["hit_spans"], earlier["item_ids"]):
                n_words, hit, items = known[0].scan(text)
                for first, last in spans if spans is not None else ():
                    hit[first:last] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
                out.append((n_words, edges.reshape(-1, 2).tolist(), sorted(items.union(ids if ids is not None else ()))))
            return pd.DataFrame(out, columns=["n_words", "hit_spans", "item_ids"])

        marked = marked.withColumn("contamination", scan("text", "contamination"))
        if block + 1 < blocks:  # one block of windows in memory at a time
            marked = marked.checkpoint()
    return marked


def n_hit(spans: str = "contamination.hit_spans"):
    """Words inside the hit runs."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])


def is_contaminated():
    """True where at least one word and a twentieth of all words are hit."""
    return (n_hit() > 0) & (n_hit() * 20 >= F.col("contamination.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; the others keep their text as it is."""
    columns = [F.col(f"`{name}`").alias(name) for name in docs.columns]
    source = docs.select(F.struct(*columns).alias("row"), F.col("text"))
    return mark_hits(source, benchmark).filter(~is_contaminated()).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the hit passages cut out of their text, from the first
    character of a run's first word to the last character of its last word."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, runs in zip(texts, spans):
            if len(runs):
                data = as_bytes(text)
                starts, ends = word_bounds(data)
                edges = [0, *(x for a, b in runs for x in (starts[a], ends[b - 1])), len(data)]
                text = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    columns = [F.col(f"`{name}`").alias(name) for name in docs.columns]
    marked = mark_hits(docs.select(F.struct(*columns).alias("row"), F.col("text")), benchmark)
    return marked.select(F.col("row").withField("text", cut("text", "contamination.hit_spans")).alias("row")).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: its words, those inside benchmark passages, the
    items found (count and SHA-256 of their sorted ids) and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        n_hit().alias("n_hit"),
        F.size("contamination.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
