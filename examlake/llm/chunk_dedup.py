"""Exact duplicates found by comparing chunk recipes.

Every text is stripped of white space and cut where its own content says so: a
rolling hash of the last bytes marks the cuts, so equal passages give equal
chunks wherever they stand. A chunk is known by its digest. Each distinct chunk
goes once from a task to the chunk store, which compares the bytes of all chunks
filed under a digest; an identifier is used only after that check. A document is
then its recipe, the ordered list of its identifiers, and documents are equal
when their recipes are. Only recipes are grouped and joined, never long texts.

Texts are equal when they agree after deleting blanks and the characters
U+0009 to U+000D. Null counts as empty, and empty texts equal each other. Of
equal texts the one with the most characters stays, then the smallest id (a null
id comes last). Rows that repeat the chosen id with an equal text and length all
stay. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.rows import mix
from examlake.session import work_dir
from examlake.sources.tables import read_table

WHITE_SPACE = b" \t\n\v\f\r"
CUT_BITS = 11  # one cut in 2^11 positions
SMALLEST, LARGEST = 512, 16_384  # bytes of a chunk; the last one may be smaller
REMEMBERED = 200_000  # digests of chunks that a task has already sent to the store

GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
RECIPE = "text_sha256 string, recipe binary, chunks array<struct<id: binary, bytes: binary>>"


class DifferentChunks(RuntimeError):
    """Two different chunks have the same digest."""


def cut_points(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``data``."""
    rolled = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for step in (1, 2, 4, 8, 16):  # afterwards each value covers the last 32 bytes
        rolled[step:] += rolled[:-step] << np.uint32(step)
    ends, last = [], 0
    for at in np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1:
        while at - last > LARGEST:
            last += LARGEST
            ends.append(last)
        if at - last >= SMALLEST:
            last = int(at)
            ends.append(last)
    while len(data) - last > LARGEST:
        last += LARGEST
        ends.append(last)
    return [*ends, len(data)] if last < len(data) else ends


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Per row its recipe, the SHA-256 of its stripped text, and the chunks that its task meets for the first time."""
    sent: set[bytes] = set()  # each task has its own copy

    @F.pandas_udf(RECIPE)
    def cut(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = text.encode("utf-8", "replace").translate(None, WHITE_SPACE)
            recipe, new, start = [], [], 0
            for end in cut_points(data):
                chunk = data[start:end]
                start = end
                digest = hashlib.sha256(chunk).digest()[:16]
                recipe.append(digest)
                if digest not in sent:
                    sent.add(digest)
                    new.append({"id": digest, "bytes": chunk})
            rows.append((hashlib.sha256(data).hexdigest(), b"".join(recipe), new))
            if len(sent) > REMEMBERED:
                sent.clear()
        return pd.DataFrame(rows, columns=["text_sha256", "recipe", "chunks"])

    text = F.coalesce("text", F.lit(""))
    cut_rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n_chars"), cut(text).alias("cut"))
    return cut_rows.select("doc_id", "n_chars", "cut.*")


def verify_chunks(recipes: DataFrame) -> None:
    """Fail if a digest stands for different chunks; equal ones meet before they are sent."""
    chunks = recipes.select(F.explode("chunks").alias("chunk")).select("chunk.*")
    store = chunks.groupBy("id").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most"))
    wrong = store.filter(F.col("least") != F.col("most")).select(F.hex("id")).first()
    if wrong:
        raise DifferentChunks(wrong[0])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (the row of its group that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the stripped text."""
    folder = work_dir(docs.sparkSession, "exact-duplicates")
    recipes = stored(chunk_recipes(docs), f"{folder}/recipes")
    verify_chunks(recipes)
    rows = recipes.select("doc_id", "n_chars", "text_sha256", F.sha2("recipe", 256).alias("recipe_key"))
    first = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("doc_id")))
    # Only repeated recipes are joined. Spark knows the size of the stored groups, so it can
    # send them to the rows, or else split the rows of a large group over several tasks.
    groups = rows.groupBy("recipe_key").agg(first.alias("first"), F.count("*").alias("group_size")).filter("group_size > 1")
    placed = rows.join(stored(groups, f"{folder}/groups"), "recipe_key", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return placed.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | (F.col("doc_id").eqNullSafe(keep_id) & (F.col("n_chars") == -F.col("first.order")))).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all rows of ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


# The same groups from the stripped texts themselves.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH stripped AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), ranked AS (
    SELECT doc_id, sha256(body) AS text_sha256,
           count(*) OVER (PARTITION BY body) AS group_size,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id
    FROM stripped
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""
