"""What the text operators share: row identity and word hashing.

A document is identified by its id and its text together. Ids may repeat or be
null; rows that repeat both id and text are one document and share its fate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of a word after lower-casing A-Z: digits, a-z and everything that is
# not ASCII. All other bytes separate words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[65:91] = True
IS_WORD[128:] = True

# Odd multiplier of the polynomial hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0..count-1 modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, 4096, 2 * len(known) if known is not None else 0)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over the whole word (splitmix)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def prefix_hash(values: np.ndarray, base: int = BASE) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i values."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), dtype=np.uint64, out=out[1:])
    return out


def slice_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, inverse: int = INVERSE) -> np.ndarray:
    """Hash of each slice [start, end), whatever its position."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    back = powers(inverse, int(starts.max()) + 1)
    return mix((prefix[ends] - prefix[starts]) * back[starts])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of UTF-8 ``data`` start and end."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every lower-cased word."""
    return slice_hash(prefix_hash(LOWER[data].astype(np.uint64) + np.uint64(1)), starts, ends)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : k + count]
    return mix(total)


def as_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; null is empty."""
    return np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)


def text_key(text: str | Column = "text") -> Column:
    """A hash that tells apart different texts filed under the same id."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` (null: empty) of every row."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), text.alias("text"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle, as the session sets them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
