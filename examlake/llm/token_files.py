"""Token-id files: one concatenated id array per shard, with compact boundaries.

A shard holds the token ids of many documents back to back. Where each document
ends is a rising sequence, kept in Elias-Fano form: the low bits of every value
packed side by side, the high bits as a unary bit vector, and a sampled select
structure that finds the i-th boundary without decoding the others. That takes
about two bits a document more than the low bits, instead of a table of 64-bit
offsets. The document ids are kept the same way.

Shard layout: ids (little-endian, 16 or 32 bits), both sequences, a JSON footer,
its length (4 bytes) and the mark ``TOK1``.

Rows are written in rising order of document id; null ids come first, and rows
that share an id are ordered by a hash of their text. Null and empty texts hold
only the end id. An empty table gives no shard and an empty result.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.files import new_name, one_task_each, open_input, open_output, read_range, stored
from examlake.llm.rows import keyed_texts, prefix_hash, shuffle_partitions, slice_hash
from examlake.session import work_dir
from examlake.sources.tables import read_table

MARK = b"TOK1"
SAMPLE = 256  # ones between two entries of the select structure
CACHED_PIECES = 800_000  # pieces whose ids a task remembers at once
JOINED_BYTES = 1_000_000  # text whose pieces are looked up together
READ_IDS = 4_000_000  # ids read from a shard at once

MANIFEST = "part int, path string, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class EliasFano:
    """A rising sequence of non-negative integers in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.concatenate([np.packbits(((part[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)) for part in np.split(values, range(8192, count, 8192))])
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        return cls(count, low_bits, low.tobytes(), np.packbits(high).tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]

    def _low(self, i: int) -> int:
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8])
        bits = bits[first % 8 : first % 8 + self.low_bits]
        return sum(int(bit) << k for k, bit in enumerate(bits))

    def select(self, i: int) -> int:
        """Value number ``i``, read from a few bytes around it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        bits = np.unpackbits(self.high[byte : byte + 1])
        bits[: at % 8] = 0
        while (ones := int(bits.sum())) <= left:
            left -= ones
            byte += 1
            bits = np.unpackbits(self.high[byte : byte + 1])
        position = byte * 8 + int(np.flatnonzero(bits)[left])
        return ((position - i) << self.low_bits) | self._low(i)

    def decode(self) -> np.ndarray:
        """All values."""
        if not self.count:
            return np.zeros(0, dtype=np.uint64)
        high = np.flatnonzero(np.unpackbits(self.high))[: self.count] - np.arange(self.count)
        values = high.astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self.low)[: self.count * self.low_bits].reshape(self.count, self.low_bits)
            for k in range(self.low_bits):
                values |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return values


class ShardWriter:
    """Appends documents to one shard file."""

    def __init__(self, path: str, dtype: str):
        self.path, self.dtype = path, dtype
        self.out = open_output(path)
        self.ends: list[int] = []
        self.doc_ids: list[int] = []
        self.n_null = self.total = 0

    def append(self, doc_id: int | None, ids: bytes) -> None:
        """``ids``: the document's ids as little-endian integers of the shard's type."""
        self.out.write(ids)
        self.total += len(ids) // np.dtype(self.dtype).itemsize
        self.ends.append(self.total)
        if doc_id is None:
            self.n_null += 1
        else:
            self.doc_ids.append(doc_id)

    def close(self) -> None:
        first = self.doc_ids[0] if self.doc_ids else 0
        offsets = np.array([x - first for x in self.doc_ids], dtype=np.uint64)
        footer = {"dtype": self.dtype, "n_null": self.n_null, "first_id": first}
        at = self.total * np.dtype(self.dtype).itemsize
        for name, sequence in (("ends", EliasFano.encode(np.array(self.ends, np.uint64))), ("doc_ids", EliasFano.encode(offsets))):
            spans = []
            for part in sequence.parts():
                self.out.write(part)
                spans.append([at, len(part)])
                at += len(part)
            footer[name] = {"count": sequence.count, "low_bits": sequence.low_bits, "spans": spans}
        tail = json.dumps(footer).encode()
        self.out.write(tail + len(tail).to_bytes(4, "little") + MARK)
        self.out.close()


class ShardReader:
    """Reads documents of one shard file by their position."""

    def __init__(self, path: str):
        self.file = open_input(path)
        size = self.file.size()
        length, mark = np.frombuffer(read_range(self.file, size - 8, 4), "<u4")[0], read_range(self.file, size - 4, 4)
        if mark != MARK:
            raise ValueError(f"{path} is not a token file")
        footer = json.loads(read_range(self.file, size - 8 - int(length), int(length)))
        self.dtype = np.dtype(footer["dtype"])
        self.n_null, self.first_id = footer["n_null"], footer["first_id"]
        self.ends, self.ids = (
            EliasFano(part["count"], part["low_bits"], *(read_range(self.file, *span) for span in part["spans"]))
            for part in (footer["ends"], footer["doc_ids"])
        )

    def __len__(self) -> int:
        return self.ends.count

    def bounds(self, i: int) -> tuple[int, int]:
        """First id of document ``i`` and the one after its last."""
        return self.ends.select(i - 1) if i else 0, self.ends.select(i)

    def tokens(self, start: int, end: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(read_range(self.file, start * width, (end - start) * width), self.dtype)

    def doc_ids(self) -> list[int | None]:
        return [None] * self.n_null + [self.first_id + int(x) for x in self.ids.decode()]


# Bytes that start a character which is surely visible. Some characters that start with
# C2, E1, E2 or E3 are white space, so nothing is decided by these.
VISIBLE = np.zeros(256, dtype=bool)
VISIBLE[33:127] = VISIBLE[0xC3:0xE1] = VISIBLE[0xE4:0xF5] = True
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
LETTER_LEAD = np.zeros(256, dtype=bool)  # two-byte characters that are letters, but for the signs of multiplication and division
LETTER_LEAD[[0xC3, 0xC4, 0xC5, 0xD0, 0xD1]] = True
SAFE_BLANK = re.compile(rb" (?=[!-~])")
WORD = re.compile(rb" ?(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|[\xe4-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})+")


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where a byte-level tokenizer's pattern always cuts UTF-8 text: before a blank that a
    visible character follows, around a single line end, and before a comma or point after a letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    third, second, before, after = padded[:-4], padded[1:-3], padded[2:-2], padded[4:]
    letter = LETTER[before] | (LETTER_LEAD[second] & (before >= 0x80) & (before != 0x97) & (before != 0xB7))
    seen = (before < 127) & VISIBLE[before] | (before >= 0x80) & (
        (second >= 0xC3) & (second < 0xE0) | (third >= 0xE4) & (third < 0xF0) & (second >= 0x80)
    )
    line_end = (data == 10) & seen
    starts = (data == 32) & VISIBLE[after] | line_end | ((data == 44) | (data == 46)) & letter
    starts[1:] |= line_end[:-1] & VISIBLE[data[1:]]
    return starts


class PieceEncoder:
    """Encodes texts with a tokenizer, remembering the ids of repeated pieces.

    A byte-level tokenizer first splits texts by a fixed pattern, and never merges
    across its cuts. Texts can be cut at some of the same places and every distinct
    piece encoded once, with the same ids. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, dtype: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.dtype = Tokenizer.from_str(definition), np.dtype(dtype)
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            parts.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not any(set(" ,.\n") & set(t["content"]) or t.get("lstrip") or t.get("rstrip") for t in parts.get("added_tokens", []))
        )
        alone = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.by_piece &= len(alone) == 1
        self.line_end = alone[0] if alone else None
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces. Words are encoded in one text, one a line."""
        words = [x for x in pieces if WORD.fullmatch(x)]
        if words:
            ids = np.frombuffer(self._encode([b"\n".join([*words, b""]).decode()])[0], self.dtype)
            ends = np.flatnonzero(ids == self.line_end).tolist()
            self.known.update((x, ids[a:b].tobytes()) for x, a, b in zip(words, [0, *(end + 1 for end in ends)], ends))
        others = [x for x in pieces if x not in self.known]
        self.known.update(zip(others, self._encode([x.decode() for x in others])))

    def _encode_joined(self, data: bytes, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that start at ``firsts`` in ``data``, each followed by a byte that
        does not count, and the number of ids of each."""
        values = np.frombuffer(data, dtype=np.uint8)
        starts = piece_starts(values)
        closing = np.append(firsts[1:], len(values)) - 1
        starts[closing] = starts[firsts] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(values))
        # Within these few megabytes equal hashes mean equal pieces; beyond them bytes are compared.
        hashes = slice_hash(prefix_hash(values.astype(np.uint64) + np.uint64(1)), starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        pieces = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self._learn([x for x in pieces if x not in self.known])
        found = [self.known[x] for x in pieces]
        ids = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.array([len(x) for x in found]) // self.dtype.itemsize
        places = np.cumsum(sizes) - sizes
        counts = sizes[which]
        counts[np.searchsorted(starts, closing)] = 0
        total = np.cumsum(counts)
        out = ids[np.repeat(places[which] - total + counts, counts) + np.arange(total[-1])]
        return out, np.add.reduceat(counts, np.searchsorted(starts, firsts))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of every text; at most about ``JOINED_BYTES`` are at work at once."""
        if not self.by_piece:
            for text in texts:
                yield self._encode([text])[0]
            return
        waiting, size = [], 0
        for text in texts:
            data = text.encode("utf-8", "replace")
            if len(data) > JOINED_BYTES:
                yield from self._encode_waiting(waiting)
                waiting, size = [], 0
                yield b"".join(found for part in self._parts(data) for found in self._encode_waiting([part]))
                continue
            waiting.append(data)
            size += len(data)
            if size > JOINED_BYTES:
                yield from self._encode_waiting(waiting)
                waiting, size = [], 0
        yield from self._encode_waiting(waiting)

    @staticmethod
    def _parts(data: bytes) -> Iterator[bytes]:
        """A long text cut before blanks at which its pieces end anyway."""
        start = 0
        while cut := SAFE_BLANK.search(data, start + JOINED_BYTES):
            yield data[start : cut.start()]
            start = cut.start()
        yield data[start:]

    def _encode_waiting(self, texts: list[bytes]) -> Iterator[bytes]:
        if texts:
            lengths = np.array([len(text) + 1 for text in texts])
            ids, counts = self._encode_joined(b"\0".join([*texts, b""]), np.cumsum(lengths) - lengths)
            ends = np.cumsum(counts).tolist()
            yield from (ids[a:b].tobytes() for a, b in zip([0, *ends], ends))

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


@lru_cache(maxsize=1)
def _encoder(definition: str, dtype: str) -> PieceEncoder:
    return PieceEncoder(definition, dtype)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode every text of ``docs`` into shards under ``folder``; returns their manifest.

    ``part`` gives the shards' order. Rows are dealt out by ranges of document
    id, so a shard's ids all come before those of the next.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary = json.loads(definition)
    highest = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", []))])
    dtype = "<u2" if highest < 1 << 16 else "<u4"
    end = np.array([end_id], dtype=dtype).tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, encoder = None, _encoder(definition, dtype)
        for batch in batches:
            for doc_id, missing, ids in zip(batch["doc_id"], batch["missing"], encoder.encode_all(batch["text"])):
                if writer is None:
                    writer = ShardWriter(new_name(folder, "shard", ".tok"), dtype)
                writer.append(None if missing else int(doc_id), ids + end)
        if writer is not None:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"part": [part], "path": [writer.path], "n_docs": [len(writer.ends)], "n_tokens": [writer.total]})

    ordered = (
        keyed_texts(docs)
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key")
        .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("missing"), "text")
    )
    return stored(ordered.mapInPandas(write, MANIFEST), f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the shards: its id, how many ids stand before it, how many
    it has and the CRC-32 of them as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                shard = ShardReader(path)
                ends = shard.ends.decode().astype(np.int64)
                starts, doc_ids = np.concatenate([[0], ends[:-1]]), shard.doc_ids()
                first = 0
                while first < len(ends):
                    last = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_IDS, "right")))
                    ids = shard.tokens(int(starts[first]), int(ends[last - 1])).astype("<u4")
                    cuts = zip(starts[first:last] - starts[first], ends[first:last] - starts[first])
                    yield pd.DataFrame({
                        "doc_id": pd.array(doc_ids[first:last], dtype="Int64"),
                        "start": starts[first:last] + before,
                        "n_tokens": ends[first:last] - starts[first:last],
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in cuts],
                    })
                    first = last

    # One row per shard, so a single ordered window over them is small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return one_task_each(manifest.sparkSession, placed).mapInPandas(read, DOCUMENTS)


def token_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and list what they hold.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(docs, path, work_dir(docs.sparkSession, "token-files")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the table ``documents``: per document its place, length and checksum."""
    return token_documents(read_table(spark, data_dir, "documents"))
