"""Removes passages that occurred before, found by sorting suffixes.

All texts in order of their document id form one corpus. A string of 100 bytes
that starts somewhere earlier too, in an earlier document or further up in the
same one, is a repeat, and every byte it covers goes. The first occurrence stays.
Strings are judged on the texts as given and never cross documents.

Equal strings must meet in one task. A suffix array over everything would send
each byte's suffix across the network, so the work narrows first:

1. Neighbouring strings that share their smallest hashed 24-byte piece (their
   anchor) travel as one fragment, as digests, without text. A fragment equal to
   an earlier one repeats as a whole. One whose anchor nobody else has repeats
   nothing. A task merges equal fragments of its own before sending them.
2. Fragments that share an anchor but differ (the edges of passages) send
   their text. They meet by an anchor in each half of the string, so a phrase
   that half the corpus uses spreads over many tasks.
3. There the strings are sorted deep-shallow: a multikey quicksort, eight
   characters at a time, orders them to a shallow depth, and blind tries order
   those that still tie. Equal strings then stand together.

Null and empty texts have no bytes and lose none. A null id comes before all
others. Rows that share an id are ordered by a hash of their text; rows that
repeat both are one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.rows import BASE, INVERSE, keyed_texts, mix, powers, prefix_hash, shuffle_partitions, slice_hash
from examlake.session import work_dir
from examlake.sources.tables import read_table

LENGTH = 100  # bytes of a string that counts as a repeat
ANCHOR = 24  # bytes of the pieces that bring fragments together
HALF_ANCHOR = 16  # and of those in each half of a string
SHALLOW = 24  # depth of the multikey quicksort
BUCKETS_PER_PARTITION = 4
NO_ID = -(2**63)  # stands for a null document id, before all others

FIELDS = [("anchor", "<u4"), ("digest", "<u8"), ("doc", "<i8"), ("key", "<i4"), ("first", "<u4"), ("count", "u1"), ("repeat", "u1")]
FRAGMENT = np.dtype(FIELDS)
RUNS = "doc long, key int, first int, count int, open boolean"


# Sorting

class BlindTrie:
    """Orders strings of equal length, comparing each with only one other.

    Inner nodes are ``(depth, {character: child})``, leaves ``(string, places)``.
    """

    def __init__(self, string: bytes, place: int):
        self.root: tuple = (string, [place])

    def insert(self, string: bytes, place: int) -> None:
        node = self.root
        while isinstance(node[0], int):  # blindly: characters between branches are not compared
            children = node[1]
            node = children.get(string[node[0]]) or next(iter(children.values()))
        other = node[0]
        if other == string:
            node[1].append(place)
            return
        differ = int.from_bytes(other, "big") ^ int.from_bytes(string, "big")
        depth = len(string) - (differ.bit_length() + 7) // 8
        parent, node = None, self.root
        while isinstance(node[0], int) and node[0] < depth:
            parent, node = node, node[1][string[node[0]]]
        leaf = (string, [place])
        if isinstance(node[0], int) and node[0] == depth:
            node[1][string[depth]] = leaf
            return
        branch = (depth, {other[depth]: node, string[depth]: leaf})
        if parent is None:
            self.root = branch
        else:
            parent[1][string[parent[0]]] = branch

    def ordered(self) -> Iterator[list[int]]:
        """Places of equal strings, in the order of the strings."""
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node[0], int):
                stack.extend(child for _, child in sorted(node[1].items(), reverse=True))
            else:
                yield node[1]


def multikey_sort(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings at ``starts`` by their first ``depth`` bytes, and
    for each place the first place of those that tie with it."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(words)]
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in range(0, depth, 8):
        tied = np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)
        if not len(tied):
            break
        keys = words[starts[order[tied]] + at]
        inner = np.lexsort((keys, group[tied]))
        keys, order[tied] = keys[inner], order[tied][inner]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (np.diff(group[tied]) != 0)])
        group[tied] = tied[new][np.cumsum(new) - 1]
    return order, group


def deep_shallow_sort(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``length`` bytes at ``starts``, and for each place
    the first place with an equal string."""
    order, group = multikey_sort(data, starts, min(SHALLOW, length // 8 * 8))
    text = data.tobytes()
    heads = np.flatnonzero(np.bincount(group, minlength=len(group)) > 1)
    sizes = np.bincount(group, minlength=len(group))[heads]
    for head, size in zip(heads.tolist(), sizes.tolist()):
        places = order[head : head + size].tolist()
        strings = [text[at : at + length] for at in starts[order[head : head + size]].tolist()]
        trie = BlindTrie(strings[0], places[0])
        for string, place in zip(strings[1:], places[1:]):
            trie.insert(string, place)
        at = head
        for equal in trie.ordered():
            order[at : at + len(equal)] = equal
            group[at : at + len(equal)] = at
            at += len(equal)
    return order, group


# Fragments

def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while done * 2 <= size:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    rest = size - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _piece_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    count = len(prefix) - size
    hashes = (prefix[size:] - prefix[:-size]) * powers(INVERSE, count)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(BASE)
    return hashes ^ (hashes >> np.uint64(29))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of equal values."""
    first = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1])
    return first, np.diff(np.concatenate([first, [len(values)]]))


def fragments(data: np.ndarray, doc: int, key: int) -> np.ndarray:
    """The fragments of a text: runs of strings whose anchor is the same piece."""
    if len(data) < LENGTH:
        return np.zeros(0, FRAGMENT)
    prefix = prefix_hash(data.astype(np.uint64) + np.uint64(1))
    pieces = _piece_hashes(prefix, ANCHOR)
    # The place in the low half picks the leftmost of equal pieces.
    high, low = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
    least = _sliding_min((pieces & high) | np.arange(len(pieces), dtype=np.uint64), LENGTH - ANCHOR + 1)
    first, count = _runs(least)
    out = np.zeros(len(first), FRAGMENT)
    out["anchor"] = pieces[(least[first] & low).astype(np.int64)] & low
    out["digest"] = slice_hash(prefix, first, first + count - 1 + LENGTH)
    out["doc"], out["key"], out["first"], out["count"] = doc, key, first, count
    return out


def pack(rows: np.ndarray) -> bytes:
    """A column after the other, which compresses better than row by row."""
    return b"".join(rows[name].tobytes() for name in rows.dtype.names)


def unpack(data: bytes) -> np.ndarray:
    rows = np.zeros(len(data) // FRAGMENT.itemsize, FRAGMENT)
    at = 0
    for name, kind in FIELDS:
        rows[name] = np.frombuffer(data, kind, len(rows), at)
        at += len(rows) * np.dtype(kind).itemsize
    return rows


def _in_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` by anchor, digest and place in the corpus, and where another fragment
    starts. Rows that repeat a document's id and text stand at the same places; one is enough."""
    rows = rows[np.lexsort((rows["first"], rows["key"], rows["doc"], rows["digest"], rows["anchor"]))]
    new, moved = np.ones(len(rows), bool), np.ones(len(rows), bool)
    new[1:] = (rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["digest"][1:] != rows["digest"][:-1])
    moved[1:] = new[1:] | (rows["doc"][1:] != rows["doc"][:-1]) | (rows["key"][1:] != rows["key"][:-1]) | (rows["first"][1:] != rows["first"][:-1])
    return rows[moved], new[moved]


def _deal(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and packed ``fragments``: those that may be a first occurrence by
    anchor, those already known as repeats anywhere."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [fragments(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), doc, key) for doc, key, text in zip(batch["doc"], batch["key"], batch["text"])]
            if not parts:
                continue
            rows, new = _in_order(np.concatenate(parts))
            rows["repeat"] = ~new
            bucket = np.where(new, rows["anchor"], mix(rows["doc"].astype(np.uint64) + rows["first"])) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            rows, bucket = rows[order], bucket[order]
            if len(rows):
                first, count = _runs(bucket)
                yield pd.DataFrame({"bucket": bucket[first].astype(np.int32), "fragments": [pack(rows[a : a + n]) for a, n in zip(first, count)]})

    return texts.mapInPandas(cut, "bucket int, fragments binary")


def _meet(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings of one bucket: repeats, and open ones whose text must be compared."""
    rows = np.concatenate([unpack(x) for x in group["fragments"]])
    known, rows = rows[rows["repeat"] == 1], rows[rows["repeat"] == 0]
    if len(rows):
        rows, new = _in_order(rows)
        first, count = _runs(rows["anchor"])
        contested = np.repeat(np.add.reduceat(new, first, dtype=np.int64) > 1, count)
        rows = rows[~new | contested]
        rows["repeat"] = ~new[~new | contested]
        rows = np.concatenate([rows, known])
    else:
        rows = known
    return pd.DataFrame({"doc": rows["doc"], "key": rows["key"], "first": rows["first"].astype(np.int32), "count": rows["count"].astype(np.int32), "open": rows["repeat"] == 0})


def _send_texts(buckets: int):
    """Cut the open runs of each text where an anchor of either half changes."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, key, text, runs in zip(batch["doc"], batch["key"], batch["text"], batch["runs"]):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                half = LENGTH // 2
                pieces = _piece_hashes(prefix_hash(data.astype(np.uint64) + np.uint64(1)), HALF_ANCHOR)
                least = _sliding_min(pieces, half - HALF_ANCHOR + 1)
                meeting = mix(least[: len(data) - LENGTH + 1] * np.uint64(3) + least[half : half + len(data) - LENGTH + 1])
                for run in runs:
                    start, end = run["first"], run["first"] + run["count"]
                    firsts, counts = _runs(meeting[start:end])
                    for first, count in zip((firsts + start).tolist(), counts.tolist()):
                        out.append((int(meeting[first] % np.uint64(buckets)), int(meeting[first].view(np.int64)), doc, key, first, data[first : first + count - 1 + LENGTH].tobytes()))
            yield pd.DataFrame(out, columns=["bucket", "meeting", "doc", "key", "first", "bytes"])

    return cut


def _sort_bucket(group: pd.DataFrame) -> pd.DataFrame:
    """The runs of strings of one bucket that have an equal string earlier."""
    group = group.drop_duplicates(["meeting", "doc", "key", "first"])
    group = group[group.duplicated("meeting", keep=False)].sort_values(["doc", "key", "first"])
    nothing = pd.DataFrame({"doc": [], "key": [], "first": [], "count": [], "open": []}).astype({"open": bool})
    if group.empty:
        return nothing
    sizes = group["bytes"].str.len().to_numpy()
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(group)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[owner] + inner
    order, equal = deep_shallow_sort(np.frombuffer(b"".join(group["bytes"]), np.uint8), starts)
    earliest = np.full(len(order), len(order))
    # Fragments stand in the order of the corpus, but strings of one text may be in several.
    place = np.lexsort((group["first"].to_numpy()[owner] + inner, group["key"].to_numpy()[owner], group["doc"].to_numpy()[owner]))
    rank = np.empty(len(order), np.int64)
    rank[place] = np.arange(len(order))
    np.minimum.at(earliest, equal, rank[order])
    repeats = np.zeros(len(order), bool)
    repeats[order] = rank[order] != earliest[equal]
    first, count = _runs(owner * 2 + repeats)
    chosen = repeats[first]
    first, count = first[chosen], count[chosen]
    rows = group.iloc[owner[first]]
    return pd.DataFrame({"doc": rows["doc"].to_numpy(), "key": rows["key"].to_numpy(), "first": rows["first"].to_numpy() + inner[first], "count": count, "open": False}) if len(first) else nothing


# The operator

def _ordered_texts(docs: DataFrame) -> DataFrame:
    """``doc`` (``NO_ID`` for null), ``key`` and ``text`` of every row.

    Both joins with the texts take exactly these columns, so Spark moves the texts once.
    """
    return keyed_texts(docs).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
        F.col("text_key").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("key"),
        "text",
    )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc``, ``key`` and ``runs``: first place and number of the neighbouring
    strings of a text that occurred before."""
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(spark)
    texts = _ordered_texts(docs)
    dealt = _deal(texts.select("doc", "key", "text"), buckets)
    met = stored(dealt.groupBy("bucket").applyInPandas(_meet, RUNS), work_dir(spark, "repeated-passages"))
    run = F.struct("first", "count")
    opened = met.filter("open").groupBy("doc", "key").agg(F.collect_set(run).alias("runs"))
    sent = texts.join(opened, ["doc", "key"]).select("doc", "key", "text", "runs")
    sent = sent.mapInPandas(_send_texts(buckets), "bucket int, meeting long, doc long, key int, first int, bytes binary")
    sorted_runs = sent.groupBy("bucket").applyInPandas(_sort_bucket, RUNS)
    return met.filter("NOT open").union(sorted_runs).groupBy("doc", "key").agg(F.collect_list(run).alias("runs"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the remaining bytes."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, runs):
            data = text.encode("utf-8", "replace")
            if own is None or not len(own):
                out.append((len(data), 0, 0, data))
                continue
            change = np.zeros(len(data) + 1, np.int32)
            spans = np.array([(run["first"], run["first"] + run["count"] - 1 + LENGTH) for run in own])
            np.add.at(change, spans[:, 0], 1)
            np.add.at(change, spans[:, 1], -1)
            gone = np.cumsum(change[:-1]) > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = _ordered_texts(docs).join(repeated_runs(docs), ["doc", "key"], "left")
    return joined.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), cut("text", "runs").alias("cut")).select("doc_id", "cut.*")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each row of ``documents`` repeats earlier passages, and the SHA-256 of the rest."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
