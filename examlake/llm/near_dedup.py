"""Near duplicates by DartMinHash signatures.

A text is a bag of shingles, runs of five words, each weighted by how often it
occurs. Picture every shingle as a strip as long as its weight, and darts thrown
at random over strip and rank, the same darts for every text. A text's darts are
those inside its own strips with a rank below a limit that falls with its total
weight, so their number is about the same for short and long texts. Every dart
belongs to one coordinate of the signature, and the dart of the lowest rank there is
the coordinate's value. Two signatures agree in a coordinate with the
probability of the texts' weighted Jaccard similarity: the summed smaller weights
over the summed larger ones.

Steps:

1. Rows with equal words are one text; only one of them goes on.
2. Signatures are cut into bands, and texts that agree in a band share a bucket.
3. In each bucket every text is paired with the hub, the text that meets the most
   others in all its buckets. This links most copies at little cost.
   Pairs whose signatures are clearly apart go; for the rest the similarity is
   computed from the texts themselves and must reach the threshold.
4. Texts of buckets that still hold several classes are compared where they share a
   rare shingle. Two similar texts share one of their rarest, for the rest is too small
   for the threshold; so none of these pairs is missed, and texts that have only a common
   notice in common never meet. Texts with many rare shingles in common would meet once for
   each, so shingles whose holders overlap share one group. Large groups are cut into
   chunks, and each two chunks meet in a group of their own.
5. Linked texts form classes, named by their smallest member.

Texts with fewer than five words are one shingle. Texts without words are equal
only if their characters are; null counts as empty. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.rows import as_bytes, keyed_texts, mix, ngram_hashes, text_key, word_bounds, word_hashes
from examlake.session import work_dir
from examlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 26, 5
COORDINATES = BANDS * BAND_ROWS
# Signatures of texts at the threshold agree less than this once in 10^7 times.
CLEARLY_APART = 0.6
CHUNK = 256  # texts of a group that meet another chunk at once
SLOTS = 1 << 20  # size of the table of shingle counts, whatever the number of texts
BLOCK = 1 << 16  # shingles whose darts are thrown, or that are compared, at once

# Chance that a unit of strip and rank holds at most 0, 1, 2, ... darts.
DARTS_UP_TO = np.cumsum(np.exp(-1) / np.cumprod([1, 1, *range(2, 16)]))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, rising, and how often each occurs."""
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    if not len(starts):
        starts, ends = np.array([0]), np.array([len(data)])
    words = word_hashes(data, starts, ends)
    return np.unique(ngram_hashes(words, min(size, len(words))), return_counts=True)


def _darts(elements: np.ndarray, weights: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Hash and rank of all darts inside the elements' strips with a rank below ``limit``."""
    units = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
    rows = np.arange(int(np.ceil(limit)))
    cells = mix(elements[owner] + np.uint64(0x632BE59BD9B4E019) * (unit.astype(np.uint64) + np.uint64(1)))
    seeds = mix((cells[:, None] + mix(rows.astype(np.uint64) + np.uint64(1))).ravel())
    count = np.searchsorted(DARTS_UP_TO, _fraction(seeds), "right")
    cell = np.repeat(np.arange(len(seeds)), count)
    number = np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)
    darts = mix(seeds[cell] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
    ranks = cell % len(rows) + _fraction(mix(darts + np.uint64(2)))
    near = np.flatnonzero(ranks < limit)
    darts, ranks, strip = darts[near], ranks[near], cell[near] // len(rows)
    inside = unit[strip] + _fraction(mix(darts + np.uint64(1))) < weights[owner[strip]]
    return darts[inside], ranks[inside]


def _fraction(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 up to 1."""
    return (hashes >> np.uint64(11)) * 2.0**-53


def dart_signature(elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The weighted MinHash signature of a bag of hashed elements."""
    limit = coordinates * (np.log(coordinates) + 4) / float(weights.sum())
    while True:
        parts = [_darts(elements[i : i + BLOCK], weights[i : i + BLOCK], limit) for i in range(0, len(elements), BLOCK)]
        darts, ranks = (np.concatenate(x) for x in zip(*parts))
        lowest_last = np.argsort(-ranks)
        darts = darts[lowest_last]
        place = (darts % np.uint64(coordinates)).astype(np.int64)
        signature, filled = np.zeros(coordinates, np.uint64), np.zeros(coordinates, bool)
        signature[place], filled[place] = darts, True
        if filled.all():
            return signature
        limit *= 2  # an empty coordinate: look at darts of higher ranks too


def similarity(one: str | None, other: str | None) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    (a, n), (b, m) = shingles(one), shingles(other)
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.minimum(n[at], m[to]).sum()
    return float(both / (n.sum() + m.sum() - both))


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``text_key``, ``node`` (hash of its words), ``bands`` and
    ``sketch`` (16 bits of every coordinate)."""

    @F.pandas_udf("node binary, bands array<long>, sketch binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows, last = [], np.uint64(0xFFFF)
        numbers = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for text in texts:
            data = as_bytes(text)
            starts, ends = word_bounds(data)
            words = word_hashes(data, starts, ends).tobytes() if len(starts) else b"-" + data.tobytes()
            elements, counts = shingles(text)
            signature = dart_signature(elements, counts)
            bands = ngram_hashes(signature, BAND_ROWS)[::BAND_ROWS] ^ numbers
            rows.append((hashlib.blake2b(words, digest_size=16).digest(), bands.view(np.int64), (signature >> np.uint64(32) & last).astype("<u2").tobytes()))
        return pd.DataFrame(rows, columns=["node", "bands", "sketch"])

    return keyed_texts(docs).select("doc_id", "text_key", sketch("text").alias("sketched")).select("doc_id", "text_key", "sketched.*")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``class`` (its smallest member) of all nodes of the links ``a``-``b``."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = stored(both.toDF("node", "other"), f"{folder}/edges")
    labels = stored(edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("class")), f"{folder}/labels-0")
    for turn in itertools.count(1):
        near = edges.join(labels.toDF("other", "seen"), "other").groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(near, "node").select("node", F.col("class").alias("before"), F.least("class", "seen").alias("via"))
        # The label of one's label: chains shorten by half each turn.
        onward = lower.join(labels.toDF("via", "far"), "via").select("node", "before", F.least("via", "far").alias("class"))
        changed = stored(onward, f"{folder}/labels-{turn}")
        labels = changed.select("node", "class")
        if changed.filter("class != before").isEmpty():
            return labels


def occurrences(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first, second, ... occurrence of every shingle as elements of their own."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(elements, counts) + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def shared_weight(bags: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Summed smaller weights of every text of ``left`` with every text of ``right``, as positions in ``bags``."""
    elements, counts = (np.concatenate(x) for x in zip(*bags))
    owner = np.repeat(np.repeat(np.arange(len(bags)), [len(x) for x, _ in bags]), counts)
    elements = occurrences(elements, counts)
    both = np.zeros((len(left), len(right)))
    parts = 1 + len(elements) // BLOCK
    part = elements % np.uint64(parts)
    for i in range(parts):
        at = np.flatnonzero(part == i)
        _, column, seen = np.unique(elements[at], return_inverse=True, return_counts=True)
        repeated = seen > 1
        at, column = at[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
        held = np.zeros((len(bags), repeated.sum()), np.float32)
        held[owner[at], column] = 1
        both += held[left] @ held[right].T
    return both


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` fall into each of ``SLOTS`` slots."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            if len(batch):
                slots = np.concatenate([occurrences(*shingles(text)) % np.uint64(SLOTS) for text in batch["text"]])
                total += np.bincount(slots.astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    found = texts.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(text: str | None, counts: np.ndarray, threshold: float) -> np.ndarray:
    """Of the shingles that any similar text must share one of, those that occur elsewhere too."""
    own = occurrences(*shingles(text))
    seen = counts[(own % np.uint64(SLOTS)).astype(np.int64)]
    first = np.lexsort((own, seen))[: len(own) - int(np.ceil(threshold * len(own) - 1e-6)) + 1]
    return own[first[seen[first] > 1]].view(np.int64)


def rare_groups(opened: DataFrame, texts: DataFrame, threshold: float, folder: str) -> DataFrame:
    """``team``, ``node``, ``class`` and ``main`` (the largest class there) of texts that share a
    rare shingle with a text of another class.

    The holders of a shingle join the team of their smallest hash. Two shingles have that in
    common as often as their holders overlap, so texts that share much meet once, and
    others stay in teams of their own.

    ``opened``: ``node``, ``class`` and ``kin``, the size of the class; ``texts``: ``node`` and ``text``.
    """
    counts = opened.sparkSession.sparkContext.broadcast(shingle_counts(texts.join(opened, "node", "left_semi")))

    @F.pandas_udf("array<long>")
    def rarest(column: pd.Series) -> pd.Series:
        return pd.Series([rarest_shingles(text, counts.value, threshold) for text in column], dtype=object)

    held = texts.join(opened, "node").select("node", "class", "kin", F.explode(rarest("text")).alias("shingle"))
    held = stored(held, f"{folder}/rare-shingles")
    spread = (F.min("class").alias("low"), F.max("class").alias("high"))
    teams = held.groupBy("shingle").agg(F.min(F.xxhash64("node")).alias("team"), *spread).filter("low != high")
    joined = held.join(stored(teams.select("shingle", "team"), f"{folder}/rare-teams"), "shingle")
    members = stored(joined.select("team", "node", "class", "kin").distinct(), f"{folder}/team-members")
    mains = members.groupBy("team").agg(F.max(F.struct("kin", "class")).alias("main")).select("team", F.col("main.class").alias("main"))
    return members.drop("kin").join(stored(mains, f"{folder}/team-mains"), "team")


def open_bucket_links(shared: DataFrame, texts: DataFrame, threshold: float, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Classes ``a`` and ``b`` of all similar texts that share a bucket but not a class.

    ``shared``: ``band``, ``node`` and ``class``; ``texts``: ``node`` and ``text``.
    """
    still_open = shared.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high")
    opened = stored(shared.join(stored(still_open.select("band"), f"{folder}/open-buckets"), "band").select("node", "class").distinct(), f"{folder}/open")
    kin = stored(opened.groupBy("class").agg(F.count("*").alias("kin")), f"{folder}/kin")
    grouped = stored(rare_groups(opened.join(kin, "class"), texts, threshold, folder), f"{folder}/teams")

    # Texts of the largest class need not meet each other, so they have chunks of their own, after the others'.
    is_main = F.col("class") == F.col("main")
    sizes = grouped.groupBy("team").agg(F.count("*").alias("size"), F.ceil(F.count_if(~is_main) / chunk).cast("int").alias("others"), F.ceil(F.count_if(is_main) / chunk).cast("int").alias("mains"))
    dealt = grouped.join(stored(sizes, f"{folder}/team-sizes"), "team").withColumn("small", F.col("size") <= chunk)
    drawn = F.xxhash64("node")
    place = F.when(F.col("small"), 0).when(is_main, F.col("others") + F.pmod(drawn, "mains")).otherwise(F.pmod(drawn, "others")).cast("int")
    last = F.when(F.col("small"), 0).when(is_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1)
    met = dealt.withColumn("chunk", place).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    met = met.select("team", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"), "chunk", "node", "class")

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        left, right = (np.flatnonzero(group["chunk"] == chunk) for chunk in key[1:])
        numbers, names = pd.factorize(group["class"])
        links = np.zeros((0, 2), int)
        if len(left) and len(right) and len(names) > 1:
            bags = [shingles(text) for text in group["text"]]
            weight = np.array([counts.sum() for _, counts in bags])
            both = shared_weight(bags, left, right)
            similar = both / (weight[left][:, None] + weight[right] - both) >= threshold
            a, b = np.nonzero(similar & (numbers[left][:, None] != numbers[right]))
            links = np.unique(np.sort(np.stack([numbers[left[a]], numbers[right[b]]], 1), 1), axis=0)
        return pd.DataFrame({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    return met.join(texts, "node").groupBy("team", "one", "two").applyInPandas(link, "a binary, b binary").distinct()


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of every text and the hubs of its buckets, where their classes differ.

    ``shared``: ``band``, ``node``, ``class``, ``sketch`` and ``met``, how many texts the node meets
    in all its buckets.
    """
    spread = (F.min("class").alias("low"), F.max("class").alias("high"))
    hubs = shared.groupBy("band").agg(F.max(F.struct("met", "node", "class", "sketch")).alias("leader"), *spread).filter("low != high")
    met = shared.join(hubs.select("band", "leader"), "band").filter("class != leader.class")
    pairs = met.select(
        F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"),
        F.least("class", "leader.class").alias("class_a"), F.greatest("class", "leader.class").alias("class_b"),
        F.col("sketch").alias("one"), F.col("leader.sketch").alias("other"),
    )

    @F.pandas_udf("double")
    def agreement(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([float((np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).mean()) for a, b in zip(one, other)], dtype=float)

    return pairs.dropDuplicates(["a", "b"]).filter(agreement("one", "other") >= CLEARLY_APART).drop("one", "other")


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``class_id`` (the smallest id of
    its class; null ids come last), ``class_size`` in rows, and ``kept``, true for one row of
    each class: one of that id with the first text key."""
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    # Stored with the rows, the numbers tell apart those that repeat id and text.
    rows = stored(sketches(docs).withColumn("number", F.monotonically_increasing_id()), f"{folder}/sketches")

    # Rows with equal words have equal bands, so any of them can stand for the others.
    nodes = rows.groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "bands", "sketch")).alias("row")).select("node", "row.*")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    met = banded.join(sizes, "band")
    shared = stored(met, f"{folder}/shared")
    partners = shared.groupBy("node").agg(F.sum("size").alias("met")).join(nodes.drop("bands", "last"), "node")
    partners = stored(partners, f"{folder}/partners")
    texts = keyed_texts(docs).join(partners.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")), (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    texts = stored(texts.select("node", "text"), f"{folder}/texts")

    @F.pandas_udf("double")
    def compare(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([similarity(a, b) for a, b in zip(one, other)], dtype=float)

    def merged(members: DataFrame, found: DataFrame, step: str) -> DataFrame:
        if found.isEmpty():
            return members
        classes = connected(found, f"{folder}/classes-{step}").toDF("class", "into")
        members = members.join(classes, "class", "left").select("node", "met", "sketch", F.coalesce("into", "class").alias("class"))
        return stored(members, f"{folder}/members-{step}")

    members = partners.select("node", "met", "sketch", F.col("node").alias("class"))
    # A third of the buckets links most copies, so the rest makes fewer pairs.
    for step, buckets in (("some", shared.filter(F.pmod("band", F.lit(3)) == 0)), ("all", shared)):
        pairs = stored(hub_pairs(buckets.select("band", "node").join(members, "node")), f"{folder}/pairs-{step}")
        both = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
        similar = both.filter(compare("one", "other") >= threshold)
        # Only classes are linked further on, so each step's links are fewer.
        found = similar.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
        members = merged(members, stored(found, f"{folder}/links-{step}"), step)
    rest = open_bucket_links(shared.select("band", "node").join(members.select("node", "class"), "node"), texts, threshold, folder)
    members = merged(members, stored(rest, f"{folder}/links-rest"), "rest")
    classes = members.select("node", "class")

    named = rows.drop("bands", "sketch").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "number"))
    heads = named.groupBy("class").agg(first.alias("first"), F.count("*").alias("class_size")).filter("class_size > 1")
    # Stored, the classes of several rows are sent to the rows, or the rows of a large class are split.
    placed = named.join(stored(heads, f"{folder}/heads"), "class", "left")
    alone = F.col("class_size").isNull()
    return placed.select(
        "doc_id",
        "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (alone | (F.col("number") == F.col("first.number"))).alias("kept"),
    )


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class."""
    found = near_duplicates(docs).groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    decided = stored(found.filter("not kept or n > 1"), f"{work_dir(docs.sparkSession, 'near-duplicates')}/decided")
    columns = [F.col(f"`{name}`").alias(name) for name in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"))
    same = (F.col("key") == F.col("own_key")) & F.col("id").eqNullSafe(F.col("own_id"))
    single, repeated = keyed.join(decided, same, "left_anti"), decided.filter("kept")
    if not repeated.isEmpty():
        single = single.union(keyed.join(repeated, same, "left_semi").dropDuplicates(["id", "key"]))
    return single.select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")
