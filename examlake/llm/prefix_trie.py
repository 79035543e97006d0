"""The prefix tree of conversations, found by blocks of turns.

Each conversation is read once in order and cut into blocks of ``BLOCK`` turns. A
chained digest names the conversation's beginning up to each turn. Conversations are
grouped by whole blocks first; only blocks that share their first turn with another
block and then differ are compared turn by turn. Copies and long common beginnings
so cost one row per block.

Figures of a subtree need no walk through the tree. Every node belongs to its smallest
conversation, so a conversation owns one run of nodes down to its end. What it owns is
summed once, and each node adds up the sums of the conversations that pass through it.

Turns go by ``turn`` (null first), then role and text digest; null role or text is
empty. Rows without ``conv_id`` take no part. Repeated rows are turns of their own.
``conversations`` may name further conversations, which have no turns and count for the
root only. Without any conversation the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.session import work_dir

BLOCK = 4  # turns
PIECE = 65_536  # conversation ids whose list is put together at once
ROOT = b"root"

BLOCKS = "conv_id long, depth long, parent binary, keys array<binary>, sizes array<long>, ended boolean"
ENDS = "key binary, ends_sha256 string"


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation its blocks: depth of the first node, the digest before it, and
    digest and text size of each node. The first block starts with the root."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32))
    known = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.filter("conv_id IS NOT NULL").select(known, "turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:  # a row without digest only says that the conversation exists
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select(known), allowMissingColumns=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id = chain = block = None
        for batch in batches:
            done = []
            for row_id, turn, size in zip(batch["conv_id"], batch["digest"], batch["size"]):
                if row_id != conv_id:
                    if block:
                        done.append((*block, True))
                    conv_id, chain = row_id, hashlib.blake2b(digest_size=16)
                    block = (conv_id, 0, None, [ROOT], [0])
                if turn is None:
                    continue
                if len(block[3]) >= BLOCK:
                    done.append((*block, False))
                    block = (conv_id, block[1] + len(block[3]), block[3][-1], [], [])
                chain.update(turn)
                block[3].append(chain.digest())
                block[4].append(int(size))
            yield pd.DataFrame(done, columns=["conv_id", "depth", "parent", "keys", "sizes", "ended"])
        if block:
            yield pd.DataFrame([(*block, True)], columns=["conv_id", "depth", "parent", "keys", "sizes", "ended"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), "turn", "role", "digest")
    return ordered.select("conv_id", "digest", "size").mapInPandas(cut, BLOCKS)


def tree_nodes(blocks: DataFrame) -> DataFrame:
    """One row per node: ``key``, ``parent``, ``depth``, ``size`` of its last text, its
    smallest conversation, how many pass through it and how many end there."""
    last = F.element_at("keys", -1)
    whole = blocks.groupBy(last.alias("last"), F.col("keys")[0].alias("first"), "depth", "parent", "keys", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ended").alias("n_ends")
    )
    whole = stored(whole, work_dir(blocks.sparkSession, "conversation-blocks"))
    shared = whole.filter("depth > 0").groupBy("first").agg(F.count("*").alias("n")).filter("n > 1").select("first", F.lit(True).alias("shared"))
    later = whole.filter("depth > 0").join(shared, "first", "left")

    def nodes(some: DataFrame) -> DataFrame:
        turn = some.select("*", F.posexplode("keys").alias("at", "key"))
        before = F.when(F.col("at") > 0, F.get("keys", F.col("at") - 1)).otherwise(F.col("parent"))
        ends = F.when(F.col("key") == F.col("last"), F.col("n_ends")).otherwise(0)
        return turn.select(
            "key", before.alias("parent"), (F.col("depth") + F.col("at")).alias("depth"), F.get("sizes", F.col("at")).alias("size"),
            "conv_id", "n_convs", ends.alias("n_ends"),
        )

    diverging = whole.filter("depth = 0").unionByName(later.filter("shared").drop("shared"))
    refined = nodes(diverging).groupBy("key", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")
    )
    return refined.unionByName(nodes(later.filter("shared IS NULL").drop("shared")))


def end_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of the conversations that end at each node."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = running = None
        for batch in batches:
            done = []
            for row_key, ids in zip(batch["key"], batch["ids"]):
                if row_key != key:
                    if running:
                        done.append((key, running.hexdigest()))
                    key, running = row_key, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if running:
            yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])

    ends = blocks.filter("ended").select(F.element_at("keys", -1).alias("key"), "conv_id", F.floor(F.col("conv_id") / PIECE).alias("piece"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy("key", "piece").agg(ids.alias("ids"))
    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInPandas(digest, ENDS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), from the empty one on.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the
    node above, ``n_convs`` how many do, ``n_children`` and ``n_leaves`` describe the tree
    below, ``saved_tokens`` is the text (in bytes) that storing each node once saves in the
    subtree, and ``ends_sha256`` the digest of the ids that end here."""
    folder = work_dir(turns.sparkSession, "prefix-tree")
    blocks = stored(conversation_blocks(turns, conversations), f"{folder}/blocks")
    nodes = stored(tree_nodes(blocks), f"{folder}/nodes")

    saved = (F.col("n_convs") - 1) * F.col("size")
    owned = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.count_if(F.col("n_ends") == F.col("n_convs")).alias("leaves"))
    passing = blocks.join(owned, "conv_id").select(F.explode("keys").alias("key"), "saved", "leaves")
    below = nodes.filter("parent IS NOT NULL").select(F.col("parent").alias("key"), F.lit(1).alias("children"))
    facts = passing.unionByName(below, allowMissingColumns=True).unionByName(end_digests(blocks), allowMissingColumns=True)
    facts = facts.groupBy("key").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("n_leaves"), F.count("children").alias("n_children"), F.max("ends_sha256").alias("ends_sha256")
    )

    # What the same conversation owns above a node is not in the node's subtree.
    above = F.coalesce(F.sum(saved).over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    root = nodes.filter("depth = 0").select("conv_id").first()
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.withColumn("above", above)
    top = placed.filter("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root[0] if root else None).cast("long")))
    placed = top.unionByName(placed.filter("depth > 1").join(parents, "parent"))
    return placed.join(facts, "key").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
