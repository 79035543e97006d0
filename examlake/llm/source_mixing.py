"""Mixes documents to target shares of source, language and topic.

The corpus is counted once: tokens by source, language and topic. Iterative
proportional fitting then scales these cells in turn, so that the tokens of every
source, of every language and of every topic approach their targets, while no
cell gives more tokens than it has. A cell's fitted tokens over its own tokens
are the probability with which each of its documents is drawn. The draw is a hash
of seed, id and text: it repeats on any cluster, and rows that repeat id and text
share it.

Targets default to the shares found, raised to a power below one, which lifts small
categories. Where a target asks for more than a category holds, the whole
category is drawn and the mix stays short of that target.

Tokens are runs of visible characters. Null categories form one of their own. Cells
without any tokens keep their documents. An empty table gives an empty result.
Everything here is built from Spark's own functions; nothing runs in Python.
"""

from __future__ import annotations

import itertools
import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.rows import text_key
from examlake.session import work_dir
from examlake.sources.tables import read_table

MARGINS = ("source", "lang", "topic")
POWER = 0.7  # of a category's share in the corpus, for its default target
SHARE_DRAWN = 0.5  # of all tokens
ROUNDS_A_PASS = 4
SETTLED = 1e-3  # largest relative change of a cell in the last round
MOST_PASSES = 12

# Words and marks that tell a topic; the first topic with one of them counts.
TOPIC_SIGNS = {
    "legal": ("licen", "copyright", "warranty", "agreement"),
    "technical": ("token =", "password", "api_key", "http://", "https://"),
    "contact": ("@", "phone"),
}


def topic_of(text: Column) -> Column:
    """The topic of a text by its signs, ``general`` where it has none."""
    lowered = F.lower(text)
    topic = F.lit("general")
    for name, signs in reversed(TOPIC_SIGNS.items()):
        topic = F.when(reduce(Column.__or__, (lowered.contains(sign) for sign in signs)), F.lit(name)).otherwise(topic)
    return topic


def count_tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def default_targets(cells: DataFrame, margin: str, power: float = POWER) -> DataFrame:
    """``margin`` and ``share`` of its categories, smaller ones lifted."""
    lifted = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("lifted"))
    total = lifted.agg(F.sum("lifted").alias("total"))
    return lifted.join(F.broadcast(total)).select(margin, (F.col("lifted") / F.col("total")).alias("share"))


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame] | None = None, share_drawn: float = SHARE_DRAWN) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``probability``, and ``gap``, by which share
    a cell's weight still moved in the last round. Targets that cannot all be met may never
    settle; after ``MOST_PASSES`` the last weights count, with a warning.

    ``targets`` gives ``share`` by category for some or all margins. Categories that a given
    target leaves out are not drawn.
    """
    folder = work_dir(cells.sparkSession, "cells")
    fitted = cells.filter("tokens > 0")
    for margin in MARGINS:
        given = (targets or {}).get(margin, default_targets(fitted, margin))
        wanted = given.select(F.col(margin).alias("category"), F.col("share").alias(f"{margin}_share"))
        fitted = fitted.join(wanted, F.col(margin).eqNullSafe(F.col("category")), "left").drop("category").na.fill(0.0, [f"{margin}_share"])
    total = cells.agg((F.sum("tokens") * share_drawn).alias("drawn"))
    fitted = stored(fitted.join(F.broadcast(total)).withColumn("weight", F.col("tokens").cast("double")), f"{folder}/pass-0")
    for turn in itertools.count(1):
        for _ in range(ROUNDS_A_PASS):
            fitted = fitted.withColumn("before", F.col("weight"))
            for margin in MARGINS:
                held = F.sum("weight").over(Window.partitionBy(margin))
                scaled = F.when(held > 0, F.col("weight") * F.col(f"{margin}_share") * F.col("drawn") / held).otherwise(0.0)
                fitted = fitted.withColumn("weight", F.least(scaled, F.col("tokens").cast("double")))
        fitted = stored(fitted, f"{folder}/pass-{turn}")
        gap = F.coalesce(F.try_divide(F.abs(F.col("weight") - F.col("before")), "before"), F.lit(0.0))
        settled = fitted.filter(gap > SETTLED).isEmpty()
        if settled or turn == MOST_PASSES:
            if not settled:
                warnings.warn(f"the target shares have not settled after {turn * ROUNDS_A_PASS} rounds", stacklevel=2)
            return fitted.select(*MARGINS, (F.col("weight") / F.col("tokens")).alias("probability"), gap.alias("gap"))


def draw_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, share_drawn: float = SHARE_DRAWN, seed: int = 1) -> DataFrame:
    """``row`` (a row of ``docs``), its ``topic`` and ``n_tokens``, the ``probability``
    of its cell and whether it is ``drawn``."""
    columns = [F.col(f"`{name}`").alias(name) for name in docs.columns]
    rows = docs.select(
        F.struct(*columns).alias("row"), "source", "lang", topic_of(F.coalesce("text", F.lit(""))).alias("topic"), count_tokens(F.col("text")).alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", text_key()).alias("ticket"),
    )
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), work_dir(docs.sparkSession, "token-cells"))
    chances = fit_cells(cells, targets, share_drawn).select(*(F.col(name).alias(f"cell_{name}") for name in MARGINS), "probability")
    same_cell = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in MARGINS))
    number = F.shiftrightunsigned("ticket", 11) * F.lit(2.0**-53)
    probability = F.coalesce("probability", F.lit(1.0))
    return rows.join(chances, same_cell, "left").select("row", "topic", "n_tokens", probability.alias("probability"), (number < probability).alias("drawn"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``, as they are."""
    return draw_documents(docs, **options).filter("drawn").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` with its topic, tokens, probability and the draw."""
    drawn = draw_documents(read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang"))
    return drawn.select("row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "probability", "drawn")
