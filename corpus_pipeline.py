"""Prepares a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on,
with the columns of the table ``documents``; the last returns what the token files
hold. Between stages the documents are written as Parquet and read again, so a lost
executor repeats at most one stage.

Null texts count as empty, and rows without an id are documents like any other. Where
near duplicates tie, one row stays: that of the smallest id. The same documents are drawn
again in a second run. Without documents every stage, and the result, is empty. Columns
beyond those of ``documents`` are carried through to the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examlake.llm import decontamination, near_dedup, quality, source_mixing, token_files
from examlake.llm.files import stored
from examlake.session import work_dir
from examlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality discriminant accepts."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a substantial share of benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn towards target shares of source, language and topic."""
    return source_mixing.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files."""
    return token_files.token_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
