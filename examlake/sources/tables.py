"""Reading the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the raw deliveries (``exam_entries``), their manifest (``exam_files``), the
curated store (``exam_published``) and two reference lists
(``municipalities``, ``federation_units``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import CURATED_COLUMNS
from .published import read_published

PUBLISHED_SETTING = "spark.examlake.published"
ENTRIES = "exam_entries"
FILES = "exam_files"
PUBLISHED = "exam_published"
MUNICIPALITIES = "municipalities"
STATES = "federation_units"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``; columns are pruned lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered rows, every source field as text."""
    return read_table(spark, data_dir, ENTRIES)


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery manifest: one row per delivered file."""
    return read_table(spark, data_dir, FILES)


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated store, as the reports read it.

    The setting ``spark.examlake.published`` names another store: a path (with a
    slash) or a catalog table.
    """
    store = spark.conf.get(PUBLISHED_SETTING, None)
    if not store:
        return read_table(spark, data_dir, PUBLISHED)
    return read_published(spark, store) if "/" in store else spark.table(store).select(*CURATED_COLUMNS)


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference list of municipality codes, names and states."""
    return read_table(spark, data_dir, MUNICIPALITIES)


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference list of the state codes and their regions."""
    return read_table(spark, data_dir, STATES)
