"""Reading the curated store.

The store is Parquet partitioned by ``uf``. A state's rows are read by a
filter on ``uf`` alone, which Spark turns into partition pruning; national
reports read only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import CURATED_COLUMNS, CURATED_DDL

# Columns the national comparison reads from every partition.
NATIONAL_COLUMNS = ("uf", "media_geral", "tipo_escola", "faixa_renda", "faixa_renda_ordem", "internet")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The curated store at ``path`` with its declared schema, columns in order.

    The declared schema lets an empty or partly written store be read, and
    puts the partition column back in its place.
    """
    return spark.read.schema(CURATED_DDL).parquet(path).select(*CURATED_COLUMNS)


def partition_scan(df: DataFrame, uf: str) -> DataFrame:
    """Every row of one state (exact, case-sensitive), all columns."""
    return df.where(F.col("uf") == F.lit(uf))


def column_scan(df: DataFrame, columns=NATIONAL_COLUMNS) -> DataFrame:
    """The named columns of every row; the scan reads nothing else."""
    return df.select(*columns)
