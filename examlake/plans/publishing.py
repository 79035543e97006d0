"""Publishing the curated table: full overwrite, partition refresh, incremental
file-by-file publishing, and a registration-keyed table of latest versions.

The store is Parquet partitioned by ``uf``, so a state's rows are read by a
filter on ``uf`` alone. Before a write the rows are rebalanced by state: each
state is written by a few tasks (adaptive execution splits a hot state into
several), so the store holds a few large files per state instead of one small
file per state and input task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import CURATED_COLUMNS, CURATED_DDL, SOURCE_COLUMN_NAMES
from ..session import compiled_stages, shared_dir
from ..sources.delivery import require_columns, typed_entries
from .audits import latest_entry_per_candidate, quarantined_rows
from .curation import (
    all_present,
    all_scores,
    curate_entries,
    derive,
    drop_coded_columns,
    rename_columns,
    text_funnel_columns,
)

PARTITION_COLUMN = "uf"


@dataclass(frozen=True)
class PublishResult:
    """Where the table went and how many rows passed each curation step, as ``published_runs`` keeps them."""

    path: str
    table: str
    rows_read: int
    rows_present: int
    rows_complete: int


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def read_if_any(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet rows under ``path``; none before anything was written there."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the catalog database unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def _table_detail(spark: SparkSession, table: str, field: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect():
        if row[0] == field:
            return row[1]
    return None


def _table_location(spark: SparkSession, table: str) -> str | None:
    return _table_detail(spark, table, "Location")


def sync_partitions(spark: SparkSession, table: str) -> None:
    """Bring the catalog's partition list in line with the folders, when the
    catalog tracks partitions, and drop cached file listings."""
    if _table_detail(spark, table, "Partition Provider") == "Catalog":
        spark.sql(f"MSCK REPAIR TABLE {_quote(table)} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _same_location(a: str, b: str) -> bool:
    return a.rstrip("/").removeprefix("file:") == b.rstrip("/").removeprefix("file:")


def register_table(
    spark: SparkSession, database: str, table: str, path: str, ddl: str = CURATED_DDL, partition: str = PARTITION_COLUMN
) -> str:
    """Register the Parquet dataset at ``path`` as an external partitioned table.

    An existing entry for another location is replaced (only the entry: the
    table is external, so no data file is touched). The partition list is
    synchronised with the folders when the catalog tracks partitions.
    """
    ensure_database(spark, database)
    name = f"{database}.{table}"
    current = _table_location(spark, name)
    if current is not None and not _same_location(current, path):
        spark.sql(f"DROP TABLE {_quote(name)}")
        current = None
    if current is None:
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({ddl}) USING parquet "
            f"PARTITIONED BY ({partition}) LOCATION '{path}'"
        )
    sync_partitions(spark, name)
    return name


def read_registered(spark: SparkSession, name: str, extra=()) -> DataFrame:
    """The registered table, curated columns in publishing order, then ``extra`` ones."""
    return spark.table(name).select(*CURATED_COLUMNS, *extra)


def rebalance_by_state(df: DataFrame) -> DataFrame:
    """Rows grouped by state for writing, with hot states split by adaptive execution."""
    return df.hint("rebalance", PARTITION_COLUMN)


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite", overwrite: str = "static", by=(PARTITION_COLUMN,)) -> None:
    """Write Parquet partitioned by ``by``.

    ``overwrite='static'`` replaces the whole dataset (states absent from the
    new rows disappear); ``'dynamic'`` replaces only the partitions the new
    rows touch.
    """
    with compiled_stages(df.sparkSession):
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(*by)
            .parquet(path)
        )


RUNS_DDL = "published_at timestamp, table string, rows_read bigint, rows_present bigint, rows_complete bigint"


def _runs_path(path: str) -> str:
    return f"{path.rstrip('/')}_runs"


def published_runs(spark: SparkSession, path: str) -> DataFrame:
    """The funnel counts of every run that published the table at ``path``.

    They lie beside the table, so a full overwrite of it keeps them.
    """
    return read_if_any(spark, _runs_path(path), RUNS_DDL)


def publish_exam_table(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    database: str,
    table: str,
    quarantine_path: str | None = None,
    states: DataFrame | None = None,
) -> PublishResult:
    """The batch job: read deliveries by name, curate, publish, register.

    The funnel counts are observed during the single write pass, so no extra
    scan is needed to audit the run, and kept beside the table. With ``quarantine_path`` (a folder that
    must not exist yet) and ``states`` the rows that cannot be used as
    delivered are also written apart, with all their fields and their reasons.
    """
    require_columns(raw, SOURCE_COLUMN_NAMES, "delivery")
    funnel = Observation("ingest_funnel")
    observed = raw.observe(funnel, *text_funnel_columns())
    curated = curate_entries(observed)
    ensure_database(spark, database)
    write_partitioned(rebalance_by_state(curated), path, mode="overwrite", overwrite="static")
    counts = funnel.get
    name = register_table(spark, database, table, path)
    if quarantine_path is not None and states is not None:
        quarantined_rows(raw, states).write.mode("errorifexists").parquet(quarantine_path)
    passed = [int(counts.get(step, 0)) for step in ("rows_read", "rows_present", "rows_complete")]
    run = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(name).alias("table"), *[
        F.lit(n).cast("bigint").alias(step) for step, n in zip(("rows_read", "rows_present", "rows_complete"), passed)
    ])
    run.write.mode("append").parquet(_runs_path(path))
    return PublishResult(path, name, *passed)


def refresh_state_partitions(spark: SparkSession, new_rows: DataFrame, path: str, table: str | None = None) -> None:
    """Republish only the states present in ``new_rows``.

    Dynamic partition overwrite rewrites exactly the ``uf`` folders the new
    rows touch (the null state included, as its default partition); every
    other state's files stay as they are. The catalog's partition list is
    brought up to date afterwards.
    """
    write_partitioned(rebalance_by_state(new_rows.select(*CURATED_COLUMNS)), path, mode="overwrite", overwrite="dynamic")
    if table:
        sync_partitions(spark, table)


# --- incremental publishing ----------------------------------------------------

LEDGER = "_committed_files"
# A row's own delivery file; its folder is named after the first file of the batch.
OWN_FILE = "arquivo"
INCREMENTAL_DDL = f"file_id bigint, {OWN_FILE} bigint, {CURATED_DDL}"


def _ledger_path(path: str) -> str:
    return f"{path.rstrip('/')}/{LEDGER}"


LEDGER_DDL = "file_id bigint, committed_at timestamp, folder bigint"


def committed_files(spark: SparkSession, path: str) -> DataFrame:
    """File ids recorded as fully published at ``path`` (empty at first)."""
    return read_if_any(spark, _ledger_path(path), LEDGER_DDL).select("file_id")


def delivery_order(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every delivery file with its reception time and number of rows: the manifest's
    files plus files that only appear in the rows. One row per file."""
    seen = raw.groupBy("file_id").agg(F.max("received_at").alias("_seen_at"), F.count(F.lit(1)).alias("n_rows"))
    listed = manifest.select("file_id", "received_at")
    both = listed.join(seen, "file_id", "full_outer")
    received_at = F.coalesce("received_at", "_seen_at").alias("received_at")
    return both.select("file_id", received_at, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def incremental_publish(
    spark: SparkSession,
    raw: DataFrame,
    manifest: DataFrame,
    path: str,
    files_per_batch: int = 1_000,
    max_batches: int | None = None,
    rows_per_batch: int = 50_000_000,
) -> int:
    """Publish pending delivery files in reception order, each exactly once.

    A batch takes files until it has ``rows_per_batch`` rows or ``files_per_batch``
    files, so small files share a scan and a stop repeats a bounded amount of work.
    Each batch of files is curated and written with dynamic partition
    overwrite into ``uf=<state>/file_id=<first file of the batch>`` folders, so
    their number grows with the batches, not with the files. Then its file ids
    are appended to a ledger, with the folder that holds them. A restart skips
    files in the ledger; files whose rows were partly written before a stop are
    not in the ledger, so they are redone. That replaces the folders they were in,
    or, where the files now fall into another batch, leaves the old rows in a folder
    that the ledger does not name for them: see :func:`read_incremental`. Returns
    the number of batches written in this run.
    """
    order = delivery_order(raw, manifest).cache()
    batches = 0
    try:
        while max_batches is None or batches < max_batches:
            pending = order.join(committed_files(spark, path), "file_id", "left_anti")
            batch, n_rows = [], 0
            for file in pending.orderBy("received_at", "file_id").limit(files_per_batch).collect():
                if batch and n_rows + file.n_rows > rows_per_batch:
                    break
                batch.append(file.file_id)
                n_rows += file.n_rows
            if not batch:
                break
            # The batch's ids are a short literal list, pushed into the scan so
            # that row groups of other files are skipped by their statistics.
            rows = raw.where(F.col("file_id").isin(*batch))
            curated = curate_entries(rows, keep=("file_id",)).withColumnRenamed("file_id", OWN_FILE)
            folder = F.lit(batch[0]).cast("bigint")
            ids = spark.createDataFrame([(i,) for i in batch], "file_id bigint")
            write_partitioned(
                rebalance_by_state(curated.withColumn("file_id", folder)),
                path, mode="overwrite", overwrite="dynamic", by=(PARTITION_COLUMN, "file_id"),
            )
            committed = ids.select("file_id", F.current_timestamp().alias("committed_at"), folder.alias("folder"))
            committed.coalesce(1).write.mode("append").parquet(_ledger_path(path))
            batches += 1
    finally:
        order.unpersist()
    return batches


def read_incremental(spark: SparkSession, path: str) -> DataFrame:
    """Rows published incrementally at ``path``: ``file_id`` then the curated columns.

    Only rows in the folder that the ledger names for their file count, so nothing that
    a stopped run left behind is read. Stores with one folder per file are read as well.
    """
    rows = spark.read.schema(INCREMENTAL_DDL).parquet(path).withColumnRenamed("file_id", "folder")
    ledger = read_if_any(spark, _ledger_path(path), LEDGER_DDL)
    committed = ledger.select("file_id", F.coalesce("folder", "file_id").alias("folder"))
    own = rows.withColumn("file_id", F.coalesce(OWN_FILE, "folder"))
    return own.join(committed, ["file_id", "folder"], "left_semi").select("file_id", *CURATED_COLUMNS)


# --- registration-keyed table of latest versions ------------------------------

KEYED_VERSION = ("received_at", "file_id")
KEYED_COLUMNS = ("inscricao", *KEYED_VERSION, "deleted", *CURATED_COLUMNS)


def keyed_versions(raw: DataFrame) -> DataFrame:
    """Each registration's newest delivered version in keyed form.

    The newest raw row per registration is picked first (a partial-aggregated
    ``max`` over the version order), so only one row per registration is
    parsed and decoded. Rows failing curation become tombstones
    (``deleted``), so an older version merged later can never bring the
    registration back.
    """
    newest = latest_entry_per_candidate(raw)
    typed = typed_entries(newest, keep=("NU_INSCRICAO", "received_at", "file_id"))
    passes = all_present() & all_scores()
    derived = rename_columns(drop_coded_columns(derive(typed.withColumn("_passes", passes))))
    return derived.select(
        F.col("NU_INSCRICAO").alias("inscricao"),
        *KEYED_VERSION,
        (~F.col("_passes")).alias("deleted"),
        *CURATED_COLUMNS,
    )


def latest_keyed(rows: DataFrame) -> DataFrame:
    """One row per registration: the greatest (received_at, file_id), exact ties
    broken by the remaining fields so the choice never depends on merge order."""
    rest = [c for c in KEYED_COLUMNS if c not in ("inscricao", *KEYED_VERSION)]
    packed = F.struct(*[F.col(c) for c in (*KEYED_VERSION, *rest)])
    best = rows.groupBy("inscricao").agg(F.max(packed).alias("_v"))
    return best.select("inscricao", *[F.col(f"_v.{c}").alias(c) for c in (*KEYED_VERSION, *rest)])


KEYED_DDL = (
    "inscricao bigint, received_at timestamp, file_id bigint, deleted boolean, " + CURATED_DDL
)


# The keyed table is split by registration into this many folders; it must stay the
# same for as long as a table is in use.
KEYED_PARTS = 64
KEYED_PART = "parte"


def _keyed_part(registration: str) -> Column:
    return F.pmod(F.xxhash64(registration), F.lit(KEYED_PARTS)).cast("int")


def read_keyed(spark: SparkSession, path: str, include_deleted: bool = False) -> DataFrame:
    """The newest version of every registration in the keyed table at ``path``."""
    rows = read_if_any(spark, path, f"{KEYED_DDL}, {KEYED_PART} int")
    return rows if include_deleted else rows.where(~F.col("deleted"))


def upsert_latest(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Merge raw deliveries into the keyed table at ``path``.

    Only the parts that hold a delivered registration are read, merged and
    replaced. The merged rows are checkpointed first, since a table cannot be read
    while it is overwritten; where nothing is stored yet, the delivered versions are
    written as they are. A newer version always wins, so batches may come in any
    order, and merging a batch again after a stop changes nothing.
    """
    delivered = _keyed_part("NU_INSCRICAO").alias(KEYED_PART)
    parts = [row[0] for row in raw.select(delivered).distinct().collect()]
    if not parts:
        return
    shared_dir(spark)
    stored = read_keyed(spark, path, include_deleted=True).where(F.col(KEYED_PART).isin(parts)).drop(KEYED_PART)
    merged = keyed_versions(raw)
    if not stored.isEmpty():
        merged = latest_keyed(stored.unionByName(merged)).checkpoint()
    parted = merged.withColumn(KEYED_PART, _keyed_part("inscricao")).hint("rebalance", KEYED_PART)
    write_partitioned(parted, path, overwrite="dynamic", by=(KEYED_PART,))


def keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Live registrations of the keyed table: ``inscricao`` plus the curated columns."""
    return read_keyed(spark, path).select("inscricao", *CURATED_COLUMNS)
