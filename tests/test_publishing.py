"""Publishing: full overwrite, partition refresh, restartable incremental
publishing and the registration-keyed upsert."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from examlake.plans import publishing
from examlake.plans.curation import curate_entries
from examlake.session import COMPILED_METHOD, METHOD_LIMIT
from examlake.sources.published import read_published

from .rows import raw_frame, raw_row


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((v is None, v or "") for v in r))


def test_publish_replaces_whole_dataset_and_registers(spark, scratch):
    path = os.path.join(scratch, "store")
    first = raw_frame(spark, [raw_row(1, SG_UF_PROVA="SE"), raw_row(2, SG_UF_PROVA="SP"), raw_row(3, SG_UF_PROVA=None)])
    result = publishing.publish_exam_table(spark, first, path, "test_db", "exams", )
    assert (result.rows_read, result.rows_present, result.rows_complete) == (3, 3, 3)
    table = publishing.read_registered(spark, result.table)
    assert _rows(table, "uf") == [("SE",), ("SP",), (None,)]
    second = raw_frame(spark, [raw_row(4, SG_UF_PROVA="SE")])
    publishing.publish_exam_table(spark, second, path, "test_db", "exams")
    again = publishing.read_registered(spark, "test_db.exams")
    assert _rows(again, "uf") == [("SE",)]
    assert not any(name.startswith("uf=SP") for name in os.listdir(path))
    publishing.publish_exam_table(spark, second, path, "test_db", "exams")
    assert publishing.read_registered(spark, "test_db.exams").count() == 1


def test_publish_reads_state_by_partition(spark, scratch):
    path = os.path.join(scratch, "store")
    raw = raw_frame(spark, [raw_row(1, SG_UF_PROVA="SE"), raw_row(2, SG_UF_PROVA="SP")])
    publishing.publish_exam_table(spark, raw, path, "test_db", "by_state")
    scan = read_published(spark, path).where(F.col("uf") == "SE")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(uf" in plan
    assert scan.count() == 1


def test_refresh_rewrites_only_new_states(spark, scratch):
    path = os.path.join(scratch, "store")
    old = curate_entries(raw_frame(spark, [raw_row(1, SG_UF_PROVA="SE"), raw_row(2, SG_UF_PROVA="SP"), raw_row(3, SG_UF_PROVA=None)]))
    publishing.write_partitioned(old, path)
    sp_files = sorted(os.listdir(os.path.join(path, "uf=SP")))
    new = curate_entries(raw_frame(spark, [raw_row(4, SG_UF_PROVA="SE", NU_NOTA_MT="900.0"), raw_row(5, SG_UF_PROVA=None)]))
    publishing.refresh_state_partitions(spark, new, path)
    assert sorted(os.listdir(os.path.join(path, "uf=SP"))) == sp_files
    got = read_published(spark, path)
    assert got.count() == 3
    assert _rows(got.where(F.col("uf") == "SE"), "nota_matematica") == [(900.0,)]


def test_incremental_publish_survives_a_stop_and_a_partial_write(spark, scratch):
    path = os.path.join(scratch, "inc")
    rows = [raw_row(i, file_id=1 + i % 4, hours=i % 4) for i in range(1, 41)]
    rows.append(raw_row(99, file_id=7, hours=10))  # a file missing from the manifest
    raw = raw_frame(spark, rows)
    manifest = spark.createDataFrame(
        [(f, f"lote_{f}.csv", raw_row(0, file_id=f, hours=f - 1)[-1]) for f in (1, 2, 3, 4)],
        "file_id bigint, file_name string, received_at timestamp",
    )
    assert publishing.incremental_publish(spark, raw, manifest, path, files_per_batch=1, max_batches=2) == 2
    # A stopped run left part of file 3 written but not recorded as committed.
    partial = curate_entries(raw.where("file_id = 3").limit(3), keep=("file_id",))
    publishing.write_partitioned(partial, path, mode="overwrite", overwrite="dynamic", by=("uf", "file_id"))
    publishing.incremental_publish(spark, raw, manifest, path, files_per_batch=2)
    publishing.incremental_publish(spark, raw, manifest, path, files_per_batch=2)
    got = publishing.read_incremental(spark, path)
    expected = curate_entries(raw, keep=("file_id",))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_upsert_keeps_latest_version_in_any_merge_order(spark, scratch):
    rows = [
        raw_row(1, file_id=1, hours=0, NU_NOTA_MT="400.0"),
        raw_row(1, file_id=2, hours=5, NU_NOTA_MT="800.0"),
        raw_row(2, file_id=1, hours=0),
        raw_row(2, file_id=2, hours=5, TP_PRESENCA_MT="0"),  # newer version fails: deleted
        raw_row(3, file_id=2, hours=5),
        raw_row(3, file_id=2, hours=5),  # repeated line
        raw_row(4, file_id=3, hours=9, NU_NOTA_CN="NA"),
    ]
    raw = raw_frame(spark, rows)
    expected = None
    for order in ([1, 2, 3], [3, 2, 1], [2, 3, 1]):
        path = os.path.join(scratch, f"keyed-{random.random()}")
        for f in order:
            publishing.upsert_latest(spark, raw.where(F.col("file_id") == f), path)
        got = sorted((r.inscricao, r.nota_matematica) for r in publishing.keyed_table(spark, path).collect())
        expected = expected or got
        assert got == expected == [(1, 800.0), (3, 500.0)]


def test_first_merge_writes_the_versions_as_they_are(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "keyed")
    with monkeypatch.context() as patched:
        patched.setattr(publishing, "latest_keyed", None)  # nothing is stored to merge with
        publishing.upsert_latest(spark, raw_frame(spark, [raw_row(1), raw_row(1, hours=1, NU_NOTA_MT="900.0")]), path)
    assert [r.nota_matematica for r in publishing.keyed_table(spark, path).collect()] == [900.0]


def test_merge_replaces_only_parts_it_touches(spark, scratch):
    path = os.path.join(scratch, "keyed")
    publishing.upsert_latest(spark, raw_frame(spark, [raw_row(n) for n in range(500)]), path)
    before = {part: os.listdir(os.path.join(path, part)) for part in os.listdir(path) if "=" in part}
    correction = raw_frame(spark, [raw_row(7, hours=1, NU_NOTA_MT="900.0")])
    for _ in range(2):  # a batch repeated after a stop changes nothing
        publishing.upsert_latest(spark, correction, path)
        table = publishing.keyed_table(spark, path)
        assert table.count() == 500 and table.where("nota_matematica = 900").count() == 1
    changed = [part for part, files in before.items() if os.listdir(os.path.join(path, part)) != files]
    assert len(before) == publishing.KEYED_PARTS and len(changed) == 1
    publishing.upsert_latest(spark, raw_frame(spark, []), path)
    assert publishing.keyed_table(spark, os.path.join(scratch, "new")).count() == 0


def test_funnel_counts_of_every_run_are_kept(spark, scratch):
    path = os.path.join(scratch, "store")
    assert publishing.published_runs(spark, path).count() == 0
    for rows in ([raw_row(1), raw_row(2, TP_PRESENCA_CN="0"), raw_row(3, NU_NOTA_CN="NA")], [raw_row(1)]):
        publishing.publish_exam_table(spark, raw_frame(spark, rows), path, "test_db", "with_runs")
    runs = publishing.published_runs(spark, path).orderBy("published_at").collect()
    assert [tuple(run)[1:] for run in runs] == [("test_db.with_runs", 3, 2, 1), ("test_db.with_runs", 1, 1, 1)]
    assert publishing.read_registered(spark, "test_db.with_runs").count() == 1


def test_batches_of_files_are_sized_by_rows(spark, scratch):
    raw = raw_frame(spark, [raw_row(i, file_id=i // 10, hours=i // 10) for i in range(60)])
    manifest = spark.createDataFrame([], "file_id bigint, received_at timestamp")
    path = os.path.join(scratch, "inc")
    assert publishing.incremental_publish(spark, raw, manifest, path, rows_per_batch=25) == 3
    assert publishing.read_incremental(spark, path).count() == 60


def test_files_of_a_batch_share_a_folder_per_state(spark, scratch):
    raw = raw_frame(spark, [raw_row(i, file_id=i // 10, hours=i // 10, SG_UF_PROVA="SE" if i % 2 else "SP") for i in range(10, 70)])
    manifest = spark.createDataFrame([], "file_id bigint, received_at timestamp")
    path = os.path.join(scratch, "inc")
    # A run that took other files together was stopped: its folder of file 2 stays, and is not read.
    stopped = curate_entries(raw.where("file_id IN (2, 3)"), keep=("file_id",)).withColumnRenamed("file_id", publishing.OWN_FILE)
    publishing.write_partitioned(stopped.withColumn("file_id", F.lit(2)), path, by=("uf", "file_id"))
    assert publishing.incremental_publish(spark, raw, manifest, path, files_per_batch=3) == 2
    for state in ("uf=SE", "uf=SP"):
        assert sorted(os.listdir(os.path.join(path, state))) == ["file_id=1", "file_id=2", "file_id=4"]
    expected = curate_entries(raw, keep=("file_id",))
    assert sorted(map(tuple, publishing.read_incremental(spark, path).collect())) == sorted(map(tuple, expected.collect()))


def test_writes_run_in_methods_that_get_compiled(spark, scratch, monkeypatch):
    before, seen = spark.conf.get(METHOD_LIMIT), []
    given = curate_entries(raw_frame(spark, [raw_row(1)]))
    partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *by: seen.append(spark.conf.get(METHOD_LIMIT)) or partition_by(self, *by))
    publishing.write_partitioned(given, os.path.join(scratch, "store"))
    assert seen == [COMPILED_METHOD] and spark.conf.get(METHOD_LIMIT) == before


def test_publish_writes_quarantine_apart(spark, scratch):
    states = spark.createDataFrame([("SE", "Nordeste")], "uf string, regiao string")
    raw = raw_frame(spark, [raw_row(1), raw_row(2, SG_UF_PROVA="ZZ"), raw_row(3, NU_NOTA_CN="abc", TP_PRESENCA_CN="0")])
    quarantine = os.path.join(scratch, "quarantine")
    result = publishing.publish_exam_table(
        spark, raw, os.path.join(scratch, "store"), "test_db", "with_quarantine", quarantine_path=quarantine, states=states
    )
    assert result.rows_complete == 2
    got = {r.NU_INSCRICAO: r.reasons for r in spark.read.parquet(quarantine).collect()}
    assert got == {2: ["unknown_state"], 3: ["bad_number"]}
