"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# The JVM never compiles a method with more bytecode than this but interprets it for every
# row. Spark then runs a stage operator by operator instead, in methods of their own.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD = "8000"

# Settings every job of the library relies on. Adaptive execution re-plans
# shuffles at run time (coalescing small partitions, splitting skewed ones);
# timestamps are read and written in UTC; checkpoint files are removed once
# the data they hold is no longer referenced.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    METHOD_LIMIT: COMPILED_METHOD,
}


def build_session(
    master: str | None = None,
    app_name: str = "examlake",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the library's recommended settings.

    On a cluster leave ``master`` unset so that ``spark-submit`` decides, and
    size ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def compiled_stages(spark: SparkSession):
    """What runs inside keeps its generated methods small enough to be compiled; the session's own limit comes back afterwards."""
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, min(before, COMPILED_METHOD, key=int))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go there, because every executor can
    reach it. Only a local session without the setting gets a fresh private
    folder, which is then registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="examlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to a new folder under the shared folder and read back.

    Spark then knows their real size, and a join sends them to every task only while
    they are below its own broadcast limit.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in uri:
        return None
    return os.path.abspath(uri)
