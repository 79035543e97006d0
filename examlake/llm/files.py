"""Binary files in the folder that driver and executors share.

Tasks write and read through the file system named by the path, so the same
code works on a local disk, HDFS or an object store. A task writes under a name
of its own; only files listed in the manifest of the finished job count, so
files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_name(folder: str, label: str, suffix: str) -> str:
    """An unused file path; each attempt of a task gets another."""
    return f"{folder.rstrip('/')}/{label}-{uuid.uuid4().hex}{suffix}"


def open_output(uri: str) -> BinaryIO:
    system, path = _resolve(uri)
    if isinstance(system, fs.LocalFileSystem):
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path)


def open_input(uri: str) -> BinaryIO:
    """A file opened for reads at any offset."""
    system, path = _resolve(uri)
    return system.open_input_file(path)


def read_range(source: BinaryIO, start: int, length: int) -> bytes:
    """Exactly ``length`` bytes from ``start``."""
    source.seek(start)
    data = source.read(length)
    if len(data) != length:
        raise EOFError(f"file ends within the range {start}+{length}")
    return data


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back.

    Its side effects then happen once, and later steps survive lost executors.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The rows of a manifest of files, dealt out one by one."""
    count = manifest.agg(F.count("*")).first()[0]
    return manifest.repartition(max(1, count))
