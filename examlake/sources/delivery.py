"""Reading delivered exam files: by column name, then typed.

Delivery files are Latin-1, ``;``-separated text with a header. Their layouts
differ (column order, extra columns), so columns are always picked by name
and never by position. Parsing is a projection of column expressions; it adds
no shuffle and keeps every row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import RAW_TEXT_COLUMNS, SOURCE_COLUMNS
from ..functions.parsing import parse_as, parse_integral

# Charset name Spark's CSV reader accepts for Latin-1 files.
LATIN1 = "ISO-8859-1"


class MissingColumnsError(ValueError):
    """A delivery lacks required source columns."""

    def __init__(self, missing: list[str], source: str = "input"):
        self.missing = missing
        super().__init__(f"{source} lacks required column(s): {', '.join(missing)}")


def require_columns(df: DataFrame, names, source: str = "input") -> None:
    """Fail, naming them, when any of ``names`` is not a column of ``df``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing, source)


def select_source_columns(df: DataFrame, keep=(), columns=None, source: str = "input") -> DataFrame:
    """``keep`` columns then the source columns, selected by name.

    Catalyst prunes the rest at the scan, so a wide delivery is read narrow.
    """
    names = list(columns or [c for c, _ in SOURCE_COLUMNS])
    require_columns(df, [*keep, *names], source)
    return df.select(*keep, *names)


def csv_scan(spark: SparkSession, paths, encoding: str = LATIN1, sep: str = ";") -> DataFrame:
    """Read delivery files as text columns named by their header.

    Every field stays a string, so no value is lost to type inference; quoted
    fields with doubled quotes are read as one field. Spark splits large files
    into parallel tasks by itself. A file whose header differs from the first
    one's fails instead of being read by position.
    """
    return spark.read.csv(
        paths,
        sep=sep,
        header=True,
        encoding=encoding,
        quote='"',
        escape='"',
        inferSchema=False,
        enforceSchema=False,
        mode="PERMISSIVE",
    )


def union_batches(frames) -> DataFrame:
    """UNION ALL of same-named batches, duplicates kept, matched by column name."""
    frames = list(frames)
    if not frames:
        raise ValueError("no batches to combine")
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_entries(raw: DataFrame, keep=("NU_INSCRICAO", "file_id"), strict: bool = True) -> DataFrame:
    """Typed view of raw deliveries: ``keep`` columns plus the 17 source fields.

    A numeric field that, trimmed, is empty or a missing-value token becomes null;
    integral codes accept a fractional zero (``'1.0'``) and null a real fraction.
    A text field keeps its delivered spelling, blanks included, and is null only
    where it is exactly such a token. With ``strict`` any other text in a numeric
    field fails the job, naming the field.
    """
    names = [c for c, _ in SOURCE_COLUMNS]
    require_columns(raw, [*keep, *names], "delivery")
    return raw.select(
        *[F.col(k) for k in keep],
        *[parse_as(F.col(c), kind, name=c, strict=strict).alias(c) for c, kind in SOURCE_COLUMNS],
    )


def _scan_name(spark: SparkSession, path: str) -> str:
    """``path`` spelt the way scans report it: qualified and percent-encoded."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", system.makeQualified(hadoop).toUri().toString())


def read_csv_files(spark: SparkSession, paths, encoding: str = LATIN1) -> DataFrame:
    """Delivered CSV files that no manifest lists, as raw rows; ids follow the order given.

    The header of each file, read first, tells its layout.
    """
    headers = [";".join(csv_scan(spark, path, encoding=encoding).columns) for path in paths]
    return read_delivery_files(spark, [(i, *file, None) for i, file in enumerate(zip(paths, headers), 1)], encoding)


def read_delivery_files(spark: SparkSession, deliveries, encoding: str = LATIN1) -> DataFrame:
    """Delivered CSV files as raw rows shaped like the landing table.

    ``deliveries`` lists ``(file_id, path, header, received_at)`` for every
    file. Files are grouped by header layout and each layout is read in one
    parallel scan by column name, so a file with other column order or extra
    columns never shifts values; the layouts are then combined by name. A
    layout lacking a required column fails, naming it. Each row gets its
    file's id and reception time from the list, matched by whole path.
    """
    layouts: dict[str, list[tuple[int, str, object]]] = defaultdict(list)
    for file_id, path, header, received_at in deliveries:
        layouts[header].append((file_id, path, received_at))
    unlisted = F.raise_error(F.concat(F.lit("rows of a file that is not listed: "), "_file")).cast("bigint")
    frames = []
    for header, items in layouts.items():
        scan = csv_scan(spark, [path for _, path, _ in items], encoding=encoding)
        require_columns(scan, ["NU_INSCRICAO", *[c for c, _ in SOURCE_COLUMNS]], f"layout {header[:60]!r}")
        names = spark.createDataFrame(
            [(_scan_name(spark, path), file_id, received_at) for file_id, path, received_at in items],
            "_file string, file_id bigint, received_at timestamp",
        )
        present = set(scan.columns)
        rows = scan.select(
            parse_integral(F.col("NU_INSCRICAO"), name="NU_INSCRICAO").alias("NU_INSCRICAO"),
            *[
                (F.col(c) if c in present else F.lit(None).cast("string")).alias(c)
                for c in RAW_TEXT_COLUMNS
            ],
            F.regexp_replace(F.input_file_name(), "^file:/+", "file:/").alias("_file"),
        )
        frames.append(rows.join(names, "_file", "left").withColumn("file_id", F.coalesce("file_id", unlisted)).drop("_file"))
    return union_batches(frames)
