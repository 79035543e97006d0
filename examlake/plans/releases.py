"""Publishing with a condition: sound files only, one exam year, repaired place
names, or a copy that hides who the candidates are."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import CURATED_COLUMNS, CURATED_DDL, NULL_TOKENS, PRESENCE_COLUMNS, PRESENT, SCORE_COLUMNS
from ..functions.parsing import WHITE_SPACE, number_or_null, trimmed_text
from ..session import compiled_stages, shared_dir, stored
from .audits import NUMERIC_FIELDS, file_layout_check
from .comparisons import IDENTIFYING_COLUMNS
from .curation import curate_entries
from .publishing import (
    PARTITION_COLUMN,
    ensure_database,
    keyed_versions,
    publish_exam_table,
    read_registered,
    rebalance_by_state,
    register_table,
    sync_partitions,
    write_partitioned,
)


def join_same(left: DataFrame, right: DataFrame, columns) -> DataFrame:
    """Rows of ``left`` with the other columns of the ``right`` row that equals them in ``columns``, null being equal to null."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return left.join(other, same).drop(*[f"_{c}" for c in columns])


# --- sound files only -----------------------------------------------------------


def file_verdicts(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per delivery file its rows, its faults, and how many rows curation would keep.

    The raw rows are read once and reduced to one row per file before the manifest joins.
    """
    read = raw.select(
        "file_id",
        *[(~trimmed_text(c).isin(*NULL_TOKENS)).alias(f"said_{c}") for c in NUMERIC_FIELDS],
        *[number_or_null(c).alias(c) for c in NUMERIC_FIELDS],
    )
    bad = reduce(or_, [F.col(f"said_{c}") & F.col(c).isNull() for c in NUMERIC_FIELDS])
    complete = reduce(and_, [F.col(c) == PRESENT for c in PRESENCE_COLUMNS] + [F.col(c).isNotNull() for c in SCORE_COLUMNS])
    received = read.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("actual_rows"), F.count_if(bad).alias("bad_rows"), F.count_if(complete).alias("complete_rows")
    )
    layout = file_layout_check(manifest).select("file_id", F.size("missing_columns").alias("missing"), "encoding_ok")
    listed = manifest.select("file_id", "file_name", "declared_rows", F.lit(True).alias("listed")).join(layout, "file_id")
    both = listed.join(received, "file_id", "full_outer").fillna(0, ["actual_rows", "bad_rows", "complete_rows"])
    faults = {
        "bad_number": F.col("bad_rows") > 0,
        "missing_column": F.col("missing") > 0,
        "row_count": F.col("listed") & ~F.col("declared_rows").eqNullSafe(F.col("actual_rows")),
        "unknown_encoding": ~F.col("encoding_ok"),
        "unlisted_file": F.col("listed").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(present, F.lit(name)) for name, present in faults.items()]))
    judged = both.select("file_id", "file_name", "actual_rows", "complete_rows", found.alias("faults"))
    return judged.withColumn("accepted", F.size("faults") == 0)


def publish_accepted_files(
    spark: SparkSession, raw: DataFrame, manifest: DataFrame, path: str, database: str, table: str
) -> DataFrame:
    """Publish the rows of all files without a fault; returns what was decided on each file.

    Without any accepted file the table at ``path`` stays as it was. The verdicts, one row
    per file, are stored first: the raw rows then need not move to meet them.
    """
    verdicts = stored(file_verdicts(raw, manifest), "file_verdicts")
    accepted = verdicts.where("accepted").select("file_id")
    if not accepted.isEmpty():
        publish_exam_table(spark, raw.join(accepted, "file_id", "left_semi"), path, database, table)
    published = F.when(F.col("accepted"), F.col("complete_rows")).otherwise(0).alias("published_rows")
    return verdicts.select("file_id", "file_name", "actual_rows", "faults", "accepted", published)


# --- one exam year --------------------------------------------------------------

YEAR_PARTITIONS = ("ano", PARTITION_COLUMN)


def publish_exam_year(spark: SparkSession, raw: DataFrame, path: str, year: int, table: str | None = None) -> None:
    """Replace one exam year of the store at ``path``, which is partitioned by year and state.

    Each candidate counts once, in the latest delivered version. A version without a
    year, or with its last two digits only, belongs to ``year``; those of other years
    are left out. Only the year's own folder is written, in every state; without any
    candidate it stays as it was.
    """
    shared_dir(spark)
    ano = F.col("ano")
    # Stored before they are filtered: a filter would repeat the parsing of every field it looks at.
    with compiled_stages(spark):
        latest = keyed_versions(raw).select("deleted", *CURATED_COLUMNS).checkpoint()
    of_year = latest.where(~F.col("deleted") & (ano.isNull() | ano.isin(year, year % 100)))
    rows = of_year.select(*[c for c in CURATED_COLUMNS if c != "ano"])
    if rows.isEmpty():
        return
    write_partitioned(rebalance_by_state(rows), f"{path.rstrip('/')}/ano={year}")
    if table:
        sync_partitions(spark, table)


# --- repaired places ------------------------------------------------------------

PLACES_DDL = f"{CURATED_DDL}, co_municipio bigint"
# Accented Latin-1 letters and the letters they are compared as.
ACCENTED, PLAIN = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"


def comparable_name(name: str) -> Column:
    """A name without case, outer spaces and accents."""
    return F.translate(F.lower(F.btrim(F.col(name), F.lit(WHITE_SPACE + " "))), ACCENTED, PLAIN)


def repaired_places(raw: DataFrame, municipalities: DataFrame, states: DataFrame) -> DataFrame:
    """Curated rows with municipality and state as the reference lists name them, and ``co_municipio``.

    A municipality is found by its code, else by its name within the row's state, else,
    where the state is unknown, by a name that is unique in the country. The lists hold
    one row per place, so a large municipality is matched within the scan's tasks.
    """
    code = F.btrim("CO_MUNICIPIO_PROVA", F.lit(WHITE_SPACE))
    rows = curate_entries(raw, keep=("CO_MUNICIPIO_PROVA",)).select(
        *CURATED_COLUMNS,
        F.when(code.rlike("^[0-9]+$"), code.try_cast("bigint")).alias("_code"),
        comparable_name("municipio").alias("_name"),
        comparable_name("uf").alias("_state"),
    )
    known = states.select(F.col("uf").alias("_uf"), comparable_name("uf").alias("_state"))
    places = municipalities.select(
        F.struct(F.col("co_municipio").alias("co"), "nome", "uf").alias("place"), F.col("uf").alias("_uf"), comparable_name("nome").alias("_name")
    )

    def only(keys: list[str], name: str) -> DataFrame:
        alone = places.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.first("place").alias(name))
        return alone.where("n = 1").drop("n")

    by_code = places.select(F.col("place.co").alias("_code"), F.col("place").alias("by_code"))
    found = (
        rows.join(known, "_state", "left")
        .join(by_code, "_code", "left")
        .join(only(["_uf", "_name"], "by_name"), ["_uf", "_name"], "left")
        .join(only(["_name"], "by_unique_name"), "_name", "left")
        .withColumn("place", F.coalesce("by_code", "by_name", F.when(F.col("_uf").isNull(), F.col("by_unique_name"))))
    )
    repaired = {
        "municipio": F.coalesce("place.nome", "municipio").alias("municipio"),
        "uf": F.coalesce("place.uf", "_uf", "uf").alias("uf"),
    }
    return found.select(*[repaired.get(c, F.col(c)) for c in CURATED_COLUMNS], F.col("place.co").alias("co_municipio"))


def publish_repaired_places(
    spark: SparkSession, raw: DataFrame, municipalities: DataFrame, states: DataFrame, path: str, database: str, table: str
) -> DataFrame:
    """Publish the repaired rows by state with full overwrite; returns the registered table."""
    ensure_database(spark, database)
    write_partitioned(rebalance_by_state(repaired_places(raw, municipalities, states)), path)
    name = register_table(spark, database, table, path, ddl=PLACES_DDL)
    return read_registered(spark, name, extra=("co_municipio",))


# --- a copy for outsiders -------------------------------------------------------

# Columns that each level of the anonymous copy hides beyond those of the level before.
HIDDEN_BY_LEVEL = (
    (),
    ("escolaridade_pai", "escolaridade_mae"),
    ("municipio",),
    ("faixa_renda", "faixa_renda_ordem"),
    ("tipo_escola", "internet"),
)
PROFILE_COLUMNS = (*IDENTIFYING_COLUMNS, "faixa_renda_ordem")


def anonymous_levels(published: DataFrame, k: int) -> DataFrame:
    """The level at which each profile's rows can be released; none for those that must be withheld.

    Works on one row per profile, never on candidates.
    """
    shared_dir(published.sparkSession)
    waiting = published.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shown, released = list(PROFILE_COLUMNS), []
    for level, hidden in enumerate(HIDDEN_BY_LEVEL):
        shown = [c for c in shown if c not in hidden]
        groups = waiting.groupBy(*shown).agg((F.sum("n") >= k).alias("enough"))
        judged = join_same(waiting, groups, shown).checkpoint()
        released.append(judged.where("enough").select(*PROFILE_COLUMNS, F.lit(level).cast("bigint").alias("nivel")))
        waiting = judged.where("NOT enough").drop("enough")
    return reduce(DataFrame.unionByName, released)


def anonymous_copy(published: DataFrame, k: int = 5) -> DataFrame:
    """Candidates' rows in which at least ``k`` share every combination of descriptive columns.

    Rows are released as detailed as this allows: ``nivel`` counts the steps of
    ``HIDDEN_BY_LEVEL`` taken. Rows that stand out even then are withheld.
    """
    rows = join_same(published, anonymous_levels(published, k), PROFILE_COLUMNS)
    hidden_from = {c: level for level, columns in enumerate(HIDDEN_BY_LEVEL) for c in columns}

    def shown(c: str) -> Column:
        return F.when(F.col("nivel") < hidden_from[c], F.col(c)).alias(c) if c in hidden_from else F.col(c)

    return rows.select(*[shown(c) for c in CURATED_COLUMNS], "nivel")
