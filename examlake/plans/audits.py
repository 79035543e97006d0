"""Audits of raw deliveries: attendance, essays, versions, files and codes.

These jobs read the raw landing table, where every source field is text.
They aggregate before any join, so a reference list is joined to one row per
code or per file, never to the raw rows; the only row-level joins are
against lists whose size is checked before they are broadcast.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import (
    ABSENT,
    ACCEPTED_ENCODINGS,
    ELIMINATED,
    INCOME_BANDS,
    NULL_TOKENS,
    INTERNET_ACCESS,
    PRESENCE_COLUMNS,
    PRESENT,
    RAW_COLUMNS,
    RAW_TEXT_COLUMNS,
    SCHOOL_TYPES,
    SCORE_COLUMNS,
    SOURCE_COLUMN_NAMES,
    TESTS,
)
from ..functions.parsing import number_or_null, parse_double, parse_integral, parse_text, trimmed_text
from ..functions.decoding import decode_income, decode_internet, decode_school, label_ordinal
from ..operators.grouping import count_if
from ..operators.packing import pack_text, packed_fields, unpack_text
from ..operators.ranking import top_k
from ..operators.versions import earliest_per_key, latest_per_key
from ..sources.delivery import typed_entries
from .curation import curate_entries, curated_mean_or_null

# Version order of a registration's rows: reception time, then delivery file.
VERSION_ORDER = ("received_at", "file_id")


def attendance_by_state(raw: DataFrame) -> DataFrame:
    """Present, absent, eliminated and other counts per delivered state and test.

    One pass computes all sixteen counts per state; the small result is then
    turned into one row per (state, test).
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for test, column in zip(TESTS, PRESENCE_COLUMNS):
        flag = parse_integral(F.col(column), name=column, strict=False)
        aggs += [
            count_if(flag == F.lit(PRESENT), f"{test}_present"),
            count_if(flag == F.lit(ABSENT), f"{test}_absent"),
            count_if(flag == F.lit(ELIMINATED), f"{test}_eliminated"),
        ]
    per_state = raw.groupBy(F.col("SG_UF_PROVA").alias("uf")).agg(*aggs)
    tests = F.array(
        *[
            F.struct(
                F.lit(t).alias("test"),
                F.col(f"{t}_present").alias("present"),
                F.col(f"{t}_absent").alias("absent"),
                F.col(f"{t}_eliminated").alias("eliminated"),
            )
            for t in TESTS
        ]
    )
    long = per_state.select("uf", "n_rows", F.explode(tests).alias("t"))
    return long.select(
        "uf",
        "t.test",
        "n_rows",
        "t.present",
        "t.absent",
        "t.eliminated",
        (F.col("n_rows") - F.col("t.present") - F.col("t.absent") - F.col("t.eliminated")).alias("other"),
    )


def essay_status_by_state(raw: DataFrame) -> DataFrame:
    """Rows, rows with an essay score and rows scoring zero, per state and essay status."""
    status = parse_integral(F.col("TP_STATUS_REDACAO"), strict=False)
    score = parse_double(F.col("NU_NOTA_REDACAO"), strict=False)
    return raw.groupBy(F.col("SG_UF_PROVA").alias("uf"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(score.isNotNull(), "with_score"),
        count_if(score == F.lit(0.0), "zero_score"),
    )


def latest_entry_per_candidate(raw: DataFrame) -> DataFrame:
    """Each registration's newest delivered row, all columns as delivered.

    The texts are packed while rows are sorted and moved.
    """
    packed = raw.select("NU_INSCRICAO", *VERSION_ORDER, pack_text(RAW_TEXT_COLUMNS).alias("_line"))
    latest = latest_per_key(packed, "NU_INSCRICAO", VERSION_ORDER)
    return latest.select("NU_INSCRICAO", *unpack_text("_line", RAW_TEXT_COLUMNS), "file_id", "received_at")


def earliest_entry_per_candidate(raw: DataFrame) -> DataFrame:
    """Each registration's first delivered row, all columns as delivered."""
    earliest = earliest_per_key(raw, "NU_INSCRICAO", VERSION_ORDER, columns=RAW_COLUMNS)
    return earliest.select(*RAW_COLUMNS)


def candidate_version_history(raw: DataFrame) -> DataFrame:
    """Every version of each candidate's delivered entry, with the time it was valid.

    Rows go by reception time, then file. A version starts where any delivered field
    differs from the row before; repeated lines and unchanged re-deliveries start none.
    Rows move once, with their texts packed, straight from the scan: sorting them there
    would take memory for a whole split of the input.
    """
    packed = raw.select("NU_INSCRICAO", *VERSION_ORDER, pack_text(RAW_TEXT_COLUMNS).alias("line"))
    lines = packed.repartition("NU_INSCRICAO").groupBy("NU_INSCRICAO", *VERSION_ORDER).agg(F.min("line").alias("line"))
    order = Window.partitionBy("NU_INSCRICAO").orderBy(*VERSION_ORDER)
    seen = lines.withColumn("before", F.lag("line").over(order))
    versions = seen.where(F.col("before").isNull() | (F.col("line") != F.col("before"))).select(
        "*", F.row_number().over(order).cast("bigint").alias("version"), F.lead("received_at").over(order).alias("valid_to")
    )
    now, before = packed_fields("line"), packed_fields("before")
    places = sorted((c, i) for i, c in enumerate(RAW_TEXT_COLUMNS))
    differs = F.array_compact(F.array(*[F.when(now[i] != before[i], F.lit(c)) for c, i in places]))
    return versions.select(
        "NU_INSCRICAO",
        "version",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"),
        "file_id",
        *unpack_text("line", RAW_TEXT_COLUMNS),
    )


def duplicate_registrations(raw: DataFrame) -> DataFrame:
    """Registrations delivered more than once, with rows, versions and files.

    Rows travel as a hash of their columns: identical lines of a file collapse
    in every task, then each registration's distinct versions are counted. No
    step moves whole rows or gathers a hot registration's rows in one task.
    """
    line = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in RAW_COLUMNS])
    distinct_rows = raw.groupBy("NU_INSCRICAO", "file_id", "received_at", line.alias("_line")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("NU_INSCRICAO").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("file_id").alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per_key.where(F.col("n_rows") > F.lit(1))


def correction_impact(raw: DataFrame) -> DataFrame:
    """How the curated overall mean of re-delivered registrations changed.

    Per registration, the first and the latest rows are found in one
    aggregation; only registrations whose two rows come from different files
    are kept. A mean is null when that row would not pass curation.
    """
    delivered = raw.withColumn("_uf", F.col("SG_UF_PROVA"))
    typed = typed_entries(delivered, keep=("NU_INSCRICAO", "file_id", "received_at", "_uf"))
    rows = typed.select(
        "NU_INSCRICAO", "received_at", "file_id",
        curated_mean_or_null().alias("media"), F.col("_uf").alias("uf"),
    )
    version = F.struct("received_at", "file_id", "media", "uf")
    both = rows.groupBy("NU_INSCRICAO").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    changed = both.where(F.col("first.file_id") != F.col("last.file_id"))
    return changed.select(
        F.col("NU_INSCRICAO").alias("inscricao"),
        F.col("last.uf").alias("uf"),
        F.col("first.media").alias("media_antes"),
        F.col("last.media").alias("media_depois"),
        (F.col("last.media") - F.col("first.media")).alias("delta"),
    )


def delivery_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Declared against received rows per file, plus files missing from the manifest."""
    received = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    joined = manifest.select("file_id", "file_name", "declared_rows").join(received, "file_id", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0).cast("bigint"))
    return joined.select(
        "file_id",
        "file_name",
        "declared_rows",
        actual.alias("actual_rows"),
        F.coalesce(F.col("declared_rows") == actual, F.lit(False)).alias("matches"),
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def file_layout_check(manifest: DataFrame, required=SOURCE_COLUMN_NAMES, encodings=ACCEPTED_ENCODINGS) -> DataFrame:
    """Per delivery file: required columns its header lacks and whether its charset is accepted."""
    names = F.transform(F.split(F.col("header"), ";"), _strip)
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in required]), names))
    encoding_ok = F.coalesce(F.lower(_strip(F.col("encoding"))).isin(*encodings), F.lit(False))
    checked = manifest.select("file_id", missing.alias("missing_columns"), encoding_ok.alias("encoding_ok"))
    return checked.withColumn("ok", (F.size("missing_columns") == F.lit(0)) & F.col("encoding_ok"))


def municipality_code(c: Column | str = "CO_MUNICIPIO_PROVA") -> Column:
    """Municipality code when the trimmed text is a whole number, else null."""
    column = F.col(c) if isinstance(c, str) else c
    return parse_integral(column, strict=False)


def municipality_name_mismatch(raw: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Delivered names that differ from the reference name of their code, or unknown codes.

    Rows are counted per (code, delivered name) first; the reference list is
    joined to those counts, one row per pair.
    """
    pairs = (
        raw.select(municipality_code().alias("co_municipio"), F.col("NO_MUNICIPIO_PROVA").alias("delivered_name"))
        .where(F.col("co_municipio").isNotNull())
        .groupBy("co_municipio", "delivered_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    names = municipalities.select("co_municipio", "nome")
    joined = pairs.join(names, "co_municipio", "left")
    differs = F.col("nome").isNull() | F.col("delivered_name").isNull() | (F.col("delivered_name") != F.col("nome"))
    return joined.where(differs).select("co_municipio", "nome", "delivered_name", "n_rows")


def municipality_code_report(
    raw: DataFrame, municipalities: DataFrame, uf: str = "SE", k: int = 10, min_count: int = 50
) -> DataFrame:
    """A state's best municipalities grouped by code, named from the reference list.

    Grouping by code makes spelling variants of a name one municipality. Only
    the final ``k`` codes are joined to the reference list.
    """
    curated = curate_entries(raw, keep=("CO_MUNICIPIO_PROVA",))
    rows = curated.where(F.col("uf") == F.lit(uf)).select(
        municipality_code().alias("co_municipio"), "media_geral"
    )
    per_code = (
        rows.where(F.col("co_municipio").isNotNull())
        .groupBy("co_municipio")
        .agg(F.count(F.lit(1)).alias("candidatos"), F.avg("media_geral").alias("media_geral"))
        .where(F.col("candidatos") >= F.lit(min_count))
    )
    best = top_k(per_code, "media_geral", k, tie_breakers=["co_municipio"])
    named = best.join(municipalities.select("co_municipio", "nome"), "co_municipio", "left")
    return named.select("co_municipio", "nome", "candidatos", "media_geral").orderBy(
        F.col("media_geral").desc(), F.col("co_municipio").asc()
    )


def _listed(c: Column, codes) -> Column:
    return c.isin(*list(codes))


NUMERIC_FIELDS = ("NU_ANO", "TP_ESCOLA", *PRESENCE_COLUMNS, *SCORE_COLUMNS)
INTEGRAL_FIELDS = ("NU_ANO", "TP_ESCOLA", *PRESENCE_COLUMNS)


def with_row_reasons(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``_row_reasons``: why a row cannot be used as delivered,
    apart from its state code.

    The array lists, once each and sorted, ``bad_number``,
    ``score_out_of_range`` and ``unlisted_code``; it is empty for a clean row.
    Each numeric field is trimmed and read as a number once, in a projection
    of its own, and every check reads those columns.
    """
    parsed = raw.select(
        "*",
        *[trimmed_text(c).alias(f"_t_{c}") for c in NUMERIC_FIELDS],
        *[number_or_null(c).alias(f"_d_{c}") for c in NUMERIC_FIELDS],
    )

    def number(c: str) -> Column:
        return F.col(f"_d_{c}")

    def whole(c: str) -> Column:
        return F.when(number(c) == F.rint(number(c)), number(c).try_cast("bigint"))

    not_a_number = [
        ~F.col(f"_t_{c}").isin(*NULL_TOKENS) & F.col(f"_d_{c}").isNull() for c in NUMERIC_FIELDS
    ]
    fractional = [number(c) != F.rint(number(c)) for c in INTEGRAL_FIELDS]
    bad_number = F.coalesce(reduce(or_, not_a_number + fractional), F.lit(False))
    out_of_range = F.coalesce(
        reduce(or_, [(number(c) < F.lit(0.0)) | (number(c) > F.lit(1000.0)) for c in SCORE_COLUMNS]),
        F.lit(False),
    )
    income = parse_text(F.col("Q006"))
    internet = parse_text(F.col("Q025"))
    school = whole("TP_ESCOLA")
    unlisted_parts = [
        income.isNotNull() & ~_listed(income, [c for c, _ in INCOME_BANDS]),
        internet.isNotNull() & ~_listed(internet, [c for c, _ in INTERNET_ACCESS]),
        school.isNotNull() & ~_listed(school, [c for c, _ in SCHOOL_TYPES]),
    ]
    for column in PRESENCE_COLUMNS:
        flag = whole(column)
        unlisted_parts.append(flag.isNotNull() & ~_listed(flag, [ABSENT, PRESENT, ELIMINATED]))
    unlisted = F.coalesce(reduce(or_, unlisted_parts), F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(bad_number, F.lit("bad_number")),
            F.when(out_of_range, F.lit("score_out_of_range")),
            F.when(unlisted, F.lit("unlisted_code")),
        )
    )
    temporary = [f"_t_{c}" for c in NUMERIC_FIELDS] + [f"_d_{c}" for c in NUMERIC_FIELDS]
    return parsed.withColumn("_row_reasons", reasons).drop(*temporary)


def with_problems(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Raw rows with a ``reasons`` column (empty for clean rows).

    The row-level reasons are computed once, in projections below the join
    to the state list, which has one row per state; only the small state reason
    is merged in after the join.
    """
    known = states.select(F.col("uf").alias("_known_uf")).distinct()
    checked = with_row_reasons(raw)
    joined = checked.join(known, F.col("SG_UF_PROVA") == F.col("_known_uf"), "left")
    state = F.when(F.col("_known_uf").isNull(), F.array(F.lit("unknown_state"))).otherwise(
        F.array().cast("array<string>")
    )
    reasons = F.array_sort(F.concat(F.col("_row_reasons"), state))
    return joined.withColumn("reasons", reasons).drop("_known_uf", "_row_reasons")


def quarantined_rows(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Raw rows that cannot be used as delivered, all fields, with their ``reasons``."""
    return with_problems(raw, states).where(F.size("reasons") > F.lit(0))


def quarantine_bad_entries(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Registration and file of the quarantined rows, with their reasons."""
    return quarantined_rows(raw, states).select("NU_INSCRICAO", "file_id", "reasons")


def clean_entries(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Raw rows without any problem, all columns as delivered."""
    flagged = with_problems(raw, states)
    return flagged.where(F.size("reasons") == F.lit(0)).drop("reasons")


def unknown_state_entries(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Rows per delivered state value that is null or not a listed state."""
    known = states.select(F.col("uf").alias("SG_UF_PROVA")).distinct()
    unknown = raw.join(known, "SG_UF_PROVA", "left_anti")
    return unknown.groupBy(F.col("SG_UF_PROVA").alias("uf_delivered")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("NU_INSCRICAO").alias("registrations")
    )


def decoding_report(raw: DataFrame, code: Column, label: Column, ordinal: Column | None = None) -> DataFrame:
    """Rows per delivered code with the label (and ordinal) it decodes to.

    Shows how every delivered spelling of a code, including null, unlisted
    and lower-case ones, is decoded by curation.
    """
    keys = [code.alias("code"), label.alias("label")]
    if ordinal is not None:
        keys.append(ordinal.alias("ordem"))
    return raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def income_codes(raw: DataFrame) -> DataFrame:
    """Delivered household income codes, their band label and band position."""
    code = parse_text(F.col("Q006"))
    label = decode_income(code)
    return decoding_report(raw, code, label, label_ordinal(label))


def school_codes(raw: DataFrame) -> DataFrame:
    """Delivered school type codes (as parsed numbers) and their labels."""
    code = parse_integral(F.col("TP_ESCOLA"), name="TP_ESCOLA")
    return decoding_report(raw, code, decode_school(code))


def internet_codes(raw: DataFrame) -> DataFrame:
    """Delivered home internet codes and their labels."""
    code = parse_text(F.col("Q025"))
    return decoding_report(raw, code, decode_internet(code))


def quarantine_summary(raw: DataFrame, states: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivery file and reason, how many raw rows are set aside.

    Columns: ``file_id``, ``file_name`` (from the manifest ``files``; null for
    a file the manifest lacks), ``motivo`` (one reason), ``linhas`` (rows of the file
    with that reason), ``linhas_arquivo`` (rows received from the file) and
    ``percentual`` (``linhas`` as a percentage of ``linhas_arquivo``). A row
    with several reasons counts under each. Files without a problem row are
    left out.

    Every row is counted once in the scan tasks (the first element of its
    exploded reasons, or its single empty explosion) so the file totals come
    from the same pass; only (file, reason) partial counts are shuffled, and
    the per-file total is a window over those few rows. The manifest is
    joined to that result, one row per file and reason.
    """
    flagged = with_problems(raw, states)
    exploded = flagged.select("file_id", F.posexplode_outer("reasons").alias("_pos", "motivo"))
    first = F.when(F.col("_pos").isNull() | (F.col("_pos") == F.lit(0)), F.lit(1)).otherwise(F.lit(0))
    per_reason = exploded.groupBy("file_id", "motivo").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum(first).alias("_rows")
    )
    in_file = Window.partitionBy("file_id")
    summary = per_reason.withColumn("linhas_arquivo", F.sum("_rows").over(in_file)).where(
        F.col("motivo").isNotNull()
    )
    return (
        summary.join(files.select("file_id", "file_name"), "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "motivo",
            "linhas",
            "linhas_arquivo",
            (F.lit(100.0) * F.col("linhas") / F.col("linhas_arquivo")).alias("percentual"),
        )
    )
