"""Curation of raw deliveries and the ingest funnel.

Curation keeps candidates present at all four tests with all five scores,
derives the rounded overall mean and decodes the questionnaire answers. From
raw text it is one filter on small text predicates followed by one parsing
and decoding projection of the kept rows: no shuffle, so it runs at scan
speed and fuses into any downstream job. The funnel counts come from the
same text predicates, without parsing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import (
    CURATED_COLUMNS,
    INCOME_BANDS,
    INTERNET_ACCESS,
    PRESENCE_COLUMNS,
    PRESENT,
    RENAMES,
    SCHOOL_TYPES,
    SCORE_COLUMNS,
)
from ..functions.decoding import decode_income, decode_internet, decode_school, label_ordinal
from ..functions.parsing import parse_double
from ..functions.scores import overall_mean
from ..operators.grouping import count_if
from ..sources.delivery import typed_entries

# Columns removed once decoded (the codes and the attendance flags).
CODED_COLUMNS = ("Q006", "Q025", "TP_ESCOLA", *PRESENCE_COLUMNS)


def all_present(presence=PRESENCE_COLUMNS) -> Column:
    """True when every attendance flag equals 1; a null flag is false."""
    return F.coalesce(reduce(and_, [F.col(c) == F.lit(PRESENT) for c in presence]), F.lit(False))


def all_scores(scores=SCORE_COLUMNS) -> Column:
    """True when every score is non-null; a score of 0 counts."""
    return reduce(and_, [F.col(c).isNotNull() for c in scores])


def present_in_text(presence=PRESENCE_COLUMNS) -> Column:
    """On raw text: every attendance field reads as the number 1 (same rows as ``all_present``).

    Text that is no number fails the job, naming the field.
    """
    return F.coalesce(
        reduce(and_, [parse_double(F.col(c), name=c) == F.lit(float(PRESENT)) for c in presence]), F.lit(False)
    )


def scores_in_text(scores=SCORE_COLUMNS) -> Column:
    """On raw text: every score field reads as a number (same rows as ``all_scores``); malformed text fails."""
    return reduce(and_, [parse_double(F.col(c), name=c).isNotNull() for c in scores])


def filter_all_present(typed: DataFrame) -> DataFrame:
    """Candidates present at all four tests."""
    return typed.where(all_present())


def filter_complete_scores(typed: DataFrame) -> DataFrame:
    """Rows with all five scores."""
    return typed.where(all_scores())


def derive(typed: DataFrame, income=INCOME_BANDS, school=SCHOOL_TYPES, internet=INTERNET_ACCESS) -> DataFrame:
    """Adds the overall mean and the decoded income, school and internet labels."""
    income_label = decode_income(F.col("Q006"), income)
    labels = [label for _, label in income]
    return typed.select(
        "*",
        overall_mean(*SCORE_COLUMNS).alias("media_geral"),
        income_label.alias("faixa_renda"),
        label_ordinal(income_label, labels).alias("faixa_renda_ordem"),
        decode_school(F.col("TP_ESCOLA"), school).alias("tipo_escola"),
        decode_internet(F.col("Q025"), internet).alias("internet"),
    )


def drop_coded_columns(df: DataFrame, columns=CODED_COLUMNS) -> DataFrame:
    """Removes the decoded source columns and the attendance flags."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping=None) -> DataFrame:
    """Gives the source columns their curated names."""
    return df.withColumnsRenamed(dict(mapping or RENAMES))


def curate(typed: DataFrame, keep=(), filtered: bool = False) -> DataFrame:
    """Curated rows of typed deliveries, in the published column order.

    ``keep`` names extra columns of ``typed`` (such as ``file_id``) to carry
    in front of the curated ones. ``filtered`` says the rows were already
    kept by the equivalent raw-text predicates.
    """
    rows = typed if filtered else filter_complete_scores(filter_all_present(typed))
    kept = rename_columns(drop_coded_columns(derive(rows)))
    return kept.select(*keep, *CURATED_COLUMNS)


def curate_entries(raw: DataFrame, keep=()) -> DataFrame:
    """Curated rows straight from raw text deliveries.

    Rows are first kept by small predicates on the raw text, equivalent to
    the typed ones, and only kept rows are parsed. Filtering first keeps the
    generated code of the scan stage small (a filter placed after the parsing
    would be pushed below it and repeat every parse) and skips parsing the
    rows curation drops.
    """
    kept = raw.where(present_in_text() & scores_in_text())
    return curate(typed_entries(kept, keep=tuple(keep)), keep=keep, filtered=True)


def text_funnel_columns() -> list[Column]:
    """The funnel counts computed on raw text (equal to :func:`funnel_columns`)."""
    present = present_in_text()
    return [
        F.count(F.lit(1)).alias("rows_read"),
        count_if(present, "rows_present"),
        count_if(present & scores_in_text(), "rows_complete"),
    ]


def curated_mean_or_null() -> Column:
    """Per typed row: its curated overall mean, or null when curation drops it."""
    return F.when(all_present() & all_scores(), overall_mean(*SCORE_COLUMNS))


def funnel_columns() -> list[Column]:
    """Rows read, present at all four tests, and also complete with all scores."""
    present = all_present()
    return [
        F.count(F.lit(1)).alias("rows_read"),
        count_if(present, "rows_present"),
        count_if(present & all_scores(), "rows_complete"),
    ]


def ingest_funnel(typed: DataFrame) -> DataFrame:
    """One-row audit of how many rows pass each curation step."""
    return typed.agg(*funnel_columns())


def raw_funnel(raw: DataFrame) -> DataFrame:
    """The ingest funnel read straight from raw text (no parsing needed)."""
    return raw.agg(*text_funnel_columns())


def raw_funnel_by(raw: DataFrame, *keys) -> DataFrame:
    """The ingest funnel per group of raw columns (null keys form their own group)."""
    return raw.groupBy(*keys).agg(*text_funnel_columns())


def funnel_by(typed: DataFrame, *keys: str) -> DataFrame:
    """The ingest funnel per group of ``keys`` (null keys form their own group)."""
    return typed.groupBy(*keys).agg(*funnel_columns())

