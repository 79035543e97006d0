"""Decoding of questionnaire and school codes into report labels.

Every lookup is a literal map or CASE expression, so Catalyst folds the tables
into the generated code: no join and no Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import INCOME_BANDS, INCOME_LABELS, INTERNET_ACCESS, NOT_ANSWERED, SCHOOL_TYPES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: Column | str, table: Iterable[tuple[object, str]], default: str = NOT_ANSWERED) -> Column:
    """Label of a code by exact lookup; null or unlisted codes give ``default``."""
    pairs = [F.lit(x) for pair in table for x in pair]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), F.lit(default))


def decode_income(c: Column | str, table: Iterable[tuple[str, str]] = INCOME_BANDS) -> Column:
    """Household income band label of a Q006 code (case-sensitive)."""
    return decode(c, table)


def label_ordinal(label: Column | str, labels: Iterable[str] = INCOME_LABELS) -> Column:
    """0-based position of a label in ``labels``; -1 when absent."""
    return (F.array_position(F.array(*[F.lit(x) for x in labels]), _col(label)) - F.lit(1)).cast("bigint")


def decode_school(c: Column | str, table: Iterable[tuple[int, str]] = SCHOOL_TYPES) -> Column:
    """School type label of a numeric TP_ESCOLA code."""
    pairs = [x for code, label in table for x in (F.lit(code).cast("bigint"), F.lit(label))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c).cast("bigint")), F.lit(NOT_ANSWERED))


def decode_internet(c: Column | str, table: Iterable[tuple[str, str]] = INTERNET_ACCESS) -> Column:
    """Home internet label of a Q025 code (exact, case-sensitive)."""
    return decode(c, table)
