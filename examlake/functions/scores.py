"""Score arithmetic: row means, rounding and report comparisons."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for score arithmetic: ten integer digits, six decimals.
_SCORE_DECIMAL = "decimal(16,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_mean(*scores: Column | str) -> Column:
    """Unweighted mean of a row's scores, as a double (null if any is null)."""
    return reduce(add, [_col(c) for c in scores]) / F.lit(float(len(scores)))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, ties to the even digit, on the decimal value.

    The value is converted to an exact decimal before rounding, so a mean such
    as 418.055 rounds on its written digits rather than on its binary neighbour.
    """
    return F.bround(_col(c).cast(_SCORE_DECIMAL), scale).cast("double")


def overall_mean(*scores: Column | str, scale: int = 2) -> Column:
    """Mean of the scores computed exactly in decimal, rounded half to even.

    Summing as decimals keeps the result independent of floating-point
    evaluation order; the rounding is taken on the exact decimal mean.
    """
    total = reduce(add, [_col(c).cast(_SCORE_DECIMAL) for c in scores])
    mean = total / F.lit(len(scores)).cast("decimal(2,0)")
    return F.bround(mean, scale).cast("double")


def mean_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b``; null when either side is null."""
    return _col(a) - _col(b)


def flag_selected(c: Column | str, selected: str, yes: str = "Selecionado", no: str = "Outros") -> Column:
    """Tag rows whose value equals ``selected`` exactly."""
    return F.when(_col(c) == F.lit(selected), F.lit(yes)).otherwise(F.lit(no))


def score_bin(c: Column | str, width: int = 50) -> Column:
    """Lower edge of the ``width``-point bin holding the score, as bigint."""
    return (F.floor(_col(c) / F.lit(float(width))) * F.lit(width)).cast("bigint")
