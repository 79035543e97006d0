"""Column expressions that turn delivered text into typed values.

Delivery files carry every field as text. Missing values show up as empty
strings, blanks or tokens such as ``NA``; integral codes sometimes carry a
``.0`` suffix. These expressions stay inside Spark's code generation: no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .codes import NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters around a value that do not belong to it.
WHITE_SPACE = " \t\n\r\f\v"


def trimmed_text(c: Column | str) -> Column:
    """The text without white space on either side."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def null_tokens_to_null(c: Column | str) -> Column:
    """The text unchanged, or null when it is exactly a null token; ``' '`` and ``' NA '`` stay."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def _number(trimmed: Column) -> Column:
    """Text as a double, null when it is not a finite decimal number.

    Casts also take ``500d``, ``0x1p3``, ``NaN`` and ``Infinity``, and read ``1e400`` as infinite.
    """
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike("^[0-9.eE+-]+$") & (F.abs(number) < float("inf")), number)


def number_or_null(c: Column | str) -> Column:
    """The trimmed text as a double, null when it is not a number; it never fails."""
    return _number(trimmed_text(c))


def parse_double(c: Column | str, name: str | None = None, strict: bool = True) -> Column:
    """Decimal number as written; null for missing tokens.

    With ``strict`` any other text that is not a number fails the job, naming
    the field, whatever the session's ANSI setting; otherwise it becomes null.
    """
    if not strict:
        return number_or_null(c)
    trimmed = trimmed_text(c)
    field = name or (c if isinstance(c, str) else "a numeric field")
    failure = F.raise_error(F.concat(F.lit(f"unparseable number in {field}: "), trimmed))
    return F.coalesce(_number(trimmed), F.when(~trimmed.isin(*NULL_TOKENS), failure).cast("double"))


def parse_integral(c: Column | str, name: str | None = None, strict: bool = True) -> Column:
    """Whole number as ``bigint``: ``'1.0'`` is 1, ``'1.5'`` is null.

    Text is read as a decimal number first, so integral codes written with a
    fractional zero are accepted; a non-zero fraction or a number beyond
    ``bigint`` gives null.
    """
    number = parse_double(c, name=name, strict=strict)
    return F.when(number == F.rint(number), number.try_cast("bigint"))


def parse_text(c: Column | str) -> Column:
    """Text kept as delivered, never trimmed; null only where it is exactly a missing-value token."""
    return null_tokens_to_null(c)


def parse_as(c: Column | str, kind: str, name: str | None = None, strict: bool = True) -> Column:
    """Parse a delivered text field as ``bigint``, ``double`` or ``string``."""
    if kind == "bigint":
        return parse_integral(c, name=name, strict=strict)
    if kind == "double":
        return parse_double(c, name=name, strict=strict)
    if kind == "string":
        return parse_text(c)
    raise ValueError(f"unsupported type {kind!r}")
