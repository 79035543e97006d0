"""Several text columns packed into one value that sorts as they do.

A row of many short texts takes far more memory than its characters: every column
has a fixed slot, and its text is padded. Rows that wait in a sort or travel in a
shuffle are therefore packed, which does not change how they compare: null comes
before every text, and the first column that differs decides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ends a column; sorts before anything a packed text holds.
END = "\x00"
# Starts every text that is not null.
TEXT = "\x02"
# How the two lowest characters are written inside a text, so that END stands only between columns.
ESCAPED = {"\x01": "\x01\x02", END: "\x01\x01"}


def pack_text(columns) -> Column:
    """One text value made of the text ``columns``, in order."""

    def escaped(name: str) -> Column:
        text = F.col(name)
        for plain, written in ESCAPED.items():
            text = F.replace(text, F.lit(plain), F.lit(written))
        return F.concat(F.lit(TEXT), text)

    return F.array_join(F.array(*[escaped(c) for c in columns]), END, "")


def packed_fields(packed: str) -> Column:
    """The packed columns as an array, each still written as :func:`pack_text` does: equal where the columns are."""
    return F.split(F.col(packed), END, -1)


def unpack_text(packed: str, columns) -> list[Column]:
    """The ``columns`` that :func:`pack_text` packed into the column ``packed``."""

    def plain(field: Column) -> Column:
        text = F.substring(field, 2, 2**31 - 1)
        for plain, written in reversed(ESCAPED.items()):
            text = F.replace(text, F.lit(written), F.lit(plain))
        return F.when(field != "", text)

    fields = F.transform(packed_fields(packed), plain)
    return [fields[i].alias(c) for i, c in enumerate(columns)]
