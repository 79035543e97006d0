"""Packed text columns come back as they were and sort as the columns do."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from examlake.operators.packing import pack_text, unpack_text

# Made up for the test: missing, empty and control characters, and texts that start alike.
TEXTS = [None, "", "a", "ab", "á", "\x00", "\x00\x01", "\x01", "\x01\x01", "\x01\x02", "\x02", "a\x00", "a\x01\x02b", " "]


def test_packed_text_keeps_values_and_order(spark):
    rows = spark.createDataFrame(list(product(TEXTS, TEXTS)), "a string, b string").withColumn("packed", pack_text(["a", "b"]))
    back = rows.select("a", "b", *[c.alias(n) for c, n in zip(unpack_text("packed", ["a", "b"]), ("x", "y"))]).collect()
    assert all((r.a, r.b) == (r.x, r.y) for r in back)
    by_columns = [tuple(r) for r in rows.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b")).select("a", "b").collect()]
    assert [tuple(r) for r in rows.orderBy("packed").select("a", "b").collect()] == by_columns
