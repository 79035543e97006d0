"""Small document tables that the tests build. All names, addresses and numbers in them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, contamination int"


def prose(seed: int, words: int) -> str:
    """Invented words from a fixed seed."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghiklmnoprstu", k=chance.randint(2, 8))) for _ in range(words))


def documents(spark, rows):
    """Documents from (id, text) pairs, with extra columns that operators use as names of their own."""
    return spark.createDataFrame([(i, text, "en", "src", len(text or ""), "extra", 7) for i, text in rows], SCHEMA)


def odd_rows():
    """Nulls, empty and long texts, ties and repeated rows."""
    long_text = prose(1, 30_000)
    return [(1, None), (2, ""), (3, ""), (None, "no id"), (4, long_text), (5, long_text), (6, "tie"), (6, "tie"), (6, "other"), (7, " \n\t"), (8, "é漢字 ж")]
