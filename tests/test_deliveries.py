"""Delivered files and malformed numbers. All rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from examlake.functions.codes import PRESENCE_COLUMNS, RAW_TEXT_COLUMNS, SCORE_COLUMNS, SOURCE_COLUMNS
from examlake.functions.parsing import number_or_null, parse_double, parse_integral
from examlake.jobs import distributions
from examlake.plans import curation
from examlake.sources.delivery import read_delivery_files, typed_entries

from .rows import raw_frame, raw_row

NAMES = ["NU_INSCRICAO", *dict.fromkeys([*RAW_TEXT_COLUMNS, *(c for c, _ in SOURCE_COLUMNS)])]


def delivery(path, number, header=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    values = {c: "1" for c in NAMES} | {"NU_INSCRICAO": str(number), "SG_UF_PROVA": "SE"}
    header = header or NAMES
    path.write_text(";".join(header) + "\n" + ";".join(values[c] for c in header) + "\n", encoding="latin-1")
    return str(path)


def test_files_are_matched_by_whole_path(spark, tmp_path):
    paths = [delivery(tmp_path / name, i) for i, name in enumerate(["lote 1.csv", "março.csv", "b/l.csv", "c/l.csv"])]
    rows = read_delivery_files(spark, [(i, path, ";".join(NAMES), None) for i, path in enumerate(paths)])
    assert sorted((r.NU_INSCRICAO, r.file_id) for r in rows.select("NU_INSCRICAO", "file_id").collect()) == [(i, i) for i in range(4)]


def test_another_header_than_declared_fails(spark, tmp_path):
    swapped = list(NAMES)
    a, b = swapped.index(SCORE_COLUMNS[0]), swapped.index(SCORE_COLUMNS[1])
    swapped[a], swapped[b] = swapped[b], swapped[a]
    paths = [delivery(tmp_path / "a.csv", 1), delivery(tmp_path / "b.csv", 2, swapped)]
    with pytest.raises(Exception, match="(?i)header"):
        read_delivery_files(spark, [(i, path, ";".join(NAMES), None) for i, path in enumerate(paths)]).collect()


def test_number_spellings(spark):
    texts = ["\t512.3\n", "1e2", ".5", "7.", "-1", "500d", "0x1p3", "1e400", "-1e400", "NAN", "NaN", "Infinity", "abc", "", None, "12345678901234567890", "1e30"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [tuple(r) for r in rows.orderBy("i").select(number_or_null("t"), parse_integral("t", strict=False)).collect()]
    assert got[:5] == [(512.3, None), (100.0, 100), (0.5, None), (7.0, 7), (-1.0, -1)]
    assert got[5:15] == [(None, None)] * 10
    assert [whole for _, whole in got[15:]] == [None, None]
    for bad in ("500d", "0x1p3", "1e400", "NAN", "Infinity", "abc"):
        with pytest.raises(Exception, match="unparseable number in t"):
            rows.where(F.col("t") == bad).select(parse_double("t")).collect()


def test_text_fields_keep_their_blanks(spark):
    """Text is null only where it is exactly a missing-value token; numbers are trimmed first."""
    texts = {" ": " ", " NA ": " NA ", "NA": None, "": None, " Aracaju ": " Aracaju ", "na": "na", None: None}
    fields = ("NO_MUNICIPIO_PROVA", "SG_UF_PROVA", "Q001", "Q002", "Q006", "Q025")
    rows = raw_frame(spark, [raw_row(i, **dict.fromkeys(fields, t), TP_ESCOLA=" NA ") for i, t in enumerate(texts)])
    typed = {r.NU_INSCRICAO: r for r in typed_entries(rows).collect()}
    assert [[typed[i][c] for c in fields] for i in range(len(texts))] == [[kept] * len(fields) for kept in texts.values()]
    assert {r.TP_ESCOLA for r in typed.values()} == {None}
    curated = curation.curate_entries(rows, keep=("NU_INSCRICAO",)).orderBy("NU_INSCRICAO").collect()
    kept = [(r.municipio, r.uf, r.escolaridade_pai, r.escolaridade_mae) for r in curated]
    assert kept == [(t, t, t, t) for t in texts.values()]
    assert {(r.faixa_renda, r.internet) for r in curated} == {("Nao respondeu", "Nao respondeu")}


@pytest.mark.parametrize("field", [PRESENCE_COLUMNS[0], SCORE_COLUMNS[0]])
def test_curation_fails_on_malformed_numbers(spark, small_dir, field):
    raw = spark.read.parquet(f"{small_dir}/exam_entries.parquet").withColumn(field, F.lit("12x"))
    for job in (curation.curate_entries, curation.raw_funnel):
        with pytest.raises(Exception, match=f"unparseable number in {field}"):
            job(raw).collect()


def test_sample_repeats_with_other_splits(spark, mid_dir):
    first = distributions.stratified_sample_by_state(spark, mid_dir, fraction=0.05).collect()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sorted(map(str, distributions.stratified_sample_by_state(spark, mid_dir, fraction=0.05).collect())) == sorted(map(str, first))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_curation_adds_no_shuffle(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/exam_entries.parquet")
    plan = curation.curate_entries(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
