"""The command line runs a report by name and writes it out."""

from __future__ import annotations

import os

from examlake import cli
from examlake.functions.codes import PRESENCE_COLUMNS, RAW_TEXT_COLUMNS, SOURCE_COLUMNS


def test_report_command_writes_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "ranking")
    assert cli.main(["report", "state_position", "--data-dir", small_dir, "--uf", "SP", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].uf == "SP"


def test_every_listed_report_takes_a_session_and_a_folder():
    assert "state_ranking" in cli.REPORTS and "gini_by_state" in cli.REPORTS
    assert not [name for name in cli.REPORTS if name.endswith("_sql")]


def test_min_each_reaches_the_school_gap_report(spark, small_dir, scratch):
    out = os.path.join(scratch, "school_gap")
    args = ["report", "municipality_gap_by_school", "--data-dir", small_dir, "--min-each", "1", "--out", out]
    assert cli.main(args) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and min(min(r.n_publica, r.n_privada) for r in rows) >= 1
    assert len(rows) >= cli.REPORTS["municipality_gap_by_school"](spark, small_dir).count()


def test_csv_files_are_published_and_reported_on(spark, scratch, capsys):
    # Rows made up for the test: two complete candidates in two files, one absent.
    names = ["NU_INSCRICAO", *dict.fromkeys([*RAW_TEXT_COLUMNS, *(c for c, _ in SOURCE_COLUMNS)])]
    paths = []
    for number, (state, present) in enumerate([("SE", "1"), ("SP", "1"), ("SP", "0")]):
        values = dict.fromkeys(names, "1") | {"NU_INSCRICAO": str(number), "SG_UF_PROVA": state, PRESENCE_COLUMNS[0]: present}
        header = names if number else names[::-1]
        paths.append(os.path.join(scratch, f"lote {number}.csv"))
        with open(paths[-1], "w", encoding="latin-1") as file:
            file.write(";".join(header) + "\n" + ";".join(values[c] for c in header) + "\n")
    store = os.path.join(scratch, "store")
    assert cli.main(["publish", "--csv", *paths, "--target", store, "--database", "cli_db", "--table", "from_csv"]) == 0
    assert "3 rows read, 2 present at all tests, 2 published" in capsys.readouterr().out
    for number, published in enumerate(["cli_db.from_csv", store]):
        out = os.path.join(scratch, f"means-{number}")
        assert cli.main(["report", "mean_by_state", "--published", published, "--out", out]) == 0
        assert sorted(r.uf for r in spark.read.parquet(out).collect()) == ["SE", "SP"]
    spark.sql("DROP TABLE cli_db.from_csv")
