"""Edge cases of reading, typing and curating deliveries, built inside the tests.

Every name, registration number and score below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from examlake.plans import audits, curation, state_reports
from examlake.plans.national_reports import national_summary
from examlake.sources.delivery import MissingColumnsError, read_delivery_files, typed_entries

from .rows import raw_frame, raw_row

HEADER = (
    "NU_INSCRICAO;NU_ANO;TP_ESCOLA;NO_MUNICIPIO_PROVA;SG_UF_PROVA;TP_PRESENCA_CN;TP_PRESENCA_CH;"
    "TP_PRESENCA_LC;TP_PRESENCA_MT;NU_NOTA_CN;NU_NOTA_CH;NU_NOTA_LC;NU_NOTA_MT;NU_NOTA_REDACAO;Q001;Q002;Q006;Q025"
)
# Made-up delivery with odd rows: absences, missing or tokened scores, unlisted
# codes, a quoted name with a separator inside, codes written as 1.0, a null state.
LINES = [
    "1;2023;2;São Cristóvão;SE;1;1;1;1;500.1;510.2;520.3;530.5;600;B;C;B;A",
    "2;2023;3;Aracaju;SE;1;1;1;1;700;700;700;700;900;F;G;P;B",
    "3;2023;2;Aracaju;SE;0;1;1;1;500;500;500;500;500;B;B;C;A",
    "4;2023;2;Aracaju;SE;1;1;1;2;500;500;500;500;500;B;B;C;A",
    "5;2023;2;Aracaju;SE;1;;1;1;500;500;500;500;500;B;B;C;A",
    "6;2023;2;Aracaju;SE;1;1;1;1;500;500;500;500;;B;B;C;A",
    "7;2023;2;Aracaju;SE;1;1;1;1;NA;500;500;500;500;B;B;C;A",
    "8;2023;2;Aracaju;SE;1;1;1;1;500;NaN;500;500;500;B;B;C;A",
    "9;2023;1;Itaporanga d'Ajuda;SE;1;1;1;1;0;0;0;0;0;;;A;A",
    "10;2023;4;;SE;1;1;1;1;400;400;400;400;400;H;H;Z;C",
    '11;2023;;"Vila ""A"";B";SP;1;1;1;1;600;600;600;600;600;A;A;;',
    "12;2023;2.0;São Paulo;SP;1.0;1;1;1;450;450;450;450;500;A;A;Q;a",
    "13;2023;3;Sem Estado;;1;1;1;1;800;800;800;800;800;A;A;C;B",
    "14;2023;2;Aracaju;SE;1;1;0;1;500;500;500;500;500;B;B;C;A",
]
EXPECTED = {
    1: ("São Cristóvão", "SE", 532.22, 1, "Publica", "Sim"),
    2: ("Aracaju", "SE", 740.0, 15, "Privada", "Nao"),
    9: ("Itaporanga d'Ajuda", "SE", 0.0, 0, "Nao respondeu", "Sim"),
    10: (None, "SE", 400.0, 16, "Nao respondeu", "Nao respondeu"),
    11: ('Vila "A";B', "SP", 600.0, 16, "Nao respondeu", "Nao respondeu"),
    12: ("São Paulo", "SP", 460.0, 16, "Publica", "Nao respondeu"),
    13: ("Sem Estado", None, 800.0, 2, "Privada", "Nao"),
}


def _write_delivery(folder, name, header, lines):
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(("\n".join([header, *lines]) + "\n").encode("iso-8859-1"))
    return "file://" + path


@pytest.fixture()
def edge_raw(spark, scratch):
    header = "ROW_ID;" + HEADER  # an extra first column catches reading by position
    path = _write_delivery(scratch, "lote_1.csv", header, [f"{i + 1};{line}" for i, line in enumerate(LINES)])
    return read_delivery_files(spark, [(1, path, header, dt.datetime(2024, 1, 1))])


def test_edge_csv_curates_to_the_expected_rows(spark, edge_raw):
    funnel = curation.raw_funnel(edge_raw).first()
    assert (funnel.rows_read, funnel.rows_present, funnel.rows_complete) == (14, 10, 7)
    typed = typed_entries(edge_raw)
    keyed = curation.curate(typed, keep=("NU_INSCRICAO",))
    got = {
        r.NU_INSCRICAO: (r.municipio, r.uf, r.media_geral, r.faixa_renda_ordem, r.tipo_escola, r.internet)
        for r in keyed.collect()
    }
    assert got == EXPECTED
    assert curation.curate_entries(edge_raw).count() == 7


def test_edge_reports(spark, edge_raw):
    published = curation.curate_entries(edge_raw)
    summary = state_reports.state_summary(published, "SE").first()
    assert summary.candidatos == 4 and summary.media_geral == pytest.approx(418.055)
    nation = national_summary(published).first()
    assert nation.media_geral == pytest.approx(3532.22 / 7)
    ranking = [(r.posicao, r.uf) for r in state_reports.state_ranking(published, "SE").collect()]
    assert ranking == [(1, "SP"), (2, "SE")]
    assert state_reports.top_municipalities(published, "SE").count() == 0
    empty = state_reports.state_summary(published, "AC").first()
    assert empty.candidatos == 0 and empty.media_geral is None
    assert state_reports.state_position(published, "AC").count() == 0


def test_missing_column_is_named(spark, scratch):
    header = HEADER.replace(";Q025", "")
    path = _write_delivery(scratch, "lote_2.csv", header, ["1;2023;2;X;SE;1;1;1;1;1;1;1;1;1;A;A;A"])
    with pytest.raises(MissingColumnsError, match="Q025"):
        read_delivery_files(spark, [(2, path, header, dt.datetime(2024, 1, 1))])


def test_unparseable_number_fails_the_typing(spark):
    raw = raw_frame(spark, [raw_row(1, NU_NOTA_CN="abc")])
    with pytest.raises(Exception, match="NU_NOTA_CN"):
        typed_entries(raw).collect()


def test_quarantine_reasons(spark):
    states = spark.createDataFrame([("SE", "Nordeste"), ("SP", "Sudeste")], "uf string, regiao string")
    rows = [
        raw_row(1),  # clean
        raw_row(2, NU_NOTA_CN="abc"),
        raw_row(3, TP_ESCOLA="2.5"),
        raw_row(4, NU_NOTA_MT="1200"),
        raw_row(5, SG_UF_PROVA="sp"),
        raw_row(6, SG_UF_PROVA=None, Q006="Z"),
        raw_row(7, Q025="C", TP_PRESENCA_CN="3", NU_NOTA_CH="-1"),
        raw_row(8, NU_NOTA_CN="NA", Q006="", TP_ESCOLA=" "),  # tokens are no problem
        raw_row(9, NU_ANO="x", NU_NOTA_LC="2000", SG_UF_PROVA="XX", Q025="a"),
        raw_row(10, Q006=" "),  # text fields are not trimmed
    ]
    got = {r.NU_INSCRICAO: r.reasons for r in audits.quarantine_bad_entries(raw_frame(spark, rows), states).collect()}
    assert got == {
        2: ["bad_number"],
        3: ["bad_number"],
        4: ["score_out_of_range"],
        5: ["unknown_state"],
        6: ["unknown_state", "unlisted_code"],
        7: ["score_out_of_range", "unlisted_code"],
        9: ["bad_number", "score_out_of_range", "unknown_state", "unlisted_code"],
        10: ["unlisted_code"],
    }
    clean = {r.NU_INSCRICAO for r in audits.clean_entries(raw_frame(spark, rows), states).collect()}
    assert clean == {1, 8}


def test_latest_and_duplicates_with_repeated_lines(spark):
    rows = [
        raw_row(1, file_id=1, hours=0),
        raw_row(1, file_id=1, hours=0),  # identical repeated line
        raw_row(1, file_id=2, hours=3, NU_NOTA_MT="700.0"),
        raw_row(2, file_id=1, hours=0),
    ]
    raw = raw_frame(spark, rows)
    latest = {r.NU_INSCRICAO: r.NU_NOTA_MT for r in audits.latest_entry_per_candidate(raw).collect()}
    assert latest == {1: "700.0", 2: "500.0"}
    dup = audits.duplicate_registrations(raw).collect()
    assert [(r.NU_INSCRICAO, r.n_rows, r.versions, r.files) for r in dup] == [(1, 3, 2, 2)]
    impact = audits.correction_impact(raw).first()
    assert (impact.inscricao, impact.media_antes, impact.media_depois) == (1, 500.0, 540.0)
    assert impact.delta == pytest.approx(40.0)
    assert raw.where(F.col("NU_INSCRICAO") == 1).count() == 3
