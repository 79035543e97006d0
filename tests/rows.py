"""Builders of small raw delivery rows for tests.

Every registration number, name and score here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from examlake.functions.codes import RAW_COLUMNS, RAW_DDL

BASE_TIME = dt.datetime(2024, 1, 10, 8, 0, 0)

DEFAULTS = {
    "NU_ANO": "2023",
    "TP_FAIXA_ETARIA": "3",
    "TP_SEXO": "F",
    "TP_ESCOLA": "2",
    "CO_MUNICIPIO_PROVA": "2800308",
    "NO_MUNICIPIO_PROVA": "Aracaju",
    "SG_UF_PROVA": "SE",
    "TP_PRESENCA_CN": "1",
    "TP_PRESENCA_CH": "1",
    "TP_PRESENCA_LC": "1",
    "TP_PRESENCA_MT": "1",
    "NU_NOTA_CN": "500.0",
    "NU_NOTA_CH": "500.0",
    "NU_NOTA_LC": "500.0",
    "NU_NOTA_MT": "500.0",
    "TP_STATUS_REDACAO": "1",
    "NU_NOTA_REDACAO": "500",
    "Q001": "B",
    "Q002": "C",
    "Q006": "B",
    "Q025": "A",
}


def raw_row(reg: int, file_id: int = 1, hours: float = 0.0, **fields) -> tuple:
    values = dict(DEFAULTS)
    values.update(fields)
    values["NU_INSCRICAO"] = reg
    values["file_id"] = file_id
    values["received_at"] = BASE_TIME + dt.timedelta(hours=hours)
    return tuple(values[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)
