"""Code tables, column lists and labels of the exam microdata.

Labels are output values and are kept byte for byte (they carry no accents).
"""

from __future__ import annotations

# Label given to a null, unlisted or explicitly unanswered code.
NOT_ANSWERED = "Nao respondeu"

# Household income (questionnaire item Q006): code and label, in band order.
# The 0-based position of a label in this order is its ordinal, 0 to 16.
INCOME_BANDS: tuple[tuple[str, str], ...] = (
    ("A", "Nenhuma renda"),
    ("B", "Ate R$ 1.320"),
    ("C", "R$ 1.320 a R$ 1.980"),
    ("D", "R$ 1.980 a R$ 2.640"),
    ("E", "R$ 2.640 a R$ 3.300"),
    ("F", "R$ 3.300 a R$ 3.960"),
    ("G", "R$ 3.960 a R$ 5.280"),
    ("H", "R$ 5.280 a R$ 6.600"),
    ("I", "R$ 6.600 a R$ 7.920"),
    ("J", "R$ 7.920 a R$ 9.240"),
    ("K", "R$ 9.240 a R$ 10.560"),
    ("L", "R$ 10.560 a R$ 11.880"),
    ("M", "R$ 11.880 a R$ 13.200"),
    ("N", "R$ 13.200 a R$ 15.840"),
    ("O", "R$ 15.840 a R$ 19.800"),
    ("P", "Acima de R$ 19.800"),
    ("Q", "Nao respondeu"),
)
INCOME_LABELS: tuple[str, ...] = tuple(label for _, label in INCOME_BANDS)
# Ordinal of the "did not answer" income band; it sorts after every real band.
INCOME_NOT_ANSWERED_ORDINAL = len(INCOME_BANDS) - 1

# School type (TP_ESCOLA): numeric code and label.
SCHOOL_TYPES: tuple[tuple[int, str], ...] = (
    (1, "Nao respondeu"),
    (2, "Publica"),
    (3, "Privada"),
)
PUBLIC, PRIVATE = "Publica", "Privada"

# Home internet access (questionnaire item Q025): code and label.
INTERNET_ACCESS: tuple[tuple[str, str], ...] = (
    ("A", "Sim"),
    ("B", "Nao"),
)
HAS_INTERNET, NO_INTERNET = "Sim", "Nao"

# Text that delivery files use for a missing value. Numbers are trimmed before the comparison, text is not.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Charset names accepted for a delivery file (trimmed, compared case-insensitively).
ACCEPTED_ENCODINGS: tuple[str, ...] = ("iso-8859-1", "latin1", "latin-1")

# Display names of report columns, for charts and tables shown to people.
DISPLAY_NAMES: dict[str, str] = {
    "tipo_escola": "Tipo",
    "faixa_renda": "Renda",
    "internet": "Internet",
    "municipio": "Município",
    "media_geral": "Média Geral",
}

# Default state of the per-state reports.
DEFAULT_STATE = "SE"

# The 17 source columns read from a delivery, by name, with their parsed types.
SOURCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("NU_ANO", "bigint"),
    ("NO_MUNICIPIO_PROVA", "string"),
    ("SG_UF_PROVA", "string"),
    ("NU_NOTA_CN", "double"),
    ("NU_NOTA_CH", "double"),
    ("NU_NOTA_LC", "double"),
    ("NU_NOTA_MT", "double"),
    ("NU_NOTA_REDACAO", "double"),
    ("TP_ESCOLA", "bigint"),
    ("Q006", "string"),
    ("Q001", "string"),
    ("Q002", "string"),
    ("Q025", "string"),
    ("TP_PRESENCA_CN", "bigint"),
    ("TP_PRESENCA_CH", "bigint"),
    ("TP_PRESENCA_LC", "bigint"),
    ("TP_PRESENCA_MT", "bigint"),
)
SOURCE_COLUMN_NAMES: tuple[str, ...] = tuple(name for name, _ in SOURCE_COLUMNS)

# Attendance flags: 0 absent, 1 present, 2 eliminated.
PRESENCE_COLUMNS: tuple[str, ...] = (
    "TP_PRESENCA_CN",
    "TP_PRESENCA_CH",
    "TP_PRESENCA_LC",
    "TP_PRESENCA_MT",
)
PRESENT, ABSENT, ELIMINATED = 1, 0, 2
# Test codes in the order of the attendance flags.
TESTS: tuple[str, ...] = ("CN", "CH", "LC", "MT")

# The five scores: natural sciences, humanities, languages, mathematics, essay.
SCORE_COLUMNS: tuple[str, ...] = (
    "NU_NOTA_CN",
    "NU_NOTA_CH",
    "NU_NOTA_LC",
    "NU_NOTA_MT",
    "NU_NOTA_REDACAO",
)

# Source column -> curated column name.
RENAMES: dict[str, str] = {
    "NU_ANO": "ano",
    "NO_MUNICIPIO_PROVA": "municipio",
    "SG_UF_PROVA": "uf",
    "NU_NOTA_CN": "nota_ciencias_natureza",
    "NU_NOTA_CH": "nota_ciencias_humanas",
    "NU_NOTA_LC": "nota_linguagens",
    "NU_NOTA_MT": "nota_matematica",
    "NU_NOTA_REDACAO": "nota_redacao",
    "Q001": "escolaridade_pai",
    "Q002": "escolaridade_mae",
}

# The curated table: column name and type, in publishing order.
CURATED_SCHEMA: tuple[tuple[str, str], ...] = (
    ("ano", "bigint"),
    ("municipio", "string"),
    ("uf", "string"),
    ("nota_ciencias_natureza", "double"),
    ("nota_ciencias_humanas", "double"),
    ("nota_linguagens", "double"),
    ("nota_matematica", "double"),
    ("nota_redacao", "double"),
    ("media_geral", "double"),
    ("faixa_renda", "string"),
    ("faixa_renda_ordem", "bigint"),
    ("tipo_escola", "string"),
    ("internet", "string"),
    ("escolaridade_pai", "string"),
    ("escolaridade_mae", "string"),
)
CURATED_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CURATED_SCHEMA)
CURATED_DDL = ", ".join(f"{name} {kind}" for name, kind in CURATED_SCHEMA)

# Curated score columns, in the order of SCORE_COLUMNS.
CURATED_SCORES: tuple[str, ...] = tuple(RENAMES[c] for c in SCORE_COLUMNS)

# Text columns of a raw delivery as stored in the landing table, in order.
RAW_TEXT_COLUMNS: tuple[str, ...] = (
    "NU_ANO",
    "TP_FAIXA_ETARIA",
    "TP_SEXO",
    "TP_ESCOLA",
    "CO_MUNICIPIO_PROVA",
    "NO_MUNICIPIO_PROVA",
    "SG_UF_PROVA",
    "TP_PRESENCA_CN",
    "TP_PRESENCA_CH",
    "TP_PRESENCA_LC",
    "TP_PRESENCA_MT",
    "NU_NOTA_CN",
    "NU_NOTA_CH",
    "NU_NOTA_LC",
    "NU_NOTA_MT",
    "TP_STATUS_REDACAO",
    "NU_NOTA_REDACAO",
    "Q001",
    "Q002",
    "Q006",
    "Q025",
)
# Every column of the raw delivery table, in order.
RAW_COLUMNS: tuple[str, ...] = ("NU_INSCRICAO", *RAW_TEXT_COLUMNS, "file_id", "received_at")
RAW_DDL = ", ".join(
    ["NU_INSCRICAO bigint"]
    + [f"{c} string" for c in RAW_TEXT_COLUMNS]
    + ["file_id bigint", "received_at timestamp"]
)
