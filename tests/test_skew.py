"""Results stay exact when one key holds a third of all rows.

The rows are generated inside the test and are made up.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from examlake.functions.codes import CURATED_DDL
from examlake.plans import audits, distributions, national_reports

from .rows import raw_frame, raw_row


def _published_rows(n: int = 3000):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        uf = "SP" if hot else rng.choice(["SE", "BA", "RJ", None])
        municipio = "Hot Town" if hot else f"Town {rng.randint(0, 40)}"
        scores = [round(rng.uniform(300, 900), 1) for _ in range(5)]
        mean = round(sum(scores) / 5, 2)
        rows.append((2023, municipio, uf, *scores, mean, "Nenhuma renda", 0, "Publica", "Sim", "A", "B"))
    return rows


def test_grouped_reports_and_quartiles_under_skew(spark):
    rows = _published_rows()
    df = spark.createDataFrame(rows, CURATED_DDL).repartition(12)
    by_state = {r.uf: r for r in national_reports.summary_by_state(df).collect()}
    quart = {r.uf: r for r in distributions.exact_quartiles_by_state(df).collect()}
    top = national_reports.top_municipalities_by_state(df, k=3, min_count=20).collect()
    for uf in {r[2] for r in rows if r[2] is not None}:
        values = sorted(r[8] for r in rows if r[2] == uf)
        assert by_state[uf].candidatos == len(values)
        assert math.isclose(by_state[uf].media_geral, sum(values) / len(values), rel_tol=1e-12)
        assert quart[uf].p50 == values[math.ceil(0.5 * len(values)) - 1]
    hot = [r for r in top if r.uf == "SP"]
    assert [(r.posicao, r.municipio, r.candidatos) for r in hot] == [(1, "Hot Town", 1000)]


def test_newest_version_of_a_hot_registration(spark):
    rows = [raw_row(7, file_id=f, hours=f, NU_NOTA_MT=f"{400 + f}.0") for f in range(1, 301)]
    rows += [raw_row(8, file_id=1, hours=1)]
    raw = raw_frame(spark, rows).repartition(16)
    latest = {r.NU_INSCRICAO: (r.file_id, r.NU_NOTA_MT) for r in audits.latest_entry_per_candidate(raw).collect()}
    assert latest == {7: (300, "700.0"), 8: (1, "500.0")}
    dup = {r.NU_INSCRICAO: (r.n_rows, r.versions, r.files) for r in audits.duplicate_registrations(raw).collect()}
    assert dup == {7: (300, 300, 300)}
    assert raw.where(F.col("NU_INSCRICAO") == 7).count() == 300
