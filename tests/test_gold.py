"""Gold tables: declared keys hold, measures add up to the silver facts they come from,
and roll-ups equal the sums of the daily rows."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens import queries as q


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_gold_key_is_unique_and_complete(spark, data_root, folder_name):
    rows = q.gold_grain_check(spark, os.path.join(data_root, folder_name)).collect()
    assert len(rows) == 11
    bad = [(r["tabela"], r["chaves_repetidas"], r["chaves_nulas"]) for r in rows
           if r["chaves_repetidas"] or r["chaves_nulas"]]
    assert bad == []


def test_daily_kpis_add_up_to_silver_facts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    k = q.daily_kpis(spark, folder).agg(
        F.sum("leituras"), F.sum("soma_score"), F.sum("alertas"), F.sum("turnos"), F.sum("n_perclos")).first()
    r = q.silver_readings(spark, folder).agg(F.count(F.lit(1)), F.sum("score_fadiga"), F.count("perclos")).first()
    assert (k[0], k[1], k[4]) == (r[0], r[1], r[2])
    assert k[2] == q.silver_alerts(spark, folder).count()
    assert k[3] == q.driver_shifts(spark, folder).count()


def test_period_rollup_equals_monthly_sums_of_daily_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sums = defaultdict(lambda: [0, Decimal(0), 0])
    for r in q.daily_kpis(spark, folder).collect():
        s = sums[(r["dia"].replace(day=1), r["empresa_cnpj_hash"])]
        s[0] += r["leituras"]
        s[1] += r["soma_score"]
        s[2] += r["alertas"]
    got = {(r["mes"], r["empresa_cnpj_hash"]): r for r in q.period_rollup(spark, folder).collect()}
    assert got.keys() == sums.keys()
    for key, (n, total, alerts) in sums.items():
        row = got[key]
        assert (row["leituras"], row["alertas"]) == (n, alerts)
        mean = None if n == 0 else (total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["score_medio"] == mean
