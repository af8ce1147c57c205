"""Driving limits, savings and the risk map on small tables made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetlens.plans import costs, gold, shifts

START = dt.datetime(2031, 3, 4, 6)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_rest_compliance(spark):
    table = spark.createDataFrame([("a", at(0), at(431)), ("a", at(600), at(700)), ("a", at(650), at(660)), ("b", at(0), at(0))],
                                  "motorista_hash string, iniciado_em timestamp, finalizado_em timestamp")
    # 331 minutes on end, a break of 30, then 70 minutes; exactly the limit in no segment
    times = [*range(0, 331, 10), 331, 361, 380, 400, 420, 431]
    r = spark.createDataFrame([("a", at(0), at(m), "cam") for m in times] + [("b", at(0), at(m), "cam") for m in range(0, 331, 10)],
                              "motorista_hash string, iniciado_em timestamp, registrado_em timestamp, device_id string")
    got = {(x[0], x[1]): tuple(x)[2:] for x in shifts.rest_compliance(table, r).collect()}
    assert got == {
        ("a", at(0)): (Decimal("5.52"), 1, Decimal("1.00"), None),
        ("a", at(600)): (Decimal("0.00"), 0, Decimal("0.00"), Decimal("2.82")),
        ("a", at(650)): (Decimal("0.00"), 0, Decimal("0.00"), Decimal("0.00")),
        ("b", at(0)): (Decimal("5.50"), 0, Decimal("0.00"), None),
    }


def test_company_roi_takes_latest_own_value_then_default(spark):
    values = {"acidentes_ano_frota": 10.0, "horas_parada_por_acidente": 5.0, "eficacia_alerta": 0.5, "fracao_sono_realista": 0.4,
              "custo_acidente_fatal": 100.0, "custo_acidente_feridos": 10.0, "custo_acidente_sem_vitimas": 1.0, "fator_ipca": 2.0}
    rows = [(i, None, k, v, at(0)) for i, (k, v) in enumerate(values.items())]
    rows += [(50, "x", "acidentes_ano_frota", 20.0, at(1)), (51, "x", "acidentes_ano_frota", 30.0, at(1)),
             (52, "x", "acidentes_ano_frota", None, at(2))]
    p = spark.createDataFrame(rows, "parametro_id long, empresa_cnpj_hash string, chave string, valor double, atualizado_em timestamp")
    base = spark.createDataFrame([(True, True, "com_fatais", 3), (True, True, "sem_vitimas", 0), (True, False, "com_feridos", 0)],
                                 "sono boolean, pesado boolean, gravidade string, qtd_mortos int")
    companies = spark.createDataFrame([("x",), ("y",), ("y",)], "cnpj_hash string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in costs.company_roi(companies, p, base).collect()}
    assert len(got) == 4
    assert got["x", "realista"] == pytest.approx((6.0, 101.0, 606.0, 30.0, 9.0))
    assert got["y", "realista"] == pytest.approx((2.0, 101.0, 202.0, 10.0, 3.0))
    assert got["x", "conservador"] == (None, pytest.approx(101.0), None, None, None)
    unseen = costs.company_roi(companies, p, base.where("false")).collect()
    assert all(r.custo_medio is None and r.mortes_evitadas is None for r in unseen)


def test_risk_map_floors_towards_minus_infinity(spark):
    d = Decimal
    r = spark.createDataFrame([("a", d("-23.500001"), d("-46.6"), d("80.00"), "sonolento"), ("a", d("-23.6"), d("-46.6"), d("40.01"), "fadiga"),
                               ("b", None, d("-46.6"), d("10.00"), "alerta")],
                              "motorista_hash string, latitude decimal(9,6), longitude decimal(9,6), score_fadiga decimal(5,2), estado string")
    a = spark.createDataFrame([(d("-23.55"), d("-46.55"), True, 2), (d("1.05"), d("-50"), False, 0)],
                              "latitude decimal(9,6), longitude decimal(9,6), sono boolean, qtd_mortos int")
    assert sorted(map(tuple, gold.risk_map(r, a).collect())) == [
        (-236, -466, 2, 1, 1, d("60.01"), 1, 1, 2), (10, -500, 0, 0, 0, None, 1, 0, 0)]
