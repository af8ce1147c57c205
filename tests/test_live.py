"""Top-3 longest-driving report on made-up live rows: the 45-minute bound is inclusive,
ties go to the smaller driver hash, drivers without an open shift or a matched trip drop
out, and fewer than three qualifying drivers give fewer rows."""

import datetime as dt
from decimal import Decimal as D

from fleetlens.plans import live

AT = dt.datetime(2026, 7, 31, 18, 0)


def frames(spark, drivers):
    view = spark.createDataFrame(
        [(d, start, hours) for d, start, hours, _ in drivers],
        "motorista_hash string, turno_inicio timestamp, horas_turno decimal(6,1)")
    matched = spark.createDataFrame(
        [(d, start, i) for i, (d, start, _, end) in enumerate(drivers) if start is not None and end is not None],
        "motorista_hash string, iniciado_em timestamp, viagem_id long")
    trips = spark.createDataFrame(
        [(i, end) for i, (_, _, _, end) in enumerate(drivers) if end is not None],
        "viagem_id long, chegada_prevista timestamp")
    return view, matched, trips


def brute(drivers, k=3):
    ok = [(h, d) for d, start, h, end in drivers
          if start is not None and end is not None and end >= AT + dt.timedelta(minutes=45)]
    ok.sort(key=lambda x: (-x[0], x[1]))
    return [(i + 1, d, h) for i, (h, d) in enumerate(ok[:k])]


def run(spark, drivers):
    view, matched, trips = frames(spark, drivers)
    return [tuple(r) for r in live.longest_driving(view, matched, trips, AT).collect()]


def test_top3_order_bound_and_ties(spark):
    s = AT - dt.timedelta(hours=9)
    drivers = [
        ("a" * 64, s, D("9.0"), AT + dt.timedelta(minutes=45)),   # exactly on the bound: kept
        ("b" * 64, s, D("9.5"), AT + dt.timedelta(minutes=44)),   # one minute short: out
        ("c" * 64, s, D("9.0"), AT + dt.timedelta(hours=2)),      # ties with a, ranks after it
        ("d" * 64, s, D("3.0"), AT + dt.timedelta(hours=5)),
        ("e" * 64, None, None, None),                              # no open shift
        ("f" * 64, s, D("12.0"), None),                            # open shift, no matched trip
        ("0" * 64, s, D("1.0"), AT + dt.timedelta(hours=1)),
    ]
    got = run(spark, drivers)
    assert got == brute(drivers)
    assert [g[1][0] for g in got] == ["a", "c", "d"]


def test_fewer_than_three(spark):
    s = AT - dt.timedelta(hours=2)
    drivers = [("a" * 64, s, D("2.0"), AT + dt.timedelta(hours=1)), ("b" * 64, s, D("2.0"), AT)]
    assert run(spark, drivers) == brute(drivers) == [(1, "a" * 64, D("2.0"))]
