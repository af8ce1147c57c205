"""What a point in time may change, on batches made up for the test."""

import datetime as dt

from builders import BASE, batch, frame, reading, series

from fleetlens.functions import time
from fleetlens.plans import costs, shifts
from fleetlens.plans.fleet import Fleet
from pyspark.sql import functions as F


def test_batches_are_judged_whole(spark, small):
    at = BASE + dt.timedelta(minutes=10)
    later = at + dt.timedelta(minutes=1)
    rows = [
        batch("bad later", BASE, [reading(BASE), reading(later, score=130.0)]),
        batch("too long", BASE, series(BASE, 1001, step_s=1), device="cab-78"),
        batch("good", BASE, [reading(BASE), reading(later)], device="cab-79"),
    ]
    fleet = Fleet(spark, small, at, batches=frame(spark, rows), materialise=False, until=at)
    assert [(r.device_id, r.registrado_em) for r in fleet.readings.collect()] == [("cab-79", BASE)]


def test_only_the_latest_shift_is_open(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a", BASE, BASE + hour), ("a", BASE + 1.9 * hour, BASE + 2 * hour), ("b", BASE, BASE + hour), ("c", BASE - 9 * hour, BASE - 8 * hour)]
    found = shifts.with_status(spark.createDataFrame(rows, "motorista_hash string, iniciado_em timestamp, finalizado_em timestamp"), BASE + 2 * hour)
    assert sorted((r.motorista_hash, r.status) for r in found.collect()) == [
        ("a", "concluido"), ("a", "em_andamento"), ("b", "em_andamento"), ("c", "concluido")]


def test_hours_end_at_the_microsecond(spark):
    hour = dt.timedelta(hours=1)
    passed = [hour - dt.timedelta(microseconds=1), hour, dt.timedelta(0), -dt.timedelta(microseconds=1)]
    rows = spark.createDataFrame([(BASE, BASE + p) for p in passed], "a timestamp, b timestamp")
    assert [r.h for r in rows.select(time.whole_hours_between(F.col("b"), F.col("a")).alias("h")).collect()] == [0, 1, 0, -1]


def test_costs_weigh_all_years(spark):
    rows = [("todos", 2000 + i, 10, 10 if i == 0 else 0, 0, 0 if i == 0 else 10) for i in range(10)]
    profile = spark.createDataFrame(rows, "recorte string, ano int, acidentes long, com_fatais long, com_feridos long, sem_vitimas long")
    share = lambda **k: {r.gravidade: r.proporcao for r in costs.accident_cost(profile, 1.0, **k).collect()}["com_fatais"]
    assert share() == 0.1 and share(years=5) == 0
