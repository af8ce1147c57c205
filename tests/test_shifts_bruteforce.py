"""Driving shifts against a plain-Python greedy pass over each driver's batches, over whole
raw tables. The batch context (vehicle per batch) and silver readings come from the
library; each has its own checks."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from fleetlens import queries as q
from test_silver_bruteforce import device_key, enters, instant

GAP = dt.timedelta(minutes=45)


def greedy_shifts(folder, vehicle_of):
    """(driver, shift) pairs from a greedy pass over each driver's batches in start order;
    a shift holds start, end, vehicle, device and its batch keys."""
    batches = {}
    for b in pq.read_table(os.path.join(folder, "telemetry_batches.parquet")).to_pylist():
        if enters(b):
            batches[b["bronze_key"]] = b
    per_driver = defaultdict(list)
    for key, b in batches.items():
        times = [instant(r["registrado_em"]) for r in b["leituras"]]
        per_driver[b["motorista_hash"]].append((min(times), key, max(times), vehicle_of.get(key),
                                                device_key(b["device_id"])))
    out = []
    for driver, units in per_driver.items():
        units.sort(key=lambda u: (u[0], u[1]))
        cur = None
        for start, key, end, vehicle, device in units:
            fits = cur is not None and start <= cur["end"] + GAP and (
                vehicle is None or cur["vehicle"] is None or vehicle == cur["vehicle"])
            if fits:
                cur["end"] = max(cur["end"], end)
                cur["vehicle"] = cur["vehicle"] or vehicle
                cur["keys"].append(key)
            else:
                cur = {"start": start, "end": end, "vehicle": vehicle, "device": device, "keys": [key]}
                out.append((driver, cur))
    return out


def expected(folder, vehicle_of, readings_of, as_of):
    out = greedy_shifts(folder, vehicle_of)
    rows = []
    for driver, s in out:
        open_ = s["end"] >= as_of - dt.timedelta(hours=2)
        minutes = None if open_ else int(Decimal((s["end"] - s["start"]).total_seconds() / 60).quantize(
            Decimal(1), rounding=ROUND_HALF_UP))
        rows.append((driver, s["start"], s["end"], s["vehicle"], s["device"], len(s["keys"]),
                     sum(readings_of.get(k, 0) for k in s["keys"]), "em_andamento" if open_ else "concluido",
                     minutes))
    return rows


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_driver_shifts_match_greedy_pass(spark, data_root, folder_name):
    from fleetlens.plans.fleet import Fleet

    folder = os.path.join(data_root, folder_name)
    as_of = Fleet.of(spark, folder).as_of
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    vehicle_of = {r["bronze_key"]: r["placa_hash"] for r in q.batch_context_resolution(spark, folder).collect()}
    readings_of = {r["bronze_key"]: r["n"] for r in
                   q.silver_readings(spark, folder).groupBy("bronze_key").count().withColumnRenamed("count", "n")
                   .collect()}
    want = expected(folder, vehicle_of, readings_of, as_of)
    cols = ["motorista_hash", "iniciado_em", "finalizado_em", "placa_hash", "device_id", "n_lotes", "n_leituras",
            "status", "duracao_minutos"]
    got = [tuple(r[c] for c in cols) for r in q.driver_shifts(spark, folder).collect()]
    assert Counter(got) == Counter(want)
