"""Batch context (camera, vehicle, company) against a plain-Python point-in-time lookup,
over whole raw tables. Where a registry repeats a key, any of its rows is accepted."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlens import queries as q
from test_silver_bruteforce import device_key, enters, instant

PROVISIONAL = "0" * 32


def utc(v):
    return None if v is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def expected(folder):
    links = defaultdict(list)
    for link in table(folder, "camera_links"):
        if link["device_id"] is not None:
            links[device_key(link["device_id"])].append(link)
    vehicle_company = defaultdict(set)
    for v in table(folder, "fleet_vehicles"):
        vehicle_company[v["placa_hash"]].add(v["empresa_cnpj_hash"])
    camera_company = defaultdict(set)
    for c in table(folder, "camera_registry"):
        if c["device_id"] is not None:
            camera_company[device_key(c["device_id"])].add(c["empresa_cnpj_hash"])
    out = {}
    for b in table(folder, "telemetry_batches"):
        if not enters(b):
            continue
        device = device_key(b["device_id"])
        t0 = min(instant(r["registrado_em"]) for r in b["leituras"])
        cands = []
        for link in links.get(device, []):
            start, end = utc(link["inicio"]), utc(link["fim"])
            valid = start is not None and start <= t0 and (end is None or t0 < end)
            if valid or end is None:
                cands.append((valid, start or dt.datetime.min, link["placa_hash"]))
        if cands:
            best = max(c[:2] for c in cands)
            plates = {c[2] for c in cands if c[:2] == best}
        else:
            plates = {b["veiculo_hash"]}
        options = set()
        for plate in plates:
            companies = {c for c in vehicle_company.get(plate, set()) if c is not None}
            if not companies:
                companies = {c for c in camera_company.get(device, set()) if c is not None} or {PROVISIONAL}
            options |= {(device, t0, plate, c) for c in companies}
        out[b["bronze_key"]] = options
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_batch_context_matches_point_in_time_lookup(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = expected(folder)
    got = {r["bronze_key"]: (r["device_id"], r["t0"], r["placa_hash"], r["empresa_cnpj_hash"])
           for r in q.batch_context_resolution(spark, folder).collect()}
    assert got.keys() == want.keys()
    wrong = [(k, got[k], sorted(map(str, want[k]))) for k in want if got[k] not in want[k]]
    assert wrong == []
