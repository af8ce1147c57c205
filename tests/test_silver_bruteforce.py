"""Silver readings against a plain-Python statement of the rules, row by row, over whole
raw tables (one regular folder and one with nulls, repeats and broken rows)."""

import datetime as dt
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from fleetlens import queries as q

STATES = {"alerta", "fadiga", "sonolento"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
SCALES = {"score_fadiga": 2, "ear": 4, "mar": 4, "perclos": 4, "blink_rate": 2, "head_pitch": 2, "head_yaw": 2,
          "head_roll": 2, "latitude": 6, "longitude": 6, "velocidade_kmh": 1}


def instant(text):
    if text is None:
        return None
    t = text.strip()
    if not ISO.match(t):
        return None
    t = re.sub(r"\.(\d{6})\d+", r".\1", t)  # Python keeps microseconds
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def device_key(raw):
    s = "".join(ch for ch in unicodedata.normalize("NFD", raw) if not unicodedata.combining(ch))
    s = re.sub(r"[^A-Za-z0-9]+", "-", s).strip("-").lower()
    return s or "desconhecido"


def rounded(x, scale):
    if x is None:
        return None
    return Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def door_ok(b):
    if not b["device_id"] or not b["motorista_hash"]:
        return False
    rs = b["leituras"]
    if rs is None or not 1 <= len(rs) <= 1000:
        return False
    for r in rs:
        if r["registrado_em"] is None or r["score_fadiga"] is None or r["estado"] is None:
            return False
        if r["estado"] not in STATES or not 0 <= r["score_fadiga"] <= 100:
            return False
    return True


def enters(b):
    if not door_ok(b):
        return False
    for r in b["leituras"]:
        if instant(r["registrado_em"]) is None:
            return False
        for name, hi in (("perclos", 1), ("ear", 1), ("mar", 2)):
            if r[name] is not None and not 0 <= r[name] <= hi:
                return False
    for a in b["alertas"] or []:
        t = (a["disparado_em"] or "").strip() or (a["registrado_em"] or "").strip()
        if t and instant(t) is None:
            return False
    return True


def expected(folder):
    batches = pq.read_table(os.path.join(folder, "telemetry_batches.parquet")).to_pylist()
    best = {}
    for b in batches:
        if not enters(b):
            continue
        ingest = b["ingest_timestamp"].astimezone(dt.timezone.utc)
        for pos, r in enumerate(b["leituras"]):
            key = (device_key(b["device_id"]), instant(r["registrado_em"]))
            rank = (ingest, b["bronze_key"], pos)
            row = {"device_id": key[0], "registrado_em": key[1], "motorista_hash": b["motorista_hash"],
                   "bronze_key": b["bronze_key"], "estado": r["estado"],
                   "duracao_olhos_fechados_ms": r["duracao_olhos_fechados_ms"]}
            for name, scale in SCALES.items():
                v = r[name]
                if name.startswith("head_") and v is None:
                    v = r[name[len("head_"):]]
                row[name] = rounded(v, scale)
            if key not in best or rank < best[key][0]:
                best[key] = (rank, row)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_silver_readings_match_the_rules(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = expected(folder)
    got_rows = q.silver_readings(spark, folder).collect()
    got = {(r["device_id"], r["registrado_em"]): r.asDict() for r in got_rows}
    assert len(got_rows) == len(got)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == row, key
