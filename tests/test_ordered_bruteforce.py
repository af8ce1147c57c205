"""Order-dependent per-driver jobs (alert cooldown, hours since a break, working-day streaks)
against plain-Python passes over whole tables. Silver readings, batch context and shifts
come from the library; each has its own checks."""

import datetime as dt
import os
import zoneinfo
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetlens import queries as q
from test_shifts_bruteforce import greedy_shifts

LOCAL = zoneinfo.ZoneInfo("America/Sao_Paulo")
FOLDERS = ["sf0.001", "odd"]


def readings_of(spark, folder):
    cols = ["device_id", "registrado_em", "motorista_hash", "bronze_key", "estado", "score_fadiga",
            "duracao_olhos_fechados_ms", "head_pitch"]
    return [r.asDict() for r in q.silver_readings(spark, folder).select(*cols).collect()]


def cooldown_expected(readings, minutes=20):
    per_driver = defaultdict(list)
    for r in readings:
        if r["estado"] == "sonolento":
            per_driver[r["motorista_hash"]].append(r)
    out = []
    for driver, rows in per_driver.items():
        rows.sort(key=lambda r: (r["registrado_em"], r["device_id"]))
        last = None
        for r in rows:
            if last is not None and r["registrado_em"] - last < dt.timedelta(minutes=minutes):
                continue
            last = r["registrado_em"]
            closed = r["duracao_olhos_fechados_ms"]
            pitch = r["head_pitch"]
            tipo = ("microssono" if closed is not None and closed >= 1000
                    else "cabeca_baixa" if pitch is not None and pitch <= -15 else "sonolencia")
            score = r["score_fadiga"]
            gravidade = ("critica" if score is not None and score >= 90
                         else "alta" if score is not None and score >= 80 else "media")
            out.append((driver, r["registrado_em"], r["device_id"], tipo, gravidade, score))
    return out


def hours(later, earlier):
    micros = (later - earlier) // dt.timedelta(microseconds=1)
    return (Decimal(micros) / Decimal(3_600_000_000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_hours_since_break_match_segment_pass(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    vehicle_of = {r["bronze_key"]: r["placa_hash"] for r in q.batch_context_resolution(spark, folder).collect()}
    shift_of = {}
    for n, (_driver, s) in enumerate(greedy_shifts(folder, vehicle_of)):
        for key in s["keys"]:
            shift_of[key] = n
    per_shift = defaultdict(list)
    for r in readings_of(spark, folder):
        per_shift[shift_of[r["bronze_key"]]].append(r)
    want = []
    for rows in per_shift.values():
        rows.sort(key=lambda r: (r["registrado_em"], r["device_id"]))
        prev = seg = None
        for r in rows:
            t = r["registrado_em"]
            if prev is None or t - prev >= dt.timedelta(minutes=30):
                seg = t
            prev = t
            want.append((r["device_id"], t, r["motorista_hash"], hours(t, seg)))
    cols = ["device_id", "registrado_em", "motorista_hash", "horas_desde_pausa"]
    got = [tuple(r[c] for c in cols) for r in q.hours_since_break(spark, folder).collect()]
    assert Counter(got) == Counter(want)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_work_streak_matches_calendar_walk(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    days = defaultdict(set)
    for r in q.driver_shifts(spark, folder).select("motorista_hash", "iniciado_em").collect():
        local = r["iniciado_em"].replace(tzinfo=dt.timezone.utc).astimezone(LOCAL)
        days[r["motorista_hash"]].add(local.date())
    want = []
    for driver, ds in days.items():
        run, prev = 0, None
        for d in sorted(ds):
            run = run + 1 if prev is not None and d - prev == dt.timedelta(days=1) else 1
            prev = d
            want.append((driver, d, min(run, 5)))
    got = [(r["motorista_hash"], r["dia"], r["sequencia"]) for r in q.work_streak(spark, folder).collect()]
    assert Counter(got) == Counter(want)
