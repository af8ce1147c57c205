"""The centre's workload, feedback examples and the programme's effect against plain Python."""

import datetime as dt
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetlens import queries as q
from fleetlens.plans import centre
from fleetlens.sources import Tables

HOUR = dt.timedelta(hours=1)


def _start(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _round(x, digits):
    return None if x is None else Decimal(x).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


def _workload(alerts, log):
    hours = {_start(t) for a in alerts for t in a[:4] if t} | {_start(r[0]) for r in log}
    held = [(a[1], min(t for t in a[2:4] if t)) for a in alerts if a[1] and (a[2] or a[3])]
    held = [(a, b) for a, b in held if a < b]
    hours |= {_start(a) + n * HOUR for a, b in held for n in range(int((b - _start(a)) / HOUR) + 1)}
    out = {}
    for h in hours:
        inside = lambda t: t is not None and h <= t < h + HOUR
        waits = [Decimal((a[1] - a[0]) // dt.timedelta(microseconds=1)) / 60_000_000 for a in alerts if inside(a[1])]
        peak = max(sum(a <= t < b for a, b in held) for t in [h, *(a for a, _ in held if inside(a))])
        row = (sum(inside(a[0]) for a in alerts), len(waits), _round(statistics.median(waits), 2) if waits else None,
               len({who for t, who in log if inside(t)} - {None}), peak)
        if any(row[:2]) or row[3] or row[4]:
            out[h] = row
    return out


@pytest.mark.parametrize("made_up", [False, True])
def test_workload(spark, small, made_up):
    if made_up:  # alerts in hand over several hours, and times on the hour
        at = lambda h, m=0: dt.datetime(2026, 6, 1, h, m)
        alerts = [(at(0, 5), at(0, 10), at(4), None), (at(0, 7), at(1), at(2), None), (at(1, 5), at(2), None, at(2, 30)), (at(2), at(2, 10), at(2, 10), None),
                  (at(6), None, at(7), None), (at(6), at(6, 1), None, None), (at(6), at(9), at(8), at(9, 1)), (at(6), at(9), at(11), at(10))]
        timeline = spark.createDataFrame(alerts, "disparado_em timestamp, reconhecido_em timestamp, resolvido_em timestamp, descartado_em timestamp")
        log = [(at(12), None), (at(13), "op1"), (at(13, 59), "op1"), (at(13), "op2")]
        got = centre.workload(timeline, spark.createDataFrame(log, "realizado_em timestamp, realizado_por string"))
    else:
        alerts = [(r.disparado_em, r.reconhecido_em, r.resolvido_em, r.descartado_em) for r in q.alert_status_timeline(spark, small).collect()]
        log = [(r.realizado_em, r.realizado_por) for r in Tables(spark, small).centre_log.collect()]
        got = q.centre_workload(spark, small)
    assert {r.hora: tuple(r)[1:] for r in got.collect()} == _workload(alerts, log)


def test_feedback_examples(spark, medium):
    readings, reasons, expected = {}, {}, {}
    for r in q.silver_readings(spark, medium).collect():
        readings.setdefault(r.motorista_hash, []).append(r)
    for e in sorted(Tables(spark, medium).centre_log.where("evento = 'descartado'").collect(), key=lambda e: (e.realizado_em, e.log_id), reverse=True):
        reasons[e.motorista_hash, e.alerta_disparado_em, e.alerta_tipo] = e.observacao
    for a in q.alert_status_timeline(spark, medium).where("status IN ('resolvido', 'descartado')").collect():
        key = (a.motorista_hash, a.disparado_em, a.tipo)
        near = [r for r in readings.get(a.motorista_hash, []) if a.disparado_em - dt.timedelta(minutes=10) < r.registrado_em <= a.disparado_em]
        of = lambda name: [v for r in near if (v := r[name]) is not None]
        mean = lambda values, digits: _round(sum(values) / len(values), digits) if values else None
        expected[key] = (a.status == "resolvido", reasons.get(key) if a.status == "descartado" else None, len(near), mean(of("score_fadiga"), 2),
                         max(of("score_fadiga"), default=None), mean(of("perclos"), 4), min(of("ear"), default=None))
    got = q.alert_feedback_examples(spark, medium).collect()
    assert {tuple(r)[:3]: tuple(r)[3:10] for r in got} == expected and len(got) == len(expected)
    assert len({(r.motorista_hash, r.conjunto) for r in got}) == len({r.motorista_hash for r in got})
    assert {r.conjunto for r in got} == {"treino", "teste"}


def test_programme_effect(spark):
    day = dt.date(2026, 6, 10)
    starts = {"a": day, "b": day + dt.timedelta(days=2), "c": None, "d": day + dt.timedelta(days=1), "e": dt.date(2030, 1, 1)}
    rows = [(company, dt.datetime(2026, 6, d, 12), "sonolento" if (d * 7 + ord(company) * i) % 3 == 0 else "alerta")
            for company in "abcd" for d in range(6, 16) for i in range(1 + (d + ord(company)) % 4)]
    got = {r.empresa_cnpj_hash: tuple(r)[1:] for r in centre.programme_effect(
        spark.createDataFrame(rows, "empresa_cnpj_hash string, registrado_em timestamp, estado string"),
        spark.createDataFrame(list(starts.items()), "empresa_cnpj_hash string, entrada date"), days=2).collect()}

    def share(companies, first):
        states = [s for c, t, s in rows if c in companies and first <= t.date() < first + dt.timedelta(days=2)]
        return states.count("sonolento") / len(states) if states else None

    assert got.keys() == {"a", "b", "d", "e"}
    for company, start in starts.items():
        if start:
            others = [c for c, s in starts.items() if s is None or s >= start + dt.timedelta(days=2)]
            values = [share(who, first) for who in ([company], others) for first in (start - dt.timedelta(days=2), start)]
            effect = None if None in values else pytest.approx(values[1] - values[0] - values[3] + values[2])
            assert got[company] == (start, *values, effect)
