"""Repair of requested camera windows against a plain loop over requests."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from fleetlens import queries as q
from fleetlens import session
from fleetlens.functions.text import python_normalise_id
from fleetlens.operators.ranges import overlap_join
from fleetlens.plans import repair
from fleetlens.plans.fleet import Fleet
from fleetlens.sources import DayStore


def _device(raw):
    return python_normalise_id(raw).lower() or "desconhecido"


def _round(x, digits):
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def repaired(spark, medium):
    f = Fleet.of(spark, medium)
    store = DayStore(spark, session.shared_path(spark, "fleet"))
    repair.store_tables(store, q._operational_tables(f))
    before = {name: store.read(name).collect() for name in repair.TIMES}
    report = repair.repair(store, f.t.coverage_requests, f.t.centre_log, f.t.camera_links, f.t.fleet_vehicles, f.t.camera_registry, f.t.road_routes)
    return before, report.collect(), {name: store.read(name).collect() for name in repair.TIMES}, f.t


def test_requests_are_judged_and_repaired(repaired):
    before, report, after, t = repaired
    answered = {(r.motorista_hash, r.alerta_disparado_em, r.alerta_tipo) for r in t.centre_log.collect()
                if r.evento in ("reconhecido", "encerramento_turno") or (r.realizado_por is not None and r.evento not in ("resolvido", "descartado"))}
    company = {_device(r.device_id): r.empresa_cnpj_hash for r in sorted(t.camera_registry.collect(), key=lambda r: (r.cadastrado_em, r.device_id), reverse=True)}
    vehicles = {r.placa_hash: r.tipo for r in t.fleet_vehicles.collect()}
    links, routes = t.camera_links.collect(), t.road_routes.collect()
    expected, gone_shifts, gone_readings = {}, set(), set()
    for r in t.coverage_requests.collect():
        if r.fim <= r.inicio:
            continue
        device, minutes = _device(r.device_id), Fraction((r.fim - r.inicio) // dt.timedelta(microseconds=1), 60_000_000)
        inside = sorted(x.registrado_em for x in before["leituras"] if x.device_id == device and r.inicio <= x.registrado_em < r.fim)
        points = [r.inicio, *inside, r.fim]
        gap = max(Fraction((b - a) // dt.timedelta(microseconds=1), 60_000_000) for a, b in zip(points, points[1:]))
        blocks = len({int(x.replace(tzinfo=dt.timezone.utc).timestamp()) // 300 for x in inside})
        protected = any(a.device_id == device and r.inicio <= a.disparado_em < r.fim and (a.motorista_hash, a.disparado_em, a.tipo) in answered
                        for a in before["alertas"])
        verdict = ("ignorado" if minutes < 15 else "completo" if blocks and _round(gap, 1) <= 50 else "protegido" if protected
                   else "limpar_e_refazer" if blocks else "criar")
        removed, trips = set(), set()
        if verdict == "limpar_e_refazer":
            shifts = {(s.motorista_hash, s.iniciado_em) for s in before["turnos"]
                      if s.device_id == device and s.iniciado_em < r.fim and s.finalizado_em >= r.inicio}
            removed = {(x.device_id, x.registrado_em) for x in before["leituras"] if (x.motorista_hash, x.iniciado_em) in shifts
                       or (x.device_id == device and r.inicio <= x.registrado_em < r.fim)}
            gone_shifts |= shifts
            gone_readings |= removed
        if verdict in repair.TO_PLAN:
            near = {v.placa_hash for v in before["viagens"] if abs(v.partida_prevista - r.inicio) <= dt.timedelta(hours=3)}
            trips = {(k.placa_hash, o.rota_id) for k in links for o in routes
                     if _device(k.device_id) == device and k.inicio < r.fim and (k.fim is None or k.fim > r.inicio) and k.placa_hash in vehicles
                     and k.placa_hash not in near and o.nome == r.rota_nome and o.empresa_cnpj_hash == company.get(device)}
        prices = [_round(minutes / 60 * 70 * {"onibus": Fraction(19, 2), "van": 4}.get(vehicles[p], 7), 2) for p, _ in trips]
        expected[r.pedido_id] = (device, blocks, _round(gap, 1), verdict, len(removed), len(trips), sum(prices) if prices else None)
    assert {r.pedido_id: tuple(r)[1:] for r in report} == expected
    assert {v[3] for v in expected.values()} >= {"completo", "criar", "limpar_e_refazer"} and gone_shifts

    # what is stored now: all but the cleared rows, released trips back to planned, and the new trips
    assert {(s.motorista_hash, s.iniciado_em) for s in before["turnos"]} - {(s.motorista_hash, s.iniciado_em) for s in after["turnos"]} == gone_shifts
    assert {(x.device_id, x.registrado_em) for x in before["leituras"]} - {(x.device_id, x.registrado_em) for x in after["leituras"]} == gone_readings
    assert {a.iniciado_em for a in after["alertas"] if (a.motorista_hash, a.iniciado_em) in gone_shifts} == set()
    free = {s.viagem_id for s in before["turnos"] if (s.motorista_hash, s.iniciado_em) in gone_shifts} - {None}
    trips = {v.viagem_id: v for v in after["viagens"]}
    assert len(trips) == len(before["viagens"]) + sum(e[5] for e in expected.values())
    for v in before["viagens"]:
        now = trips[v.viagem_id]
        assert (now.status, now.partida_real, now.chegada_real) == (("planejada", None, None) if v.viagem_id in free else (v.status, v.partida_real, v.chegada_real))


def test_spans_meet_once(spark):
    at = lambda h: dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)
    left = [(1, i, at(i * 5), at(i * 5 + length)) for i, length in enumerate([0, 3, 60, 5, 100, -1])]
    right = [(1, 100 + i, at(i * 7), at(i * 7 + length)) for i, length in enumerate([1, 30, 0, 200, 2])]
    got = overlap_join(spark.createDataFrame(left, "k int, a int, a0 timestamp, a1 timestamp"),
                       spark.createDataFrame(right, "k int, b int, b0 timestamp, b1 timestamp"), ["k"], ("a0", "a1"), ("b0", "b1"))
    expected = [(a[1], b[1]) for a in left for b in right if a[2] <= a[3] and a[2] <= b[3] and b[2] <= a[3]]
    assert sorted((r.a, r.b) for r in got.collect()) == sorted(expected) and expected
