"""Schedule adherence, the vehicle board, SQL functions and company parameters against plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest

from fleetlens import queries as q
from fleetlens.functions import sql
from fleetlens.functions.text import python_normalise_id
from fleetlens.plans import costs, shifts
from fleetlens.sources import Tables

LOCAL, UTC = ZoneInfo("America/Sao_Paulo"), dt.timezone.utc


def _minutes(span):
    return (Decimal(span // dt.timedelta(microseconds=1)) / 60_000_000).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _adherence(schedules, spans, first, last):
    """Counted second by second borders: the union of spans is walked between all their ends."""
    out = {}
    for s in schedules:
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            if not (s.vigente_de <= day <= (s.vigente_ate or day)) or day.isoweekday() % 7 not in s.dias_semana or s.duracao_min < 1:
                continue
            try:
                start = dt.datetime.strptime(f"{day} {s.hora_inicio}", "%Y-%m-%d %H:%M").replace(tzinfo=LOCAL).astimezone(UTC).replace(tzinfo=None)
            except ValueError:
                continue
            if len(s.hora_inicio) != 5:
                continue
            end = start + dt.timedelta(minutes=s.duracao_min)
            inside = [(max(a, start), min(b, end)) for a, b in spans.get(s.motorista_hash, []) if max(a, start) < min(b, end)]
            borders = sorted({t for span in inside for t in span})
            driven = sum((b - a for a, b in zip(borders, borders[1:]) if any(x <= a and b <= y for x, y in inside)), dt.timedelta())
            out[s.escala_id, day] = (start, end, _minutes(driven), _minutes(borders[0] - start) if inside else None,
                                     _minutes(end - borders[-1]) if inside else None)
    return out


def test_vehicle_board(spark, medium):
    t = Tables(spark, medium)
    device = lambda raw: python_normalise_id(raw).lower() or "desconhecido"
    links, contact, latest = {}, {}, {}
    for k in sorted(t.camera_links.collect(), key=lambda k: (k.inicio, k.vinculo_id)):
        if k.fim is None:
            links[k.placa_hash] = device(k.device_id)
    for r in q.silver_readings(spark, medium).collect():
        contact[r.device_id] = max(contact.get(r.device_id, r.registrado_em), r.registrado_em)
    for s in sorted(q.driver_shifts(spark, medium).collect(), key=lambda s: s.motorista_hash, reverse=True):
        if s.placa_hash is not None and (s.placa_hash not in latest or s.iniciado_em >= latest[s.placa_hash][1]):
            latest[s.placa_hash] = (s.motorista_hash, s.iniciado_em)
    matched = {(m.motorista_hash, m.iniciado_em): m.viagem_id for m in q.shift_trip_match(spark, medium).collect()}
    route_of = {v.viagem_id: v.rota_id for v in t.planned_trips.collect()}
    routes = {r.rota_id: (r.rota_id, r.origem, r.destino, r.distancia_km) for r in t.road_routes.collect()}
    expected = {}
    for v in t.fleet_vehicles.where("arquivado_em IS NULL").collect():
        shift = latest.get(v.placa_hash, (None, None))
        trip = matched.get(shift)
        camera = links.get(v.placa_hash)
        expected[v.placa_hash] = (camera, contact.get(camera), *shift, trip, *routes.get(route_of.get(trip), (None,) * 4))
    got = {r.placa_hash: tuple(r)[1:] for r in q.vehicle_status_board(spark, medium).collect()}
    assert got == expected and any(e[4] for e in expected.values())


def test_a_stored_route_stays(spark):
    at = dt.datetime(2026, 6, 1)
    key = "motorista_hash string, iniciado_em timestamp"
    table = spark.createDataFrame([("a", at), ("b", at), ("c", at)], key)
    trips = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "viagem_id long, rota_id long")
    routes = spark.createDataFrame([(10, "A", "B", 5.0), (20, "C", "D", 6.0)], "rota_id long, origem string, destino string, distancia_km double")
    match = lambda *rows: spark.createDataFrame([(d, at, v) for d, v in rows], f"{key}, viagem_id long")
    once = shifts.with_routes(table, match(("a", 1), ("b", None), ("c", 3)), trips, routes)
    again = shifts.with_routes(once, match(("a", 2), ("b", 2), ("c", 1)), trips, routes)
    assert {r.motorista_hash: tuple(r)[2:] for r in again.collect()} == {
        "a": (1, 10, "A", "B", 5.0), "b": (2, 20, "C", "D", 6.0), "c": (3, None, None, None, None)}


def test_functions_are_part_of_the_plan(spark):
    sql.register(spark)
    got = spark.sql("""SELECT fn_nivel_risco(s), fn_veiculo_pesado(v), fn_local(TIMESTAMP '2026-01-02 02:30:00')
        FROM VALUES (NULL, NULL), (39.99, 'ÔNIBUS'), (40, ' ônibus'), (90, 'Caminhão-trator') AS t (s, v)""")
    local = dt.datetime(2026, 1, 1, 23, 30)
    assert [tuple(r) for r in got.collect()] == [("sem_dados", False, local), ("baixo", True, local), ("medio", False, local), ("critico", True, local)]
    assert "Python" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("name", ["fn_nivel_risco", "fn_local", "fn_veiculo_pesado"])
def test_function_calls_have_one_row_for_each_argument(spark, small, name):
    calls = [r.entrada for r in q.analyst_sql_functions(spark, small).collect() if r.funcao == name]
    assert calls and len(calls) == len(set(calls))


def test_own_parameters_come_first(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [(1, "a", "eficacia_alerta", 0.3, early), (2, "a", "eficacia_alerta", 0.4, late), (3, "a", "eficacia_alerta", None, late),
            (4, None, "eficacia_alerta", 0.6, late), (5, None, "fator_ipca", 2.0, early), (6, None, "fator_ipca", 2.5, early)]
    parameters = spark.createDataFrame(rows, "parametro_id long, empresa_cnpj_hash string, chave string, valor double, atualizado_em timestamp")
    got = {(r.empresa_cnpj_hash, r.chave): (r.valor, r.origem)
           for r in costs.resolve_roi(spark.createDataFrame([("a",), ("b",)], "cnpj_hash string"), parameters).collect()}
    assert len(got) == 2 * len(costs.ROI_DEFAULTS)
    assert got["a", "eficacia_alerta"] == (0.4, "empresa") and got["b", "eficacia_alerta"] == (0.6, "padrao")
    assert got["b", "fator_ipca"] == (2.5, "padrao") and got["a", "horas_parada_por_acidente"] == (None, "referencia")
