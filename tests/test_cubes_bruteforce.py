"""Accident tables and the alert cube against plain loops over the rows that they count."""

import math
import os
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens import queries as q

CALLS_AND_STOPS = {"pausa_obrigatoria", "contato_telefonico", "encerramento_turno", "troca_motorista"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def accidents(spark, folder):
    places = {r.origem_id_externo: (r.latitude, r.longitude)
              for r in q.load_prf_accidents(spark, folder).select("origem_id_externo", "latitude", "longitude").collect()}
    return [(r, *places[r.origem_id_externo]) for r in q.prf_base(spark, folder).collect()]


def _rows(df, keys):
    """The other columns of each row by its key columns."""
    rows = df.collect()
    found = {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in rows}
    assert rows and len(found) == len(rows)
    return found


def _grouped(accidents, key):
    groups = defaultdict(list)
    for a in accidents:
        groups[key(a[0])].append(a)
    return groups


def _dead(group):
    return sum(r.qtd_mortos for r, _, _ in group)


def _with(group, severity):
    return sum(r.gravidade == severity for r, _, _ in group)


def _asleep(group):
    return sum(bool(r.sono) for r, _, _ in group)


def test_time_bands(spark, folder, accidents):
    def band(hour):
        return [("madrugada", 1), ("manha", 2), ("tarde", 3), ("noite", 4)][hour // 6]

    expected = {k: (len(g), _asleep(g), _dead(g), sum(r.qtd_feridos for r, _, _ in g))
                for k, g in _grouped(accidents, lambda r: (*band(r.hora), r.uf, r.mes, r.pesado)).items()}
    assert _rows(q.prf_time_bands(spark, folder), ("faixa", "ordem", "uf", "mes", "pesado")) == expected


def test_causes_by_month(spark, folder, accidents):
    expected = {k: (len(g), _with(g, "com_fatais"), _dead(g), sum(r.qtd_feridos for r, _, _ in g), _asleep(g) > 0)
                for k, g in _grouped(accidents, lambda r: (r.mes, r.causa, r.uf, r.pesado)).items()}
    assert _rows(q.prf_causes_by_month(spark, folder), ("mes", "causa", "uf", "pesado")) == expected


def test_hotspots(spark, folder, accidents):
    expected = {}
    for k, g in _grouped(accidents, lambda r: (r.uf, r.municipio, r.mes, r.pesado)).items():
        points = [(lat, lon) for _, lat, lon in g if lat is not None and lon is not None]
        expected[k] = (len(g), _asleep(g), _with(g, "com_fatais"), _dead(g), sum((p[0] for p in points), Decimal(0)),
                       sum((p[1] for p in points), Decimal(0)), len(points))
    assert _rows(q.prf_hotspots(spark, folder), ("uf", "municipio", "mes", "pesado")) == expected


def test_road_segments(spark, folder, accidents):
    expected = {}
    for k, g in _grouped(accidents, lambda r: (r.br, r.uf, math.floor((r.km or 0) / 50) * 50, r.mes)).items():
        heavy = [a for a in g if a[0].pesado]
        expected[k] = (len(g), _with(g, "com_fatais"), _dead(g), _asleep(g), len(heavy), _asleep(heavy),
                       _dead(heavy) if heavy else None)
    assert _rows(q.prf_road_segments(spark, folder), ("br", "uf", "faixa_km", "mes")) == expected


def test_sleep_profile(spark, folder, accidents):
    slices = {"todos": lambda r: True, "sono": lambda r: r.sono, "pesados": lambda r: r.pesado,
              "pesados_sono": lambda r: r.pesado and r.sono}
    expected = {}
    for name, belongs in slices.items():
        for year, g in _grouped([a for a in accidents if belongs(a[0])], lambda r: r.ano).items():
            expected[year, name] = (len(g), *(_with(g, s) for s in ("sem_vitimas", "com_feridos", "com_fatais")), _dead(g))
    assert _rows(q.prf_sleep_profile(spark, folder), ("ano", "recorte")) == expected


def test_alert_cube_counts(spark, folder):
    def keyed(df, at, kind, *more):
        return df.select("motorista_hash", F.unix_micros(at), kind, *more).collect()

    attended = {tuple(r[:3]) for r in keyed(spark.read.parquet(f"{folder}/centre_log.parquet"), "alerta_disparado_em",
                                            "alerta_tipo", "evento") if r[3] in CALLS_AND_STOPS}
    status = {tuple(r[:3]): r[3] for r in keyed(q.alert_status_timeline(spark, folder), "disparado_em", "tipo", "status")}
    expected = defaultdict(Counter)
    for driver, at, kind, severity in keyed(q.silver_alerts(spark, folder), "disparado_em", "tipo", "gravidade"):
        local = datetime.fromtimestamp(at // 1_000_000, UTC) - timedelta(hours=3)
        expected[local.date(), local.hour, kind, severity].update(
            total=1, atendidos=(driver, at, kind) in attended, abertos=status[driver, at, kind] == "aberto")
    got = defaultdict(Counter)
    for r in q.alert_cube(spark, folder).collect():
        got[r.dia, r.hora, r.tipo_alerta, r.gravidade].update(total=r.total, atendidos=r.atendidos, abertos=r.abertos)
    assert got == expected
    assert sum(c["atendidos"] for c in got.values())
