"""Small raw telemetry batches built inside tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fleetlens.streaming.telemetry import TELEMETRY_SCHEMA

BASE = dt.datetime(2031, 3, 4, 11, 30, 0)


def reading(ts: dt.datetime | str | None, score=40.0, estado="alerta", **extra):
    r = {"registrado_em": ts.strftime("%Y-%m-%dT%H:%M:%SZ") if isinstance(ts, dt.datetime) else ts,
         "score_fadiga": score, "estado": estado, "ear": 0.3, "mar": None, "perclos": 0.1, "blink_rate": None,
         "head_pitch": None, "head_yaw": None, "head_roll": None, "pitch": None, "yaw": None, "roll": None,
         "latitude": None, "longitude": None, "velocidade_kmh": None, "duracao_olhos_fechados_ms": None}
    r.update(extra)
    return r


def alert(ts, tipo="sonolencia", gravidade="media", score=75.0, other_time=None):
    return {"disparado_em": ts, "registrado_em": other_time, "tipo": tipo, "gravidade": gravidade,
            "score_fadiga": score, "mensagem": None}


def batch(key: str, ingest: dt.datetime, readings, device="cab-77", driver="d" * 64, alerts=(), **extra):
    row = {"bronze_key": key, "ingest_id": key, "ingest_timestamp": ingest, "api_request_id": None,
           "source_ip": "10.0.0.1", "schema_version": "1.0", "device_id": device, "motorista_hash": driver,
           "veiculo_hash": None, "tipo_veiculo": None, "turno_id": None, "enviado_em": None,
           "leituras": readings, "alertas": list(alerts)}
    row.update(extra)
    return row


def series(start: dt.datetime, n: int, step_s: int = 60, score0: float = 40.0):
    """``n`` readings ``step_s`` apart from ``start``, score 40 + i."""
    return [reading(start + dt.timedelta(seconds=i * step_s), score=score0 + i) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY_SCHEMA)


LINK_SCHEMA = T.StructType([
    T.StructField("vinculo_id", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("placa_hash", T.StringType()), T.StructField("inicio", T.TimestampType()),
    T.StructField("fim", T.TimestampType()),
])
