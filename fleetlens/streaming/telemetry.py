"""Streaming telemetry: raw batch objects arriving as files, processed per micro-batch.

* ``SilverSink`` (``foreachBatch``): takes each micro-batch into stored silver tables, which don't depend on how
  the input was split or in which order copies arrived.
* ``dedup_readings``: the first copy of each reading by ingest order, with bounded state.
* ``cooldown_alerts``: per-driver cooldown state with ``applyInPandasWithState``.
* ``session_updates`` / ``final_sessions``: per-driver sessions kept as state and emitted
  in update mode, reduced afterwards to the last version of each session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import session
from ..operators.scan import running_max
from ..plans import bronze, loading, silver
from ..sources import DayStore
from ..sources.tables import ALERT_STRUCT, READING_STRUCT

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("bronze_key", T.StringType()),
    T.StructField("ingest_id", T.StringType()),
    T.StructField("ingest_timestamp", T.TimestampType()),
    T.StructField("api_request_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("motorista_hash", T.StringType()),
    T.StructField("veiculo_hash", T.StringType()),
    T.StructField("tipo_veiculo", T.StringType()),
    T.StructField("turno_id", T.StringType()),
    T.StructField("enviado_em", T.StringType()),
    T.StructField("leituras", T.ArrayType(READING_STRUCT)),
    T.StructField("alertas", T.ArrayType(ALERT_STRUCT)),
])


def read_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw batch objects landing as Parquet files under ``landing`` (new files only)."""
    session.prepare(spark)
    return (spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


class SilverSink:
    """``foreachBatch`` target keeping silver readings, alerts, the ledger and failed batches under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        judged = bronze.with_status(batch)
        loading.take_in(self.store(batch.sparkSession), judged.withColumn("situacao", F.when(F.col("entra"), "ok").otherwise("erro")))

    def store(self, spark: SparkSession) -> DayStore:
        return DayStore(spark, self.root)

    def readings(self, spark: SparkSession) -> DataFrame:
        return self.store(spark).read("leituras").select(*silver.READING_COLUMNS)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.store(spark).read("alertas").select(*silver.ALERT_COLUMNS)


def run_silver(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_trigger: int = 1) -> SilverSink:
    """Process every landed file not yet processed (``availableNow``), then stop. Running
    it again later resumes from ``checkpoint``."""
    sink = SilverSink(root)
    q = (read_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sink


def stream_readings(stream: DataFrame) -> DataFrame:
    """Readings of objects entering silver, typed, as a stream."""
    return silver.exploded_readings(bronze.with_status(stream))


_DEDUP_OUT = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("registrado_em", T.TimestampType()), T.StructField("bronze_key", T.StringType()),
])
_DEDUP_STATE = T.StructType([T.StructField("seen", T.ArrayType(T.LongType())), T.StructField("latest", T.LongType())])


def dedup_readings(readings: DataFrame, delay_min: int = 60) -> DataFrame:
    """The copy of each (camera, instant) that was ingested first.

    State holds the instants seen of each camera and hour, and is dropped once the watermark is ``delay_min`` past
    their last ingest, so copies further apart may both pass. Within a micro-batch the order of rows doesn't
    matter, so its files may be read by many tasks."""
    delay_us = delay_min * 60_000_000
    src = readings.withWatermark("ingest_timestamp", f"{delay_min} minutes").select(
        "device_id", F.date_trunc("HOUR", "registrado_em").alias("hour"), F.unix_micros("registrado_em").alias("t"),
        "ingest_timestamp", F.unix_micros("ingest_timestamp").alias("ingested"), "bronze_key")

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen, latest = state.get if state.exists else ([], 0)
        known, first = set(seen), {}
        for rows in batches:  # few rows for each of very many hours: plain values take a fraction of the time of data frames
            for t, ingested, bronze_key in zip(rows.t.tolist(), rows.ingested.tolist(), rows.bronze_key.tolist()):
                latest = max(latest, ingested)
                if t not in known:
                    copy = (ingested, bronze_key is None, bronze_key)
                    first[t] = min(first.get(t, copy), copy)
        state.update(([*seen, *first], latest))
        state.setTimeoutTimestamp(max((latest + delay_us) // 1000, state.getCurrentWatermarkMs() + 1))
        if first:
            yield pd.DataFrame({"device_id": key[0], "registrado_em": np.array(list(first), "datetime64[us]"),
                                "bronze_key": [copy[2] for copy in first.values()]})

    return src.groupBy("device_id", "hour").applyInPandasWithState(
        step, _DEDUP_OUT, _DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)


_COOLDOWN_OUT = T.StructType([
    T.StructField("motorista_hash", T.StringType()), T.StructField("disparado_em", T.TimestampType()),
    T.StructField("device_id", T.StringType()), T.StructField("tipo", T.StringType()),
    T.StructField("gravidade", T.StringType()), T.StructField("score_fadiga", T.DoubleType()),
])
_COOLDOWN_STATE = T.StructType([
    T.StructField("last_alert", T.LongType()), T.StructField("seen_t", T.LongType()),
    T.StructField("seen_dev", T.StringType()),
])


def cooldown_alerts(readings: DataFrame, minutes: int = 20) -> DataFrame:
    """Alerts of drowsy readings with a per-driver cooldown kept as streaming state.

    A reading of any kind at or before the latest one processed in an earlier micro-batch for
    its driver is late and skipped: an emitted alert is never revisited. Tasks keep only the
    drowsy readings of a micro-batch in memory."""
    cd_us = minutes * 60 * 1_000_000
    src = readings.filter(F.col("motorista_hash").isNotNull()).select(
        "motorista_hash", F.unix_micros("registrado_em").alias("t"), "device_id",
        F.coalesce(F.col("estado") == "sonolento", F.lit(False)).alias("drowsy"),
        F.col("score_fadiga").cast("double").alias("score_fadiga"), "duracao_olhos_fechados_ms",
        F.col("head_pitch").cast("double").alias("head_pitch"))

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_alert, seen_t, seen_dev = state.get if state.exists else (None, None, None)
        latest, drowsy = (seen_t, seen_dev), []
        for pdf in batches:
            if seen_t is not None:
                pdf = pdf[(pdf.t > seen_t) | ((pdf.t == seen_t) & (pdf.device_id > seen_dev))]
            if len(pdf):
                t = int(pdf.t.max())
                last = (t, pdf.device_id[pdf.t == t].max())
                latest = last if latest[0] is None else max(latest, last)
                drowsy.append(pdf[pdf.drowsy])
        out = []
        rows = pd.concat(drowsy).sort_values(["t", "device_id"]) if drowsy else pd.DataFrame()
        for row in rows.itertuples(index=False):
            if last_alert is None or row.t - last_alert >= cd_us:
                last_alert = int(row.t)
                eyes, pitch, score = row.duracao_olhos_fechados_ms, row.head_pitch, row.score_fadiga
                kind = ("microssono" if pd.notna(eyes) and eyes >= 1000 else
                        "cabeca_baixa" if pd.notna(pitch) and pitch <= -15 else "sonolencia")
                sev = "critica" if score >= 90 else "alta" if score >= 80 else "media"
                out.append((key[0], pd.Timestamp(int(row.t), unit="us"), row.device_id, kind, sev, score))
        state.update((last_alert, *latest))
        yield pd.DataFrame(out, columns=[f.name for f in _COOLDOWN_OUT.fields])

    return src.groupBy("motorista_hash").applyInPandasWithState(
        step, _COOLDOWN_OUT, _COOLDOWN_STATE, "append", GroupStateTimeout.NoTimeout)


_SESSION_OUT = T.StructType([
    T.StructField("motorista_hash", T.StringType()), T.StructField("inicio", T.TimestampType()),
    T.StructField("fim", T.TimestampType()), T.StructField("n_leituras", T.LongType()),
])
_SESSION_STATE = T.StructType([
    T.StructField("t", T.ArrayType(T.LongType())), T.StructField("device_id", T.ArrayType(T.StringType())),
])


def session_updates(readings: DataFrame, gap_min: int = 45, delay: str = "2 hours") -> DataFrame:
    """Per-driver reading sessions (consecutive gap <= ``gap_min``, inclusive) kept as
    streaming state; every micro-batch emits the sessions it changed (update mode).

    The readings of open sessions live in state until the watermark on reading time passes
    their session's end plus the gap, also when the driver sends nothing more; readings older
    than the watermark are late and ignored. Repeated copies of a reading (same camera and
    instant) count once."""
    gap_us = gap_min * 60 * 1_000_000
    src = readings.withWatermark("registrado_em", delay).select(
        "motorista_hash", "registrado_em", F.unix_micros("registrado_em").alias("t"), "device_id")
    columns = [f.name for f in _SESSION_OUT.fields]

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame([], columns=columns)
            return
        wm = state.getCurrentWatermarkMs() * 1000
        t, device = state.get if state.exists else ([], [])
        known = pd.DataFrame({"t": pd.Series(t, dtype="int64"), "device_id": pd.Series(device, dtype=object), "new": False})
        came = [pdf.loc[pdf.t >= wm, ["t", "device_id"]].assign(new=True) for pdf in batches]
        rows = pd.concat([known, *came]).drop_duplicates(["t", "device_id"]).sort_values("t", kind="stable")
        session = (rows.t.diff() > gap_us).cumsum()
        found = rows.groupby(session).agg(start=("t", "min"), end=("t", "max"), n=("t", "size"), new=("new", "any"))
        left = rows[session.map(found.end + gap_us >= wm).astype(bool)]
        if len(left):
            state.update((left.t.tolist(), left.device_id.tolist()))
            state.setTimeoutTimestamp((int(left.t.max()) + gap_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(key[0], pd.Timestamp(s, unit="us"), pd.Timestamp(e, unit="us"), n)
                            for s, e, n, new in found.itertuples(index=False) if new], columns=columns)

    return src.groupBy("motorista_hash").applyInPandasWithState(
        step, _SESSION_OUT, _SESSION_STATE, "update", GroupStateTimeout.EventTimeTimeout)


def final_sessions(updates: DataFrame) -> DataFrame:
    """Last version of each session from the update log (``epoch`` column).

    Versions of one session overlap in time while distinct sessions do not, so sessions
    are the islands of overlapping versions (a bucketed running maximum of ``fim``); the
    version of the latest epoch, then with most readings, wins."""
    u = updates.withColumn("_b", F.to_date("inicio"))
    order = ["inicio", "fim", "epoch"]
    u = running_max(u, ["motorista_hash"], F.col("_b"), order, F.col("fim"), "_prev_end", include_current=False)
    new = F.col("_prev_end").isNull() | (F.col("inicio") > F.col("_prev_end"))
    u = running_max(u, ["motorista_hash"], F.col("_b"), order, F.when(new, F.col("inicio")), "_isl", include_current=True)
    best = u.groupBy("motorista_hash", "_isl").agg(F.max(F.struct("epoch", "n_leituras", "inicio", "fim")).alias("_w"))
    return best.select("motorista_hash", F.col("_w.inicio").alias("inicio"), F.col("_w.fim").alias("fim"),
                       F.col("_w.n_leituras").alias("n_leituras"))
