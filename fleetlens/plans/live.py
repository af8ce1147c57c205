"""Live fleet view at an instant and the drivers longest into their shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import domain, time
from . import registry, shifts
from .gold import exact_mean

DRIVER = "motorista_hash"


def newest(readings: DataFrame, as_of, instants: int = 6) -> DataFrame:
    """Each driver's readings at their ``instants`` most recent instants at or before ``as_of``.

    A ``dense_rank()`` window picks them, which Spark limits inside each input partition before the
    shuffle by driver, so a driver with a long history (or a third of all readings) moves a
    handful of rows."""
    rank = F.dense_rank().over(Window.partitionBy(DRIVER).orderBy(F.col("registrado_em").desc()))
    return readings.where(F.col("registrado_em") <= F.lit(as_of).cast("timestamp")).withColumn("_dr", rank).where(F.col("_dr") <= instants)


def fleet_now(readings: DataFrame, alerts: DataFrame, shift_table: DataFrame, drivers: DataFrame, as_of,
              previous: int = 5) -> DataFrame:
    """Per non-archived driver with a reading at or before ``as_of``: latest state, trend
    against the mean of the previous readings, open shift, vehicle, alerts today, risk.

    Only the readings that ``newest`` picks can matter; everything after works on them."""
    at = F.lit(as_of).cast("timestamp")
    r = readings.select(DRIVER, "registrado_em", "device_id", "score_fadiga", "estado", "placa_hash")
    by_driver = Window.partitionBy(DRIVER)
    newest_first = [F.col("registrado_em").desc(), F.col("device_id").desc()]
    recent = newest(r, as_of, previous + 1)
    ranked = recent.withColumn("_rn", F.row_number().over(by_driver.orderBy(*newest_first)))
    latest = ranked.filter(F.col("_rn") == 1).select(
        DRIVER, "registrado_em", F.col("score_fadiga").alias("score"), "estado", F.col("placa_hash").alias("_reading_placa"))
    before = ranked.filter(F.col("_dr") > 1)
    prev = before.withColumn("_pn", F.row_number().over(by_driver.orderBy(*newest_first))).filter(
        F.col("_pn") <= previous).groupBy(DRIVER).agg(F.sum("score_fadiga").alias("_s"), F.count("score_fadiga").alias("_n"))
    open_shift = shift_table.filter(F.col("status") == "em_andamento").groupBy(DRIVER).agg(
        F.max_by(F.struct("iniciado_em", "placa_hash"), "iniciado_em").alias("_o")).select(
        DRIVER, F.col("_o.iniciado_em").alias("turno_inicio"), F.col("_o.placa_hash").alias("_shift_placa"))
    midnight = time.local_midnight_utc(at)
    today = alerts.filter((F.col("disparado_em") >= midnight) & (F.col("disparado_em") <= at)).groupBy(DRIVER).agg(
        F.count(F.lit(1)).alias("alertas_hoje"))
    active = drivers.filter(F.col("arquivado_em").isNull()).select(DRIVER)
    j = latest.join(active, DRIVER, "inner").join(prev, DRIVER, "left").join(open_shift, DRIVER, "left") \
        .join(today, DRIVER, "left")
    media = exact_mean(F.col("_s"), F.col("_n"), 2, 7)
    trend = (
        F.when(media.isNull(), F.lit("estavel"))
        .when(F.col("score") > media + 1, F.lit("subindo"))
        .when(F.col("score") < media - 1, F.lit("descendo"))
        .otherwise(F.lit("estavel"))
    )
    hours = F.round(time.hours_between(at, F.col("turno_inicio")), 1).cast("decimal(6,1)")
    return j.select(
        DRIVER, "registrado_em", "score", "estado", media.alias("media_anteriores"), trend.alias("tendencia"),
        "turno_inicio", hours.alias("horas_turno"),
        F.coalesce("_reading_placa", "_shift_placa").alias("placa_hash"),
        F.coalesce("alertas_hoje", F.lit(0)).cast("long").alias("alertas_hoje"),
        domain.risk_level(F.col("score")).alias("nivel_risco"),
    )


def longest_driving(live: DataFrame, matched: DataFrame, trips: DataFrame, as_of, k: int = 3,
                    min_left_min: int = 45) -> DataFrame:
    """Top-k drivers by hours into their open shift with at least ``min_left_min`` planned
    minutes left (planned end = arrival of the trip the shift matched). The limit is the
    feature: a top-k report."""
    at = F.lit(as_of).cast("timestamp")
    open_ = live.filter(F.col("turno_inicio").isNotNull())
    ends = matched.join(trips.select("viagem_id", "chegada_prevista"), "viagem_id", "inner").select(
        DRIVER, F.col("iniciado_em").alias("turno_inicio"), "chegada_prevista")
    c = open_.join(ends, [DRIVER, "turno_inicio"], "inner").filter(
        F.col("chegada_prevista") >= at + F.expr(f"INTERVAL {int(min_left_min)} MINUTES"))
    top = c.orderBy(F.col("horas_turno").desc(), F.col(DRIVER)).limit(k)
    w = Window.orderBy(F.col("horas_turno").desc(), F.col(DRIVER))
    return top.select(F.row_number().over(w).cast("int").alias("posicao"), DRIVER, "horas_turno")


def vehicle_board(vehicles: DataFrame, links: DataFrame, readings: DataFrame, routed_shifts: DataFrame) -> DataFrame:
    """Every active vehicle with its current camera, when that camera last reported, and driver, trip and route of
    the vehicle's latest shift; null where there is none."""
    camera = registry.normalised_links(links).where("fim IS NULL").groupBy("placa_hash").agg(
        F.max(F.struct("inicio", "vinculo_id", "device_id"))["device_id"].alias("device_id"))
    contact = readings.groupBy("device_id").agg(F.max("registrado_em").alias("ultimo_contato"))
    latest = routed_shifts.where("placa_hash IS NOT NULL").groupBy("placa_hash").agg(F.min(F.struct(
        (-F.unix_micros("iniciado_em")).alias("_order"), "motorista_hash", "iniciado_em", *shifts.ROUTE_COLUMNS)).alias("s"))
    return vehicles.where("arquivado_em IS NULL").select("placa_hash").join(camera, "placa_hash", "left").join(
        contact, "device_id", "left").join(latest, "placa_hash", "left").select(
        "placa_hash", "device_id", "ultimo_contato", "s.motorista_hash", F.col("s.iniciado_em").alias("turno_inicio"),
        *[f"s.{c}" for c in shifts.ROUTE_COLUMNS])
