"""Driving shifts rebuilt from batch intervals, and the jobs that hang off them.

A shift is a run of one driver's batches where each batch starts at most ``gap_min``
after the latest end so far and its vehicle agrees with the shift's (or either is
unknown). The result depends only on the set of batches, never on arrival order, so a
late batch is absorbed by recomputing the drivers it touches.

Scale: gap islands come from two bucketed running maxima (see ``operators.scan``), so no
task ever holds a driver's whole history. Only islands that mix vehicles need the
greedy vehicle rule; those stream through an ordered pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import time
from ..operators.ranges import point_in_range_join
from ..operators.scan import running_max
from ..operators.sequential import ordered_pass

DRIVER = "motorista_hash"
SHIFT_KEY = [DRIVER, "iniciado_em"]
UNIT_COLUMNS = ["bronze_key", DRIVER, "device_id", "placa_hash", "empresa_cnpj_hash", "t0", "t1"]


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} MINUTES")


def _resolve_vehicle_islands(conflict: DataFrame, gap_min: int) -> DataFrame:
    gap_us = gap_min * 60 * 1_000_000

    def step(state: dict, _key, row: dict):
        start, end, veh = row["_s"], row["_e"], row["placa_hash"]
        if state:
            fits = start <= state["end"] + gap_us
            same = veh is None or state["veh"] is None or veh == state["veh"]
            if fits and same:
                state["end"] = max(state["end"], end)
                if state["veh"] is None:
                    state["veh"] = veh
                return {"bronze_key": row["bronze_key"], "_shift_start": state["start"]}
        state.update(start=start, end=end, veh=veh)
        return {"bronze_key": row["bronze_key"], "_shift_start": start}

    schema = T.StructType([T.StructField("bronze_key", T.StringType()), T.StructField("_shift_start", T.LongType())])
    rows = conflict.select(
        DRIVER, "_island", "bronze_key", "placa_hash",
        F.unix_micros("t0").alias("_s"), F.unix_micros("t1").alias("_e"))
    done = ordered_pass(rows, [DRIVER, "_island"], ["_s", "bronze_key"], step, schema)
    return done.select("bronze_key", F.timestamp_micros("_shift_start").alias("iniciado_em"))


def sessionize(units: DataFrame, gap_min: int = 45, keep=lambda df: df) -> DataFrame:
    """Adds ``iniciado_em`` (start of the unit's shift) to batch units.

    ``units`` needs motorista_hash, bronze_key, t0, t1 and placa_hash (may be null). Of its columns only those that
    shifts are made of (``UNIT_COLUMNS``) go through the steps.
    """
    u = units.select(*[c for c in UNIT_COLUMNS if c in units.columns]).filter(F.col(DRIVER).isNotNull() & F.col("t0").isNotNull())
    order = ["t0", "bronze_key"]
    bucket = F.to_date("t0")
    u = running_max(u, [DRIVER], bucket, order, F.col("t1"), "_prev_end", include_current=False)
    new = F.col("_prev_end").isNull() | (F.col("t0") > F.col("_prev_end") + _minutes(gap_min))
    u = keep(u.withColumn("_new", new))
    u = running_max(u, [DRIVER], bucket, order, F.when(F.col("_new"), F.col("t0")), "_island", include_current=True)
    islands = u.groupBy(DRIVER, "_island").agg(F.countDistinct("placa_hash").alias("_vehicles"))
    u = keep(u.join(islands, [DRIVER, "_island"], "inner").drop("_new"))
    simple = u.filter(F.col("_vehicles") <= 1).withColumn("iniciado_em", F.col("_island"))
    conflict = u.filter(F.col("_vehicles") > 1)
    resolved = conflict.join(_resolve_vehicle_islands(conflict, gap_min), "bronze_key", "inner")
    return simple.unionByName(resolved).drop("_prev_end", "_island", "_vehicles")


def readings_per_batch(silver_readings: DataFrame) -> DataFrame:
    return silver_readings.groupBy("bronze_key").agg(F.count(F.lit(1)).alias("_batch_readings"))


def spans(sessioned: DataFrame, silver_readings: DataFrame) -> DataFrame:
    """One row per shift with span, first vehicle, first camera and counts."""
    counted = sessioned.join(readings_per_batch(silver_readings), "bronze_key", "left")
    first_order = F.struct("t0", "bronze_key")
    return counted.groupBy(*SHIFT_KEY).agg(
        F.max("t1").alias("finalizado_em"),
        F.min_by("placa_hash", F.when(F.col("placa_hash").isNotNull(), first_order)).alias("placa_hash"),
        F.min_by("device_id", first_order).alias("device_id"),
        F.min_by("empresa_cnpj_hash", first_order).alias("empresa_cnpj_hash"),
        F.count(F.lit(1)).alias("n_lotes"),
        F.coalesce(F.sum("_batch_readings"), F.lit(0)).cast("long").alias("n_leituras"),
    )


def shifts(sessioned: DataFrame, silver_readings: DataFrame, as_of, stale_hours: int = 2) -> DataFrame:
    """Shifts as ``spans`` has them, with their status at ``as_of``."""
    return with_status(spans(sessioned, silver_readings), as_of, stale_hours)


def with_status(g: DataFrame, as_of, stale_hours: int = 2) -> DataFrame:
    at = F.lit(as_of).cast("timestamp")
    latest = F.max("iniciado_em").over(Window.partitionBy(DRIVER))  # a driver's earlier shifts are over
    g = g.withColumn("_latest", latest)
    open_ = (F.col("finalizado_em") >= at - F.expr(f"INTERVAL {int(stale_hours)} HOURS")) & (F.col("iniciado_em") == F.col("_latest"))
    minutes = F.round(time.minutes_between(F.col("finalizado_em"), F.col("iniciado_em")), 0).cast("int")
    return g.withColumn("status", F.when(open_, F.lit("em_andamento")).otherwise(F.lit("concluido"))).withColumn(
        "duracao_minutos", F.when(open_, F.lit(None).cast("int")).otherwise(minutes)).drop("_latest")


SHIFT_COLUMNS = [DRIVER, "iniciado_em", "finalizado_em", "placa_hash", "device_id", "n_lotes", "n_leituras",
                 "status", "duracao_minutos"]


def batch_shifts(sessioned: DataFrame, shift_table: DataFrame) -> DataFrame:
    """The shift, company and vehicle of each batch: its own vehicle when known, else the one that the shift acquired (a
    camera linked mid-shift)."""
    of_shift = shift_table.select(*SHIFT_KEY, F.col("placa_hash").alias("_shift_placa"))
    return sessioned.select("bronze_key", *SHIFT_KEY, "placa_hash", "empresa_cnpj_hash").join(of_shift, SHIFT_KEY, "left").select(
        "bronze_key", "iniciado_em", F.coalesce("placa_hash", "_shift_placa").alias("placa_hash"), "empresa_cnpj_hash")


def in_shifts(rows: DataFrame, of_batch: DataFrame) -> DataFrame:
    """Silver readings or alerts with what ``batch_shifts`` tells of the batch that carried them. Shifts and vehicles meet
    the batches first, so the many rows are shuffled for one join only."""
    return rows.join(of_batch, "bronze_key", "left")


def close_stale(shift_table: DataFrame, as_of, stale_hours: int = 2) -> DataFrame:
    """Each driver's latest shift at ``as_of`` when it got no reading for ``stale_hours``."""
    at = F.lit(as_of).cast("timestamp")
    last = shift_table.groupBy(DRIVER).agg(F.max_by(F.struct("iniciado_em", "finalizado_em"), "iniciado_em").alias("_l"))
    last = last.select(DRIVER, "_l.iniciado_em", "_l.finalizado_em")
    return last.filter(F.col("finalizado_em") < at - F.expr(f"INTERVAL {int(stale_hours)} HOURS"))


def match_trip(shift_table: DataFrame, trips: DataFrame, slack_h: int = 3) -> DataFrame:
    """Planned trip of each shift's vehicle whose band holds the shift start."""
    t = trips.filter(F.col("status").isin("planejada", "em_andamento")).select(
        "viagem_id", "placa_hash", "partida_prevista", "chegada_prevista", F.col("status").alias("_trip_status"))
    lo = F.col("partida_prevista") - F.expr(f"INTERVAL {slack_h} HOURS")
    hi = F.coalesce(F.col("chegada_prevista"), F.col("partida_prevista") + F.expr("INTERVAL 24 HOURS")) + F.expr(
        f"INTERVAL {slack_h} HOURS")
    cand = point_in_range_join(shift_table.select(*SHIFT_KEY, "placa_hash").filter(F.col("placa_hash").isNotNull()),
                               t, ["placa_hash"], "iniciado_em", lo, hi)
    cand = cand.select(
        *SHIFT_KEY, "viagem_id",
        F.when(F.col("_trip_status") == "em_andamento", 0).otherwise(1).alias("_r"),
        F.abs(F.unix_micros("partida_prevista") - F.unix_micros("iniciado_em")).alias("_d"),
    )
    best = cand.groupBy(*SHIFT_KEY).agg(F.min(F.struct("_r", "_d", "viagem_id")).alias("_b")).select(
        *SHIFT_KEY, F.col("_b.viagem_id").alias("viagem_id"))
    return shift_table.select(*SHIFT_KEY).join(best, SHIFT_KEY, "left")


ROUTE_COLUMNS = ["viagem_id", "rota_id", "origem", "destino", "distancia_km"]


def with_routes(shift_table: DataFrame, matches: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Shifts with the trip they were matched to (``matches``: shift and viagem_id) and its route. A shift that already has
    a trip keeps it and all that was stored with it, whatever it would be matched to now."""
    of_trip = trips.select("viagem_id", "rota_id").join(routes.select("rota_id", "origem", "destino", "distancia_km"), "rota_id", "left")
    found = matches.where("viagem_id IS NOT NULL").join(of_trip, "viagem_id", "left").select(*SHIFT_KEY, F.struct(*ROUTE_COLUMNS).alias("_now"))
    stored = [c for c in ROUTE_COLUMNS if c in shift_table.columns]
    kept = F.col("viagem_id").isNotNull() if "viagem_id" in stored else F.lit(False)
    return shift_table.join(found, SHIFT_KEY, "left").select(
        *[c for c in shift_table.columns if c not in stored],
        *[(F.when(kept, F.col(c)) if c in stored else F.when(kept, None)).otherwise(F.col(f"_now.{c}")).alias(c) for c in ROUTE_COLUMNS])


_PROGRESS_SCHEMA = T.StructType([
    T.StructField("viagem_id", T.LongType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("partida_real", T.LongType()),
    T.StructField("chegada_real", T.LongType()),
    T.StructField("motorista_hash", T.StringType()),
    T.StructField("_shift_start", T.LongType()),
    T.StructField("_shift_driver", T.StringType()),
])


def _progress_updates(shift_table: DataFrame, trips: DataFrame, slack_h: int) -> DataFrame:
    """Every trip change made by a shift, walking each vehicle's shifts in start order;
    a shift takes its best band match among trips not concluded at that point."""
    slack_us = slack_h * 3_600_000_000
    day_us = 24 * 3_600_000_000
    tp = trips.filter(F.col("status").isin("planejada", "em_andamento")).select(
        "viagem_id", "placa_hash", "partida_prevista", "chegada_prevista", F.unix_micros("partida_prevista").alias("p"),
        F.unix_micros("chegada_prevista").alias("c"), F.col("status").alias("s0"),
        F.col("motorista_hash").alias("m0"))
    slack = F.expr(f"INTERVAL {slack_h} HOURS")
    lo = F.col("partida_prevista") - slack
    hi = F.coalesce(F.col("chegada_prevista"), F.col("partida_prevista") + F.expr("INTERVAL 24 HOURS")) + slack
    sh = shift_table.filter(F.col("placa_hash").isNotNull()).select(
        "placa_hash", "iniciado_em", F.col(DRIVER).alias("drv"), F.unix_micros("iniciado_em").alias("si"),
        F.unix_micros("finalizado_em").alias("sf"), F.col("status").alias("ss"))
    cand = point_in_range_join(sh, tp, ["placa_hash"], "iniciado_em", lo, hi)
    per_shift = cand.groupBy("placa_hash", "si", "drv", "sf", "ss").agg(
        F.collect_list(F.struct("viagem_id", "p", "c", "s0", "m0")).alias("cands"))

    def step(state: dict, _key, row: dict):
        trips_state = state.setdefault("trips", {})
        best = None
        for t in row["cands"]:
            cur = trips_state.get(t["viagem_id"], {"status": t["s0"], "pr": None, "cr": None, "m": t["m0"]})
            if cur["status"] == "concluida":
                continue
            rank = (0 if cur["status"] == "em_andamento" else 1, abs(t["p"] - row["si"]), t["viagem_id"])
            if best is None or rank < best[0]:
                best = (rank, t, cur)
        if best is None:
            return None
        _, t, cur = best
        cur = dict(cur)
        if cur["status"] == "planejada":
            cur.update(status="em_andamento", pr=row["si"], m=cur["m"] if cur["m"] is not None else row["drv"])
        end_plan = (t["c"] if t["c"] is not None else t["p"] + day_us) - slack_us
        if row["ss"] == "concluido" and row["sf"] >= end_plan:
            cur.update(status="concluida", cr=row["sf"])
        trips_state[t["viagem_id"]] = cur
        return {"viagem_id": t["viagem_id"], "_seq": row["si"], "status": cur["status"], "partida_real": cur["pr"],
                "chegada_real": cur["cr"], "motorista_hash": cur["m"], "_shift_start": row["si"],
                "_shift_driver": row["drv"]}

    return ordered_pass(per_shift, ["placa_hash"], ["si", "drv"], step, _PROGRESS_SCHEMA)


def progress_trips(shift_table: DataFrame, trips: DataFrame, slack_h: int = 3) -> DataFrame:
    """Trips advanced by the shifts of their vehicle: planejada → em_andamento (first real
    departure, driver filled) → concluida once a concluded shift reaches the planned
    arrival minus the slack. One row per trip; untouched trips keep their input state."""
    updates = _progress_updates(shift_table, trips, slack_h)
    last = updates.groupBy("viagem_id").agg(F.max(F.struct(
        "_seq", "status", "partida_real", "chegada_real", "motorista_hash")).alias("u"))
    j = trips.join(last, "viagem_id", "left")
    moved = F.col("u").isNotNull()
    return j.select(
        "viagem_id", "placa_hash", "rota_id", "partida_prevista", "chegada_prevista",
        F.when(moved, F.col("u.status")).otherwise(F.col("status")).alias("status"),
        F.timestamp_micros(F.col("u.partida_real")).alias("partida_real"),
        F.timestamp_micros(F.col("u.chegada_real")).alias("chegada_real"),
        F.when(moved, F.col("u.motorista_hash")).otherwise(F.col("motorista_hash")).alias("motorista_hash"),
    )


def shift_trips(shift_table: DataFrame, trips: DataFrame, slack_h: int = 3) -> DataFrame:
    """Shift → the trip it took during progression (shifts that took none are absent)."""
    updates = _progress_updates(shift_table, trips, slack_h)
    return updates.select(F.col("_shift_driver").alias(DRIVER), F.timestamp_micros("_shift_start").alias("iniciado_em"),
                          "viagem_id")


def trip_value(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trip price = round(planned hours × 70 × hourly rate of the vehicle type, 2)."""
    j = trips.filter(F.col("chegada_prevista").isNotNull()).join(
        vehicles.select("placa_hash", "tipo"), "placa_hash", "left")
    rate = F.when(F.col("tipo") == "onibus", F.lit("9.5")).when(F.col("tipo") == "van", F.lit("4.0")).otherwise(
        F.lit("7.0")).cast("decimal(4,1)")
    hours = time.hours_between(F.col("chegada_prevista"), F.col("partida_prevista"))
    value = F.round(hours * F.lit(70) * rate, 2).cast("decimal(14,2)")
    return j.select("viagem_id", rate.alias("taxa"), value.alias("valor"))


def last_vehicle(shift_table: DataFrame) -> DataFrame:
    """Vehicle of each driver's latest shift that had one."""
    s = shift_table.filter(F.col("placa_hash").isNotNull())
    g = s.groupBy(DRIVER).agg(F.max_by(F.struct("iniciado_em", "placa_hash"), "iniciado_em").alias("_l"))
    return g.select(DRIVER, F.col("_l.iniciado_em").alias("ultimo_turno"), F.col("_l.placa_hash").alias("placa_hash"))


def work_streak(shift_table: DataFrame, cap: int = 5) -> DataFrame:
    """Consecutive working days ending on each working day, capped."""
    days = shift_table.select(DRIVER, time.local_date(F.col("iniciado_em")).alias("dia")).distinct()
    w = Window.partitionBy(DRIVER).orderBy("dia")
    d = days.withColumn("_grp", F.date_sub(F.col("dia"), F.row_number().over(w).cast("int")))
    w2 = Window.partitionBy(DRIVER, "_grp").orderBy("dia")
    return d.select(DRIVER, "dia", F.least(F.row_number().over(w2), F.lit(cap)).cast("int").alias("sequencia"))


def driving_segments(assigned_readings: DataFrame, break_min: int = 30) -> DataFrame:
    """Readings of shifts with ``_seg``, the start of their driving segment: a gap of at least
    ``break_min`` between consecutive readings of a shift starts a new one. Uses the bucketed
    running maximum, so long shifts do not pile into one task."""
    r = assigned_readings.filter(F.col("iniciado_em").isNotNull())
    series = [DRIVER, "iniciado_em"]
    order = ["registrado_em", "device_id"]
    bucket = F.to_date("registrado_em")
    r = running_max(r, series, bucket, order, F.col("registrado_em"), "_prev", include_current=False)
    new = F.col("_prev").isNull() | (F.col("registrado_em") >= F.col("_prev") + _minutes(break_min))
    return running_max(r, series, bucket, order, F.when(new, F.col("registrado_em")), "_seg", include_current=True)


def hours_since_break(assigned_readings: DataFrame, break_min: int = 30) -> DataFrame:
    """Hours since the start of the current driving segment, per reading."""
    r = driving_segments(assigned_readings, break_min)
    hours = F.round(time.hours_between(F.col("registrado_em"), F.col("_seg")), 2).cast("decimal(6,2)")
    return r.select("device_id", "registrado_em", DRIVER, hours.alias("horas_desde_pausa"))


def _rounded(micros: Column, unit: int, kind: str) -> Column:
    """Microseconds, not negative, in units of ``unit`` microseconds with two decimals, half up."""
    step = unit // 100
    up = micros + step // 2
    return (((up - F.pmod(up, F.lit(step))) / step).cast("decimal(18,0)") / F.lit(100)).cast(kind)


def rest_compliance(shift_table: DataFrame, assigned_readings: DataFrame, limit_h: float = 5.5,
                    break_min: int = 30) -> DataFrame:
    """Each shift against the limit of continuous driving: its longest segment, how many segments
    exceed ``limit_h`` and by how many minutes in all, and the rest since the driver's earlier
    shifts ended (null for a first shift). Shifts without readings have driven 0 hours."""
    hour = 3_600_000_000
    limit = int(limit_h * hour)
    segments = driving_segments(assigned_readings, break_min).groupBy(*SHIFT_KEY, "_seg").agg(
        (F.unix_micros(F.max("registrado_em")) - F.unix_micros("_seg")).alias("_us"))
    over = F.greatest(F.col("_us") - limit, F.lit(0))
    driven = segments.groupBy(*SHIFT_KEY).agg(
        F.max("_us").alias("_longest"), F.count_if(over > 0).alias("_n"), F.sum(over).alias("_over"))
    s = running_max(shift_table.select(*SHIFT_KEY, "finalizado_em"), [DRIVER], F.to_date("iniciado_em"), ["iniciado_em"],
                    F.col("finalizado_em"), "_ended", include_current=False)
    rest = F.unix_micros("iniciado_em") - F.unix_micros("_ended")
    none = F.lit(0).cast("long")
    return s.join(driven, SHIFT_KEY, "left").select(
        *SHIFT_KEY, _rounded(F.coalesce("_longest", none), hour, "decimal(8,2)").alias("maior_direcao_h"),
        F.coalesce("_n", none).alias("excessos"),
        _rounded(F.coalesce("_over", none), hour // 60, "decimal(10,2)").alias("excesso_min"),
        F.when(rest.isNotNull(), _rounded(F.greatest(rest, none), hour, "decimal(10,2)")).alias("descanso_antes_h"))


def absorb_late(early_sessioned: DataFrame, late_units: DataFrame, gap_min: int = 45, keep=lambda df: df) -> DataFrame:
    """Sessioned units after adding late batches: only drivers named by the late batches are
    recomputed (from their earlier units plus the late ones); other drivers keep theirs.

    Sessionisation depends only on the set of units, so the result equals a rebuild from
    scratch whatever the cut and however late batches are grouped."""
    touched = late_units.select(DRIVER).distinct()
    cols = late_units.columns
    base_cols = [c for c in cols if c in early_sessioned.columns]
    redo_units = early_sessioned.join(touched, DRIVER, "left_semi").select(*base_cols).unionByName(
        late_units.select(*base_cols))
    redone = sessionize(keep(redo_units), gap_min, keep)
    untouched = early_sessioned.join(touched, DRIVER, "left_anti")
    return untouched.unionByName(redone.select(*untouched.columns))


# Trip prices stated in plain SQL over the raw trip and vehicle tables, as a check of trip_value.
TRIP_VALUE_SQL = """
SELECT t.viagem_id,
       CAST(CASE v.tipo WHEN 'onibus' THEN 9.5 WHEN 'van' THEN 4.0 ELSE 7.0 END AS DECIMAL(4,1)) AS taxa,
       CAST(ROUND(CAST(epoch_us(t.chegada_prevista) - epoch_us(t.partida_prevista) AS DECIMAL(38,6)) / 3600000000
                  * 70 * CASE v.tipo WHEN 'onibus' THEN 9.5 WHEN 'van' THEN 4.0 ELSE 7.0 END, 2) AS DECIMAL(14,2)) AS valor
FROM planned_trips t LEFT JOIN fleet_vehicles v ON v.placa_hash = t.placa_hash
WHERE t.chegada_prevista IS NOT NULL
"""
