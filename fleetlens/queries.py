"""Named jobs, each a function of (spark, path) returning a DataFrame.

``path`` is a folder holding the raw tables as ``<name>.parquet``. Parameters of a job
(``as_of``, ``gap_min``, ...) are keyword arguments with defaults; ``as_of=None`` means
the first UTC midnight after the latest silver reading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .functions import sql, text
from .functions import time as ftime
from .plans import accident_files
from .plans import accidents as acc
from .plans import bronze, centre, costs, gold, live, loading, registry, repair, shifts, silver
from .plans.fleet import Fleet
from .sources import DayStore, Tables, extract_catalog


# raw → silver ------------------------------------------------------------------------------

def ingest_validate_batches(spark: SparkSession, path: str) -> DataFrame:
    """Door check of every received object: valido and the broken rules in order."""
    return bronze.validate_batches(Tables(spark, path).telemetry_batches)


def device_id_normalise(spark: SparkSession, path: str) -> DataFrame:
    """Raw camera id → canonical camera key."""
    b = Tables(spark, path).telemetry_batches.select("device_id").filter(F.col("device_id").isNotNull()).distinct()
    return b.select("device_id", text.normalise_device(F.col("device_id")).alias("device_norm"))


def silver_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed, deduplicated readings of every object that enters silver."""
    return Fleet.of(spark, path).readings


def silver_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicated alerts carried by objects that enter silver."""
    return Fleet.of(spark, path).alerts


def batch_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Outcome per object (ok/erro, readings read and offered, error text)."""
    return bronze.ledger(Fleet.of(spark, path).status)


def batch_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Objects that cannot enter silver, with raw ids and reason."""
    return bronze.quarantine(Fleet.of(spark, path).status)


def reading_domain_checks(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings breaking each domain or range rule."""
    return bronze.reading_domain_checks(Tables(spark, path).telemetry_batches)


def incremental_telemetry_load(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """What each ingest day added to the stored readings and alerts under ``target`` (default: a new
    folder). All days up to the last one are loaded in one run, then the last day in its own."""
    batches = Tables(spark, path).telemetry_batches
    store = DayStore(spark, target or session.shared_path(spark, "silver"))
    last = F.lit(batches.agg(F.max(F.to_date("ingest_timestamp"))).first()[0]).cast("date")
    for run in (F.to_date("ingest_timestamp") < last, F.to_date("ingest_timestamp") == last):
        loading.load(store, batches.where(run))
    return loading.report(store)


def redo_local_days(spark: SparkSession, path: str, de=None, ate=None, corte=None, target: str | None = None) -> DataFrame:
    """Rows per table and local day before and after the days ``de`` to ``ate`` (default: the last seven)
    are loaded again. The stored tables start from the batches ingested before ``corte`` (default:
    three days before the latest)."""
    batches = Tables(spark, path).telemetry_batches
    if corte is None:
        corte = batches.agg(F.max("ingest_timestamp") - F.expr("INTERVAL 3 DAYS")).first()[0]
    ate = ate or Fleet.of(spark, path).last_local_day
    de = de or ate - _dt.timedelta(days=6)
    store = DayStore(spark, target or session.shared_path(spark, "silver"))
    loading.load(store, batches.where(F.col("ingest_timestamp") < F.lit(corte)))
    before = loading.rows_by_day(store)
    loading.redo_days(store, batches, de, ate)
    after = loading.rows_by_day(store).withColumnRenamed("linhas", "depois")
    return before.withColumnRenamed("linhas", "antes").join(after, ["tabela", "dia"], "full").fillna(0, ["antes", "depois"])


def batch_context_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Camera, vehicle and company of each entering object at its first reading."""
    return registry.context_report(Fleet.of(spark, path).context)


# registries --------------------------------------------------------------------------------

def camera_registry_upsert(spark: SparkSession, path: str) -> DataFrame:
    f = Fleet.of(spark, path)
    return registry.camera_registry_upsert(f.t.camera_registry, f.readings)


def driver_lookup_or_create(spark: SparkSession, path: str) -> DataFrame:
    return Fleet.of(spark, path).drivers


def vehicle_lookup_or_create(spark: SparkSession, path: str) -> DataFrame:
    f = Fleet.of(spark, path)
    return registry.vehicle_lookup_or_create(f.context, f.t.fleet_vehicles)


def registry_id_backfill(spark: SparkSession, path: str) -> DataFrame:
    return registry.registry_id_backfill(Tables(spark, path).camera_registry)


def driver_code_hash_check(spark: SparkSession, path: str) -> DataFrame:
    return registry.driver_code_hash_check(Tables(spark, path).fleet_drivers)


def registry_integrity_checks(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return registry.registry_integrity_checks(t.camera_links, t.fleet_drivers)


def camera_last_contact(spark: SparkSession, path: str) -> DataFrame:
    return silver.last_contact(Fleet.of(spark, path).readings)


def last_reading_per_camera(spark: SparkSession, path: str) -> DataFrame:
    f = Fleet.of(spark, path)
    return registry.last_reading_per_camera(f.t.camera_registry, f.readings)


def fleet_camera_coverage(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    f = Fleet.of(spark, path, as_of)
    return registry.fleet_camera_coverage(f.t.fleet_companies, f.t.fleet_vehicles, f.t.camera_links, f.as_of)


# shifts and trips --------------------------------------------------------------------------

def driver_shifts(spark: SparkSession, path: str, as_of=None, gap_min: int = 45) -> DataFrame:
    """Shifts rebuilt by gap sessionisation of batch intervals."""
    return Fleet.of(spark, path, as_of, gap_min).shifts.select(*shifts.SHIFT_COLUMNS)


def shift_vehicle_backfill(spark: SparkSession, path: str) -> DataFrame:
    r = Fleet.of(spark, path).readings_in_shifts_once()
    return r.select("device_id", "registrado_em", "motorista_hash", "iniciado_em", "placa_hash")


def close_stale_shifts(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    f = Fleet.of(spark, path, as_of)
    at = f.as_of
    limited = f.batches.filter(F.col("ingest_timestamp") <= F.lit(at).cast("timestamp"))
    g = Fleet(spark, path, at, batches=limited, until=at)
    # Nothing asks for the number of readings here, so Spark leaves their count out.
    return shifts.close_stale(shifts.shifts(g.sessioned, silver.readings(g.status), at), at)


def shift_trip_match(spark: SparkSession, path: str) -> DataFrame:
    f = Fleet.of(spark, path)
    return shifts.match_trip(f.shifts, f.t.planned_trips)


def trip_progression(spark: SparkSession, path: str) -> DataFrame:
    f = Fleet.of(spark, path)
    p = shifts.progress_trips(f.shifts, f.t.planned_trips)
    return p.select("viagem_id", "status", "partida_real", "chegada_real", "motorista_hash")


def trip_value(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return shifts.trip_value(t.planned_trips, t.fleet_vehicles)


def vehicle_last_driven(spark: SparkSession, path: str) -> DataFrame:
    return shifts.last_vehicle(Fleet.of(spark, path).shifts)


def work_streak(spark: SparkSession, path: str) -> DataFrame:
    return shifts.work_streak(Fleet.of(spark, path).shifts)


def hours_since_break(spark: SparkSession, path: str, pausa_min: int = 30) -> DataFrame:
    return shifts.hours_since_break(Fleet.of(spark, path).measuring().readings_in_shifts, pausa_min)


def driving_rest_compliance(spark: SparkSession, path: str, limite_h: float = 5.5, pausa_min: int = 30) -> DataFrame:
    """Continuous driving of each shift against the legal limit, and the rest before it."""
    f = Fleet.of(spark, path).measuring()
    return shifts.rest_compliance(f.spans, f.readings_in_shifts, limite_h, pausa_min)


# gold --------------------------------------------------------------------------------------



def alert_status_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Acknowledgement, resolution and current status of each alert from the centre log."""
    return Fleet.of(spark, path).timeline


def _daily_kpis(f: Fleet) -> DataFrame:
    return gold.daily_kpis(f.readings_in_shifts, f.alerts_in_shifts, f.timeline, f.shifts, f.driver_regions,
                           f.vehicle_types)


def daily_kpis(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Additive daily KPIs per local day, company, driver region and vehicle type."""
    return _daily_kpis(Fleet.of(spark, path, as_of))


def _alert_cube(f: Fleet) -> DataFrame:
    return gold.alert_cube(f.alerts_in_shifts, f.timeline, f.t.centre_log, f.driver_regions, f.vehicle_types)


def alert_cube(spark: SparkSession, path: str) -> DataFrame:
    """Alert counts by company, local day/hour, region, vehicle type, type and severity."""
    return _alert_cube(Fleet.of(spark, path))


def _fatigue_by_driving_hour(f: Fleet) -> DataFrame:
    return gold.fatigue_by_driving_hour(f.readings_in_shifts, f.alerts_in_shifts, f.driver_regions, f.vehicle_types)


def fatigue_by_driving_hour(spark: SparkSession, path: str) -> DataFrame:
    """Fatigue measures and alerts by hour of driving within the shift."""
    return _fatigue_by_driving_hour(Fleet.of(spark, path))


def shift_fatigue_curve(spark: SparkSession, path: str) -> DataFrame:
    """Hour-by-hour fatigue inside each shift."""
    return gold.shift_fatigue_curve(Fleet.of(spark, path).readings_in_shifts_once())


def _driver_ranking(f: Fleet) -> DataFrame:
    from .plans.shifts import last_vehicle
    return gold.driver_ranking(f.drivers, f.driver_regions, f.readings, f.alerts, f.timeline, f.shifts,
                               last_vehicle(f.shifts), f.as_of)


def driver_ranking(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Drivers ranked within their company by 30-day mean fatigue score."""
    return _driver_ranking(Fleet.of(spark, path, as_of))


def _route_performance(f: Fleet) -> DataFrame:
    return gold.route_performance(f.readings_in_shifts, f.alerts_in_shifts, f.shifts, f.shift_trips,
                                  f.t.planned_trips, f.driver_regions, f.vehicle_types)


def route_performance(spark: SparkSession, path: str) -> DataFrame:
    """Fatigue and alerts per route, local day, driver region and vehicle type."""
    return _route_performance(Fleet.of(spark, path))


def _live(f: Fleet, at) -> DataFrame:
    """The fleet at ``at``. Only the readings that count are looked up in their shifts."""
    g = f.limited_to(at)
    return live.fleet_now(g.in_shifts(live.newest(g.readings, at)), g.alerts, g.shifts, f.drivers, at)


def live_fleet_view(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Latest state, trend, shift, vehicle, alerts today and risk of each active driver."""
    f = Fleet.of(spark, path, as_of)
    return _live(f, as_of or f.latest_reading or f.as_of)  # by default the last moment that is known


def vehicle_status_board(spark: SparkSession, path: str) -> DataFrame:
    """Current camera, last contact, latest driver and latest route of every active vehicle."""
    f = Fleet.of(spark, path)
    routed = shifts.with_routes(f.shifts, shifts.match_trip(f.shifts, f.t.planned_trips), f.t.planned_trips, f.t.road_routes)
    return live.vehicle_board(f.t.fleet_vehicles, f.t.camera_links, f.readings, routed)


def longest_driving_top3(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Three drivers longest into their open shift with 45 planned minutes left."""
    f = Fleet.of(spark, path, as_of)
    at = as_of or f.latest_reading or f.as_of
    return live.longest_driving(_live(f, at), shifts.match_trip(f.limited_to(at).shifts, f.t.planned_trips), f.t.planned_trips, at)


def period_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Daily KPIs rolled up to local month and company, means recomposed."""
    return gold.period_rollup(_daily_kpis(Fleet.of(spark, path)))


# road-police accident files ----------------------------------------------------------------



def _accident_table(spark: SparkSession, path: str) -> DataFrame:
    return acc.accidents(Tables(spark, path).prf_accidents)


def _prf_base(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    table = acc.accidents(t.prf_accidents)
    matched = acc.vehicles_per_accident(acc.vehicle_counts(t.prf_people), table)
    return acc.base(table, matched)


def load_prf_accidents(spark: SparkSession, path: str) -> DataFrame:
    """Cleansed accidents, upserted by external id in landing order."""
    return _accident_table(spark, path)


def accident_file_load(spark: SparkSession, path: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Outcome of every landed file version, after those that aren't yet in the tables under ``target`` (default: a new
    folder) are loaded and the accident gold tables are published anew. With ``strict``, a failed version raises an
    error once all that is done."""
    t = Tables(spark, path)
    store = DayStore(spark, target or session.shared_path(spark, "accidents"))
    report = accident_files.load(store, t.prf_accidents, t.prf_people)
    base = session.saved(accident_files.base(store))
    gold.raise_on_failure(gold.refresh({name: lambda build=build: build(base) for name, build in acc.GOLD.items()}, f"{store.root}/gold", spark))
    if strict:
        accident_files.raise_on_failure(report)
    return report


def prf_severity(spark: SparkSession, path: str) -> DataFrame:
    """Severity of each accident from its label, else from its casualties."""
    return _accident_table(spark, path).select("origem_id_externo", "gravidade")


def prf_vehicles_per_accident(spark: SparkSession, path: str) -> DataFrame:
    """Distinct vehicles per accident and vehicle type, matched to loaded accidents."""
    t = Tables(spark, path)
    return acc.vehicles_per_accident(acc.vehicle_counts(t.prf_people), acc.accidents(t.prf_accidents))


def prf_base(spark: SparkSession, path: str) -> DataFrame:
    """One cleaned row per accident with local dimensions and the heavy-vehicle flag."""
    return _prf_base(spark, path).select(*acc.BASE_COLUMNS)


def prf_time_bands(spark: SparkSession, path: str) -> DataFrame:
    return acc.time_bands(_prf_base(spark, path))


def prf_causes_by_month(spark: SparkSession, path: str) -> DataFrame:
    return acc.causes_by_month(_prf_base(spark, path))


def prf_hotspots(spark: SparkSession, path: str) -> DataFrame:
    return acc.hotspots(_prf_base(spark, path))


def prf_road_segments(spark: SparkSession, path: str) -> DataFrame:
    return acc.road_segments(_prf_base(spark, path))


def prf_sleep_profile(spark: SparkSession, path: str) -> DataFrame:
    return acc.sleep_profile(_prf_base(spark, path))


def prf_load_ledger(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return acc.load_ledger(t.prf_accidents, t.prf_people)


def prf_changed_files(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return acc.changed_files(t.prf_accidents, t.prf_people)


def prf_recent_years(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    return acc.recent_years(Tables(spark, path).prf_accidents, n)


# costs and exposure ------------------------------------------------------------------------



def inflation_factor(spark: SparkSession, path: str, inicio=None, fim=None) -> DataFrame:
    """Cumulative inflation factor of the monthly series over [inicio, fim] (default: all)."""
    return costs.inflation_factor(Tables(spark, path).ipca_monthly, inicio, fim)


def inflation_guard_update(spark: SparkSession, path: str, inicio=None, fim=None, strict: bool = False) -> DataFrame:
    """The factor accepted only within [1, 10], stored rounded to four decimals. With ``strict``, a
    rejected factor raises an error."""
    guarded = costs.inflation_guard(costs.inflation_factor(Tables(spark, path).ipca_monthly, inicio, fim))
    if strict:
        costs.assert_accepted(guarded)
    return guarded


def route_accident_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Accident history of the road segments each route crosses."""
    return costs.route_exposure(Tables(spark, path).road_routes, acc.road_segments(_prf_base(spark, path)))


def _bounds(f: Fleet):
    return costs.phase_bounds(f.readings)


def intervention_phase_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Fatigue and alert rates in the pilot, centre and programme phases."""
    f = Fleet.of(spark, path)
    return costs.phase_comparison(f.readings, f.alerts, _bounds(f))


def risk_exposure(spark: SparkSession, path: str, passo: float = 5) -> DataFrame:
    """Expected sleep-accident, other-accident and near-miss exposure per driver and phase."""
    f = Fleet.of(spark, path)
    return costs.risk_exposure(f.readings, _bounds(f), passo)


def cumulative_risk_crossings(spark: SparkSession, path: str, passo: float = 5) -> DataFrame:
    """Readings where a driver's running exposure crosses a whole number."""
    return costs.cumulative_crossings(Fleet.of(spark, path).readings, passo)


def annualised_accident_rate(spark: SparkSession, path: str, passo: float = 5) -> DataFrame:
    """Yearly accident rate and sleep share per company from pilot-phase exposure."""
    f = Fleet.of(spark, path)
    return costs.annualised_rate(f.readings_in_shifts, _bounds(f), passo)


def roi_parameter_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Each company's return-on-investment parameters: its own values before those for all companies."""
    t = Tables(spark, path)
    return costs.resolve_roi(t.fleet_companies, t.roi_parameters)


def accident_cost_by_severity(spark: SparkSession, path: str) -> DataFrame:
    """Accident cost per severity at current prices, weighted by the severity mix."""
    t = Tables(spark, path)
    factor = costs.inflation_factor(t.ipca_monthly, costs.COST_BASE_MONTH).first()["fator"]
    return costs.accident_cost(acc.sleep_profile(_prf_base(spark, path)), factor)


def company_roi(spark: SparkSession, path: str) -> DataFrame:
    """Yearly savings of each company through avoided accidents, in two scenarios."""
    t = Tables(spark, path)
    return costs.company_roi(t.fleet_companies, t.roi_parameters, _prf_base(spark, path))


def fatigue_risk_map(spark: SparkSession, path: str) -> DataFrame:
    """Grid cells where drowsy driving meets the road-accident history."""
    return gold.risk_map(Fleet.of(spark, path).readings, _accident_table(spark, path))


# audits, maintenance and centre policy -----------------------------------------------------


def _busiest_camera_day(f: Fleet):
    """Default target of interval deletes: the camera and UTC day whose shifts took the
    most planned trips (ties: earlier day, then camera id), so the delete also releases
    trips; with no trip taken at all, the camera with most readings on the UTC day of
    its latest reading."""
    took = f.shift_trips.join(f.shifts.select("motorista_hash", "iniciado_em", "device_id"),
                              ["motorista_hash", "iniciado_em"])
    row = took.groupBy("device_id", F.to_date("iniciado_em").alias("dia")).agg(
        F.countDistinct("viagem_id").alias("n")).orderBy(F.col("n").desc(), "dia", "device_id").first()
    if row is not None:
        day = _dt.datetime.combine(row["dia"], _dt.time())
        return row["device_id"], day, day + _dt.timedelta(days=1)
    row = f.readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), F.max("registrado_em").alias("last")) \
        .orderBy(F.col("n").desc(), "device_id").first()
    day = row["last"].replace(hour=0, minute=0, second=0, microsecond=0)
    return row["device_id"], day, day + _dt.timedelta(days=1)


def delete_local_period(spark: SparkSession, path: str, d1=None, d2=None, target: str | None = None) -> DataFrame:
    """Rows that a local date range (default: the last data day) loses in each operational table under ``target``
    (default: a new folder). Registries stay."""
    f = Fleet.of(spark, path)
    last = _reading_dates(f)[1]
    store = DayStore(spark, target or session.shared_path(spark, "fleet"))
    if not store.days("turnos"):
        repair.store_tables(store, _operational_tables(f) | {repair.CENTRE_LOG: f.t.centre_log})
    return repair.delete_period(store, d1 or last, d2 or d1 or last)


def centre_workload(spark: SparkSession, path: str) -> DataFrame:
    """What the operations centre had to handle hour by hour."""
    f = Fleet.of(spark, path)
    return centre.workload(f.timeline, f.t.centre_log)


def alert_feedback_examples(spark: SparkSession, path: str, janela_min: int = 10) -> DataFrame:
    """The centre's verdicts on alerts, with what the camera measured before, to train the fatigue model."""
    f = Fleet.of(spark, path)
    return centre.feedback_examples(f.alerts, f.timeline, f.t.centre_log, f.readings, janela_min)


def _reading_dates(f: Fleet):
    """First and last local date of the readings."""
    day = ftime.local_date(F.col("registrado_em"))
    return f.readings.agg(F.min(day), F.max(day)).first()


def analyst_sql_functions(spark: SparkSession, path: str) -> DataFrame:
    """The SQL functions for analysts, each called on the values that the tables have."""
    f = Fleet.of(spark, path)
    sql.register(spark)
    return spark.sql(sql.CALLS, readings=f.readings, centre_log=f.t.centre_log, people=f.t.prf_people)


def prf_catalog_extraction(spark: SparkSession, path: str) -> DataFrame:
    """Current file id of each accident file year and data set, from fetched catalog pages."""
    return extract_catalog(Tables(spark, path).prf_catalog_pages, -F.unix_micros("obtida_em"))


def planned_trip_gap_fill(spark: SparkSession, path: str) -> DataFrame:
    """Trips to plan for requested camera windows whose vehicle has no trip near their start."""
    t = Tables(spark, path)
    return repair.missing_trips(repair.windows(t.coverage_requests), t.planned_trips, t.camera_links, t.fleet_vehicles,
                                t.camera_registry, t.road_routes)


def _operational_tables(f: Fleet) -> dict[str, DataFrame]:
    """Shifts with the trip they took, their readings and alerts, and trips with their real times."""
    key = ["motorista_hash", "iniciado_em"]
    return {"turnos": f.shifts.join(f.shift_trips, key, "left"), "leituras": f.readings_in_shifts_once(), "alertas": f.alerts_in_shifts,
            "viagens": shifts.progress_trips(f.shifts, f.t.planned_trips)}


def coverage_request_repair(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """What each requested camera window lacked and what was done about it in the stored tables under ``target``
    (default: a new folder)."""
    f = Fleet.of(spark, path)
    store = DayStore(spark, target or session.shared_path(spark, "fleet"))
    if not store.days("turnos"):
        repair.store_tables(store, _operational_tables(f))
    return repair.repair(store, f.t.coverage_requests, f.t.centre_log, f.t.camera_links, f.t.fleet_vehicles, f.t.camera_registry,
                         f.t.road_routes)


# incremental shifts, replay and gold refresh ------------------------------------------------

def late_batch_absorption(spark: SparkSession, path: str, cut=None, as_of=None, gap_min: int = 45) -> DataFrame:
    """Shifts built from batches ingested before ``cut``, then updated with the later
    batches touching only their drivers (default cut: middle of the ingest span)."""
    f = Fleet.of(spark, path, as_of, gap_min)
    if cut is None:
        row = f.batches.agg(F.min("ingest_timestamp"), F.max("ingest_timestamp")).first()
        cut = row[0] + (row[1] - row[0]) / 2
    at = F.lit(cut).cast("timestamp")
    early = f.context.filter(F.col("ingest_timestamp") < at)
    late = f.context.filter(F.col("ingest_timestamp") >= at)
    early_sessions = f._keep(shifts.sessionize(early, gap_min, f._keep))
    merged = shifts.absorb_late(early_sessions, late, gap_min, f._keep)
    table = shifts.shifts(merged, f.readings, f.as_of)
    return table.select("motorista_hash", "iniciado_em", "finalizado_em", "placa_hash", "status")


def replay_bronze_range(spark: SparkSession, path: str, dt_from=None, dt_to=None, target: str | None = None) -> DataFrame:
    """Stored readings after the raw objects of an ingest-date range (default: the last ingest date) were taken in
    again. Raw objects are read from their store by ingest day and hour, only those of the range."""
    f = Fleet.of(spark, path)
    root = target or session.shared_path(spark, "replay")
    store, objects = DayStore(spark, root), f"{root}/bronze"
    bronze.write_bronze(f.batches, objects)
    store.change(add={"leituras": f.readings.withColumn("dia", ftime.local_date(F.col("registrado_em"))),
                      "alertas": f.alerts.withColumn("dia", ftime.local_date(F.col("disparado_em")))})
    last = f.batches.agg(F.max(F.to_date("ingest_timestamp"))).first()[0]
    loading.replay(store, spark.read.parquet(objects).where(F.col("dt").between(F.lit(dt_from or last), F.lit(dt_to or dt_from or last))))
    return store.read("leituras").select("device_id", "registrado_em", "score_fadiga", "bronze_key")


def _gold_builders(spark: SparkSession, path: str, as_of=None) -> dict:
    f = Fleet.of(spark, path, as_of).measuring(*gold.MEASURES)
    return {
        "daily_kpis": lambda: _daily_kpis(f),
        "alert_cube": lambda: _alert_cube(f),
        "fatigue_by_driving_hour": lambda: _fatigue_by_driving_hour(f),
        "shift_fatigue_curve": lambda: gold.shift_fatigue_curve(f.readings_in_shifts),
        "driver_ranking": lambda: _driver_ranking(f),
        "route_performance": lambda: _route_performance(f),
    }


def gold_grain_check(spark: SparkSession, path: str) -> DataFrame:
    """Repeated and null keys of every gold table (zeros when the jobs are right)."""
    tables = {name: build() for name, build in _gold_builders(spark, path).items()}
    base = _prf_base(spark, path)
    tables.update({
        "prf_time_bands": acc.time_bands(base), "prf_causes_by_month": acc.causes_by_month(base),
        "prf_hotspots": acc.hotspots(base), "prf_road_segments": acc.road_segments(base),
        "prf_sleep_profile": acc.sleep_profile(base),
    })
    return gold.grain_check(tables)


def refresh_fleet_gold(spark: SparkSession, path: str, as_of=None, target: str | None = None) -> DataFrame:
    """Rebuild the six fleet gold tables into new versions under ``target`` (default: the
    session's warehouse folder) and report rows and seconds per table. Every table is
    attempted; if any failed, ``gold.RefreshFailed`` is raised afterwards, carrying the
    report, while the failed tables keep their previous versions."""
    if target is None:
        target = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fleet_gold"
    report = gold.refresh(_gold_builders(spark, path, as_of), target, spark)
    return gold.raise_on_failure(report).drop("erro")
