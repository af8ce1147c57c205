"""Repair of camera windows that someone asked to be checked.

All requests are judged at once on the stored tables as they are: ``turnos`` (shifts, with the trip each took),
``leituras``, ``alertas`` and ``viagens``, each by local day. Incomplete windows are then cleared so that their telemetry
can be sent again, and the trips they lack are planned. The four tables move on in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text, time
from ..operators.ranges import overlap_join, point_in_range_join
from ..session import saved
from ..sources.daystore import DayStore
from . import audit, registry, shifts

DRIVER = "motorista_hash"
SHIFT = [DRIVER, "iniciado_em"]
KEYS = {"turnos": SHIFT, "leituras": ["device_id", "registrado_em"], "alertas": [DRIVER, "disparado_em", "tipo"]}
TIMES = {"turnos": "iniciado_em", "leituras": "registrado_em", "alertas": "disparado_em", "viagens": "partida_prevista"}
CENTRE_LOG = "acoes"
TO_PLAN = ["limpar_e_refazer", "criar"]


def store_tables(store: DayStore, tables: dict[str, DataFrame]) -> None:
    """Adds rows to the tables, each to the local day of its time."""
    times = TIMES | {CENTRE_LOG: "realizado_em"}
    store.change(add={name: rows.withColumn("dia", time.local_date(F.col(times[name]))) for name, rows in tables.items()})


def delete_period(store: DayStore, first, last) -> DataFrame:
    """Removes the local days ``first`` to ``last`` from all operational tables in one step, and tells how many rows of
    each that were: tabela, removidos. No file is written for it."""
    days = {name: [day for day in store.days(name) if first <= day <= last] for name in (CENTRE_LOG, *TIMES)}
    gone = store.spark.createDataFrame([(name,) for name in days], "tabela string")
    counts = [rows.groupBy(F.lit(name).alias("tabela")).agg(F.count("*").alias("n")) for name in days if (rows := store.read(name, days[name])) is not None]
    store.change(replace={name: (some, None) for name, some in days.items()})
    removed = reduce(DataFrame.unionByName, counts, store.spark.createDataFrame([], "tabela string, n long"))
    return gone.join(removed, "tabela", "left").select("tabela", F.coalesce("n", F.lit(0)).alias("removidos"))


def windows(requests: DataFrame) -> DataFrame:
    """The requested windows that have a length: pedido_id, device_id (normalised), ini, fim_w, rota_nome."""
    return requests.where("fim > inicio").select(
        "pedido_id", text.normalise_device(F.col("device_id")).alias("device_id"), F.col("inicio").alias("ini"), F.col("fim").alias("fim_w"), "rota_nome")


def _just_before(at: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(at) - 1)


def missing_trips(wanted: DataFrame, trips: DataFrame, links: DataFrame, vehicles: DataFrame, cameras: DataFrame, routes: DataFrame,
                  slack_h: int = 3) -> DataFrame:
    """Trips to plan for ``wanted`` windows: one for each vehicle that the camera was linked to during the window and each
    route of the camera's company with the requested name, unless a trip of the vehicle departs within
    ``slack_h`` hours of the window's start. Ids are made from request, vehicle and route, so they stay the same."""
    linked = registry.normalised_links(links).select("device_id", "placa_hash", "inicio", F.coalesce("fim", F.lit("9999-01-01").cast("timestamp")).alias("ate"))
    company = registry.normalised_registry(cameras).select("device_id", "empresa_cnpj_hash")
    named = routes.select("empresa_cnpj_hash", F.col("nome").alias("rota_nome"), "rota_id")
    todo = wanted.join(linked, "device_id").where("inicio < fim_w AND ate > ini").select(
        "pedido_id", "device_id", "ini", "fim_w", "rota_nome", "placa_hash").distinct().join(
        company, "device_id").join(named, ["empresa_cnpj_hash", "rota_nome"]).join(vehicles.select("placa_hash", "tipo"), "placa_hash")
    slack = F.make_interval(hours=F.lit(slack_h))
    near = point_in_range_join(trips.select("placa_hash", "partida_prevista"), todo.select("placa_hash", "pedido_id", "ini"), ["placa_hash"],
                               "partida_prevista", F.col("ini") - slack, F.col("ini") + slack).select("pedido_id", "placa_hash").distinct()
    made = todo.join(near, ["pedido_id", "placa_hash"], "left_anti").select(
        F.abs(F.xxhash64("pedido_id", "placa_hash", "rota_id")).alias("viagem_id"), "pedido_id", "placa_hash", "rota_id",
        F.col("ini").alias("partida_prevista"), F.col("fim_w").alias("chegada_prevista"), F.lit("planejada").alias("status"))
    return made.join(shifts.trip_value(made, vehicles).select("viagem_id", "valor"), "viagem_id")


def repair(store: DayStore, requests: DataFrame, centre_log: DataFrame, links: DataFrame, vehicles: DataFrame, cameras: DataFrame,
           routes: DataFrame) -> DataFrame:
    """Carries out all requests and returns a row for each: pedido_id, device_id, blocos, max_gap_min, veredito,
    leituras_removidas, viagens_criadas and valor. Requests are judged apart from each other: rows that two of them
    remove count for both."""
    stored = {name: store.read(name) for name in TIMES}
    asked = windows(requests)
    last = _just_before(F.col("fim_w"))
    coverage = audit.window_coverage(asked, stored["leituras"], stored["alertas"], centre_log, "pedido_id", last)
    judged = saved(coverage.join(audit.verdict(coverage, key="pedido_id"), "pedido_id", "left").fillna("ignorado", ["veredito"]))

    clear = asked.join(judged.where("veredito = 'limpar_e_refazer'"), "pedido_id", "left_semi").select(
        "pedido_id", "device_id", "ini", last.alias("ultimo"))
    gone = saved(overlap_join(stored["turnos"].select("device_id", *SHIFT, "finalizado_em", "viagem_id"), clear, ["device_id"],
                              ("iniciado_em", "finalizado_em"), ("ini", "ultimo")).select("pedido_id", *SHIFT, "viagem_id"))
    of_shifts = stored["leituras"].join(gone.select("pedido_id", *SHIFT), SHIFT)
    loose = point_in_range_join(stored["leituras"], clear, ["device_id"], "registrado_em", F.col("ini"), F.col("ultimo"))
    readings = saved(of_shifts.select("pedido_id", "dia", *KEYS["leituras"]).unionByName(
        loose.select("pedido_id", "dia", *KEYS["leituras"])).distinct())
    trips = saved(missing_trips(asked.join(judged.where(F.col("veredito").isin(TO_PLAN)), "pedido_id", "left_semi"),
                                stored["viagens"], links, vehicles, cameras, routes))

    removed = {"turnos": stored["turnos"].join(gone, SHIFT, "left_semi"), "leituras": readings,
               "alertas": stored["alertas"].join(gone, SHIFT, "left_semi")}
    changes = {}
    for name, rows in removed.items():
        days = [day for day, in rows.select("dia").distinct().collect()]
        changes[name] = (days, stored[name].where(F.col("dia").isin(days)).join(rows.select(*KEYS[name]).distinct(), KEYS[name], "left_anti"))
    new = trips.drop("pedido_id").withColumn("dia", time.local_date(F.col("partida_prevista")))
    free = gone.where("viagem_id IS NOT NULL").select("viagem_id", F.lit(True).alias("livre")).distinct()
    days = [day for day, in stored["viagens"].join(free, "viagem_id", "left_semi").select("dia").unionByName(new.select("dia")).distinct().collect()]
    released = stored["viagens"].where(F.col("dia").isin(days)).join(free, "viagem_id", "left").withColumn(
        "status", F.when(F.col("livre"), "planejada").otherwise(F.col("status"))).withColumns(
        {c: F.when(F.col("livre").isNull(), F.col(c)) for c in ("partida_real", "chegada_real")}).drop("livre")
    changes["viagens"] = (days, released.unionByName(new, allowMissingColumns=True))
    store.change(replace=changes)

    return judged.join(readings.groupBy("pedido_id").agg(F.count("*").alias("leituras_removidas")), "pedido_id", "left").join(
        trips.groupBy("pedido_id").agg(F.count("*").alias("viagens_criadas"), F.sum("valor").cast("decimal(14,2)").alias("valor")), "pedido_id", "left").fillna(
        0, ["leituras_removidas", "viagens_criadas"]).select(
        "pedido_id", "device_id", "blocos", "max_gap_min", "veredito", "leituras_removidas", "viagens_criadas", "valor")
