"""Loading raw batches into stored silver tables, run by run.

The tables ``leituras`` and ``alertas`` are kept by local day, the ledger ``lotes`` and the quarantine
``quarentena`` by ingest day (UTC). A stored reading or alert never changes: of several copies the one that was ingested
first stays. Runs may hold one ingest day or the whole history; the tables are the same in the end, provided that
runs follow each other in ingest order. All four tables move on in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text, time
from ..session import saved
from ..sources.daystore import DayStore
from . import bronze, silver

KEYS = {"leituras": ["device_id", "registrado_em"], "alertas": ["motorista_hash", "disparado_em", "tipo"]}
PAYLOAD = ["schema_version", "device_id", "motorista_hash", "veiculo_hash", "tipo_veiculo", "turno_id", "enviado_em", "leituras", "alertas"]


def _days(df: DataFrame) -> list:
    return [day for day, in df.select("dia").distinct().collect()]


def by_local_day(judged: DataFrame) -> dict[str, DataFrame]:
    """Silver readings and alerts of judged batches, each with its local day."""
    return {"leituras": silver.readings(judged).withColumn("dia", time.local_date(F.col("registrado_em"))),
            "alertas": silver.alerts(judged).withColumn("dia", time.local_date(F.col("disparado_em")))}


def _absent(store: DayStore, table: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose key the table doesn't have; only the days that they touch are read."""
    stored = store.read(table, _days(rows))
    return rows if stored is None else rows.join(stored.select("dia", *KEYS[table]), ["dia", *KEYS[table]], "left_anti")


def load(store: DayStore, batches: DataFrame) -> None:
    """One run: batches that the ledger lists as ok are skipped, those that can't enter silver go to quarantine with
    their payload, and readings and alerts with a new key are added to their local days."""
    arrived = batches.withColumn("dia", F.to_date("ingest_timestamp"))
    ingest_days = _days(arrived)
    ledger, quarantine = store.read("lotes", ingest_days), store.read("quarentena", ingest_days)
    todo = arrived if ledger is None else bronze.skip_processed(arrived, ledger)
    judged = saved(bronze.with_status(todo).select("bronze_key", "ingest_timestamp", "dia", "entra", "motivo", *PAYLOAD))
    new = {}
    for table, rows in by_local_day(judged.drop("dia")).items():
        offered = saved(rows)
        absent = _absent(store, table, offered)
        new[table] = absent if absent is offered else saved(absent)

    outcome = bronze.ledger(judged).drop("leituras_novas").join(judged.select("bronze_key", "dia").distinct(), "bronze_key")
    for table, column in (("leituras", "leituras_novas"), ("alertas", "alertas_novos")):
        added = new[table].groupBy("bronze_key").agg(F.count("*").alias(column))
        outcome = outcome.join(added, "bronze_key", "left").fillna(0, [column])
    outcome = saved(outcome)
    failed = bronze.quarantine(judged, with_payload=True).join(judged.select("bronze_key", "dia").distinct(), "bronze_key")
    touched = _days(outcome)
    store.change(add=new, replace={"lotes": (touched, _renewed(ledger, outcome, outcome, touched)),
                                   "quarentena": (touched, _renewed(quarantine, failed, outcome, touched))})


def replay(store: DayStore, batches: DataFrame) -> None:
    """Takes ``batches`` in once more, whatever the ledger says. Only readings and alerts that the tables lack are added,
    so a replay of loaded batches changes nothing, and days that lack nothing keep their files."""
    judged = saved(bronze.with_status(batches).select("bronze_key", "ingest_timestamp", "entra", *PAYLOAD))
    store.change(add={table: _absent(store, table, saved(rows)) for table, rows in by_local_day(judged).items()})


def take_in(store: DayStore, judged: DataFrame, raw: Column | None = None) -> None:
    """One micro-batch of a stream, whose batches arrive in any order: of several copies of a reading or alert the one that
    was ingested first wins, also if it arrives last. Batches that were taken in before are skipped, so a
    micro-batch that is run again changes nothing. ``judged`` has the columns of ``bronze.with_status`` and
    ``situacao``; ``raw`` is what quarantine keeps of a batch, by default its payload."""
    kept = raw if raw is not None else F.to_json(F.struct(*PAYLOAD), {"ignoreNullFields": "false"})
    arrived = judged.withColumn("dia", F.to_date("ingest_timestamp"))
    known = store.read("lotes", _days(arrived))
    unseen = arrived if known is None else arrived.join(known.select("bronze_key"), "bronze_key", "left_anti")
    # Copies of a batch stay here: each reading and alert is chosen once anyway, and whole batches need not be gathered for it.
    new = saved(unseen.select("bronze_key", "ingest_timestamp", "dia", "entra", "situacao", "motivo",
                              F.when(~F.col("entra"), kept).alias("payload"), *PAYLOAD))
    order, changes = ["ingest_timestamp", "bronze_key", "pos"], {}
    for table, rows, at in (("leituras", silver.exploded_readings(new), "registrado_em"), ("alertas", silver.exploded_alerts(new), "disparado_em")):
        rows = rows.withColumn("dia", time.local_date(F.col(at)))
        days = _days(rows)
        stored = store.read(table, days)
        both = rows if stored is None else stored.unionByName(rows)
        changes[table] = (days, silver.first_copies(both, KEYS[table], order, [c for c in rows.columns if c not in KEYS[table] + order]))
    outcome = new.select("dia", "bronze_key", "situacao", F.when(F.col("entra"), text.normalise_device(F.col("device_id"))).alias("device_id"))
    aside = new.where(~F.col("entra")).select("dia", "bronze_key", "situacao", "motivo", "payload")
    store.change(replace=changes, add={"lotes": outcome.dropDuplicates(["bronze_key"]), "quarentena": aside.dropDuplicates(["bronze_key"])})


def objects(store: DayStore) -> DataFrame:
    """Every object that a stream took in: bronze_key, situacao, device_id, and how many stored readings and alerts are its own."""
    found = store.read("lotes").drop("dia")
    for table in KEYS:
        own = store.read(table)
        found = found.withColumn(table, F.lit(0).cast("long")) if own is None else found.join(
            own.groupBy("bronze_key").agg(F.count("*").alias(table)), "bronze_key", "left").fillna(0, [table])
    return found


def _renewed(stored: DataFrame | None, rows: DataFrame, done: DataFrame, days: list) -> DataFrame:
    """The stored rows of ``days`` but for the batches that this run has ``done``, and its own rows."""
    if stored is None:
        return rows
    return stored.where(F.col("dia").isin(days)).join(done.select("bronze_key"), "bronze_key", "left_anti").unionByName(rows)


def report(store: DayStore) -> DataFrame:
    """What each ingest day brought: batches, failures, and readings and alerts that were new."""
    return store.read("lotes").groupBy(F.col("dia").alias("dia_ingestao")).agg(
        F.count("*").alias("lotes"), F.count_if(F.col("status") == "erro").alias("lotes_erro"),
        F.sum("leituras_novas").alias("leituras_novas"), F.sum("alertas_novos").alias("alertas_novos"))


def redo_days(store: DayStore, batches: DataFrame, first, last) -> None:
    """Replaces the readings and alerts of the local days ``first`` to ``last`` by what all ``batches`` hold for them."""
    days = [day for table in KEYS for day in store.days(table) if first <= day <= last]
    inside = F.col("dia").between(F.lit(first), F.lit(last))
    # Batches are judged whole; then readings of other days are left out before anything moves.
    judged = bronze.with_status(batches).withColumn("leituras", F.filter("leituras", lambda r: time.local_date(
        time.parse_instant(r["registrado_em"])).between(F.lit(first), F.lit(last))))
    store.change(replace={table: (days, rows.where(inside)) for table, rows in by_local_day(judged).items()})


def rows_by_day(store: DayStore) -> DataFrame:
    """How many readings and alerts each local day has: tabela, dia, linhas."""
    counts = [rows.groupBy(F.lit(table).alias("tabela"), "dia").agg(F.count("*").alias("linhas"))
              for table in KEYS if (rows := store.read(table)) is not None]
    empty = store.spark.createDataFrame([], "tabela string, dia date, linhas long")
    for count in counts:
        empty = empty.unionByName(count)
    return empty
