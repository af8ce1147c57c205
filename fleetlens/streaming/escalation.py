"""Severe alerts that the operations centre hasn't answered in time, kept up to date from two streams.

Alerts and log entries arrive in any order and at any time. Both say something about an alert: the earliest copy
of it that was ingested, or the earliest answer to it. A micro-batch is merged into the stored row of each alert by taking
the smaller of each, so the order of arrival doesn't matter, and a micro-batch that is run again after a
failure changes nothing. An alert is unanswered as long as its row has no timely answer; one that arrives late
takes it back. Rows are kept by the local day of the alert, and only the days of a micro-batch are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import domain, time
from ..plans import bronze, silver
from ..sources import DayStore

KEY = ["motorista_hash", "disparado_em", "tipo"]
TABLE = "respostas"
COPY = "struct<ingest_timestamp:timestamp,bronze_key:string,pos:int,gravidade:string>"


def evidence(batches: DataFrame, centre_log: DataFrame) -> DataFrame:
    """What raw batches and log entries, both streams or both tables, say about alerts."""
    alerts = silver.exploded_alerts(bronze.with_status(batches)).select(
        *KEY, F.struct("ingest_timestamp", "bronze_key", "pos", "gravidade").cast(COPY).alias("alerta"),
        F.lit(None).cast("timestamp").alias("respondido_em"))
    answers = centre_log.select("motorista_hash", F.col("alerta_disparado_em").alias("disparado_em"), F.col("alerta_tipo").alias("tipo"),
                                F.lit(None).cast(COPY).alias("alerta"), F.col("realizado_em").alias("respondido_em"))
    return alerts.unionByName(answers)


def merge(store: DayStore, rows: DataFrame) -> None:
    """Adds what ``rows`` say to the stored alerts. Alerts whose time isn't known can't be answered and are left out."""
    def merged(df: DataFrame) -> DataFrame:
        return df.groupBy("dia", *KEY).agg(F.min("alerta").alias("alerta"), F.min("respondido_em").alias("respondido_em"))

    new = session.saved(merged(rows.where("disparado_em IS NOT NULL").withColumn("dia", time.local_date(F.col("disparado_em")))))
    days = [day for day, in new.select("dia").distinct().collect()]
    stored = store.read(TABLE, days)
    store.change(replace={TABLE: (days, new if stored is None else merged(stored.select(new.columns).unionByName(new)))})


def run(spark: SparkSession, batches: DataFrame, centre_log: DataFrame, root: str, checkpoint: str) -> DayStore:
    """Takes in all that both streams have to offer now, then stops. A later run goes on from ``checkpoint``."""
    store = DayStore(spark, root)
    evidence(batches, centre_log).writeStream.foreachBatch(lambda rows, _: merge(store, rows)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return store


def unanswered(store: DayStore, minutes: int = 10, now: dt.datetime | None = None) -> DataFrame:
    """Severe alerts without an answer within ``minutes``, with the first later one if there is any. With ``now``, only
    those whose time is up by then."""
    due = F.col("disparado_em") + F.make_interval(mins=F.lit(minutes))
    rows = store.read(TABLE).where(F.col("alerta.gravidade").isin(domain.SEVERE)).select(
        *KEY, F.col("alerta.gravidade").alias("gravidade"), due.alias("prazo_em"), "respondido_em").where(
        "respondido_em IS NULL OR respondido_em > prazo_em")
    return rows if now is None else rows.where(F.col("prazo_em") <= F.lit(now))
