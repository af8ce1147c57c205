"""Typed, deduplicated silver readings and alerts from raw batch objects.

One aggregation keyed by the natural key keeps the winner (earliest ingest, then smaller object key, then list
position): the ``min`` of a struct whose leading fields are the ordering. Objects are shuffled whole, by camera and day, and
only then exploded: what all readings of an object have in common moves once, and copies meet all the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import domain, text, time

READING_DECIMALS = {
    "score_fadiga": (5, 2), "ear": (6, 4), "mar": (6, 4), "perclos": (6, 4), "blink_rate": (6, 2),
    "head_pitch": (6, 2), "head_yaw": (6, 2), "head_roll": (6, 2), "latitude": (9, 6),
    "longitude": (9, 6), "velocidade_kmh": (5, 1),
}

READING_COLUMNS = [
    "device_id", "registrado_em", "motorista_hash", "bronze_key", "score_fadiga", "estado", "ear", "mar",
    "perclos", "blink_rate", "head_pitch", "head_yaw", "head_roll", "latitude", "longitude",
    "velocidade_kmh", "duracao_olhos_fechados_ms",
]

ALERT_COLUMNS = [
    "motorista_hash", "disparado_em", "tipo", "gravidade", "status", "score_fadiga", "mensagem",
    "device_id", "bronze_key",
]


OBJECT_COLUMNS = ["bronze_key", "ingest_timestamp", "motorista_hash", "device_id"]


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` and type as decimal(precision, scale). Values below a million fit a short
    decimal, which is several times faster."""
    short, long = (F.round(c.cast(f"decimal({digits},{scale + 6})"), scale).cast(f"decimal({precision},{scale})") for digits in (18, 38))
    return F.when(F.abs(c) < 10 ** (12 - scale), short).otherwise(long)


def _entering(status: DataFrame, rows: str) -> DataFrame:
    """Objects entering silver with their list ``rows``. The camera id is normalised here, once an object and not once
    for each of its rows."""
    return status.filter("entra").withColumn("device_id", text.normalise_device(F.col("device_id"))).select(*OBJECT_COLUMNS, rows)


def exploded_readings(status: DataFrame) -> DataFrame:
    """Every reading of every object entering silver, typed, with its object context."""
    return _typed_readings(_entering(status, "leituras"))


def _typed_readings(objects: DataFrame, *more: str, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    src = objects.select(*OBJECT_COLUMNS, *more, F.posexplode("leituras").alias("pos", "r"))
    r = F.col("r")
    fields = {
        "registrado_em": time.parse_instant(r["registrado_em"]),
        "estado": r["estado"],
        "duracao_olhos_fechados_ms": r["duracao_olhos_fechados_ms"],
    }
    fields = {name: value for name, value in fields.items() if name in columns}
    for name, (p, s) in READING_DECIMALS.items():
        if name not in columns:
            continue
        base = r[name]
        if name in ("head_pitch", "head_yaw", "head_roll"):
            base = F.coalesce(r[name], r[name.replace("head_", "")])
        fields[name] = to_decimal(base, p, s)
    return src.select(*OBJECT_COLUMNS, *more, "pos", *[v.alias(k) for k, v in fields.items()])


def pick_first(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (partial aggregation)."""
    best = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


def first_copies(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """``pick_first`` for tables in which few rows have copies. Rows are dealt out by key first, so that they are sorted
    once, in small partitions, and not a second time before the shuffle, where it would hardly leave any out."""
    return pick_first(df.repartition(*keys), keys, order, payload)


def readings(status: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Silver readings: one row per (device_id, registrado_em). An object with readings of several days (UTC) goes to each
    of them, where only the readings of that day count. Jobs that need some ``columns`` alone, the first four among them,
    move nothing else."""
    days = F.array_distinct(F.transform("leituras", lambda r: F.to_date(time.parse_instant(r["registrado_em"]))))
    objects = _entering(status, "leituras").withColumn("_day", F.explode(days))
    if len(columns) < len(READING_COLUMNS):
        sources = [c for name in columns if name not in OBJECT_COLUMNS for c in dict.fromkeys([name, name.replace("head_", "")])]
        objects = objects.withColumn("leituras", F.transform("leituras", lambda r: F.struct(*[r[c].alias(c) for c in sources])))
    dealt = objects.repartition("device_id", "_day")
    ex = _typed_readings(dealt, "_day", columns=columns).where(F.to_date("registrado_em").eqNullSafe(F.col("_day")))
    payload = [c for c in columns if c not in ("device_id", "registrado_em", "bronze_key")]
    won = pick_first(ex, ["device_id", "_day", "registrado_em"], ["ingest_timestamp", "bronze_key", "pos"], payload)
    return won.select(*columns)


def last_local_day(status: DataFrame):
    """The latest local day with a silver reading, None without any. Copies don't matter for it, so no reading moves."""
    days = F.transform("leituras", lambda r: time.local_date(time.parse_instant(r["registrado_em"])))
    return status.filter("entra").agg(F.max(F.array_max(days))).first()[0]


def exploded_alerts(status: DataFrame) -> DataFrame:
    src = _entering(status, "alertas").select(*OBJECT_COLUMNS, F.posexplode("alertas").alias("pos", "a"))
    a = F.col("a")
    when_text = F.coalesce(F.nullif(F.trim(a["disparado_em"]), F.lit("")), F.nullif(F.trim(a["registrado_em"]), F.lit("")))
    return src.select(
        "bronze_key", "ingest_timestamp", "motorista_hash", "device_id", "pos",
        time.parse_instant(when_text).alias("disparado_em"),
        domain.in_domain_or(a["tipo"], domain.ALERT_TYPES, "sonolencia").alias("tipo"),
        domain.in_domain_or(a["gravidade"], domain.ALERT_SEVERITIES, "media").alias("gravidade"),
        F.lit("aberto").alias("status"),
        to_decimal(a["score_fadiga"], 5, 2).alias("score_fadiga"),
        a["mensagem"].alias("mensagem"),
    ).filter(F.col("disparado_em").isNotNull())


def alerts(status: DataFrame) -> DataFrame:
    """Silver alerts: one row per (motorista_hash, disparado_em, tipo)."""
    ex = exploded_alerts(status)
    payload = ["gravidade", "status", "score_fadiga", "mensagem", "device_id"]
    won = first_copies(ex, ["motorista_hash", "disparado_em", "tipo"], ["ingest_timestamp", "bronze_key", "pos"], payload)
    return won.select(*ALERT_COLUMNS)


def rewrite_days(stored: DataFrame, removed: DataFrame, keys: list[str], path: str, day: str = "dia") -> int:
    """Delete ``removed`` (rows carrying ``keys``) from the day-partitioned table at ``path``
    that ``stored`` reads, rewriting only the days holding removed rows; other days' files
    are not touched. Returns the number of days rewritten.

    The kept rows of the touched days are checkpointed first, so the overwrite never reads
    the files it replaces. Dynamic overwrite replaces the days that still hold rows; a day
    left empty is overwritten on its own with an empty (schema-only) file."""
    spark = stored.sparkSession
    gone = stored.join(removed.select(*keys).distinct(), keys, "left_semi")
    days = [r[0] for r in gone.select(day).distinct().collect()]  # days of the interval: few
    if not days:
        return 0
    kept = stored.filter(F.col(day).isin(days)).join(removed.select(*keys), keys, "left_anti").checkpoint(eager=True)
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
    left = {r[0] for r in kept.select(day).distinct().collect()}
    for d in days:
        if d not in left:
            kept.limit(0).drop(day).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{day}={d}")
    return len(days)


def last_contact(silver_readings: DataFrame) -> DataFrame:
    """Latest reading instant and reading count per camera."""
    return silver_readings.groupBy("device_id").agg(
        F.max("registrado_em").alias("ultima_leitura"), F.count(F.lit(1)).alias("n_leituras"))
