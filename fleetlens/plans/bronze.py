"""Door checks, ledger and quarantine of raw telemetry batch objects.

All checks run inside each row with array higher-order functions (no shuffle); only the
small per-object verdict is deduplicated by ``bronze_key`` (exact copies of an object
share the key and carry the same verdict).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import domain, time

MAX_READINGS = 1000
MAX_MESSAGE = 2000


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _errors_of(readings: Column, broken, errors) -> Column:
    """The ``errors`` of all readings in turn. Texts are only made for lists in which a reading is ``broken``, as hardly
    any is."""
    return F.when(F.exists(readings, lambda r: F.coalesce(broken(r), F.lit(False))), F.flatten(F.transform(readings, errors))).otherwise(
        F.array().cast("array<string>"))


def door_errors() -> Column:
    """Errors of the door check, in rule order; stops after an empty or oversized list."""
    readings = F.col("leituras")
    head = F.array_compact(F.array(
        F.when(_blank(F.col("device_id")), F.lit("device_id ausente")),
        F.when(_blank(F.col("motorista_hash")), F.lit("motorista_hash ausente")),
    ))
    per_reading = _errors_of(readings, lambda r: (
        r["registrado_em"].isNull() | r["score_fadiga"].isNull() | r["estado"].isNull()
        | ~r["estado"].isin(domain.READING_STATES) | (r["score_fadiga"] < 0) | (r["score_fadiga"] > 100)), lambda r, i: F.array_compact(F.array(
        F.when(r["registrado_em"].isNull(), F.format_string("leituras[%d].registrado_em ausente", i)),
        F.when(r["score_fadiga"].isNull(), F.format_string("leituras[%d].score_fadiga ausente", i)),
        F.when(r["estado"].isNull(), F.format_string("leituras[%d].estado ausente", i)),
        F.when(r["estado"].isNotNull() & ~r["estado"].isin(domain.READING_STATES),
               F.format_string("leituras[%d].estado invalido: %s", i, r["estado"])),
        F.when((r["score_fadiga"] < 0) | (r["score_fadiga"] > 100),
               F.format_string("leituras[%d].score_fadiga fora da faixa 0-100", i)),
    )))
    return (
        F.when(readings.isNull() | (F.size(readings) == 0),
               F.concat(head, F.array(F.lit("leituras deve ser uma lista nao vazia"))))
        .when(F.size(readings) > MAX_READINGS,
              F.concat(head, F.array(F.format_string(
                  "lote com %d leituras excede o maximo de %d", F.size(readings), F.lit(MAX_READINGS)))))
        .otherwise(F.concat(head, per_reading))
    )


def _alert_time_text(a: Column) -> Column:
    return F.coalesce(F.nullif(F.trim(a["disparado_em"]), F.lit("")), F.nullif(F.trim(a["registrado_em"]), F.lit("")))


def silver_errors() -> Column:
    """Reasons a door-valid batch still cannot enter silver: an unreadable reading or
    alert time, or a ratio outside its range. Any one voids the whole batch."""
    readings = F.coalesce(F.col("leituras"), F.array())
    alerts = F.coalesce(F.col("alertas"), F.array())
    bad_reading = _errors_of(readings, lambda r: (
        (r["registrado_em"].isNotNull() & time.parse_instant(r["registrado_em"]).isNull())
        | (r["perclos"] < 0) | (r["perclos"] > 1) | (r["ear"] < 0) | (r["ear"] > 1) | (r["mar"] < 0) | (r["mar"] > 2)), lambda r, i: F.array_compact(F.array(
        F.when(r["registrado_em"].isNotNull() & time.parse_instant(r["registrado_em"]).isNull(),
               F.format_string("leituras[%d].registrado_em invalido: %s", i, r["registrado_em"])),
        F.when((r["perclos"] < 0) | (r["perclos"] > 1), F.format_string("leituras[%d].perclos fora de 0-1", i)),
        F.when((r["ear"] < 0) | (r["ear"] > 1), F.format_string("leituras[%d].ear fora de 0-1", i)),
        F.when((r["mar"] < 0) | (r["mar"] > 2), F.format_string("leituras[%d].mar fora de 0-2", i)),
    )))
    bad_alert = F.transform(
        F.filter(F.transform(alerts, lambda a, i: F.struct(i.alias("i"), _alert_time_text(a).alias("t"))),
                 lambda s: s["t"].isNotNull() & time.parse_instant(s["t"]).isNull()),
        lambda s: F.format_string("alertas[%d] com horario invalido: %s", s["i"], s["t"]),
    )
    return F.concat(bad_reading, bad_alert)


def with_status(batches: DataFrame) -> DataFrame:
    """Adds ``valido``/``erros`` (door check), ``entra`` (enters silver) and ``motivo``."""
    door = batches.withColumn("erros", door_errors())
    door = door.withColumn("valido", F.size("erros") == 0)
    late = F.when(F.col("valido"), silver_errors()).otherwise(F.array().cast("array<string>"))
    out = door.withColumn("_silver_errors", late)
    out = out.withColumn("entra", F.col("valido") & (F.size("_silver_errors") == 0))
    reasons = F.concat(F.col("erros"), F.col("_silver_errors"))
    return out.withColumn(
        "motivo",
        F.when(~F.col("entra"), F.substring(F.array_join(reasons, "; "), 1, MAX_MESSAGE)),
    ).drop("_silver_errors")


def validate_batches(batches: DataFrame) -> DataFrame:
    """One row per distinct object: ``bronze_key, valido, erros`` (door check only)."""
    checked = batches.select("bronze_key", door_errors().alias("erros"))
    return checked.dropDuplicates(["bronze_key"]).select(
        "bronze_key", (F.size("erros") == 0).alias("valido"), "erros")


def ledger(status: DataFrame) -> DataFrame:
    """Processing outcome per object; ``leituras_novas`` counts readings offered."""
    n = F.coalesce(F.size("leituras"), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n).cast("int")
    rows = status.select(
        "bronze_key",
        F.when(F.col("entra"), F.lit("ok")).otherwise(F.lit("erro")).alias("status"),
        n.alias("leituras_lidas"),
        F.when(F.col("entra"), n).otherwise(F.lit(0)).cast("int").alias("leituras_novas"),
        F.when(~F.col("entra"), F.coalesce(F.nullif(F.col("motivo"), F.lit("")), F.lit("lote invalido")))
        .alias("erro"),
    )
    return rows.dropDuplicates(["bronze_key"])


def quarantine(status: DataFrame, with_payload: bool = False) -> DataFrame:
    """Objects that cannot enter silver, with raw ids and the reason (optionally the payload)."""
    n = F.coalesce(F.size("leituras"), F.lit(0))
    cols = [
        "bronze_key", "device_id", "motorista_hash",
        F.when(n < 0, 0).otherwise(n).cast("int").alias("n_leituras"),
        F.coalesce(F.nullif(F.col("motivo"), F.lit("")), F.lit("lote invalido")).alias("motivo"),
    ]
    if with_payload:
        cols.append(F.to_json(F.struct(
            "schema_version", "device_id", "motorista_hash", "veiculo_hash", "tipo_veiculo",
            "turno_id", "enviado_em", "leituras", "alertas"), {"ignoreNullFields": "false"}).alias("payload"))
    return status.filter(~F.col("entra")).select(*cols).dropDuplicates(["bronze_key"])


def skip_processed(batches: DataFrame, ledger_table: DataFrame) -> DataFrame:
    """Objects whose key is not yet recorded ``ok`` in the ledger."""
    done = ledger_table.filter(F.col("status") == "ok").select("bronze_key")
    return batches.join(done, "bronze_key", "left_anti")


def upsert_ledger(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Ledger after a run: new outcomes replace earlier ones of the same key."""
    keep = existing.join(new_rows.select("bronze_key"), "bronze_key", "left_anti")
    return keep.unionByName(new_rows)


def write_bronze(batches: DataFrame, path: str, mode: str = "append") -> None:
    """Store accepted objects with their envelope, partitioned by ingest day and hour (UTC). An object that arrived
    several times is stored once."""
    out = (
        batches.withColumn("erros", door_errors()).filter(F.size("erros") == 0).drop("erros").dropDuplicates(["bronze_key"])
        .withColumn("dt", F.to_date("ingest_timestamp"))
        .withColumn("hr", F.hour("ingest_timestamp"))
    )
    out.hint("rebalance", "dt", "hr").write.mode(mode).partitionBy("dt", "hr").parquet(path)


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Objects refused at the door, with their errors (the caller's 422 answers)."""
    return validate_batches(batches).filter(~F.col("valido"))


def reading_domain_checks(batches: DataFrame) -> DataFrame:
    """Readings breaking each domain or range rule (all rules listed, zeros included)."""
    def count(pred) -> Column:
        return F.size(F.filter(F.coalesce(F.col("leituras"), F.array()), pred))

    rules = {
        "score_nulo": lambda r: r["score_fadiga"].isNull(),
        "score_fora": lambda r: (r["score_fadiga"] < 0) | (r["score_fadiga"] > 100),
        "estado_nulo": lambda r: r["estado"].isNull(),
        "estado_invalido": lambda r: r["estado"].isNotNull() & ~r["estado"].isin(domain.READING_STATES),
        "hora_nula": lambda r: r["registrado_em"].isNull() | (r["registrado_em"] == ""),
        "hora_invalida": lambda r: (r["registrado_em"] != "") & time.parse_instant(r["registrado_em"]).isNull(),
        "perclos_fora": lambda r: (r["perclos"] < 0) | (r["perclos"] > 1),
        "ear_fora": lambda r: (r["ear"] < 0) | (r["ear"] > 1),
        "mar_fora": lambda r: (r["mar"] < 0) | (r["mar"] > 2),
    }
    per_batch = batches.select("bronze_key", *[count(p).alias(k) for k, p in rules.items()])
    totals = per_batch.dropDuplicates(["bronze_key"]).agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in rules])
    stack = ", ".join(f"'{k}', {k}" for k in rules)
    return totals.selectExpr(f"stack({len(rules)}, {stack}) as (regra, n)")


# Canonical camera key of every distinct raw id, in plain SQL over the raw batches.
DEVICE_NORMALISE_SQL = """
SELECT device_id, CASE WHEN n = '' THEN 'desconhecido' ELSE n END AS device_norm
FROM (
  SELECT DISTINCT device_id,
         lower(regexp_replace(regexp_replace(strip_accents(device_id), '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')) AS n
  FROM telemetry_batches WHERE device_id IS NOT NULL
)
"""

