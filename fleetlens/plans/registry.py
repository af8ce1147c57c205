"""Batch context (camera, vehicle, company) and registry maintenance jobs.

Registries (cameras, links, vehicles, drivers) are small next to telemetry; joins with
them keep an equality key so adaptive execution can broadcast them once their measured
size allows and otherwise falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import domain, text, time
from .silver import pick_first


def batch_units(status: DataFrame) -> DataFrame:
    """One row per object entering silver: ids, vehicle hints and reading span [t0, t1]."""
    instants = F.transform("leituras", lambda r: time.parse_instant(r["registrado_em"]))
    units = status.filter("entra").select(
        "bronze_key", "ingest_timestamp", "motorista_hash",
        F.col("device_id").alias("device_raw"),
        text.normalise_device(F.col("device_id")).alias("device_id"),
        "veiculo_hash", "tipo_veiculo", "turno_id",
        F.array_min(instants).alias("t0"), F.array_max(instants).alias("t1"),
    )
    return units.dropDuplicates(["bronze_key"])


def normalised_links(links: DataFrame) -> DataFrame:
    return links.withColumn("device_id", text.normalise_device(F.col("device_id")))


def normalised_registry(registry: DataFrame) -> DataFrame:
    """Registry keyed by normalised id; colliding rows keep the earliest ``cadastrado_em``."""
    reg = registry.withColumn("device_raw", F.col("device_id")).withColumn(
        "device_id", text.normalise_device(F.col("device_id")))
    payload = [c for c in reg.columns if c not in ("device_id", "cadastrado_em", "device_raw")]
    return pick_first(reg, ["device_id"], ["cadastrado_em", "device_raw"], payload)


def with_link(units: DataFrame, links: DataFrame, at: str = "t0") -> DataFrame:
    """Adds ``link_placa``, the vehicle that each unit's camera was linked to at instant ``at``: by the link valid then, else
    by an open link; valid before open, then latest ``inicio`` (then larger link id). Each camera's links come as one
    list, so units are neither multiplied nor gathered again."""
    of_camera = normalised_links(links).groupBy("device_id").agg(
        F.collect_list(F.struct("inicio", "fim", "vinculo_id", "placa_hash")).alias("_links"))

    def valid(link: Column) -> Column:
        return (link["inicio"] <= F.col(at)) & (link["fim"].isNull() | (F.col(at) < link["fim"]))

    usable = F.filter("_links", lambda link: valid(link) | link["fim"].isNull())
    ranked = F.transform(usable, lambda link: F.struct(
        F.when(valid(link), 0).otherwise(1).alias("rank"), (-F.unix_micros(link["inicio"])).alias("start"),
        (-link["vinculo_id"]).alias("id"), link["placa_hash"].alias("placa_hash")))
    return units.join(of_camera, "device_id", "left").withColumn("link_placa", F.array_min(ranked)["placa_hash"]).drop("_links")


def batch_context(units: DataFrame, links: DataFrame, vehicles: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``placa_hash`` (link at t0, else the batch's own plate hash), ``linked`` and
    ``empresa_cnpj_hash`` (vehicle's, else camera's, else the provisional tenant)."""
    veh = vehicles.select("placa_hash", F.col("empresa_cnpj_hash").alias("_veh_company"))
    reg = normalised_registry(registry).select("device_id", F.col("empresa_cnpj_hash").alias("_cam_company"))
    ctx = (
        with_link(units, links)
        .withColumn("linked", F.col("link_placa").isNotNull())
        .withColumn("placa_hash", F.coalesce("link_placa", "veiculo_hash"))
        .join(veh, "placa_hash", "left")
        .join(reg, "device_id", "left")
        .withColumn("empresa_cnpj_hash", F.coalesce("_veh_company", "_cam_company", F.lit(domain.PROVISIONAL_COMPANY)))
    )
    return ctx.drop("link_placa", "_veh_company", "_cam_company")


def context_report(ctx: DataFrame) -> DataFrame:
    return ctx.select("bronze_key", "device_id", "t0", "placa_hash", "empresa_cnpj_hash")


def camera_registry_upsert(registry: DataFrame, silver_readings: DataFrame) -> DataFrame:
    """Registry after seeing the cameras of silver readings: new cameras pending, latest
    contact, archived cameras that report return pending without company."""
    reg = normalised_registry(registry)
    seen = silver_readings.groupBy("device_id").agg(F.max("registrado_em").alias("_last"))
    j = reg.join(seen, "device_id", "full")
    known = F.col("status").isNotNull()
    reports = F.col("_last").isNotNull()
    revived = known & reports & F.col("arquivado_em").isNotNull()
    return j.select(
        "device_id",
        F.when(~known | revived, F.lit(None).cast("string")).otherwise(F.col("empresa_cnpj_hash")).alias("empresa_cnpj_hash"),
        F.when(~known | revived, F.lit("pendente")).otherwise(F.col("status")).alias("status"),
        F.greatest("ultimo_contato", "_last").alias("ultimo_contato"),
        F.when(revived, F.lit(None).cast("timestamp")).otherwise(F.col("arquivado_em")).alias("arquivado_em"),
        (known & reports & (F.col("status") == "inativo") & F.col("arquivado_em").isNull()).alias("reporta_inativa"),
    )


def deciding_batch(ctx: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the earliest batch by t0 (ties by smaller object key)."""
    return pick_first(ctx.filter(F.col(key).isNotNull()), [key], ["t0", "bronze_key"],
                      ["empresa_cnpj_hash", "tipo_veiculo", "linked"])


def driver_lookup_or_create(drivers: DataFrame, ctx: DataFrame) -> DataFrame:
    """Drivers after a load: unknown ones created with a label, reporting ones un-archived,
    provisional-tenant drivers moved to their deciding batch's company."""
    dec = deciding_batch(ctx, "motorista_hash").select(
        "motorista_hash", F.col("empresa_cnpj_hash").alias("_batch_company"))
    reg = drivers.select("motorista_hash", "codigo", "empresa_cnpj_hash", "arquivado_em", F.lit(True).alias("_known"))
    j = reg.join(dec, "motorista_hash", "full")
    known = F.coalesce(F.col("_known"), F.lit(False))
    reports = F.col("_batch_company").isNotNull()
    provisional = F.col("empresa_cnpj_hash") == domain.PROVISIONAL_COMPANY
    company = (
        F.when(~known, F.col("_batch_company"))
        .when(provisional & reports & (F.col("_batch_company") != domain.PROVISIONAL_COMPANY), F.col("_batch_company"))
        .otherwise(F.col("empresa_cnpj_hash"))
    )
    label = F.when(known, F.col("codigo")).otherwise(
        F.concat(F.lit("Motorista não cadastrado ("), F.substring("motorista_hash", 1, 6), F.lit(")")))
    return j.select(
        "motorista_hash",
        company.alias("empresa_cnpj_hash"),
        F.when(reports, F.lit(None).cast("timestamp")).otherwise(F.col("arquivado_em")).alias("arquivado_em"),
        (~known).alias("novo"),
        label.alias("rotulo"),
    )


def vehicle_lookup_or_create(ctx: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles named by unlinked cameras' batches and unknown to the fleet registry."""
    cand = ctx.filter(~F.col("linked") & F.col("veiculo_hash").isNotNull()).join(
        vehicles.select(F.col("placa_hash").alias("veiculo_hash")), "veiculo_hash", "left_anti")
    dec = pick_first(cand, ["veiculo_hash"], ["t0", "bronze_key"], ["tipo_veiculo", "empresa_cnpj_hash"])
    return dec.select(
        F.col("veiculo_hash").alias("placa_hash"),
        domain.in_domain_or(F.col("tipo_veiculo"), domain.VEHICLE_TYPES, "caminhao").alias("tipo"),
        "empresa_cnpj_hash",
    )


def registry_id_backfill(registry: DataFrame) -> DataFrame:
    """Legacy camera ids rewritten to the normalised form unless another row holds it."""
    reg = registry.select("device_id", text.normalise_device(F.col("device_id")).alias("_norm"))
    taken = registry.select(F.col("device_id").alias("_norm"), F.lit(True).alias("_taken"))
    j = reg.join(taken, "_norm", "left")
    change = (F.col("_norm") != F.col("device_id")) & F.col("_taken").isNull()
    return j.select("device_id", F.when(change, F.col("_norm")).otherwise(F.col("device_id")).alias("novo_id"),
                    change.alias("alterado"))


def driver_code_hash_check(drivers: DataFrame) -> DataFrame:
    norm = text.normalise_id(F.col("codigo"))
    return drivers.select(
        "motorista_hash", norm.alias("codigo_norm"), F.sha2(F.lower(norm), 256).alias("hash_calculado"),
    ).withColumn("consistente", F.coalesce(F.col("hash_calculado") == F.col("motorista_hash"), F.lit(False)))


def registry_integrity_checks(links: DataFrame, drivers: DataFrame) -> DataFrame:
    """Violations of registry rules, one row per (rule, entity) with rows involved."""
    open_links = links.filter(F.col("fim").isNull())
    cam_open = open_links.groupBy(F.col("device_id").alias("entidade")).count().filter("count > 1") \
        .select(F.lit("camera_duas_abertas").alias("regra"), "entidade", F.col("count").alias("n"))
    veh_open = open_links.groupBy(F.col("placa_hash").alias("entidade")).count().filter("count > 1") \
        .select(F.lit("veiculo_duas_abertas").alias("regra"), "entidade", F.col("count").alias("n"))
    inverted = links.filter(F.col("fim").isNotNull() & (F.col("fim") <= F.col("inicio"))).select(
        F.lit("intervalo_invertido").alias("regra"), F.col("vinculo_id").cast("string").alias("entidade"),
        F.lit(1).cast("long").alias("n"))
    # Overlap: after ordering a camera's links by start, a link overlaps an earlier one when
    # it starts before the running maximum end of the links before it.
    w = Window.partitionBy("device_id").orderBy("inicio", "vinculo_id")
    ends = F.coalesce(F.col("fim"), F.lit("9999-12-31").cast("timestamp"))
    ordered = links.withColumn("_end", ends).withColumn(
        "_prev_end", F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    flagged = ordered.withColumn("_ov", F.col("_prev_end") > F.col("inicio"))
    # rows involved: links of the camera that take part in some overlap
    w_all = Window.partitionBy("device_id").orderBy(F.col("inicio").desc(), F.col("vinculo_id").desc())
    flagged = flagged.withColumn(
        "_next_min_start", F.min("inicio").over(w_all.rowsBetween(Window.unboundedPreceding, -1)))
    involved = F.col("_ov") | (F.col("_next_min_start") < F.col("_end"))
    overlap = flagged.groupBy("device_id").agg(
        F.max(F.col("_ov").cast("int")).alias("_any"), F.sum(involved.cast("long")).alias("n")
    ).filter("_any = 1").select(F.lit("sobreposicao_camera").alias("regra"), F.col("device_id").alias("entidade"), "n")
    codes = drivers.filter(F.col("arquivado_em").isNull()).groupBy(
        F.concat(F.col("empresa_cnpj_hash"), F.lit("|"), F.lower(F.trim("codigo"))).alias("entidade")
    ).count().filter("count > 1").select(F.lit("codigo_duplicado").alias("regra"), "entidade", F.col("count").alias("n"))
    # A null camera, vehicle, company or code names no entity, so it breaks no rule.
    return cam_open.unionByName(veh_open).unionByName(inverted).unionByName(overlap).unionByName(codes) \
        .filter(F.col("entidade").isNotNull())


def last_reading_per_camera(registry: DataFrame, silver_readings: DataFrame) -> DataFrame:
    reg = registry.select(text.normalise_device(F.col("device_id")).alias("device_id")).distinct()
    last = silver_readings.groupBy("device_id").agg(F.max("registrado_em").alias("ultima_leitura"))
    return reg.join(last, "device_id", "left")


def fleet_camera_coverage(companies: DataFrame, vehicles: DataFrame, links: DataFrame, as_of) -> DataFrame:
    """Share of each company's declared fleet with a camera linked at ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    live = links.filter((F.col("inicio") <= at) & (F.col("fim").isNull() | (F.col("fim") > at))).select("placa_hash")
    covered = vehicles.select("placa_hash", F.col("empresa_cnpj_hash").alias("cnpj_hash")).join(
        live, "placa_hash", "left_semi").groupBy("cnpj_hash").agg(F.countDistinct("placa_hash").alias("veiculos_com_camera"))
    j = companies.select("cnpj_hash", "frota_total").join(covered, "cnpj_hash", "left")
    n = F.coalesce(F.col("veiculos_com_camera"), F.lit(0)).cast("long")
    share = F.when(F.col("frota_total").isNull() | (F.col("frota_total") == 0), F.lit(None)).otherwise(
        F.round(n.cast("decimal(20,6)") / F.col("frota_total").cast("decimal(20,6)"), 4))
    return j.select("cnpj_hash", "frota_total", n.alias("veiculos_com_camera"), share.cast("decimal(10,4)").alias("cobertura"))


# Driver code normalisation and hash check stated in plain SQL over the raw driver table.
DRIVER_CODE_HASH_SQL = """
WITH n AS (
  SELECT motorista_hash,
         regexp_replace(regexp_replace(strip_accents(codigo), '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS codigo_norm
  FROM fleet_drivers
)
SELECT motorista_hash, codigo_norm, sha256(lower(codigo_norm)) AS hash_calculado,
       COALESCE(sha256(lower(codigo_norm)) = motorista_hash, FALSE) AS consistente
FROM n
"""


# Registry rule violations stated in plain SQL over the raw link and driver tables, as a
# check of registry_integrity_checks (overlap stated pairwise instead of by running maxima).
REGISTRY_INTEGRITY_SQL = """
WITH l AS (SELECT *, COALESCE(fim, TIMESTAMP '9999-12-31') AS fim_ef FROM camera_links),
overlapping AS (
  SELECT DISTINCT a.device_id, a.vinculo_id
  FROM l a JOIN l b ON a.device_id = b.device_id AND a.vinculo_id <> b.vinculo_id
   AND a.inicio < b.fim_ef AND b.inicio < a.fim_ef)
SELECT 'camera_duas_abertas' AS regra, device_id AS entidade, COUNT(*) AS n
FROM camera_links WHERE fim IS NULL AND device_id IS NOT NULL GROUP BY device_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'veiculo_duas_abertas', placa_hash, COUNT(*)
FROM camera_links WHERE fim IS NULL AND placa_hash IS NOT NULL GROUP BY placa_hash HAVING COUNT(*) > 1
UNION ALL
SELECT 'intervalo_invertido', CAST(vinculo_id AS VARCHAR), 1
FROM camera_links WHERE fim <= inicio AND vinculo_id IS NOT NULL
UNION ALL
SELECT 'sobreposicao_camera', device_id, COUNT(*) FROM overlapping WHERE device_id IS NOT NULL GROUP BY device_id
UNION ALL
SELECT 'codigo_duplicado', empresa_cnpj_hash || '|' || lower(trim(codigo)), COUNT(*)
FROM fleet_drivers WHERE arquivado_em IS NULL AND empresa_cnpj_hash IS NOT NULL AND codigo IS NOT NULL
GROUP BY empresa_cnpj_hash || '|' || lower(trim(codigo)) HAVING COUNT(*) > 1
"""
