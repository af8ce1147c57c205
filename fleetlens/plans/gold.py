"""Gold tables of the fleet: additive sums and counts, means recomposed by readers.

Measures of several fact tables sharing a key are computed as one tagged union followed by
one ``groupBy`` (one shuffle), instead of aggregating each fact and joining the results
on the union of their keys.
"""

from __future__ import annotations

import time as _time
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import domain, time
from ..operators import keys as keychecks

DRIVER = "motorista_hash"
MEASURES = ("score_fadiga", "estado", "ear", "mar", "perclos", "blink_rate", "head_pitch")  # what the tables take from readings


def exact_mean(total: Column, n: Column, scale: int, precision: int) -> Column:
    """round(total / n, scale) half away from zero, null when n is 0."""
    q = total.cast("decimal(30,6)") / F.nullif(n, F.lit(0)).cast("decimal(20,0)")
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def alert_status_timeline(silver_alerts: DataFrame, centre_log: DataFrame) -> DataFrame:
    """Acknowledgement, resolution, discard and current status of every silver alert."""
    key = [DRIVER, "disparado_em", "tipo"]
    log = centre_log.select(
        F.col(DRIVER), F.col("alerta_disparado_em").alias("disparado_em"), F.col("alerta_tipo").alias("tipo"),
        "log_id", "evento", "realizado_em")
    per_alert = log.groupBy(*key).agg(
        F.min(F.when(F.col("evento") == "reconhecido", F.col("realizado_em"))).alias("reconhecido_em"),
        F.min(F.when(F.col("evento") == "resolvido", F.col("realizado_em"))).alias("resolvido_em"),
        F.min(F.when(F.col("evento") == "descartado", F.col("realizado_em"))).alias("descartado_em"),
        F.countDistinct(F.when(F.col("evento").isin(domain.ACTION_TYPES), F.col("log_id"))).alias("_acts"),
    )
    j = silver_alerts.select(*key).join(per_alert, key, "left")
    status = (
        F.when(F.col("descartado_em").isNotNull(), F.lit("descartado"))
        .when(F.col("resolvido_em").isNotNull(), F.lit("resolvido"))
        .when(F.col("reconhecido_em").isNotNull(), F.lit("reconhecido"))
        .otherwise(F.lit("aberto"))
    )
    minutes = F.round(time.minutes_between(F.col("reconhecido_em"), F.col("disparado_em")), 2).cast("decimal(10,2)")
    return j.select(*key, status.alias("status"), "reconhecido_em", "resolvido_em", "descartado_em",
                    minutes.alias("minutos_ate_reconhecer"),
                    F.coalesce(F.col("_acts"), F.lit(0)).cast("int").alias("n_acoes"))


def vehicle_types(vehicles: DataFrame, created: DataFrame | None = None) -> DataFrame:
    v = vehicles.select("placa_hash", "tipo")
    if created is not None:
        v = v.unionByName(created.select("placa_hash", "tipo").join(v.select("placa_hash"), "placa_hash", "left_anti"))
    return v


def _dims(df: DataFrame, regions: DataFrame, vtypes: DataFrame) -> DataFrame:
    """Adds regiao_uf ('ND') and tipo_veiculo ('nd') of the fact's driver and vehicle."""
    d = df.join(regions, DRIVER, "left").join(vtypes.withColumnRenamed("tipo", "tipo_veiculo"), "placa_hash", "left")
    return d.withColumn("regiao_uf", F.coalesce("regiao_uf", F.lit(domain.NO_REGION))).withColumn(
        "tipo_veiculo", F.coalesce("tipo_veiculo", F.lit(domain.NO_VEHICLE_TYPE)))


def daily_kpis(readings: DataFrame, alerts: DataFrame, timeline: DataFrame, shift_table: DataFrame,
               regions: DataFrame, vtypes: DataFrame) -> DataFrame:
    """Daily KPIs per (local day, company, driver region, vehicle type)."""
    keys = ["dia", "empresa_cnpj_hash", "regiao_uf", "tipo_veiculo"]
    r = _dims(readings, regions, vtypes).select(
        F.lit("r").alias("_f"), time.local_date(F.col("registrado_em")).alias("dia"), "empresa_cnpj_hash",
        "regiao_uf", "tipo_veiculo", DRIVER, "score_fadiga", "estado", "perclos",
        F.lit(None).cast("string").alias("gravidade"), F.lit(None).cast("decimal(10,2)").alias("min_rec"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("int").alias("duracao_minutos"))
    tl = timeline.select(DRIVER, "disparado_em", "tipo", "minutos_ate_reconhecer")
    a = _dims(alerts.join(tl, [DRIVER, "disparado_em", "tipo"], "left"), regions, vtypes).select(
        F.lit("a").alias("_f"), time.local_date(F.col("disparado_em")).alias("dia"), "empresa_cnpj_hash",
        "regiao_uf", "tipo_veiculo", DRIVER, F.lit(None).cast("decimal(5,2)").alias("score_fadiga"),
        F.lit(None).cast("string").alias("estado"), F.lit(None).cast("decimal(6,4)").alias("perclos"),
        "gravidade", F.col("minutos_ate_reconhecer").alias("min_rec"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("int").alias("duracao_minutos"))
    s = _dims(shift_table, regions, vtypes).select(
        F.lit("s").alias("_f"), time.local_date(F.col("iniciado_em")).alias("dia"), "empresa_cnpj_hash",
        "regiao_uf", "tipo_veiculo", DRIVER, F.lit(None).cast("decimal(5,2)").alias("score_fadiga"),
        F.lit(None).cast("string").alias("estado"), F.lit(None).cast("decimal(6,4)").alias("perclos"),
        F.lit(None).cast("string").alias("gravidade"), F.lit(None).cast("decimal(10,2)").alias("min_rec"),
        "status", "duracao_minutos")
    facts = r.unionByName(a).unionByName(s)
    is_r, is_a, is_s = F.col("_f") == "r", F.col("_f") == "a", F.col("_f") == "s"
    # One row per key and driver, then per key: drivers are counted without repeating the facts.
    per_driver = facts.groupBy(*keys, DRIVER).agg(
        _count_if(is_r).alias("leituras"), F.sum("score_fadiga").alias("soma_score"),
        F.max("score_fadiga").alias("max_score"),
        _count_if(is_r & (F.col("estado") == "sonolento")).alias("sonolentos"),
        _count_if(is_r & (F.col("estado") == "fadiga")).alias("fadiga"),
        F.sum("perclos").alias("soma_perclos"), F.count("perclos").alias("n_perclos"),
        _count_if(is_a).alias("alertas"),
        _count_if(is_a & F.col("gravidade").isin(domain.SEVERE)).alias("alertas_graves"),
        F.sum("min_rec").alias("soma_min_reconhecer"), F.count("min_rec").alias("n_reconhecidos"),
        _count_if(is_s).alias("turnos"),
        _count_if(is_s & (F.col("status") == "concluido")).alias("turnos_concluidos"),
        F.sum("duracao_minutos").alias("soma_minutos"))

    def total(name: str, kind: str = "long") -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    known = F.col(DRIVER).isNotNull()
    return per_driver.groupBy(*keys).agg(
        total("leituras"), total("soma_score", "decimal(20,2)"), F.max("max_score").alias("max_score"),
        total("sonolentos"), total("fadiga"), total("soma_perclos", "decimal(20,4)"), total("n_perclos"),
        _count_if(known & (F.col("leituras") > 0)).alias("motoristas"),
        _count_if(known & (F.col("max_score") >= 90)).alias("motoristas_criticos"),
        total("alertas"), total("alertas_graves"), total("soma_min_reconhecer", "decimal(20,2)"),
        total("n_reconhecidos"), total("turnos"), total("turnos_concluidos"), total("soma_minutos"))


def alert_cube(alerts: DataFrame, timeline: DataFrame, centre_log: DataFrame, regions: DataFrame,
               vtypes: DataFrame) -> DataFrame:
    key = [DRIVER, "disparado_em", "tipo"]
    attended = centre_log.filter(F.col("evento").isin(domain.ATTENDING_ACTIONS)).select(
        F.col(DRIVER), F.col("alerta_disparado_em").alias("disparado_em"), F.col("alerta_tipo").alias("tipo")
    ).distinct().withColumn("_att", F.lit(True))
    a = alerts.join(attended, key, "left").join(timeline.select(*key, F.col("status").alias("_st")), key, "left")
    a = _dims(a, regions, vtypes)
    local = time.local_ts(F.col("disparado_em"))
    return a.groupBy(
        "empresa_cnpj_hash", F.to_date(local).alias("dia"), F.hour(local).cast("int").alias("hora"), "regiao_uf",
        domain.macro_region(F.col("regiao_uf")).alias("macro_regiao"), "tipo_veiculo",
        F.col("tipo").alias("tipo_alerta"), "gravidade",
    ).agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.coalesce(F.col("_att"), F.lit(False))).alias("atendidos"),
        _count_if(F.col("_st") == "aberto").alias("abertos"),
    )


def _driving_hour(fact_ts: str) -> Column:
    h = time.whole_hours_between(F.col(fact_ts), F.col("iniciado_em"))
    return F.least(F.greatest(h, F.lit(0)), F.lit(14)).cast("int")


def fatigue_by_driving_hour(readings: DataFrame, alerts: DataFrame, regions: DataFrame, vtypes: DataFrame) -> DataFrame:
    keys = ["empresa_cnpj_hash", "dia", "regiao_uf", "tipo_veiculo", "hora_direcao"]
    r = _dims(readings.filter(F.col("registrado_em") >= F.col("iniciado_em")), regions, vtypes).select(
        F.lit(True).alias("_r"), "empresa_cnpj_hash", time.local_date(F.col("iniciado_em")).alias("dia"),
        "regiao_uf", "tipo_veiculo", _driving_hour("registrado_em").alias("hora_direcao"),
        "score_fadiga", "perclos", "blink_rate", "estado")
    a = _dims(alerts.filter(F.col("disparado_em") >= F.col("iniciado_em")), regions, vtypes).select(
        F.lit(False).alias("_r"), "empresa_cnpj_hash", time.local_date(F.col("iniciado_em")).alias("dia"),
        "regiao_uf", "tipo_veiculo", _driving_hour("disparado_em").alias("hora_direcao"),
        F.lit(None).cast("decimal(5,2)").alias("score_fadiga"), F.lit(None).cast("decimal(6,4)").alias("perclos"),
        F.lit(None).cast("decimal(6,2)").alias("blink_rate"), F.lit(None).cast("string").alias("estado"))
    return r.unionByName(a).groupBy(*keys).agg(
        _count_if(F.col("_r")).alias("leituras"),
        F.coalesce(F.sum("score_fadiga"), F.lit(0)).cast("decimal(20,2)").alias("soma_score"),
        F.coalesce(F.sum("perclos"), F.lit(0)).cast("decimal(20,4)").alias("soma_perclos"),
        F.count("perclos").alias("n_perclos"),
        F.coalesce(F.sum("blink_rate"), F.lit(0)).cast("decimal(20,2)").alias("soma_blink"),
        F.count("blink_rate").alias("n_blink"),
        _count_if(F.col("_r") & (F.col("estado") == "sonolento")).alias("sonolentos"),
        _count_if(~F.col("_r")).alias("alertas"),
    )


def shift_fatigue_curve(readings: DataFrame) -> DataFrame:
    r = readings.filter(F.col("iniciado_em").isNotNull()).withColumn(
        "hora_do_turno", time.whole_hours_between(F.col("registrado_em"), F.col("iniciado_em")))
    g = r.groupBy(DRIVER, "iniciado_em", "hora_do_turno").agg(
        F.count(F.lit(1)).alias("leituras"),
        F.sum("score_fadiga").alias("_ss"), F.count("score_fadiga").alias("_ns"),
        F.max("score_fadiga").alias("score_max"),
        F.sum("perclos").alias("_sp"), F.count("perclos").alias("_np"),
        F.sum("ear").alias("_se"), F.count("ear").alias("_ne"),
        F.sum("mar").alias("_sm"), F.count("mar").alias("_nm"),
        F.sum("head_pitch").alias("_sh"), F.count("head_pitch").alias("_nh"),
        _count_if(F.col("estado") == "sonolento").alias("sonolentos"),
    )
    return g.select(
        DRIVER, "iniciado_em", "hora_do_turno", "leituras",
        F.coalesce(F.col("_ss"), F.lit(0)).cast("decimal(20,2)").alias("soma_score"),
        exact_mean(F.col("_ss"), F.col("_ns"), 2, 7).alias("score_medio"),
        F.col("score_max").cast("decimal(5,2)").alias("score_max"),
        exact_mean(F.col("_sp"), F.col("_np"), 4, 8).alias("perclos_medio"),
        exact_mean(F.col("_se"), F.col("_ne"), 4, 8).alias("ear_medio"),
        exact_mean(F.col("_sm"), F.col("_nm"), 4, 8).alias("mar_medio"),
        exact_mean(F.col("_sh"), F.col("_nh"), 2, 8).alias("pitch_medio"),
        "sonolentos",
    )


def rank_desc_within(df: DataFrame, group: str, score: Column, out: str) -> DataFrame:
    """Competition rank (ties share, gaps follow) of ``score`` descending within ``group``.

    Scores here are 2-decimal values in a bounded range, so the rank is computed from the
    per-(group, score) histogram: rank = 1 + rows of the group with a higher score. The
    window runs over distinct scores, never over all rows of a large group."""
    d = df.withColumn("_score", score)
    hist = d.groupBy(group, "_score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(F.col("_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn(out, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return d.join(hist, [group, "_score"], "left").drop("_score")


def driver_ranking(drivers: DataFrame, regions: DataFrame, readings: DataFrame, alerts: DataFrame,
                   timeline: DataFrame, shift_table: DataFrame, last_vehicle: DataFrame, as_of) -> DataFrame:
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 30 DAYS")
    r = readings.filter(F.col("registrado_em") >= since).groupBy(DRIVER).agg(
        F.count(F.lit(1)).alias("leituras_30d"),
        F.sum("score_fadiga").alias("_ss"), F.count("score_fadiga").alias("_ns"),
        F.max("score_fadiga").alias("score_max"),
        F.sum(F.abs("head_pitch")).alias("_sh"), F.count("head_pitch").alias("_nh"),
        F.sum("perclos").alias("_sp"), F.count("perclos").alias("_np"),
        _count_if(F.col("estado") == "sonolento").alias("sonolentos"),
        F.max("registrado_em").alias("ultima_leitura"),
    )
    key = [DRIVER, "disparado_em", "tipo"]
    a = alerts.select(*key, "gravidade").filter(F.col("disparado_em") >= since).join(
        timeline.select(*key, "status"), key, "left") \
        .groupBy(DRIVER).agg(
            F.count(F.lit(1)).alias("alertas_30d"),
            _count_if(F.col("gravidade").isin(domain.SEVERE)).alias("graves_30d"),
            _count_if(F.col("status") == "aberto").alias("abertos"))
    s = shift_table.filter(F.col("iniciado_em") >= since).groupBy(DRIVER).agg(
        F.count(F.lit(1)).alias("turnos_30d"), F.sum("duracao_minutos").alias("_min"))
    d = drivers.select(DRIVER, "empresa_cnpj_hash").join(regions, DRIVER, "left") \
        .join(r, DRIVER, "left").join(a, DRIVER, "left").join(s, DRIVER, "left") \
        .join(last_vehicle.select(DRIVER, "placa_hash"), DRIVER, "left")
    score = exact_mean(F.col("_ss"), F.col("_ns"), 2, 7)
    out = d.select(
        DRIVER, "empresa_cnpj_hash", F.coalesce("regiao_uf", F.lit("ND")).alias("regiao_uf"),
        domain.macro_region(F.coalesce("regiao_uf", F.lit("ND"))).alias("macro_regiao"),
        F.coalesce("leituras_30d", F.lit(0)).cast("long").alias("leituras_30d"),
        score.alias("score_medio"), F.col("score_max").cast("decimal(5,2)").alias("score_max"),
        exact_mean(F.col("_sh"), F.col("_nh"), 2, 8).alias("pitch_abs_medio"),
        exact_mean(F.col("_sp"), F.col("_np"), 4, 8).alias("perclos_medio"),
        F.coalesce("sonolentos", F.lit(0)).cast("long").alias("sonolentos"), "ultima_leitura",
        F.coalesce("alertas_30d", F.lit(0)).cast("long").alias("alertas_30d"),
        F.coalesce("graves_30d", F.lit(0)).cast("long").alias("graves_30d"),
        F.coalesce("abertos", F.lit(0)).cast("long").alias("abertos"),
        F.coalesce("turnos_30d", F.lit(0)).cast("long").alias("turnos_30d"),
        F.round(F.coalesce(F.col("_min"), F.lit(0)).cast("decimal(20,2)") / F.lit(60), 2).cast("decimal(12,2)").alias("horas_30d"),
        "placa_hash", domain.risk_level(score).alias("nivel_risco"),
    )
    return rank_desc_within(out, "empresa_cnpj_hash", F.coalesce(F.col("score_medio"), F.lit(-1)), "posicao")


def route_performance(readings: DataFrame, alerts: DataFrame, shift_table: DataFrame, took: DataFrame,
                      trips: DataFrame, regions: DataFrame, vtypes: DataFrame) -> DataFrame:
    sk = [DRIVER, "iniciado_em"]
    routed = took.join(trips.select("viagem_id", "rota_id").filter(F.col("rota_id").isNotNull()), "viagem_id", "inner")
    sh = shift_table.select(*sk, "placa_hash").join(routed.select(*sk, "rota_id"), sk, "inner")
    sh = _dims(sh, regions, vtypes).select(*sk, "rota_id", time.local_date(F.col("iniciado_em")).alias("dia"),
                                           "regiao_uf", "tipo_veiculo")
    keys = ["rota_id", "dia", "regiao_uf", "tipo_veiculo"]
    r = readings.select(*sk, "score_fadiga", "estado", F.lit("r").alias("_f"),
                        F.lit(None).cast("string").alias("gravidade"))
    a = alerts.select(*sk, F.lit(None).cast("decimal(5,2)").alias("score_fadiga"), F.lit(None).cast("string").alias("estado"),
                      F.lit("a").alias("_f"), "gravidade")
    s0 = shift_table.select(*sk, F.lit(None).cast("decimal(5,2)").alias("score_fadiga"),
                            F.lit(None).cast("string").alias("estado"), F.lit("s").alias("_f"),
                            F.lit(None).cast("string").alias("gravidade"))
    facts = r.unionByName(a).unionByName(s0).join(sh, sk, "inner")
    return facts.groupBy(*keys).agg(
        F.countDistinct(F.when(F.col("_f") == "s", F.struct(*sk))).alias("turnos"),
        _count_if(F.col("_f") == "r").alias("leituras"),
        F.coalesce(F.sum("score_fadiga"), F.lit(0)).cast("decimal(20,2)").alias("soma_score"),
        _count_if((F.col("_f") == "r") & (F.col("estado") == "sonolento")).alias("sonolentos"),
        _count_if(F.col("_f") == "a").alias("alertas"),
        _count_if((F.col("_f") == "a") & F.col("gravidade").isin(domain.SEVERE)).alias("alertas_graves"),
    )


def period_rollup(kpis: DataFrame) -> DataFrame:
    g = kpis.groupBy(F.trunc("dia", "MM").alias("mes"), "empresa_cnpj_hash").agg(
        F.sum("leituras").alias("leituras"), F.sum("soma_score").alias("_ss"),
        F.sum("alertas").alias("alertas"), F.sum("alertas_graves").alias("alertas_graves"),
        F.sum("soma_min_reconhecer").alias("_sm"), F.sum("n_reconhecidos").alias("_nr"))
    return g.select("mes", "empresa_cnpj_hash", F.col("leituras").cast("long"), F.col("alertas").cast("long"),
                    F.col("alertas_graves").cast("long"),
                    exact_mean(F.col("_ss"), F.col("leituras"), 2, 7).alias("score_medio"),
                    exact_mean(F.col("_sm"), F.col("_nr"), 2, 10).alias("min_reconhecer_medio"))


def risk_map(readings: DataFrame, accident_table: DataFrame) -> DataFrame:
    """Drowsy driving and accident history on a grid of 0.1 degree. Rows without a position are
    left out; a cell has a row if it holds a reading or an accident."""
    cell = ["celula_lat", "celula_lon"]

    def placed(df: DataFrame) -> DataFrame:
        return df.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
            "*", F.floor(F.col("latitude") * 10).cast("int").alias(cell[0]),
            F.floor(F.col("longitude") * 10).cast("int").alias(cell[1]))

    # One row per cell and driver first, so that drivers are counted without a second pass over readings.
    r = placed(readings).groupBy(*cell, DRIVER).agg(
        F.count(F.lit(1)).alias("leituras"), F.count_if(F.col("estado") == "sonolento").alias("sonolentas"),
        F.sum("score_fadiga").alias("_s"), F.count("score_fadiga").alias("_n")).groupBy(*cell).agg(
        F.sum("leituras").alias("leituras"), F.sum("sonolentas").alias("sonolentas"), F.count(DRIVER).alias("motoristas"),
        exact_mean(F.sum("_s"), F.sum("_n"), 2, 7).alias("score_medio"))
    a = placed(accident_table).groupBy(*cell).agg(
        F.count(F.lit(1)).alias("acidentes"), F.count_if("sono").alias("acidentes_sono"), F.sum("qtd_mortos").alias("mortos"))

    def whole(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return r.join(a, cell, "full").select(
        *cell, *map(whole, ["leituras", "sonolentas", "motoristas"]), "score_medio",
        *map(whole, ["acidentes", "acidentes_sono", "mortos"]))


GOLD_KEYS = {
    "daily_kpis": ["dia", "empresa_cnpj_hash", "regiao_uf", "tipo_veiculo"],
    "alert_cube": ["empresa_cnpj_hash", "dia", "hora", "regiao_uf", "macro_regiao", "tipo_veiculo", "tipo_alerta",
                   "gravidade"],
    "fatigue_by_driving_hour": ["empresa_cnpj_hash", "dia", "regiao_uf", "tipo_veiculo", "hora_direcao"],
    "shift_fatigue_curve": [DRIVER, "iniciado_em", "hora_do_turno"],
    "driver_ranking": [DRIVER],
    "route_performance": ["rota_id", "dia", "regiao_uf", "tipo_veiculo"],
    "prf_time_bands": ["faixa", "uf", "mes", "pesado"],
    "prf_causes_by_month": ["mes", "causa", "uf", "pesado"],
    "prf_hotspots": ["uf", "municipio", "mes", "pesado"],
    "prf_road_segments": ["br", "uf", "faixa_km", "mes"],
    "prf_sleep_profile": ["ano", "recorte"],
}


def grain_check(tables: dict[str, DataFrame]) -> DataFrame:
    reports = [keychecks.grain_report(df, GOLD_KEYS[name], name) for name, df in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def refresh(builders: dict, target: str, spark) -> DataFrame:
    """Rebuild each gold table into a new version folder under ``target/<table>/``.

    Each table is computed and written once, and its keys are checked on what was written. Only
    then does the catalog's view ``<table>`` move to the new version, in one step, so readers
    of any session see the old version or the new one, whole. A failing table keeps its previous
    version and does not stop the others; the report lists every table, with the cause of a
    failure in ``erro``, and the caller decides to raise."""
    run = _time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    rows = []
    for name, build in builders.items():
        started = _time.perf_counter()
        n, error = None, None
        try:
            where = f"{target.rstrip('/')}/{name}/v={run}"
            build().write.mode("errorifexists").parquet(where)
            written = spark.read.parquet(where)
            keychecks.assert_grain(written, GOLD_KEYS[name], name)
            n = written.count()
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{where}`")
        except Exception as e:  # a failing table is reported, the others still refresh
            n, error = None, f"{type(e).__name__}: {e}"
        rows.append((name, error is None, n, _time.perf_counter() - started, error))
    return spark.createDataFrame(rows, "tabela string, ok boolean, linhas long, segundos double, erro string")


class RefreshFailed(RuntimeError):
    """Raised after a refresh in which some table failed; ``report`` holds every table's row."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def raise_on_failure(report: DataFrame) -> DataFrame:
    """The report itself when every table refreshed; otherwise raise, naming the failed
    tables and why (one row per table, so collecting the failures is small)."""
    failed = sorted((r["tabela"], r["erro"]) for r in report.filter(~F.col("ok")).collect())
    if failed:
        raise RefreshFailed("gold tables not refreshed: " + "; ".join(f"{t} ({e})" for t, e in failed), report)
    return report
