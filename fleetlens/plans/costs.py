"""Inflation, cost parameters and accident-exposure models.

Exposure per reading follows the fatigue-risk model of the monitoring programme: the
sleep-accident rate grows with the cube of the score above 75, near misses with the
square above 80, plus a small base rate, each scaled to the minutes one reading covers.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.scan import running_sum

DRIVER = "motorista_hash"

# Default return-on-investment parameters: (key, value, unit). Costs are the 2014 average
# cost of a federal-highway accident by severity; the inflation factor brings them to
# current prices; proportions and deaths per accident apply while no accident file is loaded.
ROI_DEFAULTS = [
    ("acidentes_ano_frota", None, "acidentes/ano"),
    ("horas_parada_por_acidente", None, "horas"),
    ("eficacia_alerta", "0.50", "fração"),
    ("fracao_sono_conservador", "0.028", "fração"),
    ("fracao_sono_realista", "0.06", "fração"),
    ("custo_acidente_fatal", "646762.94", "R$"),
    ("custo_acidente_feridos", "90182.71", "R$"),
    ("custo_acidente_sem_vitimas", "23062.97", "R$"),
    ("fator_ipca", "1.8956", "fator"),
    ("proporcao_fatal_padrao", "0.0399", "fração"),
    ("proporcao_feridos_padrao", "0.3692", "fração"),
    ("mortos_por_acidente_padrao", "0.0627", "mortos/acidente"),
]

# Month from which the 2014 costs are brought to current prices.
COST_BASE_MONTH = dt.date(2015, 1, 1)


def monthly_series(ipca: DataFrame) -> DataFrame:
    """(mes, valor) of the monthly inflation text series (dd/mm/yyyy, percent with dot).

    Rows whose month or value cannot be read are left out, and a month listed more than
    once counts once (with its largest value), so ``meses`` counts months, not rows."""
    s = ipca.select(F.trunc(F.try_to_timestamp(F.trim("data"), F.lit("dd/MM/yyyy")).cast("date"), "MM").alias("mes"),
                    F.trim("valor").try_cast("double").alias("valor"))
    return s.filter(F.col("mes").isNotNull() & F.col("valor").isNotNull()).groupBy("mes").agg(
        F.max("valor").alias("valor"))


def inflation_factor(ipca: DataFrame, inicio=None, fim=None) -> DataFrame:
    """Cumulative factor Π(1 + valor/100) over the months in [inicio, fim] (6 decimals)."""
    s = monthly_series(ipca)
    if inicio is not None:
        s = s.filter(F.col("mes") >= F.trunc(F.lit(inicio).cast("date"), "MM"))
    if fim is not None:
        s = s.filter(F.col("mes") <= F.trunc(F.lit(fim).cast("date"), "MM"))
    agg = s.agg(F.min("mes").alias("_lo"), F.max("mes").alias("_hi"), F.count(F.lit(1)).alias("meses"),
                F.product(F.lit(1.0) + F.col("valor") / 100).alias("_f"))
    lo = F.trunc(F.lit(inicio).cast("date"), "MM") if inicio is not None else F.col("_lo")
    hi = F.trunc(F.lit(fim).cast("date"), "MM") if fim is not None else F.col("_hi")
    factor = F.when(F.col("meses") > 0, F.round(F.col("_f").cast("decimal(30,12)"), 6)).cast("decimal(12,6)")
    return agg.select(lo.alias("inicio"), hi.alias("fim"), F.col("meses").cast("int"), factor.alias("fator"))


def inflation_guard(factor: DataFrame, low: float = 1, high: float = 10) -> DataFrame:
    """Accept a factor only inside [low, high]; the stored parameter is rounded to 4 places."""
    ok = F.coalesce((F.col("fator") >= low) & (F.col("fator") <= high), F.lit(False))
    return factor.select("fator", ok.alias("aceito"),
                         F.when(ok, F.round("fator", 4)).cast("decimal(10,4)").alias("valor_parametro"))


class InflationRejected(ValueError):
    pass


def assert_accepted(guarded: DataFrame) -> None:
    row = guarded.first()
    if row is None or not row["aceito"]:
        raise InflationRejected(f"inflation factor rejected: {None if row is None else row['fator']}")


def route_exposure(routes: DataFrame, segments: DataFrame) -> DataFrame:
    """Accident history of the (road, state) pairs each route crosses."""
    pairs = routes.select("rota_id", F.explode(F.array_distinct("brs")).alias("br"), "ufs").select(
        "rota_id", "br", F.explode(F.array_distinct("ufs")).alias("uf"))
    seg = segments.groupBy("br", "uf").agg(
        F.sum("acidentes").alias("acidentes"), F.sum("mortos").alias("mortos"), F.sum("sono").alias("sono"),
        F.sum("pesados_sono").alias("pesados_sono"))
    hit = pairs.join(seg, ["br", "uf"], "inner").groupBy("rota_id").agg(
        *[F.sum(c).alias(c) for c in ["acidentes", "mortos", "sono", "pesados_sono"]])
    return routes.select("rota_id").join(hit, "rota_id", "left").select(
        "rota_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                     ["acidentes", "mortos", "sono", "pesados_sono"]])


def phase_bounds(readings: DataFrame):
    """(first, quarter, half) instants of the reading span; one tiny aggregation."""
    row = readings.agg(F.min("registrado_em").alias("lo"), F.max("registrado_em").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return None
    span = hi - lo
    return lo, hi, lo + span / 4, lo + span / 2


def phase_of(ts: Column, bounds) -> Column:
    """piloto (oldest quarter), centro, programa (newest half); a boundary belongs to the
    later phase."""
    _, _, quarter, half = bounds
    return (F.when(ts < F.lit(quarter), F.lit("piloto")).when(ts < F.lit(half), F.lit("centro"))
            .otherwise(F.lit("programa")))


def phase_comparison(readings: DataFrame, alerts: DataFrame, bounds) -> DataFrame:
    r = readings.select(phase_of(F.col("registrado_em"), bounds).alias("fase"), "score_fadiga", "estado",
                        F.lit(True).alias("_r"), F.lit(None).cast("string").alias("gravidade"))
    a = alerts.select(phase_of(F.col("disparado_em"), bounds).alias("fase"),
                      F.lit(None).cast("decimal(5,2)").alias("score_fadiga"), F.lit(None).cast("string").alias("estado"),
                      F.lit(False).alias("_r"), "gravidade")
    g = r.unionByName(a).groupBy("fase").agg(
        F.sum(F.col("_r").cast("long")).alias("leituras"), F.sum("score_fadiga").alias("_s"),
        F.count("score_fadiga").alias("_n"),
        F.sum((F.col("estado") == "sonolento").cast("long")).alias("sonolentos"),
        F.sum((~F.col("_r")).cast("long")).alias("alertas"),
        F.sum(F.col("gravidade").isin("alta", "critica").cast("long")).alias("alertas_graves"))
    from .gold import exact_mean
    return g.select("fase", F.col("leituras").cast("long"), exact_mean(F.col("_s"), F.col("_n"), 2, 7).alias("score_medio"),
                    F.coalesce("sonolentos", F.lit(0)).cast("long").alias("sonolentos"),
                    F.col("alertas").cast("long"), F.coalesce("alertas_graves", F.lit(0)).cast("long").alias("alertas_graves"))


def exposure_terms(score: Column, step_min: float) -> tuple[Column, Column, Column]:
    s = score.cast("double")
    scale = F.lit(step_min / 10.0)
    sleep = F.lit(0.02) * F.pow(F.greatest(F.lit(0.0), (s - 75) / 25), 3) * scale
    other = F.lit(0.000018) * scale
    near = F.lit(0.05) * F.pow(F.greatest(F.lit(0.0), (s - 80) / 20), 2) * scale
    return sleep, other, near


def risk_exposure(readings: DataFrame, bounds, step_min: float = 5) -> DataFrame:
    sleep, other, near = exposure_terms(F.col("score_fadiga"), step_min)
    r = readings.filter(F.col("score_fadiga").isNotNull())
    return r.groupBy(DRIVER, phase_of(F.col("registrado_em"), bounds).alias("fase")).agg(
        F.sum(sleep).alias("sono"), F.sum(other).alias("outro"), F.sum(near).alias("quase"))


def cumulative_crossings(readings: DataFrame, step_min: float = 5, start: float = 0.5) -> DataFrame:
    """Readings where a driver's running exposure (from ``start``) passes whole numbers."""
    sleep, other, _ = exposure_terms(F.col("score_fadiga"), step_min)
    r = readings.filter(F.col("score_fadiga").isNotNull()).withColumn("_x", sleep + other)
    r = running_sum(r, [DRIVER], F.to_date("registrado_em"), ["registrado_em", "device_id"], F.col("_x"), "_run")
    now = F.floor(F.lit(start) + F.col("_run"))
    before = F.floor(F.lit(start) + F.col("_run") - F.col("_x"))
    return r.filter(now > before).select(DRIVER, "registrado_em", "device_id", (now - before).cast("int").alias("eventos"))


def annualised_rate(readings_with_company: DataFrame, bounds, step_min: float = 5) -> DataFrame:
    """Yearly accident rate and sleep share per company from pilot-phase exposure."""
    lo, hi, _, _ = bounds
    days = math.ceil((hi - lo).total_seconds() / 86400)
    pilot_days = max(1, days - math.ceil(days * 0.75))
    sleep, other, _ = exposure_terms(F.col("score_fadiga"), step_min)
    p = readings_with_company.filter(F.col("score_fadiga").isNotNull()).filter(
        phase_of(F.col("registrado_em"), bounds) == "piloto")
    g = p.groupBy("empresa_cnpj_hash").agg(F.sum(sleep).alias("_s"), F.sum(other).alias("_o"))
    total = F.col("_s") + F.col("_o")
    return g.select(
        "empresa_cnpj_hash",
        F.greatest(F.lit(1.0), F.round(total / pilot_days * 365, 1)).alias("taxa"),
        F.when(total == 0, F.lit(None)).otherwise(
            F.round(F.least(F.lit(0.9), F.greatest(F.lit(0.06), F.col("_s") / total)), 3)).alias("fracao_sono"))


def resolve_roi(companies: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every company's value of each return-on-investment parameter and where it comes from: the company's own latest
    row of ``parameters`` (empresa), else the latest row for all companies (padrao), else the built-in value
    (referencia), which may be null. Rows without a value are passed over."""
    latest = parameters.where("valor IS NOT NULL").groupBy("empresa_cnpj_hash", "chave").agg(
        F.max(F.struct("atualizado_em", "parametro_id", "valor"))["valor"].alias("valor"))
    own = latest.where("empresa_cnpj_hash IS NOT NULL").withColumnRenamed("valor", "_own")
    shared = latest.where("empresa_cnpj_hash IS NULL").select("chave", F.col("valor").alias("_shared"))
    builtin = F.explode(F.array(*[F.struct(F.lit(key).alias("chave"), F.lit(value).cast("double").alias("_builtin")) for key, value, _ in ROI_DEFAULTS]))
    wanted = companies.select(F.col("cnpj_hash").alias("empresa_cnpj_hash")).distinct().select("empresa_cnpj_hash", builtin.alias("p")).select(
        "empresa_cnpj_hash", "p.*")
    return wanted.join(shared, "chave", "left").join(own, ["empresa_cnpj_hash", "chave"], "left").select(
        "empresa_cnpj_hash", "chave", F.coalesce("_own", "_shared", "_builtin").alias("valor"),
        F.when(F.col("_own").isNotNull(), "empresa").when(F.col("_shared").isNotNull(), "padrao").otherwise("referencia").alias("origem"))


def accident_cost(profile: DataFrame, factor: float | None, years: int | None = None) -> DataFrame:
    """Current cost per severity (2014 cost × inflation factor) weighted by the severity mix
    of all loaded accident years, or of the last ``years``; default mix while no accident
    file is loaded. Without a factor, current costs are null."""
    defaults = {k: v for k, v, _ in ROI_DEFAULTS}
    mix = profile.filter(F.col("recorte") == "todos")
    if years is not None:
        mix = mix.join(mix.select("ano").distinct().orderBy(F.col("ano").desc()).limit(years), "ano", "left_semi")
    m = mix.agg(
        F.sum("acidentes").alias("n"), F.sum("com_fatais").alias("f"), F.sum("com_feridos").alias("i"),
        F.sum("sem_vitimas").alias("s"))
    fat = F.coalesce(F.col("f") / F.nullif(F.col("n"), F.lit(0)), F.lit(float(defaults["proporcao_fatal_padrao"])))
    inj = F.coalesce(F.col("i") / F.nullif(F.col("n"), F.lit(0)), F.lit(float(defaults["proporcao_feridos_padrao"])))
    rows = m.select(fat.alias("p_fatal"), inj.alias("p_feridos"), F.lit(factor).cast("double").alias("fator"))
    sev = F.array(
        F.struct(F.lit("com_fatais").alias("gravidade"), F.lit(float(defaults["custo_acidente_fatal"])).alias("base"),
                 F.col("p_fatal").alias("proporcao")),
        F.struct(F.lit("com_feridos").alias("gravidade"), F.lit(float(defaults["custo_acidente_feridos"])).alias("base"),
                 F.col("p_feridos").alias("proporcao")),
        F.struct(F.lit("sem_vitimas").alias("gravidade"), F.lit(float(defaults["custo_acidente_sem_vitimas"])).alias("base"),
                 (F.lit(1.0) - F.col("p_fatal") - F.col("p_feridos")).alias("proporcao")),
    )
    e = rows.select("fator", F.explode(sev).alias("x"))
    return e.select(
        "x.gravidade", F.round("x.base", 2).alias("custo_base"), "fator",
        F.round(F.col("x.base") * F.col("fator"), 2).alias("custo_atualizado"),
        F.round("x.proporcao", 4).alias("proporcao"),
        F.round(F.col("x.base") * F.col("fator") * F.col("x.proporcao"), 2).alias("custo_ponderado"))


# Cumulative factor over every readable month of the series, in plain SQL over the raw table.
INFLATION_FACTOR_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', try_strptime(trim(data), '%d/%m/%Y')) AS DATE) AS mes,
         MAX(TRY_CAST(trim(valor) AS DOUBLE)) AS valor
  FROM ipca_monthly GROUP BY 1
)
SELECT MIN(mes) AS inicio, MAX(mes) AS fim, CAST(COUNT(*) AS INTEGER) AS meses,
       CAST(ROUND(PRODUCT(1 + valor / 100), 6) AS DECIMAL(12,6)) AS fator
FROM m WHERE mes IS NOT NULL AND valor IS NOT NULL
"""


ROI_SCENARIOS = ["conservador", "realista"]


def company_roi(companies: DataFrame, parameters: DataFrame, accident_base: DataFrame) -> DataFrame:
    """What each company saves in a year through accidents that monitoring avoids, by scenario.

    A parameter is the company's latest value, else the latest default. Severity shares come from
    accidents of heavy vehicles with a sleep cause, or from default shares while there are none. A
    result that lacks a parameter is null."""
    names = [key for key, _, _ in ROI_DEFAULTS]
    given = resolve_roi(companies, parameters).where("origem <> 'referencia'")
    p = companies.select(F.col("cnpj_hash").alias("empresa_cnpj_hash")).distinct().join(
        given.groupBy("empresa_cnpj_hash").pivot("chave", names).agg(F.first("valor")), "empresa_cnpj_hash", "left").withColumnRenamed(
        "empresa_cnpj_hash", "cnpj_hash")
    seen = accident_base.where("sono AND pesado").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("gravidade") == "com_fatais").alias("fatal"),
        F.count_if(F.col("gravidade") == "com_feridos").alias("injured"), F.sum("qtd_mortos").alias("deaths")).first()
    if seen.n:
        fatal, injured, deaths = (F.lit(x / seen.n) for x in (seen.fatal, seen.injured, seen.deaths or 0))
    else:
        fatal, injured, deaths = map(F.col, names[-3:])
    cost = F.col("fator_ipca") * (fatal * F.col("custo_acidente_fatal") + injured * F.col("custo_acidente_feridos")
                                  + (1 - fatal - injured) * F.col("custo_acidente_sem_vitimas"))
    share = F.explode(F.array(*[F.struct(F.lit(s).alias("cenario"), F.col(f"fracao_sono_{s}").alias("share"))
                                for s in ROI_SCENARIOS])).alias("s")
    avoided = F.col("acidentes_ano_frota") * F.col("s.share") * F.col("eficacia_alerta")
    return p.select("*", share).select(
        "cnpj_hash", "s.cenario", avoided.alias("acidentes_evitados"), cost.alias("custo_medio"),
        (avoided * cost).alias("economia_anual"), (avoided * F.col("horas_parada_por_acidente")).alias("horas_evitadas"),
        (avoided * deaths).alias("mortes_evitadas"))
