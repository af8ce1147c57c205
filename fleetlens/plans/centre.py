"""What the operations centre did: its workload hour by hour, what its verdicts teach, and what watching drivers changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import time
from ..operators.ranges import point_in_range_join
from .gold import exact_mean

DRIVER = "motorista_hash"
ALERT = [DRIVER, "disparado_em", "tipo"]
HOUR_US = 3_600_000_000


def _alerts_in_hand(timeline: DataFrame) -> DataFrame:
    """(hora, pico): the most alerts in hand at any instant of each hour, from the first to the last one.

    Hours are looked at apart: what was in hand when one began, plus the highest sum of what came and went within it.
    Only one row per hour is summed up over time."""
    taken, done = F.unix_micros("reconhecido_em"), F.unix_micros(F.least("resolvido_em", "descartado_em"))
    moves = timeline.where(taken < done).select(F.explode(F.array(
        F.struct(taken.alias("t"), F.lit(1).alias("n")), F.struct(done.alias("t"), F.lit(-1).alias("n")))).alias("m")).select(
        "m.*", F.expr(f"m.t DIV {HOUR_US}").alias("h"))
    at_start = F.col("t") == F.col("h") * HOUR_US  # counts from the first instant on
    so_far = F.sum(F.when(at_start, 0).otherwise(F.col("n"))).over(Window.partitionBy("h").orderBy("t", "n").rowsBetween(Window.unboundedPreceding, 0))
    hours = moves.withColumn("so_far", so_far).groupBy("h").agg(
        F.sum(F.when(at_start, F.col("n")).otherwise(0)).alias("start"), F.sum("n").alias("all"), F.greatest(F.lit(0), F.max("so_far")).alias("more"))
    span = hours.agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("h"))
    before = F.coalesce(F.sum("all").over(Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return span.join(hours, "h", "left").select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hora"), (before + F.coalesce("start", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("pico"))


def workload(timeline: DataFrame, centre_log: DataFrame) -> DataFrame:
    """Each UTC hour's alerts fired and acknowledged, median wait in minutes, operators at work and most alerts in hand."""
    hour = lambda at: F.date_trunc("HOUR", at).alias("hora")
    wait = F.median(F.unix_micros("reconhecido_em") - F.unix_micros("disparado_em")).cast("decimal(38,6)") / 60_000_000
    fired = timeline.groupBy(hour("disparado_em")).agg(F.count("*").alias("disparados"))
    known = timeline.where("reconhecido_em IS NOT NULL").groupBy(hour("reconhecido_em")).agg(
        F.count("*").alias("reconhecidos"), F.round(wait, 2).cast("decimal(12,2)").alias("espera_mediana_min"))
    people = centre_log.groupBy(hour("realizado_em")).agg(F.count_distinct("realizado_por").alias("operadores"))
    counts = ["disparados", "reconhecidos", "operadores", "pico"]
    joined = fired.join(known, "hora", "full").join(people, "hora", "full").join(_alerts_in_hand(timeline), "hora", "full").fillna(0, counts)
    return joined.where(F.greatest(*counts) > 0).select(
        "hora", "disparados", "reconhecidos", "espera_mediana_min", "operadores", F.col("pico").alias("pico_em_maos"))


def feedback_examples(alerts: DataFrame, timeline: DataFrame, centre_log: DataFrame, readings: DataFrame, minutes: int = 10) -> DataFrame:
    """The centre's verdict on each alert that it closed, with what the camera measured in the ``minutes`` up to the alert.

    Nothing from after the alert counts, so a model can't learn from its outcome. All alerts of a driver are in
    the same part (treino or teste), which a hash of the driver decides."""
    judged = alerts.select(*ALERT).join(timeline.where("status IN ('resolvido', 'descartado')").select(*ALERT, "status"), ALERT)
    reason = centre_log.where("evento = 'descartado'").groupBy(
        DRIVER, F.col("alerta_disparado_em").alias("disparado_em"), F.col("alerta_tipo").alias("tipo")).agg(
        F.min(F.struct("realizado_em", "log_id", "observacao"))["observacao"].alias("motivo"))
    start = F.timestamp_micros(F.unix_micros("disparado_em") - minutes * 60_000_000 + 1)
    near = point_in_range_join(readings.select(DRIVER, "registrado_em", "score_fadiga", "perclos", "ear"), judged.select(*ALERT), [DRIVER],
                               "registrado_em", start, F.col("disparado_em"), width_us=HOUR_US)
    measured = near.groupBy(*ALERT).agg(
        F.count("*").alias("leituras"), exact_mean(F.sum("score_fadiga"), F.count("score_fadiga"), 2, 7).alias("score_medio"),
        F.max("score_fadiga").alias("score_max"), exact_mean(F.sum("perclos"), F.count("perclos"), 4, 8).alias("perclos_medio"), F.min("ear").alias("ear_min"))
    true = F.col("status") == "resolvido"
    return judged.join(reason, ALERT, "left").join(measured, ALERT, "left").select(
        *ALERT, true.alias("verdadeiro"), F.when(~true, F.col("motivo")).alias("motivo"), F.coalesce("leituras", F.lit(0)).alias("leituras"),
        "score_medio", "score_max", "perclos_medio", "ear_min",
        F.when(F.pmod(F.xxhash64(DRIVER), F.lit(5)) == 0, "teste").otherwise("treino").alias("conjunto"))


def programme_effect(readings: DataFrame, starts: DataFrame, days: int = 14) -> DataFrame:
    """How the share of drowsy readings changed at each company within ``days`` of its start in the programme, less the
    change over the same dates at companies that start ``days`` later or not at all.

    ``readings`` have empresa_cnpj_hash, registrado_em and estado; ``starts`` has empresa_cnpj_hash and entrada, null if the
    company doesn't take part. A share of no readings is null, and so is an effect that lacks one."""
    daily = readings.groupBy("empresa_cnpj_hash", time.local_date(F.col("registrado_em")).alias("dia")).agg(
        F.count("*").alias("n"), F.count_if(F.col("estado") == "sonolento").alias("k")).join(starts, "empresa_cnpj_hash")
    entries = starts.where("entrada IS NOT NULL").select("entrada").distinct()
    dates = entries.select(F.col("entrada").alias("de"), F.explode(F.sequence(F.date_sub("entrada", days), F.date_add("entrada", days - 1))).alias("dia"))
    after = F.col("dia") >= F.col("de")

    def shares(rows: DataFrame, key: str, names: tuple[str, str]) -> DataFrame:
        share = lambda inside: F.try_divide(F.sum(F.when(inside, F.col("k"))).cast("double"), F.sum(F.when(inside, F.col("n"))))
        return rows.groupBy(key).agg(share(~after).alias(names[0]), share(after).alias(names[1]))

    near = dates.join(daily, "dia")
    own = shares(near.where("entrada = de"), "empresa_cnpj_hash", ("antes", "depois"))
    others = shares(near.where(F.col("entrada").isNull() | (F.col("entrada") >= F.date_add("de", days))), "de", ("controle_antes", "controle_depois"))
    return starts.where("entrada IS NOT NULL").join(own, "empresa_cnpj_hash", "left").join(
        others.withColumnRenamed("de", "entrada"), "entrada", "left").select(
        "empresa_cnpj_hash", "entrada", "antes", "depois", "controle_antes", "controle_depois",
        ((F.col("depois") - F.col("antes")) - (F.col("controle_depois") - F.col("controle_antes"))).alias("efeito"))
