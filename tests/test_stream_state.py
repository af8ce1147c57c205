"""State of the streaming jobs over small micro-batches made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fleetlens.streaming import telemetry

START = dt.datetime(2031, 3, 4, 6)
SCHEMA = ("motorista_hash string, registrado_em timestamp, device_id string, estado string, score_fadiga double, "
          "duracao_olhos_fechados_ms int, head_pitch double")


def run(spark, job, mode, arrivals):
    """Rows that ``job`` gives when each list of (minute, state) arrives after the one before it."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def keep(batch, epoch):
        batch.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(f"{base}/out")

    for rows in arrivals:
        spark.createDataFrame([("d", START + dt.timedelta(minutes=m), "cam", state, 75.0, None, None) for m, state in rows],
                              SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = job(spark.readStream.schema(SCHEMA).parquet(f"{base}/in"))
        stream.writeStream.foreachBatch(keep).outputMode(mode).option("checkpointLocation", f"{base}/state").trigger(
            availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{base}/out")


def test_any_later_reading_makes_a_drowsy_one_late(spark):
    out = run(spark, telemetry.cooldown_alerts, "append", [
        [(0, "sonolento"), (5, "sonolento"), (60, "alerta")], [(30, "sonolento"), (61, "sonolento"), (61, "sonolento")]])
    assert sorted((r.disparado_em - START).seconds // 60 for r in out.collect()) == [0, 61]


def test_sessions_grow_over_micro_batches_and_count_copies_once(spark):
    out = run(spark, telemetry.session_updates, "update", [
        [(0, "alerta"), (10, "alerta")], [(10, "alerta"), (55, "alerta"), (101, "alerta")]])
    found = sorted(((r.inicio - START).seconds // 60, (r.fim - START).seconds // 60, r.n_leituras)
                   for r in telemetry.final_sessions(out).collect())
    assert found == [(0, 55, 3), (101, 101, 1)]
