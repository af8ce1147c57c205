"""Stored silver tables after several runs, and alerts answered over two streams, against the batch tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlens import queries as q
from fleetlens import session
from fleetlens.plans import bronze, loading, repair, silver
from fleetlens.sources import DayStore, Tables
from fleetlens.streaming import escalation, objects


@pytest.fixture(scope="module")
def batches(spark, small):
    return Tables(spark, small).telemetry_batches


@pytest.fixture(scope="module")
def loaded(spark, batches):
    """A store filled by three runs in ingest order."""
    store = DayStore(spark, session.shared_path(spark, "silver"))
    at = F.to_date("ingest_timestamp")
    for run in (at < "2026-06-01", at.between("2026-06-01", "2026-07-01"), at > "2026-07-01"):
        loading.load(store, batches.where(run))
    return store


def rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def held(store):
    return {t: rows(store.read(t), store.read(t).columns) for t in ("leituras", "alertas", "lotes", "quarentena")}


def test_runs_add_up_to_the_batch_tables(spark, small, loaded):
    assert rows(loaded.read("leituras"), silver.READING_COLUMNS) == rows(q.silver_readings(spark, small), silver.READING_COLUMNS)
    assert rows(loaded.read("alertas"), silver.ALERT_COLUMNS) == rows(q.silver_alerts(spark, small), silver.ALERT_COLUMNS)
    report = loading.report(loaded).agg(*[F.sum(c) for c in ("lotes", "lotes_erro", "leituras_novas", "alertas_novos")]).first()
    ledger = q.batch_ledger(spark, small)
    assert tuple(report) == (ledger.count(), ledger.where("status = 'erro'").count(), q.silver_readings(spark, small).count(),
                             q.silver_alerts(spark, small).count())


def test_failed_batches_keep_their_payload(spark, small, loaded):
    kept = {r.bronze_key: r.payload for r in loaded.read("quarentena").collect()}
    assert kept.keys() == {r.bronze_key for r in q.batch_quarantine(spark, small).collect()} and kept
    assert all('"leituras":' in p and '"motorista_hash":' in p for p in kept.values())


def test_a_second_run_changes_nothing_and_leaves_files_alone(loaded, batches):
    before = held(loaded)
    files = {t: sorted(loaded.read(t).inputFiles()) for t in ("leituras", "alertas")}
    loading.load(loaded, batches.where(F.to_date("ingest_timestamp").between("2026-06-10", "2026-06-12")))
    assert held(loaded) == before
    assert files == {t: sorted(loaded.read(t).inputFiles()) for t in files}


def test_days_are_redone_from_all_batches(spark, small, batches):
    store = DayStore(spark, session.shared_path(spark, "silver"))
    loading.load(store, batches.where(F.col("ingest_timestamp") < "2026-07-15"))
    before = store.read("leituras")
    first, last = dt.date(2026, 7, 12), dt.date(2026, 7, 16)
    loading.redo_days(store, batches, first, last)
    inside = F.col("dia").between(first, last)
    after, whole = store.read("leituras"), silver.READING_COLUMNS
    assert rows(after.where(~inside), whole) == rows(before.where(~inside), whole)
    every = q.silver_readings(spark, small).withColumn("dia", F.to_date(F.from_utc_timestamp("registrado_em", session.LOCAL_TZ)))
    assert rows(after.where(inside), whole) == rows(every.where(inside), whole)
    others = [day for day in store.days("leituras") if not first <= day <= last]
    assert set(store.read("leituras", others).inputFiles()) <= set(before.inputFiles())


def test_readers_see_all_tables_of_a_version_or_none(spark):
    store = DayStore(spark, session.shared_path(spark, "store"))
    day, other = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    table = spark.createDataFrame([(1, day), (2, other)], "n int, dia date")
    store.change(add={"a": table, "b": table})
    seen = store.read("a")
    with pytest.raises(Exception, match="missing"):  # the second table can't be written, so the first one stays too
        store.change(replace={"a": ([day], None), "b": ([day], table.select("dia", F.col("missing")))})
    assert store.days("a") == store.days("b") == [day, other]
    store.change(replace={"a": ([day], None), "b": ([day, other], None)})
    assert store.days("a") == [other] and store.read("b") is None
    assert seen.count() == 2  # a reader that began before goes on with what it saw


def test_replay_reads_its_range_and_adds_what_is_missing(spark, small, loaded, batches):
    path = session.shared_path(spark, "bronze")
    bronze.write_bronze(batches.unionByName(batches), path)
    stored = spark.read.parquet(path)
    assert stored.count() == q.ingest_validate_batches(spark, small).where("valido").count()
    some = stored.where(F.col("dt").between("2026-06-10", "2026-06-20"))
    assert "PartitionFilters: [isnotnull(dt" in some._jdf.queryExecution().toString() and some.count() > 0
    before = held(loaded)
    loading.replay(loaded, some)
    assert held(loaded) == before
    day = loaded.read("leituras").where("dia BETWEEN '2026-06-11' AND '2026-06-19'").first().dia
    loaded.change(replace={"leituras": ([day], None)})
    loading.replay(loaded, stored)
    assert held(loaded) == before


def test_a_local_period_leaves_all_tables_at_once(spark):
    at = dt.datetime(2026, 6, 2, 2, 59)  # still the first of June in Sao Paulo
    later = at + dt.timedelta(minutes=1)
    store = DayStore(spark, session.shared_path(spark, "fleet"))
    times = repair.TIMES | {repair.CENTRE_LOG: "realizado_em"}
    repair.store_tables(store, {name: spark.createDataFrame([(1, at), (1, at), (2, later)], f"n int, {column} timestamp")
                                for name, column in times.items() if name != "viagens"})
    gone = repair.delete_period(store, dt.date(2026, 5, 1), dt.date(2026, 6, 1))
    assert {r.tabela: r.removidos for r in gone.collect()} == {name: 0 if name == "viagens" else 2 for name in times}
    assert all([r.n for r in store.read(name).collect()] == [2] for name in times if name != "viagens")


ODD_TEXTS = ["{}", ' {"a":1}\n', "{}{}", "{},{}", "{}][{}", '{},"b":{}', "[1]", "null", '"x"', '{"a":1', "{'a':1}", '{"a":NaN}', '{"a":01}', "{a:1}",
             '{"a":[1,{"b":2}]}', "", "{} x", '{"a":1,}', '{"a":1} //c', '{"a":"}{"}', '{"a":1,"a":2}', '{"a":tru}', '{"a":.5}', '{"last":"1"}', None]


def _one_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=lambda name: 1 / 0), dict)
    except (TypeError, ValueError, ZeroDivisionError):
        return False


def test_only_single_json_objects_are_readable(spark):
    found = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string").select("t", objects.is_one_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in found} == {t: _one_object(t) for t in ODD_TEXTS}


def test_texts_are_checked_once(spark):
    """Two readings check a text and a third one makes its values, however often the verdict is used."""
    raw = spark.createDataFrame([("k", dt.datetime(2026, 1, 1), "{}")], "bronze_key string, ingest_timestamp timestamp, texto string")
    assert objects.judged_objects(raw)._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 3


def test_objects_in_any_order_and_broken_ones_with_their_text(spark, batches):
    """Texts broken on purpose are set aside once, however often they come."""
    whole = F.to_json(F.struct(F.struct("device_id", "motorista_hash", "leituras", "alertas").alias("payload")))
    broken = F.col("ingest_id").endswith("0")
    raw = batches.select("bronze_key", "ingest_timestamp", F.when(broken, F.concat(whole, F.lit("}"))).otherwise(whole).alias("texto"), broken.alias("broken"))
    store, cut = DayStore(spark, session.shared_path(spark, "objects")), F.col("ingest_timestamp") < "2026-07-01"
    for part in (raw.where(~cut), raw, raw.where(cut)):
        loading.take_in(store, objects.judged_objects(part), F.col("texto"))
    good = bronze.with_status(batches.where(~broken))
    assert rows(store.read("leituras"), silver.READING_COLUMNS) == rows(silver.readings(good), silver.READING_COLUMNS)
    assert rows(store.read("alertas"), silver.ALERT_COLUMNS) == rows(silver.alerts(good), silver.ALERT_COLUMNS)
    aside = store.read("quarentena")
    assert rows(aside.where("situacao = 'ilegivel'"), ["bronze_key", "payload"]) == rows(
        raw.where("broken").select("bronze_key", F.col("texto").alias("payload")).distinct(), ["bronze_key", "payload"])
    assert aside.where("motivo IS NULL OR payload IS NULL").count() == 0
    assert loading.objects(store).agg(F.sum("leituras")).first()[0] == store.read("leituras").count()


def test_unanswered_alerts_do_not_depend_on_arrival(spark, small, batches):
    log = Tables(spark, small).centre_log
    keys = escalation.KEY
    alerts = q.silver_alerts(spark, small).where("gravidade IN ('alta', 'critica')")
    answers = log.select("motorista_hash", F.col("alerta_disparado_em").alias("disparado_em"), F.col("alerta_tipo").alias("tipo"), "realizado_em")
    expected = alerts.join(answers, keys, "left").groupBy(*keys, "gravidade").agg(F.min("realizado_em").alias("respondido_em")).where(
        "respondido_em IS NULL OR respondido_em > disparado_em + INTERVAL 10 MINUTES")
    columns = [*keys, "gravidade", "respondido_em"]
    half = F.crc32(F.col("bronze_key").cast("binary")) % 2 == 0
    nothing = (batches.limit(0), log.limit(0))
    orders = [[(nothing[0], log), (batches, nothing[1])], [(batches.where(half), nothing[1]), (batches, log.where("log_id % 2 = 0")), (batches, log)]]
    for order in orders:
        store = DayStore(spark, session.shared_path(spark, "answers"))
        for some_batches, some_log in order:
            escalation.merge(store, escalation.evidence(some_batches, some_log))
        assert rows(escalation.unanswered(store), columns) == rows(expected, columns)
    assert expected.count() > 0
