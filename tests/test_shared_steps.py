"""Steps that all jobs over a folder share: what they shuffle and store. All batches are made up for the test."""

import datetime as dt
import re

from fleetlens import session
from fleetlens.plans import bronze, gold, live, loading, registry, shifts, silver
from fleetlens.plans.fleet import Fleet
from fleetlens.sources import DayStore

from builders import BASE, LINK_SCHEMA, batch, frame, reading, series

HOUR = dt.timedelta(hours=1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fleet(spark, folder, rows) -> Fleet:
    """A pipeline over made-up batches, with a link of the camera cab-77 that starts mid-shift and empty registries."""
    tables = {"camera_links": spark.createDataFrame([(1, "cab-77", "p" * 40, BASE + HOUR / 4, BASE + 9 * HOUR)], LINK_SCHEMA),
              "fleet_vehicles": spark.createDataFrame([], "placa_hash string, empresa_cnpj_hash string, tipo string"),
              "camera_registry": spark.createDataFrame([], "device_id string, empresa_cnpj_hash string, status string, cadastrado_em timestamp")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return Fleet(spark, str(folder), BASE + 9 * HOUR, batches=frame(spark, rows))


def two_batches():
    return [batch("a", BASE, series(BASE, 10)), batch("b", BASE + HOUR / 2, series(BASE + HOUR / 2, 10))]


def test_readings_are_sorted_once_and_after_the_shuffle(spark):
    plan = plan_of(silver.readings(bronze.with_status(frame(spark, two_batches()))))
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert plan.index("Sort [") < plan.index("Exchange hashpartitioning")  # the later step stands above


def test_objects_are_shuffled_before_their_readings_are_taken_apart(spark):
    plan = plan_of(silver.readings(bronze.with_status(frame(spark, two_batches()))))
    assert plan.index("Generate posexplode") < plan.index("Exchange hashpartitioning")  # the later step stands above


def test_copies_meet_in_objects_that_begin_on_different_days(spark):
    midnight = BASE.replace(hour=0, minute=0)
    rows = [batch("long", BASE + HOUR, series(midnight - HOUR / 12, 10)), batch("early", BASE, series(midnight, 3))]
    got = {r.registrado_em: r.bronze_key for r in silver.readings(bronze.with_status(frame(spark, rows))).collect()}
    assert got == {midnight + i * HOUR / 60: "early" if 0 <= i < 3 else "long" for i in range(-5, 5)}


def test_shuffles_get_more_partitions_for_large_tables(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    try:
        session.spread(spark.range(1 << 30))  # 8 GB, if it were read
        session.spread(spark.range(1))
        assert int(spark.conf.get(name)) == 1024
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def test_a_first_load_stores_what_it_was_offered_once(spark, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(loading, "saved", lambda df: stored.append(df.columns) or session.saved(df))
    store = DayStore(spark, str(tmp_path / "silver"))
    loading.load(store, frame(spark, two_batches()))
    assert store.read("leituras").count() == 20
    assert sum("registrado_em" in columns for columns in stored) == 1


def test_readings_meet_their_shift_in_one_join(spark, tmp_path):
    f = fleet(spark, tmp_path, two_batches())
    rows = f.in_shifts(f.readings)
    assert {(r.bronze_key, r.iniciado_em, r.placa_hash) for r in rows.collect()} == {("a", BASE, "p" * 40), ("b", BASE, "p" * 40)}
    of_batch = spark.createDataFrame([], "bronze_key string, iniciado_em timestamp, placa_hash string, empresa_cnpj_hash string")
    assert shifts.in_shifts(f.readings, of_batch)._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_intermediates_are_stored_by_column(spark, tmp_path):
    assert "parquet" in plan_of(fleet(spark, tmp_path, two_batches()).readings).lower()


def test_a_limit_after_the_last_reading_shares_all_steps(spark, tmp_path):
    f = fleet(spark, tmp_path, two_batches())
    g = f.limited_to(f.latest_reading)
    assert g.sessioned is f.sessioned and g.spans is f.spans and g.alerts is f.alerts


def test_an_earlier_limit_gives_what_a_pipeline_over_the_limited_batches_gives(spark, tmp_path):
    f, at = fleet(spark, tmp_path, two_batches()), BASE + HOUR / 2 + dt.timedelta(minutes=4)
    g = f.limited_to(at)
    assert g.readings.count() == 15
    assert [(r.iniciado_em, r.finalizado_em, r.n_leituras, r.status) for r in g.shifts.collect()] == [(BASE, at, 15, "em_andamento")]


def test_newest_keeps_all_readings_of_the_latest_instants(spark):
    rows = [("d", BASE + i * HOUR, c) for i in range(9) for c in "xy"]
    got = live.newest(spark.createDataFrame(rows, "motorista_hash string, registrado_em timestamp, device_id string"), BASE + 7 * HOUR)
    assert sorted((r.registrado_em, r.device_id) for r in got.collect()) == [(BASE + i * HOUR, c) for i in range(2, 8) for c in "xy"]


def test_stale_shifts_need_no_count_of_readings(spark, tmp_path):
    f, at = fleet(spark, tmp_path, two_batches()), BASE + 9 * HOUR
    stale = shifts.close_stale(shifts.shifts(f.sessioned, silver.readings(f.status), at), at)
    assert "leituras" not in stale._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.iniciado_em, r.finalizado_em) for r in stale.collect()] == [(BASE, BASE + HOUR / 2 + dt.timedelta(minutes=9))]


def test_batches_are_gathered_once_to_find_their_vehicle(spark, tmp_path):
    f = fleet(spark, tmp_path, two_batches())
    context = registry.batch_context(f.units, f.t.camera_links, f.t.fleet_vehicles, f.t.camera_registry)
    assert len(re.findall(r"Exchange hashpartitioning\(bronze_key", plan_of(context))) == 1
    assert [(r.bronze_key, r.placa_hash) for r in context.orderBy("bronze_key").collect()] == [("a", None), ("b", "p" * 40)]


def test_shifts_are_built_from_the_columns_they_need(spark, tmp_path):
    assert set(fleet(spark, tmp_path, two_batches()).sessioned.columns) == {*shifts.UNIT_COLUMNS, "iniciado_em"}


def test_readings_needed_once_are_not_stored_with_their_shifts(spark, tmp_path):
    f = fleet(spark, tmp_path, two_batches())
    once = f.readings_in_shifts_once()
    assert "Join" in plan_of(once) and "Join" not in plan_of(f.readings_in_shifts)
    assert sorted(once.collect()) == sorted(f.readings_in_shifts.collect())
    assert f.readings_in_shifts_once() is f.readings_in_shifts


def test_jobs_that_need_few_measures_store_no_others(spark, tmp_path):
    copy = [reading(BASE, score=99.0, pitch=5.0), reading(BASE - HOUR / 6, pitch=7.0)]  # one of them arrives too late
    f = fleet(spark, tmp_path, [*two_batches(), batch("c", BASE + HOUR, copy)])
    few = f.measuring("head_pitch")
    found, spans = few.readings_in_shifts, sorted(few.spans.collect())
    assert few.readings.columns == ["device_id", "registrado_em", "motorista_hash", "bronze_key", "head_pitch"] and few.sessioned is f.sessioned
    assert "readings" not in f.__dict__
    assert sorted(found.collect()) == sorted(f.readings_in_shifts.select(found.columns).collect()) and found.count() == 21
    assert spans == sorted(f.spans.collect())
    assert f.measuring("head_pitch") is f  # whole readings are stored by now


def test_gold_tables_leave_out_measures_they_do_not_show(spark, tmp_path):
    f = fleet(spark, tmp_path, two_batches())
    few = f.measuring(*gold.MEASURES)
    hours = gold.shift_fatigue_curve(few.readings_in_shifts).collect()
    assert not {"latitude", "longitude", "velocidade_kmh", "head_yaw"} & set(few.readings_in_shifts.columns)
    assert hours and sorted(hours) == sorted(gold.shift_fatigue_curve(f.readings_in_shifts).collect())


def test_the_last_local_day_needs_no_silver_readings(spark, tmp_path):
    f = fleet(spark, tmp_path, [*two_batches(), batch("late", BASE, series(BASE.replace(hour=23) + 4 * HOUR + HOUR / 60, 2))])
    assert f.last_local_day == (BASE + 24 * HOUR).date() and "readings" not in f.__dict__
    assert f.readings.count() == 22 and f.last_local_day == (BASE + 24 * HOUR).date()


def test_only_readings_of_the_days_to_redo_are_shuffled(spark, tmp_path, monkeypatch):
    judged = []
    monkeypatch.setattr(loading, "by_local_day", lambda df, whole=loading.by_local_day: judged.append(df) or whole(df))
    store, rows = DayStore(spark, str(tmp_path / "silver")), frame(spark, [*two_batches(), batch("next", BASE, series(BASE + 24 * HOUR, 3))])
    loading.load(store, rows)
    loading.redo_days(store, rows, BASE.date(), BASE.date())
    assert {r.bronze_key: len(r.leituras) for r in judged[-1].collect()} == {"a": 10, "b": 10, "next": 0}
    assert store.read("leituras").count() == 23


def test_merged_shuffle_partitions_stay_small_enough_to_sort(spark):
    assert session.prepare(spark).conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
