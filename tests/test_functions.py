import hashlib

from pyspark.sql import functions as F

from fleetlens.functions import domain, text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first()["x"]


def test_device_ids_normalise(spark):
    assert one(spark, text.normalise_device, "Device_777") == "device-777"
    assert one(spark, text.normalise_device, "  dg-édge-000002 ") == "dg-edge-000002"
    assert one(spark, text.normalise_device, "DG-EDGE-000020--") == "dg-edge-000020"
    assert one(spark, text.normalise_device, "__") == "desconhecido"
    assert one(spark, text.normalise_device, None) is None


def test_normalise_is_idempotent_and_matches_python(spark):
    raw = ["Ana.Paula_X", "Çâmera  Nº 5", "éclair", "ÅNGSTRÖM-ø", "   ", "x--y__z"]
    df = spark.createDataFrame([(r,) for r in raw], "v string")
    got = df.select("v", text.normalise_id(F.col("v")).alias("n")).withColumn(
        "nn", text.normalise_id(F.col("n"))).collect()
    for row in got:
        assert row["n"] == row["nn"]
        assert row["n"] == text.python_normalise_id(row["v"])


def test_driver_hash(spark):
    assert one(spark, text.driver_hash, "DRV-1000") == hashlib.sha256(b"drv-1000").hexdigest()
    assert one(spark, text.driver_hash, " drv_1000 ") == hashlib.sha256(b"drv-1000").hexdigest()


def test_fatigue_states_at_boundaries(spark):
    scores = [10.0, 39.9, 40.0, 69.9, 70.0, 95.0]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(domain.fatigue_state(F.col("s"))).collect()]
    assert got == ["alerta", "alerta", "fadiga", "fadiga", "sonolento", "sonolento"]


def test_risk_level_and_severity(spark):
    df = spark.createDataFrame([(None,), (39.99,), (40.0,), (89.99,), (90.0,)], "s double")
    got = [r[0] for r in df.select(domain.risk_level(F.col("s"))).collect()]
    assert got == ["sem_dados", "baixo", "medio", "alto", "critico"]
    sev = [r[0] for r in df.select(domain.alert_severity(F.col("s"))).collect()]
    assert sev[1:] == ["media", "media", "alta", "critica"]


def test_decimal_and_count_text(spark):
    df = spark.createDataFrame([("12,5",), ("1.234,56",), ("-23.48",), ("NA",), (" ",), ("abc",)], "v string")
    got = [r[0] for r in df.select(text.decimal_text(F.col("v"), 12, 2)).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, 1234.56, -23.48, None, None, None]
    counts = [r[0] for r in df.select(text.int_text(F.col("v"))).collect()]
    assert counts == [12, 0, -23, 0, 0, 0]


def test_road_numbers(spark):
    df = spark.createDataFrame([("040",), ("BR-116",), ("000",), ("",), ("NA",)], "v string")
    assert [r[0] for r in df.select(text.road_number(F.col("v"))).collect()] == ["40", "116", "0", None, None]


def test_heavy_vehicle_unicode_lower(spark):
    df = spark.createDataFrame([("ÔNIBUS",), ("Caminhão-trator",), ("Automóvel",), (None,)], "v string")
    assert [r[0] for r in df.select(domain.is_heavy_vehicle(F.col("v"))).collect()] == [True, True, False, False]


def test_macro_region(spark):
    df = spark.createDataFrame([("SP",), ("AM",), ("XX",), ("ND",)], "v string")
    assert [r[0] for r in df.select(domain.macro_region(F.col("v"))).collect()] == ["Sudeste", "Norte", "ND", "ND"]
