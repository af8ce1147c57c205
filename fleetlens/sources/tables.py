"""Input tables of a data folder, read lazily as Parquet (one file or folder per table).

Only the columns a job selects are read (Catalyst prunes the scan), and filters on
plain columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import session

TABLES = [
    "telemetry_batches", "camera_registry", "camera_links", "fleet_vehicles", "fleet_drivers",
    "fleet_companies", "road_routes", "planned_trips", "centre_log", "prf_accidents",
    "prf_people", "ipca_monthly", "work_schedules", "prf_catalog_pages", "roi_parameters",
    "coverage_requests",
]


class Tables:
    """Access to the raw tables under ``path`` (``<path>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = session.prepare(spark)
        self.path = path.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return session.spread(self.spark.read.parquet(f"{self.path}/{name}.parquet"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)


READING_STRUCT = T.StructType([
    T.StructField("registrado_em", T.StringType()),
    T.StructField("score_fadiga", T.DoubleType()),
    T.StructField("estado", T.StringType()),
    *[T.StructField(n, T.DoubleType()) for n in [
        "ear", "mar", "perclos", "blink_rate", "head_pitch", "head_yaw", "head_roll",
        "pitch", "yaw", "roll", "latitude", "longitude", "velocidade_kmh"]],
    T.StructField("duracao_olhos_fechados_ms", T.IntegerType()),
])

ALERT_STRUCT = T.StructType([
    T.StructField("disparado_em", T.StringType()),
    T.StructField("registrado_em", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("gravidade", T.StringType()),
    T.StructField("score_fadiga", T.DoubleType()),
    T.StructField("mensagem", T.StringType()),
])

PAYLOAD_FIELDS = [
    T.StructField("schema_version", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("motorista_hash", T.StringType()),
    T.StructField("veiculo_hash", T.StringType()),
    T.StructField("tipo_veiculo", T.StringType()),
    T.StructField("turno_id", T.StringType()),
    T.StructField("enviado_em", T.StringType()),
    T.StructField("leituras", T.ArrayType(READING_STRUCT)),
    T.StructField("alertas", T.ArrayType(ALERT_STRUCT)),
]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("ingest_id", T.StringType()),
    T.StructField("ingest_timestamp", T.StringType()),
    T.StructField("api_request_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("schema_version", T.StringType()),
    T.StructField("payload", T.StructType(PAYLOAD_FIELDS)),
    *[f for f in PAYLOAD_FIELDS if f.name != "schema_version"],
])


def read_bronze_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw batch objects written as JSON documents (one per file) under ``path``.

    Enveloped objects carry the batch under ``payload``; bare documents are the batch
    itself. Both shapes give the same flat columns as ``telemetry_batches``, with the
    object path as ``bronze_key`` (relative from the ``eventos/`` folder on).
    """
    from pyspark.sql import functions as F

    session.prepare(spark)
    raw = (
        spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", "true").json(path)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    return flat_batches(raw, F.regexp_extract("_path", r"(eventos/.*)$", 1).alias("bronze_key"),
                        F.col("ingest_timestamp").try_cast("timestamp").alias("ingest_timestamp"))


def flat_batches(raw: DataFrame, *columns) -> DataFrame:
    """Documents of ``ENVELOPE_SCHEMA`` with the columns of ``telemetry_batches``; ``columns`` are taken as they are."""
    from pyspark.sql import functions as F

    p = F.col("payload")
    out = raw.select(
        *columns, "ingest_id", "api_request_id", "source_ip",
        F.coalesce(p["schema_version"], F.col("schema_version")).alias("schema_version"),
        *[
            F.when(p.isNotNull(), p[f.name]).otherwise(F.col(f.name)).alias(f.name)
            for f in PAYLOAD_FIELDS if f.name != "schema_version"
        ],
    )
    return out.withColumn("alertas", F.coalesce("alertas", F.array().cast(T.ArrayType(ALERT_STRUCT))))


def read_prf_csv(spark: SparkSession, path: str) -> DataFrame:
    """Yearly road-police CSV files (';'-separated, Latin-1, header row), all text.

    The landing path (``.../conjunto=<set>/ano=<year>/...``) is kept as ``arquivo``.
    """
    from pyspark.sql import functions as F

    session.prepare(spark)
    df = (
        spark.read.option("header", "true").option("sep", ";").option("encoding", "ISO-8859-1")
        .option("inferSchema", "false").csv(path)
    )
    return df.withColumn("arquivo", F.col("_metadata.file_path"))
