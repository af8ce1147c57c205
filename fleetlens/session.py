"""Session settings every job relies on.

All instants are handled in UTC inside Spark; local (Brasília) wall-clock values are
derived explicitly with ``from_utc_timestamp``. Adaptive execution stays on so that
joins against small registries become broadcast joins only after their real size was
measured, and hot keys (one camera may send a large share of all batches) are split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_TZ = "America/Sao_Paulo"

_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",  # shuffled rows take over ten times that when they are sorted
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the library depends on (idempotent, session scoped)."""
    for key, value in _SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


PARTITION_BYTES = 8 << 20  # of compressed input; telemetry takes about ten times that in memory
_INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def spread(table: DataFrame) -> DataFrame:
    """``table``, with shuffles dealt into enough partitions for its size from now on, so that no task has to sort more
    when tables grow. Adaptive execution merges small ones again; the number never goes down."""
    spark = table.sparkSession
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size // PARTITION_BYTES > int(spark.conf.get(_INITIAL, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_INITIAL, size // PARTITION_BYTES)
    return table


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for a table of this run in the folder that all executors share."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors reach")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read from there, for tables that several steps need."""
    path = shared_path(df.sparkSession, "saved")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "fleetlens", cores: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on).

    ``scratch`` names a folder made by the caller for this run; it becomes the
    checkpoint folder only because a local run has no cluster-wide one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch:
        builder = builder.config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        builder = builder.config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return prepare(spark)
