"""The telemetry pipeline of one data folder, as lazily built DataFrames.

``Fleet`` wires raw batches → verdicts → silver readings/alerts → batch context →
shifts, so that a job asks for what it needs and shares one plan per intermediate.
Nothing runs until an action; ``as_of`` defaults to the first UTC midnight after the
latest silver reading (one small aggregation), the natural "end of data" instant.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel

from .. import session
from ..functions import time
from ..sources import Tables
from . import bronze, registry, shifts, silver


class Fleet:
    def __init__(self, spark: SparkSession, path: str, as_of=None, gap_min: int = 45,
                 batches: DataFrame | None = None, materialise: bool = True, until=None, whole: "Fleet | None" = None,
                 columns: tuple[str, ...] = tuple(silver.READING_COLUMNS)):
        self.spark = spark
        self.t = Tables(spark, path)
        self._as_of = as_of
        self.gap_min = gap_min
        self._batches = batches
        self.materialise = materialise
        self.until = until
        self.whole = whole
        self.columns = columns
        self._limited: dict = {}

    _shared: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, path: str, as_of=None, gap_min: int = 45) -> "Fleet":
        """The pipeline of ``path`` shared by every job of this application: silver, context and
        shifts are materialised once and read by all gold jobs, as tables would be. Once a file of
        the folder has changed, they are built anew and the old ones are let go."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
        listed = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
        state = (spark.sparkContext.applicationId, sorted((f.getPath().getName(), f.getModificationTime(), f.getLen()) for f in listed))
        if cls._shared.get(path, (None, None))[0] != state:
            cls._shared[path] = (state, {})
        return cls._shared[path][1].setdefault((as_of, gap_min), cls(spark, path, as_of, gap_min))

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate that several branches of a job read.

        With a checkpoint folder configured (the cluster's shared one), the frame is stored there as
        Parquet: lost executors do not force a recompute from raw data, and each branch reads only the
        columns it needs. Without one, it is persisted (memory, spilling to disk)."""
        if not self.materialise:
            return df
        if session.checkpoint_dir(self.spark):
            return session.saved(df)
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    # raw -------------------------------------------------------------------------------
    @cached_property
    def batches(self) -> DataFrame:
        return self._batches if self._batches is not None else self.t.telemetry_batches

    @cached_property
    def status(self) -> DataFrame:
        """Batches with their verdicts. Each is judged whole; only then are readings later
        than ``until`` left out."""
        judged = bronze.with_status(self.batches)
        if self.until is None:
            return judged
        at = F.lit(self.until).cast("timestamp")
        return judged.withColumn("leituras", F.filter("leituras", lambda r: F.coalesce(
            time.parse_instant(r["registrado_em"]) <= at, F.lit(True))))

    @property
    def latest_reading(self):
        """The instant of the latest silver reading, None without any."""
        return self.readings.agg(F.max("registrado_em")).first()[0]

    @property
    def last_local_day(self):
        """The latest local day with a silver reading, None without any. It doesn't take silver readings to be built."""
        if "readings" in self.__dict__:
            return self.readings.agg(F.max(time.local_date(F.col("registrado_em")))).first()[0]
        return silver.last_local_day(self.status)

    # silver ----------------------------------------------------------------------------
    @cached_property
    def readings(self) -> DataFrame:
        if self.until is not None and self.whole is not None:  # copies of a reading have the same instant, so a limit may follow the choice of one
            return self.whole.readings.where(F.col("registrado_em") <= F.lit(self.until).cast("timestamp"))
        return self._keep(silver.readings(self.status, self.columns))

    @cached_property
    def alerts(self) -> DataFrame:
        return self.whole.alerts if self.whole is not None else self._keep(silver.alerts(self.status))

    @cached_property
    def nothing_left_out(self) -> bool:
        """Whether this is a part of a pipeline that has no later readings, so that batches and shifts are the same."""
        if self.whole is None:
            return False
        if self.until is None:
            return True
        return not self.whole.readings.agg(F.max("registrado_em") > F.lit(self.until).cast("timestamp")).first()[0]

    @cached_property
    def units(self) -> DataFrame:
        return registry.batch_units(self.status)

    @cached_property
    def context(self) -> DataFrame:
        if self.nothing_left_out:
            return self.whole.context
        return self._keep(registry.batch_context(
            self.units, self.t.camera_links, self.t.fleet_vehicles, self.t.camera_registry))

    @property
    def as_of(self):
        if self._as_of is None:
            midnight = F.date_trunc("DAY", F.max("registrado_em")) + F.expr("INTERVAL 1 DAY")
            self._as_of = self.readings.agg(midnight).first()[0] or dt.datetime(1970, 1, 2)
        return self._as_of

    # shifts ----------------------------------------------------------------------------
    @cached_property
    def sessioned(self) -> DataFrame:
        if self.nothing_left_out:
            return self.whole.sessioned
        return self._keep(shifts.sessionize(self.context, self.gap_min, keep=self._keep))

    @cached_property
    def spans(self) -> DataFrame:
        if self.nothing_left_out and (self.until is not None or "spans" in self.whole.__dict__):
            return self.whole.spans
        return self._keep(shifts.spans(self.sessioned, self.readings))

    @cached_property
    def shifts(self) -> DataFrame:
        return shifts.with_status(self.spans, self.as_of)

    def in_shifts(self, rows: DataFrame) -> DataFrame:
        """Silver readings or alerts with shift start, batch company and back-filled vehicle."""
        return shifts.in_shifts(rows, shifts.batch_shifts(self.sessioned, self.spans))

    @cached_property
    def readings_in_shifts(self) -> DataFrame:
        return self._keep(self.in_shifts(self.readings))

    def readings_in_shifts_once(self) -> DataFrame:
        """``readings_in_shifts`` for a job that reads them a single time. Unless they are stored already, they aren't stored
        for it, and only the columns that it needs meet the shifts."""
        return self.readings_in_shifts if "readings_in_shifts" in self.__dict__ else self.in_shifts(self.readings)

    @cached_property
    def alerts_in_shifts(self) -> DataFrame:
        return self.in_shifts(self.alerts)

    @cached_property
    def drivers(self) -> DataFrame:
        return registry.driver_lookup_or_create(self.t.fleet_drivers, self.context)

    @cached_property
    def driver_regions(self) -> DataFrame:
        """motorista_hash → regiao_uf ('ND' when unknown) for every known or created driver."""
        reg = self.t.fleet_drivers.select("motorista_hash", "regiao_uf")
        return self.drivers.select("motorista_hash").join(reg, "motorista_hash", "left").select(
            "motorista_hash", F.coalesce("regiao_uf", F.lit("ND")).alias("regiao_uf"))

    # gold inputs -----------------------------------------------------------------------
    @cached_property
    def timeline(self) -> DataFrame:
        from .gold import alert_status_timeline
        if self.whole is not None:
            return self.whole.timeline
        return self._keep(alert_status_timeline(self.alerts, self.t.centre_log))

    @cached_property
    def vehicle_types(self) -> DataFrame:
        from .gold import vehicle_types
        created = registry.vehicle_lookup_or_create(self.context, self.t.fleet_vehicles)
        return vehicle_types(self.t.fleet_vehicles, created)

    @cached_property
    def shift_trips(self) -> DataFrame:
        return shifts.shift_trips(self.shifts, self.t.planned_trips)

    def limited_to(self, as_of) -> "Fleet":
        """The same pipeline over facts at or before ``as_of``. It shares all that they don't change."""
        return self._limited.setdefault(as_of, Fleet(self.spark, self.t.path, as_of, self.gap_min, batches=self._batches,
                                                     materialise=self.materialise, until=as_of, whole=self))

    def measuring(self, *measures: str) -> "Fleet":
        """The same pipeline for jobs that need of each reading its key, driver, object and some ``measures`` alone. Unless
        whole readings are stored already, only these are moved and stored. All else is shared."""
        if "readings" in self.__dict__:
            return self
        return self._limited.setdefault(measures, Fleet(
            self.spark, self.t.path, self._as_of, self.gap_min, batches=self._batches, materialise=self.materialise, whole=self,
            columns=(*silver.READING_COLUMNS[:4], *measures)))
