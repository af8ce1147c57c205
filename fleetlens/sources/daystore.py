"""Tables that persist between runs, kept by day, several of which can move on together.

Each table is a folder of Parquet files by day (``dia``) and version (``versao``). A version file names the folders
that are current for every table; readers take the latest one. A change writes new folders first and then its
version file in one rename, so readers see all tables as before or all as after it, a run that fails leaves
everything as it was, and days that a change doesn't touch keep their files. Files of earlier versions stay where they
are for readers that still use them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session

DAY = "dia"


class DayStore:
    """The tables under ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict[str, dict[str, list[int]]]]:
        """The number of the latest version, and the versions that hold each day of each table."""
        found = self._files.globStatus(self._path(f"{self.root}/versions/*.json")) or []
        if not len(found):
            return 0, {}
        name = max(f.getPath().getName() for f in found)
        lines = self.spark.read.text(f"{self.root}/versions/{name}", wholetext=True).first()
        return int(name.split(".")[0]), json.loads(lines[0])

    def days(self, table: str) -> list[dt.date]:
        return sorted(dt.date.fromisoformat(day) for day in self._latest()[1].get(table, {}))

    def read(self, table: str, days: Iterable[dt.date] | None = None) -> DataFrame | None:
        """The rows of ``table``, or of some ``days`` alone; None if it has none. Later changes don't affect them."""
        held = self._latest()[1].get(table, {})
        wanted = held if days is None else {str(d) for d in days} & held.keys()
        folders = [f"{self.root}/{table}/{DAY}={day}/versao={v}" for day in sorted(wanted) for v in held[day]]
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*folders).drop("versao") if folders else None

    def change(self, add: dict[str, DataFrame] | None = None,
               replace: dict[str, tuple[Iterable[dt.date], DataFrame | None]] | None = None) -> None:
        """Moves tables on together: ``add`` gives rows to add; ``replace`` gives days and all the rows that they have
        from now on (None: none). Rows tell their day in the column ``dia``."""
        number, held = self._latest()
        number += 1
        for table, (days, _) in (replace or {}).items():
            for day in days:
                held.get(table, {}).pop(str(day), None)
        written = [*(add or {}).items(), *((table, rows) for table, (_, rows) in (replace or {}).items() if rows is not None)]
        for table, rows in written:
            # by day, and a large day in several files
            rows.hint("rebalance", DAY).withColumn("versao", F.lit(number)).write.mode("append").option(
                "compression", "zstd").partitionBy(DAY, "versao").parquet(
                f"{self.root}/{table}")
            for folder in self._files.globStatus(self._path(f"{self.root}/{table}/{DAY}=*/versao={number}")) or []:
                held.setdefault(table, {}).setdefault(folder.getPath().getParent().getName().split("=")[1], []).append(number)
        self._publish(number, held)

    def _publish(self, number: int, held: dict) -> None:
        draft, final = (self._path(f"{self.root}/versions/{name}") for name in (f"{number:09d}.draft", f"{number:09d}.json"))
        out = self._files.create(draft, True)
        out.write(bytearray(json.dumps(held).encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.root} was written by another run")
