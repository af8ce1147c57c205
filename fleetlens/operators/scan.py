"""Running maxima over an ordered series without one task per series.

A window partitioned by a whole series (say, one driver's full history) puts that series
in a single task, and one driver or camera may hold a large share of all rows. Here the
series is cut into buckets that grow in the same order as the rows (a day of the order
time): a window inside each (series, bucket) gives the local running value, a tiny
per-bucket table gives the carry from earlier buckets, and a join puts both together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    series: list[str],
    bucket: Column,
    order: list[str],
    value: Column,
    out: str,
    include_current: bool,
) -> DataFrame:
    """Adds ``out`` = max of ``value`` over the rows of the same ``series`` that come
    before the row (and the row itself when ``include_current``), rows ordered by
    ``order``. ``bucket`` must be non-decreasing along that order."""
    b = "_scan_bucket"
    v = "_scan_value"
    d = df.withColumn(b, bucket).withColumn(v, value)
    end = 0 if include_current else -1
    w_local = Window.partitionBy(*series, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_scan_local", F.max(v).over(w_local))
    per_bucket = d.groupBy(*series, b).agg(F.max(v).alias("_scan_bmax"))
    w_carry = Window.partitionBy(*series).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_scan_carry", F.max("_scan_bmax").over(w_carry)).drop("_scan_bmax")
    d = d.join(carry, [*series, b], "left")
    return d.withColumn(out, F.greatest("_scan_local", "_scan_carry")).drop(b, v, "_scan_local", "_scan_carry")


def running_sum(
    df: DataFrame,
    series: list[str],
    bucket: Column,
    order: list[str],
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over the rows of the same ``series`` up to and
    including the row (rows ordered by ``order``; ``bucket`` non-decreasing along it)."""
    b = "_scan_bucket"
    v = "_scan_value"
    d = df.withColumn(b, bucket).withColumn(v, value)
    w_local = Window.partitionBy(*series, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_scan_local", F.sum(v).over(w_local))
    per_bucket = d.groupBy(*series, b).agg(F.sum(v).alias("_scan_btot"))
    w_carry = Window.partitionBy(*series).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_scan_carry", F.sum("_scan_btot").over(w_carry)).drop("_scan_btot")
    d = d.join(carry, [*series, b], "left")
    total = F.coalesce(F.col("_scan_carry"), F.lit(0)) + F.coalesce(F.col("_scan_local"), F.lit(0))
    return d.withColumn(out, total).drop(b, v, "_scan_local", "_scan_carry")
