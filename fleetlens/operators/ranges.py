"""Point-in-range joins that never pair all rows of a key.

Joining on a key alone (camera, driver, vehicle) and testing the time range afterwards
pairs every point of the key with every range of the key before the test: quadratic in
the length of the history, and worst for the hot camera that sends a large share of all
rows. Here each range is spread over the fixed time buckets it touches, and the join key
gains the bucket, so a point meets only the ranges that touch its own bucket. A point
lies in exactly one bucket, so each matching pair comes out once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_US = 86_400 * 1_000_000


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us))


def point_in_range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    point: str,
    lo: Column,
    hi: Column,
    width_us: int = DAY_US,
    condition: Column | None = None,
) -> DataFrame:
    """Rows of ``points`` paired with rows of ``ranges`` of equal ``keys`` where
    ``lo <= point <= hi`` (``lo``/``hi`` are columns of ``ranges``); ``condition``, when
    given, replaces that test and must imply it. Ranges with a null or inverted bound
    match nothing. Column names other than the keys must differ between the two sides.

    A range of length L becomes about L / ``width_us`` rows, so the width should be near
    the usual range length (a day suits trips, shifts and 30-day windows alike)."""
    b = "_range_bucket"
    r = ranges.withColumn("_range_lo", lo).withColumn("_range_hi", hi).filter(
        F.col("_range_lo") <= F.col("_range_hi"))
    r = r.withColumn(b, F.explode(F.sequence(_bucket(F.col("_range_lo"), width_us),
                                             _bucket(F.col("_range_hi"), width_us))))
    p = points.withColumn(b, _bucket(F.col(point), width_us))
    test = condition if condition is not None else F.col(point).between(F.col("_range_lo"), F.col("_range_hi"))
    return p.join(r, [*keys, b], "inner").filter(test).drop(b, "_range_lo", "_range_hi")


def overlap_join(left: DataFrame, right: DataFrame, keys: list[str], left_span: tuple[str, str], right_span: tuple[str, str],
                 width_us: int = DAY_US) -> DataFrame:
    """Rows of ``left`` and ``right`` of equal ``keys`` whose spans (names of first and last instant, both
    included) overlap. Both spans are spread over the buckets they touch, so intervals meet only near each other; a pair
    comes out once, from the bucket where the later of the two begins. Column names other than the keys must differ."""
    b = "_span_bucket"

    def spread(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        first, last = (_bucket(F.col(c), width_us) for c in span)
        return df.where(F.col(span[0]) <= F.col(span[1])).withColumn(b, F.explode(F.sequence(first, last)))

    (a0, a1), (b0, b1) = left_span, right_span
    later = _bucket(F.greatest(a0, b0), width_us)
    return spread(left, left_span).join(spread(right, right_span), [*keys, b]).where(
        (F.col(a0) <= F.col(b1)) & (F.col(b0) <= F.col(a1)) & (F.col(b) == later)).drop(b)
