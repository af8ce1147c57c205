"""Instant parsing and local-time derivations (America/Sao_Paulo wall clock)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..session import LOCAL_TZ

# ISO-8601 date-time as cameras send it: date, 'T' or space, time with optional seconds
# and fraction, then optionally 'Z' or a numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def iso_ok(text: Column) -> Column:
    """True when the trimmed text is an ISO-8601 instant Spark parses (null stays null)."""
    t = F.trim(text)
    return t.rlike(ISO_INSTANT) & t.try_cast("timestamp").isNotNull()


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to an instant: 'Z' or the offset honoured, no zone means UTC
    (the session zone is UTC), fractions kept. Anything else gives null."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def local_ts(ts: Column) -> Column:
    """Wall-clock time in Brasília for a UTC instant."""
    return F.from_utc_timestamp(ts, LOCAL_TZ)


def local_date(ts: Column) -> Column:
    return F.to_date(local_ts(ts))


def local_hour(ts: Column) -> Column:
    return F.hour(local_ts(ts))


def local_month(ts: Column) -> Column:
    """First day of the local month."""
    return F.trunc(local_date(ts), "MM")


def from_local(ts_local: Column) -> Column:
    """Interpret a wall-clock timestamp as Brasília time and return the UTC instant."""
    return F.to_utc_timestamp(ts_local, LOCAL_TZ)


def local_midnight_utc(ts: Column) -> Column:
    """UTC instant of the local midnight starting the local day of ``ts``."""
    return from_local(F.to_timestamp(local_date(ts)))


def minutes_between(later: Column, earlier: Column) -> Column:
    """Exact minutes between two instants as decimal (microsecond precision)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("decimal(38,6)") / F.lit(60_000_000)


def whole_hours_between(later: Column, earlier: Column) -> Column:
    """Hours passed in full, by whole microseconds; negative before ``earlier``."""
    micros, hour = F.unix_micros(later) - F.unix_micros(earlier), F.lit(3_600_000_000)
    return ((micros - F.pmod(micros, hour)) / hour).cast("int")


def hours_between(later: Column, earlier: Column) -> Column:
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("decimal(38,6)") / F.lit(3_600_000_000)
