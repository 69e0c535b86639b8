"""Time expressions. All results are TIMESTAMP_NTZ (wall time, no zone) and none
depends on the session time zone."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlhouse.functions import json as J

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
ISO_PREFIX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
# {device}_run_{ddMMyyyy}T{HHmmss}Z.json; the device is everything before the last "_run_".
RUN_FILE_PATTERN = r"^(.+)_run_([0-9]{2})([0-9]{2})([0-9]{4})T([0-9]{2})([0-9]{2})([0-9]{2})Z\.json$"
RUN_STAMP_FORMAT = "ddMMyyyy'T'HHmmss"


def _ntz(y, mo, d, h, mi, s) -> Column:
    """A real date and time or NULL (second 60 is rejected rather than rolled over)."""
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    return F.when(s.cast("int") < 60, ts)


def iso_prefix_time(text: Column) -> Column:
    """Leading ``y-M-dTH:m:s`` of a text (4-digit year, other parts 1-2 digits),
    read to the second, any suffix ignored. NULL when the prefix is missing or
    names an impossible date or time."""
    parts = [F.regexp_extract(text, ISO_PREFIX, i) for i in range(1, 7)]
    has = text.rlike(ISO_PREFIX)
    return F.when(has, _ntz(*[p.cast("int") for p in parts]))


def time_parse(x: Column) -> tuple[Column, Column]:
    """Parse a JSON creation time (see :func:`iso_prefix_time`).

    Returns ``(value, ok)``: missing or JSON null gives ``(NULL, true)``; a value
    that does not parse gives ``(NULL, false)``."""
    value = iso_prefix_time(F.substring(x, 2, 2**31 - 1))
    return value, x.isNull() | J.is_null(x) | value.isNotNull()


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 as UTC wall time (fractions kept to the
    microsecond). NULL outside years 1..9999."""
    micros = F.round(seconds.cast("double") * 1_000_000).cast("bigint")
    in_range = seconds.cast("double").between(-62135596800.0, 253402300799.0)
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ)))


def last_segment(path: Column) -> Column:
    """Last '/'-separated segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def run_file_name(device: Column, fetched_at: Column) -> Column:
    """``{device}_run_{ddMMyyyy}T{HHmmss}Z.json``; the Z is a literal."""
    return F.concat(device, F.lit("_run_"), F.date_format(fetched_at, RUN_STAMP_FORMAT), F.lit("Z.json"))


def run_file_parse(path: Column, zone: str = "UTC") -> tuple[Column, Column]:
    """Device and fetch time from a run file path (inverse of :func:`run_file_name`).

    Returns ``(device_id, fetched_at)``, both NULL when the last segment is off the
    pattern or its stamp is not a real date and time. ``zone`` is the zone the stamp
    was written in; the result is UTC wall time."""
    name = last_segment(path)
    g = [F.regexp_extract(name, RUN_FILE_PATTERN, i) for i in range(1, 8)]
    ts = F.when(name.rlike(RUN_FILE_PATTERN), _ntz(g[3].cast("int"), g[2].cast("int"), g[1].cast("int"),
                                                    g[4].cast("int"), g[5].cast("int"), g[6].cast("int")))
    if zone.upper() not in ("UTC", "Z", "ETC/UTC", "GMT"):
        ts = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    device = F.when(ts.isNotNull(), g[0])
    return device, ts


def ntz_literal(value) -> Column:
    """A Python datetime as a TIMESTAMP_NTZ literal, independent of the session
    time zone."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'")


def date_key(ts_or_date: Column) -> Column:
    """A date as the integer yyyyMMdd."""
    d = F.to_date(ts_or_date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(ts_or_date: Column) -> Column:
    """English weekday name, e.g. 'Monday'."""
    return F.date_format(F.to_date(ts_or_date), "EEEE")
