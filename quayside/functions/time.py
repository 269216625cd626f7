"""Time expressions that do not depend on the session time zone.

All wall-clock values are ``TIMESTAMP_NTZ``. Epoch seconds are turned into UTC wall
time and UTC dates with pure arithmetic, never through the session zone, so a job
gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock pattern of forecast local times: one-digit hour allowed, no seconds.
LOCAL_TIME_FORMAT = "yyyy-MM-dd H:mm"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds -> UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def utc_date(seconds: Column) -> Column:
    """Epoch seconds -> UTC calendar date."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def ntz_seconds(ts: Column) -> Column:
    """Whole seconds from the epoch to a TIMESTAMP_NTZ read as UTC.

    Built from the date and the time-of-day fields, which are zone-free for
    TIMESTAMP_NTZ (a difference function would pass through the session zone and
    shift wall times inside a daylight-saving gap).
    """
    days = F.datediff(ts.cast("date"), F.expr("DATE'1970-01-01'")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def day_start(d: Column) -> Column:
    """Midnight starting a date, as TIMESTAMP_NTZ."""
    return d.cast("timestamp_ntz")


def parse_local_time(text: Column, fmt: str = LOCAL_TIME_FORMAT) -> Column:
    """Wall-clock text -> TIMESTAMP_NTZ with no zone shift ('2024-03-10 2:30' stays 02:30).

    Surrounding spaces are ignored; text that does not parse gives null. The guard uses
    the zone-aware parser only to test parseability, which a daylight-saving gap never
    breaks, and the value comes from the zone-free parser.
    """
    t = F.trim(text)
    return F.when(F.try_to_timestamp(t, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(t, F.lit(fmt)))


def iso_millis_z(ts: Column) -> Column:
    """TIMESTAMP_NTZ -> 'yyyy-MM-ddTHH:mm:ss.SSSZ' with the wall time unchanged and a
    literal Z (the value is not converted to UTC)."""
    s = ts.cast("string")
    millis = F.rpad(F.substr(s, F.lit(21), F.lit(3)), 3, "0")
    return F.concat(F.substr(s, F.lit(1), F.lit(10)), F.lit("T"), F.substr(s, F.lit(12), F.lit(8)),
                    F.lit("."), millis, F.lit("Z"))


def seconds_text(ts: Column) -> Column:
    """TIMESTAMP_NTZ -> 'yyyy-MM-dd HH:mm:ss' (fraction dropped)."""
    return F.substr(ts.cast("string"), F.lit(1), F.lit(19))


def ntz_literal(value: str | _dt.datetime) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def date_literal(value: str | _dt.date) -> Column:
    return F.expr(f"DATE'{value}'")


def run_timestamp(at: str | _dt.datetime | None = None) -> Column:
    """The run time as TIMESTAMP_NTZ cut to whole seconds: the given ``at``, else now."""
    ts = ntz_literal(at) if at is not None else F.localtimestamp()
    return F.date_trunc("second", ts).cast("timestamp_ntz")


def nodash(d: Column) -> Column:
    """DATE -> 'yyyyMMdd' without going through a time zone."""
    return F.regexp_replace(d.cast("string"), "-", "")


def date_keys(ds: Column) -> list[Column]:
    """Scheduler-style date keys of a run day: ds_nodash and next_ds_nodash."""
    return [nodash(ds).alias("ds_nodash"), nodash(F.date_add(ds, 1)).alias("next_ds_nodash")]
