"""Daily slices of a table over a half-open date range, in one scan.

A scheduler that runs once per day and catches up on missed days reads each day's
rows in its own run; here every day of ``[start, end)`` is handled in one pass: the
range filter is pushed to the scan and each row is tagged with its day ``ds`` and the
day's keys. Without catch-up only the last day of the range is kept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import date_keys, date_literal
from quayside.operators.relational import where_interval


def as_date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def run_days(start, end, catchup: bool = True) -> tuple[_dt.date, _dt.date]:
    """The [start, end) actually covered: the whole range, or only its last day."""
    s, e = as_date(start), as_date(end)
    if not catchup and s < e:
        s = e - _dt.timedelta(days=1)
    return s, e


def day_range(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day ``ds`` with ``start <= ds < end`` (empty when start >= end)."""
    s, e = as_date(start), as_date(end)
    if s >= e:
        return spark.createDataFrame([], "ds DATE")
    return spark.range(1).select(F.explode(F.sequence(date_literal(s), date_literal(e - _dt.timedelta(days=1))))
                                 .alias("ds"))


def daily_slices(df: DataFrame, column: str, start, end, catchup: bool = True) -> DataFrame:
    """Rows whose ``column`` falls in the covered days, with ``ds``, ``ds_nodash`` and
    ``next_ds_nodash``. Rows with a null ``column`` belong to no day."""
    s, e = run_days(start, end, catchup)
    rows = where_interval(df, column, date_literal(s), date_literal(e))
    ds = F.col(column).cast("date")
    return rows.withColumn("ds", ds).select("*", *date_keys(ds))
