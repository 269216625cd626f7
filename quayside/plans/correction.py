"""Forecast highs corrected by past misses.

Observed highs are a straight line of forecast highs, fitted anew for each day to all earlier ones. If
forecasts are good, the line keeps them; the less they say, the flatter it is. A day's estimates use only what was known
when it began: forecasts for days up to the one before yesterday, and readings received by then.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.time import day_start, utc_date
from quayside.plans.forecast import highs_before_day, observed_highs, replies
from quayside.sources.tables import read_table
from quayside.workspace import materialize, scratch_path

#: Days from a day's start until its readings count as received; later ones don't correct anything.
KNOWN_AFTER = 2
#: Misses that a line needs; before that, forecasts stay as they are.
LEAST_MISSES = 20

log = logging.getLogger(__name__)


def lines_by_day(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """For each ``forecast_date`` the line ``intercept`` + ``slope`` * forecast, null while too little is known.

    All places and days are first summed up by day, so the running sums go over one row for each day.
    """
    in_time = F.col("received_at") < day_start(F.date_add(utc_date(F.col("dt")), KNOWN_AFTER))
    known = observed_highs(observations.where(in_time)).withColumnRenamed("obs_date", "forecast_date")
    f, o = F.col("forecast_high_c"), F.col("observed_max_c")
    met = o.isNotNull()
    sums = {"n": F.count("observed_max_c"), "f": F.sum(F.when(met, f)), "o": F.sum(o), "ff": F.sum(F.when(met, f * f)), "fo": F.sum(f * o)}
    days = forecasts.join(known, ["location_id", "forecast_date"], "left").groupBy("forecast_date").agg(
        *[c.alias(name) for name, c in sums.items()])
    earlier = Window.orderBy(F.unix_date("forecast_date")).rangeBetween(Window.unboundedPreceding, -KNOWN_AFTER)
    so_far = days.select("forecast_date", *[F.sum(name).over(earlier).alias(name) for name in sums])
    spread = F.col("n") * F.col("ff") - F.col("f") ** 2
    slope = F.when((F.col("n") >= LEAST_MISSES) & (spread > 1e-6 * F.col("n") ** 2),
                   (F.col("n") * F.col("fo") - F.col("f") * F.col("o")) / spread)
    return so_far.select("forecast_date", slope.alias("slope"), ((F.col("o") - slope * F.col("f")) / F.col("n")).alias("intercept"))


def correct_forecasts(spark: SparkSession, responses: DataFrame, observations: DataFrame, report: str) -> DataFrame:
    """Every forecast high that was observed, with its correction. The mean absolute errors before and
    after correction are stored at ``report``."""
    forecasts = materialize(highs_before_day(responses))
    observed = observed_highs(observations).withColumnRenamed("obs_date", "forecast_date")
    corrected = F.coalesce(F.col("intercept") + F.col("slope") * F.col("forecast_high_c"), F.col("forecast_high_c"))
    found = (forecasts.join(observed, ["location_id", "forecast_date"]).join(lines_by_day(forecasts, observations), "forecast_date")
             .select("location_id", "forecast_date", "forecast_high_c", "observed_max_c", corrected.alias("corrected_c")))
    found = materialize(found)
    found.agg(*[F.avg(F.abs(F.col(c) - F.col("observed_max_c"))).alias(name)
                for name, c in (("error_before", "forecast_high_c"), ("error_after", "corrected_c"))]).write.parquet(report)
    log.info("mean absolute error of forecast highs: %s", spark.read.parquet(report).first())
    return found


def forecast_bias_correction(spark: SparkSession, root: str) -> DataFrame:
    """Forecast highs as the dashboard should show them, next to what was forecast and observed."""
    return correct_forecasts(spark, replies(spark, root), read_table(spark, root, "observations"),
                             scratch_path(spark, "bias_report"))
