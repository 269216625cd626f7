import pytest
from pyspark.sql import functions as F

from quayside.plans.correction import correct_forecasts
from quayside.sources.tables import read_table
from tests.conftest import data_root


def corrected(spark, replies, readings, report):
    return {(r.location_id, r.forecast_date): r for r in correct_forecasts(spark, replies, readings, report).collect()}


def test_estimates_depend_on_the_past_only(spark, scratch):
    root = data_root("odd")
    replies, readings = (read_table(spark, root, t) for t in ("forecast_responses", "observations"))
    whole = corrected(spark, replies, readings, f"{scratch}/a")
    day = "2024-03-01"
    warmer = readings.withColumn("main", F.when(F.col("received_at") >= day, F.col("main").withField("temp", F.col("main.temp") + 50))
                                 .otherwise(F.col("main")))
    changed = corrected(spark, replies.where(f"requested_at < '{day}'"), warmer, f"{scratch}/b")
    same = [k for k in changed if str(k[1]) <= day]
    assert len(same) > 100 and all(changed[k].corrected_c == pytest.approx(whole[k].corrected_c) for k in same)


def test_correction_keeps_good_forecasts_and_mends_biased_ones(spark, scratch):
    root = data_root("odd")
    readings = read_table(spark, root, "observations").where("received_at < TIMESTAMP_NTZ'2025-01-01'")
    highs = (readings.where("dt IS NOT NULL AND main.temp IS NOT NULL").selectExpr("id", "date_from_unix_date(dt div 86400) AS d", "main.temp AS t")
             .groupBy("id", "d").agg(F.max("t").alias("t")))
    # made-up replies that forecast 5 degrees too much
    body = F.format_string('{"forecast": {"forecastday": [{"date": "%s", "day": {"maxtemp_c": %s}}]}}', F.col("d").cast("string"),
                           (F.col("t") - 268.15).cast("string"))
    replies = highs.select(F.monotonically_increasing_id().alias("response_id"), F.col("id").alias("location_id"), F.lit("r").alias("region"),
                           F.date_sub("d", 1).cast("timestamp_ntz").alias("requested_at"), F.lit(200).alias("status"), body.alias("body"))
    assert corrected(spark, replies, readings, f"{scratch}/c")
    report = spark.read.parquet(f"{scratch}/c/").first()
    assert report.error_before == pytest.approx(5) and report.error_after < 1
