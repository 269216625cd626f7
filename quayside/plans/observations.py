"""Current-weather readings delivered as a nested feed.

Readings carry a place ``id``, the reading time ``dt`` in epoch seconds, nested
``main``/``wind`` structs, a ``weather`` list and the arrival time. Days are UTC
calendar days of ``dt``, computed without the session time zone. Exact re-deliveries
(rows equal in every field) are removed where a job says so; the removal shuffles on
all columns, which spreads even the busiest place evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.json import element_field
from quayside.functions.time import epoch_to_ntz, ntz_seconds, utc_date
from quayside.operators.relational import flatten
from quayside.operators.sphere import nearest_others
from quayside.operators.tables import create_table_as, table_name
from quayside.sources.files import read_json, schema_report
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database, materialize

# Declared schema of the observation feed (JSON Lines).
FEED_SCHEMA = ("id BIGINT, name STRING, dt BIGINT, main STRUCT<temp: DOUBLE, pressure: BIGINT, humidity: BIGINT>, "
               "wind STRUCT<speed: DOUBLE, deg: BIGINT>, "
               "weather ARRAY<STRUCT<id: BIGINT, main: STRING, description: STRING>>, received_at TIMESTAMP_NTZ")

# Output columns of the flat load and the nested paths they come from.
FLAT_COLUMNS = {
    "timestamp": "dt",
    "temperature": "main.temp",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_direction": "wind.deg",
}

# Seconds after the reading after which an arrival counts as late.
LATENESS_SECONDS = 3600


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


# Parts that each input split's readings are compared in, so that a task's share stays small whatever the input's size.
PARTS_PER_SPLIT = 8


def task_parts(obs: DataFrame) -> int:
    """How many tasks the readings' size asks for, whatever number the session sets for shuffles."""
    return PARTS_PER_SPLIT * max(1, obs.rdd.getNumPartitions())


def distinct_readings(obs: DataFrame) -> DataFrame:
    """One copy of each distinct reading row (all fields, nested ones and the whole
    weather list in order; nulls compare equal).

    Equal rows meet by a hash of the whole row, in as many tasks as the input's size asks for.
    """
    hashed = obs.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in obs.columns]))
    return hashed.repartition(task_parts(obs), "_hash").dropDuplicates().drop("_hash")


def leading_condition(obs_weather: str = "weather"):
    """``main`` of the first weather element; null for a null or empty list."""
    return element_field(F.col(obs_weather), 0, "main")


def _flat_columns() -> dict:
    cols = {alias: F.col(path) for alias, path in FLAT_COLUMNS.items()}
    cols["weather_condition"] = leading_condition()
    return cols


def flat_readings(obs: DataFrame) -> DataFrame:
    """Seven flat columns per reading: no unit conversion, no row dropped or merged."""
    return flatten(obs, _flat_columns())


def observation_distinct(spark: SparkSession, root: str) -> DataFrame:
    return distinct_readings(observations(spark, root))


def observation_daily_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per place and UTC day: readings and temperature/humidity summary (kelvin)."""
    d = distinct_readings(observations(spark, root)).where(F.col("dt").isNotNull())
    return (d.groupBy("id", utc_date(F.col("dt")).alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("main.temp").alias("min_temp_k"), F.max("main.temp").alias("max_temp_k"),
                 F.avg("main.temp").alias("avg_temp_k"), F.avg("main.humidity").alias("avg_humidity")))


def observation_condition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per UTC day and leading weather condition (null is its own group)."""
    d = distinct_readings(observations(spark, root)).where(F.col("dt").isNotNull())
    return (d.groupBy(utc_date(F.col("dt")).alias("obs_date"), leading_condition().alias("weather_condition"))
            .agg(F.count(F.lit(1)).alias("readings")))


def late_arrivals(obs: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Per place and UTC day, readings that arrived more than ``lateness`` seconds after
    they were taken (every delivery counts) and the greatest whole-second delay."""
    taken = epoch_to_ntz(F.col("dt"))
    late = obs.where(F.col("dt").isNotNull()
                     & (F.col("received_at") > F.timestamp_add("SECOND", F.lit(lateness), taken)))
    delay = ntz_seconds(F.col("received_at")) - F.col("dt")
    return (late.groupBy("id", utc_date(F.col("dt")).alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("late_readings"), F.max(delay).alias("max_delay_seconds")))


def observation_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(observations(spark, root))


# Accuracy of the quantile sketch: rank error at most 1/accuracy of a place's readings.
QUANTILE_ACCURACY = 10000


def temp_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th/50th/90th percentile temperature per place.

    ``percentile_approx`` keeps a mergeable sketch per task, so a place with a large
    share of the rows is summarised map-side; each returned value is one of the place's
    temperatures, with rank error at most ``readings / accuracy``.
    """
    t = obs.where(F.col("main.temp").isNotNull())
    q = F.percentile_approx(F.col("main.temp"), [0.1, 0.5, 0.9], accuracy)
    return (t.groupBy("id").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("id", "readings", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def observation_temp_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return temp_quantiles(observations(spark, root))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def distinct_places(obs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct places per UTC day (HyperLogLog++) and exact readings."""
    d = obs.where(F.col("dt").isNotNull())
    return (d.groupBy(utc_date(F.col("dt")).alias("obs_date"))
            .agg(F.approx_count_distinct("id", rsd).alias("places_estimate"), F.count(F.lit(1)).alias("readings")))


def observation_distinct_places_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_places(observations(spark, root))


# Width of the time buckets used to split each place's readings (one day).
COVERAGE_BUCKET_SECONDS = 86400


def place_coverage(obs: DataFrame, bucket_seconds: int = COVERAGE_BUCKET_SECONDS) -> DataFrame:
    """Per place: distinct reading times, first and last reading, longest silence.

    Gaps are found in two levels so that no task ever holds all of a busy place's
    readings. Each task first reduces its readings to the distinct times of a (place,
    time bucket) group, of which there are at most ``bucket_seconds``, so repeated
    deliveries are not shuffled. Then each bucket's first time is compared with the
    previous non-empty bucket's last time over the small per-bucket summary.
    """
    times = (obs.where(F.col("dt").isNotNull())
             .groupBy("id", F.floor(F.col("dt") / F.lit(bucket_seconds)).alias("bucket"))
             .agg(F.sort_array(F.collect_set("dt")).alias("times")))
    gaps = F.zip_with(F.slice("times", 2, F.size("times")), "times", lambda later, time: later - time)
    buckets = times.select("id", "bucket", F.size("times").cast("long").alias("n"), F.element_at("times", 1).alias("lo"),
                           F.element_at("times", -1).alias("hi"), F.array_max(gaps).alias("inner_gap"))
    across = Window.partitionBy("id").orderBy("bucket")
    joined = buckets.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(across))
    return (joined.groupBy("id")
            .agg(F.sum("n").alias("readings"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                 F.max("inner_gap").alias("g1"), F.max("cross_gap").alias("g2"))
            .select("id", "readings", epoch_to_ntz(F.col("lo")).alias("first_reading"),
                    epoch_to_ntz(F.col("hi")).alias("last_reading"),
                    F.coalesce(F.greatest("g1", "g2"), F.lit(0)).cast("long").alias("longest_gap_seconds")))


def observation_place_coverage(spark: SparkSession, root: str) -> DataFrame:
    return place_coverage(observations(spark, root))


# Hours in a stretch of a place's series that one task fills (about six weeks).
SERIES_HOURS = 1000


def hourly_means(obs: DataFrame) -> DataFrame:
    """Count and mean temperature of each place's distinct readings in every hour that has some."""
    readings = distinct_readings(obs).where(F.col("dt").isNotNull() & F.col("main.temp").isNotNull())
    hourly = readings.select("id", F.floor(F.col("dt") / 3600).alias("hour"), F.col("main.temp").alias("temp"))
    return (hourly.repartition(task_parts(obs), "id", "hour").groupBy("id", "hour")
            .agg(F.count("*").alias("readings"), F.avg("temp").alias("temp_k")))


def hourly_series(obs: DataFrame, stretch: int = SERIES_HOURS) -> DataFrame:
    """A gap-free hourly temperature series per place, from its first to its last hour with readings.

    An hour's temperature is the mean of its distinct readings. Hours without readings lie on the straight
    line between the nearest hours that have some, however far apart those are.

    A place's hours are split over tasks by time. Each hour finds the next one within its stretch;
    the last hour of a stretch finds it among the stretches' first hours, a far smaller table.
    """
    hours = (hourly_means(obs).withColumnRenamed("hour", "h").withColumn("part", F.floor(F.col("h") / stretch))
             .repartition(task_parts(obs), "id", "part"))
    here = F.struct("h", "temp_k")
    within = hours.withColumn("next", F.lead(here).over(Window.partitionBy("id", "part").orderBy("h")))
    firsts = hours.groupBy("id", "part").agg(F.min_by(here, "h").alias("first"))
    after = firsts.select("id", "part", F.lead("first").over(Window.partitionBy("id").orderBy("part")).alias("after"))
    joined = within.join(after, ["id", "part"]).withColumn("next", F.coalesce("next", "after"))
    last = F.greatest(F.coalesce(F.col("next.h") - 1, F.col("h")), F.col("h"))
    filled = joined.select("id", "h", "readings", "temp_k", "next", F.explode(F.sequence("h", last)).alias("at"))
    measured = F.col("at") == F.col("h")
    line = F.col("temp_k") + (F.col("next.temp_k") - F.col("temp_k")) * (F.col("at") - F.col("h")) / (F.col("next.h") - F.col("h"))
    return filled.select("id", epoch_to_ntz(F.col("at") * 3600).alias("hour"),
                         F.when(measured, F.col("readings")).otherwise(0).alias("readings"),
                         F.when(measured, F.col("temp_k")).otherwise(line).alias("temp_k"))


def observation_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return hourly_series(observations(spark, root))


def dashboard_cube(obs: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings by country, month and weather condition, with every subtotal.

    A column that a row is not grouped by is null and its ``all_`` flag is true; with a false flag, null is a group
    of its own. Temperatures and places are counted apart: subtotals are made from each group's distinct temperatures
    and from its distinct places, not from their combinations, and each median from one number for each temperature.
    """
    by = ["country_code", "month", "weather_condition"]
    flags = ["all_countries", "all_months", "all_conditions"]
    countries = locations.select(F.col("location_id").alias("id"), "country_code")
    rows = (distinct_readings(obs).where(F.col("dt").isNotNull())
            .groupBy("id", F.trunc(utc_date(F.col("dt")), "month").cast("date").alias("month"),
                     leading_condition().alias("weather_condition"), F.col("main.temp").alias("temp"))
            .agg(F.count("*").alias("n")).join(countries, "id", "left"))
    # both are read below, so readings are compared once
    counted = materialize(rows.select(*by, "id", "temp", "n"))

    def subtotals(what: str, n: Column) -> DataFrame:
        sets = [[c for i, c in enumerate(by) if not left_out >> i & 1] + [what] for left_out in range(2 ** len(by))]
        return (counted.groupBy(*by, what).agg(n.alias("n")).groupingSets([[F.col(c) for c in s] for s in sets], *by, what)
                .agg(*[F.grouping(c).cast("boolean").alias(flag) for c, flag in zip(by, flags)], F.sum("n").alias("n")))

    temperatures = subtotals("temp", F.sum("n")).select(*by, *flags, "temp", "n", F.lit(0).alias("place"))
    places = subtotals("id", F.lit(0)).select(
        *by, *flags, F.lit(None).cast("double").alias("temp"), F.lit(0).cast("long").alias("n"),
        F.col("id").isNotNull().cast("int").alias("place"))
    return (temperatures.unionByName(places).groupBy(*by, *flags)
            .agg(F.sum("n").alias("readings"), F.sum("place").alias("places"),
                 F.percentile("temp", 0.5, F.col("n")).alias("median_temp_k"), F.max("temp").alias("max_temp_k")))


def weather_dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's summary, written as a table and read from it."""
    table = table_name(fresh_database(spark, "dashboard"), "readings_cube")
    create_table_as(spark, table, dashboard_cube(observations(spark, root), read_table(spark, root, "locations")))
    return spark.table(table)


def hot_spells(obs: DataFrame, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` days that were hotter than four fifths of the place's days.

    Readings are reduced to one high for each place and day before anything is sorted.
    """
    highs = (obs.where(F.col("dt").isNotNull() & F.col("main.temp").isNotNull())
             .groupBy("id", utc_date(F.col("dt")).alias("day")).agg(F.max("main.temp").alias("high")))
    sorted_highs = highs.groupBy("id").agg(F.sort_array(F.collect_list("high")).alias("highs"))
    place = F.floor((4 * F.size("highs") + 4) / 5).cast("int")
    limits = sorted_highs.select("id", F.element_at("highs", place).alias("limit_k"))
    hot = highs.join(limits, "id").where(F.col("high") > F.col("limit_k"))
    # consecutive dates less their number are the same date
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("id").orderBy("day")))
    return (hot.withColumn("run", run).groupBy("id", "run", "limit_k")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
                 F.max("high").alias("peak_k"))
            .where(F.col("days") >= least_days).select("id", "first_day", "last_day", "days", "peak_k", "limit_k"))


def observation_hot_spells(spark: SparkSession, root: str) -> DataFrame:
    return hot_spells(observations(spark, root))


def neighbour_check(obs: DataFrame, locations: DataFrame, neighbours: int = 5, least: int = 3) -> DataFrame:
    """Compare each place's hourly temperatures with the median of its nearest neighbours in the same hours.

    An hour counts when the place and at least ``least`` of its ``neighbours`` have readings in it. A faulty
    station deviates more than its neighbours do.
    """
    near = nearest_others(locations.where("lat IS NOT NULL AND lon IS NOT NULL"), "location_id", neighbours)
    hours = materialize(hourly_means(obs).select(F.col("id").alias("location_id"), "hour", "temp_k"))
    # a place and its hours meet in as many tasks as the readings' size asks for, and so do the neighbours of an hour
    parts = task_parts(obs)
    measured = hours.withColumnsRenamed({"location_id": "other", "temp_k": "other_k"}).repartition(parts, "other")
    around = (measured.join(near, "other").repartition(neighbours * parts, "location_id", "hour")
              .groupBy("location_id", "hour").agg(F.count("*").alias("n"), F.median("other_k").alias("reference_k"))
              .where(F.col("n") >= least))
    return (hours.join(around, ["location_id", "hour"]).groupBy("location_id")
            .agg(F.count("*").alias("hours"), F.avg("temp_k").alias("temp_k"), F.avg("reference_k").alias("reference_k"),
                 F.avg(F.abs(F.col("temp_k") - F.col("reference_k"))).alias("deviation_k")))


def observation_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    return neighbour_check(observations(spark, root), read_table(spark, root, "locations"))


def latest_per_place(obs: DataFrame) -> DataFrame:
    """Each place's most recent reading (greatest dt; ties by later arrival, then by
    the flat values) as the seven flat columns plus its arrival time.

    ``max_by`` keeps one candidate per place in every task before the shuffle, so the
    busiest place costs no more than any other.
    """
    flat = _flat_columns()
    rows = obs.where(F.col("dt").isNotNull()).select("id", "received_at", *[c.alias(a) for a, c in flat.items()])
    values = list(flat)
    order = ["timestamp", "received_at", *[v for v in values if v != "timestamp"]]
    pick = F.max_by(F.struct(*values, "received_at"), F.struct(*order))
    return (rows.groupBy("id").agg(pick.alias("_p"))
            .select("id", *[F.col(f"_p.{v}").alias(v) for v in values], F.col("_p.received_at").alias("received_at")))


def observation_latest_per_place(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_place(observations(spark, root))


def feed_schema(spark: SparkSession, feed_path: str) -> DataFrame:
    """Infer the feed's nested schema from all records and report every leaf field
    as (ordinal, path, type, nullable)."""
    inferred = read_json(spark, feed_path)
    rows = schema_report(inferred)
    return spark.createDataFrame(rows, "ordinal INT, path STRING, type STRING, nullable BOOLEAN")


def load_observations(spark: SparkSession, feed_path: str, table: str, schema: str = FEED_SCHEMA) -> DataFrame:
    """Read the JSON Lines feed, flatten every reading to the seven columns and replace
    ``table`` with them. The schema read is stored beside it as ``<table>_schema``. Returns the table."""
    feed = read_json(spark, feed_path, schema)
    report = spark.createDataFrame(schema_report(feed), "ordinal INT, path STRING, type STRING, nullable BOOLEAN")
    report.write.mode("overwrite").format("parquet").saveAsTable(table.replace("`", "") + "_schema")
    flat_readings(feed).write.mode("overwrite").format("parquet").saveAsTable(table.replace("`", ""))
    return spark.table(table)


HOURLY_SERIES_SQL = """
WITH hours AS (SELECT id, CAST(floor(dt / 3600) AS BIGINT) AS h, count(*) AS readings, avg(main.temp) AS temp_k
               FROM (SELECT DISTINCT * FROM observations) WHERE dt IS NOT NULL AND main.temp IS NOT NULL GROUP BY ALL),
every AS (SELECT id, unnest(range(min(h), max(h) + 1)) AS h FROM hours GROUP BY id),
ends AS (SELECT e.id, e.h, readings, temp_k,
                last_value(CASE WHEN temp_k IS NOT NULL THEN e.h END IGNORE NULLS) OVER before AS h0,
                last_value(temp_k IGNORE NULLS) OVER before AS t0,
                first_value(CASE WHEN temp_k IS NOT NULL THEN e.h END IGNORE NULLS) OVER after AS h1,
                first_value(temp_k IGNORE NULLS) OVER after AS t1
         FROM every e LEFT JOIN hours USING (id, h)
         WINDOW before AS (PARTITION BY e.id ORDER BY e.h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                after AS (PARTITION BY e.id ORDER BY e.h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT id, make_timestamp(h * 3600000000) AS hour, CAST(coalesce(readings, 0) AS BIGINT) AS readings,
       coalesce(temp_k, t0 + (t1 - t0) * (h - h0) / (h1 - h0)) AS temp_k
FROM ends
"""

_UTC_DAY = "DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER)"

DASHBOARD_CUBE_SQL = """
WITH r AS (SELECT id, country_code, CAST(date_trunc('month', make_timestamp(dt * 1000000)) AS DATE) AS month,
                  weather[1].main AS weather_condition, main.temp AS temp
           FROM (SELECT DISTINCT * FROM observations) LEFT JOIN (SELECT location_id AS id, country_code FROM locations) USING (id)
           WHERE dt IS NOT NULL)
SELECT country_code, month, weather_condition, grouping(country_code) = 1 AS all_countries, grouping(month) = 1 AS all_months,
       grouping(weather_condition) = 1 AS all_conditions, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT id) AS BIGINT) AS places, median(temp) AS median_temp_k, max(temp) AS max_temp_k
FROM r GROUP BY CUBE (country_code, month, weather_condition)
"""

HOT_SPELLS_SQL = f"""
WITH highs AS (SELECT id, {_UTC_DAY} AS day, max(main.temp) AS high FROM observations
               WHERE dt IS NOT NULL AND main.temp IS NOT NULL GROUP BY ALL),
limits AS (SELECT id, list_sort(list(high))[CAST((4 * count(*) + 4) // 5 AS BIGINT)] AS limit_k FROM highs GROUP BY id),
hot AS (SELECT id, day, high, limit_k, day - CAST(row_number() OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS run
        FROM highs JOIN limits USING (id) WHERE high > limit_k)
SELECT id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, max(high) AS peak_k, limit_k
FROM hot GROUP BY id, run, limit_k HAVING count(*) >= 3
"""

NEIGHBOUR_CHECK_SQL = """
WITH p AS (SELECT location_id, lat, lon FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
near AS (SELECT a.location_id, b.location_id AS other FROM p a JOIN p b ON a.location_id <> b.location_id
         QUALIFY row_number() OVER (PARTITION BY a.location_id ORDER BY
             round(2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat))
                   * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), 9), b.location_id) <= 5),
h AS (SELECT id, CAST(floor(dt / 3600) AS BIGINT) AS hour, avg(main.temp) AS t FROM (SELECT DISTINCT * FROM observations)
      WHERE dt IS NOT NULL AND main.temp IS NOT NULL GROUP BY ALL),
ref AS (SELECT location_id, hour, median(t) AS r FROM near JOIN h ON id = other GROUP BY ALL HAVING count(*) >= 3)
SELECT location_id, CAST(count(*) AS BIGINT) AS hours, avg(t) AS temp_k, avg(r) AS reference_k, avg(abs(t - r)) AS deviation_k
FROM ref JOIN h ON id = location_id AND h.hour = ref.hour GROUP BY location_id
"""

DISTINCT_SQL = "SELECT DISTINCT * FROM observations"

DAILY_STATION_STATS_SQL = f"""
SELECT id, {_UTC_DAY} AS obs_date, CAST(count(*) AS BIGINT) AS readings,
       min(main.temp) AS min_temp_k, max(main.temp) AS max_temp_k, avg(main.temp) AS avg_temp_k,
       avg(main.humidity) AS avg_humidity
FROM (SELECT DISTINCT * FROM observations) WHERE dt IS NOT NULL GROUP BY ALL
"""

CONDITION_COUNTS_SQL = f"""
SELECT {_UTC_DAY} AS obs_date, weather[1].main AS weather_condition, CAST(count(*) AS BIGINT) AS readings
FROM (SELECT DISTINCT * FROM observations) WHERE dt IS NOT NULL GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
SELECT id, {_UTC_DAY} AS obs_date, CAST(count(*) AS BIGINT) AS late_readings,
       CAST(max(floor((epoch_us(received_at) - dt * 1000000) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM observations
WHERE dt IS NOT NULL AND epoch_us(received_at) > (dt + 3600) * 1000000
GROUP BY ALL
"""

PLACE_COVERAGE_SQL = """
WITH u AS (SELECT DISTINCT id, dt FROM observations WHERE dt IS NOT NULL),
g AS (SELECT id, dt, dt - lag(dt) OVER (PARTITION BY id ORDER BY dt) AS gap FROM u)
SELECT id, CAST(count(*) AS BIGINT) AS readings, make_timestamp(min(dt) * 1000000) AS first_reading,
       make_timestamp(max(dt) * 1000000) AS last_reading, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_seconds
FROM g GROUP BY id
"""

LATEST_PER_PLACE_SQL = """
SELECT id, dt AS timestamp, main.temp AS temperature, main.pressure AS pressure, main.humidity AS humidity,
       wind.speed AS wind_speed, wind.deg AS wind_direction, weather[1].main AS weather_condition, received_at
FROM observations WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, received_at DESC, main.temp DESC NULLS LAST,
                           main.pressure DESC NULLS LAST, main.humidity DESC NULLS LAST, wind.speed DESC NULLS LAST,
                           wind.deg DESC NULLS LAST, weather[1].main DESC NULLS LAST) = 1
"""

LOAD_SQL = """
SELECT dt AS timestamp, main.temp AS temperature, main.pressure AS pressure, main.humidity AS humidity,
       wind.speed AS wind_speed, wind.deg AS wind_direction, weather[1].main AS weather_condition
FROM observations
"""
