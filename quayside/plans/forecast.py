"""Forecast dashboard jobs over stored forecast service replies.

A reply contributes rows when its body is one JSON object, whatever its HTTP status;
each element of ``forecast.forecastday`` becomes one row (an empty or missing array
gives none) and the reply's location and current fields repeat on every row. Any
missing key or JSON null gives null in its column only.

``forecast_refresh`` is the daily full refresh: it flattens every reply into the
seven-column forecast table, lists the replies that are not JSON objects, lands the
rows once as headerless CSV, publishes one CSV file with a header, writes Parquet
partitioned by region (replacing the dataset) and registers a delimited table over
the published file. A rerun leaves the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

from quayside.functions.json import is_json_object, parse_payload
from quayside.functions.text import csv_field, double_text, nfc_key
from quayside.functions.time import day_start, iso_millis_z, parse_local_time, run_timestamp, utc_date
from quayside.operators.lines import bad_values, fields_of, typed_fields, under
from quayside.operators.ordering import latest_by, with_serial
from quayside.operators.sphere import nearest
from quayside.operators.tables import register_external, table_name
from quayside.sources.files import read_csv_typed
from quayside.sources.filesystem import remove_own
from quayside.sources.http import land_replies
from quayside.sources.sinks import write_landing, write_partitioned, write_text_lines
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database, materialize, scratch_path

# Columns of the forecast table, in published order.
FORECAST_COLUMNS = ["region", "latitude", "longitude", "localtime", "max_temp_c", "min_temp_c", "humidity"]
FORECAST_SCHEMA = StructType([
    StructField("region", StringType()), StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()), StructField("localtime", TimestampNTZType()),
    StructField("max_temp_c", DoubleType()), StructField("min_temp_c", DoubleType()),
    StructField("humidity", IntegerType())])
# Types of the delimited table registered over the published CSV.
PUBLISHED_TABLE_SCHEMA = ("region STRING, latitude DOUBLE, longitude DOUBLE, localtime STRING, "
                          "max_temp_c DOUBLE, min_temp_c DOUBLE, humidity DOUBLE")
PUBLISHED_HEADER = ",".join(FORECAST_COLUMNS)
# Positional layout of landed weather lines: (name, type) by position.
LANDING_LAYOUT = [("region", "string"), ("latitude", "double"), ("longitude", "double"),
                  ("localtime", "timestamp_ntz"), ("max_temp_c", "double"), ("min_temp_c", "double"),
                  ("humidity", "int")]
LANDING_FOLDER = "landing/weather/"


def replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_responses")


def forecast_elements(responses: DataFrame) -> DataFrame:
    """One row per forecast element of every JSON-object reply, with the parsed reply
    (``p``), the element (``e``) and its 0-based position ``day_index``."""
    parsed = (responses.where(is_json_object(F.col("body")))
              .select("response_id", "location_id", "region", "requested_at", "status",
                      parse_payload(F.col("body")).alias("p")))
    return parsed.select("response_id", "location_id", "region", "requested_at", "status", "p",
                         F.posexplode("p.forecast.forecastday").alias("day_index", "e"))


def forecast_table(responses: DataFrame) -> DataFrame:
    """The seven-column forecast table keyed by (response_id, day_index)."""
    return flat_rows(responses.where(is_json_object(F.col("body")))
                     .select("response_id", "region", parse_payload(F.col("body")).alias("p")))


def flat_rows(parsed: DataFrame) -> DataFrame:
    """Forecast table rows from parsed JSON-object replies (columns ``p`` and ``region``)."""
    e = parsed.select("response_id", "region", "p", F.posexplode("p.forecast.forecastday").alias("day_index", "e"))
    return e.select(
        "response_id", "day_index", "region",
        F.col("p.location.lat").alias("latitude"),
        F.col("p.location.lon").alias("longitude"),
        parse_local_time(F.col("p.location.localtime")).alias("localtime"),
        F.col("e.day.maxtemp_c").alias("max_temp_c"),
        F.col("e.day.mintemp_c").alias("min_temp_c"),
        F.col("p.current.humidity").alias("humidity"),
    )


def payload_rows(responses: DataFrame) -> DataFrame:
    """Forecast rows with the forecast's own date and the raw local-time text."""
    e = forecast_elements(responses)
    return e.select(
        "response_id", "day_index", "location_id",
        F.try_to_date(F.col("e.date"), "yyyy-MM-dd").alias("forecast_date"),
        F.col("p.location.localtime").alias("localtime_text"),
        F.col("e.day.maxtemp_c").alias("max_temp_c"),
        F.col("e.day.mintemp_c").alias("min_temp_c"),
        F.col("e.day.avghumidity").alias("avg_humidity"),
        F.col("p.current.humidity").alias("humidity"),
    )


# --- the expected results, stated as SQL over the same tables ------------------------

_OBJECT_REPLIES = """
obj AS (SELECT * FROM forecast_responses
        WHERE body IS NOT NULL AND json_valid(body) AND regexp_matches(body, '^\\s*\\{')),
fd AS (SELECT obj.*, unnest(range(0, CAST(coalesce(json_array_length(body, '$.forecast.forecastday'), 0) AS BIGINT))) AS i
       FROM obj),
el AS (SELECT fd.*, json_extract(body, '$.forecast.forecastday[' || i || ']') AS e FROM fd)
"""

FORECAST_REFRESH_SQL = "WITH " + _OBJECT_REPLIES + """
SELECT response_id, CAST(i AS INTEGER) AS day_index, region,
       TRY_CAST(json_extract_string(body, '$.location.lat') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(body, '$.location.lon') AS DOUBLE) AS longitude,
       try_strptime(trim(json_extract_string(body, '$.location.localtime')), '%Y-%m-%d %-H:%M') AS localtime,
       TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c,
       TRY_CAST(json_extract_string(e, '$.day.mintemp_c') AS DOUBLE) AS min_temp_c,
       TRY_CAST(json_extract_string(body, '$.current.humidity') AS INTEGER) AS humidity
FROM el
"""

PAYLOAD_FLATTEN_SQL = "WITH " + _OBJECT_REPLIES + """
SELECT response_id, CAST(i AS INTEGER) AS day_index, location_id,
       TRY_CAST(json_extract_string(e, '$.date') AS DATE) AS forecast_date,
       json_extract_string(body, '$.location.localtime') AS localtime_text,
       TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c,
       TRY_CAST(json_extract_string(e, '$.day.mintemp_c') AS DOUBLE) AS min_temp_c,
       TRY_CAST(json_extract_string(e, '$.day.avghumidity') AS INTEGER) AS avg_humidity,
       TRY_CAST(json_extract_string(body, '$.current.humidity') AS INTEGER) AS humidity
FROM el
"""

RESPONSE_AUDIT_SQL = """
SELECT response_id, location_id, status,
       CASE WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN NOT (json_valid(body) AND regexp_matches(body, '^\\s*\\{')) THEN 'not_json'
            WHEN coalesce(json_array_length(body, '$.forecast.forecastday'), 0) = 0 THEN 'no_forecast'
            ELSE 'ok' END AS outcome,
       CASE WHEN body IS NULL OR body = '' THEN NULL
            WHEN NOT (json_valid(body) AND regexp_matches(body, '^\\s*\\{')) THEN NULL
            ELSE CAST(coalesce(json_array_length(body, '$.forecast.forecastday'), 0) AS INTEGER) END AS forecast_days
FROM forecast_responses
"""

FETCH_STATUS_SQL = """
SELECT response_id, region, status, CAST(octet_length(encode(body)) AS BIGINT) AS body_bytes FROM forecast_responses
"""

RETRY_GROUPS_SQL = """
SELECT location_id, CAST(requested_at AS DATE) AS request_date, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok_attempts,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM forecast_responses GROUP BY location_id, CAST(requested_at AS DATE)
"""

DAY_EXTREMES_SQL = "WITH " + _OBJECT_REPLIES + """,
pf AS (SELECT response_id, location_id, TRY_CAST(json_extract_string(e, '$.date') AS DATE) AS forecast_date,
              TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c,
              TRY_CAST(json_extract_string(e, '$.day.mintemp_c') AS DOUBLE) AS min_temp_c FROM el)
SELECT location_id, forecast_date, max(max_temp_c) AS high_c, min(min_temp_c) AS low_c,
       CAST(count(DISTINCT response_id) AS BIGINT) AS replies
FROM pf WHERE forecast_date IS NOT NULL GROUP BY location_id, forecast_date
"""

LATEST_PER_LOCATION_SQL = "WITH " + _OBJECT_REPLIES + """,
latest AS (SELECT location_id, response_id FROM (SELECT DISTINCT location_id, response_id, requested_at FROM el)
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY requested_at DESC, response_id DESC) = 1)
SELECT el.location_id, CAST(i AS INTEGER) AS day_index, el.response_id, requested_at,
       TRY_CAST(json_extract_string(e, '$.date') AS DATE) AS forecast_date,
       TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c,
       TRY_CAST(json_extract_string(e, '$.day.mintemp_c') AS DOUBLE) AS min_temp_c,
       TRY_CAST(json_extract_string(body, '$.current.humidity') AS INTEGER) AS humidity
FROM el JOIN latest ON el.response_id = latest.response_id
"""

PUBLISHED_CSV_TEXT_SQL = "WITH " + _OBJECT_REPLIES + """,
t AS (SELECT response_id, CAST(i AS INTEGER) AS day_index, region,
       TRY_CAST(json_extract_string(body, '$.location.lat') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(body, '$.location.lon') AS DOUBLE) AS longitude,
       try_strptime(trim(json_extract_string(body, '$.location.localtime')), '%Y-%m-%d %-H:%M') AS lt,
       TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c,
       TRY_CAST(json_extract_string(e, '$.day.mintemp_c') AS DOUBLE) AS min_temp_c,
       TRY_CAST(json_extract_string(body, '$.current.humidity') AS INTEGER) AS humidity FROM el)
SELECT response_id, day_index,
       CASE WHEN regexp_matches(region, '[,"\\r\\n]') THEN '"' || replace(region, '"', '""') || '"' ELSE region END
       || ',' || coalesce(CAST(latitude AS VARCHAR), '') || ',' || coalesce(CAST(longitude AS VARCHAR), '')
       || ',' || coalesce(strftime(lt, '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '')
       || ',' || coalesce(CAST(max_temp_c AS VARCHAR), '') || ',' || coalesce(CAST(min_temp_c AS VARCHAR), '')
       || ',' || coalesce(CAST(humidity AS VARCHAR), '') AS line
FROM t
"""

PARTITIONED_DATASET_SQL = "WITH " + _OBJECT_REPLIES + """
SELECT region, CAST(count(*) AS BIGINT) AS rows,
       max(TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE)) AS max_temp_c_max
FROM el GROUP BY region
"""

EXTERNAL_TABLE_SQL = "WITH " + _OBJECT_REPLIES + """
SELECT region,
       TRY_CAST(json_extract_string(body, '$.location.lat') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(body, '$.location.lon') AS DOUBLE) AS longitude,
       strftime(try_strptime(trim(json_extract_string(body, '$.location.localtime')), '%Y-%m-%d %-H:%M'),
                '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS localtime,
       TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c,
       TRY_CAST(json_extract_string(e, '$.day.mintemp_c') AS DOUBLE) AS min_temp_c,
       CAST(TRY_CAST(json_extract_string(body, '$.current.humidity') AS INTEGER) AS DOUBLE) AS humidity
FROM el
"""

_LANDING_WEATHER = """
w AS (SELECT file_path, line_no, line, string_split(line, ',') AS f FROM landing_files
      WHERE starts_with(file_path, 'landing/weather/') AND ends_with(file_path, '.csv') AND line IS NOT NULL),
v AS (SELECT file_path, line_no, line, f, len(f) AS n, list_transform(f, lambda x: ltrim(x)) AS g FROM w)
"""

LANDING_TYPED_SCAN_SQL = "WITH " + _LANDING_WEATHER + """
SELECT file_path, line_no,
       f[1] AS region,
       CASE WHEN g[2] = 'None' THEN NULL ELSE TRY_CAST(g[2] AS DOUBLE) END AS latitude,
       CASE WHEN g[3] = 'None' THEN NULL ELSE TRY_CAST(g[3] AS DOUBLE) END AS longitude,
       CASE WHEN g[4] = 'None' THEN NULL ELSE try_strptime(trim(g[4]), '%Y-%m-%d %-H:%M') END AS localtime,
       CASE WHEN g[5] = 'None' THEN NULL ELSE TRY_CAST(g[5] AS DOUBLE) END AS max_temp_c,
       CASE WHEN g[6] = 'None' THEN NULL ELSE TRY_CAST(g[6] AS DOUBLE) END AS min_temp_c,
       CASE WHEN g[7] = 'None' THEN NULL ELSE TRY_CAST(g[7] AS INTEGER) END AS humidity
FROM v WHERE n = 7
"""

LANDING_MALFORMED_SQL = "WITH " + _LANDING_WEATHER + """
SELECT file_path, line_no, line, CAST(n AS INTEGER) AS field_count,
       CASE WHEN n <> 7 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM v
WHERE n <> 7 OR (
   (g[2] <> 'None' AND TRY_CAST(g[2] AS DOUBLE) IS NULL) OR (g[3] <> 'None' AND TRY_CAST(g[3] AS DOUBLE) IS NULL)
   OR (g[4] <> 'None' AND try_strptime(trim(g[4]), '%Y-%m-%d %-H:%M') IS NULL)
   OR (g[5] <> 'None' AND TRY_CAST(g[5] AS DOUBLE) IS NULL) OR (g[6] <> 'None' AND TRY_CAST(g[6] AS DOUBLE) IS NULL)
   OR (g[7] <> 'None' AND TRY_CAST(g[7] AS INTEGER) IS NULL))
"""

KEY_COLLISIONS_SQL = """
SELECT norm_key, CAST(count(DISTINCT location_id) AS BIGINT) AS location_ids,
       CAST(count(DISTINCT region) AS BIGINT) AS raw_variants
FROM (SELECT location_id, region, lower(trim(nfc_normalize(region))) AS norm_key FROM locations)
GROUP BY norm_key HAVING count(DISTINCT location_id) > 1 OR count(DISTINCT region) > 1
"""

VS_OBSERVED_SQL = "WITH " + _OBJECT_REPLIES + """,
pf AS (SELECT response_id, CAST(i AS INTEGER) AS day_index, location_id, requested_at,
              TRY_CAST(json_extract_string(e, '$.date') AS DATE) AS forecast_date,
              TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c FROM el),
fc AS (SELECT location_id, forecast_date, max_temp_c AS forecast_high_c FROM pf
       WHERE forecast_date IS NOT NULL AND max_temp_c IS NOT NULL AND requested_at < CAST(forecast_date AS TIMESTAMP)
       QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date
                                  ORDER BY requested_at DESC, response_id DESC, day_index DESC) = 1),
ob AS (SELECT id, DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER) AS d, max(main.temp) - 273.15 AS observed_max_c
       FROM observations WHERE dt IS NOT NULL AND main.temp IS NOT NULL GROUP BY ALL)
SELECT fc.location_id, fc.forecast_date, forecast_high_c, observed_max_c, forecast_high_c - observed_max_c AS error_c
FROM fc JOIN ob ON ob.id = fc.location_id AND ob.d = fc.forecast_date
"""


MAP_FILL_SQL = "WITH " + _OBJECT_REPLIES + """,
places AS (SELECT location_id, lat, lon FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
known AS (SELECT location_id, TRY_CAST(json_extract_string(e, '$.date') AS DATE) AS forecast_date, lat, lon,
                 TRY_CAST(json_extract_string(e, '$.day.maxtemp_c') AS DOUBLE) AS max_temp_c
          FROM el JOIN places USING (location_id) WHERE forecast_date IS NOT NULL AND max_temp_c IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date
                                     ORDER BY requested_at DESC, response_id DESC, i DESC) = 1),
pairs AS (SELECT p.location_id, k.forecast_date, k.location_id AS source_id, k.max_temp_c,
                 2 * 6371 * asin(least(1.0, sqrt(pow(sin(radians(k.lat - p.lat) / 2), 2) + cos(radians(p.lat))
                                                 * cos(radians(k.lat)) * pow(sin(radians(k.lon - p.lon) / 2), 2)))) AS km
          FROM places p CROSS JOIN known k),
ranked AS (SELECT *, min(km) OVER (PARTITION BY location_id, forecast_date) AS least FROM pairs)
SELECT location_id, forecast_date, source_id, km AS distance_km, max_temp_c FROM ranked
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date
                           ORDER BY source_id <> location_id, km >= least + 0.001, source_id) = 1
"""


# --- jobs -----------------------------------------------------------------------------------

def forecast_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    return payload_rows(replies(spark, root))


def response_audit(responses: DataFrame) -> DataFrame:
    """Classify each reply: no_body, not_json, no_forecast or ok, with its day count."""
    body = F.col("body")
    obj = is_json_object(body)
    days_arr = F.from_json(body, "forecast STRUCT<forecastday: ARRAY<STRING>>").getField("forecast") \
        .getField("forecastday")
    days = F.when(days_arr.isNull(), F.lit(0)).otherwise(F.size(days_arr))
    no_body = body.isNull() | (body == F.lit(""))
    outcome = (F.when(no_body, F.lit("no_body")).when(~obj, F.lit("not_json"))
               .when(days == 0, F.lit("no_forecast")).otherwise(F.lit("ok")))
    return responses.select("response_id", "location_id", "status", outcome.alias("outcome"),
                            F.when(~no_body & obj, days).cast("int").alias("forecast_days"))


def forecast_response_audit(spark: SparkSession, root: str) -> DataFrame:
    return response_audit(replies(spark, root))


def forecast_retry_groups(spark: SparkSession, root: str) -> DataFrame:
    """Requests per location and request day: attempts, successes, first and last time."""
    r = replies(spark, root)
    return (r.groupBy("location_id", F.col("requested_at").cast("date").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.coalesce(F.col("status") == 200, F.lit(False))).alias("ok_attempts"),
                 F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")))


def forecast_location_day_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per location and forecast date: highest maximum, lowest minimum, replies seen."""
    rows = payload_rows(replies(spark, root)).where(F.col("forecast_date").isNotNull())
    return (rows.groupBy("location_id", "forecast_date")
            .agg(F.max("max_temp_c").alias("high_c"), F.min("min_temp_c").alias("low_c"),
                 F.count_distinct("response_id").alias("replies")))


def forecast_latest_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard view: the forecast days of each location's latest reply with a forecast.

    One scan and one JSON parse: each task keeps only its latest candidate reply per
    location (with that reply's forecast array) before the shuffle, and only the
    chosen replies are unnested.
    """
    r = replies(spark, root).where(is_json_object(F.col("body")))
    parsed = r.select("location_id", "response_id", "requested_at", parse_payload(F.col("body")).alias("p"))
    with_days = parsed.where(F.size("p.forecast.forecastday") > 0)
    pick = F.max_by(F.struct(F.col("response_id"), F.col("requested_at"), F.col("p.current.humidity").alias("humidity"),
                             F.col("p.forecast.forecastday").alias("days")),
                    F.struct("requested_at", "response_id"))
    latest = with_days.groupBy("location_id").agg(pick.alias("r"))
    days = latest.select("location_id", "r.response_id", "r.requested_at", "r.humidity",
                         F.posexplode("r.days").alias("day_index", "e"))
    return days.select("location_id", "day_index", "response_id", "requested_at",
                       F.try_to_date(F.col("e.date"), "yyyy-MM-dd").alias("forecast_date"),
                       F.col("e.day.maxtemp_c").alias("max_temp_c"), F.col("e.day.mintemp_c").alias("min_temp_c"),
                       "humidity")


def published_lines(table: DataFrame) -> DataFrame:
    """CSV data line of every forecast row: commas, empty field for null, shortest
    round-trip doubles, ISO local time with a literal Z, region quoted only if needed."""
    def num(c):
        return F.coalesce(double_text(F.col(c)), F.lit(""))
    line = F.concat_ws(",", csv_field(F.col("region")), num("latitude"), num("longitude"),
                       F.coalesce(iso_millis_z(F.col("localtime")), F.lit("")),
                       num("max_temp_c"), num("min_temp_c"),
                       F.coalesce(F.col("humidity").cast("string"), F.lit("")))
    return table.select("response_id", "day_index", line.alias("line"))


def refresh(spark: SparkSession, responses: DataFrame, out: str, database: str,
            table: str = "forecast_published", publish_files: int = 1) -> DataFrame:
    """Run the daily full refresh into ``out`` and the catalog ``database``.

    Outputs: ``out/rejected`` (replies whose body is not a JSON object), ``out/landing``
    (headerless CSV), ``out/published`` (one CSV file with a header), ``out/by_region``
    (Parquet, one directory per region) and the table ``database.table`` over the
    published file. The flat rows are computed once and staged, so each sink reads
    the staged rows instead of re-parsing JSON. ``publish_files > 1`` publishes that
    many CSV files (each with the header) written in parallel instead of one.
    """
    # each body is parsed once; the rejected list and the flat rows both come from it
    parsed_path = f"{out}/parsed"
    (responses.select("response_id", "location_id", "region", "requested_at", "status",
                      is_json_object(F.col("body")).alias("is_object"), parse_payload(F.col("body")).alias("p"))
     .write.mode("overwrite").parquet(parsed_path))
    parsed = spark.read.parquet(parsed_path)
    (parsed.where(~F.col("is_object")).select("response_id", "location_id", "region", "status")
     .write.mode("overwrite").parquet(f"{out}/rejected"))

    staged_path = f"{out}/rows"
    flat_rows(parsed.where(F.col("is_object"))).write.mode("overwrite").parquet(staged_path)
    rows = spark.read.parquet(staged_path)

    write_landing(rows.select(*FORECAST_COLUMNS), f"{out}/landing")
    write_text_lines(published_lines(rows), f"{out}/published", header=PUBLISHED_HEADER, files=publish_files)
    write_by_region(rows, f"{out}/by_region")
    register_external(spark, table_name(database, table), PUBLISHED_TABLE_SCHEMA, f"{out}/published", header=True,
                      recursive=publish_files > 1)
    return rows


def replies_from_service(spark: SparkSession, locations: DataFrame, url_for, out: str, fetcher=None,
                         partitions: int = 8, at=None) -> DataFrame:
    """Request one forecast per distinct region name of ``locations`` (bounded by
    ``partitions`` concurrent requests), land the replies once under ``out`` and give
    each location its region's reply as a stored-reply row: response_id (dense, by
    region then location), location_id, region, requested_at (the run time), status
    and body."""
    landed = land_replies(spark, locations, "region", url_for, f"{out}/fetched", fetcher, partitions)
    rows = (locations.select("location_id", "region")
            .join(landed.select(F.col("key").alias("region"), "status", "body"), "region")
            .withColumn("requested_at", run_timestamp(at)))
    numbered = with_serial(rows, ["region", "location_id"], name="response_id")
    return numbered.select("response_id", "location_id", "region", "requested_at", "status", "body")


def fetch_status(spark: SparkSession, requests: DataFrame, out: str, **options) -> DataFrame:
    """Fetch the ``url`` of every request (``response_id``, ``region``, ``url``), land the replies under ``out`` and
    report each one's status and the size of its body in bytes. ``options`` are those of ``land_replies``."""
    landed = land_replies(spark, requests, "response_id", "url", f"{out}/fetched", **options)
    return requests.select("response_id", "region").join(
        landed.select(F.col("key").cast("long").alias("response_id"), "status",
                      F.octet_length("body").cast("long").alias("body_bytes")), "response_id")


def refresh_from_service(spark: SparkSession, locations: DataFrame, url_for, out: str, database: str,
                         fetcher=None, partitions: int = 8, at=None) -> DataFrame:
    """The whole daily refresh: fetch, flatten, land, publish, partition and register."""
    replies_df = replies_from_service(spark, locations, url_for, out, fetcher, partitions, at)
    return refresh(spark, replies_df, out, database)


def forecast_refresh(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "forecast_refresh")
    db = fresh_database(spark, "forecast")
    return refresh(spark, replies(spark, root), out, db)


def forecast_published_csv_text(spark: SparkSession, root: str) -> DataFrame:
    """Published CSV data lines keyed by (response_id, day_index); the file is written too."""
    out = scratch_path(spark, "forecast_published")
    staged = f"{out}/rows"
    forecast_table(replies(spark, root)).write.parquet(staged)
    lines = published_lines(spark.read.parquet(staged))
    write_text_lines(lines, f"{out}/published", header=PUBLISHED_HEADER)
    return lines


def region_key(region):
    """Partition value of a region: the SHA-256 of its text, which suits any file system
    whatever the text holds. The exact region stays in the data."""
    return F.sha2(region, 256)


def write_by_region(rows: DataFrame, path: str) -> None:
    """The forecast table as Parquet with one directory per region, replacing the dataset."""
    write_partitioned(rows.select(*FORECAST_COLUMNS).withColumn("region_key", region_key(F.col("region"))),
                      path, ["region_key"])


def read_partitioned(spark: SparkSession, path: str, region: str | None = None) -> DataFrame:
    """Read the region-partitioned forecast dataset with its declared types (no
    partition type inference). With ``region`` only that region's directory is read:
    the filter on the partition key is pruned at planning time."""
    schema = StructType(FORECAST_SCHEMA.fields + [StructField("region_key", StringType())])
    df = spark.read.schema(schema).parquet(path)
    if region is not None:
        df = df.where((F.col("region_key") == region_key(F.lit(region))) & (F.col("region") == F.lit(region)))
    return df.select(*FORECAST_COLUMNS)


def forecast_partitioned_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rows and greatest maximum per region partition, as read back from Parquet."""
    out = scratch_path(spark, "forecast_partitioned")
    # the flat rows are staged once: the region write samples its range bounds in a
    # pass of its own, which would otherwise parse every reply a second time
    staged = f"{out}_rows"
    forecast_table(replies(spark, root)).write.mode("overwrite").parquet(staged)
    write_by_region(spark.read.parquet(staged), out)
    remove_own(spark, staged)
    back = read_partitioned(spark, out)
    return back.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.max("max_temp_c").alias("max_temp_c_max"))


def forecast_external_table(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the delimited table registered over the published CSV."""
    out = scratch_path(spark, "forecast_external")
    db = fresh_database(spark, "forecast_external")
    refresh(spark, replies(spark, root), out, db)
    return spark.table(table_name(db, "forecast_published"))


def landing_weather_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "landing_files")
    return lines.where(under(LANDING_FOLDER) & F.col("line").isNotNull()).select("file_path", "line_no", "line")


def typed_landing(lines: DataFrame) -> DataFrame:
    """Seven-field weather lines typed by position: the region as written, 'None' and bad values of the others null."""
    f = fields_of(F.col("line"))
    return (lines.where(F.size(f) == len(LANDING_LAYOUT))
            .select("file_path", "line_no", *typed_fields(f, LANDING_LAYOUT, null_text="None")))


def malformed_landing(lines: DataFrame) -> DataFrame:
    """Weather lines with the wrong field count or a value of the wrong type."""
    f = fields_of(F.col("line"))
    n = F.size(f)
    reason = F.when(n != len(LANDING_LAYOUT), F.lit("field_count")).when(
        bad_values(f, LANDING_LAYOUT, null_text="None"), F.lit("bad_value"))
    return (lines.select("file_path", "line_no", "line", n.cast("int").alias("field_count"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def forecast_landing_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    return typed_landing(landing_weather_lines(spark, root))


def forecast_landing_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined weather lines, written apart from the typed table and read back."""
    out = scratch_path(spark, "forecast_landing")
    lines = landing_weather_lines(spark, root)
    typed_landing(lines).write.parquet(f"{out}/typed")
    malformed_landing(lines).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Typed positional scan of landed forecast CSV files."""
    return read_csv_typed(spark, path, FORECAST_SCHEMA)


def location_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Request names that collide once accents form, case and edge spaces are ignored.

    The Unicode key is computed once per distinct region text, then joined back.
    """
    loc = read_table(spark, root, "locations").select("location_id", "region")
    keys = loc.select("region").distinct().withColumn("norm_key", nfc_key(F.col("region")))
    keyed = loc.join(keys, "region")
    return (keyed.groupBy("norm_key")
            .agg(F.count_distinct("location_id").alias("location_ids"),
                 F.count_distinct("region").alias("raw_variants"))
            .where((F.col("location_ids") > 1) | (F.col("raw_variants") > 1)))


def observed_highs(obs: DataFrame) -> DataFrame:
    """The highest temperature (Celsius) observed at each location and UTC day."""
    return (obs.where(F.col("dt").isNotNull() & F.col("main.temp").isNotNull())
            .groupBy(F.col("id").alias("location_id"), utc_date(F.col("dt")).alias("obs_date"))
            .agg((F.max("main.temp") - F.lit(273.15)).alias("observed_max_c")))


def dated_forecasts(responses: DataFrame) -> DataFrame:
    """Forecast days that name their date, with the request they answer."""
    e = forecast_elements(responses).select(
        "location_id", F.try_to_date(F.col("e.date"), "yyyy-MM-dd").alias("forecast_date"), "requested_at", "response_id",
        "day_index", F.col("e.day.maxtemp_c").alias("max_temp_c"), F.col("e.day.mintemp_c").alias("min_temp_c"))
    return e.where(F.col("forecast_date").isNotNull())


def highs_before_day(responses: DataFrame) -> DataFrame:
    """Each location's forecast high for a day, from the latest reply asked for before that day began."""
    before = dated_forecasts(responses).where(F.col("max_temp_c").isNotNull()
                                              & (F.col("requested_at") < day_start(F.col("forecast_date"))))
    return latest_by(before, ["location_id", "forecast_date"], ["requested_at", "response_id", "day_index"],
                     ["max_temp_c"]).withColumnRenamed("max_temp_c", "forecast_high_c")


def forecast_vs_observed(spark: SparkSession, root: str) -> DataFrame:
    """Each location's forecast high for a day, from the latest reply made before that
    day began, against the day's highest observed temperature (kelvin to Celsius).

    Removing repeated observations cannot change a maximum, so the observed side is a
    plain partial aggregate; both sides are reduced before they are joined.
    """
    fc = highs_before_day(replies(spark, root))
    ob = observed_highs(read_table(spark, root, "observations")).withColumnRenamed("obs_date", "forecast_date")
    return (fc.join(ob, ["location_id", "forecast_date"])
            .select("location_id", "forecast_date", "forecast_high_c", "observed_max_c",
                    (F.col("forecast_high_c") - F.col("observed_max_c")).alias("error_c")))


def fill_map(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """A forecast high for every location with coordinates and every date that any of them has a forecast for.

    A location without a forecast for a date borrows that of the nearest location which has one;
    ``source_id`` names it. A location's newest forecast counts.
    """
    places = locations.where("lat IS NOT NULL AND lon IS NOT NULL").select("location_id", "lat", "lon")
    highs = latest_by(dated_forecasts(responses).where(F.col("max_temp_c").isNotNull()), ["location_id", "forecast_date"],
                      ["requested_at", "response_id", "day_index"], ["max_temp_c"])
    known = materialize(highs.join(places, "location_id"))
    dates = [r[0] for r in known.select("forecast_date").distinct().collect()]  # one value for each day
    every = places.withColumn("forecast_date", F.explode(F.array(*[F.lit(d) for d in dates]).cast("array<date>")))
    missing = every.join(known.select("location_id", "forecast_date"), ["location_id", "forecast_date"], "left_anti")
    source = known.select(F.col("location_id").alias("source_id"), "forecast_date", "max_temp_c")
    borrowed = nearest(missing, known, ["forecast_date"], "location_id").join(source, ["source_id", "forecast_date"])
    columns = ["location_id", "forecast_date", "source_id", "distance_km", "max_temp_c"]
    own = known.withColumn("source_id", F.col("location_id")).withColumn("distance_km", F.lit(0.0))
    return own.select(columns).unionByName(borrowed.select(columns))


def forecast_map_fill(spark: SparkSession, root: str) -> DataFrame:
    """The forecast map without gaps."""
    return fill_map(replies(spark, root), read_table(spark, root, "locations"))
