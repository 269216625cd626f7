"""Order exports by day, backfills and order-table reports.

``daily_order_export`` writes one CSV object per day of a half-open date range,
``<root>/orders/<yyyyMMdd>.txt``, in one pass over the range: one range scan with the
date filter pushed to Parquet, one shuffle on the day, and all days written in
parallel. A day without orders gets a header-only object, a rerun replaces only the
objects of the days it covers, and a backfill equals the single-day runs. Without
catch-up only the last day of the range is exported, as a scheduler that skips missed
runs would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import csv_field, double_text
from quayside.functions.time import date_keys, day_start, nodash, seconds_text
from quayside.operators.lines import convert, strip_cr
from quayside.operators.ordering import top_n, with_serial
from quayside.operators.slices import daily_slices, day_range, run_days
from quayside.operators.tables import create_table_as, table_name
from quayside.sources.files import list_manifest
from quayside.sources.sinks import export_slices
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database, scratch_path

EXPORT_COLUMNS = ["order_id", "order_date", "item", "quantity", "unit_price", "updated_at"]
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)
# Date range of the registered export and slice jobs: [start, end).
RANGE_START, RANGE_END = "2024-01-01", "2024-04-01"


def day_totals(spark: SparkSession, orders: DataFrame, start, end) -> DataFrame:
    """Every day of the range with its date keys, order count and total quantity."""
    counts = (daily_slices(orders, "order_date", start, end)
              .groupBy("order_date")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("total_quantity")))
    days = day_range(spark, start, end)
    return (days.join(counts, days.ds == counts.order_date, "left")
            .select("ds", *date_keys(F.col("ds")), F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
                    F.col("total_quantity").cast("long")))


def export_record(orders: DataFrame) -> DataFrame:
    """The CSV record of each order: null is an empty field, dates yyyy-MM-dd,
    timestamps to the second, shortest round-trip doubles, text quoted only when it
    holds a comma, double quote, CR or LF."""
    def text(c):
        return F.coalesce(c, F.lit(""))
    record = F.concat_ws(",", F.col("order_id").cast("string"), text(F.col("order_date").cast("string")),
                         csv_field(F.col("item")), text(F.col("quantity").cast("string")),
                         text(double_text(F.col("unit_price"))), text(seconds_text(F.col("updated_at"))))
    return orders.select("order_date", record.alias("record"))


def export_days(spark: SparkSession, orders: DataFrame, root: str, start, end, catchup: bool = True,
                folder: str = "orders") -> DataFrame:
    """Export each day of ``[start, end)`` (or, without ``catchup``, only its last day)
    to ``<root>/<folder>/<yyyyMMdd>.txt`` with CRLF record ends and a header.

    Returns the exported records as ``(file_name, record)``, read from the staged
    rendering the objects were written from.
    """
    s, e = run_days(start, end, catchup)
    days = day_range(spark, s, e)
    rows = export_record(daily_slices(orders, "order_date", s, e))
    records = (days.select(nodash(F.col("ds")).alias("slice"), F.lit(0).alias("_o"),
                           F.lit(EXPORT_HEADER).alias("record"))
               .unionByName(rows.select(nodash(F.col("order_date")).alias("slice"), F.lit(1).alias("_o"),
                                        "record")))
    staging = scratch_path(spark, "export_records")
    records.write.parquet(staging)
    staged = spark.read.parquet(staging)
    export_slices(staged, root, folder=folder)
    return staged.select(F.concat(F.lit(f"{folder}/"), F.col("slice"), F.lit(".txt")).alias("file_name"),
                         "record")


def daily_order_export(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "daily_export")
    return export_days(spark, read_table(spark, root, "shop_orders"), out, RANGE_START, RANGE_END)


def order_export_latest_only(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "latest_export")
    return export_days(spark, read_table(spark, root, "shop_orders"), out, RANGE_START, RANGE_END, catchup=False)


def export_manifest(spark: SparkSession, records: DataFrame, root: str, folder: str = "orders") -> DataFrame:
    """Per exported object: its name, record count (header included) and size in
    bytes as stored, read from the file system's listing of the written objects."""
    listing = list_manifest(spark, f"{root.rstrip('/')}/{folder}", "*.txt").select(
        F.concat(F.lit(f"{folder}/"), F.regexp_extract(F.col("path"), r"([^/]+)$", 1)).alias("file_name"),
        F.col("length").alias("bytes"))
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(listing, "file_name", "full_outer").select("file_name", "records", "bytes")


def order_export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation of a backfill: every day object with its records and bytes."""
    out = scratch_path(spark, "export_manifest")
    records = export_days(spark, read_table(spark, root, "shop_orders"), out, RANGE_START, RANGE_END)
    return export_manifest(spark, records, out)


def restore_orders(spark: SparkSession, root: str, table: str, folder: str = "orders") -> DataFrame:
    """Rebuild the orders from the export files under ``<root>/<folder>`` as the table ``table``, and return it.

    Values come back as exported; an empty field is null. A record is read whole, however many lines its item
    spans. Records that don't have the six columns, or a value of another type, are kept apart with their
    file's name, in ``<table>_misfits``. The orders table itself is not consulted.
    """
    schema = ", ".join(f"{c} STRING" for c in EXPORT_COLUMNS) + ", misfit STRING"
    # with "\n" as the separator, line breaks in items stay as they are; the last field keeps the record's "\r"
    files = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", "\n")
             .option("columnNameOfCorruptRecord", "misfit").csv(f"{root.rstrip('/')}/{folder}/*.txt"))
    raw = files.withColumn("updated_at", F.nullif(strip_cr(F.col("updated_at")), F.lit(""))).select("*", F.concat(F.lit(f"{folder}/"), F.col("_metadata.file_name")).alias("file_name"))
    types = {"order_id": "long", "order_date": "date", "quantity": "int", "unit_price": "double", "updated_at": "timestamp_ntz"}
    typed = {c: convert(F.col(c), t, "yyyy-MM-dd HH:mm:ss") for c, t in types.items()}
    fits = F.col("misfit").isNull() & F.col("order_id").isNotNull()
    for c, value in typed.items():
        fits = fits & (F.col(c).isNull() | value.isNotNull())
    staged = scratch_path(spark, "restored")
    raw.withColumn("fits", fits).write.parquet(staged)  # the files are parsed once
    read = spark.read.parquet(staged)
    orders = read.where("fits").select(*[typed.get(c, F.col(c)).alias(c) for c in EXPORT_COLUMNS], "file_name")
    create_table_as(spark, table, orders, refresh=True)
    record = F.coalesce("misfit", F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in EXPORT_COLUMNS]))
    misfits = f"{table.rstrip('`')}_misfits" + ("`" if table.endswith("`") else "")
    create_table_as(spark, misfits, read.where("NOT fits").select("file_name", record.alias("record")), refresh=True)
    return spark.table(table)


def order_export_restore(spark: SparkSession, root: str) -> DataFrame:
    """Export all days, and rebuild the orders from the files alone."""
    out = scratch_path(spark, "restore")
    export_days(spark, read_table(spark, root, "shop_orders"), out, RANGE_START, RANGE_END)
    return restore_orders(spark, out, table_name(fresh_database(spark, "restore"), "orders"))


def order_daily_slices(spark: SparkSession, root: str) -> DataFrame:
    return day_totals(spark, read_table(spark, root, "shop_orders"), RANGE_START, RANGE_END)


def order_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Days whose orders were written after the day closed: their export is stale."""
    o = read_table(spark, root, "shop_orders")
    late = o.where(F.col("order_date").isNotNull()
                   & (F.col("updated_at") >= day_start(F.date_add(F.col("order_date"), 1))))
    return late.groupBy("order_date").agg(F.count(F.lit(1)).alias("late_rows"),
                                          F.max("updated_at").alias("last_update"))


def order_top_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` items with the largest total quantity (exact item text)."""
    o = read_table(spark, root, "shop_orders")
    totals = o.groupBy("item").agg(F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("orders"))
    ranked = top_n(totals, n, [F.col("total_quantity").desc_nulls_last(), F.col("item").asc_nulls_last()])
    return ranked.select(F.col("rank").cast("int"), "item", "total_quantity", "orders")


def order_serial_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Dense serials in write order (updated_at, then order_id)."""
    o = read_table(spark, root, "shop_orders").select("order_id", "updated_at")
    return with_serial(o, ["updated_at", "order_id"]).select("order_id", "serial")


_DAYS = """days AS (SELECT CAST(d AS DATE) AS ds
                    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d))"""

DAILY_SLICES_SQL = "WITH " + _DAYS + """
SELECT ds, strftime(ds, '%Y%m%d') AS ds_nodash, strftime(ds + 1, '%Y%m%d') AS next_ds_nodash,
       CAST(count(o.order_id) AS BIGINT) AS orders, CAST(sum(o.quantity) AS BIGINT) AS total_quantity
FROM days LEFT JOIN shop_orders o ON o.order_date = days.ds GROUP BY ds
"""

_RECORDS = """
recs AS (
  SELECT ds AS d, 'order_id,order_date,item,quantity,unit_price,updated_at' AS record FROM days
  UNION ALL
  SELECT order_date,
         CAST(order_id AS VARCHAR) || ',' || coalesce(CAST(order_date AS VARCHAR), '') || ',' ||
         coalesce(CASE WHEN regexp_matches(item, '[,"\\r\\n]') THEN '"' || replace(item, '"', '""') || '"'
                       ELSE item END, '') || ',' ||
         coalesce(CAST(quantity AS VARCHAR), '') || ',' || coalesce(CAST(unit_price AS VARCHAR), '') || ',' ||
         coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), '')
  FROM shop_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2024-04-01')
"""

DAILY_EXPORT_SQL = "WITH " + _DAYS + "," + _RECORDS + """
SELECT 'orders/' || strftime(d, '%Y%m%d') || '.txt' AS file_name, record FROM recs
"""

EXPORT_LATEST_SQL = "WITH " + _DAYS + "," + _RECORDS + """
SELECT 'orders/' || strftime(d, '%Y%m%d') || '.txt' AS file_name, record FROM recs WHERE d = DATE '2024-03-31'
"""

EXPORT_MANIFEST_SQL = "WITH " + _DAYS + "," + _RECORDS + """
SELECT 'orders/' || strftime(d, '%Y%m%d') || '.txt' AS file_name, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(octet_length(encode(record)) + 2) AS BIGINT) AS bytes
FROM recs GROUP BY d
"""

EXPORT_RESTORE_SQL = """
SELECT order_id, order_date, nullif(item, '') AS item, quantity, unit_price, date_trunc('second', updated_at) AS updated_at,
       'orders/' || strftime(order_date, '%Y%m%d') || '.txt' AS file_name
FROM shop_orders WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2024-04-01'
"""

LATE_ROWS_SQL = """
SELECT order_date, CAST(count(*) AS BIGINT) AS late_rows, max(updated_at) AS last_update
FROM shop_orders
WHERE order_date IS NOT NULL AND updated_at >= CAST(order_date + 1 AS TIMESTAMP)
GROUP BY order_date
"""

TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, item ASC NULLS LAST) AS INTEGER) AS rank,
       item, total_quantity, orders
FROM (SELECT item, CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS orders
      FROM shop_orders GROUP BY item)
ORDER BY rank LIMIT 10
"""

SERIAL_NUMBERS_SQL = """
SELECT order_id, CAST(row_number() OVER (ORDER BY updated_at, order_id) AS BIGINT) AS serial FROM shop_orders
"""
