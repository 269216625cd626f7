"""The current sales table, kept from landed files, and the demand forecast learnt from it.

Files correct each other: the newest one that names a date, store and item holds its sales. The table
stores with each row the file and line it came from, so files can be loaded in any number of runs.

Demand is the mean of all sales plus the effects of the store, the item, both together and the weekday.
An effect is shrunken by how much its groups differ beyond chance. So noise is not learnt, and a new
store or item gets the estimate of an average one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.tables import ensure_table, merge_newest, table_name
from quayside.plans.landing import SALES_FOLDER, file_manifest, landing_lines, resent_files, sales_rows
from quayside.workspace import fresh_database, materialize, scratch_path

KEY = ["date", "store", "item"]
VERSION = ["modified_at", "file_path", "line_no"]
SALES_SCHEMA = ("date DATE, store INT, item INT, sales INT, modified_at TIMESTAMP_NTZ, file_path STRING, line_no INT, "
                "month DATE")
#: Days at the end of the sales on which a model is proved.
HELD_OUT_DAYS = 14
# What demand depends on, and the SQL expression of its value for a row.
EFFECTS = {
    "store": "CAST(store AS STRING)",
    "item": "CAST(item AS STRING)",
    "store and item": "concat_ws('/', store, item)",
    "weekday": "CAST(weekday(date) AS STRING)",
}
MODEL_SCHEMA = "effect STRING, value STRING, amount DOUBLE"

log = logging.getLogger(__name__)

TABLE_LOAD_SQL = """
WITH content AS (SELECT file_path, max(modified_at) AS modified_at, string_agg(line, chr(10) ORDER BY line_no) AS content,
                        count(*) AS n FROM landing_files WHERE line_no >= 1 GROUP BY file_path),
resent AS (SELECT file_path FROM (SELECT file_path, first_value(file_path) OVER
             (PARTITION BY content, n ORDER BY modified_at, file_path) AS o FROM content) WHERE file_path <> o),
f AS (SELECT file_path, modified_at, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS v FROM landing_files
      WHERE line_no > 1 AND starts_with(file_path, 'landing/sales/') AND ends_with(file_path, '.csv')
        AND file_path NOT IN (SELECT file_path FROM resent)),
s AS (SELECT CASE WHEN regexp_full_match(v[1], '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(v[1] AS DATE) END AS date,
             TRY_CAST(v[2] AS INTEGER) AS store, TRY_CAST(v[3] AS INTEGER) AS item, TRY_CAST(v[4] AS INTEGER) AS sales,
             file_path, modified_at, line_no FROM f)
SELECT date, store, item, sales, file_path, line_no FROM s
WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, store, item ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
"""


def load_sales(spark: SparkSession, lines: DataFrame, table: str, files: DataFrame | None = None) -> None:
    """Bring ``table`` up to date with the sales files catalogued in ``lines``; it is created if absent.

    With ``files`` (a column ``file_path``) only those are loaded. Exact copies of earlier files are left out,
    as they would undo corrections made in between; ``lines`` must hold the earlier files to tell. Rows without
    date, store or item go to the table ``<table>_rejected``, once each, however often they are loaded.
    """
    rejected = f"{table.rstrip('`')}_rejected" + ("`" if table.endswith("`") else "")
    ensure_table(spark, table, SALES_SCHEMA, partition_by=["month"])
    ensure_table(spark, rejected, SALES_SCHEMA, partition_by=["month"])
    times = file_manifest(lines.where(F.col("file_path").startswith(SALES_FOLDER))).select("file_path", "modified_at")
    if files is not None:
        times = times.join(files.select("file_path").distinct(), "file_path", "left_semi")
    rows = sales_rows(lines).join(times.join(resent_files(lines), "file_path", "left_anti"), "file_path")
    complete = F.col("date").isNotNull() & F.col("store").isNotNull() & F.col("item").isNotNull()
    merge_newest(spark, table, rows.where(complete).withColumn("month", F.trunc("date", "month").cast("date")),
                 KEY, VERSION, "month")
    # rejected rows may have no date, so they lie by the month of their file
    merge_newest(spark, rejected, rows.where(~complete).withColumn("month", F.trunc("modified_at", "month").cast("date")),
                 ["file_path", "line_no"], ["modified_at"], "month")


def sales_table_load(spark: SparkSession, root: str) -> DataFrame:
    """The sales table after loading all landed files."""
    table = table_name(fresh_database(spark, "sales"), "sales")
    load_sales(spark, landing_lines(spark, root), table)
    return spark.table(table).select(*KEY, "sales", "file_path", "line_no")


def less_effect(rows: DataFrame, column: str, effect: str, amounts: DataFrame) -> DataFrame:
    """Take from ``column`` what ``amounts`` has for each row's value of ``effect``; nothing for a value it lacks."""
    known = amounts.select(F.col("value").alias("_value"), F.col("amount").alias("_amount"))
    return (rows.withColumn("_value", F.expr(EFFECTS[effect])).join(known, "_value", "left")
            .withColumn(column, F.col(column) - F.coalesce("_amount", F.lit(0.0))).drop("_value", "_amount"))


def fit_demand(sales: DataFrame) -> DataFrame:
    """Learn a model from rows of date, store, item and sales: one row with the mean, and one for each value
    of each effect that differs beyond chance. Without rows the model is empty.

    Effects are learnt one after another from what the earlier ones leave over. Only sums over all
    values of an effect reach the driver.
    """
    spark = sales.sparkSession
    mean = sales.agg(F.avg("sales")).first()[0]
    if mean is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    model = spark.createDataFrame([("mean", None, mean)], MODEL_SCHEMA)
    rest = sales.select(*KEY, (F.col("sales") - mean).alias("rest"))
    for effect, value in EFFECTS.items():
        groups = materialize(rest.groupBy(F.expr(value).alias("value")).agg(
            F.count("*").alias("n"), F.avg("rest").alias("mean"), F.sum(F.col("rest") ** 2).alias("squares")))
        of = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("rows"), F.sum(F.col("n") ** 2).alias("n_squares"),
                        F.sum("squares").alias("squares"), F.sum(F.col("n") * F.col("mean") ** 2).alias("between")).first()
        if of.groups < 2 or of.rows == of.groups:
            continue  # nothing to compare, or no repeats to tell an effect from chance
        chance = (of.squares - of.between) / (of.rows - of.groups)
        real = (of.between - (of.groups - 1) * chance) / (of.rows - of.n_squares / of.rows)
        if real > 0:
            amounts = groups.select(F.lit(effect).alias("effect"), "value",
                                    (F.col("mean") * real / (real + chance / F.col("n"))).alias("amount"))
            model = model.unionByName(amounts)
            rest = less_effect(rest, "rest", effect, amounts)
    return model


def predict_demand(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows``, which have date, store and item, with the column ``predicted``; no rows if the model is empty."""
    means = [r.amount for r in model.where("effect = 'mean'").collect()]
    out = rows.withColumn("predicted", F.lit(-means[0] if means else None).cast("double")).where(F.lit(bool(means)))
    for effect in EFFECTS:
        out = less_effect(out, "predicted", effect, model.where(F.col("effect") == effect))
    return out.withColumn("predicted", -F.col("predicted"))


def prove_demand(sales: DataFrame, path: str, days: int = HELD_OUT_DAYS) -> DataFrame:
    """Learn demand from all but the last ``days`` days of ``sales`` and predict those.

    Saves the model at ``path/model``, and at ``path/report`` its mean absolute error beside that of
    predicting the mean of the training sales everywhere. Returns the predictions with the actual sales.
    """
    spark = sales.sparkSession
    known = sales.where("sales IS NOT NULL").select(*KEY, "sales")
    last = known.agg(F.max("date")).first()[0]
    held_out = F.col("date") > F.date_sub(F.lit(last).cast("date"), days)
    fit_demand(known.where(~held_out)).write.mode("overwrite").parquet(f"{path}/model")
    model = spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/model")
    found = predict_demand(known.where(held_out), model)
    mean = F.lit(next((r.amount for r in model.where("effect = 'mean'").collect()), None)).cast("double")
    error = [F.avg(F.abs(F.col("sales") - of)).alias(name)
             for name, of in (("mean_error", F.col("predicted")), ("mean_error_of_mean", mean))]
    found.agg(F.count("*").alias("rows"), *error).write.mode("overwrite").parquet(f"{path}/report")
    log.info("demand of the last %s days: %s", days, spark.read.parquet(f"{path}/report").first())
    return found.select(*KEY, F.col("sales").alias("actual"), "predicted")


def sales_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Demand per store and item on the last 14 days, as a model of all earlier days predicts it."""
    return prove_demand(sales_table_load(spark, root), scratch_path(spark, "sales_demand"))
