"""A log of weather readings that stays small.

Readings are logged as they stream in. Those received before a cut-off count only through the newest one of
each place, so whole batches of them are folded into a base while the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import ntz_literal
from quayside.streaming.changelog import BATCH, changelog_writer, fold, newest_base, read_log, run_until_caught_up
from quayside.streaming.replies import READING_SCHEMA, parquet_stream

COLUMNS = ["id", "dt", "received_at", "temp_k"]

LOG_COMPACTION_SQL = """
WITH r AS (SELECT DISTINCT id, dt, received_at, main.temp AS temp_k, received_at < TIMESTAMP '2024-03-25' AS old
           FROM observations WHERE dt IS NOT NULL)
SELECT id, 'base' AS kind, dt, received_at, temp_k FROM r WHERE old
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, received_at DESC, temp_k DESC NULLS LAST) = 1
UNION ALL SELECT id, 'change', dt, received_at, temp_k FROM r WHERE NOT old
"""


def newest_of_place(readings: DataFrame) -> DataFrame:
    """Each place's reading with the latest time; ties by arrival, then by temperature, null lowest."""
    pick = F.max(F.struct("dt", "received_at", "temp_k", *([BATCH] if BATCH in readings.columns else [])))
    return readings.groupBy("id").agg(pick.alias("_newest")).select("id", "_newest.*")


def fold_readings(spark: SparkSession, path: str, cut_off: str, before: int) -> None:
    """Fold the log's batches before number ``before``, up to the first that holds a reading received since ``cut_off``."""
    last = newest_base(spark, path)[0]
    new = spark.read.parquet(path).where((F.col(BATCH) > last) & (F.col(BATCH) < before))
    first_open = new.where(F.col("received_at") >= ntz_literal(cut_off)).agg(F.min(BATCH)).first()[0]
    fold(spark, path, newest_of_place, (before if first_open is None else first_open) - 1)


def log_readings(spark: SparkSession, folder: str, path: str, checkpoint: str, cut_off: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch up on the reading files in ``folder``, log them at ``path``, fold what is old, and return the log.

    The log has one row of kind ``base`` per place, its newest reading received before ``cut_off``, and one of kind
    ``change`` per distinct reading received since. Readings without a time are left out. How often and how
    far the log was folded makes no difference.
    """
    write = changelog_writer(path)

    def log_batch(batch: DataFrame, number: int) -> None:
        write(batch.distinct(), number)
        fold_readings(batch.sparkSession, path, cut_off, before=number)  # this batch may be written again

    readings = parquet_stream(spark, folder, READING_SCHEMA, max_files_per_trigger).where("dt IS NOT NULL")
    run_until_caught_up(readings.select("id", "dt", "received_at", F.col("main.temp").alias("temp_k"))
                        .writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint))
    return read_readings(spark, path, cut_off)


def read_readings(spark: SparkSession, path: str, cut_off: str) -> DataFrame:
    log = read_log(spark, path).select(COLUMNS)
    old = F.col("received_at") < ntz_literal(cut_off)
    columns = ["id", "kind", "dt", "received_at", "temp_k"]
    return (newest_of_place(log.where(old)).withColumn("kind", F.lit("base")).select(columns)
            .unionByName(log.where(~old).distinct().withColumn("kind", F.lit("change")).select(columns)))
