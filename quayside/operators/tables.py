"""Keyed catalog tables: create, append, copy, drop, key checks and scoped rewrites.

Rows never pass through the driver. Parquet tables have no DELETE or MERGE, so
changes to existing rows are done by rewriting only the partitions they touch:
the new content of those partitions is staged under the shared folder first (a
table cannot be overwritten while it is being read), then written back with dynamic
partition overwrite, and partitions left with no rows are dropped.
"""

from __future__ import annotations

import contextlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.time import run_timestamp
from quayside.operators.ordering import latest_by, with_serial
from quayside.sources.filesystem import remove_own
from quayside.workspace import scratch_path


def table_name(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def _ddl(schema: str | StructType) -> str:
    return schema if isinstance(schema, str) else schema.toDDL()


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def ensure_table(spark: SparkSession, name: str, schema: str | StructType,
                 partition_by: Sequence[str] = (), using: str = "parquet") -> None:
    """Create an empty typed table if absent; an existing table is left alone.

    Declared ``VARCHAR(n)`` columns are enforced on every insert: a batch holding an
    over-long value fails as a whole and writes nothing.
    """
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {using}{parts}")


def register_external(spark: SparkSession, name: str, schema: str | StructType, location: str,
                      header: bool = False, sep: str = ",", recursive: bool = False) -> None:
    """Make delimited files queryable by name without copying them.

    The table reads the files in place (quoted fields, doubled quotes and quoted line
    breaks are understood); with ``recursive`` files in subfolders are read too.
    Dropping the table leaves the files.
    """
    opts = (f"header '{str(header).lower()}', sep '{sep}', escape '\"', multiLine 'true', "
            f"mode 'PERMISSIVE', recursiveFileLookup '{str(recursive).lower()}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING csv "
              f"OPTIONS ({opts}) LOCATION '{location}'")


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows aligned by column name; columns the rows lack are filled with null."""
    target = spark.table(name).schema
    present = set(rows.columns)
    aligned = rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target
    ])
    aligned.write.insertInto(name)


def create_table_as(spark: SparkSession, name: str, rows: DataFrame, refresh: bool = False) -> None:
    """Materialise a query as a table; by default the first write wins (an existing
    table is left unchanged), ``refresh`` replaces it."""
    rows.write.mode("overwrite" if refresh else "ignore").format("parquet").saveAsTable(name.replace("`", ""))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if present; files of an external table stay in place."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def null_key(keys: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def key_violations(batch: DataFrame, keys: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` that a primary key on ``keys`` would reject, with a reason:
    ``null_key``, ``repeated_key`` (another batch row has the same key) or
    ``existing_key`` (the key is already in ``existing``)."""
    keys = list(keys)
    nulls = batch.where(null_key(keys)).withColumn("reason", F.lit("null_key"))
    keyed = batch.where(~null_key(keys))
    dup = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    repeated = keyed.join(dup, keys, "left_semi").withColumn("reason", F.lit("repeated_key"))
    out = nulls.unionByName(repeated)
    if existing is not None:
        clash = (keyed.join(dup, keys, "left_anti")
                 .join(existing.select(*keys), keys, "left_semi")
                 .withColumn("reason", F.lit("existing_key")))
        out = out.unionByName(clash)
    return out


# Table property holding the greatest serial id ever issued for a table.
SERIAL_HIGH_PROPERTY = "quayside.serial.high"


def serial_high(spark: SparkSession, name: str, id_col: str = "id") -> int:
    """Greatest id issued so far: the larger of the stored high-water mark and the
    table's greatest id, so ids of deleted rows are never issued again."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    stored = int(props.get(SERIAL_HIGH_PROPERTY, 0) or 0)
    top = spark.table(name).agg(F.max(id_col)).first()[0]
    return max(stored, top or 0)


def append_with_serial(spark: SparkSession, name: str, rows: DataFrame, order_by: Sequence[str],
                       id_col: str = "id") -> None:
    """Append rows numbered densely after every id ever issued for the table, in
    ``order_by`` order, and advance the table's high-water mark."""
    start = serial_high(spark, name, id_col) + 1
    append_rows(spark, name, with_serial(rows, list(order_by), start=start, name=id_col))
    issued = spark.table(name).agg(F.max(id_col)).first()[0]
    if issued is not None and issued >= start:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SERIAL_HIGH_PROPERTY}' = '{issued}')")


def record_metric(spark: SparkSession, history: str, metrics: DataFrame, order_by: Sequence[str],
                  at=None, id_col: str = "id", time_col: str = "recorded_at") -> None:
    """Append metric rows to a history table with the run time (cut to whole seconds)
    and ids continuing after every id issued so far, with no gap, in ``order_by``
    order. Old rows are never rewritten; every run appends."""
    append_with_serial(spark, history, metrics.withColumn(time_col, run_timestamp(at)), order_by, id_col)


@contextlib.contextmanager
def _dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions present in the written rows (table inserts read
    the mode from the session, not from writer options)."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def rewrite_partitions(spark: SparkSession, name: str, rows: DataFrame, partition_col: str,
                       touched: list) -> None:
    """Replace the partitions whose values are listed in ``touched`` with ``rows``.

    ``rows`` must only hold rows of touched partitions. Partitions that end up with no
    rows are dropped, so they hold nothing afterwards. Partitions not listed are
    neither read nor rewritten.
    """
    columns = spark.table(name).columns
    staging = scratch_path(spark, "rewrite")
    rows.select(*columns).write.parquet(staging)
    staged = spark.read.parquet(staging)
    with _dynamic_partition_overwrite(spark):
        staged.select(*columns).write.insertInto(name, overwrite=True)
    # partition values are few (one per touched partition), so they are compared here
    kept = {r[0] for r in staged.select(partition_col).distinct().collect()}
    emptied = [v for v in touched if v is not None and v not in kept]
    if emptied:
        specs = ", ".join(f"PARTITION ({partition_col} = '{v}')" for v in emptied)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(name.replace("`", ""))
    remove_own(spark, staging)


def apply_changes(spark: SparkSession, name: str, upserts: DataFrame, deletes: DataFrame,
                  keys: Sequence[str], partition_col: str) -> None:
    """Upsert and delete keyed rows of a partitioned table, reading and rewriting only
    the partitions that hold a changed key. After the call each upserted key has
    exactly the one given row and each deleted key is absent; a delete of an absent
    key is no error.

    The touched partition values (one per partition, a bounded set) are collected so
    that the table scan is pruned to those partitions at planning time.
    """
    keys = list(keys)
    table = spark.table(name)
    changed = upserts.select(*keys).unionByName(deletes.select(*keys)).distinct()
    # where the partition is part of the key, the changes name it; else a changed key may
    # sit in another partition than its new row
    old = changed if partition_col in keys else table.join(changed, keys, "left_semi")
    touched_df = upserts.select(partition_col).unionByName(old.select(partition_col)).distinct()
    touched = [r[0] for r in touched_df.collect()]
    if not touched:
        return
    survivors = (table.where(F.col(partition_col).isin([v for v in touched if v is not None]))
                 .join(changed, keys, "left_anti"))
    new_rows = survivors.unionByName(upserts.select(*table.columns))
    rewrite_partitions(spark, name, new_rows, partition_col, touched)


def merge_newest(spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str], version: Sequence[str],
                 partition_col: str) -> None:
    """Merge ``batch`` into a table that holds one row per key: the row with the greatest ``version`` stays.

    Versions are stored with the rows, so batches may come in any order and any number of times: old rows
    loaded again after newer ones change nothing. Only partitions named by the batch are read and rewritten;
    ``partition_col`` must follow from the key.
    """
    table = spark.table(name)
    columns = [c for c in table.columns if c not in keys]
    newest = latest_by(batch, keys, version, columns)
    touched = [r[0] for r in newest.select(partition_col).distinct().collect()]
    if not touched:
        return
    stored = table.where(F.col(partition_col).isin(touched))
    merged = latest_by(stored.unionByName(newest.select(*table.columns)), keys, version, columns)
    rewrite_partitions(spark, name, merged, partition_col, touched)


def delete_keys(spark: SparkSession, name: str, keys_df: DataFrame, keys: Sequence[str],
                partition_col: str) -> None:
    """Remove rows equal on all ``keys``; absent keys are ignored."""
    empty = spark.table(name).where(F.lit(False))
    apply_changes(spark, name, empty, keys_df.select(*keys), keys, partition_col)


def replace_by_key(spark: SparkSession, name: str, batch: DataFrame, keys: Sequence[str],
                   partition_col: str) -> bool:
    """Repeatable delete-then-insert of a batch on ``keys`` in one staged rewrite.

    The batch is checked first: null or repeated keys refuse it and nothing is written.
    Returns whether the batch was applied. Rerunning the same batch leaves one row per key.
    """
    if not key_violations(batch, keys).isEmpty():
        return False
    apply_changes(spark, name, batch, batch.where(F.lit(False)).select(*keys), keys, partition_col)
    return True
