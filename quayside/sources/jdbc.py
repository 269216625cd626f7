"""Database tables through Spark's JDBC source.

Reads are split into parallel slices on a numeric key column (one query per slice,
each with the key range in its WHERE clause); simple filters added to the returned
DataFrame are pushed into every slice's query, so a date range is evaluated by the
database. Writes replace or append to a table. The JDBC driver for the database must
be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Scan a table, in ``num_partitions`` key slices of ``column`` when given.

    ``lower``/``upper`` only set the slice width; rows outside them are still read.
    """
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_range(spark: SparkSession, url: str, table: str, date_column: str, start, end,
                    key: str, lower: int, upper: int, num_partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Rows with ``start <= date_column < end``, read in parallel key slices; the
    range is part of each slice's query (see ``PushedFilters`` in the plan)."""
    df = read_jdbc(spark, url, table, properties, key, lower, upper, num_partitions)
    return df.where((F.col(date_column) >= F.lit(start)) & (F.col(date_column) < F.lit(end)))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Replace (or append to) a database table with the DataFrame's rows."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
