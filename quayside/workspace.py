"""Shared working space for jobs that write files or tables.

Jobs never write to a machine-local temporary folder: every staging path, checkpoint
and job-owned table lives under the folder the cluster names in
``spark.checkpoint.dir`` (read from the session), so that any executor can read what
another wrote and a lost executor does not lose committed data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``), else a folder
    in the catalog warehouse."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # no checkpoint folder named: use one inside the catalog warehouse, which a
        # cluster keeps on storage every executor can reach
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quayside/{name}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, name: str) -> str:
    """Create a new, empty catalog database whose tables are stored under the shared folder."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return a DataFrame reading it.

    Cuts lineage, survives executor loss and pins the partitioning, which matters for
    operators whose second pass must see exactly the partitions the first pass counted.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
