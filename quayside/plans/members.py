"""Two-table merge of member names and member roles on their shared ``id``.

The merge job stages both sides as tables of their own (created if absent), writes
the merged table only if it is absent (an existing one is left unchanged) and then
drops both staging tables. The join is a plain equi-join on ``id``; Catalyst picks a
broadcast or sort-merge strategy from the sides' sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import json_record
from quayside.operators.tables import append_rows, create_table_as, drop_table, ensure_table, table_name
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database

NAMES_SCHEMA = "id BIGINT, fname STRING, lname STRING"
ROLES_SCHEMA = "id BIGINT, age INT, fonction STRING"
MERGED_COLUMNS = ["id", "fname", "lname", "age", "fonction"]
# Text that starts every merged-record label ("merged data : ").
LABEL_PREFIX = "Données fusionnées : "


def merge_tables(left: DataFrame, right: DataFrame, on: str = "id", how: str = "inner") -> DataFrame:
    """Join two keyed tables on their shared key column."""
    return left.join(right, on, how)


def merge_into_table(spark: SparkSession, names: DataFrame, roles: DataFrame, database: str,
                     target: str = "members") -> DataFrame:
    """Stage both sides, merge them into ``target`` (first write wins), drop the stages."""
    names_t = table_name(database, "member_names")
    roles_t = table_name(database, "member_roles")
    merged_t = table_name(database, target)
    ensure_table(spark, names_t, NAMES_SCHEMA)
    ensure_table(spark, roles_t, ROLES_SCHEMA)
    try:
        append_rows(spark, names_t, names)
        append_rows(spark, roles_t, roles)
        merged = merge_tables(spark.table(names_t), spark.table(roles_t)).select(*MERGED_COLUMNS)
        create_table_as(spark, merged_t, merged)
    finally:
        drop_table(spark, names_t)
        drop_table(spark, roles_t)
    return spark.table(merged_t)


def member_table_merge(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "member_merge")
    return merge_into_table(spark, read_table(spark, root, "persons"), read_table(spark, root, "person_roles"), db)


def member_outer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Full outer merge on id with flags telling on which side each id exists."""
    names = read_table(spark, root, "persons").withColumn("_in_names", F.lit(True))
    roles = read_table(spark, root, "person_roles").withColumn("_in_roles", F.lit(True))
    m = merge_tables(names, roles, how="full_outer")
    return m.select(*MERGED_COLUMNS, F.coalesce(F.col("_in_names"), F.lit(False)).alias("in_names"),
                    F.coalesce(F.col("_in_roles"), F.lit(False)).alias("in_roles"))


def record_labels(merged: DataFrame) -> DataFrame:
    """A text label per merged record: both sides' records as compact JSON objects."""
    label = F.concat(F.lit(LABEL_PREFIX), json_record("fname", "lname"), F.lit(" + "),
                     json_record("age", "fonction"))
    return merged.select("id", label.alias("label"))


def member_record_labels(spark: SparkSession, root: str) -> DataFrame:
    merged = merge_tables(read_table(spark, root, "persons"), read_table(spark, root, "person_roles"))
    return record_labels(merged)


TABLE_MERGE_SQL = """
SELECT p.id, fname, lname, age, fonction FROM persons p JOIN person_roles r ON p.id = r.id
"""

OUTER_MERGE_SQL = """
SELECT coalesce(p.id, r.id) AS id, fname, lname, age, fonction, p.id IS NOT NULL AS in_names,
       r.id IS NOT NULL AS in_roles
FROM persons p FULL OUTER JOIN person_roles r ON p.id = r.id
"""

RECORD_LABELS_SQL = """
SELECT p.id, 'Données fusionnées : ' || CAST(to_json(struct_pack(fname := fname, lname := lname)) AS VARCHAR)
       || ' + ' || CAST(to_json(struct_pack(age := age, fonction := fonction)) AS VARCHAR) AS label
FROM persons p JOIN person_roles r ON p.id = r.id
"""
