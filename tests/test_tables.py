import datetime as dt
import os

import pytest

from quayside.operators import tables as T
from quayside.workspace import fresh_database


def test_append_aligns_by_name_and_fills_nulls(spark):
    db = fresh_database(spark, "t_tables")
    t = T.table_name(db, "runs")
    T.ensure_table(spark, t, "id BIGINT, note STRING, n INT")
    T.ensure_table(spark, t, "other BIGINT")  # already present: left alone
    T.append_rows(spark, t, spark.createDataFrame([(5, 1)], "n int, id long"))
    assert [tuple(r) for r in spark.table(t).collect()] == [(1, None, 5)]


def test_declared_lengths_refuse_the_whole_insert(spark):
    db = fresh_database(spark, "t_tables")
    t = T.table_name(db, "short")
    T.ensure_table(spark, t, "id BIGINT, code VARCHAR(3)")
    with pytest.raises(Exception):
        T.append_rows(spark, t, spark.createDataFrame([(1, "abc"), (2, "abcd")], "id long, code string"))
    assert spark.table(t).count() == 0


def test_key_violations_against_existing_rows(spark):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, "z")], "k long, v string")
    existing = spark.createDataFrame([(3,)], "k long")
    out = sorted(((r.k, r.reason) for r in T.key_violations(batch, ["k"], existing).collect()), key=repr)
    assert out == sorted([(2, "repeated_key"), (2, "repeated_key"), (3, "existing_key"), (None, "null_key")], key=repr)


def test_create_table_as_first_write_wins_unless_refreshed(spark):
    db = fresh_database(spark, "t_tables")
    t = T.table_name(db, "copy")
    T.create_table_as(spark, t, spark.createDataFrame([(1,)], "x int"))
    T.create_table_as(spark, t, spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in spark.table(t).collect()] == [1]
    T.create_table_as(spark, t, spark.createDataFrame([(3,)], "x int"), refresh=True)
    assert [r.x for r in spark.table(t).collect()] == [3]
    T.drop_table(spark, t)
    T.drop_table(spark, t)
    assert not T.table_exists(spark, t)


def test_external_table_reads_in_place_and_drop_keeps_files(spark, scratch):
    # invented published rows with a quoted region and an empty field
    with open(os.path.join(scratch, "part.csv"), "w") as f:
        f.write('region,humidity\n"Haut-Mamo, Nord",41\nKoulia ,\n')
    db = fresh_database(spark, "t_tables")
    t = T.table_name(db, "ext")
    T.register_external(spark, t, "region STRING, humidity DOUBLE", scratch, header=True)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [("Haut-Mamo, Nord", 41.0), ("Koulia ", None)]
    T.drop_table(spark, t)
    assert os.path.exists(os.path.join(scratch, "part.csv"))


def test_record_metric_continues_ids(spark):
    db = fresh_database(spark, "t_tables")
    t = T.table_name(db, "history")
    T.ensure_table(spark, t, "id BIGINT, election_id BIGINT, n BIGINT, recorded_at TIMESTAMP_NTZ")
    metrics = spark.createDataFrame([(20, 3), (10, 9)], "election_id long, n long")
    T.record_metric(spark, t, metrics, ["election_id"], at="2024-04-01 10:00:00.5")
    T.record_metric(spark, t, metrics.limit(1), ["election_id"], at="2024-04-02 10:00:00")
    rows = sorted(tuple(r) for r in spark.table(t).collect())
    assert [r[:3] for r in rows] == [(1, 10, 9), (2, 20, 3), (3, 20, 3)]
    assert rows[0][3] == dt.datetime(2024, 4, 1, 10, 0)


def test_serial_ids_are_not_reused_after_deletes(spark):
    db = fresh_database(spark, "t_tables")
    t = T.table_name(db, "filings")
    T.ensure_table(spark, t, "id BIGINT, name STRING")
    T.append_with_serial(spark, t, spark.createDataFrame([("b",), ("a",), ("c",)], "name string"), ["name"])
    assert sorted((r.id, r.name) for r in spark.table(t).collect()) == [(1, "a"), (2, "b"), (3, "c")]
    spark.sql(f"TRUNCATE TABLE {t}")
    T.append_with_serial(spark, t, spark.createDataFrame([("d",)], "name string"), ["name"])
    assert [(r.id, r.name) for r in spark.table(t).collect()] == [(4, "d")]
