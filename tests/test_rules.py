"""Cases in which a job's rule and its expected-result SQL could share a mistake."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.json import is_json_object
from quayside.operators.decisions import take_counted
from quayside.operators.tables import replace_by_key
from quayside.plans.forecast import region_key
from quayside.workspace import fresh_database


def test_only_one_complete_object_counts_as_json(spark):
    bodies = {'{"a":1}': True, ' {"a":[1,2]} ': True, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
              "[1]": False, "": False, None: False, '{"a":': False}
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r[0]: r[1] for r in df.select("body", F.coalesce(is_json_object(F.col("body")), F.lit(False))).collect()} == bodies


def test_region_directories_are_distinct_for_any_text(spark):
    regions = ["", "a", "A", "a/b", "x" * 5000, "x" * 5001, "é", "e\u0301"]
    keys = [r[0] for r in spark.createDataFrame([(r,) for r in regions], "r string").select(region_key(F.col("r"))).collect()]
    assert len(set(keys)) == len(regions) and {len(k) for k in keys} == {64}


def test_counted_copy_of_a_large_group(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("g"), "id").unionByName(spark.range(3).select(F.lit(2).alias("g"), "id"))
    counts = spark.createDataFrame([(1, 15_000), (2, 9), (3, 1)], "g int, n long")
    out = take_counted(rows, counts, ["g"], "n", ["id"]).groupBy("g").agg(F.count("*"), F.max("id")).collect()
    assert sorted(tuple(r) for r in out) == [(1, 15_000, 14_999), (2, 3, 2)]


def test_upsert_moves_a_key_between_partitions(spark):
    db = fresh_database(spark, "t_move")
    table = f"{db}.t"
    spark.createDataFrame([(1, "a", "p"), (2, "b", "p"), (3, "c", "r")], "k int, v string, part string").write.partitionBy(
        "part").format("parquet").saveAsTable(table)
    untouched = spark.table(table).where("part = 'r'").select(F.input_file_name()).first()[0]
    batch = spark.createDataFrame([(1, "new", "q")], "k int, v string, part string")
    assert replace_by_key(spark, table, batch, ["k"], "part")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "new", "q"), (2, "b", "p"), (3, "c", "r")]
    assert spark.table(table).where("part = 'r'").select(F.input_file_name()).first()[0] == untouched
