import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.json import element_field
from quayside.functions.text import csv_field, double_text, render
from quayside.functions.time import date_keys, run_timestamp, utc_date
from quayside.operators.decisions import classify_count, count_where, gate_by_count
from quayside.operators.ordering import pick_metric
from quayside.operators.relational import flatten, where_interval
from quayside.operators.slices import day_range


def test_classify_count_branches(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,), (7,), (8,)], "n long")
    out = [r.d for r in df.select(classify_count(F.col("n")).alias("d")).collect()]
    assert out == ["none", "none", "none", "materialize", "materialize", "advise"]


def test_count_where_and_gates(spark):
    df = spark.createDataFrame([(1, "a", True), (2, "a", True), (3, "b", True), (4, "b", None), (5, "c", False)],
                               "id long, g string, ok boolean")
    assert count_where(df, F.col("ok")).first()[0] == 3
    assert count_where(df.where("false"), F.col("ok")).first()[0] == 0
    by = {r.g: r.valid_count for r in count_where(df, F.col("ok"), ["g"]).collect()}
    assert by == {"a": 2, "b": 1, "c": 0}
    assert sorted(r.id for r in gate_by_count(df, F.col("ok"), low=2, high=7, by=["g"]).collect()) == [1, 2]
    assert sorted(r.id for r in gate_by_count(df, F.col("ok"), low=1).collect()) == [1, 2, 3]
    assert gate_by_count(df, F.col("ok"), low=4).count() == 0


def test_lookups(spark):
    hist = spark.createDataFrame([(1, 3, dt.datetime(2024, 1, 1)), (2, 9, dt.datetime(2024, 1, 2))],
                                 "id long, n long, ts timestamp_ntz")
    assert pick_metric(hist, "n", ["ts", "id"]).first().n == 9
    assert pick_metric(hist, "n", ["ts", "id"], which="first").first().n == 3
    assert pick_metric(hist.where("false"), "n", ["ts", "id"]).first().n is None


def test_flatten(spark):
    nested = spark.sql("SELECT named_struct('temp', 290.0D, 'pressure', 1000L) AS main, "
                       "array(named_struct('main', 'Rain'), named_struct('main', 'Mist')) AS weather, "
                       "CAST(NULL AS STRUCT<speed: DOUBLE>) AS wind")
    out = flatten(nested, {"t": "main.temp", "w": "wind.speed", "c": element_field(F.col("weather"), 0, "main")})
    assert tuple(out.first()) == (290.0, None, "Rain")
    empty = spark.sql("SELECT CAST(array() AS ARRAY<STRUCT<main: STRING>>) AS weather")
    assert empty.select(element_field(F.col("weather"), 0, "main")).first()[0] is None


def test_interval_filter(spark):
    df = spark.createDataFrame([(dt.date(2023, 5, 6), "a"), (dt.date(2023, 5, 9), "a"), (None, None)],
                               "d date, k string")
    assert where_interval(df, "d", dt.date(2023, 5, 6), dt.date(2023, 5, 9)).count() == 1


def test_text_rendering(spark):
    df = spark.createDataFrame([("a,b", 1.0, None), ('say "hi"', 1.0e7, 2), ("plain ", 1.25e-5, 3), (None, -0.5, 4)],
                               "s string, x double, n int")
    out = df.select(csv_field(F.col("s")).alias("c"), double_text(F.col("x")).alias("d"),
                    render("%s-%s", F.col("s"), F.col("n")).alias("r")).collect()
    assert [r.c for r in out] == ['"a,b"', '"say ""hi"""', "plain ", ""]
    assert [r.d for r in out] == ["1.0", "10000000.0", "0.0000125", "-0.5"]
    assert [r.r for r in out] == ["a,b-null", 'say "hi"-2', "plain -3", "null-4"]


@settings(max_examples=25, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, width=64))
def test_double_text_round_trips(spark, x):
    text = spark.range(1).select(double_text(F.lit(x).cast("double")).alias("t")).first().t
    assert "E" not in text and "." in text
    assert float(text) == x


def test_time_keys(spark):
    r = spark.range(1).select(*date_keys(F.expr("DATE'2023-12-31'")),
                              utc_date(F.lit(-1)).alias("d"), run_timestamp("2024-04-01 00:00:00.75").alias("t")).first()
    assert (r.ds_nodash, r.next_ds_nodash) == ("20231231", "20240101")
    assert r.d == dt.date(1969, 12, 31)
    assert r.t == dt.datetime(2024, 4, 1)


@settings(max_examples=15, deadline=None)
@given(st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 1, 1)), st.integers(min_value=-3, max_value=60))
def test_day_range_covers_each_day_once(spark, start, length):
    end = start + dt.timedelta(days=length)
    days = [r.ds for r in day_range(spark, start, end).collect()]
    expected = [start + dt.timedelta(days=i) for i in range(max(length, 0))]
    assert sorted(days) == expected


def test_daily_slices_tag_days_and_skip_nulls(spark):
    from quayside.operators.slices import daily_slices
    df = spark.createDataFrame([(1, dt.date(2023, 5, 6)), (2, dt.date(2023, 5, 8)), (3, None), (4, dt.date(2023, 5, 9))],
                               "k long, d date")
    rows = sorted((r.k, r.ds_nodash, r.next_ds_nodash) for r in daily_slices(df, "d", "2023-05-06", "2023-05-09").collect())
    assert rows == [(1, "20230506", "20230507"), (2, "20230508", "20230509")]
    last = [r.k for r in daily_slices(df, "d", "2023-05-06", "2023-05-09", catchup=False).collect()]
    assert last == [2]


def test_take_counted_keeps_first_rows_per_group(spark):
    from quayside.operators.decisions import take_counted
    rows = spark.createDataFrame([(g, i) for g in ["a", "b", "c"] for i in range(5)], "g string, i int")
    counts = spark.createDataFrame([("a", 2), ("b", 9), ("c", 0)], "g string, n long")
    uncut = take_counted(rows, counts.where("g = 'b'"), ["g"], "n", ["i"])
    assert sorted(r.i for r in uncut.collect()) == list(range(5))
    out = sorted(tuple(r) for r in take_counted(rows, counts, ["g"], "n", ["i"]).collect())
    assert out == [("a", 0), ("a", 1)] + [("b", i) for i in range(5)]
