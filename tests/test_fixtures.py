import datetime as dt
import os

from pyspark.sql import functions as F

from quayside.plans import candidates as C
from quayside.plans import forecast as Fc
from quayside.plans import orders as O
from quayside.workspace import fresh_database
from tests.conftest import data_root

REPLY = "response_id long, location_id long, region string, requested_at timestamp_ntz, status int, body string"
T = dt.datetime(2023, 5, 6, 7, 0)

# invented service replies covering the payload shapes the jobs must handle
BODIES = [
    (1, '{"location":{"lat":11.5,"lon":-12.25,"localtime":"2023-05-06 7:05"},"current":{"humidity":41},'
        '"forecast":{"forecastday":[{"date":"2023-05-06","day":{"maxtemp_c":30.5,"mintemp_c":18.0}}]}}'),
    (2, '{"location":{"lat":1,"lon":2,"localtime":"2023-05-06 17:05"},"current":{"humidity":88},"forecast":'
        '{"forecastday":[{"day":{"maxtemp_c":1}},{"day":{"maxtemp_c":2}},{"day":{"maxtemp_c":3}}]},"extra":{"x":1}}'),
    (3, '{"location":{"lat":1},"forecast":{"forecastday":[]}}'),
    (4, '{"error":{"code":1006,"message":"No matching location found."}}'),
    (5, '{"forecast":{"forecastday":[{"date":"2023-05-07"}]}}'),
    (6, ''),
    (7, '{"location":{"lat":1,"lon":2,"localtime":"2023-05-06 7:05"},"forecast":{"forecastday":[{"day":{"maxt'),
    (8, '<html><body>upstream unavailable</body></html>'),
    (9, None),
    (10, '{"location":{"lat":null,"lon":2,"localtime":null},"current":{"humidity":null},'
         '"forecast":{"forecastday":[{"day":{"maxtemp_c":null,"mintemp_c":-3.5}}]}}'),
]


def _replies(spark):
    return spark.createDataFrame([(i, i, f"Region {i}", T, 200, b) for i, b in BODIES], REPLY)


def test_payload_shapes(spark):
    rows = {(r.response_id, r.day_index): r for r in Fc.forecast_table(_replies(spark)).collect()}
    assert sorted(rows) == [(1, 0), (2, 0), (2, 1), (2, 2), (5, 0), (10, 0)]
    assert tuple(rows[(1, 0)])[2:] == ("Region 1", 11.5, -12.25, dt.datetime(2023, 5, 6, 7, 5), 30.5, 18.0, 41)
    assert [rows[(2, i)].max_temp_c for i in range(3)] == [1.0, 2.0, 3.0]
    assert all(rows[(2, i)].humidity == 88 for i in range(3))
    assert tuple(rows[(5, 0)])[3:] == (None, None, None, None, None, None)
    assert tuple(rows[(10, 0)])[3:] == (None, 2.0, None, None, -3.5, None)
    audit = {r.response_id: (r.outcome, r.forecast_days) for r in Fc.response_audit(_replies(spark)).collect()}
    assert audit == {1: ("ok", 1), 2: ("ok", 3), 3: ("no_forecast", 0), 4: ("no_forecast", 0), 5: ("ok", 1),
                     6: ("no_body", None), 7: ("not_json", None), 8: ("not_json", None), 9: ("no_body", None),
                     10: ("ok", 1)}


def _read_dir(path):
    out = {}
    for base, _, files in os.walk(path):
        for name in files:
            if not name.startswith((".", "_")):
                with open(os.path.join(base, name), "rb") as f:
                    out.setdefault(os.path.relpath(base, path), []).append(f.read())
    return {k: sorted(v) for k, v in out.items()}


def test_refresh_rerun_leaves_the_same_outputs(spark, scratch):
    db = fresh_database(spark, "t_refresh")
    first = sorted(tuple(r) for r in Fc.refresh(spark, _replies(spark), scratch, db).collect())
    before = {k: _read_dir(f"{scratch}/{k}") for k in ["landing", "published"]}
    parquet_before = sorted(tuple(r) for r in Fc.read_partitioned(spark, f"{scratch}/by_region").collect())
    second = sorted(tuple(r) for r in Fc.refresh(spark, _replies(spark), scratch, db).collect())
    assert first == second
    assert {k: _read_dir(f"{scratch}/{k}") for k in ["landing", "published"]} == before
    assert sorted(tuple(r) for r in Fc.read_partitioned(spark, f"{scratch}/by_region").collect()) == parquet_before
    assert spark.table(f"`{db}`.`forecast_published`").count() == len(first)
    rejected = sorted(r.response_id for r in spark.read.parquet(f"{scratch}/rejected").collect())
    assert rejected == [6, 7, 8, 9]
    published = b"".join(_read_dir(f"{scratch}/published")["."]).decode()
    assert published.startswith(Fc.PUBLISHED_HEADER + "\n")
    assert "Region 1,11.5,-12.25,2023-05-06T07:05:00.000Z,30.5,18.0,41\n" in published


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_push_filters(spark):
    root = data_root("sf0.001")
    for df in [Fc.forecast_table(Fc.replies(spark, root)), C.candidate_count_decision(spark, root),
               O.order_late_rows(spark, root), O.order_daily_slices(spark, root)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    slices = _plan(O.order_daily_slices(spark, root))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in slices and "LessThan(order_date,2024-04-01)" in slices
    counts = _plan(C.candidate_valid_count(spark, root))
    assert "ReadSchema: struct<satut_validation:string>" in counts


def test_refresh_can_publish_several_files(spark, scratch):
    db = fresh_database(spark, "t_refresh_many")
    rows = Fc.refresh(spark, _replies(spark), scratch, db, publish_files=3)
    assert spark.table(f"`{db}`.`forecast_published`").count() == rows.count()
