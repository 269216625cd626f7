import datetime as dt
import random

import pytest

from quayside.operators.tables import table_name
from quayside.plans import sales as S
from tests.conftest import data_root
from tests.oracle import assert_matches

COLUMNS = ["date", "store", "item", "sales", "file_path", "line_no"]


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_table_matches_expected_sql(spark, root):
    assert_matches(S.sales_table_load(spark, data_root(root)), data_root(root), S.TABLE_LOAD_SQL)


def made_up_sales(rng, noise, days=60):
    start = dt.date(2024, 1, 1)
    return [(start + dt.timedelta(days=d), s, i, round(50 + 10 * s - 2 * i + (15 if d % 7 == 5 else 0) + rng.gauss(0, noise)))
            for d in range(days) for s in range(4) for i in range(5)]


def test_demand_learns_effects_but_no_noise(spark, scratch):
    schema = "date date, store int, item int, sales int"
    rng = random.Random(1)
    S.prove_demand(spark.createDataFrame(made_up_sales(rng, 3), schema), f"{scratch}/effects")
    report = spark.read.parquet(f"{scratch}/effects/report").first()
    assert report.rows == 14 * 20 and report.mean_error < 3 < 9 < report.mean_error_of_mean
    noise = [(d, s, i, rng.randint(0, 60)) for d, s, i, _ in made_up_sales(rng, 0)]
    S.prove_demand(spark.createDataFrame(noise, schema), f"{scratch}/noise")
    report = spark.read.parquet(f"{scratch}/noise/report").first()
    assert report.mean_error <= 1.02 * report.mean_error_of_mean


def test_demand_of_new_stores_and_without_training(spark, scratch):
    schema = "date date, store int, item int, sales int"
    rows = made_up_sales(random.Random(2), 1, 40)
    last = rows[-1][0]
    found = S.prove_demand(spark.createDataFrame([*rows, (last, 99, 98, 7), (last, 99, 97, None)], schema), f"{scratch}/a")
    changed = S.prove_demand(spark.createDataFrame([*rows, (last, 99, 98, 9000)], schema), f"{scratch}/b")
    one, other = ({(r.date, r.store, r.item): r.predicted for r in x.collect()} for x in (found, changed))
    assert len(one) == 14 * 20 + 1 and one == pytest.approx(other)
    assert 30 < one[last, 99, 98] < 90
    assert S.prove_demand(spark.createDataFrame(rows[-20:], schema), f"{scratch}/c").count() == 0
    assert S.prove_demand(spark.createDataFrame([], schema), f"{scratch}/d").count() == 0
