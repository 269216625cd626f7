import math
import random

import pytest

from quayside.operators import sphere
from quayside.plans import forecast as Fc
from quayside.workspace import materialize
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_map_fill_matches_expected_sql(spark, root):
    assert_matches(Fc.forecast_map_fill(spark, data_root(root)), data_root(root), Fc.MAP_FILL_SQL)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("crowd", [2, 64])
def test_nearest_equals_all_distances(spark, monkeypatch, crowd):
    monkeypatch.setattr(sphere, "CROWD", crowd)
    rng = random.Random(1)
    # made-up places: spread out, crowded, at the poles, around the 180th meridian, and two at one place
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(48 + rng.random() / 100, 2 + rng.random() / 100) for _ in range(60)]
    spots += [(90.0, 10.0), (89.9, -170.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (10.01, 179.99), (10.0, -179.98)]
    spots += [spots[3], (spots[3][0] + 2e-9, spots[3][1])]
    rng.shuffle(spots)
    rows = [(day, i, *p) for day in (1, 2) for i, p in enumerate(spots)]
    sources = [r for r in rows if rng.random() < (0.4 if r[0] == 1 else 0.03)]
    schema = "day int, id long, lat double, lon double"
    points = spark.createDataFrame([*rows, (3, 1, 0.0, 0.0)], schema)  # nobody has anything on day 3
    got = {(r.day, r.id): (r.source_id, r.distance_km) for r in
           sphere.nearest(points, spark.createDataFrame(sources, schema), ["day"], "id").collect()}
    assert set(got) == {r[:2] for r in rows}
    for day, i, *p in rows:
        away = {s[1]: km(p, s[2:]) for s in sources if s[0] == day}
        best = min(s for s, d in away.items() if d < min(away.values()) + 0.001)
        assert got[day, i][0] == best and got[day, i][1] == pytest.approx(away[best], abs=1e-6)


def test_nearest_spreads_its_joins_over_tasks(spark, monkeypatch):
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(sphere, "materialize", keep)
    points = spark.range(50).selectExpr("id", "1 AS day", "id * 1.0D AS lat", "id * 2.0D AS lon")
    assert sphere.nearest(points, points.where("id % 5 = 0"), ["day"], "id").count() == 50
    joins = [line for plan in plans for line in plan.splitlines() if "Join Inner" in line or "Join LeftAnti" in line]
    assert joins and all("strategy=merge" in line for line in joins)
