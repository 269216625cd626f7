import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.plans import observations as Ob
from quayside.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_matches, duck_rows

ROOTS = ["sf0.001", "odd"]

CASES = [
    (Ob.observation_distinct, Ob.DISTINCT_SQL),
    (Ob.observation_daily_station_stats, Ob.DAILY_STATION_STATS_SQL),
    (Ob.observation_condition_counts, Ob.CONDITION_COUNTS_SQL),
    (Ob.observation_late_arrivals, Ob.LATE_ARRIVALS_SQL),
    (Ob.observation_place_coverage, Ob.PLACE_COVERAGE_SQL),
    (Ob.observation_hourly_series, Ob.HOURLY_SERIES_SQL),
    (Ob.weather_dashboard_cube, Ob.DASHBOARD_CUBE_SQL),
    (Ob.observation_hot_spells, Ob.HOT_SPELLS_SQL),
    (Ob.observation_neighbour_check, Ob.NEIGHBOUR_CHECK_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, job, sql):
    assert_matches(job(spark, data_root(root)), data_root(root), sql)


@pytest.mark.parametrize("root", ROOTS)
def test_flat_readings(spark, root):
    assert_matches(Ob.flat_readings(read_table(spark, data_root(root), "observations")), data_root(root), Ob.LOAD_SQL)


@pytest.mark.parametrize("stretch", [1, 7, 100])
def test_hourly_series_is_independent_of_its_stretches(spark, stretch):
    root = data_root("odd")
    assert_matches(Ob.hourly_series(read_table(spark, root, "observations"), stretch), root, Ob.HOURLY_SERIES_SQL)


@pytest.mark.parametrize("bucket", [1, 60, 3600, 86400 * 7])
def test_place_coverage_is_independent_of_bucket_width(spark, bucket):
    root = data_root("odd")
    df = Ob.place_coverage(read_table(spark, root, "observations"), bucket_seconds=bucket)
    assert_matches(df, root, Ob.PLACE_COVERAGE_SQL)


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_quantiles_within_stated_rank_error(spark, root):
    out = {r.id: r for r in Ob.observation_temp_quantiles_approx(spark, data_root(root)).collect()}
    _, rows = duck_rows(data_root(root), "SELECT id, list_sort(list(main.temp)) FROM observations "
                                         "WHERE main.temp IS NOT NULL GROUP BY id")
    assert len(out) == len(rows)
    for pid, temps in rows:
        n = len(temps)
        r = out[pid]
        assert r.readings == n
        for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks, (pid, q, v)
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9, (pid, q, v)


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_distinct_places_within_five_percent(spark, root):
    out = {r.obs_date: r for r in Ob.observation_distinct_places_approx(spark, data_root(root)).collect()}
    _, rows = duck_rows(data_root(root), "SELECT DATE '1970-01-01' + CAST(floor(dt / 86400) AS INTEGER), "
                                         "count(DISTINCT id), count(*) FROM observations WHERE dt IS NOT NULL GROUP BY 1")
    assert len(out) == len(rows)
    for d, exact, readings in rows:
        assert out[d].readings == readings
        assert abs(out[d].places_estimate - exact) <= 0.05 * exact


def test_load_through_json_feed(spark, scratch):
    from quayside.workspace import fresh_database
    root = data_root("odd")
    feed = f"{scratch}/feed"
    read_table(spark, root, "observations").write.json(feed)
    db = fresh_database(spark, "t_obs_load")
    loaded = Ob.load_observations(spark, feed, f"`{db}`.`flat`")
    assert_matches(loaded, root, Ob.LOAD_SQL)
    # replacing: a second load leaves the same rows
    loaded = Ob.load_observations(spark, feed, f"`{db}`.`flat`")
    assert_matches(loaded, root, Ob.LOAD_SQL)
    report = Ob.feed_schema(spark, feed).collect()
    assert {r.path for r in report} >= {"id", "dt", "main.temp", "weather[].main", "received_at"}


@pytest.mark.parametrize("root", ROOTS)
def test_latest_per_place(spark, root):
    assert_matches(Ob.observation_latest_per_place(spark, data_root(root)), data_root(root), Ob.LATEST_PER_PLACE_SQL)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=3), st.integers(min_value=0, max_value=400000)),
                min_size=1, max_size=30), st.sampled_from([1, 3600, 86400]))
def test_place_coverage_matches_direct_computation(spark, readings, bucket):
    rows = [(pid, "p", t, None, None, None, dt.datetime(2024, 1, 1)) for pid, t in readings]
    df = spark.createDataFrame(rows, Ob.FEED_SCHEMA)
    got = {r.id: (r.readings, r.longest_gap_seconds) for r in Ob.place_coverage(df, bucket_seconds=bucket).collect()}
    expected = {}
    for pid in {p for p, _ in readings}:
        times = sorted({t for p, t in readings if p == pid})
        gaps = [b - a for a, b in zip(times, times[1:])]
        expected[pid] = (len(times), max(gaps) if gaps else 0)
    assert got == expected


def test_distinct_readings_are_shared_out_by_the_size_of_the_input(spark):
    obs = read_table(spark, data_root("odd"), "observations").repartition(12)
    assert Ob.distinct_readings(obs).rdd.getNumPartitions() == 12 * Ob.PARTS_PER_SPLIT


def test_subtotals_are_not_made_from_every_temperature_of_every_place(spark):
    root = data_root("sf0.001")
    cube = Ob.dashboard_cube(read_table(spark, root, "observations"), read_table(spark, root, "locations"))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert len(repeated) == 2
    assert not any(re.search(r"\bid#", line) and re.search(r"\btemp#", line) for line in repeated)


def test_hours_are_shared_out_by_the_size_of_the_input(spark):
    obs = read_table(spark, data_root("odd"), "observations").repartition(12)
    assert Ob.hourly_means(obs).rdd.getNumPartitions() == 12 * Ob.PARTS_PER_SPLIT


def test_hours_meet_neighbours_in_tasks_by_the_size_of_the_input(spark):
    obs = read_table(spark, data_root("odd"), "observations").repartition(12)
    check = Ob.neighbour_check(obs, read_table(spark, data_root("odd"), "locations"))
    plan = check._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(rf"RepartitionByExpression \[other#\d+L?\], {12 * Ob.PARTS_PER_SPLIT}\b", plan)
