import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.operators.tables import apply_changes, delete_keys, ensure_table, replace_by_key
from quayside.plans import ledger as L
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database
from tests.conftest import data_root
from tests.oracle import assert_matches, duck_rows

ROOTS = ["sf0.001", "odd"]

CASES = [
    (L.run_ledger_refused_batches, L.REFUSED_BATCHES_SQL),
    (L.run_ledger_key_violations, L.KEY_VIOLATIONS_SQL),
    (L.run_ledger_delete_keys, L.DELETE_KEYS_SQL),
    (L.run_ledger_missing_days, L.MISSING_DAYS_SQL),
    (L.run_ledger_replay, L.REPLAY_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, job, sql):
    assert_matches(job(spark, data_root(root)), data_root(root), sql)


def _batches(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["batch_id"], r["request_id"])):
        out.setdefault(r["batch_id"], []).append(r)
    return out


def brute_replay(rows):
    table = {}
    for _, reqs in sorted(_batches(rows).items()):
        if any(r["dt"] is None or r["dag_id"] is None for r in reqs):
            continue
        ups = [(r["dt"], r["dag_id"]) for r in reqs if r["action"] == "upsert"]
        if len(ups) != len(set(ups)):
            continue
        for r in reqs:
            key = (r["dt"], r["dag_id"])
            if r["action"] == "upsert":
                table[key] = r["batch_id"]
            else:
                table.pop(key, None)
    return sorted((k[0], k[1], v) for k, v in table.items())


def brute_append(rows):
    table = {}
    for b, reqs in sorted(_batches(rows).items()):
        ups = [(r["dt"], r["dag_id"]) for r in reqs if r["action"] == "upsert"]
        if any(k[0] is None or k[1] is None for k in ups) or len(ups) != len(set(ups)):
            continue
        if any(k in table for k in ups):
            continue
        for k in ups:
            table[k] = b
    return sorted((k[0], k[1], v) for k, v in table.items())


def _rows(root):
    names, rows = duck_rows(root, "SELECT * FROM run_log")
    return [dict(zip(names, r)) for r in rows]


@pytest.mark.parametrize("root", ROOTS + ["sf0.01"])
def test_replay_equals_sequential_application(spark, root):
    out = sorted(tuple(r) for r in L.run_ledger_replay(spark, data_root(root)).collect())
    assert out == brute_replay(_rows(data_root(root)))


@pytest.mark.parametrize("root", ROOTS + ["sf0.01"])
def test_checked_append_equals_sequential_inserts(spark, root):
    out = sorted(tuple(r) for r in L.run_ledger_checked_append(spark, data_root(root)).collect())
    assert out == brute_append(_rows(data_root(root)))


D1, D2, D3 = dt.date(2023, 5, 6), dt.date(2023, 5, 7), dt.date(2023, 5, 8)
REQ_SCHEMA = "request_id long, batch_id long, dt date, dag_id string, action string"


def test_checked_append_resolves_chains(spark):
    # invented requests: batch 2 is refused by batch 1's key, which frees batch 3
    rows = [(1, 1, D1, "a", "upsert"), (2, 2, D1, "a", "upsert"), (3, 2, D2, "b", "upsert"),
            (4, 3, D2, "b", "upsert"), (5, 3, D3, "c", "upsert"), (6, 4, D3, "c", "upsert"),
            (7, 5, None, "x", "upsert"), (8, 6, D1, "z", "upsert"), (9, 6, D1, "z", "upsert")]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    out = sorted(tuple(r) for r in L.accepted_appends(df).select("dt", "dag_id", "batch_id").collect())
    dicts = [dict(zip(["request_id", "batch_id", "dt", "dag_id", "action"], r)) for r in rows]
    assert out == brute_append(dicts) == [(D1, "a", 1), (D2, "b", 3), (D3, "c", 3)]


def _partition_dirs(spark, table):
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    path = loc.replace("file:", "")
    return sorted(d for d in os.listdir(path) if d.startswith("dt="))


def test_keyed_table_operations(spark):
    db = fresh_database(spark, "t_ledger")
    t = f"`{db}`.`ledger`"
    ensure_table(spark, t, "dt DATE, dag_id STRING", partition_by=["dt"])
    start = spark.createDataFrame([(D1, "a"), (D1, "b"), (D2, "a")], "dt date, dag_id string")
    assert replace_by_key(spark, t, start, L.KEYS, "dt")
    assert replace_by_key(spark, t, start.limit(1), L.KEYS, "dt")
    assert spark.table(t).count() == 3
    # a batch with a null key or a repeated key is refused and writes nothing
    bad = spark.createDataFrame([(D3, "a"), (D3, None)], "dt date, dag_id string")
    assert not replace_by_key(spark, t, bad, L.KEYS, "dt")
    twice = spark.createDataFrame([(D3, "a"), (D3, "a")], "dt date, dag_id string")
    assert not replace_by_key(spark, t, twice, L.KEYS, "dt")
    assert spark.table(t).count() == 3
    d1_files = sorted(os.listdir(os.path.join(_location(spark, t), "dt=2023-05-06")))
    # deleting the only key of a day leaves that day empty; other days are not rewritten
    delete_keys(spark, t, spark.createDataFrame([(D2, "a"), (D3, "q")], "dt date, dag_id string"), L.KEYS, "dt")
    assert sorted(tuple(r) for r in spark.table(t).select("dt", "dag_id").collect()) == [(D1, "a"), (D1, "b")]
    assert "dt=2023-05-07" not in _partition_dirs(spark, t)
    assert sorted(os.listdir(os.path.join(_location(spark, t), "dt=2023-05-06"))) == d1_files


def _location(spark, table):
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    return loc.replace("file:", "")


def test_replay_twice_is_stable(spark):
    root = data_root("odd")
    reqs = read_table(spark, root, "run_log")
    db = fresh_database(spark, "t_replay")
    t = f"`{db}`.`ledger`"
    first = sorted(tuple(r) for r in L.replay(spark, reqs, t).collect())
    second = sorted(tuple(r) for r in L.replay(spark, reqs, t).collect())
    assert first == second == brute_replay(_rows(root))


REQUEST = st.tuples(st.integers(min_value=1, max_value=6),
                    st.one_of(st.none(), st.sampled_from([D1, D2, D3])),
                    st.one_of(st.none(), st.sampled_from(["a", "b", "a "])),
                    st.sampled_from(["upsert", "upsert", "delete"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(REQUEST, min_size=1, max_size=14))
def test_net_changes_and_appends_match_sequential_runs(spark, reqs):
    rows = [(i + 1, b, d, g, a) for i, (b, d, g, a) in enumerate(reqs)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    dicts = [dict(zip(["request_id", "batch_id", "dt", "dag_id", "action"], r)) for r in rows]
    upserts, _, _ = L.net_changes(df)
    assert sorted(tuple(r) for r in upserts.collect()) == brute_replay(dicts)
    appended = sorted(tuple(r) for r in L.accepted_appends(df).select("dt", "dag_id", "batch_id").collect())
    assert appended == brute_append(dicts)
