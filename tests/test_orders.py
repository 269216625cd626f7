import datetime as dt
import os

import pytest

from quayside.plans import orders as O
from tests.conftest import data_root
from tests.oracle import assert_matches

ROOTS = ["sf0.001", "odd"]

CASES = [
    (O.order_export_manifest, O.EXPORT_MANIFEST_SQL),
    (O.order_daily_slices, O.DAILY_SLICES_SQL),
    (O.daily_order_export, O.DAILY_EXPORT_SQL),
    (O.order_export_latest_only, O.EXPORT_LATEST_SQL),
    (O.order_late_rows, O.LATE_ROWS_SQL),
    (O.order_top_items, O.TOP_ITEMS_SQL),
    (O.order_serial_numbers, O.SERIAL_NUMBERS_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, job, sql):
    assert_matches(job(spark, data_root(root)), data_root(root), sql)


ORDERS = [  # invented orders: a quoted item, an empty day, a null date
    (1, dt.date(2023, 5, 6), 'Widget, "large"', 2, 3.0, dt.datetime(2023, 5, 6, 9, 0)),
    (2, dt.date(2023, 5, 6), "Gadget", 1, 12.5, dt.datetime(2023, 5, 6, 10, 0)),
    (3, dt.date(2023, 5, 8), "Gizmo", None, None, dt.datetime(2023, 5, 8, 11, 0)),
    (4, dt.date(2023, 5, 9), "Doohickey", 5, 1.25, dt.datetime(2023, 5, 9, 12, 0)),
    (5, None, "Nothing", 1, 1.0, dt.datetime(2023, 5, 9, 12, 0)),
]
SCHEMA = "order_id long, order_date date, item string, quantity int, unit_price double, updated_at timestamp_ntz"


def _listing(folder):
    # the local Hadoop filesystem keeps hidden .crc checksums beside each object
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def _read(path):
    with open(path, "rb") as f:
        return f.read()


def test_export_files_are_named_by_day_with_crlf(spark, scratch):
    orders = spark.createDataFrame(ORDERS, SCHEMA)
    O.export_days(spark, orders, scratch, "2023-05-06", "2023-05-09")
    names = _listing(os.path.join(scratch, "orders"))
    assert names == ["20230506.txt", "20230507.txt", "20230508.txt"]
    first = _read(os.path.join(scratch, "orders", "20230506.txt"))
    assert first.startswith(b"order_id,order_date,item,quantity,unit_price,updated_at\r\n")
    assert b'1,2023-05-06,"Widget, ""large""",2,3.0,2023-05-06 09:00:00\r\n' in first
    assert first.count(b"\r\n") == 3
    assert _read(os.path.join(scratch, "orders", "20230507.txt")) == (O.EXPORT_HEADER + "\r\n").encode()
    assert _read(os.path.join(scratch, "orders", "20230508.txt")).endswith(b"3,2023-05-08,Gizmo,,,2023-05-08 11:00:00\r\n")


def test_backfill_equals_single_day_runs_and_rerun_replaces_one_day(spark, scratch):
    orders = spark.createDataFrame(ORDERS, SCHEMA)
    backfill = os.path.join(scratch, "backfill")
    single = os.path.join(scratch, "single")
    O.export_days(spark, orders, backfill, "2023-05-06", "2023-05-10")
    for d in ["2023-05-06", "2023-05-07", "2023-05-08", "2023-05-09"]:
        end = (dt.date.fromisoformat(d) + dt.timedelta(days=1)).isoformat()
        O.export_days(spark, orders, single, d, end)
    for name in _listing(os.path.join(backfill, "orders")):
        assert _read(os.path.join(backfill, "orders", name)) == _read(os.path.join(single, "orders", name))
    before = _read(os.path.join(backfill, "orders", "20230506.txt"))
    changed = spark.createDataFrame([r for r in ORDERS if r[0] != 3], SCHEMA)
    O.export_days(spark, changed, backfill, "2023-05-08", "2023-05-09")
    assert _read(os.path.join(backfill, "orders", "20230508.txt")) == (O.EXPORT_HEADER + "\r\n").encode()
    assert _read(os.path.join(backfill, "orders", "20230506.txt")) == before


def test_latest_only_writes_last_day(spark, scratch):
    orders = spark.createDataFrame(ORDERS, SCHEMA)
    out = O.export_days(spark, orders, scratch, "2023-05-06", "2023-05-10", catchup=False)
    assert _listing(os.path.join(scratch, "orders")) == ["20230509.txt"]
    assert sorted(r.file_name for r in out.collect()) == ["orders/20230509.txt"] * 2


def test_serials_are_dense_under_any_partitioning(spark):
    from quayside.operators.ordering import with_serial
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS k").repartition(13)
    for parts in [1, 3, 8, 50]:
        out = with_serial(df, ["k", "id"], partitions=parts).collect()
        assert sorted(r.serial for r in out) == list(range(1, 1001))
        by_key = sorted(out, key=lambda r: (r.k, r.id))
        assert [r.serial for r in by_key] == list(range(1, 1001))


def test_restoring_sets_misfits_apart(spark, scratch):
    import os

    from quayside.plans.orders import EXPORT_HEADER, export_record, restore_orders
    from quayside.workspace import fresh_database
    # records made up for the test
    good = ['1,2024-01-01," a, ""b""\r\nc ",3,1.5,2024-01-01 10:00:00', "2,2024-01-01, x ,,,"]
    bad = ["3,2024-01-01,x", "4,2024-01-01,x,many,1.0,2024-01-01 10:00:00", ",2024-01-01,x,1,1.0,2024-01-01 10:00:00"]
    os.makedirs(f"{scratch}/orders")
    for name, records in {"20240101": good + bad, "20240102": []}.items():
        with open(f"{scratch}/orders/{name}.txt", "w", newline="") as f:
            f.write("".join(r + "\r\n" for r in [EXPORT_HEADER, *records]))
    db = fresh_database(spark, "t_restore")
    out = restore_orders(spark, scratch, f"`{db}`.`orders`")
    assert {r.order_id: r["item"] for r in out.collect()} == {1: ' a, "b"\r\nc ', 2: " x "}
    assert sorted(r.record for r in export_record(out).collect()) == good
    misfits = spark.table(f"`{db}`.`orders_misfits`").collect()
    assert len(misfits) == 3 and {r.file_name for r in misfits} == {"orders/20240101.txt"}
