import datetime as dt
import os
import time
import urllib.request
from http.client import BadStatusLine, IncompleteRead

from pyspark.sql import functions as F

from quayside.functions.time import epoch_to_ntz, iso_millis_z, ntz_seconds, parse_local_time
from quayside.plans import forecast as Fc
from quayside.sources import files
from quayside.sources.http import fetch_replies, template_url, url_fetcher


def test_fetch_calls_each_distinct_key_once(spark):
    keys = spark.createDataFrame([("Northport",), ("Pré-Vert",), ("Northport",), (None,)], "region string")

    def fake(url):
        # invented replies for the test: one key answers, the other fails
        return (200, '{"ok":1}') if "Northport" in url else (503, "<html>down</html>")

    out = {r.key: (r.status, r.body, r.url) for r in
           fetch_replies(keys, "region", template_url("https://example.invalid/f?q={key}"), fetcher=fake,
                         partitions=2).collect()}
    assert out == {"Northport": (200, '{"ok":1}', "https://example.invalid/f?q=Northport"),
                   "Pré-Vert": (503, "<html>down</html>", "https://example.invalid/f?q=Pr%C3%A9-Vert")}


def test_open_requests_stay_within_the_limit_of_all_tasks(spark):
    def slow(url):
        start = time.monotonic()
        time.sleep(0.05)
        return 200, f"{start} {time.monotonic()}"

    keys = spark.range(120)
    for limit, tasks in ((1, 1), (3, 3), (8, 4)):
        found = fetch_replies(keys, "id", str, fetcher=slow, partitions=4, open_requests=limit).collect()
        assert sorted(int(r.key) for r in found) == list(range(120))
        times = [tuple(map(float, r.body.split())) for r in found]
        most = max(sum(start <= at < end for start, end in times) for at, _ in times)
        assert most <= limit and (limit == tasks or most > tasks)


class Answers(urllib.request.BaseHandler):
    """Stands in for a service in the test: the URL says what comes back."""

    def test_open(self, request):
        raise {"timeout": TimeoutError(), "garbled": BadStatusLine("x"), "cut": IncompleteRead(b"")}[request.full_url[5:]]


def test_failed_fetches_are_replies_without_status(tmp_path):
    get = url_fetcher(handlers=[Answers()])
    for url in ("test:timeout", "test:garbled", "test:cut", "no url", "http://bad host/", "unknown:x"):
        assert get(url) == (None, None), url
    (tmp_path / "reply").write_text("é")
    assert get(f"file://{tmp_path}/reply") == (200, "é")
    assert get(f"file://{tmp_path}/missing") == (404, None)


def test_padded_landing_lines_parse(spark, scratch):
    # invented landing lines in the padded form, with a None and a padded humidity
    with open(os.path.join(scratch, "w.csv"), "w") as f:
        f.write("Northport,11.5, -12.25, 2023-05-06 7:05, 30.5, 18.0, 41\nNowhere,None, None, None, 21.5, 9.0,None\n")
    back = sorted(tuple(r) for r in Fc.read_landed(spark, os.path.join(scratch, "w.csv")).collect())
    assert back == [("Northport", 11.5, -12.25, dt.datetime(2023, 5, 6, 7, 5), 30.5, 18.0, 41),
                    ("Nowhere", None, None, None, 21.5, 9.0, None)]


def test_wall_time_survives_daylight_saving_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        r = spark.range(1).select(parse_local_time(F.lit("2023-03-12 2:30")).alias("t")) \
            .select("t", iso_millis_z(F.col("t")).alias("iso")).first()
        assert r.t == dt.datetime(2023, 3, 12, 2, 30)
        assert r.iso == "2023-03-12T02:30:00.000Z"
        # epoch seconds of a wall time inside the gap, read as UTC, and back
        e = spark.range(1).select(ntz_seconds(F.expr("TIMESTAMP_NTZ'2024-03-10 02:30:00.9'")).alias("s"),
                                  epoch_to_ntz(F.lit(1710037800)).alias("t")).first()
        assert e.s == 1710037800
        assert e.t == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_inferred_csv_and_manifest(spark, scratch):
    # invented sales and delivery files shaped like the landed ones
    os.makedirs(f"{scratch}/in/sub")
    with open(f"{scratch}/in/sales.csv", "w") as f:
        f.write("date,store,item,sales\n2024-01-02,1,2,3\n2024-01-03,1,2,4\n")
    with open(f"{scratch}/in/sub/deliveries.csv", "w") as f:
        f.write("product_id, delivery_dt\n35104, 2024-02-10")
    with open(f"{scratch}/in/notes.txt", "w") as f:
        f.write("not csv\n")
    sales = files.read_csv_inferred(spark, f"{scratch}/in/sales.csv")
    assert [(n, t) for _, n, t, _ in files.schema_report(sales)] == [
        ("date", "date"), ("store", "int"), ("item", "int"), ("sales", "int")]
    deliveries = files.read_csv_inferred(spark, f"{scratch}/in/sub/deliveries.csv")
    assert [(n, t) for _, n, t, _ in files.schema_report(deliveries)] == [("product_id", "int"), ("delivery_dt", "date")]
    strings = files.read_csv_strings(spark, f"{scratch}/in/sales.csv")
    assert {f.dataType.simpleString() for f in strings.schema} == {"string"}
    manifest = sorted(os.path.basename(r.path) for r in files.list_manifest(spark, f"{scratch}/in").collect())
    assert manifest == ["deliveries.csv", "sales.csv"]


def test_partition_filter_reads_one_region(spark, scratch):
    rows = [("A", 1.0, 1.0, None, 1.0, 0.0, 1), ("B", 1.0, 1.0, None, 2.0, 0.0, 1), ("A" * 300, 1.0, 1.0, None, 3.0, 0.0, 1),
            ("", 1.0, 1.0, None, 4.0, 0.0, 1)]
    df = spark.createDataFrame(rows, Fc.FORECAST_SCHEMA).withColumn("response_id", F.lit(1)).withColumn("day_index", F.lit(0))
    Fc.write_by_region(df, f"{scratch}/p")
    one = Fc.read_partitioned(spark, f"{scratch}/p", "A")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "region_key" in plan
    assert [r.max_temp_c for r in one.collect()] == [1.0]
    assert [r.max_temp_c for r in Fc.read_partitioned(spark, f"{scratch}/p", "A" * 300).collect()] == [3.0]
    assert [r.max_temp_c for r in Fc.read_partitioned(spark, f"{scratch}/p", "").collect()] == [4.0]


def test_load_newest_csv_uses_modification_time(spark, scratch):
    # invented sales files: the newer one by modification time is loaded
    for name, stamp, rows in [("a.csv", 2_000_000_000, "2024-01-02,1,2,3\n"), ("b.csv", 1_000_000_000, "2024-01-05,7,8,9\n")]:
        path = os.path.join(scratch, name)
        with open(path, "w") as f:
            f.write("date,store,item,sales\n" + rows)
        os.utime(path, (stamp, stamp))
    out = files.load_newest_csv(spark, scratch).collect()
    assert [tuple(r) for r in out] == [("2024-01-02", "1", "2", "3")]
    import pytest
    with pytest.raises(FileNotFoundError):
        files.load_newest_csv(spark, scratch, glob="*.none")


def test_command_line_runs_a_job(spark, scratch):
    import pytest

    from quayside.__main__ import find_job, main
    from tests.conftest import data_root
    assert find_job("candidate_valid_count").__name__ == "candidate_valid_count"
    with pytest.raises(SystemExit):
        find_job("record_counts")
    main(["candidate_valid_count", data_root("sf0.001"), "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["valid_count", "total"]
