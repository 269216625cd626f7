import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import forecast as Fc
from quayside.workspace import fresh_database
from tests.conftest import data_root
from tests.oracle import assert_matches

ROOTS = ["sf0.001", "odd"]

CASES = [
    (Fc.forecast_refresh, Fc.FORECAST_REFRESH_SQL),
    (Fc.forecast_payload_flatten, Fc.PAYLOAD_FLATTEN_SQL),
    (Fc.forecast_response_audit, Fc.RESPONSE_AUDIT_SQL),
    (Fc.forecast_retry_groups, Fc.RETRY_GROUPS_SQL),
    (Fc.forecast_location_day_extremes, Fc.DAY_EXTREMES_SQL),
    (Fc.forecast_latest_per_location, Fc.LATEST_PER_LOCATION_SQL),
    (Fc.forecast_published_csv_text, Fc.PUBLISHED_CSV_TEXT_SQL),
    (Fc.forecast_partitioned_dataset, Fc.PARTITIONED_DATASET_SQL),
    (Fc.forecast_external_table, Fc.EXTERNAL_TABLE_SQL),
    (Fc.forecast_landing_typed_scan, Fc.LANDING_TYPED_SCAN_SQL),
    (Fc.forecast_landing_malformed, Fc.LANDING_MALFORMED_SQL),
    (Fc.location_key_collisions, Fc.KEY_COLLISIONS_SQL),
    (Fc.forecast_vs_observed, Fc.VS_OBSERVED_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, job, sql):
    assert_matches(job(spark, data_root(root)), data_root(root), sql)


def test_refresh_from_service_with_injected_fetcher(spark, scratch):
    from quayside.sources.http import template_url
    locations = spark.createDataFrame([(1, "Northport"), (2, "Pré-Vert"), (3, "Nowhere"), (4, "Northport")],
                                      "location_id long, region string")
    replies = {  # invented service replies for the test
        "Northport": (200, '{"location":{"lat":11.5,"lon":-12.25,"localtime":"2023-05-06 7:05"},"current":{"humidity":41},'
                           '"forecast":{"forecastday":[{"day":{"maxtemp_c":30.5,"mintemp_c":18.0}},{"day":{}}]}}'),
        "Pré-Vert": (400, '{"error":{"code":1006,"message":"No matching location found."}}'),
    }

    def fake(url):
        for name, reply in replies.items():
            if url.endswith(template_url("{key}")(name)):
                return reply
        return (None, None)

    db = fresh_database(spark, "t_service")
    rows = Fc.refresh_from_service(spark, locations, template_url("https://example.invalid/forecast?q={key}"),
                                   f"{scratch}/out", db, fetcher=fake, at="2023-05-06 07:00:00")
    got = sorted((r.region, r.day_index, r.max_temp_c, r.humidity) for r in rows.collect())
    assert got == [("Northport", 0, 30.5, 41), ("Northport", 0, 30.5, 41), ("Northport", 1, None, 41),
                   ("Northport", 1, None, 41)]
    published = spark.table(f"`{db}`.`forecast_published`").collect()
    assert len(published) == 4 and {r.localtime for r in published} == {"2023-05-06T07:05:00.000Z"}


def test_landed_region_stays_as_written(spark):
    # lines made up for the test
    lines = spark.createDataFrame([(f"landing/weather/{i}.csv", 1, t) for i, t in enumerate(
        ["  Nord ,None, 2.5, 2024-01-05 7:30, None, 1,41", "None,1,2,bad,3,4, 5"])], "file_path string, line_no int, line string")
    first, second = Fc.typed_landing(lines).orderBy("file_path").collect()
    assert (first.region, first.latitude, first.longitude, first.humidity) == ("  Nord ", None, 2.5, 41)
    assert (second.region, second.localtime, second.humidity) == ("None", None, 5)
