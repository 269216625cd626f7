import json

import pytest

from quayside.plans import members as M
from quayside.workspace import fresh_database
from tests.conftest import data_root
from tests.oracle import assert_matches

ROOTS = ["sf0.001", "odd"]

CASES = [
    (M.member_table_merge, M.TABLE_MERGE_SQL),
    (M.member_outer_merge, M.OUTER_MERGE_SQL),
    (M.member_record_labels, M.RECORD_LABELS_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, job, sql):
    assert_matches(job(spark, data_root(root)), data_root(root), sql)


def test_merge_job_keeps_existing_target_and_drops_stages(spark):
    names = spark.createDataFrame([(1, "Alex", "Un"), (2, "Camille", "Deux")], M.NAMES_SCHEMA)
    roles = spark.createDataFrame([(1, 30, "pilote"), (3, 44, "juriste")], M.ROLES_SCHEMA)
    db = fresh_database(spark, "t_members")
    out = M.merge_into_table(spark, names, roles, db)
    assert [tuple(r) for r in out.collect()] == [(1, "Alex", "Un", 30, "pilote")]
    assert not spark.catalog.tableExists(f"{db}.member_names")
    assert not spark.catalog.tableExists(f"{db}.member_roles")
    more = spark.createDataFrame([(3, "Dominique", "Trois")], M.NAMES_SCHEMA)
    out = M.merge_into_table(spark, more, roles, db)
    assert [tuple(r) for r in out.collect()] == [(1, "Alex", "Un", 30, "pilote")]


def test_labels_are_compact_json_with_nulls(spark):
    merged = spark.createDataFrame([(1, "Zoé", None, None, 'pi"lote')], "id long, fname string, lname string, "
                                                                        "age int, fonction string")
    label = M.record_labels(merged).first().label
    assert label.startswith(M.LABEL_PREFIX)
    left, right = label[len(M.LABEL_PREFIX):].split(" + ")
    assert left == '{"fname":"Zoé","lname":null}'
    assert json.loads(right) == {"age": None, "fonction": 'pi"lote'}
