import pytest
from pyspark.sql import functions as F

from quayside.plans import candidates as C
from quayside.workspace import fresh_database
from tests.conftest import data_root
from tests.oracle import assert_matches

ROOTS = ["sf0.001", "odd"]

CASES = [
    (C.candidate_valid_count, C.VALID_COUNT_SQL),
    (C.candidate_count_decision, C.COUNT_DECISION_SQL),
    (C.candidate_valid_count_by_party, C.VALID_BY_PARTY_SQL),
    (C.candidate_length_violations, C.LENGTH_VIOLATIONS_SQL),
    (C.candidate_duplicate_filings, C.DUPLICATE_FILINGS_SQL),
    (C.candidate_status_variants, C.STATUS_VARIANTS_SQL),
    (C.count_history_latest, C.HISTORY_LATEST_SQL),
    (C.count_history_first, C.HISTORY_FIRST_SQL),
    (C.history_decision, C.HISTORY_DECISION_SQL),
    (C.count_history_record, C.HISTORY_RECORD_SQL),
    (C.audited_candidate_validation, C.AUDITED_VALIDATION_SQL),
    (C.counted_candidate_validation, C.COUNTED_VALIDATION_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, job, sql):
    assert_matches(job(spark, data_root(root)), data_root(root), sql)


def test_valid_status_is_precomposed():
    import unicodedata
    assert unicodedata.normalize("NFC", C.VALID_STATUS) == C.VALID_STATUS
    assert len(C.VALID_STATUS) == 7


# Made-up filings by case: one election at the lower threshold, one with near misses only, one with a single valid filing.
STATUSES = {7: ["validée", "validée"], 8: ["Validée", "validee", None, "Rejetée"], 9: ["validée"]}
SEED = [(i, election, f"Prénom {i}", f"Nom {i}", "Parti", status) for i, (election, status) in enumerate(
    [(e, s) for e, statuses in STATUSES.items() for s in statuses], start=1)]


def _filings(spark, rows=SEED):
    return spark.createDataFrame(rows, "id long, election_id long, prenom string, nom string, parti string, "
                                       "satut_validation string").withColumn("filed_at", F.expr(
                                           "TIMESTAMP_NTZ'2024-01-01 10:00:00'"))


def test_audited_keeps_valid_rows_of_passing_elections(spark):
    db = fresh_database(spark, "t_audited")
    out = C.audited_validation(spark, _filings(spark), db, at="2024-02-01 12:00:00")
    assert sorted(r.id for r in out.collect()) == [1, 2]
    history = spark.table(f"`{db}`.`count_history`").orderBy("id").collect()
    assert [(r.election_id, r.validated_candidates_count) for r in history] == [(7, 2), (8, 0), (9, 1)]
    assert [r.id for r in history] == [1, 2, 3]
    assert not spark.catalog.tableExists(f"{db}.candidatures_staging")
    # a rerun appends history again and leaves the existing target unchanged
    C.audited_validation(spark, _filings(spark, SEED[:1]), db, at="2024-02-02 12:00:00")
    assert spark.table(f"`{db}`.`count_history`").count() == 4
    assert sorted(r.id for r in spark.table(f"`{db}`.`valid_candidates`").collect()) == [1, 2]


@pytest.mark.parametrize("valid,expect_audited,expect_counted", [
    (0, False, False), (1, False, True), (2, True, True), (7, True, True), (8, False, True)])
def test_gate_thresholds(spark, valid, expect_audited, expect_counted):
    rows = [(i, 1, "P", "N", "X", "validée" if i <= valid else "Rejetée") for i in range(1, 10)]
    db = fresh_database(spark, "t_gate")
    a = C.audited_validation(spark, _filings(spark, rows), db)
    assert spark.catalog.tableExists(f"{db}.valid_candidates") == expect_audited
    assert a.count() == (valid if expect_audited else 0)
    advice = spark.table(f"`{db}`.`validation_advice`").count()
    assert advice == (1 if valid > 7 else 0)
    db2 = fresh_database(spark, "t_gate")
    c = C.counted_validation(spark, _filings(spark, rows), db2)
    assert spark.catalog.tableExists(f"{db2}.valid_candidates") == expect_counted
    assert c.count() == valid


def test_declared_table_refuses_long_values(spark):
    db = fresh_database(spark, "t_declared")
    rows = SEED[:2] + [(99, 10, "Zed", "N" * 256, "Parti Z", "validée")]
    v = C.load_declared(spark, f"`{db}`.`candidates`", _filings(spark, rows))
    assert [(r.id, r.column_name, r.length) for r in v.collect()] == [(99, "nom", 256)]
    assert spark.table(f"`{db}`.`candidates`").count() == 0
    C.load_declared(spark, f"`{db}`.`candidates`", _filings(spark, SEED[:2]))
    assert spark.table(f"`{db}`.`candidates`").count() == 2


def test_status_variants_flags_near_misses(spark):
    decomposed = "valide\u0301e"
    rows = SEED + [(11, 20, "F", "G", "H", decomposed), (12, 20, "F", "G", "H", C.VALID_STATUS + " ")]
    out = {r.satut_validation: (r.is_valid, r.near_miss) for r in C.status_variants(_filings(spark, rows)).collect()}
    assert out[C.VALID_STATUS] == (True, False)
    assert out["Validée"] == (False, True)
    assert out["validee"] == (False, True)
    assert out[decomposed] == (False, True)
    assert out[C.VALID_STATUS + " "] == (False, True)
    assert out["Rejetée"] == (False, False)
    assert out[None] == (False, False)


@pytest.mark.parametrize("status,near", [("valid\u00ade\u0301e", False), ("valid\u200bée", False), ("validée\0", False),
                                         ("\u00a0VALIDÉE\t", True)])
def test_near_miss_keeps_invisible_signs(spark, status, near):
    out = C.status_variants(_filings(spark, [(1, 1, "P", "N", "X", status)])).collect()
    assert [r.near_miss for r in out] == [near]


def test_advice_is_given_once(spark):
    many = [(i, 1, "P", "N", "X", "validée") for i in range(1, 10)]
    db = fresh_database(spark, "t_advice")
    C.audited_validation(spark, _filings(spark, many), db)
    C.audited_validation(spark, _filings(spark, [(50, 2, "P", "N", "X", "validée")]), db)
    assert spark.table(f"`{db}`.`validation_advice`").count() == 1
