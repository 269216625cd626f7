"""Candidate filings: exact-status counts, per-election decisions and validated copies.

A filing is valid only when its status equals the valid value byte for byte: case,
accents, Unicode form and spaces all matter, and null never matches. Two validation
jobs copy valid filings to a target table:

* ``audited_candidate_validation`` records each election's count with a run time in a
  history table, reads the latest recorded count back and decides three ways
  (2..7 copy, above 7 advise, else nothing);
* ``counted_candidate_validation`` hands the count straight to the copy step, which
  keeps that many valid rows of every election counting above zero.

Both stage the filings in a table of their own, create the target only if absent
(an existing target is left unchanged) and drop only their staging table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import plain_key
from quayside.operators.decisions import (ADVISE, MATERIALIZE, above_zero, classify_count, count_where,
                                          take_counted)
from quayside.operators.ordering import latest_by
from quayside.operators.tables import (append_rows, create_table_as, drop_table, ensure_table, record_metric,
                                       table_exists, table_name)
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database

# The one status text that counts as valid (lower case, precomposed e-acute, no spaces).
VALID_STATUS = "validée"
# Its accent-, case- and space-folded form, used to flag near misses.
VALID_FOLDED = "validee"

# Declared column lengths of the keyed candidate table.
LENGTH_LIMITS = {"prenom": 255, "nom": 255, "parti": 255, "satut_validation": 50}

CANDIDATE_COLUMNS = ["id", "election_id", "prenom", "nom", "parti", "satut_validation", "filed_at"]
STAGING_SCHEMA = ("id BIGINT, election_id BIGINT, prenom STRING, nom STRING, parti STRING, "
                  "satut_validation STRING, filed_at TIMESTAMP_NTZ")
DECLARED_SCHEMA = ("id BIGINT, election_id BIGINT, prenom VARCHAR(255), nom VARCHAR(255), parti VARCHAR(255), "
                   "satut_validation VARCHAR(50), filed_at TIMESTAMP_NTZ")
HISTORY_SCHEMA = "id BIGINT, election_id BIGINT, validated_candidates_count BIGINT, recorded_at TIMESTAMP_NTZ"
ADVICE_SCHEMA = "election_id BIGINT, validated_candidates_count BIGINT, recorded_at TIMESTAMP_NTZ, advice STRING"


def is_valid(status: Column | None = None) -> Column:
    s = F.col("satut_validation") if status is None else status
    return F.coalesce(s == F.lit(VALID_STATUS), F.lit(False))


# --- counts and profiles -------------------------------------------------------------

VALID_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE satut_validation = 'validée') AS BIGINT) AS valid_count,
       CAST(count(*) AS BIGINT) AS total
FROM candidatures
"""


def valid_count(filings: DataFrame) -> DataFrame:
    """One row: exactly-valid filings and all filings (also for an empty table)."""
    return filings.agg(F.count_if(is_valid()).alias("valid_count"), F.count(F.lit(1)).alias("total"))


def candidate_valid_count(spark: SparkSession, root: str) -> DataFrame:
    return valid_count(read_table(spark, root, "candidatures"))


COUNT_DECISION_SQL = """
SELECT election_id,
       CAST(count(*) AS BIGINT) AS filings,
       CAST(count(*) FILTER (WHERE satut_validation = 'validée') AS BIGINT) AS valid_count,
       CASE WHEN valid_count BETWEEN 2 AND 7 THEN 'materialize' WHEN valid_count > 7 THEN 'advise'
            ELSE 'none' END AS audited_decision,
       CASE WHEN valid_count > 0 THEN 'materialize' ELSE 'none' END AS counted_decision
FROM candidatures GROUP BY election_id
"""


def count_decision(filings: DataFrame) -> DataFrame:
    """Per election: filings, valid count and the decision of each validation rule."""
    counts = filings.groupBy("election_id").agg(F.count(F.lit(1)).alias("filings"),
                                               F.count_if(is_valid()).alias("valid_count"))
    n = F.col("valid_count")
    return counts.select("election_id", "filings", "valid_count",
                         classify_count(n).alias("audited_decision"), above_zero(n).alias("counted_decision"))


def candidate_count_decision(spark: SparkSession, root: str) -> DataFrame:
    return count_decision(read_table(spark, root, "candidatures"))


VALID_BY_PARTY_SQL = """
SELECT parti, CAST(count(*) AS BIGINT) AS filings,
       CAST(count(*) FILTER (WHERE satut_validation = 'validée') AS BIGINT) AS valid_count
FROM candidatures GROUP BY parti
"""


def candidate_valid_count_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Filings and exactly-valid filings per party; parties with no valid filing count 0."""
    c = read_table(spark, root, "candidatures")
    return c.groupBy("parti").agg(F.count(F.lit(1)).alias("filings"), F.count_if(is_valid()).alias("valid_count"))


LENGTH_VIOLATIONS_SQL = """
SELECT id, column_name, length FROM (
  SELECT id, 'prenom' AS column_name, CAST(length(prenom) AS INTEGER) AS length, 255 AS lim FROM candidatures
  UNION ALL SELECT id, 'nom', CAST(length(nom) AS INTEGER), 255 FROM candidatures
  UNION ALL SELECT id, 'parti', CAST(length(parti) AS INTEGER), 255 FROM candidatures
  UNION ALL SELECT id, 'satut_validation', CAST(length(satut_validation) AS INTEGER), 50 FROM candidatures
) WHERE length > lim
"""


def length_violations(filings: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """(id, column_name, length) for every value longer than its declared limit, in
    Unicode code points as stored (a decomposed accent counts two)."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"), F.lit(n).alias("lim"))
        for c, n in limits.items()
    ])
    return (filings.select("id", F.inline(checks))
            .where(F.col("length") > F.col("lim"))
            .select("id", "column_name", F.col("length").cast("int")))


def load_declared(spark: SparkSession, name: str, filings: DataFrame) -> DataFrame:
    """Load filings into the declared keyed table, refusing the whole batch when any
    value exceeds a declared length. Returns the violations (empty when loaded)."""
    ensure_table(spark, name, DECLARED_SCHEMA)
    violations = length_violations(filings)
    if violations.isEmpty():
        append_rows(spark, name, filings.select(*CANDIDATE_COLUMNS))
    return violations


def candidate_length_violations(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "candidate_load")
    filings = read_table(spark, root, "candidatures")
    load_declared(spark, table_name(db, "candidates"), filings)
    return length_violations(filings)


DUPLICATE_FILINGS_SQL = """
SELECT election_id, prenom, nom, parti, CAST(count(*) AS BIGINT) AS filings,
       min(id) AS first_id, max(id) AS last_id
FROM candidatures GROUP BY election_id, prenom, nom, parti HAVING count(*) > 1
"""


def candidate_duplicate_filings(spark: SparkSession, root: str) -> DataFrame:
    """People filed more than once in one election (exact text; nulls group together)."""
    c = read_table(spark, root, "candidatures")
    return (c.groupBy("election_id", "prenom", "nom", "parti")
            .agg(F.count(F.lit(1)).alias("filings"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where(F.col("filings") > 1))


STATUS_VARIANTS_SQL = """
SELECT satut_validation, CAST(count(*) AS BIGINT) AS filings,
       coalesce(satut_validation = 'validée', false) AS is_valid,
       coalesce(satut_validation <> 'validée'
                AND lower(trim(strip_accents(nfc_normalize(satut_validation)))) = 'validee', false) AS near_miss
FROM candidatures GROUP BY satut_validation
"""


def status_variants(filings: DataFrame) -> DataFrame:
    """Profile of distinct status values with exact-validity and near-miss flags.

    The accent- and case-insensitive comparison runs on the distinct values only,
    after the aggregation.
    """
    s = F.col("satut_validation")
    profile = filings.groupBy("satut_validation").agg(F.count(F.lit(1)).alias("filings"))
    near = s.isNotNull() & (s != F.lit(VALID_STATUS)) & (plain_key(s) == F.lit(VALID_FOLDED))
    return profile.select("satut_validation", "filings", is_valid().alias("is_valid"),
                          F.coalesce(near, F.lit(False)).alias("near_miss"))


def candidate_status_variants(spark: SparkSession, root: str) -> DataFrame:
    return status_variants(read_table(spark, root, "candidatures"))


# --- count history -----------------------------------------------------------------------

HISTORY_LATEST_SQL = """
SELECT election_id, id, validated_candidates_count, recorded_at FROM count_history
QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY recorded_at DESC, id DESC) = 1
"""

HISTORY_FIRST_SQL = """
SELECT election_id, id, validated_candidates_count, recorded_at FROM count_history
QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY recorded_at, id) = 1
"""

HISTORY_DECISION_SQL = """
SELECT election_id, validated_candidates_count AS stored_count,
       CASE WHEN validated_candidates_count BETWEEN 2 AND 7 THEN 'materialize'
            WHEN validated_candidates_count > 7 THEN 'advise' ELSE 'none' END AS decision
FROM count_history
QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY recorded_at DESC, id DESC) = 1
"""

_HISTORY_VALUES = ["id", "validated_candidates_count", "recorded_at"]


def latest_counts(history: DataFrame, first: bool = False) -> DataFrame:
    """Per election, the history row with the greatest (or smallest) recorded_at; ties by id."""
    return latest_by(history, ["election_id"], ["recorded_at", "id"], _HISTORY_VALUES, first=first)


def count_history_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_counts(read_table(spark, root, "count_history"))


def count_history_first(spark: SparkSession, root: str) -> DataFrame:
    return latest_counts(read_table(spark, root, "count_history"), first=True)


def history_decision(spark: SparkSession, root: str) -> DataFrame:
    """Three-way decision from each election's latest stored count."""
    latest = latest_counts(read_table(spark, root, "count_history"))
    n = F.col("validated_candidates_count")
    return latest.select("election_id", n.alias("stored_count"), classify_count(n).alias("decision"))


def record_counts(spark: SparkSession, history: str, counts: DataFrame, at=None) -> None:
    """Append one history row per election: its count and the run time cut to whole
    seconds. Ids continue after the table's greatest id with no gap, in ascending
    election_id order. Old rows are never rewritten."""
    rows = counts.select("election_id", F.col("validated_candidates_count").cast("long"))
    record_metric(spark, history, rows, ["election_id"], at)


HISTORY_RECORD_SQL = """
SELECT id, election_id, validated_candidates_count, recorded_at FROM count_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM count_history) + row_number() OVER (ORDER BY election_id) AS id,
       election_id, validated_candidates_count, TIMESTAMP '2024-04-01 00:00:00' AS recorded_at
FROM (SELECT election_id,
             CAST(count(*) FILTER (WHERE satut_validation = 'validée') AS BIGINT) AS validated_candidates_count
      FROM candidatures GROUP BY election_id)
"""

# Run time of the history-recording job when it is run as a registered query.
HISTORY_RUN_AT = "2024-04-01 00:00:00"


def count_history_record(spark: SparkSession, root: str, at: str = HISTORY_RUN_AT) -> DataFrame:
    """Copy the stored history into the job's history table, append this run's counts
    and return the whole history."""
    db = fresh_database(spark, "count_history")
    history = table_name(db, "count_history")
    ensure_table(spark, history, HISTORY_SCHEMA)
    append_rows(spark, history, read_table(spark, root, "count_history"))
    counts = count_where(read_table(spark, root, "candidatures"), is_valid(), ["election_id"],
                         name="validated_candidates_count")
    record_counts(spark, history, counts, at)
    return spark.table(history)


# --- the two validation jobs -----------------------------------------------------------

AUDITED_VALIDATION_SQL = """
SELECT c.id, c.election_id, c.prenom, c.nom, c.parti, c.satut_validation, c.filed_at
FROM candidatures c
JOIN (SELECT election_id, count(*) FILTER (WHERE satut_validation = 'validée') AS n
      FROM candidatures GROUP BY election_id) k ON k.election_id = c.election_id
WHERE c.satut_validation = 'validée' AND k.n BETWEEN 2 AND 7
"""

COUNTED_VALIDATION_SQL = """
SELECT id, election_id, prenom, nom, parti, satut_validation, filed_at
FROM candidatures WHERE satut_validation = 'validée'
"""


def _stage(spark: SparkSession, database: str, filings: DataFrame) -> str:
    staging = table_name(database, "candidatures_staging")
    ensure_table(spark, staging, STAGING_SCHEMA)
    append_rows(spark, staging, filings)
    return staging


def _target_rows(spark: SparkSession, target: str) -> DataFrame:
    if table_exists(spark, target):
        return spark.table(target)
    return spark.createDataFrame([], STAGING_SCHEMA)


def audited_validation(spark: SparkSession, filings: DataFrame, database: str, at=None,
                       low: int = 2, high: int = 7, target: str = "valid_candidates") -> DataFrame:
    """Stage, count per election, record the counts, decide on the latest recorded
    count, copy valid filings of elections in ``low..high`` and drop the staging table.

    Elections above ``high`` get an advice entry instead of rows. When no election
    passes, no target table is created.
    """
    target_t = table_name(database, target)
    staging = _stage(spark, database, filings)
    try:
        staged = spark.table(staging)
        counts = count_where(staged, is_valid(), ["election_id"], name="validated_candidates_count")
        history = table_name(database, "count_history")
        ensure_table(spark, history, HISTORY_SCHEMA)
        record_counts(spark, history, counts, at)

        # earlier runs have advised on their own elections
        latest = latest_counts(spark.table(history)).join(staged.select("election_id").distinct(), "election_id", "left_semi")
        decided = latest.withColumn("decision", classify_count(F.col("validated_candidates_count"), low, high))
        advice = table_name(database, "validation_advice")
        ensure_table(spark, advice, ADVICE_SCHEMA)
        append_rows(spark, advice, decided.where(F.col("decision") == ADVISE)
                    .select("election_id", "validated_candidates_count", "recorded_at",
                            F.lit(f"more than {high} valid candidates: review before publishing").alias("advice")))

        passing = decided.where(F.col("decision") == MATERIALIZE).select("election_id")
        if not passing.isEmpty():
            rows = staged.where(is_valid()).join(passing, "election_id", "left_semi")
            create_table_as(spark, target_t, rows.select(*CANDIDATE_COLUMNS))
    finally:
        drop_table(spark, staging)
    return _target_rows(spark, target_t)


def counted_validation(spark: SparkSession, filings: DataFrame, database: str,
                       target: str = "valid_candidates") -> DataFrame:
    """Stage, count valid filings per election, pass the counts to the copy step, which
    keeps that many valid rows (in id order) of each election counting above zero, and
    drop the staging table. When nothing is valid, no target table is created."""
    target_t = table_name(database, target)
    staging = _stage(spark, database, filings)
    try:
        staged = spark.table(staging)
        counts = count_where(staged, is_valid(), ["election_id"], name="valid_count").where(F.col("valid_count") > 0)
        if not counts.isEmpty():
            rows = take_counted(staged.where(is_valid()), counts, ["election_id"], "valid_count", ["id"])
            create_table_as(spark, target_t, rows.select(*CANDIDATE_COLUMNS))
    finally:
        drop_table(spark, staging)
    return _target_rows(spark, target_t)


def audited_candidate_validation(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "audited_validation")
    return audited_validation(spark, read_table(spark, root, "candidatures"), db)


def counted_candidate_validation(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "counted_validation")
    return counted_validation(spark, read_table(spark, root, "candidatures"), db)
