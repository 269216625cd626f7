"""The run ledger: a table keyed (dt, dag_id) written by repeatable upserts.

Requests arrive in batches (one scheduler run each). A batch is refused as a whole
when it would break the primary key; refused batches write nothing. Replaying many
batches does not loop over them on the driver: the final state of every key is the
last applied request touching it, found with one partially aggregated ``max_by``
per key, and the ledger table is then changed in one staged rewrite of only the
``dt`` partitions that hold a changed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.tables import append_rows, apply_changes, delete_keys, ensure_table, null_key, table_name
from quayside.sources.tables import read_table
from quayside.workspace import fresh_database, materialize

KEYS = ["dt", "dag_id"]
UPSERT, DELETE = "upsert", "delete"
LEDGER_SCHEMA = "dt DATE, dag_id STRING, last_batch_id BIGINT"
APPEND_SCHEMA = "dt DATE, dag_id STRING, batch_id BIGINT"


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def _keyed_upserts(reqs: DataFrame) -> DataFrame:
    return reqs.where((F.col("action") == UPSERT) & ~null_key(KEYS))


def _repeated(reqs: DataFrame) -> DataFrame:
    """(batch_id, dt, dag_id) held by more than one upsert request of the batch."""
    return (_keyed_upserts(reqs).groupBy("batch_id", *KEYS).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("batch_id", *KEYS))


def key_violations(reqs: DataFrame) -> DataFrame:
    """Requests that break the key: null_key (any action) or repeated_key (an upsert
    sharing its key with another upsert of the same batch)."""
    nulls = reqs.where(null_key(KEYS)).select("request_id", "batch_id", F.lit("null_key").alias("reason"))
    repeated = (_keyed_upserts(reqs).join(_repeated(reqs), ["batch_id", *KEYS], "left_semi")
                .select("request_id", "batch_id", F.lit("repeated_key").alias("reason")))
    return nulls.unionByName(repeated)


def refused_batches(reqs: DataFrame, upserts_only: bool = False) -> DataFrame:
    """Batches holding a request with a null key part, or two upserts of one key."""
    scope = reqs.where(F.col("action") == UPSERT) if upserts_only else reqs
    nulls = scope.where(null_key(KEYS)).select("batch_id")
    return nulls.unionByName(_repeated(reqs).select("batch_id")).distinct()


def net_changes(reqs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Final effect of applying every accepted batch in (batch_id, request_id) order.

    Returns (upserted rows ``dt, dag_id, last_batch_id``, deleted keys, refused batch ids).
    """
    refused = refused_batches(reqs)
    applied = reqs.join(refused, "batch_id", "left_anti")
    # read once: upserts, deletes and the partitions they touch all start from it
    last = materialize(applied.groupBy(*KEYS).agg(
        F.max_by(F.struct("action", "batch_id"), F.struct("batch_id", "request_id")).alias("_last")))
    upserts = last.where(F.col("_last.action") == UPSERT).select(*KEYS, F.col("_last.batch_id").alias("last_batch_id"))
    deletes = last.where(F.col("_last.action") == DELETE).select(*KEYS)
    return upserts, deletes, refused


def replay(spark: SparkSession, reqs: DataFrame, table: str, refused_table: str | None = None) -> DataFrame:
    """Apply all batches to the ledger ``table`` (created if absent, partitioned by dt).

    Only partitions holding a changed key are rewritten; a partition left empty holds
    no rows afterwards; replaying the same batches again leaves the same table. The
    refused batch ids are stored in ``refused_table`` when given.
    """
    ensure_table(spark, table, LEDGER_SCHEMA, partition_by=["dt"])
    upserts, deletes, refused = net_changes(reqs)
    if refused_table:
        ensure_table(spark, refused_table, "batch_id BIGINT")
        append_rows(spark, refused_table, refused.join(spark.table(refused_table), "batch_id", "left_anti"))
    apply_changes(spark, table, upserts, deletes, KEYS, "dt")
    return spark.table(table).select("dt", "dag_id", "last_batch_id")


def run_ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "run_ledger")
    return replay(spark, requests(spark, root), table_name(db, "ledger"), table_name(db, "refused_batches"))


def refused_batch_report(reqs: DataFrame) -> DataFrame:
    """Per refused batch: how many of its requests have a null key part and how many
    upserts repeat a key within the batch."""
    v = key_violations(reqs)
    return v.groupBy("batch_id").agg(F.count_if(F.col("reason") == "null_key").alias("null_key_requests"),
                                     F.count_if(F.col("reason") == "repeated_key").alias("repeated_key_requests"))


def run_ledger_refused_batches(spark: SparkSession, root: str) -> DataFrame:
    return refused_batch_report(requests(spark, root))


def run_ledger_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return key_violations(requests(spark, root))


def accepted_appends(reqs: DataFrame) -> DataFrame:
    """Keys inserted by plain (non-deleting) inserts of the upsert requests, batch by
    batch in batch_id order, where a batch is refused when it has a null or repeated
    key or a key that an earlier accepted batch already inserted.

    Acceptance depends on earlier acceptances, so it is found as a fixpoint computed in
    rounds over the whole table, never batch by batch: in each round a batch is
    accepted when, for each of its keys, it is the earliest batch still in play, and
    a batch is refused when one of its keys belongs to an accepted earlier batch. The
    earliest undecided batch is always decided, and usually almost all are in the
    first round. A batch that shares a key with an accepted one is refused in the same
    round, so decided batches leave the next rounds. Each round's per-batch status is
    checkpointed to keep lineage short.
    """
    ups = reqs.where(F.col("action") == UPSERT)
    refused = refused_batches(reqs, upserts_only=True)
    candidates = materialize(ups.join(refused, "batch_id", "left_anti").select("batch_id", *KEYS).distinct())
    live, accepted = candidates, candidates.select("batch_id").where("false")
    while True:
        first = live.groupBy(*KEYS).agg(F.min("batch_id").alias("_first"))
        marked = live.join(first, KEYS)
        free = marked.groupBy("batch_id").agg(F.bool_and(F.col("batch_id") == F.col("_first")).alias("_free"))
        first_free = free.select(F.col("batch_id").alias("_first"), F.col("_free").alias("_first_free"))
        taken = (marked.join(first_free, "_first").groupBy("batch_id")
                 .agg(F.bool_or((F.col("batch_id") != F.col("_first")) & F.col("_first_free")).alias("_taken")))
        # one row per live batch: accepted (free), refused (a key taken earlier) or undecided
        status = materialize(free.join(taken, "batch_id"))
        # a union of checkpointed pieces: its lineage stays one step deep per round
        accepted = accepted.unionByName(status.where("_free").select("batch_id"))
        undecided = status.where(~F.col("_free") & ~F.col("_taken")).select("batch_id")
        if undecided.isEmpty():
            break
        live = candidates.join(undecided, "batch_id", "left_semi")
    final = candidates.join(accepted, "batch_id", "left_semi")
    return final.select(*KEYS, "batch_id")


def run_ledger_checked_append(spark: SparkSession, root: str) -> DataFrame:
    db = fresh_database(spark, "run_ledger_append")
    table = table_name(db, "ledger")
    ensure_table(spark, table, APPEND_SCHEMA, partition_by=["dt"])
    append_rows(spark, table, accepted_appends(requests(spark, root)))
    return spark.table(table).select("dt", "dag_id", "batch_id")


def ledger_keys(reqs: DataFrame) -> DataFrame:
    return _keyed_upserts(reqs).select(*KEYS).distinct()


def run_ledger_delete_keys(spark: SparkSession, root: str) -> DataFrame:
    """Build the ledger from the upsert keys, then remove the delete requests' keys,
    rewriting only the touched dt partitions."""
    reqs = requests(spark, root)
    db = fresh_database(spark, "run_ledger_delete")
    table = table_name(db, "ledger")
    ensure_table(spark, table, "dt DATE, dag_id STRING", partition_by=["dt"])
    append_rows(spark, table, ledger_keys(reqs))
    doomed = reqs.where((F.col("action") == DELETE) & ~null_key(KEYS)).select(*KEYS).distinct()
    delete_keys(spark, table, doomed, KEYS, "dt")
    return spark.table(table).select(*KEYS)


def missing_days(reqs: DataFrame) -> DataFrame:
    """Per job, the days between its first and last recorded run with no run."""
    runs = ledger_keys(reqs)
    span = runs.groupBy("dag_id").agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = span.select("dag_id", F.explode(F.sequence("lo", "hi")).alias("missing_dt"))
    return days.join(runs.withColumnRenamed("dt", "missing_dt"), ["dag_id", "missing_dt"], "left_anti")


def run_ledger_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return missing_days(requests(spark, root))


KEY_VIOLATIONS_SQL = """
SELECT request_id, batch_id, 'null_key' AS reason FROM run_log WHERE dt IS NULL OR dag_id IS NULL
UNION ALL
SELECT request_id, batch_id, 'repeated_key' FROM (
  SELECT request_id, batch_id, count(*) OVER (PARTITION BY batch_id, dt, dag_id) AS n FROM run_log
  WHERE action = 'upsert' AND dt IS NOT NULL AND dag_id IS NOT NULL) WHERE n > 1
"""

REFUSED_BATCHES_SQL = """
WITH v AS (""" + KEY_VIOLATIONS_SQL + """)
SELECT batch_id, CAST(count(*) FILTER (WHERE reason = 'null_key') AS BIGINT) AS null_key_requests,
       CAST(count(*) FILTER (WHERE reason = 'repeated_key') AS BIGINT) AS repeated_key_requests
FROM v GROUP BY batch_id
"""

DELETE_KEYS_SQL = """
SELECT DISTINCT dt, dag_id FROM run_log WHERE action = 'upsert' AND dt IS NOT NULL AND dag_id IS NOT NULL
EXCEPT
SELECT dt, dag_id FROM run_log WHERE action = 'delete' AND dt IS NOT NULL AND dag_id IS NOT NULL
"""

MISSING_DAYS_SQL = """
WITH u AS (SELECT DISTINCT dag_id, dt FROM run_log WHERE action = 'upsert' AND dt IS NOT NULL AND dag_id IS NOT NULL),
s AS (SELECT dag_id, min(dt) AS lo, max(dt) AS hi FROM u GROUP BY dag_id),
d AS (SELECT dag_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
             AS missing_dt FROM s)
SELECT dag_id, missing_dt FROM d
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.dag_id = d.dag_id AND u.dt = d.missing_dt)
"""

REPLAY_SQL = """
WITH bad AS (SELECT batch_id FROM run_log WHERE dt IS NULL OR dag_id IS NULL
             UNION
             SELECT batch_id FROM run_log WHERE action = 'upsert' GROUP BY batch_id, dt, dag_id HAVING count(*) > 1),
ok AS (SELECT * FROM run_log WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
last AS (SELECT dt, dag_id, action, batch_id FROM ok
         QUALIFY row_number() OVER (PARTITION BY dt, dag_id ORDER BY batch_id DESC, request_id DESC) = 1)
SELECT dt, dag_id, batch_id AS last_batch_id FROM last WHERE action = 'upsert'
"""
