"""Filtered counts, count thresholds and count-gated releases of rows.

Counts are computed with partial (map-side) aggregation, so a group holding a large
share of the rows costs no more than any other; only one number per group is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordering import with_serial

MATERIALIZE, ADVISE, NONE = "materialize", "advise", "none"


def count_where(df: DataFrame, predicate: Column, by: Sequence[str] = (), name: str = "valid_count") -> DataFrame:
    """Count rows matching ``predicate``; one row overall (0 when nothing matches), or one
    row per group of ``by`` including groups that count 0."""
    n = F.count_if(F.coalesce(predicate, F.lit(False))).alias(name)
    if not by:
        return df.agg(n)
    return df.groupBy(*by).agg(n)


def classify_count(n: Column, low: int = 2, high: int = 7) -> Column:
    """Three-way decision on a count: ``low..high`` materialise, above ``high`` advise,
    anything else (null, below ``low``) nothing."""
    return (F.when(n.between(low, high), F.lit(MATERIALIZE))
            .when(n > high, F.lit(ADVISE))
            .otherwise(F.lit(NONE)))


def above_zero(n: Column) -> Column:
    """Two-way decision: materialise when the count is above zero."""
    return F.when(n > 0, F.lit(MATERIALIZE)).otherwise(F.lit(NONE))


def gate_by_count(df: DataFrame, predicate: Column, low: int, high: int | None = None,
                  by: Sequence[str] = ()) -> DataFrame:
    """Release the rows matching ``predicate`` only where their count is in range.

    Without ``by`` the one count is fetched (a single number) and decides whether all
    matching rows are released. With ``by`` the gate is applied per group: a
    ``left_semi`` join of the matching rows to the groups whose counts pass.
    """
    matching = df.where(F.coalesce(predicate, F.lit(False)))
    counts = count_where(df, predicate, by, name="_n")
    ok = F.col("_n") >= low
    if high is not None:
        ok = ok & (F.col("_n") <= high)
    if not by:
        passes = counts.select(ok.alias("ok")).first().ok
        return matching if passes else matching.where(F.lit(False))
    return matching.join(counts.where(ok).select(*by), list(by), "left_semi")


def take_counted(rows: DataFrame, counts: DataFrame, by: Sequence[str], count_col: str,
                 order_by: Sequence[str | Column]) -> DataFrame:
    """Per group, keep the first ``count_col`` rows of ``rows`` in ``order_by`` order.

    Groups with no more rows than their count are passed on as they are. Rows of the others are numbered in
    one order of group, then ``order_by``; a row's place in its group is its number less the group's first. So
    a group of any size is spread over tasks.
    """
    by = list(by)
    sizes = rows.groupBy(*by).agg(F.count("*").alias("_rows"))
    limits = counts.select(*by, F.col(count_col).alias("_take")).join(sizes, by)
    whole = rows.join(limits.where("_rows <= _take").select(*by), by, "left_semi")
    cut = rows.join(limits.where("_rows > _take").select(*by, "_take"), by)
    if cut.isEmpty():
        return whole
    numbered = with_serial(cut, [*by, *order_by], name="_n")
    first = numbered.groupBy(*by).agg(F.min("_n").alias("_first"))
    kept = numbered.join(first, by).where(F.col("_n") - F.col("_first") < F.col("_take"))
    return whole.unionByName(kept.select(*rows.columns))
