"""Latest/first per group, limits, top-k and dense serial numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.workspace import materialize


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
              columns: Sequence[str], first: bool = False) -> DataFrame:
    """Per group of ``by``, the row with the greatest (or, with ``first``, smallest)
    ``order`` tuple; ``columns`` are returned from that row.

    ``max_by``/``min_by`` are partially aggregated before the shuffle, so even a group
    with a third of all rows is reduced map-side to one candidate per task.
    """
    key = F.struct(*[_col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    pick = F.min_by(payload, key) if first else F.max_by(payload, key)
    out = df.groupBy(*by).agg(pick.alias("_pick"))
    return out.select(*by, *[F.col(f"_pick.{c}").alias(c) for c in columns])


def pick_metric(history: DataFrame, value: str, order: Sequence[str | Column], which: str = "latest") -> DataFrame:
    """One-row lookup of a stored value: the latest (or first) by ``order``; null when empty."""
    key = F.struct(*[_col(c) for c in order])
    f = F.max_by if which == "latest" else F.min_by
    return history.agg(f(F.col(value), key).alias(value))



def top_n(df: DataFrame, n: int, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with a 1-based rank column.

    The limit runs as a per-task top-k followed by a merge of at most ``n`` rows per task;
    the rank window then sees only those ``n`` rows.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))


def with_serial(df: DataFrame, order_by: Sequence[str | Column], start: int = 1, name: str = "serial",
                partitions: int | None = None) -> DataFrame:
    """Dense serial numbers ``start, start+1, ...`` in ``order_by`` order, with no gaps
    under any partitioning and no single-task window.

    1. range-partition and sort within partitions by the order;
    2. record each row's partition and position (``monotonically_increasing_id`` packs
       both) and pin the result in the checkpoint folder, since range bounds are
       sampled and both later passes must see the same partitions;
    3. count rows per partition (one small row per partition) and turn the counts into
       offsets with a running sum over that tiny table;
    4. broadcast the offsets (bounded by the partition count) and add them.

    ``order_by`` should be a total order (include a key) for deterministic numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_col(c) for c in order_by]
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    pinned = materialize(ranged)
    counts = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (pinned.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.lit(start).cast("long") + F.col("_offset") + position)
            .drop("_pid", "_mid", "_offset"))
