"""Nested flattening and range filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F




def flatten(df: DataFrame, paths: Mapping[str, str | Column]) -> DataFrame:
    """Lift nested fields to top-level columns: ``{alias: 'a.b.c' or Column}``.

    A null parent struct gives null in each column taken from it.
    """
    return df.select(*[(F.col(p) if isinstance(p, str) else p).alias(a) for a, p in paths.items()])




def where_interval(df: DataFrame, column: str, start: Column | object, end: Column | object) -> DataFrame:
    """Half-open range filter ``start <= column < end`` (pushed down to the scan)."""
    s = start if isinstance(start, Column) else F.lit(start)
    e = end if isinstance(end, Column) else F.lit(end)
    return df.where((F.col(column) >= s) & (F.col(column) < e))
