"""Keeping one row per key.

Staging keeps one row per (vendor, pickup) key. Which row survives is
arbitrary in the model's definition; here the survivor is the smallest row by
the remaining columns in schema order, ascending with nulls last, so that the
result never depends on partitioning or task order.

``row_number() ... = 1`` is planned as a WindowGroupLimit on both sides of the
shuffle, so each map task forwards at most one row per key: a key holding a
third of all rows is cut down before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tie_break_order(df: DataFrame, keys: Sequence[str], tie_break: Sequence[str] | None = None) -> list:
    cols = list(tie_break) if tie_break is not None else [c for c in df.columns if c not in keys]
    return [F.col(c).asc_nulls_last() for c in cols]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key; the survivor is fixed by ``tie_break`` (default: all other columns)."""
    order = tie_break_order(df, keys, tie_break)
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats count once. Planned as a hash aggregate with a map-side partial."""
    return df.dropDuplicates()
