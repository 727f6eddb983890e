"""Data tests: each returns the failing rows (or their counts) as a DataFrame.

All checks are whole-table queries that aggregate before they shuffle, so
their output is at most one row per offending value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.codes import is_missing

def check_unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """One row per non-null value found in more than one row, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str], nan_is_missing: bool = False) -> DataFrame:
    """One row per column: column_name and failures, its number of null rows.

    With ``nan_is_missing`` a NaN in a double column counts as missing too.
    One scan computes every column's count; ``stack`` turns the single row
    into one row per column.
    """
    types = dict(df.dtypes)
    missing = (lambda c: is_missing(c, types[c])) if nan_is_missing else (lambda c: F.col(c).isNull())
    aggs = [F.count_if(missing(c)).alias(f"_n{i}") for i, c in enumerate(columns)]
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)")


def parent_keys(parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct parent keys as ``_parent_key``."""
    return parent.select(F.col(parent_column).alias("_parent_key")).distinct()


def check_relationships(
    df: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str = "_parent_key",
    keys_ready: bool = False,
) -> DataFrame:
    """Rows whose non-null ``column`` value has no parent row (an anti-join).

    ``keys_ready`` says ``parent`` already is the output of ``parent_keys``.
    """
    keys = parent if keys_ready else parent_keys(parent, parent_column)
    return df.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def orphan_counts(df: DataFrame, group_cols: Sequence[str], column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Per group and orphan value: how many rows carry it.

    Aggregates by value first, then anti-joins the (small) aggregate.
    """
    counted = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, F.col(column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    keys = parent_keys(parent, parent_column)
    return counted.join(keys, F.col("_value") == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-null value outside ``values``, with its row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(*group_cols, column)
        .agg(F.count(F.lit(1)).alias("failures"))
    )
