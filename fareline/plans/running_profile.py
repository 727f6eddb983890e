"""A running profile of numeric trip columns from one small stored profile per month.

A month's profile holds counts, extremes and two sketches for each column: KLL
for quantiles and HyperLogLog for distinct values. All of these merge, so the
profile up to a month comes from the stored ones alone, and a new or corrected
month costs one pass over its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.codes import is_missing
from fareline.operators.filters import within_span
from fareline.operators.partition_swap import replace_partitions
from fareline.plans.restate import MONTH, month_of
from fareline.services import YELLOW, Service
from fareline.session import run_folder
from fareline.sources import tables

# Sketch sizes: medians stray by less than half a percent in rank, distinct counts by about one percent.
KLL_SIZE, HLL_BITS = 800, 14


def numeric_columns(service: Service) -> list[str]:
    return [name for name, kind in service.columns if kind in ("double", "bigint")]


def month_profiles(trips: DataFrame, service: Service) -> DataFrame:
    """A row for each month of pickup and numeric column; all columns are profiled in one pass."""
    types, aggregates, rows = dict(trips.dtypes), [], []
    for i, name in enumerate(numeric_columns(service)):
        value = F.when(~is_missing(name, types[name]), F.col(name).cast("double") + F.lit(0.0))  # -0.0 is 0.0
        found = {
            "missing": F.count(F.lit(1)) - F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "quantiles": F.kll_sketch_agg_double(value, F.lit(KLL_SIZE)),
            "distinct": F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(HLL_BITS)),
        }
        aggregates += [column.alias(f"{label}{i}") for label, column in found.items()]
        rows.append(F.struct(F.lit(name).alias("column_name"), "rows", *[F.col(f"{label}{i}").alias(label) for label in found]))
    by_month = trips.groupBy(month_of(service.pickup).alias(MONTH)).agg(F.count(F.lit(1)).alias("rows"), *aggregates)
    return by_month.select(F.inline(F.array(*rows)), MONTH)


def load_profiles(trips: DataFrame, service: Service, table: str, path: str, months: Iterable[str] | None = None) -> DataFrame:
    """Store the profiles of ``months``, like ``2020-04``, or of those that ``trips`` has, in place of older ones."""
    keys = None
    if months is not None:
        keys = [(month,) for month in months]
        trips = trips.filter(month_of(service.pickup).isin([month for (month,) in keys]))
    return replace_partitions(month_profiles(trips, service), table, path, [MONTH], keys)


def running_profile(profiles: DataFrame) -> DataFrame:
    """For each stored month and column, the profile of all rows up to the end of that month.

    Without any value so far, ``distinct_values`` is 0 and the other measures are null.
    """
    so_far = Window.partitionBy("column_name").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = profiles.select(
        F.to_timestamp_ntz(F.concat(MONTH, F.lit("-01 00:00:00"))).alias(MONTH),
        "column_name",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("missing").over(so_far).alias("missing"),
        F.min("min_value").over(so_far).alias("min_value"),
        F.max("max_value").over(so_far).alias("max_value"),
        F.kll_merge_agg_double("quantiles").over(so_far).alias("quantiles"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"),
    )
    median = F.when(F.col("rows") > F.col("missing"), F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5)))
    return merged.select(
        MONTH,
        "column_name",
        "rows",
        "missing",
        "min_value",
        "max_value",
        median.alias("median_value"),
        F.hll_sketch_estimate("distinct").alias("distinct_values"),
    )


def trip_profile_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running profile of yellow trips, month by month over the covered span."""
    path = run_folder(spark, "profiles")
    trips = within_span(tables.read_yellow(spark, tables_dir), YELLOW.pickup)
    return running_profile(load_profiles(trips, YELLOW, f"yellow_profiles_{path.rsplit('-', 1)[1]}", path))
