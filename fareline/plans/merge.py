"""Merging successive trip loads into the trip fact by key.

The fact is a catalog table partitioned by pickup month. A key (trip_id,
service_type) fixes the vendor and pickup instant, so a key never moves
between months: merging a load only has to rewrite the months the load
touches. Within those months, stored rows whose key is in the load are
replaced by the load's row, other stored rows stay, and new keys are added;
nothing is deleted. A merged month is written once, beside the old one, and
then takes its place in the catalog, so a merge that stops midway loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.partition_swap import ensure_partitioned_table, replace_partitions
from fareline.plans import models
from fareline.plans.restate import MONTH, month_of
from fareline.session import run_folder

FACT_KEY = ["trip_id", "service_type"]


def fact_of_load(raw_green: DataFrame, raw_yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """A load staged, tagged and zone-joined exactly as the trip fact is."""
    fact = models.trip_fact(models.stage_green(raw_green), models.stage_yellow(raw_yellow), dim)
    return fact.withColumn(MONTH, month_of("pickup_datetime"))


def merge_into_fact(load: DataFrame, table: str, path: str, months: list[str]) -> DataFrame:
    """Merge one load (trip fact rows with their month) into a table stored at ``path``.

    ``months`` lists (a superset of) the load's months, taken from the raw
    rows so that the staged load is computed only once, by the merge itself.
    """
    spark = load.sparkSession
    ensure_partitioned_table(spark, table, path, load, [MONTH])
    stored = spark.table(table).filter(F.col(MONTH).isin(months))
    kept = stored.join(load.select(*FACT_KEY), FACT_KEY, "left_anti")
    replace_partitions(kept.unionByName(load), table, path, [MONTH], [(month,) for month in months])
    return read_fact(spark, table)


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*models.FACT_COLUMNS)


def merge_loads(loads: list[tuple[DataFrame, DataFrame]], zones: DataFrame) -> DataFrame:
    """Merge raw (green, yellow) loads in order into a new fact table; returns the table after the last."""
    spark = zones.sparkSession
    path = run_folder(spark, "merged_fact")
    table = f"merged_fact_{path.rsplit('-', 1)[1]}"
    dim = models.zone_dimension(zones)
    result = None
    for raw_green, raw_yellow in loads:
        months = raw_months(raw_green, "lpep_pickup_datetime", raw_yellow, "tpep_pickup_datetime")
        result = merge_into_fact(fact_of_load(raw_green, raw_yellow, dim), table, path, months)
    return result


def raw_months(raw_green: DataFrame, green_pickup: str, raw_yellow: DataFrame, yellow_pickup: str) -> list[str]:
    """Distinct pickup months of a raw load (a pruned one-column scan); bounded by the calendar."""
    green = raw_green.select(month_of(green_pickup).alias(MONTH))
    yellow = raw_yellow.select(month_of(yellow_pickup).alias(MONTH))
    return [r[0] for r in green.union(yellow).distinct().collect()]
