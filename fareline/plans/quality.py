"""Graded data tests of the models and profiles of the raw trip tables.

All declared tests of a model but the unique ones are counted by one aggregate
over its rows. The report stages every table once, so each is deduplicated once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.codes import MONEY, is_missing, month_bucket
from fareline.operators.filters import in_span
from fareline.operators.quality import (
    check_accepted_values,
    check_unique,
    null_counts,
    orphan_counts,
    parent_keys,
)
from fareline.plans import models
from fareline.services import FHV, GREEN, TAXI_SERVICES, YELLOW, Service
from fareline.session import run_folder, saved
from fareline.sources import tables

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


@dataclass(frozen=True)
class DeclaredTest:
    model: str
    column: str
    check: str  # unique, not_null, relationships or accepted_values
    severity: str  # warn or error


# The fourteen declared tests of the models, with their severities.
DECLARED_TESTS = [
    DeclaredTest("stage_green_trips", "trip_id", "unique", "warn"),
    DeclaredTest("stage_green_trips", "trip_id", "not_null", "warn"),
    DeclaredTest("stage_green_trips", "pickup_location_id", "relationships", "warn"),
    DeclaredTest("stage_green_trips", "dropoff_location_id", "relationships", "error"),
    DeclaredTest("stage_green_trips", "payment_type", "accepted_values", "warn"),
    DeclaredTest("stage_yellow_trips", "trip_id", "unique", "warn"),
    DeclaredTest("stage_yellow_trips", "trip_id", "not_null", "warn"),
    DeclaredTest("stage_yellow_trips", "pickup_location_id", "relationships", "warn"),
    DeclaredTest("stage_yellow_trips", "dropoff_location_id", "relationships", "warn"),
    DeclaredTest("stage_yellow_trips", "payment_type", "accepted_values", "warn"),
    DeclaredTest("stage_fhv_trips", "dispatching_base_num", "not_null", "warn"),
    DeclaredTest("stage_fhv_trips", "pickup_location_id", "not_null", "warn"),
    DeclaredTest("stage_fhv_trips", "dropoff_location_id", "not_null", "warn"),
    DeclaredTest("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"),
]

# Which models are built from which (a failed error test stops the dependants).
MODEL_DEPENDANTS = {
    "stage_green_trips": ["trip_fact", "fhv_matched_trip_fact", "monthly_zone_revenue"],
    "stage_yellow_trips": ["trip_fact", "fhv_matched_trip_fact", "monthly_zone_revenue"],
    "stage_fhv_trips": ["fhv_matched_trip_fact"],
    "zone_dimension": ["trip_fact", "monthly_zone_revenue"],
    "trip_fact": ["monthly_zone_revenue"],
    "monthly_zone_revenue": [],
}


def _row_tests(df: DataFrame, tests: list[DeclaredTest], zone_keys: DataFrame) -> DataFrame:
    """One row with the failures of each test, as ``f0``, ``f1`` and so on; ``zone_keys`` from ``parent_keys``."""
    counts = []
    for i, test in enumerate(tests):
        value = F.col(test.column)
        if test.check == "not_null":
            failures = F.count_if(value.isNull())
        elif test.check == "accepted_values":  # counts values, not rows
            failures = F.count_distinct(F.when(~value.isin(ACCEPTED_PAYMENT_TYPES), value))
        elif test.check == "relationships":
            key = f"_zone{i}"
            df = df.join(zone_keys.withColumnRenamed("_parent_key", key), value == F.col(key), "left")
            failures = F.count_if(value.isNotNull() & F.col(key).isNull())
        else:
            raise ValueError(f"unknown check {test.check}")
        counts.append(failures.cast("bigint").alias(f"f{i}"))
    return df.agg(*counts)


def run_tests(tests: list[DeclaredTest], models_by_name: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """The graded report of ``tests``: model, column_name, check_name, severity, failures, status."""
    zone_keys = parent_keys(zones, "LocationID")
    parts = []
    for name in dict.fromkeys(t.model for t in tests):
        mine = [t for t in tests if t.model == name]
        unique, others = [t for t in mine if t.check == "unique"], [t for t in mine if t.check != "unique"]
        for test in unique:
            repeated = check_unique(models_by_name[name], test.column).agg(F.count(F.lit(1)).alias("f0"))
            parts.append(_graded(repeated, [test]))
        if others:
            parts.append(_graded(_row_tests(models_by_name[name], others, zone_keys), others))
    return reduce(DataFrame.unionByName, parts)


def _graded(counts: DataFrame, tests: list[DeclaredTest]) -> DataFrame:
    """A row for each test from the one row of their failures."""
    rows = [
        F.struct(
            F.lit(t.model).alias("model"),
            F.lit(t.column).alias("column_name"),
            F.lit(t.check).alias("check_name"),
            F.lit(t.severity).alias("severity"),
            F.col(f"f{i}").alias("failures"),
            F.when(F.col(f"f{i}") == 0, F.lit("pass")).otherwise(F.lit(t.severity)).alias("status"),
        )
        for i, t in enumerate(tests)
    ]
    return counts.select(F.inline(F.array(*rows)))


def model_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tested models; staging is deduplicated once and read from storage by whatever builds on it."""
    green, yellow, dim = models.staged_inputs(spark, tables_dir)
    green, yellow = saved(green, "staged-green"), saved(yellow, "staged-yellow")
    return {
        "stage_green_trips": green,
        "stage_yellow_trips": yellow,
        "stage_fhv_trips": models.stage_fhv(tables.read_fhv(spark, tables_dir)),
        "monthly_zone_revenue": models.monthly_zone_revenue(models.trip_fact(green, yellow, dim)),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the fourteen declared tests and grade each pass, warn or error."""
    return run_tests(DECLARED_TESTS, model_frames(spark, tables_dir), tables.read_zones(spark, tables_dir))


# ---------------------------------------------------------------- single checks


def check_unique_trip_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids found more than once in the trip fact (same vendor and instant in both services)."""
    return check_unique(models.trip_fact_plan(spark, tables_dir), "trip_id", "n_records")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the FHV not-null columns, on raw rows (staging filters them away)."""
    return null_counts(tables.read_fhv(spark, tables_dir), ["dispatching_base_num", "PUlocationID", "DOlocationID"])


def _staged_taxi(spark: SparkSession, tables_dir: str) -> DataFrame:
    green, yellow, _ = models.staged_inputs(spark, tables_dir)
    return models.stacked_taxi(green, yellow)


def check_zone_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged taxi zone ids (pickup or dropoff) with no zone row, counted per service."""
    staged = _staged_taxi(spark, tables_dir)
    zones = tables.read_zones(spark, tables_dir)
    pairs = staged.selectExpr(
        "service_type",
        "stack(2, 'pickup_location_id', pickup_location_id, 'dropoff_location_id', dropoff_location_id)"
        " as (column_name, location_id)",
    )
    orphans = orphan_counts(pairs, ["service_type", "column_name"], "location_id", zones, "LocationID")
    return orphans.select("service_type", "column_name", F.col("_value").alias("location_id"), "failures")


def check_accepted_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged payment codes outside 1..6, counted per service."""
    staged = _staged_taxi(spark, tables_dir)
    return check_accepted_values(staged, "payment_type", ACCEPTED_PAYMENT_TYPES, ["service_type"]).select(
        "service_type", "payment_type", "failures"
    )


# ---------------------------------------------------------------- profiles of raw tables


def null_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null, or NaN in doubles) of every column of the raw trip tables."""
    parts = []
    for service in (YELLOW, GREEN, FHV):
        raw = tables.read_trips(spark, tables_dir, service)
        types = dict(raw.dtypes)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(is_missing(c, types[c])).alias(f"_n{i}") for i, c in enumerate(raw.columns)]
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(raw.columns))
        parts.append(
            raw.agg(*aggs).selectExpr(
                f"'{service.table}' as table_name",
                f"stack({len(raw.columns)}, {pairs}) as (column_name, null_count)",
                "_rows as rows",
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "column_name", "rows", F.col("null_count").cast("bigint").alias("null_count"))


def passenger_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero and missing passenger counts of yellow trips per pickup month, repeats counted."""
    raw = tables.read_yellow(spark, tables_dir)
    pc = F.col("passenger_count")
    return (
        raw.groupBy(month_bucket(YELLOW.pickup).alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(pc == 0).alias("zero_passengers"),
            F.count_if(pc.isNull() | F.isnan(pc)).alias("missing_passengers"),
        )
        .withColumn("rows_after_zero_filter", F.col("rows") - F.col("zero_passengers"))
    )


# Documented domain of each code column.
CODE_DOMAINS = {
    "VendorID": [1, 2],
    "RatecodeID": [1, 2, 3, 4, 5, 6],
    "passenger_count": [1, 2, 3, 4, 5, 6],
    "payment_type": [1, 2, 3, 4, 5, 6],
    "trip_type": [1, 2],
}


def code_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every stored value of the code columns, flagged in or out of domain."""
    parts = []
    for service in (GREEN, YELLOW):
        raw = tables.read_trips(spark, tables_dir, service)
        codes = [c for c in CODE_DOMAINS if c in raw.columns]
        pairs = ", ".join(f"'{c}', cast({c} as double)" for c in codes)
        long = raw.selectExpr(f"stack({len(codes)}, {pairs}) as (column_name, value)")
        counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.withColumn("table_name", F.lit(service.table)))
    out = parts[0].unionByName(parts[1])
    domain = None
    for c, values in CODE_DOMAINS.items():
        cond = (F.col("column_name") == c) & F.col("value").isin([float(v) for v in values])
        domain = cond if domain is None else domain | cond
    return out.select(
        "table_name",
        "column_name",
        "value",
        "rows",
        F.coalesce(domain, F.lit(False)).alias("in_domain"),
    )


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and colliding (vendor, pickup) keys per service and pickup month.

    Three aggregation levels, each smaller than the last: identical rows, then
    keys, then months. A row copied a third of all times collapses in the
    map-side partial aggregate of the first level.
    """
    parts = []
    for service in (GREEN, YELLOW):
        raw = tables.read_trips(spark, tables_dir, service)
        vendor, pickup = service.key
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
        keys = copies.groupBy(vendor, pickup).agg(
            F.sum("_c").alias("_rows"),
            F.sum(F.col("_c") - 1).alias("_repeats"),
        )
        per_month = keys.groupBy(month_bucket(pickup).alias("pickup_month")).agg(
            F.sum("_rows").alias("raw_rows"),
            F.coalesce(F.sum(F.when(F.col(vendor).isNull(), F.col("_rows"))), F.lit(0)).alias("null_vendor_rows"),
            F.count_if(F.col(vendor).isNotNull()).alias("keys"),
            F.sum("_repeats").alias("exact_repeats"),
        )
        parts.append(per_month.withColumn("service_type", F.lit(service.label)))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "service_type",
        "pickup_month",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("null_vendor_rows").cast("bigint").alias("null_vendor_rows"),
        F.col("keys").cast("bigint").alias("keys"),
        F.col("exact_repeats").cast("bigint").alias("exact_repeats"),
        (F.col("raw_rows") - F.col("null_vendor_rows") - F.col("keys")).cast("bigint").alias("rows_dropped"),
    )


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip counts and total amounts per service and month: raw, staged, fact and mart.

    Every stage is reduced to (service, month) before the small results are joined.
    """
    keys = ["service_type", "revenue_month"]
    raw_parts = []
    staged_parts = []
    for service in TAXI_SERVICES:
        raw = tables.read_trips(spark, tables_dir, service)
        raw_parts.append(
            raw.groupBy(F.lit(service.label).alias("service_type"), month_bucket(service.pickup).alias("revenue_month")).agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("raw_total"),
            )
        )
    green, yellow, dim = models.staged_inputs(spark, tables_dir)
    stacked = models.stacked_taxi(green, yellow)
    staged = stacked.groupBy("service_type", month_bucket("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum("total_amount").cast(MONEY).alias("staged_total")
    )
    fact_rows = models.trip_fact(green, yellow, dim)
    fact = fact_rows.groupBy("service_type", month_bucket("pickup_datetime").alias("revenue_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").cast(MONEY).alias("fact_total")
    )
    mart = (
        models.monthly_zone_revenue(fact_rows)
        .groupBy("service_type", "revenue_month")
        .agg(
            F.sum("total_monthly_trips").alias("mart_trips"),
            F.sum("revenue_monthly_total_amount").cast(MONEY).alias("mart_total"),
        )
    )
    raw_all = raw_parts[0].unionByName(raw_parts[1])
    out = raw_all.join(staged, keys, "left").join(fact, keys, "left").join(mart, keys, "left")
    return out.select(
        "service_type",
        "revenue_month",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        "raw_total",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        "staged_total",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        "fact_total",
        F.coalesce("mart_trips", F.lit(0)).cast("bigint").alias("mart_trips"),
        "mart_total",
    )


TOTAL_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]


def validate_trips(raw: DataFrame, zones: DataFrame, service: Service = YELLOW) -> DataFrame:
    """Raw trips with ``reason``: the first rule each breaks, null for a clean row."""
    ids = zones.select(F.col("LocationID").alias("_zone_id")).distinct()
    joined = raw.join(ids, F.col(service.pickup_zone) == F.col("_zone_id"), "left")
    parts_sum = None
    for c in TOTAL_PARTS:
        term = F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY))
        parts_sum = term if parts_sum is None else parts_sum + term
    total = F.coalesce(F.col("total_amount").cast(MONEY), F.lit(0).cast(MONEY))
    reason = (
        F.when(~in_span(service.pickup), "pickup_out_of_span")
        .when(F.col(service.dropoff) < F.col(service.pickup), "dropoff_before_pickup")
        .when(F.col("total_amount") < 0, "negative_total")
        .when(F.abs(total - parts_sum) > F.lit(0.01).cast(MONEY), "total_mismatch")
        .when(F.col("_zone_id").isNull(), "unknown_pickup_zone")
    )
    return joined.withColumn("reason", reason).drop("_zone_id")


def yellow_trip_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every raw yellow row; write clean and quarantined rows as two tables, return the quarantine.

    One pass writes both: rows are written partitioned by outcome and each
    table is declared over its own partition folder.
    """
    raw = tables.read_yellow(spark, tables_dir)
    judged = validate_trips(raw, tables.read_zones(spark, tables_dir))
    root = run_folder(spark, "yellow_trip_validation")
    path = f"{root}/judged"
    (
        judged.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(path)
    )
    for table, outcome in (("yellow_trips_clean", "clean"), ("yellow_trips_quarantine", "quarantined")):
        spark.sql(f"drop table if exists {table}")
        spark.catalog.createTable(table, path=f"{path}/outcome={outcome}", source="parquet", schema=judged.schema)
    return spark.table("yellow_trips_quarantine").select(*judged.columns)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` yellow rows by pickup, then every other column; a top-k, not a full sort."""
    raw = tables.read_yellow(spark, tables_dir)
    order = [F.col(YELLOW.pickup).asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in raw.columns if c != YELLOW.pickup
    ]
    return raw.orderBy(*order).limit(n)
