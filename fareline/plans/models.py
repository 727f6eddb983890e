"""The trip models: staging, zone dimension, trip facts and the monthly revenue mart.

Lineage::

    green_trips  -> stage_green  --+
    yellow_trips -> stage_yellow --+-- union --+--> trip_fact --> monthly_zone_revenue
    taxi_zones   -> zone_dimension (pickup and dropoff roles) --+
    fhv_trips    -> stage_fhv ----------- (zone, instant) ------> fhv_matched_trip_fact

The composable functions take and return DataFrames; the ``*_query`` functions
read a table folder, run the model and publish it the way the model is
materialised (staging as views, core models as tables). Built as one plan, the
mart costs two window shuffles (one per service), one aggregate shuffle and
two broadcast joins of the 265-row dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.codes import (
    MONEY,
    cast_integer,
    cast_numeric,
    cast_timestamp,
    month_bucket,
    payment_description,
    rename_service_zone,
    trip_key,
)
from fareline.operators.dedupe import dedupe_by_key
from fareline.operators.filters import known_zones, require_fhv_fields, require_vendor
from fareline.operators.joins import join_fhv_pickups, join_zones
from fareline.operators.sinks import materialize_table, publish_view
from fareline.services import FHV, GREEN, YELLOW, Service
from fareline.session import run_folder
from fareline.sources import tables
from fareline.sources.lake import write_partitioned_copy

# Staged trip columns, in output order.
STAGED_COLUMNS = [
    "trip_id",
    "vendor_id",
    "ratecode_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
]

# Trip fact columns: staged columns with the service and both zones' names.
FACT_COLUMNS = (
    ["trip_id", "vendor_id", "service_type", "ratecode_id", "pickup_location_id", "pickup_borough", "pickup_zone"]
    + ["dropoff_location_id", "dropoff_borough", "dropoff_zone"]
    + STAGED_COLUMNS[5:]
)

# FHV-matched fact columns: staged columns with the service after the vendor.
MATCHED_COLUMNS = ["trip_id", "vendor_id", "service_type"] + STAGED_COLUMNS[2:]

REVENUE_SUMS = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
]


# ---------------------------------------------------------------- staging


def kept_trips(raw: DataFrame, service: Service) -> DataFrame:
    """The raw green or yellow trips that staging keeps: with a vendor, one per key.

    They take much less room than staged trips, which have exact decimals and a text key.
    Steps that shuffle or store whole trips do it with these and stage them afterwards.
    """
    return dedupe_by_key(require_vendor(raw), list(service.key))


def stage_taxi(raw: DataFrame, service: Service) -> DataFrame:
    """Filter, deduplicate, key and type raw green or yellow trips (22 columns)."""
    return stage_taxi_rows(kept_trips(raw, service), service)


def stage_taxi_rows(kept: DataFrame, service: Service) -> DataFrame:
    """Key and type already deduplicated raw trips into the staged form."""
    is_green = "trip_type" in kept.columns
    trip_type = cast_integer("trip_type") if is_green else F.lit(1).cast("bigint")
    ehail_fee = cast_numeric("ehail_fee") if is_green else F.lit(0).cast(MONEY)
    return kept.select(
        trip_key("VendorID", service.pickup).alias("trip_id"),
        cast_integer("VendorID").alias("vendor_id"),
        cast_integer("RatecodeID").alias("ratecode_id"),
        cast_integer("PULocationID").alias("pickup_location_id"),
        cast_integer("DOLocationID").alias("dropoff_location_id"),
        cast_timestamp(service.pickup).alias("pickup_datetime"),
        cast_timestamp(service.dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        cast_integer("passenger_count").alias("passenger_count"),
        cast_numeric("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        cast_numeric("fare_amount").alias("fare_amount"),
        cast_numeric("extra").alias("extra"),
        cast_numeric("mta_tax").alias("mta_tax"),
        cast_numeric("tip_amount").alias("tip_amount"),
        cast_numeric("tolls_amount").alias("tolls_amount"),
        ehail_fee.alias("ehail_fee"),
        cast_numeric("improvement_surcharge").alias("improvement_surcharge"),
        cast_numeric("total_amount").alias("total_amount"),
        cast_integer("payment_type").alias("payment_type"),
        payment_description(cast_integer("payment_type")).alias("payment_type_description"),
        cast_numeric("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green(raw_green: DataFrame) -> DataFrame:
    return stage_taxi(raw_green, GREEN)


def stage_yellow(raw_yellow: DataFrame) -> DataFrame:
    return stage_taxi(raw_yellow, YELLOW)


def stage_fhv(raw_fhv: DataFrame) -> DataFrame:
    """Filter, deduplicate and type raw FHV trips (7 columns, no surrogate key).

    Base text compares exactly: case and spaces matter.
    """
    kept = dedupe_by_key(require_fhv_fields(raw_fhv), list(FHV.key))
    return kept.select(
        "dispatching_base_num",
        cast_timestamp("pickup_datetime").alias("pickup_datetime"),
        cast_timestamp("dropOff_datetime").alias("dropOff_datetime"),
        cast_integer("PUlocationID").alias("pickup_location_id"),
        cast_integer("DOlocationID").alias("dropoff_location_id"),
        "SR_Flag",
        "Affiliated_base_number",
    )


# ---------------------------------------------------------------- core


def zone_dimension(zones: DataFrame) -> DataFrame:
    """All 265 zones, service zones renamed 'Boro' -> 'Green'."""
    return zones.select(
        "LocationID",
        "Borough",
        "Zone",
        rename_service_zone("service_zone").alias("service_zone"),
    )


def tag_service(staged: DataFrame, label: str, after: str = "vendor_id") -> DataFrame:
    """Insert a constant service_type column after ``after``."""
    cols = []
    for c in staged.columns:
        cols.append(F.col(c))
        if c == after:
            cols.append(F.lit(label).alias("service_type"))
    return staged.select(*cols)


def stacked_taxi(staged_green: DataFrame, staged_yellow: DataFrame) -> DataFrame:
    """Green then yellow staged trips, tagged by service; duplicates kept."""
    return tag_service(staged_green, GREEN.label).unionByName(tag_service(staged_yellow, YELLOW.label))


def trip_fact(staged_green: DataFrame, staged_yellow: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips of both services whose two ends are known zones (27 columns)."""
    known = known_zones(dim, "Borough")
    joined = join_zones(stacked_taxi(staged_green, staged_yellow), known)
    return joined.select(*FACT_COLUMNS)


def fhv_matched_trip_fact(kept_green: DataFrame, kept_yellow: DataFrame, staged_fhv: DataFrame) -> DataFrame:
    """Taxi trips coinciding with an FHV pickup (same zone and instant); one row per pair.

    Takes the taxi trips as ``kept_trips`` gives them, and stages only those that match.
    """
    green, yellow = (
        stage_taxi_rows(join_fhv_pickups(kept, staged_fhv, cast_integer("PULocationID"), cast_timestamp(s.pickup)), s)
        for kept, s in ((kept_green, GREEN), (kept_yellow, YELLOW))
    )
    return stacked_taxi(green, yellow).select(*MATCHED_COLUMNS)


def fhv_trip_fact(staged_fhv: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged for-hire trips whose two ends are known zones, with the borough and zone of each."""
    joined = join_zones(staged_fhv, known_zones(dim, "Borough"))
    return joined.select(
        "dispatching_base_num",
        "pickup_datetime",
        "dropOff_datetime",
        *[f"pickup_{c}" for c in ("location_id", "borough", "zone")],
        *[f"dropoff_{c}" for c in ("location_id", "borough", "zone")],
        "SR_Flag",
        "Affiliated_base_number",
    )


def monthly_zone_revenue(fact: DataFrame, by_id: bool = False) -> DataFrame:
    """Revenue and trip measures per pickup zone name, month and service.

    Grouping by zone name merges zones that share a name; ``by_id`` keeps them
    apart and adds the zone's id as ``revenue_location_id``. Sums are exact
    decimals; the mean distance is rounded to 9 decimals.
    """
    zone_id = [F.col("pickup_location_id").alias("revenue_location_id")] if by_id else []
    aggs = [F.sum(src).alias(name) for name, src in REVENUE_SUMS]
    aggs += [
        F.count("trip_id").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        F.round(F.avg("trip_distance"), 9).cast(MONEY).alias("avg_montly_trip_distance"),
    ]
    return (
        fact.groupBy(
            *zone_id,
            F.col("pickup_zone").alias("revenue_zone"),
            month_bucket("pickup_datetime").alias("revenue_month"),
            F.col("service_type"),
        )
        .agg(*aggs)
        .select(
            *(["revenue_location_id"] if by_id else []),
            "revenue_zone",
            "revenue_month",
            "service_type",
            *[F.col(name).cast(MONEY).alias(name) for name, _ in REVENUE_SUMS],
            "total_monthly_trips",
            "avg_montly_passenger_count",
            "avg_montly_trip_distance",
        )
    )


def monthly_zone_revenue_schema() -> str:
    """The mart's columns and types, as DDL."""
    sums = ", ".join(f"{name} decimal(38,9)" for name, _ in REVENUE_SUMS)
    return (
        f"revenue_zone string, revenue_month timestamp_ntz, service_type string, {sums}, "
        "total_monthly_trips bigint, avg_montly_passenger_count double, avg_montly_trip_distance decimal(38,9)"
    )


# ---------------------------------------------------------------- plans over a table folder


def staged_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged green and yellow trips and the zone dimension, as lazy plans."""
    green = stage_green(tables.read_green(spark, tables_dir))
    yellow = stage_yellow(tables.read_yellow(spark, tables_dir))
    dim = zone_dimension(tables.read_zones(spark, tables_dir))
    return green, yellow, dim


def trip_fact_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    green, yellow, dim = staged_inputs(spark, tables_dir)
    return trip_fact(green, yellow, dim)


def revenue_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_zone_revenue(trip_fact_plan(spark, tables_dir))


def stage_green_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green trips, published as the view ``stg_green_trips``."""
    return publish_view(stage_green(tables.read_green(spark, tables_dir)), "stg_green_trips")


def stage_yellow_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips, published as the view ``stg_yellow_trips``."""
    return publish_view(stage_yellow(tables.read_yellow(spark, tables_dir)), "stg_yellow_trips")


def stage_fhv_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged FHV trips, published as the view ``stg_fhv_trips``."""
    return publish_view(stage_fhv(tables.read_fhv(spark, tables_dir)), "stg_fhv_trips")


def zone_dimension_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lookup as a table, then write the dimension as a table."""
    root = run_folder(spark, "zone_dimension")
    lookup = materialize_table(tables.read_zones(spark, tables_dir), "taxi_zone_lookup", f"{root}/taxi_zone_lookup")
    return materialize_table(zone_dimension(lookup), "dim_zones", f"{root}/dim_zones")


def trip_fact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact, written as the table ``fact_trips``."""
    root = run_folder(spark, "trip_fact")
    return materialize_table(trip_fact_plan(spark, tables_dir), "fact_trips", f"{root}/fact_trips")


def fhv_matched_trip_fact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FHV-matched fact, written as the table ``fact_fhv_trips``."""
    green, yellow = (kept_trips(tables.read_trips(spark, tables_dir, service), service) for service in (GREEN, YELLOW))
    fhv = stage_fhv(tables.read_fhv(spark, tables_dir))
    root = run_folder(spark, "fhv_matched_trip_fact")
    return materialize_table(fhv_matched_trip_fact(green, yellow, fhv), "fact_fhv_trips", f"{root}/fact_fhv_trips")


def monthly_zone_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship revenue mart, written as the table ``dm_monthly_zone_revenue``."""
    root = run_folder(spark, "monthly_zone_revenue")
    return materialize_table(revenue_plan(spark, tables_dir), "dm_monthly_zone_revenue", f"{root}/dm_monthly_zone_revenue")


def monthly_zone_revenue_by_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart per pickup zone id, written as the table ``dm_monthly_zone_revenue_by_id``."""
    mart = monthly_zone_revenue(trip_fact_plan(spark, tables_dir), by_id=True)
    name = "dm_monthly_zone_revenue_by_id"
    return materialize_table(mart, name, f"{run_folder(spark, 'monthly_zone_revenue_by_id')}/{name}")


def fhv_trip_fact_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips with both zones attached, written as the table ``fact_fhv_zone_trips``."""
    fact = fhv_trip_fact(
        stage_fhv(tables.read_fhv(spark, tables_dir)), zone_dimension(tables.read_zones(spark, tables_dir))
    )
    return materialize_table(fact, "fact_fhv_zone_trips", f"{run_folder(spark, 'fhv_trip_fact')}/fact_fhv_zone_trips")


def staging_test_run_limit(staged: DataFrame, test_run: bool = True, cap: int = 100) -> DataFrame:
    """In a test run, only the ``cap`` staged rows with the smallest trip_id.

    The cap is a development sample and applies only with the flag on; off,
    the whole staging passes. ``orderBy().limit()`` plans as a top-k: each task
    keeps its ``cap`` smallest rows and only those reach the final merge.
    """
    return staged.orderBy("trip_id").limit(cap) if test_run else staged


def staging_test_run_limit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_test_run_limit(stage_yellow(tables.read_yellow(spark, tables_dir)), test_run=True, cap=100)


def stage_green_from_partitioned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store green trips partitioned by pickup month and clustered by vendor, then stage the copy."""
    root = run_folder(spark, "green_partitioned")
    raw = tables.read_green(spark, tables_dir)
    copy = write_partitioned_copy(raw, GREEN.pickup, "VendorID", f"{root}/green_trips_partitioned", "green_trips_partitioned")
    return publish_view(stage_green(copy.select(*GREEN.column_names)), "stg_green_trips_partitioned")
