"""Trip inputs shared by the analysis queries.

Analyses count trips, not rows: an exact repeat (a row equal to another in
every column) counts once. ``distinct_rows`` is a hash aggregate with a
map-side partial, so a row copied many times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.codes import cast_integer
from fareline.operators.dedupe import distinct_rows
from fareline.operators.filters import within_span
from fareline.services import FHV, TAXI_SERVICES, Service
from fareline.sources import tables


def _unify_taxi(df: DataFrame, service: Service) -> DataFrame:
    return df.select(
        F.lit(service.label).alias("service_type"),
        F.col("VendorID").alias("vendor"),
        F.col(service.pickup).alias("pickup"),
        F.col(service.dropoff).alias("dropoff"),
        "store_and_fwd_flag",
        "passenger_count",
        "trip_distance",
        F.col("PULocationID").alias("pu_zone"),
        F.col("DOLocationID").alias("do_zone"),
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def distinct_service_trips(spark: SparkSession, tables_dir: str, service: Service, span: bool = False) -> DataFrame:
    raw = tables.read_trips(spark, tables_dir, service)
    if span:
        raw = within_span(raw, service.pickup)
    return distinct_rows(raw)


def taxi_trips(spark: SparkSession, tables_dir: str, span: bool = False, services=TAXI_SERVICES) -> DataFrame:
    """Distinct green and yellow trips in one frame, tagged by service_type."""
    parts = [_unify_taxi(distinct_service_trips(spark, tables_dir, s, span), s) for s in services]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fhv_trips(spark: SparkSession, tables_dir: str, span: bool = False) -> DataFrame:
    """Distinct FHV trips with integer zones (pu_zone, do_zone) and service_type 'FHV'."""
    d = distinct_service_trips(spark, tables_dir, FHV, span)
    return d.select(
        F.lit(FHV.label).alias("service_type"),
        "dispatching_base_num",
        F.col("pickup_datetime").alias("pickup"),
        F.col("dropOff_datetime").alias("dropoff"),
        cast_integer("PUlocationID").alias("pu_zone"),
        cast_integer("DOlocationID").alias("do_zone"),
        "SR_Flag",
        "Affiliated_base_number",
    )
