"""Joins to the zone dimension and between taxi and for-hire pickups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str = "pickup_location_id",
    dropoff_col: str = "dropoff_location_id",
    how: str = "inner",
) -> DataFrame:
    """Attach Borough and Zone of both ends as pickup_/dropoff_ borough and zone."""
    z = zones.select("LocationID", "Borough", "Zone")
    pu = z.select(
        F.col("LocationID").alias("_pu_id"),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone"),
    )
    do = z.select(
        F.col("LocationID").alias("_do_id"),
        F.col("Borough").alias("dropoff_borough"),
        F.col("Zone").alias("dropoff_zone"),
    )
    out = trips.join(pu, F.col(pickup_col) == F.col("_pu_id"), how)
    out = out.join(do, F.col(dropoff_col) == F.col("_do_id"), how)
    return out.drop("_pu_id", "_do_id")


def join_fhv_pickups(
    taxi: DataFrame, fhv: DataFrame, zone: Column | None = None, pickup: Column | None = None
) -> DataFrame:
    """Taxi trips paired with every staged FHV trip of equal pickup zone and instant.

    ``zone`` and ``pickup`` are those of the taxi trips, by default their staged
    columns. One output row per pair; no FHV column is kept. A shuffle join on both
    keys; adaptive execution splits a skewed key's partitions.
    """
    zone = F.col("pickup_location_id") if zone is None else zone
    pickup = F.col("pickup_datetime") if pickup is None else pickup
    f = fhv.select(
        F.col("pickup_location_id").alias("_fhv_zone"),
        F.col("pickup_datetime").alias("_fhv_pickup"),
    )
    return taxi.join(f, (zone == F.col("_fhv_zone")) & (pickup == F.col("_fhv_pickup")), "inner").drop("_fhv_zone", "_fhv_pickup")
