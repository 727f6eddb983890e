"""The three trip services as data: raw schemas, timestamp names and constants.

Every model and job takes a Service instead of having one copy of its code per
service. Raw column names keep the source's mixed case.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "double": DoubleType(),
    "bigint": LongType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(name, _TYPES[t], True) for name, t in columns])


# Raw yellow trip columns in file order, with their stored types.
YELLOW_COLUMNS = [
    ("VendorID", "double"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Raw green trip columns in file order, with their stored types.
GREEN_COLUMNS = [
    ("VendorID", "double"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "double"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "double"),
    ("trip_type", "double"),
    ("congestion_surcharge", "double"),
]

# Raw for-hire vehicle trip columns in file order, with their stored types.
FHV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropOff_datetime", "timestamp_ntz"),
    ("PUlocationID", "double"),
    ("DOlocationID", "double"),
    ("SR_Flag", "double"),
    ("Affiliated_base_number", "string"),
]

# Zone lookup columns.
ZONE_COLUMNS = [
    ("LocationID", "bigint"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
]


@dataclass(frozen=True)
class Service:
    """What differs between the trip services."""

    name: str  # file prefix: yellow, green or fhv
    label: str  # service_type value in the facts
    table: str  # raw table name
    columns: list[tuple[str, str]]
    pickup: str
    dropoff: str
    key: tuple[str, str]  # deduplication key: vendor (or base) and pickup
    pickup_zone: str
    dropoff_zone: str
    # Codes the CSV ingest profile coerces to integers (missing or bad text -> 0).
    coerced_codes: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return _schema(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


YELLOW = Service(
    name="yellow",
    label="Yellow",
    table="yellow_trips",
    columns=YELLOW_COLUMNS,
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    key=("VendorID", "tpep_pickup_datetime"),
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    coerced_codes=("VendorID", "RatecodeID", "passenger_count"),
)

GREEN = Service(
    name="green",
    label="Green",
    table="green_trips",
    columns=GREEN_COLUMNS,
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    key=("VendorID", "lpep_pickup_datetime"),
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
)

FHV = Service(
    name="fhv",
    label="FHV",
    table="fhv_trips",
    columns=FHV_COLUMNS,
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    key=("dispatching_base_num", "pickup_datetime"),
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
)

TAXI_SERVICES = (GREEN, YELLOW)
SERVICES = {s.name: s for s in (YELLOW, GREEN, FHV)}

ZONE_SCHEMA = _schema(ZONE_COLUMNS)

# First and last instant (exclusive) of the span the trip data covers.
SPAN_START = "2019-01-01 00:00:00"
SPAN_END = "2022-01-01 00:00:00"


# Ingest profiles: which codes a CSV load coerces to integers (missing or bad
# text becomes 0, fractions truncate). Every other numeric field must parse.
def profile(service: Service, coerced: tuple[str, ...]) -> Service:
    """The service with another set of coerced codes."""
    return replace(service, coerced_codes=tuple(coerced))


PROFILES = {
    "yellow_plain": profile(YELLOW, ()),
    "yellow_three_codes": YELLOW,
    "yellow_four_codes": profile(YELLOW, ("VendorID", "RatecodeID", "passenger_count", "payment_type")),
    "green": GREEN,
    "fhv": FHV,
}
