"""Row filters of the staging and fact models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.services import SPAN_END, SPAN_START


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Drop trips with zero passengers; a missing count is kept (null-safe compare)."""
    return df.filter(~F.col(column).eqNullSafe(0))


def require_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every named column is present."""
    cond: Column | None = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def require_vendor(df: DataFrame, column: str = "VendorID") -> DataFrame:
    """Staging drops trips without a vendor before deduplicating."""
    return require_not_null(df, column)


def require_fhv_fields(df: DataFrame) -> DataFrame:
    """FHV staging needs a base and both locations."""
    return require_not_null(df, "dispatching_base_num", "PUlocationID", "DOlocationID")


def known_zones(df: DataFrame, *borough_columns: str) -> DataFrame:
    """Drop rows in the Unknown borough; a null borough goes too."""
    cond: Column | None = None
    for c in borough_columns:
        cond = (F.col(c) != "Unknown") if cond is None else cond & (F.col(c) != "Unknown")
    return df if cond is None else df.filter(cond)


def in_span(column: str | Column, start: str = SPAN_START, end: str = SPAN_END) -> Column:
    """Pickup in [start, end), compared as wall-clock timestamps."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


def within_span(df: DataFrame, column: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Keep pickups of the data span; the range is pushed into the Parquet scan."""
    return df.filter(in_span(column, start, end))
