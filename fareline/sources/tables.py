"""Reading the raw trip and zone tables.

A table folder holds one Parquet dataset per table, ``{folder}/{name}.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.services import FHV, GREEN, YELLOW, ZONE_SCHEMA, Service


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str, service: Service) -> DataFrame:
    """Raw trips of one service with its declared schema, columns in file order.

    Declaring the schema skips footer inference on thousands of files and pins
    timestamps to wall-clock ``timestamp_ntz``.
    """
    return spark.read.schema(service.schema).parquet(table_path(tables_dir, service.table))


def read_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir, YELLOW)


def read_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir, GREEN)


def read_fhv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir, FHV)


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup (265 rows); 'NA' and 'N/A' are values, not missing."""
    return spark.read.schema(ZONE_SCHEMA).parquet(table_path(tables_dir, "taxi_zones"))


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the monthly CSV batch files: source_file, line_no, line."""
    return read_table(spark, tables_dir, "trip_csv_lines")
