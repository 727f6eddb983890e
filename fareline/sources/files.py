"""Reading trip files and tables: headed CSV (plain or gzip), Parquet, the zone seed, catalog tables.

CSV is read with a declared schema bound by header name (``enforceSchema``
off), because positional binding silently mislabels reordered columns.
Gzip files cannot be split, so each one is one task; many files read in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.services import ZONE_SCHEMA

CSV_TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Headed CSV files (plain or ``.csv.gz``); an empty field is missing.

    With ``schema`` the header names must match it; with ``infer`` Spark
    samples the files for types (a pass over the data, so avoid it on large
    inputs).
    """
    reader = (
        spark.read.option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_TEXT)
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    elif infer:
        reader = reader.option("inferSchema", True).option("preferDate", False)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.csv(paths)


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Parquet from a path, a folder or a storage URI; filters and columns are pushed into the scan."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def load_seed(spark: SparkSession, csv_path: str) -> DataFrame:
    """The quoted zone lookup CSV as a typed table; the texts 'NA' and 'N/A' stay values."""
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .schema(ZONE_SCHEMA)
        .csv(csv_path)
    )


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name (an upstream model or a source)."""
    return spark.table(name)
