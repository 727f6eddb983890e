"""The trip lake: Parquet under ``{root}/{service}/year=YYYY/month=M``.

Reading selects months by partition filter, so only the listed months' files
are listed and scanned. Months whose code columns were stored with another
type (64-bit integers in one month, doubles in the next) cannot be read under
one schema, and ``mergeSchema`` rejects them too; such months are read in
groups of equal physical schema, cast to the target types and unioned by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.operators.sinks import materialize_table


def month_partitions(months: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    return sorted({(int(y), int(m)) for y, m in months})


def months_filter(months: Sequence[tuple[int, int]]):
    """Partition predicate selecting the listed (year, month) pairs."""
    by_year: dict[int, list[int]] = {}
    for y, m in month_partitions(months):
        by_year.setdefault(y, []).append(m)
    cond = None
    for y, ms in by_year.items():
        c = (F.col("year") == y) & F.col("month").isin(ms)
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)


def scan_lake_months(spark: SparkSession, service_root: str, months: Sequence[tuple[int, int]]) -> DataFrame:
    """Lake rows of the listed months; the partition filter prunes all other months."""
    return spark.read.parquet(service_root).filter(months_filter(months))


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """Cast and order columns to ``target``; columns it lacks are added as nulls."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )


def read_drifted(spark: SparkSession, paths: Sequence[str], target: StructType) -> DataFrame:
    """Read Parquet paths whose column types differ between paths into one table of ``target`` types.

    Paths are grouped by their physical schema (one footer read each, issued
    concurrently); every group becomes one scan, cast to the target, and the
    groups are unioned.
    No row is lost to a type difference.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    # Footer reads are metadata I/O, so they are issued concurrently.
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    for p, schema in zip(paths, found):
        key = schema.json()
        groups.setdefault(key, []).append(p)
        schemas[key] = schema
    parts = [conform(spark.read.schema(schemas[k]).parquet(*ps), target) for k, ps in groups.items()]
    if not parts:
        return spark.createDataFrame([], target)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_partitioned_copy(
    df: DataFrame, timestamp_col: str, cluster_col: str, path: str, table: str, buckets: int | None = None
) -> DataFrame:
    """Store rows unchanged as a table partitioned by the timestamp's year and month and clustered by ``cluster_col``.

    Within a month, rows are bucketed by the timestamp and each bucket is sorted by
    ``cluster_col``. Rows of one instant share a bucket, so deduplicating the copy
    by any key with the timestamp in it needs no shuffle. (A key column of doubles
    could not serve here: Spark normalises it first.) Rows are dealt to their buckets
    before they are written, so a month has one file for each. ``buckets`` is the
    session's number of shuffle partitions by default. Returns the catalog table; a
    filter on pickup_year/pickup_month prunes partitions.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumn("pickup_year", F.year(timestamp_col)).withColumn("pickup_month", F.month(timestamp_col))
    dealt = staged.repartition(buckets, timestamp_col)
    return materialize_table(dealt, table, path, ("pickup_year", "pickup_month"), (buckets, timestamp_col, cluster_col))
