"""Writers: files, lake partitions, catalog tables, views and JDBC tables.

Executors write their own partitions directly; no rows pass through the
driver. Table writes always name an explicit location under the shared work
folder, so catalog tables are external and a rerun replaces only what the job
says it replaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV timestamps keep microseconds; Spark's default text cuts them to milliseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
) -> str:
    """Parquet files, replacing earlier output by default (gzip, as the monthly loads do)."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv_gzip(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> str:
    """Headed gzip CSV files named ``*.csv.gz``; nulls are empty fields; no index column.

    Partitioned writes rebalance rows by the partition columns first, as
    ``write_lake_months`` does, so each partition gets few well-sized files.
    """
    source = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        source.write.mode(mode)
        .option("header", True)
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    )
    if partition_by:  # an overwrite replaces the partitions that have rows, whatever the session's mode
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv_gzip(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back what write_csv_gzip wrote, binding columns by header name."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_lake_months(df: DataFrame, path: str, partition_by: Sequence[str] = ("year", "month")) -> str:
    """Replace exactly the month partitions present in ``df``; other months stay.

    Dynamic partition overwrite is set on the writer, which is enough for path
    writes. Rows are rebalanced by month first: after a shuffle on other keys
    every task holds every month, and writing directly would leave tasks x
    months small files; adaptive execution instead cuts each month into
    advisory-sized partitions (splitting a month that holds a third of all
    rows). A retried job rewrites the same partitions, so a rerun or a
    restart after a failure never duplicates.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def empty_months(spark: SparkSession, path: str, schema: StructType, months: Iterable[tuple[int, int]], text: bool = False) -> None:
    """Overwrite month folders under ``path`` with an empty file each.

    A dynamic overwrite leaves a month alone for which it has no row; a month that
    is loaded again and has none left must lose its old rows too. ``text``: the
    folders hold CSV.
    """
    columns = StructType([f for f in schema.fields if f.name not in ("year", "month")])
    nothing = spark.createDataFrame([], columns)
    for year, month in months:
        folder = f"{path}/year={year}/month={month}"
        if text:
            write_csv_gzip(nothing, folder)
        else:
            write_parquet(nothing, folder)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a (session) view; no rows move."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, str, str] | None = None,
) -> DataFrame:
    """Rebuild a model as a catalog table stored at ``path``; ``bucket_by`` has the number of buckets, their column and the sort column."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, column, order = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(order)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append to a catalog table, creating it (at ``path``) when absent."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        writer = df.write.mode("append").format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
    else:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=False)
    return spark.table(name)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 100_000,
    properties: dict | None = None,
) -> None:
    """Recreate (or append to) a database table; each partition inserts in batches over its own connection."""
    options = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    options.update(properties or {})
    df.write.format("jdbc").options(**options).mode(mode).save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    options = {"url": url, "dbtable": table}
    options.update(properties or {})
    return spark.read.format("jdbc").options(**options).load()
