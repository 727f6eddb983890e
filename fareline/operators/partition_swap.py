"""Replacing partitions of a catalog table in one step each.

The rows of a partition lie in a folder of their own for each version,
``{path}/{partition}/version={version}``, and the catalog names the current one.
New rows are written in full before the catalog is pointed at them, so a reader
gets the old partition or the new one, and a job that stops midway loses nothing.
Old versions stay until someone clears them: plans made before may still read them.

The catalog has to outlive the session for a later session to go on, as a
cluster's metastore does.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"
Key = tuple[object, ...]  # a partition: the values of its columns, in their order; 4 and "4" name the same


def ensure_partitioned_table(spark: SparkSession, table: str, path: str, columns: DataFrame, by: Sequence[str]) -> None:
    """Create the table with the columns of ``columns`` if the catalog has none of that name."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields if f.name != VERSION)
    spark.sql(f"create table if not exists {table} ({fields}) using parquet partitioned by ({', '.join(by)}) location '{path}'")


def partition_keys(spark: SparkSession, table: str) -> list[Key]:
    """The partitions that the catalog has for a table, as text."""
    return [_key_of(row[0].split("/")) for row in spark.sql(f"show partitions {table}").collect()]


def partition_versions(spark: SparkSession, table: str, by: Sequence[str], keys: Iterable[Key]) -> dict[Key, str]:
    """The current version of each listed partition that the table has; partitions as text."""
    found = {}
    for key in {_as_text(key) for key in keys} & set(partition_keys(spark, table)):
        described = spark.sql(f"describe extended {table} partition ({_clause(by, key)})").collect()
        location = next(row.data_type for row in described if row.col_name == "Location")
        found[key] = location.rsplit(f"{VERSION}=", 1)[-1]
    return found


def write_versions(rows: DataFrame, path: str, by: Sequence[str], dealt: bool = False) -> None:
    """Write rows, which have a ``version``, into the folders of their partition and version.

    A second write of the same partition and version replaces the first. Rows are
    rebalanced by partition, so that each gets few files and a large one several,
    unless the caller has ``dealt`` them to tasks already.
    """
    folders = [*by, VERSION]
    rows = rows if dealt else rows.hint("rebalance", *folders)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy(*folders).parquet(path)


def point_partitions(spark: SparkSession, table: str, path: str, by: Sequence[str], versions: Mapping[Key, str]) -> None:
    """Make the given version of each partition the current one; a version without rows empties it."""
    present = set(partition_keys(spark, table))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    new = []
    for key, version in versions.items():
        folder = "/".join([path, *(f"{name}={value}" for name, value in zip(by, key, strict=True)), f"{VERSION}={version}"])
        files.mkdirs(hadoop(folder))
        if _as_text(key) in present:
            spark.sql(f"alter table {table} partition ({_clause(by, key)}) set location '{folder}'")
        else:
            new.append(f"partition ({_clause(by, key)}) location '{folder}'")
    if new:
        spark.sql(f"alter table {table} add {' '.join(new)}")
    spark.catalog.refreshTable(table)


def replace_partitions(
    rows: DataFrame, table: str, path: str, by: Sequence[str], keys: Iterable[Key] | None = None, version: str | None = None
) -> DataFrame:
    """Replace the partitions ``keys`` of a table by ``rows``; without ``keys``, those that ``rows`` has.

    A listed partition without rows ends up empty, all others stay. ``rows`` may
    be read from the table itself. With a ``version``, which names this content,
    a stopped call can be repeated: once written, rows are not written again.
    Partition columns must not be null. Returns the table.
    """
    spark = rows.sparkSession
    ensure_partitioned_table(spark, table, path, rows, by)
    wanted = None if keys is None else set(keys)
    name = version or uuid.uuid4().hex[:12]
    done = [] if version is None else partition_versions(spark, table, by, wanted or partition_keys(spark, table)).values()
    if name not in done:  # partitions are pointed at a version only when it is complete
        write_versions(rows.withColumn(VERSION, F.lit(name)), path, by)
    written = written_partitions(spark, path, by, name) if wanted is None else wanted
    point_partitions(spark, table, path, by, dict.fromkeys(written, name))
    return spark.table(table)


def written_partitions(spark: SparkSession, path: str, by: Sequence[str], version: str) -> list[Key]:
    """The partitions for which a version has a folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = files.globStatus(hadoop("/".join([path, *(f"{name}=*" for name in by), f"{VERSION}={version}"]))) or []
    return [_key_of(folder.getPath().toString().split("/")[-len(by) - 1 : -1]) for folder in folders]


def _as_text(key: Key) -> tuple[str, ...]:
    return tuple(map(str, key))


def _key_of(parts: Sequence[str]) -> tuple[str, ...]:
    return tuple(part.split("=", 1)[1] for part in parts)


def _clause(by: Sequence[str], key: Key) -> str:
    return ", ".join(f"{name}='{value}'" for name, value in zip(by, key, strict=True))
