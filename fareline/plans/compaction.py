"""Merging the small files of lake months into few.

A month is read from its current files and written anew, rebalanced to files of
about the target size. The new files take its place only if they hold the same
rows, each as often, and then in one step, so a reader finds a month wholly old
or wholly new.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.partition_swap import VERSION, point_partitions, write_versions

FILE_BYTES = 128 << 20
_BY = ("year", "month")


class RowsChanged(RuntimeError):
    """A merged month does not hold the rows of its old files, so it was not put in place."""


def month_files(table: DataFrame) -> DataFrame:
    """``year``, ``month``, ``files`` and ``bytes`` of each month that has rows; reads no columns."""
    files = table.select(*_BY, "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy(*_BY).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))


def fingerprint(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of each month and two sums over hashes of them, which neither order nor files change."""
    row = F.struct(*[F.col(c) for c in columns])
    sums = [F.sum(F.xxhash64(row, F.lit(seed)).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (0, 1)]
    return table.groupBy(*_BY).agg(F.count(F.lit(1)).alias("rows"), *sums)


def compact_months(spark: SparkSession, table: str, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every month with more than one, plus one for each full ``file_bytes`` it holds.

    ``table`` is partitioned by year and month, with its folders under ``path``.
    Returns ``year``, ``month``, ``files_before`` and ``files_after`` of its months.
    A second run finds nothing to do.
    """
    before = {(r.year, r.month): r for r in month_files(spark.table(table)).collect()}  # bounded by the calendar
    loose = {key: r.bytes for key, r in before.items() if r.files > 1 + r.bytes // file_bytes}
    if loose:
        _merge(spark, table, path, loose, file_bytes)
    after = {(r.year, r.month): r.files for r in month_files(spark.table(table)).collect()} if loose else {}
    rows = [(*key, r.files, after.get(key, r.files)) for key, r in before.items()]
    return spark.createDataFrame(rows, "year int, month int, files_before long, files_after long")


def _merge(spark: SparkSession, table: str, path: str, sizes: Mapping[tuple[int, int], int], file_bytes: int) -> None:
    """Write the months anew and put them in place if no row has changed.

    Files get one to two times the target size, since merged rows take less space.
    """
    month = F.col("year") * 12 + F.col("month")
    old = spark.table(table).filter(month.isin([y * 12 + m for y, m in sizes]))
    columns = [c for c in old.columns if c not in _BY]
    first, files = {}, 0
    for key, size in sizes.items():
        share = 1 + size // (2 * file_bytes)
        first[key] = (files, share)
        files += share
    places = [F.when(month == y * 12 + m, start + F.pmod(F.xxhash64(*columns), F.lit(share))) for (y, m), (start, share) in first.items()]
    version = uuid.uuid4().hex[:12]
    new = old.withColumn(VERSION, F.lit(version)).withColumn("task", F.coalesce(*places).cast("int"))
    write_versions(new.repartitionById(files, F.col("task")).drop("task"), path, _BY, dealt=True)
    stored = spark.read.schema(old.schema.add(VERSION, "string")).parquet(path).filter(F.col(VERSION) == version)
    if sorted(fingerprint(old, columns).collect()) != sorted(fingerprint(stored, columns).collect()):
        raise RowsChanged(f"{table}: the merged files differ from the stored rows; the old ones stay in place")
    point_partitions(spark, table, path, _BY, dict.fromkeys(sizes, version))
