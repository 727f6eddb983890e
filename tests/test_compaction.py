"""Compacted months hold the same rows; a month is replaced only if they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.operators.partition_swap import replace_partitions
from fareline.plans import compaction
from fareline.session import run_folder

BY = ["year", "month"]


@pytest.fixture
def scattered(spark):
    """A table whose first month lies in several files and whose second in one."""
    path = run_folder(spark, "compaction")
    table = f"compaction_{path.rsplit('-', 1)[1]}"
    rows = spark.range(3000).select((F.col("id") % 700).cast("double").alias("fare"), F.lit(2020).alias("year"))
    replace_partitions(rows.withColumn("month", F.lit(1)), table, path, BY)
    replace_partitions(rows.withColumn("month", F.lit(2)), table, path, BY)
    for _ in range(3):
        rows.withColumn("month", F.lit(1)).coalesce(1).write.insertInto(table)
    return table, path


def content(spark, table):
    return sorted(tuple(r) for r in spark.table(table).groupBy("fare", *BY).count().collect())


def test_small_files_are_merged_once(spark, scattered):
    before = content(spark, scattered[0])
    found = {r.month: (r.files_before, r.files_after) for r in compaction.compact_months(spark, *scattered).collect()}
    assert found == {1: (4, 1), 2: (1, 1)} and content(spark, scattered[0]) == before
    again = compaction.compact_months(spark, *scattered).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)


def test_large_months_keep_several_files(spark, scattered):
    before = content(spark, scattered[0])
    size = compaction.month_files(spark.table(scattered[0])).filter("month = 1").first().bytes
    found = compaction.compact_months(spark, *scattered, file_bytes=size // 3 + 1).filter("month = 1").first()
    assert found.files_after == 2 and content(spark, scattered[0]) == before


def test_a_month_that_would_change_stays(spark, scattered, monkeypatch):
    before, write = content(spark, scattered[0]), compaction.write_versions
    # Made up for the test: one row is lost on the way.
    monkeypatch.setattr(compaction, "write_versions", lambda rows, *a, **k: write(rows.limit(11999), *a, **k))
    with pytest.raises(compaction.RowsChanged):
        compaction.compact_months(spark, *scattered)
    assert content(spark, scattered[0]) == before
