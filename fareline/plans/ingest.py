"""Ingest jobs: CSV batch files to the lake, the lake to the warehouse, and file conversions.

Lake layout: ``{lake}/{service}/outcome=clean/year=YYYY/month=M/part-*.parquet`` (gzip),
FHV as headed gzip CSV; lines that cannot be used lie under ``outcome=quarantined``. The year and month always come from the file's name,
never from the pickup, so a late row stays in its file's month. Month
partitions are replaced with dynamic partition overwrite, so a rerun or a
restart after a failure leaves the same content and never duplicates.
No rows pass through the driver; load reports are gathered with
``DataFrame.observe`` during the write itself.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.operators.filters import drop_zero_passengers
from fareline.operators.partition_swap import replace_partitions
from fareline.operators.sinks import (
    append_table,
    empty_months,
    materialize_table,
    read_csv_gzip,
    write_csv_gzip,
    write_jdbc,
    write_lake_months,
)
from fareline.services import FHV, GREEN, YELLOW, Service
from fareline.session import run_folder, saved
from fareline.sources import csv_lines, tables
from fareline.sources.lake import months_filter


log = logging.getLogger(__name__)

CLEAN, QUARANTINED = "clean", "quarantined"
QUARANTINE_SCHEMA = "source_file string, line_no long, reason string, line string, year int, month int"


@dataclass
class LoadReport:
    rows: int
    dtypes: list[tuple[str, str]]
    quarantined: int


# ---------------------------------------------------------------- lines: profiles and quarantine


def stored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored CSV lines, without copies."""
    return csv_lines.unique_lines(tables.read_csv_lines(spark, tables_dir))


def judged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.parse_all_services(stored_lines(spark, tables_dir))


def csv_bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV data line that cannot be ingested, with its reason; written as the quarantine table."""
    bad = csv_lines.bad_lines(judged_lines(spark, tables_dir))
    root = run_folder(spark, "csv_quarantine")
    return materialize_table(bad, "csv_line_quarantine", f"{root}/csv_line_quarantine")


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV batch file: service, month, data lines and how many are good or bad."""
    judged = csv_lines.parse_all_services(stored_lines(spark, tables_dir), unknown=True)
    known, good = F.col("service").isNotNull(), F.col("reason").isNull()
    counts = judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(known & good).alias("good_lines"),
        F.count_if(known & ~good).alias("bad_lines"),
    )
    files = tables.read_csv_lines(spark, tables_dir).select("source_file").distinct()  # one may hold only a header
    return files.join(counts, "source_file", "left").select(
        "source_file",
        csv_lines.file_service().alias("service"),
        csv_lines.file_year().alias("year"),
        csv_lines.file_month().alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "good_lines", "bad_lines")],
    )


def late_arriving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file: good rows whose pickup lies before or after the month the file is named for."""
    good = judged_lines(spark, tables_dir).filter(F.col("reason").isNull())
    start = F.make_timestamp_ntz(F.col("year"), F.col("month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_start = F.add_months(start.cast("date"), 1).cast("timestamp_ntz")
    return good.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("good_lines"),
        F.count_if(F.col("pickup") < start).alias("before_month"),
        F.count_if(F.col("pickup") >= next_start).alias("after_month"),
        F.count_if(F.col("pickup").isNull()).alias("missing_pickup"),
    )


# ---------------------------------------------------------------- CSV to lake


def land_months(
    lines: DataFrame, service: Service, months: Sequence[tuple[int, int]] | None, lake_root: str
) -> tuple[DataFrame, LoadReport]:
    """Clean the listed months' files of one service and replace those months in the lake.

    Clean rows and quarantined lines are written in one pass, by outcome and month.
    In both, exactly the listed months change: one that has no rows this time ends
    up empty. ``lines`` has each line once. Returns the lake rows of the landed
    months and a load report (rows, column types, quarantined lines).
    """
    spark = lines.sparkSession
    parsed = csv_lines.parse_service_lines(lines, service, list(months) if months else None)
    good = csv_lines.good_rows(parsed, service)
    counts = (_land_csv if service.name == FHV.name else _land_parquet)(parsed, service, months, f"{lake_root}/{service.name}")
    totals = {o: sum(n for (outcome, *_), n in counts.items() if outcome == o) for o in (CLEAN, QUARANTINED)}
    for outcome, schema in ((CLEAN, good.schema), (QUARANTINED, StructType.fromDDL(QUARANTINE_SCHEMA))):
        gone = [m for m in months or () if not counts.get((outcome, *m))]
        is_text = service.name == FHV.name and outcome == CLEAN
        empty_months(spark, f"{lake_root}/{service.name}/outcome={outcome}", schema, gone, text=is_text)
    report = LoadReport(rows=totals[CLEAN], dtypes=good.dtypes, quarantined=totals[QUARANTINED])
    log.info("landed %s months %s: %d rows, %d lines quarantined, columns %s", service.name, months, report.rows, report.quarantined, report.dtypes)
    return read_lake(spark, lake_root, service, good.schema, list(months) if months else None), report


def _land_parquet(parsed: DataFrame, service: Service, months: Sequence[tuple[int, int]] | None, path: str) -> dict[tuple, int]:
    """Write clean and bad lines at once; returns the rows of each outcome and month.

    Every row names the load that wrote it, which tells new months from those
    that an earlier load left.
    """
    load, bad = uuid.uuid4().hex[:12], F.col("reason").isNotNull()
    rows = parsed.select(
        *service.column_names,
        "reason",
        *[F.when(bad, F.col(c)).alias(c) for c in ("source_file", "line_no", "line")],
        F.lit(load).alias("load"),
        F.when(bad, QUARANTINED).otherwise(CLEAN).alias("outcome"),
        "year",
        "month",
    )
    write_lake_months(rows, path, ("outcome", "year", "month"))
    stored = parsed.sparkSession.read.schema("load string, outcome string, year int, month int").parquet(path)
    if months:
        stored = stored.filter(months_filter(months))
    return _rows_by_month(stored.filter(F.col("load") == load))


def _land_csv(parsed: DataFrame, service: Service, months: Sequence[tuple[int, int]] | None, path: str) -> dict[tuple, int]:
    """As ``_land_parquet``, with clean rows as headed gzip CSV. Two formats need two writes, so lines are parsed once before."""
    parsed = saved(parsed, "parsed-lines")
    write_csv_gzip(csv_lines.good_rows(parsed, service), f"{path}/outcome={CLEAN}", partition_by=("year", "month"))
    write_lake_months(csv_lines.bad_lines(parsed, "year", "month"), f"{path}/outcome={QUARANTINED}")
    outcome = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINED)
    return _rows_by_month(parsed.withColumn("outcome", outcome))


def _rows_by_month(rows: DataFrame) -> dict[tuple, int]:
    """Rows by outcome, year and month; bounded by the calendar."""
    return {tuple(r)[:3]: r[3] for r in rows.groupBy("outcome", "year", "month").count().collect()}


def read_lake(
    spark: SparkSession,
    lake_root: str,
    service: Service,
    schema: StructType,
    months: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Lake rows of a service, pruned to the listed months when given."""
    path = f"{lake_root}/{service.name}/outcome={CLEAN}"
    if service.name == FHV.name:
        df = read_csv_gzip(spark, path, schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    if months:
        df = df.filter(months_filter(months))
    return df


def read_quarantine(spark: SparkSession, lake_root: str, service: Service) -> DataFrame:
    """The lines of a service that could not be landed, with their reasons and file months."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{lake_root}/{service.name}/outcome={QUARANTINED}")


def file_months(spark: SparkSession, tables_dir: str, service: Service) -> list[tuple[int, int]]:
    """The (year, month) pairs named by a service's batch files (one small distinct query)."""
    return months_named(tables.read_csv_lines(spark, tables_dir), service)


def months_named(lines: DataFrame, service: Service) -> list[tuple[int, int]]:
    """The (year, month) pairs in the names of a service's files among ``lines``."""
    rows = csv_lines.files_of(lines, service).select(csv_lines.file_year().alias("y"), csv_lines.file_month().alias("m")).distinct().collect()
    return sorted((r.y, r.m) for r in rows)


def ingest_month(spark: SparkSession, tables_dir: str, service: Service, year: int, month: int, lake_root: str) -> DataFrame:
    """Clean one month of a service's CSV files and land it in the lake partition of that month."""
    out, _ = land_months(stored_lines(spark, tables_dir), service, [(year, month)], lake_root)
    return out


def _first_month_ingest(spark: SparkSession, tables_dir: str, service: Service) -> DataFrame:
    months = file_months(spark, tables_dir, service)
    if not months:
        empty = csv_lines.parse_service_lines(tables.read_csv_lines(spark, tables_dir).limit(0), service)
        return csv_lines.good_rows(empty, service)
    y, m = months[0]
    return ingest_month(spark, tables_dir, service, y, m, f"{run_folder(spark, 'lake')}")


def ingest_yellow_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest yellow file month, cleaned with the three-code profile and landed in the lake."""
    return _first_month_ingest(spark, tables_dir, YELLOW)


def ingest_green_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest green file month, cleaned (timestamps only) and landed in the lake."""
    return _first_month_ingest(spark, tables_dir, GREEN)


def ingest_fhv_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest FHV file month, cleaned and written as headed gzip CSV in the lake."""
    return _first_month_ingest(spark, tables_dir, FHV)


def backfill(spark: SparkSession, tables_dir: str, service: Service, months: Sequence[tuple[int, int]], lake_root: str) -> DataFrame:
    """Load a list of months in one job; listed months are replaced, others untouched."""
    landed, _ = land_months(stored_lines(spark, tables_dir), service, months, lake_root)
    return read_lake(spark, lake_root, service, landed.schema)


def land_csv_files(spark: SparkSession, files_dir: str, service: Service, lake_root: str) -> DataFrame:
    """Convert a service's gzip CSV files in ``files_dir`` to monthly gzip Parquet; returns the lake's rows.

    Replaces every month that a file names. A field belongs to the column that its
    own file's header names, so files may have their columns in different orders.
    """
    lines = csv_lines.file_lines(spark, files_dir)
    landed, _ = land_months(lines, service, months_named(lines, service), lake_root)
    return read_lake(spark, lake_root, service, landed.schema)


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow file month loaded into a fresh lake; the lake's content after the job."""
    months = file_months(spark, tables_dir, YELLOW)
    return backfill(spark, tables_dir, YELLOW, months, run_folder(spark, "lake"))


def full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV to lake to warehouse for every yellow file month, one warehouse table partitioned by file month.

    Row counts per landed month are reported by the warehouse table itself
    (``warehouse_month_counts``).
    """
    root = run_folder(spark, "full_load")
    months = file_months(spark, tables_dir, YELLOW)
    lake = backfill(spark, tables_dir, YELLOW, months, f"{root}/lake")
    name = f"yellow_trips_warehouse_{root.rsplit('-', 1)[1]}"  # a table of its own for each run
    table = replace_partitions(lake, name, f"{root}/warehouse/yellow_trips", ("year", "month"), months)
    for row in warehouse_month_counts(table).collect():
        log.info("warehouse yellow %04d-%02d: %d rows", row.year, row.month, row.rows)
    return table.select(*YELLOW.column_names, "year", "month")


def warehouse_month_counts(table: DataFrame) -> DataFrame:
    """Rows per (year, month) partition of a warehouse table."""
    return table.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- lake to warehouse


def fill_missing_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Missing passenger counts (null or NaN) become 0."""
    return df.fillna(0, subset=[column])


def missing_count(column: str = "passenger_count"):
    c = F.col(column)
    return F.count_if(c.isNull() | F.isnan(c))


def yellow_lake_months(spark: SparkSession, tables_dir: str, months: Sequence[tuple[int, int]]) -> DataFrame:
    """yellow_trips standing for the yellow lake: the listed pickup months, with year and month columns."""
    raw = tables.read_yellow(spark, tables_dir)
    if months:  # bounds on the pickup itself reach the scan, which a filter on its month does not
        (first_year, first), (last_year, last) = min(months), max(months)
        start = F.lit(f"{first_year:04d}-{first:02d}-01").cast("timestamp_ntz")
        end = F.lit(f"{last_year + last // 12:04d}-{last % 12 + 1:02d}-01").cast("timestamp_ntz")
        raw = raw.filter((F.col(YELLOW.pickup) >= start) & (F.col(YELLOW.pickup) < end))
    with_month = raw.withColumn("year", F.year(YELLOW.pickup)).withColumn("month", F.month(YELLOW.pickup))
    return with_month.filter(months_filter(months))


SPAN_MONTHS = [(y, m) for y in (2019, 2020, 2021) for m in range(1, 13)]


def lake_to_warehouse_load(
    lake: DataFrame, table: str, path: str, append: bool = False, months: Sequence[tuple[int, int]] | None = None
) -> tuple[DataFrame, dict[str, int]]:
    """Fill missing passengers and load into one table partitioned by month.

    Replaces ``months``, or those that the lake has, each in one step (a rerun
    leaves the same rows); ``append=True`` appends instead. A listed month that has
    no lake rows ends up empty in the table. Missing passenger counts before and
    after the fill are observed during the load.
    """
    before = Observation("missing_before")
    after = Observation("missing_after")
    observed = lake.observe(before, missing_count().alias("missing"))
    filled = fill_missing_passengers(observed).observe(after, missing_count().alias("missing"))
    if append:
        result = append_table(filled, table, path, ("year", "month"))
    else:
        result = replace_partitions(filled, table, path, ("year", "month"), months)
    counts = {"missing_before": int(before.get.get("missing", 0)), "missing_after": int(after.get.get("missing", 0))}
    return result, counts


def lake_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow lake months 2019-01 .. 2021-12 loaded into one warehouse table by month."""
    lake = yellow_lake_months(spark, tables_dir, SPAN_MONTHS)
    root = run_folder(spark, "warehouse")
    name = f"yellow_trips_by_month_{root.rsplit('-', 1)[1]}"  # a table of its own for each run
    table, counts = lake_to_warehouse_load(lake, name, f"{root}/{name}", months=SPAN_MONTHS)
    log.info("missing passenger counts before and after filling: %s", counts)
    return table.select(*YELLOW.column_names, "year", "month")


# ---------------------------------------------------------------- database and file conversions


def rows_for_database(df: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Trips without zero passengers (nulls kept), observing zero counts before and after the filter.

    The observations fill in when the returned frame is written.
    """
    before = Observation("zero_before")
    after = Observation("zero_after")
    observed = df.observe(before, F.count_if(F.col("passenger_count") == 0).alias("zero"))
    kept = drop_zero_passengers(observed).observe(after, F.count_if(F.col("passenger_count") == 0).alias("zero"))
    return kept, before, after


def ingest_to_database(df: DataFrame, url: str, table: str, batch_size: int = 100_000, properties: dict | None = None) -> dict[str, int]:
    """Drop zero-passenger trips (nulls kept) and recreate a database table with every remaining row.

    Each partition inserts its rows in batches over its own connection; zero
    passenger counts before and after the filter are observed in the same job.
    """
    kept, before, after = rows_for_database(df)
    write_jdbc(kept, url, table, mode="overwrite", batch_size=batch_size, properties=properties)
    return {"zero_before": int(before.get.get("zero", 0)), "zero_after": int(after.get.get("zero", 0))}


def transcode_parquet_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow Parquet written as headed gzip CSV, microsecond timestamps; returns the rows read back."""
    raw = tables.read_yellow(spark, tables_dir)
    path = f"{run_folder(spark, 'transcode')}/yellow_trips_csv"
    write_csv_gzip(raw, path)
    return read_csv_gzip(spark, path, YELLOW.schema)
