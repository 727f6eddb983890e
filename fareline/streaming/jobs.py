"""Streaming jobs over trip tables read as arriving files.

Every job runs a Structured Streaming query with a checkpoint in the shared
work folder and writes each micro-batch with ``foreachBatch`` into a folder
named by the batch id, replacing it. A batch that is re-run after a failure
gets the same id and the same input files from the offset log, so it
replaces its own output: results are exactly once and a restart never double
counts. No job keeps streaming state. Counting jobs write partial counts for each
batch, and the result folds them. The revenue mart, which counts each trip once,
keeps the trips it has taken in an index by month on shared storage, and a batch
reads only the months it touches.

No watermark drops rows: the data promise bounds lateness only within one
file, while across files the order is open, so every row is counted however
late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.functions.codes import MONEY, cast_integer, month_bucket, trip_key
from fareline.operators.dedupe import dedupe_by_key
from fareline.operators.filters import in_span, known_zones, require_vendor
from fareline.operators.joins import join_zones
from fareline.operators.sinks import write_lake_months
from fareline.plans import models
from fareline.plans.restate import month_of
from fareline.services import FHV, TAXI_SERVICES, YELLOW, Service
from fareline.session import run_folder
from fareline.sources import csv_lines, tables

# So many arriving files make up a micro-batch at most, so that a failure repeats one batch and not the whole table.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet table as a stream of arriving files, in stored order.

    A table stored as one file is watched through its folder with a file-name
    filter, since a file stream needs a folder to list.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_batches(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    paths: StreamPaths,
    name: str,
) -> None:
    """Run a stream until every available file is consumed (``availableNow``), then stop.

    Progress is recorded in the checkpoint, so calling again later processes
    only files that arrived since, and a stopped run resumes where it ended.
    """
    query = (
        stream.writeStream.queryName(f"{name}_{abs(hash(paths.root)) % 10**8}")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch_output(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace this batch's output folder (idempotent under re-runs of the batch)."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


# ---------------------------------------------------------------- counting streams


def partial_count_stream(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    paths: StreamPaths,
    name: str,
) -> None:
    """Each micro-batch writes ``partial(batch)`` to its own folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(partial(batch), paths.output, batch_id)

    run_batches(stream, handle, paths, name)


def fold_partials(spark: SparkSession, paths: StreamPaths, schema: StructType, keys: list[str], sums: list[str]) -> DataFrame:
    """The result so far: partial counts summed per key over all batches."""
    partials = spark.read.schema(schema).parquet(paths.output)
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])


def zone_hourly_partials(batch: DataFrame) -> DataFrame:
    rows = batch.filter(in_span(YELLOW.pickup))
    w = F.window(YELLOW.pickup, "1 hour")
    return rows.groupBy(F.col("PULocationID").alias("pickup_location_id"), w.alias("w")).agg(
        F.count(F.lit(1)).alias("trips")
    ).select(
        "pickup_location_id",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "trips",
    )


def stream_zone_hourly_counts_job(spark: SparkSession, yellow_path: str, paths: StreamPaths) -> DataFrame:
    """Hourly pickups per zone, streamed from the yellow table; returns the counts so far."""
    stream = read_parquet_stream(spark, yellow_path, YELLOW.schema)
    partial_count_stream(stream, zone_hourly_partials, paths, "zone_hourly")
    schema = StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": "pickup_location_id", "type": "long", "nullable": True, "metadata": {}},
                {"name": "window_start", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
                {"name": "window_end", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
                {"name": "trips", "type": "long", "nullable": True, "metadata": {}},
            ],
        }
    )
    return fold_partials(spark, paths, schema, ["pickup_location_id", "window_start", "window_end"], ["trips"])


def stream_zone_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly pickup counts per zone for yellow trips, every late row counted."""
    paths = StreamPaths(run_folder(spark, "stream_zone_hourly"))
    return stream_zone_hourly_counts_job(spark, tables.table_path(tables_dir, YELLOW.table), paths)


def fhv_daily_partials(batch: DataFrame) -> DataFrame:
    rows = batch.filter(in_span(FHV.pickup) & F.col("dispatching_base_num").isNotNull())
    return rows.groupBy("dispatching_base_num", F.to_date(FHV.pickup).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"),
    )


def stream_fhv_base_daily_counts_job(spark: SparkSession, fhv_path: str, paths: StreamPaths) -> DataFrame:
    stream = read_parquet_stream(spark, fhv_path, FHV.schema)
    partial_count_stream(stream, fhv_daily_partials, paths, "fhv_base_daily")
    schema = StructType.fromDDL("dispatching_base_num string, pickup_date date, trips bigint, shared_trips bigint")
    return fold_partials(spark, paths, schema, ["dispatching_base_num", "pickup_date"], ["trips", "shared_trips"])


def stream_fhv_base_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily trips and shared trips per dispatching base (exact text)."""
    paths = StreamPaths(run_folder(spark, "stream_fhv_base_daily"))
    return stream_fhv_base_daily_counts_job(spark, tables.table_path(tables_dir, FHV.table), paths)


# ---------------------------------------------------------------- keys across batches


def key_partials(batch: DataFrame) -> DataFrame:
    rows = batch.filter(in_span(YELLOW.pickup) & F.col("VendorID").isNotNull())
    return rows.groupBy(
        trip_key("VendorID", YELLOW.pickup).alias("trip_id"),
        cast_integer("VendorID").alias("vendor_id"),
        F.col(YELLOW.pickup).alias("pickup_datetime"),
    ).agg(F.count(F.lit(1)).alias("rows_seen"))


def stream_dedupe_yellow_keys_job(spark: SparkSession, yellow_path: str, paths: StreamPaths) -> DataFrame:
    """One row per (vendor, pickup) key with the rows seen so far.

    Each batch writes how often it holds a key. The counts of a key add up when
    they are read, so no state has to remember the keys.
    """
    partial_count_stream(read_parquet_stream(spark, yellow_path, YELLOW.schema), key_partials, paths, "dedupe_keys")
    schema = StructType.fromDDL("trip_id string, vendor_id bigint, pickup_datetime timestamp_ntz, rows_seen bigint")
    return fold_partials(spark, paths, schema, ["trip_id", "vendor_id", "pickup_datetime"], ["rows_seen"])


def stream_dedupe_yellow_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming deduplication of yellow trips by vendor and pickup instant; each key once."""
    paths = StreamPaths(run_folder(spark, "stream_dedupe_keys"))
    return stream_dedupe_yellow_keys_job(spark, tables.table_path(tables_dir, YELLOW.table), paths)


# ---------------------------------------------------------------- revenue mart upserts

MART_KEYS = ["revenue_zone", "revenue_month", "service_type"]

_PARTIAL_SUMS = [(name, src) for name, src in models.REVENUE_SUMS]

TRIP_KEY = ["trip_id", "service_type"]
_INDEX_SCHEMA = "trip_id string, service_type string, month string, batch_id long"


def _staged_stream(spark: SparkSession, tables_dir: str, service: Service, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A taxi table as a stream of staged rows, repeated keys included."""
    raw = read_parquet_stream(spark, tables.table_path(tables_dir, service.table), service.schema, files_per_batch)
    return models.tag_service(models.stage_taxi_rows(require_vendor(raw), service), service.label)


def take_new_trips(batch: DataFrame, index: str, batch_id: int) -> DataFrame:
    """The trips of a batch that no earlier batch had, one for each key; they are added to the index.

    The index holds what the mart needs of every trip taken, by pickup month and
    batch. A key has its month in it, so only the months of the batch are read. A
    batch that is run again replaces what it added.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("month", month_of("pickup_datetime"))
    months = [r.month for r in rows.select("month").distinct().collect()]
    new = dedupe_by_key(rows, TRIP_KEY)
    stored = [folder for month in months if _exists(spark, folder := f"{index}/month={month}")]
    if stored:
        taken = spark.read.option("basePath", index).schema(_INDEX_SCHEMA).parquet(*stored)
        new = new.join(taken.filter(F.col("batch_id") < batch_id).select(*TRIP_KEY), TRIP_KEY, "left_anti")
    columns = [*TRIP_KEY, "pickup_location_id", "dropoff_location_id", "pickup_datetime", "passenger_count", "trip_distance"]
    measures = [source for _, source in _PARTIAL_SUMS]
    rows = new.select(*columns, *measures, "month", F.lit(batch_id).cast("long").alias("batch_id"))
    write_lake_months(rows, index, ("month", "batch_id"))
    added = [folder for month in months if _exists(spark, folder := f"{index}/month={month}/batch_id={batch_id}")]
    return spark.read.schema(rows.drop("month", "batch_id").schema).parquet(*added) if added else rows.limit(0)


def revenue_partials(batch: DataFrame, dim: DataFrame) -> DataFrame:
    """Per mart group: the batch's exact sums and the counts behind the means."""
    known = known_zones(dim, "Borough")
    fact = join_zones(batch, known)
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_bucket("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(src).cast(MONEY).alias(name) for name, src in _PARTIAL_SUMS],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.sum("passenger_count").alias("_passenger_sum"),
        F.count("passenger_count").alias("_passenger_n"),
        F.sum("trip_distance").cast(MONEY).alias("_distance_sum"),
        F.count("trip_distance").alias("_distance_n"),
    )


PARTIAL_COLUMNS = [name for name, _ in _PARTIAL_SUMS] + [
    "total_monthly_trips",
    "_passenger_sum",
    "_passenger_n",
    "_distance_sum",
    "_distance_n",
]


def upsert_group_totals(batch_partials: DataFrame, state_path: str, batch_id: int, scratch: str) -> None:
    """Fold one batch's group sums into the stored group totals, rewriting only the months it touches.

    The totals are stored by month (``month_key``). The new totals of the touched
    months are first written in full to the batch's scratch folder and only then
    replace the stored months. A batch that is run again after a failure finds
    either no complete scratch folder, so no month was replaced yet and it starts
    over, or a complete one, which it puts in place again. Either way it counts
    once, also when the failure left some months replaced and others missing.
    """
    spark = batch_partials.sparkSession
    next_path = f"{scratch}/batch_id={batch_id}"
    if not _exists(spark, f"{next_path}/_SUCCESS"):
        _updated_totals(batch_partials, state_path).write.mode("overwrite").parquet(next_path)
    write_lake_months(spark.read.parquet(next_path), state_path, ("month_key",))


def _updated_totals(batch_partials: DataFrame, state_path: str) -> DataFrame:
    """The stored totals of the months in a batch with the batch's sums added."""
    spark = batch_partials.sparkSession
    parts = batch_partials.withColumn("month_key", month_of("revenue_month")).select(*MART_KEYS, "month_key", *PARTIAL_COLUMNS)
    if _exists(spark, state_path):
        months = [r[0] for r in parts.select("month_key").distinct().collect()]
        stored = spark.read.parquet(state_path).filter(F.col("month_key").isin(months))
        parts = parts.unionByName(stored.select(*parts.columns))
    return parts.groupBy(*MART_KEYS, "month_key").agg(
        *[F.sum(name).cast(MONEY).alias(name) for name, _ in _PARTIAL_SUMS],
        *[F.sum(c).cast("bigint").alias(c) for c in ("total_monthly_trips", "_passenger_sum", "_passenger_n", "_distance_n")],
        F.sum("_distance_sum").cast(MONEY).alias("_distance_sum"),
    )


def stream_monthly_revenue_upsert_job(
    spark: SparkSession, tables_dir: str, paths: StreamPaths, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep the revenue mart current as green and yellow rows stream in.

    Keys are deduplicated across the whole stream: a trip counts in the first
    batch that has its key. Each batch is staged and zone-joined like the trip
    fact, reduced to per-group sums and counts, and folded into the stored
    group totals of the months it touches; the mart's averages are derived
    from those totals when read. Groups are keyed by zone name, month and
    service, so no group is ever stored twice, and each batch costs the size
    of its own months, not of the history.
    """
    dim = models.zone_dimension(tables.read_zones(spark, tables_dir))
    streams = [_staged_stream(spark, tables_dir, s, files_per_batch) for s in TAXI_SERVICES]
    stream = streams[0].unionByName(streams[1])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = take_new_trips(batch, f"{paths.root}/taken", batch_id)
        write_batch_output(revenue_partials(new, dim), f"{paths.root}/batches", batch_id)
        mine = spark.read.parquet(f"{paths.root}/batches/batch_id={batch_id}")
        upsert_group_totals(mine, paths.output, batch_id, f"{paths.root}/next")

    run_batches(stream, handle, paths, "revenue_upsert")
    return read_mart(spark, paths.output)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart rows from the stored group totals (one row per group)."""
    if not _is_directory(spark, path):
        return spark.createDataFrame([], models.monthly_zone_revenue_schema())
    totals = spark.read.parquet(path)
    return totals.select(
        *MART_KEYS,
        *[name for name, _ in _PARTIAL_SUMS],
        "total_monthly_trips",
        F.when(F.col("_passenger_n") > 0, F.col("_passenger_sum") / F.col("_passenger_n")).alias(
            "avg_montly_passenger_count"
        ),
        F.when(F.col("_distance_n") > 0, F.round(F.col("_distance_sum") / F.col("_distance_n").cast("decimal(20,0)"), 9))
        .cast(MONEY)
        .alias("avg_montly_trip_distance"),
    )


def stream_monthly_revenue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly revenue mart maintained from streamed taxi rows, upserting affected months."""
    return stream_monthly_revenue_upsert_job(spark, tables_dir, StreamPaths(run_folder(spark, "stream_revenue")))


# ---------------------------------------------------------------- CSV files as they arrive


def stream_ingest_yellow_files(
    spark: SparkSession, landing_dir: str, lake_root: str, paths: StreamPaths, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest yellow batch files as they land, each file once, into the lake.

    ``landing_dir`` holds the lines of each batch file (source_file, line_no,
    line), one folder ``source_file=<name>`` per file. The file source records
    every processed file in the checkpoint, so a file is never taken twice and
    a rerun without new files adds nothing; the names each batch took are
    recorded too, so a batch file delivered again under a name already
    processed is skipped. Each batch's rows go to the lake
    under ``ingest_batch=<id>/year=/month=``, replaced if the batch is re-run.
    """
    schema = StructType.fromDDL("line_no bigint, line string, source_file string")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    yellow_only = stream.filter(F.col("source_file").startswith(f"{YELLOW.name}_tripdata_"))

    processed = f"{lake_root}/_processed_files"

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = batch.select("source_file").distinct()
        if _is_directory(spark, processed):
            # Names taken by earlier batches are skipped, even if a file arrives again.
            seen = spark.read.parquet(processed).filter(F.col("batch_id") < batch_id).select("source_file")
            names = names.join(seen, "source_file", "left_anti")
        taken = [r.source_file for r in names.collect()]  # at most files_per_batch names
        # A file may be stored in several parts that arrive in different batches: take all of it now.
        lines = spark.read.schema(schema).parquet(landing_dir).filter(F.col("source_file").isin(taken))
        parsed = csv_lines.parse_fields(csv_lines.with_fields(csv_lines.unique_lines(lines), [YELLOW], save_headers=False), YELLOW)
        write_lake_months(csv_lines.good_rows(parsed, YELLOW), f"{lake_root}/{YELLOW.name}/ingest_batch={batch_id}")
        csv_lines.bad_lines(parsed).write.mode("overwrite").parquet(f"{lake_root}/_quarantine/batch_id={batch_id}")
        done = spark.createDataFrame([(name,) for name in taken], "source_file string")
        done.write.mode("overwrite").parquet(f"{processed}/batch_id={batch_id}")

    run_batches(yellow_only, handle, paths, "ingest_files")
    lake = f"{lake_root}/{YELLOW.name}"
    if not _is_directory(spark, lake):
        return spark.createDataFrame([], _yellow_lake_schema())
    return spark.read.schema(_yellow_lake_schema()).parquet(lake).select(*YELLOW.column_names, "year", "month")


def _yellow_lake_schema() -> StructType:
    types = {"VendorID": "bigint", "RatecodeID": "bigint", "passenger_count": "bigint"}
    cols = [f"{c} {types.get(c, t)}" for c, t in YELLOW.columns]
    return StructType.fromDDL(", ".join(cols + ["year int", "month int", "ingest_batch bigint"]))

