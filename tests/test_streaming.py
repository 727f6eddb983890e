"""Streaming jobs: final results equal the batch answer, and a rerun or restart never double counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.plans import models
from fareline.services import GREEN, YELLOW
from fareline.session import run_folder
from fareline.sources import tables
from fareline.streaming import jobs, streams_sql
from tests.rowcompare import assert_same, norm_rows, spark_rows

CASES = [
    (jobs.stream_zone_hourly_counts, streams_sql.STREAM_ZONE_HOURLY_COUNTS_SQL),
    (jobs.stream_fhv_base_daily_counts, streams_sql.STREAM_FHV_BASE_DAILY_COUNTS_SQL),
    (jobs.stream_dedupe_yellow_keys, streams_sql.STREAM_DEDUPE_YELLOW_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


def test_rerun_adds_nothing(spark, sf_dir, duck):
    paths = jobs.StreamPaths(run_folder(spark, "stream-rerun"))
    path = tables.table_path(sf_dir, YELLOW.table)
    first = norm_rows(spark_rows(jobs.stream_zone_hourly_counts_job(spark, path, paths)))
    second = jobs.stream_zone_hourly_counts_job(spark, path, paths)
    assert norm_rows(spark_rows(second)) == first
    assert_same(second, duck, streams_sql.STREAM_ZONE_HOURLY_COUNTS_SQL)


def arriving(spark, folder, trips, service):
    """Write trips as the next file that arrives in a table's folder."""
    trips.coalesce(1).write.mode("append").parquet(f"{folder}/{service.table}.parquet")


def test_keys_add_up_over_batches_and_restarts(spark, sf_dir):
    folder, paths = run_folder(spark, "keys"), jobs.StreamPaths(run_folder(spark, "stream-keys"))
    raw = tables.read_yellow(spark, sf_dir)
    for _ in range(3):  # the same trips arrive three times
        arriving(spark, folder, raw, YELLOW)
        out = jobs.stream_dedupe_yellow_keys_job(spark, tables.table_path(folder, YELLOW.table), paths)
    once = {r.trip_id: r.rows_seen for r in jobs.stream_dedupe_yellow_keys(spark, sf_dir).collect()}
    assert [(r.trip_id, r.rows_seen) for r in out.orderBy("trip_id").collect()] == sorted((k, 3 * n) for k, n in once.items())


def test_revenue_counts_a_trip_once_without_streaming_state(spark, sf_dir):
    folder, paths = run_folder(spark, "repeats"), jobs.StreamPaths(run_folder(spark, "stream-repeats"))
    tables.read_zones(spark, sf_dir).write.parquet(f"{folder}/taxi_zones.parquet")
    for service in (GREEN, YELLOW):
        raw = tables.read_trips(spark, sf_dir, service)
        kept = models.dedupe_by_key(models.require_vendor(raw), list(service.key))
        first = kept.orderBy(service.pickup).limit(1).withColumn(service.pickup, F.lit(None).cast("timestamp_ntz"))
        arriving(spark, folder, kept.union(first), service)
    batch = norm_rows(spark_rows(models.revenue_plan(spark, folder)))
    for late in (False, True):
        if late:  # all trips arrive again
            for service in (GREEN, YELLOW):
                arriving(spark, folder, tables.read_trips(spark, folder, service), service)
        mart = jobs.stream_monthly_revenue_upsert_job(spark, folder, paths)
        assert norm_rows(spark_rows(mart)) == batch
    assert not jobs._exists(spark, f"{paths.checkpoint}/state")


def test_files_arriving_in_batches(spark, sf_dir):
    """Rows split over several arriving files give the same counts as one file."""
    landing = run_folder(spark, "stream-landing")
    raw = tables.read_yellow(spark, sf_dir)
    raw.repartition(5).write.parquet(landing)
    paths = jobs.StreamPaths(run_folder(spark, "stream-multi"))
    stream = jobs.read_parquet_stream(spark, landing, YELLOW.schema, files_per_batch=1)
    jobs.partial_count_stream(stream, jobs.zone_hourly_partials, paths, "multi")
    batches = spark.read.parquet(paths.output).select("batch_id").distinct().count()
    assert batches >= 5
    whole = jobs.stream_zone_hourly_counts(spark, sf_dir)
    folded = jobs.fold_partials(
        spark, paths, whole.schema, ["pickup_location_id", "window_start", "window_end"], ["trips"]
    )
    assert norm_rows(spark_rows(folded)) == norm_rows(spark_rows(whole))


def test_revenue_upsert_equals_mart_on_deduplicated_input(spark, sf_dir):
    """With one raw row per key, any choice of survivors is the same, so the streamed mart equals the batch mart."""
    folder = run_folder(spark, "survivors")
    for service in (GREEN, YELLOW):
        raw = tables.read_trips(spark, sf_dir, service)
        kept = models.dedupe_by_key(models.require_vendor(raw), list(service.key))
        kept.repartition(3).write.parquet(f"{folder}/{service.table}.parquet")
    tables.read_zones(spark, sf_dir).write.parquet(f"{folder}/taxi_zones.parquet")
    streamed = jobs.stream_monthly_revenue_upsert(spark, folder)
    batch = models.revenue_plan(spark, folder)
    assert streamed.count() == streamed.select(*jobs.MART_KEYS).distinct().count()
    assert norm_rows(spark_rows(streamed.select(*batch.columns))) == norm_rows(spark_rows(batch))


def test_revenue_upsert_over_many_batches_and_reruns(spark, sf_dir):
    """Rows arriving over several batches, and a batch folded twice, still give the batch mart."""
    folder = run_folder(spark, "survivors-many")
    for service in (GREEN, YELLOW):
        raw = tables.read_trips(spark, sf_dir, service)
        kept = models.dedupe_by_key(models.require_vendor(raw), list(service.key))
        kept.repartition(4).write.parquet(f"{folder}/{service.table}.parquet")
    tables.read_zones(spark, sf_dir).write.parquet(f"{folder}/taxi_zones.parquet")
    paths = jobs.StreamPaths(run_folder(spark, "stream-revenue-many"))
    streamed = jobs.stream_monthly_revenue_upsert_job(spark, folder, paths, files_per_batch=1)
    batches = spark.read.parquet(f"{paths.root}/batches").select("batch_id").distinct().count()
    assert batches >= 4
    batch = models.revenue_plan(spark, folder)
    expected = norm_rows(spark_rows(batch))
    assert norm_rows(spark_rows(streamed.select(*batch.columns))) == expected
    last = spark.read.parquet(f"{paths.root}/batches").agg(F.max("batch_id")).first()[0]
    again = spark.read.parquet(f"{paths.root}/batches/batch_id={last}")
    jobs.upsert_group_totals(again, paths.output, last, f"{paths.root}/next")
    assert norm_rows(spark_rows(jobs.read_mart(spark, paths.output).select(*batch.columns))) == expected


@pytest.mark.parametrize("stopped", ["before the swap", "during the swap"])
def test_stopped_revenue_batch_is_finished_once(spark, monkeypatch, stopped):
    # Made-up group sums: two months, each with one trip a batch.
    months = ["2020-01-01 00:00:00", "2020-02-01 00:00:00"]
    group = spark.createDataFrame([("A", m, "Green") for m in months], "revenue_zone string, m string, service_type string")
    sums = [F.lit(1).cast("decimal(38,9)" if c.startswith("revenue") or c == "_distance_sum" else "bigint").alias(c) for c in jobs.PARTIAL_COLUMNS]
    partials = group.select("revenue_zone", F.col("m").cast("timestamp_ntz").alias("revenue_month"), "service_type", *sums)
    root = run_folder(spark, "stopped-swap")
    jobs.upsert_group_totals(partials, f"{root}/totals", 0, f"{root}/next")

    def stop(df, path, keys):
        if stopped == "during the swap":  # one month is replaced, the other is gone
            df.filter("month_key = '2020-01'").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_lake_months", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.upsert_group_totals(partials, f"{root}/totals", 1, f"{root}/next")
    jobs.upsert_group_totals(partials, f"{root}/totals", 1, f"{root}/next")
    assert [r.total_monthly_trips for r in jobs.read_mart(spark, f"{root}/totals").collect()] == [2, 2]


def test_file_stored_in_two_parts_keeps_all_rows(spark):
    # Made-up lines: the header is in one part and a row in each.
    name, stamp = "yellow_tripdata_2020-02_b000.csv.gz", "2020-02-01 10:0{}:00"
    line = "1,{0},{0},1,1.5,1,N,10,20,1,5,0,0.5,1,0,0.3,6.8,2.5"
    root = run_folder(spark, "two-parts")
    header = ",".join(YELLOW.column_names)
    for part in ([(1, header), (2, line.format(stamp.format(1)))], [(3, line.format(stamp.format(2)))]):
        rows = spark.createDataFrame([(n, text, name) for n, text in part], "line_no long, line string, source_file string")
        rows.coalesce(1).write.mode("append").partitionBy("source_file").parquet(f"{root}/landing")
    for _ in range(2):
        out = jobs.stream_ingest_yellow_files(
            spark, f"{root}/landing", f"{root}/lake", jobs.StreamPaths(f"{root}/stream"), files_per_batch=1
        )
        assert out.count() == 2
