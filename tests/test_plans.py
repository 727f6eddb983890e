"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from fareline.plans import analytics, ingest, models, quality
from fareline.services import GREEN, YELLOW
from fareline.session import run_folder
from fareline.sources import lake, tables


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_trip_fact_broadcasts_zones_and_limits_groups_before_the_shuffle(spark, sf_dir):
    plan = plan_of(models.trip_fact_plan(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    # One partial and one final group limit per service: each map task forwards one row per key.
    assert plan.count("WindowGroupLimit") >= 4 and "Partial" in plan


def test_span_filter_and_pruning_reach_the_scan(spark, sf_dir):
    plan = plan_of(analytics.hourly_demand_profile(spark, sf_dir))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan


def test_two_column_audit_reads_two_columns(spark, sf_dir):
    plan = plan_of(quality.passenger_count_audit(spark, sf_dir))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:double>" in plan


def test_aggregations_combine_map_side(spark, sf_dir):
    plan = plan_of(analytics.zone_pair_monthly_flows(spark, sf_dir))
    assert "partial_count" in plan and "partial_sum" in plan


def test_overlap_never_joins_pairs(spark, sf_dir):
    plan = plan_of(analytics.fhv_taxi_overlap_by_zone(spark, sf_dir))
    # Both sides are counted together per (zone, instant), with partial sums before the shuffle and no join.
    assert "partial_sum" in plan and "Join" not in plan and "CartesianProduct" not in plan


def test_partition_filter_prunes_lake_months(spark, sf_dir):
    root = run_folder(spark, "prune")
    raw = tables.read_green(spark, sf_dir)
    raw.withColumn("year", raw.lpep_pickup_datetime.substr(1, 4).cast("int")).withColumn(
        "month", raw.lpep_pickup_datetime.substr(6, 2).cast("int")
    ).write.partitionBy("year", "month").parquet(root)
    plan = plan_of(lake.scan_lake_months(spark, root, [(2019, 3)]))
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [" in plan
    assert "month" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_warehouse_load_pushes_pickup_bounds(spark, sf_dir):
    plan = plan_of(ingest.yellow_lake_months(spark, sf_dir, [(2019, 12)]))
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-12-01" in pushed
    assert "LessThan(tpep_pickup_datetime,2020-01-01" in pushed


def test_quality_report_deduplicates_each_table_once(spark, sf_dir):
    plan = plan_of(quality.quality_report(spark, sf_dir))
    # Only the for-hire staging is left in the plan; green and yellow are read as staged.
    assert plan.count("Window [") + plan.count("Window(") <= 1
    assert plan.count("fhv_trips.parquet") == 1 and "yellow_trips.parquet" not in plan


def test_copies_of_lines_are_removed_once_without_a_sort(spark, sf_dir):
    plan = plan_of(ingest.batch_profile(spark, sf_dir))
    assert "SortAggregate" not in plan
    # A partial and a final aggregate remove the copies.
    assert len(re.findall(r"keys=\[source_file#\d+, line_no#\d+L?, line#\d+\]", plan)) == 2


def test_staging_a_bucketed_copy_needs_no_shuffle(spark, sf_dir):
    root = run_folder(spark, "bucketed")
    raw = tables.read_green(spark, sf_dir)
    copy = lake.write_partitioned_copy(raw, GREEN.pickup, "VendorID", root, f"bucketed_{root.rsplit('-', 1)[1]}", buckets=3)
    assert copy.count() == raw.count()
    staged = models.stage_green(copy)
    assert "Exchange" not in plan_of(staged) and "Exchange" in plan_of(models.stage_green(raw))
    march = plan_of(copy.filter("pickup_year = 2020 and pickup_month = 3"))
    assert "InMemoryFileIndex(1 paths)" in march


def test_matched_trips_are_staged_after_the_join(spark, sf_dir):
    kept = [models.kept_trips(tables.read_trips(spark, sf_dir, service), service) for service in (GREEN, YELLOW)]
    plan = plan_of(models.fhv_matched_trip_fact(*kept, models.stage_fhv(tables.read_fhv(spark, sf_dir))))
    assert plan.index("md5(") < plan.index("Join")  # the last step comes first
