"""Data tests and raw-table profiles against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.operators.quality import check_accepted_values, check_relationships, check_unique, null_counts
from fareline.plans import build, quality, quality_sql
from fareline.session import run_folder
from fareline.sources import tables
from tests.rowcompare import assert_same

CASES = [
    (quality.check_unique_trip_id, quality_sql.CHECK_UNIQUE_TRIP_ID_SQL),
    (quality.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    (quality.check_zone_relationships, quality_sql.CHECK_ZONE_RELATIONSHIPS_SQL),
    (quality.check_accepted_payment_types, quality_sql.CHECK_ACCEPTED_PAYMENT_TYPES_SQL),
    (quality.quality_report, quality_sql.QUALITY_REPORT_SQL),
    (quality.null_count_profile, quality_sql.NULL_COUNT_PROFILE_SQL),
    (quality.passenger_count_audit, quality_sql.PASSENGER_COUNT_AUDIT_SQL),
    (quality.code_value_profile, quality_sql.CODE_VALUE_PROFILE_SQL),
    (quality.duplicate_key_report, quality_sql.DUPLICATE_KEY_REPORT_SQL),
    (quality.revenue_reconciliation, quality_sql.REVENUE_RECONCILIATION_SQL),
    (quality.yellow_trip_validation, quality_sql.YELLOW_TRIP_VALIDATION_SQL),
    (quality.preview_rows, quality_sql.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES[4:], ids=[c[0].__name__ for c in CASES[4:]])
def test_against_sql_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def test_checks_fail_on_planted_defects(spark):
    # Made-up rows for the test with a repeated id, an orphan zone and nulls.
    df = spark.createDataFrame([(1, 5), (1, 7), (2, None), (None, 0)], "id int, zone int")
    parent = spark.createDataFrame([(5,), (6,)], "LocationID int")
    assert {tuple(r) for r in check_unique(df, "id").collect()} == {(1, 2)}
    assert check_relationships(df, "zone", parent, "LocationID").count() == 2  # 7 and 0
    assert {tuple(r) for r in check_accepted_values(df, "zone", [5, 6]).collect()} == {(7, 1), (0, 1)}
    assert {tuple(r) for r in null_counts(df, ["id", "zone"]).collect()} == {("id", 1), ("zone", 1)}


def test_build_and_test_models(spark, sf_dir, duck):
    mart, report = build.build_models(spark, sf_dir)
    assert_same(mart, duck, quality_sql.BUILD_AND_TEST_MODELS_SQL)
    rows = report.collect()
    assert len(rows) == 14
    assert all(r.status in ("pass", "warn") for r in rows)
    assert report.filter(F.col("status") == "error").count() == 0


def test_a_failed_error_test_blocks_the_models_built_from_it(spark, sf_dir):
    folder = run_folder(spark, "blocked")
    for name in ("yellow_trips", "fhv_trips", "taxi_zones"):
        tables.read_table(spark, sf_dir, name).write.parquet(f"{folder}/{name}.parquet")
    # Made up for the test: every green trip ends in a zone that does not exist.
    green = tables.read_green(spark, sf_dir).withColumn("DOLocationID", F.lit(999).cast("long"))
    green.write.parquet(f"{folder}/green_trips.parquet")
    mart, report = build.build_models(spark, folder)
    statuses = {(r.model, r.column_name, r.check_name): r.status for r in report.collect()}
    assert mart is None and len(statuses) == 14
    assert statuses["stage_green_trips", "dropoff_location_id", "relationships"] == "error"
    assert statuses["monthly_zone_revenue", "revenue_monthly_total_amount", "not_null"] == "skipped"
    with pytest.raises(build.ModelTestFailed):
        build.build_and_test_models(spark, folder)


def test_preview_zero_rows(spark, sf_dir):
    df = quality.preview_rows(spark, sf_dir, n=0)
    assert df.count() == 0 and len(df.columns) == 18


def test_validation_writes_both_tables(spark, sf_dir):
    q = quality.yellow_trip_validation(spark, sf_dir)
    clean = spark.table("yellow_trips_clean")
    total = quality.tables.read_yellow(spark, sf_dir).count()
    assert q.count() + clean.count() == total
