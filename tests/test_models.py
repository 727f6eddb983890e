"""The trip models against their reference SQL, plus their invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareline.plans import models, models_sql
from fareline.services import GREEN
from tests.rowcompare import assert_same


def test_stage_green(spark, sf_dir, duck):
    assert_same(models.stage_green_trips_query(spark, sf_dir), duck, models_sql.STAGE_GREEN_TRIPS_SQL)


def test_stage_yellow(spark, sf_dir, duck):
    assert_same(models.stage_yellow_trips_query(spark, sf_dir), duck, models_sql.STAGE_YELLOW_TRIPS_SQL)


def test_stage_fhv(spark, sf_dir, duck):
    assert_same(models.stage_fhv_trips_query(spark, sf_dir), duck, models_sql.STAGE_FHV_TRIPS_SQL)


def test_zone_dimension(spark, sf_dir, duck):
    df = models.zone_dimension_query(spark, sf_dir)
    assert_same(df, duck, models_sql.ZONE_DIMENSION_SQL)
    assert df.count() == 265


def test_trip_fact(spark, sf_dir, duck):
    assert_same(models.trip_fact_query(spark, sf_dir), duck, models_sql.TRIP_FACT_SQL)


def test_fhv_matched_trip_fact(spark, sf_dir, duck):
    assert_same(models.fhv_matched_trip_fact_query(spark, sf_dir), duck, models_sql.FHV_MATCHED_TRIP_FACT_SQL)


def test_monthly_zone_revenue(spark, sf_dir, duck):
    assert_same(models.monthly_zone_revenue_query(spark, sf_dir), duck, models_sql.MONTHLY_ZONE_REVENUE_SQL)


def test_monthly_zone_revenue_odd(spark, odd_dir, duck_odd):
    assert_same(models.monthly_zone_revenue_query(spark, odd_dir), duck_odd, models_sql.MONTHLY_ZONE_REVENUE_SQL)


def test_stage_odd(spark, odd_dir, duck_odd):
    assert_same(models.stage_yellow_trips_query(spark, odd_dir), duck_odd, models_sql.STAGE_YELLOW_TRIPS_SQL)
    assert_same(models.stage_fhv_trips_query(spark, odd_dir), duck_odd, models_sql.STAGE_FHV_TRIPS_SQL)


def test_staging_test_run_limit(spark, sf_dir, duck):
    df = models.staging_test_run_limit_query(spark, sf_dir)
    assert_same(df, duck, models_sql.STAGING_TEST_RUN_LIMIT_SQL)
    staged = models.stage_yellow(models.tables.read_yellow(spark, sf_dir))
    assert models.staging_test_run_limit(staged, test_run=False).count() == staged.count()


def test_mart_totals_equal_fact_totals(spark, sf_dir):
    fact = models.trip_fact_plan(spark, sf_dir)
    mart = models.monthly_zone_revenue(fact)
    f = fact.agg(F.sum("total_amount"), F.count("*")).first()
    m = mart.agg(F.sum("revenue_monthly_total_amount"), F.sum("total_monthly_trips")).first()
    assert f[0] == m[0] and f[1] == m[1]


def test_dedupe_independent_of_partitioning(spark, sf_dir):
    raw = models.tables.read_green(spark, sf_dir)
    a = models.stage_green(raw).collect()
    b = models.stage_green(raw.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_trip_key_example(spark):
    from fareline.functions.codes import trip_key

    df = spark.sql("select 1.0d as v, timestamp_ntz'2019-01-01 00:00:00' as t")
    assert df.select(trip_key("v", "t")).first()[0] == "3ab8fd1eb555f175255bda3bbaa60d98"


def test_partitioned_copy_prunes(spark, sf_dir, duck):
    df = models.stage_green_from_partitioned_query(spark, sf_dir)
    assert_same(df, duck, models_sql.STAGE_GREEN_TRIPS_SQL)
    copy = spark.table("green_trips_partitioned")
    assert copy.count() == models.tables.read_green(spark, sf_dir).count()
    plan = copy.filter("pickup_year = 2020 and pickup_month = 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_month" in plan
    assert set(GREEN.column_names) <= set(copy.columns)


def test_revenue_by_id_adds_up_to_revenue_by_name(spark, sf_dir):
    keys = ["revenue_zone", "revenue_month", "service_type"]
    by_id = models.monthly_zone_revenue_by_id_query(spark, sf_dir)
    assert by_id.count() == by_id.select("revenue_location_id", *keys[1:]).distinct().count()
    sums = [F.sum(c).alias(c) for c in ("revenue_monthly_total_amount", "total_monthly_trips")]
    added = {tuple(r) for r in by_id.groupBy(*keys).agg(*sums).collect()}
    named = models.monthly_zone_revenue_query(spark, sf_dir)
    assert added == {tuple(r) for r in named.select(*keys, "revenue_monthly_total_amount", "total_monthly_trips").collect()}


def test_fhv_trips_between_known_zones(spark, sf_dir, duck):
    found = models.fhv_trip_fact_query(spark, sf_dir)
    known = [r[0] for r in duck.execute("select LocationID from taxi_zones where Borough <> 'Unknown'").fetchall()]
    staged = models.stage_fhv_trips_query(spark, sf_dir)
    expected = staged.filter(F.col("pickup_location_id").isin(known) & F.col("dropoff_location_id").isin(known))
    assert found.select(*staged.columns).exceptAll(expected).count() == 0
    assert found.count() == expected.count() > 0
