"""Analyses against their reference SQL; approximate ones against exact brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.plans import analytics, analytics_sql
from tests.rowcompare import assert_same

CASES = [
    (analytics.daily_zone_pickups, analytics_sql.DAILY_ZONE_PICKUPS_SQL),
    (analytics.hourly_demand_profile, analytics_sql.HOURLY_DEMAND_PROFILE_SQL),
    (analytics.zone_pair_monthly_flows, analytics_sql.ZONE_PAIR_MONTHLY_FLOWS_SQL),
    (analytics.borough_revenue_rollup, analytics_sql.BOROUGH_REVENUE_ROLLUP_SQL),
    (analytics.service_market_share_monthly, analytics_sql.SERVICE_MARKET_SHARE_MONTHLY_SQL),
    (analytics.tip_rate_by_payment_month, analytics_sql.TIP_RATE_BY_PAYMENT_MONTH_SQL),
    (analytics.top_pickup_zones_monthly, analytics_sql.TOP_PICKUP_ZONES_MONTHLY_SQL),
    (analytics.zone_revenue_month_over_month, analytics_sql.ZONE_REVENUE_MONTH_OVER_MONTH_SQL),
    (analytics.zone_revenue_running_total, analytics_sql.ZONE_REVENUE_RUNNING_TOTAL_SQL),
    (analytics.fhv_base_monthly_activity, analytics_sql.FHV_BASE_MONTHLY_ACTIVITY_SQL),
    (analytics.fhv_taxi_overlap_by_zone, analytics_sql.FHV_TAXI_OVERLAP_BY_ZONE_SQL),
    (analytics.peak_trips_in_progress, analytics_sql.PEAK_TRIPS_IN_PROGRESS_SQL),
    (analytics.cross_service_zone_pivot, analytics_sql.CROSS_SERVICE_ZONE_PIVOT_SQL),
    (analytics.zone_month_coverage_gaps, analytics_sql.ZONE_MONTH_COVERAGE_GAPS_SQL),
    (analytics.average_speed_by_hour, analytics_sql.AVERAGE_SPEED_BY_HOUR_SQL),
    (analytics.peak_hour_per_zone, analytics_sql.PEAK_HOUR_PER_ZONE_SQL),
    (analytics.rolling_7day_zone_trips, analytics_sql.ROLLING_7DAY_ZONE_TRIPS_SQL),
    (analytics.vendor_monthly_summary, analytics_sql.VENDOR_MONTHLY_SUMMARY_SQL),
    (analytics.unknown_zone_trip_share, analytics_sql.UNKNOWN_ZONE_TRIP_SHARE_SQL),
    (analytics.zone_revenue_rank_in_borough, analytics_sql.ZONE_REVENUE_RANK_IN_BOROUGH_SQL),
    (analytics.trip_distance_histogram, analytics_sql.TRIP_DISTANCE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def test_duration_quantiles_within_rank_tolerance(spark, sf_dir, duck):
    got = {
        (r.pickup_location_id, r.pickup_month): r
        for r in analytics.trip_duration_quantiles_approx(spark, sf_dir).collect()
    }
    rows = duck.execute(
        """
        select PULocationID, cast(date_trunc('month', tpep_pickup_datetime) as timestamp),
          list(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) order by 1)
        from (select distinct * from yellow_trips)
        where tpep_pickup_datetime >= timestamp '2019-01-01' and tpep_pickup_datetime < timestamp '2022-01-01'
          and tpep_dropoff_datetime >= tpep_pickup_datetime
        group by 1, 2
        """
    ).fetchall()
    assert len(rows) == len(got)
    for zone, month, durations in rows:
        r = got[(zone, month)]
        n = len(durations)
        assert r.trips == n
        for value, q in ((r.median_seconds, 0.5), (r.p90_seconds, 0.9)):
            lo = sum(1 for d in durations if d < value)
            hi = sum(1 for d in durations if d <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_bases_within_tolerance(spark, sf_dir, duck):
    got = {(r.pickup_location_id, r.pickup_month): r.approx_bases for r in analytics.distinct_bases_per_zone_approx(spark, sf_dir).collect()}
    rows = duck.execute(
        """
        select cast(round(PUlocationID) as bigint), cast(date_trunc('month', pickup_datetime) as timestamp),
          count(distinct dispatching_base_num)
        from fhv_trips where dispatching_base_num is not null and PUlocationID is not null group by 1, 2
        """
    ).fetchall()
    assert len(rows) == len(got)
    for zone, month, exact in rows:
        assert abs(got[(zone, month)] - exact) <= 0.05 * exact


def test_rollup_levels_are_consistent(spark, sf_dir):
    df = analytics.borough_revenue_rollup(spark, sf_dir)
    totals = {r.level: (r.t, r.rev) for r in df.groupBy("level").agg(F.sum("trips").alias("t"), F.sum("revenue").alias("rev")).collect()}
    assert len({v for v in totals.values()}) == 1
