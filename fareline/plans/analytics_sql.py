"""Reference SQL (DuckDB dialect) for the analyses; approximate and model-fitted ones have none."""

from __future__ import annotations

from fareline.plans.models_sql import MONTHLY_ZONE_REVENUE_SQL

_SPAN = "pickup >= timestamp '2019-01-01 00:00:00' and pickup < timestamp '2022-01-01 00:00:00'"


def _taxi(span: bool) -> str:
    where = f"where {_SPAN}" if span else ""
    return f"""
taxi as (
  select * from (
    select 'Green' as service_type, VendorID as vendor, lpep_pickup_datetime as pickup, lpep_dropoff_datetime as dropoff,
      store_and_fwd_flag, passenger_count, trip_distance, PULocationID as pu_zone, DOLocationID as do_zone,
      payment_type, fare_amount, tip_amount, total_amount
    from (select distinct * from green_trips)
    union all
    select 'Yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
      store_and_fwd_flag, passenger_count, trip_distance, PULocationID, DOLocationID,
      payment_type, fare_amount, tip_amount, total_amount
    from (select distinct * from yellow_trips)
  ) {where}
)"""


def _fhv(span: bool) -> str:
    where = f"where {_SPAN}" if span else ""
    return f"""
fhv as (
  select * from (
    select 'FHV' as service_type, dispatching_base_num, pickup_datetime as pickup, dropOff_datetime as dropoff,
      cast(round(PUlocationID) as bigint) as pu_zone, cast(round(DOlocationID) as bigint) as do_zone,
      SR_Flag, Affiliated_base_number
    from (select distinct * from fhv_trips)
  ) {where}
)"""


_MONTH = "cast(date_trunc('month', pickup) as timestamp)"

DAILY_ZONE_PICKUPS_SQL = f"""
with {_taxi(False)}, {_fhv(False)}
select service_type, cast(pickup as date) as pickup_date, pu_zone as location_id, cast(count(*) as bigint) as trips
from (select service_type, pickup, pu_zone from taxi union all select service_type, pickup, pu_zone from fhv)
group by 1, 2, 3"""

HOURLY_DEMAND_PROFILE_SQL = f"""
with {_taxi(True)},
days as (
  select isodow(d) as weekday, count(*) as n
  from (select unnest(generate_series(date '2019-01-01', date '2021-12-31', interval 1 day)) as d) group by 1
),
c as (
  select z.Borough as pickup_borough, cast(isodow(t.pickup) as integer) as weekday, cast(hour(t.pickup) as integer) as hour,
    cast(count(*) as bigint) as trips
  from taxi t left join taxi_zones z on t.pu_zone = z.LocationID
  group by 1, 2, 3
)
select c.pickup_borough, c.weekday, c.hour, c.trips, c.trips / days.n as avg_trips_per_day
from c join days on c.weekday = days.weekday"""

ZONE_PAIR_MONTHLY_FLOWS_SQL = f"""
with {_taxi(False)}
select service_type, {_MONTH} as pickup_month, pu_zone as pickup_location_id, do_zone as dropoff_location_id,
  cast(count(*) as bigint) as trips, cast(sum(cast(total_amount as decimal(38,9))) as decimal(38,9)) as total_amount,
  avg(trip_distance) as avg_trip_distance
from taxi group by 1, 2, 3, 4"""

BOROUGH_REVENUE_ROLLUP_SQL = f"""
with {_taxi(True)},
b as (
  select z.Borough as pickup_borough, {_MONTH} as revenue_month, t.service_type,
    cast(t.total_amount as decimal(38,9)) as amount
  from taxi t join taxi_zones z on t.pu_zone = z.LocationID where z.Borough != 'Unknown'
)
select cast(case when grouping(service_type) = 0 then 0 when grouping(pickup_borough) = 0 then 1
                 when grouping(revenue_month) = 0 then 2 else 3 end as integer) as level,
  pickup_borough, revenue_month, service_type, cast(count(*) as bigint) as trips,
  cast(sum(amount) as decimal(38,9)) as revenue
from b
group by grouping sets ((pickup_borough, revenue_month, service_type), (pickup_borough, revenue_month), (revenue_month), ())"""

SERVICE_MARKET_SHARE_MONTHLY_SQL = f"""
with {_taxi(True)}, {_fhv(True)},
c as (
  select {_MONTH} as pickup_month,
    cast(count(*) filter (where service_type = 'Green') as bigint) as g, cast(count(*) filter (where service_type = 'Yellow') as bigint) as y,
    cast(count(*) filter (where service_type = 'FHV') as bigint) as f
  from (select service_type, pickup from taxi union all select service_type, pickup from fhv) group by 1
)
select pickup_month, g as green_trips, y as yellow_trips, f as fhv_trips,
  g / (g + y + f) as green_share, y / (g + y + f) as yellow_share, f / (g + y + f) as fhv_share
from c"""

TIP_RATE_BY_PAYMENT_MONTH_SQL = f"""
with {_taxi(True)}
select service_type, pickup_month, payment_type, trips, fare_total, tip_total,
  case when fare_total != 0 then cast(tip_total as double) / cast(fare_total as double) end as tip_rate
from (
  select service_type, {_MONTH} as pickup_month, cast(round(payment_type) as bigint) as payment_type,
    cast(count(*) as bigint) as trips,
    cast(sum(cast(fare_amount as decimal(38,9))) as decimal(38,9)) as fare_total,
    cast(sum(cast(tip_amount as decimal(38,9))) as decimal(38,9)) as tip_total
  from taxi group by 1, 2, 3
)"""

TOP_PICKUP_ZONES_MONTHLY_SQL = f"""
with {_taxi(True)},
c as (select service_type, {_MONTH} as pickup_month, pu_zone as pickup_location_id, cast(count(*) as bigint) as trips
      from taxi group by 1, 2, 3),
r as (select *, cast(rank() over (partition by service_type, pickup_month order by trips desc) as integer) as rank from c)
select r.service_type, r.pickup_month, r.pickup_location_id, z.Zone as zone, r.trips, r.rank
from r left join taxi_zones z on r.pickup_location_id = z.LocationID
where r.rank <= 10"""

ZONE_REVENUE_MONTH_OVER_MONTH_SQL = f"""
with mart as ({MONTHLY_ZONE_REVENUE_SQL})
select a.revenue_zone, a.service_type, a.revenue_month, a.revenue_monthly_total_amount as total_amount,
  b.revenue_monthly_total_amount as prev_total_amount,
  cast(a.revenue_monthly_total_amount - b.revenue_monthly_total_amount as decimal(38,9)) as change
from mart a left join mart b
  on a.revenue_zone = b.revenue_zone and a.service_type = b.service_type
  and b.revenue_month = a.revenue_month - interval 1 month"""

ZONE_REVENUE_RUNNING_TOTAL_SQL = f"""
with mart as ({MONTHLY_ZONE_REVENUE_SQL})
select revenue_zone, service_type, revenue_month, revenue_monthly_total_amount as total_amount,
  cast(sum(revenue_monthly_total_amount) over (partition by revenue_zone, service_type, year(revenue_month)
       order by revenue_month rows between unbounded preceding and current row) as decimal(38,9)) as ytd_total_amount
from mart"""

FHV_BASE_MONTHLY_ACTIVITY_SQL = f"""
with {_fhv(False)}
select dispatching_base_num, {_MONTH} as pickup_month, cast(count(*) as bigint) as trips,
  cast(count(*) filter (where SR_Flag = 1) as bigint) as shared_trips,
  cast(count(distinct pu_zone) as bigint) as pickup_zones,
  cast(count(*) filter (where Affiliated_base_number is not null and Affiliated_base_number != dispatching_base_num) as bigint) as affiliated_elsewhere
from fhv where dispatching_base_num is not null group by 1, 2"""

FHV_TAXI_OVERLAP_BY_ZONE_SQL = f"""
with {_taxi(False)}, {_fhv(False)},
f as (select pu_zone, pickup, count(*) as n from fhv where pu_zone is not null group by 1, 2)
select t.pu_zone as pickup_location_id, {_MONTH.replace('pickup', 't.pickup')} as pickup_month,
  cast(count(*) as bigint) as matched_taxi_trips, cast(sum(f.n) as bigint) as matched_pairs
from taxi t join f on t.pu_zone = f.pu_zone and t.pickup = f.pickup
group by 1, 2"""

CROSS_SERVICE_ZONE_PIVOT_SQL = f"""
with {_taxi(True)}, {_fhv(True)}
select pu_zone as pickup_location_id, {_MONTH} as pickup_month,
  cast(count(*) filter (where service_type = 'Green') as bigint) as green_trips,
  cast(count(*) filter (where service_type = 'Yellow') as bigint) as yellow_trips,
  cast(count(*) filter (where service_type = 'FHV') as bigint) as fhv_trips
from (select service_type, pickup, pu_zone from taxi union all select service_type, pickup, pu_zone from fhv)
where pu_zone is not null group by 1, 2"""

ZONE_MONTH_COVERAGE_GAPS_SQL = """
with months as (
  select cast(unnest(generate_series(timestamp '2019-01-01', timestamp '2021-12-01', interval 1 month)) as timestamp) as pickup_month
),
seen as (
  select distinct PULocationID as z, cast(date_trunc('month', tpep_pickup_datetime) as timestamp) as m from yellow_trips
)
select z.LocationID as location_id, z.Zone as zone, m.pickup_month
from taxi_zones z, months m
where z.Borough != 'Unknown'
  and not exists (select 1 from seen where seen.z = z.LocationID and seen.m = m.pickup_month)"""

AVERAGE_SPEED_BY_HOUR_SQL = f"""
with {_taxi(True)}
select z.Borough as pickup_borough, cast(hour(t.pickup) as integer) as hour, cast(count(*) as bigint) as trips,
  sum(t.trip_distance) / (sum(date_diff('second', t.pickup, t.dropoff)) / 3600.0) as avg_mph
from taxi t left join taxi_zones z on t.pu_zone = z.LocationID
where t.dropoff > t.pickup and t.trip_distance > 0
group by 1, 2"""

PEAK_HOUR_PER_ZONE_SQL = f"""
with {_taxi(True)},
h as (select pu_zone, hour(pickup) as hour, count(*) as trips from taxi group by 1, 2),
r as (select *, row_number() over (partition by pu_zone order by trips desc, hour asc) as rn,
        sum(trips) over (partition by pu_zone) as zone_trips from h)
select pu_zone as pickup_location_id, cast(hour as integer) as peak_hour, cast(trips as bigint) as peak_trips,
  cast(zone_trips as bigint) as zone_trips, trips / zone_trips as peak_share
from r where rn = 1"""

ROLLING_7DAY_ZONE_TRIPS_SQL = f"""
with {_taxi(True)},
d as (select pu_zone as pickup_location_id, cast(pickup as date) as pickup_date, cast(count(*) as bigint) as trips
      from taxi group by 1, 2)
select pickup_location_id, pickup_date, trips,
  cast(sum(trips) over (partition by pickup_location_id order by pickup_date
       range between interval 6 days preceding and current row) as bigint) as trips_7d
from d"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""
with {_taxi(False)}
select service_type, cast(round(vendor) as bigint) as vendor_id, {_MONTH} as pickup_month,
  cast(count(*) as bigint) as trips,
  cast(sum(cast(total_amount as decimal(38,9))) as decimal(38,9)) as revenue,
  count(*) filter (where store_and_fwd_flag = 'Y') / nullif(count(store_and_fwd_flag), 0) as stored_share,
  avg(passenger_count) as avg_passengers
from taxi where vendor is not null group by 1, 2, 3"""

UNKNOWN_ZONE_TRIP_SHARE_SQL = f"""
with {_taxi(False)},
c as (
  select t.service_type, {_MONTH.replace('pickup', 't.pickup')} as pickup_month, cast(count(*) as bigint) as trips,
    cast(count(*) filter (where coalesce(p.Borough = 'Unknown' or d.Borough = 'Unknown', false)) as bigint) as unknown_zone_trips,
    cast(count(*) filter (where p.LocationID is null or d.LocationID is null) as bigint) as orphan_zone_trips
  from taxi t left join taxi_zones p on t.pu_zone = p.LocationID left join taxi_zones d on t.do_zone = d.LocationID
  group by 1, 2
)
select *, unknown_zone_trips / trips as unknown_share, orphan_zone_trips / trips as orphan_share from c"""

ZONE_REVENUE_RANK_IN_BOROUGH_SQL = f"""
with {_taxi(True)},
r as (
  select z.Borough as pickup_borough, {_MONTH.replace('pickup', 't.pickup')} as revenue_month, z.Zone as zone,
    cast(sum(cast(t.total_amount as decimal(38,9))) as decimal(38,9)) as revenue
  from taxi t join taxi_zones z on t.pu_zone = z.LocationID where z.Borough != 'Unknown'
  group by 1, 2, 3
)
select *, cast(dense_rank() over (partition by pickup_borough, revenue_month order by revenue desc) as integer) as revenue_rank
from r"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""
with {_taxi(False)},
c as (
  select service_type,
    case when trip_distance < 0 then 'negative' when trip_distance < 1 then '0-1' when trip_distance < 2 then '1-2'
         when trip_distance < 5 then '2-5' when trip_distance < 10 then '5-10' when trip_distance < 20 then '10-20'
         when trip_distance >= 20 then '20+' end as bucket,
    cast(count(*) as bigint) as trips
  from taxi group by 1, 2
)
select *, trips / sum(trips) over (partition by service_type) as share from c"""

PEAK_TRIPS_IN_PROGRESS_SQL = f"""
with {_taxi(False)},
days as (
  select z.Borough as pickup_borough, t.pickup, t.dropoff, d.trip_date
  from (select unnest(generate_series(date '2019-01-01', date '2021-12-31', interval 1 day)) as trip_date) d
  join taxi t on t.dropoff > t.pickup and t.pickup < d.trip_date + interval 1 day and t.dropoff > d.trip_date
  left join taxi_zones z on t.pu_zone = z.LocationID
),
starts as (select distinct pickup_borough, trip_date, greatest(pickup, trip_date) as moment from days),
counted as (
  select s.pickup_borough, s.trip_date, s.moment, count(*) as trips
  from starts s join days d on s.trip_date = d.trip_date and s.pickup_borough is not distinct from d.pickup_borough
    and d.pickup <= s.moment and d.dropoff > s.moment
  group by 1, 2, 3
)
select pickup_borough, cast(trip_date as date) as trip_date, cast(max(trips) as bigint) as peak_trips,
  arg_min(moment, row(-trips, moment)) as peak_start
from counted group by 1, 2"""
