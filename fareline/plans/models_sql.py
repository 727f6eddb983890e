"""Reference SQL (DuckDB dialect) stating what the trip models return.

Each constant is a standalone query over the raw tables registered as views
under their own names. Tests run it next to the Spark plan and compare rows.
The deduplication survivor is the same as the Spark plan's: the smallest row
by the remaining columns in table order, ascending with nulls last.
"""

from __future__ import annotations

from fareline.services import FHV, GREEN, YELLOW, Service


def _order_rest(service: Service) -> str:
    rest = [c for c in service.column_names if c not in service.key]
    return ", ".join(f"{c} asc nulls last" for c in rest)


def _staged_select(service: Service, source: str) -> str:
    green = service is GREEN
    trip_type = "cast(round(trip_type) as bigint)" if green else "cast(1 as bigint)"
    ehail = "cast(ehail_fee as decimal(38,9))" if green else "cast(0 as decimal(38,9))"
    return f"""
select
  md5(cast(cast(round(VendorID) as bigint) as varchar) || '-' || strftime({service.pickup}, '%Y-%m-%d %H:%M:%S') || '+00') as trip_id,
  cast(round(VendorID) as bigint) as vendor_id,
  cast(round(RatecodeID) as bigint) as ratecode_id,
  cast(round(PULocationID) as bigint) as pickup_location_id,
  cast(round(DOLocationID) as bigint) as dropoff_location_id,
  cast({service.pickup} as timestamp) as pickup_datetime,
  cast({service.dropoff} as timestamp) as dropoff_datetime,
  store_and_fwd_flag,
  cast(round(passenger_count) as bigint) as passenger_count,
  cast(trip_distance as decimal(38,9)) as trip_distance,
  {trip_type} as trip_type,
  cast(fare_amount as decimal(38,9)) as fare_amount,
  cast(extra as decimal(38,9)) as extra,
  cast(mta_tax as decimal(38,9)) as mta_tax,
  cast(tip_amount as decimal(38,9)) as tip_amount,
  cast(tolls_amount as decimal(38,9)) as tolls_amount,
  {ehail} as ehail_fee,
  cast(improvement_surcharge as decimal(38,9)) as improvement_surcharge,
  cast(total_amount as decimal(38,9)) as total_amount,
  cast(round(payment_type) as bigint) as payment_type,
  case cast(round(payment_type) as bigint)
    when 1 then 'Credit card' when 2 then 'Cash' when 3 then 'No charge'
    when 4 then 'Dispute' when 5 then 'Unknown' when 6 then 'Voided trip' end as payment_type_description,
  cast(congestion_surcharge as decimal(38,9)) as congestion_surcharge
from (
  select *, row_number() over (partition by {service.key[0]}, {service.key[1]} order by {_order_rest(service)}) as rn
  from {source} where VendorID is not null
) where rn = 1"""


STAGE_GREEN_TRIPS_SQL = _staged_select(GREEN, "green_trips")
STAGE_YELLOW_TRIPS_SQL = _staged_select(YELLOW, "yellow_trips")

STAGE_FHV_TRIPS_SQL = f"""
select dispatching_base_num,
  cast(pickup_datetime as timestamp) as pickup_datetime,
  cast(dropOff_datetime as timestamp) as dropOff_datetime,
  cast(round(PUlocationID) as bigint) as pickup_location_id,
  cast(round(DOlocationID) as bigint) as dropoff_location_id,
  SR_Flag, Affiliated_base_number
from (
  select *, row_number() over (partition by dispatching_base_num, pickup_datetime order by {_order_rest(FHV)}) as rn
  from fhv_trips
  where dispatching_base_num is not null and PUlocationID is not null and DOlocationID is not null
) where rn = 1"""

ZONE_DIMENSION_SQL = """
select LocationID, Borough, Zone, replace(service_zone, 'Boro', 'Green') as service_zone from taxi_zones"""

_STACKED = f"""
stg_green as ({STAGE_GREEN_TRIPS_SQL}),
stg_yellow as ({STAGE_YELLOW_TRIPS_SQL}),
stacked as (
  select 'Green' as service_type, * from stg_green
  union all
  select 'Yellow' as service_type, * from stg_yellow
)"""

_FACT_SELECT = """
  t.trip_id, t.vendor_id, t.service_type, t.ratecode_id,
  t.pickup_location_id, pz.Borough as pickup_borough, pz.Zone as pickup_zone,
  t.dropoff_location_id, dz.Borough as dropoff_borough, dz.Zone as dropoff_zone,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
  t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
  t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description, t.congestion_surcharge"""

TRIP_FACT_SQL = f"""
with {_STACKED},
dim as (select LocationID, Borough, Zone from taxi_zones where Borough != 'Unknown')
select {_FACT_SELECT}
from stacked t
join dim pz on t.pickup_location_id = pz.LocationID
join dim dz on t.dropoff_location_id = dz.LocationID"""

FHV_MATCHED_TRIP_FACT_SQL = f"""
with {_STACKED},
stg_fhv as ({STAGE_FHV_TRIPS_SQL})
select t.trip_id, t.vendor_id, t.service_type, t.ratecode_id, t.pickup_location_id, t.dropoff_location_id,
  t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
  t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
  t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description, t.congestion_surcharge
from stacked t
join stg_fhv f on t.pickup_location_id = f.pickup_location_id and t.pickup_datetime = f.pickup_datetime"""


def revenue_over(fact_sql: str) -> str:
    """The revenue mart over a query returning trip fact rows."""
    return f"""
with fact as ({fact_sql})
select pickup_zone as revenue_zone,
  cast(date_trunc('month', pickup_datetime) as timestamp) as revenue_month,
  service_type,
  cast(sum(fare_amount) as decimal(38,9)) as revenue_monthly_fare,
  cast(sum(extra) as decimal(38,9)) as revenue_monthly_extra,
  cast(sum(mta_tax) as decimal(38,9)) as revenue_monthly_mta_tax,
  cast(sum(tip_amount) as decimal(38,9)) as revenue_monthly_tip_amount,
  cast(sum(tolls_amount) as decimal(38,9)) as revenue_monthly_tolls_amount,
  cast(sum(ehail_fee) as decimal(38,9)) as revenue_monthly_ehail_fee,
  cast(sum(improvement_surcharge) as decimal(38,9)) as revenue_monthly_improvement_surcharge,
  cast(sum(total_amount) as decimal(38,9)) as revenue_monthly_total_amount,
  cast(sum(congestion_surcharge) as decimal(38,9)) as revenue_monthly_congestion_surcharge,
  cast(count(trip_id) as bigint) as total_monthly_trips,
  avg(passenger_count) as avg_montly_passenger_count,
  cast(round(avg(trip_distance), 9) as decimal(38,9)) as avg_montly_trip_distance
from fact
group by 1, 2, 3"""


MONTHLY_ZONE_REVENUE_SQL = revenue_over(TRIP_FACT_SQL)

STAGING_TEST_RUN_LIMIT_SQL = f"""
select * from ({STAGE_YELLOW_TRIPS_SQL}) order by trip_id limit 100"""
