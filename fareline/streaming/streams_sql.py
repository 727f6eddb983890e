"""Reference SQL (DuckDB dialect): what the counting streams hold once every row is consumed."""

from __future__ import annotations

_SPAN = "between timestamp '2019-01-01 00:00:00' and timestamp '2021-12-31 23:59:59.999999'"

STREAM_ZONE_HOURLY_COUNTS_SQL = f"""
select PULocationID as pickup_location_id,
  date_trunc('hour', tpep_pickup_datetime) as window_start,
  date_trunc('hour', tpep_pickup_datetime) + interval 1 hour as window_end,
  cast(count(*) as bigint) as trips
from yellow_trips where tpep_pickup_datetime {_SPAN}
group by 1, 2, 3"""

STREAM_FHV_BASE_DAILY_COUNTS_SQL = f"""
select dispatching_base_num, cast(pickup_datetime as date) as pickup_date, cast(count(*) as bigint) as trips,
  cast(count(*) filter (where SR_Flag = 1) as bigint) as shared_trips
from fhv_trips where pickup_datetime {_SPAN} and dispatching_base_num is not null
group by 1, 2"""

STREAM_DEDUPE_YELLOW_KEYS_SQL = f"""
select md5(cast(cast(round(VendorID) as bigint) as varchar) || '-' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') || '+00') as trip_id,
  cast(round(VendorID) as bigint) as vendor_id, tpep_pickup_datetime as pickup_datetime, cast(count(*) as bigint) as rows_seen
from yellow_trips where tpep_pickup_datetime {_SPAN} and VendorID is not null
group by VendorID, tpep_pickup_datetime"""
