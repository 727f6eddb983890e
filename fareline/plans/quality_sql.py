"""Reference SQL (DuckDB dialect) for the data tests and raw-table profiles."""

from __future__ import annotations

from fareline.plans.models_sql import (
    MONTHLY_ZONE_REVENUE_SQL,
    STAGE_FHV_TRIPS_SQL,
    STAGE_GREEN_TRIPS_SQL,
    STAGE_YELLOW_TRIPS_SQL,
    TRIP_FACT_SQL,
)
from fareline.plans.quality import DECLARED_TESTS
from fareline.services import FHV, GREEN, YELLOW

CHECK_UNIQUE_TRIP_ID_SQL = f"""
select trip_id, cast(count(*) as bigint) as n_records
from ({TRIP_FACT_SQL}) where trip_id is not null
group by trip_id having count(*) > 1"""

CHECK_NOT_NULL_SQL = """
select 'dispatching_base_num' as column_name, cast(count(*) filter (where dispatching_base_num is null) as bigint) as failures from fhv_trips
union all
select 'PUlocationID', cast(count(*) filter (where PUlocationID is null) as bigint) from fhv_trips
union all
select 'DOlocationID', cast(count(*) filter (where DOlocationID is null) as bigint) from fhv_trips"""

_STAGED_TAXI = f"""
staged as (
  select 'Green' as service_type, * from ({STAGE_GREEN_TRIPS_SQL})
  union all
  select 'Yellow' as service_type, * from ({STAGE_YELLOW_TRIPS_SQL})
)"""

CHECK_ZONE_RELATIONSHIPS_SQL = f"""
with {_STAGED_TAXI},
pairs as (
  select service_type, 'pickup_location_id' as column_name, pickup_location_id as location_id from staged
  union all
  select service_type, 'dropoff_location_id', dropoff_location_id from staged
)
select service_type, column_name, location_id, cast(count(*) as bigint) as failures
from pairs
where location_id is not null and location_id not in (select LocationID from taxi_zones)
group by 1, 2, 3"""

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = f"""
with {_STAGED_TAXI}
select service_type, payment_type, cast(count(*) as bigint) as failures
from staged
where payment_type is not null and payment_type not in (1, 2, 3, 4, 5, 6)
group by 1, 2"""


def _test_sql(model_sql: str, model: str, column: str, check: str, severity: str) -> str:
    if check == "unique":
        failures = f"(select count(*) from (select {column} from ({model_sql}) where {column} is not null group by 1 having count(*) > 1))"
    elif check == "not_null":
        failures = f"(select count(*) filter (where {column} is null) from ({model_sql}))"
    elif check == "relationships":
        failures = (
            f"(select count(*) from ({model_sql}) where {column} is not null "
            f"and {column} not in (select LocationID from taxi_zones))"
        )
    else:
        failures = (
            f"(select count(distinct {column}) from ({model_sql}) where {column} is not null "
            f"and {column} not in (1, 2, 3, 4, 5, 6))"
        )
    return (
        f"select '{model}' as model, '{column}' as column_name, '{check}' as check_name, '{severity}' as severity, "
        f"cast({failures} as bigint) as failures, "
        f"case when {failures} = 0 then 'pass' else '{severity}' end as status"
    )


def _quality_report_sql() -> str:
    sources = {
        "stage_green_trips": STAGE_GREEN_TRIPS_SQL,
        "stage_yellow_trips": STAGE_YELLOW_TRIPS_SQL,
        "stage_fhv_trips": STAGE_FHV_TRIPS_SQL,
        "monthly_zone_revenue": MONTHLY_ZONE_REVENUE_SQL,
    }
    return "\nunion all\n".join(_test_sql(sources[t.model], t.model, t.column, t.check, t.severity) for t in DECLARED_TESTS)


QUALITY_REPORT_SQL = _quality_report_sql()


def _null_profile(service) -> str:
    parts = []
    for c, t in service.columns:
        missing = f"{c} is null or isnan({c})" if t == "double" else f"{c} is null"
        parts.append(
            f"select '{service.table}' as table_name, '{c}' as column_name, cast(count(*) as bigint) as rows, "
            f"cast(count(*) filter (where {missing}) as bigint) as null_count from {service.table}"
        )
    return "\nunion all\n".join(parts)


NULL_COUNT_PROFILE_SQL = "\nunion all\n".join(_null_profile(s) for s in (YELLOW, GREEN, FHV))

PASSENGER_COUNT_AUDIT_SQL = """
select cast(date_trunc('month', tpep_pickup_datetime) as timestamp) as pickup_month,
  cast(count(*) as bigint) as rows,
  cast(count(*) filter (where passenger_count = 0) as bigint) as zero_passengers,
  cast(count(*) filter (where passenger_count is null or isnan(passenger_count)) as bigint) as missing_passengers,
  cast(count(*) - count(*) filter (where passenger_count = 0) as bigint) as rows_after_zero_filter
from yellow_trips group by 1"""


def _code_profile(table: str, columns: list[str]) -> str:
    domains = {
        "VendorID": "(1, 2)",
        "RatecodeID": "(1, 2, 3, 4, 5, 6)",
        "passenger_count": "(1, 2, 3, 4, 5, 6)",
        "payment_type": "(1, 2, 3, 4, 5, 6)",
        "trip_type": "(1, 2)",
    }
    return "\nunion all\n".join(
        f"select '{table}' as table_name, '{c}' as column_name, cast({c} as double) as value, "
        f"cast(count(*) as bigint) as rows, coalesce({c} in {domains[c]}, false) as in_domain "
        f"from {table} group by {c}"
        for c in columns
    )


CODE_VALUE_PROFILE_SQL = (
    _code_profile("green_trips", ["VendorID", "RatecodeID", "passenger_count", "payment_type", "trip_type"])
    + "\nunion all\n"
    + _code_profile("yellow_trips", ["VendorID", "RatecodeID", "passenger_count", "payment_type"])
)


def _duplicate_report(service, label: str) -> str:
    vendor, pickup = service.key
    cols = ", ".join(service.column_names)
    return f"""
select '{label}' as service_type, m as pickup_month, raw_rows, null_vendor_rows, keys,
  cast(raw_rows - distinct_rows as bigint) as exact_repeats,
  cast(raw_rows - null_vendor_rows - keys as bigint) as rows_dropped
from (
  select cast(date_trunc('month', {pickup}) as timestamp) as m,
    cast(count(*) as bigint) as raw_rows,
    cast(count(*) filter (where {vendor} is null) as bigint) as null_vendor_rows,
    cast(count(distinct case when {vendor} is not null then struct_pack(v := {vendor}, p := {pickup}) end) as bigint) as keys
  from {service.table} group by 1
) a join (
  select cast(date_trunc('month', {pickup}) as timestamp) as m2, count(*) as distinct_rows
  from (select distinct {cols} from {service.table}) group by 1
) b on a.m = b.m2"""


DUPLICATE_KEY_REPORT_SQL = _duplicate_report(GREEN, "Green") + "\nunion all\n" + _duplicate_report(YELLOW, "Yellow")

REVENUE_RECONCILIATION_SQL = f"""
with raw as (
  select 'Green' as service_type, cast(date_trunc('month', lpep_pickup_datetime) as timestamp) as revenue_month,
    count(*) as raw_rows, cast(sum(cast(total_amount as decimal(38,9))) as decimal(38,9)) as raw_total
  from green_trips group by 1, 2
  union all
  select 'Yellow', cast(date_trunc('month', tpep_pickup_datetime) as timestamp),
    count(*), cast(sum(cast(total_amount as decimal(38,9))) as decimal(38,9))
  from yellow_trips group by 1, 2
),
{_STAGED_TAXI},
st as (select service_type, cast(date_trunc('month', pickup_datetime) as timestamp) as revenue_month,
  count(*) as staged_rows, cast(sum(total_amount) as decimal(38,9)) as staged_total from staged group by 1, 2),
fa as (select service_type, cast(date_trunc('month', pickup_datetime) as timestamp) as revenue_month,
  count(*) as fact_rows, cast(sum(total_amount) as decimal(38,9)) as fact_total from ({TRIP_FACT_SQL}) group by 1, 2),
ma as (select service_type, revenue_month, sum(total_monthly_trips) as mart_trips,
  cast(sum(revenue_monthly_total_amount) as decimal(38,9)) as mart_total from ({MONTHLY_ZONE_REVENUE_SQL}) group by 1, 2)
select raw.service_type, raw.revenue_month, cast(raw_rows as bigint) as raw_rows, raw_total,
  cast(coalesce(staged_rows, 0) as bigint) as staged_rows, staged_total,
  cast(coalesce(fact_rows, 0) as bigint) as fact_rows, fact_total,
  cast(coalesce(mart_trips, 0) as bigint) as mart_trips, mart_total
from raw
left join st using (service_type, revenue_month)
left join fa using (service_type, revenue_month)
left join ma using (service_type, revenue_month)"""

_TOTAL_PARTS = " + ".join(
    f"coalesce(cast({c} as decimal(38,9)), 0)"
    for c in [
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
    ]
)

YELLOW_TRIP_VALIDATION_SQL = f"""
select * from (
  select y.*,
    case
      when not (tpep_pickup_datetime >= timestamp '2019-01-01 00:00:00' and tpep_pickup_datetime < timestamp '2022-01-01 00:00:00') then 'pickup_out_of_span'
      when tpep_dropoff_datetime < tpep_pickup_datetime then 'dropoff_before_pickup'
      when total_amount < 0 then 'negative_total'
      when abs(coalesce(cast(total_amount as decimal(38,9)), 0) - ({_TOTAL_PARTS})) > 0.01 then 'total_mismatch'
      when PULocationID not in (select LocationID from taxi_zones) then 'unknown_pickup_zone'
    end as reason
  from yellow_trips y
) where reason is not null"""

_PREVIEW_ORDER = ", ".join(
    ["tpep_pickup_datetime asc nulls last"]
    + [f"{c} asc nulls last" for c in YELLOW.column_names if c != "tpep_pickup_datetime"]
)

PREVIEW_ROWS_SQL = f"""
select * from yellow_trips order by {_PREVIEW_ORDER} limit 2"""

BUILD_AND_TEST_MODELS_SQL = MONTHLY_ZONE_REVENUE_SQL
