"""Reference SQL (DuckDB dialect) for CSV line parsing and the ingest jobs."""

from __future__ import annotations

from fareline.services import FHV, GREEN, SERVICES, YELLOW, Service

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"

_LINES = """
lines as (select source_file, line_no, any_value(line) as line from trip_csv_lines group by 1, 2),
headers as (
  select source_file, len(string_split(regexp_replace(line, '\\r$', ''), ',')) as hf from lines where line_no = 1
),
data as (
  select l.source_file, l.line_no, l.line, string_split(regexp_replace(l.line, '\\r$', ''), ',') as f, h.hf
  from lines l left join headers h on l.source_file = h.source_file where l.line_no > 1
)"""


def _parsed_select(service: Service) -> str:
    ts_bad, num_bad, typed = [], [], []
    for i, (name, t) in enumerate(service.columns, start=1):
        raw = f"nullif(f[{i}], '')"
        if t == "timestamp_ntz":
            ts_bad.append(
                f"({raw} is not null and not coalesce(regexp_full_match({raw}, '{_TIMESTAMP}') "
                f"and try_strptime({raw}, '%Y-%m-%d %H:%M:%S') is not null, false))"
            )
            typed.append(f"cast(try_strptime({raw}, '%Y-%m-%d %H:%M:%S') as timestamp) as {name}")
        elif name in service.coerced_codes:
            typed.append(
                f"coalesce(case when regexp_full_match(trim({raw}), '{_NUMBER}') "
                f"then try_cast(trunc(cast(trim({raw}) as double)) as bigint) end, 0) as {name}"
            )
        elif t in ("double", "bigint"):
            num_bad.append(f"({raw} is not null and not regexp_full_match(trim({raw}), '{_NUMBER}'))")
            value = f"case when regexp_full_match(trim({raw}), '{_NUMBER}') then cast(trim({raw}) as double) end"
            typed.append(f"try_cast(trunc({value}) as bigint) as {name}" if t == "bigint" else f"{value} as {name}")
        else:
            typed.append(f"{raw} as {name}")
    reason = "case when hf is null or len(f) != hf then 'field_count'"
    if ts_bad:
        reason += f" when {' or '.join(ts_bad)} then 'timestamp'"
    if num_bad:
        reason += f" when {' or '.join(num_bad)} then 'number'"
    reason += " end"
    return f"""
select source_file, line_no, line, {reason} as reason, {', '.join(typed)},
  cast(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})_', 1) as integer) as year,
  cast(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})_', 2) as integer) as month
from data where starts_with(source_file, '{service.name}_tripdata_')"""


def _all_services() -> str:
    parts = []
    for s in SERVICES.values():
        parts.append(
            f"select source_file, line_no, line, reason, '{s.name}' as service, year, month, {s.pickup} as pickup "
            f"from ({_parsed_select(s)})"
        )
    return "\nunion all\n".join(parts)


CSV_BAD_LINE_QUARANTINE_SQL = f"""
with {_LINES}
select source_file, line_no, reason, line from ({_all_services()}) where reason is not null"""

BATCH_PROFILE_SQL = f"""
with {_LINES},
judged as ({_all_services()}),
files as (select source_file, cast(count(*) filter (where line_no > 1) as bigint) as data_lines from lines group by 1),
j as (select source_file, count(*) filter (where reason is null) as good, count(*) filter (where reason is not null) as bad
      from judged group by 1)
select f.source_file, regexp_extract(f.source_file, '^(.*?)_tripdata', 1) as service,
  cast(regexp_extract(f.source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})_', 1) as integer) as year,
  cast(regexp_extract(f.source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})_', 2) as integer) as month,
  f.data_lines, cast(coalesce(j.good, 0) as bigint) as good_lines, cast(coalesce(j.bad, 0) as bigint) as bad_lines
from files f left join j on f.source_file = j.source_file"""

LATE_ARRIVING_ROWS_SQL = f"""
with {_LINES},
good as (select * from ({_all_services()}) where reason is null)
select source_file, cast(count(*) as bigint) as good_lines,
  cast(count(*) filter (where pickup < make_timestamp(year, month, 1, 0, 0, 0)) as bigint) as before_month,
  cast(count(*) filter (where pickup >= make_timestamp(year, month, 1, 0, 0, 0) + interval 1 month) as bigint) as after_month,
  cast(count(*) filter (where pickup is null) as bigint) as missing_pickup
from good group by 1"""


def good_rows_sql(service: Service, month_filter: str = "") -> str:
    """The clean rows of a service's files under its ingest profile."""
    cols = ", ".join(service.column_names)
    return f"""
with {_LINES}
select {cols}, year, month from ({_parsed_select(service)})
where reason is null {month_filter}"""


def _first_month(service: Service) -> str:
    return (
        "and strftime(make_date(year, month, 1), '%Y-%m') = (select min(regexp_extract(source_file, "
        f"'_tripdata_(\\d{{4}}-\\d{{2}})_', 1)) from trip_csv_lines where starts_with(source_file, '{service.name}_tripdata_'))"
    )


INGEST_YELLOW_MONTH_SQL = good_rows_sql(YELLOW, _first_month(YELLOW))
INGEST_GREEN_MONTH_SQL = good_rows_sql(GREEN, _first_month(GREEN))
INGEST_FHV_MONTH_SQL = good_rows_sql(FHV, _first_month(FHV))
LANDED_GREEN_SQL = good_rows_sql(GREEN)
BACKFILL_MONTHS_SQL = good_rows_sql(YELLOW)
FULL_LOAD_SQL = good_rows_sql(YELLOW)

_YELLOW_FILLED = ", ".join(
    "coalesce(case when isnan(passenger_count) then null else passenger_count end, 0) as passenger_count"
    if c == "passenger_count"
    else c
    for c in YELLOW.column_names
)

LAKE_TO_WAREHOUSE_SQL = f"""
select {_YELLOW_FILLED}, cast(year(tpep_pickup_datetime) as integer) as year, cast(month(tpep_pickup_datetime) as integer) as month
from yellow_trips
where tpep_pickup_datetime >= timestamp '2019-01-01' and tpep_pickup_datetime < timestamp '2022-01-01'"""

TRANSCODE_PARQUET_TO_CSV_SQL = "select * from yellow_trips"
