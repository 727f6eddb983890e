"""Parsing the lines of monthly CSV batch files into typed trip rows.

The lines arrive as a table (source_file, line_no, line). Line 1 of a file is
its header, which says which column each field belongs to; a column that it does
not name is missing. Fields are separated by commas and never quoted; an empty field is
missing; a trailing carriage return is ignored. A stored copy of a line (same file
and number) counts once, while equal text under two line numbers is two rows.

A data line is bad, with the first failing reason, when:

* ``field_count``: its number of fields differs from its file header's;
* ``timestamp``: a non-empty timestamp field is not a valid 'YYYY-MM-DD HH:MM:SS';
* ``number``: a non-empty numeric field the profile does not coerce is, trimmed, no number.

Everything is a column expression over ``split(line, ',')``; the only shuffles
are the removal of stored copies and the small join with the header lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.codes import coerce_int_codes, is_number_text, is_valid_timestamp_text, parse_timestamp
from fareline.services import SERVICES, Service
from fareline.session import saved

# File names: {service}_tripdata_{YYYY}-{MM}_b{NNN}.csv.gz
FILE_NAME_PATTERN = r"^([A-Za-z]+)_tripdata_(\d{4})-(\d{2})_"


def file_service(col: str = "source_file") -> Column:
    return F.regexp_extract(F.col(col), r"^(.*?)_tripdata", 1)


def file_year(col: str = "source_file") -> Column:
    return F.regexp_extract(F.col(col), FILE_NAME_PATTERN, 2).cast("int")


def file_month(col: str = "source_file") -> Column:
    return F.regexp_extract(F.col(col), FILE_NAME_PATTERN, 3).cast("int")


def files_of(lines: DataFrame, service: Service, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """Lines of the service's files, optionally only of the listed (year, month) files.

    The name filter is a string prefix test on source_file, pushed into the scan.
    """
    prefix = f"{service.name}_tripdata_"
    out = lines.filter(_is_of(service))
    if months:
        names = [f"{prefix}{y:04d}-{m:02d}_" for y, m in sorted(set(months))]
        cond = None
        for n in names:
            c = F.col("source_file").startswith(n)
            cond = c if cond is None else cond | c
        out = out.filter(cond)
    return out


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the gzip CSV files in ``folder``: source_file (the file's name), line_no from 1, line.

    One task reads a gzip file from start to end, so row ids count up along its lines.
    """
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv.gz").text(folder)
    rows = saved(
        text.select(
            F.col("_metadata.file_name").alias("source_file"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        ),
        "file-lines",
    )
    first = rows.groupBy("source_file").agg(F.min("_row").alias("_first"))
    line_no = (F.col("_row") - F.col("_first") + 1).alias("line_no")
    return rows.join(first, "source_file").select("source_file", line_no, "line")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each line once; stored copies are equal in every column, so this is a hash aggregate without a sort."""
    return lines.select("source_file", "line_no", "line").distinct()


def _clean(col: str = "line") -> Column:
    return F.regexp_replace(F.col(col), "\r$", "")


def _columns_of(header: Column, service: Service) -> Column:
    """For each column of the service, the place of its name in a header from 1, or null; case and spaces do not count."""
    names = F.transform(F.split(F.lower(header), ",", -1), F.trim)
    places = [F.nullif(F.array_position(names, F.lit(name.lower())).cast("int"), F.lit(0)) for name in service.column_names]
    return F.array(*places)


def with_fields(lines: DataFrame, services: Sequence[Service], save_headers: bool = True) -> DataFrame:
    """Data lines with their fields and what their file's header says: its field count and each column's place.

    The headers, one row per file, are saved first: the join then knows their
    size and need not read the text again. ``save_headers=False`` leaves that
    out, for micro-batches.
    """
    places = F.coalesce(*[F.when(_is_of(s), _columns_of(_clean(), s)) for s in services])
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("source_file").alias("_hf"), F.size(F.split(_clean(), ",", -1)).alias("_header_fields"), places.alias("_places")
    )
    if save_headers:
        headers = saved(headers, "headers")
    data = lines.filter(F.col("line_no") > 1).withColumn("_fields", F.split(_clean(), ",", -1))
    return data.join(headers, F.col("source_file") == F.col("_hf"), "left").drop("_hf")


def _is_of(service: Service) -> Column:
    return F.col("source_file").startswith(f"{service.name}_tripdata_")


def _field(i: int) -> Column:
    """The field of the service's i-th column, null when empty or not in the header."""
    f = F.try_element_at(F.col("_fields"), F.col("_places")[i])
    return F.when(f != "", f)


def _is_numeric(t: str) -> bool:
    return t in ("double", "bigint")


def _service_exprs(service: Service) -> tuple:
    """(reason, typed columns) of a service's ingest profile over ``_fields``."""
    ts_bad = None
    num_bad = None
    typed = []
    for i, (name, t) in enumerate(service.columns):
        raw = _field(i)
        if t == "timestamp_ntz":
            bad = raw.isNotNull() & ~is_valid_timestamp_text(raw)
            ts_bad = bad if ts_bad is None else ts_bad | bad
            typed.append(parse_timestamp(raw).alias(name))
        elif name in service.coerced_codes:
            typed.append(coerce_int_codes(raw).alias(name))
        elif _is_numeric(t):
            bad = raw.isNotNull() & ~is_number_text(raw)
            num_bad = bad if num_bad is None else num_bad | bad
            value = F.when(is_number_text(raw), F.trim(raw).try_cast("double"))
            typed.append((value.try_cast("bigint") if t == "bigint" else value).alias(name))
        else:
            typed.append(raw.alias(name))
    count_bad = F.col("_header_fields").isNull() | (F.size("_fields") != F.col("_header_fields"))
    reason = (
        F.when(count_bad, "field_count")
        .when(F.coalesce(ts_bad, F.lit(False)), "timestamp")
        .when(F.coalesce(num_bad, F.lit(False)), "number")
    )
    return reason, typed


def parse_fields(lines_with_fields: DataFrame, service: Service) -> DataFrame:
    """Typed columns of the service, year and month from the file name, and ``reason`` (null when good)."""
    reason, typed = _service_exprs(service)
    return lines_with_fields.select(
        "source_file",
        "line_no",
        "line",
        reason.alias("reason"),
        *typed,
        file_year().alias("year"),
        file_month().alias("month"),
    )


def parse_service_lines(lines: DataFrame, service: Service, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """All data lines of the service's (listed) files, typed, with ``reason``. ``lines`` has each line once."""
    return parse_fields(with_fields(files_of(lines, service, months), [service]), service)


def good_rows(parsed: DataFrame, service: Service) -> DataFrame:
    """The typed rows of good lines: the service's columns, then year and month."""
    return parsed.filter(F.col("reason").isNull()).select(*service.column_names, "year", "month")


def bad_lines(parsed: DataFrame, *more: str) -> DataFrame:
    """Quarantine rows: source_file, line_no, reason, line and the columns named in ``more``."""
    return parsed.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line", *more)


def parse_all_services(lines: DataFrame, unknown: bool = False) -> DataFrame:
    """Every data line of every service, judged by its own service's rules, in one pass. ``lines`` has each line once.

    Columns: source_file, line_no, line, reason, service, year, month and
    pickup (the second column, parsed). Files of no known service are left out,
    or with ``unknown`` kept with a null service.
    """
    judged = []
    for svc in SERVICES.values():
        reason, _ = _service_exprs(svc)
        found = F.struct(reason.alias("reason"), F.lit(svc.name).alias("service"), parse_timestamp(_field(1)).alias("pickup"))
        judged.append(F.when(_is_of(svc), found))
    known = reduce(or_, map(_is_of, SERVICES.values()))
    rows = with_fields(lines if unknown else lines.filter(known), list(SERVICES.values()))
    rows = rows.select("source_file", "line_no", "line", F.coalesce(*judged).alias("found"))
    return rows.select(
        "source_file",
        "line_no",
        "line",
        "found.reason",
        "found.service",
        file_year().alias("year"),
        file_month().alias("month"),
        "found.pickup",
    )
