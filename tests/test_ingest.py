"""CSV parsing, quarantine and the ingest jobs against their reference SQL, plus rerun laws."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from fareline.functions.codes import coerce_int_codes
from fareline.plans import ingest, ingest_sql
from fareline.services import FHV, GREEN, PROFILES, YELLOW
from fareline.session import run_folder
from fareline.sources import csv_lines
from tests.rowcompare import assert_same

CASES = [
    (ingest.csv_bad_line_quarantine, ingest_sql.CSV_BAD_LINE_QUARANTINE_SQL),
    (ingest.batch_profile, ingest_sql.BATCH_PROFILE_SQL),
    (ingest.late_arriving_rows, ingest_sql.LATE_ARRIVING_ROWS_SQL),
    (ingest.ingest_yellow_month, ingest_sql.INGEST_YELLOW_MONTH_SQL),
    (ingest.ingest_green_month, ingest_sql.INGEST_GREEN_MONTH_SQL),
    (ingest.ingest_fhv_month, ingest_sql.INGEST_FHV_MONTH_SQL),
    (ingest.backfill_months, ingest_sql.BACKFILL_MONTHS_SQL),
    (ingest.full_load, ingest_sql.FULL_LOAD_SQL),
    (ingest.lake_to_warehouse, ingest_sql.LAKE_TO_WAREHOUSE_SQL),
    (ingest.transcode_parquet_to_csv, ingest_sql.TRANSCODE_PARQUET_TO_CSV_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_against_sql_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def test_coerce_int_codes(spark):
    df = spark.createDataFrame([("1.0",), ("1.9",), ("-1.9",), ("x",), (None,), (" 2",)], "v string")
    assert [r[0] for r in df.select(coerce_int_codes("v")).collect()] == [1, 1, -1, 0, 0, 2]


def test_line_reasons(spark):
    header = ",".join(YELLOW.column_names)
    good = "1,2020-02-01 10:00:00,2020-02-01 10:10:00,1,1.5,1,N,10,20,1,5,0,0.5,1,0,0.3,6.8,2.5"
    # Made-up lines for the test: a good one, one with a carriage return, a short one,
    # a bad timestamp, a bad number and a coerced code.
    rows = [
        ("yellow_tripdata_2020-02_b000.csv.gz", 1, header),
        ("yellow_tripdata_2020-02_b000.csv.gz", 2, good),
        ("yellow_tripdata_2020-02_b000.csv.gz", 3, good + "\r"),
        ("yellow_tripdata_2020-02_b000.csv.gz", 4, "1,2020-02-01 10:00:00"),
        ("yellow_tripdata_2020-02_b000.csv.gz", 5, good.replace("2020-02-01 10:00:00", "2020-13-45 25:61:00")),
        ("yellow_tripdata_2020-02_b000.csv.gz", 6, good.replace(",10,20,", ",x,20,")),
        ("yellow_tripdata_2020-02_b000.csv.gz", 7, "x" + good[1:]),
        ("yellow_tripdata_2020-02_b000.csv.gz", 7, "x" + good[1:]),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    parsed = {r.line_no: r for r in csv_lines.parse_service_lines(lines, YELLOW).collect()}
    assert [parsed[i].reason for i in range(2, 8)] == [None, None, "field_count", "timestamp", "number", None]
    assert parsed[7].VendorID == 0 and parsed[2].year == 2020 and parsed[2].month == 2


def test_backfill_rerun_replaces(spark, sf_dir):
    lake = run_folder(spark, "lake-test")
    months = ingest.file_months(spark, sf_dir, YELLOW)
    first = ingest.backfill(spark, sf_dir, YELLOW, months, lake).count()
    again = ingest.backfill(spark, sf_dir, YELLOW, months, lake).count()
    assert first == again > 0


def test_month_ingest_rerun_is_stable(spark, sf_dir):
    lake = run_folder(spark, "lake-test")
    y, m = ingest.file_months(spark, sf_dir, GREEN)[0]
    ingest.ingest_month(spark, sf_dir, GREEN, y, m, lake)
    before = spark.read.parquet(f"{lake}/green/outcome=clean").count()
    ingest.ingest_month(spark, sf_dir, GREEN, y, m, lake)
    assert spark.read.parquet(f"{lake}/green/outcome=clean").count() == before > 0


def test_lake_to_warehouse_reload_is_stable(spark, sf_dir):
    lake = ingest.yellow_lake_months(spark, sf_dir, ingest.SPAN_MONTHS)
    path = run_folder(spark, "wh-test")
    t1, counts = ingest.lake_to_warehouse_load(lake, "wh_reload_test", path)
    n1 = t1.count()
    t2, _ = ingest.lake_to_warehouse_load(lake.filter((F.col("year") == 2019) & (F.col("month") == 1)), "wh_reload_test", path)
    assert t2.count() == n1
    assert counts["missing_after"] == 0


def test_rows_for_database_drop_zero_passengers_only(spark, sf_dir):
    raw = ingest.tables.read_yellow(spark, sf_dir)
    kept, before, after = ingest.rows_for_database(raw)
    kept.write.format("noop").mode("overwrite").save()
    zeros = raw.filter(F.col("passenger_count") == 0).count()
    assert before.get["zero"] == zeros and after.get["zero"] == 0
    assert kept.count() == raw.count() - zeros


# Made-up lines for the tests below.
YELLOW_LINE = "1,{year}-{month:02d}-01 10:00:00,{year}-{month:02d}-01 10:10:00,1,1.5,1,N,10,20,1,5,0,0.5,1,0,0.3,6.8,2.5"


def month_lines(spark, service, months, good=True):
    """A header, one data line (of too few fields unless ``good``) and one bad line for each month's file."""
    rows = []
    for year, month in months:
        name = f"{service.name}_tripdata_{year}-{month:02d}_b000.csv.gz"
        stamp = f"{year}-{month:02d}-01 10:00:00"
        line = YELLOW_LINE.format(year=year, month=month) if service is YELLOW else f"B00001,{stamp},{stamp},1,2,,B00001"
        rows += [(name, 1, ",".join(service.column_names)), (name, 2, line if good else "1"), (name, 3, "short")]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
@pytest.mark.parametrize("service", [YELLOW, FHV], ids=["parquet", "csv"])
def test_reload_changes_exactly_the_listed_months(spark, service, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        lake = run_folder(spark, "lake-test")
        both = [(2020, 2), (2020, 3)]
        ingest.land_months(month_lines(spark, service, both), service, both, lake)
        out, report = ingest.land_months(month_lines(spark, service, both[1:], good=False), service, both[1:], lake)
        assert (out.count(), report.rows, report.quarantined) == (0, 0, 2)
        rows = ingest.read_lake(spark, lake, service, out.schema).select("year", "month").collect()
        assert [tuple(r) for r in rows] == [(2020, 2)]
        kept = ingest.read_quarantine(spark, lake, service).groupBy("month").count().collect()
        assert {r.month: r["count"] for r in kept} == {2: 1, 3: 2}
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_warehouse_month_without_lake_rows_ends_empty(spark, sf_dir):
    lake = ingest.yellow_lake_months(spark, sf_dir, [(2019, 1), (2019, 2)])
    path = run_folder(spark, "wh-test")
    ingest.lake_to_warehouse_load(lake, "wh_gone_test", path)
    table, _ = ingest.lake_to_warehouse_load(lake.filter("month = 1"), "wh_gone_test", path, months=[(2019, 1), (2019, 2)])
    assert [r.month for r in table.select("month").distinct().collect()] == [1]


def test_a_second_run_returns_only_its_own_folder(spark, tmp_path):
    for query in (ingest.lake_to_warehouse, ingest.full_load):
        sizes = []
        for months in ([(2020, 2), (2020, 3)], [(2020, 3)]):
            folder = str(tmp_path / f"{query.__name__}-{len(months)}")
            lines = month_lines(spark, YELLOW, months)
            lines.write.parquet(f"{folder}/trip_csv_lines.parquet")
            good = csv_lines.good_rows(csv_lines.parse_service_lines(lines, YELLOW), YELLOW)
            casts = [F.col(name).cast(kind).alias(name) for name, kind in YELLOW.columns]
            good.select(*casts).write.parquet(f"{folder}/yellow_trips.parquet")
            sizes.append(query(spark, folder).count())
        assert sizes == [2, 1]


def test_fields_belong_to_the_columns_that_the_header_names(spark, tmp_path):
    # Made-up files: the second has its columns reversed and an unknown one, the third lacks the last column.
    names, values = YELLOW.column_names, YELLOW_LINE.format(year=2020, month=2).replace(",1,5,", ",x,5,").split(",")
    files = {
        "yellow_tripdata_2020-02_b000.csv.gz": (names, values),
        "yellow_tripdata_2020-03_b000.csv.gz": ([*names[::-1], "note"], [*values[::-1], "?"]),
        "yellow_tripdata_2020-04_b000.csv.gz": (names[:-1], values[:-1]),
    }
    for name, rows in files.items():
        with gzip.open(tmp_path / name, "wt") as file:
            file.write("".join(",".join(row) + "\n" for row in [*rows, rows[1], ["short"]]))
    lake = run_folder(spark, "files-test")
    for _ in range(2):
        landed = ingest.land_csv_files(spark, str(tmp_path), PROFILES["yellow_four_codes"], lake)
        rows = {r.month: r for r in landed.collect()}
        assert landed.count() == 6 and rows[2][:-2] == rows[3][:-2] and rows[2].payment_type == 0
        assert rows[4][:-3] == rows[2][:-3] and rows[4].congestion_surcharge is None
        assert ingest.read_quarantine(spark, lake, YELLOW).count() == 3
