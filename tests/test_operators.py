"""Edge cases of the single operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from fareline.functions import codes
from fareline.operators import dedupe, filters, joins, sinks
from fareline.operators.partition_swap import replace_partitions
from fareline.plans import ingest, models
from fareline.services import GREEN, PROFILES, YELLOW
from fareline.session import run_folder
from fareline.sources import csv_lines, files


def test_drop_zero_passengers_keeps_missing(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "passenger_count double")
    assert sorted(r[0] for r in filters.drop_zero_passengers(df).collect() if r[0] is not None) == [1.0]
    assert filters.drop_zero_passengers(df).count() == 2


def test_fill_missing_passengers_covers_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2.0,)], "passenger_count double")
    assert [r[0] for r in ingest.fill_missing_passengers(df).collect()] == [0.0, 0.0, 2.0]


def test_cast_integer_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (-2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(codes.cast_integer("v")).collect()] == [2, 3, -3, None]


def test_cast_numeric_is_exact(spark):
    df = spark.createDataFrame([(12.75,), (0.3,)], "v double")
    assert [r[0] for r in df.select(codes.cast_numeric("v")).collect()] == [Decimal("12.750000000"), Decimal("0.300000000")]


def test_payment_descriptions(spark):
    df = spark.createDataFrame([(0,), (5,), (7,), (None,), (1,), (6,)], "p long")
    assert [r[0] for r in df.select(codes.payment_description("p")).collect()] == [
        None,
        "Unknown",
        None,
        None,
        "Credit card",
        "Voided trip",
    ]


def test_month_bucket_boundaries(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "select timestamp_ntz'2019-01-31 23:59:59' as t union all select timestamp_ntz'2019-02-01 00:00:00'"
        )
        got = [r[0] for r in df.select(codes.month_bucket("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)]


def test_surrogate_key_null_marker(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    keys = [r[0] for r in df.select(codes.surrogate_key("x", "y")).collect()]
    assert keys[0] != keys[1]


def test_vendor_as_double_or_integer_gives_same_key(spark):
    df = spark.sql("select 1.0d as v, timestamp_ntz'2019-01-01 00:00:00' as t union all select 1d, timestamp_ntz'2019-01-01 00:00:00'")
    assert {r[0] for r in df.select(codes.trip_key("v", "t")).collect()} == {"3ab8fd1eb555f175255bda3bbaa60d98"}


def test_rename_service_zone(spark):
    df = spark.createDataFrame([("Boro Zone",), ("Yellow Zone",), ("N/A",), ("boro",)], "s string")
    assert [r[0] for r in df.select(codes.rename_service_zone("s")).collect()] == ["Green Zone", "Yellow Zone", "N/A", "boro"]


def test_dedupe_keeps_one_row_per_key_whatever_the_partitioning(spark):
    # Made-up trips for the test: two share a vendor and pickup second.
    rows = [(1.0, "2019-01-01 00:00:00", 10.0), (1.0, "2019-01-01 00:00:00", 5.0), (2.0, "2019-01-01 00:00:00", 7.0)]
    df = spark.createDataFrame(rows, "v double, t string, fare double")
    for parts in (1, 3, 7):
        out = dedupe.dedupe_by_key(df.repartition(parts), ["v", "t"]).collect()
        assert sorted(tuple(r) for r in out) == [(1.0, "2019-01-01 00:00:00", 5.0), (2.0, "2019-01-01 00:00:00", 7.0)]


def test_null_vendor_dropped_or_kept_as_zero_after_coercion(spark):
    df = spark.createDataFrame([(None,), ("1",)], "VendorID string")
    assert filters.require_vendor(df).count() == 1
    coerced = df.select(codes.coerce_int_codes("VendorID").alias("VendorID"))
    assert filters.require_vendor(coerced).count() == 2


def test_known_zones_and_orphans(spark):
    # Made-up zones and trips for the test.
    zones = spark.createDataFrame(
        [(1, "Manhattan", "A"), (264, "Unknown", "NV"), (265, "Unknown", "NA")], "LocationID long, Borough string, Zone string"
    )
    trips = spark.createDataFrame([(1, 1), (264, 1), (1, 265), (999, 1), (None, 1)], "pickup_location_id long, dropoff_location_id long")
    known = filters.known_zones(zones, "Borough")
    joined = joins.join_zones(trips, known)
    assert [(r.pickup_location_id, r.dropoff_location_id) for r in joined.collect()] == [(1, 1)]


def test_fhv_join_fans_out(spark):
    # Made-up pickups and bases for the test.
    taxi = spark.createDataFrame([(7, dt.datetime(2019, 1, 1, 8))], "pickup_location_id long, pickup_datetime timestamp_ntz")
    fhv = spark.createDataFrame(
        [(7, dt.datetime(2019, 1, 1, 8), "B1"), (7, dt.datetime(2019, 1, 1, 8), "B2"), (8, dt.datetime(2019, 1, 1, 8), "B3")],
        "pickup_location_id long, pickup_datetime timestamp_ntz, base string",
    )
    assert joins.join_fhv_pickups(taxi, fhv).count() == 2


def test_shared_zone_names_merge_in_the_mart(spark):
    # Made-up fact rows for the test: two trips in zones sharing one name.
    fact = spark.createDataFrame(
        [("a", "Zone 56", dt.datetime(2019, 3, 2), "Green", Decimal("1.5")), ("b", "Zone 56", dt.datetime(2019, 3, 9), "Green", Decimal("2.5"))],
        "trip_id string, pickup_zone string, pickup_datetime timestamp_ntz, service_type string, total_amount decimal(38,9)",
    )
    for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "congestion_surcharge", "trip_distance"]:
        fact = fact.withColumn(c, F.lit(None).cast("decimal(38,9)"))
    fact = fact.withColumn("passenger_count", F.lit(None).cast("bigint"))
    mart = models.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1
    assert mart[0].total_monthly_trips == 2 and mart[0].revenue_monthly_total_amount == Decimal("4.000000000")
    assert mart[0].revenue_monthly_ehail_fee is None


def test_same_key_in_both_services_gives_two_fact_rows(spark, sf_dir):
    green = models.stage_green(models.tables.read_green(spark, sf_dir)).limit(1)
    yellow = green.drop("trip_type").withColumn("trip_type", F.lit(1).cast("bigint")).select(*green.columns)
    stacked = models.stacked_taxi(green, yellow)
    assert stacked.select("trip_id").distinct().count() == 1 and stacked.count() == 2


def test_csv_round_trip_keeps_everything(spark):
    # Made-up rows for the test, with a trailing space, a null and microseconds.
    rows = [("B02764 ", dt.datetime(2019, 3, 1, 8, 0, 0, 123456), None, 1.0), (None, dt.datetime(2019, 3, 2), 2.5, None)]
    schema = "base string, ts timestamp_ntz, amount double, code double"
    df = spark.createDataFrame(rows, schema)
    path = run_folder(spark, "csv-round-trip")
    sinks.write_csv_gzip(df, path)
    back = sinks.read_csv_gzip(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_scan_csv_and_seed(spark):
    path = run_folder(spark, "seed")
    # Made-up zone rows for the test; 'NA' and 'N/A' must stay text.
    zones = spark.createDataFrame([(264, "Unknown", "NV", "N/A"), (265, "Unknown", "NA", "N/A")], "LocationID long, Borough string, Zone string, service_zone string")
    zones.coalesce(1).write.option("header", True).csv(path)
    seed = files.load_seed(spark, path).collect()
    assert {r.Zone for r in seed} == {"NV", "NA"} and {r.service_zone for r in seed} == {"N/A"}
    inferred = files.scan_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["LocationID"] == "int" and inferred.count() == 2


def test_parquet_gzip_sink_replaces(spark):
    path = run_folder(spark, "parquet-sink")
    df = spark.range(5)
    sinks.write_parquet(df, path)
    sinks.write_parquet(df, path)
    assert files.scan_parquet(spark, path).count() == 5


def test_append_then_replace_partitions(spark):
    root = run_folder(spark, "tables")
    name = f"append_test_{root.rsplit('-', 1)[1]}"
    df = spark.createDataFrame([(1, 2019, 1), (2, 2019, 2)], "v long, year int, month int")
    sinks.append_table(df, name, f"{root}/t", ("year", "month"))
    sinks.append_table(df.filter("month = 1"), name, f"{root}/t", ("year", "month"))
    assert spark.table(name).count() == 3
    replace_partitions(df.filter("month = 1"), name, f"{root}/t", ("year", "month"))
    assert sorted(r.v for r in spark.table(name).collect()) == [1, 2]


def test_four_code_profile_coerces_payment(spark):
    header = ",".join(YELLOW.column_names)
    line = "1,2020-02-01 10:00:00,2020-02-01 10:10:00,1,1.5,1,N,10,20,x,5,0,0.5,1,0,0.3,6.8,2.5"
    lines = spark.createDataFrame(
        [("yellow_tripdata_2020-02_b000.csv.gz", 1, header), ("yellow_tripdata_2020-02_b000.csv.gz", 2, line)],
        "source_file string, line_no long, line string",
    )
    three = csv_lines.parse_service_lines(lines, PROFILES["yellow_three_codes"]).first()
    four = csv_lines.parse_service_lines(lines, PROFILES["yellow_four_codes"]).first()
    assert three.reason == "number" and four.reason is None and four.payment_type == 0


def test_green_profile_rejects_bad_codes(spark):
    header = ",".join(GREEN.column_names)
    fields = ["x" if c == "VendorID" else ("2019-03-01 10:00:00" if "datetime" in c else ("N" if c == "store_and_fwd_flag" else "1")) for c in GREEN.column_names]
    lines = spark.createDataFrame(
        [("green_tripdata_2019-03_b000.csv.gz", 1, header), ("green_tripdata_2019-03_b000.csv.gz", 2, ",".join(fields))],
        "source_file string, line_no long, line string",
    )
    assert csv_lines.parse_service_lines(lines, GREEN).first().reason == "number"


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "v double")
    assert df.filter(codes.is_missing("v", "double")).count() == 2
    assert math.isnan(df.first()[0])


def test_wall_clock_times_ignore_the_session_zone(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",), ("2019-03-10 03:30:00",), ("2019-02-30 00:00:00",), ("x",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):  # 02:30 does not exist there on that day
            spark.conf.set("spark.sql.session.timeZone", name)
            parsed = codes.parse_timestamp("t")
            found.append(df.select(parsed.cast("string"), codes.trip_key(F.lit(1.0), parsed)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert [r[0] for r in found[0]] == ["2019-03-10 02:30:00", "2019-03-10 03:30:00", None, None]
    assert found[0][0][1] != found[0][1][1]


def test_nan_codes_are_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(codes.cast_integer("v")).collect()] == [None, 3, None]
