"""Months delivered again: only they change, and a stopped delivery is finished by the next call."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.operators import partition_swap
from fareline.operators.partition_swap import partition_keys, partition_versions, replace_partitions
from fareline.plans import merge, models, restate
from fareline.services import GREEN, YELLOW
from fareline.session import run_folder
from fareline.sources import tables

MONTHS = ["2020-03", "2020-04"]


def new_tables(spark) -> restate.TripTables:
    root = run_folder(spark, "restate-test")
    return restate.TripTables(f"restate_{root.rsplit('-', 1)[1]}", root)


def corrections(raw):
    """The made-up corrected months: March without refunds, April without trips."""
    return {
        s.name: raw[s.name].filter((restate.month_of(s.pickup) == "2020-03") & (F.col("total_amount") >= 0))
        for s in (GREEN, YELLOW)
    }


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    # Some pickups lie in no month at all.
    trips = {s.name: tables.read_trips(spark, odd_dir, s) for s in (GREEN, YELLOW)}
    lost = trips["yellow"].limit(5).withColumn(YELLOW.pickup, F.lit(None).cast("timestamp_ntz"))
    return trips | {"yellow": trips["yellow"].unionByName(lost)}


@pytest.fixture(scope="module")
def wanted(spark, odd_dir, raw):
    fixed = corrections(raw)
    kept = [
        raw[s.name].filter(~restate.month_of(s.pickup).isin(MONTHS)).unionByName(fixed[s.name]) for s in (GREEN, YELLOW)
    ]
    dim = models.zone_dimension(tables.read_zones(spark, odd_dir))
    return rows(models.monthly_zone_revenue(models.trip_fact(models.stage_green(kept[0]), models.stage_yellow(kept[1]), dim)))


def rows(mart) -> list:
    return sorted(map(str, mart.collect()))


def versions(spark, table) -> dict:
    return partition_versions(spark, table, [restate.MONTH], partition_keys(spark, table))


def test_only_delivered_months_are_restated(spark, odd_dir, raw, wanted):
    stored, zones = new_tables(spark), tables.read_zones(spark, odd_dir)
    restate.deliver(stored, raw, zones)
    before = {t: versions(spark, t) for t in (stored.fact, stored.mart)}
    assert (restate.NO_MONTH,) in before[stored.fact]
    for _ in range(2):  # the second time changes nothing
        assert rows(restate.deliver(stored, corrections(raw), zones, MONTHS, "fixed")) == wanted
    for table, old in before.items():
        new = versions(spark, table)
        assert {key[0] for key in new if new[key] != old.get(key)} == set(MONTHS)
    assert restate.refresh(spark, stored, zones) == []


def test_a_stopped_delivery_is_finished_by_the_next(spark, odd_dir, raw, wanted, monkeypatch):
    stored, zones = new_tables(spark), tables.read_zones(spark, odd_dir)
    old = rows(restate.deliver(stored, raw, zones))
    point, write = partition_swap.point_partitions, partition_swap.write_versions

    def stop_after_one(spark, table, path, by, new):
        point(spark, table, path, by, dict(list(new.items())[:1]))
        raise InterruptedError

    for place in (partition_swap, restate):  # stopped while the lake changes, then while the fact does
        with monkeypatch.context() as patched:
            patched.setattr(place, "point_partitions", stop_after_one)
            with pytest.raises(InterruptedError):
                restate.deliver(stored, corrections(raw), zones, MONTHS, "fixed")
        assert rows(restate.revenue_mart(spark, stored)) == old
    written = []
    monkeypatch.setattr(partition_swap, "write_versions", lambda *a: written.append(a) or write(*a))
    assert rows(restate.deliver(stored, corrections(raw), zones, MONTHS, "fixed")) == wanted
    assert written == []  # the lake was complete already


def test_replaced_partitions_may_be_read_from_the_table(spark):
    path, table = run_folder(spark, "swap"), f"swap_{run_folder(spark, '').rsplit('-', 1)[1]}"
    first = spark.createDataFrame([(1, 2020, 1), (2, 2020, 2), (3, 2020, 3)], "n int, year int, month int")
    replace_partitions(first, table, path, ["year", "month"])
    more = spark.table(table).filter("month < 3").withColumn("n", F.col("n") * 10)
    found = replace_partitions(more.filter("month = 1"), table, path, ["year", "month"], [(2020, 1), (2020, 2)])
    assert sorted(map(tuple, found.collect())) == [(3, 2020, 3), (10, 2020, 1)]


def test_merged_loads_keep_trips_without_a_pickup_time(spark, odd_dir, raw):
    zones = tables.read_zones(spark, odd_dir)
    load = (raw["green"], raw["yellow"])
    merged = merge.merge_loads([load, load], zones)
    dim = models.zone_dimension(zones)
    once = models.trip_fact(models.stage_green(load[0]), models.stage_yellow(load[1]), dim)
    assert merged.filter("pickup_datetime is null").count() == once.filter("pickup_datetime is null").count() > 0
    assert rows(merged) == rows(once)


def test_delivery_changes_count_rows_as_often_as_they_occur(spark, raw):
    trips = raw["yellow"]
    assert restate.delivery_changes(trips, trips.repartition(3), YELLOW).count() == 0
    one = trips.filter(restate.month_of(YELLOW.pickup) == "2020-03").limit(1).withColumn("total_amount", F.lit(-0.0))
    nan = one.withColumn("total_amount", F.lit(float("nan")))
    stored, again = one.union(one).union(nan), one.withColumn("total_amount", F.lit(0.0)).union(nan).union(nan).union(nan)
    changes = restate.delivery_changes(stored, again, YELLOW)
    assert sorted((r.copies_before, r.copies_after) for r in changes.collect()) == [(1, 3), (2, 1)]
    assert [tuple(r) for r in restate.changes_by_month(changes, YELLOW).collect()] == [("2020-03", 1, 2)]


def test_trips_are_dealt_to_tasks_before_they_are_staged(spark, raw):
    lake = raw["yellow"].withColumn(restate.MONTH, restate.month_of(YELLOW.pickup))
    staged = restate.staged_months(lake, YELLOW, [(month,) for month in MONTHS])
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert plan.index("md5(") < plan.index("Exchange")  # the last step comes first
    assert "md5(" not in plan[plan.index("Exchange") :]
