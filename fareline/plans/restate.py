"""Restating trip months that are delivered again.

A delivery replaces its months in the lake. Staging keeps one trip per vendor and
pickup time, and revenue is grouped by month, so a month of the trip fact depends
only on the same month of both services' lakes, and a month of the mart only on
that month of the fact. Every stored month of fact and mart carries the versions
it was made from. ``refresh`` remakes the months whose lake has changed since,
and a call that was stopped is finished by the next one.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.partition_swap import (
    VERSION,
    ensure_partitioned_table,
    partition_keys,
    partition_versions,
    point_partitions,
    replace_partitions,
    write_versions,
)
from fareline.plans import models
from fareline.services import GREEN, SERVICES, TAXI_SERVICES, YELLOW, Service
from fareline.session import saved

log = logging.getLogger(__name__)

MONTH = "pickup_month"
NO_MONTH = "none"  # the month of trips without a pickup time


@dataclass(frozen=True)
class TripTables:
    """The tables of one warehouse: catalog names begin with ``prefix``, their folders lie under ``root``."""

    prefix: str
    root: str

    def lake(self, service: Service) -> str:
        return f"{self.prefix}_{service.table}"

    @property
    def fact(self) -> str:
        return f"{self.prefix}_fact_trips"

    @property
    def mart(self) -> str:
        return f"{self.prefix}_monthly_zone_revenue"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def month_of(pickup: str):
    """The calendar month of a pickup time, such as ``2020-04``."""
    return F.coalesce(F.date_format(pickup, "yyyy-MM"), F.lit(NO_MONTH))


def deliver(
    tables: TripTables,
    deliveries: Mapping[str, DataFrame],
    zones: DataFrame,
    months: Iterable[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Replace the delivered months in lake, fact and mart; returns the mart.

    ``deliveries`` has the raw trips of ``green``, ``yellow`` or both.
    ``months`` lists the delivered months, like ``2020-04``: one without rows ends
    up empty. Rows of other months are left out. Without it, the months are those
    that have rows. ``name`` names the delivery, so that a stopped call can go on
    where it ended; another content needs another name. A service that is not
    delivered keeps its lake.
    """
    spark = zones.sparkSession
    listed = None if months is None else sorted(set(months))

    def replace(label: str) -> None:
        service, rows = SERVICES[label], deliveries[label]
        rows = rows.select(*service.column_names, month_of(service.pickup).alias(MONTH))
        if listed is not None:
            rows = rows.filter(F.col(MONTH).isin(listed))
        lake = tables.lake(service)
        keys = None if listed is None else [(m,) for m in listed]
        replace_partitions(rows, lake, tables.path(lake), [MONTH], keys, name)

    with ThreadPoolExecutor() as pool:  # the lakes do not depend on each other
        list(pool.map(replace, deliveries))
    refresh(spark, tables, zones, listed)
    return revenue_mart(spark, tables)


def refresh(spark: SparkSession, tables: TripTables, zones: DataFrame, months: Iterable[str] | None = None) -> list[str]:
    """Remake the months of fact and mart whose lake has changed, among ``months`` or all; returns those of the fact."""
    lakes = [tables.lake(service) for service in TAXI_SERVICES]
    for service, lake in zip(TAXI_SERVICES, lakes, strict=True):
        empty = spark.createDataFrame([], service.schema.add(MONTH, "string"))
        ensure_partitioned_table(spark, lake, tables.path(lake), empty, [MONTH])
    if months is None:
        months = {key[0] for lake in lakes for key in partition_keys(spark, lake)}
    keys = [(month,) for month in months]
    sources = [partition_versions(spark, lake, [MONTH], keys) for lake in lakes]
    wanted = {key: _derived(*(found.get(key, "") for found in sources)) for key in keys}

    stale = _outdated(spark, tables.fact, wanted)
    if stale:
        staged = [staged_months(spark.table(tables.lake(service)), service, stale) for service in (GREEN, YELLOW)]
        fact = models.trip_fact(*staged, models.zone_dimension(zones))
        _remake(fact.withColumn(MONTH, month_of("pickup_datetime")), tables, tables.fact, stale, dealt=True)
    outdated = _outdated(spark, tables.mart, wanted)
    if outdated:
        mart = models.monthly_zone_revenue(spark.table(tables.fact).filter(_among(outdated)))
        _remake(mart.withColumn(MONTH, month_of("revenue_month")), tables, tables.mart, outdated)
    return sorted(key[0] for key in stale)


def staged_months(lake: DataFrame, service: Service, months: Collection[tuple]) -> DataFrame:
    """The staged trips of some months, dealt to tasks by month.

    They are dealt as raw trips and staged afterwards, which makes them several times as
    large. A month is cut into pieces, so that its rows are spread over several tasks.
    """
    tasks = int(lake.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = F.pmod(F.xxhash64(service.pickup, "VendorID"), F.lit(max(8, tasks // len(months))))
    kept = models.kept_trips(lake.filter(_among(months)), service)
    return models.stage_taxi_rows(kept.repartition(tasks, F.col(MONTH), piece), service)


def revenue_mart(spark: SparkSession, tables: TripTables) -> DataFrame:
    """The mart's rows, without the column it is stored by."""
    return spark.table(tables.mart).drop(MONTH)


def _derived(*versions: str) -> str:
    """The version of a month that is made from these versions of others."""
    return hashlib.sha256("/".join(versions).encode()).hexdigest()[:12]


def _outdated(spark: SparkSession, table: str, wanted: Mapping[tuple, str]) -> dict[tuple, str]:
    """The months that the table lacks or has from other sources, with the versions they should have."""
    stored = partition_versions(spark, table, [MONTH], wanted) if spark.catalog.tableExists(table) else {}
    return {key: version for key, version in wanted.items() if stored.get(key) != version}


def _among(months: Iterable[tuple]):
    return F.col(MONTH).isin([key[0] for key in months])


def _remake(rows: DataFrame, tables: TripTables, table: str, versions: Mapping[tuple, str], dealt: bool = False) -> None:
    """Write the months anew, all in one job, and make them the current ones; ``dealt`` as in ``write_versions``."""
    spark, path = rows.sparkSession, tables.path(table)
    ensure_partitioned_table(spark, table, path, rows, [MONTH])
    names = F.create_map(*[F.lit(text) for key, version in versions.items() for text in (key[0], version)])
    write_versions(rows.withColumn(VERSION, names[F.col(MONTH)]), path, [MONTH], dealt)
    point_partitions(spark, table, path, [MONTH], versions)


def delivery_changes(stored: DataFrame, delivered: DataFrame, service: Service) -> DataFrame:
    """The rows that two deliveries hold in different numbers, with ``copies_before`` and ``copies_after``.

    For a look at a corrected delivery before it replaces anything. Rows are compared
    over all columns of the service: null equals null, NaN equals NaN and 0.0 equals
    -0.0. Copies are counted before the shuffle. Withdrawn and added rows are logged
    by month of pickup.
    """
    sides = [
        rows.select(*service.column_names, F.lit(before).alias("before"), F.lit(1 - before).alias("after"))
        for rows, before in ((stored, 1), (delivered, 0))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy(*service.column_names)
    counts = counts.agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
    changes = saved(counts.filter("copies_before <> copies_after"), "delivery-changes")
    for row in changes_by_month(changes, service).collect():
        log.info("%s %s: %d rows withdrawn, %d added", service.name, row[MONTH], row.withdrawn, row.added)
    return changes


def changes_by_month(changes: DataFrame, service: Service) -> DataFrame:
    """``withdrawn`` and ``added`` rows for each month of pickup, from what ``delivery_changes`` gives."""
    more = F.col("copies_after") - F.col("copies_before")
    return changes.groupBy(month_of(service.pickup).alias(MONTH)).agg(
        F.sum(F.greatest(-more, F.lit(0))).alias("withdrawn"), F.sum(F.greatest(more, F.lit(0))).alias("added")
    )
