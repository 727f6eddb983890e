"""From headed gzip CSV files of taxi trips to the monthly revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.sinks import materialize_table, publish_view
from fareline.plans import models
from fareline.plans.ingest import land_months, months_named, read_lake
from fareline.services import TAXI_SERVICES
from fareline.sources import csv_lines


def csv_files_to_mart(spark: SparkSession, files_dir: str, zones: DataFrame, root: str) -> DataFrame:
    """Land the green and yellow files of ``files_dir`` and rebuild fact and mart from the whole lake.

    Files are named ``{service}_tripdata_{YYYY}-{MM}_b{NNN}.csv.gz``. Their months
    replace those months in the lake under ``root``, bad lines go to its quarantine,
    and months that no file names stay. Running it again on the same files changes nothing.
    """
    lines = csv_lines.file_lines(spark, files_dir)
    staged = []
    for service in TAXI_SERVICES:
        lake = f"{root}/lake"
        landed, _ = land_months(lines, service, months_named(lines, service), lake)
        rows = read_lake(spark, lake, service, landed.schema).select(*service.column_names)
        staged.append(publish_view(models.stage_taxi(rows, service), f"stg_{service.name}_trips_landed"))
    fact = models.trip_fact(*staged, models.zone_dimension(zones))
    fact = materialize_table(fact, "fact_trips_landed", f"{root}/fact_trips")
    return materialize_table(models.monthly_zone_revenue(fact), "dm_monthly_zone_revenue_landed", f"{root}/dm_monthly_zone_revenue")
