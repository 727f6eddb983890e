"""The whole model build in dependency order, gated by the graded data tests.

Order: load the zone lookup as a table, publish the three staging views, test
staging, build the zone dimension, trip fact and FHV-matched fact tables, then
the revenue mart and its test. A failed 'error' test stops every model built
from the tested one; 'warn' tests only report. Test results are written to a
table next to the models, one row per test with its failures and status.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.sinks import materialize_table, publish_view
from fareline.plans import models
from fareline.plans.quality import DECLARED_TESTS, MODEL_DEPENDANTS, run_tests
from fareline.services import GREEN, YELLOW
from fareline.session import run_folder
from fareline.sources import tables


log = logging.getLogger(__name__)


class ModelTestFailed(RuntimeError):
    """An 'error' data test failed; the dependants of its model were not built."""


def _blocked(results: list, blocked: set[str]) -> set[str]:
    for row in results:
        if row["status"] == "error":
            blocked |= set(MODEL_DEPENDANTS.get(row["model"], []))
    return blocked


def _together(*steps):
    """Run independent steps' Spark jobs concurrently; results in order, first error raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _kept(df: DataFrame, root: str, name: str) -> DataFrame:
    path = f"{root}/_staging/{name}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_models(spark: SparkSession, tables_dir: str, root: str | None = None) -> tuple[DataFrame | None, DataFrame]:
    """Build and test every model; returns (mart table or None if blocked, test report table)."""
    root = root or run_folder(spark, "model_build")
    lookup = materialize_table(tables.read_zones(spark, tables_dir), "taxi_zone_lookup", f"{root}/taxi_zone_lookup")

    # Trips are deduplicated once and kept in the shared folder, in their raw form,
    # which is the smallest: the staging tests, both facts and the mart then read
    # them instead of repeating three window shuffles, and executor loss cannot
    # reach past it. The staging views type and key them as they are read.
    # The three staging models do not depend on each other, so their jobs are
    # submitted together and share the cluster.
    kept_green, kept_yellow, fhv = _together(
        lambda: _kept(models.kept_trips(tables.read_green(spark, tables_dir), GREEN), root, "stg_green"),
        lambda: _kept(models.kept_trips(tables.read_yellow(spark, tables_dir), YELLOW), root, "stg_yellow"),
        lambda: _kept(models.stage_fhv(tables.read_fhv(spark, tables_dir)), root, "stg_fhv"),
    )
    green = publish_view(models.stage_taxi_rows(kept_green, GREEN), "stg_green_trips")
    yellow = publish_view(models.stage_taxi_rows(kept_yellow, YELLOW), "stg_yellow_trips")
    fhv = publish_view(fhv, "stg_fhv_trips")
    staged = {"stage_green_trips": green, "stage_yellow_trips": yellow, "stage_fhv_trips": fhv}

    staging_tests = [t for t in DECLARED_TESTS if t.model in staged]
    staging_report = run_tests(staging_tests, staged, lookup)
    results = [r.asDict() for r in staging_report.collect()]
    blocked = _blocked(results, set())

    dim = materialize_table(models.zone_dimension(lookup), "dim_zones", f"{root}/dim_zones")

    def fact_and_mart():
        if "trip_fact" in blocked:
            return None
        fact = materialize_table(models.trip_fact(green, yellow, dim), "fact_trips", f"{root}/fact_trips")
        if "monthly_zone_revenue" in blocked:
            return None
        return materialize_table(models.monthly_zone_revenue(fact), "dm_monthly_zone_revenue", f"{root}/dm_monthly_zone_revenue")

    def matched_fact():
        if "fhv_matched_trip_fact" not in blocked:
            materialize_table(models.fhv_matched_trip_fact(kept_green, kept_yellow, fhv), "fact_fhv_trips", f"{root}/fact_fhv_trips")

    mart, _ = _together(fact_and_mart, matched_fact)

    mart_tests = [t for t in DECLARED_TESTS if t.model == "monthly_zone_revenue"]
    if mart is not None:
        results += [r.asDict() for r in run_tests(mart_tests, {"monthly_zone_revenue": mart}, lookup).collect()]
    else:
        results += [
            {
                "model": t.model,
                "column_name": t.column,
                "check_name": t.check,
                "severity": t.severity,
                "failures": None,
                "status": "skipped",
            }
            for t in mart_tests
        ]
    report_df = spark.createDataFrame(
        results, "model string, column_name string, check_name string, severity string, failures bigint, status string"
    )
    report = materialize_table(report_df, "model_test_results", f"{root}/model_test_results")
    for row in results:
        log.info("test %s.%s %s (%s): %s failures, %s", row["model"], row["column_name"], row["check_name"], row["severity"], row["failures"], row["status"])
    return mart, report


def build_and_test_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole build and return the revenue mart rows.

    Raises ModelTestFailed when an 'error' test stopped the mart.
    """
    mart, report = build_models(spark, tables_dir)
    if mart is None:
        failed = report.filter(F.col("status") == "error").collect()
        raise ModelTestFailed(f"error tests failed: {[(r.model, r.column_name, r.check_name) for r in failed]}")
    return mart
