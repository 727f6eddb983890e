"""The running profile against exact figures, and its laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fareline.plans import running_profile as profile
from fareline.plans.restate import month_of
from fareline.services import YELLOW
from fareline.session import run_folder
from fareline.sources import tables


def exact(trips, column: str) -> dict[str, list[float]]:
    """The values of a column by month; missing ones are None."""
    found: dict[str, list] = {}
    for month, value in trips.select(month_of(YELLOW.pickup), F.col(column).cast("double")).collect():
        found.setdefault(month, []).append(None if value is None or math.isnan(value) else value)
    return found


def test_profile_matches_exact_figures_in_any_load_order(spark, odd_dir):
    raw = profile.within_span(tables.read_yellow(spark, odd_dir), YELLOW.pickup).filter(F.year(YELLOW.pickup) == 2019)
    # One column has no value until April.
    trips = raw.withColumn("tolls_amount", F.when(F.month(YELLOW.pickup) > 3, F.col("tolls_amount"))).cache()
    path = run_folder(spark, "profile-test")
    table = f"profile_test_{path.rsplit('-', 1)[1]}"
    wrong = trips.withColumn("fare_amount", F.lit(1e9))
    profile.load_profiles(wrong, YELLOW, table, path, ["2019-05"])  # loaded again below
    later = [f"2019-{m:02d}" for m in range(4, 13)]
    profile.load_profiles(trips, YELLOW, table, path, later)
    stored = profile.load_profiles(trips, YELLOW, table, path, ["2019-01", "2019-02", "2019-03"])
    rows = {(f"{r.pickup_month:%Y-%m}", r.column_name): r for r in profile.running_profile(stored).collect()}
    assert len(rows) == 12 * 15
    for column in ("passenger_count", "trip_distance", "tolls_amount", "fare_amount", "PULocationID"):
        seen: list = []
        for month, values in sorted(exact(trips, column).items()):
            seen += values
            known, row = [v for v in seen if v is not None], rows[month, column]
            assert (row.rows, row.missing) == (len(seen), len(seen) - len(known))
            if not known:
                assert (row.min_value, row.max_value, row.median_value, row.distinct_values) == (None, None, None, 0)
                continue
            assert (row.min_value, row.max_value) == (min(known), max(known))
            assert sum(v < row.median_value for v in known) <= 0.51 * len(known)
            assert sum(v > row.median_value for v in known) <= 0.51 * len(known)
            assert abs(row.distinct_values - len(set(known))) <= 0.05 * len(set(known))
