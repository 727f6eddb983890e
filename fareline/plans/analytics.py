"""Analyses over the trip tables: demand, flows, revenue, shares and rankings.

Every query reads the whole tables, aggregates before it shuffles wherever the
semantics allow, and joins the 265-row zone lookup by broadcast after proving
its size. Windows only run over already aggregated rows (zones, days, months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.codes import MONEY, cast_integer, month_bucket
from fareline.operators.filters import known_zones
from fareline.plans import models
from fareline.plans.inputs import fhv_trips, taxi_trips
from fareline.services import FHV, GREEN, SPAN_END, SPAN_START, YELLOW
from fareline.sources import tables

SERVICE_LABELS = [GREEN.label, YELLOW.label, FHV.label]


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_zones(spark, tables_dir)


def _with_zone(df: DataFrame, zones: DataFrame, zone_col: str, prefix: str, how: str = "left") -> DataFrame:
    z = zones.select(
        F.col("LocationID").alias(f"_{prefix}_id"),
        F.col("Borough").alias(f"{prefix}_borough"),
        F.col("Zone").alias(f"{prefix}_zone_name"),
    )
    return df.join(z, F.col(zone_col) == F.col(f"_{prefix}_id"), how)


def _duration_seconds(start: str, end: str):
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


# ---------------------------------------------------------------- demand


def daily_zone_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per service, pickup date and pickup zone for green, yellow and FHV; null zones group together."""
    taxi = taxi_trips(spark, tables_dir).select("service_type", "pickup", "pu_zone")
    fhv = fhv_trips(spark, tables_dir).select("service_type", "pickup", "pu_zone")
    return (
        taxi.unionByName(fhv)
        .groupBy("service_type", F.to_date("pickup").alias("pickup_date"), F.col("pu_zone").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def _weekday_days(spark: SparkSession) -> DataFrame:
    """Number of calendar days of the span per ISO weekday (1 Monday .. 7 Sunday); seven rows."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(SPAN_START[:10]).cast("date"), F.date_sub(F.lit(SPAN_END[:10]).cast("date"), 1))
        ).alias("d")
    )
    return days.groupBy((F.weekday("d") + 1).alias("weekday")).agg(F.count(F.lit(1)).alias("_days"))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi pickups per borough, ISO weekday and hour, and the mean per calendar day of that weekday."""
    trips = taxi_trips(spark, tables_dir, span=True).select("pickup", "pu_zone")
    joined = _with_zone(trips, _zones(spark, tables_dir), "pu_zone", "pickup")
    counted = joined.groupBy(
        "pickup_borough",
        (F.weekday("pickup") + 1).alias("weekday"),
        F.hour("pickup").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    days = F.broadcast(_weekday_days(spark))
    return counted.join(days, "weekday").select(
        "pickup_borough",
        F.col("weekday").cast("int"),
        F.col("hour").cast("int"),
        "trips",
        (F.col("trips") / F.col("_days")).alias("avg_trips_per_day"),
    )


def zone_pair_monthly_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, exact revenue and mean distance per service, month and (pickup, dropoff) zone pair."""
    trips = taxi_trips(spark, tables_dir)
    return trips.groupBy(
        "service_type",
        month_bucket("pickup").alias("pickup_month"),
        F.col("pu_zone").alias("pickup_location_id"),
        F.col("do_zone").alias("dropoff_location_id"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def borough_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and trips per borough, month and service, with borough-month, month and grand totals."""
    trips = taxi_trips(spark, tables_dir, span=True).select("service_type", "pickup", "pu_zone", "total_amount")
    joined = known_zones(_with_zone(trips, _zones(spark, tables_dir), "pu_zone", "pickup", "inner"), "pickup_borough")
    base = joined.select(
        "pickup_borough",
        month_bucket("pickup").alias("revenue_month"),
        "service_type",
        F.col("total_amount").cast(MONEY).alias("amount"),
    )
    sets = [
        [F.col("pickup_borough"), F.col("revenue_month"), F.col("service_type")],
        [F.col("pickup_borough"), F.col("revenue_month")],
        [F.col("revenue_month")],
        [],
    ]
    grouped = base.groupingSets(sets, "pickup_borough", "revenue_month", "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("amount").cast(MONEY).alias("revenue"),
        F.grouping("pickup_borough").alias("_gb"),
        F.grouping("revenue_month").alias("_gm"),
        F.grouping("service_type").alias("_gs"),
    )
    level = (
        F.when(F.col("_gs") == 0, 0).when(F.col("_gb") == 0, 1).when(F.col("_gm") == 0, 2).otherwise(3).cast("int")
    )
    return grouped.select(level.alias("level"), "pickup_borough", "revenue_month", "service_type", "trips", "revenue")


def service_market_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips of green, yellow and FHV and each service's share of the month."""
    taxi = taxi_trips(spark, tables_dir, span=True).select("service_type", "pickup")
    fhv = fhv_trips(spark, tables_dir, span=True).select("service_type", "pickup")
    counted = (
        taxi.unionByName(fhv)
        .groupBy(month_bucket("pickup").alias("pickup_month"))
        .pivot("service_type", SERVICE_LABELS)
        .agg(F.count(F.lit(1)))
        .fillna(0, SERVICE_LABELS)
    )
    total = F.col("Green") + F.col("Yellow") + F.col("FHV")
    return counted.select(
        "pickup_month",
        F.col("Green").cast("bigint").alias("green_trips"),
        F.col("Yellow").cast("bigint").alias("yellow_trips"),
        F.col("FHV").cast("bigint").alias("fhv_trips"),
        (F.col("Green") / total).alias("green_share"),
        (F.col("Yellow") / total).alias("yellow_share"),
        (F.col("FHV") / total).alias("fhv_share"),
    )


def tip_rate_by_payment_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fare and tip totals and the tip rate per service, month and payment type."""
    trips = taxi_trips(spark, tables_dir, span=True)
    out = trips.groupBy(
        "service_type",
        month_bucket("pickup").alias("pickup_month"),
        cast_integer("payment_type").alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("fare_amount").cast(MONEY)).cast(MONEY).alias("fare_total"),
        F.sum(F.col("tip_amount").cast(MONEY)).cast(MONEY).alias("tip_total"),
    )
    rate = F.when(F.col("fare_total") != 0, F.col("tip_total").cast("double") / F.col("fare_total").cast("double"))
    return out.withColumn("tip_rate", rate)


def trip_duration_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of yellow trip durations per pickup zone and month.

    ``percentile_approx`` keeps a mergeable sketch per group, so a zone-month of
    any size costs bounded memory; accuracy 10,000 keeps the rank error near 0.01%.
    """
    trips = taxi_trips(spark, tables_dir, span=True, services=(YELLOW,)).filter(F.col("dropoff") >= F.col("pickup"))
    dur = _duration_seconds("pickup", "dropoff").cast("double")
    q = F.percentile_approx(dur, [0.5, 0.9], accuracy)
    return (
        trips.groupBy(F.col("pu_zone").alias("pickup_location_id"), month_bucket("pickup").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "pickup_location_id",
            "pickup_month",
            "trips",
            F.col("_q")[0].alias("median_seconds"),
            F.col("_q")[1].alias("p90_seconds"),
        )
    )


def distinct_bases_per_zone_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct dispatching bases per pickup zone and month (HyperLogLog++)."""
    raw = tables.read_fhv(spark, tables_dir).filter(
        F.col("dispatching_base_num").isNotNull() & F.col("PUlocationID").isNotNull()
    )
    return raw.groupBy(
        cast_integer("PUlocationID").alias("pickup_location_id"), month_bucket("pickup_datetime").alias("pickup_month")
    ).agg(F.approx_count_distinct("dispatching_base_num", rsd).cast("bigint").alias("approx_bases"))


def top_pickup_zones_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest pickup zones per service and month; ties at the cut are kept (rank <= k)."""
    trips = taxi_trips(spark, tables_dir, span=True)
    counted = trips.groupBy(
        "service_type", month_bucket("pickup").alias("pickup_month"), F.col("pu_zone").alias("pickup_location_id")
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("service_type", "pickup_month").orderBy(F.col("trips").desc())
    ranked = counted.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)
    named = _with_zone(ranked, _zones(spark, tables_dir), "pickup_location_id", "pickup")
    return named.select(
        "service_type", "pickup_month", "pickup_location_id", F.col("pickup_zone_name").alias("zone"), "trips", "rank"
    )


# ---------------------------------------------------------------- over the revenue mart


def zone_revenue_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mart row's total with the same zone and service's total of the calendar month before."""
    mart = models.revenue_plan(spark, tables_dir).select(
        "revenue_zone", "service_type", "revenue_month", F.col("revenue_monthly_total_amount").alias("total_amount")
    )
    w = Window.partitionBy("revenue_zone", "service_type").orderBy("revenue_month")
    prev_month = F.lag("revenue_month").over(w)
    prev_total = F.lag("total_amount").over(w)
    is_prev = prev_month == F.add_months(F.col("revenue_month").cast("date"), -1).cast("timestamp_ntz")
    out = mart.withColumn("prev_total_amount", F.when(is_prev, prev_total))
    return out.select(
        "revenue_zone",
        "service_type",
        "revenue_month",
        "total_amount",
        F.col("prev_total_amount").cast(MONEY).alias("prev_total_amount"),
        (F.col("total_amount") - F.col("prev_total_amount")).cast(MONEY).alias("change"),
    )


def zone_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date running revenue per zone and service, from the mart."""
    mart = models.revenue_plan(spark, tables_dir).select(
        "revenue_zone", "service_type", "revenue_month", F.col("revenue_monthly_total_amount").alias("total_amount")
    )
    w = (
        Window.partitionBy("revenue_zone", "service_type", F.year("revenue_month"))
        .orderBy("revenue_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return mart.withColumn("ytd_total_amount", F.sum("total_amount").over(w).cast(MONEY))


# ---------------------------------------------------------------- for-hire vehicles


def fhv_base_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, shared rides, zones served and trips of vehicles affiliated elsewhere, per base and month."""
    trips = fhv_trips(spark, tables_dir).filter(F.col("dispatching_base_num").isNotNull())
    base = F.col("dispatching_base_num")
    aff = F.col("Affiliated_base_number")
    return trips.groupBy("dispatching_base_num", month_bucket("pickup").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"),
        F.count_distinct("pu_zone").alias("pickup_zones"),
        F.count_if(aff.isNotNull() & (aff != base)).alias("affiliated_elsewhere"),
    )


def fhv_taxi_overlap_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone and month: taxi trips with a coinciding FHV pickup, and the pairs they make.

    Both kinds are counted together per (zone, instant), so no join is needed,
    and a busy zone or instant is cut down before the shuffle.
    """
    taxi = taxi_trips(spark, tables_dir).select("pu_zone", "pickup", F.lit(1).alias("taxi"), F.lit(0).alias("fhv"))
    fhv = fhv_trips(spark, tables_dir).select("pu_zone", "pickup", F.lit(0).alias("taxi"), F.lit(1).alias("fhv"))
    moments = (
        taxi.unionByName(fhv)
        .filter(F.col("pu_zone").isNotNull() & F.col("pickup").isNotNull())
        .groupBy("pu_zone", "pickup")
        .agg(F.sum("taxi").alias("taxi"), F.sum("fhv").alias("fhv"))
        .filter((F.col("taxi") > 0) & (F.col("fhv") > 0))
    )
    return moments.groupBy(F.col("pu_zone").alias("pickup_location_id"), month_bucket("pickup").alias("pickup_month")).agg(
        F.sum("taxi").alias("matched_taxi_trips"),
        F.sum(F.col("taxi") * F.col("fhv")).alias("matched_pairs"),
    )


def peak_trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup borough and day: the most taxi trips under way at once, and the first instant with that many.

    Each trip adds one at its start and takes one away at its end, on every day
    that it touches. The changes are summed per instant before they are put in
    order, so a day has at most one row per second to sort.
    """
    trips = taxi_trips(spark, tables_dir).filter(F.col("dropoff") > F.col("pickup")).select("pu_zone", "pickup", "dropoff")
    first, last = F.lit(SPAN_START[:10]).cast("date"), F.date_sub(F.lit(SPAN_END[:10]).cast("date"), 1)
    begins = F.greatest(F.to_date("pickup"), first)
    ends = F.least(F.to_date(F.col("dropoff") - F.expr("interval 1 microsecond")), last)
    days = trips.filter(begins <= ends).withColumn("trip_date", F.explode(F.sequence(begins, ends)))
    midnight, next_midnight = (F.date_add("trip_date", n).cast("timestamp_ntz") for n in (0, 1))
    start = F.struct(F.greatest("pickup", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change"))
    both = F.when(F.col("dropoff") < next_midnight, F.array(start, end)).otherwise(F.array(start))
    changes = days.select("pu_zone", "trip_date", F.inline(both))
    by_zone = changes.groupBy("pu_zone", "trip_date", "at").agg(F.sum("change").alias("change"))
    by_borough = (
        _with_zone(by_zone, _zones(spark, tables_dir), "pu_zone", "pickup")
        .groupBy("pickup_borough", "trip_date", "at")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("pickup_borough", "trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = by_borough.withColumn("trips", F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("trips")).alias("n"), "at"))
    return running.groupBy("pickup_borough", "trip_date").agg(peak.alias("peak")).select(
        "pickup_borough", "trip_date", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.at").alias("peak_start")
    )


def cross_service_zone_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pickups per zone side by side for green, yellow and FHV."""
    taxi = taxi_trips(spark, tables_dir, span=True).select("service_type", "pickup", "pu_zone")
    fhv = fhv_trips(spark, tables_dir, span=True).select("service_type", "pickup", "pu_zone")
    counted = (
        taxi.unionByName(fhv)
        .filter(F.col("pu_zone").isNotNull())
        .groupBy(F.col("pu_zone").alias("pickup_location_id"), month_bucket("pickup").alias("pickup_month"))
        .pivot("service_type", SERVICE_LABELS)
        .agg(F.count(F.lit(1)))
        .fillna(0, SERVICE_LABELS)
    )
    return counted.select(
        "pickup_location_id",
        "pickup_month",
        F.col("Green").cast("bigint").alias("green_trips"),
        F.col("Yellow").cast("bigint").alias("yellow_trips"),
        F.col("FHV").cast("bigint").alias("fhv_trips"),
    )


# ---------------------------------------------------------------- zones and time


def zone_month_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known zones with no yellow pickup in a month of the span.

    The zone-month grid is generated per zone with ``explode(sequence(...))``
    (265 x 36 rows), and the pickups are reduced to distinct zone-months before
    the anti-join.
    """
    zones = known_zones(tables.read_zones(spark, tables_dir), "Borough")
    grid = zones.select(
        F.col("LocationID").alias("location_id"),
        F.col("Zone").alias("zone"),
        F.explode(
            F.sequence(
                F.lit(SPAN_START[:10]).cast("date"),
                F.add_months(F.lit(SPAN_END[:10]).cast("date"), -1),
                F.expr("interval 1 month"),
            )
        ).alias("_m"),
    ).withColumn("pickup_month", F.col("_m").cast("timestamp_ntz"))
    seen = (
        tables.read_yellow(spark, tables_dir)
        .filter(
            (F.col(YELLOW.pickup) >= F.lit(SPAN_START).cast("timestamp_ntz"))
            & (F.col(YELLOW.pickup) < F.lit(SPAN_END).cast("timestamp_ntz"))
        )
        .select(F.col("PULocationID").alias("_z"), month_bucket(YELLOW.pickup).alias("_pm"))
        .distinct()
    )
    gaps = grid.join(seen, (F.col("location_id") == F.col("_z")) & (F.col("pickup_month") == F.col("_pm")), "left_anti")
    return gaps.select("location_id", "zone", "pickup_month")


def average_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average taxi speed (total miles over total hours) per pickup borough and hour of day."""
    trips = taxi_trips(spark, tables_dir, span=True).filter(
        (F.col("dropoff") > F.col("pickup")) & (F.col("trip_distance") > 0)
    )
    joined = _with_zone(trips, _zones(spark, tables_dir), "pu_zone", "pickup")
    return joined.groupBy("pickup_borough", F.hour("pickup").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_distance") / (F.sum(_duration_seconds("pickup", "dropoff")) / 3600.0)).alias("avg_mph"),
    )


def peak_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest pickup hour per zone (smallest hour on a tie), its trips and share of the zone's trips."""
    trips = taxi_trips(spark, tables_dir, span=True)
    hourly = trips.groupBy(F.col("pu_zone").alias("pickup_location_id"), F.hour("pickup").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    best = hourly.groupBy("pickup_location_id").agg(
        F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour"))).alias("_best"),
        F.sum("trips").alias("zone_trips"),
    )
    return best.select(
        "pickup_location_id",
        (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_best.trips").alias("peak_trips"),
        F.col("zone_trips").cast("bigint").alias("zone_trips"),
        (F.col("_best.trips") / F.col("zone_trips")).alias("peak_share"),
    )


def rolling_7day_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily taxi pickups per zone with the total over that day and the six before it."""
    trips = taxi_trips(spark, tables_dir, span=True)
    daily = trips.groupBy(F.col("pu_zone").alias("pickup_location_id"), F.to_date("pickup").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    day_no = F.unix_date("pickup_date")
    w = Window.partitionBy("pickup_location_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))


def vendor_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, exact revenue, store-and-forward share and mean passengers per service, vendor and month."""
    trips = taxi_trips(spark, tables_dir).filter(F.col("vendor").isNotNull())
    flag = F.col("store_and_fwd_flag")
    return trips.groupBy(
        "service_type", cast_integer("vendor").alias("vendor_id"), month_bucket("pickup").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("revenue"),
        F.when(F.count(flag) > 0, F.count_if(flag == "Y") / F.count(flag)).alias("stored_share"),
        F.avg("passenger_count").alias("avg_passengers"),
    )


def unknown_zone_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and month: trips touching an Unknown-borough zone, or a zone id with no row."""
    trips = taxi_trips(spark, tables_dir)
    zones = _zones(spark, tables_dir)
    joined = _with_zone(_with_zone(trips, zones, "pu_zone", "pu"), zones, "do_zone", "do")
    unknown = (F.col("pu_borough") == "Unknown") | (F.col("do_borough") == "Unknown")
    orphan = F.col("_pu_id").isNull() | F.col("_do_id").isNull()
    out = joined.groupBy("service_type", month_bucket("pickup").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(unknown, F.lit(False))).alias("unknown_zone_trips"),
        F.count_if(orphan).alias("orphan_zone_trips"),
    )
    return out.withColumn("unknown_share", F.col("unknown_zone_trips") / F.col("trips")).withColumn(
        "orphan_share", F.col("orphan_zone_trips") / F.col("trips")
    )


def zone_revenue_rank_in_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per zone name within its borough, densely ranked (equal revenues share a rank)."""
    trips = taxi_trips(spark, tables_dir, span=True).select("pickup", "pu_zone", "total_amount")
    joined = known_zones(_with_zone(trips, _zones(spark, tables_dir), "pu_zone", "pickup", "inner"), "pickup_borough")
    revenue = joined.groupBy(
        "pickup_borough", month_bucket("pickup").alias("revenue_month"), F.col("pickup_zone_name").alias("zone")
    ).agg(F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("revenue"))
    w = Window.partitionBy("pickup_borough", "revenue_month").orderBy(F.col("revenue").desc())
    return revenue.withColumn("revenue_rank", F.dense_rank().over(w).cast("int"))


# Trip distance buckets in miles: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BUCKETS = [
    ("0-1", 0, 1),
    ("1-2", 1, 2),
    ("2-5", 2, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
    ("20+", 20, None),
]


def trip_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi trips per fixed mileage bucket and service, with each bucket's share of the service."""
    trips = taxi_trips(spark, tables_dir)
    d = F.col("trip_distance")
    bucket = F.when(d < 0, "negative")
    for label, lo, hi in DISTANCE_BUCKETS:
        bucket = bucket.when((d >= lo) & (d < hi), label) if hi is not None else bucket.when(d >= lo, label)
    counted = trips.groupBy("service_type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("service_type")
    return counted.withColumn("share", F.col("trips") / F.sum("trips").over(w))
