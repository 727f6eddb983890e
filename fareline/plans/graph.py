"""PageRank of taxi zones over the pickup-to-dropoff trip graph.

The trip count per (pickup, dropoff) pair is one aggregation over all trips;
the graph it yields has at most zones x zones edges, whatever the number of
trips. Power iteration then runs as DataFrame joins: every step spreads each
node's rank over its out-edges (the rank side is broadcast after its size is
proven), gives the rank of nodes without out-edges to all nodes evenly, and
adds the teleport share. Lineage is cut with ``checkpoint()`` into the shared
checkpoint folder every few steps, which is also when convergence is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.plans.inputs import taxi_trips
from fareline.session import ensure_checkpoint_dir, saved

DAMPING = 0.85

def trip_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): nodes(location_id); edges(src, dst, weight) with weight = trips src -> dst.

    The edges are saved, so that nodes and ranks come from them and not from the trips again.
    """
    edges = trips.groupBy(F.col("pu_zone").alias("src"), F.col("do_zone").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    edges = saved(edges, "zone-edges")
    nodes = (
        edges.select(F.col("src").alias("location_id"))
        .union(edges.select(F.col("dst").alias("location_id")))
        .filter(F.col("location_id").isNotNull())
        .distinct()
    )
    edges = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return nodes, edges


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-9,
    max_iter: int = 300,
    checkpoint_every: int = 1,
    check_every: int = 2,
) -> DataFrame:
    """Ranks r with r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + sum_{dangling} r/N); they sum to 1.

    Each step references the previous ranks once, so the plan grows linearly
    between checkpoints; ranks are checkpointed every step by default, which
    keeps every job's plan small (adaptive re-planning cost grows with plan
    size), and convergence is checked every few steps. The rank of dangling nodes and the teleport share
    are restored together from the step's total: since the ranks sum to 1,
    (1 - sum_v d * inflow(v)) / N is exactly (1-d)/N + d * dangling / N. That
    total is a window over all nodes (one partition of at most N rows).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    node_ids = nodes.select("location_id").checkpoint()
    n = node_ids.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    transitions = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint()
    everything = Window.partitionBy()
    ranks = node_ids.select("location_id", F.lit(1.0 / n).alias("rank"))
    previous = None
    for step in range(1, max_iter + 1):
        source = ranks.withColumnRenamed("location_id", "src")
        spread = (
            transitions.join(source, "src")
            .groupBy(F.col("dst").alias("location_id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        flowing = node_ids.join(spread, "location_id", "left").select(
            "location_id", (F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("x")
        )
        ranks = flowing.select(
            "location_id", (F.col("x") + (F.lit(1.0) - F.sum("x").over(everything)) / F.lit(n)).alias("rank")
        )
        if step % checkpoint_every == 0 or step % check_every == 0 or step == max_iter:
            ranks = ranks.checkpoint()
        if step % check_every == 0 or step == max_iter:
            if previous is not None:
                delta = (
                    ranks.join(previous.withColumnRenamed("rank", "prev"), "location_id")
                    .agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("prev")))
                    .first()[0]
                )
                if delta is not None and delta < tol:
                    break
            previous = ranks
    return ranks


def zone_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every location id seen as a pickup or dropoff in distinct green and yellow trips."""
    nodes, edges = trip_graph(taxi_trips(spark, tables_dir))
    return pagerank(nodes, edges).select(F.col("location_id").cast("bigint"), "rank")
