"""Learned and graph queries against brute force and their quality laws."""

from __future__ import annotations

import numpy as np

from fareline.plans import graph
from fareline.plans.inputs import taxi_trips


def test_pagerank_matches_power_iteration(spark, sf_dir):
    ranks = {r.location_id: r.rank for r in graph.zone_flow_pagerank(spark, sf_dir).collect()}
    nodes, edges = graph.trip_graph(taxi_trips(spark, sf_dir))
    ids = sorted(r[0] for r in nodes.collect())
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for e in edges.collect():
        w[index[e.src], index[e.dst]] += e.weight
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = 0.15 / n + 0.85 * (x @ p + x[out == 0].sum() / n)
    assert set(ranks) == set(ids)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    assert max(abs(ranks[v] - x[index[v]]) / x[index[v]] for v in ids) < 1e-6


def test_pagerank_with_dangling_nodes(spark):
    # Made-up graph: 3 has no out-edge, 4 only points to itself.
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "location_id long")
    edges = spark.createDataFrame([(1, 2, 2.0), (2, 1, 1.0), (2, 3, 1.0), (4, 4, 5.0)], "src long, dst long, weight double")
    got = {r.location_id: r.rank for r in graph.pagerank(nodes, edges).collect()}
    p = np.array([[0, 1, 0, 0], [0.5, 0, 0.5, 0], [0, 0, 0, 0], [0, 0, 0, 1]], dtype=float)
    x = np.full(4, 0.25)
    for _ in range(2000):
        x = 0.15 / 4 + 0.85 * (x @ p + x[2] / 4)
    for i, v in enumerate([1, 2, 3, 4]):
        assert abs(got[v] - x[i]) < 1e-9
