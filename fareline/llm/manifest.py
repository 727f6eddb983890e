"""A Merkle manifest of documents: one digest for the whole table and a proof for each document.

Each document is a leaf. The leaves of a source, in ``doc_id`` order, form a tree
of runs of three; the sources' roots form one more such tree. A proof holds the
digests beside the way from a leaf to the root, so a document that arrives
elsewhere can be checked without the others.

Proofs are built by pointer jumping. Every node starts with the siblings beside
it and a pointer to its parent. A self-join then appends to each node what the
node at the end of its pointer holds, which doubles the distance covered, until
the leaves reach the root. Only nodes that others point at keep jumping.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
_HEX = 64  # characters of a digest
_PATH = "array<struct<before: binary, after: binary>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's ``FIELDS``, each with its length, so that no two documents share one input.

    A null field enters as ``-``, an empty text as ``0:``. ``changed`` gives other values for fields.
    """

    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings of a proof; equal to the manifest's if nothing changed."""

    def up(digest: Column, beside: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(beside["before"])), digest, F.lower(F.hex(beside["after"]))), 256)

    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.lower(F.hex(F.concat(s["before"], s["after"])))), ""), 256)


def merkle_manifest(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``carry``, ``leaf``, ``subroot`` (the source's), ``root`` and ``path`` of each row.

    Equal ids of a source are ordered by their leaves, so that repeated rows give
    the same root each time; null ids come first. Documents without a source form
    a source of their own. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # a null source stays apart and first
    doc = F.struct("doc_id", *carry)
    leaves = docs.select(tree.alias("tree"), leaf_digest().alias("digest"), doc.alias("doc"), F.col("doc_id").alias("rank"))
    leaves = saved(leaves, "leaf-digests")  # sorting in ranges reads its input twice
    subroots, paths = _proofs(_placed(leaves, "rank", "digest"))
    sources = subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("doc"))
    roots, tops = _proofs(_placed(sources, "doc"))
    above = tops.select(F.col("doc.tree").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above"))
    root = roots.select(F.col("digest").alias("root"))  # one row
    whole = paths.join(above, "tree").join(F.broadcast(root))
    return whole.select(
        "doc.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "above").alias("path")
    )


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds each leaf's ``place`` in its tree, from 0, and the tree's ``size``.

    Leaves are sorted in ranges, so a tree with most of the rows lies in many tasks.
    """
    keys = ["tree", *order]
    ids = F.monotonically_increasing_id().alias("at")  # counts up through the ranges
    rows = saved(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).select("tree", "digest", "doc", ids), "leaves")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = Window.partitionBy("tree")
    before = F.sum("n").over(trees.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"), F.sum("n").over(trees).alias("size")
    )
    return rows.join(parts, ["tree", "part"]).select("tree", (F.col("at") - F.col("shift")).alias("place"), "size", "digest", "doc")


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The root of each tree (``tree``, ``digest``), and each leaf's ``path`` to it."""
    leaves = saved(leaves, "placed-leaves")
    none = F.lit(None).cast(leaves.schema["doc"].dataType)
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, level, levels, roots = leaves, 0, [], []
    roots.append(nodes.filter("size = 1").select("tree", "digest"))
    alone = nodes.filter("size = 1").select("tree", F.lit(0).alias("level"), "place", "digest", "doc", F.array().cast(_PATH).alias("path"))
    while largest > 1:
        runs = _runs(nodes, f"tree-level-{level}")
        levels.append(_beside(runs, level))
        nodes = runs.select(
            "tree",
            F.col("up").alias("place"),
            F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"),
            F.sha2("together", 256).alias("digest"),
            none.alias("doc"),
        )
        roots.append(nodes.filter("size = 1").select("tree", "digest"))
        largest, level = -(-largest // RUN), level + 1
    return reduce(DataFrame.unionByName, roots), _jumped(reduce(DataFrame.unionByName, levels, alone), level)


def _runs(nodes: DataFrame, label: str) -> DataFrame:
    """Each run of three neighbours: its members, and ``together``, their digests in order."""
    runs = nodes.filter("size > 1").groupBy("tree", "size", F.expr(f"place div {RUN}").alias("up"))
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "doc")))
    runs = runs.agg(members.alias("members"))
    return saved(runs.withColumn("together", F.array_join("members.digest", "")), label)


def _beside(runs: DataFrame, level: int) -> DataFrame:
    """The nodes of a level, each with a path of one step: the digests before and after it in its run."""
    each = runs.select("tree", "together", F.posexplode("members").alias("k", "node"))
    before = F.unhex(F.expr(f"substring(together, 1, {_HEX} * k)"))
    after = F.unhex(F.expr(f"substring(together, {_HEX} * (k + 1) + 1)"))
    path = F.array(F.struct(before.alias("before"), after.alias("after"))).cast(_PATH)
    return each.select("tree", F.lit(level).alias("level"), "node.*", path.alias("path"))


def _jumped(nodes: DataFrame, height: int) -> DataFrame:
    """The leaves with their paths to the root, from the steps of all levels."""
    distance = 1
    while distance < height:
        lower = nodes.filter(F.col("level") % (2 * distance) == 0)
        ahead = nodes.filter(F.col("level") % (2 * distance) == distance).select(
            "tree", (F.col("level") - distance).alias("level"), F.col("place").alias("up"), F.col("path").alias("rest")
        )
        joined = lower.withColumn("up", F.expr(f"place div {RUN**distance}")).join(ahead, ["tree", "level", "up"], "left")
        path = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
        nodes = saved(joined.select("tree", "level", "place", "digest", "doc", path.alias("path")), f"proofs-{2 * distance}")
        distance *= 2
    return nodes.select("tree", "digest", "doc", "path")
