"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fareline.llm.manifest import folded_root, leaf_digest, merkle_manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, leaf string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after it in each run on its way up."""
    nodes, proofs = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        nodes = [(digest("".join(d for d, _ in run)), sum((below for _, below in run), [])) for run in runs]
    return nodes[0][0], proofs


def expected(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    return {
        (r[0], leaf(r), subroot, root, digest("".join(a + b for a, b in proof + top)))
        for group, (subroot, proofs), top in zip(groups, trees, tops, strict=True)
        for r, proof in zip(group, proofs, strict=True)
    }


def made_up_rows() -> list[tuple]:
    rows = [(i, "hot", "en", i % 7, f"text {i}\nline") for i in range(200)]
    rows += [(i, f"src{i % 4}", None, None, "é 漢字" * (i % 3)) for i in range(200, 214)]
    rows += [(None, None, "de", 3, None), (300, None, "de", 3, ""), (301, "alone", "", 0, "x" * 70000), (7, "hot", "en", 0, "text 7\nline")]
    rows += [rows[5], rows[5]]
    return [(*r, "clash", "clash") for r in rows]


def test_manifest_matches_a_plain_tree(spark):
    rows = made_up_rows()
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7)).withColumn("proof", proof_digest(F.col("path")))
    found = found.withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found} == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_changed_documents_do_not_fold_to_the_root(spark):
    rows = spark.createDataFrame(made_up_rows(), SCHEMA)
    received = leaf_digest(text=F.translate("text", "\n", ""))
    found = merkle_manifest(rows.withColumn("received", received), ["received"])
    bad = found.filter(folded_root(F.col("received"), F.col("path")) != F.col("root"))
    assert {r.doc_id for r in bad.collect()} == set(range(200))


def test_manifest_of_small_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    row = (1, "web", "en", 4, "text", "", "")
    only = merkle_manifest(spark.createDataFrame([row], SCHEMA)).collect()[0]
    assert only.leaf == only.subroot == only.root == leaf(row) and only.path == []
