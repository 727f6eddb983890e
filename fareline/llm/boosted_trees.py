"""Gradient boosted trees fitted by Spark and scored as plain column expressions."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT = re.compile(r"\s*(If|Else) \(feature (\d+) (<=|>) (\S+)\)")
_LEAF = re.compile(r"\s*Predict: (\S+)")
_TREE = re.compile(r"\s*Tree \d+ \(weight (\S+)\):")


def fit_trees(examples: DataFrame, trees: int = 12, depth: int = 3) -> str:
    """The printed trees of a model of ``label`` (0 or 1) from the number array ``features``.

    ``count`` says how many equal examples a row stands for.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in ("label", "count")]
    data = examples.select(array_to_vector("features").alias("features"), *numbers)
    return GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, weightCol="count").fit(data).toDebugString


def tree_score(printed: str, features: Column) -> Column:
    """The margin that the printed trees give a number array; above 0, label 1 is likelier."""
    lines = [line for line in printed.splitlines() if _SPLIT.match(line) or _LEAF.match(line) or _TREE.match(line)]
    total = F.lit(0.0)
    while lines:
        weight = float(_TREE.match(lines.pop(0))[1])
        total = total + _node(lines, features) * weight
    return total


def _node(lines: list[str], features: Column) -> Column:
    """The expression of the subtree that begins at the first line, which it uses up."""
    line = lines.pop(0)
    if leaf := _LEAF.match(line):
        return F.lit(float(leaf[1]))
    split = _SPLIT.match(line)
    low = _node(lines, features)
    lines.pop(0)  # the matching Else
    high = _node(lines, features)
    return F.when(F.get(features, F.lit(int(split[2]))) <= float(split[4]), low).otherwise(high)
