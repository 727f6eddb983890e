"""Learned document quality: an additive model over style features of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.additive_model import AdditiveModel
from fareline.llm.hashing import small_batches
from fareline.session import saved
from fareline.llm.text_features import FEATURES, text_features

MAX_EXAMPLES = 20_000


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are kept for measuring; a null id is none of them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        values = pa.array(text_features(batch["text"]).astype(np.float32).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(pa.list_(pa.float32()))],
            ["doc_id", "features"],
        )


def fit_quality(features: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> AdditiveModel:
    """A model of ``labels.quality`` from labelled rows that are not held out.

    At most ``max_examples`` rows, picked by a hash of their id, come to the driver:
    this bounds what fitting costs. Rows with a null label are left out; of several
    labels of a document the highest counts.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = (
        features.join(known, "doc_id")
        .select("features", "quality", F.xxhash64("doc_id").alias("order"))
        .orderBy("order", "features")
        .limit(max_examples)
        .select("features", "quality")
        .toArrow()
    )
    x = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return AdditiveModel.fit(x, rows["quality"].to_numpy().astype(float))


def _all_features(docs: DataFrame) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, features array<float>"
    return saved(docs.select("doc_id", "text").mapInArrow(_features, schema), "features")


def good_documents(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, unchanged.

    Texts are scored where they are read a second time, which costs less than a join.
    """
    model = fit_quality(_all_features(docs), labels, max_examples)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(model.predict(text_features(batch["text"])) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``.

    Only the text is an input of the score. A null or empty text is scored by the
    features of an empty one. Without usable labels every score is 0.5.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    features = _all_features(docs)
    model = fit_quality(features, labels, max_examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES)).astype(float)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.predict(x))], ["doc_id", "score"])

    scored = features.mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
