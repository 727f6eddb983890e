"""Token counts of whole texts, for budgets and context limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fareline.llm.hashing import small_batches
from fareline.llm.tokenizer import UnitEncoder, balanced, tokenizer_path

_COUNTERS: dict[str, object] = {}


def counter(path: str):
    """This worker's counting function for a tokenizer file (.json or sentencepiece .model)."""
    if path not in _COUNTERS:
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            _COUNTERS[path] = lambda texts: [
                len(ids) for batch in balanced(texts) for ids in model.encode(batch, num_threads=1)
            ]
        else:
            _COUNTERS[path] = UnitEncoder(path, measure=len, total=sum).encode
    return _COUNTERS[path]


def count_tokens(docs: DataFrame, tokenizer_file: str, out_col: str = "n_tokens") -> DataFrame:
    """The rows of ``docs`` with the token count of each text in ``out_col``.

    Counts leave out begin, end and other added tokens; a special token's string
    inside a text counts as that token, as the library does by default. A null
    or empty text has 0 tokens. Other columns pass through, except one named
    ``out_col``, which is replaced. Only lengths come back from the workers.
    """
    kept = docs.drop(out_col)
    schema = StructType([*kept.schema.fields, StructField(out_col, LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_path(tokenizer_file))
        for batch in small_batches(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            counts = pa.array(count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, out_col])

    return kept.mapInArrow(run, schema)


def token_report(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Per document its id, UTF-8 bytes, tokens, and whether it exceeds ``limit`` tokens."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = count_tokens(docs.select("doc_id", text.alias("text")), tokenizer_file)
    return counted.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
