"""Token ids of documents as compressed files in ascending document order.

A token folder holds two Parquet tables. ``codebook`` has the code length of each
id, from counts over all documents. ``tokens`` has one row per document: its ids
in canonical Huffman code, the bit offsets of the blocks they are divided into,
and where the document starts in its part of the order.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm.hashing import small_batches
from fareline.llm.huffman import BLOCK, Codebook, code_lengths
from fareline.session import saved
from fareline.llm.tokenizer import UnitEncoder, tokenizer_path

_ENCODERS: dict[str, UnitEncoder] = {}


def _id_encoder(path: str) -> UnitEncoder:
    """This worker's encoder, which gives the ids of a text as little-endian 32-bit integers."""
    if path not in _ENCODERS:
        _ENCODERS[path] = UnitEncoder(path, measure=np.ndarray.tobytes, total=b"".join)
    return _ENCODERS[path]


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _id_encoder(tokenizer_path(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()
    for batch in small_batches(batches):
        ids = [code + end for code in encoder.encode([t or "" for t in batch["text"].to_pylist()])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4"), minlength=len(total))
        counts[: len(total)] += total
        total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _packed(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    book = Codebook(lengths)
    for batch in batches:
        sizes, codes, blocks = [], [], []
        for ids in batch["ids"].to_pylist():
            found = np.frombuffer(ids, "<u4")
            code, starts = book.encode(found)
            sizes.append(len(found))
            codes.append(code)
            blocks.append(starts.astype("<u8").tobytes())
        known = batch["doc_id"].fill_null(0).to_numpy()
        part = np.where(batch["doc_id"].is_null().to_numpy(False), 0, np.searchsorted(bounds, known, "right"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part, pa.int32()),
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(codes, pa.binary()),
                pa.array(blocks, pa.binary()),
            ],
            ["part", "doc_id", "n_tokens", "code", "blocks"],
        )


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``place``: the ids before a document in its part."""
    before = 0
    for batch in batches:
        ends = before + np.cumsum(batch["n_tokens"].to_numpy())
        place = pa.array(ends - batch["n_tokens"].to_numpy(), pa.int64())
        before = int(ends[-1]) if len(ends) else before
        yield pa.RecordBatch.from_arrays([*batch.columns, place], [*batch.schema.names, "place"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs``, each ended by ``end_id``, into a new token folder ``path``.

    Documents are stored in ascending ``doc_id`` order (an integer; nulls first,
    equal ids next to each other), in as many files as the session has shuffle
    partitions. A null or empty text is stored as ``end_id`` alone.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = saved(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _tokenized(batches, tokenizer_file, end_id), f"doc_id {id_type}, ids binary"
        ),
        "ids",
    )
    counts = tokens.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # one row per id of the vocabulary
    by_id = np.zeros(max(table["id"].to_pylist(), default=0) + 1, np.int64)
    by_id[table["id"].to_numpy()] = table["n"].to_numpy()
    lengths = code_lengths(by_id)
    rows = pa.table({"id": np.flatnonzero(lengths), "bits": lengths[lengths > 0].astype(np.int32)})
    spark.createDataFrame(rows).coalesce(1).write.parquet(f"{path}/codebook")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    cuts = tokens.agg(F.percentile_approx("doc_id", shares, 100 * parts)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))[: parts - 1]
    packed = tokens.mapInArrow(
        lambda batches: _packed(batches, lengths, bounds),
        f"part int, doc_id {id_type}, n_tokens long, code binary, blocks binary",
    )
    ordered = packed.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id", "n_tokens", "code")
    schema = f"part int, doc_id {id_type}, n_tokens long, code binary, blocks binary, place long"
    ordered.mapInArrow(_placed, schema).write.option("compression", "none").parquet(f"{path}/tokens")


def _decoded(batches: Iterator[pa.RecordBatch], lengths: np.ndarray, finish: Callable) -> Iterator[pa.RecordBatch]:
    book = Codebook(lengths)
    for batch in batches:
        codes, sizes = batch["code"].to_pylist(), batch["n_tokens"].to_numpy()
        begins = np.cumsum([0, *map(len, codes)])[:-1] * 8
        starts = [np.frombuffer(b, "<u8").astype(np.int64) for b in batch["blocks"].to_pylist()]
        counts = np.array([len(s) for s in starts], np.int64)
        filled = np.full(counts.sum(), BLOCK)
        filled[np.cumsum(counts) - 1] = sizes - BLOCK * (counts - 1)
        at = np.concatenate([np.zeros(0, np.int64), *starts]) + np.repeat(begins, counts)
        ids = book.decode(np.frombuffer(b"".join(codes), np.uint8), at, filled)
        yield pa.RecordBatch.from_arrays(
            [batch["part"], batch["place"], batch["doc_id"], batch["n_tokens"], finish(ids, np.cumsum([0, *sizes]))],
            ["part", "place", "doc_id", "n_tokens", "value"],
        )


def _as_lists(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))


def _as_checksums(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = memoryview(ids.astype("<u4").tobytes())
    return pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def _read(spark: SparkSession, path: str, finish: Callable, kind: str, name: str) -> DataFrame:
    tokens = spark.read.parquet(f"{path}/tokens")
    book = spark.read.parquet(f"{path}/codebook").toArrow()  # one row per id of the vocabulary
    lengths = np.zeros(max(book["id"].to_pylist(), default=0) + 1, np.uint8)
    lengths[book["id"].to_numpy()] = book["bits"].to_numpy()
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    decoded = tokens.mapInArrow(
        lambda batches: _decoded(batches, lengths, finish),
        f"part int, place long, doc_id {id_type}, n_tokens long, value {kind}",
    )
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("place")).alias("start")
    return decoded.join(parts, "part").select("doc_id", start, "n_tokens", F.col("value").alias(name))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of a token folder."""
    return _read(spark, path, _as_lists, "array<int>", "ids")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with ``ids_crc32`` of the ids as little-endian 32-bit integers instead of them."""
    return _read(spark, path, _as_checksums, "long", "ids_crc32")
