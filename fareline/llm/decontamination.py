"""Benchmark passages in documents, found by greedy string tiling.

Karp-Rabin hashes of token windows (seeds) pair a document with benchmark items. Each pair is
tiled: the longest run of equal tokens that overlaps no tile yet becomes a tile,
again and again, until only runs shorter than a seed are left. An item leaks if
tiles cover enough of it, in whatever order its parts appear. Pairs whose seeds
cannot cover enough are dropped before tiling, so a common opening costs little.
An item shorter than a seed leaks where its whole word sequence occurs.

The benchmark goes out in blocks of bounded size, each held against all
documents, so documents are never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.hashing import PLAIN_WORDS, small_batches, window_hashes, word_hashes

SEED_WORDS = 5
MIN_COVERAGE = 0.6
BLOCK_BYTES = 16 << 20
_SIFT_BITS = 22


class Benchmark:
    """A block of benchmark items with an index of their seeds."""

    def __init__(self, items: pa.Table, seed_words: int):
        self.ids = items["item_id"].to_pylist()
        self.id_type = items["item_id"].type
        texts = pa.concat_arrays([pa.array([], items["text"].type), *items["text"].chunks])
        words, self.bounds = word_hashes(texts, PLAIN_WORDS, unspaced=True)
        seeds, ends = window_hashes(words, self.bounds, seed_words)
        owner = np.repeat(np.arange(len(self.ids)), np.diff(ends))
        place = np.arange(len(seeds)) - ends[owner]
        sizes = np.diff(self.bounds)
        long = sizes[owner] >= seed_words
        self.short = {}  # by number of words: the hashes of all short items, and the items
        for size in np.unique(sizes[(sizes > 0) & (sizes < seed_words)]):
            hashes, at = window_hashes(words, self.bounds, int(size))
            items_of = np.flatnonzero(sizes == size)
            by_hash = np.argsort(hashes[at[items_of]], kind="stable")
            self.short[int(size)] = hashes[at[items_of]][by_hash], items_of[by_hash]
        order = np.argsort(seeds[long], kind="stable")
        self.seeds, self.owner, self.place = seeds[long][order], owner[long][order], place[long][order]
        self.sift = np.zeros(1 << _SIFT_BITS, bool)
        self.sift[self.seeds & np.uint64(len(self.sift) - 1)] = True

    def hits(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (index into ``seeds``, index into the seed table) that agree."""
        maybe = np.flatnonzero(self.sift[seeds & np.uint64(len(self.sift) - 1)])
        first = np.searchsorted(self.seeds, seeds[maybe], "left")
        count = np.searchsorted(self.seeds, seeds[maybe], "right") - first
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(maybe, count), np.repeat(first, count) + steps


def _short_leaks(words: np.ndarray, bounds: np.ndarray, block: Benchmark) -> Iterator[tuple[int, int, int]]:
    """(text, item, words) for every short item whose words follow each other in a text."""
    for size, (hashes, items) in block.short.items():
        found, ends = window_hashes(words, bounds, size)
        first, last = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
        at = np.flatnonzero(last > first)
        texts = np.searchsorted(ends, at, "right") - 1
        pairs = {(int(text), int(item)) for text, k in zip(texts, at, strict=True) for item in items[first[k] : last[k]]}
        yield from ((text, item, size) for text, item in sorted(pairs))


def tiled_words(text_at: np.ndarray, item_at: np.ndarray, seed_words: int) -> int:
    """How many words of an item greedy tiling covers.

    ``text_at`` and ``item_at`` are the places of equal seeds in text and item.
    Seeds on one diagonal that follow each other make one longer match.
    """
    order = np.lexsort((item_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)) + 1
    starts = np.concatenate(([0], breaks))
    lengths = np.diff(np.append(starts, len(text_at))) + seed_words - 1
    runs = [(-int(n), int(item_at[s]), int(text_at[s])) for n, s in zip(lengths, starts, strict=True)]
    heapq.heapify(runs)
    in_item, in_text = np.zeros(item_at.max() + lengths.max() + 1, bool), set()
    while runs:
        length, item, text = heapq.heappop(runs)
        length = -length
        free = np.array([not in_item[item + k] and text + k not in in_text for k in range(length)])
        if free.all():
            in_item[item : item + length] = True
            in_text.update(range(text, text + length))
            continue
        # Tiles cut this match: what is left of it competes again.
        rims = np.flatnonzero(np.diff(np.concatenate(([0], free.astype(np.int8), [0]))))
        for a, b in zip(rims[::2], rims[1::2], strict=True):
            if b - a >= seed_words:
                heapq.heappush(runs, (-int(b - a), item + int(a), text + int(a)))
    return int(in_item.sum())


def _promising(pair: np.ndarray, place: np.ndarray, sizes: np.ndarray, seed_words: int, min_coverage: float) -> np.ndarray:
    """Which hits belong to pairs whose seeds together touch enough of the item.

    Hits are ordered by ``pair`` and then by ``place`` in the item, of ``sizes`` words.
    """
    follows = np.append(pair[1:] == pair[:-1], False)
    touched = np.where(follows, np.minimum(np.append(place[1:], 0) - place, seed_words), seed_words)
    starts = np.flatnonzero(np.append(True, ~follows[:-1]))
    enough = np.add.reduceat(touched, starts) >= min_coverage * sizes[starts]
    return np.repeat(enough, np.diff(np.append(starts, len(pair))))


def _leaks(
    batches: Iterator[pa.RecordBatch], block: Benchmark, seed_words: int, min_coverage: float
) -> Iterator[pa.RecordBatch]:
    item_words = np.diff(block.bounds)
    for batch in small_batches(batches):
        words, bounds = word_hashes(batch["text"], PLAIN_WORDS, unspaced=True)
        seeds, ends = window_hashes(words, bounds, seed_words)
        found = list(_short_leaks(words, bounds, block))
        at, hit = block.hits(seeds)
        if len(at):
            doc, item, place = np.searchsorted(ends, at, "right") - 1, block.owner[hit], block.place[hit]
            order = np.lexsort((place, item, doc))
            pair = doc[order] * len(block.ids) + item[order]
            keep = _promising(pair, place[order], item_words[item[order]], seed_words, min_coverage)
            order, pair = order[keep], pair[keep]
            for rows in np.split(order, np.flatnonzero(np.diff(pair)) + 1) if len(order) else []:
                d, i = int(doc[rows[0]]), int(item[rows[0]])
                found.append((d, i, tiled_words(at[rows] - ends[d], place[rows], seed_words)))
        if not found:
            continue
        columns = [(batch["doc_id"][d].as_py(), block.ids[i], covered, int(item_words[i])) for d, i, covered in found]
        types = [batch["doc_id"].type, block.id_type, pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*columns, strict=True), types, strict=True)],
            ["doc_id", "item_id", "covered_words", "item_words"],
        )


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """A row for each document and benchmark item of which it holds ``min_coverage`` or more.

    Columns: ``doc_id``, ``item_id``, ``covered_words``, ``item_words``, ``coverage``.
    Words are letters and digits, A-Z folded to a-z, or single Chinese and Japanese
    characters; punctuation is ignored. Null and empty texts and items hold nothing.
    Repeated rows are reported as often as they occur.
    """
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {id_types[0]}, item_id {id_types[1]}, covered_words long, item_words long"
    found = None
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return _leaks(batches, Benchmark(shared.value, seed_words), seed_words, min_coverage)

        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    coverage = F.col("covered_words") / F.col("item_words")
    return found.withColumn("coverage", coverage).filter(F.col("coverage") >= min_coverage)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = leaked_items(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")
