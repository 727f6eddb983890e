"""Groups of near-duplicate documents by MinHash sketches, banding and exact verification.

Each document is the set of hashes of its word shingles. Documents with equal
sets form one class, and only classes are compared, so copies cost nothing
beyond one grouping. A class gets a MinHash sketch by fast similarity sketching:
in round after round every shingle is thrown into one bin, and a bin keeps the
smallest value of the first round that reaches it; from round t on, round t + i
throws everything into bin i, so every coordinate fills. Classes that agree on
all rows of a band share a bucket.

Within a bucket no list of all pairs is made. Each class is compared with the
bucket's centre (the class that shares most buckets with others, usually the
original of the copies) and with its neighbours in the order of the sketches,
read from the band on, where the most similar classes stand close together. That
makes a few pairs per class however large the bucket is. Every pair is then
confirmed on the full shingle sets.

Texts that share a template crowd into one bucket without being near duplicates,
and a true pair may stand apart there. So classes of large buckets that hold
several groups are searched again by an exact join: of two sets that share 80% of
their union, the rarest fifth of each has a shingle in common. Only pairs across
groups come out of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.hashing import mix, small_batches, window_hashes, word_hashes
from fareline.session import saved

BANDS, ROWS = 28, 4
BINS = BANDS * ROWS
# Neighbours whose sketches agree on a smaller share can hardly reach the threshold.
SLACK = 0.2
# So many rows before it in its bucket's order is a class compared with.
NEAREST = 2
# Shingles fall into so many bins to estimate how common they are.
SHINGLE_BINS = 1 << 20


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and each text's bounds among them."""
    shingles, bounds = window_hashes(*word_hashes(column), width)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([0, *map(len, sets)])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum(sizes)


def sketch(shingles: np.ndarray, bounds: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` MinHash values for each set; a set must not be empty."""
    count = len(bounds) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(count * bins, empty)
    owner = np.repeat(np.arange(count), np.diff(bounds))
    for turn in range(2 * bins):
        if not len(shingles):
            break
        thrown = mix(shingles + np.uint64((turn + 1) * 0xD1342543DE82EF95 % 2**64))
        place = (thrown >> np.uint64(40)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << np.uint64(40)) | (thrown & np.uint64(2**40 - 1))
        # A value of an earlier round is smaller, so a filled bin never changes again.
        np.minimum.at(out, owner * bins + np.asarray(place, np.int64), value)
        open_sets = (out.reshape(count, bins) == empty).any(axis=1)
        going = open_sets[owner]
        shingles, owner = shingles[going], owner[going]
    return out.reshape(count, bins)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per document: size of its set, its class, sketch (a byte per coordinate) and band values."""
    for part in small_batches(batches):
        sets, bounds = shingle_sets(part["text"], width)
        count = np.diff(bounds)
        full = np.flatnonzero(count)
        rows = sketch(sets, np.concatenate(([0], np.cumsum(count[full]))))
        bands = np.zeros((len(full), BANDS), np.uint64)
        for row in range(ROWS):
            bands = mix(bands + rows[:, row::ROWS])
        classes: list = [None] * len(part)
        sketches, values = list(classes), list(classes)
        for k, i in enumerate(full):
            classes[i] = blake2b(sets[bounds[i] : bounds[i + 1]].tobytes(), digest_size=16).digest()
            sketches[i] = mix(rows[k]).astype(np.uint8).tobytes()
            values[i] = bands[k].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                part["doc_id"],
                pa.array(count, pa.int64()),
                pa.array(classes, pa.binary()),
                pa.array(sketches, pa.binary()),
                pa.array(values, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "class", "sketch", "bands"],
        )


def _neighbours(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of one bucket whose sketches agree on ``least`` coordinates or more."""
    carried, done = None, 0
    for batch in batches:
        if carried is not None:
            batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
        band, value = batch["band"].to_numpy(), batch["value"].to_numpy()
        turned = np.frombuffer(b"".join(batch["turned"].to_pylist()), np.uint8).reshape(-1, BINS)
        for step in range(1, min(NEAREST, len(band) - 1) + 1):
            start = max(0, done - step)  # pairs among the carried rows are out already
            one, other = slice(start, -step), slice(start + step, None)
            alike = (turned[one] == turned[other]).sum(axis=1) >= least
            at = start + np.flatnonzero(alike & (band[one] == band[other]) & (value[one] == value[other]))
            yield pa.RecordBatch.from_arrays([batch["class"].take(at), batch["class"].take(at + step)], ["a", "b"])
        done = min(NEAREST, batch.num_rows)
        carried = batch.slice(batch.num_rows - done)


def _texts_to_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets, bounds = shingle_sets(batch["text"], width)
        packed = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        classes = [blake2b(p, digest_size=16).digest() for p in packed]
        yield pa.RecordBatch.from_arrays(
            [pa.array(classes, pa.binary()), pa.array(packed, pa.binary())], ["class", "shingles"]
        )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose intersection is at least ``percent`` of their union."""
    for batch in batches:
        keep = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shingle_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each bin."""
    counts = np.zeros(SHINGLE_BINS, np.int64)
    for batch in batches:
        for packed in batch["shingles"]:
            shingles = np.frombuffer(packed.as_buffer(), np.uint64)
            np.add.at(counts, (shingles % np.uint64(SHINGLE_BINS)).astype(np.int64), 1)
    full = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["bin", "shingles"])


def _rare_shingles(batches: Iterator[pa.RecordBatch], common: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, of which a set that is near enough has one among its own rarest."""
    for batch in batches:
        keys, sizes = [np.zeros(0, np.uint64)], []
        for packed in batch["shingles"]:
            shingles = np.frombuffer(packed.as_buffer(), np.uint64)
            order = np.lexsort((shingles, common[(shingles % np.uint64(SHINGLE_BINS)).astype(np.int64)]))
            shared = -(-percent * len(shingles) // 100)  # at least so many, rounded up
            keys.append(shingles[order[: len(shingles) - shared + 1]])
            sizes.append((len(shingles), len(keys[-1])))
        total, picked = np.array(sizes, np.int64).reshape(-1, 2).T
        row = np.repeat(np.arange(len(picked)), picked)
        place = np.arange(len(row)) - np.repeat(np.cumsum(picked) - picked, picked)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(keys).view(np.int64)),
                batch["class"].take(pa.array(row)),
                batch["group"].take(pa.array(row)),
                pa.array(total[row]),
                pa.array(total[row] - place),
            ],
            ["key", "class", "group", "n_shingles", "left"],
        )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (A-Z folded to a-z; a shorter text is one shingle) share ``percent`` per
    cent of their union. ``component_id`` is the smallest doc_id that links
    reach, ``kept`` marks the document that carries it. A null, empty or blank
    text has no shingles and stands alone. Rows that repeat a doc_id are judged
    by their own texts. A row without doc_id is kept; it only joins exact copies.
    Columns other than ``doc_id`` and ``text`` are not used.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signatures = saved(
        source.mapInArrow(
            lambda batches: _signatures(batches, shingle_words),
            f"doc_id {id_type}, n_shingles long, class binary, sketch binary, bands array<long>",
        ),
        "signatures",
    )
    classes = saved(
        signatures.filter("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("n_shingles", "sketch", "bands")).alias("of"))
        .select("class", "first_id", "of.*"),
        "classes",
    )
    members = saved(_buckets(classes), "buckets")
    pairs = saved(_candidates(classes, members, percent), "candidates")
    sets = saved(_sets(source, classes, pairs.select(F.explode(F.array("a", "b")).alias("class")), shingle_words), "sets")
    groups = saved(connected_components(_confirmed_pairs(pairs, sets, percent)), "groups")
    unsettled = saved(_unsettled(members, groups), "unsettled")
    if not unsettled.isEmpty():
        sets = saved(_sets(source, classes, unsettled, shingle_words).join(unsettled, "class"), "sets")
        across = _confirmed_pairs(saved(_pairs_across_groups(sets, percent), "candidates"), sets, percent)
        groups = connected_components(groups.toDF("a", "b").union(across))
    stars = groups.withColumnRenamed("node", "class")
    labelled = classes.select("class", "first_id").join(stars, "class", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "class"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = labelled.join(lowest, "component").select("class", "component_id")
    joined = signatures.select("doc_id", "n_shingles", "class").join(of_class, "class", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.col("doc_id").isNull()).alias("kept"),
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """``band``, ``value``, ``class`` and ``size`` of every bucket with two classes or more."""
    rows = classes.select("class", F.posexplode("bands").alias("band", "value"))
    shared = rows.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1")
    return rows.join(shared, ["band", "value"])


def _candidates(classes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a bucket, a few for each class."""
    reach = members.groupBy("class").agg(F.sum("size").alias("reach"))
    placed = members.join(reach.join(classes, "class").select("class", "reach", "n_shingles", "sketch"), "class")
    placed = saved(placed, "members")

    centre = F.max(F.struct("reach", "class", "n_shingles")).alias("centre")
    centres = placed.groupBy("band", "value").agg(centre)
    to_centre = placed.join(centres, ["band", "value"]).filter(
        (F.col("class") != F.col("centre.class"))
        & (100 * F.least("n_shingles", "centre.n_shingles") >= percent * F.greatest("n_shingles", "centre.n_shingles"))
    )
    cut = F.col("band") * ROWS
    turned = F.concat(F.col("sketch").substr(cut + 1, F.lit(BINS)), F.col("sketch").substr(F.lit(1), cut))
    least = int(BINS * (percent / 100 - SLACK))
    ordered = (
        placed.select("band", "value", turned.alias("turned"), "class")
        .repartitionByRange("band", "value", "turned", "class")
        .sortWithinPartitions("band", "value", "turned", "class")
    )
    beside = ordered.mapInArrow(lambda batches: _neighbours(batches, least), "a binary, b binary")
    pairs = to_centre.select(F.col("class").alias("a"), F.col("centre.class").alias("b")).union(beside)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _sets(source: DataFrame, classes: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """``class`` and its packed ``shingles`` for every class in ``needed``, read from one text each."""
    ids = needed.select("class").distinct().join(classes, "class").select(F.col("first_id").alias("doc_id")).distinct()
    sets = source.join(ids, "doc_id").mapInArrow(
        lambda batches: _texts_to_sets(batches, width), "class binary, shingles binary"
    )
    return sets.dropDuplicates(["class"])


def _confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that hold on the full shingle sets."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        lambda batches: _confirmed(batches, percent), "a binary, b binary"
    )


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``class`` and ``group`` in buckets of several groups that are too large to have been compared in full."""
    large = members.filter(F.col("size") > NEAREST + 1).join(groups.withColumnRenamed("node", "class"), "class", "left")
    large = large.select("band", "value", "class", F.coalesce("component", "class").alias("group"))
    ends = large.groupBy("band", "value").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return large.join(ends.filter("low <> high"), ["band", "value"]).select("class", "group").distinct()


def _pairs_across_groups(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share a rare shingle and can reach ``percent``.

    How common a shingle is only sets the order in which shingles are picked. A poor
    estimate makes more pairs, but loses none.
    """
    bins = sets.mapInArrow(_shingle_bins, "bin long, shingles long").groupBy("bin").agg(F.sum("shingles").alias("n")).toArrow()
    common = np.zeros(SHINGLE_BINS, np.uint8)
    common[bins["bin"].to_numpy()] = np.ceil(np.log2(bins["n"].to_numpy() + 1))
    kind = "key long, class binary, group binary, n_shingles long, left long"
    rare = saved(sets.mapInArrow(lambda batches: _rare_shingles(batches, common, percent), kind), "rare-shingles")
    ends = rare.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    rare = rare.join(ends.select("key"), "key")
    a, b = rare.alias("a"), rare.alias("b")
    # From the first shared shingle on, the shorter rest bounds what both sets share.
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group") < F.col("b.group")) & enough)
    return pairs.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group; doc_id must be unique."""
    dropped = near_duplicates(docs, shingle_words, percent).filter("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
