"""Fuzzy line deduplication: rare word pairs, edit similarity, connected groups.

Lines that differ only in case and punctuation count as one. An edited word
changes at most two of a line's pairs of neighbouring words, and these two overlap.
So k edits leave one of k + 1 pairs that do not overlap, or of any 2k + 1 pairs. Each
line's pairs are taken in one common order, rare first words first, until k edits
cannot change them all. Two lines that are k edits apart then have one of them in
common and meet in its bucket. No close pair of lines is lost this way.

A bucket's lines are compared until all are in one group or every pair has been looked
at. Only links that join two groups leave the bucket, so their number grows with the
lines, not with their pairs. The number of words and the parity of their hashes rule out
most pairs; edit distance confirms the others. Each line first goes to its largest bucket
only, which connects most copies. The other buckets follow without the lines that, by
number and parity of words, can be close to none of another group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.hashing import PLAIN_WORDS, chunks, mix, small_batches, word_hashes
from fareline.session import saved

# Shares of a line are counted in millionths.
WHOLE = 1_000_000
# Words fall into so many bins, in which they are counted to tell how common they are.
WORD_BINS = 1 << 18
# Bins whose counts are added up together.
BIN_RUN = 1 << 13
# Base of the polynomial hashes that compare runs of words.
BASE = np.uint64(0x9E3779B97F4A7C15)


def _word_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words fall into each bin, as runs of bins that can be added up apart from each other."""
    counts = np.zeros(WORD_BINS, np.int64)
    for part in small_batches(batches):
        words, _ = word_hashes(part["text"], PLAIN_WORDS)
        counts += np.bincount((words % np.uint64(WORD_BINS)).astype(np.int64), minlength=WORD_BINS)
    yield _runs_of_bins({first: counts[first : first + BIN_RUN] for first in range(0, WORD_BINS, BIN_RUN)})


def _added_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all rows of each run of bins."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for first, counts in zip(batch["first"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            sums[first] = sums.get(first, 0) + np.frombuffer(counts, np.int64)
    yield _runs_of_bins(sums)


def _runs_of_bins(runs: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([run.tobytes() for run in runs.values()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(list(runs), pa.int64()), counts], ["first", "counts"])


def _commonness(docs: DataFrame) -> np.ndarray:
    """For each bin of words the binary logarithm of its count in all documents.

    It sets the order in which pairs of words are picked.
    """
    kind = "first long, counts binary"
    runs = docs.select("text").mapInArrow(_word_bins, kind).repartition("first").mapInArrow(_added_bins, kind).toArrow()
    counts = np.zeros(WORD_BINS, np.int64)
    for first, run in zip(runs["first"].to_pylist(), runs["counts"].to_pylist(), strict=True):
        counts[first : first + BIN_RUN] = np.frombuffer(run, np.int64)
    return np.ceil(np.log2(counts + 1)).astype(np.uint8)


def _rare_pairs(
    words: np.ndarray, bounds: np.ndarray, edits: np.ndarray, common: np.ndarray, single: bool
) -> tuple[np.ndarray, np.ndarray]:
    """The rarest pairs of neighbouring words (or words) of each line that ``edits`` cannot all change, and their number.

    Every line has a word.
    """
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, last in chunks(bounds, 1 << 19):
        part, cut = words[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        sizes, most = np.diff(cut), edits[first:last]
        rank = common[(part % np.uint64(WORD_BINS)).astype(np.int64)].astype(np.uint64)
        if not single:
            after = np.append(part[1:], np.uint64(0))
            after[cut[1:] - 1] = 0
            part = mix(part + mix(after + np.uint64(1)))
        token = rank << np.uint64(36) | part >> np.uint64(28)
        # Pairs that come before both neighbours do not overlap each other.
        apart, falls = np.ones(len(token), bool), token[1:] < token[:-1]
        if not single:
            begins = np.zeros(len(token), bool)
            begins[cut[:-1]] = True
            apart[1:] = falls | begins[1:]
            apart[:-1] &= ~falls | begins[1:]
        # Line (19 bits), rank (8), hash (36) and ``apart`` in one number, so that one sort orders all lines.
        line = np.arange(last - first, dtype=np.uint64) << np.uint64(45)
        order = np.repeat(line, sizes) | token << np.uint64(1) | apart
        order.sort()  # several times as fast as np.unique, which hashes integers
        new = np.append(True, order[1:] >> np.uint64(1) != order[:-1] >> np.uint64(1))
        apart = (order & np.uint64(1)).astype(bool)
        picked = new & _fewer_before(new, cut, (1 if single else 2) * most) & _fewer_before(apart, cut, most)
        keys.append((order[picked] >> np.uint64(1) & np.uint64(2**44 - 1)).astype(np.int64))
        counts.append(np.add.reduceat(picked.astype(np.int64), cut[:-1]))
    return np.concatenate(keys), np.concatenate(counts)


def _fewer_before(marks: np.ndarray, cut: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether at most ``most`` marks of the same line come before each place."""
    before = np.cumsum(marks) - marks
    return before <= np.repeat(before[cut[:-1]] + most, np.diff(cut))


def _lines(batches: Iterator[pa.RecordBatch], lost: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each line with a word: where it is, its normalised form as a hash, what finds close lines.

    ``words`` holds 16 bits of each word's hash. It and ``keys`` come once for equal lines of a batch.
    """
    for part in small_batches(batches):
        split = pc.split_pattern(part["text"].fill_null(""), "\n")
        lines = split.flatten()
        counts = pc.list_value_length(split).to_numpy()
        number = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
        words, bounds = word_hashes(lines, PLAIN_WORDS)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        place = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
        placed = mix(words + mix(place.astype(np.uint64)))  # the same words in another order differ
        starts = bounds[:-1][full]
        sums = np.add.reduceat(placed, starts) if len(full) else np.zeros(0, np.uint64)
        # The longest line that can be close to this one allows the most edits.
        edits = sizes * WHOLE // (WHOLE - lost) * lost // WHOLE if lost < WHOLE else sizes
        single = 2 * lost >= WHOLE
        searched = np.zeros(len(sizes), bool)
        searched[full[np.unique(sums, return_index=True)[1]]] = True
        searched &= edits > 0
        chosen, lengths = words[np.repeat(searched, sizes)], np.where(searched, sizes, 0)
        keys, some = _rare_pairs(chosen, np.append(0, np.cumsum(sizes[searched])), edits[searched], common, single)
        found = np.zeros(len(sizes), np.int64)
        found[searched] = some
        bits = np.uint64(1) << (words >> np.uint64(58))
        parity = np.bitwise_xor.reduceat(bits, starts) if len(full) else np.zeros(0, np.uint64)
        codes = (chosen >> np.uint64(48)).astype(np.uint16)
        ends = np.append(0, np.cumsum(lengths[full] * 2)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                part["doc_id"].take(pa.array(np.repeat(np.arange(len(part)), counts)[full])),
                pa.array(number[full], pa.int64()),
                pa.array(mix(sums).view(np.int64)),
                pa.array(parity.view(np.int64)),
                pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(ends), pa.py_buffer(codes)]),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found[full])), pa.int32()), pa.array(keys)),
            ],
            ["doc_id", "line_no", "line", "parity", "words", "keys"],
        )


def _fresh(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows that do not repeat the key and line of the row before."""
    key, line = rows["key"].to_numpy(), rows["line"].to_numpy()
    return rows.filter(pa.array(np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))))


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Distinct rows sorted by key, cut only between keys, with the start and size of each bucket."""

    def cut(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        rows = _fresh(rows)
        key = rows["key"].to_numpy()
        starts = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        return rows, starts, np.diff(np.append(starts, len(key)))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = _fresh(batch)
        key = batch["key"].to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if held and (last or held[-1]["key"][-1].as_py() != key[0]):
            yield cut(pa.concat_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield cut(batch.slice(0, last))
        held.append(batch.slice(last))
    if held:
        yield cut(pa.concat_batches(held))


def _bucket_keys(line: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A key for each row that is the same for buckets of the same lines, and larger for larger buckets."""
    members = mix(np.add.reduceat(mix(line.view(np.uint64)), starts)) >> np.uint64(24)
    return np.repeat(np.minimum(counts, 1 << 22) << 40 | members.astype(np.int64), counts)


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of keys that several lines have, with a key of the bucket."""
    for rows, starts, counts in _whole_buckets(batches):
        line, several = rows["line"].to_numpy(), np.repeat(counts > 1, counts)
        key = _bucket_keys(line, starts, counts)[several]
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(line[several])], ["key", "line"])


def _may_be_close(parity: np.ndarray, size: np.ndarray, i: np.ndarray, j: np.ndarray, lost: int) -> np.ndarray:
    """Whether the edits allowed explain the difference in words.

    A changed word flips at most two bits of parity, a word put in or taken out only one.
    """
    longer = np.abs(size[i] - size[j])
    edits = np.maximum(size[i], size[j]) * lost // WHOLE
    flipped = np.bitwise_count((parity[i] ^ parity[j]).view(np.uint64))
    return (flipped + longer <= 2 * edits) & (longer <= edits)


def _unsettled(batches: Iterator[pa.RecordBatch], lost: int) -> Iterator[pa.RecordBatch]:
    """The rows that may be close to a line of another group in their bucket."""
    for rows, starts, counts in _whole_buckets(batches):
        line, parity, size, group = (rows[name].to_numpy() for name in ("line", "parity", "size", "group"))
        mixed = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
        behind = np.repeat(np.where(mixed, starts + counts, 0), counts) - np.arange(len(line)) - 1
        open_rows, at, step = np.zeros(len(line), bool), np.flatnonzero(behind > 0), 1
        while len(at):
            i = at[(group[at] != group[at + step]) & ~(open_rows[at] & open_rows[at + step])]
            i = i[_may_be_close(parity, size, i, i + step, lost)]
            open_rows[i] = open_rows[i + step] = True
            step += 1
            at = at[behind[at] >= step]
        left = np.add.reduceat(open_rows.astype(np.int64), starts)
        rows, left = rows.filter(pa.array(open_rows)), left[left > 0]
        if len(left):
            key = _bucket_keys(line[open_rows], np.cumsum(left) - left, left)
            yield pa.RecordBatch.from_arrays([pa.array(key), rows["line"], rows["group"]], ["key", "line", "group"])


class _Lines:
    """The words of many lines, and which pairs of lines are close."""

    def __init__(self, words: pa.Array, lost: int) -> None:
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
        codes = np.frombuffer(words.buffers()[2], np.uint16)[ends[0] // 2 : ends[-1] // 2]
        self.start, self.size, self.lost = (ends[:-1] - ends[0]).astype(np.int64) // 2, np.diff(ends).astype(np.int64) // 2, lost
        self.parity = np.bitwise_xor.reduceat(np.uint64(1) << (codes >> 10).astype(np.uint64), self.start)
        self.bins = np.zeros((len(words), 256), np.int8)  # how many words fall into each of 256 bins, up to 127
        for first, last in chunks(np.append(self.start, len(codes)), 1 << 17):
            part = codes[self.start[first] : self.start[last - 1] + self.size[last - 1]] & 255
            cell = np.repeat(np.arange(last - first) << 8, self.size[first:last]) + part
            self.bins[first:last] = np.minimum(np.bincount(cell, minlength=(last - first) << 8), 127).reshape(-1, 256)
        self.codes = codes
        self.power = np.cumprod(np.append(np.uint64(1), np.full(len(codes), BASE)))
        self.sums = np.append(np.uint64(0), np.cumsum(mix(codes + np.uint64(1)) * self.power[:-1]))

    def close(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair ``i`` < ``j`` whether the allowed edits turn one line into the other."""
        edits = np.maximum(self.size[i], self.size[j]) * self.lost // WHOLE
        found = _may_be_close(self.parity, self.size, i, j, self.lost)
        rest = np.flatnonzero(found)
        for first in range(0, len(rest), 1 << 13):
            part = rest[first : first + (1 << 13)]
            moved = np.abs(self.bins[i[part]] - self.bins[j[part]]).sum(axis=1, dtype=np.int64)
            # A changed word leaves one bin and enters one; a word put in or taken out does only one of these.
            longer = np.abs(self.size[i[part]] - self.size[j[part]])
            found[part] = moved + longer <= 2 * edits[part]
        rest = rest[found[rest]]
        rest = rest[np.argsort(edits[rest], kind="stable")]
        for first, last in chunks(np.append(0, np.cumsum(2 * edits[rest] + 3)), 1 << 18):
            part = rest[first:last]
            found[part] = self._within(i[part], j[part], edits[part])
        return found

    def _within(self, i: np.ndarray, j: np.ndarray, edits: np.ndarray) -> np.ndarray:
        """Whether the edit distance is at most ``edits``.

        For 0, 1, 2 ... edits it finds how far into line ``i`` they reach on each diagonal, which
        is the difference between the places in both lines. Hashes tell how far equal words go on.
        Diagonals too far from the last one for the edits left are not followed.
        """
        near, pair = np.zeros(len(i), bool), np.arange(len(i))
        most = int(edits.max())
        shift = np.arange(-most - 1, most + 2)
        reach = np.full((len(i), len(shift)), -2)
        reach[:, most + 1] = -1  # the first step makes it 0 on the middle diagonal
        for used in range(most + 1):
            end = self.size[j] - self.size[i]
            inner = slice(most + 1 - used, most + 2 + used)
            limit = np.minimum(self.size[i][:, None], self.size[j][:, None] - shift[inner])
            before, after = slice(inner.start - 1, inner.stop - 1), slice(inner.start + 1, inner.stop + 1)
            x = np.maximum(np.maximum(reach[:, inner], reach[:, after]) + 1, reach[:, before])
            useful = np.abs(shift[inner] - end[:, None]) <= (edits - used)[:, None]
            x = self._slide(i, j, np.minimum(x, limit), shift[inner], limit, useful)
            reach[:, inner] = x
            there = reach[np.arange(len(i)), end + most + 1] >= self.size[i]
            near[pair[there]] = True
            left = ~there & (edits > used)
            i, j, edits, pair, reach = i[left], j[left], edits[left], pair[left], reach[left]
            if not len(i):
                break
        return near

    def _slide(
        self, i: np.ndarray, j: np.ndarray, x: np.ndarray, shift: np.ndarray, limit: np.ndarray, useful: np.ndarray
    ) -> np.ndarray:
        """``x`` moved on over equal words where that is ``useful``."""
        row, column = np.nonzero(useful & (x >= 0) & (x + shift >= 0) & (x < limit))
        here = self.start[i][row] + x[row, column]
        there = self.start[j][row] + x[row, column] + shift[column]
        same = self.codes[here] == self.codes[there]  # on most diagonals the next words differ
        row, column, here, there = row[same], column[same], here[same], there[same]
        room, moved = limit[row, column] - x[row, column], np.zeros(len(row), np.int64)
        scale = self.power[there - here]
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step >> 1:
            at = np.flatnonzero(moved + step <= room)
            a, b = here[at] + moved[at], there[at] + moved[at]
            same = (self.sums[a + step] - self.sums[a]) * scale[at] == self.sums[b + step] - self.sums[b]
            moved[at[same]] += step
        x[row, column] += moved
        return x


def _links(batches: Iterator[pa.RecordBatch], lost: int) -> Iterator[pa.RecordBatch]:
    """Pairs ``a``, ``b`` of close lines that connect each bucket's groups, without a pair too many."""
    for rows, starts, counts in _whole_buckets(batches):
        lines, line = _Lines(rows["words"], lost), rows["line"].to_numpy()
        place = mix(mix(rows["key"].to_numpy().view(np.uint64)) + rows["group"].to_numpy().view(np.uint64))
        _, first, member = np.unique(place, return_index=True, return_inverse=True)
        group = first[member]  # the first row of the same group in the same bucket
        behind = np.repeat(starts + counts, counts) - np.arange(len(line)) - 1
        at, step, links = np.flatnonzero(behind), 1, []
        while len(at):
            apart = at[group[at] != group[at + step]]
            joined = False
            for i in apart[lines.close(apart, apart + step)].tolist():
                a, b = _root(group, i), _root(group, i + step)
                if a != b:
                    group[max(a, b)] = min(a, b)
                    links.append((i, i + step))
                    joined = True
            if joined:
                while (group[group] != group).any():
                    group = group[group]
                whole = np.minimum.reduceat(group, starts) == np.maximum.reduceat(group, starts)
                at = at[~np.repeat(whole, counts)[at]]
            step += 1
            at = at[behind[at] >= step]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(line[ends[:, 0]]), pa.array(line[ends[:, 1]])], ["a", "b"])


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = int(group[i])
    return i


def _groups(lines: DataFrame, lost: int) -> DataFrame:
    """``node`` and ``component`` of every line that is close to another."""
    keyed = lines.select(F.explode("keys").alias("key"), "line").repartition("key").sortWithinPartitions("key", "line")
    shared = saved(keyed.mapInArrow(_shared_keys, "key long, line long").distinct(), "shared-keys")
    largest = shared.groupBy("line").agg(F.max("key").alias("key"))
    # Read anew from ``lines`` for each search, as a second copy of all words takes much room.
    found = lines.select("line", "parity", "words").filter("length(words) > 0").repartition("line").distinct()

    def links(buckets: DataFrame) -> DataFrame:
        buckets = buckets.repartition("key").sortWithinPartitions("key", F.length("words"), "line")
        return saved(buckets.mapInArrow(lambda batches: _links(batches, lost), "a long, b long"), "line-links")

    near = links(found.join(largest, "line").select("key", "line", "words", F.col("line").alias("group")))
    groups = saved(connected_components(near), "line-groups")
    size = (F.length("words") / 2).cast("long").alias("size")
    known = found.select("line", "parity", size).join(groups, F.col("line") == F.col("node"), "left")
    known = known.select("line", "parity", "size", F.coalesce("component", "line").alias("group"))
    rest = shared.join(known, "line").repartition("key").sortWithinPartitions("key", "line")
    rest = rest.mapInArrow(lambda batches: _unsettled(batches, lost), "key long, line long, group long").distinct()
    across = links(rest.join(found.select("line", "words"), "line"))
    return connected_components(groups.toDF("a", "b").union(across))


def repeated_lines(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line that repeats an earlier one.

    Lines belong to one group if a chain of pairs connects them whose edit distance
    in words is at most ``1 - min_similarity`` of the longer line. The occurrence with the
    smallest (doc_id, line_no) stays; all others are returned. Lines without letters
    or digits are never repeats, null texts have no lines, and rows without doc_id
    are left out. doc_id must be unique.
    """
    known = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lost = round((1 - min_similarity) * WHOLE)
    common = _commonness(known)
    kind = f"doc_id {id_type}, line_no long, line long, parity long, words binary, keys array<long>"
    lines = saved(known.mapInArrow(lambda batches: _lines(batches, lost, common), kind), "lines")
    groups = _groups(lines, lost)
    here = F.struct("doc_id", "line_no")
    placed = lines.select("doc_id", "line_no", "line").join(groups, F.col("line") == F.col("node"), "left")
    placed = saved(placed.select("doc_id", "line_no", F.coalesce("component", "line").alias("group")), "grouped-lines")
    several = placed.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select("group")
    repeats = placed.join(several, "group", "left_semi")
    keeper = repeats.groupBy("group").agg(F.min(here).alias("keeper"))
    return repeats.join(keeper, "group").filter(here != F.col("keeper")).select("doc_id", "line_no")


def line_repeats_by_document(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Per document ``doc_id``, ``n_lines`` and ``repeated``: the numbers of its lines to remove, in order."""
    repeats = repeated_lines(docs, min_similarity).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("r"))
    joined = F.replace("text", F.lit("\n"), F.lit(""))
    n_lines = F.coalesce(F.octet_length("text") - F.octet_length(joined) + 1, F.lit(0))
    counted = docs.select("doc_id", n_lines.alias("n_lines"))
    return counted.join(repeats, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("r", F.array().cast("array<long>")).alias("repeated")
    )


def without_repeated_lines(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """``docs`` with every repeated line taken out of ``text``."""
    repeats = repeated_lines(docs, min_similarity).groupBy(F.col("doc_id").alias("_id"))
    joined = docs.join(repeats.agg(F.collect_set("line_no").alias("_out")), F.col("doc_id") == F.col("_id"), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_out", i.cast("long")))
    text = F.when(F.col("_out").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).select(*docs.columns)
