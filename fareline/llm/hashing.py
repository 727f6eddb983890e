"""Vectorised hashes of the words and word windows of Arrow text columns."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK_BYTES = 1 << 20
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's bounds in them; a null text is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, limit: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together; a longer text is alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``text``, to bound what a worker holds."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for first, last in chunks(np.cumsum(np.concatenate(([0], sizes)), dtype=np.int64), limit):
            yield batch.slice(first, last - first)


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Bytes inside words: all but ASCII white space, or only ASCII letters and digits and all other characters.
WORDS = ~_members((9, 13), (32, 32))
PLAIN_WORDS = _members((48, 57), (65, 90), (97, 122), (128, 255))


# First bytes of Chinese characters and Japanese syllables in UTF-8; no other byte of a character has these values.
_UNSPACED = _members((0xE3, 0xE9))


def word_hashes(column: pa.Array, members: np.ndarray = WORDS, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, A-Z folded to a-z, and each text's bounds among the words.

    Words are runs of the bytes in ``members``. With ``unspaced``, every character of
    Chinese and Japanese, which put no spaces between words, is a word of its own.
    """
    data, bounds = text_bytes(column)
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in chunks(bounds):
        part, cut = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        found, starts = _words_of(part, cut, members, unspaced)
        hashes.append(found)
        counts.append(np.diff(np.searchsorted(starts, cut)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _words_of(data: np.ndarray, cut: np.ndarray, members: np.ndarray, unspaced: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = members[data]
    alone = np.flatnonzero(_UNSPACED[data]) if unspaced else np.zeros(0, np.int64)
    marks = alone[(data[alone] == 0xE3) & (data[np.minimum(alone + 1, len(data) - 1)] == 0x80)]  # their punctuation
    for k in range(3):
        inside[marks + k] = False
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    for edge in (alone, alone[alone + 3 < len(data)] + 3):  # a word begins at such a character and after it
        begins[edge] = inside[edge]
    rims = cut[:-1][cut[:-1] < len(data)]
    begins[rims] = inside[rims]
    starts = np.flatnonzero(begins)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    # The first byte of a word counts once, the next _BASE times and so on: powers by the place in
    # ``data``, taken back by the place where the word starts.
    terms = (data.astype(np.uint64) + _U(1)) * _powers(_BASE, len(data))
    terms *= inside
    return mix(np.add.reduceat(terms, starts) * _powers(_INVERSE, len(data))[starts]), starts


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, which are kept for chunks of the usual size."""
    return _usual_powers(base)[:count] if count <= _CHUNK_BYTES else _all_powers(base, count)


def _all_powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.append(_U(1), np.full(count - 1, base)))


@functools.cache
def _usual_powers(base: np.uint64) -> np.ndarray:
    return _all_powers(base, _CHUNK_BYTES)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows of each text, and each text's bounds among them.

    A text with fewer words has one window, its whole sequence; without words it has none.
    """
    counts = np.diff(bounds)
    windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.concatenate(([0], np.cumsum(windows)))
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], windows)
    last = np.repeat(bounds[1:], windows)
    padded = np.append(words, np.zeros(width, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * _BASE + np.where(at + k < last, padded[at + k], _U(k + 1))
    return mix(total), ends
