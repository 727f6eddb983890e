"""Style features of texts, computed for whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fareline.llm.hashing import chunks, text_bytes, window_hashes, word_hashes

FEATURES = [
    "log_words",
    "word_length",
    "words_per_line",
    "symbols",
    "upper",
    "digits",
    "stops",
    "exclamations",
    "pipes",
    "distinct_words",
    "distinct_pairs",
    "repeated_next",
]

_CLASSES = {
    "symbols": b"#*$%&<>=+~^_{}[]\\@",
    "upper": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "stops": b".,;:?",
    "exclamations": b"!",
    "pipes": b"|",
    "lines": b"\n",
    "space": b" \t\n\v\f\r",
    "continuation": bytes(range(128, 192)),
}
_LOWER_LETTERS = bytes(range(97, 123)) + bytes(range(192, 256))


def _distinct(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(values[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], float)


def text_features(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; a null text counts as empty, all 0."""
    data, bounds = text_bytes(column)
    counts = {name: np.zeros(len(column)) for name in [*_CLASSES, "letters"]}
    for first, last in chunks(bounds):
        part = data[bounds[first] : bounds[last]]
        cut = bounds[first : last + 1] - bounds[first]
        for name, members in [*_CLASSES.items(), ("letters", _LOWER_LETTERS)]:
            table = np.zeros(256, np.uint8)
            table[list(members)] = 1
            running = np.concatenate(([0], np.cumsum(table[part], dtype=np.int64)))
            counts[name][first:last] = np.diff(running[cut])
    words, at = word_hashes(column)
    n_words = np.diff(at).astype(float)
    pairs, pair_at = window_hashes(words, at, 2)
    same_next = np.zeros(len(words) + 1)
    same_next[1 : len(words)] = np.cumsum(words[1:] == words[:-1])
    same_next[len(words) :] = same_next[len(words) - 1] if len(words) else 0
    filled = np.maximum(n_words, 1)
    chars = np.diff(bounds) - counts["space"] - counts["continuation"]
    letters = np.maximum(counts["letters"] + counts["upper"], 1)
    shares = {
        "log_words": np.log1p(n_words),
        "word_length": chars / filled,
        "words_per_line": n_words / (counts["lines"] + 1),
        "upper": counts["upper"] / letters,
        "distinct_words": _distinct(words, at) / filled,
        "distinct_pairs": _distinct(pairs, pair_at) / filled,
        "repeated_next": (same_next[np.maximum(at[1:] - 1, 0)] - same_next[at[:-1]]).clip(0) / filled,
    }
    return np.column_stack([shares[f] if f in shares else counts[f] / filled for f in FEATURES])
