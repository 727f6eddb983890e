"""Exact tokenization of whole texts with a cache of text units.

Byte-level BPE never merges across a space that stands between two other
characters, so a text can be cut there and each piece encoded on its own. Most
pieces recur, so each Python worker keeps what it has encoded last.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space, as the tokenizers' split patterns understand \s.
_SPACE = "\t-\r \x85\xa0  -     　"
_UNITS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# A space or line end that belongs to a longer run of white space or ends the text.
_RUN = f"[ \n](?:[{_SPACE}]|$)"
# Marks a unit that stands for itself, without the space that others begin with.
_BARE = "\0"

BATCH_BYTES = 1 << 18
# So many units a worker keeps, at about 50 bytes each.
KNOWN_UNITS = 600_000


def tokenizer_path(name: str) -> str:
    """An absolute path as it is; another name inside the folder TOKENIZER_DIR of this process."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterable[list[str]]:
    """Batches of about ``limit`` characters each; a longer text is a batch of its own."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text) > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 8
    if batch:
        yield batch


def _unit(text: str) -> str:
    """A piece of text as a unit: without its space, or marked if it has none."""
    return text[1:] if text[0] == " " and not text.isspace() else _BARE + text


def _picked(ids: np.ndarray, sizes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Of ``ids``, which are runs of these ``sizes``, the runs at each ``place``, one after the other."""
    starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
    return ids[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class UnitEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, unit by unit.

    ``measure`` turns an array of ids into the value to return and ``total`` joins
    the values of a text's parts: their number, or the ids themselves. Results
    equal those of encoding each text whole.
    """

    def __init__(self, path: str, measure: Callable, total: Callable):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.measure, self.total = measure, total
        self.specials = [_BARE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.widths = self._widths()
        # The units met last, newest first, with the number of ids of each and all their ids.
        self.units = pa.array([], pa.large_string())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _widths(self) -> np.ndarray | None:
        """The bytes that each id stands for; None if the tokenizer is of another kind, which takes texts whole."""
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import ByteLevel

        split, model = self.tokenizer.pre_tokenizer, self.tokenizer.model
        if not isinstance(split, ByteLevel) or split.add_prefix_space or self.tokenizer.normalizer is not None:
            return None
        vocabulary = self.tokenizer.get_vocab()
        if not isinstance(model, BPE) or model.continuing_subword_prefix or model.end_of_word_suffix:
            return None
        if not vocabulary.keys() >= set(ByteLevel.alphabet()):
            return None
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return widths

    def encode(self, texts: list[str]) -> list:
        """The total of each text."""
        by_unit = [self.widths is not None and not any(s in text for s in self.specials) for text in texts]
        found = iter(self._by_units([text for text, cut in zip(texts, by_unit, strict=True) if cut]))
        ids = (next(found) if cut else self._whole(text) for text, cut in zip(texts, by_unit, strict=True))
        return [self.total([self.measure(part)]) for part in ids]

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _by_units(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        # Spaces and line ends are where most texts can be cut; those with longer runs are cut by the full pattern.
        runs = pc.match_substring_regex(pa.array(texts, pa.large_string()), _RUN).to_numpy(zero_copy_only=False)
        plain = [_BARE + text.replace("\n", " \n") for text, run in zip(texts, runs, strict=True) if not run]
        split = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
        rest = [[_unit(u) for u in _UNITS.findall(text)] for text, run in zip(texts, runs, strict=True) if run]
        split = pa.concat_arrays([split, pa.array(rest, split.type)])

        units = split.flatten().dictionary_encode()
        sizes, ids = self._known(units.dictionary)
        place = units.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[place]))[split.offsets.to_numpy()]
        ids = _picked(ids, sizes, place)
        order = np.argsort(np.argsort(runs, kind="stable"))
        return [ids[ends[k] : ends[k + 1]] for k in order.tolist()]

    def _known(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each of these units, which all differ, and their ids; those of others may follow."""
        place = pc.index_in(units, value_set=self.units).fill_null(-1).to_numpy()
        new = place < 0
        new_sizes, new_ids = self._encoded(units.filter(pa.array(new)))
        rest = np.ones(len(self.units), bool)
        rest[place[~new]] = False
        rest = np.flatnonzero(rest)[: max(0, KNOWN_UNITS - len(units))]
        place = np.append(np.where(new, len(self.units) + np.cumsum(new) - 1, place), rest)
        sizes = np.append(self.sizes, new_sizes)
        self.ids = _picked(np.append(self.ids, new_ids), sizes, place)
        self.units, self.sizes = pa.concat_arrays([units, self.units.take(pa.array(rest))]), sizes[place]
        return self.sizes, self.ids

    def _encoded(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each unit and all their ids, from the tokenizer.

        It gets many units as one text. The bytes behind the ids tell where each unit ends.
        """
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
        for first in range(0, len(units), 1 << 14):
            part = units.slice(first, 1 << 14).to_numpy(zero_copy_only=False)
            texts = [u if u[0] in "\0\n" else " " + u for u in part]
            codes = self.tokenizer.encode_batch_fast("".join(texts).split(_BARE), add_special_tokens=False)
            found = np.concatenate([np.array(code.ids, "<u4") for code in codes])
            widths = pc.binary_length(pa.array(texts, pa.large_string())).to_numpy()
            ends = np.cumsum(widths - [text[0] == _BARE for text in texts])
            sizes.append(np.diff(np.searchsorted(np.cumsum(self.widths[found]), ends, "right"), prepend=0))
            ids.append(found)
        return np.concatenate(sizes), np.concatenate(ids)
