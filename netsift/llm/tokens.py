"""Token ids of whole texts, by the tokenizers library.

A corpus repeats its words, so each task encodes a distinct word once and puts
texts together from the ids of their words. This is exact for tokenizers that
drop white space and never merge across it, or across the border between an
ASCII letter and an ASCII digit or sign; tests compare it with whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from netsift.llm.words import LOWER_CODES, Spans, Words, found_at, gather, text_slices

KEPT_WORDS = 1_500_000
AT_ONCE = 10_000
TOGETHER = 200
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = 1
KINDS[[b for b in range(33, 127) if not chr(b).isalpha() and chr(b) != "'"]] = 2


class UnitTokens:
    """Token ids of texts, put together from the ids of their distinct units.

    A unit is a part of a text that gets the same ids wherever it stands. The
    subclasses say how a text falls into units and how new ones are encoded.
    At most KEPT_WORDS units are remembered.
    """

    def __init__(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.starts = self.counts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def units(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        """The units of all texts and their hashes."""
        raise NotImplementedError

    def ids_of(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units one after another, and how many each has."""
        raise NotImplementedError

    def _learn(self, hashes: np.ndarray, units: list[str]) -> None:
        # The library's results are large, so few are held at once.
        parts = [self.ids_of(units[i : i + AT_ONCE]) for i in range(0, len(units), AT_ONCE)]
        ids, count = (np.concatenate(x) for x in zip(*parts))
        start = len(self.ids) + np.cumsum(count) - count
        order = np.argsort(every := np.concatenate([self.hashes, hashes]))
        self.hashes = every[order]
        self.starts = np.concatenate([self.starts, start])[order]
        self.counts = np.concatenate([self.counts, count])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (with the end last)."""
        units, hashes = self.units(texts)
        if not len(hashes):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes, distinct = pd.factorize(hashes)
        new = ~found_at(self.hashes, distinct)[1]
        if len(self.hashes) + new.sum() > KEPT_WORDS:
            UnitTokens.__init__(self)
            new[:] = True
        if new.any():
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            at, data = first[new], units.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(units.starts[at].tolist(), units.ends[at].tolist())])
        row = np.searchsorted(self.hashes, distinct)[codes]
        counts = self.counts[row]
        return self.ids[gather(self.starts[row], counts)], np.concatenate([[0], np.cumsum(counts)])[units.first]


class WordTokens(UnitTokens):
    """Encodes with the tokenizer file at `path`, which drops white space and ignores the case of A-Z."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def units(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        words = Words(texts, KINDS)
        return words, words.hashes(LOWER_CODES)

    def ids_of(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = [units[i : i + TOGETHER] for i in range(0, len(units), TOGETHER)]
        ids, counts = [], []
        for line, found in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            begins = np.cumsum([0, *(len(w) + 1 for w in line)])
            owner = np.searchsorted(begins, [a for a, _ in found.offsets], "right") - 1
            counts.append(np.bincount(owner, minlength=len(line)))
            ids.append(np.array(found.ids, np.uint32))
        return np.concatenate(ids), np.concatenate(counts)


#: One encoder for each tokenizer file that this process has used, so later tasks find its words known.
_LOADED: dict[str, WordTokens] = {}


def encoded(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of each document, `end` added to the ids of each; a null text counts as empty."""
    if path not in _LOADED:
        _LOADED[path] = WordTokens(path)
    tokens = _LOADED[path]
    for batch in text_slices(batches):
        ids, bounds = tokens.encode(batch.column("text"))
        for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
            yield doc, np.append(ids[a:b], np.uint32(end))
