"""Words of whole texts as numpy arrays, for tasks that read Arrow batches.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are handled as one byte array per slice of a
batch, so no Python object is made per word, and a slice holds a few MB
whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so nothing collides)."""
    v = values ^ (values >> np.uint64(33))
    v = v * np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v = v * np.uint64(0xC4CEB9FE1A85EC53)
    return v ^ (v >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_CODES = BYTE_CODES[LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(int(BASE), 1), _powers(pow(int(BASE), -1, 1 << 64), 1)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for at least `n` places."""
    if len(_POWERS[0]) < n:
        size = max(n, HASH_BYTES + 1)
        _POWERS[:] = [_powers(int(BASE), size), _powers(pow(int(BASE), -1, 1 << 64), size)]
    return _POWERS


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """64-bit hash of each byte span of `data`; the spans are in order and apart.

    `codes` gives each byte's value, so a table that maps A-Z as a-z hashes
    without regard to ASCII case.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BYTES, "right")))
        piece = data[base : int(ends[j - 1])]
        power, inverse = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * power[: len(piece)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` word hashes, in order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for k in range(length):
        total = total * BASE + words[k : k + n]
    return mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets; a null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Spans:
    """Parts of a column of texts: `data` holds all bytes, part i is
    `data[starts[i]:ends[i]]`, and text t has the parts `first[t]` to `first[t + 1] - 1`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, codes)


class Words(Spans):
    """The words of a column of texts. With `kinds`, a word also ends between a
    byte of kind 1 and one of kind 2. `between` marks the bytes that are in no word."""

    def __init__(self, texts: pa.Array, kinds: np.ndarray | None = None, between: np.ndarray = IS_SPACE):
        self.data, self.offsets = text_bytes(texts)
        inside = ~between[self.data]
        begins, last = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        if kinds is not None:
            kind = kinds[self.data]
            cut = (kind[1:] | kind[:-1]) == 3
            begins[1:] |= cut
            last[:-1] |= cut
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and the place where each begins."""
        lengths = self.ends - self.starts
        places = np.concatenate([[0], np.cumsum(lengths + 1)])
        is_word = np.ones(places[-1], bool)
        is_word[places[1:] - 1] = False
        out = np.full(places[-1], 0x20, np.uint8)
        out[is_word] = self.data[~IS_SPACE[self.data]]
        return out.tobytes(), places


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of at most `size` text bytes, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(low, high - low)
            low = high


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at `starts` and hold `counts` places each."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) if total else np.empty(0, np.int64)
    return np.arange(total, dtype=np.int64) + shift.astype(np.int64)


def packed_grams(codes: np.ndarray, bounds: np.ndarray, order: int, bits: int) -> np.ndarray:
    """For each place, the code there and the `order` - 1 before it as one number.

    The newest code takes the lowest `bits` bits. Text t has the places
    `bounds[t]` to `bounds[t + 1] - 1`; before its first code stand zeros.
    """
    grams = codes.astype(np.uint64)
    starts, ends = bounds[:-1, None], bounds[1:, None]
    for back in range(1, order):
        older = np.zeros(len(codes), np.uint64)
        older[back:] = codes[: max(0, len(codes) - back)]
        edge = starts + np.arange(back)
        older[edge[edge < ends]] = 0
        grams |= older << np.uint64(bits * back)
    return grams


def found_at(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of `values` in the sorted `table`, and whether each is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
