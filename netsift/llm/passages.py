"""Removal of passages that already stand elsewhere in a corpus.

A passage is a window of consecutive words. Every window has a minimiser: the
run of a few words in it that hashes lowest. Equal windows have equal
minimisers, and neighbouring windows mostly share theirs, so such windows
travel together as one packed string to the bucket of their minimiser. There
the windows are sorted and compared as text.

Two passes over the texts keep the shuffle small. The first finds which
minimisers occur at more than one place; only windows around those can be
repeated. The second resolves repeats within a task before it sends anything,
so a passage that a third of all texts hold reaches its bucket once per task
slice instead of once per text. Windows around a very common minimiser do not
share its bucket: each goes to one of its own, named by the window's hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.words import Words, mix, text_slices, window_hashes

MINIMISER_WORDS = 8
FLUSH = 2_000_000
#: A minimiser at more places than this is common.
COMMON = 1000
#: Pieces of a bucket that are held before repeats among them are settled.
MOST_PIECES = 20_000
PIECES = pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("packed", pa.binary())])
RANGES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int64())])


class Windows:
    """The windows of `length` words in a slice of texts.

    Window i starts at word `starts[i]` of the slice; the word run at `places[i]`
    is its leftmost lowest-hashed one, with the hash `minimisers[i]`.
    """

    def __init__(self, words: Words, length: int):
        self.hashes = words.hashes()
        run = min(MINIMISER_WORDS, length)
        self.starts = self.places = np.empty(0, np.int64)
        self.minimisers = np.empty(0, np.uint64)
        if len(self.hashes) < length:
            return
        runs = window_hashes(self.hashes, run)
        lowest = np.lib.stride_tricks.sliding_window_view(runs, length - run + 1).argmin(axis=1)
        text_end = np.repeat(words.first[1:], np.diff(words.first))
        starts = np.arange(len(lowest))
        whole = starts + length <= text_end[: len(lowest)]
        self.starts = starts[whole]
        self.places = self.starts + lowest[whole]
        self.minimisers = runs[self.places]


def _minimiser_counts(length: int) -> Callable:
    """Each minimiser with the number of places where it occurs, per part of a task."""
    schema = pa.schema([("minimiser", pa.int64()), ("places", pa.int64())])

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in text_slices(batches):
            found = Windows(Words(batch.column("text")), length)
            parts.append(found.minimisers[np.diff(found.places, prepend=-1) != 0])
            size += len(parts[-1])
            if size > FLUSH:
                yield counted(parts)
                parts, size = [], 0
        if parts:
            yield counted(parts)

    return run


def _pieces(length: int, filter_bits: int, tables: object) -> Callable:
    """Windows around repeated minimisers: those that repeat an earlier window of
    the slice as bare ranges, the others packed as text for their bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, common = tables.value
        for batch in text_slices(batches):
            words = Words(batch.column("text"))
            found = Windows(words, length)
            slot = found.minimisers & np.uint64((1 << filter_bits) - 1)
            cell, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
            near = np.flatnonzero(repeated[cell] >> bit & np.uint64(1))
            if not len(near):
                continue
            starts, places, minimisers = found.starts[near], found.places[near], found.minimisers[near]
            text = np.searchsorted(words.first, starts, "right") - 1
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)[text]
            at = starts - words.first[text]

            one, two = window_hashes(found.hashes, length)[starts], window_hashes(mix(~found.hashes), length)[starts]
            order = np.lexsort((at, doc, two, one))
            known = np.zeros(len(near), bool)
            known[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])

            alone = ~known & (common[cell[near]] >> bit[near] & np.uint64(1) == 1)

            # A run goes on while windows follow each other, share the minimiser's place and are alike in `known`.
            same = (np.diff(starts) == 1) & (np.diff(text) == 0) & (known[1:] == known[:-1]) & ((np.diff(places) == 0) | known[1:])
            same &= ~(alone[1:] | alone[:-1])
            first = np.concatenate([[0], np.flatnonzero(~same) + 1])
            count = np.diff(np.append(first, len(near)))
            joined, offsets = words.joined()
            low, high = offsets[starts[first]], offsets[starts[first] + count + length - 1] - 1
            packed = [None if k else joined[a:b] for k, a, b in zip(known[first].tolist(), low.tolist(), high.tolist())]
            # Ranges that are settled go to any bucket, by document, so that none gets them all.
            bucket = np.where(known, mix(doc.astype(np.uint64)), np.where(alone, one, minimisers))[first]
            columns = [bucket.view(np.int64), doc[first], at[first], count]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(packed, pa.binary())], schema=PIECES)

    return run


def sorted_windows(pieces: list[tuple[int, int, bytes]], length: int) -> tuple[list[tuple[int, int, bytes]], list[tuple[int, int]]]:
    """The first of each distinct window in the packed pieces of one bucket, as a
    piece of its own, and (doc_id, start) of all the others."""
    windows = []
    for doc, start, packed in pieces:
        begins = list(accumulate((len(word) + 1 for word in packed.split(b" ")), initial=0))
        windows += [(packed[low : high - 1], doc, start + i) for i, (low, high) in enumerate(zip(begins, begins[length:]))]
    windows.sort()
    firsts, later, last = [], [], None
    for window, doc, start in windows:
        if window == last:
            later.append((doc, start))
        else:
            firsts.append((doc, start, window))
        last = window
    return firsts, later


def _repeats(length: int) -> Callable:
    """Ranges of repeated windows, from pieces that arrive sorted by minimiser and from settled ranges."""

    def found(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        bucket, pieces, most = None, [], MOST_PIECES
        for minimiser, windows, *piece in rows:
            if piece[2] is None:
                yield from ((piece[0], piece[1] + i) for i in range(windows))
                continue
            if minimiser != bucket:
                if len(pieces) > 1:
                    yield from sorted_windows(pieces, length)[1]
                bucket, pieces, most = minimiser, [], MOST_PIECES
            pieces.append(piece)
            if len(pieces) > most:
                pieces, later = sorted_windows(pieces, length)
                most = len(pieces) + max(len(pieces), MOST_PIECES)
                yield from later
        if len(pieces) > 1:
            yield from sorted_windows(pieces, length)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("minimiser", "windows", "doc_id", "start", "packed"))))
        held: list[tuple[int, int]] = []
        for item in found(rows):
            held.append(item)
            if len(held) == 50_000:
                yield _ranges(held)
                held = []
        if held:
            yield _ranges(held)

    return run


def _ranges(windows: list[tuple[int, int]]) -> pa.RecordBatch:
    """Windows as ranges, neighbours joined."""
    doc, start = np.array(sorted(windows), np.int64).T
    first = np.concatenate([[0], np.flatnonzero((np.diff(doc) != 0) | (np.diff(start) != 1)) + 1])
    return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(start[first]), pa.array(np.diff(np.append(first, len(doc))), pa.int64())], schema=RANGES)


def _without(length: int, names: list[str]) -> Callable:
    """Texts without the words that their `ranges` cover, and counts of all and of removed words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts, words = batch.column("text"), Words(batch.column("text"))
            total = np.diff(words.first)
            removed = np.zeros(len(total), np.int64)
            changed = {}
            for t, ranges in enumerate(batch.column("ranges").to_pylist()):
                if ranges:
                    gone = np.zeros(total[t] + 1, np.int64)
                    np.add.at(gone, [r["start"] for r in ranges], 1)
                    np.add.at(gone, [r["start"] + r["windows"] + length - 1 for r in ranges], -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    removed[t] = gone.sum()
                    bounds = np.concatenate([[words.offsets[t]], words.starts[words.first[t] : words.first[t + 1]], [words.offsets[t + 1]]])
                    keep = np.repeat(np.concatenate([[True], ~gone]), np.diff(bounds))
                    changed[t] = words.data[words.offsets[t] : words.offsets[t + 1]][keep].tobytes().decode()
            if changed:
                texts = pa.array([changed.get(t, old) for t, old in enumerate(texts.to_pylist())], texts.type)
            values = {"text": texts, "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([values[n] if n in values else batch.column(n) for n in names], names=names)

    return run


def remove_repeated_passages(documents: DataFrame, length: int = 20, filter_bits: int = 27) -> DataFrame:
    """`documents` without each word that lies in a window of `length` words which
    also starts earlier: in a document with a smaller doc_id, or further up in the
    same one. Windows are judged on the texts as given, not on what is left.

    Returns all columns, `text` being what is left of it, with the long columns
    n_words and n_removed in place of any of those names. White space between
    words that stay is kept. A null text stays null and has no words; an empty
    table gives an empty one. doc_id is a whole number without repeats.

    `filter_bits` is the size (as a power of two) of the two bit tables, of repeated
    and of common minimisers, that each task gets. A fuller table only lets more windows
    travel to their buckets; it never changes the result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    counts = texts.mapInArrow(_minimiser_counts(length), "minimiser long, places long").groupBy("minimiser").agg(F.sum("places").alias("places"))
    slot = F.col("minimiser").bitwiseAND((1 << filter_bits) - 1)
    bit = F.expr("shiftleft(1L, int(minimiser & 63))")
    cells = counts.where("places > 1").groupBy(F.shiftright(slot, 6).alias("cell"))
    cells = cells.agg(F.bit_or(bit).alias("repeated"), F.bit_or(F.when(F.col("places") > COMMON, bit).otherwise(0)).alias("common")).toArrow()
    tables = np.zeros((2, 1 << (filter_bits - 6)), np.uint64)
    for table, name in zip(tables, ("repeated", "common")):
        table[cells.column("cell").to_numpy()] = cells.column(name).to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(tables)

    pieces = texts.mapInArrow(_pieces(length, filter_bits, shared), "minimiser long, doc_id long, start long, windows long, packed binary")
    ranges = pieces.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(_repeats(length), "doc_id long, start long, windows long")
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges")).withColumnRenamed("doc_id", "_doc")

    others = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    names = [*others, "n_words", "n_removed"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*others).schema) + ", n_words long, n_removed long"
    joined = documents.select(*others).join(ranges, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return joined.mapInArrow(_without(length, names), schema)
