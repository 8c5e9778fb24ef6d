"""Packing of tokenised documents into training sequences of a fixed length.

Sequences are filled by best two fit. A sequence takes the longest piece left,
then the longest that fits, until none does. If room is left, its smallest
piece goes back in exchange for two others that fill the room better.

Pieces are packed in large groups, each by one task. A group loses at most its
last few sequences' room, so the total stays within a small fraction of what
packing everything together gives, whatever the corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from netsift.llm.tokens import encoded
from netsift.session import materialized

GROUP = 50_000


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def _tokenised(tokenizer: str, end: int, capacity: int) -> Callable:
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for doc, ids in encoded(batches, tokenizer, end):
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append((doc, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), part.view(np.int32)))
                size += len(part)
            if size > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def token_pieces(documents: DataFrame, tokenizer: str, end: int = 0, capacity: int = 2048) -> DataFrame:
    """The token ids of each document's text and the id `end`, cut only where they exceed `capacity`.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers) and
    ids. A null or empty text is one piece with the end id alone.
    """
    return documents.select("doc_id", "text").mapInArrow(_tokenised(tokenizer, end, capacity), PIECES)


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of at most `capacity`, as lists of indices into `lengths` (each 1 to `capacity`)."""
    at: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, n in enumerate(lengths.tolist()):
        at[n].append(i)
    free = sum(1 << n for n, held in enumerate(at) if held)
    mirror = sum(1 << (capacity - n) for n, held in enumerate(at) if held)

    def take(n: int) -> int:
        nonlocal free, mirror
        i = at[n].pop()
        if not at[n]:
            free ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return i

    def put(n: int, i: int) -> None:
        nonlocal free, mirror
        at[n].append(i)
        free |= 1 << n
        mirror |= 1 << (capacity - n)

    def pair(most: int, least: int) -> tuple[int, int] | None:
        """Lengths of two free pieces with the largest sum from `least` to `most`."""
        for total in range(most, least - 1, -1):
            both = free & (mirror >> (capacity - total))
            while both:
                n = both.bit_length() - 1
                if 2 * n != total or len(at[n]) > 1:
                    return n, total - n
                both ^= 1 << n
        return None

    bins = []
    while free:
        held, room = [], capacity
        while fits := free & ((2 << room) - 1):
            n = fits.bit_length() - 1
            held.append((n, take(n)))
            room -= n
        if room and free and len(held) > 1:
            n, i = held[-1]
            if two := pair(room + n, n + 1):
                held[-1:] = [(m, take(m)) for m in two]
                put(n, i)
        bins.append([i for _, i in held])
    return bins


def _packed(capacity: int, names: list[str], group: int | None = None) -> Callable:
    """Packs all pieces of a task together, or `group` of them at a time."""

    def placed(held: list[pa.RecordBatch], first: int) -> tuple[pa.Table, int]:
        table = pa.Table.from_batches(held).combine_chunks()
        lengths = table.column("length").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        bins = best_two_fit(lengths, capacity)
        for k, members in enumerate(bins):
            sequence[members] = first + k
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        columns = [*(table.column(n) for n in names), pa.array(sequence), pa.array(offset)]
        return pa.Table.from_arrays(columns, names=[*names, "sequence_id", "offset"]), first + len(bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            if group and sum(b.num_rows for b in held) >= group:
                table, first = placed(held, first)
                yield from table.to_batches(2000)
                held = []
        if held:
            yield from placed(held, first)[0].to_batches(2000)

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group: int = GROUP) -> DataFrame:
    """`pieces` with sequence_id and offset: each piece's sequence and its place there.

    `pieces` has a long column `length` of 1 to `capacity`; its other columns go
    along, except older ones named sequence_id or offset. `group` is how many
    pieces one task packs together. Equal lengths may change places between runs.
    """

    def build(stage: Callable) -> DataFrame:
        names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
        written = stage(pieces.select(*names), "pieces")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema) + ", sequence_id long, offset long"
        dealt = written.repartition(max(1, -(-written.count() // group)))
        return dealt.mapInArrow(_packed(capacity, names), schema)

    return materialized(pieces.sparkSession, "packed", build)


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 0, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenise `documents` (doc_id, text) and pack them into sequences of at most `capacity` ids.

    Returns the columns of `token_pieces`, sequence_id and offset. A null or
    empty text is one piece with the end id alone, a long one several pieces;
    an empty table gives an empty one. With their ids, pieces are packed in the
    tasks that tokenise them, so that the ids are written once; without, all
    tasks' pieces are dealt into large groups, which leaves fewer gaps.
    """
    if not with_ids:
        return pack_pieces(token_pieces(documents, tokenizer, end, capacity).drop("ids"), capacity)
    tokenised = _tokenised(tokenizer, end, capacity)
    packed = _packed(capacity, [column.split()[0] for column in PIECES.split(", ")], GROUP // 4)
    # One step for both, so that a task needs one Python process and the ids stay in it.
    return documents.select("doc_id", "text").mapInArrow(lambda batches: packed(tokenised(batches)), f"{PIECES}, sequence_id long, offset long")
