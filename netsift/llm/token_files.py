"""Token files from which single documents can be read.

A file holds zstandard frames that decode on their own, followed by a seek
table in the format's public seekable layout: for each frame its packed size,
its full size and the low half of the full data's XXH64 checksum. Frame i holds the
ids of document i as little-endian unsigned 32-bit numbers; the last frame lists
the doc_ids (little-endian 64-bit). A reader needs the table and the frames that
it is asked for, nothing else.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.shared_files import new_file, open_file
from netsift.llm.tokens import encoded
from netsift.session import work_dir, write_table

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80


class FrameWriter:
    """Writes frames to `out` and, at the end, their seek table."""

    def __init__(self, out: object):
        self.out, self.entries, self.packer = out, [], zstandard.ZstdCompressor(level=3)

    def write(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.entries.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads single frames of `source`, a file open at any place."""

    def __init__(self, source: object):
        self.source = source
        size = source.seek(0, 2)
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        source.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(source.read(12 * count), "<u4").reshape(count, 3)
        self.places = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, frame: int) -> bytes:
        packed, full, checksum = self.table[frame].tolist()
        self.source.seek(int(self.places[frame]))
        data = self.unpacker.decompress(self.source.read(packed), max_output_size=full) if full else b""
        if len(data) != full or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return data

    def documents(self) -> np.ndarray:
        return np.frombuffer(self.read(len(self.table) - 1), "<i8")


def _write(folder: str, tokenizer: str, end: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total = [], 0
        with new_file(folder, ".tokens.zst") as (path, file):
            writer = FrameWriter(file)
            for doc, ids in encoded(batches, tokenizer, end):
                docs.append(doc)
                total += len(ids)
                writer.write(ids.astype("<u4").tobytes())
            writer.write(np.array(docs, "<i8").tobytes())
            writer.close()
        if docs:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc": [docs[0]], "documents": [len(docs)], "tokens": [total]})

    return run


def write_token_files(documents: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """Write the token ids of all texts, each followed by the id `end`, in ascending doc_id order.

    Returns the written list of files, one row each: path, first_doc, documents,
    tokens and tokens_before (ids in all earlier files). Files without documents
    are not listed. A null text counts as empty; doc_id is a whole number
    without nulls. Other columns are ignored.
    """
    spark = documents.sparkSession
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(_write(work_dir(spark, "token-files"), tokenizer, end), "path string, first_doc long, documents long, tokens long")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    listed = write_table(files, work_dir(spark, "token-file-list"))
    return listed.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("tokens_before").to_pylist()):
            with open_file(path) as source:
                reader = FrameReader(source)
                rows = []
                for frame, doc in enumerate(reader.documents().tolist()):
                    data = reader.read(frame)
                    rows.append((doc, start, len(data) // 4, zlib.crc32(data)))
                    start += len(data) // 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed `files`: doc_id, start (ids of all documents
    before it), n_tokens and ids_crc32, all taken from the files' frames."""
    # A stated number of partitions: the list of files is tiny, but reading them is not.
    return files.select("path", "tokens_before").repartition(max(1, files.count())).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
