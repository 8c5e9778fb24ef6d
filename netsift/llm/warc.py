"""Web archives in zstandard: written by tasks, read back record by record.

An archive begins with a skippable frame that holds a compression dictionary.
After it stands one frame per WARC record, so any record decodes alone. Pages
with the same payload are stored once, and the others point to the first.
Archives by other writers can be read as well, with all their record types.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.shared_files import new_file, open_file
from netsift.session import work_dir, write_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEAST_REVISIT = 100
READ_BYTES = 64 << 10
PAGE_ID = "<urn:page:{}>"
END = b"\r\n"
ZSTD_START = b"\x28\xb5\x2f\xfd"


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first + "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def _record(page: dict) -> bytes:
    """The WARC record of a page: an HTTP response, or a revisit with its header only."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": PAGE_ID.format(page["page_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((page["url"] or "").split()) or None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": PAGE_ID.format(page["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + END + END


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the archive, or None if the sample is too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def _write(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page) for batch in batches for part in range(0, batch.num_rows, 100) for page in batch.slice(part, 100).to_pylist())
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size > SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = train_dictionary(sample)
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        count = 0
        with new_file(folder, ".warc.zst") as (path, out):
            if dictionary:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for part in (sample, records):
                for record in part:
                    out.write(packer.compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return run


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a WARC record for each row of `pages` (page_id, url, html); returns the files' path and records.

    The payload is the html in UTF-8, empty where it is null. Of the pages with
    equal payloads of at least 100 bytes, the one with the smallest page_id is a
    response and the others revisit it; shorter payloads are always responses.
    page_id is a whole number without repeats. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), (F.octet_length(html) >= LEAST_REVISIT).alias("long"))
    firsts = known.where("long").groupBy(F.col("digest").alias("same")).agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    joined = known.join(firsts, F.col("long") & (F.col("digest") == F.col("same")), "left")
    rows = joined.select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    return write_table(rows.mapInArrow(_write(work_dir(spark, "archives")), "path string, records long"), work_dir(spark, "archive-list"))


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of a leading frame, which may be compressed itself."""
    return zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompressobj().decompress(data) if data.startswith(ZSTD_START) else data)


def frames(source: object) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading frame."""
    start = source.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    dictionary = _dictionary(source.read(size)) if magic == DICTIONARY_FRAME else None
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = b"" if dictionary else start
    while data := data or source.read(READ_BYTES):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)


def _fields(head: bytes, version: str) -> dict[str, str]:
    first, *lines = head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    if not first.startswith(version):
        raise ValueError(f"expected {version}, found {first[:40]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page_id(name: str | None) -> int | None:
    """The page that a record id names, if `write_archives` gave it."""
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if name == PAGE_ID.format(number) else None


def _digest_fits(stated: str, payload: bytes) -> bool:
    """Whether a payload has its stated digest; digests of other kinds than SHA-256 and SHA-1 are not judged."""
    kind, _, value = stated.partition(":")
    if kind.lower() not in ("sha256", "sha1"):
        return True
    found = hashlib.new(kind.lower(), payload)
    return value.lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().lower())


def parse_record(data: bytes) -> dict | None:
    """The page in a WARC record, or None for a record that is neither response nor revisit.

    Raises ValueError if a header, length or digest is wrong. Lengths and
    digests that a record does not state are taken from its payload, and are
    null or as stated for revisits, which have none.
    """
    head, _, rest = data.partition(END + END)
    warc = _fields(head, "WARC/1.")
    name, kind, length = warc.get("warc-record-id"), warc.get("warc-type"), int(warc["content-length"])
    if len(rest) != length + 4 or rest[length:] != END + END:
        raise ValueError(f"{name}: the block has another length than its header says")
    if kind not in ("response", "revisit"):
        return None
    http, payload = {}, rest[:length]
    if payload and warc.get("content-type", "application/http").startswith("application/http"):
        http_head, _, payload = payload.partition(END + END)
        http = _fields(http_head.removesuffix(END), "HTTP/")
    size, digest = http.get("content-length"), warc.get("warc-payload-digest", "")
    if kind == "response":
        # Cut or chunked payloads differ from what their server announced.
        whole = "warc-truncated" not in warc and "transfer-encoding" not in http
        if whole and (int(size or len(payload)) != len(payload) or not _digest_fits(digest, payload)):
            raise ValueError(f"{name}: the payload has another length or digest than its header says")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {
        "page_id": _page_id(name),
        "payload_bytes": None if size is None else int(size),
        "payload_digest": digest.removeprefix("sha256:") or None,
        "record_type": kind,
        "refers_to": _page_id(warc.get("warc-refers-to")),
        "url": warc.get("warc-target-uri"),
        "record_id": name,
        "html": payload.decode(errors="replace") if kind == "response" else None,
    }


SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("record_id", pa.string()), ("html", pa.string())]
)


def _read(names: list[str]) -> Callable:
    schema = pa.schema([SCHEMA.field(n) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, expected in zip(batch.column("path").to_pylist(), batch.column("records").to_pylist()):
                count, held = 0, []
                with open_file(path) as source:
                    for data in frames(source):
                        count += 1
                        if page := parse_record(data):
                            held.append(page)
                        if len(held) == 200:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema=schema)
                if expected is not None and count != expected:
                    raise ValueError(f"{path} holds {count} records instead of {expected}")

    return run


def read_archives(files: DataFrame, with_html: bool = True) -> DataFrame:
    """One row per response or revisit in the listed archives (path, records; null if their number is unknown).

    Returns page_id and refers_to (null for records that `write_archives` did
    not name), payload_bytes, payload_digest, record_type, url, record_id and, if
    asked for, html (null for revisits; bytes that are no UTF-8 become U+FFFD).
    """
    names = [n for n in SCHEMA.names if with_html or n != "html"]
    types = {pa.int64(): "long", pa.string(): "string"}
    schema = ", ".join(f"{n} {types[SCHEMA.field(n).type]}" for n in names)
    # A stated number of partitions: the list of files is tiny, but reading them is not.
    return files.repartition(max(1, files.count())).mapInArrow(_read(names), schema)
