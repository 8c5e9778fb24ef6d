import base64
import hashlib
import io
import struct

import pytest
import zstandard
from corpus import folder, stored

from netsift.llm import jobs
from netsift.llm.warc import _record, frames, parse_record, read_archives, write_archives


def expected_rows(pages):
    first, out = {}, set()
    for p in sorted(pages, key=lambda p: p["page_id"]):
        payload = (p["html"] or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        same = first.setdefault(digest, p["page_id"]) if len(payload) >= 100 else p["page_id"]
        revisit = same != p["page_id"]
        out.add((p["page_id"], len(payload), digest, "revisit" if revisit else "response", same if revisit else None))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_come_back_from_their_archives(spark, scale):
    rows = jobs.archived_pages(spark, folder(scale)).collect()
    assert len(rows) == len(stored(scale, "pages")) and {tuple(r) for r in rows} == expected_rows(stored(scale, "pages"))


def test_odd_pages_and_texts_survive(spark):
    html = [None, "", "short", "short", "é" * 50, "é" * 50, "é" * 49, "é" * 49, "a\r\n\r\nb" * 40, "z" * 500_000, "z" * 500_000]
    pages = [{"page_id": i, "url": None if i % 2 else f"http://example.org/a b\n{i}", "html": h} for i, h in enumerate(html)]
    table = spark.createDataFrame([tuple(p.values()) for p in pages], "page_id long, url string, html string")
    rows = read_archives(write_archives(table)).collect()
    assert {tuple(r)[:5] for r in rows} == expected_rows(pages)
    assert all(r.html == (html[r.page_id] or "") for r in rows if r.record_type == "response")
    assert read_archives(write_archives(table.limit(0))).count() == 0


def test_damaged_records_are_refused():
    html = "text " * 30
    record = _record({"page_id": 1, "url": None, "html": html, "digest": hashlib.sha256(html.encode()).hexdigest(), "refers_to": None})
    assert parse_record(record)["html"] == html
    for damaged in (record[:-1], record.replace(b"text ", b"test ", 1), record.replace(b"WARC/1.1", b"WORC/1.1")):
        with pytest.raises(ValueError):
            parse_record(damaged)
    with pytest.raises(Exception):
        list(frames(io.BytesIO(b"\x28\xb5\x2f\xfd\x00")))


def test_archives_by_other_writers(spark, tmp_path):
    # A made-up archive: other record types, foreign ids, missing lengths and a compressed dictionary.
    body = b"<p>caf\xe9</p>" * 20
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}-{len(block)}>", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    records = [
        record("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"),
        record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        record("response", b"HTTP/1.1 200 OK\r\nX-Long: a\r\n b\r\n\r\n" + body, f"WARC-Payload-Digest: {sha1}", "Content-Type: application/http"),
        record("response", b"example.org. 60 IN A 192.0.2.1", "Content-Type: text/dns"),
        record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", f"WARC-Payload-Digest: {sha1}", "WARC-Refers-To: <urn:uuid:first>"),
        record("revisit", b""),
        record("metadata", b"", "Content-Type: application/warc-fields"),
    ]
    dictionary = zstandard.ZstdCompressionDict(b"HTTP/1.1 200 OK WARC-Record-ID Content-Length " * 20)
    packed, packer = zstandard.compress(dictionary.as_bytes()), zstandard.ZstdCompressor(dict_data=dictionary)
    path = tmp_path / "foreign.warc.zst"
    path.write_bytes(struct.pack("<II", 0x184D2A5D, len(packed)) + packed + b"".join(map(packer.compress, records)))
    rows = read_archives(spark.createDataFrame([(str(path), None)], "path string, records long")).collect()
    dns = b"example.org. 60 IN A 192.0.2.1"
    assert [tuple(r)[:5] for r in rows] == [
        (None, len(body), hashlib.sha256(body).hexdigest(), "response", None),
        (None, len(dns), hashlib.sha256(dns).hexdigest(), "response", None),
        (None, None, sha1, "revisit", None),
        (None, None, None, "revisit", None),
    ]
    assert rows[0].html == body.decode(errors="replace") and rows[0].record_id.startswith("<urn:uuid:response")
    with pytest.raises(ValueError):
        parse_record(records[2].replace(b"<p>", b"<b>"))
