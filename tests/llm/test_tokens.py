import io
import os
import random
import zlib

import numpy as np
import pytest
from corpus import ODD, documents, folder, stored
from tokenizers import Tokenizer

from netsift.llm import jobs
from netsift.llm.packing import best_two_fit, pack_documents
from netsift.llm.token_files import FrameReader, FrameWriter, read_token_files, write_token_files


def whole_ids(texts, end):
    """Ids of whole texts, each encoded in one call."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_token_files_read_back_whole_texts(spark, scale):
    rows = sorted(stored(scale), key=lambda r: r["doc_id"])
    expected, start = [], 0
    for row, ids in zip(rows, whole_ids([r["text"] for r in rows], 2)):
        expected.append((row["doc_id"], start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.token_files(spark, folder(scale)).collect()) == expected


def test_odd_texts_and_signs_encode_as_whole_texts(spark):
    draw = random.Random(1)
    signs = ["a", "B", "é", "'s", "'", "-", "—", "*", "7", " ", "\n", " ", "́", "ß", "中", "​", "\x00", "<|endoftext|>", "'Re"]
    texts = ODD + ["".join(draw.choice(signs) for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    got = read_token_files(write_token_files(documents(spark, texts), jobs.tokenizer_file("word_bpe_49k.json"), 2)).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in got] == [checksum(ids) for ids in whole_ids(texts, 2)]


def test_single_frames_decode_alone_and_damage_is_found():
    out = io.BytesIO()
    writer = FrameWriter(out)
    for data in (b"first", b"", b"third" * 100):
        writer.write(data)
    writer.close()
    reader = FrameReader(out)
    assert [reader.read(i) for i in (2, 0, 1)] == [b"third" * 100, b"first", b""]
    damaged = bytearray(out.getvalue())
    damaged[int(reader.places[1]) - 2] ^= 1
    with pytest.raises(Exception):
        FrameReader(io.BytesIO(damaged)).read(0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_packed_pieces_hold_all_ids_without_gaps(spark, scale):
    rows = stored(scale)
    expected = {}
    for row, ids in zip(rows, whole_ids([r["text"] for r in rows], 0)):
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[row["doc_id"], piece] = (start, len(part), checksum(part))
    packed = jobs.packed_sequences(spark, folder(scale)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in packed} == expected
    check_sequences([(r.sequence_id, r.offset, r.length) for r in packed], 2048, 1.01)


def check_sequences(places, capacity, slack):
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= capacity
    assert len(ends) <= slack * -(-sum(ends.values()) // capacity) + 1


def test_two_shorter_pieces_replace_the_smallest():
    # 6 + 3 leaves room 1; 2 + 2 in place of 3 fills it.
    assert sorted(sorted([6, 3, 2, 2][i] for i in b) for b in best_two_fit(np.array([6, 3, 2, 2]), 10)) == [[2, 2, 6], [3]]


def test_random_lengths_are_packed_once_each():
    lengths = np.random.default_rng(2).integers(1, 101, 5000)
    bins = best_two_fit(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(5000))
    assert max(int(lengths[b].sum()) for b in bins) <= 100
    assert len(bins) <= 1.01 * lengths.sum() / 100 + 1


def test_packing_handles_nothing_and_odd_texts(spark):
    tokenizer = jobs.tokenizer_file("word_bpe_49k.json")
    assert pack_documents(documents(spark, []), tokenizer).count() == 0
    assert read_token_files(write_token_files(documents(spark, []), tokenizer, 2)).count() == 0
    rows = pack_documents(documents(spark, ODD), tokenizer, capacity=100).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert [found[i] for i in range(len(ODD))] == whole_ids(ODD, 0)
