import itertools
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from corpus import ODD, documents, folder, stored

from netsift.llm import jobs
from netsift.llm.pieces import BYTE, CONTROL, NORMAL, UNKNOWN, PieceTokens, decode_pieces, encode_pieces

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def peer():
    return sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(MODEL))


def test_whole_texts_encode_and_decode_as_in_sentencepiece(spark, peer):
    draw = random.Random(1)
    signs = ["a", "B", "é", " ", "  ", "\n", ".", ",", "▁", "<0x0A>", "<s>", "中", "😀", "\x00", "́", "12", "the", "'s"]
    texts = ODD + ["".join(draw.choice(signs) for _ in range(draw.randint(1, 30))) for _ in range(2000)]
    model, expected = jobs.tokenizer_file(MODEL), peer.encode([t or "" for t in texts])
    encoded = encode_pieces(documents(spark, texts), model)
    assert [r.ids for r in encoded.orderBy("doc_id").collect()] == expected
    assert [r.text for r in decode_pieces(encoded, model).orderBy("doc_id").collect()] == [peer.decode(ids) for ids in expected]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_texts_survive(spark, peer, scale):
    rows = {r.doc_id: r for r in jobs.piece_ids(spark, folder(scale)).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in stored(scale)}
    assert {d: r.n_tokens for d, r in rows.items()} == {d: len(peer.encode(t)) for d, t in texts.items()}
    assert all(r.same_text for r in rows.values())


def test_an_empty_table_gives_no_rows(spark):
    assert encode_pieces(documents(spark, []), jobs.tokenizer_file(MODEL)).count() == 0


def message(*fields):
    """A protocol buffer message of (number, value) fields."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
            continue
        head, size = (number << 3, value) if isinstance(value, int) else (number << 3 | 2, len(value))
        for n in (head, size):
            while n > 127:
                out, n = out + bytes([n & 127 | 128]), n >> 7
            out += bytes([n])
        out += b"" if isinstance(value, int) else value
    return out


def made_up_model(kind, fallback, trim, prefix):
    """A small model file: a few letters and joined pieces, without a character map."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)] if fallback else []
    usable = ["th", "▁t", "he", "▁the", "▁▁", "s>", "▁a", "an", "▁an", *"▁aehnst<>0x\n."]
    pieces += [(text, -1.0 - i / 4, NORMAL) for i, text in enumerate(usable)]
    listed = [(1, message((1, t.encode()), (2, score), (3, k))) for t, score, k in pieces]
    return message(*listed, (2, message((3, kind), (35, int(fallback)))), (3, message((3, int(prefix)), (4, int(trim)))))


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "pairs"])
def test_other_models_encode_and_decode_as_in_sentencepiece(tmp_path, kind):
    draw = random.Random(2)
    signs = ["the", "an", "a", " ", "   ", "\n", "<s>", "<0x0A>", "</s>", "<unk>", "é", "中", "😀", "▁", "t", "h", "e", "."]
    texts = ["", " ", "  a  ", "é中 é"] + ["".join(draw.choice(signs) for _ in range(draw.randint(1, 20))) for _ in range(1500)]
    for number, settings in enumerate(itertools.product([False, True], repeat=3)):
        path = tmp_path / f"{number}.model"
        path.write_bytes(made_up_model(kind, *settings))
        peer, tokens = sentencepiece.SentencePieceProcessor(model_file=str(path)), PieceTokens(str(path))
        ids, bounds = tokens.encode(pa.array(texts))
        for text, a, b, decoded in zip(texts, bounds, bounds[1:], tokens.decode(ids, bounds)):
            assert (settings, text, ids[a:b].tolist()) == (settings, text, peer.encode(text))
            assert (settings, text, decoded) == (settings, text, peer.decode(ids[a:b].tolist()))
