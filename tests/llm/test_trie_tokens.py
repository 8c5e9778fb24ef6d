import os
import random

import pytest
from corpus import ODD, documents, stored
from tokenizers import Tokenizer

from netsift.llm import trie_tokens as module
from netsift.llm.trie_tokens import TrieEncoder, decode_documents, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def compare(spark, library, texts):
    rows = decode_documents(encode_documents(documents(spark, texts), PATH), PATH).collect()
    want = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        assert row.ids == want[row.doc_id].ids, texts[row.doc_id]
        assert row.text == library.decode(row.ids, skip_special_tokens=False)


def test_stored_documents(spark, library):
    compare(spark, library, [r["text"] for r in stored("sf0.01")])


def test_odd_texts(spark, library):
    special = ["<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|>c", "<|endoftext", "we'll I'M don''t 's", "日本語 ９９ ½ é", "\x1ca\u0085b c"]
    compare(spark, library, ODD + special)


def test_empty_table_and_null_ids(spark):
    assert encode_documents(documents(spark, []), PATH).collect() == []
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert sorted(map(tuple, decode_documents(rows, PATH).select("doc_id", "text").collect())) == [(1, None), (2, "")]


def test_shared_beginnings_equal_single_words(library, monkeypatch):
    monkeypatch.setattr(module, "KEPT_PAIRS", 50)
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("aehinorst", k=draw.randrange(1, 15))) for _ in range(3000)})
    encoder = TrieEncoder(PATH)
    marked = sorted(map(encoder.word, words))
    found = dict(zip(marked, encoder.encode(marked)))
    for word, want in zip(words, library.encode_batch(words, add_special_tokens=False)):
        assert found[encoder.word(word)] == want.ids


def test_decoded_words_keep_their_end_marks(spark):
    encoded = encode_documents(documents(spark, ["a b c", "", "d"]), PATH).coalesce(1)
    assert [r.text for r in decode_documents(encoded, PATH).orderBy("doc_id").collect()] == ["a</w> b</w> c</w>", "", "d</w>"]
