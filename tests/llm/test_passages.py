import hashlib
import random

import pyarrow as pa
import pytest
from corpus import ODD, documents, folder, stored, words

from netsift.llm import jobs, passages
from netsift.llm.passages import remove_repeated_passages


def brute_force(rows, length):
    seen, out = set(), {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        w, gone = words(row["text"]), set()
        for i in range(len(w) - length + 1):
            window = tuple(w[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[row["doc_id"]] = (len(w), len(gone), [x for i, x in enumerate(w) if i not in gone])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_and_digests_equal_a_dictionary_of_windows(spark, scale):
    expected = {d: (n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest()) for d, (n, gone, kept) in brute_force(stored(scale), 20).items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder(scale)).collect()} == expected


@pytest.mark.parametrize("filter_bits", [6, 27])
def test_repeats_in_any_order_and_within_a_text(spark, filter_bits):
    draw = random.Random(3)
    texts = list(ODD)
    passage = [f"p{i}" for i in range(30)]
    for _ in range(150):
        text = [draw.choice("abcdefgh") for _ in range(draw.randint(0, 60))]
        if draw.random() < 0.6:
            low = draw.randrange(20)
            text[5:5] = passage[low : low + draw.randint(5, 30)]
        texts.append("\n".join(text))
    table = documents(spark, texts).repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in remove_repeated_passages(table, 6, filter_bits).collect()}
    assert got == brute_force([{"doc_id": i, "text": t} for i, t in enumerate(texts)], 6)


def test_other_columns_and_white_space_stay(spark):
    text = "  a\tb c\n\nd  "
    rows = remove_repeated_passages(documents(spark, [text, None, "b c d a"]).selectExpr("*", "7 AS n_words", "'x' AS ranges_"), 3).collect()
    assert sorted((r.doc_id, r.text, r.lang, r.n_words, r.n_removed, r.ranges_) for r in rows) == [(0, text, "en", 4, 0, "x"), (1, None, "en", 0, 0, "x"), (2, "a", "en", 4, 3, "x")]


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_windows_of_common_minimisers_go_alone(spark, monkeypatch):
    monkeypatch.setattr(passages, "COMMON", 3)
    draw = random.Random(5)
    texts = [" ".join([draw.choice("abc") for _ in range(draw.randint(0, 9))] + [f"p{i}" for i in range(draw.randint(5, 25))]) for _ in range(120)]
    got = {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in remove_repeated_passages(documents(spark, texts).repartition(9), 6).collect()}
    assert got == brute_force([{"doc_id": i, "text": t} for i, t in enumerate(texts)], 6)


def test_a_large_bucket_is_settled_in_parts(monkeypatch):
    monkeypatch.setattr(passages, "MOST_PIECES", 4)
    docs = random.Random(2).sample(range(50), 50)
    pieces = [(7, doc, 3, 2, b"a b c" if doc % 2 else b"b c d") for doc in docs]
    batch = pa.RecordBatch.from_pylist([dict(zip(passages.PIECES.names, (m, doc, start, n, packed))) for m, doc, start, n, packed in pieces], schema=passages.PIECES)
    found = [(r["doc_id"], r["start"] + i) for b in passages._repeats(2)([batch]) for r in b.to_pylist() for i in range(r["windows"])]
    # The windows are a b, b c and c d; documents 0 and 1 are the first with them.
    assert sorted(found) == sorted([(d, s) for d in range(2, 50) for s in (3, 4)] + [(1, 4)])
