import math
import random
import re
from collections import Counter

from corpus import ODD, lower, stored

from netsift.llm import ranked_search as module
from netsift.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(lower(text or ""))


def expected(documents, items, count=10):
    """Every document scored for every item."""
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            if doc is not None and score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


def searched(spark, documents, items):
    docs = spark.createDataFrame([(d, t, "made up") for d, t in documents], "doc_id long, text string, item_id string")
    return sorted(map(tuple, best_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()))


def test_stored_documents(spark):
    documents = [(r["doc_id"], r["text"]) for r in stored("sf0.01")]
    items = [(r["item_id"], r["text"]) for r in stored("sf0.01", "benchmark")]
    want = expected(documents, items)
    assert len(want) > 300
    assert searched(spark, documents, items) == want


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "TREE_DOCUMENTS", 90)
    monkeypatch.setattr(module, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(module, "QUERIES_AT_ONCE", 3)
    draw = random.Random(5)
    made_up = [" ".join(draw.choices("ab b c d e-f G été 12 x_y".split(), k=draw.randrange(12))) for _ in range(150)]
    documents = list(enumerate(ODD + made_up + ["tie tie g"] * 60)) + [(None, "g e f"), (3, "g e f")]
    items = [(1, "G tie!"), (2, None), (3, ""), (4, "e f 12 été"), (4, "x"), (None, "a"), (5, "nowhere"), (6, "word one"), (7, "ab b c d e")]
    assert searched(spark, documents, items) == expected(documents, items)


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a")]) == []
    assert searched(spark, [(1, "a")], []) == []
