import random

import numpy as np
import pytest
from corpus import ODD, documents, folder, groups, lower, stored, words

from netsift.llm import jobs
from netsift.llm.jaccard import list_pairs, near_duplicate_groups


def brute_force(rows, length, share):
    sets = {}
    for row in rows:
        w = words(lower(row["text"] or ""))
        sets[row["doc_id"]] = {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    ordered = sorted((s for s in sets.items() if s[1]), key=lambda s: len(s[1]))
    links = []
    for i, (a, x) in enumerate(ordered):
        for b, y in ordered[i + 1 :]:
            if 100 * len(x) < share * len(y):
                break
            both = len(x & y)
            if 100 * both >= share * (len(x) + len(y) - both):
                links.append((a, b))
    found = groups(sets, links)
    return {d: (len(s), found[d]) for d, s in sets.items()}


def as_dict(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_all_pairs(spark, scale):
    assert as_dict(jobs.jaccard_groups(spark, folder(scale))) == brute_force(stored(scale), 4, 85)


def test_chains_of_near_copies_and_odd_texts(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(ODD)
    for _ in range(12):
        text = [draw.choice(vocabulary) for _ in range(draw.randint(5, 120))]
        for _ in range(draw.randint(1, 25)):
            texts.append(" ".join(text))
            text = list(text)
            text[draw.randrange(len(text))] = draw.choice(vocabulary)
    rows = [{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    for frequent in (10, 1_000_000):
        assert as_dict(near_duplicate_groups(documents(spark, texts), 5, 80, frequent)) == brute_force(rows, 5, 80)


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_index_lists_skip_only_impossible_pairs():
    size = np.array([10, 10, 10, 12, 20])
    pairs = [(a, b) for i, j in list_pairs(size, np.array([0, 0, 5, 0, 0]), np.array([1, 2, 3, 1, 4]), 80) for a, b in zip(i, j)]
    assert pairs == [(0, 1), (1, 3)]
