import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD, documents, folder, lower, stored, words

from netsift.llm import context_trees, jobs
from netsift.llm.context_trees import DEPTH, END_BYTE, ContextTree, grams, score_texts


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


class PlainTree:
    """Context-tree weighting one bit at a time, with dictionaries and recursion."""

    def __init__(self, texts):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, bits in self.steps(text):
                for i, bit in enumerate(bits):
                    for d in range(DEPTH + 1):
                        self.counts[context[DEPTH - d :], bits[:i]][int(bit)] += 1
                        if d:
                            self.longer[context[DEPTH - d + 1 :], bits[:i]].add(context[DEPTH - d :])

    @staticmethod
    def steps(text):
        data = bytes(DEPTH) + lower(text or "").encode() + bytes([END_BYTE])
        return [(data[i - DEPTH : i], f"{data[i]:08b}") for i in range(DEPTH, len(data))]

    def whole(self, context, node):
        own = log_kt(*self.counts[context, node])
        if len(context) == DEPTH:
            return own
        return np.logaddexp(own, sum(self.whole(c, node) for c in self.longer[context, node])) - math.log(2)

    def chance_of_one(self, context, node, d=0):
        here = context[DEPTH - d :]
        zeros, ones = self.counts[here, node]
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == DEPTH or context[DEPTH - d - 1 :] not in self.longer[here, node]:
            return own
        weight = math.exp(log_kt(zeros, ones) - math.log(2) - self.whole(here, node))
        return weight * own + (1 - weight) * self.chance_of_one(context, node, d + 1)

    def score(self, text):
        total = 0.0
        for context, bits in self.steps(text):
            for i, bit in enumerate(bits):
                one = self.chance_of_one(context, bits[:i]) if (b"", bits[:i]) in self.counts else 0.5
                total += math.log10(one if bit == "1" else 1 - one)
        return total


def test_scores_equal_a_recursive_model(spark):
    training = ["abracadabra", "Abra abra", "été", None, "", "a cab"]
    texts = [*training, "abba", "zebra", "cadabra é"]
    plain = PlainTree(training)
    scored = score_texts(documents(spark, texts), f"doc_id < {len(training)}").collect()
    assert {r.doc_id: r.score for r in scored} == pytest.approx({i: plain.score(t) for i, t in enumerate(texts)})


@pytest.mark.parametrize("most_grams", [context_trees.MOST_GRAMS, 100])
def test_rare_contexts_of_a_large_corpus_keep_their_nodes(spark, monkeypatch, most_grams):
    monkeypatch.setattr(context_trees, "MOST_GRAMS", most_grams)
    rare = ["a quixotic zephyr", "quick jumps vex"]
    texts = ["the cat sat on the mat and " * 5000] * 8 + rare * 2
    gram, n = np.unique(grams(pa.array(texts))[0], return_counts=True)
    levels = []
    for depth in range(DEPTH + 1):
        keys, place = np.unique(gram & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        levels.append((keys, np.bincount(place, n)))
    whole = ContextTree(levels)
    scored = {r.doc_id: r.score for r in score_texts(documents(spark, [*texts, "quixotic mats"]), f"doc_id < {len(texts)}").collect()}
    assert scored == pytest.approx({i: whole._chances(grams(pa.array([t]))[0]).sum() for i, t in enumerate([*texts, "quixotic mats"])})


def test_chances_of_all_bytes_add_up_to_one():
    gram = grams(pa.array(["the cat sat on the mat", "that hat"]))[0]
    levels = [np.unique(gram & np.uint64((1 << 8 * (d + 1)) - 1), return_counts=True) for d in range(DEPTH + 1)]
    tree = ContextTree(levels)
    for context in (gram[9], gram[2], np.uint64(0x7A7A7A7A00)):
        every = (context & ~np.uint64(0xFF)) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree._chances(every)).sum() == pytest.approx(1)


def base_scores(rows, learned):
    """doc_id to tokens, known tokens, training tokens and word score, in plain Python."""
    tokens = {r["doc_id"]: [*words(lower(r["text"] or "")), None] for r in rows}
    seen = Counter(t for doc, found in tokens.items() if learned(doc) for t in found)
    n, kinds = sum(seen.values()), len(seen)
    log = lambda t: math.log10((seen[t] + 0.1) / (n + 0.1 * (kinds + 1)))
    return {doc: (len(found), sum(t in seen for t in found), n, pytest.approx(sum(map(log, found)))) for doc, found in tokens.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_scores_equal_plain_python_and_held_out_texts_compress(spark, scale):
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 10 == 0
    rows = jobs.text_scores(spark, folder(scale)).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == base_scores(stored(scale), lambda d: not held_out(d))
    assert all(r.held_out == held_out(r.doc_id) and r.score < 0 for r in rows)
    # Under half of the eight bits that a byte takes as it is.
    assert np.median([r.bits_per_byte for r in rows if r.held_out]) < 4


def test_odd_texts_and_nothing_to_learn(spark):
    table = documents(spark, ODD)
    rows = [{"doc_id": i, "text": t} for i, t in enumerate(ODD)]
    for condition, learned in (("doc_id % 2 = 0", lambda d: d % 2 == 0), ("false", lambda d: False)):
        got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in score_texts(table, condition).collect()}
        assert got == base_scores(rows, learned)
    assert score_texts(table.limit(0), "true").count() == 0
