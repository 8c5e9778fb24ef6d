import math
from collections import Counter

import pytest
from corpus import ODD, documents, folder, stored, words
from pyspark.sql import functions as F

from netsift.llm import jobs
from netsift.llm.quality import binomial_tail, quality_verdicts, text_measures


def counts(text):
    w = words(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    for scale in ("sf0.01", "odd"):
        expected = {r["doc_id"]: counts(r["text"]) for r in stored(scale)}
        for r in jobs.quality_rules(spark, folder(scale)).collect():
            assert tuple(r[1:6]) == expected[r.doc_id]
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.base_failed and r.kept)


def test_odd_texts(spark):
    got = text_measures(documents(spark, ODD)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [counts(t) for t in ODD]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1, 0.02), (0, 400, 0.02), (3, 400, 0.02), (7, 1000, 0.01), (40, 3000, 0.02), (5, 10, 0.02)]
    for errors, trials, share in cases:
        got = spark.range(1).select(binomial_tail(F.lit(errors), F.lit(trials), share)).first()[0]
        exact = sum(math.comb(trials, i) * share**i * (1 - share) ** (trials - i) for i in range(errors + 1))
        assert got == pytest.approx(1.0 if errors >= trials * share else exact, rel=1e-9)


def labelled(spark, good, bad, wrong):
    """Made-up plain and sign-ridden texts, `wrong` of the good ones sign-ridden too."""
    plain = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    signs = lambda i: " ".join(f"word{i}x{j}$$$" for j in range(60))
    texts = [signs(i) if i < wrong else plain(i) for i in range(good)] + [signs(good + i) for i in range(bad)]
    labels = spark.createDataFrame([(i, int(i < good), None) for i in range(good + bad)], "doc_id long, quality int, toxic int")
    return documents(spark, texts), labels


def test_a_cutoff_needs_enough_labels_and_few_false_rejections(spark):
    for good, wrong, rejects in ((600, 0, True), (60, 0, False), (600, 60, False)):
        rows = quality_verdicts(*labelled(spark, good, 40, wrong)).collect()
        assert {r.kept for r in rows if r.doc_id >= good} == {not rejects}
        assert all(r.kept for r in rows if wrong <= r.doc_id < good)


def test_empty_tables(spark):
    docs, labels = labelled(spark, 3, 1, 0)
    assert quality_verdicts(docs.limit(0), labels).count() == 0
    assert all(r.kept for r in quality_verdicts(docs, labels.limit(0)).collect())
