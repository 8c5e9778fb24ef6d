import math
import random

import numpy as np
import pytest
from corpus import stored

from netsift.llm import hard_negatives as module
from netsift.llm.hard_negatives import PackedVectors, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, source string"


def expected(rows, every, positives=5, negatives=10):
    """All anchors against all rows, one score at a time."""
    found, seen = [], {}
    for row in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[2], r[1])):
        if all(x is not None and math.isfinite(x) for x in row[1]):
            seen.setdefault(row[0], ([math.floor(256 * x) for x in row[1]], row[2]))
    for anchor, (a, label) in seen.items():
        if anchor % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, lab) for i, (v, lab) in seen.items() if i != anchor and len(v) == len(a))
        for goal, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [(i, -s) for s, i, lab in scores if lab != label and 30 * -goal <= 100 * -s <= 90 * -goal]
            found += [(anchor, positive, rank, i, -goal, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, every=100, schema=SCHEMA):
    return sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, schema), f"vec_id % {every} = 0").collect()))


def test_stored_vectors(spark):
    rows = [(r["vec_id"], r["embedding"], (r["label"] + (r["vec_id"] % 7 == 0)) % 10, "") for r in stored("sf0.01", "embeddings")]
    want = expected(rows, 10)
    assert len(want) > 100
    assert mined(spark, rows, 10) == want


def test_odd_rows_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(module, "CANDIDATE_ROWS", 11)
    monkeypatch.setattr(module, "SCORES_AT_ONCE", 30)
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.25, 0.5, 1.0]) for _ in range(4)], draw.randrange(3), "made up") for i in range(120)]
    rows += [(200, None, 1, ""), (201, [1.0, None, 0.0, 0.0], 1, ""), (202, [1.0, math.nan, 0.0, 0.0], 1, ""), (None, [1.0] * 4, 1, "")]
    rows += [(203, [1.0, math.inf, 0.0, 0.0], 1, ""), (204, [1.0] * 4, None, ""), (205, [1.0, 1.0], 1, ""), (206, [], 1, ""), (0, [1.0] * 4, 1, "")]
    want = expected(rows, 5)
    assert len(want) > 100
    assert mined(spark, rows * 2, 5) == want


def test_empty_table(spark):
    assert mined(spark, []) == []


@pytest.mark.parametrize("reach", [1, 200, 40_000, 2**40])
def test_packed_scores_are_exact(reach):
    draw = np.random.default_rng(reach)
    anchors, candidates = (draw.integers(-reach, reach, (n, 16)).astype(float) for n in (9, 31))
    want = [[sum(int(x) * int(y) for x, y in zip(a, c)) for c in candidates] for a in anchors]
    assert PackedVectors(candidates, np.abs(anchors).max()).scores(anchors).tolist() == want
