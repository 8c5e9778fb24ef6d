import numpy as np
import pytest
from corpus import folder, groups, stored

from netsift.llm import jobs
from netsift.llm.vectors import Graph, near_duplicate_vectors


def brute_force(rows, least):
    """All pairs with equal labels, in double precision."""
    links, by_label = [], {}
    for r in rows:
        v = r["embedding"]
        if r["label"] is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            by_label.setdefault((r["label"], len(v)), []).append((r["vec_id"], np.array(v, float) / np.linalg.norm(v)))
    for members in by_label.values():
        ids = [m[0] for m in members]
        near = np.stack([m[1] for m in members])
        links += [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near @ near.T >= least)) if i != j]
    count = {r["vec_id"]: 0 for r in rows}
    for a, _ in links:
        count[a] += 1
    found = groups(count, links)
    return {i: (count[i], found[i], found[i] == i) for i in count}


def as_dict(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_links_equal_all_pairs(spark, scale):
    assert as_dict(jobs.vector_groups(spark, folder(scale))) == brute_force(stored(scale, "embeddings"), 0.98)


def test_copies_dense_clusters_and_odd_vectors(spark):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=16)
    rows = [centre + draw.normal(size=16) * 0.02 for _ in range(300)] + [centre] * 40 + [draw.normal(size=16) for _ in range(100)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(rows)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0], [1e300, 2e300]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, [1.0, 2.0], None), (2001, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    expected = brute_force([dict(zip(("vec_id", "embedding", "label"), r)) for r in rows if r[0] != 1008], 0.98)
    got = as_dict(near_duplicate_vectors(table))
    assert got.pop(1008) == (2, 1006, False)
    for i in (1006, 1007):
        expected[i] = (2, 1006, i == 1006)
    assert got == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_every_link_across_shards_counts(spark):
    # Made-up near copies: 9,000 vectors of one label in three shards, many at cosines close to the limit.
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(1500, 24))
    rows = np.concatenate([np.repeat(centres, 5, axis=0), np.repeat(centres[:3], 500, axis=0)])
    rows += draw.normal(size=rows.shape) * 0.14 * draw.random((len(rows), 1))
    table = [(i, v.tolist(), 1) for i, v in enumerate(rows)]
    names = ("vec_id", "embedding", "label")
    expected = brute_force([dict(zip(names, r)) for r in table], 0.98)
    assert sum(n for n, _, _ in expected.values()) > 100_000
    got = as_dict(near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")))
    assert {i: (got[i], e) for i, e in expected.items() if got[i] != e} == {}


def test_graph_search_recall():
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = Graph(vectors)
    nearest = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :10]
    found = graph.order[graph.search(vectors[:200], 64)[0][:, :10]]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(nearest, found)]) > 0.9
