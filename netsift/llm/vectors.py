"""Near-duplicate vectors, found through navigable small-world graphs.

Vectors are compared within their label. Each label's distinct vectors are
dealt into shards, and each shard gets a hierarchical navigable small-world
graph, kept as a table row. Every vector then searches every shard of its label.
A search keeps a beam of the nearest vectors seen so far. Each graph is audited
before its last vectors join: the beam widens until every one of them that has a
link in the graph finds one, and twice that beam is used. Vectors that no search
leads to, not even one for themselves, are compared with every query. A vector that finds a link in a shard
is compared with that whole shard, so all its links there count. A vector that
was found from another shard, but found nothing there itself, is compared with
that shard afterwards.

All searches of a task advance together, so a step is a few array operations.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.components import connected_components
from netsift.session import materialized

NEIGHBOURS = 16
BEAM = 32
#: Least vectors of a shard; shards of large labels grow with the square root of the label.
SHARD = 4000
SHARD_GROWTH = 20
BLOCK = 1000
AUDITED = 256
#: Cosines that a task holds at once.
COSINES = 2_000_000


def _top(ids: np.ndarray, sims: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` most similar entries of each row, best first, each id once (-1: none)."""
    order = np.lexsort((-sims, ids), axis=1)
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    again = np.zeros(ids.shape, bool)
    again[:, 1:] = ids[:, 1:] == ids[:, :-1]
    sims = np.where(again | (ids < 0), -np.inf, sims)
    best = np.argsort(-sims, axis=1, kind="stable")[:, :width]
    ids, sims = np.take_along_axis(ids, best, 1), np.take_along_axis(sims, best, 1)
    return np.where(np.isneginf(sims), -1, ids), sims


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    `layers[0]` links all vectors; each layer above links about one in
    NEIGHBOURS of those below. Vectors join in blocks that double in size, each
    linked to what a search finds and to the nearest of its own block. Those at
    the places `held` are left out until `fill` lets them join.
    """

    def __init__(self, vectors: np.ndarray, held: np.ndarray | list[int] = ()):
        self.vectors = vectors
        level = np.floor(-np.log(np.random.default_rng(0).random(len(vectors))) / np.log(NEIGHBOURS)).astype(int)
        level[np.asarray(held, int)] = -1
        # Higher vectors join first, so every layer is a prefix of the one below.
        self.order = np.argsort(-level, kind="stable")
        self.vectors = vectors[self.order]
        self.loose = np.empty(0, np.int64)
        self.layers: list[np.ndarray] = []
        for k in range(level.max(initial=0), -1, -1):
            size = int((level >= k).sum())
            self.layers.insert(0, np.full((size if k else len(vectors), 2 * NEIGHBOURS), -1, np.int32))
            self.fill(0, size)

    def fill(self, done: int, size: int) -> None:
        """Link the vectors from place `done` up to `size` into the lowest layer so far."""
        links = self.layers[0]
        while done < size:
            new = np.arange(done, min(size, max(2 * done, 64), done + 512))
            near = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near, -np.inf)
            ids = np.where(np.isneginf(near), -1, np.broadcast_to(new, near.shape))
            if done:
                found, sims = self.search(self.vectors[new], BEAM, done)
                ids, near = np.hstack([ids, found]), np.hstack([near, sims])
            ids, near = _top(ids, near, NEIGHBOURS)
            links[new, : ids.shape[1]] = ids
            self._link_back(links, new, ids)
            done = int(new[-1]) + 1

    def _link_back(self, links: np.ndarray, new: np.ndarray, ids: np.ndarray) -> None:
        """Add the reverse of new links; a full list keeps half its nearest and half spread out."""
        pairs = np.stack([ids.ravel(), np.repeat(new, ids.shape[1])], axis=1)
        pairs = pairs[pairs[:, 0] >= 0]
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        ends, first = np.unique(pairs[:, 0], return_index=True)
        for end, added in zip(ends, np.split(pairs[:, 1], first[1:])):
            every = np.unique(np.concatenate([links[end][links[end] >= 0], added]))
            if len(every) > links.shape[1]:
                every = every[np.argsort(-(self.vectors[every] @ self.vectors[end]), kind="stable")]
                near = every[: links.shape[1] // 2]
                rest = every[len(near) :]
                every = np.concatenate([near, rest[np.linspace(0, len(rest) - 1, links.shape[1] - len(near)).astype(int)]])
            links[end] = -1
            links[end, : len(every)] = every

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` nearest places found for each query, and their cosines (-1, -inf: none)."""
        start = np.zeros((len(queries), 1), np.int64)
        for layer in reversed(self.layers[1:]):
            if len(layer):
                start = self._walk(layer, queries, start, 4)[0][:, :1]
        return self._walk(self.layers[0], queries, start, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1, np.int64)
        sims = np.full(ids.shape, -np.inf)
        ids[:, : start.shape[1]] = start
        sims[:, : start.shape[1]] = np.einsum("qd,qkd->qk", queries, self.vectors[start])
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        opened = np.zeros_like(seen)
        seen[rows[:, None], start] = True
        active = rows
        while len(active):
            waiting = np.where((ids[active] >= 0) & ~opened[active[:, None], ids[active]], sims[active], -np.inf)
            # Open the best few at once; a query ends when its whole beam is open.
            pick = np.argsort(-waiting, axis=1, kind="stable")[:, :4]
            value = np.take_along_axis(waiting, pick, 1)
            going = np.isfinite(value[:, 0])
            active, pick, value = active[going], pick[going], value[going]
            if not len(active):
                break
            node = np.take_along_axis(ids[active], pick, 1)
            opened[active[:, None], np.where(np.isfinite(value), node, node[:, :1])] = True
            next_ = np.where(np.isfinite(value)[:, :, None], links[node], -1).reshape(len(active), -1)
            fresh = (next_ >= 0) & ~seen[active[:, None], next_]
            next_ = np.where(fresh, next_, -1)
            q, k = np.nonzero(fresh)
            seen[active[q], next_[q, k]] = True
            near = np.full(next_.shape, -np.inf)
            near[q, k] = np.einsum("nd,nd->n", queries[active[q]], self.vectors[next_[q, k]])
            ids[active], sims[active] = _top(np.hstack([ids[active], next_]), np.hstack([sims[active], near]), beam)
        return ids, sims

    def links(self, queries: np.ndarray, own: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) places of all pairs with a cosine of at least `least`, for queries whose search finds one.

        `own` says which queries are vectors of this graph, and so find themselves.
        """
        sims = np.hstack([self.search(queries, min(beam, len(self.vectors)))[1], queries @ self.vectors[self.loose].T])
        return self.compared(queries, np.flatnonzero((sims >= least).sum(axis=1) > own), least)

    def find_loose(self, least: float, beam: int) -> None:
        """Note the vectors whose own search ends far from them."""
        step = min(500, max(1, COSINES // max(len(self.vectors), 1)))
        best = [self.search(self.vectors[low : low + step], beam)[1][:, 0] for low in range(0, len(self.vectors), step)]
        self.loose = np.flatnonzero(np.concatenate(best) < least)

    def compared(self, queries: np.ndarray, chosen: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) places of all pairs with a cosine of at least `least`, for the chosen queries."""
        q, v = np.nonzero(queries[chosen] @ self.vectors.T >= least)
        return chosen[q], self.order[v]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def audited_graph(vectors: np.ndarray, least: float) -> tuple[Graph, int]:
    """A graph over `vectors`, and a beam that finds a link of each vector that has one.

    Up to AUDITED vectors with links join last; until then they are searched for
    as vectors of other shards are. They come from a random sample of the shard.
    """
    size, held = len(vectors), []
    sample, step = np.random.default_rng(1).permutation(size)[: 16 * AUDITED], max(1, COSINES // max(size, 1))
    for low in range(0, len(sample), step):
        part = sample[low : low + step]
        held.extend(part[(vectors[part] @ vectors.T >= least).sum(axis=1) > 1])
    held = held[: min(AUDITED, size // 2)]
    graph, inside, beam = Graph(vectors, held), size - len(held), BEAM
    linked = vectors[held][(vectors[held] @ graph.vectors[:inside].T >= least).any(axis=1)]
    while len(linked) and beam < size and (graph.search(linked, beam)[1][:, 0] < least).any():
        beam *= 2
    graph.fill(inside, size)
    graph.find_loose(least, beam)
    return graph, 2 * beam


def _build(least: float) -> Callable:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        packed = pickle.dumps((rows["id"].to_numpy(), rows["copies"].to_numpy(), *audited_graph(_unit(rows["vector"]), least)))
        return pd.DataFrame({"grp": [key[0]], "shard": [key[1]], "graph": [packed]})

    return run


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each vector in the links (a, b) to the first one it is joined with."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    first = np.arange(len(nodes))
    while (first[x] != first[y]).any():
        low = np.minimum(first[x], first[y])
        for end in (first[x], first[y], x, y):
            np.minimum.at(first, end, low)
        first = first[first]
    other = first != np.arange(len(nodes))
    return nodes[other], nodes[first[other]]


def _search(least: float, whole: bool) -> Callable:
    """Links of a block of vectors (all of one shard, `home`) in another shard, or in their own.

    Rows with `n` say how many vectors `a` is linked with in `shard`. Rows with
    `b` join the linked vectors to groups. The others say that `a` was found from
    `shard`. With `whole`, vectors are compared with all others without a search.
    """

    def run(key: tuple, queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        grp, home, shard, _ = key
        found = []
        if len(queries):
            vectors, names = _unit(queries["vector"]), queries["id"].to_numpy()
            for packed in graphs["graph"]:
                ids, copies, graph, beam = pickle.loads(packed)
                step = min(500, max(1, COSINES // len(ids)))
                for low in range(0, len(names), step):
                    part = vectors[low : low + step]
                    q, v = graph.compared(part, np.arange(len(part)), least) if whole else graph.links(part, np.full(len(part), home == shard), least, beam)
                    other = names[low + q] != ids[v]
                    a, b = names[low + q][other], ids[v][other]
                    found.append(pd.DataFrame({"a": a, "n": copies[v][other]}).groupby("a", as_index=False)["n"].sum().assign(shard=shard))
                    found.append(pd.DataFrame(dict(zip("ab", _spanning(a, b)))))
                    if not whole:
                        found.append(pd.DataFrame({"a": np.unique(b)}).assign(shard=home))
        rows = pd.concat(found) if found else pd.DataFrame()
        return rows.reindex(columns=["a", "b", "n", "shard"]).astype({"a": "int64", "b": "Int64", "n": "Int64", "shard": "Int32"}).drop_duplicates().assign(grp=grp)

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link `vectors` (vec_id, embedding, label) with equal labels and a cosine of `least` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is itself).
    Vectors link with nothing if their label is null, or if they are null,
    empty, zero or hold null or non-finite components. vec_id is a whole number
    that is never null and never repeats. Equal vectors are one
    entry of the search, so a large group of copies costs as much as one
    vector. Vectors of different lengths are never compared.
    """

    def build(stage: Callable) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        good = vectors.where(F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))
        # -0.0 and 0.0 are the same component.
        good = good.select("vec_id", F.col("label").cast("string").alias("label"), F.transform(vector, lambda x: x + 0.0).alias("vector"))
        key = [F.col("label"), F.xxhash64("vector"), F.hash("vector"), F.size("vector")]
        named = stage(good.select("vec_id", "vector", F.concat_ws(",", *key).alias("same"), F.to_json(F.struct("label", F.size("vector").alias("size"))).alias("grp")), "named")
        firsts = named.groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        entries = stage(firsts.join(named, (firsts["id"] == named["vec_id"]) & (firsts["same"] == named["same"])).select("id", "copies", "grp", "vector"), "entries")

        n = F.count("*")
        sizes = entries.groupBy("grp").agg(F.ceil(n / F.greatest(F.lit(SHARD), SHARD_GROWTH * F.sqrt(n))).cast("int").alias("shards"), n.alias("size"))
        # Blocks of about BLOCK vectors, all of one shard.
        sizes = sizes.select("grp", "shards", F.ceil(F.col("size") / F.col("shards") / BLOCK).cast("int").alias("blocks"))
        dealt = entries.join(sizes, "grp").withColumn("home", F.pmod(F.xxhash64("id"), "shards").cast("int"))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int"))
        # Stated numbers of partitions: few bytes take long to search, so size is no guide.
        shards, searches = sizes.agg(F.coalesce(F.sum("shards"), F.lit(1)), F.coalesce(F.sum(F.col("shards") * F.col("shards") * F.col("blocks")), F.lit(1))).first()
        graphs = stage(dealt.repartition(shards, "grp", "home").groupBy("grp", "home").applyInPandas(_build(least), "grp string, shard int, graph binary"), "graphs")

        def searched(queries: DataFrame, tasks: int, whole: bool) -> DataFrame:
            """Links of `queries` (id, vector, grp, home, shard, block), whose graphs go only where there are any."""
            by = ["grp", "home", "shard", "block"]
            used = queries.select(*by).distinct().join(graphs, ["grp", "shard"]).select(*by, "graph").toDF(*by, "graph")
            sides = [side.repartition(tasks, *by).groupBy(*by) for side in (queries.select("id", "vector", *by), used)]
            return stage(sides[0].cogroup(sides[1]).applyInPandas(_search(least, whole), "a long, b long, n long, shard int, grp string"), "found")

        every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        found = searched(dealt.select("id", "vector", "grp", "home", "block", every), searches, False)
        # Found from a shard in which they found nothing themselves.
        missed = found.where("b is null and n is null").select("a", "shard").distinct().join(found.where("n is not null").select("a", "shard"), ["a", "shard"], "left_anti")
        missed = stage(missed, "missed")
        if not missed.isEmpty():
            found = found.union(searched(dealt.join(missed, F.col("id") == F.col("a")), shards, True))

        counts = found.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
        groups = connected_components(found.where("b is not null").select("a", "b"), stage)
        merged = firsts.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        merged = merged.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        linked = named.join(merged, "same").select("vec_id", "n_links", "component_id")
        rows = vectors.select("vec_id").join(linked, "vec_id", "left")
        rows = rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
        return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))

    return materialized(vectors.sparkSession, "vector-groups", build)
