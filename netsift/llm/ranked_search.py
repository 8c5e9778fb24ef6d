"""Ranked lexical search: the best documents of a corpus for each of many query texts.

Each document is reduced to the terms that the queries hold, its most frequent
ones in the corpus first. Documents in that form share the beginnings of their
term lists, so a task sorts a block of them into a prefix tree. A subtree knows
each term's highest count in it and its least length norm, which bound the score
of all documents below. A query walks the tree depth-first, best subtree first,
and leaves out subtrees that cannot reach its best results so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.words import LOWER_CODES, Words, found_at, gather, text_slices
from netsift.session import Stager, materialized

#: Queries that are searched together; their terms go to every task.
QUERIES_AT_ONCE = 1000
#: Documents in one tree, and in a subtree that is not divided further.
TREE_DOCUMENTS = 10_000
LEAF_DOCUMENTS = 64
#: All ASCII characters except letters and digits stand between terms.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and where each text's terms begin (with the end last)."""
    found = Words(pa.array(texts, pa.string()), between=NO_TERM)
    return found.hashes(LOWER_CODES), found.first


def _counted(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, number of all terms, and places in the sorted `terms` with their counts, for each document."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in text_slices(batches):
            words = Words(batch.column("text"), between=NO_TERM)
            at, there = found_at(known, words.hashes(LOWER_CODES))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            pairs, counts = np.unique(owner[there] * len(known) + at[there], return_counts=True)
            owner, term = np.divmod(pairs, max(1, len(known)))
            bounds = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (term, counts)]
            columns = [batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Corpus:
    """What scores need to know of all documents: their number, mean length and each term's weight and place by frequency."""

    def __init__(self, documents: int, all_terms: int, frequency: np.ndarray):
        self.documents, self.all_terms = documents, all_terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
        self.places = np.empty(len(frequency), np.int64)
        self.places[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """10 for an empty document, 100 for one of mean length."""
        return 10 + 90 * lengths * self.documents // max(1, self.all_terms)

    def gains(self, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document with that norm."""
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norms))


class Subtree:
    """Documents `low` to `high` - 1 of a tree: their terms, and the most that each can add to a score."""

    def __init__(self, tree: "DocumentTree", low: int, high: int, depth: int):
        self.low, self.high = low, high
        part = slice(tree.starts[low], tree.starts[high])
        self.terms, at = np.unique(tree.terms[part], return_inverse=True)
        counts = np.zeros(len(self.terms), np.int64)
        np.maximum.at(counts, at, tree.counts[part])
        self.gains = tree.corpus.gains(self.terms, counts, tree.norms[low:high].min())
        self.children = [Subtree(tree, *span) for span in tree.divided(low, high, depth)] if high - low > LEAF_DOCUMENTS else []


class DocumentTree:
    """A prefix tree over documents, given as lists of terms and their counts."""

    def __init__(self, corpus: Corpus, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.corpus = corpus
        sizes = np.diff(starts)
        places = corpus.places[terms]
        by_place = np.lexsort((places, np.repeat(np.arange(len(ids)), sizes)))
        places, terms, counts = places[by_place], terms[by_place], counts[by_place]
        keys = places.astype(">u4").tobytes()
        order = sorted(range(len(ids)), key=lambda i: keys[4 * starts[i] : 4 * starts[i + 1]])
        moved = gather(starts[:-1][order], sizes[order])
        self.ids, self.norms = ids[order], corpus.norms(lengths[order])
        self.terms, self.counts = terms[moved], counts[moved].astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes[order])])
        self.gains = corpus.gains(self.terms, self.counts, np.repeat(self.norms, sizes[order]))
        self.root = Subtree(self, 0, len(ids), 0)

    def divided(self, low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
        """(low, high, depth) of the subtrees below a path of `depth` terms.

        Neighbours with few documents stay together. Documents with equal terms are dealt in even parts.
        """
        starts, ends = self.starts[low:high], self.starts[low + 1 : high + 1]
        while True:
            at = starts + depth
            inside = at < ends
            if not inside.any():
                return [(i, min(high, i + LEAF_DOCUMENTS), depth) for i in range(low, high, LEAF_DOCUMENTS)]
            next_term = np.where(inside, self.terms[np.where(inside, at, 0)], -1)
            cuts = np.flatnonzero(np.diff(next_term)) + 1
            if len(cuts):
                break
            depth += 1
        spans: list[tuple[int, int, int]] = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), high - low]):
            if spans and spans[-1][1] - spans[-1][0] + b - a <= LEAF_DOCUMENTS:
                spans[-1] = (spans[-1][0], low + b, depth)
            else:
                spans.append((low + a, low + b, depth + 1))
        return spans

    def search(self, wanted: np.ndarray, best: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
        """The `count` best (-score, id) of `best` and this tree's documents; `wanted` marks the query's terms."""
        waiting = [(int(self.root.gains[wanted[self.root.terms]].sum()), self.root)]
        while waiting:
            most, part = waiting.pop()
            if most <= 0 or len(best) == count and most < -best[-1][0]:
                continue
            if part.children:
                below = [(int(child.gains[wanted[child.terms]].sum()), child) for child in part.children]
                waiting += sorted(below, key=lambda x: x[0])
                continue
            first = self.starts[part.low]
            hits = np.flatnonzero(wanted[self.terms[first : self.starts[part.high]]]) + first
            owner = np.searchsorted(self.starts[part.low : part.high + 1], hits, "right") - 1
            scores = np.zeros(part.high - part.low, np.int64)
            np.add.at(scores, owner, self.gains[hits])
            found = [(-int(scores[i]), int(self.ids[part.low + i])) for i in np.flatnonzero(scores)]
            best = sorted(best + found)[:count]
        return best


def _searched(counted: DataFrame, corpus: Corpus, queries: list[np.ndarray], count: int) -> DataFrame:
    """The best documents of each task's share for each query: (query, doc_id, score)."""
    shared = counted.sparkSession.sparkContext.broadcast((corpus, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for low in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(low, TREE_DOCUMENTS)
                terms, counts = part.column("terms"), part.column("counts")
                starts = np.asarray(terms.offsets).astype(np.int64)
                tree = DocumentTree(
                    corpus, part.column("doc_id").to_numpy(), part.column("n_terms").to_numpy(), starts - starts[0],
                    terms.flatten().to_numpy(), counts.flatten().to_numpy(),
                )
                for i, query in enumerate(queries):
                    wanted = np.zeros(len(corpus.weights), bool)
                    wanted[query] = True
                    best[i] = tree.search(wanted, best[i], count)
        rows = [(i, doc, -score) for i, found in enumerate(best) for score, doc in found]
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def best_documents(documents: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The `count` highest-scoring documents (doc_id, text) for each query (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters, A-Z taken as
    a-z. Rare terms weigh most, repeats in a document add less and less, and
    long documents need more of them. Scores are whole numbers; a query's
    repeated terms count once. Returns item_id, rank from 1, doc_id and
    score for scores above 0, equal ones by smaller doc_id.

    All documents are searched with their whole texts. Null and empty texts
    have no terms, and match nothing. Documents without doc_id count in the
    corpus statistics but are not found; documents with equal doc_id are
    ranked apart. Queries with equal item_id are one query with the terms of
    all their texts; those without item_id are left out.
    """
    spark = documents.sparkSession
    result = "item_id long, rank int, doc_id long, score long"

    def build(stage: Stager) -> DataFrame:
        asked = queries.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
        blocks = -(-asked.count() // QUERIES_AT_ONCE)
        answers = spark.createDataFrame([], result)
        for block in range(blocks):
            rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
            items = sorted({row.item_id for row in rows})
            hashes, first = _terms([row.text for row in rows])
            terms = np.unique(hashes)
            held: dict[int, list[np.ndarray]] = {item: [] for item in items}
            for row, a, b in zip(rows, first, first[1:]):
                held[row.item_id].append(np.searchsorted(terms, hashes[a:b]))
            counted = stage(_counted(documents, terms), "terms")
            n, total = counted.agg(F.expr("count_if(n_terms > 0)"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
            frequency = np.zeros(len(terms), np.int64)
            for term, f in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
                frequency[term] = f
            found = _searched(
                counted.where("doc_id is not null and size(terms) > 0"), Corpus(n, total, frequency),
                [np.unique(np.concatenate(held[item])) for item in items], count,
            )
            order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
            best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
            answers = answers.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
        return answers

    return materialized(spark, "best-documents", build)
