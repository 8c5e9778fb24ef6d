"""Scores of texts under a language model learned from the corpus itself.

The model is context-tree weighting over bytes, each byte split into its eight
bits. Every context of 0 to DEPTH earlier bytes has a Krichevsky-Trofimov
estimate for each bit, and each node of the tree weighs its own estimate
against its longer contexts by how well either has coded the corpus.

Every context of the training texts keeps its node, however rare, so the tree
grows with the corpus and no task holds it whole. Tasks weigh subtrees below
contexts of ROOT bytes; what lies above them is small enough to go to every task.
The result is a table with the chance of each gram that the texts hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.words import LOWER, LOWER_CODES, Words, found_at, packed_grams, text_bytes, text_slices
from netsift.session import materialized

DEPTH = 6
#: Subtrees begin below contexts of so many bytes.
ROOT = 3
#: So many grams and words, the most common ones, go to every task; the others meet the texts in a join.
MOST_GRAMS = 4_000_000
MOST_WORDS = 1_000_000
FLUSH = 4_000_000
#: Grams whose subtrees are weighed at once.
SUBTREE_ROWS = 400_000
#: Follows every text. No UTF-8 text holds this byte.
END_BYTE = 0xFF
END_WORD = np.uint64(0)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text and its end, packed with DEPTH bytes before it, and the texts' bounds."""
    data, offsets = text_bytes(texts)
    bounds = offsets + np.arange(len(offsets))
    codes = np.full(bounds[-1], END_BYTE, np.uint8)
    inside = np.ones(len(codes), bool)
    inside[bounds[1:] - 1] = False
    codes[inside] = LOWER[data]
    return packed_grams(codes, bounds, DEPTH + 1, 8), bounds


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these counts."""
    half = lambda x: _log_gamma(x + 0.5)
    return half(zeros) + half(ones) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x >= 0.5, by Stirling's series at x + 8."""
    below = sum(np.log(x + k) for k in range(8))
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - below


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """Grams or nodes with only the last `depth` bytes of their context."""
    return keys & np.uint64((1 << 8 * (depth + 1)) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(keys, return_inverse=True)
    return values, np.bincount(place, counts, len(values)).astype(np.int64)


class ContextTree:
    """Byte probabilities of a context tree, or of the part from depth `top` on.

    `counts` has the grams of each depth, from `top` on, and how often they
    occur. `levels` has the nodes of each depth: their keys (context, then a 1
    and the bits of the next byte so far), the estimate that the next bit is 1,
    and the weight of that estimate against longer contexts. `below` has the ln
    probabilities of subtrees under the deepest level by the node they belong
    to, and `above` those of this part's own highest nodes.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], top: int = 0, below: tuple[np.ndarray, np.ndarray] | None = None):
        self.top = top
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for depth in range(top + len(counts) - 1, top - 1, -1):
            keys, ones, all_ = self._bits(*counts[depth - top])
            own = _log_kt(all_ - ones, ones)
            whole, weight = own, np.ones(len(keys))
            if below is not None:
                split = np.bincount(found_at(keys, below[0])[0], below[1], len(keys))
                whole = np.logaddexp(own, split) - math.log(2)
                weight = np.exp(own - math.log(2) - whole)
            self.levels.insert(0, (keys, (ones + 0.5) / (all_ + 1), weight))
            below = (_shorter(keys, max(depth - 1, 0)), whole)
        self.above = below

    @staticmethod
    def _bits(gram: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary nodes of byte counts: keys, how often the next bit was 1, how often there was one."""
        keys = [(gram & ~np.uint64(0xFF)) | (np.uint64(1 << k) | (gram & np.uint64(0xFF)) >> np.uint64(8 - k)) for k in range(8)]
        bit = np.concatenate([(gram >> np.uint64(7 - k)) & np.uint64(1) for k in range(8)]).astype(float)
        nodes, place = np.unique(np.concatenate(keys), return_inverse=True)
        every = np.tile(count.astype(float), 8)
        return nodes, np.bincount(place, every * bit, len(nodes)), np.bincount(place, every, len(nodes))

    def bit_chances(self, gram: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
        """Probability of each of the eight bits of each gram's newest byte, NaN where the tree has no node.

        `longer` has the same under the subtrees below this part.
        """
        found = np.full((len(gram), 8), np.nan) if longer is None else longer.astype(float)
        newest = gram & np.uint64(0xFF)
        for k in range(8):
            node = np.uint64(1 << k) | newest >> np.uint64(8 - k)
            bit = (newest >> np.uint64(7 - k)) & np.uint64(1) == 1
            for depth, (keys, one, weight) in reversed([*enumerate(self.levels, self.top)]):
                at, there = found_at(keys, _shorter(gram & ~np.uint64(0xFF), depth) | node)
                if there.any():
                    own, w, rest = np.where(bit, one[at], 1 - one[at]), weight[at], found[:, k]
                    found[:, k] = np.where(there, np.where(np.isnan(rest), own, w * own + (1 - w) * rest), rest)
        return found

    def _chances(self, gram: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
        """log10 of each gram's newest byte given the bytes before it."""
        found = self.bit_chances(gram, longer)
        return np.log10(np.where(np.isnan(found), 0.5, found)).sum(axis=1)


def _counted(kind: str) -> Callable:
    """Counts of grams or of word hashes in the `learned` texts, summed over parts of a task; what only other texts hold counts 0."""

    def keys(texts: pa.Array) -> np.ndarray:
        if kind == "gram":
            return grams(texts)[0]
        return np.concatenate([Words(texts).hashes(LOWER_CODES), np.full(len(texts), END_WORD)])

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return _summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in text_slices(batches):
            texts, learned = batch.column("text"), batch.column("learned")
            for weight, chosen in ((1, learned), (0, pc.invert(learned))):
                if len(some := texts.filter(chosen)):
                    values, counts = np.unique(keys(some), return_counts=True)
                    parts.append((values, counts * weight))
            if sum(len(p[0]) for p in parts) > FLUSH:
                parts = [summed(parts)]
                if len(parts[0][0]) > FLUSH // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["key", "n"])
                    parts = []
        if parts:
            values, counts = summed(parts)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return run


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh the subtrees of counted grams, which come sorted by root.

    Returns each gram with the chances of its bits in its subtree, and, without
    `bits`, the ln probability of subtrees by the node above them.
    """
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64()), ("bits", pa.list_(pa.float64())), ("log", pa.float64())])

    def weighed(key: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        seen = n > 0
        tree = ContextTree([_summed(_shorter(key[seen], depth), n[seen]) for depth in range(ROOT, DEPTH + 1)], ROOT)
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(key) + 1) * 8, pa.int32()), pa.array(tree.bit_chances(key).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n), bits, pa.nulls(len(key), pa.float64())], schema=schema)
        nodes, place = np.unique(tree.above[0], return_inverse=True)
        logs = np.bincount(place, tree.above[1], len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.nulls(len(nodes), pa.int64()), pa.nulls(len(nodes), schema.field("bits").type), pa.array(logs)], schema=schema)

    parts: list[tuple[np.ndarray, np.ndarray]] = []
    rows, enough = 0, SUBTREE_ROWS
    for batch in batches:
        parts.append((batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy()))
        rows += batch.num_rows
        if rows >= enough:
            key, n = (np.concatenate(x) for x in zip(*parts))
            # The last root may go on in the next batch.
            root = _shorter(key, ROOT) >> np.uint64(8)
            cut = len(root) - int(np.argmax(root[::-1] != root[-1])) if root[0] != root[-1] else 0
            if cut:
                yield from weighed(key[:cut], n[:cut])
            parts, rows = [(key[cut:], n[cut:])], len(key) - cut
            enough = rows + SUBTREE_ROWS
    if rows:
        yield from weighed(*(np.concatenate(x) for x in zip(*parts)))


def _gram_chances(shared: object) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").flatten().to_numpy(zero_copy_only=False).reshape(-1, 8)
            logs = shared.value._chances(batch.column("key").to_numpy().view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n"), pa.array(logs)], names=["key", "n", "log"])

    return run


def _numpy(table: DataFrame) -> list[np.ndarray]:
    """The columns of a small table, in the order of the first, which holds keys."""
    columns = [c.to_numpy() for c in table.toArrow().columns]
    order = np.argsort(columns[0])
    return [columns[0][order].astype(np.uint64), *(c[order] for c in columns[1:])]


def gram_chances(documents: DataFrame, stage: Callable) -> DataFrame:
    """Each gram of `documents` (text, learned): key, n (how often learned texts hold it) and log (log10 of its chance)."""
    counted = documents.mapInArrow(_counted("gram"), "key long, n long")
    rooted = counted.withColumn("root", F.shiftright("key", 8).bitwiseAND((1 << 8 * ROOT) - 1)).repartition("root")
    by_root = rooted.groupBy("root", "key").agg(F.sum("n").alias("n")).sortWithinPartitions("root").select("key", "n")
    trees = stage(by_root.mapInArrow(_subtrees, "key long, n long, bits array<double>, log double"), "subtrees")

    inside = trees.where("bits is not null")
    short = inside.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * ROOT) - 1).alias("key")).agg(F.sum("n").alias("n"))
    gram, n = _numpy(short)
    below = _numpy(trees.where("bits is null").groupBy("key").agg(F.sum("log").alias("log")))
    top = ContextTree([_summed(_shorter(gram, depth), n) for depth in range(ROOT)], below=(below[0], below[1]))
    shared = documents.sparkSession.sparkContext.broadcast(top)
    return stage(inside.select("key", "n", "bits").mapInArrow(_gram_chances(shared), "key long, n long, log double"), "chances")


def _least_common(chances: DataFrame) -> int:
    """The lowest count whose grams, with all more common ones, are at most MOST_GRAMS."""
    sizes = chances.groupBy("n").agg(F.count("*").alias("grams")).toPandas().sort_values("n", ascending=False)
    fit = sizes["n"][sizes["grams"].cumsum() <= MOST_GRAMS]
    return int(fit.min()) if len(fit) else int(sizes["n"].max() + 1) if len(sizes) else 0


def _scored(shared: object) -> Callable:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_bytes", pa.int64()), ("score", pa.float64()), ("n_known", pa.int64()), ("known", pa.float64()), ("others", pa.list_(pa.int64())), ("rare_grams", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_grams, chances, common, counts = shared.value
        logs = np.log10(counts + 0.1)
        for batch in text_slices(batches):
            texts, words = batch.column("text"), Words(batch.column("text"))
            hashes = words.hashes(LOWER_CODES)
            at, there = found_at(common, hashes)
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))
            known = np.bincount(text[there], logs[at[there]], len(texts))
            n_known = np.bincount(text[there], minlength=len(texts))
            others = np.concatenate([[0], np.cumsum(~there)])[words.first]
            gram, bounds = grams(texts)
            place, distinct = pd.factorize(gram)
            # In order, so that neighbours are looked up in the same part of the large table.
            order = np.argsort(distinct)
            at, is_common = found_at(common_grams, distinct[order])
            common_gram, logs_of = np.empty(len(distinct), bool), np.zeros(len(distinct))
            common_gram[order] = is_common
            logs_of[order[is_common]] = chances[at[is_common]]
            rare = ~common_gram[place]
            columns = [
                batch.column("doc_id"), np.diff(words.first) + 1, np.diff(words.offsets), np.add.reduceat(logs_of[place], bounds[:-1]), n_known, known,
                pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(hashes[~there].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[bounds], pa.int32()), pa.array(gram[rare].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, np.ndarray) else c for c, f in zip(columns, schema)], schema=schema)

    return run


def score_texts(documents: DataFrame, learn_from: str) -> DataFrame:
    """Score every whole text of `documents` (doc_id, text), learning from the rows where `learn_from` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed word
    counts), score (log10 probability of the text's bytes and end under the
    context tree) and bits_per_byte. Words are compared, and bytes learned, in
    the lower case of A-Z. A null text counts as empty: an end alone. Without
    any training row the end is unknown too.

    The most common words and grams go to every task. Rarer ones meet their
    counts and chances in a join, so no task's table grows with the corpus.
    """
    spark = documents.sparkSession
    documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = documents.select("text", F.coalesce(F.expr(learn_from), F.lit(False)).alias("learned"))

    def build(stage: Callable) -> DataFrame:
        counts = stage(texts.where("learned").mapInArrow(_counted("word"), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
        tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        end = counts.where(F.col("key") == int(END_WORD)).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
        common = counts.orderBy(F.desc("n"), "key").limit(MOST_WORDS).toArrow()
        keys, n = common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy()
        order = np.argsort(keys)
        chances = gram_chances(texts, stage)
        least = _least_common(chances)
        common_grams = _numpy(chances.where(F.col("n") >= least).select("key", "log"))
        shared = spark.sparkContext.broadcast((*common_grams, keys[order], n[order]))
        schema = "doc_id long, n_tokens long, n_bytes long, score double, n_known long, known double, others array<long>, rare_grams array<long>"
        scored = stage(documents.select("doc_id", "text").mapInArrow(_scored(shared), schema), "scored")

        rare = scored.select("doc_id", F.explode("others").alias("key")).join(counts, "key", "left")
        rare = rare.groupBy("doc_id").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("logs"))
        rare_grams = scored.select("doc_id", F.explode("rare_grams").alias("key")).join(chances.where(F.col("n") < least), "key")
        rare_grams = rare_grams.groupBy("doc_id").agg(F.sum("log").alias("rare_score"))
        joined = scored.drop("others", "rare_grams").join(rare, "doc_id", "left").join(rare_grams, "doc_id", "left")
        joined = joined.withColumn("score", F.col("score") + F.coalesce("rare_score", F.lit(0.0)))
        base = F.col("known") + F.coalesce("logs", F.lit(0.0)) + math.log10(end + 0.1) - F.col("n_tokens") * math.log10(tokens + 0.1 * (kinds + 1))
        return joined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(end > 0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            base.alias("base_score"),
            "score",
            (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        )

    return materialized(spark, "text-scores", build)
