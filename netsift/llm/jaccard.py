"""Groups of documents that share most of their word shingles.

The join finds every link between two texts, but spends work only where it can
still join two groups:

* Documents with equal shingle sets are one entry from the start.
* Highly similar sets are joined through a leader first. A set that is linked
  with its leader inherits the leader's group, so the links inside the group
  need not be found one by one.
* An index then lists, for the rarest shingles of each set, the sets that hold
  them by position. Lists within one group are skipped, and so are the blocks
  of a list whose length or position rules a link out. What is left is checked
  with a bit signature that bounds the overlap, then on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.llm.components import connected_components
from netsift.llm.words import BASE, LOWER_CODES, Words, mix, text_slices, window_hashes
from netsift.session import materialized

LEADERS = 3
SIGNATURE_LONGS = 32
SEEDS = mix(np.arange(11, 11 + LEADERS, dtype=np.uint64) * BASE)
BLOCK = 2048


def shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, sorted distinct shingle hashes) of each text; a shorter text is one shingle."""
    for batch in text_slices(batches):
        found = Words(batch.column("text"))
        hashes = found.hashes(LOWER_CODES)
        for doc, a, b in zip(batch.column("doc_id").to_pylist(), found.first, found.first[1:]):
            yield doc, np.unique(window_hashes(hashes[a:b], min(words, b - a)) if b > a else hashes[:0])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Row tuples as record batches of `size` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _table(held, schema)
            held = []
    if held:
        yield _table(held, schema)


def _signature(shingles: np.ndarray) -> bytes:
    bits = np.zeros(SIGNATURE_LONGS * 64, np.uint8)
    bits[(shingles % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _profiles(words: int) -> Callable:
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("leads", pa.list_(pa.int64())), ("signature", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for doc, s in shingle_sets(batches, words):
                names = [int(mix(s ^ k).sum(dtype=np.uint64).view(np.int64)) for k in (BASE, ~BASE)]
                leads = [mix(s ^ k).min().view(np.int64) for k in SEEDS] if len(s) else []
                yield doc, len(s), *names, leads, _signature(s)

        yield from in_batches(rows(), schema)

    return run


def _frequent(words: int) -> Callable:
    """Shingles that occur in more than one text of a task's slice, with their counts."""
    schema = pa.schema([("shingle", pa.int64()), ("texts", pa.int64())])

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often], pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for _, s in shingle_sets(batches, words):
            parts.append(s)
            size += len(s)
            if size > 4_000_000:
                yield counted(parts)
                parts, size = [], 0
        if parts:
            yield counted(parts)

    return run


def _rarest(words: int, share: int, ranked: object) -> Callable:
    """The shingles of each text that a linked text must share one of: the first
    (1 - threshold) of its set in an order that puts frequent shingles last."""
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = ranked.value

        def rows() -> Iterator[tuple]:
            for doc, s in shingle_sets(batches, words):
                if not len(s):
                    continue
                level = np.zeros(len(s), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    level = np.where(frequent[at] == s, rank[at], 0)
                keep = len(s) - -(-share * len(s) // 100) + 1
                yield doc, s[np.argsort(level, kind="stable")[:keep]].view(np.int64)

        yield from in_batches(rows(), schema)

    return run


def _sets(words: int) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    return lambda batches: in_batches(((doc, s.view(np.int64)) for doc, s in shingle_sets(batches, words)), schema)


def list_pairs(size: np.ndarray, place: np.ndarray, group: np.ndarray, share: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different groups in one index list (sorted by set size) that may link.

    Sets of sizes m <= n can only link if 100 m >= share n, and if the shingles
    from their places in the list on suffice for the overlap that a link needs.
    The list is walked in blocks, and blocks that are too long are skipped.
    """
    rest = size - place
    for low in range(0, len(size), BLOCK):
        a = np.arange(low, min(low + BLOCK, len(size)))
        end = int(np.searchsorted(size, size[a[-1]] * 100 // share, "right"))
        for start in range(low, end, BLOCK):
            b = np.arange(start, min(start + BLOCK, end))
            needed = share * (size[a][:, None] + size[b])
            fits = np.minimum(rest[a][:, None], rest[b]) * (100 + share) >= needed
            fits &= (group[a][:, None] != group[b]) & (a[:, None] < b) & (100 * size[a][:, None] >= share * size[b])
            i, j = np.nonzero(fits)
            yield a[i], b[j]


def _candidates(share: int) -> Callable:
    """Pairs from index lists that arrive sorted by shingle and set size."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if held is None or not len(held[0]):
                continue
            shingle = held[0]
            full = len(shingle) if batch is None else int(np.searchsorted(shingle, shingle[-1]))
            _, size, doc, group, place = held
            if full:
                edges = np.concatenate([[0], np.flatnonzero(shingle[1:full] != shingle[: full - 1]) + 1])
                ends = np.append(edges[1:], full)
                mixed = np.minimum.reduceat(group[:full], edges) != np.maximum.reduceat(group[:full], edges)
                for low, high in zip(edges[mixed], ends[mixed]):
                    part = slice(low, high)
                    for i, j in list_pairs(size[part], place[part], group[part], share):
                        if len(i):
                            yield pa.RecordBatch.from_arrays([pa.array(doc[part][i]), pa.array(doc[part][j])], schema=schema)
            held = [c[full:] for c in held]

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linked(pairs: DataFrame, documents: DataFrame, profiles: DataFrame, words: int, share: int, stage: Callable) -> DataFrame:
    """The pairs (a, b) whose shingle sets link, checked exactly."""
    signs = profiles.select("doc_id", "n_shingles", "signature")
    side = lambda t, end: t.select(*(F.col(c).alias(end if c == "doc_id" else f"{c}_{end}") for c in t.columns))
    apart = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("n_shingles_a") + F.col("n_shingles_b")
    possible = pairs.join(side(signs, "a"), "a").join(side(signs, "b"), "b").where((100 + share) * (total - apart) >= 2 * share * total).select("a", "b")
    possible = stage(possible, "possible")
    needed = possible.select(F.col("a").alias("doc_id")).union(possible.select(F.col("b").alias("doc_id"))).distinct()
    sets = stage(documents.join(needed, "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles array<long>"), "sets")
    both = possible.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where((100 + share) * shared >= share * (F.size("shingles_a") + F.size("shingles_b"))).select("a", "b")


def near_duplicate_groups(documents: DataFrame, words: int = 5, share: int = 80, frequent_shingles: int = 1_000_000) -> DataFrame:
    """Group `documents` (doc_id, text) linked by shingle sets of Jaccard similarity >= share / 100.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. Words are compared without regard to the case of A-Z. A text of
    fewer than `words` words is one shingle. A text that is null or has no
    words has an empty set and stays alone. Other columns of `documents` are
    ignored, and rows with equal doc_id count as one document per row.

    `frequent_shingles` bounds the table of the most frequent shingles that each
    task gets; it orders the index and never changes the result.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    def build(stage: Callable) -> DataFrame:
        profiles = stage(
            documents.mapInArrow(_profiles(words), "doc_id long, n_shingles long, set_a long, set_b long, leads array<long>, signature array<long>"), "profiles"
        )
        name = ["n_shingles", "set_a", "set_b"]
        firsts = profiles.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("first"))
        entries = stage(firsts.join(profiles.select("doc_id", "leads", "signature"), firsts["first"] == profiles["doc_id"], "inner").drop("first"), "entries")

        keyed = entries.select("doc_id", F.posexplode("leads").alias("turn", "lead"))
        leaders = keyed.groupBy("turn", "lead").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
        led = keyed.join(leaders, ["turn", "lead"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
        led = stage(_linked(led, documents, entries, words, share, stage), "led")
        groups = connected_components(led, stage)

        counted = documents.mapInArrow(_frequent(words), "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
        most = counted.orderBy(F.desc("texts"), "shingle").limit(frequent_shingles).toArrow()
        shingle, texts = (most.column(c).to_numpy() for c in ("shingle", "texts"))
        order = np.argsort(shingle.view(np.uint64))
        ranked = spark.sparkContext.broadcast((shingle.view(np.uint64)[order], texts[order]))

        grouped = entries.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
        grouped = grouped.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("grp"))
        rare = documents.mapInArrow(_rarest(words, share, ranked), "doc_id long, shingles array<long>").join(grouped, "doc_id")
        index = rare.select(F.posexplode("shingles").alias("place", "shingle"), "n_shingles", "doc_id", "grp")
        index = index.select("shingle", "n_shingles", "doc_id", "grp", F.col("place").cast("long")).repartition("shingle").sortWithinPartitions("shingle", "n_shingles")
        pairs = stage(index.mapInArrow(_candidates(share), "a long, b long"), "pairs").distinct()
        more = stage(_linked(pairs, documents, entries, words, share, stage), "more")

        final = connected_components(led.union(more), stage)
        named = firsts.join(final, F.col("first") == F.col("node"), "left").select(*name, F.coalesce("component", "first").alias("component_id"))
        return profiles.select("doc_id", *name).join(named, name, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

    return materialized(spark, "near-duplicates", build)
