"""Hard negatives: for each anchor vector, rows of other labels that score nearly as high as rows of its own.

Scores are exact integer inner products. Several candidates share one wide
number: their components, shifted to be positive, lie in separate fields of
bits, so one product with an anchor's component serves them all, and the
fields of the finished sum hold their scores. The wide numbers are doubles
while 53 bits hold a field, so the sums run as matrix products.

Anchors and candidates meet in blocks of bounded size. Each pair of blocks
hands on only its best rows, and a window picks the best of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import Stager, materialized

#: Rows in a block of anchors and in a block of candidates.
ANCHOR_ROWS = 4096
CANDIDATE_ROWS = 16_384
#: Scores held at once while two blocks are compared.
SCORES_AT_ONCE = 2_000_000
#: Bits of a double that hold whole numbers exactly.
EXACT_BITS = 53


def _whole(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * component) of each vector as a matrix of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _integers(matrix: np.ndarray) -> np.ndarray:
    return np.array([int(x) for x in matrix.ravel()], object).reshape(matrix.shape)


class PackedVectors:
    """Candidates packed so that one product scores several of them."""

    def __init__(self, candidates: np.ndarray, anchor_reach: float):
        rows, size = candidates.shape
        self.rows = rows
        self.shift = int(np.abs(candidates).max(initial=0))
        # A field holds a sum of `size` products of either sign, and one more bit keeps fields apart.
        self.width = (max(size, 1) * int(anchor_reach) * 2 * self.shift).bit_length() + 2
        self.fields = max(1, EXACT_BITS // self.width)
        self.exact = self.width <= EXACT_BITS
        shifted = candidates + self.shift if self.exact else _integers(candidates) + self.shift
        groups = -(-rows // self.fields)
        self.packed = np.zeros((size, groups), shifted.dtype)
        for field in range(self.fields):
            part = shifted[field * groups : (field + 1) * groups].T
            self.packed[:, : part.shape[1]] += part * (1 << self.width * field)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor with every candidate."""
        if not self.exact:
            anchors = _integers(anchors)
        wide = anchors @ self.packed
        if self.exact:
            wide = wide.astype(np.int64)
        half, parts = 1 << (self.width - 1), []
        for _ in range(self.fields):
            low = (wide + half) % (1 << self.width) - half
            parts.append(low)
            wide = (wide - low) >> self.width
        bias = self.shift * anchors.sum(axis=1, keepdims=True)
        return np.concatenate(parts, axis=1)[:, : self.rows] - (bias.astype(np.int64) if self.exact else bias)


def _best(scores: np.ndarray, ids: np.ndarray, wanted: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` best wanted scores, ties by smaller id."""
    at = np.flatnonzero(wanted)
    if len(at) > count:
        least = np.partition(scores[at], len(at) - count)[len(at) - count]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _compared(anchors: pa.Table, candidates: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor's place, scores, ids, whether of the anchor's label) against all candidates of a block."""
    if not anchors.num_rows or not candidates.num_rows:
        return
    left = _whole(anchors["vector"].combine_chunks(), scale)
    packed = PackedVectors(_whole(candidates["vector"].combine_chunks(), scale), np.abs(left).max(initial=0))
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    own = anchors["label"].to_numpy()
    step = max(1, SCORES_AT_ONCE // len(ids))
    for low in range(0, len(left), step):
        for k, scores in enumerate(packed.scores(left[low : low + step]), low):
            yield k, scores, ids, labels == own[k]


def _in_blocks(anchors: DataFrame, candidates: DataFrame, counts: tuple[int, int], compare, schema: str) -> DataFrame:
    """Run `compare` on every block of anchors with every block of candidates of equal vector length."""
    left_blocks, right_blocks = (-(-n // size) or 1 for n, size in zip(counts, (ANCHOR_ROWS, CANDIDATE_ROWS)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own)
        copies = F.explode(F.expr(f"sequence(0L, {others - 1}L)")).alias(other)
        return rows.select("*", F.size("vector").alias("length"), block, copies)

    keys = ("length", "left", "right")
    left = dealt(anchors, "left", left_blocks, "right", right_blocks).groupBy(*keys)
    right = dealt(candidates, "right", right_blocks, "left", left_blocks).groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, schema)


def _top(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str = "vec_id % 100 = 0",
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives.

    `vectors` has vec_id, embedding and label. Components become
    floor(scale * x), and a score is the inner product of two rows; higher
    ones come first, ties by smaller vec_id. An anchor (a row where the SQL
    condition `is_anchor` holds) has the best `positives` other rows of its
    label as positives. For each, the result lists the best `negatives` rows
    of other labels whose score is between `band[0]` and `band[1]` percent of
    the positive's: anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score. All rows are compared with all anchors.

    Rows without vec_id, label or vector, or with a null, infinite or
    not-a-number component, take no part. Of rows with equal vec_id the one
    with the smallest label, then vector, counts. Vectors of different length
    are never compared. A score beyond 64 bits is an error. Pairs without a
    fitting negative, and an empty table, give no rows.
    """

    def build(stage: Stager) -> DataFrame:
        finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        valid = vectors.where(f"vec_id is not null and label is not null and embedding is not null and {finite}")
        one = valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
        kept = one.select(
            F.col("vec_id").cast("long").alias("id"), F.col("row.label").cast("long").alias("label"),
            F.col("row.embedding").alias("vector"), F.expr(is_anchor).alias("anchor"),
        )
        kept = stage(kept, "vectors")
        counts = kept.agg(F.count_if("anchor"), F.count("*")).first()
        candidates, anchors = kept.drop("anchor"), kept.where("anchor").drop("anchor")

        def own_label(left: pa.Table, right: pa.Table) -> pa.Table:
            rows = []
            for k, scores, ids, same in _compared(left, right, scale):
                anchor = left["id"][k].as_py()
                best = _best(scores, ids, same & (ids != anchor), positives)
                rows += [(anchor, int(ids[i]), int(scores[i])) for i in best]
            return _table(rows, ("anchor_id", "positive_id", "positive_score"))

        def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
            rows = []
            for k, scores, ids, same in _compared(left, right, scale):
                for positive in left["positives"][k].as_py():
                    goal = positive["positive_score"]
                    fitting = ~same & (100 * scores >= band[0] * goal) & (100 * scores <= band[1] * goal)
                    best = _best(scores, ids, fitting, negatives)
                    rows += [(left["id"][k].as_py(), positive["positive_id"], goal, int(ids[i]), int(scores[i])) for i in best]
            return _table(rows, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

        found = _in_blocks(anchors, candidates, counts, own_label, "anchor_id long, positive_id long, positive_score long")
        best = _top(found, ["anchor_id"], "positive_score", "positive_id", positives)
        lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
        schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
        found = _in_blocks(stage(anchors.join(lists, "id"), "anchors"), candidates, counts, other_labels, schema)
        return _top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
        )

    return materialized(vectors.sparkSession, "hard-negatives", build)


def _table(rows: list[tuple[int, ...]], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], list(names))
