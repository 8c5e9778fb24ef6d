"""Novelty: how unusual a row's burst frequency is against its recent history.

History is the frequencies of the previous H rows (by sequence) with the same
upper-cased event type and action. With mean avg, population deviation sd and
current frequency f: no history or avg = 0 scores 1.0; a z-score above 2
scores min(0.5 + 0.1 z, 1.0); otherwise max(0.05, 1 / (1 + ln(f / avg + 1))).

Skew safety: the per-key row number comes from chunked windows
(`ordinal`); rows are then cut into blocks of that number, and the last H
rows of each block are copied into the next block as context only, so the
sliding window never needs a whole key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.functions.numeric import round4
from netsift.operators.ordinal import chunked_positions


def _history_stats(n: Column, s1: Column, s2: Column, f: Column) -> dict[str, Column]:
    """Mean, population deviation and z from the count, sum and sum of squares of
    the history. The variance numerator n*s2 - s1^2 is an exact integer, so the
    deviation is the correctly rounded square root, with no per-element pass."""
    nd = n.cast("double")
    avg = F.try_divide(s1.cast("double"), nd)
    sd = F.try_divide(F.sqrt((n * s2 - s1 * s1).cast("double")), nd)
    fd = f.cast("double")
    z = F.try_divide(fd - avg, sd + F.lit(1e-9))
    return {"n": n, "avg": avg, "z": z, "f": fd}


def novelty_of(n: Column, s1: Column, s2: Column, f: Column) -> Column:
    """Novelty from the history statistics (count n, sum s1, sum of squares s2)."""
    s = _history_stats(n, s1, s2, f)
    score = (
        F.when(s["n"] == 0, F.lit(1.0))
        .when(s["avg"] == 0, F.lit(1.0))
        .when(s["z"] > 2.0, F.least(F.lit(0.5) + s["z"] * F.lit(0.1), F.lit(1.0)))
        .otherwise(F.greatest(F.lit(0.05), F.lit(1.0) / (F.lit(1.0) + F.log(F.try_divide(s["f"], s["avg"]) + F.lit(1.0)))))
    )
    return round4(score)


def spike_z(n: Column, s1: Column, s2: Column, f: Column) -> Column:
    """z-score of a spike, or null when the row is not a spike."""
    s = _history_stats(n, s1, s2, f)
    return F.when((s["n"] > 0) & (s["avg"] != 0) & (s["z"] > 2.0), s["z"])


def history_stats() -> tuple[Column, Column, Column]:
    """The history columns added by `with_history`."""
    return F.col("_hn"), F.col("_hs1"), F.col("_hs2")


def with_history(
    df: DataFrame,
    history: int = 30,
    chunk_rows: int = 1 << 22,
    seq: str = "seq",
) -> DataFrame:
    """Adds `_hn`, `_hs1`, `_hs2`: count, sum and sum of squares of the
    frequencies of the previous `history` rows of the same key."""
    d = df.withColumn("_kt", F.upper(F.coalesce(F.col("event_type"), F.lit("")))).withColumn(
        "_ka", F.upper(F.coalesce(F.col("event_action"), F.lit("")))
    )
    o = chunked_positions(d, ["_kt", "_ka"], chunk_rows, seq=seq).drop("_chunk")
    block = max(chunk_rows, history + 1)
    # Each row belongs to block (pos-1)/block; the last `history` rows of a block
    # are also sent to the next block as context, in the same pass (no union).
    kc = F.floor((F.col("_pos") - 1) / F.lit(block)).cast("long")
    tail = F.pmod(F.col("_pos") - 1, F.lit(block)) >= block - history
    own = F.struct(kc.alias("kc"), F.lit(False).alias("ctx"))
    copies = F.when(tail, F.array(own, F.struct((kc + 1).alias("kc"), F.lit(True).alias("ctx")))).otherwise(F.array(own))
    u = o.withColumn("_copy", F.explode(copies)).withColumn("_kc", F.col("_copy.kc")).withColumn("_ctx", F.col("_copy.ctx")).drop("_copy")
    w = Window.partitionBy("_kt", "_ka", "_kc").orderBy("_pos").rowsBetween(-history, -1)
    f = F.col("frequency").cast("long")
    u = (
        u.withColumn("_hn", F.count(f).over(w))
        .withColumn("_hs1", F.coalesce(F.sum(f).over(w), F.lit(0)).cast("long"))
        .withColumn("_hs2", F.coalesce(F.sum(f * f).over(w), F.lit(0)).cast("long"))
    )
    return u.filter(~F.col("_ctx")).drop("_ctx", "_kc", "_kt", "_ka", "_pos")


def novelty(df: DataFrame, history: int = 30, chunk_rows: int = 1 << 22, seq: str = "seq") -> DataFrame:
    """Adds `novelty_score` to rows with seq, event_type, event_action and frequency."""
    h = with_history(df, history, chunk_rows, seq)
    return h.withColumn("novelty_score", novelty_of(*history_stats(), F.col("frequency"))).drop("_hn", "_hs1", "_hs2")
