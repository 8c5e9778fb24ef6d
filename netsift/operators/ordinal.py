"""Skew-safe positions and running maxima within a key, in sequence order.

A window partitioned only by the key puts every row of a hot key (a storm
of one message kind) into one task. Here the window is partitioned by the
key *and* a chunk of the sequence number, so no window partition holds more
than `chunk_rows` sequence numbers. A small per-(key, chunk) summary —
counts and maxima, aggregated straight from the input with map-side partial
aggregation — is prefix-summed over chunks and joined back, which turns the
local values into exact per-key values.

Keys must be non-null; callers coalesce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def chunk_of(seq: str, chunk_rows: int) -> Column:
    return F.floor(F.col(seq) / F.lit(chunk_rows)).cast("long")


def chunked_positions(
    df: DataFrame,
    keys: list[str],
    chunk_rows: int,
    seq: str = "seq",
    counted: Column | None = None,
    weight: Column | None = None,
    running_max: str | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Adds, per row and for its key in `seq` order:

    - `_pos`: 1-based number of counted rows up to and including this one
      (all rows when `counted` is None), or the running sum of `weight`;
    - `_runmax`: running maximum of `running_max`, this row included, when given;
    - `_total`: counted rows of the key, when `with_total`.

    The rows are shuffled once (by key and chunk); the summary is computed
    from the input, not from the windowed rows, so the window runs once.
    """
    if weight is not None:
        one = weight
    elif counted is not None:
        one = F.when(counted, 1).otherwise(0)
    else:
        one = F.lit(1)
    d = df.withColumn(CHUNK, chunk_of(seq, chunk_rows)).withColumn("_one", one)

    aggs = [F.sum("_one").alias("_ccount")]
    if running_max is not None:
        aggs.append(F.max(running_max).alias("_cmax"))
    summary = d.groupBy(*keys, CHUNK).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, CHUNK, F.coalesce(F.sum("_ccount").over(before), F.lit(0)).alias("_before")]
    if running_max is not None:
        cols.append(F.max("_cmax").over(before).alias("_pmax"))
    if with_total:
        cols.append(F.sum("_ccount").over(Window.partitionBy(*keys)).alias("_total"))
    # Partition the small summary like the windowed rows so the join keeps
    # their partitioning instead of re-shuffling the large side.
    summary = summary.select(*cols).repartition(*keys, CHUNK)

    w = Window.partitionBy(*keys, CHUNK).orderBy(seq)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_lpos", F.sum("_one").over(upto))
    if running_max is not None:
        d = d.withColumn("_lmax", F.max(running_max).over(upto))

    out = d.join(summary, [*keys, CHUNK], "inner")
    out = out.withColumn("_pos", (F.col("_before") + F.col("_lpos")).cast("long"))
    if running_max is not None:
        out = out.withColumn("_runmax", F.greatest(F.col("_pmax"), F.col("_lmax")))
    if with_total:
        out = out.withColumn("_total", F.col("_total").cast("long"))
    return out.drop("_one", "_lpos", "_lmax", "_before", "_pmax", "_ccount")
