"""Burst frequency: earlier events of the same template in the trailing window.

Per template, rows are taken in sequence (arrival) order with a queue of
times: a row at time t first drops times from the front while the front is
older than t - W, counts the queue, then joins it. With unsorted times the
queue is not a plain time-range count, but it has a closed form. Let m be the
running maximum of the time within the template in sequence order. Then the
queue seen by row i holds exactly the earlier rows j with m_j >= m_i - W:

    frequency_i = (position of i among timed rows of its template) - 1
                  - #{rows j of the template with m_j < m_i - W}

Both terms are computed without a per-template window: positions and the
running maximum come from chunked windows (`ordinal`), and the second term
from a per-(template, m) count table summed over a range frame. Rows without
a time get 0 and are not counted for others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.ordinal import chunked_positions


def burst_frequency(
    df: DataFrame,
    window_seconds: int = 60,
    chunk_rows: int = 1 << 22,
    template_col: str = "template_id",
    epoch_col: str = "event_epoch",
    seq: str = "seq",
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
    events: str | None = None,
    latest: str | None = None,
) -> DataFrame:
    """Adds `frequency` (bigint) to rows with `seq`, template and epoch columns.

    A row stands for as many events as its column `events` says, if named.
    `latest` names a column for the running maximum time of the template.

    The positioned rows feed both the per-(template, m) count table and the
    join back to it; `stage`, when given, materialises them once so that
    the chunked window is not computed twice.
    """
    timed = F.col(epoch_col).isNotNull()
    one = F.col(events) if events else F.lit(1)
    o = chunked_positions(df, [template_col], chunk_rows, seq=seq, weight=F.when(timed, one).otherwise(0), running_max=epoch_col)
    o = o.withColumn("_m", F.when(timed, F.col("_runmax"))).drop("_runmax", "_chunk")
    if stage is not None:
        o = stage(o, "positions")

    counts = o.filter(F.col("_m").isNotNull()).groupBy(template_col, "_m").agg(F.sum(one).alias("_n"))
    older = (
        Window.partitionBy(template_col)
        .orderBy("_m")
        .rangeBetween(Window.unboundedPreceding, -(window_seconds + 1))
    )
    counts = counts.select(template_col, "_m", F.coalesce(F.sum("_n").over(older), F.lit(0)).alias("_older"))

    out = o.join(counts, [template_col, "_m"], "left")
    freq = F.when(timed, F.col("_pos") - 1 - F.col("_older")).otherwise(F.lit(0)).cast("long")
    out = out.withColumn("frequency", freq).drop("_older", "_pos")
    return out.withColumnRenamed("_m", latest) if latest else out.drop("_m")


def window_occupancy(freq: DataFrame, template_col: str = "template_id", epoch_col: str = "event_epoch") -> DataFrame:
    """Queue length per template after its last timed row: that row's frequency + 1."""
    return (
        freq.filter(F.col(epoch_col).isNotNull())
        .groupBy(template_col)
        .agg((F.max_by("frequency", "seq") + 1).cast("long").alias("occupancy"))
    )
