"""Counter anomalies and the proximity feature.

An event scores 1.0 when some flagged counter sample lies within ±delta
seconds of it, on any host. A pure range condition would plan as a
nested-loop join, so the band join is turned into an equi-join on time bins
of width 2*delta + 1: every anomaly is copied to the one or two bins its
interval touches, and each bin carries the distinct anomaly times near it
(at most 4*delta + 1 values, whatever the data volume). Each event then
looks up its own bin only and counts the times within delta.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.functions.text import strip_unicode
from netsift.functions.time import header_epoch
from netsift.session import join_small


def counter_anomalies(samples: DataFrame, year: int = 2024, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flagged samples with a valid header time: sample_id, host, the columns in `keep`, anomaly_epoch.

    Only a flag that is exactly `1` after trimming counts; flagged rows with
    empty, ISO-form or impossible times are skipped.
    """
    flag = strip_unicode(F.col("is_anomaly"))
    epoch = header_epoch(strip_unicode(F.col("timestamp")), year)
    return (
        samples.filter(flag == F.lit("1"))
        .select("sample_id", "host", *keep, epoch.alias("anomaly_epoch"))
        .filter(F.col("anomaly_epoch").isNotNull())
    )


def anomaly_bins(anomalies: DataFrame, delta_seconds: int = 30) -> DataFrame:
    """bin -> distinct anomaly times whose ±delta interval touches the bin."""
    width = 2 * delta_seconds + 1
    a = F.col("anomaly_epoch")
    lo = F.floor((a - delta_seconds) / width).cast("long")
    hi = F.floor((a + delta_seconds) / width).cast("long")
    return (
        anomalies.select(a, F.explode(F.sequence(lo, hi)).alias("_bin"))
        .groupBy("_bin")
        .agg(F.collect_set("anomaly_epoch").alias("_near"))
    )


def anomaly_proximity(
    events: DataFrame,
    anomalies: DataFrame | None,
    delta_seconds: int = 30,
    epoch_col: str = "event_epoch",
    max_broadcast_bins: int = 200_000,
) -> DataFrame:
    """Adds anomaly_score (0.0 or 1.0) and near_count (distinct anomaly times within delta).

    Without anomalies every row scores 0.0. Rows without a time score 0.0.
    """
    if anomalies is None:
        return events.withColumn("anomaly_score", F.lit(0.0)).withColumn("near_count", F.lit(0).cast("long"))
    width = 2 * delta_seconds + 1
    bins = anomaly_bins(anomalies, delta_seconds)
    e = events.withColumn("_bin", F.floor(F.col(epoch_col) / width).cast("long"))
    joined = join_small(e, bins, ["_bin"], "left", max_broadcast_bins)
    t = F.col(epoch_col)
    near = F.size(F.filter(F.col("_near"), lambda x: F.abs(x - t) <= delta_seconds))
    count = F.when(F.col("_near").isNull() | t.isNull(), F.lit(0)).otherwise(near).cast("long")
    return (
        joined.withColumn("near_count", count)
        .withColumn("anomaly_score", F.when(F.col("near_count") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .drop("_bin", "_near")
    )


def anomaly_context(
    anomalies: DataFrame,
    events: DataFrame,
    delta_seconds: int = 30,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Each anomaly with the log events within delta seconds of it: how many, how
    many of them on its own host (letter case ignored), and the most important one
    (ties: smallest seq). Without events nearby the counts are 0, the rest null.

    `anomalies` needs sample_id, host, counter and anomaly_epoch; `events` seq,
    host, template_id, event_epoch and importance_score. Events are first summed
    up by second, so a busy hour with many anomalies never pairs rows with rows:
    an anomaly time reads 2*delta + 1 sums. Events without a time are near none.
    """
    stage = stage or (lambda df, name: df)
    own_host = F.lower("host").alias("_host")
    timed = events.where(F.col("event_epoch").isNotNull())
    seconds = F.explode(F.sequence(F.col("anomaly_epoch") - delta_seconds, F.col("anomaly_epoch") + delta_seconds))

    def around(sums: DataFrame, *keys: str) -> DataFrame:
        times = anomalies.select("anomaly_epoch", own_host).select("anomaly_epoch", *keys).distinct()
        return times.withColumn("event_epoch", seconds).join(sums, ["event_epoch", *keys]).groupBy("anomaly_epoch", *keys)

    # The first aggregate has fixed-width columns only, so it hashes; the structs come after it.
    by_score = timed.groupBy("event_epoch", "importance_score").agg(F.count("*").alias("n"), F.min("seq").alias("seq"))
    best = F.max(F.struct("importance_score", (-F.col("seq")).alias("last"))).alias("best")
    by_second = stage(by_score.groupBy("event_epoch").agg(F.sum("n").alias("n"), best), "seconds")
    near = around(by_second).agg(F.sum("n").alias("near_events"), F.max("best").alias("best"))
    near = stage(near.select("anomaly_epoch", "near_events", (-F.col("best.last")).alias("top_seq")), "near")
    tops = join_small(
        events.select(F.col("seq").alias("top_seq"), F.col("host").alias("top_host"), F.col("template_id").alias("top_template"), F.col("importance_score").alias("top_importance")),
        near, ["top_seq"], "inner", max_broadcast_rows,
    )
    by_host = timed.groupBy("event_epoch", own_host).agg(F.count("*").alias("n"))
    same_host = around(by_host, "_host").agg(F.sum("n").alias("same_host_events"))
    out = anomalies.withColumn("_host", own_host).join(tops, "anomaly_epoch", "left").join(same_host, ["anomaly_epoch", "_host"], "left")
    return out.na.fill(0, ["near_events", "same_host_events"]).select(
        "sample_id", "host", "counter", "anomaly_epoch", "near_events", "same_host_events", "top_seq", "top_host", "top_template", "top_importance"
    )
