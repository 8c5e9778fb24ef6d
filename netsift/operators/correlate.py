"""Correlation clusters: events of one host, type and action in one tumbling bucket.

cluster_key = host|event_type|event_action|bucket with bucket = epoch - epoch mod W
(0 without a time). The batch form gives every member its cluster's final
size; the running form gives the size as of the member's arrival. Member
numbers come from chunked windows, so a storm cluster is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.numeric import round4
from netsift.operators.ordinal import chunked_positions

# The correlation score is log2(size + 1), capped at this value.
SCORE_CEILING = 3.0
# Smallest cluster whose score reaches the ceiling: 2^3 - 1 = 7 members.
CEILING_SIZE = int(2**SCORE_CEILING) - 1


def bucket_of(epoch: Column, window_seconds: int) -> Column:
    return F.coalesce(epoch - F.pmod(epoch, F.lit(window_seconds)), F.lit(0)).cast("long")


def cluster_key_of(host: Column, event_type: Column, event_action: Column, bucket: Column) -> Column:
    return F.concat_ws(
        "|",
        F.coalesce(host, F.lit("")),
        F.coalesce(event_type, F.lit("")),
        F.coalesce(event_action, F.lit("")),
        bucket.cast("string"),
    )


def correlation_score_of(size: Column) -> Column:
    """min(log2(size + 1), 3) rounded to 4 places; 0 for an empty cluster."""
    return F.when(size <= 0, F.lit(0.0)).otherwise(round4(F.least(F.log2(size.cast("double") + 1.0), F.lit(SCORE_CEILING))))


def correlation_id_of(cluster_key: Column, member: Column) -> Column:
    """corr-<first 8 hex digits of md5(key) mod 100000, 5 digits>-<member, 3+ digits>."""
    h = F.pmod(F.conv(F.substring(F.md5(cluster_key), 1, 8), 16, 10).cast("long"), F.lit(100000))
    number = member.cast("string")
    padded = F.when(member < 1000, F.lpad(number, 3, "0")).otherwise(number)
    return F.concat(F.lit("corr-"), F.lpad(h.cast("string"), 5, "0"), F.lit("-"), padded)


def cluster_keys(df: DataFrame, window_seconds: int = 30, epoch_col: str = "event_epoch") -> DataFrame:
    """Adds bucket and cluster_key."""
    b = bucket_of(F.col(epoch_col), window_seconds)
    return df.withColumn("bucket", b).withColumn(
        "cluster_key", cluster_key_of(F.col("host"), F.col("event_type"), F.col("event_action"), F.col("bucket"))
    )


def correlate(df: DataFrame, chunk_rows: int = 1 << 22, running: bool = False, seq: str = "seq", events: str | None = None) -> DataFrame:
    """Adds cluster_size (final, or as of arrival when `running`), member,
    correlation_score and correlation_id to rows that have cluster_key. A row
    stands for as many events as its column `events` says, if named."""
    weight = F.col(events) if events else None
    o = chunked_positions(df, ["cluster_key"], chunk_rows, seq=seq, weight=weight, with_total=not running).drop("_chunk")
    size = F.col("_pos") if running else F.col("_total")
    return (
        o.withColumn("cluster_size", size.cast("long"))
        .withColumn("member", F.col("_pos"))
        .withColumn("correlation_score", correlation_score_of(F.col("cluster_size")))
        .withColumn("correlation_id", correlation_id_of(F.col("cluster_key"), F.col("member")))
        .drop("_pos", "_total")
    )


def cluster_summary(correlated: DataFrame, member_fields: tuple[str, ...] = ("seq", "host", "service", "event_action", "timestamp", "correlation_id")) -> DataFrame:
    """One row per cluster: size, score, first member and members in arrival order.

    `members` holds one element per member by definition of the report; the
    array is built by sorting collected structs, per cluster only.
    """
    return correlated.groupBy("cluster_key").agg(
        F.count("*").cast("long").alias("cluster_size"),
        F.min("seq").alias("first_seq"),
        F.array_sort(F.collect_list(F.struct(*member_fields))).alias("members"),
    ).withColumn("correlation_score", correlation_score_of(F.col("cluster_size"))).select(
        "cluster_key", "cluster_size", "correlation_score", "first_seq", "members"
    )
