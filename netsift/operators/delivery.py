"""Delivery audits: lines that arrived long after (or before) their header
time, and lines received more than once.

Both matter to the order-sensitive features: a late line is counted in its
template's burst window behind earlier arrivals, and every repeated copy
counts as its own event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.functions.time import epoch_seconds
from netsift.session import keep_where


def late_lines(events: DataFrame, min_delay_seconds: int = 60) -> DataFrame:
    """Typed rows whose arrival differs from the header time by more than
    `min_delay_seconds`: delay_seconds = arrival - header time, positive
    when late, negative when the header runs ahead. Rows without a valid
    header time are left out."""
    delay = epoch_seconds(F.col("received_at")) - F.col("event_epoch")
    late = keep_where(events.withColumn("delay_seconds", delay), F.abs(F.col("delay_seconds")) > min_delay_seconds)
    return late.select("seq", "host", "template_id", "timestamp", "received_at", "delay_seconds")


def repeated_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Line texts received more than once: copies, first and last seq.

    Equal texts are counted within each task before they are shuffled.
    """
    copies = lines.groupBy(F.col(value_col).alias("value")).agg(
        F.count("*").cast("long").alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return copies.filter(F.col("copies") > 1)
