"""Aggregate reports over parsed and scored events.

All of them are hash aggregations with map-side partial aggregation; ranks
over aggregated rows use a window on the (small) aggregated table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netsift.operators.correlate import CEILING_SIZE, correlation_score_of
from netsift.operators.lookup import describe_templates
from netsift.operators.ordinal import chunked_positions
from netsift.operators.score import rank_records
from netsift.rules import ACTIONABLE_LABELS, GAP_ALERT_COUNTS, LABELS, NOISE_LABELS
from netsift.session import keep_where


def _miss_keyed(df: DataFrame) -> DataFrame:
    """Rows with the upper-cased type and action key and a fallback flag.

    The fallback test is kept as a column rather than a filter: a filter on
    the tier would be pushed below the projection that computes the masked
    message and inline the masking into every rule test.
    """
    return df.select(
        "seq",
        F.upper(F.coalesce(F.col("event_type"), F.lit(""))).alias("event_type"),
        F.upper(F.coalesce(F.col("event_action"), F.lit(""))).alias("event_action"),
        (F.col("event_type_tier") == "fallback").alias("_miss"),
    )


def template_counts(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per template: count, description and first seq, ranked by count then first seq."""
    counts = events.groupBy("template_id").agg(
        F.count("*").cast("long").alias("event_count"), F.min("seq").alias("first_seq")
    )
    counts = describe_templates(counts, registry)
    order = Window.orderBy(F.col("event_count").desc(), F.col("first_seq").asc())
    everything = Window.partitionBy()
    return counts.select(
        F.row_number().over(order).cast("long").alias("rank"),
        "template_id",
        "event_count",
        "description",
        "first_seq",
        F.count("*").over(everything).cast("long").alias("distinct_templates"),
        F.sum("event_count").over(everything).cast("long").alias("total_records"),
    )


def gap_report(scored: DataFrame, n: int | None = 10) -> DataFrame:
    """Type and action pairs that fall through to the fallback tier most often."""
    misses = (
        _miss_keyed(scored)
        .groupBy("event_type", "event_action")
        .agg(
            F.count_if(F.col("_miss")).cast("long").alias("miss_count"),
            F.min(F.when(F.col("_miss"), F.col("seq"))).alias("first_seq"),
        )
        .filter(F.col("miss_count") > 0)
    )
    order = [F.col("miss_count").desc(), F.col("first_seq").asc()]
    top = misses.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "event_type",
        "event_action",
        "miss_count",
    )


def rule_misses(scored: DataFrame) -> DataFrame:
    """seq and the upper-cased type and action of each fallback row."""
    return keep_where(_miss_keyed(scored), F.col("_miss")).select("seq", "event_type", "event_action")


def gap_alerts(misses: DataFrame, chunk_rows: int = 1 << 22, events: str | None = None) -> DataFrame:
    """The 10th, 50th and 200th of the `rule_misses` of each type and action. A
    row stands for as many misses as its column `events` says, if named."""
    weight = F.col(events) if events else None
    numbered = chunked_positions(misses, ["event_type", "event_action"], chunk_rows, weight=weight)
    return numbered.filter(F.col("_pos").isin(*GAP_ALERT_COUNTS)).select(
        "event_type", "event_action", F.col("_pos").cast("int").alias("miss_number"), "seq"
    )


def _label_counts(scored: DataFrame, by: list[str]) -> DataFrame:
    aggs = [F.count_if(F.col("label") == lab).cast("long").alias(f"_n_{lab}") for lab in LABELS]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{lab}', _n_{lab}" for i, lab in enumerate(LABELS))
    return grouped.select(*by, F.expr(f"stack({len(LABELS)}, {stack}) as (position, label, event_count)"))


def label_distribution(scored: DataFrame) -> DataFrame:
    """Five rows, one per label in order, zeros included."""
    return _label_counts(scored, []).select(F.col("position").cast("int"), "label", "event_count")


def label_distribution_by_host(scored: DataFrame) -> DataFrame:
    return _label_counts(scored, ["host"]).select("host", "label", "event_count")


def template_label_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("template_id", "label").agg(F.count("*").cast("long").alias("event_count"))


def noise_suppression_ratio(scored: DataFrame) -> DataFrame:
    noisy = F.count_if(F.col("label").isin(*NOISE_LABELS))
    return scored.agg(F.coalesce(F.try_divide(noisy.cast("double"), F.count("*").cast("double")), F.lit(0.0)).alias("noise_ratio"))


def scoring_summary(scored: DataFrame) -> DataFrame:
    """One row: totals, per-label counts and percents, noise ratio, actionable and critical."""
    counts = scored.agg(
        F.count("*").cast("long").alias("total"),
        *[F.count_if(F.col("label") == lab).cast("long").alias(lab) for lab in LABELS],
    )
    total = F.col("total").cast("double")
    pct = [
        F.coalesce(F.try_divide(F.lit(100.0) * F.col(lab), total), F.lit(0.0)).alias(f"{lab}_pct") for lab in LABELS
    ]
    noise = sum((F.col(lab) for lab in NOISE_LABELS), F.lit(0))
    actionable = sum((F.col(lab) for lab in ACTIONABLE_LABELS), F.lit(0))
    return counts.select(
        "total",
        *LABELS,
        *pct,
        F.coalesce(F.try_divide(noise.cast("double"), total), F.lit(0.0)).alias("noise_ratio"),
        actionable.cast("long").alias("actionable"),
        F.col("critical").alias("critical_count"),
    )


def critical_clusters(scored: DataFrame) -> DataFrame:
    """Clusters with at least one critical member, largest first."""
    return (
        scored.groupBy("cluster_key")
        .agg(
            F.count("*").cast("long").alias("cluster_size"),
            F.count_if(F.col("label") == "critical").cast("long").alias("critical_members"),
            F.min("seq").alias("first_seq"),
        )
        .filter(F.col("critical_members") > 0)
        .withColumn("correlation_score", correlation_score_of(F.col("cluster_size")))
        .select("cluster_key", "cluster_size", "correlation_score", "critical_members", "first_seq")
    )


def novelty_spikes(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("novelty_z").isNotNull()).select(
        "seq", "template_id", "frequency", F.col("novelty_z").alias("z"), "novelty_score"
    )


def cluster_storms(keyed: DataFrame, min_size: int = CEILING_SIZE) -> DataFrame:
    """Correlation clusters with at least `min_size` members: by default the
    clusters whose score has reached its ceiling, i.e. one host repeating one
    type and action at least 7 times inside one bucket.

    `keyed` has seq, host, event_type, event_action, bucket and cluster_key
    (`cluster_keys`). A cluster is one (host, type, action, bucket); grouping
    by those columns next to the key keeps every aggregation buffer
    fixed-width, so the plan is a hash aggregation with map-side partial
    counts (a storm is reduced in every map task before the shuffle) and no
    sort of the input.
    """
    sizes = keyed.groupBy("cluster_key", "host", "event_type", "event_action", "bucket").agg(
        F.count("*").cast("long").alias("cluster_size"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return sizes.filter(F.col("cluster_size") >= min_size).select(
        "cluster_key",
        "host",
        "event_type",
        "event_action",
        "bucket",
        "cluster_size",
        correlation_score_of(F.col("cluster_size")).alias("correlation_score"),
        "first_seq",
        "last_seq",
    )


def host_case_variants(events: DataFrame) -> DataFrame:
    """Hosts reported under several spellings that differ only in letter case
    or surrounding spaces: one row per spelling, with its row count, its
    first seq and how many spellings share its lower-cased, trimmed name.

    Clusters and per-host reports key on the host text as sent, so each
    spelling is a separate device there. Rows are first counted per spelling
    (map-side partial aggregation), so the window runs over distinct host
    names only, never over events.
    """
    per_spelling = events.groupBy("host").agg(
        F.count("*").cast("long").alias("event_count"), F.min("seq").alias("first_seq")
    )
    keyed = per_spelling.filter(F.col("host").isNotNull()).withColumn("host_key", F.lower(F.trim(F.col("host"))))
    spellings = F.count("*").over(Window.partitionBy("host_key")).cast("long")
    return (
        keyed.withColumn("spellings", spellings)
        .filter(F.col("spellings") > 1)
        .select("host_key", "host", "spellings", "event_count", "first_seq")
    )


def rule_candidates(scored: DataFrame) -> DataFrame:
    """Message shapes whose type score is only guessed, most frequent first.

    A shape is a service's masked message. Counts are aggregated per spelling
    of a host first, so no task holds all hosts of a frequent shape.
    """
    guessed = keep_where(scored, F.col("event_type_tier").isin("pattern", "keyword", "fallback"))
    shape = ["service", F.col("message").alias("shape"), "event_type_tier", "event_type_score"]
    per_host = guessed.groupBy(*shape, F.lower("host").alias("host")).agg(F.count("*").alias("n"), F.min("seq").alias("first"))
    shapes = per_host.groupBy("service", "shape", "event_type_tier", "event_type_score").agg(
        F.sum("n").alias("event_count"), F.count("host").alias("host_count"), F.min("first").alias("example_seq")
    )
    return rank_records(shapes, None, "event_count", "example_seq").select(
        "rank", "service", "shape", "event_type_tier", "event_type_score", "event_count", "host_count", "example_seq"
    )


def port_outages(events: DataFrame) -> DataFrame:
    """Times a port was down, from interface down and up lines (typed events with raw_line).

    Only changes count: a down line after an up line or none starts an outage,
    and the next up line ends it. Retransmitted lines count once.
    """
    port = F.regexp_extract("message", r"\b([0-9]+/[0-9]+/[0-9]+)\b", 1)
    moves = events.where(F.col("event_action").isin("PORT_DOWN", "PORT_UP") & F.col("event_epoch").isNotNull() & (port != ""))
    moves = moves.select("raw_line", F.lower("host").alias("host"), port.alias("port"), (F.col("event_action") == "PORT_DOWN").alias("down"), "event_epoch", "seq")
    once = moves.groupBy("raw_line", "host", "port", "down", "event_epoch").agg(F.min("seq").alias("seq"))
    line = Window.partitionBy("host", "port").orderBy("event_epoch", "seq")
    changes = once.withColumn("before", F.lag("down", 1, False).over(line)).where(F.col("down") != F.col("before"))
    ends = changes.select("*", F.lead("seq").over(line).alias("up_seq"), F.lead("event_epoch").over(line).alias("up_epoch"))
    return ends.where("down").select(
        "host", "port", F.col("seq").alias("down_seq"), F.col("event_epoch").alias("down_epoch"), "up_seq", "up_epoch",
        (F.col("up_epoch") - F.col("event_epoch")).alias("seconds"),
    )


__all__ = [
    "rule_misses",
    "rule_candidates",
    "port_outages",
    "template_counts",
    "gap_report",
    "gap_alerts",
    "label_distribution",
    "label_distribution_by_host",
    "template_label_counts",
    "noise_suppression_ratio",
    "scoring_summary",
    "critical_clusters",
    "novelty_spikes",
    "cluster_storms",
    "host_case_variants",
]
