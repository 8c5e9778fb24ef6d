"""End-to-end scoring plans.

`score_events` is one lazy chain of DataFrame transformations from typed
events to scored rows. Stateless steps (masking, lookups, weights) are
projections inside whole-stage code generation; the order-sensitive steps
(frequency, novelty, correlation) are chunked windows, each one shuffle of
the event rows plus small summary tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.config import DEFAULT_CONFIG, TriageConfig
from netsift.functions.text import mask_message
from netsift.functions.time import epoch_seconds, parse_header_time
from netsift.operators.anomaly import anomaly_proximity
from netsift.operators.correlate import cluster_keys, correlate
from netsift.operators.frequency import burst_frequency
from netsift.operators.lookup import with_scores
from netsift.operators.ordinal import chunked_positions
from netsift.operators.novelty import history_stats, novelty_of, spike_z, with_history
from netsift.operators.parse import classify, parse_syslog, template_id_of
from netsift.operators.score import with_event_weight, with_importance

SCORED_COLUMNS = (
    "seq",
    "timestamp",
    "log_level",
    "host",
    "service",
    "event_type",
    "event_action",
    "message",
    "template_id",
    "severity_score",
    "event_type_score",
    "event_type_confidence",
    "event_type_tier",
    "anomaly_score",
    "frequency",
    "novelty_score",
    "event_weight",
    "correlation_id",
    "correlation_score",
    "importance_score",
    "label",
)


def typed_events(lines: DataFrame, cfg: TriageConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed lines with template id, event time and epoch."""
    parsed = parse_syslog(lines, keep, cfg.class_rules)
    ts = parse_header_time(F.col("timestamp"), cfg.year)
    return (
        parsed.withColumn("template_id", template_id_of(F.col("service"), F.col("event_action")))
        .withColumn("event_time", ts)
        .withColumn("event_epoch", epoch_seconds(F.col("event_time")))
    )


def score_events(
    events: DataFrame,
    cfg: TriageConfig = DEFAULT_CONFIG,
    anomalies: DataFrame | None = None,
    running_correlation: bool = False,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Score typed events.

    `events` needs seq, timestamp, log_level, host, service, event_type,
    event_action, message (raw), template_id and event_epoch. The result
    keeps those (message replaced by its masked form) and adds every feature
    and score, plus cluster_key, member, near_count and novelty_z for the
    reports built on top.

    Every per-row rule (masking, the type-score cascade, the anomaly band
    join, cluster keys) runs first as one narrow pass. The order-sensitive
    features then work on slim rows of keys and times, without the message,
    and meet the wide rows once, on seq. `stage`, when given, materialises
    each step that more than one later step reads, so none runs twice.
    """
    stage = stage or (lambda df, name: df)
    e = events.withColumn("message", mask_message(F.col("message")))
    e = with_scores(e, masked_col="message", score_rules=cfg.score_rules)
    e = anomaly_proximity(e, anomalies, cfg.anomaly_delta_seconds)
    e = cluster_keys(e, cfg.correlation_window_seconds)
    e = with_event_weight(e, cfg)
    e = stage(e.drop("raw_line", "event_time"), "enriched")
    unusual = with_novelty(e, cfg, stage).drop("template_id")
    clusters = correlate(e.select("seq", "cluster_key"), cfg.chunk_rows, running=running_correlation).drop("cluster_key")
    return with_importance(e.join(unusual, "seq").join(clusters, "seq"), cfg)


def with_novelty(events: DataFrame, cfg: TriageConfig, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """seq, template_id, frequency, novelty_score and novelty_z of typed events."""
    slim = events.select("seq", "template_id", "event_type", "event_action", "event_epoch")
    counted = burst_frequency(slim, cfg.frequency_window_seconds, cfg.chunk_rows, stage=stage)
    h = with_history(stage(counted.drop("event_epoch"), "frequency"), cfg.history_window, cfg.chunk_rows)
    stats = (*history_stats(), F.col("frequency"))
    return h.select("seq", "template_id", "frequency", novelty_of(*stats).alias("novelty_score"), spike_z(*stats).alias("novelty_z"))


def in_time_order(events: DataFrame, cfg: TriageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed events of several files with `seq` renumbered as one log.

    An event's place is the latest header time so far in its file, then the
    file, then the line. So files that cover the same hours interleave, while
    each file's own lines keep their order, late ones included. Events before
    a file's first valid time come first. The caller should materialise the
    result once.
    """
    latest = chunked_positions(events, ["source_file"], cfg.chunk_rows, running_max="event_epoch")
    ordered = latest.orderBy(F.col("_runmax").asc_nulls_first(), "source_file", "line_no").drop("_runmax", "_pos", "_chunk")
    return ordered.withColumn("seq", F.monotonically_increasing_id())


def score_logs(
    lines: DataFrame,
    cfg: TriageConfig = DEFAULT_CONFIG,
    anomalies: DataFrame | None = None,
) -> DataFrame:
    """Raw lines (seq, value) to the full scored table (see `score_events`)."""
    return score_events(typed_events(lines, cfg), cfg, anomalies)


def collector_events(raw: DataFrame, cfg: TriageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Structured-collector rows as typed events, re-classified by the same rules.

    Arrival order is received_at then event_id; identical copies get
    consecutive sequence numbers. `seq` is a unique ordered long derived from
    a range-partitioned sort; the caller should materialise the result once
    (it is consumed by several windows).
    """
    order = [F.col("received_at").asc(), F.col("event_id").asc()]
    return typed_collector_events(raw.orderBy(*order).withColumn("seq", F.monotonically_increasing_id()), cfg)


def typed_collector_events(sequenced: DataFrame, cfg: TriageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed events of collector rows that already have `seq`."""
    message = F.coalesce(F.col("message"), F.lit(""))
    cls = classify(F.col("service"), message, cfg.class_rules)
    ts = parse_header_time(F.col("timestamp"), cfg.year)
    return sequenced.select(
        "seq",
        "event_id",
        "received_at",
        F.coalesce(F.col("timestamp"), F.lit("")).alias("timestamp"),
        F.coalesce(F.col("log_level"), F.lit("")).alias("log_level"),
        "host",
        "service",
        cls["event_type"].alias("event_type"),
        cls["event_action"].alias("event_action"),
        message.alias("message"),
        template_id_of(F.col("service"), cls["event_action"]).alias("template_id"),
        ts.alias("event_time"),
        epoch_seconds(ts).alias("event_epoch"),
    )
