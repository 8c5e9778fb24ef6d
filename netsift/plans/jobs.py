"""Batch jobs over a folder of tables.

Every job takes a SparkSession and the folder that holds the tables
(`syslog_lines.parquet`, `counter_samples.parquet`, `collector_events.parquet`,
`template_notes.parquet`) and returns a DataFrame. Jobs that deliver files
write them under a fresh folder of the session's shared work area
(`spark.checkpoint.dir`) and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.config import DEFAULT_CONFIG, SLOW_FAULTS_CONFIG, TriageConfig
from netsift.operators.anomaly import anomaly_context as events_near_anomalies
from netsift.operators.anomaly import anomaly_proximity as add_anomaly_proximity
from netsift.operators.anomaly import counter_anomalies
from netsift.operators.correlate import cluster_keys as add_cluster_keys
from netsift.operators.correlate import cluster_summary as summarise_clusters
from netsift.operators.correlate import correlate as add_correlation
from netsift.operators.frequency import burst_frequency as add_frequency
from netsift.operators.frequency import window_occupancy as occupancy_of
from netsift.operators.lookup import describe_templates as add_descriptions
from netsift.operators.lookup import severity_score_of, with_scores
from netsift.operators.novelty import novelty as add_novelty
from netsift.operators.parse import classify, parse_fields, parse_rejects as rejected_lines, parse_syslog as parse_lines
from netsift.operators import delivery, reports
from netsift.operators.score import (
    actionable_records as keep_actionable,
    critical_records as keep_critical,
    rank_records as rank,
    with_event_weight,
)
from netsift.functions.text import mask_message
from netsift.plans.pipeline import SCORED_COLUMNS, collector_events, in_time_order, score_events, typed_collector_events, typed_events, with_novelty
from netsift.rules import SITE_CLASS_RULES, SITE_SCORE_RULES
from netsift.session import Stager, by_seq, materialized, work_dir, write_table
from netsift.sinks.text_reports import cluster_report_lines, explain_blocks, explain_rows, ranked_lines, write_blocks, write_lines
from netsift.sources.files import read_log_files
from netsift.sources.settings import read_settings
from netsift.sources.tables import (
    read_collector_events,
    read_counter_csv,
    read_counter_samples,
    read_stored_lines,
    read_syslog as read_lines,
    read_template_notes,
)

CFG: TriageConfig = DEFAULT_CONFIG
SQL_DIR = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """Text of a reference SQL statement kept beside the jobs (`<name>.sql`),
    written for DuckDB over the tables registered as views under their names."""
    with open(os.path.join(SQL_DIR, name + ".sql"), encoding="utf-8") as f:
        return f.read()


RANK_COLUMNS = ("rank", "seq", "importance_score", "label", "host", "template_id")
RECORD_COLUMNS = ("seq", "host", "template_id", "importance_score", "label", "correlation_id")


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stored_lines(spark, _path(tables_dir, "syslog_lines"))


def _typed(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return typed_events(_lines(spark, tables_dir), cfg)


def _anomalies(spark: SparkSession, tables_dir: str, year: int = CFG.year, keep: tuple[str, ...] = ()) -> DataFrame:
    return counter_anomalies(read_counter_samples(spark, _path(tables_dir, "counter_samples")), year, keep)


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_template_notes(spark, _path(tables_dir, "template_notes"))


def scored_table(
    spark: SparkSession, tables_dir: str, with_counters: bool = False, name: str = "scored", columns: tuple[str, ...] = (), cfg: TriageConfig = CFG
) -> DataFrame:
    """Score the log lines once and write the scored table, or only its
    `columns`, to a fresh folder of the work area. The folder is the caller's
    to remove once nothing reads the table any more."""
    anomalies = _anomalies(spark, tables_dir, cfg.year) if with_counters else None

    def build(stage: Stager) -> DataFrame:
        scored = score_events(typed_events(by_seq(_lines(spark, tables_dir)), cfg), cfg, anomalies, stage=stage.cached)
        return scored.select(*columns) if columns else scored

    return materialized(spark, name, build)


# --- sources and parsing -------------------------------------------------------------


def read_syslog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, _path(tables_dir, "syslog_lines")).select("seq", "source_file", "value")


def parse_syslog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(_lines(spark, tables_dir))


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(_lines(spark, tables_dir))


def log_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_fields(_lines(spark, tables_dir)).select("seq", "priority", "log_level")


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir).select("seq", "timestamp", "event_time", "event_epoch")


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_collector_events(spark, _path(tables_dir, "collector_events"))
    cls = classify(F.col("service"), F.col("message"))
    return raw.select("event_id", "service", cls["event_type"].alias("event_type"), cls["event_action"].alias("event_action"))


def normalize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(_lines(spark, tables_dir)).select("seq", "message", mask_message(F.col("message")).alias("masked"))


def template_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark, tables_dir).select("seq", "service", "event_action", "template_id")


def describe_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed(spark, tables_dir).select("seq", "template_id")
    return add_descriptions(typed, _notes(spark, tables_dir)).select("seq", "template_id", "description")


def ingest_syslog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, time-stamped event table, written to a fresh folder (re-running replaces it)."""
    typed = typed_events(_lines(spark, tables_dir), CFG, keep=("source_file", "line_no"))
    out = typed.select(
        "seq", "source_file", "line_no", "timestamp", "event_time", "event_epoch", "log_level", "host",
        "service", "event_type", "event_action", "template_id", "message", "raw_line",
    )
    return write_table(out, work_dir(spark, "ingest_syslog"))


def late_lines(spark: SparkSession, tables_dir: str, min_delay_seconds: int = 60) -> DataFrame:
    """Kept lines that arrived more than `min_delay_seconds` after their header
    time, or whose header runs that far ahead of arrival."""
    typed = typed_events(_lines(spark, tables_dir), CFG, keep=("received_at",))
    return delivery.late_lines(typed, min_delay_seconds)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept line texts received more than once (retransmissions, several collectors)."""
    return delivery.repeated_lines(parse_lines(_lines(spark, tables_dir), keep=("value",)).select("seq", "value"))


def host_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host names that reach the logs under several spellings (case, spaces),
    one row per spelling with its row count."""
    return reports.host_case_variants(parse_lines(_lines(spark, tables_dir)).select("seq", "host"))


# --- features ---------------------------------------------------------------------------


def severity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_collector_events(spark, _path(tables_dir, "collector_events"))
    return raw.select("event_id", "log_level", severity_score_of(F.col("log_level")).alias("severity_score"))


def event_type_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed(spark, tables_dir).withColumn("masked", mask_message(F.col("message")))
    return with_scores(typed, masked_col="masked").select(
        "seq", "event_type_score", "event_type_confidence", "event_type_tier"
    )


def read_counter_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _anomalies(spark, tables_dir)


def anomaly_proximity(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    typed = _typed(spark, tables_dir, cfg).select("seq", "event_epoch")
    out = add_anomaly_proximity(typed, _anomalies(spark, tables_dir, cfg.year), cfg.anomaly_delta_seconds)
    return out.select("seq", "event_epoch", "anomaly_score", "near_count")


def _frequencies(spark: SparkSession, tables_dir: str, stage: Stager, cfg: TriageConfig, *extra: str) -> DataFrame:
    typed = stage.cached(_typed(spark, tables_dir, cfg).select("seq", "template_id", "event_epoch", *extra))
    return add_frequency(typed, cfg.frequency_window_seconds, cfg.chunk_rows, stage=stage.cached)


def burst_frequency(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return materialized(
        spark,
        "burst_frequency",
        lambda stage: _frequencies(spark, tables_dir, stage, cfg).select("seq", "template_id", "event_epoch", "frequency"),
    )


def window_occupancy(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return materialized(spark, "window_occupancy", lambda stage: occupancy_of(_frequencies(spark, tables_dir, stage, cfg)))


def novelty(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    def build(stage: Stager) -> DataFrame:
        freq = stage.cached(_frequencies(spark, tables_dir, stage, cfg, "event_type", "event_action"))
        return add_novelty(freq, cfg.history_window, cfg.chunk_rows).select("seq", "frequency", "novelty_score")

    return materialized(spark, "novelty", build)


def event_weight(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    typed = _typed(spark, tables_dir, cfg)
    e = with_scores(typed.withColumn("masked", mask_message(F.col("message"))), masked_col="masked")
    e = add_anomaly_proximity(e, _anomalies(spark, tables_dir, cfg.year), cfg.anomaly_delta_seconds)
    return with_event_weight(e, cfg).select("seq", "severity_score", "event_type_score", "anomaly_score", "event_weight")


# --- correlation ------------------------------------------------------------------------


def _correlated(spark: SparkSession, tables_dir: str, running: bool, stage: Stager, cfg: TriageConfig) -> DataFrame:
    typed = _typed(spark, tables_dir, cfg).select(
        "seq", "timestamp", "host", "service", "event_type", "event_action", "event_epoch"
    )
    keyed = add_cluster_keys(typed, cfg.correlation_window_seconds)
    return add_correlation(stage.cached(keyed), cfg.chunk_rows, running=running)


def cluster_keys(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    typed = _typed(spark, tables_dir, cfg).select("seq", "host", "event_type", "event_action", "event_epoch")
    return add_cluster_keys(typed, cfg.correlation_window_seconds).select("seq", "bucket", "cluster_key")


def correlate(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return materialized(
        spark,
        "correlate",
        lambda stage: _correlated(spark, tables_dir, False, stage, cfg).select(
            "seq", "cluster_key", "cluster_size", "correlation_score", "correlation_id"
        ),
    )


def correlate_running(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return materialized(
        spark,
        "correlate_running",
        lambda stage: _correlated(spark, tables_dir, True, stage, cfg).select(
            "seq", "cluster_key", F.col("cluster_size").alias("size"), "correlation_score", "correlation_id"
        ),
    )


def cluster_summary(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return materialized(
        spark, "cluster_summary", lambda stage: summarise_clusters(_correlated(spark, tables_dir, False, stage, cfg))
    )


def cluster_storms(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    """Correlation clusters whose score has reached its ceiling (7 or more
    members in one bucket), largest first: the storms to triage first.

    Only cluster keys are needed, so this is one aggregation over the parsed
    lines, without the order-sensitive windows of the scoring plan."""
    typed = _typed(spark, tables_dir, cfg).select("seq", "host", "event_type", "event_action", "event_epoch")
    keyed = add_cluster_keys(typed, cfg.correlation_window_seconds)
    return reports.cluster_storms(keyed).orderBy(F.col("cluster_size").desc(), F.col("first_seq"))


# --- scoring ----------------------------------------------------------------------------


def _scored(spark: SparkSession, tables_dir: str, scored: DataFrame | None, *columns: str, with_counters: bool = False) -> DataFrame:
    """The columns a report needs: from the `scored` table it was given, or else
    from lines scored for it, of which only these columns are written."""
    if scored is not None:
        return scored.select(*columns)
    return scored_table(spark, tables_dir, with_counters, "scored-columns", columns)


def score_logs(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return scored_table(spark, tables_dir, False, "score_logs", SCORED_COLUMNS, cfg)


def score_logs_with_counters(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    return scored_table(spark, tables_dir, True, "score_logs_with_counters", SCORED_COLUMNS, cfg)


def score_with_site_rules(
    spark: SparkSession,
    tables_dir: str,
    class_rules: tuple[tuple[str, str, str], ...] = SITE_CLASS_RULES,
    score_rules: tuple[tuple[str, str, float], ...] = SITE_SCORE_RULES,
) -> DataFrame:
    """Score the log lines with rules that a site adds for its own messages.
    Everything that depends on an event's action or type score follows them.
    Without rules the scores are those of `score_logs`."""
    columns = (
        "seq", "host", "event_type", "event_action", "template_id", "event_type_score", "event_type_confidence", "event_type_tier",
        "frequency", "novelty_score", "event_weight", "correlation_id", "correlation_score", "importance_score", "label",
    )
    cfg = CFG.with_(class_rules=class_rules, score_rules=score_rules)
    return scored_table(spark, tables_dir, False, "score_with_site_rules", columns, cfg)


def compare_configs(
    spark: SparkSession, tables_dir: str, proposed: TriageConfig = SLOW_FAULTS_CONFIG, current: TriageConfig = CFG
) -> DataFrame:
    """Events whose label would change if `proposed` replaced `current`, with both
    scores and labels, to review settings before they go live. Counters are on."""

    def build(stage: Stager) -> DataFrame:
        def scores(cfg: TriageConfig, name: str) -> DataFrame:
            events = score_events(typed_events(by_seq(_lines(spark, tables_dir)), cfg), cfg, _anomalies(spark, tables_dir, cfg.year), stage=stage.cached)
            return events.select("seq", "host", "template_id", F.col("importance_score").alias(f"{name}_importance"), F.col("label").alias(f"{name}_label"))

        both = scores(current, "old").join(scores(proposed, "new").drop("host", "template_id"), "seq")
        return both.where("old_label != new_label").select(
            "seq", "host", "template_id", "old_importance", "new_importance", "old_label", "new_label"
        )

    return materialized(spark, "compare_configs", build)


def _scored_files(spark: SparkSession, logs_path: str, counters_csv: str | None, cfg: TriageConfig, columns: tuple[str, ...]) -> DataFrame:
    def build(stage: Stager) -> DataFrame:
        anomalies = counter_anomalies(read_counter_csv(spark, counters_csv), cfg.year) if counters_csv else None
        typed = stage(typed_events(read_log_files(spark, logs_path), cfg, keep=("source_file", "line_no")), "lines")
        ordered = stage(in_time_order(typed, cfg), "ordered")
        return score_events(ordered, cfg, anomalies, stage=stage.cached).select("source_file", "line_no", *columns)

    return materialized(spark, "score_log_files", build)


def score_log_files(spark: SparkSession, logs_path: str, counters_csv: str | None = None, cfg: TriageConfig = CFG) -> DataFrame:
    """Score raw log files: every text file under `logs_path`, read as one log in
    time order (see `in_time_order`), with the counter-anomaly feature on when
    `counters_csv` names a CSV export of counter samples. A missing folder or
    export is an error. Returns the scored columns with each line's source
    file and line number."""
    return _scored_files(spark, logs_path, counters_csv, cfg, SCORED_COLUMNS)


def importance_score(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return _scored(spark, tables_dir, scored, "seq", "event_weight", "event_type_confidence", "novelty_score", "correlation_score", "importance_score").select(
        "seq", "event_weight", "event_type_confidence", "novelty_score", "correlation_score", "importance_score"
    )


def label_records(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return _scored(spark, tables_dir, scored, "seq", "importance_score", "label").select("seq", "importance_score", "label")


def actionable_records(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return keep_actionable(_scored(spark, tables_dir, scored, *RECORD_COLUMNS)).select(*RECORD_COLUMNS)


def critical_records(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return keep_critical(_scored(spark, tables_dir, scored, *RECORD_COLUMNS)).select(*RECORD_COLUMNS)


def rank_records(spark: SparkSession, tables_dir: str, k: int | None = 10, scored: DataFrame | None = None) -> DataFrame:
    table = _scored(spark, tables_dir, scored, "seq", "importance_score", "label", "host", "template_id")
    return rank(table, k, chunk_rows=CFG.chunk_rows).select(*RANK_COLUMNS)


def top_critical_events(spark: SparkSession, tables_dir: str, k: int = 10, scored: DataFrame | None = None) -> DataFrame:
    return rank(keep_critical(_scored(spark, tables_dir, scored, *RECORD_COLUMNS)), k).select(
        "rank", "seq", "importance_score", "host", "template_id", "correlation_id"
    )


def actionable_ranked(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    table = _scored(spark, tables_dir, scored, "seq", "importance_score", "label", "host", "template_id")
    return rank(keep_actionable(table), None, chunk_rows=CFG.chunk_rows).select(*RANK_COLUMNS)


def describe_ranked(spark: SparkSession, tables_dir: str, k: int = 10, scored: DataFrame | None = None) -> DataFrame:
    top = rank(_scored(spark, tables_dir, scored, "seq", "importance_score", "template_id"), k)
    return add_descriptions(top, _notes(spark, tables_dir)).select(
        "rank", "seq", "importance_score", "template_id", "description"
    )


def anomaly_events(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    scored = _scored(spark, tables_dir, scored, "seq", "host", "template_id", "near_count", "importance_score", "label", "anomaly_score", with_counters=True)
    return scored.filter(F.col("anomaly_score") == 1.0).select(
        "seq", "host", "template_id", "near_count", "importance_score", "label"
    )


# --- reports ----------------------------------------------------------------------------


def anomaly_context(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """For each counter anomaly, how many log events surround it and which of them
    matters most. A `scored` table must come from scoring with counters."""
    columns = ("seq", "host", "template_id", "event_epoch", "importance_score")
    events = _scored(spark, tables_dir, scored, *columns, with_counters=True)
    anomalies = _anomalies(spark, tables_dir, keep=("counter",))
    return materialized(
        spark, "anomaly_context", lambda stage: events_near_anomalies(anomalies, events, CFG.anomaly_delta_seconds, stage)
    )


def template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.template_counts(_typed(spark, tables_dir).select("seq", "template_id"), _notes(spark, tables_dir))


def _type_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _typed(spark, tables_dir).withColumn("masked", mask_message(F.col("message")))
    return with_scores(typed, masked_col="masked").select("seq", "event_type", "event_action", "event_type_tier")


def gap_report(spark: SparkSession, tables_dir: str, n: int | None = 10) -> DataFrame:
    return reports.gap_report(_type_scored(spark, tables_dir), n)


def gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialized(
        spark,
        "gap_alerts",
        lambda stage: reports.gap_alerts(stage(reports.rule_misses(_type_scored(spark, tables_dir)), "misses"), CFG.chunk_rows),
    )


def rule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message shapes that no exact rule covers, most frequent first, to show which rules to write."""

    def build(stage: Stager) -> DataFrame:
        masked = _typed(spark, tables_dir).withColumn("message", mask_message(F.col("message")))
        wanted = with_scores(masked, masked_col="message").select("seq", "host", "service", "message", "event_type_tier", "event_type_score")
        return reports.rule_candidates(stage(wanted, "shapes"))

    return materialized(spark, "rule_candidates", build)


def port_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ports were down, since when and for how long."""
    return reports.port_outages(_typed(spark, tables_dir))


def label_distribution(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return reports.label_distribution(_scored(spark, tables_dir, scored, "label"))


def label_distribution_by_host(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return reports.label_distribution_by_host(_scored(spark, tables_dir, scored, "host", "label"))


def template_label_counts(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return reports.template_label_counts(_scored(spark, tables_dir, scored, "template_id", "label"))


def noise_suppression_ratio(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return reports.noise_suppression_ratio(_scored(spark, tables_dir, scored, "label"))


def scoring_summary(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return reports.scoring_summary(_scored(spark, tables_dir, scored, "label"))


def critical_clusters(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return reports.critical_clusters(_scored(spark, tables_dir, scored, "cluster_key", "label", "seq"))


def novelty_spikes(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    """Needs burst counts and their history only, so nothing else is scored."""

    def build(stage: Stager) -> DataFrame:
        typed = _typed(spark, tables_dir, cfg).select("seq", "template_id", "event_type", "event_action", "event_epoch")
        return reports.novelty_spikes(with_novelty(stage.cached(typed), cfg, stage.cached))

    return materialized(spark, "novelty_spikes", build)


# --- text exports -----------------------------------------------------------------------


def _written_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Materialise (line_number, line), write the text file from it, return the table."""
    table = write_table(lines, folder + "/lines")
    write_lines(table, folder + "/text")
    return table


def write_ranked_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = scored_table(spark, tables_dir, name="ranked")
    ranked = rank(scored, None, chunk_rows=CFG.chunk_rows)
    return _written_lines(ranked_lines(ranked), work_dir(spark, "ranked_report"))


def write_cluster_report(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    correlated = materialized(spark, "correlated", lambda stage: _correlated(spark, tables_dir, False, stage, cfg))
    return _written_lines(cluster_report_lines(correlated, cfg.chunk_rows), work_dir(spark, "cluster_report"))


def explain_scores(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    """Audit rows of every scored event, written as a table, plus the same
    breakdown as a text export (one block per event, in line order)."""
    scored = _scored(spark, tables_dir, scored, *SCORED_COLUMNS)
    root = work_dir(spark, "explain_scores")
    write_blocks(explain_blocks(scored), root + "/text")
    return write_table(explain_rows(scored), root + "/rows")


def explain_critical(spark: SparkSession, tables_dir: str, scored: DataFrame | None = None) -> DataFrame:
    return explain_rows(keep_critical(_scored(spark, tables_dir, scored, *SCORED_COLUMNS)))


# --- collector events -------------------------------------------------------------------


def _collector_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector events sequenced in arrival order, scored and written once."""

    def build(stage: Stager) -> DataFrame:
        raw = read_collector_events(spark, _path(tables_dir, "collector_events"))
        events = stage(collector_events(raw, CFG), "sequenced")
        return score_events(events, CFG, None, stage=stage.cached)

    return materialized(spark, "score_collector_events", build)


def score_collector_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _collector_scored(spark, tables_dir)
    return scored.select(
        "event_id", "host", "event_type", "event_action", "template_id", "severity_score", "event_type_score",
        "event_type_tier", "frequency", "novelty_score", "event_weight", "correlation_id", "correlation_score",
        "importance_score", "label",
    )


def collector_gap_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Pairs that fall through to the fallback tier; ties go to the one that arrived first.
    Arrival time and event number make one decimal, so this is a single hash aggregation."""
    raw = read_collector_events(spark, _path(tables_dir, "collector_events"))
    arrival = F.unix_micros(F.col("received_at").cast("timestamp")).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + F.col("event_id")
    events = typed_collector_events(raw.withColumn("seq", arrival), CFG)
    masked = events.withColumn("masked", mask_message(F.col("message")))
    return reports.gap_report(with_scores(masked, masked_col="masked"), n)


def triage_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines and collector events scored as one log in order of arrival,
    so that bursts and clusters count what both feeds report. Copies of a
    collector event count once."""

    def build(stage: Stager) -> DataFrame:
        lines = typed_events(_lines(spark, tables_dir), CFG, keep=("received_at",)).withColumn("feed", F.lit("syslog")).withColumn("record_id", F.col("seq"))
        raw = read_collector_events(spark, _path(tables_dir, "collector_events")).dropDuplicates(["event_id"]).withColumn("seq", F.col("event_id"))
        collected = typed_collector_events(raw, CFG).withColumn("feed", F.lit("collector")).withColumn("record_id", F.col("event_id"))
        columns = [
            "feed", "record_id", "received_at", "timestamp", "log_level", "host", "service", "event_type", "event_action", "message",
            "template_id", "event_epoch",
        ]
        both = lines.select(*columns).unionByName(collected.select(*columns)).orderBy("received_at", "feed", "record_id")
        one_log = stage(both.withColumn("seq", F.monotonically_increasing_id()), "one-log")
        return score_events(one_log, CFG, _anomalies(spark, tables_dir), stage=stage.cached).select(
            "feed", "record_id", "host", "template_id", "event_type_tier", "anomaly_score", "frequency", "novelty_score", "event_weight",
            "correlation_id", "correlation_score", "importance_score", "label",
        )

    return materialized(spark, "triage_all_feeds", build)


# --- the whole batch run ----------------------------------------------------------------


def _delivered(scored: DataFrame, root: str, cfg: TriageConfig) -> tuple[DataFrame, DataFrame]:
    """Write every side output of a scored table under `root`: ranked report, cluster
    report, top-10 gap report and the summary row. Returns the ranked rows and the summary."""
    ranked = rank(scored, None, chunk_rows=cfg.chunk_rows)
    _written_lines(ranked_lines(ranked), root + "/ranked_report")
    _written_lines(cluster_report_lines(scored, cfg.chunk_rows), root + "/cluster_report")
    write_table(reports.gap_report(scored, 10), root + "/gap_report")
    return ranked, write_table(reports.scoring_summary(scored), root + "/summary")


def triage_run(spark: SparkSession, tables_dir: str, cfg: TriageConfig = CFG) -> DataFrame:
    """Score the stored lines once, deliver all reports and return the summary row."""
    scored = scored_table(spark, tables_dir, name="triage_run-scored", cfg=cfg)
    return _delivered(scored, work_dir(spark, "triage_run"), cfg)[1].select(
        "total", "ignore", "low", "medium", "high", "critical", "noise_ratio", "actionable", "critical_count"
    )


def triage_files(spark: SparkSession, logs_path: str, counters_csv: str | None = None, settings: str | None = None, report_dir: str | None = None) -> DataFrame:
    """The whole triage of raw log files, with the settings file at `settings`.

    Scores the files as `score_log_files` does, writes all reports under
    `report_dir` (a fresh folder of the work area by default) and returns the
    scored rows with their rank. A missing folder, export or settings file is an error.
    """
    cfg = read_settings(spark, settings) if settings else CFG
    scored = _scored_files(spark, logs_path, counters_csv, cfg, (*SCORED_COLUMNS, "cluster_key", "member"))
    ranked = _delivered(scored, report_dir or work_dir(spark, "triage_files"), cfg)[0]
    return ranked.select("rank", "source_file", F.col("line_no").alias("file_line"), *SCORED_COLUMNS)
