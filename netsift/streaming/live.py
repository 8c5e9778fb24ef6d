"""Live scoring over a stream of log lines.

Lines arrive as a streaming DataFrame (`read_syslog_stream`), in line order
across micro-batches. `run_batches` hands each batch to one of the jobs below.
They use the batch operators: what earlier lines contribute is carried over as
a small table whose rows stand for many events, and joins the batch as if those
events had come first. A burst of one template or cluster is dealt over tasks as
in the batch jobs. Late lines are scored like any others and join their old
cluster, and no row is ever revised.

Jobs that need only the line itself return a streaming DataFrame, which
`stream_table` or `run_available` appends to a parquet table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsift.config import DEFAULT_CONFIG, TriageConfig
from netsift.functions.text import mask_message
from netsift.operators.anomaly import anomaly_proximity
from netsift.operators.correlate import cluster_keys, correlate, correlation_score_of
from netsift.operators.delivery import late_lines
from netsift.operators.frequency import burst_frequency
from netsift.operators.lookup import with_scores
from netsift.operators.novelty import history_stats, novelty_of, with_history
from netsift.operators.reports import gap_alerts, rule_misses
from netsift.operators.score import rank_records, with_event_weight, with_importance
from netsift.plans.pipeline import typed_events
from netsift.rules import LABELS
from netsift.session import by_seq
from netsift.streaming.batches import Earlier, Job

Keep = Callable[[DataFrame, str], DataFrame]

#: A micro-batch is small, so bursts are dealt over tasks in parts of so many lines.
CHUNK_ROWS = 1 << 16
#: Clusters of the latest so many seconds are carried from batch to batch; older ones are looked up when a late line needs them.
OPEN_SECONDS = 86_400
#: Carried rows come before all lines.
BEFORE = -(1 << 40)

WINDOWS = "template_id string, event_epoch long, events long"
HISTORY = "seq long, event_type string, event_action string, frequency long"
CLUSTERS = "cluster_key string, bucket long, events long, first_seq long"
MISSES = "event_type string, event_action string, events long"
LABEL_COUNTS = "position int, label string, event_count long"
TOP = "seq long, importance_score double, label string, host string, template_id string"
SCORED_SCHEMA = (
    "seq long, timestamp string, host string, template_id string, severity_score double, event_type_score double, "
    "event_type_confidence double, frequency long, novelty_score double, event_weight double, correlation_id string, "
    "correlation_score double, importance_score double, label string"
)
SCORED = tuple(column.split()[0] for column in SCORED_SCHEMA.split(", "))


def live_typed(lines: DataFrame, cfg: TriageConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed events of lines, as the batch parser gives them."""
    return typed_events(lines, cfg, keep=("source_file", "line_no"))


# --- features with carried tables -----------------------------------------------------


def _frequencies(events: DataFrame, earlier: Earlier, keep: Keep, cfg: TriageConfig) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The events with `frequency`. Carried: how many events each template has at each time of its open window."""
    slim = events.select("seq", "template_id", "event_type", "event_action", "event_epoch", F.lit(1).cast("long").alias("events"))
    windows = earlier.last("windows", WINDOWS).withColumn("seq", F.col("event_epoch") + F.lit(BEFORE))
    both = slim.unionByName(windows, allowMissingColumns=True)
    counted = burst_frequency(both, cfg.frequency_window_seconds, CHUNK_ROWS, stage=keep, events="events", latest="latest")
    counted = keep(counted, "frequency")
    per_time = counted.where("latest is not null").groupBy("template_id", F.col("latest").alias("event_epoch")).agg(F.sum("events").alias("events"))
    newest = F.max("event_epoch").over(Window.partitionBy("template_id"))
    still_open = per_time.withColumn("newest", newest).where(F.col("event_epoch") >= F.col("newest") - cfg.frequency_window_seconds).drop("newest")
    return counted.where("seq >= 0").drop("events", "latest"), {"windows": still_open}


def _novelties(counted: DataFrame, earlier: Earlier, cfg: TriageConfig) -> tuple[DataFrame, dict[str, DataFrame]]:
    """seq, frequency and novelty_score. Carried: the last frequencies of each type and action."""
    key = [F.upper(F.coalesce(c, F.lit(""))).alias(c) for c in ("event_type", "event_action")]
    rows = counted.select("seq", *key, "frequency", F.lit(False).alias("carried"))
    both = rows.unionByName(earlier.last("history", HISTORY).withColumn("carried", F.lit(True)))
    scored = with_history(both, cfg.history_window, CHUNK_ROWS).where("not carried").select(
        "seq", "frequency", novelty_of(*history_stats(), F.col("frequency")).alias("novelty_score")
    )
    newest = F.row_number().over(Window.partitionBy("event_type", "event_action").orderBy(F.desc("seq")))
    last = both.drop("carried").withColumn("age", newest).where(F.col("age") <= cfg.history_window).drop("age")
    return scored, {"history": last}


def _known_clusters(keyed: DataFrame, earlier: Earlier) -> DataFrame:
    """Sizes so far of the clusters that are open, and of older ones that `keyed` rows belong to."""
    carried = earlier.last("clusters", CLUSTERS)
    oldest = carried.agg(F.max("bucket") - OPEN_SECONDS).first()[0]
    late = keyed.where((F.col("bucket") > 0) & (F.col("bucket") < F.lit(oldest))).select("cluster_key", "bucket").distinct()
    span = late.agg(F.min("bucket"), F.max("bucket")).first() if oldest else (None, None)
    if span[0] is None:
        return carried
    closed = earlier.every("closed_clusters", CLUSTERS).where(F.col("bucket").between(*span)).join(late, ["cluster_key", "bucket"], "left_semi")
    return carried.unionByName(_largest(closed))


def _largest(clusters: DataFrame) -> DataFrame:
    """One row per cluster. Sizes only grow, so the largest is the newest."""
    return clusters.groupBy("cluster_key", "bucket").agg(F.max("events").alias("events"), F.min("first_seq").alias("first_seq"))


def _clusters(keyed: DataFrame, earlier: Earlier, keep: Keep) -> tuple[DataFrame, dict[str, DataFrame]]:
    """`keyed` (seq, bucket, cluster_key) with every carried cluster as one row. Carried: each cluster's size and first seq."""
    rows = keyed.select("seq", "cluster_key", "bucket", F.lit(1).cast("long").alias("events"), F.col("seq").alias("first_seq"))
    both = keep(rows.unionByName(_known_clusters(keyed, earlier).withColumn("seq", F.lit(BEFORE))), "clusters")
    sizes = both.groupBy("cluster_key", "bucket").agg(F.sum("events").alias("events"), F.min("first_seq").alias("first_seq"))
    sizes = keep(sizes, "sizes")
    newest = sizes.agg(F.max("bucket")).first()[0] or 0
    is_open = (F.col("bucket") == 0) | (F.col("bucket") >= newest - OPEN_SECONDS)
    return both, {"clusters": sizes.where(is_open), "closed_clusters": sizes.where(~is_open)}


def _sized(both: DataFrame) -> DataFrame:
    """seq, cluster_key, size as of arrival, correlation_score and correlation_id of the lines."""
    sized = correlate(both.select("seq", "cluster_key", "events"), CHUNK_ROWS, running=True, events="events")
    return sized.where("seq >= 0").select("seq", "cluster_key", F.col("cluster_size").alias("size"), "correlation_score", "correlation_id")


def _keyed(lines: DataFrame, cfg: TriageConfig) -> DataFrame:
    return cluster_keys(live_typed(lines, cfg), cfg.correlation_window_seconds).select("seq", "bucket", "cluster_key")


# --- jobs for `run_batches` -------------------------------------------------------------


def live_frequency(cfg: TriageConfig = DEFAULT_CONFIG) -> Job:
    """Rows (seq, template_id, event_epoch, frequency), equal to those of the batch job."""

    def job(lines: DataFrame, earlier: Earlier, keep: Keep) -> dict[str, DataFrame]:
        counted, carried = _frequencies(keep(live_typed(lines, cfg).select("seq", "template_id", "event_type", "event_action", "event_epoch"), "typed"), earlier, keep, cfg)
        return {"rows": counted.select("seq", "template_id", "event_epoch", "frequency")} | carried

    return job


def live_novelty(cfg: TriageConfig = DEFAULT_CONFIG) -> Job:
    """Rows (seq, frequency, novelty_score), equal to those of the batch job."""

    def job(lines: DataFrame, earlier: Earlier, keep: Keep) -> dict[str, DataFrame]:
        typed = keep(live_typed(lines, cfg).select("seq", "template_id", "event_type", "event_action", "event_epoch"), "typed")
        counted, windows = _frequencies(typed, earlier, keep, cfg)
        scored, history = _novelties(counted, earlier, cfg)
        return {"rows": scored} | windows | history

    return job


def live_correlation(cfg: TriageConfig = DEFAULT_CONFIG) -> Job:
    """Rows (seq, cluster_key, size, correlation_score, correlation_id) with each cluster's size as of arrival."""

    def job(lines: DataFrame, earlier: Earlier, keep: Keep) -> dict[str, DataFrame]:
        both, carried = _clusters(keep(_keyed(lines, cfg), "keyed"), earlier, keep)
        return {"rows": _sized(both)} | carried

    return job


def live_cluster_sizes(cfg: TriageConfig = DEFAULT_CONFIG) -> Job:
    """Only keeps the size and first seq of every cluster; `cluster_sizes` reads them."""

    def job(lines: DataFrame, earlier: Earlier, keep: Keep) -> dict[str, DataFrame]:
        return _clusters(keep(_keyed(lines, cfg), "keyed"), earlier, keep)[1]

    return job


def live_scores(cfg: TriageConfig = DEFAULT_CONFIG, anomalies: DataFrame | None = None, top: int = 0, labels: bool = False) -> Job:
    """Scored rows: the batch columns, with the cluster score as of arrival.

    With `labels` it also keeps the number of rows per label so far, and with
    `top` that many of the most important rows so far.
    """

    def job(lines: DataFrame, earlier: Earlier, keep: Keep) -> dict[str, DataFrame]:
        e = live_typed(by_seq(lines), cfg).withColumn("message", mask_message(F.col("message")))
        e = anomaly_proximity(with_scores(e, masked_col="message", score_rules=cfg.score_rules), anomalies, cfg.anomaly_delta_seconds)
        e = with_event_weight(cluster_keys(e, cfg.correlation_window_seconds), cfg)
        e = keep(e.drop("message", "raw_line", "event_time", "source_file", "line_no"), "enriched")
        counted, windows = _frequencies(e, earlier, keep, cfg)
        novelties, history = _novelties(counted, earlier, cfg)
        both, clusters = _clusters(e, earlier, keep)
        rows = with_importance(e.join(novelties, "seq").join(_sized(both).drop("cluster_key"), "seq"), cfg).select(*SCORED)
        if top or labels:
            rows = keep(rows, "rows")
        tables = {"rows": rows} | windows | history | clusters
        if labels:
            tables["labels"] = _label_counts(rows, earlier)
        if top:
            best = rows.select("seq", "importance_score", "label", "host", "template_id").unionByName(earlier.last("top", TOP))
            tables["top"] = rank_records(best, top).drop("rank")
        return tables

    return job


def _label_counts(rows: DataFrame, earlier: Earlier) -> DataFrame:
    names = earlier.spark.createDataFrame([(i, label, 0) for i, label in enumerate(LABELS, 1)], LABEL_COUNTS)
    new = rows.groupBy("label").agg(F.count("*").alias("event_count"))
    counts = names.union(earlier.last("labels", LABEL_COUNTS)).drop("position").union(new).groupBy("label").agg(F.sum("event_count").alias("event_count"))
    return names.drop("event_count").join(F.broadcast(counts), "label").select("position", "label", "event_count")


def live_gap_alerts(cfg: TriageConfig = DEFAULT_CONFIG) -> Job:
    """A row when a type and action reaches an alert count of lines that no scoring rule covers."""

    def job(lines: DataFrame, earlier: Earlier, keep: Keep) -> dict[str, DataFrame]:
        e = live_typed(by_seq(lines), cfg).withColumn("message", mask_message(F.col("message")))
        new = rule_misses(with_scores(e, masked_col="message", score_rules=cfg.score_rules)).withColumn("events", F.lit(1).cast("long"))
        both = keep(new.unionByName(earlier.last("misses", MISSES).withColumn("seq", F.lit(BEFORE))), "misses")
        counts = both.groupBy("event_type", "event_action").agg(F.sum("events").alias("events"))
        return {"rows": gap_alerts(both, CHUNK_ROWS, events="events").where("seq >= 0"), "misses": counts}

    return job


# --- results so far ---------------------------------------------------------------------


def cluster_sizes(done: Earlier) -> DataFrame:
    """cluster_key, cluster_size, correlation_score and first_seq of every cluster so far."""
    sizes = _largest(done.last("clusters", CLUSTERS).unionByName(done.every("closed_clusters", CLUSTERS)))
    return sizes.select("cluster_key", F.col("events").alias("cluster_size"), correlation_score_of(F.col("events")).alias("correlation_score"), "first_seq")


def label_distribution(done: Earlier) -> DataFrame:
    """Five rows, one per label in order, zeros included."""
    return done.last("labels", LABEL_COUNTS)


def top_events(done: Earlier) -> DataFrame:
    """The most important rows so far, with their rank."""
    return rank_records(done.last("top", TOP), None).select("rank", "seq", "importance_score", "label", "host", "template_id")


# --- jobs that need only the line itself ------------------------------------------------


def live_late_lines(lines: DataFrame, cfg: TriageConfig = DEFAULT_CONFIG, min_delay_seconds: int = 60) -> DataFrame:
    """Each line whose arrival differs from its header time by more than `min_delay_seconds`."""
    return late_lines(typed_events(lines, cfg, keep=("received_at",)), min_delay_seconds)


def run_available(df: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Append every row available now to the parquet table at `table_path`
    and stop. A later run over the same checkpoint resumes after the last
    complete micro-batch, with no loss and no repeats."""
    query = _appended(df, table_path, checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_table(df: DataFrame, table_path: str, checkpoint_path: str, interval: str = "10 seconds") -> StreamingQuery:
    """Keep appending the stream to the table, one micro-batch per `interval`."""
    return _appended(df, table_path, checkpoint_path).trigger(processingTime=interval).start()


def _appended(df: DataFrame, table_path: str, checkpoint_path: str):
    return df.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint_path).outputMode("append")
