"""Event weight, importance, labels, label filters and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.config import TriageConfig
from netsift.functions.numeric import round4
from netsift.operators.ordinal import chunked_positions
from netsift.rules import ACTIONABLE_LABELS
from netsift.session import join_small


def event_weight_of(severity: Column, type_score: Column, anomaly: Column, cfg: TriageConfig) -> Column:
    """r4(w1*severity + w2*type score + w3*anomaly); raises on a zero severity or
    type score, or an anomaly score other than 0 or 1."""
    w = F.lit(cfg.w1) * severity + F.lit(cfg.w2) * type_score + F.lit(cfg.w3) * anomaly
    bad_scores = (severity == 0) | (type_score == 0)
    bad_anomaly = ~anomaly.isin(0.0, 1.0)
    return (
        F.when(bad_scores, F.raise_error(F.lit("event_weight: severity_score and event_type_score must be non-zero")))
        .when(bad_anomaly, F.raise_error(F.lit("event_weight: anomaly_score must be 0 or 1")))
        .otherwise(round4(w))
    )


def importance_raw_of(weight: Column, confidence: Column, novelty: Column, correlation: Column, cfg: TriageConfig) -> Column:
    return (
        F.lit(cfg.alpha) * weight * confidence
        + F.lit(cfg.beta) * novelty
        + F.lit(cfg.gamma) * correlation
    )


def label_of(raw: Column, cfg: TriageConfig) -> Column:
    """Label from the unrounded importance."""
    return (
        F.when(raw >= F.lit(cfg.threshold_critical), F.lit("critical"))
        .when(raw >= F.lit(cfg.threshold_high), F.lit("high"))
        .when(raw >= F.lit(cfg.threshold_medium), F.lit("medium"))
        .when(raw >= F.lit(cfg.threshold_low), F.lit("low"))
        .otherwise(F.lit("ignore"))
    )


def with_event_weight(df: DataFrame, cfg: TriageConfig) -> DataFrame:
    return df.withColumn(
        "event_weight",
        event_weight_of(F.col("severity_score"), F.col("event_type_score"), F.col("anomaly_score"), cfg),
    )


def with_importance(df: DataFrame, cfg: TriageConfig) -> DataFrame:
    """Adds importance_score (rounded) and label (from the unrounded score)."""
    raw = importance_raw_of(
        F.col("event_weight"), F.col("event_type_confidence"), F.col("novelty_score"), F.col("correlation_score"), cfg
    )
    return (
        df.withColumn("_raw", raw)
        .withColumn("importance_score", round4(F.col("_raw")))
        .withColumn("label", label_of(F.col("_raw"), cfg))
        .drop("_raw")
    )


def actionable_records(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("label").isin(*ACTIONABLE_LABELS))


def critical_records(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("label") == "critical")


def rank_records(
    scored: DataFrame,
    k: int | None = 10,
    score_col: str = "importance_score",
    seq: str = "seq",
    chunk_rows: int = 1 << 22,
    max_broadcast_scores: int = 1_000_000,
) -> DataFrame:
    """Rows ordered by score descending then seq ascending, numbered `rank` from 1.

    With `k`, the top k are taken with a per-partition top-k and a merge
    (TakeOrderedAndProject). Without it every row gets its rank without a
    global single-task window: rank = rows with a higher score + position
    among rows with the same score. The score histogram has one row per
    distinct rounded score, so it is small; positions within one score use
    chunked windows.
    """
    order = [F.col(score_col).desc(), F.col(seq).asc()]
    if k is not None:
        top = scored.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    hist = scored.groupBy(score_col).agg(F.count("*").alias("_n"))
    higher = Window.orderBy(F.col(score_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(score_col, F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"))
    pos = chunked_positions(scored, [score_col], chunk_rows, seq=seq).drop("_chunk")
    ranked = join_small(pos, hist, [score_col], "inner", max_broadcast_scores)
    return ranked.withColumn("rank", (F.col("_higher") + F.col("_pos")).cast("long")).drop("_higher", "_pos")
