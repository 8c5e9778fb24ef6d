"""Plan shape and invariances of the scoring plan."""

import re

import pytest
from conftest import data_dir
from pyspark.errors import AnalysisException

from netsift.config import DEFAULT_CONFIG
from netsift.plans import jobs
from netsift.plans.pipeline import score_events, typed_events
from netsift.sources.tables import read_stored_lines


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scored(spark, scale, cfg=DEFAULT_CONFIG):
    lines = read_stored_lines(spark, f"{data_dir(scale)}/syslog_lines.parquet")
    return score_events(typed_events(lines, cfg), cfg)


def test_scoring_plan_stays_on_the_jvm(spark):
    plan = physical(scored(spark, "sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_row_level_windows_are_partitioned(spark):
    """Every window over event rows is partitioned by a key and a line-number
    chunk (or a block), never by nothing."""
    plan = physical(scored(spark, "sf0.001"))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(w.strip() for w in windows)


def test_scan_reads_only_needed_columns(spark):
    plan = physical(jobs.parse_syslog(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("received_at" not in s and "line_no" not in s for s in schemas)


@pytest.mark.parametrize(
    "job", [jobs.read_syslog, jobs.parse_syslog, jobs.read_counter_anomalies, jobs.ingest_syslog, jobs.classify_events]
)
def test_missing_source_fails(spark, tmp_path, job):
    with pytest.raises(AnalysisException):
        job(spark, str(tmp_path / "absent")).collect()


def test_independent_of_partitioning_and_zone(spark):
    def rows(df):
        return sorted(tuple(r) for r in df.drop("novelty_z").collect())

    base = rows(scored(spark, "odd"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = rows(scored(spark, "odd", DEFAULT_CONFIG.with_(chunk_rows=1000)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base


def test_keep_where_does_not_copy_the_masking(spark):
    """Dropping rows on the rule tier keeps the six mask replacements once;
    a plain filter would be pushed below the masking and repeat them."""
    from pyspark.sql import functions as F

    from netsift.functions.text import mask_message
    from netsift.operators.lookup import with_scores
    from netsift.session import keep_where

    lines = read_stored_lines(spark, f"{data_dir('sf0.001')}/syslog_lines.parquet")
    masked = typed_events(lines).withColumn("message", mask_message(F.col("message")))
    scored = with_scores(masked, masked_col="message")
    miss = F.col("event_type_tier") == "fallback"

    def replacements(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(")

    assert replacements(keep_where(scored, miss)) == replacements(scored)
    assert replacements(scored.filter(miss)) > replacements(scored)
