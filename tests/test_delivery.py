"""Delivery and data-quality audits against a brute-force pass over the stored lines."""

import calendar

import duckdb
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from netsift.operators import delivery, reports
from netsift.operators.correlate import cluster_keys
from netsift.plans.pipeline import typed_events


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request):
    path = f"{data_dir(request.param)}/syslog_lines.parquet"
    rows = duckdb.sql(f"select line_id, value, received_at from '{path}'").fetchall()
    return data_dir(request.param), rows


def test_late_lines_read_each_header_once(spark):
    """A filter would run the header's pattern again for every part of the time that it compares."""
    lines = spark.range(5).select(
        F.col("id").alias("seq"), F.lit("2024-01-01").cast("timestamp_ntz").alias("received_at"),
        F.concat(F.lit("<13>Jan 01 00:00:0"), "id", F.lit(" sw-1 PORT: made up for the test")).alias("value"),
    )
    typed = typed_events(lines, keep=("received_at",))
    plan = delivery.late_lines(typed)._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" in plan
    assert not [step for step in plan.splitlines() if "Filter" in step and "regexp_replace" in step]


def test_host_case_variants_small(spark):
    # Made-up host names: three spellings of one switch, one lone router, a null host.
    events = spark.createDataFrame(
        [(1, "sw-01"), (2, "SW-01"), (3, "sw-01"), (4, " Sw-01 "), (5, "rtr-9"), (6, None), (7, "rtr-9")],
        "seq long, host string",
    )
    got = sorted(tuple(r) for r in reports.host_case_variants(events).collect())
    assert got == [("sw-01", " Sw-01 ", 3, 1, 4), ("sw-01", "SW-01", 3, 1, 2), ("sw-01", "sw-01", 3, 2, 1)]


def test_cluster_storms_small(spark):
    # Made-up events: 7 rows of one host, type and action in one 30 s bucket, 6 in the next.
    rows = [(i, "fw-1", "LINK", "DOWN", 60 + i) for i in range(7)] + [(10 + i, "fw-1", "LINK", "DOWN", 90 + i) for i in range(6)]
    keyed = cluster_keys(
        spark.createDataFrame(rows, "seq long, host string, event_type string, event_action string, event_epoch long"), 30
    )
    got = [tuple(r) for r in reports.cluster_storms(keyed).collect()]
    assert got == [("fw-1|LINK|DOWN|60", "fw-1", "LINK", "DOWN", 60, 7, 3.0, 0, 6)]
