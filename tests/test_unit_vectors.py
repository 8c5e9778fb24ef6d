"""Operator-level vectors over small inputs built here, odd rows included."""

import datetime as dt
import itertools
import pytest
from pyspark.sql import functions as F
from netsift.config import DEFAULT_CONFIG
from netsift.operators.anomaly import anomaly_proximity
from netsift.operators.correlate import cluster_keys, correlate, correlation_id_of, correlation_score_of
from netsift.operators.frequency import burst_frequency, window_occupancy
from netsift.operators.novelty import novelty
from netsift.operators.parse import normalize_messages, parse_rejects, parse_syslog
from netsift.operators.reports import label_distribution, scoring_summary
from netsift.operators.score import event_weight_of, with_importance
from netsift.plans.pipeline import score_events, typed_events


def epoch(text):
    return int(dt.datetime.strptime("2024 " + text, "%Y %b %d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())


def lines_df(spark, values):
    rows = [(i + 1, "f.log", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq bigint, source_file string, line_no bigint, value string")


def test_parse_vectors(spark):
    values = [
        "<190>Mar 12 10:00:00 sw-core-01 SECURITY: possible port scan detected",
        "<185>Mar 12 10:00:03 fw-01 IDM: ACL error - invalid VLAN 10 client AA:BB:CC",
        "<189>Mar  2 01:02:03 h1 NTP:synced",
        "<187>Feb 30 10:00:00 h1 SNMP: x",
        "<190>Mar 12 10:00:00 h1 Manager: configuration saved",
        "<190>Mar 12 10:00:00 h1 IPV6: x",
        "<190>Mar 12 10:00:00 h1 SNMP:",
        "",
        "   \t ",
        "Mar 12 10:00:00 h1 SNMP: no priority",
        "﻿<190>Mar 12 10:00:00 h1 PORT: Interface 1/0/3 changed state to down\r",
        "  <0012>mar 09 10:00:00 h1 VLAN: VLAN 7 removed",
    ]
    parsed = {r["seq"]: r for r in typed_events(lines_df(spark, values)).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 11, 12]
    assert (parsed[1]["log_level"], parsed[1]["event_type"], parsed[1]["event_action"], parsed[1]["event_epoch"]) == (
        "INFO", "SECURITY", "PORT_SCAN", 1710237600
    )
    assert (parsed[2]["log_level"], parsed[2]["event_action"]) == ("CRITICAL", "ACL_ERROR")
    assert (parsed[3]["log_level"], parsed[3]["event_type"], parsed[3]["event_action"], parsed[3]["message"]) == (
        "INFO", "NTP", "UNKNOWN", "synced"
    )
    assert (parsed[4]["log_level"], parsed[4]["event_action"], parsed[4]["event_epoch"]) == ("ERROR", "GENERIC", None)
    assert parsed[11]["raw_line"] == "<190>Mar 12 10:00:00 h1 PORT: Interface 1/0/3 changed state to down"
    assert parsed[11]["event_action"] == "PORT_DOWN"
    assert (parsed[12]["log_level"], parsed[12]["event_action"], parsed[12]["event_epoch"]) == (
        "WARN", "VLAN_REMOVED", epoch("Mar 09 10:00:00")
    )
    rejects = {r["seq"]: r["blank"] for r in parse_rejects(lines_df(spark, values)).collect()}
    assert rejects == {5: False, 6: False, 7: False, 8: True, 9: True, 10: False}


def test_priority_levels(spark):
    values = [f"<{p}>Mar 12 10:00:00 h1 SNMP: x" for p in range(184, 192)]
    values.append("<99999999999999999999999>Mar 12 10:00:00 h1 SNMP: x")
    got = [r["log_level"] for r in parse_syslog(lines_df(spark, values)).orderBy("seq").collect()]
    assert got == ["CRITICAL"] * 3 + ["ERROR", "WARN"] + ["INFO"] * 3 + ["INFO"]


def test_masking(spark):
    cases = {
        "Router ID 10.0.0.7 via 10.0.0.8": "Router ID <ROUTER_ID> via <IP>",
        "0A:1B:2C:3D:4E:5F on 1/0/28": "<MAC> on <PORT>",
        "VLAN 7 and vlan 44": "VLAN <VLAN_ID> and vlan <NUM>",
        "try 3 of 12 after 30s": "try 3 of <NUM> after 30s",
        "09-A0-B2-56-6C-18": "<NUM>-A0-B2-<NUM>-6C-<NUM>",
        "Vlan300 ünd 42": "Vlan300 ünd <NUM>",
    }
    df = spark.createDataFrame([(k,) for k in cases], "message string")
    got = {r["message"]: r["masked"] for r in normalize_messages(df).collect()}
    assert got == cases


@pytest.mark.parametrize(
    "times,want",
    [([0, 0, 0, 0, 0], [0, 1, 2, 3, 4]), ([0, 60, 61], [0, 1, 1]), ([100, 0, 101, 161], [0, 1, 2, 1]), ([5, None, 6], [0, 0, 1])],
)
@pytest.mark.parametrize("chunk_rows", [1 << 22, 1])
def test_frequency(spark, times, want, chunk_rows):
    rows = [(i + 1, "T", t) for i, t in enumerate(times)] + [(100 + i, "OTHER", 0) for i in range(3)]
    df = spark.createDataFrame(rows, "seq bigint, template_id string, event_epoch bigint")
    out = burst_frequency(df, 60, chunk_rows)
    got = [r["frequency"] for r in out.filter("template_id = 'T'").orderBy("seq").collect()]
    assert got == want
    occ = {r["template_id"]: r["occupancy"] for r in window_occupancy(out).collect()}
    assert occ["OTHER"] == 3


def test_correlation(spark):
    scores = spark.range(1, 8).select(correlation_score_of(F.col("id")).alias("s")).collect()
    assert [r["s"] for r in scores] == [1.0, 1.585, 2.0, 2.3219, 2.585, 2.8074, 3.0]
    assert spark.range(1).select(correlation_id_of(F.lit("h|A|B|0"), F.lit(1))).first()[0] == "corr-70356-001"
    # Two-minute clusters: three drops, then two; a second host, and an event without a time.
    base = epoch("Mar 3 08:00:00")
    rows = [(n, "edge-7", "LINK", "FLAP", base + after) for n, after in enumerate([0, 45, 119, 120, 130])]
    rows += [(5, "edge-8", "LINK", "FLAP", base + 45), (6, "edge-7", "LINK", "FLAP", None)]
    keyed = cluster_keys(spark.createDataFrame(rows, "seq bigint, host string, event_type string, event_action string, event_epoch bigint"), 120)
    assert [r.bucket for r in keyed.orderBy("seq").collect()] == [base] * 3 + [base + 120] * 2 + [base, 0]
    scores = lambda running: [r.correlation_score for r in correlate(keyed, 2, running=running).orderBy("seq").collect()]
    assert scores(False) == [2.0, 2.0, 2.0, 1.585, 1.585, 1.0, 1.0]
    assert scores(True) == [1.0, 1.585, 2.0, 1.0, 1.585, 1.0, 1.0]


@pytest.mark.parametrize(
    "sev,ts,an,conf,nov,corr,weight,importance,label",
    [
        (3.0, 4.0, 1.0, 1.0, 1.0, 1.0, 2.9, 2.14, "critical"),
        (4.0, 2.5, 0.0, 1.0, 1.0, 3.0, 2.75, 2.35, "critical"),
        (3.0, 3.0, 0.0, 1.0, 1.0, 1.0, 2.4, 1.84, "high"),
        (3.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1.6, "medium"),
        (1.0, 1.2, 0.0, 0.2, 1.0, 1.0, 0.86, 0.5032, "low"),
        (1.0, 1.2, 0.0, 0.2, 0.5906, 2.0, 0.86, 0.5509, "low"),
        (1.0, 1.2, 0.0, 0.2, 0.8, 1.0, 0.86, 0.4532, "ignore"),
    ],
)
def test_weight_importance_label(spark, sev, ts, an, conf, nov, corr, weight, importance, label):
    df = spark.createDataFrame([(sev, ts, an, conf, nov, corr)], "s double, t double, a double, event_type_confidence double, novelty_score double, correlation_score double")
    df = df.withColumn("event_weight", event_weight_of(F.col("s"), F.col("t"), F.col("a"), DEFAULT_CONFIG))
    r = with_importance(df, DEFAULT_CONFIG).first()
    assert (r["event_weight"], r["importance_score"], r["label"]) == (weight, importance, label)


@pytest.mark.parametrize("sev,ts,an", [(0.0, 1.0, 0.0), (1.0, 0.0, 0.0), (1.0, 1.0, 0.5)])
def test_weight_rejects_invalid_input(spark, sev, ts, an):
    df = spark.createDataFrame([(sev, ts, an)], "s double, t double, a double")
    with pytest.raises(Exception, match="event_weight"):
        df.select(event_weight_of(F.col("s"), F.col("t"), F.col("a"), DEFAULT_CONFIG)).collect()


def test_summary(spark):
    counts = {"ignore": 3, "low": 1, "medium": 2, "high": 0, "critical": 7}
    scored = spark.createDataFrame([(label,) for label, n in counts.items() for _ in range(n)], "label string")
    s = scoring_summary(scored).first()
    assert {label: s[label] for label in counts} == counts
    assert (s["total"], s["noise_ratio"], s["actionable"], s["critical_count"]) == (13, 4 / 13, 9, 7)
    empty = spark.createDataFrame([], "label string")
    e = scoring_summary(empty).first()
    assert (e["total"], e["noise_ratio"], e["ignore_pct"]) == (0, 0.0, 0.0)
    assert [r["event_count"] for r in label_distribution(empty).orderBy("position").collect()] == [0] * 5


def test_end_to_end_storm(spark):
    # Five identical made-up lines: a burst of one SNMP failure message.
    line = "<187>Mar 12 10:00:00 sw-01 SNMP: Authentication failure from 192.0.2.7"
    scored = score_events(typed_events(lines_df(spark, [line] * 5)), DEFAULT_CONFIG).orderBy("seq").collect()
    assert [(r["frequency"], r["novelty_score"], r["importance_score"]) for r in scored] == [
        (0, 1.0, 2.0777), (1, 1.0, 2.0777), (2, 0.8, 2.0277), (3, 0.7449, 2.014), (4, 0.7236, 2.0086)
    ]
    assert {(r["event_weight"], r["correlation_score"], r["label"]) for r in scored} == {(2.4, 2.585, "critical")}
