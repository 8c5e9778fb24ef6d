"""Jobs over collector events, both feeds and port changes, checked against the row model."""

import gzip
import re
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from netsift.operators.reports import port_outages

SCORES = ["template_id", "frequency", "novelty_score", "event_weight", "correlation_id", "correlation_score", "importance_score", "label"]


def table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def in_order(events, key):
    return [e | {"seq": i} for i, e in enumerate(sorted(events, key=key))]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


def outages(events):
    first = {}
    for e in sorted(events, key=lambda e: e["seq"]):
        port = re.search(r"\b[0-9]+/[0-9]+/[0-9]+\b", e["message"])
        if e["event_action"] in ("PORT_DOWN", "PORT_UP") and e["event_epoch"] is not None and port:
            first.setdefault(e["raw_line"], (e["event_epoch"], e["seq"], e["host"].lower(), port[0], e["event_action"]))
    open_, out = {}, []
    for at, seq, host, port, action in sorted(first.values()):
        if action == "PORT_DOWN":
            open_.setdefault((host, port), (seq, at))
        elif (host, port) in open_:
            down = open_.pop((host, port))
            out.append((host, port, *down, seq, at, at - down[1]))
    return sorted(out + [(*where, *down, None, None, None) for where, down in open_.items()], key=lambda o: o[2])


def test_repeated_downs_and_ups_change_nothing(spark):
    moves = "UP DOWN DOWN UP UP DOWN".split()
    rows = [(i, f"line {i}", "R1" if i % 2 else "r1", f"Port 1/0/{7} moved", f"PORT_{m}", 10 * i) for i, m in enumerate(moves)]
    df = spark.createDataFrame(rows, "seq long, raw_line string, host string, message string, event_action string, event_epoch long")
    got = port_outages(df).orderBy(F.col("down_seq")).collect()
    assert [tuple(r) for r in got] == [("r1", "1/0/7", 1, 10, 3, 30, 20), ("r1", "1/0/7", 5, 50, None, None, None)]
