"""Jobs that a plain SQL statement can state exactly, against that statement in DuckDB."""

import duckdb
import pytest
from conftest import data_dir

from netsift.plans import jobs

CASES = [
    ("severity_score", "severity_scores"),
    ("classify_events", "event_classes"),
    ("read_counter_anomalies", "counter_anomalies"),
]
TABLES = ["collector_events", "counter_samples"]


def duck(scale: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir(scale)}/{table}.parquet'")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_equals_sql(spark, scale, job, sql):
    got = sorted(tuple(r) for r in getattr(jobs, job)(spark, data_dir(scale)).collect())
    assert got == duck(scale, jobs.reference_sql(sql))
