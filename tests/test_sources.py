"""Sources: raw log files read in file order, and counter samples exported as CSV."""

import os
import tempfile

import duckdb
import pytest
from conftest import data_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from netsift.operators.anomaly import counter_anomalies
from netsift.plans import jobs
from netsift.sources.tables import read_counter_csv


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_counter_csv_equals_table(spark, scale):
    # The CSV export is built from the stored table: a header row, every column as text,
    # padded flags such as ' 1' kept as they are, nulls written as empty fields.
    table = spark.read.parquet(f"{data_dir(scale)}/counter_samples.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="counter-csv-"), "export")
    text = table.select(*[F.col(c).cast("string").alias(c) for c in table.columns])
    text.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(folder)

    got = sorted((int(r["sample_id"]), r["host"], r["anomaly_epoch"]) for r in counter_anomalies(read_counter_csv(spark, folder)).collect())
    want = sorted(tuple(r) for r in jobs.read_counter_anomalies(spark, data_dir(scale)).collect())
    assert got == want


def test_missing_counter_csv_is_an_error(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="counter-csv-"), "absent")
    with pytest.raises(AnalysisException):
        counter_anomalies(read_counter_csv(spark, missing)).collect()


def _read_like_a_file(path):
    """Lines of a text file: UTF-8 with bad bytes replaced and a leading byte-order
    mark dropped, split at \\n, \\r\\n or \\r."""
    with open(path, encoding="utf-8-sig", errors="replace", newline=None) as f:
        text = f.read()
    lines = text.split("\n")
    return lines[:-1] if text.endswith("\n") else lines


def _expected(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        for i, line in enumerate(_read_like_a_file(os.path.join(folder, name))):
            rows.append((name, i + 1, line))
    return rows
