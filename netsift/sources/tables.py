"""Table sources.

Each reader takes the location of one table and selects only the columns the
jobs use, so the parquet scan reads nothing else. A missing location fails
at analysis time (Spark raises), never as an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.text import without_bom


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines exactly as stored: seq (= line_id, the arrival order), source_file,
    line_no, received_at, value. The parser takes these."""
    return spark.read.parquet(path).select(
        F.col("line_id").alias("seq"), "source_file", "line_no", "received_at", "value"
    )


# Column layout of a stored log-line table.
LINES_SCHEMA = "line_id bigint, source_file string, line_no bigint, received_at timestamp_ntz, value string"


def read_syslog_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Log-line files arriving in a folder, as a stream with the columns of
    `read_stored_lines`. Files are taken oldest first, so lines must land in
    line_id order; `files_per_batch` bounds the size of one micro-batch."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(
        F.col("line_id").alias("seq"), "source_file", "line_no", "received_at", "value"
    )


def read_syslog(spark: SparkSession, path: str) -> DataFrame:
    """Log lines as text rows ready for parsing: seq, source_file, line_no, received_at, value,
    with one leading byte-order mark removed from value and nothing else changed."""
    return read_stored_lines(spark, path).withColumn("value", without_bom(F.col("value")))


def read_counter_samples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("sample_id", "host", "counter", "timestamp", "reading", "is_anomaly")


def read_collector_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "event_id", "received_at", "timestamp", "log_level", "host", "service", "message", "event_type", "event_action"
    )


def read_template_notes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("template_id", "description")


def read_counter_csv(spark: SparkSession, path: str) -> DataFrame:
    """Counter samples exported as CSV with a header; every column is read as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
