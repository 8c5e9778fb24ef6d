"""Trimming, rounding and number padding over made-up values, against slower ways to the same result."""

import random

from pyspark.sql import functions as F

from netsift.functions.numeric import fixed_decimals, round4
from netsift.functions.text import lstrip_unicode, rstrip_unicode, strip_unicode
from netsift.operators.correlate import correlation_id_of


def test_trimming_strips_all_unicode_whitespace(spark):
    codes = [c for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    texts = spark.createDataFrame([(chr(c) + " a" + chr(c) + "b \t" + chr(c),) for c in codes] + [("",), (" 　",), (None,)], "t string")
    ways = (
        (lstrip_unicode, r"(?U)\A\s+"),
        (rstrip_unicode, r"(?U)\s+\z"),
        (strip_unicode, r"(?U)\A\s+|\s+\z"),
    )
    for strip, pattern in ways:
        assert texts.where(~strip("t").eqNullSafe(F.regexp_replace("t", pattern, ""))).count() == 0


def test_trimming_looks_at_the_ends_only(spark):
    plan = spark.range(1).select(strip_unicode(F.col("id").cast("string")))._jdf.queryExecution().toString()
    assert "regexp" not in plan


def test_round4_is_exact_next_to_ties(spark):
    numbers = random.Random(4)
    values = [n / 100_000 for n in range(-2_000, 60_000, 5)] + [numbers.uniform(-9, 9) for _ in range(20_000)] + [0.03125, 0.09375, 1e12 + 0.1, -0.0]
    rounded = spark.createDataFrame([(v,) for v in (*values, None)], "v double").select(round4("v").alias("fast"), fixed_decimals("v", 4).cast("double").alias("exact"))
    assert rounded.where("not (fast <=> exact)").count() == 0


def test_correlation_ids_pad_their_numbers(spark):
    rows = spark.range(3000).select(F.concat(F.lit("h|PORT|UP|"), "id").alias("key"), (F.col("id") + 1).alias("member"))
    h = F.pmod(F.conv(F.substring(F.md5("key"), 1, 8), 16, 10).cast("long"), F.lit(100000))
    want = F.format_string("corr-%05d-%03d", h, F.col("member"))
    assert rows.where(correlation_id_of(F.col("key"), F.col("member")) != want).count() == 0
