"""Quality rules whose cutoffs are set from labelled documents.

Each text gets a score: the largest of a few measures of junk (signs, capitals,
exclamation marks, repeated lines and word windows), each taken relative to
what counts as a lot. A document is rejected when its score reaches the cutoff
of its stratum. A cutoff is only used if labelled good documents show, by an
exact binomial test, that it falsely rejects at most a set share of them.

All of it is DataFrame functions. Arrays over a text's words stay in its row,
so nothing but label counts is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.session import join_small, keep_where, materialized

SPACE = r"[\x20\x09-\x0D]"
SIGNS = "#*$%&|<>"
#: Up to so many ids of labelled documents go to every task; more are joined in a shuffle.
MOST_LABELS = 2_000_000
#: Score cutoffs that are tried, strictest first.
CUTOFFS = (0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, however often `use` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _covered_words(windows: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more, from an array of (hash, place)."""
    alike = lambda w, x, i: F.coalesce(F.get(w, i)["hash"] == x["hash"], F.lit(False))
    repeated = lambda w: F.filter(w, lambda x, i: alike(w, x, i - 1) | alike(w, x, i + 1))
    places = let(F.sort_array(windows), lambda w: F.sort_array(F.transform(repeated(w), lambda x: x["place"])))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    add = lambda done, place: F.struct((done["words"] + F.least(F.lit(3), place - done["last"])).alias("words"), place.alias("last"))
    return F.aggregate(places, start, add, lambda done: done["words"])


def text_measures(documents: DataFrame) -> DataFrame:
    """`documents` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all long,
    and score, a double.

    Words are runs of anything but ASCII white space. A null text has none, so
    all its counts are 0. Columns that already have one of these names are
    replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumn("_words", F.array_remove(F.split(text, SPACE + "+"), ""))
    rows = rows.withColumn("n_words", F.size("_words").cast("long"))
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - 2, F.lit(1))),
        lambda i: F.xxhash64(F.try_element_at("_words", i), F.try_element_at("_words", i + 1), F.try_element_at("_words", i + 2)),
    )
    rows = rows.withColumn("_hashes", F.when(F.col("n_words") >= 3, hashes).otherwise(F.array().cast("array<bigint>")))
    windows = F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    any_twice = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("_lines", lines).withColumns(
        {
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SIGNS, ""))).cast("long"),
            "n_repeat_words": F.when(any_twice, _covered_words(windows)).otherwise(0).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    capitals = F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    shouts = F.length(text) - F.length(F.translate(text, "!", ""))
    # Each measure over the share that is called a lot of it.
    score = F.greatest(
        F.col("n_symbols") / chars / 0.05,
        capitals / chars / 0.5,
        shouts / chars / 0.1,
        F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)) / 0.5,
        F.col("n_repeat_words") / words / 0.5,
    )
    return rows.withColumn("score", score).drop("_words", "_hashes", "_lines")


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1, by Stirling's series at x + 8 (right to about 1e-13)."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    below = sum((F.ln(x + k) for k in range(1, 8)), F.ln(x))
    return (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + series - below


def binomial_tail(errors: Column, trials: Column, share: float) -> Column:
    """P(X <= errors) for X ~ Binomial(trials, share): the exact p-value against "the true rate is above `share`".

    The sum runs down from `errors` and stops where terms are below 1e-30 of
    the first. From the mean on it returns 1, which no test accepts.
    """
    n, k = trials.cast("double"), errors.cast("double")
    first = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * share)) + 70).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"), k.alias("k"))

    def step(s: Column, _: Column) -> Column:
        term = s["term"] * s["k"] * (1 - share) / ((n - s["k"] + 1) * share)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"), (s["k"] - 1).alias("k"))

    total = F.aggregate(F.slice(F.sequence(F.lit(0), terms), F.lit(2), F.greatest(terms, F.lit(1))), start, step, lambda s: s["total"])
    return F.when(k >= n * share, 1.0).otherwise(first * total)


def certified_cutoffs(labelled: DataFrame, false_rejections: float, risk: float) -> DataFrame:
    """(stratum, cutoff) from `labelled` (stratum, score, quality 1 or 0).

    With probability 1 - `risk`, no stratum's cutoff rejects more than a share
    `false_rejections` of its good documents; the risk is divided by the number
    of tests (strata times cutoffs). Of the cutoffs that pass, the one that
    rejects most bad documents is taken, the most lenient of equals. A stratum
    without one has too few labels and is not listed.
    """
    rejected = {c: (F.col("score") >= c).cast("long") for c in CUTOFFS}
    good, bad = (F.col("quality") == 1).cast("long"), (F.col("quality") == 0).cast("long")
    sums = [F.struct(F.lit(c).alias("cutoff"), F.sum(r * good).alias("errors"), F.sum(r * bad).alias("caught")) for c, r in rejected.items()]
    counts = labelled.groupBy("stratum").agg(F.sum(good).alias("good"), F.array(*sums).alias("tests"))
    tests = counts.withColumn("strata", F.count("*").over(Window.partitionBy())).select("stratum", "strata", "good", F.inline("tests"))
    passed = tests.where(binomial_tail(F.col("errors"), F.col("good"), false_rejections) <= risk / len(CUTOFFS) / F.col("strata"))
    return passed.where("caught > 0").groupBy("stratum").agg(F.max(F.struct("caught", "cutoff"))["cutoff"].alias("cutoff"))


def _judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """`measured` rows with base_failed and kept."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("stratum", _stratum()).join(cutoffs, "stratum", "left").withColumn("base_failed", base_failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("score") < F.col("cutoff"))))


def _stratum() -> Column:
    return F.coalesce(F.col("stratum").cast("string"), F.lit(""))


def quality_verdicts(documents: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.02, risk: float = 0.05) -> DataFrame:
    """`documents` with the counts of `text_measures`, base_failed and kept.

    base_failed: fewer than 50 words, or more than half of the words repeated.
    kept: not base_failed, and a score below the certified cutoff of the
    document's stratum (no cutoff: kept). `labels` has doc_id and quality; null
    qualities are skipped and a document may have several. Null strata form one
    stratum of their own. Documents and labels may be empty.
    """

    def build(stage: Callable) -> DataFrame:
        measured = stage(text_measures(documents.select("doc_id", F.col(stratum).alias("stratum"), "text")).drop("text"), "measures")
        known = labels.where("quality in (0, 1)").select("doc_id", "quality")
        return _judged(measured, certified_cutoffs(measured.withColumn("stratum", _stratum()).join(known, "doc_id"), false_rejections, risk))

    return materialized(documents.sparkSession, "quality", build)


def keep_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.02, risk: float = 0.05) -> DataFrame:
    """The rows of `documents` that `quality_verdicts` keeps, with their own columns.

    Only labelled documents are measured ahead, for the cutoffs. All others are
    measured where they are read, so no text is shuffled for its verdict.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    texts = documents.select("doc_id", F.col(stratum).alias("stratum"), "text")
    labelled = join_small(texts, known.select("doc_id").distinct(), ["doc_id"], "left_semi", MOST_LABELS)
    measured = text_measures(labelled).drop("text").withColumn("stratum", _stratum())
    build = lambda stage: certified_cutoffs(stage(measured, "measures").join(known, "doc_id"), false_rejections, risk)
    cutoffs = materialized(documents.sparkSession, "cutoffs", build)
    whole = documents.select(F.col(stratum).alias("stratum"), "text", F.struct(*documents.columns).alias("document"))
    return keep_where(_judged(text_measures(whole), cutoffs), F.col("kept")).select("document.*")
