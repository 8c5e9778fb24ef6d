"""Rule lookups: severity score, five-tier event type score, template descriptions.

The rule tables are small and fixed, so they compile to literal maps and
`when` chains evaluated inside generated code; no join is needed. The
description registry is a table and is joined, broadcast behind a row-count
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.rules import (
    DEFAULT_SEVERITY,
    EXACT_CONFIDENCE,
    FALLBACK_CONFIDENCE,
    FALLBACK_SCORE,
    KEYWORD_CONFIDENCE,
    KEYWORD_RULES,
    PATTERN_RULES,
    SEVERITY_SCORES,
    TYPE_SCORES,
    WILDCARD_CONFIDENCE,
)
from netsift.session import join_small

# `.` stops only at \n. Letter case is folded before, once for all patterns.
_PATTERN_FLAGS = "(?d)"
# The characters beyond ASCII that count as an ASCII letter when case is ignored.
_FOLDED_LETTERS = ("\u017f\u212a\u0130\u0131", "skii")


def severity_score_of(log_level: Column) -> Column:
    levels = F.create_map(*[x for k, v in SEVERITY_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(levels, F.upper(log_level)), F.lit(DEFAULT_SEVERITY))


def _scored(score: float, confidence: float, tier: str) -> Column:
    return F.struct(
        F.lit(score).alias("score"), F.lit(confidence).alias("confidence"), F.lit(tier).alias("tier")
    )


def _has_any(text: Column, words: tuple[str, ...]) -> Column:
    return F.exists(F.array(*map(F.lit, words)), lambda word: F.contains(text, word))


def _matches(folded: Column, pattern: str) -> Column:
    """Whether `pattern`, groups of words with `.*` between them, is found in `folded`.

    Looking for the words is much cheaper than the pattern, which only has to
    run where each group has a word in the text.
    """
    found = folded.rlike(_PATTERN_FLAGS + pattern)
    for group in reversed(pattern.split(".*")):
        found = _has_any(folded, tuple(word.split(".")[0] for word in group.strip("()").split("|"))) & found
    return found


def event_type_score_of(
    event_type: Column, event_action: Column, masked: Column, score_rules: tuple[tuple[str, str, float], ...] = ()
) -> Column:
    """struct(score, confidence, tier): the first tier that matches wins.

    exact (type, action) -> wildcard (type, "*") -> first pattern found in the
    masked message -> first keyword group with a substring in it -> fallback.
    An empty message skips the pattern and keyword tiers. `score_rules` (type,
    action or "*", score; in any letter case) join the entries of the first two
    tiers and replace those with the same key.
    """
    scores = {etype: dict(actions) for etype, actions in TYPE_SCORES.items()}
    for etype, action, score in score_rules:
        scores.setdefault(etype.upper(), {})[action.upper()] = float(score)
    t = F.upper(F.coalesce(event_type, F.lit("")))
    a = F.upper(F.coalesce(event_action, F.lit("")))
    t = F.when(t == "", F.lit("*")).otherwise(t)
    a = F.when(a == "", F.lit("*")).otherwise(a)
    table = F.create_map(
        *[
            x
            for etype, actions in scores.items()
            for x in (
                F.lit(etype),
                F.create_map(*[y for act, s in actions.items() for y in (F.lit(act), F.lit(s))]),
            )
        ]
    )
    by_type = F.try_element_at(table, t)
    exact = F.try_element_at(by_type, a)
    wildcard = F.try_element_at(by_type, F.lit("*"))
    msg = F.coalesce(masked, F.lit(""))

    result = F.when(exact.isNotNull(), F.struct(exact.alias("score"), F.lit(EXACT_CONFIDENCE).alias("confidence"), F.lit("exact").alias("tier")))
    result = result.when(
        wildcard.isNotNull(),
        F.struct(wildcard.alias("score"), F.lit(WILDCARD_CONFIDENCE).alias("confidence"), F.lit("wildcard").alias("tier")),
    )
    return result.otherwise(_text_score_of(msg))


def _text_score_of(msg: Column) -> Column:
    """The pattern, keyword and fallback tiers. The message's folded and lower-cased
    forms are elements of an array, so that each is made once for all rules."""

    def first_match(forms: Column) -> Column:
        folded, lowered = forms["folded"], forms["lowered"]
        result = F.when(lowered == "", _scored(FALLBACK_SCORE, FALLBACK_CONFIDENCE, "fallback"))
        for score, confidence, pattern in PATTERN_RULES:
            result = result.when(_matches(folded, pattern), _scored(score, confidence, "pattern"))
        for score, words in KEYWORD_RULES:
            result = result.when(_has_any(lowered, words), _scored(score, KEYWORD_CONFIDENCE, "keyword"))
        return result.otherwise(_scored(FALLBACK_SCORE, FALLBACK_CONFIDENCE, "fallback"))

    forms = F.struct(F.lower(F.translate(msg, *_FOLDED_LETTERS)).alias("folded"), F.lower(msg).alias("lowered"))
    return F.transform(F.array(forms), first_match)[0]


def with_scores(df: DataFrame, masked_col: str = "masked", score_rules: tuple[tuple[str, str, float], ...] = ()) -> DataFrame:
    """Adds severity_score, event_type_score, event_type_confidence and event_type_tier."""
    s = event_type_score_of(F.col("event_type"), F.col("event_action"), F.col(masked_col), score_rules)
    return (
        df.withColumn("severity_score", severity_score_of(F.col("log_level")))
        .withColumn("_ets", s)
        .withColumn("event_type_score", F.col("_ets.score"))
        .withColumn("event_type_confidence", F.col("_ets.confidence"))
        .withColumn("event_type_tier", F.col("_ets.tier"))
        .drop("_ets")
    )


def describe_templates(df: DataFrame, registry: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Adds description from the template registry (exact, case-sensitive id match);
    ids missing from it get `Unknown template: <id>`.

    The registry has one row per id, so the join never multiplies rows.
    """
    notes = registry.select(F.col("template_id").alias("_tid"), F.col("description").alias("_desc"))
    joined = join_small(df, notes, F.col("template_id") == F.col("_tid"), "left", max_broadcast_rows)
    return joined.withColumn(
        "description",
        F.coalesce(F.col("_desc"), F.concat(F.lit("Unknown template: "), F.col("template_id"))),
    ).drop("_tid", "_desc")
