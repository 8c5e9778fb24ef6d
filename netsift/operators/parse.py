"""Raw syslog lines to typed event rows.

A line is `<PRI>Mon DD HH:MM:SS HOST SERVICE: MESSAGE`. Every step is a
projection or filter over built-in string functions, so parsing runs inside
whole-stage code generation and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.functions.text import lstrip_unicode, mask_message, rstrip_unicode, strip_unicode, without_bom
from netsift.functions.time import epoch_seconds, parse_header_time
from netsift.rules import CLASSIFY_RULES, PRIORITY_LEVELS, UNKNOWN_ACTION

# Line grammar: priority, header time, host, service, message. (?U) makes \w, \s and \S
# Unicode-aware; (?d) lets `.` cross every character but \n (U+2028 included).
LINE_PATTERN = (
    r"(?U)(?d)^<([0-9]+)>(\w{3}\s+[0-9]+\s+[0-9]{2}:[0-9]{2}:[0-9]{2})\s+(\S+)\s+([A-Z_]+):\s*(.+)$"
)
_BLANK_PATTERN = r"(?U)^[\s\x{FEFF}]*$"

PARSED_COLUMNS = (
    "seq",
    "timestamp",
    "log_level",
    "host",
    "service",
    "event_type",
    "event_action",
    "message",
    "raw_line",
)


def log_level_of(priority_text: Column) -> Column:
    """Level from the priority digits: priority mod 8, taken from the last three
    digits (1000 is a multiple of 8), so it never overflows and is never null."""
    levels = F.array(*[F.lit(x) for x in PRIORITY_LEVELS])
    low_bits = F.pmod(F.right(priority_text, F.lit(3)).cast("int"), F.lit(8))
    return F.element_at(levels, low_bits + 1)


def classify(service: Column, message: Column, class_rules: tuple[tuple[str, str, str], ...] = ()) -> Column:
    """struct(event_type, event_action) from the service and the raw message.

    The service is compared exactly; needles are substrings of the lower-cased
    message and the first rule that matches wins. `class_rules` (service,
    needle, action) come before the built-in ones and keep the service as type.
    """
    lowered = F.lower(F.coalesce(message, F.lit("")))
    svc = F.coalesce(service, F.lit(""))
    event_type: Column = svc
    event_action: Column = F.lit(UNKNOWN_ACTION)
    type_expr = None
    action_expr = None
    for name, (etype, rules, default_action) in CLASSIFY_RULES.items():
        action: Column = F.lit(default_action)
        for needles, rule_action in reversed(rules):
            hit = None
            for needle in needles:
                cond = lowered.contains(needle)
                hit = cond if hit is None else (hit & cond)
            action = F.when(hit, F.lit(rule_action)).otherwise(action)
        is_service = svc == F.lit(name)
        type_expr = (F.when(is_service, F.lit(etype)) if type_expr is None else type_expr.when(is_service, F.lit(etype)))
        action_expr = (F.when(is_service, action) if action_expr is None else action_expr.when(is_service, action))
    found = F.struct(
        type_expr.otherwise(event_type).alias("event_type"),
        action_expr.otherwise(event_action).alias("event_action"),
    )
    for name, needle, rule_action in reversed(class_rules):
        hit = (svc == F.lit(name)) & lowered.contains(needle.lower())
        found = F.when(hit, F.struct(svc.alias("event_type"), F.lit(rule_action).alias("event_action"))).otherwise(found)
    return found


def template_id_of(service: Column, event_action: Column) -> Column:
    """`SERVICE_ACTION` upper-cased; never depends on the message."""
    return F.upper(F.concat(service, F.lit("_"), event_action))


def _prepared(lines: DataFrame) -> DataFrame:
    line = rstrip_unicode(without_bom(F.col("value")))
    return lines.withColumn("_line", line).withColumn("_body", lstrip_unicode(F.col("_line")))


# A matched line holds no newline except inside the header time's whitespace
# (`.` stops at \n), so the groups are joined by newlines with the header
# last and split with a limit: one regex evaluation yields every field.
_FIELDS = "$1\n$3\n$4\n$5\n$2"


def parse_fields(lines: DataFrame, keep: tuple[str, ...] = (), class_rules: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """Matched lines with every grammar field, the priority and classification.

    `lines` has `seq` and `value`; columns named in `keep` are carried along.
    The grammar runs once per line: the replacement of the (anchored) match
    by its joined groups differs from the line exactly when the line
    matches. Unmatched lines are dropped by exploding an empty array, which,
    unlike a filter, is not pushed below the projection that runs the regex.
    """
    line = rstrip_unicode(without_bom(F.col("value")))
    body = lstrip_unicode(line)
    p = lines.select("seq", *keep, line.alias("raw_line"), body.alias("_body")).select(
        "seq", *keep, "raw_line", F.regexp_replace(F.col("_body"), LINE_PATTERN, _FIELDS).alias("_joined"), "_body"
    )
    p = p.select(
        "seq",
        *keep,
        "raw_line",
        F.explode(F.when(F.col("_joined") != F.col("_body"), F.array(F.split(F.col("_joined"), "\n", 5)))).alias("_f"),
    )
    p = p.select(
        "seq",
        *keep,
        F.col("_f")[0].alias("_pri"),
        F.col("_f")[4].alias("timestamp"),
        F.col("_f")[1].alias("host"),
        F.col("_f")[2].alias("service"),
        strip_unicode(F.col("_f")[3]).alias("message"),
        "raw_line",
    )
    cls = classify(F.col("service"), F.col("message"), class_rules)
    return p.select(
        "seq",
        *keep,
        F.col("_pri").try_cast("bigint").alias("priority"),
        "timestamp",
        log_level_of(F.col("_pri")).alias("log_level"),
        "host",
        "service",
        cls["event_type"].alias("event_type"),
        cls["event_action"].alias("event_action"),
        "message",
        "raw_line",
    )


def parse_syslog(lines: DataFrame, keep: tuple[str, ...] = (), class_rules: tuple[tuple[str, str, str], ...] = ()) -> DataFrame:
    """Typed event rows; blank and malformed lines are dropped, repeats kept."""
    return parse_fields(lines, keep, class_rules).select(*PARSED_COLUMNS[:1], *keep, *PARSED_COLUMNS[1:])


def parse_rejects(lines: DataFrame) -> DataFrame:
    """Every raw line the grammar refuses, as stored, with a blank flag."""
    p = _prepared(lines).filter(~F.col("_body").rlike(LINE_PATTERN))
    return p.select(
        "seq",
        "source_file",
        "line_no",
        "value",
        F.coalesce(F.col("value").rlike(_BLANK_PATTERN), F.lit(True)).alias("blank"),
    )


def with_event_time(df: DataFrame, year: int, timestamp_col: str = "timestamp") -> DataFrame:
    """Adds event_time (timestamp_ntz, null when invalid) and event_epoch (seconds)."""
    ts = parse_header_time(F.col(timestamp_col), year)
    return df.withColumn("event_time", ts).withColumn("event_epoch", epoch_seconds(F.col("event_time")))


def normalize_messages(df: DataFrame, message_col: str = "message", out_col: str = "masked") -> DataFrame:
    return df.withColumn(out_col, mask_message(F.col(message_col)))


def with_template_id(df: DataFrame) -> DataFrame:
    return df.withColumn("template_id", template_id_of(F.col("service"), F.col("event_action")))
