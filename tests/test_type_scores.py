"""Event type scores of messages that only the text rules cover."""

from netsift.functions.text import mask_message
from netsift.operators.lookup import with_scores

# Made-up messages, with the score, confidence and tier that the rules give them.
MESSAGES = [
    ("Link 3 is going DOWN", 3.5, 0.75, "pattern"),
    ("lınk faİl", 3.5, 0.75, "pattern"),
    ("ſession 7 reſet", 2.2, 0.65, "pattern"),
    ("trunK mismatch", 2.0, 0.68, "pattern"),
    ("request timedİout", 3.8, 0.65, "pattern"),
    ("request timed\nout", 1.2, 0.20, "fallback"),
    ("down came the link", 3.5, 0.40, "keyword"),
    ("port 1\nfail", 3.5, 0.40, "keyword"),
    ("faİl", 1.2, 0.20, "fallback"),
    ("RETRY later", 2.0, 0.40, "keyword"),
    ("été", 1.2, 0.20, "fallback"),
    ("", 1.2, 0.20, "fallback"),
    (None, 1.2, 0.20, "fallback"),
]


def scored(spark):
    rows = [(i, "INFO", "POE", "UNKNOWN", row[0]) for i, row in enumerate(MESSAGES)]
    return with_scores(spark.createDataFrame(rows, "seq long, log_level string, event_type string, event_action string, masked string"))


def test_text_rules_ignore_letter_case_and_stop_at_line_ends(spark):
    found = scored(spark).orderBy("seq").select("event_type_score", "event_type_confidence", "event_type_tier").collect()
    assert [tuple(r) for r in found] == [row[1:] for row in MESSAGES]


def test_text_rules_stay_out_of_the_one_method_that_grows_too_large_to_compile(spark):
    plan = scored(spark)._jdf.queryExecution().executedPlan().toString()
    rules = [line for line in plan.splitlines() if "RLIKE" in line]
    assert rules and not any("*(" in line.split("Project")[0] for line in rules)


def test_masks_need_a_place_where_no_word_goes_on(spark):
    texts = ["10.0.0.1 x10.0.0.1 1/2/3 é1/2/3 VLAN 5 xVLAN 5 77 a77 7 _77", "٣12 ٣ 12"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(mask_message("t")).collect()
    assert [r[0] for r in found] == [
        "<IP> x10.0.0.1 <PORT> é1/2/3 VLAN <VLAN_ID> xVLAN 5 <NUM> a77 7 _77", "٣12 ٣ <NUM>",
    ]
