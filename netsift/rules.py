"""Rule tables of the triage model.

These values define the scoring model and must stay exactly as written for
results to agree with the established rules: classification needles,
per-type scores, the eleven pattern rules and three keyword groups. They are
plain data; `netsift.operators` compiles them into Spark Column expressions.
"""

from __future__ import annotations

# Classification: service -> (event type, ordered (needles, action) rules, default action).
# A rule matches when every needle is a substring of the lower-cased raw message.
CLASSIFY_RULES: dict[str, tuple[str, tuple[tuple[tuple[str, ...], str], ...], str]] = {
    "OSPF": ("OSPF", ((("full to down",), "NEIGHBOR_DOWN"),), "STATE_CHANGE"),
    "SECURITY": ("SECURITY", ((("port scan",), "PORT_SCAN"), (("mac", "blocked"), "MAC_BLOCKED")), "GENERIC"),
    "SNMP": ("SNMP", ((("authentication failure",), "AUTH_FAILURE"),), "GENERIC"),
    "PORT": ("PORT", ((("state to down",), "PORT_DOWN"), (("state to up",), "PORT_UP")), "STATE_CHANGE"),
    "DHCP_SNOOP": ("DHCP_SNOOP", (), "PACKET_DROPPED"),
    "VLAN": ("VLAN", ((("added",), "VLAN_ADDED"), (("removed",), "VLAN_REMOVED")), "CHANGE"),
    "IDM": ("IDM", ((("acl error",), "ACL_ERROR"),), "GENERIC"),
    "Manager": ("CONFIG", ((("configuration saved",), "CONFIG_CHANGE"),), "GENERIC"),
    "syslog": ("SYSLOG", (), "LOGGING_STARTED"),
}
# Action of any service not listed above; its type is the service itself.
UNKNOWN_ACTION = "UNKNOWN"

# Site rules for routing, clock and hardware messages that the tables here do not know:
# (service, needle, action), then (type, action or "*" for any, score).
SITE_CLASS_RULES: tuple[tuple[str, str, str], ...] = (
    ("BGP", "adjacency lost", "PEER_LOST"),
    ("NTP", "unreachable", "PEER_LOST"),
    ("SYS", "crashed", "CRASH"),
)
SITE_SCORE_RULES: tuple[tuple[str, str, float], ...] = (
    ("BGP", "PEER_LOST", 4.0),
    ("SYS", "CRASH", 4.0),
    ("NTP", "*", 2.0),
    ("POE", "*", 0.5),
    ("FAN", "UNKNOWN", 2.0),
    ("PORT", "PORT_UP", 0.5),
)

# Severity score per upper-cased log level; anything else scores DEFAULT_SEVERITY.
SEVERITY_SCORES: dict[str, float] = {"INFO": 1.0, "WARN": 2.0, "ERROR": 3.0, "CRITICAL": 4.0}
DEFAULT_SEVERITY = 1.0

# Syslog priority mod 8 -> level: 0-2 CRITICAL, 3 ERROR, 4 WARN, 5-7 INFO.
PRIORITY_LEVELS: tuple[str, ...] = ("CRITICAL", "CRITICAL", "CRITICAL", "ERROR", "WARN", "INFO", "INFO", "INFO")

# Event type score, tier 1 (exact, confidence 1.0) and tier 2 (wildcard "*", confidence 0.85).
# Keys are upper-cased type and action; "*" stands for any action of the type.
TYPE_SCORES: dict[str, dict[str, float]] = {
    "OSPF": {"NEIGHBOR_DOWN": 4.0, "STATE_CHANGE": 2.5, "*": 2.5},
    "SECURITY": {"PORT_SCAN": 4.0, "MAC_BLOCKED": 4.0, "GENERIC": 3.0, "*": 3.0},
    "SNMP": {"AUTH_FAILURE": 3.0, "GENERIC": 1.0, "*": 1.0},
    "PORT": {"PORT_DOWN": 3.0, "PORT_UP": 1.0, "STATE_CHANGE": 1.5, "*": 1.5},
    "DHCP_SNOOP": {"PACKET_DROPPED": 2.0, "*": 2.0},
    "VLAN": {"VLAN_ADDED": 1.0, "VLAN_REMOVED": 1.5, "CHANGE": 1.0, "*": 1.0},
    "IDM": {"ACL_ERROR": 2.5, "GENERIC": 1.0, "*": 1.0},
    "CONFIG": {"CONFIG_CHANGE": 1.0, "GENERIC": 1.0, "*": 1.0},
    "SYSLOG": {"LOGGING_STARTED": 0.5, "*": 0.5},
}
EXACT_CONFIDENCE = 1.0
WILDCARD_CONFIDENCE = 0.85

# Tier 3: (score, confidence, pattern), tried in order, case-insensitive and unanchored.
PATTERN_RULES: tuple[tuple[float, float, str], ...] = (
    (3.8, 0.65, r"timeout|timed.out|unreachable"),
    (3.5, 0.75, r"(link|interface|port).*(down|fail)"),
    (3.5, 0.75, r"(neighbor|adjacency).*(lost|drop|down)"),
    (3.4, 0.80, r"(auth|authentication).*(fail|error|reject)"),
    (3.0, 0.70, r"(acl|access.list).*(deny|block|drop)"),
    (2.8, 0.70, r"(cpu|memory|buffer).*(high|exceed|full)"),
    (2.5, 0.72, r"(queue|buffer).*(drop|overflow)"),
    (2.2, 0.65, r"(session|connection).*(reset|drop|close)"),
    (2.0, 0.68, r"(vlan|trunk).*(mismatch|error)"),
    (1.2, 0.60, r"(link|interface|port).*(up|recover|active)"),
    (0.9, 0.65, r"(session|connection).*(established|success)"),
)

# Tier 4: (score, keywords), tried in order; a keyword is a plain substring of the lower-cased message.
KEYWORD_RULES: tuple[tuple[float, tuple[str, ...]], ...] = (
    (3.5, ("fail", "down", "unreachable", "crash", "timeout", "critical", "error", "drop", "reject", "overflow", "corrupt")),
    (2.0, ("warn", "retry", "slow", "degrade", "mismatch", "exceed", "high", "threshold", "flap", "unstable")),
    (0.8, ("start", "connect", "success", "complete", "ok", "up", "establish", "active", "ready")),
)
KEYWORD_CONFIDENCE = 0.40

# Tier 5: nothing matched.
FALLBACK_SCORE = 1.2
FALLBACK_CONFIDENCE = 0.20

# Labels from lowest to highest, in report order.
LABELS: tuple[str, ...] = ("ignore", "low", "medium", "high", "critical")
NOISE_LABELS: tuple[str, ...] = ("ignore", "low")
ACTIONABLE_LABELS: tuple[str, ...] = ("medium", "high", "critical")

# Alert points of the per-type miss counter.
GAP_ALERT_COUNTS: tuple[int, ...] = (10, 50, 200)

# Masking: (pattern, replacement), applied in order, case-sensitive and global.
# WORD is a word character (Unicode letter, number or underscore); digits are 0-9.
# A lookahead for the first character comes before each lookbehind, which is slow to try at every place.
WORD = r"[\p{L}\p{N}_]"
MASK_RULES: tuple[tuple[str, str], ...] = (
    (r"(?U)Router ID\s+[0-9]{1,3}(?:\.[0-9]{1,3}){3}", "Router ID <ROUTER_ID>"),
    (r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}", "<MAC>"),
    (rf"(?=[0-9])(?<!{WORD})[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?!{WORD})", "<IP>"),
    (rf"(?=[0-9])(?<!{WORD})[0-9]+/[0-9]+/[0-9]+(?!{WORD})", "<PORT>"),
    (rf"(?U)(?=V)(?<!{WORD})VLAN\s+[0-9]+(?!{WORD})", "VLAN <VLAN_ID>"),
    (rf"(?=[0-9])(?<!{WORD})[0-9]{{2,}}(?!{WORD})", "<NUM>"),
)
