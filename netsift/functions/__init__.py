"""Column-level building blocks shared by the operators.

Everything here returns a Spark Column built from built-in functions, so it
stays inside whole-stage code generation.
"""

from netsift.functions.numeric import fixed_decimals, round4, shortest_decimal
from netsift.functions.text import strip_unicode, lstrip_unicode, rstrip_unicode, without_bom, mask_message
from netsift.functions.time import header_epoch, header_time, parse_header_time

__all__ = [
    "fixed_decimals",
    "round4",
    "shortest_decimal",
    "strip_unicode",
    "lstrip_unicode",
    "rstrip_unicode",
    "without_bom",
    "mask_message",
    "header_epoch",
    "header_time",
    "parse_header_time",
]
