"""Unicode-aware trimming and message masking.

By default Spark's `trim` strips only spaces, so it gets all Unicode whitespace
as the characters to strip. That looks at a text's ends only, where a regular
expression tries every place in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsift.rules import MASK_RULES

# The characters that `(?U)\s` matches.
WHITESPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def without_bom(col: Column | str) -> Column:
    """Drop one leading U+FEFF byte-order mark."""
    return F.regexp_replace(_c(col), "^\\ufeff", "")


def rstrip_unicode(col: Column | str) -> Column:
    return F.rtrim(_c(col), F.lit(WHITESPACE))


def lstrip_unicode(col: Column | str) -> Column:
    return F.ltrim(_c(col), F.lit(WHITESPACE))


def strip_unicode(col: Column | str) -> Column:
    return F.trim(_c(col), F.lit(WHITESPACE))


def mask_message(col: Column | str) -> Column:
    """Replace router ids, MACs, IPs, ports, VLAN ids and numbers by placeholders,
    in rule order."""
    out = _c(col)
    for pattern, replacement in MASK_RULES:
        out = F.regexp_replace(out, pattern, replacement)
    return out
