"""Text rules: white space, blanks, slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the shop's Python code strips it (spaces, tabs, line breaks and
# other Unicode spaces), not only the ASCII space that Spark's trim removes.
_WS = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u0085]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of every kind."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column) -> Column:
    """True for empty or white-space-only strings (null stays null)."""
    return c.rlike(rf"^{_WS}*$")


def blank_to_null(c: Column) -> Column:
    return F.when(~is_blank(c), c)


def clean_url(c: Column) -> Column:
    """Trim surrounding white space; blank becomes null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def slugify(label: Column, max_len: int = 40, empty: str = "product") -> Column:
    """Lower-case, runs outside a-z0-9 to '-', strip end dashes, cut to ``max_len``."""
    s = F.regexp_replace(F.lower(label), "[^a-z0-9]+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    s = F.substring(s, 1, max_len)
    return F.when(s == "", F.lit(empty)).otherwise(s)


def char_length(c: Column) -> Column:
    """Length in Unicode characters (Spark's length counts code points)."""
    return F.char_length(c)
