"""Cookie cleaning and identity extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# NUL and the six ASCII whitespace characters: space, tab, line feed,
# vertical tab, form feed, carriage return.
_REMOVED = "[\\x00 \\t\\n\\x0B\\f\\r]"

SESSION_COOKIE = "JSESSIONID"
USER_COOKIE = "userId4logCookie"


def clean_cookie(cookie: Column) -> Column:
    """Remove every NUL and ASCII whitespace character wherever it occurs."""
    return F.regexp_replace(F.coalesce(cookie, F.lit("")), _REMOVED, "")


def cookie_value(cleaned: Column, name: str) -> Column:
    """Value of the last ``name=value`` piece (split on ``;``) named exactly ``name``; ``''`` if none."""
    pieces = F.filter(F.split(cleaned, ";", -1), lambda p: F.instr(p, "=") > 0)
    named = F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    last = F.try_element_at(named, F.lit(-1))
    return F.coalesce(last.substr(F.instr(last, "=") + 1, F.lit(1 << 30)), F.lit(""))
