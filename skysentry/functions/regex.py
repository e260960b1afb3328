"""Regular-expression rules as Catalyst expressions.

Rule tables are small, fixed-size tables of patterns.  They are validated once
on the driver and turned into literal ``rlike`` expressions: a literal pattern
is compiled once per task, while a pattern taken from a column would be
compiled per row.  Spark's ``rlike`` is ``java.util.regex`` ``find``; a whole
string match is obtained by anchoring with ``\\A`` and ``\\z`` (``$`` would
excuse a trailing newline).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


_COMMENTS = re.compile(r"\(\?[a-zA-Z]*x")


def _closed(pattern: str) -> str:
    """The pattern as a group of its own, whatever it ends with."""
    # An unterminated \Q quote would swallow what follows, and so would a comment.
    if pattern.rfind("\\Q") > pattern.rfind("\\E"):
        pattern = pattern + "\\E"
    if _COMMENTS.search(pattern):
        pattern = pattern + "\n"
    return "(?:" + pattern + ")"


def anchored(pattern: str) -> str:
    """Wrap a pattern so that ``find`` succeeds only on a whole-string match."""
    return "\\A" + _closed(pattern) + "\\z"


def full_match(col: Column, pattern: str) -> Column:
    """True when ``col`` matches ``pattern`` as a whole (case-sensitive)."""
    return col.rlike(anchored(pattern))


_GROUP_REFERENCE = re.compile(r"\\[1-9]|\\k<|\(\?<[A-Za-z]|\\Q")


def combined_pattern(patterns: list[str]) -> str | None:
    """One anchored alternation equivalent to "fully matches any of the patterns".

    None when a pattern uses group references, named groups or quoting, whose
    meaning could change inside a larger expression.
    """
    if any(_GROUP_REFERENCE.search(p) for p in patterns):
        return None
    return "\\A(?:" + "|".join(_closed(p) for p in patterns) + ")\\z"


def any_full_match(col: Column, patterns: list[str]) -> Column:
    """True when ``col`` fully matches any pattern; false when there are none.

    The patterns are joined into one alternation so ``col`` is evaluated and
    scanned once, however many rules there are.
    """
    unique = list(dict.fromkeys(patterns))
    if not unique:
        return F.lit(False)
    combined = combined_pattern(unique) if len(unique) > 1 else None
    if combined is not None:
        return col.rlike(combined)
    return reduce(lambda a, b: a | b, [full_match(col, p) for p in unique])


def is_valid_java_regex(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` by itself compiles as a Java regular expression.

    It is tried as written: inside brackets of ours, unbalanced ones of its own could pass.

    Uses the JVM's own compiler, the one ``rlike`` uses, so the verdict is
    exactly Spark's.  Without JVM access the pattern is probed with a one-row
    query instead.
    """
    if pattern is None:
        return False
    jvm = getattr(spark.sparkContext, "_jvm", None) if hasattr(spark, "sparkContext") else None
    if jvm is not None:
        try:
            jvm.java.util.regex.Pattern.compile(pattern)
            return True
        except Exception:
            return False
    try:
        spark.range(1).select(F.lit("").rlike(pattern)).collect()
        return True
    except Exception:
        return False
