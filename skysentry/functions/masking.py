"""Masking of phone numbers and national ID numbers inside free text.

Each occurrence is judged on the original text: a candidate is a maximal run of
ASCII digits (no digit directly before or after, line ends are boundaries).
The text is split around the matches and re-joined with the upper-case MD5 of
each match, all with built-in expressions, so masking is a single projection
with no Python in the hot path.  Because matching is done once, digits inside
an inserted hash are never matched again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile phone prefixes (first three digits) that are masked:
# 130-139, 145, 147, 150-153, 155-159, 170-179, 180, 185-189.
PHONE_PREFIX_RANGES = [
    (130, 139), (145, 145), (147, 147), (150, 153), (155, 159),
    (170, 179), (180, 180), (185, 189),
]

# Start of a digit run. The nine digits that every number begins with are asked for first, so the
# many alternatives behind aren't tried at each character of a line.
_RUN_START = "(?=[0-9]{9})(?<![0-9])"


def _prefix_alternation(ranges: list[tuple[int, int]]) -> str:
    prefixes = [str(p) for lo, hi in ranges for p in range(lo, hi + 1)]
    return "(?:" + "|".join(prefixes) + ")"


def phone_pattern(ranges: list[tuple[int, int]] | None = None) -> str:
    """An 11-digit run starting with a mobile prefix, bounded by non-digits."""
    prefix = _prefix_alternation(ranges or PHONE_PREFIX_RANGES)
    return _RUN_START + prefix + "[0-9]{8}(?![0-9])"


def identifier_pattern(ranges: list[tuple[int, int]] | None = None) -> str:
    """Phones plus national IDs: runs of exactly 18 or 15 digits, or 17 digits and X/x."""
    prefix = _prefix_alternation(ranges or PHONE_PREFIX_RANGES)
    return (_RUN_START + "(?:[0-9]{18}(?![0-9])|[0-9]{17}[Xx]|[0-9]{15}(?![0-9])|"
            + prefix + "[0-9]{8}(?![0-9]))")


def hash_text(col: Column) -> Column:
    """Upper-case hex MD5 of the UTF-8 bytes of a string."""
    return F.upper(F.md5(col))


def hash_nonempty(col: Column) -> Column:
    """Hash a value, keeping ``''`` as ``''`` and null as null."""
    return F.when(col == "", F.lit("")).otherwise(hash_text(col))


def mask_matches(col: Column, pattern: str) -> Column:
    """Replace every match of ``pattern`` in ``col`` with its upper-case MD5.

    Lines without a long enough digit run skip the split entirely.  Null stays
    null.
    """
    pieces = F.split(col, pattern, -1)
    hashes = F.transform(F.regexp_extract_all(col, F.lit(pattern), 0), hash_text)
    rebuilt = F.array_join(
        F.zip_with(pieces, F.concat(hashes, F.array(F.lit(""))), lambda p, h: F.concat(p, h)),
        "")
    return F.when(col.rlike(pattern), rebuilt).otherwise(col)


def mask_phones(col: Column) -> Column:
    """Mask mobile phone numbers only."""
    return mask_matches(col, phone_pattern())


def mask_identifiers(col: Column) -> Column:
    """Mask phone numbers and national ID numbers in one pass."""
    return mask_matches(col, identifier_pattern())
