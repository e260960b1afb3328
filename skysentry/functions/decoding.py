"""Decoders for request parameters, as JVM-side expressions.

Two encodings occur in the log:

* form encoding (``application/x-www-form-urlencoded``): ``+`` is a space and
  ``%XX`` are UTF-8 bytes.  ``try_url_decode`` gives null for a bad escape.
* escape-style encoding used by AJAX clients: ``%uXXXX`` is a UTF-16 code unit
  (surrogate pairs combine), ``%XX`` is the code point U+00XX and ``+`` stays.
  It is decoded by rewriting the text as UTF-16BE hex and decoding that once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = "%u[0-9A-Fa-f]{4}|%[0-9A-Fa-f]{2}|%|[^%]+"


def form_decode(col: Column) -> Column:
    """UTF-8 form decoding; null when an escape is malformed."""
    return F.try_url_decode(col)


def _unit_class(unit: Column) -> Column:
    return (F.when(unit.rlike("^D[89AB]"), F.lit("H"))
            .when(unit.rlike("^D[C-F]"), F.lit("L"))
            .otherwise(F.lit("N")))


def escape_decode(col: Column) -> Column:
    """Escape-style decoding; null for a malformed escape or a lone surrogate."""
    tokens = F.regexp_extract_all(col, F.lit(_TOKEN), 0)

    def to_hex(tok: Column) -> Column:
        return (F.when(tok.startswith("%u"), F.upper(F.substring(tok, 3, 4)))
                .when(tok.startswith("%") & (F.length(tok) == 3),
                      F.concat(F.lit("00"), F.upper(F.substring(tok, 2, 2))))
                .otherwise(F.hex(F.encode(tok, "UTF-16BE"))))

    bad_escape = F.exists(tokens, lambda t: t == "%")
    hex_text = F.array_join(F.transform(tokens, to_hex), "")
    units = F.regexp_extract_all(hex_text, F.lit("[0-9A-F]{4}"), 0)
    classes = F.array_join(F.transform(units, _unit_class), "")
    # A surrogate that is left once all pairs are gone stands alone. (One pattern for the whole text
    # would recurse for every character of it.)
    paired = ~F.replace(classes, F.lit("HL"), F.lit("")).rlike("[HL]")
    decoded = F.decode(F.unhex(hex_text), "UTF-16BE")
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(col == "", F.lit(""))
            .when(bad_escape | ~paired, F.lit(None).cast("string"))
            .otherwise(decoded))
