"""Request payload helpers: parameter lists, JSON and XML documents.

Everything is expressed with Spark's own parsers (``get_json_object``,
``from_json``, ``from_xml``, ``xpath*``) so parsing stays in the JVM and never
fails a job: malformed input is detected first and yields null.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skysentry.functions.decoding import form_decode

PARAM_TYPE = "array<struct<name:string,value:string>>"


def query_string(request: Column) -> Column:
    """Text after the first ``?`` of a URI, up to a second ``?`` or the end; null without ``?``."""
    return F.get(F.split(request, "\\?", 3), 1)


def counted_params(text: Column) -> Column:
    """Pieces of ``a=1&b=2`` that carry ``=`` and a non-empty value, as (name, value).

    The name is the text before the first ``=``, the value the text between
    the first and the second ``=``.  Null text gives an empty list.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), "&", -1)
    pairs = F.transform(pieces, lambda p: F.split(p, "=", 3))
    counted = F.filter(pairs, lambda kv: (F.size(kv) >= 2) & (F.get(kv, 1) != ""))
    return F.transform(counted, lambda kv: F.struct(F.get(kv, 0).alias("name"),
                                                     F.get(kv, 1).alias("value")))


def last_param(params: Column, name: str) -> Column:
    """Value of the last parameter named exactly ``name``; null when absent."""
    return F.try_element_at(F.filter(params, lambda kv: kv["name"] == F.lit(name)), F.lit(-1))["value"]


def decode_params(params: Column) -> Column:
    """Form-decode every value; a malformed escape becomes null."""
    return F.transform(params, lambda kv: F.struct(kv["name"].alias("name"),
                                                    form_decode(kv["value"]).alias("value")))


def has_bad_escape(decoded_params: Column) -> Column:
    return F.exists(decoded_params, lambda kv: kv["value"].isNull())


def json_is_valid(text: Column) -> Column:
    """True when the text is one complete JSON value with nothing after it.

    The first test counts values, the second one also refuses what only looks like a list item.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole = F.get_json_object(F.concat(F.lit('{"w":'), text, F.lit("}")), "$").isNotNull()
    return F.coalesce(one & whole, F.lit(False))


#: A bare number, true, false or null, and what stands before it since the last one; strings are
#: stepped over whole.
_LITERAL = r'\G((?:[^"0-9A-Za-z-]|"(?:[^"\\]|\\.)*+")*+)([0-9A-Za-z.+-]+)'
_MARK = "\x01"


def marked_json(text: Column) -> Column:
    """JSON text whose numbers, booleans and nulls are strings that start with a mark.

    Spark's JSON functions rewrite numbers (1.50 becomes 1.5) and leave nulls out of lists, but
    keep strings as they are.  ``json_scalar``, ``json_text_or_number`` and ``json_list`` read the
    result, so a body is marked once however many selectors there are.
    """
    return F.regexp_replace(text, _LITERAL, r'$1"\\u0001$2"')


def unmarked(value: Column) -> Column:
    """A value read from marked JSON as it was written; null for JSON null."""
    plain = F.regexp_replace(value, rf'^{_MARK}|"\\u0001([^"]*)"', "$1")
    return F.when(value != _MARK + "null", plain)


def from_marked(text: Column, make: Callable[[Column], Column]) -> Column:
    """``make`` applied to the marked form of ``text``, which is computed once."""
    return F.get(F.transform(F.array(marked_json(text)), make), 0)


def _single_match(marked: Column, path: str) -> Column:
    """What a JSONPath matches.  With a wildcard a single string comes back quoted, so it is unescaped."""
    raw = F.get_json_object(marked, path)
    if "[*]" in path:
        unquoted = F.get(F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>"), 0)
        raw = F.when(raw.startswith('"'), unquoted).otherwise(raw)
    return raw


def json_scalar(marked: Column, path: str) -> Column:
    """String text (unescaped) or JSON text of a number or boolean at a JSONPath; ``''`` otherwise."""
    if not path:
        return F.lit("")
    return F.coalesce(unmarked(_single_match(marked, path)), F.lit(""))


def json_text_or_number(marked: Column, path: str) -> Column:
    """The single string or number at a JSONPath; ``''`` for several matches and any other value."""
    if not path:
        return F.lit("")
    raw = _single_match(marked, path)
    nested = F.json_array_length(raw).isNotNull() | F.json_object_keys(raw).isNotNull()
    other = nested | raw.isin(_MARK + "true", _MARK + "false")
    return F.coalesce(F.when(~other, unmarked(raw)), F.lit(""))


def json_list(marked: Column, path: str) -> Column:
    """Every match of a JSONPath in document order, as strings (null for JSON null); ``[]`` when none.

    Without a wildcard a path has at most one match, returned as text (a
    string unescaped).  With one, ``get_json_object`` returns a JSON array for
    several matches and the bare JSON value for one, so a bare value is
    bracketed before it is read as a list.
    """
    none = F.array().cast("array<string>")
    if not path:
        return none
    raw = F.get_json_object(marked, path)
    if "[*]" not in path:
        return F.when(raw.isNotNull(), F.array(unmarked(raw))).otherwise(none)
    listed = F.when(raw.startswith("["), raw).otherwise(F.concat(F.lit("["), raw, F.lit("]")))
    return F.coalesce(F.transform(F.from_json(listed, "array<string>"), unmarked), none)


def page_document(body: Column) -> Column:
    """The body from the first ``<page>`` through the first ``</page>`` after it.

    Without a closing tag the rest of the body is taken (and will not be
    well-formed).  Null when the body has no ``<page>``.
    """
    start = F.instr(body, "<page>")
    rest = F.substring(body, start, 1 << 30)
    end = F.instr(rest, "</page>")
    doc = F.when(end > 0, F.substring(rest, 1, end + 6)).otherwise(rest)
    return F.when(start > 0, doc)


def xml_is_well_formed(doc: Column) -> Column:
    """True when ``doc`` is well-formed XML (checked by ``from_xml``'s corrupt-record column)."""
    parsed = F.from_xml(doc, "_corrupt string", {"columnNameOfCorruptRecord": "_corrupt",
                                                  "mode": "PERMISSIVE"})
    return doc.isNotNull() & parsed.isNotNull() & parsed["_corrupt"].isNull()


def stripped(text: Column) -> Column:
    """The text without white space at its ends, line breaks included."""
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def xml_scalar(doc: Column, ok: Column, path: str) -> Column:
    """Trimmed string value of an XPath on a checked document; ``''`` otherwise."""
    if not path:
        return F.lit("")
    return F.coalesce(F.when(ok, stripped(F.xpath_string(doc, F.lit(path)))), F.lit(""))


_XPATH_VALUE_STEP = re.compile(r"(text\(\)|@[^/]*|[a-z-]+\(.*\))$")


def xml_list(doc: Column, ok: Column, path: str) -> Column:
    """Text of every node an XPath matches, in document order; ``[]`` otherwise.

    ``xpath`` yields values only for text and attribute nodes, so a path that
    ends at an element reads that element's text children.
    """
    if not path:
        return F.array().cast("array<string>")
    last = path.rstrip("/").rsplit("/", 1)[-1]
    if not _XPATH_VALUE_STEP.match(last):
        path = path.rstrip("/") + "/text()"
    return F.coalesce(F.when(ok, F.xpath(doc, F.lit(path))), F.array().cast("array<string>"))
