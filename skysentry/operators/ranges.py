"""Known address ranges: which one, the most specific, does a client belong to?

An address lies in a range if its first bits are the range's. So each address is looked up by its
first bits at every prefix length in use, which is an equality join however many ranges there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.functions.fields import part, split_parts

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_BYTE}(?:\.{_BYTE}){{3}}"


def _hex_of_ipv4(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, "\\."), lambda byte: F.lpad(F.lower(F.hex(byte.cast("int"))), 2, "0")), "")


def _groups(text: Column) -> Column:
    """The 16-bit groups of one side of an IPv6 address, four digits each; an IPv4 tail is two of them."""
    groups = F.filter(F.split(text, ":", -1), lambda group: group != "")
    return F.flatten(F.transform(groups, lambda group: F.when(
        F.contains(group, F.lit(".")), F.array(F.substring(_hex_of_ipv4(group), 1, 4), F.substring(_hex_of_ipv4(group), 5, 4)))
        .otherwise(F.array(F.lpad(group, 4, "0")))))


def address_digits(text: Column) -> Column:
    """An address as 8 (IPv4) or 32 (IPv6) lower-case hex digits, equal for every spelling; null if it is none."""
    def read(plain: Column) -> Column:
        # One '::' may stand for a run of zero groups; the last group may be an IPv4 address.
        one_side = rf"(?:[0-9a-f]{{1,4}}(?::[0-9a-f]{{1,4}})*)"
        tail = rf"(?:(?:[0-9a-f]{{1,4}}:)*(?:[0-9a-f]{{1,4}}|{_IPV4}))"
        sides = F.split(plain, "::", -1)
        left, right = _groups(F.get(sides, 0)), F.coalesce(_groups(F.get(sides, 1)), F.array().cast("array<string>"))
        missing = 8 - F.size(left) - F.size(right)
        short = plain.rlike(f"^{one_side}?::{tail}?$") & (missing >= 1)
        full = plain.rlike(f"^{tail}$") & ~F.contains(plain, F.lit("::")) & (missing == 0)
        whole = F.concat(left, F.array_repeat(F.lit("0000"), F.greatest(missing, F.lit(0))), right)
        return F.when(plain.rlike(f"^{_IPV4}$"), _hex_of_ipv4(plain)).when(short | full, F.array_join(whole, ""))

    return F.get(F.transform(F.array(F.lower(F.regexp_replace(text, "^\\s+|\\s+$", ""))), read), 0)


def _bits(digits: Column) -> Column:
    """'4' or '6' for the kind of address, then its bits."""
    parts = F.transform(F.regexp_extract_all(digits, F.lit(".{8}"), F.lit(0)), lambda word: F.lpad(F.conv(word, 16, 2), 32, "0"))
    return F.concat(F.when(F.length(digits) == 8, "4").otherwise("6"), F.array_join(parts, ""))


def address_text(digits: Column) -> Column:
    """Dotted numbers for IPv4, eight groups of four hex digits for IPv6."""
    dotted = F.array_join(F.transform(F.regexp_extract_all(digits, F.lit(".."), F.lit(0)), lambda byte: F.conv(byte, 16, 10)), ".")
    return F.when(F.length(digits) == 8, dotted).otherwise(F.array_join(F.regexp_extract_all(digits, F.lit("...."), F.lit(0)), ":"))


def match_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """(seq, ip, network, prefix_length) of the longest range that holds each line's client.

    ``ranges`` has ``network`` (any address of the range) and ``prefix_length``. ``network`` comes back as the
    range's first address; both are null for a client that is in no range or has no address.
    """
    lengths = ranges.select(F.col("prefix_length").cast("int").alias("prefix_length"), _bits(address_digits(F.col("network"))).alias("bits")).filter(
        "bits is not null and prefix_length between 0 and length(bits) - 1")
    known = lengths.select("prefix_length", F.expr("left(bits, prefix_length + 1)").alias("prefix")).distinct()
    used = known.select(F.substring("prefix", 1, 1).alias("kind"), "prefix_length").distinct().groupBy("kind").agg(F.collect_set("prefix_length").alias("lengths"))
    # At most 33 lengths for one kind of address and 129 for the other.
    by_kind = F.create_map(*(F.lit(x) for kind, found in used.collect() for x in (kind, found))).cast("map<string,array<int>>")
    lines = log.select("seq", part(split_parts(F.col("value")), 6).alias("ip"))
    read = lines.withColumn("bits", _bits(address_digits(F.col("ip"))))
    tried = read.withColumn("length", F.explode_outer(F.try_element_at(by_kind, F.substring("bits", 1, 1))))
    tried = tried.withColumn("prefix", F.expr("left(bits, length + 1)")).select("seq", "ip", "prefix")
    best = tried.join(known, "prefix", "left").groupBy("seq").agg(
        F.first("ip").alias("ip"), F.max(F.when(F.col("prefix_length").isNotNull(), F.struct("prefix_length", "prefix"))).alias("best"))
    filled = F.rpad(F.expr("substring(best.prefix, 2)"), F.when(F.col("best.prefix").startswith("4"), 32).otherwise(128), F.lit("0"))
    digits = F.transform(F.regexp_extract_all(filled, F.lit("...."), F.lit(0)), lambda four: F.lower(F.conv(four, 2, 16)))
    return best.select("seq", "ip", address_text(F.array_join(digits, "")).alias("network"), F.col("best.prefix_length").alias("prefix_length"))
