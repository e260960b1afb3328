"""Audit how document filters interact: what each removes alone, after others and on average.

Every filter order is a removal game: a coalition of filters is worth the documents it removes
together. A document's failures form one of 32 sets, so one count per set and part of the corpus
holds all coalition values. The potential of Hart and Mas-Colell is computed over these coalitions;
a filter's Shapley value is the potential of all filters minus that of all others.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
#: Orders of five filters; potentials are kept in 120ths, which makes every one a whole number.
_ORDERS = 120
_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_failures(documents: DataFrame) -> DataFrame:
    """(doc_id, part, digest, failed): the filters that each text fails by itself, as bits.

    1 (A): fewer than 200 words. 2 (B): fewer than half of the words are distinct. 4 (C): more than
    3% of the characters are A-Z. 8 (D): holds one of ``#$%&*|``. A null text is empty and a null
    language is ''. Equal texts have equal digests.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    facts = rows.select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"),
        F.inline(F.transform(F.array(words), lambda w: F.struct(F.size(w).cast("long").alias("words"), F.size(F.array_distinct(w)).cast("long").alias("distinct")))),
        (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("capitals"),
        F.length("text").cast("long").alias("characters"), F.col("text").rlike("[#$%&*|]").alias("symbols"))
    failed = [F.col("words") < 200, 100 * F.col("distinct") < 50 * F.col("words"), 100 * F.col("capitals") > 3 * F.col("characters"), F.col("symbols")]
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failed)), F.lit(0))
    return facts.select("doc_id", "part", "digest", bits.alias("failed"))


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents fail exactly each set of filters.

    Filter E (bit 16) removes every text that a document with a smaller id holds too. All documents
    of a text fail the same other filters, so the copies are all documents less one original per
    text: no document meets its copies in a join or in one task. Of rows that repeat both id and
    text, one counts as the original.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_failures(documents).join(marks, "doc_id", "left").withColumns({name: F.coalesce(name, F.lit(False)).cast("long") for name in ("good", "toxic")})
    # Every document and, separately, the original of every text, from one pass over the rows.
    texts = rows.groupBy("digest", "part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "part", "good", "toxic")).alias("first"))
    members = F.struct("part", "documents", "good", "toxic")
    return (texts.groupBy("digest", "failed").agg(F.collect_list(members).alias("parts"), F.min("first").alias("first"))
            .select("failed", F.explode(F.flatten(F.array(
                F.transform("parts", lambda p: F.struct(F.lit(16).alias("copy"), p["part"].alias("part"), p["documents"].alias("documents"), p["good"].alias("good"), p["toxic"].alias("toxic"))),
                # The original moves from the copies to the documents that pass E.
                F.array(*(F.struct(F.lit(bit).alias("copy"), F.col("first.part").alias("part"), F.lit(sign).cast("long").alias("documents"), (sign * F.col("first.good")).alias("good"), (sign * F.col("first.toxic")).alias("toxic"))
                          for bit, sign in ((16, -1), (0, 1))))))).alias("c"))
            .groupBy("c.part", (F.col("failed") + F.col("c.copy")).alias("failed"))
            .agg(F.sum("c.documents").alias("documents"), F.sum("c.good").alias("good"), F.sum("c.toxic").alias("toxic")))


def potentials(removed: list[int]) -> list[int]:
    """The potential of every coalition (by bits), in 120ths, from the documents each removes.

    The players' marginal contributions to the potential add up to what their coalition removes.
    """
    found = [0] * len(removed)
    for coalition in range(1, len(removed)):
        members = [1 << k for k in range(len(FILTERS)) if coalition >> k & 1]
        found[coalition] = (_ORDERS * removed[coalition] + sum(found[coalition ^ member] for member in members)) // len(members)
    return found


def _all_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """The steps of all filter orders in one part, from its at most 32 rows."""
    everything = (1 << len(FILTERS)) - 1

    def removed_by(column: str) -> list[int]:
        sets = list(zip(counts["failed"].tolist(), counts[column].tolist(), strict=True))
        return [sum(n for failed, n in sets if failed & coalition) for coalition in range(everything + 1)]

    removed, good, toxic = removed_by("documents"), removed_by("good"), removed_by("toxic")
    total = int(counts["documents"].sum())
    potential = potentials(removed)
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            here = removed[after] - removed[before]
            rows.append((counts["part"].iloc[0], "".join(FILTERS[i] for i in order), step, total - removed[after], here, removed[1 << k] - here,
                         removed[everything] - removed[everything ^ 1 << k], good[after] - good[before], toxic[after] - toxic[before],
                         potential[everything] - potential[everything ^ 1 << k]))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in _STEPS.split(", ")])


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of all 120 orders, per language of the documents.

    ``kept`` documents are left after the step, ``removed`` ones go in it, ``redundant`` ones fail
    its filter but went before, ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are the removed ones with that label, and ``shapley`` is what the filter removes
    over all 120 orders together. Without documents the result is empty.
    """
    return failure_counts(documents, labels).groupBy("part").applyInPandas(_all_orders, _STEPS)
