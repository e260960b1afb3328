"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a target number of words. Every document of a source should be taken the same
fractional number of times; pivotal rounding turns these fractions into whole copies without
drifting from the target: two fractional documents exchange words, one gaining what the other
loses, until one of them is whole. Documents are paired within blocks; each block leaves at most
one fractional document, and these are paired again block by block, up a tree, until each source
has one left. Only that one is taken in part: its first words complete the source's target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.llm.textarrays import text_slices, words
from skysentry.session import stored

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
_STATE = "doc_id long, source string, size long, copies long, fraction double, block long"


def word_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each text, a null or empty text having none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            first = words(data, offsets)[2]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(first[1:] - first[:-1])], ["doc_id", "source", "size"])

    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(count, "doc_id long, source string, size long")


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words, split by weight.

    No source gives more than ``most`` times its size; what it can't give goes to the others by
    weight, until none is above its limit.
    """
    # Code points and UTF-8 bytes sort alike.
    ordered = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode()))
    weight = {name: weights[k % len(weights)] for k, (name, _) in enumerate(ordered)}
    left, open_, targets = share * sum(size for _, size in sizes), dict(ordered), {}
    while open_:
        unit = left / sum(weight[name] for name in open_)
        full = {name: size for name, size in open_.items() if unit * weight[name] > most * size}
        if not full:
            return targets | {name: unit * weight[name] for name in open_}
        for name, size in full.items():
            targets[name] = most * size
            left -= most * size
            del open_[name]
    return targets


def _round_block(seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        import random

        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
        draw = random.Random(f"{seed} {rows['source'].iloc[0]} {rows['block'].iloc[0]} {rows['doc_id'].iloc[0]}")
        copies, fraction, size = rows["copies"].tolist(), rows["fraction"].tolist(), rows["size"].tolist()
        held = None  # the one document so far that is neither left out nor whole
        for k in range(len(rows)):
            if not 0 < fraction[k] < 1:
                continue
            if held is None:
                held = k
                continue
            a, b = held, k
            # Words that may move from b to a, and from a to b, before one of the two is whole.
            up = min((1 - fraction[a]) * size[a], fraction[b] * size[b])
            down = min(fraction[a] * size[a], (1 - fraction[b]) * size[b])
            moved = up if draw.random() * (up + down) < down else -down  # expected change: none
            for doc, change in ((a, moved), (b, -moved)):
                fraction[doc] += change / size[doc]
                if abs(fraction[doc] - round(fraction[doc])) * size[doc] < 1e-6:
                    fraction[doc] = float(round(fraction[doc]))
            held = next((doc for doc in (a, b) if 0 < fraction[doc] < 1), None)
        whole = [int(f) if f in (0, 1) else 0 for f in fraction]
        rows["copies"] = [c + w for c, w in zip(copies, whole, strict=True)]
        rows["fraction"] = [f if 0 < f < 1 else 0.0 for f in fraction]
        return rows

    return pair


def mixed_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, block_rows: int = 2_000, seed: int = 7) -> DataFrame:
    """How often each document is taken so that the sources meet their targets.

    Returns doc_id, size, source_size, target (both of the document's source), copies (whole
    copies), extra_words (first words of one more copy; at most one document per source has any)
    and taken (all words it gives). A rerun gives the same mix. Documents without words give none.
    One row per source passes through the driver, not the documents.
    """
    counts = stored(word_counts(documents), "mix-sizes")
    sources = [(r["source"], int(r["size"]), int(r["docs"])) for r in counts.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()]
    targets = source_targets([s[:2] for s in sources], weights, share, most)
    plan = documents.sparkSession.createDataFrame([(name, size, float(targets[name]), targets[name] / size if size else 0.0) for name, size, _ in sources], "source string, source_size long, target double, rate double")
    same_source = counts["source"].eqNullSafe(plan["source"])
    rated = counts.join(F.broadcast(plan), same_source).drop(plan["source"])
    # A hash spreads the documents of a source over blocks of bounded size.
    blocks = max(1, -(-max([docs for *_, docs in sources], default=0) // block_rows))
    whole = F.floor("rate")
    state = rated.select("doc_id", "source", "size", F.when(F.col("size") > 0, whole).otherwise(0).cast("long").alias("copies"), F.when(F.col("size") > 0, F.col("rate") - whole).otherwise(0.0).alias("fraction"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).alias("block"))
    settled = []
    while True:
        state = stored(state.groupBy("source", "block").applyInPandas(_round_block(seed), _STATE), "mix-level")
        if blocks == 1:
            break
        settled.append(state.filter("fraction = 0"))
        blocks = -(-blocks // 1000)
        state = state.filter("fraction > 0").withColumn("block", F.pmod("block", F.lit(blocks)))
    for level in settled:
        state = state.unionByName(level)
    extra = F.round(F.col("fraction") * F.col("size")).cast("long")
    same_source = state["source"].eqNullSafe(plan["source"])
    return state.join(F.broadcast(plan), same_source).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + extra).alias("taken"), "copies", extra.alias("extra_words"))


def mix_texts(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: a row per copy, all columns of ``documents`` and the copy's number (from 1).

    The number is called ``copy``, with as many underscores behind it as the columns of ``documents``
    demand. A partial copy keeps the text up to the end of its last word. Rows with the same id, or
    with none, are each taken as often as that of them which is taken most.
    """
    number = "copy"
    while number in documents.columns:
        number += "_"
    taken = mixed_sources(documents, **settings).groupBy("doc_id").agg(F.max(F.struct("copies", "extra_words")).alias("taken"))
    rows = documents.select(F.struct("*").alias("document")).join(taken, F.col("document.doc_id").eqNullSafe(taken["doc_id"])).select("document", "taken.*")
    rows = rows.filter("copies > 0 or extra_words > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies") + F.signum("extra_words").cast("long"))))
    # One match per word: a repeated group for all words would exhaust the stack on long texts.
    prefix = F.expr("array_join(slice(regexp_extract_all(document.text, '[ \\t-\\r]*[^ \\t-\\r]+', 0), 1, cast(extra_words as int)), '')")
    text = F.when(F.col("copy") > F.col("copies"), prefix).otherwise(F.col("document.text"))
    return rows.select(F.col("document").withField("text", text).alias("document"), F.col("copy").alias("number")).select("document.*", F.col("number").alias(number))
