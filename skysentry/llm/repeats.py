"""Remove long byte strings that occur more than once in a corpus.

A byte goes if any string of ``width`` bytes that covers it also starts somewhere else, in the same
document or another one. Finding these strings takes a suffix array of all texts. It is built in
parts that never need each other: each string belongs to the smallest hash among the short grams
it holds, so equal strings have equal keys. Consecutive strings of a text with the same key form a
segment.

1. Segments whose key occurs once can't repeat, unless their own strings equal each other, as in a
   short run of periodic text. Segments with equal bytes repeat as a whole. Both are settled by
   counting, which needs no text.
2. What is left lies at the borders of repeated passages. Its bytes (with one copy of the repeated
   segments that share its keys) are dealt out by key and suffix-sorted; neighbours that agree on ``width`` bytes are repeats.
3. A key with very many different segments belongs to a passage that stands in many contexts. Its
   segments are cut again by longer grams, which fewer of them share, and go through the same steps.
   Grams of ``width`` bytes are the strings themselves, so counting them settles the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.llm.suffixes import agrees_with_previous, sorted_suffixes
from skysentry.llm.textarrays import RangeHasher, sliding_minimum, text_slices
from skysentry.session import stored

_DOCUMENT = ["doc_id", "digest"]
#: A text or a part of it that starts at byte ``offset``.
_PIECE = [*_DOCUMENT, "offset"]
#: Bytes that are suffix-sorted at once.
_BUFFER = 1 << 21


def _segments(width: int, gram: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            if len(data) < width:
                continue
            hasher = RangeHasher(data)
            grams = hasher.windows(gram)
            keys = sliding_minimum(grams, width - gram + 1)
            starts = np.arange(len(keys))
            owner = np.searchsorted(offsets, starts, "right") - 1
            inside = starts + width <= offsets[owner + 1]
            keys, starts, owner = keys[inside], starts[inside], owner[inside]
            if not len(keys):
                continue
            new = np.ones(len(keys), dtype=bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(keys)))
            # Equal strings overlap only if the smallest gram comes again: the key outlives its first place.
            again = np.append((grams[starts[:-1]] == keys[:-1]) & ~new[1:], False)
            periodic = np.logical_or.reduceat(again, first)
            long = -(-count // width)  # periodic text keeps its key; such segments are cut at ``width``
            step = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
            periodic = np.repeat(periodic, long)
            first, count = np.repeat(first, long) + step * width, np.minimum(np.repeat(count, long) - step * width, width)
            begin, own = starts[first], owner[first]
            content = hasher(begin, begin + count + width - 1)
            columns = [batch.column(c).take(pa.array(own)) for c in _PIECE]
            columns += [pa.array(begin - offsets[own] + columns[-1].to_numpy(), pa.int32()), pa.array(count, pa.int32()), pa.array(keys[first].view(np.int64)), pa.array(content.view(np.int64)), pa.array(periodic)]
            yield pa.RecordBatch.from_arrays(columns, [*_PIECE, "start", "count", "key", "content", "periodic"])

    return cut


def _with_bytes(width: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, digest, offset, data, borders in zip(*(batch[c] for c in _PIECE), batch["text"], batch["borders"], strict=True):
                rows += [(b["key"], doc, digest, b["start"], b["count"], data[b["start"] - offset : b["start"] - offset + b["count"] + width - 1]) for b in borders]
            yield pd.DataFrame(rows, columns=["key", *_DOCUMENT, "start", "count", "data"]).astype({"doc_id": "Int64"})

    return cut


def _sorted_keys(width: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Spans of repeats among the segments of each key."""

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["data"]), dtype=np.uint8)
        size, count = rows["data"].str.len().to_numpy(), rows["count"].to_numpy()
        row = np.repeat(np.arange(len(rows)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        starts = (np.cumsum(size) - size)[row] + within
        order = sorted_suffixes(data, starts, width)
        agrees = agrees_with_previous(data, order, width)
        repeated = np.zeros(len(data), dtype=bool)
        repeated[order] = agrees | np.append(agrees[1:], False)
        found = repeated[starts]
        opens = np.flatnonzero(found & ~np.r_[False, found[:-1] & (row[1:] == row[:-1])])
        closes = np.flatnonzero(found & ~np.r_[found[1:] & (row[1:] == row[:-1]), False])
        base = rows["start"].to_numpy()
        return rows[_DOCUMENT].iloc[row[opens]].assign(first=base[row[opens]] + within[opens], last=base[row[opens]] + within[closes] + width)

    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if len(batch) == 0:
                continue
            # Rows arrive sorted by key. All rows of a key are sorted together.
            new = batch["key"] != batch["key"].shift()
            new.iloc[0] = bool(held) and held[-1]["key"].iloc[-1] != batch["key"].iloc[0]
            begin, total = 0, batch["data"].str.len().cumsum().to_numpy()
            for border in np.flatnonzero(new):
                if size + total[border - 1] - (total[begin - 1] if begin else 0) >= _BUFFER and (held or border):
                    yield repeats(pd.concat([*held, batch.iloc[begin:border]], ignore_index=True))
                    held, size, begin = [], 0, border
            held.append(batch.iloc[begin:])
            size += int(total[-1] - (total[begin - 1] if begin else 0))
        if held:
            yield repeats(pd.concat(held, ignore_index=True))

    return each


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[str, list] = {"n_bytes": [], "spans": [], "kept": []}
        texts = batch.column("text").cast(pa.binary())
        for text, found in zip(texts, batch.column("found"), strict=True):
            data, spans = text.as_py(), []
            for first, last in sorted(zip(found.values.field("first").to_pylist(), found.values.field("last").to_pylist(), strict=True)) if found.is_valid else ():
                if spans and first <= spans[-1]["last"]:
                    spans[-1]["last"] = max(last, spans[-1]["last"])
                else:
                    spans.append({"first": first, "last": last})
            borders = [0, *(b for s in spans for b in (s["first"], s["last"])), len(data)]
            rows["n_bytes"].append(len(data))
            rows["spans"].append(spans)
            rows["kept"].append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
        spans_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows["n_bytes"], pa.int64()), pa.array(rows["spans"], spans_type), pa.array(rows["kept"], pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def _repeated_spans(pieces: DataFrame, width: int, gram: int, part_rows: int) -> DataFrame:
    """Spans of all strings of ``width`` bytes that occur again in ``pieces``; they may overlap."""
    segments = stored(pieces.mapInArrow(_segments(width, gram), "doc_id long, digest long, offset int, start int, count int, key long, content long, periodic boolean"), "repeat-segments")
    met = segments.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.max("periodic").alias("periodic")).filter("holders > 1 or periodic").drop("periodic")
    candidates = segments.drop("periodic").join(met, "key")
    span = [*_DOCUMENT, F.col("start").alias("first"), (F.col("start") + F.col("count") + width - 1).alias("last")]
    if gram == width:
        return candidates.select(*span)
    candidates = stored(candidates, "repeat-candidates")
    same = candidates.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    judged = stored(candidates.join(same, ["key", "content"], "left"), "repeat-judged")
    whole = judged.filter("copies is not null").select(*span)

    unique = judged.filter("copies is null")
    # A string at a border may repeat one inside a repeated segment, so one copy of each takes part.
    inner = judged.filter("copies is not null").join(unique.select("key").distinct(), "key", "left_semi")
    inner = inner.groupBy("key", "content").agg(F.min(F.struct(*_PIECE, "start", "count", "holders")).alias("one")).select("key", "content", "one.*")
    borders = unique.drop("copies").unionByName(inner)
    crowded = stored(borders.filter(F.col("holders") > part_rows).groupBy("key").count().filter(F.col("count") > part_rows).select("key"), "repeat-crowded-keys")
    borders = borders.groupBy(*_PIECE).agg(F.collect_list(F.struct("key", "start", "count")).alias("borders"))
    cut = pieces.join(borders.hint("shuffle_hash"), _PIECE).select(*_PIECE, "text", "borders").mapInPandas(_with_bytes(width), "key long, doc_id long, digest long, start int, count int, data binary")
    if not crowded.isEmpty():
        cut = stored(cut, "repeat-borders")
        again = cut.join(F.broadcast(crowded), "key", "left_semi").select(*_DOCUMENT, F.col("start").alias("offset"), F.col("data").alias("text"))
        whole = whole.unionByName(_repeated_spans(again, width, width - (width - gram) // 4, part_rows))
        cut = cut.join(F.broadcast(crowded), "key", "left_anti")
    dealt = cut.repartition("key").sortWithinPartitions("key")
    return whole.unionByName(stored(dealt.mapInPandas(_sorted_keys(width), "doc_id long, digest long, first int, last int"), "repeat-spans"))


def without_repeats(documents: DataFrame, width: int = 200, part_rows: int = 4000) -> DataFrame:
    """Each document without the bytes that lie in a repeated string of ``width`` bytes.

    Returns doc_id, n_bytes, spans (first and last + 1 of each maximal removed run) and kept (the
    other bytes; a cut may fall inside a character). Null texts are empty. Rows are told apart by
    id and text; equal texts are each other's repeats. At most ``part_rows`` segments are sorted for
    one key.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.xxhash64(text).alias("digest"))
    spans = _repeated_spans(texts.withColumn("offset", F.lit(0)), width, max(1, width // 5), part_rows)
    found = spans.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return texts.join(found.hint("shuffle_hash"), _DOCUMENT, "left").select("doc_id", "text", "found").mapInArrow(_without_spans, "doc_id long, n_bytes long, spans array<struct<first: int, last: int>>, kept binary")
