"""Audit how the sources of each language differ in their use of terms.

Terms that enough documents of a language hold form its vocabulary. It is built into minimal
transducers, through which all texts are read a second time: each term becomes its rank in byte
order, which is what is counted, compared and used to settle ties. All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skysentry.llm.textarrays import RangeHasher, lowered, mixed, text_slices, words
from skysentry.llm.transducers import Transducer
from skysentry.session import stored

#: Bytes outside terms: ASCII but for its letters. All other characters belong to terms.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_SLICE = 1 << 22
_RANK_BITS = 40


def _named(documents: DataFrame) -> DataFrame:
    return documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places])).cast(pa.string())


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: its rows, lower-case bytes, and each term's start, end, row and hash."""
    for batch, data, offsets in text_slices(batches, "text", _SLICE):
        data = lowered(data)
        starts, ends, first = words(data, offsets, BETWEEN_TERMS)
        yield batch, data, starts, ends, np.repeat(np.arange(batch.num_rows), np.diff(first)), RangeHasher(data)(starts, ends)


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, starts, ends, row, hashed in _terms(batches):
        lang, names = _codes(batch.column("lang"))
        _, once = np.unique(hashed ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True)
        of = lang[row[once]]
        _, first, count = np.unique(hashed[once] ^ mixed(of.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
        chosen = once[first]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(of[first])), _substrings(data, starts[chosen], ends[chosen]), pa.array(count.astype(np.int64))], ["lang", "term", "documents"])


def ranked_terms(documents: DataFrame, least: int = 10) -> DataFrame:
    """(lang, rank, term): terms in at least ``least`` documents of a language, ranked from 0 in byte order."""
    counted = _named(documents).select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents long")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least)
    # Ranges of the sorted vocabulary are numbered one by one, so no task sorts a whole language.
    ranges = stored(kept.select("lang", "term").repartitionByRange("lang", "term").withColumn("range", F.spark_partition_id()), "term-ranges")
    before = F.sum("terms").over(Window.partitionBy("lang").orderBy("range")) - F.col("terms")
    starts = ranges.groupBy("lang", "range").agg(F.count(F.lit(1)).alias("terms")).select("lang", "range", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("lang", "range").orderBy("term")) - 1
    return stored(ranges.join(starts, ["lang", "range"]).select("lang", (F.col("start") + place).cast("long").alias("rank"), "term"), "ranked-terms")


def _build(terms: pd.DataFrame) -> pd.DataFrame:
    terms = terms.sort_values("rank")
    built = Transducer.build([term.encode() for term in terms["term"]])
    return pd.DataFrame({"lang": [terms["lang"].iloc[0]], "first": [terms["rank"].iloc[0]], "transducer": [built.to_bytes()]})


def _recount(vocabulary) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of vocabulary terms by language and source, summed up within a task as far as memory allows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers: dict[str, list[tuple[int, Transducer]]] = {}
        for lang, first, content in vocabulary.value:
            readers.setdefault(lang, []).append((first, Transducer.from_bytes(content)))
        groups: dict[tuple[str, str], int] = {}
        keys, counts, held = [], [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            key, place = np.unique(np.concatenate(keys), return_inverse=True)
            return key, np.bincount(place, np.concatenate(counts)).astype(np.int64)

        def rows(key: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
            group = pa.array(key >> _RANK_BITS)
            names = list(groups)
            return pa.RecordBatch.from_arrays([pa.array([n[k] for n in names], pa.string()).take(group) for k in (0, 1)] + [pa.array(key & ((1 << _RANK_BITS) - 1)), pa.array(count)], ["lang", "source", "rank", "count"])

        for batch, data, starts, ends, row, hashed in _terms(batches):
            group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)], dtype=np.int64)
            lang, names = _codes(batch.column("lang"))
            for code, name in enumerate(names.to_pylist()):
                mine = np.flatnonzero(lang[row] == code)
                _, first, place = np.unique(hashed[mine], return_index=True, return_inverse=True)
                rank = np.full(len(first), -1, dtype=np.int64)
                for start, reader in readers.get(name, ()):
                    found = reader.ranks(data, starts[mine[first]], ends[mine[first]])
                    rank = np.where(found >= 0, found + start, rank)
                rank = rank[place]
                key, number = np.unique((group[row[mine]] << _RANK_BITS | rank)[rank >= 0], return_counts=True)
                keys.append(key)
                counts.append(number)
                held += len(key)
            if held > 6_000_000:
                keys, counts = ([part] for part in summed())
                held = len(keys[0])
                if held > 3_000_000:
                    yield rows(keys[0], counts[0])
                    keys, counts, held = [], [], 0
        if keys:
            yield rows(*summed())

    return count


def term_counts(documents: DataFrame, terms: DataFrame, block: int = 1_000_000, together: int = 64 << 20) -> DataFrame:
    """(lang, source, rank, count) of every vocabulary term that a source uses.

    Each ``block`` neighbouring terms form a transducer. As many as fit in ``together`` bytes are
    sent to the workers for one reading of the texts; a larger vocabulary takes more readings.
    """
    spark = documents.sparkSession
    built = stored(terms.groupBy("lang", F.floor(F.col("rank") / block).alias("block")).applyInPandas(_build, "lang string, first long, transducer binary"), "transducers")
    readings, size = [[]], 0
    for lang, first, length in built.select("lang", "first", F.length("transducer")).orderBy("lang", "first").collect():
        if readings[-1] and size + length > together:
            readings.append([])
            size = 0
        readings[-1].append((lang, first))
        size += length
    counted = []
    for members in readings:
        chosen = [F.struct(F.lit(lang).alias("lang"), F.lit(first).cast("long").alias("first")) for lang, first in members]
        content = [tuple(r) for r in built.filter(F.struct("lang", "first").isin(chosen)).collect()] if chosen else []
        counted.append(_named(documents).mapInArrow(_recount(spark.sparkContext.broadcast(content)), "lang string, source string, rank long, count long"))
    total = counted[0]
    for more in counted[1:]:
        total = total.unionByName(more)
    return stored(total.groupBy("lang", "source", "rank").agg(F.sum("count").alias("count")), "term-counts")


def _billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total), in two steps that stay within 64 bits."""
    high, rest = np.divmod(count * 100_000, total)
    return 1 + high * 10_000 + rest * 10_000 // total


def _compare(best: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(sources: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        """Divergences of all sources of a language over one block of its vocabulary."""
        sources = sources.sort_values("source").reset_index(drop=True)
        names, lang = sources["source"].to_numpy(), sources["lang"].iloc[0]
        first, width = int(sources["first"].iloc[0]), int(sources["width"].iloc[0])
        table = np.zeros((len(names), width), dtype=np.int64)
        table[pd.Index(names).get_indexer(counts["source"]), counts["rank"].to_numpy(dtype=np.int64) - first] = counts["count"]
        smoothing = 2 * int(sources["vocabulary"].iloc[0])
        share = _billionths(table + 2, sources["total"].to_numpy(dtype=np.int64)[:, None] + smoothing)
        whole = _billionths(table.sum(axis=0) + 2, np.int64(sources["lang_total"].iloc[0]) + smoothing)
        found = []
        for k, name in enumerate(names):
            both = (share[k + 1 :] - share[k]) ** 2 // (share[k + 1 :] + share[k])
            for other, value in zip(names[k + 1 :], both.sum(axis=1).tolist(), strict=True):
                found += [(lang, name, other, None, value), (lang, other, name, None, value)]
            above = np.flatnonzero((table[k] > 0) & (share[k] > whole))
            value = (share[k, above] - whole[above]) ** 2 // (share[k, above] + whole[above])
            for place in np.lexsort((above, -value))[:best]:
                found.append((lang, name, None, first + int(above[place]), int(value[place])))
        return pd.DataFrame(found, columns=["lang", "source", "other", "rank", "value"]).astype({"rank": "Int64"})

    return compare


def source_divergence(documents: DataFrame, least: int = 10, best: int = 10, block: int = 1024) -> DataFrame:
    """How each source's use of terms differs from the others of its language, and by which terms.

    A source gives every vocabulary term of its language a smoothed share of its term occurrences
    (in billionths); two shares p and q differ by (p - q)^2 / (p + q), rounded down.

    Part ``pair`` holds, for each source, every other source of the language (``item``), its
    number and the sum of differences. Part ``term`` holds the ``best`` terms that a source uses more
    than its language does. ``rank`` counts from 1 by falling value, equal ones in byte order.
    A null text, language or source is ''. A language without vocabulary has pairs of value 0; the
    only source of a language has none.
    """
    terms = ranked_terms(documents, least)
    counts = term_counts(documents, terms)
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = _named(documents).select("lang", "source").distinct().join(totals, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    sources = stored(sources, "term-sources")
    # Each block of neighbouring terms is compared in a task of its own; a language has one at least.
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary")), "lang", "left")
    langs = langs.withColumn("vocabulary", F.coalesce("vocabulary", F.lit(0)))
    blocks = langs.withColumn("first", F.explode(F.sequence(F.lit(0), F.greatest(F.col("vocabulary") - 1, F.lit(0)), F.lit(block).cast("long"))))
    blocks = blocks.withColumn("width", F.least(F.lit(block), F.col("vocabulary") - F.col("first")))
    first = (F.floor(F.col("rank") / block) * block).cast("long")
    pieces = stored(blocks.join(sources, "lang").groupBy("lang", "first").cogroup(counts.groupBy("lang", first.alias("first"))).applyInPandas(
        _compare(best), "lang string, source string, other string, rank long, value long"), "term-differences")

    pairs = pieces.filter("rank is null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order.orderBy(F.desc("value"), "item")).alias("place"))
    leading = pieces.filter("rank is not null").withColumn("place", F.row_number().over(order.orderBy(F.desc("value"), "rank"))).filter(F.col("place") <= best)
    leading = leading.join(terms, ["lang", "rank"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "place")
    return pairs.unionByName(leading).withColumnRenamed("place", "rank")
