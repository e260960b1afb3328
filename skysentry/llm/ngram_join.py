"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Two documents are linked when their n-gram sets are similar enough. If they are, they share an
n-gram among the first few of each set in any common order of all n-grams; with rare n-grams first
these prefixes meet few others. The order comes from counts of words and word pairs over all
documents, kept in tables of fixed size: an n-gram is at most as frequent as its rarest part, so
frequent n-grams never look rare.

Documents with equal sets are one node. In each group of nodes that share a prefix n-gram, all are
first compared with the one whose prefix holds fewest rarer n-grams, which joins large groups of
near copies through their common origin. After that, only nodes of different components are
compared with each other, so the components are exact and a group of near copies costs its size,
not its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysentry.llm.components import components
from skysentry.llm.textarrays import RangeHasher, lowered, mixed, sequence_hashes, text_slices, words
from skysentry.session import stored

#: Counts are kept in 2**20 counters, by the top bits of a hash.
_COUNTER_BITS = 20
_BLOCK = 1 << 13
#: Bit k of these 256 says whether hash range k holds an odd number of a set's n-grams.
_ODD = ["odd0", "odd1", "odd2", "odd3"]
_SKETCH = f"id long, n int, low long, high long, {', '.join(f'{name} long' for name in _ODD)}, wide array<long>, prefix array<long>"


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _wide_parity(owner: np.ndarray, grams: np.ndarray, n: np.ndarray) -> pa.ListArray:
    """As ``_ODD``, over 2.5 to 5 ranges for each n-gram of a set (256 at least, 4096 at most), by the last bits of a hash.

    The first half of a list combined with the second one is the list of half the size.
    """
    length = 1 << np.clip(np.ceil(np.log2(np.maximum(n, 1) / 25)), 2, 6).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(length)])
    place = (grams & (64 * length[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.zeros(first[-1], dtype=np.uint64)
    np.bitwise_xor.at(odd, first[owner] + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(odd.view(np.int64)))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one."""
    return sequence_hashes(hashes, 2)


def word_ranks(documents: DataFrame) -> np.ndarray:
    """How common words (row 0) and pairs of words (row 1) are, by counter: 4 log2 of their count."""
    size = 1 << _COUNTER_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * size, dtype=np.int64)
        for _, data, offsets in text_slices(batches, "text"):
            starts, ends, _ = words(data, offsets)
            hashes = RangeHasher(lowered(data))(starts, ends)
            counts[:size] += np.bincount(_top_bits(hashes), minlength=size)
            counts[size:] += np.bincount(_top_bits(_pairs(hashes)), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["counter", "n"])

    counted = documents.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        ranks = np.zeros(_BLOCK, dtype=np.uint8)
        ranks[rows["counter"] % _BLOCK] = 4 * np.log2(rows["n"])
        return pd.DataFrame({"block": rows["counter"].iloc[:1] // _BLOCK, "ranks": [ranks.tobytes()]})

    # The driver gets a byte per counter, whatever the size of the corpus.
    blocks = counted.groupBy(F.floor(F.col("counter") / _BLOCK)).applyInPandas(packed, "block int, ranks binary").collect()
    ranks = np.zeros(2 * size, dtype=np.uint8)
    for block, part in blocks:
        ranks[block * _BLOCK : (block + 1) * _BLOCK] = np.frombuffer(part, dtype=np.uint8)
    return ranks.reshape(2, size)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int, ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every distinct n-gram, by document; rare ones first given ``ranks``."""
    starts, ends, first = words(data, offsets)
    hashes = RangeHasher(lowered(data))(starts, ends)
    count = np.diff(first)
    grams = sequence_hashes(hashes, size)
    owner = np.repeat(np.arange(len(count)), count)[: len(grams)]
    whole = np.arange(len(grams)) + size <= first[1:][owner]
    owner, grams, at = owner[whole], grams[whole], np.flatnonzero(whole)
    rank = np.zeros(len(grams), dtype=np.uint8)
    if ranks is not None and len(grams):
        word_rank, pair_rank = ranks[0, _top_bits(hashes)], ranks[1, _top_bits(_pairs(hashes))]
        rank = np.minimum.reduce([word_rank[at + k] for k in range(size)] + [pair_rank[at + k] for k in range(size - 1)])
    for short in range(1, size):  # a text of fewer words is one sequence
        texts = np.flatnonzero(count == short)
        if len(texts):
            owner, rank = np.append(owner, texts), np.append(rank, np.zeros(len(texts), dtype=np.uint8))
            grams = np.append(grams, sequence_hashes(hashes, short)[first[texts]])
    order = np.lexsort((grams, rank, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], grams[new]


def sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, which hash ranges hold an odd number, and its prefix."""
    ranks = word_ranks(documents)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            owner, grams = _sets(data, offsets, size, ranks)
            n = np.bincount(owner, minlength=batch.num_rows)
            ends = np.cumsum(n)
            digest = [np.zeros(len(grams) + 1, dtype=np.uint64) for _ in range(2)]
            np.cumsum(mixed(grams), out=digest[0][1:])
            np.cumsum(mixed(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=digest[1][1:])
            low, high = ((d[ends] - d[ends - n]).view(np.int64) for d in digest)
            spread = np.bincount(owner * 256 + (grams >> np.uint64(56)).astype(np.int64), minlength=256 * batch.num_rows)
            odd = np.packbits((spread & 1).astype(np.uint8).reshape(-1, 256), axis=1).view(np.int64)
            length = np.where(n > 0, n - -(-percent * n // 100) + 1, 0)
            within = np.arange(len(grams)) - np.repeat(ends - n, n) < np.repeat(length, n)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(grams[within].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int32()), pa.array(low), pa.array(high), *(pa.array(odd[:, k]) for k in range(4)), _wide_parity(owner, grams, n), lists], ["id", "n", "low", "high", *_ODD, "wide", "prefix"])

    return stored(documents.mapInArrow(sketch, _SKETCH), "ngram-sketches")


def _may_link(percent: int) -> Column:
    """Length, positional and suffix filter for postings ``x`` and ``y`` of one prefix n-gram.

    ``place`` n-grams of a set come before this one, and only ``met`` of them occur in the prefix of
    another set that may be similar. Both prefixes reach this n-gram, so the others can't be shared. Every hash range that is
    odd in one set only holds an n-gram that the other lacks.
    """
    x, y = (lambda name, side=side: F.col(f"{side}.{name}") for side in ("x", "y"))
    both = x("n") + y("n")
    needed = F.ceil(percent * both / (100 + percent))
    length = F.least(x("n"), y("n")) * 100 >= F.greatest(x("n"), y("n")) * percent
    positional = F.least(x("met"), y("met")) + F.least(x("n") - x("place"), y("n") - y("place")) >= needed
    apart = sum((F.bit_count(x(name).bitwiseXOR(y(name))) for name in _ODD), F.lit(0))
    return length & positional & ((both - apart) / 2 >= needed)


def _surely_apart(percent: int) -> Column:
    """Whether the wide parities of ``x`` and ``y`` show more differences than similar sets can have.

    Texts just below the threshold mostly end here, so that a large group of them isn't compared in full.
    """
    def halved(parity: Column) -> Column:
        half = (F.size(parity) / 2).cast("int")
        return F.zip_with(F.slice(parity, F.lit(1), half), F.slice(parity, half + 1, half), lambda a, b: a.bitwiseXOR(b))

    x, y = F.col("x.wide"), F.col("y.wide")  # sizes of similar sets are at most one step apart
    a, b = F.when(F.size(x) > F.size(y), halved(x)).otherwise(x), F.when(F.size(y) > F.size(x), halved(y)).otherwise(y)
    apart = F.aggregate(F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, bits: total + bits)
    both = F.col("x.n") + F.col("y.n")
    return (both - apart) / 2 < F.ceil(percent * both / (100 + percent))


def _verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            owner, grams = _sets(data, offsets, size)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))], ["id", "grams"])

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("grams_a"), batch.column("grams_b")
            keep = []
            for k in range(batch.num_rows):
                x, y = a[k].values.to_numpy(), b[k].values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Stored, so that its size is known: while it is small, it is broadcast and the texts aren't shuffled.
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ngram-compared")
    sets = stored(documents.join(needed, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(whole, "id long, grams array<long>"), "ngram-sets")
    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
    with_both = with_a.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
    return with_both.select("a", "b", "grams_a", "grams_b").mapInArrow(similar, "a long, b long")


def _compared(postings: DataFrame, others: DataFrame, condition: Column, may_link: Column) -> DataFrame:
    met = postings.alias("x").join(others.alias("y"), (F.col("x.gram") == F.col("y.gram")) & condition & may_link)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def shared_grams(own: DataFrame, percent: int) -> DataFrame:
    """The n-grams that can lead to a link, and whether ``several`` (more than two) sets hold them.

    ``own`` has the n-grams (gram) of all prefixes and the sizes (n) of their sets. An n-gram of one
    set leads nowhere, nor does one that only two sets of too different sizes share.
    """
    held = own.groupBy("gram").agg(F.count(F.lit(1)).alias("holders"), F.min("n").alias("least"), F.max("n").alias("most"))
    several = F.col("holders") > 2
    return held.filter(several | (F.col("holders") == 2) & (F.col("least") * 100 >= F.col("most") * percent)).select("gram", several.alias("several"))


def ngram_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar n-gram sets.

    ``documents`` has doc_id and text. Words are separated by white space, A-Z count as a-z. A text
    of fewer than ``size`` words is one sequence; an empty or null text is linked with nothing.
    Returns doc_id, n_shingles (distinct n-grams) and component_id (smallest doc_id reachable).
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketched = sketches(documents, size, percent)
    digest = ["low", "high", "n"]
    nodes = stored(sketched.filter("n > 0").groupBy(*digest).agg(F.min("id").alias("node")), "ngram-nodes")
    own = sketched.join(nodes, [*digest]).filter("id = node").select("id", "n", F.posexplode("prefix").alias("place", "gram"))
    shared = own.drop("n").join(shared_grams(own, percent), "gram").withColumn("met", F.row_number().over(Window.partitionBy("id").orderBy("place")) - 1)
    postings = stored(shared.join(sketched.select("id", "n", *_ODD), "id"), "ngram-postings")

    nearest = F.min(F.struct("place", "id", "n", *_ODD, "met")).alias("first")
    origins = postings.groupBy("gram").agg(nearest).select("gram", "first.*")
    tried = stored(_compared(postings, origins, F.col("x.id") != F.col("y.id"), _may_link(percent)), "ngram-pairs")
    links = stored(_verified(tried, documents, size, percent), "ngram-links")
    joined = components(links)

    # Where two nodes share an n-gram, one of them is the origin, so they were compared.
    grouped = postings.filter("several").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_grams = grouped.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most").select("gram")
    open_postings = stored(grouped.join(open_grams, "gram").join(sketched.select("id", "wide"), "id"), "ngram-postings")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.id") < F.col("y.id"))
    rest = stored(_compared(open_postings, open_postings, apart, _may_link(percent) & ~_surely_apart(percent)).join(tried, ["a", "b"], "left_anti"), "ngram-pairs")
    links = links.unionByName(_verified(rest, documents, size, percent))

    of_node = components(links).withColumnRenamed("id", "node")
    named = nodes.join(of_node, "node", "left").select(*digest, F.coalesce("component", "node").alias("component_id"))
    return sketched.join(named, digest, "left").select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near copies: the smallest doc_id of each group stays."""
    kept = ngram_components(documents, size, percent).filter("component_id is null or component_id = doc_id").select("doc_id").distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
