"""Score texts with a language model whose n-gram counts live in a Bloom filter.

The filter is log-frequency: a word pair is entered once for each step that its count reaches on a
logarithmic scale, so asking for step after step until one is missing gives the count, rounded
down. Word counts are kept exactly. The probability of a word after another one is the pair's share of
the first word's occurrences, smoothed by the share that the word has by itself.

Words are dealt into ranges by hash. A range's filter and word counts are built by many tasks and
sent to the workers for one reading of the texts; ranges grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.llm.textarrays import RangeHasher, lowered, mixed, text_slices, words
from skysentry.session import stored

#: Smallest count of each step: whole numbers about half as large again as the one before.
STEPS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
_END = np.uint64(0xE7D0F7E175E9D)  # stands for the end of a text, and so for what precedes its first word
_PAIR = np.uint64(0x9FB21C651E98DF25)
_BITS = 12  # of the filter for each entry
_BUCKETS = 64
_HELD = 3_000_000


class CountFilter:
    """Counts of hashed items, rounded down to ``STEPS``; few absent items appear to have one.

    Items lie in ``_BUCKETS`` sections that are built apart. An entry sets four bits in each of two words.
    """

    def __init__(self, words: np.ndarray, sizes: list[int]):
        """``words`` holds all sections one after the other, ``sizes`` the length of each."""
        self._words, self._sizes = words, np.array(sizes, dtype=np.uint64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    @staticmethod
    def _places(items: np.ndarray, step: int, sizes: np.ndarray | np.uint64) -> list[tuple[np.ndarray, np.ndarray]]:
        at = mixed(items + np.uint64((step + 1) * int(_PAIR) % (1 << 64)))
        bits = mixed(at)
        masks = []
        for word in range(2):
            mask = np.zeros(len(items), dtype=np.uint64)
            for k in range(4):
                mask |= np.uint64(1) << (bits >> np.uint64(24 * word + 6 * k) & np.uint64(63))
            masks.append(mask)
        half = np.uint64(32)
        return [((at >> half) * sizes >> half, masks[0]), ((at & np.uint64(0xFFFFFFFF)) * sizes >> half, masks[1])]

    @classmethod
    def section(cls, items: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """One section, sized for the steps of its items."""
        reached = np.searchsorted(STEPS, counts, "right")
        bits = np.zeros(int(reached.sum()) * _BITS // 64 + 1, dtype=np.uint64)
        for step in range(int(reached.max(initial=0))):
            for place, mask in cls._places(items[reached > step], step, np.uint64(len(bits))):
                np.bitwise_or.at(bits, place.astype(np.int64), mask)
        return bits

    def counts(self, items: np.ndarray) -> np.ndarray:
        reached = np.zeros(len(items), dtype=np.int64)
        asked, step = np.arange(len(items)), 0
        while len(asked) and step < len(STEPS):
            section = (items[asked] % np.uint64(_BUCKETS)).astype(np.int64)
            present = np.ones(len(asked), dtype=bool)
            for place, mask in self._places(items[asked], step, self._sizes[section]):
                present &= self._words[(self._starts[section] + place).astype(np.int64)] & mask == mask
            asked = asked[present]
            step += 1
            reached[asked] = step
        return np.append(0, STEPS)[reached]


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: its rows, a digest of each, and each token's row, hash and pair with the token before.

    A token is a lower-case word or the end of a text.
    """
    for batch, data, offsets in text_slices(batches, "text"):
        hasher = RangeHasher(lowered(data))
        starts, ends, first = words(data, offsets)
        token = np.insert(hasher(starts, ends), first[1:], _END)
        row = np.repeat(np.arange(batch.num_rows), np.diff(first) + 1)
        yield batch, RangeHasher(data)(offsets[:-1], offsets[1:]), row, token, mixed(np.append(_END, token[:-1]) * _PAIR + token)


def _range_of(token: np.ndarray, ranges: int) -> np.ndarray:
    return (token >> np.uint64(16)) % np.uint64(ranges)


def _count(ranges: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words and word pairs of training texts, summed up within a task as far as memory allows.

    Those of one range and bucket travel together, as arrays.
    """

    def packed(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], pairs: bool) -> Iterator[pa.RecordBatch]:
        items, first, place = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
        counts = np.bincount(place, np.concatenate([f[2] for f in found])).astype(np.int64)
        goal = np.concatenate([f[1] for f in found])[first] * np.uint64(_BUCKETS) + items % np.uint64(_BUCKETS)
        order = np.argsort(goal, kind="stable")
        items, counts, goal = items[order], counts[order], goal[order]
        borders = np.flatnonzero(np.append(True, goal[1:] != goal[:-1]))
        rows = [(int(goal[a]) // _BUCKETS, int(goal[a]) % _BUCKETS, pairs, items[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(borders, np.append(borders[1:], len(goal)), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["range", "bucket", "pairs", "items", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list] = {False: [], True: []}
        held = 0
        for batch, _, row, token, pair in _tokens(batches):
            taken = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)[row]
            for pairs, items in ((False, token[taken]), (True, pair[taken])):
                item, first, number = np.unique(items, return_index=True, return_counts=True)
                if len(item):
                    found[pairs].append((item, _range_of(token[taken][first], ranges), number))
                    held += len(item)
            if held > _HELD:
                for pairs, parts in found.items():
                    yield from packed(parts, pairs)
                found, held = {False: [], True: []}, 0
        for pairs, parts in found.items():
            if parts:
                yield from packed(parts, pairs)

    return count


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Exact sums of one bucket: word counts as they are, those of pairs as a section of the filter."""
    items, place = np.unique(np.frombuffer(b"".join(rows["items"]), dtype=np.uint64), return_inverse=True)
    counts = np.bincount(place, np.frombuffer(b"".join(rows["counts"]), dtype=np.int64)).astype(np.int64)
    pairs = bool(rows["pairs"].iloc[0])
    content = CountFilter.section(items, counts).tobytes() if pairs else items.tobytes()
    return pd.DataFrame({"range": [rows["range"].iloc[0]], "bucket": [rows["bucket"].iloc[0]], "pairs": [pairs], "distinct": [len(items)],
                         "total": [int(counts.sum())], "items": [content], "counts": [b"" if pairs else counts.tobytes()]})


def _model(built: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The sorted words of a range with their counts, and its filter of pairs. Fetched piece by piece."""
    items, counts, sections = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], {}
    for row in built.select("pairs", "bucket", "items", "counts").toLocalIterator():
        content = np.frombuffer(row["items"], dtype=np.uint64)
        if row["pairs"]:
            sections[row["bucket"]] = content
        else:
            items.append(content)
            counts.append(np.frombuffer(row["counts"], dtype=np.int64))
    words, numbers = np.concatenate(items), np.concatenate(counts)
    order = np.argsort(words)
    ordered = [sections.get(k, np.zeros(1, dtype=np.uint64)) for k in range(_BUCKETS)]
    return words[order], numbers[order].astype(np.min_scalar_type(numbers.max(initial=0))), np.concatenate(ordered), [len(s) for s in ordered]


def _score(model, ranges: int, here: int, total: int, distinct: int, weight: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts, pair_words, section_sizes = model.value
        pair_counts = CountFilter(pair_words, section_sizes)
        for batch, digest, row, token, pair in _tokens(batches):
            mine = _range_of(token, ranges) == here
            row, token, pair = row[mine], token[mine], pair[mine]
            word, place = np.unique(token, return_inverse=True)
            at = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
            count = np.where(known[at] == word, known_counts[at].astype(np.int64), 0)[place] if len(known) else np.zeros(len(token), dtype=np.int64)
            # A pair is never more frequent than its word, so pairs of unknown words aren't asked for.
            asked, first = np.unique(pair[count > 0], return_inverse=True)
            together = np.zeros(len(token))
            together[count > 0] = np.minimum(pair_counts.counts(asked)[first], count[count > 0])
            alone = (count + 1) / (total + distinct + 1)
            # Each token also precedes one: what a context divides by is counted where the context is.
            log = np.log10(together + weight * alone) - np.log10(count + weight)

            def summed(values: np.ndarray) -> np.ndarray:
                return np.bincount(row, values, batch.num_rows).astype(float)

            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(digest.astype(np.int64)), pa.array(summed(np.ones(len(row))).astype(np.int64)),
                 pa.array(summed(count > 0).astype(np.int64)), pa.array(summed(np.log10(alone))), pa.array(summed(log))],
                ["doc_id", "held_out", "digest", "n_tokens", "n_known", "base_score", "score"])

    return score


def language_model_scores(documents: DataFrame, held_out: Column, weight: float = 1000.0, range_bytes: int = 1 << 29) -> DataFrame:
    """log10 probability of every text, by a model of the texts that are not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (each token by itself, add-one smoothed) and score (the model's).
    ``weight`` is how many occurrences of a context its pairs need to count as much as the words by
    themselves. A null or empty text is one end; a null ``held_out`` counts as false. Rows are
    scored one by one, whatever their ids. ``range_bytes`` of text share one filter and one reading;
    a filter takes about a sixth of them in each worker, so give large corpora larger ranges.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).collect()[0][0] or 0
    ranges = 1 + size // range_bytes
    counted = texts.mapInArrow(_count(ranges), "range long, bucket long, pairs boolean, items binary, counts binary")
    built = stored(counted.groupBy("range", "bucket", "pairs").applyInPandas(
        _merge, "range long, bucket long, pairs boolean, distinct long, total long, items binary, counts binary"), "word-counts")
    total, distinct = (n or 0 for n in built.filter("not pairs").agg(F.sum("total"), F.sum("distinct")).collect()[0])
    scored = []
    for here in range(ranges):
        model = spark.sparkContext.broadcast(_model(built.filter(F.col("range") == here)))
        score = texts.mapInArrow(_score(model, ranges, here, total, distinct, weight), "doc_id long, held_out boolean, digest long, n_tokens long, n_known long, base_score double, score double")
        scored.append(stored(score, "range-scores"))
        model.destroy()
    whole = scored[0]
    if ranges > 1:
        for more in scored[1:]:
            whole = whole.unionByName(more)
        # Rows that repeat an id and its text have equal scores; each of them is returned.
        sums = [(F.sum(name) * ranges / F.count(F.lit(1))).cast(kind).alias(name) for name, kind in whole.dtypes[3:]]
        whole = whole.groupBy("doc_id", "held_out", "digest").agg(*sums, (F.count(F.lit(1)) / ranges).cast("int").alias("rows"))
        whole = whole.withColumn("rows", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return whole.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
