"""Find passages of a benchmark inside documents, also when they were reworded.

Texts are compared as passages of words in a latent space: a randomised singular value
decomposition of the TF-IDF weights of all passages of the benchmark and the corpus. Items are
cut into passages of the same length, so a long item is found by any part of it. Passages near one
of an item's are candidates. A candidate counts if most of the item's words follow each other there
in the item's order, and most of its answer (the last quarter of its words) does too.

Term statistics and the decomposition come from all documents, and every passage of every document is
searched. The benchmark is split into blocks of bounded size, one search
each, so tasks never hold more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysentry.llm.textarrays import PUNCTUATION, RangeHasher, lowered, text_slices, words

#: Terms are the top 16 bits of a word's hash; a passage is two neighbouring half passages.
TERMS, HALF = 1 << 16, 16
#: Every passage of an item has ten terms that count, unless it is shorter. Where fewer than this many stand, there is none.
LEAST_TERMS = 3
#: Passages of items that are compared at once.
_COMPARED = 1 << 10


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, number of its half passage, and first half passage of each text (and the end)."""
    starts, ends, first = words(data, offsets, PUNCTUATION)
    hashes = RangeHasher(lowered(data))(starts, ends)
    count = np.diff(first)
    halves = np.concatenate([[0], np.cumsum(-(-count // HALF))])
    half = np.repeat(halves[:-1], count) + (np.arange(len(hashes)) - np.repeat(first[:-1], count)) // HALF
    return hashes, half, halves


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _term_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many half passages hold each term, and how many there are (term -1)."""
    seen, total = np.zeros(TERMS, dtype=np.int64), 0
    for _, data, offsets in text_slices(batches, "text", 1 << 19):
        hashes, half, halves = _tokens(data, offsets)
        total += int(halves[-1])
        borders = np.flatnonzero(np.diff(half, prepend=-1))
        place = np.arange(len(half)) - np.repeat(borders, np.diff(np.append(borders, len(half))))
        held = np.full((int(halves[-1]), HALF), -1, dtype=np.int32)
        held[half, place] = _terms(hashes)
        held.sort(axis=1)
        seen += np.bincount(held[(np.diff(held, axis=1, prepend=-1) != 0)], minlength=TERMS)
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array([*used, -1], pa.int32()), pa.array([*seen[used], total], pa.int64())], ["term", "n"])


def _projected(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """(transposed A) A ``directions``, where A has a row of length 1 per passage: its weighted terms.

    ``rows`` (ascending) and ``columns`` say which passage holds which term, each pair once.
    """
    total = np.zeros(directions.shape)
    if not len(rows):
        return total
    borders = np.flatnonzero(np.diff(rows, prepend=-1))
    number = np.repeat(np.arange(len(borders)), np.diff(np.append(borders, len(rows))))
    values = weights[columns]
    values = (values / np.sqrt(np.add.reduceat(values**2, borders))[number]).astype(np.float32)[:, None]
    passages = np.add.reduceat(directions[columns] * values, borders)
    order = np.argsort(columns, kind="stable")
    terms = np.flatnonzero(np.diff(columns[order], prepend=-1))
    total[columns[order][terms]] = np.add.reduceat(passages[number[order]] * values[order], terms)
    return total


def latent_basis(documents: DataFrame, items: list[np.ndarray], weights: np.ndarray, rank: int, share: float = 1.0, seed: int = 3) -> np.ndarray:
    """The leading right singular vectors (weighted terms x rank) of all passages.

    These are the half passages of ``documents``, which count ``share`` each, and the passages
    ``items``, given by their different terms. Tasks project their passages on random directions and
    back, and the sums of these small matrices are all that is needed. Only terms with a weight take
    part, so what the driver gets grows with these alone.
    """
    used = np.flatnonzero(weights)
    column = np.full(TERMS, -1)
    column[used] = np.arange(len(used))
    known = weights[used].astype(np.float64)

    def directions() -> np.ndarray:
        return np.random.default_rng(seed).standard_normal((len(used), rank + 8), dtype=np.float32)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        towards = directions()
        total = np.zeros(towards.shape)
        for _, data, offsets in text_slices(batches, "text", 1 << 19):
            hashes, half, _ = _tokens(data, offsets)
            terms = column[_terms(hashes)]
            held = np.unique(half[terms >= 0] * TERMS + terms[terms >= 0])
            total += _projected(held // TERMS, held % TERMS, known, towards)
        if total.any():
            cells = [line.tobytes() for line in total.T.astype(np.float32)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells, pa.binary())], ["line", "cells"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, dtype=np.float32).astype(np.float64) for c in rows["cells"])
        return pd.DataFrame({"line": rows["line"].iloc[:1], "cells": [total.tobytes()]})

    towards = directions()
    columns = [np.sort(column[terms[column[terms] >= 0]]) for terms in items]
    total = _projected(np.repeat(np.arange(len(items)), [len(c) for c in columns]), np.concatenate(columns), known, towards)
    for line in documents.mapInArrow(project, "line int, cells binary").groupBy("line").applyInPandas(add, "line int, cells binary").collect():
        total[:, line["line"]] += share * np.frombuffer(line["cells"])
    gram = towards.T.astype(np.float64) @ total
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > values[-1] * 1e-6
    return np.linalg.svd(total @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)[0][:, :rank].astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    masks: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        masks[x] = masks.get(x, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for x in b.tolist():
        if hit := row & masks.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def words_present(places: np.ndarray, wanted: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Share of the words ``wanted`` that stand in each region from ``begins`` to ``ends``.

    ``places`` holds number << 32 | position of all words, sorted, and a greater number at its end.
    Ascending regions are found faster.
    """
    low = wanted[:, None] << 32
    sought = low | begins
    at = np.searchsorted(places, sought.ravel()).reshape(sought.shape)
    return np.count_nonzero(places[at] < (low | ends), axis=0) / len(wanted)


def item_passages(hashes: np.ndarray) -> list[np.ndarray]:
    """An item's words in passages; the last one is whole too and may overlap the one before."""
    size = 2 * HALF
    return [hashes[k : k + size] for k in [*range(0, len(hashes) - size, size), max(0, len(hashes) - size)]]


def near_passages(hashes: np.ndarray, half: np.ndarray, halves: np.ndarray, used: np.ndarray, basis: np.ndarray, vectors: np.ndarray, cosine: float, weight: float, least_terms: int = LEAST_TERMS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half passage, number of the vector and cosine wherever a passage is near one of ``vectors``: its
    cosine is at least ``cosine`` and it holds a share ``weight`` of the vector's weight. A passage is
    a half passage and the next one of its text. Row k of ``basis`` belongs to term ``used[k]``.
    """
    row = np.full(TERMS, -1)
    row[used] = np.arange(len(used))
    terms = row[_terms(hashes)]
    known = terms >= 0
    held = np.unique(half[known] * TERMS + terms[known])  # repeating a word doesn't bring a passage nearer
    if not len(held):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    places, borders = np.unique(held // TERMS, return_index=True)
    number = np.diff(np.append(borders, len(held)))
    goes_on = (np.diff(places) == 1) & ~np.isin(places[1:], halves)
    number[:-1][goes_on] += number[1:][goes_on]
    full = number >= least_terms
    follows = np.append(goes_on, False) & full
    wanted = full | np.append(False, follows[:-1])
    near = np.zeros((len(places), basis.shape[1]), dtype=np.float32)
    kept = np.repeat(wanted, np.diff(np.append(borders, len(held))))
    if kept.any():
        held = held[kept]
        near[wanted] = np.add.reduceat(basis[held % TERMS], np.flatnonzero(np.diff(held // TERMS, prepend=-1)))
    near[np.flatnonzero(follows)] += near[np.flatnonzero(follows) + 1]
    places, near = places[full], near[full]
    own, length = np.maximum(np.linalg.norm(near, axis=1), 1e-9), np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    found = []
    for k in range(0, len(vectors), _COMPARED):
        some = length[k : k + _COMPARED]
        products = near @ (vectors[k : k + _COMPARED] / some[:, None]).T
        rows, columns = np.nonzero(products >= np.maximum(cosine * own[:, None], weight * some))
        found.append((places[rows], columns + k, products[rows, columns] / own[rows]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _search(items: list[tuple[int, np.ndarray]], owner: np.ndarray, vectors: np.ndarray, used: np.ndarray, basis: np.ndarray, least: dict[str, float]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Very short items may have fewer terms than others need.
    least_terms = min([LEAST_TERMS, *(max(1, len(np.unique(h)) // 2) for _, h in items)])
    vocabulary = np.unique(np.concatenate([h for _, h in items]))
    numbers = [np.searchsorted(vocabulary, h) for _, h in items]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text", 1 << 19):
            hashes, half, halves = _tokens(data, offsets)
            if not len(hashes):
                continue
            places, passages, cosines = near_passages(hashes, half, halves, used, basis, vectors, least["cosine"], least["weight"], least_terms)
            number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            position = np.flatnonzero(vocabulary[number] == hashes)
            stand = np.append(np.sort(number[position] << 32 | position), np.iinfo(np.int64).max)
            found: dict[tuple[int, int], tuple] = {}
            order = np.lexsort((-cosines, places, owner[passages]))
            places, owners, cosines = places[order], owner[passages][order], cosines[order]
            first = np.flatnonzero((np.diff(places, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
            places, owners, cosines = places[first], owners[first], cosines[first]
            inside = np.searchsorted(halves, places, "right") - 1
            middle, size = np.searchsorted(half, places), np.array([len(h) for _, h in items])[owners]
            begins = np.maximum(np.searchsorted(half, halves[inside]), middle - size)
            ends = np.minimum(np.searchsorted(half, halves[inside + 1]), middle + 2 * HALF + size)
            # No more words can follow each other than stand there at all.
            possible = np.zeros(len(places), dtype=bool)
            borders = np.append(np.flatnonzero(np.diff(owners, prepend=-1)), len(owners))
            for k, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
                wanted = numbers[owners[k]]
                for a in range(k, end, 4096):
                    part = slice(a, min(end, a + 4096))
                    answered = words_present(stand, wanted[-max(1, len(wanted) // 4) :], begins[part], ends[part])
                    some = a + np.flatnonzero(answered >= least["answer"] - 1e-9)
                    possible[some] = words_present(stand, wanted, begins[some], ends[some]) >= least["common"] - 1e-9
            for row in np.flatnonzero(possible).tolist():
                document, item, cosine = int(inside[row]), int(owners[row]), float(cosines[row])
                wanted, region = items[item][1], hashes[begins[row] : ends[row]]
                common = common_subsequence(wanted, region) / len(wanted)
                if common < least["common"]:
                    continue
                answer = wanted[-max(1, len(wanted) // 4) :]
                answered = common_subsequence(answer, region) / len(answer)
                if answered >= least["answer"]:
                    key, match = (document, item), (float(common), float(answered), cosine)
                    found[key] = max(found.get(key, match), match)
            documents = batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64()))
            columns = [pa.array(c, pa.float64()) for c in zip(*found.values(), strict=True)] if found else [pa.array([], pa.float64())] * 3
            yield pa.RecordBatch.from_arrays([documents, pa.array([items[i][0] for _, i in found], pa.int64()), *columns], ["doc_id", "item_id", "common", "answer", "cosine"])

    return search


def contaminated(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.25, weight: float = 0.15, common: float = 0.6, answer: float = 0.5, rank: int = 128, corpus: int = 5_000, block: int = 2_000) -> DataFrame:
    """(doc_id, item_id, common, answer, cosine) of every document that holds a benchmark item.

    ``benchmark`` has item_id and text. ``common`` and ``answer`` are the shares of the item's and
    its answer's words found in order, ``cosine`` the nearness of its passage
    to one of the item's, of whose weight it must also hold a share ``weight``. Case and punctuation
    don't count. Items and documents without words match nothing. The latent
    space is fitted on all passages; those of a larger corpus count as much as ``corpus`` ones
    together, so that they don't outweigh the benchmark. ``block`` bounds the items of one search.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    statistics = documents.mapInArrow(_term_statistics, "term int, n long")
    counted = statistics.groupBy("term").agg(F.sum("n").alias("n")).toPandas().set_index("term")["n"]
    passages = max(1, int(counted.get(-1, 0)))
    seen = counted.reindex(range(TERMS), fill_value=0).to_numpy(dtype=np.float64)
    # In a tiny corpus a term may be in every passage; it still counts a little.
    weights = np.maximum(np.log((passages + 1) / (seen + 1)), 0.1).astype(np.float32)

    blocks = max(1, -(-benchmark.count() // block))
    found = None
    for number in range(blocks):
        part = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toPandas()
        data = pa.array([t or "" for t in part["text"]], pa.string())
        data, offsets = next((d, o) for _, d, o in text_slices([pa.record_batch([data], ["text"])], "text", 1 << 40)) if len(data) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        starts, ends, first = words(data, offsets, PUNCTUATION)
        hashes = RangeHasher(lowered(data))(starts, ends)
        items = [(int(i), hashes[a:b]) for i, a, b in zip(part["item_id"], first, first[1:], strict=False) if b > a]
        if not items:
            continue
        cut = [(number, np.unique(_terms(p))) for number, (_, h) in enumerate(items) for p in item_passages(h)]
        owner = np.array([number for number, _ in cut])
        # Terms of the benchmark that are rare enough to tell passages apart, and each passage's rarest ones.
        kept = np.zeros(TERMS, dtype=bool)
        for _, terms in cut:
            kept[terms[seen[terms] <= passages / 500]] = kept[terms[np.argsort(seen[terms])[:10]]] = True
        kept_weights, used = np.where(kept, weights, 0).astype(np.float32), np.flatnonzero(kept)
        basis = latent_basis(documents, [terms for _, terms in cut], kept_weights, rank, min(1.0, corpus / passages)) * weights[used, None]
        vectors = np.stack([basis[np.isin(used, terms)].sum(axis=0) for _, terms in cut])
        hits = documents.mapInArrow(_search(items, owner, vectors, used, basis, {"cosine": cosine, "weight": weight, "common": common, "answer": answer}), "doc_id long, item_id long, common double, answer double, cosine double")
        found = hits if found is None else found.unionByName(hits)
    return found if found is not None else documents.sparkSession.createDataFrame([], "doc_id long, item_id long, common double, answer double, cosine double")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = contaminated(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
