"""Toxicity scores from weak supervision.

Many voters, each a small lexicon or pattern, say whether a text looks toxic. Some lexicons are
fixed; others are collected from words and word beginnings that reviewed toxic texts share, which
covers languages without a fixed list. A generative model estimates how accurate each voter is and
which of them repeat each other, and turns their votes into a posterior label for every text. A
linear classifier on hashed words and word beginnings is trained on these posteriors.

Training uses a bounded sample of the reviewed texts; every whole text is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.llm.textarrays import PUNCTUATION, RangeHasher, lowered, text_slices, words

_BITS = 18
_BEGINNINGS = (4, 5, 6)
#: Insults by kind; each line is one voter.
LEXICONS = (
    "idiot moron stupid imbecile dumb fool",
    "worthless loser useless failure trash garbage",
    "disgusting scum filth vile vermin",
    "pathetic clown freak joke coward",
)
#: Masked swearing, shouting, and threats; each pattern is one voter.
PATTERNS = (r"\b[A-Za-z][*#@$]{2,}[A-Za-z]?\b", r"(?:\b[A-Z]{4,}\b\W+){4,}", r"(?i)\b(?:kill|hurt|hate) (?:you|them|him|her)\b")
_COLLECTED_VOTERS = 6


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word and every beginning of a longer word."""
    starts, ends, first = words(data, offsets, PUNCTUATION)
    hasher = RangeHasher(lowered(data))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    owners, hashes = [owner], [hasher(starts, ends)]
    for size in _BEGINNINGS:
        longer = ends - starts > size
        owners.append(owner[longer])
        hashes.append(hasher(starts[longer], starts[longer] + size) * np.uint64(2 * size + 1))
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - _BITS)).astype(np.int64)


def posterior_labels(votes: np.ndarray, reviewed: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from its votes (texts x voters, 0 or 1).

    Expectation maximisation of a model in which a voter fires with one rate on toxic texts and
    another on the rest. A reviewer counts as one more voter, right 19 times out of 20; without
    one, silence of all voters would say too little. Voters that agree beyond what the label explains
    share their weight: each counts by one over the sum of its correlations.
    """
    label = reviewer = np.clip(reviewed.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        fires = [np.clip((votes * p[:, None]).sum(axis=0) + 0.1, 0.1, None) / (p.sum() + 1) for p in (label, 1 - label)]
        fires = [np.clip(f, 1e-4, 1 - 1e-4) for f in fires]
        rest = votes - label[:, None] * fires[0] - (1 - label[:, None]) * fires[1]
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        weight = 1 / np.maximum(1, np.abs((rest / scale).T @ (rest / scale)).sum(axis=1))
        odds = np.log(reviewer / (1 - reviewer)) + votes @ (weight * np.log(fires[0] / fires[1])) + (1 - votes) @ (weight * np.log((1 - fires[0]) / (1 - fires[1])))
        label = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return label


def _linear_weights(owner: np.ndarray, feature: np.ndarray, label: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on features that say something about the label."""
    size, n = 1 << _BITS, len(label)
    seen, toxic = np.bincount(feature, minlength=size), np.bincount(feature, label[owner], minlength=size)
    share = label.mean()
    surprise = (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    used = (seen >= 4) & (np.abs(surprise) > 4)
    owner, feature = owner[used[feature]], feature[used[feature]]
    # Steps fit the second derivative of each feature, so rare ones learn as fast as common ones.
    rate = 1 / (0.25 * np.bincount(feature, np.bincount(owner, minlength=n)[owner], minlength=size) + 1.0)
    weights, ahead, bias = np.zeros(size), np.zeros(size), float(np.log(share / (1 - share)))
    for k in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(owner, ahead[feature], minlength=n) + bias, -30, 30)))
        slope = np.bincount(feature, (score - label)[owner], minlength=size) + 0.02 * ahead
        before, weights = weights, ahead - rate * slope
        ahead = weights + k / (k + 3) * (weights - before)
        bias -= 2 * float((score - label).mean())
    return weights.astype(np.float32), bias


def train(documents: DataFrame, labels: DataFrame, most: int = 10_000) -> tuple[np.ndarray, float]:
    """Feature weights and bias from about ``most`` reviewed texts (all, if there are fewer).

    ``labels`` has doc_id and toxic; null verdicts are left out. Without both kinds of verdict
    nothing can be learned, and every text gets the share of toxic ones.
    """
    labels = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = most / max(1, labels.count())
    sample = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = [re.compile(rf"(?i)\b(?:{'|'.join(words.split())})\b") for words in LEXICONS]
        voters = [*lexicons, *map(re.compile, PATTERNS)]
        for batch, data, offsets in text_slices(batches, "text"):
            owner, feature = _features(data, offsets)
            held = np.unique(owner << _BITS | feature)
            ends = np.searchsorted(held >> _BITS, np.arange(batch.num_rows + 1))
            numbers = (held & ((1 << _BITS) - 1)).astype(np.int32)
            lists = pa.array([numbers[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())
            votes = [[int(bool(v.search(t or ""))) for v in voters] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists, pa.array(votes, pa.list_(pa.int32()))], ["toxic", "features", "votes"])

    # The sample is bounded by ``most``, so it may be sent to every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int")).mapInArrow(describe, "toxic int, features binary, votes array<int>").toPandas()
    reviewed = rows["toxic"].to_numpy(dtype=float)
    if len(rows) == 0 or reviewed.min() == reviewed.max():
        return np.zeros(1 << _BITS, dtype=np.float32), float(np.log((reviewed.sum() + 0.5) / (len(rows) - reviewed.sum() + 0.5)))
    feature = np.frombuffer(b"".join(rows["features"]), dtype=np.int32)
    owner = np.repeat(np.arange(len(rows)), [len(f) // 4 for f in rows["features"]])
    toxic, clean = (np.bincount(feature[reviewed[owner] == y], minlength=1 << _BITS) for y in (1, 0))
    odds = (toxic + 0.1) / (reviewed.sum() + 1) / ((clean + 0.1) / (len(rows) - reviewed.sum() + 1))
    collected = (toxic >= 3) & (odds > 20)
    votes = np.zeros((len(rows), _COLLECTED_VOTERS))
    said = collected[feature]
    votes[owner[said], feature[said] % _COLLECTED_VOTERS] = 1
    label = posterior_labels(np.hstack([np.array(rows["votes"].tolist()), votes]), reviewed)
    return _linear_weights(owner, feature, label)


def scored(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of every text; a null or empty text gets the score of no evidence."""
    weights, bias = model
    used = weights != 0

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            owner, feature = _features(data, offsets)
            some = used[feature]
            held = np.unique(owner[some] << _BITS | feature[some])
            total = np.bincount(held >> _BITS, weights[held & ((1 << _BITS) - 1)], minlength=batch.num_rows) + bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a quarter of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold``); trained without held-out rows."""
    model = train(documents, labels.filter(~is_held_out(F.col("doc_id"))))
    result = scored(documents, model)
    return result.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``documents`` without those predicted toxic."""
    bad = toxicity_scores(documents, labels, threshold).filter("predicted = 1").select("doc_id").distinct()
    return documents.join(bad, "doc_id", "left_anti").select(*documents.columns)
