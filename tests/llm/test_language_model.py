import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysentry.llm.language_model import STEPS, CountFilter, language_model_scores

SPACE = " \t\n\x0b\x0c\r"


def tokens(text):
    plain = "".join(" " if c in SPACE else chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in plain.split(" ") if w] + [None]


@pytest.fixture(scope="module")
def docs():
    # Made-up texts over few words, where one mostly follows the other.
    draw = random.Random(3)
    out = []
    for k in range(120):
        text, word = [], 0
        for _ in range(draw.randint(0, 60)):
            word = (word * 3 + 1) % 17 if draw.random() < 0.8 else draw.randrange(17)
            text.append(f"{'W' if draw.random() < 0.3 else 'w'}{word}é")
        out.append((k, draw.choice([" ", "\n", " \t"]).join(text)))
    return out + [(200, None), (201, ""), (203, "  "), (None, "w1é w4é"), (206, "unseen w1é"), (7, docs_text := "w1é " * 30_000), (7, docs_text)]


def expected(docs, weight):
    trained = [tokens(t) for k, t in docs if k is None or k % 3 != 2]
    count = Counter(w for t in trained for w in t)
    pairs = Counter(p for t in trained for p in zip([None, *t[:-1]], t, strict=True))
    total, distinct = sum(count.values()), len(count)
    rows = []
    for k, text in docs:
        t = tokens(text)
        alone = [(count[w] + 1) / (total + distinct + 1) for w in t]
        near = [STEPS[np.searchsorted(STEPS, n, "right") - 1] if (n := pairs[p]) else 0 for p in zip([None, *t[:-1]], t, strict=True)]
        score = sum(math.log10((n + weight * a) / (count[v] + weight)) for n, a, v in zip(near, alone, [None, *t[:-1]], strict=True))
        rows.append((k if k is not None else -1, bool(k is not None and k % 3 == 2), len(t), sum(count[w] > 0 for w in t), total, sum(map(math.log10, alone)), score))
    return sorted(rows)


@pytest.mark.parametrize("range_bytes", [1 << 30, 100_000])
def test_scores_equal_plain_sums(spark, docs, range_bytes):
    documents = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, digest string")
    got = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in language_model_scores(documents, F.col("doc_id") % 3 == 2, 20.0, range_bytes).collect())
    want = expected(docs, 20.0)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
    # Few of the absent pairs seem present, which can only raise a score.
    different = [k for k, (a, b) in enumerate(zip(got, want, strict=True)) if a[6] != pytest.approx(b[6])]
    assert all(got[k][6] > want[k][6] for k in different) and len(different) <= 6
    unseen = [r for r in got if r[1] and r[2] > 10]
    assert sum(r[6] for r in unseen) > 0.7 * sum(r[5] for r in unseen)


def test_no_documents_give_no_rows(spark):
    assert language_model_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0


def test_filter_returns_counts_rounded_down_and_few_false_ones():
    draw = np.random.RandomState(1)
    items = np.unique(draw.randint(1, 1 << 62, 60_000).astype(np.uint64))
    counts = np.minimum(draw.zipf(1.6, len(items)), 1 << 40).astype(np.int64)
    section = items % np.uint64(64)
    sections = [CountFilter.section(items[section == k], counts[section == k]) for k in range(64)]
    found = CountFilter(np.concatenate(sections), [len(s) for s in sections])
    got = found.counts(items)
    down = STEPS[np.searchsorted(STEPS, counts, "right") - 1]
    assert (got >= down).all() and (got == down).mean() > 0.98
    absent = draw.randint(1, 1 << 62, 100_000).astype(np.uint64) | np.uint64(1 << 63)
    assert (found.counts(absent) > 0).mean() < 0.015
