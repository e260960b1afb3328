import random
from collections import Counter

import numpy as np
import pytest

from skysentry.llm import repeats
from skysentry.llm.repeats import without_repeats
from skysentry.llm.suffixes import agrees_with_previous, sorted_suffixes
from skysentry.session import stored


def by_force(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    result = []
    for d in data:
        gone = set()
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone.update(range(i, i + width))
        result.append((len(d), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(d) if i not in gone)))
    return result


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\x00ab", b"abcde"])
def test_suffixes_are_sorted_as_by_comparison(letters):
    rng = random.Random(5)
    for _ in range(60):
        text = bytes(rng.choice(letters) for _ in range(rng.randint(9, 300)))
        data, starts = np.frombuffer(text, dtype=np.uint8), np.arange(len(text) - 8)
        order = sorted_suffixes(data, starts, 9)
        found = [text[i : i + 9] for i in order]
        assert sorted(order) == starts.tolist() and found == sorted(found)
        assert agrees_with_previous(data, order, 9).tolist() == [False, *(a == b for a, b in zip(found, found[1:]))]


@pytest.mark.parametrize("part_rows", [4000, 2])
def test_repeats_match_brute_force(spark, part_rows):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(3, 60)))
    shared = [word() * 2 for _ in range(6)]
    texts = ["".join(rng.choice([word(), word(), rng.choice(shared)]) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    texts += [None, "", "short", "z" * 500, "yz" * 90, texts[0], texts[0], texts[1] + "!"]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(5)
    found = {r["doc_id"]: (r["n_bytes"], sum(s["last"] - s["first"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in without_repeats(rows, 30, part_rows).collect()}
    assert [found[i] for i in range(len(texts))] == by_force(texts, 30)


def test_short_periodic_runs_match_brute_force(spark):
    # Each run stands in one text only and is hardly longer than a string, so it can only repeat itself.
    rng = random.Random(12)
    other = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(50)))
    runs = [("".join(rng.choice("klmnopqrst") for _ in range(period)) * 60)[:size] for period in (1, 2, 3, 7, 15, 23, 29) for size in range(30, 60, 3)]
    texts = [other() + run + other() for run in runs]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_bytes"], sum(s["last"] - s["first"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in without_repeats(rows, 30).collect()}
    assert [found[i] for i in range(len(texts))] == by_force(texts, 30)


def test_common_passage_is_compared_without_a_row_for_each_string(spark, monkeypatch):
    # A passage in many contexts: every text cuts it at other places and goes on differently.
    rng = random.Random(13)
    other = lambda size: "".join(rng.choice("abcdefghij") for _ in range(size))
    passage = other(90)
    texts = [other(60) + passage[rng.randrange(9) : 90 - rng.randrange(9)] + other(60) for _ in range(400)]
    written = {}

    def counted(frame, name):
        result = stored(frame, name)
        written[name] = max(written.get(name, 0), result.count())
        return result

    monkeypatch.setattr(repeats, "stored", counted)
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_bytes"], sum(s["last"] - s["first"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in without_repeats(rows, 60, 50).collect()}
    assert [found[i] for i in range(len(texts))] == by_force(texts, 60)
    assert written["repeat-spans"] <= 4 * len(texts)
    assert written["repeat-crowded-keys"] > 0


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
