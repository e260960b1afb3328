import random
import re
from collections import Counter

import numpy as np
import pytest

from skysentry.llm.source_divergence import ranked_terms, source_divergence, term_counts
from skysentry.llm.transducers import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected_rows(docs, least, best=10):
    groups, held = {}, {}
    for text, lang, source in docs:
        lang, source, found = lang or "", source or "", plain_terms(text)
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(found)
        held.setdefault(lang, Counter()).update(set(found))
    rows = set()
    for lang, sources in groups.items():
        terms = [t for t, n in held[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in terms)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

        share = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(sum((share[s][t] - share[o][t]) ** 2 // (share[s][t] + share[o][t]) for t in terms), o) for o in sources if o != s]
            tops = [((share[s][t] - whole[t]) ** 2 // (share[s][t] + whole[t]), t) for t in terms if sources[s][t] and share[s][t] > whole[t]]
            for part, values, limit in (("pair", pairs, None), ("term", tops, best)):
                ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:limit]
                rows |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)}
    return rows


@pytest.fixture(scope="module")
def docs():
    # Made-up texts; 'xx' has no vocabulary, 'de' has one source, 'en' a hot one.
    draw = random.Random(5)
    terms = ["the", "The", "Straße", "straße", "é", "日本", "zebra", "a", "ab", "abc", "b\U0001F600", "İx", "zz", "Ab"]
    out = []
    for k in range(160):
        lang = draw.choice(["en", "en", "fr", None, "de"])
        source = "only" if lang == "de" else draw.choice(["s1", "s1", "s1", "s2", "Ü", None])
        weights = [1 + (hash_k * (len(source or "") + 3)) % 7 for hash_k in range(len(terms))]
        out.append((draw.choice([" ", "1", "\n", "_", "-"]).join(draw.choices(terms, weights, k=draw.randint(0, 12))), lang, source))
    return out + [(None, "en", "empty"), ("", "xx", "a"), ("rare words", "xx", "b"), ("word " * 20_000, "en", "s2")]


@pytest.mark.parametrize(("least", "block"), [(10, 1024), (3, 4)])
def test_equals_a_plain_count(spark, docs, least, block):
    documents = spark.createDataFrame([(k, *d, "x") for k, d in enumerate(docs)], "doc_id long, text string, lang string, source string, term string")
    got = [tuple(r) for r in source_divergence(documents, least, block=block).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_rows(docs, least)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_a_vocabulary_of_several_readings_counts_the_same(spark, docs):
    documents = spark.createDataFrame(docs, "text string, lang string, source string")
    terms = ranked_terms(documents, 3)
    assert sorted(term_counts(documents, terms, block=3, together=1).collect()) == sorted(term_counts(documents, terms).collect())


def test_transducer_is_minimal_and_returns_ranks():
    draw = random.Random(1)
    for _ in range(50):
        terms = sorted({bytes(draw.choices(b"abc\xc3", k=draw.randint(1, 6))) for _ in range(draw.randint(0, 30))})
        probes = terms + [bytes(draw.choices(b"abc\xc3", k=draw.randint(1, 7))) for _ in range(30)]
        built = Transducer.from_bytes(Transducer.build(terms).to_bytes())
        lengths = np.array([len(p) for p in probes])
        starts = np.cumsum(lengths) - lengths
        assert built.ranks(np.frombuffer(b"".join(probes), dtype=np.uint8), starts, starts + lengths).tolist() == [terms.index(p) if p in terms else -1 for p in probes]
        endings = {frozenset(t[len(start) :] for t in terms if t.startswith(start)) for term in terms for start in (term[:k] for k in range(len(term) + 1))}
        assert built.states == max(1, len(endings))
