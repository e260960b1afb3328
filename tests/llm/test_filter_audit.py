from itertools import permutations

from skysentry.llm.filter_audit import filter_interactions

# Made-up texts: each fails other filters; some are copies, also across languages.
PLAIN = " ".join(f"word{k}" for k in range(210))
DOCS = [
    (1, PLAIN, "en"), (2, PLAIN, "en"), (3, PLAIN, "de"), (4, None, None), (5, "", "en"), (6, "SHORT & LOUD", "en"),
    (7, "a b " * 150, "en"), (8, "a b " * 150, "de"), (9, PLAIN + " 100%", "de"), (10, PLAIN.upper(), "en"), (11, "Ünï cöde\x0bX", "en"),
    (12, "a b " * 150 + "|", "en"), (13, "  ", None), (14, "word " * 5000, "fr"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (5, 1, None), (6, None, 1), (9, 1, 0), (10, 0, 0), (14, 1, 1), (99, 1, 1)]


def failures(docs):
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    found = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": first[text] != doc_id}
        found.setdefault(lang or "", {})[doc_id] = {name for name, failed in fails.items() if failed}
    return found


def test_all_orders_equal_applying_the_filters_one_by_one(spark):
    documents = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_interactions(documents, labels).collect()}
    good, toxic = {d for d, q, _ in LABELS if q == 1}, {d for d, _, t in LABELS if t == 1}
    expected = {}
    for part, fails in failures(DOCS).items():
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(fails)
            for step, name in enumerate(order, 1):
                failing = {d for d in fails if name in fails[d]}
                gone = left & failing
                left -= gone
                shares[name] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing - gone), sum(fails[d] == {name} for d in fails), len(gone & good), len(gone & toxic))
        for (p, order, step), row in expected.items():
            if p == part:
                expected[p, order, step] = (*row, shares[order[step - 1]])
    assert got == expected


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(documents, labels).count() == 0
