"""The filter audit against running every chain of filters over every document."""

import random
import re
from itertools import permutations

from racelake.llm import filter_audit


def expected(documents, labels):
    """Rows of every part, from lists of (doc_id, text, source) and {doc_id: (quality, toxic)}."""
    first = {}
    for doc_id, text, _ in documents:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def failed(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < doc_id,
        }
        return {name for name, fails in tests.items() if fails}

    parts = {}
    for doc_id, text, source in documents:
        parts.setdefault(source or "", []).append((failed(doc_id, text or ""), *labels.get(doc_id, (0, 0))))
    rows = []
    for part, found in parts.items():
        steps = []
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                fails = sum(name in d[0] for d in found)
                steps.append((
                    part, "".join(order), step, len(left), len(out), fails - len(out), sum(d[0] == {name} for d in found),
                    sum(d[1] == 1 for d in out), sum(d[2] == 1 for d in out),
                ))
        rows += [(*s, sum(t[4] for t in steps if t[1][t[2] - 1] == s[1][s[2] - 1])) for s in steps]
    return sorted(rows)


def test_equals_running_every_chain(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_IDS", 50)
    pick = random.Random(8)
    words = [f"w{i}" for i in range(200)] + ["Big", "SHOUT", "$5", "é|", "x y"]
    texts = [" ".join(pick.choices(words[: pick.choice([20, 90, 205])], k=pick.randrange(130))) for _ in range(90)] + [None, "", " \t\n", "w " * 30_000]
    ids = pick.sample(range(-100, 900), 300)
    documents = [(i, pick.choice(texts), pick.choice(["web", "web", "books", "", None])) for i in ids]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in pick.sample(ids, 150)} | {5000: (1, 1)}
    rows = spark.createDataFrame([(*d, 7) for d in documents], "doc_id long, text string, source string, marks int").repartition(4)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark, rows, marks)
    assert sorted(map(tuple, found.collect())) == expected(documents, labels)
    assert filter_audit.audit_filters(spark, rows.limit(0), marks).count() == 0


def test_repeated_rows_and_rows_without_id(spark):
    rows = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "b", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(2, 1, 0), (2, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark, rows, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (found.kept, found.removed, found.good_lost) == (1, 1, 1)
