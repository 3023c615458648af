"""Passage removal against a direct search of every window."""

import random

import pytest

from racelake.llm.substrings import without_repeats


def plain_removal(texts, min_words):
    """Kept words and removed count per document, from a table of all windows."""
    words = {d: (t or "").encode().split() for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - min_words + 1):
            first.setdefault(tuple(words[d][i : i + min_words]), d)
    out = {}
    for d, w in words.items():
        covered = set()
        for i in range(len(w) - min_words + 1):
            if first[tuple(w[i : i + min_words])] < d:
                covered.update(range(i, i + min_words))
        out[d] = (len(w), len(covered), b" ".join(x for i, x in enumerate(w) if i not in covered).decode())
    return out


def made_up_texts(seed, vocabulary):
    pick = random.Random(seed)
    new = lambda n: [f"w{pick.randrange(vocabulary)}" for _ in range(n)]
    passages = [new(n) for n in (49, 50, 51, 90, 200)]
    texts = {}
    for d in range(60):
        parts = [new(pick.randrange(0, 80))]
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            cut = pick.randrange(0, len(passage) // 2)
            parts += [passage[cut:] if pick.random() < 0.5 else passage, new(pick.randrange(0, 30))]
        texts[d] = " ".join(w for part in parts for w in part)
    for d in range(60, 75):
        texts[d] = texts[d - 50].replace(" ", "\n ")
    return texts | {90: None, 91: "", 92: "  ", 93: "de " * 400, 94: "de " * 60, 95: "a b " * 100, 96: "é\x85ü " * 55, 97: "é\x85ü " * 54}


@pytest.mark.parametrize("vocabulary", [100_000, 2])
def test_matches_a_search_of_every_window(spark, vocabulary):
    texts = made_up_texts(vocabulary, vocabulary)
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(spark, rows).collect()}
    assert found == plain_removal(texts, 50)
    assert sum(n for _, n, _ in found.values()) > 1000


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"x{i}" for i in range(60))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text + " end")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed, r.kept[-3:]) for r in without_repeats(spark, rows).collect())
    assert found == [(0, 0, "x59"), (1, 0, "x59"), (1, 0, "x59"), (2, 60, "end")]
    assert without_repeats(spark, rows.limit(0)).count() == 0
