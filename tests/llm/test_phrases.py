"""Phrase mining against counting every phrase of every piece one by one."""

import random
import re
from collections import Counter, defaultdict

from racelake.llm import phrases


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def counted(documents):
    """All phrases of 1 to 5 words per language, and the number of words."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in documents:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                for i in range(len(found) - size + 1):
                    counts[lang][tuple(found[i : i + size])] += 1
    return counts, words


def contains(longer, phrase):
    return any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))


def expected(documents, least, best):
    counts, words = counted(documents)
    rows = []
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        scored = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and n >= a and contains(q, phrase) for q, n in candidates.items()):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * words[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(rows)


def test_equals_counting_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MIN_COUNT", 4)
    monkeypatch.setattr(phrases, "BEST", 60)
    pick = random.Random(3)
    words = ["a", "b", "B", "the", "The", "É", "é", "of", "x\x00y", "z z", "#1", "\u2028"]
    ends = [" ", "  ", "\t", ", ", ".", " ! ", "\n", "\r\n", " "]
    texts = ["".join(pick.choice(words) + pick.choice(ends[: pick.choice([2, 9])]) for _ in range(pick.randrange(60))) for _ in range(150)]
    texts += ["new york city hall " * 7, "a a a a a a a a a a", "", None, " \t ", "...", "word " * 5000] + ["same text, twice over"] * 9
    documents = [(pick.choice(["en", "fr", None, ""]), text) for text in texts]
    rows = spark.createDataFrame([(lang, text, 1) for lang, text in documents], "lang string, text string, n int").repartition(3)
    found = phrases.collocations(spark, rows)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(documents, 4, 60)
    assert phrases.collocations(spark, rows.limit(0)).count() == 0


def test_shards_bitmaps_and_merging_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MIN_COUNT", 3)
    pick = random.Random(5)
    documents = [("en", " ".join(pick.choices("abcdefg", k=40))) for _ in range(60)]
    rows = spark.createDataFrame(documents, "lang string, text string").coalesce(1)
    whole = sorted(map(tuple, phrases.collocations(spark, rows).collect()))
    assert whole == expected(documents, 3, 2000)
    monkeypatch.setattr(phrases, "SHARD_WORDS", 100)
    monkeypatch.setattr(phrases, "FILTER_BITS", 8)
    assert sorted(map(tuple, phrases.collocations(spark, rows).collect())) == whole
    monkeypatch.setattr(phrases, "MERGED_BYTES", 2000)
    assert sorted(map(tuple, phrases.collocations(spark, rows).collect())) == whole


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r, n = 10**13 - 1, 10**13 + 7, 10**13 + 9, 9 * 10**15 + 1
    row = spark.createDataFrame([(a, l, r, n)], "a long, l long, r long, n long")
    assert row.select(phrases.exact_score("a", "l", "r", "n")).first()[0] == 1000 * a * n // (l * r)
