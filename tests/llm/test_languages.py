"""Language identification: the best path against all paths, held-out accuracy, odd rows."""

import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from racelake.llm import queries
from racelake.llm.languages import OUT_OF_SCRIPT, TRIGRAMS, best_languages, document_languages, identify_languages, learn_languages


def test_path_is_the_best_of_all():
    pick = np.random.default_rng(1)
    lengths = np.array([5, 0, 7, 1, 7])
    scores, starts = pick.normal(0, 2, (20, 3)), np.cumsum(lengths) - lengths
    found = best_languages(scores, starts, lengths, 1.5)
    value = lambda path, s: sum(s[range(len(path)), path]) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for start, n in zip(starts, lengths):
        if n:
            own = scores[start : start + n]
            assert np.isclose(value(found[start : start + n].tolist(), own), max(value(p, own) for p in product(range(3), repeat=int(n))))


def test_word_scores_match_the_plain_version(spark):
    texts = {"de": "das haus und das boot", "el": "το σπίτι", "en": "the house and the boat"}
    model = learn_languages(spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string"))
    trigrams = lambda word: [f" {word} ".encode()[i : i + 3] for i in range(len(word.encode()))]
    seen = {lang: [t for word in text.split() for t in trigrams(word)] for lang, text in texts.items()}

    def plain(word):
        scores = {lang: sum(np.log((1 + own.count(t)) / (TRIGRAMS + len(own))) for t in trigrams(word)) for lang, own in seen.items()}
        written = {"el"} if word[0] > "\u0370" else {"de", "en"}
        return [scores[lang] - max(scores.values()) if lang in written else OUT_OF_SCRIPT for lang in sorted(texts)] + [len(word)]

    words = ["haus", "the", "boat", "a", "σπίτι", "und", "horse"]
    for some in (words, words[::-1], words[2:3]):  # whatever words stand beside it
        found = [np.frombuffer(scores, np.float32) for scores in model.word_scores([word.encode() for word in some])]
        assert np.allclose(found, [plain(word) for word in some], atol=1e-3)


def test_mistaken_labels_do_not_widen_the_model(spark):
    rows = [(i, "the house and the garden", "en") for i in range(5)] + [(9, "das haus und der garten", "de")] * 3
    rows += [(100 + i, "the house", f"mistake {i}") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table, max_languages=3)
    assert model.languages == ["de", "en", "mistake 0"] and model.scores.shape == (TRIGRAMS, 3)
    assert identify_languages(spark, table, learn_languages(table)).where("lang_pred is not null").count() == len(rows)


def test_equal_and_very_long_texts(spark):
    known = spark.createDataFrame([(1, "same words", "xx"), (2, "same words", "aa")], "doc_id long, text string, lang string")
    odd = [(3, "same words"), (3, "same words"), (4, "same" * 500_000), (5, "same words " * 200_000)]
    found = identify_languages(spark, spark.createDataFrame(odd, "doc_id long, text string"), learn_languages(known)).drop("spans").collect()
    assert sorted(map(tuple, found)) == [(i, "aa", 1.0) for i, _ in odd]


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = queries.languages_of_documents(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == 10_000 and right > 0.99


def test_mixed_texts_scripts_and_odd_rows(spark):
    english, greek = "the house and the garden of that man with the other one ", "το σπίτι και ο κήπος του άλλου ανθρώπου με την πόρτα "
    german = "das haus und der garten von dem mann mit der anderen frau "
    known = [(i, text * 5, lang, 0.0) for i, (text, lang) in enumerate([(english, "en"), (greek, "el"), (german, "de")] * 4)]
    odd = [(100, english * 3 + german * 3, None, 0.0), (101, None, "en", 0.0), (102, "12 !? …", None, 0.0), (103, "το σπίτι", None, 0.0), (104, "", None, 0.0), (105, "один два", None, 0.0)]
    rows = spark.createDataFrame(known + odd, "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in document_languages(spark, rows, F.col("doc_id") >= 100).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in known)
    assert [(s.start, s.words, s.lang) for s in found[100].spans] == [(0, 36, "en"), (36, 36, "de")]
    assert [found[i].lang_pred for i in (101, 102, 103, 104)] == ["und", "und", "el", "und"]
    assert found[105].lang_pred in ("en", "el", "de") and 0 < found[105].score <= 1
    assert document_languages(spark, rows.limit(0), F.lit(False)).count() == 0
