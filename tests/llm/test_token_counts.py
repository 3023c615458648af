"""Counts of every prefix against the library's own encoding of that prefix."""

import random

from sentencepiece import SentencePieceProcessor

from racelake.llm.token_counts import PIECE_MODEL, PrefixCounter, token_counts
from racelake.llm.tokens import tokenizer_file

# Made-up texts with what the model treats specially.
TEXTS = [
    "The quick brown fox, jumping; over 12345 lazy dogs!", "  two  spaces   and\n\nlines\t tabs \r\n", "</s><s><unk> <0x0A> [INST]",
    "▁under▁ ▁", "日本語のテスト 한국어 ① ﬁ", "😀👍🏽 é é ß", "", " ", "    ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 3, "a\x00b\x85c d　e",
    "antidisestablishmentarianism unbelievablenesses", "= = == === ==== ----- ______ ////",
]


def test_every_prefix_has_the_library_s_count():
    path = tokenizer_file(PIECE_MODEL)
    library, counter = SentencePieceProcessor(model_file=path), PrefixCounter(path)
    pick = random.Random(6)
    mixed = ["".join(pick.choices("aehinorst  \n.,Té▁", k=120)) for _ in range(60)]
    for text in TEXTS + mixed:
        words = counter.words(text.encode())
        counter.memory.meet([words])
        expected = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefix_counts(words).tolist() == expected
        assert counter.total(words) == expected[-1]


def test_counts_and_cuts_of_documents(spark):
    path = tokenizer_file(PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    texts = dict(enumerate(TEXTS + [None, "long text, " * 20_000]))
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(0, TEXTS[0], 1)], "doc_id long, text string, n_tokens int")
    found = token_counts(rows, path, 12).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 12)
        assert len(library.encode(text[: r.fitting_chars])) <= 12 and (n > 12 or r.fitting_chars == len(text))
    kept = token_counts(rows.where("doc_id = 0"), path, 12, keep_prefixes=True).first()
    assert len(kept.prefix_tokens) == len(TEXTS[0]) + 1
    assert token_counts(rows.limit(0), path, 12).count() == 0
