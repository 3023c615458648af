"""Packing: every piece has a place, no sequence overlaps, and few sequences are used."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from racelake.llm.packing import pack, plan_places, sequences
from racelake.llm.tokens import WORD_MODEL, WordTokenizer, token_pieces, tokenizer_file

# Made-up texts with what tokenizers treat specially.
TEXTS = [
    "Hello, World! it's DON'T they'll", "<|endoftext|> a<|startoftext|>b 's", "É é é Σίσυφος ΟΔΟΣ İstanbul ß ẞ", "日本語 テスト 123 4x5",
    " ́a \x1c b\x85c　d ​", "a_b-c (d) [e] $%^ ... ,,, .!?", "\x00 \x7f 😀👍🏽 ǅ ª º ²", "", " ", "word " * 9000, "ﬁ ﷺ ᾳ 한글 각",
]


def test_words_give_the_ids_of_the_whole_text():
    path = tokenizer_file(WORD_MODEL)
    library, ours = Tokenizer.from_file(path), WordTokenizer(path)
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in ours.texts([t.encode() for t in TEXTS])]
        assert found == [e.ids for e in library.encode_batch(TEXTS, add_special_tokens=False)]


def plain_best_fit(counts, capacity):
    """Sequences used when pieces go one by one, longest first, into the tightest gap."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                rooms.append(capacity - length)
            else:
                rooms[rooms.index(room)] = room - length
    return len(rooms)


def test_plan_fills_few_sequences_without_overlap():
    pick = random.Random(2)
    for capacity in (10, 97, 4096):
        for _ in range(20):
            counts = {pick.randrange(1, capacity + 1): pick.choice([1, 2, 7, 60]) for _ in range(pick.randrange(1, 60))}
            used, placed = {}, {}
            for p in plan_places(counts, capacity):
                assert p.rank == placed.get(p.length, 0)
                placed[p.length] = p.rank + p.sequences * p.copies
                for s in range(p.first, p.first + p.sequences):
                    assert used.get(s, 0) == p.offset
                    used[s] = p.offset + p.copies * p.length
            assert placed == counts and max(used.values()) <= capacity
            assert len(used) <= plain_best_fit(counts, capacity)


def test_packs_every_document(spark):
    pick = random.Random(4)
    texts = dict(enumerate(TEXTS + [None] + [" ".join(pick.choices(["alpha", "beta", "gamma,"], k=pick.randrange(700))) for _ in range(300)]))
    rows = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, offset int").repartition(5)
    placed = pack(spark, token_pieces(rows, os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL), 512, 1), 512)
    library = Tokenizer.from_file(tokenizer_file(WORD_MODEL))
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(placed).collect()}
    back = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        back.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset : r.offset + r.length])
    assert back == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    assert sum(map(len, whole.values())) == sum(map(len, back.values())) and max(map(len, whole.values())) <= 512
    assert pack(spark, token_pieces(rows.limit(0), tokenizer_file(WORD_MODEL), 512, 1), 512).count() == 0
