"""The words a worker remembers stay within a bound in bytes, whatever the texts hold."""

import random
import sys

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from racelake.llm.token_counts import PIECE_MODEL, PrefixCounter
from racelake.llm.tokens import WORD_MODEL, WordMemory, WordTokenizer, tokenizer_file


def texts_without_spaces(seed):
    """Made-up texts whose words are as long as sentences."""
    pick = random.Random(seed)
    return ["".join(pick.choices("天地玄黄宇宙洪荒日月盈昃", k=300)) + " word" for _ in range(400)]


def remembered(memory):
    """Measured size of all keys and values."""
    size = sys.getsizeof(memory)
    for word, known in memory.items():
        size += sys.getsizeof(word) + sys.getsizeof(known) + (sum(map(sys.getsizeof, known)) if isinstance(known, tuple) else 0)
    return size


def test_long_words_are_bounded_by_bytes():
    bound = 3_000_000
    ids, counter = WordTokenizer(tokenizer_file(WORD_MODEL)), PrefixCounter(tokenizer_file(PIECE_MODEL))
    ids.memory.bound = counter.memory.bound = bound
    library, pieces = Tokenizer.from_file(tokenizer_file(WORD_MODEL)), SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    for seed in range(6):
        texts = texts_without_spaces(seed)
        found = [len(i) // 4 for i in ids.texts([t.encode() for t in texts])]
        assert found == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
        words = [counter.words(t.encode()) for t in texts]
        counter.memory.meet(words)
        assert [counter.total(w) for w in words] == [len(pieces.encode(t)) for t in texts]
        assert remembered(ids.memory) < bound and remembered(counter.memory) < bound


def test_frequent_words_stay_and_new_ones_are_learned_in_groups():
    groups = []
    memory = WordMemory(lambda words: groups.append(len(words)) or [w.upper() for w in words], 400_000)
    memory.meet([[b"often", b"%d" % i] for i in range(900)])
    memory.meet([[b"often", b"new %d" % i] for i in range(900)])
    assert b"often" in memory and b"7" not in memory and len(memory) == 901
    memory.meet([[b"%03d" % i * 100_000 for i in range(9)]])
    assert groups[-1] < 9 and memory[b"003" * 100_000] == b"003" * 100_000
