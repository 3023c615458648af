"""Token ids of whole texts, found word by word.

A tokenizer that drops white space and never joins words gives a text the ids of its
words, one after the other. Each worker keeps the ids of words it has met, so frequent
words are encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .batches import by_size, rows_by_size, utf8

# Memory, about, that a worker's known words take. Beyond it, only those in use stay.
REMEMBERED_BYTES = 100_000_000
# Bytes of new words learned in one go.
LEARNED_AT_ONCE = 250_000
WORD_MODEL = "word_bpe_49k.json"
END_OF_WORD = "</w>"
_AFTER_LETTER = re.compile(rb"(?<=[a-z])(?=[.,;:!?])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemory(dict):
    """What `learn` returns for each word, remembered up to a bound in bytes."""

    def __init__(self, learn: Callable[[list[bytes]], Iterable], bound: int = REMEMBERED_BYTES) -> None:
        self.learn, self.bound, self.held = learn, bound, 0

    @staticmethod
    def cost(words: Iterable[bytes]) -> int:
        """Memory that words take with what is learned of them: at most about five bytes
        for each of theirs, and the objects around them."""
        sizes = list(map(len, words))
        return 200 * len(sizes) + 6 * sum(sizes)

    def meet(self, texts: list[list[bytes]]) -> None:
        """Makes sure that every word of the texts is present; learns new ones in order."""
        words = set().union(*texts)
        unknown = sorted(words.difference(self))
        new = self.cost(unknown)
        if self.held + new > self.bound:
            # Words met again now are the frequent ones.
            kept = {word: self[word] for word in words.intersection(self)}
            self.clear()
            self.update(kept)
            self.held = self.cost(kept)
        for rows in rows_by_size(list(map(len, unknown)), LEARNED_AT_ONCE):
            some = unknown[rows]
            self.update(zip(some, self.learn(some)))
        self.held += new


class WordTokenizer:
    """Ids of words as little-endian 32-bit numbers."""

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        self.memory = WordMemory(self.encode)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Words of letters give one run of pieces each, so one call encodes them all."""
        texts = list(map(bytes.decode, words))
        plain, rest = [t for t in texts if t.isalpha()], [t for t in texts if not t.isalpha()]
        plain_ids, rest_ids = iter(self._encode_letters(plain)), iter(self._encode_each(rest))
        return [next(plain_ids if t.isalpha() else rest_ids) for t in texts]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.library.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        stops = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(stops) != len(words):  # the library takes some letter for something else
            return self._encode_each(words)
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        """Parts that are encoded on their own. The library ignores case and parts letters
        from what follows them; only its special tokens must stay as they are."""
        return _AFTER_LETTER.sub(b" ", text if b"<|" in text else text.lower()).split()

    def texts(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of whole texts."""
        words = [self.words(text) for text in texts]
        self.memory.meet(words)
        for text in words:
            yield b"".join(map(self.memory.__getitem__, text))


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, with what it remembers."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document: its ids and end_id in pieces
    of `capacity`, the last one shorter. ids holds little-endian unsigned 32-bit numbers;
    null and empty texts are the end_id alone."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, end, step = word_tokenizer(tokenizer), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in by_size(batches):
            whole = (text + end for text in library.texts(utf8(batch, "text")))
            cut = [[ids[i : i + step] for i in range(0, len(ids), step)] for ids in whole]
            counts = [len(pieces) for pieces in cut]
            doc_ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(cut)), counts)))
            piece = np.concatenate([np.arange(n) for n in counts])
            ids = [p for pieces in cut for p in pieces]
            length = np.array([len(p) // 4 for p in ids], np.int64)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")
