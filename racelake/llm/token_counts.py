"""Token counts of every prefix of a text, under a byte-pair sentencepiece model.

The tokens of a prefix are those of a shorter prefix and one more token. Which one follows
from the last token of the shorter prefix: of all tokens that end at a character exactly
one stands beside the token before it in an encoding. So one pass over a text gives the
exact count at every character, which answers how many tokens a text has, whether it fits
a budget and where to cut it, without encoding anything again.

Pieces never continue after a space or across a line break, so words are counted on their
own, and each worker keeps the counts of words it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .batches import by_size, utf8
from .tokens import WordMemory

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how the model writes a space
REMEMBERED_PAIRS = 1_000_000
MISSING: dict[str, bool] = {}  # stands for what no piece ends with
_WORDS = re.compile(rb" +[^ \n]*|\n|[^ \n]+")


class PrefixCounter:
    def __init__(self, model_file: str) -> None:
        library = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(library.get_piece_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.rank = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        joined = [piece for piece in self.rank if len(piece) > 1]
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in joined) or {c for p in joined for c in p} - self.rank.keys():
            raise ValueError(f"{model_file}: pieces continue after a space or a line break, or hold unknown characters")
        # For each ending of a piece, whether it is a piece that can stand behind another
        # one; endings that are no pieces stand behind none.
        self.behind: dict[str, dict[str, bool] | None] = {piece[i:]: None for piece in self.rank for i in range(len(piece))}
        self.behind.update((piece, {}) for piece in self.rank)
        self.pairs = 0
        self.latest: tuple[str, list[str], list[int]] = ("", [""], [0])
        self.memory = WordMemory(lambda words: map(self._remembered, words))

    def _merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: joins the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _adjacent(self, before: str, piece: str) -> bool:
        """Whether an encoding can have these two pieces side by side; '' is a start."""
        if self.pairs >= REMEMBERED_PAIRS:
            self.behind.update((piece, {}) for piece in self.rank)
            self.pairs = 0
        found = self._merged(before + piece) == ([before, piece] if before else [piece])
        self.behind[piece][before] = found
        self.pairs += 1
        return found

    def word_counts(self, word: str) -> list[int]:
        """Tokens of the word's first 1, 2, ... characters. What it shares with the word
        counted before is not counted again."""
        (latest, last, counts), behind, same = self.latest, self.behind, 0
        for one, other in zip(word, latest):
            if one != other:
                break
            same += 1
        del last[same + 1 :], counts[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            start = end - 1
            while start >= 0:
                piece = word[start:end]
                befores = behind.get(piece, MISSING)
                if befores is MISSING:
                    start = -1
                    break
                if befores is not None:
                    fits = befores.get(last[start])
                    if self._adjacent(last[start], piece) if fits is None else fits:
                        break
                start -= 1
            if start < 0:  # a character without a piece: one token for each of its bytes
                last.append("")
                counts.append(counts[-1] + len(word[end - 1].encode()))
            else:
                last.append(piece)
                counts.append(counts[start] + 1)
        self.latest = word, last, counts
        return counts[1:]

    def _remembered(self, word: bytes) -> tuple[int, bytes]:
        counts = self.word_counts(word.decode().replace(" ", SPACE))
        return counts[-1], array("I", counts).tobytes()

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        """The parts of a text that are encoded on their own; the model puts a space in
        front of a text."""
        return _WORDS.findall(b" " + text.replace(SPACE.encode(), b" ")) if text else []

    def total(self, words: list[bytes]) -> int:
        return sum(map(itemgetter(0), map(self.memory.__getitem__, words)))

    def prefix_counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of the text's first 0, 1, 2, ... characters."""
        if not words:
            return np.zeros(1, np.int64)
        totals, parts = zip(*map(self.memory.__getitem__, words))
        before = np.cumsum(totals) - totals
        counts = np.frombuffer(b"".join(parts), np.uint32) + np.repeat(before, [len(p) // 4 for p in parts])
        counts[0] = 0  # without a character there is no space in front either
        return counts


_counters: dict[str, PrefixCounter] = {}


def prefix_counter(model_file: str) -> PrefixCounter:
    """The worker's counter for a model, with what it remembers."""
    if model_file not in _counters:
        _counters[model_file] = PrefixCounter(model_file)
    return _counters[model_file]


def token_counts(documents: DataFrame, model_file: str, limit: int, keep_prefixes: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, fitting_chars, prefix_tokens) of every
    document. fitting_chars is the length of its longest prefix of at most `limit` tokens.
    prefix_tokens has the count of every prefix if keep_prefixes is true, else null. A null
    text is empty and has no tokens; repeated rows come back each time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(model_file)
        for batch in by_size(batches):
            texts, totals, fitting, prefixes = utf8(batch, "text"), [], [], []
            words = [counter.words(text) for text in texts]
            counter.memory.meet(words)
            for text, parts in zip(texts, words):
                totals.append(counter.total(parts))
                counts = counter.prefix_counts(parts) if keep_prefixes or totals[-1] > limit else None
                fitting.append(len(text.decode()) if totals[-1] <= limit else int(np.flatnonzero(counts <= limit)[-1]))
                prefixes.append(counts if keep_prefixes else None)
            sizes = pa.array([len(t) for t in texts], pa.int64())
            over = pa.array([n > limit for n in totals], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(totals, pa.int64()), over, pa.array(fitting, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "prefix_tokens"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long, prefix_tokens array<long>"
    return rows.mapInArrow(count, fields)
