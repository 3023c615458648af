"""Languages of documents and of the parts of mixed ones.

A word is scored for each language by the frequency of its letter trigrams in labelled
texts. The word's script narrows the candidates to the languages written in it. The most
likely sequence of languages over all words, where each change costs a penalty (Viterbi),
gives spans; the language of most letters is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import SLICE_BYTES, by_size, utf8
from .tokens import REMEMBERED_BYTES, WordMemory

# Documents per language that are learned from, on average; all when there are fewer.
SAMPLE_PER_LANGUAGE = 5_000
# Languages that a model learns: those of most documents. Labels beyond are likely mistakes,
# and the model and each word's scores take memory for every one.
MAX_LANGUAGES = 100
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
# Trigrams are counted by a 16-bit hash, so a model has at most 65,536 rows a language.
TRIGRAMS = 1 << 16
# First code points of script ranges; a letter belongs to the range it falls in.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "georgian": 0x10A0, "hangul": 0x1100, "latin extended": 0x1E00,
    "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400, "hangul syllables": 0xAC00, "other": 0xD7B0,
}
_RANGES = np.array(list(SCRIPTS.values()))
_SAME_SCRIPT = {"latin extended": "latin", "greek extended": "greek", "hangul syllables": "hangul"}
_SCRIPT = np.array([list(SCRIPTS).index(_SAME_SCRIPT.get(name, name)) for name in SCRIPTS])
# ASCII characters that are no letters separate words.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
OUT_OF_SCRIPT = -50.0


def words_of(text: bytes) -> list[bytes]:
    return text.decode().lower().encode().translate(_LETTERS_ONLY).split()


def _trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's byte trigrams, with a space at both ends, and where each
    word's begin. A word has as many as it has bytes."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    across = ends[:-1] + np.arange(len(words) - 1)  # trigrams with letters of two words
    return np.delete(codes, across), np.concatenate(([0], ends[:-1]))


def _script(word: bytes) -> tuple[int, int]:
    """Script of a word's first letter, and how many letters it has."""
    if word.isascii():
        return 0, len(word)
    letters = [c for c in word.decode() if c.isalpha()]
    return (int(_SCRIPT[np.searchsorted(_RANGES, ord(letters[0]), "right") - 1]), len(letters)) if letters else (0, 0)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log-probability by trigram and language
    scripts: np.ndarray  # whether a language is written in a script

    def word_scores(self, words: list[bytes]) -> list[bytes]:
        """For each word a score per language and its number of letters, as packed floats."""
        if not words:
            return []
        codes, starts = _trigrams(words)
        scores = np.add.reduceat(self.scores[codes], starts, axis=0)
        script, letters = np.array([_script(word) for word in words]).T
        candidate = self.scripts[script]
        scores = np.where(candidate | ~candidate.any(axis=1, keepdims=True), scores - scores.max(axis=1, keepdims=True), OUT_OF_SCRIPT)
        scores[letters == 0] = 0
        packed = np.hstack([scores, letters[:, None]]).astype(np.float32)
        return [row.tobytes() for row in packed]


def learn_languages(texts: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Trigram frequencies from (doc_id, text, lang); rows without text or lang are left
    out. Of a language with more than per_language documents, a share chosen by a hash of
    doc_id is read, whole texts. If there are more than max_languages values of lang, those
    of most documents are learned, of equal ones the first in order."""
    known = texts.where("text is not null and lang is not null").select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    most = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(max_languages)
    counts = {r["lang"]: r["n"] for r in most.collect()}
    languages = sorted(counts)
    scores = np.ones((TRIGRAMS, max(len(languages), 1)))
    scripts = np.zeros((len(SCRIPTS), max(len(languages), 1)))
    if languages:
        limits = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
        sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limits[F.col("lang")] * 1_000_000)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((TRIGRAMS + len(SCRIPTS), len(languages)), np.int64)
            place = {lang: i for i, lang in enumerate(languages)}
            for batch in batches:
                for text, lang in zip(utf8(batch, "text"), batch.column("lang").to_pylist()):
                    words = words_of(text)
                    if words:
                        codes = np.bincount(_trigrams(words)[0])
                        seen[: len(codes), place[lang]] += codes
                        for script, letters in map(_script, set(words)):
                            seen[TRIGRAMS + script, place[lang]] += letters
            row, lang = np.nonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.astype(np.int32)), pa.array(lang.astype(np.int32)), pa.array(seen[row, lang])], ["row", "lang", "n"]
            )

        totals = sample.mapInArrow(count, "row int, lang int, n long").groupBy("row", "lang").agg(F.sum("n").alias("n"))
        for r in totals.collect():  # at most one row per trigram hash or script, and language
            (scores if r["row"] < TRIGRAMS else scripts)[r["row"] % TRIGRAMS, r["lang"]] += r["n"]
    written = scripts > 0.01 * scripts.sum(axis=0)
    return LanguageModel(languages, np.log(scores / scores.sum(axis=0)).astype(np.float32), written)


def best_languages(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word. scores has a row per word; text i has lengths[i] rows
    from starts[i] on. All texts advance together, word by word."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    came_from = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    own = np.arange(scores.shape[1])
    best = np.zeros((len(starts), scores.shape[1]))
    for t in range(steps):
        at, now = starts[: active[t]] + t, best[: active[t]]
        if t:
            top = now.argmax(axis=1)
            changed = now[np.arange(len(top)), top][:, None] - penalty
            came_from[at] = np.where(changed > now, top[:, None], own)
            np.maximum(now, changed, out=now)
        now += scores[at]
    found, language = np.zeros(len(scores), np.int64), best.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at, now = starts[: active[t]] + t, language[: active[t]]
        found[at] = now
        language[: active[t]] = came_from[at, now] if t else now
    return found


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every document (doc_id, text).

    spans are (first word, words, language) in order, where words are runs of letters.
    score is the share of letters in spans of lang_pred. Null texts and texts without a
    letter are 'und' with score 0, and so is all when no language was learned. Of languages
    with equally many letters, the first in order counts. Repeated rows come back each time.
    """
    shared = spark.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        width = len(model.languages) + 1
        # Scores take four bytes a word and language, beside the 200 that a word counts for.
        memory = WordMemory(model.word_scores, REMEMBERED_BYTES * 200 // (200 + 4 * width))
        for batch in by_size(batches, limit=SLICE_BYTES * 8 // max(8, width)):
            words = [words_of(text) if model.languages else [] for text in utf8(batch, "text")]
            memory.meet(words)
            packed = b"".join(b"".join(map(memory.__getitem__, text)) for text in words)
            values = np.frombuffer(packed, np.float32).reshape(-1, width)
            lengths = np.array([len(text) for text in words])
            starts = np.cumsum(lengths) - lengths
            found = best_languages(values[:, :-1], starts, lengths, penalty)
            out = [_summary(found[s : s + n], values[s : s + n, -1], model.languages) for s, n in zip(starts, lengths)]
            columns = zip(*out)
            kinds = (pa.string(), pa.float64(), spans_type)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "lang_pred", "score", "spans"]
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double, spans array<struct<start:int,words:int,lang:string>>")


def _summary(found: np.ndarray, letters: np.ndarray, languages: list[str]) -> tuple[str, float, list[dict]]:
    totals = np.bincount(found, letters, len(languages))
    if not totals.any():
        return UNKNOWN, 0.0, []
    first = np.flatnonzero(np.diff(found, prepend=-1))
    sizes = np.diff(np.append(first, len(found)))
    spans = [{"start": int(s), "words": int(n), "lang": languages[found[s]]} for s, n in zip(first, sizes)]
    return languages[int(totals.argmax())], float(totals.max() / totals.sum()), spans


def document_languages(spark: SparkSession, documents: DataFrame, held_out: Column) -> DataFrame:
    """identify_languages with a model learned from the documents (doc_id, text, lang) for
    which held_out, an expression of doc_id, is not true."""
    model = learn_languages(documents.where(~held_out))
    return identify_languages(spark, documents, model).withColumn("held_out", held_out)
