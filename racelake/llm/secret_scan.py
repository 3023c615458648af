"""Secrets in documents: passwords, keys and tokens that should not be trained on.

Candidates are long runs of key characters that mix letters and digits, and values behind
an assignment. Most of what looks like that is none: hashes, identifiers, versions and
placeholders. A random forest, trained on findings that people have labelled, removes the
false positives by the candidate's length, its transitions between kinds of characters,
the share of it that dictionary words cover, the document's path and the words beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import temporary_table
from .batches import by_size

# A candidate is a run of 12 key characters or more with a letter and a digit, or an assigned
# value of 8 characters or more. Runs and names are tried at their first character only and
# never shortened again, which keeps the search linear.
_NAME = r"[\w.\-]++[\"']?"
_TIGHT = rf"(?<![\w.\-])(?=[\d.\-]*+[^\W\d]){_NAME}(?::=|=>|=|:)=*+[^\s=]"
_BARE = r"(?<![A-Za-z0-9+/_.~\-])(?=[A-Za-z+/_.~\-]*+[0-9])(?=[0-9+/_.~\-]*+[A-Za-z])[A-Za-z0-9+/_.~\-]{12,}+"
BARE = re.compile(_BARE)
CANDIDATE = re.compile(
    rf"(?<![\w.\-])(?=[\d.\-]*+[^\W\d])(?P<name>[\w.\-]++)[\"']?[ \t]{{0,3}}(?::=|=>|=|:)[ \t]{{0,3}}|{_BARE}"
)
MIN_ASSIGNED = 8
SPACE = re.compile(r"\s")
QUOTED = re.compile(r"""(?P<quote>["'])(?P<value>(?:(?!(?P=quote))[^\\]|\\.)*+)(?P=quote)""")
# Text in quotes of one kind; an apostrophe within a word opens none.
QUOTATIONS = [re.compile(rf"(?<![\w\\]){q}(?:[^{q}\\]|\\.)*+{q}") for q in "\"'"]
# An unquoted value ends at white space or before the next assignment. Behind the name of a
# secret, which may hold any sign, that one must follow a separator.
UNQUOTED = re.compile(rf"[\"']?(?P<value>(?:(?!{_TIGHT})\S)*+)")
UNQUOTED_SECRET = re.compile(rf"[\"']?(?P<value>(?:(?![\"']?[)\]}}]{{0,9}}+[&,;][\[{{(]{{0,9}}+[\"']?{_TIGHT})\S)*+)")
SECRET_NAME = re.compile("pass|pwd|secret|token|key|credential|auth|bearer", re.IGNORECASE)
# A value that is the name of another assignment; "=" before white space may be padding.
INNER_NAME = re.compile(rf"[\"']?(?=[\d.\-]*+[^\W\d])(?P<name>[\w.\-]++)[\"']?(?:[ \t]{{0,3}}(?::=|=>|:)|[ \t]{{1,3}}=|=[^\s=])")
# Every candidate stands in a line with one of these.
HINT = re.compile("[0-9:=]")
NEARBY_CHARS = 60

# Words that secrets stand beside, words that harmless identifiers stand beside, words
# that placeholders and names are made of, and parts of paths of files with examples.
SECRET_WORDS = "password passwd pwd secret token key apikey auth credential bearer private access".split()
HARMLESS_WORDS = "hash commit sha sha1 sha256 md5 checksum digest etag uuid guid revision version build id file path url".split()
DICTIONARY = (
    "example sample test demo dummy fake change changeme default placeholder your insert enter here password passwd secret token key "
    "user admin root name value string none null true false data file path home local config server client service public private "
    "version build release main master branch model layer image index page table column process"
).split()
EXAMPLE_PATHS = "test tests spec mock fixture example examples sample demo doc docs".split()

FEATURES = [
    "length", "letter_digit_changes", "case_changes", "digits", "upper", "other", "distinct", "entropy", "hexadecimal",
    "dictionary", "assigned", "secret_words", "harmless_words", "example_path",
]
MAX_TRAINING_ROWS = 50_000
TREES, DEPTH = 40, 8
_COVERED = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_WORD = re.compile(r"[a-z0-9]+")


def features(candidate: str, name: str, nearby: str, path: str) -> list[float]:
    """The numbers that the forest sees, in the order of FEATURES."""
    n = len(candidate)
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in candidate)
    pairs = Counter(zip(kinds, kinds[1:]))
    shares = np.array(list(Counter(candidate).values())) / n
    beside = set(_WORD.findall(f"{name} {nearby}".lower().replace("_", " ")))
    return [
        float(n),
        sum(times for (a, b), times in pairs.items() if (a == "d") != (b == "d")) / n,
        sum(times for pair, times in pairs.items() if set(pair) == {"u", "l"}) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        kinds.count("o") / n,
        len(shares) / n,
        float(-(shares * np.log2(shares)).sum()),
        float(bool(re.fullmatch("[0-9a-fA-F]+", candidate))),
        sum(len(word) for word in _COVERED.findall(candidate.lower())) / n,
        float(bool(name)),
        float(len(beside.intersection(SECRET_WORDS))),
        float(len(beside.intersection(HARMLESS_WORDS))),
        float(bool(set(_WORD.findall(path.lower())).intersection(EXAMPLE_PATHS))),
    ]


def find_candidates(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, stop, name) of every candidate, looked for only in lines that can have one.

    An assigned value reaches to its closing quote, or to white space or the end of a quotation around it if unquoted; the name is
    empty for other runs. A value that names another assignment is none. Values of several words, and those behind names that don't speak of
    secrets, are searched for further candidates inside.
    """
    end = 0
    while hint := HINT.search(text, end):
        start = text.rfind("\n", end, hint.start()) + 1
        end = text.find("\n", hint.start())
        end = len(text) if end < 0 else end
        yield from _in_line(text, start, end)


def _in_line(text: str, at: int, end: int) -> Iterator[tuple[int, int, str]]:
    quotations = [q.finditer(text, at, end) for q in QUOTATIONS]
    around = [next(q, None) for q in quotations]
    while m := CANDIDATE.search(text, at, end):
        if not m["name"]:
            yield *m.span(), ""
            at = m.start() + 1  # the run may end in the name of an assignment
            continue
        at = m.end()
        secret = bool(SECRET_NAME.search(m["name"]))
        inner = INNER_NAME.match(text, at, end)
        start = stop = at
        if not inner or secret and not SECRET_NAME.search(inner["name"]):
            value, limit = QUOTED.match(text, at, end), end
            for i, q in enumerate(quotations):
                while around[i] and around[i].end() <= at:
                    around[i] = next(q, None)
                if around[i] and around[i].start() < at:
                    limit = min(limit, around[i].end() - 1)
            value = value or (UNQUOTED_SECRET if secret else UNQUOTED).match(text, at, max(at, limit))
            start, stop = value.span("value")
        if stop - start >= MIN_ASSIGNED:
            yield start, stop, m["name"]
            at = stop if secret and not SPACE.search(text, start, stop) else start + 1
        elif bare := BARE.match(text, m.start(), end):
            yield *bare.span(), ""


def candidates(documents: DataFrame) -> DataFrame:
    """(doc_id, start, candidate, features) of every candidate in (doc_id, text, path).

    start is its first character's position in the text. Null texts have none; a null path
    is empty; repeated rows are searched each time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = []
            for doc_id, text, path in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "path"))):
                for start, stop, name in find_candidates(text or ""):
                    nearby = f"{text[max(0, start - NEARBY_CHARS) : start]} {text[stop : stop + NEARBY_CHARS]}"
                    found.append((doc_id, start, text[start:stop], features(text[start:stop], name, nearby, path or "")))
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "candidate", "features"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "path")))
    return rows.mapInArrow(search, "doc_id long, start long, candidate string, features array<double>")


def train(findings: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (text, path, label): the text around one candidate,
    and 1 if it is a secret, else 0. Of more than max_rows findings, a share of about that
    many is used, chosen by a hash of the text. Repeated findings weigh more. Unless there
    are candidates of both labels, nothing can be learned and the result is None."""
    labelled = temporary_table(findings.sparkSession, findings.where("label in (0, 1)").select("text", "path", "label"), "labelled-findings")
    share = min(1.0, max_rows / max(labelled.count(), 1))
    used = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    # Stored, since training reads its rows several times.
    rows = temporary_table(findings.sparkSession, candidates(used.select(F.col("label").alias("doc_id"), "text", "path")), "training-rows")
    if rows.select("doc_id").distinct().count() < 2:
        return None
    table = rows.select(F.col("doc_id").cast("double").alias("label"), array_to_vector("features").alias("features"))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=3, seed=7).fit(table)


def scan(documents: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """(doc_id, start, secret, probability) of the candidates that the forest takes for
    secrets, in the whole texts of (doc_id, text, path). Without a forest none is."""
    if model is None:
        return documents.sparkSession.createDataFrame([], "doc_id long, start long, secret string, probability double")
    rows = candidates(documents).withColumn("features", array_to_vector("features"))
    judged = model.transform(rows).withColumn("probability", vector_to_array("probability")[1])
    return judged.where("probability >= 0.5").select("doc_id", "start", F.col("candidate").alias("secret"), "probability")
