"""Formatting of conversations as training text with a loss mask.

A turn consists of typed parts: text, image, audio or document. A visitor flattens them,
in order, into text: an attachment becomes a placeholder, and its reference and the number
of tokens it expands to are recorded. Each turn is then marked with its role. Strings
inside texts that a template or tokenizer would take for control strings are escaped, and
reading a turn back undoes that exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# The template's own control strings, and those of other common templates.
CONTROL_STRINGS = [START, SEPARATOR, END, *PLACEHOLDERS.values(), "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>"]
TRAINED_ROLE = "assistant"

IMAGE_PATCH = 28  # pixels on each side that make one token
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 800

PART_FIELDS = "type string, text string, reference string, width int, height int, seconds double, pages int"
TURN_FIELDS = (
    "conv_id long, turn long, formatted string, loss_start int, loss_stop int, "
    "attachments array<struct<type:string,reference:string,tokens:int>>"
)
_CONTROL_START = re.compile("(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")(.)", re.S)


def escape(text: str) -> str:
    """Doubles backslashes and puts one after the first character of control strings."""
    return _CONTROL_START.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class FlattenedParts:
    """Visits a turn's parts in order and collects their text and attachments."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        visitor = getattr(self, f"visit_{part['type']}", None)
        if visitor is None:
            raise ValueError(f"no such type of part: {part['type']}")
        visitor(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, ceil((part["width"] or 1) / IMAGE_PATCH) * ceil((part["height"] or 1) / IMAGE_PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * DOCUMENT_TOKENS_PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        self.text.append(PLACEHOLDERS[part["type"]])
        self.attachments.append({"type": part["type"], "reference": part["reference"], "tokens": tokens})


def format_turns(turns: DataFrame) -> DataFrame:
    """A formatted row for each row of (conv_id, turn, role, parts array<struct of
    PART_FIELDS>). A conversation is the formatted text of its turns in order.

    [loss_start, loss_stop) are the characters of an assistant's turn that are trained on;
    other turns have none. Null roles, texts and lists of parts are empty; a part of an
    unknown type is an error. Repeated rows come back each time.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, stops, attachments = [], [], [], []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                flat = FlattenedParts()
                for part in parts or []:
                    flat.visit(part)
                body, head = "".join(flat.text), START + escape(role or "") + SEPARATOR
                formatted.append(head + body + END)
                starts.append(len(head))
                stops.append(len(head) + (len(body) if role == TRAINED_ROLE else 0))
                attachments.append(flat.attachments)
            kind = pa.list_(pa.struct([("type", pa.string()), ("reference", pa.string()), ("tokens", pa.int32())]))
            arrays = [pa.array(formatted, pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(attachments, kind)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *arrays], ["conv_id", "turn", "formatted", "loss_start", "loss_stop", "attachments"]
            )

    parts = F.col("parts").cast(f"array<struct<{PART_FIELDS.replace(' ', ':').replace(',:', ',')}>>")
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", parts.alias("parts")).mapInArrow(per_batch, TURN_FIELDS)


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns of one text part each from (conv_id, turn, role, text)."""
    fields = [F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("reference")]
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return conversations.select("conv_id", "turn", "role", F.array(F.struct(*fields, *empty)).alias("parts"))


class Turn(NamedTuple):
    role: str
    text: str


def read_turn(formatted: str) -> Turn:
    """The role and text that a formatted turn was made from."""
    role, text = formatted.removeprefix(START).removesuffix(END).split(SEPARATOR)
    return Turn(unescape(role), unescape(text))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text: (conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars).

    Turns are read in order, one after the other, so a conversation of any length takes
    little memory. Turns with the same number follow the order of their formatted text.
    """
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_stop").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def rows(done: list) -> pa.RecordBatch:
            ready = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in done]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in ready], k) for i, k in enumerate(kinds)], names)

        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    done += [current] if current else []
                    current = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                turn = read_turn(row["formatted"])
                trained = unescape(row["formatted"][row["loss_start"] : row["loss_stop"]])
                current[1] += 1
                current[2].update(f"{turn.role}\n{turn.text}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(row["formatted"])
            yield rows(done)
        yield rows([current] if current else [])

    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
