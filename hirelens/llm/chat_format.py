"""Chat conversations as training text.

A turn's content is a list of typed parts: text, images, audio and documents.  A visitor flattens them in
order.  Text is kept with its control strings escaped, every other part becomes a placeholder, and its
reference and the number of tokens it expands to are recorded.  The loss mask covers the text of assistant
turns and nothing else.  Reading the output back gives the exact roles and texts.

Edge cases: null texts, contents and roles count as empty.  A part of unknown type is kept as an attachment
of no tokens.  Turns with equal numbers, and those without one, which come first, are ordered by role and
content; repeated rows are turns of their own.  A long conversation is written in several parts, so no task
ever holds all of it.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("conv_id long, part int, formatted string, loss_spans array<struct<start: int, stop: int>>, "
             "attachments array<struct<type: string, uri: string, at: int, tokens: long>>")
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
SUMMARY_NAMES = [field.split()[0] for field in SUMMARY.split(", ")]
START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PART_CHARS = 1 << 20  # a conversation's part ends with the turn that reaches this length


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartVisitor:
    """Flattens the parts of one turn after another into one text."""

    def __init__(self, patch_pixels: int = 28, audio_tokens_per_second: float = 25.0, page_tokens: int = 1024):
        self.patch_pixels, self.page_tokens = patch_pixels, page_tokens
        self.audio_tokens_per_second = audio_tokens_per_second
        self.start_over()

    def start_over(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit_turn(self, role: str, parts: list[dict | None]) -> None:
        self.write(f"{START}{escape_role(role)}\n")
        visits = {"image": self.visit_image, "audio": self.visit_audio, "document": self.visit_document}
        # Texts in a row are escaped as one, since a control string may arise where they meet.
        for is_text, group in itertools.groupby(filter(None, parts), lambda x: (x["type"] or "text") == "text"):
            if is_text:
                self.visit_text("".join(part["text"] or "" for part in group), role == "assistant")
            else:
                for part in group:
                    visits.get(part["type"], self.visit_other)(part)
        self.write(END)

    def visit_text(self, text: str, learned: bool) -> None:
        text = escape(text)
        if learned and text:
            self.loss_spans.append({"start": self.length, "stop": self.length + len(text)})
        self.write(text)

    def visit_image(self, part: dict) -> None:
        sides = ((part.get(side) or 0) / self.patch_pixels for side in ("width", "height"))
        self.attach(part, math.prod(map(math.ceil, sides)))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part.get("seconds") or 0) * self.audio_tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part.get("pages") or 0) * self.page_tokens)

    def visit_other(self, part: dict) -> None:
        self.attach(part, 0)

    def attach(self, part: dict, tokens: int) -> None:
        kind = part["type"] if part["type"] in ("image", "audio", "document") else "file"
        self.attachments.append({"type": part["type"], "uri": part.get("uri"), "at": self.length, "tokens": tokens})
        self.write(f"<|{kind}|>")


def text_part(text: Column) -> Column:
    """A content of one text."""
    fields = [F.lit("text").alias("type"), text.alias("text")]
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(*fields, *[F.lit(None).cast(kind).alias(name) for name, kind in empty.items()]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each part of each conversation of (conv_id, turn, role, content)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visitor, current, part = PartVisitor(), None, 0

        def row() -> dict:
            return {"conv_id": current[0], "part": part, "formatted": "".join(visitor.pieces),
                    "loss_spans": visitor.loss_spans, "attachments": visitor.attachments}

        for batch in batches:
            done = []
            for conv_id, role, content in zip(*batch.columns, strict=True):
                if current != (conv_id.as_py(),) or visitor.length >= PART_CHARS:
                    if current:
                        done.append(row())
                    part = part + 1 if current == (conv_id.as_py(),) else 0
                    current = (conv_id.as_py(),)
                    visitor.start_over()
                visitor.visit_turn(role.as_py() or "", content.as_py() or [])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([row()], schema)

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    attachment = pa.struct([("type", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                        ("loss_spans", pa.list_(span)), ("attachments", pa.list_(attachment))])
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", F.col("content").cast(f"array<{PART}>"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content")
            .select("conv_id", "role", "content").mapInArrow(run, FORMATTED))


class ConversationReader:
    """Sums up a conversation from its formatted parts, read in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.everything, self.learned = hashlib.sha256(), hashlib.sha256()

    def read(self, formatted: str, loss_spans: list[dict[str, int]]) -> None:
        self.chars += len(formatted)
        for turn in TURN.finditer(formatted):
            self.turns += 1
            self.everything.update(f"{unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
        for span in loss_spans:
            text = unescape(formatted[span["start"]:span["stop"]])
            self.loss_chars += len(text)
            self.learned.update(text.encode())

    def summary(self) -> tuple:
        return (self.conv_id, self.turns, self.everything.hexdigest(), self.loss_chars, self.learned.hexdigest(),
                self.chars)


def summarise_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text gives when read back: turns, and the text under the loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, text, spans in zip(*batch.columns, strict=True):
                if reader is None or reader.conv_id != conv_id.as_py():
                    done += [reader.summary()] if reader else []
                    reader = ConversationReader(conv_id.as_py())
                reader.read(text.as_py(), spans.as_py())
            if done:
                yield table(done)
        if reader:
            yield table([reader.summary()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], SUMMARY_NAMES)

    return (formatted.select("conv_id", "part", "formatted", "loss_spans").repartition("conv_id")
            .sortWithinPartitions("conv_id", "part").select("conv_id", "formatted", "loss_spans")
            .mapInArrow(run, SUMMARY))
