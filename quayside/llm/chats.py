"""Formatting conversations of typed content parts as training text.

A turn's content is a list of parts: text, images, audio and documents. A visitor flattens
them in order: text is written with its control strings escaped, everything else becomes a
placeholder, recorded with its reference, its place and the tokens it will expand to. Each
turn reads

    <|role|>ROLE<|text|>CONTENT</s>

and the loss mask covers the text parts of assistant turns only. Escaping adds a backslash
after the first character of whatever chat models read as control (<s>, </s>, [INST],
[/INST] and anything from <| on), and can be undone exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind string, text string, reference string, width int, height int, seconds double, pages int>"
CHUNK = 1 << 20  # characters after which a very long conversation goes on in another row

PATCH = 28  # pixels of an image's side for each token
AUDIO_RATE = 25  # tokens a second
PAGE_TOKENS = 1024

_CONTROL = r"(?=/?s>|/?INST\]|\|)"
_WRITTEN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)</s>", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|(image|audio|document|other)\|>")

LOSS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())]))


def escape(text: str) -> str:
    return _WRITTEN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def text_part(text: Column) -> Column:
    """The content of a plain text message: a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"))).cast(
        "array<struct<kind string, text string>>"
    )


@dataclass
class ChatWriter:
    """Visits the parts of a conversation's turns and writes them down."""

    written: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        visit = {"text": self.text, "image": self.image, "audio": self.audio, "document": self.document}
        self.write(f"<|role|>{escape(role or '')}<|text|>")
        # Neighbouring texts are one, so that no control string arises where they meet.
        for kind, group in groupby((p for p in parts or [] if p), lambda p: p["kind"]):
            same = [{"text": "".join(p["text"] or "" for p in group)}] if kind == "text" else group
            for part in same:
                visit.get(kind, self.unknown)(part, role == "assistant")
        self.write("</s>")

    def text(self, part: dict, learnt: bool) -> None:
        text = escape(part["text"])
        if learnt and text:
            self.loss.append({"start": self.length, "length": len(text)})
        self.write(text)

    def image(self, part: dict, learnt: bool) -> None:
        side = lambda name: math.ceil((part.get(name) or 0) / PATCH)
        self.attach(part, side("width") * side("height"))

    def audio(self, part: dict, learnt: bool) -> None:
        self.attach(part, math.ceil((part.get("seconds") or 0) * AUDIO_RATE))

    def document(self, part: dict, learnt: bool) -> None:
        self.attach(part, (part.get("pages") or 0) * PAGE_TOKENS)

    def unknown(self, part: dict, learnt: bool) -> None:
        self.attach(part, 0)

    def attach(self, part: dict, tokens: int) -> None:
        kind = part["kind"] if part["kind"] in ("image", "audio", "document") else "other"
        self.attachments.append({"kind": kind, "reference": part.get("reference"), "start": self.length, "tokens": tokens})
        self.write(f"<|{kind}|>")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, chunk, formatted, loss and attachments of every conversation.

    `turns` has conv_id, turn, role and parts, a list of structs with `kind` and the fields of
    PART that the kinds in use need. Turns are ordered by `turn`, null ones last, then by role and parts;
    repeated rows are turns of their own. A null role, text or list counts as empty, and an
    unknown kind gives a placeholder of no tokens. Positions count characters within
    `formatted`. A conversation is one row; beyond a million characters it goes on, between two
    turns, in further chunks, so its length is not bounded by memory. Rows come out in order.
    """
    rows = turns.select("conv_id", "turn", "role", "parts")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "parts")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, chunk, writer, kind = None, 0, None, None
        for batch in batches:
            kind = batch.column(0).type
            for conv_id, role, parts in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if writer is not None and (conv_id != current or writer.length >= CHUNK):
                    done.append((current, chunk, writer))
                    chunk, writer = chunk + 1 if conv_id == current else 0, None
                current, writer = conv_id, writer or ChatWriter()
                writer.turn(role, parts)
            yield chunks(done, kind)
            done = []
        if writer is not None:
            yield chunks([(current, chunk, writer)], kind)

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {kind}, chunk int, formatted string, loss array<struct<start long, length long>>, "
        "attachments array<struct<kind string, reference string, start long, tokens long>>"
    )
    return ordered.mapInArrow(write, schema)


def chunks(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = [
        pa.array([c for c, _, _ in done], kind),
        pa.array([n for _, n, _ in done], pa.int32()),
        pa.array(["".join(w.written) for _, _, w in done], pa.string()),
        pa.array([w.loss for _, _, w in done], LOSS),
        pa.array([w.attachments for _, _, w in done], ATTACHMENTS),
    ]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "chunk", "formatted", "loss", "attachments"])


def read_turns(formatted: str) -> list[tuple[str, list[str]]]:
    """The role and content of each turn of a formatted conversation.

    The content has a text at every even position, an empty one where there was none, and the
    kind of an attachment between two texts.
    """
    turns = []
    for role, content in _TURN.findall(formatted):
        parts = _PLACEHOLDER.split(content)
        parts[::2] = map(unescape, parts[::2])
        turns.append((unescape(role), parts))
    return turns


def chat_digests(formatted: DataFrame) -> DataFrame:
    """conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars, all read from the text.

    turns_sha256 covers role and text of every turn, each closed by a line break; the loss
    columns cover the text under the mask, unescaped. Chunks of a conversation must follow each
    other, as `format_chats` returns them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind, done = None, None, []
        for batch in batches:
            kind = batch.column(0).type
            for conv_id, chunk, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk == 0:
                    done += [current] if current else []
                    current = {"conv_id": conv_id, "turns": 0, "all": sha256(), "learnt": 0, "loss": sha256(), "length": 0}
                for role, parts in read_turns(text):
                    current["turns"] += 1
                    current["all"].update(f"{role}\n{''.join(parts[::2])}\n".encode())
                for span in loss:
                    said = unescape(text[span["start"] : span["start"] + span["length"]])
                    current["learnt"] += len(said)
                    current["loss"].update(said.encode())
                current["length"] += len(text)
            yield digests(done, kind)
            done = []
        if current:
            yield digests([current], kind)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "chunk", "formatted", "loss").mapInArrow(digest, schema)


def digests(done: list[dict], kind: pa.DataType) -> pa.RecordBatch:
    columns = [
        pa.array([d["conv_id"] for d in done], kind),
        pa.array([d["turns"] for d in done], pa.int64()),
        pa.array([d["all"].hexdigest() for d in done], pa.string()),
        pa.array([d["learnt"] for d in done], pa.int64()),
        pa.array([d["loss"].hexdigest() for d in done], pa.string()),
        pa.array([d["length"] for d in done], pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
