"""Formats conversations for training, with a loss mask and attachments.

A turn reads ``<|turn|>role<|text|>content<|end|>``. Content comes as typed
parts: text is written as it is, images, audio and documents leave a
placeholder and are listed with the tokens they will expand to. Control
strings inside a text get a backslash, so only the template's own count, and
lose it again when the output is read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Starts of this template's markers, and control strings that common tokenizers give a meaning.
CONTROL = {"<": ("|", "s>", "/s>"), "[": ("INST]", "/INST]")}
#: Tokens per pixel of an image, second of audio and page of a document.
TOKENS_PER_UNIT = {"image": 1 / 750, "audio": 25.0, "document": 600.0}
#: Characters after which a long conversation continues in a further segment.
SEGMENT_CHARS = 1 << 20
PARTS = "array<struct<kind: string, text: string, uri: string, size: double>>"
SEGMENT = ("conv_id string, segment int, formatted string, n_turns int, loss array<struct<start: int, stop: int>>, "
           "attachments array<struct<kind: string, uri: string, place: int, tokens: long>>, expanded_tokens long")

_FOLLOWS = {first: "|".join(map(re.escape, rest)) for first, rest in CONTROL.items()}
_PLAIN = re.compile("|".join(rf"{re.escape(first)}\\*(?={rest})" for first, rest in _FOLLOWS.items()))
_ESCAPED = re.compile("|".join(rf"{re.escape(first)}\\+(?={rest})" for first, rest in _FOLLOWS.items()))
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
_PLACEHOLDER = re.compile(rf"<\|(?:{'|'.join(TOKENS_PER_UNIT)})\|>")


def escape(text: str) -> str:
    """``text`` with one more backslash inside every control string."""
    return _PLAIN.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda found: found[0][:-1], text)


@dataclass
class Segment:
    """Visits the parts of one turn after the other and writes them down."""

    conv_id: str | None
    number: int
    written: list[str] = field(default_factory=list)
    size: int = 0
    turns: int = 0
    loss: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[tuple[str, str | None, int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.size += len(text)

    def turn(self, role: str | None, parts: Iterable[dict] | None) -> None:
        self.write(TURN + escape(role or "") + TEXT)
        for part in () if parts is None else parts:
            if part is not None:
                kind = part["kind"] or "text"
                self.visit_text(part, role) if kind == "text" else self.visit_attachment(part, kind)
        self.write(END)
        self.turns += 1

    def visit_text(self, part: dict, role: str | None) -> None:
        start = self.size
        self.write(escape(part["text"] or ""))
        if role == "assistant" and self.size > start:
            self.loss.append((start, self.size))

    def visit_attachment(self, part: dict, kind: str) -> None:
        kind = kind if kind in TOKENS_PER_UNIT else "document"
        size = part["size"] or 0.0
        tokens = math.ceil(size * TOKENS_PER_UNIT[kind]) if 0 < size < math.inf else 0
        self.attachments.append((kind, part["uri"], self.size, tokens))
        self.write(f"<|{kind}|>")

    def row(self) -> tuple:
        return (self.conv_id, self.number, "".join(self.written), self.turns, self.loss, self.attachments,
                sum(tokens for *_, tokens in self.attachments))


def _format(frames: Iterable[pd.DataFrame], segment_chars: int) -> Iterator[pd.DataFrame]:
    columns = [name.split()[0] for name in re.split(r", (?=\w+ \w)", SEGMENT)]
    done: list[tuple] = []
    chars, now = 0, None
    for frame in frames:
        for conv, role, parts in zip(frame["conv_id"], frame["role"], frame["parts"], strict=True):
            if now is None or now.conv_id != conv or now.size >= segment_chars:
                if now is not None:
                    done.append(now.row())
                    chars += now.size
                now = Segment(conv, now.number + 1 if now is not None and now.conv_id == conv else 0)
            now.turn(role, parts)
            if chars >= segment_chars:
                yield pd.DataFrame(done, columns=columns)
                done, chars = [], 0
    if now is not None:
        yield pd.DataFrame([*done, now.row()], columns=columns)


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("double").alias("size"))).cast(PARTS)


def formatted(turns: DataFrame, parts: Column, segment_chars: int = SEGMENT_CHARS, conv_col: str = "conv_id",
              turn_col: str = "turn", role_col: str = "role") -> DataFrame:
    """Every conversation as text, in segments of whole turns.

    ``turns`` has a row per turn and ``parts`` its content: an array of
    ``kind`` (text, image, audio or document), ``text``, ``uri`` and ``size``
    (pixels, seconds or pages). The result has ``conv_id`` as text,
    ``segment`` from 0, ``formatted``, ``n_turns``, ``loss`` (spans of what the assistant
    says), ``attachments`` (kind, uri, place and tokens) and
    ``expanded_tokens``. A conversation's segments lie together and in order.

    A conversation can be of any length: a new segment starts with the turn
    after ``segment_chars`` characters. Turns are sorted by number, then role
    and content, nulls first; repeated rows are repeated turns. Null ids are
    one conversation; a null role or text counts as empty; parts of unknown
    kind count as documents. An empty table gives no rows.
    """
    narrow = turns.select(F.col(conv_col).cast("string").alias("conv_id"), F.col(turn_col).alias("turn"),
                          F.col(role_col).alias("role"), parts.cast(PARTS).alias("parts"))
    return (narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
            .select("conv_id", "role", "parts").mapInPandas(lambda frames: _format(frames, segment_chars), SEGMENT))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted segment, without attachments."""
    for found in _TURN.finditer(text):
        yield unescape(found[1]), "".join(map(unescape, _PLACEHOLDER.split(found[2])))


def _read_back(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row() -> tuple:
        return conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv, turns = None, None
    for frame in frames:
        done = []
        for key, number, text, spans in zip(frame["conv_id"], frame["segment"], frame["formatted"], frame["loss"], strict=True):
            if number == 0:
                if turns is not None:
                    done.append(row())
                conv, turns, loss, n_turns, loss_chars, chars = key, sha256(), sha256(), 0, 0, 0
            for role, said in read_turns(text):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in spans:
                learned = unescape(text[span["start"]:span["stop"]])
                loss.update(learned.encode())
                loss_chars += len(learned)
            chars += len(text)
        yield pd.DataFrame(done, columns=columns)
    if turns is not None:
        yield pd.DataFrame([row()], columns=columns)


def digests(segments: DataFrame) -> DataFrame:
    """What can be read back from the output of ``formatted``, per conversation.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the
    text under the loss mask. ``segments`` must come straight from
    ``formatted``, whose order it needs.
    """
    return segments.select("conv_id", "segment", "formatted", "loss").mapInPandas(
        _read_back, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
