"""Training text from chats whose turns hold typed parts.

A visitor goes through a turn's parts in order. Text is escaped and copied; images,
audio and documents become placeholders, and the visitor notes what each stands for,
where it stands, and how many tokens it expands to. Turns are framed by control
strings. Control strings inside texts get a backslash after their first character, and
lose it when read back, so no text can end a turn or begin one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
IMAGE, AUDIO, DOCUMENT = "<|image|>", "<|audio|>", "<|document|>"
#: Escaped in texts: the strings above and those by which common chat models mark turns.
CONTROL = (START, TEXT, END, IMAGE, AUDIO, DOCUMENT, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>")

PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
FORMATTED = ("formatted string, loss array<struct<start:int,end:int>>, "
             "attachments array<struct<kind:string,ref:string,start:int,tokens:int>>, attachment_tokens bigint")

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Text in which no control string is left; ``unescape`` gives back the original."""
    return _PLAIN.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@dataclass
class TurnWriter:
    """Visits the parts of one turn. Sizes give the tokens that an attachment expands to."""

    patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 1024
    out: list[str] = field(default_factory=list)
    at: int = 0
    texts: list[dict[str, int]] = field(default_factory=list)
    attachments: list[dict[str, Any]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.out.append(text)
        self.at += len(text)

    def visit(self, part: dict[str, Any]) -> None:
        """An unknown kind of part is an error; a NULL part is left out."""
        if part is not None:
            visitor = getattr(self, f"visit_{part['kind'] or 'text'}", None)
            if visitor is None:
                raise ValueError(f"unknown kind of part: {part['kind']!r}")
            visitor(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        start = self.at
        self.write(escape(part["text"] or ""))
        self.texts.append({"start": start, "end": self.at})

    def visit_image(self, part: dict[str, Any]) -> None:
        patches = ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch)
        self._attach(part, IMAGE, patches)

    def visit_audio(self, part: dict[str, Any]) -> None:
        self._attach(part, AUDIO, ceil((part["seconds"] or 0) * self.audio_tokens_per_second))

    def visit_document(self, part: dict[str, Any]) -> None:
        self._attach(part, DOCUMENT, (part["pages"] or 0) * self.tokens_per_page)

    def _attach(self, part: dict[str, Any], placeholder: str, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "start": self.at, "tokens": max(1, tokens)})
        self.write(placeholder)


def format_turn(role: str | None, parts: list[dict[str, Any]] | None) -> dict[str, Any]:
    """One turn as text, the spans of it to learn from (an assistant's texts), and its attachments."""
    turn = TurnWriter()
    turn.write(f"{START}{escape(role or '')}{TEXT}")
    for part in parts or []:
        turn.visit(part)
    turn.write(f"{END}\n")
    return {"formatted": "".join(turn.out), "loss": turn.texts if role == "assistant" else [],
            "attachments": turn.attachments, "attachment_tokens": sum(a["tokens"] for a in turn.attachments)}


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text."""
    role, _, text = formatted.removeprefix(START).partition(TEXT)
    return unescape(role), unescape(text.removesuffix(f"{END}\n"))


def text_part(text: str = "text"):
    """A column of parts that holds one text."""
    empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), *(F.lit(None).cast(t).alias(n) for n, t in empty.items())))


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss, attachments, attachment_tokens) of every row of ``turns``.

    ``turns`` has conv_id, turn, role and ``parts`` of type PARTS; other columns are ignored.
    NULL roles and texts count as empty. A conversation is its turns' texts one after the
    other; ``loss`` and ``attachments`` give code points from the start of the turn.
    """
    kinds = dict(turns.dtypes)
    names = ["formatted", "loss", "attachments", "attachment_tokens"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turn(role, parts) for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist(), strict=True)]
            span, note = pa.struct([("start", pa.int32()), ("end", pa.int32())]), pa.struct([("kind", pa.string()), ("ref", pa.string()), ("start", pa.int32()), ("tokens", pa.int32())])
            types = [pa.string(), pa.list_(span), pa.list_(note), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *(pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True))],
                                             names=["conv_id", "turn", *names])

    return (turns.select("conv_id", "turn", "role", F.col("parts").cast(PARTS).alias("parts"))
            .mapInArrow(write, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, {FORMATTED}"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation says, read back from its formatted turns, as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each ended by a
    newline), loss_chars and loss_sha256 (all text to learn from), and formatted_chars.
    Turns are read in order of turn, then of their text. They pass through a task one by
    one, so a conversation of any length takes the memory of one batch.
    """
    kind = dict(formatted.dtypes)["conv_id"]
    columns = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Any] = []
        done: list[tuple] = []

        def close() -> None:
            if held:
                conv, n, turns, chars, loss, total = held
                done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), total))

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
            done.clear()
            return out

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types: list[pa.DataType] = []
        for batch in batches:
            types = [batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for conv, text, spans in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist(), batch["loss"].to_pylist(), strict=True):
                if not held or held[0] != conv:
                    close()
                    held[:] = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                held[1] += 1
                held[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in spans:
                    learned = unescape(text[span["start"] : span["end"]])
                    held[3] += len(learned)
                    held[4].update(learned.encode("utf-8", "surrogatepass"))
                held[5] += len(text)
            if done:
                yield rows()
        close()
        if done:
            yield rows()

    return (formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(read, columns))
