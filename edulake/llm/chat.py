"""Chat conversations as training text, with typed content parts.

A turn has parts: text, images, audio and documents. A visitor flattens them in order:
text is written out, and every other part becomes a placeholder, while its reference and
the tokens that it will expand to are recorded. A turn is written as

    <|im_start|>role
    content<|im_end|>

Control strings inside texts are escaped by a backslash after their first character, one
more than they have already, so reading a turn back gives the exact texts. The loss mask
of a turn covers its content if the role is ``assistant``.

Turns are formatted one by one; a conversation is its turns in order. Nothing gathers the
text of a conversation, so one may be of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSS_ROLE = "assistant"
START, END = "<|im_start|>", "<|im_end|>\n"

#: Pixels on each side of the patch that is one image token, audio tokens per second, and tokens per document page.
IMAGE_PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 600

PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"

_CONTROL = r"(\||/?s>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """``text`` with every control string made plain text."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class Flattener:
    """Visits the parts of a turn and gathers its content and attachments."""

    def __init__(self) -> None:
        self.content: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        """A part of an unknown type, or a null one, is an attachment without tokens."""
        part = part or {}
        getattr(self, f"visit_{part.get('type')}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.content.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (-(-(part[side] or 0) // IMAGE_PATCH) for side in ("width", "height"))
        self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, round((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * PAGE_TOKENS)

    def visit_other(self, part: dict) -> None:
        self._attach("attachment", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.content.append(f"<|{kind}|>")
        self.attachments.append({"type": kind, "ref": part.get("ref"), "tokens": tokens})


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """The turn's text, the start and end of its loss mask in it, and its attachments."""
    flat = Flattener()
    for part in parts or ():
        flat.visit(part)
    head = START + escape(role or "").replace("\\", "\\\\").replace("\n", "\\n") + "\n"
    body = "".join(flat.content)
    start = len(head)
    return head + body + END, start, start + len(body) * (role == LOSS_ROLE), flat.attachments


def read_turn(text: str) -> tuple[str, str]:
    """The role and the content of a formatted turn. Placeholders stay in the content."""
    role, body = _TURN.fullmatch(text).groups()
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescape(body)


def format_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``) as training text.

    Columns: ``conv_id``, ``turn``, ``formatted``, ``loss_start``, ``loss_end`` (characters of
    ``formatted``; equal if the turn has no loss) and ``attachments`` with their types,
    references and expanded tokens. Null parts or a null role are empty.
    """
    kinds = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [format_turn(r, p) for r, p in zip(batch["role"].to_pylist(), batch["parts"].to_pylist())]
            text, start, end, attachments = zip(*found) if found else ([],) * 4
            columns = [batch["conv_id"], batch["turn"], pa.array(text, pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(attachments, kinds)]
            yield pa.record_batch(columns, names=["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("parts").cast(PARTS))
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long, attachments array<struct<type: string, ref: string, tokens: long>>")


def text_parts(text: str) -> Column:
    """A ``parts`` column with the text column ``text`` as the only part."""
    empty = (F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages"))
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *empty))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted turns say when read back, one row per ``conv_id``.

    Columns: ``n_turns``; ``turns_sha256`` of role, line break, text and line break of each
    turn; ``loss_chars`` and ``loss_sha256`` of the text under the loss mask; and
    ``formatted_chars``. Turns follow by ``turn``, nulls first, equal ones by their text. A
    null ``conv_id`` is a conversation too.
    """

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(turns(batches), key=lambda r: r[0]):
            said, learnt, n, loss, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, start, end in rows:
                role, content = read_turn(text)
                masked = unescape(text[start:end])
                said.update(f"{role}\n{content}\n".encode())
                learnt.update(masked.encode())
                n, loss, size = n + 1, loss + len(masked), size + len(text)
            row = {"conv_id": conv_id, "n_turns": n, "turns_sha256": said.hexdigest(), "loss_chars": loss, "loss_sha256": learnt.hexdigest(), "formatted_chars": size}
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.drop("turn").mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of plain turns (``conv_id``, ``turn``, ``role``, ``text``) and read it back."""
    return conversation_digests(format_turns(conversations.select("conv_id", "turn", "role", text_parts("text").alias("parts"))))
