"""Conversations as training text, with marks on what the model learns to write.

Rows are sorted by conversation and turn and pass through the compiled template
as a stream, so memory does not grow with a conversation's length.  The result
has a row per conversation; only one longer than ``PART_CHARS`` takes several.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.templates import compile_template

TURN_TEMPLATE = """{% for message in messages %}<turn {{ message.role | escape_name }}>
{% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% endgeneration %}
{% else %}{{ message.text | escape }}{% endif %}</turn>
{% endfor %}"""

# A formatted conversation is cut after the turn piece that reaches this length.
PART_CHARS = 4_000_000

_CONTROL = re.compile(r"\\|<(?=/?turn)")
_NAME_CONTROL = re.compile(r"[\\<>\n]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ((?:[^\\>]++|\\.)*+)>\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)

FORMATTED = "conv_id long, part int, text string, learned array<struct<start: int, end: int>>"


def escape(text: str | None) -> str:
    """``text`` with a backslash before every backslash and turn mark."""
    return _CONTROL.sub(r"\\\g<0>", text or "")


def escape_name(text: str | None) -> str:
    return _NAME_CONTROL.sub(r"\\\g<0>", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


FILTERS = {"escape": escape, "escape_name": escape_name}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from batch.slice(at, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: Callable[[dict], int]) -> Iterator[pa.RecordBatch]:
    kept, held = [], 0
    for row in rows:
        kept.append(row)
        held += size(row)
        if held >= PART_CHARS or len(kept) >= 5000:
            yield pa.RecordBatch.from_pylist(kept, schema=schema)
            kept, held = [], 0
    if kept:
        yield pa.RecordBatch.from_pylist(kept, schema=schema)


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE,
                         filters: dict[str, Callable] | None = None) -> DataFrame:
    """Formatted text per conversation: (conv_id, part, text, learned).

    ``learned`` holds the code point ranges of ``text`` inside generation
    marks.  Turns go by ``turn``, ties by role and text; repeated rows are
    repeated turns.  Null roles and texts are empty; rows without conv_id make
    up one conversation without id.  Extra columns are ignored.
    """
    render = compile_template(template, {**FILTERS, **(filters or {})})
    schema = pa.schema([
        ("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
        ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ])

    def parts(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, messages in groupby(rows, key=lambda row: row["conv_id"]):
            texts, spans, length, part = [], [], 0, 0
            for text, learned in render({"messages": messages}):
                if length >= PART_CHARS:
                    yield {"conv_id": conv_id, "part": part, "text": "".join(texts), "learned": spans}
                    texts, spans, length, part = [], [], 0, part + 1
                if learned and text:
                    spans.append({"start": length, "end": length + len(text)})
                texts.append(text)
                length += len(text)
            yield {"conv_id": conv_id, "part": part, "text": "".join(texts), "learned": spans}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(parts(_rows(batches)), schema, lambda row: len(row["text"]))

    wanted = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = wanted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, FORMATTED)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What ``format_conversations`` with the turn template wrote, read back.

    Per conversation: its number of turns, a digest of their roles and texts,
    length and digest of the learned texts, and the formatted length.  Escapes
    are undone, so equal digests mean that formatting lost nothing.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
            turns, learned, n_turns, loss_chars, chars, rest = sha256(), sha256(), 0, 0, 0, ""
            for part in parts:
                for span in part["learned"]:
                    text = unescape(part["text"][span["start"]:span["end"]])
                    learned.update(text.encode())
                    loss_chars += len(text)
                chars += len(part["text"])
                rest += part["text"]
                at = 0
                while turn := _TURN.match(rest, at):
                    turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                    n_turns, at = n_turns + 1, turn.end()
                rest = rest[at:]
            if rest:
                raise ValueError(f"conversation {conv_id} does not end with a whole turn")
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": learned.hexdigest(), "formatted_chars": chars}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(_rows(batches)), schema, lambda row: 0)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
