"""Chat logs turned into training text, with a mask of what a model should learn to say.

A log holds events: messages that start, grow by streamed pieces, are edited or generated anew.
Its rows are partitioned by conversation and sorted by sequence number. Each task folds them into
the final messages as they pass by, and renders each conversation when its last event is through.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: The marks around a turn, and the control strings that tokenizers of chat models give a meaning.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
CONTROL_STRINGS = [TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_REST = "|".join(re.escape(text[1:]) for text in CONTROL_STRINGS)
_PLAIN = re.compile(rf"([<\[]\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_REST})")
#: Characters of rendered text that are handed on together.
BATCH_CHARS = 4 << 20

FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])
READ = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    """Puts a backslash into each control string, after its first character and any backslashes there."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Takes back ``escape``, for every text."""
    return _ESCAPED.sub(r"\1", text)


def format_chats(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Folds each conversation's events into final messages and renders them.

    Columns of ``events``: ``conv_id`` (long), ``seq``, ``kind``, ``message``, ``role``, ``text``. In
    order of ``seq``, null first, an event does this to the message of its conversation that
    ``message`` names:

    * ``start``: a new message with this role and text; if there is one already, it is overwritten
    * ``delta``: the text is added at the end
    * ``edit``: the text replaces the old one
    * ``regenerate``: the old text goes, and so do all later messages, which answered it

    All but ``start`` pass over messages that are not there, as do unknown kinds. Events that
    repeat the ``seq`` of the one before were delivered twice and count once. Null roles and
    texts are empty. Rows without ``conv_id`` are left out, further columns ignored.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: where the texts of ``learned_role`` lie in
    ``formatted``, in characters. A task holds one conversation's present texts at a time, however
    many events it has.
    """
    order = [F.col("conv_id"), F.col("seq").asc_nulls_first(), F.col("message"), F.col("kind").desc(), F.col("role"), F.col("text")]
    log = events.where("conv_id is not null").select(F.col("conv_id").cast("long"), "seq", "kind", "message", "role", "text")

    def rendered(batches):
        rows, size = [], 0
        for conv_id, messages in _folded(batches):
            text, spans = _render(messages, learned_role)
            rows.append({"conv_id": conv_id, "formatted": text, "loss_spans": spans})
            size += len(text)
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, FORMATTED)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, FORMATTED)

    return log.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(rendered, from_arrow_schema(FORMATTED))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Reads back what ``format_chats`` made: ``turns`` with role and text, ``learned`` (all text
    under the loss spans, unescaped and joined) and ``formatted_chars``. Null ``formatted`` gives no turns."""

    def read(batches):
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                learned = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans or [])
                rows.append({"conv_id": conv_id, "turns": _parse(text), "learned": learned, "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, READ)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(read, from_arrow_schema(READ))


def _folded(batches):
    """Each conversation's id and final messages, from sorted events."""
    now, last, messages = None, None, {}
    for batch in batches:
        for conv_id, seq, kind, message, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != now:
                if now is not None:
                    yield now, messages
                now, last, messages = conv_id, None, {}
            if seq is not None and seq == last:
                continue
            last = seq
            if kind == "start":
                messages[message] = [role or "", [text or ""]]
            elif message not in messages:
                continue
            elif kind == "delta":
                messages[message][1].append(text or "")
            elif kind == "edit":
                messages[message][1] = [text or ""]
            elif kind == "regenerate":
                messages[message][1] = []
                while next(reversed(messages)) != message:
                    messages.popitem()
    if now is not None:
        yield now, messages


def _render(messages: dict, learned_role: str) -> tuple[str, list[dict]]:
    parts, spans, at = [], [], 0
    for role, pieces in messages.values():
        head = f"{TURN_START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
        text = escape("".join(pieces))
        at += len(head)
        if role == learned_role:
            spans.append({"start": at, "stop": at + len(text)})
        parts += [head, text, f"{TURN_END}\n"]
        at += len(text) + len(TURN_END) + 1
    return "".join(parts), spans


def _parse(text: str) -> list[dict]:
    turns, at = [], 0
    while at < len(text):
        line = text.index("\n", at)
        end = text.index(TURN_END, line)
        role = text[at + len(TURN_START):line].replace("%0A", "\n").replace("%25", "%")
        turns.append({"role": unescape(role), "text": unescape(text[line + 1:end])})
        at = end + len(TURN_END) + 1
    return turns
