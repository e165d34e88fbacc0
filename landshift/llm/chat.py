"""Chat logs to training text.

A chat is kept as a log of events: streamed deltas, edits, regenerations and
deletions of its messages. The log is partitioned by conversation and sorted
by message and sequence number; one pass folds the events of each message into
its final text and renders it. Only the message at hand is held in memory, so
a conversation may be of any length.

The template marks each turn with control strings. Where a text itself holds
such a string, or one of another chat format, a backslash is put after its
first character, so that the string no longer works as a mark, and taken out
again on reading.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Control strings of common chat formats, neutralised wherever a text holds them.
FOREIGN_MARKS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                 "<|endoftext|>")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``start`` role ``message`` text ``end``."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    others: tuple[str, ...] = FOREIGN_MARKS

    def escape(self, text: str) -> str:
        return _inside_marks(self, r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return _inside_marks(self, r"\\+").sub(lambda m: m[0][1:], text)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """The formatted turn, and where its text begins and ends in it."""
        head = f"{self.start}{self.escape(role)}{self.message}"
        body = self.escape(text)
        return f"{head}{body}{self.end}", len(head), len(head) + len(body)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """(role, text) of all turns in a formatted conversation or a part of it that holds whole turns."""
        for turn in formatted.split(self.end)[:-1]:
            role, text = turn.removeprefix(self.start).split(self.message)
            yield self.unescape(role), self.unescape(text)


@functools.cache
def _inside_marks(template: ChatTemplate, slashes: str) -> re.Pattern:
    """Matches ``slashes`` after the first character of any control string."""
    marks = sorted({template.start, template.message, template.end, *template.others})
    return re.compile("|".join(f"(?<={re.escape(m[0])}){slashes}(?={re.escape(m[1:])})" for m in marks))


def fold(text: list[str] | None, kind: str | None, new: str) -> list[str] | None:
    """Apply one event to a message, held as a list of its parts; None stands for no message.

    ``delta`` adds to the text, ``edit`` and ``regenerate`` start it again with
    what they carry, ``delete`` removes the message until a later event
    writes it anew.
    """
    if kind == "delete":
        return None
    if kind in ("edit", "regenerate") or text is None:
        return [new]
    text.append(new)
    return text


def format_chats(events: DataFrame, template: ChatTemplate = ChatTemplate(), trained_role: str = "assistant",
                 conversation: str = "conv_id", message: str = "message") -> DataFrame:
    """Fold chat events into final messages and render each as a turn.

    ``events`` has the two key columns and ``seq``, ``kind`` (see ``fold``; null
    counts as ``delta``), ``role`` and ``text``. Messages follow each other by
    ``message``, the events of one by ``seq``; both may have any type that can
    be ordered. The last role that is not null holds. Returns, sorted within
    partitions, one row per message that was not deleted: the keys,
    ``formatted``, ``loss_start`` and ``loss_end`` (characters of ``formatted``
    to train on; equal where none are). Joining ``formatted`` in order gives the
    conversation. Null roles and texts are empty strings, null keys are keys like
    any other, other columns are not carried and no events give no rows.
    """
    keys = [F.col(conversation).alias("c"), F.col(message).alias("m")]
    dealt = events.select(*keys, "seq", "kind", "role", "text").repartitionByRange("c", "m").sortWithinPartitions(
        "c", "m", "seq")
    schema = T.StructType([
        T.StructField(conversation, events.schema[conversation].dataType),
        T.StructField(message, events.schema[message].dataType), T.StructField("formatted", T.StringType()),
        T.StructField("loss_start", T.LongType()), T.StructField("loss_end", T.LongType())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = role = text = None
        first = True
        rows: list[tuple] = []
        types: list[pa.DataType] = []

        def finish() -> None:
            if not first and text is not None:
                turn, start, end = template.render(role or "", "".join(text))
                rows.append((*key, turn, start, end if role == trained_role else start))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = [*types, pa.string(), pa.int64(), pa.int64()]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            types = [batch.schema.field(i).type for i in (0, 1)]
            columns = [batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5)]
            for c, m, kind, new_role, new in zip(*columns):
                if first or (c, m) != key:
                    finish()
                    key, role, text, first = (c, m), None, None, False
                role = new_role if new_role is not None else role
                text = fold(text, kind, new or "")
            yield flush()
        if types:
            finish()
            yield flush()

    return dealt.mapInArrow(render, schema)


def chat_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), conversation: str = "conv_id",
                 message: str = "message") -> DataFrame:
    """Read formatted conversations back and sum each up, to check that nothing was lost.

    Returns per conversation ``n_turns``, ``turns_sha256`` (over role, newline,
    text and newline of every turn), ``loss_chars`` and ``loss_sha256`` (over the
    unescaped text to train on) and ``formatted_chars``. A conversation streams
    through one task turn by turn, as its digests need the order.
    """
    schema = T.StructType([
        T.StructField(conversation, formatted.schema[conversation].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, kind = [], None

        def flush(done: list) -> pa.RecordBatch:
            columns = list(zip(*[(c, n, t.hexdigest(), k, x.hexdigest(), f) for c, n, t, k, x, f in done])) or [()] * 6
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for c, turn, start, end in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                if not rows or rows[-1][0] != c:
                    rows.append([c, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                now = rows[-1]
                for role, text in template.parse(turn):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                trained = template.unescape(turn[start:end])
                now[3] += len(trained)
                now[4].update(trained.encode("utf-8", "surrogatepass"))
                now[5] += len(turn)
            yield flush(rows[:-1])
            rows = rows[-1:]
        if kind is not None:
            yield flush(rows)

    return formatted.repartition(conversation).sortWithinPartitions(conversation, message).select(
        conversation, "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
