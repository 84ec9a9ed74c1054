"""Chat formatting from event logs.

A log holds what happened to each turn of a conversation, in sequence: whole
messages, streamed deltas, edits and regenerations. The events are partitioned
by conversation and sorted, then folded into final messages one turn at a
time, so a conversation of any length needs memory for one message only.

Template: ``### role: text </turn>`` and a line break per turn. In texts and
roles a backslash is put before every backslash and into every ``##`` and
``</``, so no text can show a mark of the template, and taking the backslashes
out again gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``message`` starts a new message, ``delta`` appends to the turn's latest
#: one, ``edit`` replaces its text, ``regenerate`` empties it for new deltas.
EVENTS = ("message", "delta", "edit", "regenerate")
FORMATTED = "conv_id long, position long, text string, loss_start int, loss_end int"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

END = " </turn>\n"
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</", "<\\/")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends."""
    head = f"### {escape(role).replace(':', chr(92) + ':')}: "
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def fold_events(events: Iterable[tuple]) -> Iterator[tuple[int, str, str]]:
    """``(conv_id, role, text)`` of every final message.

    ``events`` are ``(conv_id, turn, kind, role, text)`` in order. An event
    on a turn without a message starts one.
    """
    key = role = None
    parts: list[str] | None = None
    for conv_id, turn, kind, event_role, text in events:
        if parts is not None and (kind == "message" or (conv_id, turn) != key):
            yield key[0], role, "".join(parts)
            parts = None
        if parts is None:
            key, role, parts = (conv_id, turn), event_role or "", []
        if kind != "delta":
            parts.clear()
        parts.append(text or "")
    if parts is not None:
        yield key[0], role, "".join(parts)


def _ordered(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(events: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per final message: its place in the conversation and its text in the template.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind`` (see ``EVENTS``),
    ``role`` and ``text``. Null roles and texts count as empty, null turns
    come first. Turns of ``loss_roles`` are under the loss mask from
    ``loss_start`` to ``loss_end``; for others both are null.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "kind", "role", "text")))

        out: list[tuple] = []
        size = position = 0
        conversation = object()
        for conv_id, role, text in fold_events(rows()):
            position = position + 1 if conv_id == conversation else 0
            conversation = conv_id
            formatted, start, end = render_turn(role, text)
            out.append((conv_id, position, formatted, *((start, end) if role in loss_roles else (None, None))))
            size += len(formatted)
            if size > 4 << 20:
                yield _batch(out)
                out, size = [], 0
        if out:
            yield _batch(out)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
        names = ["conv_id", "position", "text", "loss_start", "loss_end"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    columns = events.select("conv_id", "turn", "seq", "kind", "role", "text")
    return _ordered(columns, "turn", "seq", "role", "text").mapInArrow(render, FORMATTED)


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of whole turns (``conv_id``, ``turn``, ``role``, ``text``) as an event log.

    Every row is a message of its own, also when turns repeat.
    """
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text",
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Checksums of conversations, read back from their formatted turns.

    Per conversation: the turns, a SHA-256 over role and text of each (a line
    break after either), size and SHA-256 of all text under the loss mask, and
    the size of the formatted text, in code points.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current = None
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_start", "loss_end"))):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = parse_turn(text)
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
            if done:
                yield finished(done)
                done = []
        if current is not None:
            yield finished([current])

    def finished(rows: list[list]) -> pa.RecordBatch:
        rows = [(c, n, t.hexdigest(), k, s.hexdigest(), f) for c, n, t, k, s, f in rows]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)

    return _ordered(formatted, "position").mapInArrow(digest, DIGESTS)
