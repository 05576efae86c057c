"""Chat formatting: turns become marked-up text with a loss span each, and can be read back.

A template states, as data, the markers, the allowed order of roles and the roles that are trained
on.  A finite-state machine walks each conversation through the allowed order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, role order and loss of a chat format.

    ``follows`` maps a role, or ``start``, to the roles that may come next.  ``opening`` and
    ``closing`` must begin with ``<|``, which never appears in an escaped text.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    trained: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()

TURN_SCHEMA = "conv_id long, position long, formatted string, loss_start int, loss_end int, in_order boolean"
SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)
_TURN_FIELDS = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()),
    ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("in_order", pa.bool_()),
])
_SUMMARY_FIELDS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_()),
])


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, ... so that no marker is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def format_turns(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format every turn; one row per turn, a conversation's rows together and in order.

    A conversation's training text is its ``formatted`` values one after another.  The code points
    from ``loss_start`` to ``loss_end`` of a turn count for the loss; other turns have an empty span.
    ``in_order`` is false from the first turn whose role may not follow the one before.

    Turns go by ``turn``, nulls first, then role and text; repeated rows all stay.  A null role or
    text is empty.  Rows stream through each task, so a conversation of any length needs no memory.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state, in_order = object(), 0, START, True
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, position, state, in_order = conv_id, 0, START, True
                in_order = in_order and role in template.follows.get(state, ())
                head = f"{template.opening}{_escape_role(role)}\n"
                body = escape(text)
                end = len(head) + len(body) if role in template.trained else len(head)
                out.append((conv_id, position, head + body + template.closing, len(head), end, in_order))
                position, state = position + 1, role
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _TURN_FIELDS)], schema=_TURN_FIELDS)

    return ordered.mapInArrow(run, TURN_SCHEMA)


def read_back(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Parse formatted turns again and digest each conversation.

    Takes the rows of ``format_turns`` as they come from it, in its order.  ``turns_sha256`` covers
    role, line feed, text and line feed of every turn; ``loss_sha256`` the unescaped text under the
    loss spans.  Raises ``ValueError`` on a turn that does not follow the template.
    """
    turn = re.compile(f"{re.escape(template.opening)}([^\n]*)\n(.*){re.escape(template.closing)}", re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close():
            if current:
                conv_id, n, turns, loss_chars, loss, chars, in_order = current
                done.append((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, in_order))

        def flush():
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _SUMMARY_FIELDS)], schema=_SUMMARY_FIELDS)
            done.clear()
            return batch

        for batch in batches:
            for conv_id, _, text, start, end, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if not current or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, sha256(), 0, sha256(), 0, True]
                found = turn.fullmatch(text)
                if not found:
                    raise ValueError(f"conversation {conv_id} has a turn that does not follow the template")
                trained = unescape(text[start:end])
                current[1] += 1
                current[2].update(f"{_unescape_role(found[1])}\n{unescape(found[2])}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(text)
                current[6] = in_order
            if done:
                yield flush()
        close()
        if done:
            yield flush()

    return formatted.mapInArrow(run, SUMMARY_SCHEMA)
