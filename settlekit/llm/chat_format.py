"""Chat conversations as training text: turns in marked segments, each with its loss flag.

A declarative template gives every role its markers, whether its text is learned, and which
roles may follow: a finite-state machine over the roles. Control strings inside texts are
escaped, so the formatted text reads back to exactly the turns that went in.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """Markers around a turn's text, whether the text counts for the loss, and the roles that may come next."""

    start: str
    end: str
    loss: bool
    follows: tuple[str, ...]


TEMPLATE = {
    "system": Role("<<SYS>>", "<</SYS>>", False, ("user",)),
    "user": Role("[INST]", "[/INST]", False, ("assistant",)),
    "assistant": Role("<s>", "</s>", True, ("user",)),
}
OPENING = ("system", "user")
# A role that the template does not know: its name and its text between these markers.
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")

_ESCAPE = "\x1b"


def _escapes(template: dict[str, Role]) -> list[tuple[str, str]]:
    """Control strings and what stands for them: the escape character and a code, one private-use character each.

    No control string may contain the escape character or such a code; there are 6,400 codes.
    """
    controls = [_ESCAPE, *OTHER, *(m for role in template.values() for m in (role.start, role.end))]
    return [(control, _ESCAPE + chr(0xE000 + i)) for i, control in enumerate(controls)]


def escape(text: Column, template: dict[str, Role] = TEMPLATE) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), _escapes(template), text)


def unescape(text: str, template: dict[str, Role] = TEMPLATE) -> str:
    for control, code in reversed(_escapes(template)):
        text = text.replace(code, control)
    return text


def format_turns(turns: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """One row per turn of (conv_id, turn, role, text): conv_id, turn_no, in_order and segments.

    segments is an array of (text, loss); joined over a conversation's rows by turn_no they are
    its training text. in_order is false where the machine does not allow the role after the
    one before it; such turns are formatted all the same. Null roles and texts count as empty,
    rows without conv_id form one conversation, and equal turn numbers are ordered by role and
    text. Nothing is gathered per conversation, so one may hold any share of the rows.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    rows = rows.select("*", (F.row_number().over(order) - 1).alias("turn_no"), before.alias("before"))
    allowed = F.when(F.col("before").isNull(), F.col("role").isin(*OPENING))
    body = escape(F.col("text"), template)
    segment = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    segments = F.when(F.lit(False), F.array(segment(F.lit(""))))
    for name, role in template.items():
        allowed = allowed.when(F.col("before") == name, F.col("role").isin(*role.follows))
        parts = F.array(segment(F.lit(role.start)), segment(body, role.loss), segment(F.lit(role.end)))
        segments = segments.when(F.col("role") == name, parts)
    head = F.concat(F.lit(OTHER[0]), escape(F.col("role"), template), F.lit(OTHER[1]))
    segments = segments.otherwise(F.array(segment(head), segment(body), segment(F.lit(OTHER[2]))))
    return rows.select("conv_id", "turn_no", F.coalesce(allowed, F.lit(False)).alias("in_order"), segments.alias("segments"))


def read_turn(text: str, template: dict[str, Role] = TEMPLATE) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    for name, role in template.items():
        if text.startswith(role.start):
            return name, unescape(text[len(role.start) : -len(role.end)], template)
    name, body = text[len(OTHER[0]) : -len(OTHER[2])].split(OTHER[1])
    return unescape(name, template), unescape(body, template)


def summarise_conversations(formatted: DataFrame, template: dict[str, Role] = TEMPLATE) -> DataFrame:
    """Digests of what the formatted turns read back to, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars
    and loss_sha256 (the unescaped text under the loss), formatted_chars and in_order (all
    turns were). Turns stream through in order, so memory does not grow with a conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(batches):
        last, state = object(), None
        done: list[tuple] = []

        def close():
            if state:
                done.append((last, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]))

        def emit():
            columns = list(zip(*done)) if done else [()] * len(names)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for conv, fine, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "segments"))):
                if conv != last or state is None:
                    close()
                    last, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                whole = "".join(s["text"] for s in segments)
                role, text = read_turn(whole, template)
                learned = "".join(unescape(s["text"], template) for s in segments if s["loss"])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(whole)
                state[5] &= fine
            yield emit()
        close()
        yield emit()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return ordered.select("conv_id", "in_order", "segments").mapInArrow(read, schema)
