"""Conversations as training text that can be read back exactly.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``. Every rendered turn goes through the same parser that readers
use; where the parser does not give back the source, because the text holds
control strings, the text is escaped, then the role as well. Escaping puts a
backslash into every ``<|``, and one more where some stand already, so it can be
undone and an escaped text holds no control string.

All work is done in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Stands for a line break within a role, which ends at the first one.
ROLE_BREAK = "<|nl|>"
# The roles whose texts a model learns to write.
LEARNT_ROLES = ("assistant",)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit(ROLE_BREAK))


def _rendered(role: Column, text: Column) -> list[Column]:
    """What stands before a text, the text, and what stands behind it."""
    return [F.concat(F.lit(START), role, F.lit("\n")), text, F.lit(END)]


def _parsed_turn(piece: Column) -> Column:
    """The turn in what follows a start mark; NULL if it breaks the grammar."""
    role = F.substring_index(piece, "\n", 1)
    text = piece.substr(F.length(role) + 2, F.length(piece) - F.length(role) - 1 - F.lit(len(END)))
    plain_role = F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))
    good = piece.contains("\n") & piece.endswith(END) & ~plain_role.contains("<|") & ~text.contains("<|")
    return F.when(good, F.struct(unescaped(plain_role).alias("role"), unescaped(text).alias("text")))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``array<struct<role, text>>``.

    A turn that breaks the grammar gives NULL, as does text before the first turn.
    """
    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    turns = F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 1), _parsed_turn)
    return F.when(F.startswith(formatted, F.lit(START)) | (formatted == ""), turns)


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(segments["text"], "")


def learnt_texts(segments: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescaped(s["text"]))


def formatted_conversations(turns: DataFrame, learnt_roles: tuple[str, ...] = LEARNT_ROLES) -> DataFrame:
    """One row per conversation: ``conv_id`` and its text as ``segments``.

    ``turns`` has ``conv_id, turn, role, text``; other columns play no part.
    ``segments`` is an ``array<struct<text, in_loss>>``: the texts joined are the
    formatted conversation, and ``in_loss`` marks those that a model learns to
    write, which are the texts of ``learnt_roles`` without their marks.

    Turns stand in the order of ``turn``, a null one first; turns of equal number
    by role and text. Repeated rows are turns of their own. A null role or text
    counts as empty, and rows without a ``conv_id`` form one conversation. A
    conversation is one value, so its whole text must fit in a task's memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    attempts = [_rendered(role, text), _rendered(role, escaped(text))]
    written = F.array(*_rendered(_escaped_role(role), escaped(text)))
    for parts in reversed(attempts):
        written = F.when(parsed_turns(F.concat(*parts)).eqNullSafe(source), F.array(*parts)).otherwise(written)
    rendered = turns.select("conv_id", "turn", role.isin(*learnt_roles).alias("learnt"), written.alias("parts"))
    listed = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "parts", "learnt"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.transform(
        t["parts"], lambda part, at: F.struct(part.alias("text"), (t["learnt"] & (at == 1)).alias("in_loss")))))
    return listed.select("conv_id", segments.alias("segments"))
