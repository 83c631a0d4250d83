"""Formatting of chat conversations as training text with a loss mask.

A template states how a turn is written, which roles the model learns from and
which role may follow which. Texts are escaped, so that nothing a user writes
can pass for a turn marker, and the escaping can be undone exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlferry.llm.columns import named

#: Every marker starts with these two characters; a text never holds them unescaped.
MARK = "<|"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``turn`` role ``body`` text ``end``.

    ``follows`` gives the transitions of the turn order, a finite-state machine
    whose state is the latest role; ``start`` is its first state.
    """

    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def __post_init__(self) -> None:
        marks = (self.turn, self.body, self.end)
        if len(set(marks)) < 3 or any(m.rfind(MARK) != 0 for m in marks):
            raise ValueError(f"turn, body and end must differ, and each hold {MARK} once, at its start")


def escape(text: Column) -> Column:
    """``text`` without any unescaped marker; a null is empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit(MARK), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _order_valid(roles: Column, template: ChatTemplate) -> Column:
    """Whether the machine accepts the roles; an unknown role ends in no state."""
    steps = [(f"{a}>{b}", b) for a, then in template.follows.items() for b in then]
    table = F.create_map(*[F.lit(x) for step in steps for x in step])
    state = F.aggregate(
        roles, F.lit("start"),
        lambda state, role: F.coalesce(F.try_element_at(table, F.concat(state, F.lit(">"), role)), F.lit("")))
    return state.isin(*template.last)


def format_chats(df: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``order_valid``.

    ``segments`` is an array of (text, loss) whose texts, joined, are the
    training text; ``loss`` marks what the model learns from. Turns are sorted
    by turn number, nulls first, then role and text. Null roles and texts count
    as empty, repeated rows stay, null ids form one conversation. A conversation
    that breaks the turn order is formatted too, with ``order_valid`` false.
    Other columns of ``df`` are left out.
    """
    turn = F.struct(
        named(turn_col).alias("turn"),
        F.coalesce(named(role_col), F.lit("")).alias("role"),
        F.coalesce(named(text_col), F.lit("")).alias("text"),
    )
    chats = df.groupBy(named(conv_col).alias(conv_col)).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.body)), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    return chats.select(
        named(conv_col),
        F.flatten(F.transform("_turns", segments)).alias("segments"),
        _order_valid(F.transform("_turns", lambda t: t["role"]), template).alias("order_valid"),
    )


def joined(segments: Column) -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a training text holds, unescaped."""
    def cut(text: Column, mark: str) -> Column:
        return F.split(text, re.escape(mark))

    def turn(piece: Column) -> Column:
        return F.struct(
            unescape(cut(piece, template.body)[0]).alias("role"),
            unescape(cut(cut(piece, template.body)[1], template.end)[0]).alias("text"),
        )

    pieces = cut(formatted, template.turn)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and summarises what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars, loss_sha256, formatted_chars and order_valid.
    """
    chats = format_chats(df, template).withColumn("formatted", joined(F.col("segments")))
    chats = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    chats = chats.withColumn("learned", learned_text(F.col("segments")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "order_valid",
    )
