"""Format conversations for training, in DataFrame operations only.

A template says how each role's turns are marked and which texts the model
learns to write. A finite-state machine over the roles tells whether the turns
come in an order the template allows. Control characters of the markup are
escaped inside roles and texts, so :func:`read_turns` gets every turn back from
the formatted text, whatever it says.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a character that the markup uses. The escape character comes first
#: when escaping and last when reading back.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}


class Template(NamedTuple):
    """Learnt roles, and the allowed next roles after each role ("" is the start)."""

    learnt: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    }
    last: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _final_role(roles: Column, template: Template) -> Column:
    """The machine's state after all turns; null once a turn was out of order."""
    allowed = F.array(*(F.lit(f"{a}>{b}") for a, following in template.order.items() for b in following))
    return F.aggregate(
        roles, F.lit(""), lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit(">"), role)), role)
    )


def format_conversations(
    turns: DataFrame, template: Template = CHAT, conversation: str = "conv_id",
    turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Return one row per conversation: its id, ``segments``, ``formatted``, ``in_order``.

    ``segments`` are pieces of text in order, each with ``loss``: whether the
    model learns it. ``formatted`` is all of them joined. Turns are ordered by
    number, then role and text. Null roles and texts are empty; rows with a null
    conversation id form one conversation. Conversations whose turns are out of
    order are formatted like all others and have ``in_order`` false.
    """
    value = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    rows = turns.groupBy(F.col(conversation).alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), *value))).alias("turns")
    )

    def pieces(t: Column) -> Column:
        head, tail = F.concat(F.lit("<turn "), escaped(t["role"]), F.lit(">")), F.lit("</turn>\n")
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), t["role"].isin(*template.learnt).alias("loss")),
            F.struct(tail.alias("text"), F.lit(False).alias("loss")),
        )

    final = _final_role(F.transform("turns", lambda t: t["role"]), template)
    return rows.select(
        F.col("_id").alias(conversation),
        F.flatten(F.transform("turns", pieces)).alias("segments"),
        F.coalesce(final.isin(*template.last), F.lit(False)).alias("in_order"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    marked = F.filter(F.split(formatted, "<turn "), lambda part, at: at > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, ">", 1)
        text = F.substring_index(F.substring(part, F.length(role) + 2, F.length(part)), "<", 1)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(marked, turn)


def learnt_text(segments: Column) -> Column:
    """All text that the model learns to write, unescaped and joined."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and checksums of conversations, read back from their formatted form."""
    formatted = format_conversations(turns)
    read = formatted.select("*", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
