"""Formatting conversations for training, with a loss flag per text segment.

A template names the control strings around each turn, the roles, which role
may follow which, and whose words are trained on. Texts that contain control
strings are escaped, so a formatted conversation always reads back exactly.
Everything here is a column expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """Control strings start with ``<|``. ``follows`` maps a role, or "" for the
    start, to the roles that may come next; a conversation may end after a role in ``last``."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    follows: dict[str, tuple[str, ...]] = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    last: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()
# Stands for a line feed in a role, since a line feed ends the role.
LINE_FEED = "<|line_feed|>"


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, and one more where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the roles through the state machine: the state is the last role, or NULL after a wrong turn."""
    steps = [F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after]
    state = F.aggregate(roles, F.lit(""), lambda state, role: F.when(F.concat(state, F.lit(">"), role).isin(*steps), role))
    return F.coalesce(state.isin(*template.last), F.lit(False))


def format_chats(
    turns: DataFrame, template: ChatTemplate = CHAT,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation: its id, ``segments`` (text and loss flag
    in order; joined, they are the formatted conversation) and ``valid``
    (whether the turns follow the template's order).

    Turns are ordered by number, then role and text; a NULL number comes first.
    A NULL text or role is empty.
    Conversations in a wrong order are formatted too. Rows without an id are one
    conversation. Other columns are ignored.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("n"), role.alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        parts = [
            (F.concat(F.lit(template.turn_start), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n")), F.lit(False)),
            (escape(t["text"]), t["role"].isin(*template.trained)),
            (F.lit(template.turn_end + "\n"), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    valid = _valid(F.transform("turns", lambda t: t["role"]), template)
    return chats.select(F.col("id").alias(id_col), F.flatten(F.transform("turns", segments)).alias("segments"), valid.alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation."""
    pieces = F.filter(F.split(text, re.escape(template.turn_end) + "\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.replace(F.substring(head, F.lit(len(template.turn_start) + 1), F.length(head)), F.lit(LINE_FEED), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"))

    return F.transform(pieces, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss flag, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the result."""
    chats = format_chats(turns).withColumn("text", formatted_text(F.col("segments")))
    chats = chats.select("conv_id", "valid", F.length("text").alias("size"), read_turns(F.col("text")).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.col("size").cast("bigint").alias("formatted_chars"), "valid",
    )
