"""Conversations as one training text each, with marks that say what a model learns from.

A template declares the marks around a turn, the roles whose texts are learned and which role
may follow which.  The roles of a conversation run through this finite-state machine.  A text
cannot forge a mark: wherever it holds the two characters that open one, a backslash parts
them, and its own backslashes are doubled, so that both can be undone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every mark starts with these characters.
OPENING = "<|"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in what order they may come."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(OPENING), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """One row per ``conv_id`` with ``segments``, ``formatted`` and ``valid_order``.

    ``segments`` are the pieces of the formatted text in order, each with ``learned`` for the
    loss.  Turns follow ``turn`` (null first), then role and text where it repeats; a null role
    or text counts as empty.  ``valid_order`` tells whether the roles follow the template;
    conversations that break it are formatted all the same.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]
    step = lambda state, t: F.when(F.concat(state, F.lit(">"), t["role"]).isin(allowed), t["role"])
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    no = F.lit(False)
    pieces = lambda t: F.array(
        segment(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.text)), no),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), no),
    )
    made = talks.select(
        "conv_id",
        F.aggregate("turns", F.lit("start"), step).isNotNull().alias("valid_order"),
        F.flatten(F.transform("turns", pieces)).alias("segments"),
    )
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    plain = lambda mark: "\\Q" + mark + "\\E"
    parts = F.split(formatted, plain(template.turn))
    turns = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, template.text, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, template.text, -1), template.end, 1)).alias("text"),
    ))


def learned_text(segments: Column) -> Column:
    """All text under the loss, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Format all conversations and sum each up by what can be read back from its text."""
    made = format_conversations(turns, template)
    read = made.select(
        "conv_id", "valid_order", "formatted",
        read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments")).alias("learned"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
