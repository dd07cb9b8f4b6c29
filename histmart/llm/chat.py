"""Convert a chat service's event log to training text with a loss mask.

The log records each message's history: streamed deltas, edits, regenerations and deletions.
:func:`replay_events` reconstructs the final messages, :func:`render_conversations` applies a chat
template, and :func:`parse_conversations` recovers the messages from the result. Long conversations stay
distributed across tasks: by message during replay, and by parts of consecutive turns once rendered.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histmart.llm.frames import text_or_empty
from histmart.operators.skew import with_group_aggregates

# Event kinds that discard a message's accumulated text. A "delta" appends to it instead.
RESET_EVENT_KINDS = ("start", "edit", "regenerate", "delete")

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    Any of these markers or ``reserved`` strings in a role or text is escaped with a backslash after its
    first character, so that tokenizers do not treat it as a control token. Backslashes are doubled.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and initials that none has inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?s)(?=\\|{'|'.join(map(re.escape, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def replay_events(events: DataFrame) -> DataFrame:
    """Replay ``events`` (conv_id, turn, message_id, seq, kind, role, text) into one row per message.

    The first three columns form the message key, and ``seq`` orders its events. Returns the key, the
    latest non-null ``role``, and the final ``text``: the last reset's text followed by subsequent deltas.
    Messages whose last reset is a "delete" are dropped.

    Null text is treated as empty and a null kind as "start". A null seq sorts first, and keys are
    compared null-safely. Unknown kinds are ignored, and redelivered events are deduplicated. For equal
    seq, resets precede deltas, and remaining ties are broken by kind and text. Empty input yields no
    rows, and other columns are ignored.
    """
    kind = F.coalesce("kind", F.lit("start")).alias("kind")
    events = events.select(
        *_MESSAGE_KEY, "seq", kind, "role", text_or_empty("text").alias("text")
    )
    is_reset = F.col("kind").isin(*RESET_EVENT_KINDS)
    events = with_group_aggregates(
        events.filter(is_reset | (F.col("kind") == "delta")),
        _MESSAGE_KEY,
        last_reset=F.max(F.when(is_reset, F.col("seq"))),
        last_role=F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
            "role"
        ],
    )
    messages = (
        events.filter("last_reset is null or seq >= last_reset")
        .groupBy(*_MESSAGE_KEY, F.col("last_role").alias("role"))
        .agg(
            F.max(F.when(is_reset, F.struct("kind", "text"))).alias("base"),
            F.sort_array(
                F.collect_set(F.when(~is_reset, F.struct("seq", "text")))
            ).alias("deltas"),
        )
    )
    text = F.concat_ws("", "base.text", "deltas.text")
    return messages.filter("base.kind is distinct from 'delete'").select(
        *_MESSAGE_KEY, "role", text.alias("text")
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render messages from :func:`replay_events` as rows of conv_id, part_no, ``formatted`` and ``loss_spans``.

    Each part covers ``turns_per_part`` turn numbers, so most conversations fit in one row and longer ones
    are split into parts ordered by ``part_no``. The spans (zero-based start and length, in code points)
    cover exactly the message texts of ``loss_role``, regardless of their length.

    Messages are ordered by turn, message id, role and text. Null turns come last, with a null ``part_no``.
    A null role or text is treated as empty. Every row is rendered as a turn, including duplicates. Other
    columns are ignored.
    """
    role = text_or_empty("role")
    text = text_or_empty("text")
    turns = messages.select(
        *_MESSAGE_KEY,
        F.floor(F.col("turn").cast("decimal(20)") / turns_per_part)
        .cast("long")
        .alias("part_no"),
        F.concat(
            F.lit(template.opening), template.escape(role), F.lit(template.separator)
        ).alias("header"),
        template.escape(text).alias("body"),
        (role == loss_role).alias("has_loss"),
    )
    part_window = Window.partitionBy("conv_id", "part_no").orderBy(
        "turn", "message_id", "header", "body"
    )
    formatted = F.concat("header", "body", F.lit(template.closing))
    length = F.length("body")
    end = F.sum(F.length(formatted)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(template.closing)
    span = F.when(
        F.col("has_loss"),
        F.struct((end - length).cast("int").alias("start"), length.alias("length")),
    )
    numbered_turns = turns.select(
        "conv_id",
        "part_no",
        F.row_number().over(part_window).alias("place"),
        formatted.alias("turn"),
        span.alias("span"),
    )
    return numbered_turns.groupBy("conv_id", "part_no").agg(
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("place", "turn")))["turn"]
        ).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_conversations(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` (role, text) parsed from ``formatted`` and ``loss_text`` from its loss spans, both unescaped."""
    formatted = F.col("formatted")

    def parse_turn(turn: Column) -> Column:
        content = F.substr(turn, F.lit(len(template.opening) + 1))
        role, text = (
            template.unescape(
                F.split_part(content, F.lit(template.separator), F.lit(n))
            )
            for n in (1, 2)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    span_texts = F.transform(
        "loss_spans",
        lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
    )
    return rendered_df.withColumns(
        {
            "turns": F.transform(
                F.array_remove(F.split(formatted, re.escape(template.closing)), ""),
                parse_turn,
            ),
            "loss_text": template.unescape(F.concat_ws("", span_texts)),
        }
    )
