"""Rendering canonical turns as training text with a loss mask, and reading that text back.

Everything is a built-in expression.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglot.functions.arithmetic import floor_div
from tallyglot.llm.columns import sanitize_text

_ACCUMULATOR_SCHEMA = (
    "struct<chars: long, spans: array<struct<start: long, length: long>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``turn_start``, role, ``text_start``, text, ``turn_end``.

    No role or text can forge these or the ``reserved`` strings. Wherever one occurs, with any
    number of backslashes after its first character, one more is put there: ``</s>`` becomes
    ``<\\/s>``. All other text, backslashes included, stays as it is.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        openers = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or openers & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped: it may overlap a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_pattern(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_pattern() + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``role, text`` of each turn in formatted text."""

        def read(turn: Column) -> Column:
            role = F.substring_index(turn, self.text_start, 1)
            text = F.substring_index(
                F.substring_index(turn, self.text_start, -1), self.turn_end, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(parts, lambda _, place: place > 0), read)

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped and with nothing between the spans."""
        masked = F.transform(
            loss_spans, lambda s: F.substring(formatted, s.start + 1, s["length"])
        )
        return F.array_join(F.transform(masked, self.unescape), "")

    def _opener_pattern(self) -> str:
        openers = (
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
        )
        return f"({'|'.join(openers)})"


def format_turns(
    turns: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 128,
) -> DataFrame:
    """The ``keys`` with ``segment, formatted, loss_spans``, from rows with ``turn, role, text``.

    A row covers ``segment_turns`` turn numbers, so an endless conversation is spread over tasks;
    its segments, joined in order, give its whole text. ``loss_spans`` has ``start`` (from 0) and
    ``length`` in code points for each text of the trained role.

    A null role or text is empty. Rows with one turn number are all kept, ordered by role and text.
    Rows without one form a null segment, and a null key is a key like any other.
    """
    rows = turns.select(
        *keys,
        floor_div(F.col("turn"), segment_turns).alias("segment"),
        F.struct(
            "turn", *(sanitize_text(name).alias(name) for name in ("role", "text"))
        ).alias("row"),
    )
    ordered = rows.groupBy(*keys, "segment").agg(
        F.sort_array(F.collect_list("row")).alias("rows")
    )

    def render(row: Column) -> Column:
        start = F.lit(template.turn_start)
        text_start = F.lit(template.text_start)
        return F.struct(
            F.concat(start, template.escape(row.role), text_start).alias("header"),
            template.escape(row.text).alias("text"),
            (row.role == template.trained_role).alias("trained"),
        )

    def advance(done: Column, turn: Column) -> Column:
        start = done.chars + F.length(turn.header)
        length = F.length(turn.text).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn.trained, F.concat(done.spans, F.array(span))).otherwise(
            done.spans
        )
        chars = start + length + len(template.turn_end)
        return F.struct(chars.alias("chars"), spans.alias("spans"))

    texts = F.transform(
        "rendered", lambda t: F.concat(t.header, t.text, F.lit(template.turn_end))
    )
    nothing = F.struct(F.lit(0), F.array()).cast(_ACCUMULATOR_SCHEMA)
    return ordered.withColumn("rendered", F.transform("rows", render)).select(
        *keys,
        "segment",
        F.array_join(texts, "").alias("formatted"),
        F.aggregate("rendered", nothing, advance).spans.alias("loss_spans"),
    )


def compute_conversation_digests(
    segments: DataFrame,
    order: Sequence[str] = ("segment",),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Read formatted ``segments`` back, and give each ``conv_id`` digests to compare with a source.

    ``turns_sha256`` covers role, line break, text, line break of every turn, and ``loss_sha256``
    the text under the loss mask. Segments follow ``order`` with nulls last. SHA-256 cannot be
    computed in parts, so this audit, unlike formatting, needs each conversation in one row.
    """
    turns = template.read_turns(F.col("formatted"))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    piece = F.struct(
        F.struct(*(F.struct(F.isnull(name), name) for name in order)).alias("place"),
        F.array_join(lines, "").alias("transcript"),
        template.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    conversations = (
        segments.withColumn("turns", turns)
        .select(
            "conv_id",
            "formatted",
            F.size("turns").alias("n_turns"),
            piece.alias("piece"),
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list("piece")).alias("pieces"),
        )
    )
    loss = F.array_join("pieces.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("pieces.transcript", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
