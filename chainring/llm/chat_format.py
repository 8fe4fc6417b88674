"""Render conversations as training text with a loss mask, in a format that can be parsed back losslessly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.chat_layouts import LAYOUTS, Layout, extract_canonical_turns
from chainring.llm.corpus import with_struct_fields
from chainring.llm.spans import let, record, prefix_scan


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped to prevent marker injection. A backslash is inserted after the first
    character of any marker or ``reserved`` string, and existing backslashes are doubled.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.text_start, self.turn_end)
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        non_initial_chars = "".join(marker[1:] for marker in markers)
        n_prefix_matches = sum(
            marker.startswith(other) for marker in markers for other in markers
        )
        if n_prefix_matches > len(markers) or any(
            marker[0] in non_initial_chars for marker in markers
        ):
            raise ValueError(
                "No marker may begin with another, or with a character that comes later in any marker."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in roles and texts."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escaped(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        """Unescape text produced by ``escaped``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def written(self, turns: Column) -> Column:
        """Render turns as a struct of ``formatted`` text and ``loss_spans``.

        Loss spans are end-exclusive code point ranges covering the text of the trained roles.
        """

        def build_part(turn: Column) -> Column:
            role, text = (
                self.escaped(F.coalesce(value, F.lit("")))
                for value in (turn.role, turn.text)
            )
            header = F.concat(F.lit(self.turn_start), role, F.lit(self.text_start))
            return record(
                head=header, body=text, trained=turn.role.isin(*self.trained_roles)
            )

        def build_loss_spans(parts: Column, end_offsets: Column) -> Column:
            def build_span(part: Column, i: Column) -> Column:
                end = end_offsets[i] - len(self.turn_end)
                return F.when(
                    part.trained, record(start=end - F.length(part.body), end=end)
                )

            return F.filter(
                F.transform(parts, build_span), lambda span: span.isNotNull()
            )

        def render_parts(parts: Column) -> Column:
            rendered_turns = F.transform(
                parts, lambda part: F.concat(part.head, part.body, F.lit(self.turn_end))
            )
            end_offsets = prefix_scan(
                F.transform(rendered_turns, lambda text: F.length(text))
            )
            return record(
                formatted=F.array_join(rendered_turns, ""),
                loss_spans=let(
                    end_offsets, lambda offsets: build_loss_spans(parts, offsets)
                ),
            )

        return let(F.transform(turns, build_part), render_parts)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                F.substring_index(raw_turn, self.text_start, side) for side in (1, -1)
            )
            return record(role=self.unescaped(role), text=self.unescaped(text))

        turn_pattern = (
            f"(?s){re.escape(self.turn_start)}(.*?){re.escape(self.turn_end)}"
        )
        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss spans, unescaped and concatenated without separators."""
        texts = F.transform(
            loss_spans,
            lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescaped(F.array_join(texts, ""))


def format_chats(
    df: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the columns of ``extract_canonical_turns``, plus each record's ``formatted`` text and ``loss_spans``.

    Both are null if ``turns`` is null. Null roles and texts are rendered as empty strings, and text is
    never truncated. Turns are simply concatenated, so a very long conversation can be split across records
    and the formatted texts concatenated afterwards. No shuffle is required.
    """
    return with_struct_fields(
        extract_canonical_turns(df, column, layouts), template.written(F.col("turns"))
    )


def format_chat_files(spark: SparkSession, json_lines: str) -> DataFrame:
    """Format JSON Lines chat records in any supported layout as training text with loss spans."""
    return format_chats(spark.read.text(json_lines), "value").drop("value")
