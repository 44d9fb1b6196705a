"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from lakesmelt.llm.spans import extract_span_texts


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: `turn_start`, role, `text_start`, text, `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker and `reserved` string. This prevents turn and control token injection.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "<unk>", "[INST]", "[/INST]")
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError("A control string needs two characters, and no backslash.")
        suffixes = tuple(
            token[start:] for token in controls for start in range(1, len(token))
        )
        for control in controls:
            if (
                control.startswith(suffixes)
                or sum(control in token for token in controls) > 1
            ):
                raise ValueError(
                    f"The control string {control!r} overlaps itself or another."
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        # Control strings never overlap or contain a backslash, so replacements are independent.
        for token in ("\\", *self._controls):
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]}\\{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            body = F.substring_index(rendered_turn, self.turn_start, -1)
            role, text = (
                F.substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.split(formatted, re.escape(self.turn_end))
        return F.transform(F.filter(parts, lambda part: part != ""), parse_turn)

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text covered by each span of a loss mask."""
        return F.transform(extract_span_texts(formatted, spans), self.unescape)


def format_chats(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's `turns` into `formatted` text and add its `loss_spans`.

    Each span covers the text of one turn whose role is in `loss_roles`. It has a `start` and an
    exclusive `end`, measured in code points of the formatted text.

    Null `turns` produce nulls, and an empty array produces an empty string. Null roles and texts
    are treated as empty, and text length is not limited. Duplicate rows are preserved, empty input
    gives empty output, and no shuffle is needed.
    """

    def render_turn(turn: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(turn[n], F.lit(""))) for n in ("role", "text")
        )
        header = F.concat(F.lit(template.turn_start), role, F.lit(template.text_start))
        return F.struct(
            F.concat(header, text, F.lit(template.turn_end)).alias("whole"),
            F.when(turn["role"].isin(list(template.loss_roles)), F.length(text)).alias(
                "learned"
            ),
        )

    def build_loss_span(part: Column, end_offset: Column) -> Column:
        end = end_offset - len(template.turn_end)
        span = F.struct((end - part["learned"]).alias("start"), end.alias("end"))
        return F.when(part["learned"].isNotNull(), span)

    # Store the rendered turns in `loss_spans` temporarily so they are computed only once.
    chats_df = chats_df.withColumn("loss_spans", F.transform("turns", render_turn))
    parts = F.col("loss_spans")
    lengths = F.transform(parts, lambda part: F.length(part["whole"]))
    end_offsets = F.arrow_udf(_cumsum_per_list, "array<int>")(lengths)
    return chats_df.withColumns(
        {
            "formatted": F.array_join(parts["whole"], ""),
            "loss_spans": F.array_compact(
                F.zip_with(parts, end_offsets, build_loss_span)
            ),
        }
    )


def _cumsum_per_list(lists: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    cumsum = lengths_to_offsets(lists.flatten().to_numpy())
    return to_list_array(
        offsets,
        pa.array(
            cumsum[1:] - cumsum[offsets[offsets_to_row_indices(offsets)]], pa.int32()
        ),
    )
