"""Expressions over spans of an array or a text. Spans count from 0 and exclude their end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmelt.llm.corpus import evaluate_once

_BLOCK_CHARS = 256


def between(items: Column, start: Column, end: Column) -> Column:
    """Takes time in proportion to the span. Within a lambda, `slice` copies the whole array."""
    picked = F.transform(F.sequence(start, end - 1), lambda index: F.get(items, index))
    return F.when(start < end, picked).otherwise(F.array())


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The part of a text under each span, which has a `start` and an `end` in code points.

    `substring` counts from the start of its text, which is slow for many spans of a long one. So
    the text is cut into blocks once, and each span is taken from the blocks that it touches.
    """

    def block_of(position: Column) -> Column:
        return F.floor(position / _BLOCK_CHARS).cast("int")

    def cut(blocks: Column) -> Column:
        def covered(span: Column) -> Column:
            start, end = span["start"], span["end"]
            touched = F.array_join(
                between(blocks, block_of(start), block_of(end - 1) + 1), ""
            )
            return F.substring(touched, start % _BLOCK_CHARS + 1, end - start)

        return F.transform(spans, covered)

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0), cut
    )


def filter_outside_spans(items: Column, starts: Column, ends: Column) -> Column:
    """The items that no span covers. Spans may overlap, but starts and ends must both ascend."""

    def gaps(held: Column) -> Column:
        gap_starts = F.array_prepend(ends, 0)
        gap_ends = F.array_append(starts, F.size(held))
        return F.flatten(
            F.zip_with(gap_starts, gap_ends, lambda a, b: between(held, a, b))
        )

    return F.when(F.size(starts) == 0, items).otherwise(evaluate_once(items, gaps))
