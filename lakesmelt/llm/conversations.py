"""Group individual turns into conversations, handling heavily skewed conversation ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.llm.chat_layouts import build_turn
from lakesmelt.llm.corpus import materialize_stage
from lakesmelt.operators.skew import lookup

_TURN_ORDER = ("is_unnumbered", "turn", "said")

# Added to each turn's role and text size so that empty turns also count toward the row size limit.
_TURN_OVERHEAD_BYTES = 32

# Running sizes of oversized conversations are computed per block, which bounds window partitions.
_TURNS_PER_BLOCK = 4096


def group_turns(df: DataFrame, max_bytes: int = 4 * 1024**2) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into ordered `turns` arrays.

    A conversation of up to `max_bytes` becomes one row with a null `part`. A larger one, such as a
    placeholder id shared by a third of a log, goes through a distributed sort and is split into
    rows of at most `max_bytes` plus one turn. Ordered by `part`, these contain each turn once.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are preserved.
    Null roles and texts become empty strings, text is never truncated, and all rows with a null id
    form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    turn_struct = build_turn(F.col("role"), F.col("text")).alias("said")
    turns_df = df.select(
        "conv_id", F.isnull("turn").alias("is_unnumbered"), "turn", turn_struct
    )
    sizes_df = turns_df.groupBy("conv_id").agg(
        (F.sum(_turn_bytes()) > max_bytes).alias("is_long")
    )
    oversized_ids_df, oversized_count = materialize_stage(
        sizes_df.filter("is_long"), lasting=True
    )
    if not oversized_count:
        return _group_whole_conversations(turns_df)
    flagged_df = lookup(
        turns_df,
        oversized_ids_df,
        ["conv_id"],
        nulls_match=True,
        entry_count=oversized_count,
    )
    parts_df = _split_conversations(flagged_df.filter("is_long"), max_bytes)
    return _group_whole_conversations(
        flagged_df.filter(F.isnull("is_long"))
    ).unionByName(parts_df)


def _turn_bytes() -> Column:
    return (
        F.octet_length("said.role") + F.octet_length("said.text") + _TURN_OVERHEAD_BYTES
    )


def _collect_ordered_turns() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))["said"].alias("turns")


def _group_whole_conversations(turns_df: DataFrame) -> DataFrame:
    grouped_df = turns_df.groupBy("conv_id").agg(_collect_ordered_turns())
    return grouped_df.select("conv_id", F.lit(None).cast("long").alias("part"), "turns")


def _split_conversations(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    # Row ids depend on the sort's sampled range boundaries, so materialize to keep them stable.
    sorted_df = turns_df.sort("conv_id", *_TURN_ORDER)
    indexed_df = materialize_stage(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), lasting=True
    ).rows
    blocks_df = indexed_df.withColumn(
        "block", F.col("place") - F.col("place") % _TURNS_PER_BLOCK
    )
    running_bytes = F.sum(_turn_bytes()).over(
        Window.partitionBy("conv_id", "block").orderBy("place")
    )
    grouped_parts = blocks_df.withColumn(
        "cut", F.floor(running_bytes / max_bytes)
    ).groupBy("conv_id", "block", "cut")
    return grouped_parts.agg(
        F.min("place").alias("part"), _collect_ordered_turns()
    ).drop("block", "cut")
