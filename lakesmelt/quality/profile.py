"""Column profiling to help choose casts and data quality rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import quoted_col

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with max length and null, blank, padded and distinct counts.

    Distinct counts are approximate. All columns are profiled in a single pass, and each task
    emits one row of partial aggregates.
    """
    return df.select(F.array(*map(_measures, columns)).alias("all")).select(
        F.inline("all")
    )


def _measures(name: str) -> Column:
    text = quoted_col(name).cast("string")
    is_blank = F.trim(text) == ""
    # The HLL sketch ignores empty strings, so add one to the distinct count if any are present.
    has_empty = F.least(F.count_if(text == ""), F.lit(1))
    distinct_count = (
        F.hll_sketch_estimate(F.hll_sketch_agg(text, _SKETCH_BITS)) + has_empty
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(F.isnull(text)).alias("null_count"),
        F.count_if(is_blank).alias("blank_count"),
        F.count_if(~is_blank & (F.trim(text) != text)).alias("padded_count"),
        F.max(F.length(text)).alias("max_length"),
        distinct_count.alias("approx_distinct"),
    )
