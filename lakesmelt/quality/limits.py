"""Learn limits for range checks from historical loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import quoted

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2_000


def learn_limits(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    tail: float = 0.01,
    min_rows: int = 100,
) -> DataFrame:
    """Compute `train_rows` and limits at the approximate `tail` and `1 - tail` quantiles per group.

    Groups with fewer than `min_rows` non-null values get null limits, which never flag a row.
    Save the result as a table and reference it in an `is_in_stored_range` rule.
    """
    non_null_count = F.count(quoted(column))
    quantiles = F.percentile_approx(quoted(column), [tail, 1 - tail], _ACCURACY)
    limits = F.when(non_null_count >= min_rows, quantiles)
    return df.groupBy(*map(quoted, group_by)).agg(
        non_null_count.alias("train_rows"),
        limits[0].alias("lower_limit"),
        limits[1].alias("upper_limit"),
    )
