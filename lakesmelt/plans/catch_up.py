"""In-order processing of a backlog of deliveries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from lakesmelt.functions.basics import typed_lit, quoted_col
from lakesmelt.operators.merge import Merge
from lakesmelt.tables import Table


def merge_deliveries(
    table: Table,
    changes_df: DataFrame,
    delivery_column: str,
    merge: Merge,
    stop_after: int | None = None,
) -> list[Any]:
    """Merge one batch per `delivery_column` value, in ascending order, and return the merged values.

    Each merge sees the result of the previous one. The table tracks which deliveries have been
    committed, so later calls skip them.
    """
    column = quoted_col(delivery_column)
    # Collects only one row per delivery to the driver.
    deliveries = [value for (value,) in changes_df.select(column).distinct().collect()]
    deliveries.sort(key=lambda value: (value is not None, value))
    pending = [
        value for value in deliveries if not table.holds(f"{delivery_column}={value}")
    ][:stop_after]
    for value in pending:
        table.merge(
            changes_df.filter(column.eqNullSafe(typed_lit(value))),
            merge,
            f"{delivery_column}={value}",
        )
    return pending
