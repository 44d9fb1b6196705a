"""Parse a config's `transform` section and apply it as DataFrame transformations."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from lakesmelt.functions.basics import quoted
from lakesmelt.operators import casts, columns
from lakesmelt.operators.aggregate import aggregate
from lakesmelt.operators.duplicates import DUPLICATES_REMOVED, deduplicate
from lakesmelt.operators.fixed_width import cut_fields
from lakesmelt.operators.lineage import add_row_hash
from lakesmelt.operators.running import add_running_columns
from lakesmelt.operators.skew import filter_by_subqueries, lookup
from lakesmelt.operators.standardize import standardize
from lakesmelt.operators.tally import RowRemoval, Tally
from lakesmelt.scratch import materialized
from lakesmelt.settings import Settings, as_list, validate_choice, is_on, require_keys
from lakesmelt.tables import Lake

Transform = Settings | Sequence[Settings] | None

_TABLE_PLACEHOLDER = re.compile(r"\$\{([\w.]+)\}")


@dataclass(frozen=True)
class StepContext:
    """Context passed to each step: table access, row counters and the input row count, if known.

    If `removals` is provided, each deduplication step appends a `RowRemoval` to it.
    """

    lake: Lake | None = None
    tally: Tally | None = None
    row_count: int | None = None
    removals: list[RowRemoval] | None = None

    def sql_name(self, table: str) -> str:
        return self.lake.sql_name(table) if self.lake else table


def _apply_filter_step(
    rows: DataFrame, predicates: Any, context: StepContext
) -> DataFrame:
    """Apply filter predicates, which may reference lake tables as `${catalog.schema.table}`."""
    row_filters, subqueries = [], []
    for predicate in as_list(predicates):
        resolved, ref_count = _TABLE_PLACEHOLDER.subn(
            lambda match: context.sql_name(match[1]), predicate
        )
        (subqueries if ref_count and not rows.isStreaming else row_filters).append(
            resolved
        )
    rows = columns.apply_filters(rows, row_filters)
    return (
        filter_by_subqueries(rows, subqueries, context.row_count)
        if subqueries
        else rows
    )


def _apply_lookup_step(
    rows: DataFrame, step: Settings, context: StepContext
) -> DataFrame:
    """Join `columns` from `table` on `keys`, deduplicating the lookup table to avoid fan-out."""
    require_keys(step, "A lookup step", "table", "keys", "columns")
    keys = as_list(step["keys"])
    table_df = rows.sparkSession.table(context.sql_name(step["table"]))
    lookup_columns = [*keys, *as_list(step["columns"])]
    order_by = as_list(step.get("order_by"))
    pruned_df = table_df.select(*map(quoted, dict.fromkeys(lookup_columns + order_by)))
    lookup_df = columns.select_columns(
        deduplicate(pruned_df, keys, order_by or step["columns"]), lookup_columns
    )
    return lookup(rows, lookup_df, keys, max_key_rows=context.row_count)


def _apply_running_columns_step(
    rows: DataFrame, section: Settings, context: StepContext
) -> DataFrame:
    return add_running_columns(rows, **section, max_key_rows=context.row_count)


def _make_value_step(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda rows, value, context: operator(rows, value)


def _make_kwargs_step(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda rows, section, context: operator(rows, **_get_step_kwargs(section))


def _make_flag_step(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda rows, flag, context: operator(rows) if is_on(flag) else rows


def _apply_deduplicate_step(
    rows: DataFrame, section: Any, context: StepContext
) -> DataFrame:
    deduplicated_df = deduplicate(
        rows, **_get_step_kwargs(section), tally=context.tally
    )
    if context.removals is not None:
        deduplicated_df = materialized(deduplicated_df).rows
        context.removals.append(RowRemoval(DUPLICATES_REMOVED, rows, deduplicated_df))
    return deduplicated_df


def _get_step_kwargs(section: Settings | bool) -> Settings:
    """Return a step's keyword arguments. A value of `true` means no arguments."""
    return {} if section is True else section


# Step registry. Steps within a single mapping are applied in this order.
STEPS: dict[str, Callable[[DataFrame, Any, StepContext], DataFrame]] = {
    "standardize_column_names": _make_flag_step(columns.sanitize_names),
    "replace_in_column_names": _make_value_step(columns.replace_in_names),
    "fixed_width": _make_kwargs_step(cut_fields),
    "parse_json": _make_kwargs_step(casts.parse_json_column),
    "lookup": _apply_lookup_step,
    "with_columns": _make_value_step(columns.add_columns),
    "standardize": _make_kwargs_step(standardize),
    "casts": _make_value_step(casts.apply_casts),
    "fill_nulls": _make_value_step(columns.fill_nulls),
    "filters": _apply_filter_step,
    "deduplicate": _apply_deduplicate_step,
    "running_columns": _apply_running_columns_step,
    "aggregations": _make_kwargs_step(aggregate),
    "row_hash": _make_kwargs_step(add_row_hash),
    "drop_columns": _make_value_step(columns.drop_columns),
    "select_columns": _make_value_step(columns.select_columns),
    "move_to_end": _make_value_step(columns.move_to_end),
    "cast_all_to_string": _make_flag_step(casts.cast_all_to_string),
}

# Steps that trigger a shuffle, which makes their output expensive to recompute.
SHUFFLING_STEPS = frozenset(
    {"lookup", "deduplicate", "running_columns", "aggregations"}
)

# Steps that make an extra pass over their input to detect skewed keys.
_PROBING_STEPS = frozenset({"lookup", "running_columns"})

_ROW_DROPPING_STEPS = frozenset({"filters", "deduplicate", "aggregations"})
_GENERATOR = re.compile("explode|inline|stack", re.IGNORECASE)


def parse_steps(transform: Transform) -> list[tuple[str, Any]]:
    """Return the steps as (name, value) pairs. Raise on unknown steps and skip empty ones.

    Steps within a mapping follow the order of `STEPS`. Use a list of mappings for a custom order.
    """
    steps = []
    for stage in [transform] if isinstance(transform, Mapping) else transform or []:
        for name in stage:
            validate_choice(name, STEPS, "transform step")
        steps += [(name, stage[name]) for name in STEPS if stage.get(name)]
    return steps


def preserves_row_count(transform: Transform) -> bool:
    """Return whether the steps are guaranteed to produce one output row per input row."""
    return not any(
        name in _ROW_DROPPING_STEPS
        or (name == "with_columns" and _GENERATOR.search(str(value)))
        for name, value in parse_steps(transform)
    )


def apply_steps(
    rows: DataFrame, transform: Transform, context: StepContext = StepContext()
) -> DataFrame:
    """Apply a config's `transform` section.

    After a shuffle, the DataFrame is materialized before any step that scans it more than once.
    """
    has_shuffled = False
    for name, value in parse_steps(transform):
        row_count = None
        if has_shuffled and name in _PROBING_STEPS:
            rows, row_count = materialized(rows)
        rows = STEPS[name](rows, value, replace(context, row_count=row_count))
        has_shuffled = has_shuffled or name in SHUFFLING_STEPS
    return rows
