"""Check functions for data quality rules. Nulls pass unless a check explicitly tests for them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from lakesmelt.functions.basics import typed_lit, quoted_col, all_not_null, quoted
from lakesmelt.functions.parsing import parse_datetime, well_formed
from lakesmelt.operators.columns import ColumnNames
from lakesmelt.operators.duplicates import find_duplicate_keys
from lakesmelt.operators.skew import lookup
from lakesmelt.run import utc_now
from lakesmelt.settings import as_list


@dataclass(frozen=True)
class Check:
    """A data quality check whose `failed` condition is true for invalid rows.

    Checks that depend on other rows or tables also have `evidence`, a lookup DataFrame that is
    unique on `keys` and is joined to the input before `failed` is evaluated. If
    `is_expected_small` is set, it is counted first to decide whether it can be broadcast.
    """

    failed: Column
    message: str
    evidence: DataFrame | None = None
    keys: Sequence[str] = ()
    nulls_match: bool = False
    is_expected_small: bool = False

    def with_evidence(self, df: DataFrame) -> DataFrame:
        if self.evidence is None:
            return df
        row_count = self.evidence.count() if self.is_expected_small else None
        return lookup(
            df,
            self.evidence,
            self.keys,
            "left",
            self.nulls_match,
            entry_count=row_count,
        )

    def __or__(self, other: Check) -> Check:
        return Check(self.failed | other.failed, f"{self.message} or {other.message}")


@dataclass(frozen=True)
class Checks:
    """Check factory. Each public method is a check function called with the rule's `arguments`.

    `column` is either a column name in `rows` or a SQL expression over its columns.
    """

    rows: DataFrame
    read_table: Callable[[str], DataFrame]
    evidence_column: str

    def is_not_null(self, column: str) -> Check:
        return Check(self._value(column).isNull(), f"{column} is null")

    def is_not_empty(self, column: str, trim_strings: bool = False) -> Check:
        text = self._value(column).cast("string")
        return Check(
            (F.trim(text) if trim_strings else text) == "", f"{column} is empty"
        )

    def is_not_null_and_not_empty(
        self, column: str, trim_strings: bool = False
    ) -> Check:
        return self.is_not_null(column) | self.is_not_empty(column, trim_strings)

    def is_in_list(self, column: str, allowed: Sequence[Any]) -> Check:
        values = [typed_lit(value) for value in allowed if value is not None]
        message = f"{column} is none of {', '.join(map(str, allowed))}"
        return Check(~self._value(column).isin(values), message)

    def is_not_null_and_is_in_list(self, column: str, allowed: Sequence[Any]) -> Check:
        return self.is_not_null(column) | self.is_in_list(column, allowed)

    def is_not_less_than(self, column: str, limit: Any) -> Check:
        return Check(
            self._value(column) < typed_lit(limit), f"{column} is below {limit}"
        )

    def is_not_greater_than(self, column: str, limit: Any) -> Check:
        return Check(
            self._value(column) > typed_lit(limit), f"{column} is above {limit}"
        )

    def is_in_range(self, column: str, min_limit: Any, max_limit: Any) -> Check:
        min_check = self.is_not_less_than(column, min_limit)
        return min_check | self.is_not_greater_than(column, max_limit)

    def is_not_in_range(self, column: str, min_limit: Any, max_limit: Any) -> Check:
        in_range = self._value(column).between(
            typed_lit(min_limit), typed_lit(max_limit)
        )
        return Check(in_range, f"{column} is between {min_limit} and {max_limit}")

    def regex_match(self, column: str, regex: str, negate: bool = False) -> Check:
        is_match = self._value(column).rlike(regex)
        if negate:
            return Check(is_match, f"{column} matches {regex}")
        return Check(~is_match, f"{column} does not match {regex}")

    def is_valid_date(self, column: str, date_format: str | None = None) -> Check:
        return self._parses(column, DateType(), date_format, "date")

    def is_valid_timestamp(
        self, column: str, timestamp_format: str | None = None
    ) -> Check:
        return self._parses(column, TimestampNTZType(), timestamp_format, "time")

    def is_not_in_future(self, column: str, offset: int = 0) -> Check:
        """Check that the timestamp is at most `offset` seconds in the future."""
        max_timestamp = typed_lit(utc_now() + timedelta(seconds=offset))
        return Check(
            self._value(column) > max_timestamp, f"{column} lies in the future"
        )

    def sql_expression(
        self, expression: str, msg: str = "", negate: bool = False
    ) -> Check:
        """Fail rows where the expression is false, or where it is true if `negate` is set."""
        failed = F.expr(expression) if negate else ~F.expr(expression)
        return Check(failed, msg or f"{expression} is {str(negate).lower()}")

    def is_unique(self, columns: ColumnNames) -> Check:
        """Check key uniqueness. All rows with a duplicate key fail, including the first."""
        keys = as_list(columns)
        count_column = self.evidence_column
        duplicates_df = find_duplicate_keys(self.rows, keys).withColumnRenamed(
            "key_rows", count_column
        )
        return Check(
            F.isnotnull(count_column),
            f"{', '.join(keys)} is not unique",
            duplicates_df,
            keys,
        )

    def foreign_key(
        self, columns: ColumnNames, ref_table: str, ref_columns: ColumnNames = None
    ) -> Check:
        """Check that the key exists in `ref_table`. `ref_columns` defaults to `columns`."""
        keys = as_list(columns)
        match_column = self.evidence_column
        ref_df = self.read_table(ref_table).select(
            *map(quoted, as_list(ref_columns) or keys)
        )
        ref_keys_df = (
            ref_df.toDF(*keys).distinct().withColumn(match_column, F.lit(True))
        )
        failed = F.isnull(match_column) & all_not_null(keys)
        return Check(
            failed, f"{', '.join(keys)} is not in {ref_table}", ref_keys_df, keys
        )

    def is_in_stored_range(
        self, column: str, limits_table: str, group_by: ColumnNames
    ) -> Check:
        """Check that the value is within its group's limits from `limits.learn_limits`."""
        keys = as_list(group_by)
        bounds_column = self.evidence_column
        bounds = F.array(F.min("lower_limit"), F.max("upper_limit")).alias(
            bounds_column
        )
        limits_df = (
            self.read_table(limits_table).groupBy(*map(quoted, keys)).agg(bounds)
        )
        failed = ~self._value(column).between(
            F.get(bounds_column, 0), F.get(bounds_column, 1)
        )
        message = f"{column} is outside its limits"
        return Check(
            failed, message, limits_df, keys, nulls_match=True, is_expected_small=True
        )

    def _value(self, column: str) -> Column:
        return quoted_col(column) if column in self.rows.columns else F.expr(column)

    def _parses(
        self, column: str, to_type: DataType, pattern: str | None, type_label: str
    ) -> Check:
        text = self._value(column).cast("string")
        parsed = (
            parse_datetime(text, pattern, to_type)
            if pattern
            else well_formed(text, to_type)
        )
        return Check(
            text.isNotNull() & parsed.isNull(), f"{column} is not a valid {type_label}"
        )


CHECK_FUNCTIONS = tuple(name for name in vars(Checks) if not name.startswith("_"))
