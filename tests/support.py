"""Helpers for starting Spark, reading test tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt import build_session
from lakesmelt.session import create_local_df


def create_local_session(scratch_dir: Path) -> SparkSession:
    """Create a small local session. Its time zone observes DST, which must not affect results."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("lakesmelt-tests", settings)


def frame(spark: SparkSession, schema: str, *rows: object) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    columns = StructType.fromDDL(schema).names
    records = (dict(zip(columns, row if len(columns) > 1 else [row])) for row in rows)
    return create_local_df(spark, records, schema)


def evaluate_expression(
    spark: SparkSession,
    build_expr: Callable[[Column], Column],
    values: Iterable,
    input_type: str = "string",
) -> list:
    """Apply a column expression to each input value and return the results."""
    result_df = frame(spark, f"value {input_type}", *values).select(
        build_expr(F.col("value"))
    )
    return [row[0] for row in result_df.collect()]


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[0] for row in rows.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in `except Exception` handlers."""


@contextmanager
def stopped_at(owner: type, method: str, when: Callable[..., bool]) -> Iterator[None]:
    """Inject and expect a crash on the first `method` call whose positional args satisfy `when`."""
    original_method = getattr(owner, method)

    def crash_on_match(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise SimulatedCrash
        return original_method(*args, **kwargs)

    with patch.object(owner, method, crash_on_match), pytest.raises(SimulatedCrash):
        yield


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_counts, expected_counts = (
        Counter(
            map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )

    def non_float_sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if type(value) is not float]

    unexpected = sorted(
        (actual_counts - expected_counts).elements(), key=non_float_sort_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=non_float_sort_key
    )
    approx_missing = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v for v in row
        )
        for row in missing
    ]
    rows_match = unexpected == approx_missing
    assert (
        rows_match
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = query_duckdb(data_dir, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
