"""Table-level lineage derived from the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.audit.history import FAILED
from lakesmelt.audit.reports import (
    has_status,
    latest_start_time,
    get_successful_table_loads,
)
from lakesmelt.operators.graph import find_reachable_nodes, transitive_closure


def _get_lineage_edges(history_df: DataFrame) -> DataFrame:
    return (
        get_successful_table_loads(history_df)
        .select("source_name", "target_name")
        .toDF("origin", "target")
    )


def find_downstream_tables(history_df: DataFrame) -> DataFrame:
    """Return each table's direct and transitive downstream tables, with the minimum hop count."""
    closure_df = transitive_closure(_get_lineage_edges(history_df))
    return closure_df.withColumnsRenamed(
        {"origin": "upstream_table", "target": "downstream_table"}
    )


def find_stale_tables(history_df: DataFrame) -> DataFrame:
    """Return the tables whose latest load failed, and all tables downstream of them.

    Each row has the nearest failed table, its distance in hops, and the number of failed sources.
    """
    failed_tables_df = (
        history_df.filter("target_name IS NOT NULL")
        .groupBy(F.col("target_name").alias("origin"))
        .agg(
            (latest_start_time(has_status(FAILED)) == F.max("start_dtm")).alias(
                "is_broken"
            )
        )
        .filter("is_broken")
    )
    return (
        find_reachable_nodes(failed_tables_df, _get_lineage_edges(history_df))
        .groupBy(F.col("target").alias("table_name"))
        .agg(
            F.min("hops").alias("hops"),
            F.min_by("origin", F.struct("hops", "origin")).alias("nearest_broken"),
            F.count("*").alias("broken_sources"),
        )
    )
