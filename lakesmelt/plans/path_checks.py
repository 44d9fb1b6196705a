"""Release checks for the path configs of event-triggered and manual loads.

A path listed in both configs, or duplicated within one, would be loaded twice. The checks expect
a DataFrame with the columns `env`, `config_name`, `row_no` and `source_path`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions import paths
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.skew import lookup
from lakesmelt.session import create_local_df
from lakesmelt.sources.config_files import read_config_csv

ENVIRONMENTS = ("dev", "beta", "prod")


def read_path_configs(
    spark: SparkSession, files: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Read the `SourcePath` column from the CSV file for each (env, config name)."""
    config_dfs = (
        read_config_csv(spark, path, ["SourcePath"]).select(
            F.lit(env), F.lit(name), "*"
        )
        for (env, name), path in files.items()
    )
    return union_by_name(
        *(df.toDF("env", "config_name", "row_no", "source_path") for df in config_dfs)
    )


def _normalize_paths(configs_df: DataFrame, environments: Sequence[str]) -> DataFrame:
    return configs_df.filter(F.col("env").isin(*environments)).select(
        "env", "config_name", "row_no", paths.normalized("source_path").alias("path")
    )


def _aggregate_path_usage(
    configs_df: DataFrame, environments: Sequence[str]
) -> DataFrame:
    """Return each config's row count and first row number per env and path (null if blank)."""
    agg_exprs = []
    for name in ("event", "manual"):
        row_no = F.when(F.col("config_name") == name, F.col("row_no"))
        agg_exprs += [
            F.count(row_no).alias(f"{name}_rows"),
            F.min(row_no).alias(f"{name}_row_no"),
        ]
    return (
        _normalize_paths(configs_df, environments)
        .groupBy("env", "path")
        .agg(*agg_exprs)
    )


def shared_paths(
    configs_df: DataFrame, environments: Sequence[str] = ENVIRONMENTS
) -> DataFrame:
    """Return paths found in both of an environment's configs, with the first row number in each."""
    usage_df = _aggregate_path_usage(configs_df, environments)
    return usage_df.select("env", "path", "event_row_no", "manual_row_no").dropna()


def find_invalid_rows(
    configs_df: DataFrame, environments: Sequence[str] = ENVIRONMENTS
) -> DataFrame:
    """Return rows whose path is `blank` or a `duplicate` of an earlier row in the same config."""
    normalized_df = _normalize_paths(configs_df, environments)
    keys = ["env", "config_name", "path"]
    first_row_no = F.when(F.count("*") > 1, F.min("row_no")).alias("first_row_no")
    duplicates_df = normalized_df.groupBy(*keys).agg(first_row_no).dropna()
    error_type = F.when(F.isnull("path"), "blank").otherwise("duplicate").alias("fault")
    return (
        lookup(normalized_df, duplicates_df, keys)
        .filter("path IS NULL OR row_no > first_row_no")
        .select("env", "config_name", "row_no", error_type, "path", "first_row_no")
    )


def release_gate(
    configs_df: DataFrame, environments: Sequence[str] = ENVIRONMENTS
) -> DataFrame:
    """Return error counts and a `passed` flag per environment, including those with no configs."""
    environments_df = create_local_df(
        configs_df.sparkSession, ({"env": env} for env in environments), "env string"
    )
    is_nonblank = F.isnotnull("path")
    event_rows = F.col("event_rows")
    manual_rows = F.col("manual_rows")
    duplicate_count = F.count_if(is_nonblank & (event_rows > 1)) + F.count_if(
        is_nonblank & (manual_rows > 1)
    )
    counts_df = (
        union_by_name(_aggregate_path_usage(configs_df, environments), environments_df)
        .groupBy("env")
        .agg(
            F.count_if(is_nonblank & (event_rows > 0)).alias("event_paths"),
            F.count_if(is_nonblank & (manual_rows > 0)).alias("manual_paths"),
            F.zeroifnull(F.sum(F.when(~is_nonblank, event_rows + manual_rows))).alias(
                "blank_rows"
            ),
            duplicate_count.alias("duplicate_paths"),
            F.count_if(is_nonblank & (event_rows > 0) & (manual_rows > 0)).alias(
                "shared_paths"
            ),
        )
    )
    has_paths = F.least("event_paths", "manual_paths") > 0
    has_no_errors = F.greatest("blank_rows", "duplicate_paths", "shared_paths") == 0
    return counts_df.withColumn("passed", has_paths & has_no_errors)


def run_release_gate_on_files(
    spark: SparkSession, files: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Run `release_gate` on CSV files keyed by (env, config name)."""
    return release_gate(
        read_path_configs(spark, files), sorted({env for env, _ in files})
    )
