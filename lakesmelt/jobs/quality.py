"""Data quality checks and profiling for the transaction tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.jobs.source_tables import MONEY
from lakesmelt.jobs.workspace import (
    LOADED_EARLY,
    LOADED_LATE,
    Workspace,
    job_run,
    read_source,
)
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.duplicates import find_duplicate_keys
from lakesmelt.operators.lineage import LINEAGE_COLUMNS
from lakesmelt.operators.skew import lookup
from lakesmelt.quality.limits import learn_limits
from lakesmelt.quality.profile import profile_columns
from lakesmelt.quality.reports import QualityReport
from lakesmelt.quality.rules import check_rows, flagged_rows, rule

_CHANNELS = ("pos", "web", "app", "atm")

TRANSACTION_RULES = (
    rule("id_missing", "is_not_null", column="txn_id"),
    rule(
        "amount_range", "is_in_range", column="amount", min_limit=-500, max_limit=10_000
    ),
    rule("future_time", "sql_expression", expression="txn_ts <= load_create_dtm"),
    rule("account_missing", "is_not_null", "warn", column="account_id"),
    rule(
        "currency_format",
        "regex_match",
        "warn",
        column="currency",
        regex=r"\A[A-Z]{3}\z",
    ),
    rule("channel_list", "is_in_list", "warn", column="channel", allowed=_CHANNELS),
)

CHECKED_TRANSACTIONS_SQL = """
    SELECT *,
        if(txn_id IS NULL, ['id_missing'], [])
            || if(amount NOT BETWEEN -500 AND 10000, ['amount_range'], [])
            || if(txn_ts > load_create_dtm, ['future_time'], []) AS errors,
        if(account_id IS NULL, ['account_missing'], [])
            || if(NOT regexp_full_match(currency, '[A-Z]{3}'), ['currency_format'], [])
            || if(channel NOT IN ('pos', 'web', 'app', 'atm'), ['channel_list'], []) AS warnings
    FROM card_txns"""


def _build_quality_report(workspace: Workspace) -> QualityReport:
    return QualityReport(
        workspace.lake, job_run(), "lake.silver.card_txns", TRANSACTION_RULES
    )


def annotate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each transaction with the names of the error and warning rules it fails."""
    checked_df = check_rows(
        read_source(spark, data_dir, "card_txns"), TRANSACTION_RULES
    )
    columns = ("txn_id", "account_id", "txn_ts", "amount", "currency", "channel")
    failed_rule_exprs = (
        "dq_errors.name AS dq_errors",
        "dq_warnings.name AS dq_warnings",
    )
    return checked_df.selectExpr(*columns, *failed_rule_exprs)


ANNOTATE_ROWS_SQL = f"""
    SELECT txn_id, account_id, txn_ts, amount, currency, channel,
        nullif(errors, []) AS dq_errors, nullif(warnings, []) AS dq_warnings
    FROM ({CHECKED_TRANSACTIONS_SQL})"""


def exception_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flagged transaction's full record to the exceptions table and read it back."""
    workspace = Workspace(spark, data_dir)
    _build_quality_report(workspace).store_exceptions(
        check_rows(workspace.source("card_txns"), TRANSACTION_RULES)
    )

    def extract_field(name: str, data_type: str) -> Column:
        return F.variant_get("exception_record", f"$.{name}", data_type).alias(name)

    columns = """source_table_path string, correlation_id string, run_id string,
        exception_record variant"""
    return workspace.result(workspace.lake.system.quality_exceptions, columns).select(
        "source_table_path",
        "correlation_id",
        "run_id",
        extract_field("txn_id", "bigint"),
        extract_field("amount", MONEY),
        extract_field("currency", "string"),
        extract_field("file_name", "string"),
        F.zeroifnull(F.array_size(extract_field("dq_errors", "array<variant>"))).alias(
            "error_count"
        ),
        F.zeroifnull(
            F.array_size(extract_field("dq_warnings", "array<variant>"))
        ).alias("warning_count"),
    )


EXCEPTION_RECORDS_SQL = f"""
    SELECT 'lake.silver.card_txns' AS source_table_path, 'c1' AS correlation_id, 'r1' AS run_id,
        txn_id, amount, currency, file_name,
        len(errors)::INT AS error_count, len(warnings)::INT AS warning_count
    FROM ({CHECKED_TRANSACTIONS_SQL}) WHERE error_count + warning_count > 0"""


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failure counts per load and rule to the summary table."""
    workspace = Workspace(spark, data_dir)
    _build_quality_report(workspace).store_summary(
        check_rows(workspace.source("card_txns"), TRANSACTION_RULES)
    )
    columns = """correlation_id string, name string, quality_check_type string, message string,
        count bigint, source_table_path string"""
    return workspace.result(workspace.lake.system.quality_summary, columns)


def unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with duplicate IDs, distinguishing conflicts from redeliveries."""
    txns_df = read_source(spark, data_dir, "card_txns").filter("txn_id IS NOT NULL")
    txns_df = txns_df.select("txn_id", "amount", "txn_status", "file_name")
    duplicate_keys_df = find_duplicate_keys(
        txns_df, ["txn_id"], compare=["amount", "txn_status"]
    )
    return lookup(txns_df, duplicate_keys_df, ["txn_id"], "inner")


UNIQUE_KEY_SQL = """
    SELECT txn_id, amount, txn_status, file_name, key_rows, is_conflict
    FROM card_txns JOIN (
        SELECT txn_id, count(*) AS key_rows, count(DISTINCT (amount, txn_status)) > 1 AS is_conflict
        FROM card_txns GROUP BY txn_id HAVING key_rows > 1) USING (txn_id)"""


def foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions and web events whose account ID is not in the cardholder table."""
    workspace = Workspace(spark, data_dir)

    def read_activity(table_name: str, id_col: str, timestamp_col: str) -> DataFrame:
        selected_df = workspace.source(table_name).select(
            F.lit(table_name), id_col, "account_id", timestamp_col
        )
        return selected_df.toDF("source_table", "record_id", "account_id", "loaded_ts")

    activity_df = union_by_name(
        read_activity("card_txns", "txn_id", "load_create_dtm"),
        read_activity("web_events", "event_id", "received_ts"),
    )
    fk_rule = rule(
        "account_known", "foreign_key", columns="account_id", ref_table="cardholders"
    )
    return flagged_rows(check_rows(activity_df, [fk_rule], workspace.source)).select(
        *activity_df.columns
    )


FOREIGN_KEY_SQL = """
    FROM (
        SELECT 'card_txns' AS source_table, txn_id AS record_id, account_id,
            load_create_dtm AS loaded_ts
        FROM card_txns
        UNION ALL SELECT 'web_events', event_id, account_id, received_ts FROM web_events)
    ANTI JOIN cardholders USING (account_id) WHERE account_id IS NOT NULL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw debit columns for nulls, blanks, padding, lengths and distinct values."""
    debits_df = read_source(spark, data_dir, "bronze_debits")
    return profile_columns(
        debits_df, [name for name in debits_df.columns if name not in LINEAGE_COLUMNS]
    )


def learned_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn amount limits per currency and channel, and count the outliers in later loads."""
    workspace = Workspace(spark, data_dir)
    group_cols = ["currency", "channel"]
    txns_df = workspace.source("card_txns").filter("amount IS NOT NULL")
    limits_table = workspace.lake.table("lake.quality.amount_limits")
    limits_table.overwrite(
        learn_limits(txns_df.filter(LOADED_EARLY), "amount", group_cols)
    )

    rule_args = {
        "column": "amount",
        "limits_table": limits_table.name,
        "group_by": group_cols,
    }
    range_rule = rule("amount_unusual", "is_in_stored_range", "warn", **rule_args)
    checked_df = check_rows(
        txns_df.filter(LOADED_LATE), [range_rule], workspace.lake.read
    )
    flags_df = checked_df.select(
        *group_cols, F.isnotnull("dq_warnings").alias("is_flagged")
    )
    return (
        union_by_name(limits_table.read(), flags_df)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(F.max("train_rows")).alias("train_rows"),
            F.count("is_flagged").alias("checked_rows"),
            F.max("lower_limit").alias("lower_limit"),
            F.max("upper_limit").alias("upper_limit"),
            F.count_if("is_flagged").alias("flagged_rows"),
        )
    )
