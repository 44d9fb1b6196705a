"""Silver-layer jobs that clean and validate the debit feed and apply cardholder updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.jobs import duck
from lakesmelt.jobs.source_tables import MONEY
from lakesmelt.jobs.workspace import (
    Workspace,
    named_expressions,
    job_run,
    table_source,
    well_formed_casts,
)
from lakesmelt.plans.layers import run_silver
from lakesmelt.plans.steps import apply_steps
from lakesmelt.quality.reports import read_exceptions
from lakesmelt.quality.rules import check_rows, get_valid_rows, rule
from lakesmelt.settings import Settings

_CURRENCIES = ("USD", "EUR", "GBP", "CAD", "JPY")
_DEBIT_COLUMNS = f"""txn_id bigint, txn_ts timestamp_ntz, amount {MONEY}, currency string,
    file_name string"""


def required(*columns: str) -> list[Settings]:
    """Build a not-null error rule per column. These also catch failed casts, which yield null."""
    return [
        rule(f"{column}_missing", "is_not_null", column=column) for column in columns
    ]


_DEBIT_RULES = (
    *required("txn_id", "txn_ts", "amount"),
    rule(
        "currency_unknown", "is_in_list", "warn", column="currency", allowed=_CURRENCIES
    ),
)


def refine_report_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the debit feed, reporting rule failures but loading every row."""
    workspace = Workspace(spark, data_dir)
    config = {
        "source": table_source(workspace.attach("bronze_debits", "lake.bronze.debits")),
        "transform": {
            "with_columns": named_expressions(clean_flag="'Y'"),
            "standardize": {
                "rename_map": {"txn_time": "txn_ts"},
                "strip_whitespace": ["merchant_name", "currency", "txn_status"],
                "lowercase": ["txn_status"],
                "uppercase": ["currency"],
            },
            "casts": well_formed_casts(
                txn_id="bigint",
                account_id="bigint",
                txn_ts="timestamp_ntz",
                amount=MONEY,
            ),
        },
        "data_quality": _DEBIT_RULES,
        "destination": {"table": "lake.silver.debits", "mode": "append"},
    }
    run_silver(workspace.lake, config, job_run())
    columns = f"""txn_id bigint, account_id bigint, merchant_name string, txn_ts timestamp_ntz,
        amount {MONEY}, currency string, txn_status string, clean_flag string, file_name string"""
    return workspace.result("lake.silver.debits", columns)


REFINE_REPORT_ONLY_SQL = f"""
    SELECT {duck.integer("txn_id")} AS txn_id, {duck.integer("account_id")} AS account_id,
        trim(merchant_name, ' ') AS merchant_name, {duck.time("txn_time")} AS txn_ts,
        {duck.amount("amount")} AS amount, upper(trim(currency, ' ')) AS currency,
        lower(trim(txn_status, ' ')) AS txn_status, 'Y' AS clean_flag, file_name
    FROM bronze_debits"""


def _run_quarantine_load(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, data_dir)
    config = {
        "source": table_source(workspace.attach("bronze_debits", "lake.bronze.debits")),
        "transform": {
            "with_columns": named_expressions(txn_ts="txn_time", amount_text="amount"),
            "standardize": {
                "strip_whitespace": ["currency"],
                "uppercase": ["currency"],
            },
            "casts": well_formed_casts(
                txn_id="bigint", txn_ts="timestamp_ntz", amount=MONEY
            ),
        },
        "data_quality": {"rules": _DEBIT_RULES, "quarantine": True},
        "destination": {"table": "lake.silver.debits", "mode": "overwrite"},
    }
    run_silver(workspace.lake, config, job_run())
    return workspace


def refine_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the debits without errors, and return both the silver rows and the exceptions."""
    workspace = _run_quarantine_load(spark, data_dir)
    silver_df = workspace.result("lake.silver.debits", _DEBIT_COLUMNS)
    exceptions_df = read_exceptions(
        workspace.lake, "lake.silver.debits", _DEBIT_COLUMNS
    )
    return silver_df.selectExpr("'silver' AS stored_in", "*").unionByName(
        exceptions_df.selectExpr("'exceptions' AS stored_in", *silver_df.columns)
    )


REFINE_QUARANTINE_SQL = f"""
    SELECT unnest(CASE
            WHEN txn_id IS NULL OR txn_ts IS NULL OR amount IS NULL THEN ['exceptions']
            WHEN currency NOT IN {_CURRENCIES} THEN ['silver', 'exceptions']
            ELSE ['silver'] END) AS stored_in,
        txn_id, txn_ts, amount, currency, file_name
    FROM ({REFINE_REPORT_ONLY_SQL})"""


def release_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined amounts that use a decimal comma, and load the rows that become valid.

    Reprocessing reads only the exceptions table, and a write ID makes the append idempotent.
    Return the rows appended to the silver table.
    """
    workspace = _run_quarantine_load(spark, data_dir)
    table = workspace.lake.table("lake.silver.debits")
    silver_df = workspace.result(table.name, _DEBIT_COLUMNS)
    if not table.exists():
        return silver_df
    schema = table.read().schema
    repair_steps = {
        "with_columns": named_expressions(amount="replace(amount_text, ',', '.')"),
        "casts": well_formed_casts(amount=MONEY),
        "filters": "dq_errors IS NOT NULL",
        "select_columns": schema.names,
    }
    repaired_df = apply_steps(
        read_exceptions(workspace.lake, table.name, schema.toDDL()), repair_steps
    )
    write_result = table.append(
        get_valid_rows(check_rows(repaired_df, _DEBIT_RULES)), "decimal-commas"
    )
    return write_result.read_back().select(*silver_df.columns)


RELEASE_REPAIRED_SQL = f"""
    FROM (
        SELECT {duck.integer("txn_id")} AS txn_id, {duck.time("txn_time")} AS txn_ts,
            {duck.amount("replace(amount, ',', '.')")} AS amount,
            upper(trim(currency, ' ')) AS currency, file_name
        FROM bronze_debits WHERE contains(amount, ','))
    WHERE txn_id IS NOT NULL AND txn_ts IS NOT NULL AND amount IS NOT NULL"""


def merge_cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's latest change into the cardholder table, with `ssn` masked."""
    workspace = Workspace(spark, data_dir)
    table = workspace.lake.table("lake.silver.cardholders", {"ssn": "last_four"})
    table.append(workspace.source("cardholders"))
    cols_to_normalize = ["email", "segment"]
    config = {
        "source": table_source(
            workspace.attach("cardholder_updates", "lake.bronze.cardholder_updates")
        ),
        "transform": {
            "standardize": {
                "strip_whitespace": cols_to_normalize,
                "lowercase": cols_to_normalize,
            },
            "filters": ["account_id IS NOT NULL"],
            "drop_columns": "batch_date",
        },
        "destination": {
            "table": table.name,
            "mode": "merge",
            "merge_keys": "account_id",
            "latest_by": "change_id",
        },
        "security": {"masking": [{"column": "ssn", "mask": "last_four"}]},
    }
    run_silver(workspace.lake, config, job_run())
    return table.read().drop("card_number", "change_id", "loyalty_tier")


MERGE_CARDHOLDERS_SQL = f"""
    SELECT account_id, full_name, email, segment, region_name, credit_limit,
        {duck.last_four("ssn")} AS ssn, updated_ts
    FROM (
        FROM cardholders ANTI JOIN cardholder_updates USING (account_id)
        UNION ALL BY NAME
        SELECT * REPLACE (lower(trim(email, ' ')) AS email, lower(trim(segment, ' ')) AS segment)
        FROM {duck.LATEST_CHANGES})"""


def cardholder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 account history from the master snapshot and two incremental loads."""
    workspace = Workspace(spark, data_dir)
    destination = {
        "table": "lake.silver.cardholder_history",
        "mode": "history",
        "merge_keys": "account_id",
        "tracked": ["segment", "region_name", "credit_limit"],
        "effective": "batch_date",
    }
    initial_load_config = {
        "source": table_source(
            workspace.attach("cardholders", "lake.bronze.cardholders")
        ),
        "transform": {"with_columns": named_expressions(batch_date="DATE(NULL)")},
        "destination": destination,
    }
    run_silver(workspace.lake, initial_load_config, job_run("r1"))
    updates_source = table_source(
        workspace.attach("cardholder_updates", "lake.bronze.cardholder_updates")
    )
    for run_id, comparison in (("r2", "<"), ("r3", ">=")):
        config = {
            "source": updates_source,
            "transform": {"filters": f"batch_date {comparison} DATE '2024-12-10'"},
            "destination": destination | {"latest_by": "change_id"},
        }
        run_silver(workspace.lake, config, job_run(run_id))
    columns = f"""account_id bigint, version_no int, segment string, region_name string,
        credit_limit {MONEY}, valid_from date, valid_to date, is_current boolean"""
    return workspace.result(destination["table"], columns)


CARDHOLDER_HISTORY_SQL = """
    WITH states AS (
        SELECT account_id, segment, region_name, credit_limit, batch_date AS valid_from
        FROM (FROM cardholders UNION ALL BY NAME FROM cardholder_updates)
        WHERE account_id IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY account_id, batch_date ORDER BY change_id DESC) = 1),
    versions AS (
        FROM states WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
        QUALIFY row_number() OVER w = 1 OR segment IS DISTINCT FROM lag(segment) OVER w
            OR region_name IS DISTINCT FROM lag(region_name) OVER w
            OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER w)
    SELECT account_id, (row_number() OVER w)::INT AS version_no, segment, region_name, credit_limit,
        valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
    FROM versions WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)"""
