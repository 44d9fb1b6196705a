"""Jobs that apply config-driven transform steps to the source tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.jobs import duck
from lakesmelt.jobs.source_tables import MONEY
from lakesmelt.jobs.workspace import (
    TODAY,
    Workspace,
    named_expressions,
    read_source,
    well_formed_casts,
)
from lakesmelt.operators.casts import count_cast_failures
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.duplicates import DUPLICATES_REMOVED, deduplicate
from lakesmelt.operators.tally import Tally
from lakesmelt.plans.steps import StepContext, apply_steps
from lakesmelt.scratch import materialized
from lakesmelt.sources.discovery import discover

logger = logging.getLogger(__name__)

_BUSINESS_KEY = ("txn_id", "account_id", "txn_ts", "amount", "currency")


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each transaction's full row and its business key, which is stable across redelivery."""
    steps = [
        {"row_hash": True},
        {"row_hash": {"name": "business_hash", "columns": _BUSINESS_KEY}},
        {"select_columns": ["txn_id", "row_hash", "business_hash"]},
    ]
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


ROW_HASHES_SQL = f"""
    SELECT txn_id, {duck.row_hash("*COLUMNS(*)")} AS row_hash,
        {duck.row_hash(*_BUSINESS_KEY)} AS business_hash
    FROM card_txns"""


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, trim and normalize the case of the debit feed's string columns."""
    rules = {
        "rename_map": {
            "merchant_name": "merchant",
            "merchant": "shop",
            "branch": "site",
        },
        "case": "lower",
        "strip_whitespace": ["shop", "currency", "site"],
        "lowercase": ["currency", "txn_status"],
        "uppercase": ["shop", "currency"],
    }
    steps = [
        {
            "select_columns": [
                "merchant_name",
                "currency",
                "txn_status",
                "memo",
                "load_create_dtm",
            ]
        },
        {"standardize": rules},
    ]
    return apply_steps(read_source(spark, data_dir, "bronze_debits"), steps)


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the debit feed values that would fail to cast, per file and column."""
    casts = well_formed_casts(
        txn_id="bigint",
        account_id="bigint",
        txn_time="timestamp_ntz",
        amount=MONEY,
        fee=MONEY,
        memo="",
    )
    return count_cast_failures(
        read_source(spark, data_dir, "bronze_debits"), casts, ["file_name"]
    )


CAST_FAILURE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT file_name, '{name}' AS column_name, count(typed) AS converted,
        count(*) - count({name}) AS missing, count({name}) - count(typed) AS failed,
        min({name}) FILTER (typed IS NULL) AS least_failed
    FROM (SELECT *, {convert(name)} AS typed FROM bronze_debits) GROUP BY file_name"""
    for name, convert in (
        ("txn_id", duck.integer),
        ("account_id", duck.integer),
        ("txn_time", duck.time),
        ("amount", duck.amount),
    )
)


def chained_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fees and size bands from chained column expressions, skipping invalid ones."""
    size_band_expr = """CASE WHEN net_amount < 0 THEN 'refund' WHEN net_amount < 100 THEN 'small'
        WHEN net_amount >= 100 THEN 'large' END"""
    column_specs = [
        {"name": "fee", "expr": f"CAST(amount * 0.015 AS {MONEY})"},
        {"name": "cashback", "expr": "amount * cashback_rate"},
        {"name": "reserved"},
        {"name": "net_amount", "expr": "amount - fee"},
        {"name": "size_band", "expr": size_band_expr},
        {"name": "currency", "expr": "upper(currency)"},
        {"name": "txn_month", "expr": "date_format(DATE(txn_ts), 'yyyy-MM')"},
        {"name": "label", "expr": "concat_ws('/', txn_month, currency, size_band)"},
    ]
    steps = [
        {"select_columns": ["txn_id", "amount", "currency", "txn_ts"]},
        {
            "with_columns": column_specs,
            "drop_columns": "txn_ts",
            "move_to_end": ["currency", "txn_month", "label"],
        },
    ]
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


CHAINED_COLUMNS_SQL = """
    SELECT *, concat_ws('/', txn_month, currency, size_band) AS label
    FROM (
        SELECT txn_id, amount, round(amount * 0.015, 2)::DECIMAL(12, 2) AS fee,
            amount - fee AS net_amount,
            CASE WHEN net_amount >= 100 THEN 'large' WHEN net_amount >= 0 THEN 'small'
                WHEN net_amount < 0 THEN 'refund' END AS size_band,
            upper(currency) AS currency, strftime(txn_ts, '%Y-%m') AS txn_month
        FROM card_txns)"""


def running_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running spend and time rank per merchant and currency, tolerating skewed keys."""
    window_config = {
        "partition_by": ["merchant_id", "currency"],
        "order_by": "txn_ts",
        "columns": [
            {"name": "running_amount", "function": "sum", "expr": "amount"},
            {"name": "time_rank", "function": "rank"},
            {"name": "group_rows", "function": "count", "scope": "group"},
        ],
    }
    steps = [
        {"select_columns": ["txn_id", "merchant_id", "currency", "txn_ts", "amount"]},
        {"running_columns": window_config},
    ]
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


RUNNING_COLUMNS_SQL = """
    SELECT txn_id, merchant_id, currency, txn_ts, amount,
        (sum(amount) OVER by_time)::DECIMAL(22, 2) AS running_amount,
        rank() OVER by_time AS time_rank,
        count(*) OVER (PARTITION BY merchant_id, currency) AS group_rows
    FROM card_txns
    WINDOW by_time AS (PARTITION BY merchant_id, currency ORDER BY txn_ts NULLS FIRST)"""


def nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the device struct, JSON properties and tags of web events into top-level columns."""
    event_specs = named_expressions(
        device_kind="device.kind",
        dwell_ms="props.dwell_ms",
        offer_code="props.offer.code",
    )
    tag_spec = {
        "name": ["tag_index", "tag"],
        "expr": "posexplode_outer(tags)",
        "required": True,
    }
    steps = {
        "parse_json": {
            "column": "props",
            "schema": "dwell_ms bigint, offer struct<code: string>",
        },
        "with_columns": [
            *event_specs,
            tag_spec,
            *named_expressions(tag_no="tag_index + 1"),
        ],
        "select_columns": [
            "event_id",
            "tag_no",
            "tag",
            "device_kind",
            "dwell_ms",
            "offer_code",
        ],
    }
    return apply_steps(read_source(spark, data_dir, "web_events"), steps)


def fixed_width_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width detail records of the legacy reports into typed columns."""
    workspace = Workspace(spark, data_dir)
    workspace.land("legacy")
    layout = [
        {"name": "entry_no", "start": 2, "length": 14, "type": "bigint"},
        {"name": "holder_name", "start": 16, "length": 20},
        {
            "name": "posted_on",
            "start": 36,
            "length": 8,
            "type": "date",
            "format": "yyyyMMdd",
        },
        {"name": "amount", "start": 44, "length": 11, "type": MONEY, "signed": True},
    ]
    steps = {
        "fixed_width": {"fields": layout},
        "with_columns": named_expressions(
            file_name="substring_index(file_path, '/', -1)"
        ),
        "filters": "startswith(value, 'D')",
        "drop_columns": ["value", "file_path"],
    }
    source = {"source_path": "legacy", "extension": ".txt"}
    return apply_steps(
        discover(spark, workspace.lake.landing, source, TODAY).scan("text"), steps
    )


FIXED_WIDTH_FIELDS_SQL = rf"""
    SELECT if(regexp_full_match(record[2:15], '\d{{14}}'), try_cast(record[2:15] AS BIGINT), NULL)
            AS entry_no,
        nullif(trim(record[16:35], ' '), '') AS holder_name,
        if(regexp_full_match(record[36:43], '\d{{8}}') AND record[36:39] <> '0000',
            try_strptime(record[36:43], '%Y%m%d')::DATE, NULL) AS posted_on,
        if(regexp_full_match(record[44:54], '[+-]\d{{10}}'),
            try_cast(record[44:54] AS BIGINT) * 0.01, NULL)::DECIMAL(12, 2) AS amount,
        file_name
    FROM {duck.records("legacy/[^/]*[.]txt")} WHERE record LIKE 'D%'"""


def fill_filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls, filter out declines, refunds and ATM withdrawals, and project the columns."""
    steps = {
        "fill_nulls": {"channel": "unknown", "region_name": "unassigned", "amount": 0},
        "filters": ["txn_status <> 'declined'", "amount >= 0", "channel <> 'atm'"],
        "drop_columns": ["memo", "fee"],
        "select_columns": [
            "txn_id",
            "amount",
            "channel",
            "region_name",
            "txn_status",
            "memo",
        ],
        "move_to_end": "txn_id",
    }
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


FILL_FILTER_PROJECT_SQL = """
    FROM (
        SELECT coalesce(amount, 0) AS amount, coalesce(channel, 'unknown') AS channel,
            coalesce(region_name, 'unassigned') AS region_name, txn_status, txn_id
        FROM card_txns)
    WHERE txn_status <> 'declined' AND amount >= 0 AND channel <> 'atm'"""


def filter_by_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions of high-value cardholders with no recent profile updates."""
    workspace = Workspace(spark, data_dir)
    workspace.attach("cardholders", "lake.silver.cardholders")
    workspace.attach("cardholder_updates", "lake.bronze.cardholder_updates")
    filters = [
        """account_id IN (
            SELECT account_id FROM ${lake.silver.cardholders}
            WHERE segment IN ('premium', 'business', 'private'))""",
        """NOT EXISTS (
            SELECT 1 FROM (
                SELECT DISTINCT account_id AS changed_id FROM ${lake.bronze.cardholder_updates}
                WHERE batch_date >= DATE '2024-12-25')
            WHERE changed_id = account_id)""",
    ]
    steps = {
        "filters": filters,
        "select_columns": ["txn_id", "account_id", "txn_ts", "amount"],
    }
    return apply_steps(
        workspace.source("card_txns"), steps, StepContext(workspace.lake)
    )


FILTER_BY_OTHER_TABLE_SQL = """
    SELECT txn_id, account_id, txn_ts, amount
    FROM card_txns
    SEMI JOIN (FROM cardholders WHERE segment IN ('premium', 'business', 'private'))
        USING (account_id)
    ANTI JOIN (FROM cardholder_updates WHERE batch_date >= '2024-12-25') USING (account_id)"""


def cast_all_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every web event column to string, as required by a string-only bronze table."""
    return apply_steps(
        read_source(spark, data_dir, "web_events"), {"cast_all_to_string": True}
    )


CAST_ALL_TO_STRING_SQL = """
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (
            if(device IS NULL, NULL, '{' || coalesce(device.kind, 'null') || ', '
                || coalesce(device.app_version, 'null') || '}') AS device,
            '[' || array_to_string(list_transform(tags, lambda t: coalesce(t, 'null')), ', ') || ']'
                AS tags)
        FROM web_events)"""


def _deduplicate_and_store(df: DataFrame, **dedup_options: list[str]) -> DataFrame:
    """Materialize the deduplicated rows and log the duplicate count collected in the same pass."""
    counters = Tally()
    deduped_df, row_count = materialized(
        deduplicate(df, **dedup_options, tally=counters)
    )
    logger.info(
        "Kept %d rows and removed %d.", row_count, counters.totals()[DUPLICATES_REMOVED]
    )
    return deduped_df


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate transactions."""
    return _deduplicate_and_store(read_source(spark, data_dir, "card_txns"))


DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM card_txns"


def dedup_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently loaded row per transaction ID, so corrections replace originals."""
    order_by = [
        "load_create_dtm",
        "file_name",
        "amount",
        "txn_status",
        "txn_ts",
        "account_id",
    ]
    txns_df = read_source(spark, data_dir, "card_txns").select(
        "txn_id",
        "account_id",
        "txn_ts",
        "amount",
        "txn_status",
        "file_name",
        "load_create_dtm",
    )
    return _deduplicate_and_store(txns_df, keys=["txn_id"], order_by=order_by)


DEDUP_LATEST_BY_KEY_SQL = """
    SELECT txn_id, account_id, txn_ts, amount, txn_status, file_name, load_create_dtm
    FROM card_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY load_create_dtm DESC, file_name DESC,
        amount DESC, txn_status DESC, txn_ts DESC, account_id DESC) = 1"""


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the credit and debit transaction feeds by column name."""
    common_cols = ["feed", "txn_id", "txn_ts", "amount", "currency"]
    credit_steps = {
        "with_columns": named_expressions(feed="'credit'"),
        "select_columns": [*common_cols, "channel"],
    }
    debit_steps = {
        "with_columns": named_expressions(feed="'debit'"),
        "standardize": {"rename_map": {"txn_time": "txn_ts"}},
        "casts": well_formed_casts(
            txn_id="bigint", txn_ts="timestamp_ntz", amount=MONEY
        ),
        "select_columns": ["merchant_name", *common_cols],
    }
    return union_by_name(
        apply_steps(read_source(spark, data_dir, "card_txns"), credit_steps),
        apply_steps(read_source(spark, data_dir, "bronze_debits"), debit_steps),
    )


UNION_FEEDS_SQL = f"""
    SELECT 'credit' AS feed, txn_id, txn_ts, amount, currency, channel FROM card_txns
    UNION ALL BY NAME
    SELECT 'debit' AS feed, {duck.integer("txn_id")} AS txn_id, {duck.time("txn_time")} AS txn_ts,
        {duck.amount("amount")} AS amount, currency, merchant_name
    FROM bronze_debits"""
