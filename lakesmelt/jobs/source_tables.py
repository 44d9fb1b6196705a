"""Schemas for the card issuer's source tables, declared explicitly to avoid schema inference."""

from lakesmelt.audit.history import HISTORY_COLUMNS
from lakesmelt.plans.file_config import CONFIG_SCHEMA
from lakesmelt.plans.tracker import TRACKER_SCHEMA

MONEY = "decimal(12,2)"

_LINEAGE_COLUMNS = "file_name string, correlation_id string, run_id string, load_create_dtm timestamp_ntz"
_CARDHOLDER_COLUMNS = f"""account_id bigint, full_name string, email string, segment string,
    region_name string, credit_limit {MONEY}, ssn string"""

SOURCE_COLUMNS = {
    # Typed credit card transactions, including duplicates, corrections and late-arriving rows.
    "card_txns": f"""txn_id bigint, account_id bigint, merchant_id bigint, txn_ts timestamp_ntz,
        amount {MONEY}, currency string, channel string, txn_status string, region_name string,
        memo string, {_LINEAGE_COLUMNS}""",
    # Raw debit card transactions from the bronze layer.
    "bronze_debits": f"""txn_id string, account_id string, merchant_name string, txn_time string,
        amount string, currency string, txn_status string, memo string, {_LINEAGE_COLUMNS}""",
    # Account master table and its change feed.
    "cardholders": f"{_CARDHOLDER_COLUMNS}, card_number string, updated_ts timestamp_ntz",
    "cardholder_updates": f"""change_id bigint, {_CARDHOLDER_COLUMNS}, loyalty_tier string,
        updated_ts timestamp_ntz, batch_date date""",
    # Web and app clickstream events.
    "web_events": """event_id bigint, visitor_id bigint, account_id bigint, event_ts timestamp_ntz,
        received_ts timestamp_ntz, event_type string, page_path string,
        device struct<kind: string, app_version: string>, tags array<string>, props string,
        schema_version int, campaign string""",
    # Landing zone archives, one row per file.
    "landing_files": "file_path string, modified_ts timestamp_ntz, file_text string",
    "mainframe_files": "file_path string, modified_ts timestamp_ntz, file_bytes binary",
    # Control and audit tables.
    "file_config": CONFIG_SCHEMA,
    "config_uploads": """row_no bigint, lob string, category string, subcategory string,
        file_pattern string, source_path string, file_format string, delimiter string,
        has_header boolean, dest_catalog string, dest_schema string, dest_table string,
        is_active boolean""",
    "load_tracker": TRACKER_SCHEMA,
    "path_configs": """env string, config_name string, row_no bigint, source_path string,
        file_ext string""",
    "run_history": HISTORY_COLUMNS,
}
