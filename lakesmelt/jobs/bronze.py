"""Bronze ingestion jobs for landing files, one per feed and format."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.functions.times import to_utc_ntz
from lakesmelt.jobs import duck
from lakesmelt.jobs.discovery import SPLIT_HEADER_DETECTION_SQL
from lakesmelt.jobs.source_tables import MONEY
from lakesmelt.jobs.workspace import (
    PAYMENT_FIELDS,
    PAYMENT_SCHEMA,
    Workspace,
    named_expressions,
    file_source,
    job_run,
    key_bucket,
    string_schema,
)
from lakesmelt.plans.layers import run_bronze
from lakesmelt.settings import Settings

_SETTLEMENT_FIELDS = (
    "txn_id",
    "card_number",
    "settled_time",
    "amount",
    "currency",
    "memo",
)
_PARTNER_FIELDS = (
    "txn_id",
    "store_name",
    "amount_gross",
    "ref",
    "col",
    "txn_id_1",
    "fee_rate",
)


def credit_source(**days: Any) -> Settings:
    """Build the source config for date-partitioned credit card CSV files with headers."""
    return file_source(
        "credit",
        "csv",
        ".csv",
        discover={"type": "date_hierarchy", "fallback": False, **days},
        multi_split=False,
        schema=PAYMENT_SCHEMA,
        options={"header": True},
    )


def _split_source(folder: str, header_mode: str, extension: str = ".csv") -> Settings:
    """Build the source config for a payment extract split across multiple files."""
    split_config = {"header": header_mode}
    return file_source(
        folder, "csv", extension, multi_split=split_config, schema=PAYMENT_SCHEMA
    )


def settlement_source() -> Settings:
    return _split_source("settle", "no_header")


def _partner_config(**options: Any) -> Settings:
    csv_options = {
        "encoding": "UTF-8",
        "delimiter": "|",
        "quote": '"',
        "escape": '"',
        **options,
    }
    split_config = {"header": "all_header"}
    return {
        "source": file_source(
            "partner", "csv", ".csv", multi_split=split_config, options=csv_options
        ),
        "transform": {"replace_in_column_names": {".": "_"}},
        "destination": {"table": "lake.bronze.partner_sales"},
    }


def _run_bronze_load(
    spark: SparkSession, data_dir: str, config: Settings, result_schema: str
) -> DataFrame:
    """Stage the config's source files, run the bronze load once and return the target table."""
    workspace = Workspace(spark, data_dir)
    folder = config["source"]["properties"]["source_path"]
    if folder == "mainframe":
        workspace.land_mainframe_files()
    else:
        workspace.land(folder)
    run_bronze(workspace.lake, config, job_run())
    return workspace.result(config["destination"]["table"], result_schema)


def csv_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last seven days of credit files. Card numbers are masked on read."""
    config = {
        "source": credit_source(last_n_days=7),
        "transform": {
            "with_columns": named_expressions(source_system="'CARDS'"),
            "standardize": {"trim_strings": True, "uppercase": ["currency"]},
        },
        "destination": {"table": "lake.bronze.credits", "mode": "append"},
        "security": {"masking": [{"column": "card_number", "mask": "last_four"}]},
    }
    result_schema = string_schema(
        *PAYMENT_FIELDS, "source_system", "file_name", "run_id", "row_hash"
    )
    return _run_bronze_load(spark, data_dir, config, result_schema)


CSV_DAILY_LOAD_SQL = f"""
    SELECT trim(r.txn_id, ' ') AS txn_id,
        {duck.last_four("trim(r.card_number, ' ')")} AS card_number,
        trim(r.txn_time, ' ') AS txn_time, trim(r.amount, ' ') AS amount,
        upper(trim(r.currency, ' ')) AS currency, trim(r.memo, ' ') AS memo,
        'CARDS' AS source_system, file_name, 'r1' AS run_id, row_hash
    FROM (
        SELECT {duck.by_position()}, file_name, {duck.row_hash(*PAYMENT_FIELDS)} AS row_hash
        FROM {duck.records(duck.DATED_CREDIT_FILE)}
        WHERE record_no > 1 AND file_path >= 'credit/2024/12/28') r"""


def split_auto_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the refund split files, auto-detecting whether each one has a header."""
    config = {
        "source": _split_source("refund", "auto"),
        "destination": {"table": "lake.bronze.refunds"},
    }
    return _run_bronze_load(
        spark, data_dir, config, string_schema(*PAYMENT_FIELDS, "file_name", "row_hash")
    )


SPLIT_AUTO_LOAD_SQL = f"""
    SELECT {duck.by_position()}, file_name,
        {duck.row_hash(*PAYMENT_FIELDS, "file_name")} AS row_hash
    FROM {duck.records("refund/[^/]*[.]csv")} JOIN ({SPLIT_HEADER_DETECTION_SQL}) USING (file_path)
    WHERE record_no > 1 OR NOT coalesce(has_header, {duck.are_valid_column_names("fields")})"""


def split_one_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the debit extracts, where only the first split file of each extract has a header."""
    config = {
        "source": _split_source("debit", "one_header", extension=""),
        "destination": {"table": "lake.bronze.debit_extracts"},
    }
    return _run_bronze_load(
        spark, data_dir, config, string_schema(*PAYMENT_FIELDS, "file_name", "row_hash")
    )


SPLIT_ONE_HEADER_LOAD_SQL = f"""
    SELECT {duck.by_position()}, file_name,
        {duck.row_hash(*PAYMENT_FIELDS, "file_name")} AS row_hash
    FROM {duck.records("debit/[^/]*")}
    WHERE record_no > 1 OR NOT regexp_matches(file_name, '_1[.].')"""


def split_no_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the headerless settlement files twice, reconciling each run against its own rows."""
    workspace = Workspace(spark, data_dir)
    workspace.land("settle")
    config = {
        "source": settlement_source(),
        "transform": {"standardize": {"rename_map": {"txn_time": "settled_time"}}},
        "destination": {"table": "lake.bronze.settlements", "mode": "append"},
    }
    for run_id in ("r1", "r2"):
        run_bronze(workspace.lake, config, job_run(run_id))
    result_schema = string_schema(
        *_SETTLEMENT_FIELDS, "file_name", "run_id", "row_hash"
    )
    return workspace.result("lake.bronze.settlements", result_schema)


SPLIT_NO_HEADER_LOAD_SQL = f"""
    SELECT {duck.by_position(_SETTLEMENT_FIELDS)}, file_name, unnest(['r1', 'r2']) AS run_id,
        {duck.row_hash(*_SETTLEMENT_FIELDS, "file_name")} AS row_hash
    FROM {duck.records("settle/[^/]*[.]csv")}"""


def split_all_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-delimited partner files, sanitizing the column names from their headers."""
    result_schema = string_schema(*_PARTNER_FIELDS, "file_name", "row_hash")
    return _run_bronze_load(spark, data_dir, _partner_config(), result_schema)


SPLIT_ALL_HEADER_LOAD_SQL = f"""
    SELECT {duck.by_position(_PARTNER_FIELDS)}, file_name,
        {duck.row_hash(*_PARTNER_FIELDS, "file_name")} AS row_hash
    FROM {duck.records("partner/[^/]*[.]csv", "'|'")} WHERE record_no > 1"""


def inferred_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partner files, inferring each column's type from all of its values."""
    workspace = Workspace(spark, data_dir)
    config = _partner_config(inferSchema=True)
    workspace.land("partner")
    if run_bronze(workspace.lake, config, job_run()) is None:
        return workspace.result("lake.bronze.partner_sales", "file_name string")
    bronze_df = workspace.lake.read("lake.bronze.partner_sales")
    return bronze_df.select(
        *bronze_df.columns[: bronze_df.columns.index("file_path")], "file_name"
    )


def csv_multiline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load service notes with multiline quoted fields, using an explicit schema."""
    schema = "note_id bigint, noted_on date, author string, note_text string"
    options = {
        "header": True,
        "delimiter": ";",
        "multiLine": True,
        "nullValue": "NULL",
        "dateFormat": "dd.MM.yyyy",
    }
    source = file_source(
        "notes", "csv", ".csv", multi_split=False, schema=schema, options=options
    )
    config = {"source": source, "destination": {"table": "lake.bronze.notes"}}
    return _run_bronze_load(spark, data_dir, config, f"{schema}, file_name string")


def merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert credit records by transaction id: first the older folders, then last week's."""
    workspace = Workspace(spark, data_dir)
    table = "lake.bronze.credits"
    workspace.land("credit")
    dedup_config = {
        "keys": "txn_id",
        "order_by": ["file_path", "txn_time", "amount", "currency"],
        "keep_null_keys": True,
    }
    for run_id, days in (
        ("r1", {"end_date": "2024-12-27"}),
        ("r2", {"begin_date": "2024-12-28"}),
    ):
        config = {
            "source": credit_source(**days),
            "transform": [
                {"deduplicate": dedup_config},
                {"with_columns": named_expressions(bucket=key_bucket("txn_id"))},
            ],
            "destination": {
                "table": table,
                "mode": "merge",
                "merge_keys": ["txn_id", "bucket"],
                "partition_by": "bucket",
            },
        }
        run_bronze(workspace.lake, config, job_run(run_id))
    result_schema = string_schema(
        "txn_id", "txn_time", "amount", "currency", "file_path", "run_id"
    )
    return workspace.result(table, result_schema)


MERGE_LOAD_SQL = f"""
    SELECT txn_id, txn_time, amount, currency, file_path,
        if(file_path < 'credit/2024/12/28', 'r1', 'r2') AS run_id
    FROM (
        SELECT {duck.by_position()}, file_path
        FROM {duck.records(duck.DATED_CREDIT_FILE)} WHERE record_no > 1)
    QUALIFY txn_id IS NULL OR row_number() OVER (PARTITION BY txn_id
        ORDER BY file_path DESC, txn_time DESC, amount DESC, currency DESC) = 1"""


def ebcdic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mainframe EBCDIC balance extracts, decoding each field using the record layout."""
    layout = [
        {
            "name": "account_no",
            "start": 1,
            "length": 14,
            "kind": "zoned",
            "signed": False,
        },
        {"name": "holder_name", "start": 15, "length": 24, "kind": "text"},
        {"name": "balance", "start": 39, "length": 6, "kind": "packed", "scale": 2},
        {"name": "points", "start": 45, "length": 7, "kind": "zoned"},
        {"name": "cycle_days", "start": 52, "length": 4, "kind": "binary"},
    ]
    config = {
        "source": file_source(
            "mainframe", "ebcdic", ".dat", record_length=60, fields=layout
        ),
        "destination": {"table": "lake.bronze.balances"},
    }
    result_schema = """account_no bigint, holder_name string, balance decimal(11,2), points int,
        cycle_days int, file_name string"""
    return _run_bronze_load(spark, data_dir, config, result_schema)


def json_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load disputes from JSON Lines files using a nested schema.

    Corrupt records (truncated lines or type mismatches) are retained for inspection.
    """
    schema = f"""dispute_id bigint, reason string, amount {MONEY},
        contact struct<channel: string>, evidence array<string>"""
    options = {"columnNameOfCorruptRecord": "corrupt_line"}
    config = {
        "source": file_source(
            "disputes", "json", ".json", schema=schema, options=options
        ),
        "transform": {
            "with_columns": named_expressions(contact_channel="contact.channel")
        },
        "destination": {"table": "lake.bronze.disputes"},
    }
    result_schema = f"""dispute_id bigint, reason string, amount {MONEY}, contact_channel string,
        evidence array<string>, corrupt_line string, file_name string"""
    return _run_bronze_load(spark, data_dir, config, result_schema)


def json_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load terminal registries from multiline JSON with comments, reading values as strings."""
    schema = string_schema("terminal_id", "model", "active", "fee_rate")
    options = {"multiLine": True, "allowComments": True, "primitivesAsString": True}
    config = {
        "source": file_source(
            "terminals", "json", ".json", schema=schema, options=options
        ),
        "transform": {
            "with_columns": named_expressions(is_corrupt="_corrupt_record IS NOT NULL")
        },
        "destination": {"table": "lake.bronze.terminals"},
    }
    return _run_bronze_load(
        spark, data_dir, config, f"{schema}, is_corrupt boolean, file_name string"
    )


def text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy reports as raw text, one row per line."""
    config = {
        "source": file_source("legacy", "txt", ".txt", options={"lineSep": "\n"}),
        "destination": {"table": "lake.bronze.legacy_lines"},
    }
    result_schema = """value string, file_name string, correlation_id string, job_id string,
        run_id string, load_create_user_id string, load_update_user_id string,
        load_update_dtm timestamp_ntz, row_hash string"""
    return _run_bronze_load(spark, data_dir, config, result_schema)


TEXT_LOAD_SQL = rf"""
    SELECT value, file_name, 'c1' AS correlation_id, NULL::VARCHAR AS job_id, 'r1' AS run_id,
        'TR_loader' AS load_create_user_id, NULL::VARCHAR AS load_update_user_id,
        NULL::TIMESTAMP AS load_update_dtm, sha256(value) AS row_hash
    FROM (
        SELECT unnest(string_split(regexp_replace(body, '\n$', ''), chr(10))) AS value,
            {duck.FILE_NAME} AS file_name
        FROM (SELECT *, regexp_replace(file_text, '^\x{{FEFF}}', '') AS body FROM landing_files)
        WHERE regexp_full_match(file_path, 'legacy/[^/]*[.]txt') AND body <> '')"""


def binary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the mainframe files as binary and return SHA-256 checksums of the stored content."""
    config = {
        "source": file_source("mainframe", "binaryFile", ".dat"),
        "row_hash": {"columns": ["content"]},
        "destination": {"table": "lake.bronze.mainframe_archive"},
    }
    result_schema = """file_path string, modificationTime timestamp, length bigint, content binary,
        __bronze_tag string"""
    return _run_bronze_load(spark, data_dir, config, result_schema).select(
        "file_path",
        to_utc_ntz(F.date_trunc("second", "modificationTime")).alias("modified_ts"),
        F.col("length").alias("size_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
        "__bronze_tag",
    )


BINARY_LOAD_SQL = """
    SELECT file_path, date_trunc('second', modified_ts) AS modified_ts,
        octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS content_sha256,
        'BRONZE_OK' AS __bronze_tag
    FROM mainframe_files
    WHERE regexp_full_match(file_path, 'mainframe/[^/]*[.]dat') AND size_bytes > 0"""
