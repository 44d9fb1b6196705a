"""Table write jobs: appends with schema evolution, in-place overwrites and merge variants."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.errors import AmbiguousMergeError
from lakesmelt.jobs import duck
from lakesmelt.jobs.workspace import LOADED_EARLY, LOADED_LATE, Workspace, key_bucket
from lakesmelt.operators.changes import diff_snapshots
from lakesmelt.operators.lineage import add_row_hash
from lakesmelt.operators.merge import Merge
from lakesmelt.plans.catch_up import merge_deliveries
from lakesmelt.session import create_empty_df, run_concurrently
from lakesmelt.tables import Retry, Table

_ACCOUNT = ("account_id",)
_SENDING_ORDER = ("change_id",)
_HASH_COLUMNS = ("full_name", "email", "segment", "region_name", "credit_limit")
_CARDHOLDERS = "lake.silver.cardholders"
_TRANSACTIONS = "lake.silver.card_txns"


def _create_table(workspace: Workspace, name: str, df: DataFrame) -> Table:
    table = workspace.lake.table(
        name, partition_by="bucket" if "bucket" in df.columns else None
    )
    table.append(df)
    return table


def _add_bucket_column(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.expr(key_bucket("account_id")))


def _read_changes(workspace: Workspace, *columns: str) -> DataFrame:
    """Read the keys and given columns of cardholder updates with a non-null `account_id`."""
    changes_df = workspace.source("cardholder_updates").filter("account_id IS NOT NULL")
    return changes_df.select("account_id", "change_id", *columns)


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the change feed to a cardholder table, evolving its schema to add new columns."""
    workspace = Workspace(spark, data_dir)
    master_df = workspace.source("cardholders").select(
        "account_id", "full_name", "segment", "credit_limit"
    )
    table = _create_table(workspace, "lake.bronze.cardholder_log", master_df)
    columns = ("loyalty_tier", "credit_limit", "account_id", "full_name", "batch_date")
    table.append(workspace.source("cardholder_updates").select(*columns))
    return table.read()


APPEND_EVOLVING_SCHEMA_SQL = """
    SELECT account_id, full_name, segment, credit_limit FROM cardholders
    UNION ALL BY NAME
    SELECT loyalty_tier, credit_limit, account_id, full_name, batch_date FROM cardholder_updates"""


def overwrite_own_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with its own non-declined rows. A dropped column is retained as nulls."""
    workspace = Workspace(spark, data_dir)
    txns_df = workspace.source("card_txns").select(
        "txn_id", "txn_ts", "amount", "txn_status", "channel"
    )
    table = _create_table(workspace, _TRANSACTIONS, txns_df)
    cleaned_df = (
        table.read().filter("txn_status IS DISTINCT FROM 'declined'").drop("channel")
    )
    table.overwrite(cleaned_df.selectExpr("*", "amount < 0 AS is_refund"))
    return table.read()


OVERWRITE_OWN_SOURCE_SQL = """
    SELECT txn_id, txn_ts, amount, txn_status, NULL::VARCHAR AS channel, amount < 0 AS is_refund
    FROM card_txns WHERE txn_status IS DISTINCT FROM 'declined'"""


def update_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an update-only merge that applies changes newer than the target row."""
    workspace = Workspace(spark, data_dir)
    columns = ("account_id", "email", "segment", "credit_limit", "updated_ts")
    master_df = workspace.source("cardholders").selectExpr(
        *columns, "STRING(NULL) AS load_update_user_id"
    )
    table = _create_table(workspace, _CARDHOLDERS, master_df)
    merge = Merge(
        condition="tgt.account_id = src.account_id",
        update_condition="src.updated_ts > tgt.updated_ts",
        update={
            "email": "src.email",
            "credit_limit": "coalesce(src.credit_limit, tgt.credit_limit)",
            "updated_ts": "src.updated_ts",
            "load_update_user_id": "'TR_loader'",
        },
        insert=None,
        latest_by=_SENDING_ORDER,
    )
    table.merge(_read_changes(workspace, "email", "credit_limit", "updated_ts"), merge)
    return table.read()


UPDATE_IF_NEWER_SQL = f"""
    SELECT t.account_id, if(change_id IS NULL, t.email, s.email) AS email, t.segment,
        coalesce(s.credit_limit, t.credit_limit) AS credit_limit,
        coalesce(s.updated_ts, t.updated_ts) AS updated_ts,
        if(change_id IS NULL, NULL, 'TR_loader') AS load_update_user_id
    FROM cardholders t LEFT JOIN {duck.LATEST_CHANGES} s
        ON s.account_id = t.account_id AND s.updated_ts > t.updated_ts"""


def insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newer transactions whose ID is not in the target, without rewriting existing files."""
    workspace = Workspace(spark, data_dir)
    txns_df = workspace.source("card_txns").select(
        "txn_id", "amount", "txn_status", "load_create_dtm"
    )
    initial_df = txns_df.filter(LOADED_EARLY).selectExpr("*", "'stored' AS origin")
    table = _create_table(workspace, _TRANSACTIONS, initial_df)
    assignments = {name: f"src.{name}" for name in txns_df.columns} | {
        "origin": "'inserted'"
    }
    table.merge(
        txns_df.filter(LOADED_LATE), Merge(["txn_id"], update=None, insert=assignments)
    )
    return table.read()


INSERT_ONLY_SQL = f"""
    SELECT txn_id, amount, txn_status, load_create_dtm,
        if({duck.LOADED_EARLY}, 'stored', 'inserted') AS origin
    FROM card_txns s
    WHERE {duck.LOADED_EARLY}
        OR NOT EXISTS (FROM card_txns WHERE txn_id = s.txn_id AND {duck.LOADED_EARLY})"""


def changed_rows_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes, comparing row hashes to skip no-op updates."""
    workspace = Workspace(spark, data_dir)
    columns = (*_HASH_COLUMNS, "updated_ts")
    master_df = add_row_hash(
        workspace.source("cardholders").select("account_id", *columns), _HASH_COLUMNS
    )
    table = _create_table(
        workspace, _CARDHOLDERS, master_df.selectExpr("*", "'kept' AS last_action")
    )
    assignments = {name: f"src.{name}" for name in master_df.columns}
    merge = Merge(
        _ACCOUNT,
        update_condition="tgt.row_hash <> src.row_hash",
        update={**assignments, "last_action": "'updated'"},
        insert={**assignments, "last_action": "'inserted'"},
        latest_by=_SENDING_ORDER,
    )
    table.merge(add_row_hash(_read_changes(workspace, *columns), _HASH_COLUMNS), merge)
    return table.read()


CHANGED_ROWS_BY_HASH_SQL = f"""
    WITH t AS (SELECT *, {duck.row_hash(*_HASH_COLUMNS)} AS row_hash FROM cardholders),
    s AS (SELECT *, {duck.row_hash(*_HASH_COLUMNS)} AS row_hash FROM {duck.LATEST_CHANGES}),
    changed AS (FROM s ANTI JOIN t USING (account_id, row_hash))
    SELECT account_id, {", ".join(_HASH_COLUMNS)}, updated_ts, row_hash, last_action
    FROM (
        SELECT *, 'kept' AS last_action FROM t ANTI JOIN changed USING (account_id)
        UNION ALL BY NAME
        SELECT *, if(account_id IN (SELECT account_id FROM t), 'updated', 'inserted') AS last_action
        FROM changed)"""


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest changes and return the accounts and columns that actually changed."""
    workspace = Workspace(spark, data_dir)
    table = _create_table(
        workspace,
        _CARDHOLDERS,
        workspace.source("cardholders").select(*_ACCOUNT, *_HASH_COLUMNS),
    )
    before_df = table.read()
    assignments = {name: f"src.{name}" for name in before_df.columns}
    merge = Merge(
        _ACCOUNT, update=assignments, insert=assignments, latest_by=_SENDING_ORDER
    )
    changes_df = _read_changes(workspace, *_HASH_COLUMNS)
    table.merge(changes_df, merge)
    return diff_snapshots(before_df, table.read(), _ACCOUNT, changes_df).select(
        "account_id",
        "change_type",
        "changed_columns",
        F.col("old.credit_limit").alias("old_credit_limit"),
        F.col("new.credit_limit").alias("new_credit_limit"),
    )


_DUCK_CHANGED_COLUMNS = " || ".join(
    f"if(s.{c} IS DISTINCT FROM t.{c}, ['{c}'], [])" for c in _HASH_COLUMNS
)

CHANGE_FEED_SQL = f"""
    SELECT s.account_id, if(t.account_id IS NULL, 'insert', 'update') AS change_type,
        {_DUCK_CHANGED_COLUMNS} AS changed_columns,
        t.credit_limit AS old_credit_limit, s.credit_limit AS new_credit_limit
    FROM {duck.LATEST_CHANGES} s LEFT JOIN cardholders t ON t.account_id = s.account_id
    WHERE change_type = 'insert' OR len(changed_columns) > 0"""


def range_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the region on transactions made at or after the account's latest change."""
    workspace = Workspace(spark, data_dir)
    columns = ("txn_id", "account_id", "txn_ts", "region_name", "false AS restated")
    table = _create_table(
        workspace,
        _TRANSACTIONS,
        _add_bucket_column(workspace.source("card_txns").selectExpr(*columns)),
    )
    merge = Merge(
        [*_ACCOUNT, "bucket"],
        condition="tgt.txn_ts >= src.updated_ts",
        update={"region_name": "src.region_name", "restated": "true"},
        insert=None,
        latest_by=_SENDING_ORDER,
    )
    table.merge(
        _add_bucket_column(_read_changes(workspace, "region_name", "updated_ts")), merge
    )
    return table.read().drop("bucket")


RANGE_CONDITION_SQL = f"""
    SELECT txn_id, t.account_id, txn_ts,
        if(change_id IS NULL, t.region_name, s.region_name) AS region_name,
        change_id IS NOT NULL AS restated
    FROM card_txns t
    LEFT JOIN {duck.LATEST_CHANGES} s ON s.account_id = t.account_id AND txn_ts >= updated_ts"""


def accumulate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an increment into per-account running totals, using a write ID for idempotency."""
    workspace = Workspace(spark, data_dir)
    keys = ["account_id", "currency"]
    txns_df = workspace.source("card_txns").filter(
        "account_id IS NOT NULL AND currency IS NOT NULL"
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count("*").alias("txn_count"),
            F.zeroifnull(F.sum("amount")).alias("total_amount"),
            F.max("txn_ts").alias("last_txn_ts"),
            F.lit(1).alias("increments"),
        )

    table = _create_table(
        workspace, "lake.gold.account_totals", aggregate(txns_df.filter(LOADED_EARLY))
    )
    assignments = {
        "txn_count": "tgt.txn_count + src.txn_count",
        "total_amount": "tgt.total_amount + src.total_amount",
        "last_txn_ts": "greatest(tgt.last_txn_ts, src.last_txn_ts)",
        "increments": "tgt.increments + 1",
    }
    increment_df = aggregate(txns_df.filter(LOADED_LATE))
    table.merge(
        increment_df, Merge(keys, update=assignments), write_id="loads-from-2024-12-20"
    )
    return table.read()


ACCUMULATE_TOTALS_SQL = f"""
    SELECT account_id, currency, count(*) AS txn_count,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount, max(txn_ts) AS last_txn_ts,
        count(DISTINCT {duck.LOADED_EARLY})::INT AS increments
    FROM card_txns WHERE account_id IS NOT NULL AND currency IS NOT NULL GROUP BY ALL"""


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try merging the feed without deduplication and report accounts with ambiguous matches."""
    workspace = Workspace(spark, data_dir)
    table = _create_table(workspace, _CARDHOLDERS, workspace.source("cardholders"))
    changes_df = workspace.source("cardholder_updates")
    try:
        table.merge(changes_df, Merge(_ACCOUNT))
        ambiguous_df = create_empty_df(spark, "account_id bigint, source_rows bigint")
    except AmbiguousMergeError as exc:
        ambiguous_df = exc.matches
    change_stats_df = changes_df.groupBy("account_id").agg(
        F.count_distinct("change_id").alias("distinct_changes"),
        F.max("change_id").alias("last_change_id"),
    )
    return ambiguous_df.join(change_stats_df, "account_id")


AMBIGUOUS_MATCHES_SQL = """
    SELECT account_id, count(*) AS source_rows, count(DISTINCT change_id) AS distinct_changes,
        max(change_id) AS last_change_id
    FROM cardholders JOIN cardholder_updates USING (account_id)
    GROUP BY account_id HAVING source_rows > 1"""


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two batches of the change feed concurrently, retrying on write conflicts."""
    workspace = Workspace(spark, data_dir)
    columns = ("email", "credit_limit")
    master_df = workspace.source("cardholders").selectExpr(
        *_ACCOUNT, *columns, "BIGINT(NULL) AS change_id"
    )
    table = _create_table(workspace, _CARDHOLDERS, master_df)
    is_newer = "tgt.change_id IS NULL OR tgt.change_id < src.change_id"
    merge = Merge(_ACCOUNT, update_condition=is_newer, latest_by=_SENDING_ORDER)
    changes_df = _read_changes(workspace, *columns, "batch_date")
    is_early = F.col("batch_date") < "2024-12-10"
    batches = (
        changes_df.filter(cond).drop("batch_date") for cond in (is_early, ~is_early)
    )
    retry = Retry(min_wait=0.05, max_wait=0.25)
    run_concurrently(
        spark, [partial(table.merge, df, merge, retry=retry) for df in batches]
    )
    return table.read()


CONCURRENT_WRITERS_SQL = f"""
    SELECT account_id, email, credit_limit, change_id
    FROM (
        FROM cardholders ANTI JOIN cardholder_updates USING (account_id)
        UNION ALL BY NAME FROM {duck.LATEST_CHANGES})"""


def batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending change batches in order, stopping after the first and then resuming."""
    workspace = Workspace(spark, data_dir)
    columns = ("email", "credit_limit", "updated_ts")
    tracking_exprs = ("0 AS changes_applied", "DATE(NULL) AS last_batch")
    master_df = workspace.source("cardholders").selectExpr(
        *_ACCOUNT, *columns, *tracking_exprs
    )
    table = _create_table(workspace, _CARDHOLDERS, _add_bucket_column(master_df))

    assignments = {name: f"src.{name}" for name in columns} | {
        "last_batch": "src.batch_date"
    }
    merge = Merge(
        [*_ACCOUNT, "bucket"],
        update_condition="coalesce(tgt.updated_ts < src.updated_ts, src.updated_ts IS NOT NULL)",
        update={
            **assignments,
            "credit_limit": "coalesce(src.credit_limit, tgt.credit_limit)",
            "changes_applied": "tgt.changes_applied + 1",
        },
        insert={
            **assignments,
            **{key: f"src.{key}" for key in (*_ACCOUNT, "bucket")},
            "changes_applied": "1",
        },
        latest_by=_SENDING_ORDER,
    )
    changes_df = _add_bucket_column(_read_changes(workspace, *columns, "batch_date"))
    merge_deliveries(table, changes_df, "batch_date", merge, stop_after=1)
    merge_deliveries(table, changes_df, "batch_date", merge)
    return table.read().drop("bucket")
