"""Gold-layer reporting tables and metrics for transactions and web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakesmelt.jobs import duck
from lakesmelt.jobs.bronze import credit_source
from lakesmelt.jobs.silver import required
from lakesmelt.jobs.source_tables import MONEY
from lakesmelt.jobs.workspace import (
    LOADED_EARLY,
    LOADED_LATE,
    PAYMENT_FIELDS,
    Workspace,
    named_expressions,
    job_run,
    read_source,
    table_source,
    well_formed_casts,
)
from lakesmelt.plans.chain import run_chain
from lakesmelt.plans.layers import run_gold
from lakesmelt.plans.steps import apply_steps

_TOTAL_METRICS = named_expressions(txn_count="count(1)", total_amount="sum(amount)")
_TOTAL_COLUMNS = "txn_count bigint, total_amount decimal(22,2)"
_DUCK_TOTALS = "count(*) AS txn_count, sum(amount)::DECIMAL(22, 2) AS total_amount"

_MONTH = "trunc(DATE(txn_ts), 'month')"


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the totals per region and currency. Reruns are idempotent."""
    workspace = Workspace(spark, data_dir)
    group_cols = ["region_name", "currency"]
    metrics = _TOTAL_METRICS + named_expressions(
        largest_amount="max(amount)", last_txn_ts="max(txn_ts)"
    )
    config = {
        "source": table_source(workspace.attach("card_txns", "lake.silver.card_txns")),
        "transform": {"aggregations": {"group_by": group_cols, "metrics": metrics}},
        "destination": {"table": "lake.gold.region_totals", "mode": "overwrite"},
    }
    for run_id in ("r1", "r2"):
        run_gold(workspace.lake, config, job_run(run_id))
    columns = f"""region_name string, currency string, {_TOTAL_COLUMNS}, largest_amount {MONEY},
        last_txn_ts timestamp_ntz"""
    return workspace.result("lake.gold.region_totals", columns)


REGION_TOTALS_SQL = f"""
    SELECT region_name, currency, {_DUCK_TOTALS}, max(amount) AS largest_amount,
        max(txn_ts) AS last_txn_ts
    FROM card_txns GROUP BY ALL"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals, then upsert only the groups affected by new or late-arriving rows.

    The table is partitioned by month, so partitions with no affected groups are not rewritten.
    """
    workspace = Workspace(spark, data_dir)
    group_cols = ["txn_month", "txn_date", "merchant_id", "currency"]
    source = table_source(workspace.attach("card_txns", "lake.silver.card_txns"))
    date_exprs = named_expressions(txn_date="DATE(txn_ts)", txn_month=_MONTH)
    destination = {
        "table": "lake.gold.daily_totals",
        "mode": "merge",
        "merge_keys": group_cols,
        "nulls_match": True,
        "partition_by": "txn_month",
    }
    for run_id, source_filter, incremental_filter in (
        ("r1", LOADED_EARLY, None),
        ("r2", None, LOADED_LATE),
    ):
        steps = [
            {"with_columns": date_exprs, "filters": source_filter},
            {
                "aggregations": {
                    "group_by": group_cols,
                    "metrics": _TOTAL_METRICS,
                    "touched_by": incremental_filter,
                }
            },
            {"with_columns": named_expressions(run_id=f"'{run_id}'")},
        ]
        config = {"source": source, "transform": steps, "destination": destination}
        run_gold(workspace.lake, config, job_run(run_id))
    columns = f"txn_date date, merchant_id bigint, currency string, {_TOTAL_COLUMNS}, run_id string"
    return workspace.result("lake.gold.daily_totals", columns)


DAILY_TOTALS_SQL = f"""
    SELECT txn_ts::DATE AS txn_date, merchant_id, currency, {_DUCK_TOTALS},
        if(bool_and({duck.LOADED_EARLY}), 'r1', 'r2') AS run_id
    FROM card_txns GROUP BY 1, 2, 3"""


def passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cardholder credit limits to gold. An empty `group_by` skips aggregation."""
    workspace = Workspace(spark, data_dir)
    config = {
        "source": table_source(
            workspace.attach("cardholders", "lake.silver.cardholders")
        ),
        "transform": [
            {
                "select_columns": [
                    "account_id",
                    "segment",
                    "region_name",
                    "credit_limit",
                ]
            },
            {
                "aggregations": {
                    "group_by": [],
                    "metrics": named_expressions(total="sum(credit_limit)"),
                }
            },
        ],
        "destination": {"table": "lake.gold.credit_limits", "mode": "append"},
    }
    run_gold(workspace.lake, config, job_run())
    columns = (
        f"account_id bigint, segment string, region_name string, credit_limit {MONEY}"
    )
    return workspace.result("lake.gold.credit_limits", columns)


PASSTHROUGH_SQL = (
    "SELECT account_id, segment, region_name, credit_limit FROM cardholders"
)


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts, declines, approved USD spend and channels per merchant."""
    metrics = named_expressions(
        txn_count="count(1)",
        distinct_txns="count(DISTINCT txn_id)",
        distinct_accounts="count(DISTINCT account_id)",
        active_days="count(DISTINCT DATE(txn_ts))",
        declined_count="count_if(txn_status = 'declined')",
        approved_usd="sum(amount) FILTER (WHERE txn_status = 'approved' AND currency = 'USD')",
        channels="sort_array(collect_list(DISTINCT channel))",
    )
    steps = {"aggregations": {"group_by": "merchant_id", "metrics": metrics}}
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


MERCHANT_SCORECARD_SQL = """
    SELECT merchant_id, count(*) AS txn_count, count(DISTINCT txn_id) AS distinct_txns,
        count(DISTINCT account_id) AS distinct_accounts,
        count(DISTINCT txn_ts::DATE) AS active_days,
        count(*) FILTER (txn_status = 'declined') AS declined_count,
        (sum(amount) FILTER (txn_status = 'approved' AND currency = 'USD'))::DECIMAL(22, 2)
            AS approved_usd,
        list_sort(list_distinct(list(channel))) AS channels
    FROM card_txns GROUP BY merchant_id"""


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, stddev and exact percentiles of amounts per currency and channel."""
    metrics = [
        {"name": "amount_count", "expr": "count(amount)"},
        {
            "name": "mean_amount",
            "expr": "try_divide(DOUBLE(sum(amount)), count(amount))",
        },
        {"name": "stddev_amount", "expr": "stddev_samp(amount)"},
        {"name": "median_amount", "expr": "amount", "percentile": 0.5},
        {"name": "p95_amount", "expr": "amount", "percentile": 0.95},
    ]
    steps = {"aggregations": {"group_by": ["currency", "channel"], "metrics": metrics}}
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


AMOUNT_STATISTICS_SQL = """
    SELECT currency, channel, count(amount) AS amount_count, avg(amount) AS mean_amount,
        stddev_samp(amount) AS stddev_amount, quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
        quantile_cont(amount::DOUBLE, 0.95) AS p95_amount
    FROM card_txns GROUP BY ALL"""


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and merchants per week and region (HyperLogLog, ~1% error)."""
    metrics = named_expressions(
        txn_count="count(1)",
        approx_accounts="hll_sketch_estimate(hll_sketch_agg(account_id, 14))",
        approx_merchants="hll_sketch_estimate(hll_sketch_agg(merchant_id, 14))",
    )
    steps = {
        "with_columns": named_expressions(week_start="trunc(DATE(txn_ts), 'week')"),
        "aggregations": {"group_by": ["week_start", "region_name"], "metrics": metrics},
    }
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per merchant and currency, with rank error under 0.1%."""
    percentiles_expr = "percentile_approx(amount, array(0.5, 0.9, 0.99), 4000)"
    metrics = named_expressions(
        amount_count="count(amount)",
        p50_amount=f"{percentiles_expr}[0]",
        p90_amount=f"{percentiles_expr}[1]",
        p99_amount=f"{percentiles_expr}[2]",
    )
    steps = {
        "aggregations": {"group_by": ["merchant_id", "currency"], "metrics": metrics}
    }
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants per region by approved USD spend, including ties.

    Spark applies the top-10 limit within each task before shuffling for the rank window.
    """
    approved_usd_filters = ["txn_status = 'approved'", "currency = 'USD'"]
    rank_expr = "rank() OVER (PARTITION BY region_name ORDER BY total_amount DESC)"
    steps = [
        {
            "filters": [
                *approved_usd_filters,
                "merchant_id IS NOT NULL",
                "amount IS NOT NULL",
            ],
            "aggregations": {
                "group_by": ["region_name", "merchant_id"],
                "metrics": _TOTAL_METRICS,
            },
            "move_to_end": "txn_count",
        },
        {
            "with_columns": named_expressions(spend_rank=rank_expr),
            "filters": "spend_rank <= 10",
        },
    ]
    return apply_steps(read_source(spark, data_dir, "card_txns"), steps)


TOP_MERCHANTS_SQL = """
    SELECT region_name, merchant_id, sum(amount)::DECIMAL(22, 2) AS total_amount,
        count(*) AS txn_count,
        (rank() OVER (PARTITION BY region_name ORDER BY sum(amount) DESC))::INT AS spend_rank
    FROM card_txns
    WHERE txn_status = 'approved' AND currency = 'USD'
        AND merchant_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY region_name, merchant_id QUALIFY spend_rank <= 10"""


def segment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deduplicated, approved transactions with the cardholder segment and total by month."""
    workspace = Workspace(spark, data_dir)
    order_cols = [
        "load_create_dtm",
        "amount",
        "txn_status",
        "txn_ts",
        "account_id",
        "currency",
    ]
    cardholders_table = workspace.attach("cardholders", "lake.silver.cardholders")
    silver_config = {
        "source": table_source(workspace.attach("card_txns", "lake.silver.card_txns")),
        "transform": [
            {
                "filters": "txn_id IS NOT NULL",
                "select_columns": ["txn_id", *order_cols],
            },
            {"deduplicate": {"keys": "txn_id", "order_by": order_cols}},
            {"filters": "txn_status = 'approved'"},
            {
                "lookup": {
                    "table": cardholders_table,
                    "keys": "account_id",
                    "columns": "segment",
                },
                "standardize": {"strip_whitespace": "segment", "lowercase": "segment"},
                "fill_nulls": {"segment": "unknown"},
            },
        ],
        "destination": {"table": "lake.silver.enriched_txns", "mode": "overwrite"},
    }
    metrics = _TOTAL_METRICS + named_expressions(accounts="count(DISTINCT account_id)")
    gold_config = {
        "source": table_source("lake.silver.enriched_txns", optional=True),
        "transform": {
            "with_columns": named_expressions(txn_month=_MONTH),
            "aggregations": {
                "group_by": ["txn_month", "segment", "currency"],
                "metrics": metrics,
            },
        },
        "destination": {"table": "lake.gold.segment_totals", "mode": "overwrite"},
    }
    run_chain(
        workspace.lake, [("silver", silver_config), ("gold", gold_config)], job_run()
    )
    columns = """txn_month date, segment string, currency string, txn_count bigint,
        accounts bigint, total_amount decimal(22,2)"""
    return workspace.result("lake.gold.segment_totals", columns)


SEGMENT_ENRICHMENT_SQL = """
    SELECT date_trunc('month', txn_ts)::DATE AS txn_month,
        coalesce(lower(trim(c.segment, ' ')), 'unknown') AS segment, currency,
        count(*) AS txn_count, count(DISTINCT account_id) AS accounts,
        sum(amount)::DECIMAL(22, 2) AS total_amount
    FROM (
        FROM card_txns WHERE txn_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY load_create_dtm DESC, amount DESC,
            txn_status DESC, txn_ts DESC, account_id DESC, currency DESC) = 1)
    LEFT JOIN cardholders c USING (account_id)
    WHERE txn_status = 'approved' GROUP BY ALL"""


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize web events with a 30-minute inactivity timeout.

    A visitor's events in the same half-hour bucket always share a session, so they are
    pre-aggregated. The gap-detection window then processes at most 48 rows per visitor per day,
    even for bots.
    """
    workspace = Workspace(spark, data_dir)
    bucket_expr = (
        "48 * unix_date(DATE(event_ts)) + 2 * hour(event_ts) + minute(event_ts) DIV 30"
    )
    bucket_metrics = named_expressions(
        session_start="min(event_ts)",
        session_end="max(event_ts)",
        event_count="count(1)",
        entry_page="min_by(page_path, struct(event_ts, event_id))",
        applied="bool_or(event_type <=> 'apply')",
    )
    visitor_window = "OVER (PARTITION BY visitor_id ORDER BY half_hour)"
    session_expiry = f"lag(session_end) {visitor_window} + INTERVAL 30 MINUTES"
    session_metrics = named_expressions(
        session_start="min(session_start)",
        session_end="max(session_end)",
        event_count="sum(event_count)",
        entry_page="min_by(entry_page, half_hour)",
        applied="bool_or(applied)",
    )
    config = {
        "source": table_source(
            workspace.attach("web_events", "lake.silver.web_events")
        ),
        "transform": [
            {
                "select_columns": [
                    "event_id",
                    "visitor_id",
                    "event_ts",
                    "event_type",
                    "page_path",
                ]
            },
            {
                "filters": ["visitor_id IS NOT NULL", "event_ts IS NOT NULL"],
                "deduplicate": True,
            },
            {
                "with_columns": named_expressions(half_hour=bucket_expr),
                "aggregations": {
                    "group_by": ["visitor_id", "half_hour"],
                    "metrics": bucket_metrics,
                },
            },
            {
                "with_columns": named_expressions(
                    after_gap=f"session_start > {session_expiry}",
                    visit=f"count_if(after_gap) {visitor_window}",
                ),
                "aggregations": {
                    "group_by": ["visitor_id", "visit"],
                    "metrics": session_metrics,
                },
                "drop_columns": "visit",
            },
        ],
        "destination": {"table": "lake.gold.web_sessions", "mode": "overwrite"},
    }
    run_gold(workspace.lake, config, job_run())
    columns = """visitor_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
        event_count bigint, entry_page string, applied boolean"""
    return workspace.result("lake.gold.web_sessions", columns)


WEB_SESSIONS_SQL = """
    WITH gaps AS (
        SELECT *, event_ts > lag(event_ts) OVER in_order + INTERVAL 30 MINUTES AS after_gap
        FROM (SELECT DISTINCT * FROM web_events)
        WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
        WINDOW in_order AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap)
            OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) AS visit
        FROM gaps)
    SELECT visitor_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
        count(*) AS event_count, first(page_path ORDER BY event_ts, event_id) AS entry_page,
        count(*) FILTER (event_type = 'apply') > 0 AS applied
    FROM numbered GROUP BY visitor_id, visit"""


def layers_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest credit files into bronze, clean them in silver, then aggregate in gold and export."""
    workspace = Workspace(spark, data_dir)
    workspace.land("credit")
    bronze_config = {
        "source": credit_source(last_n_days="all"),
        "destination": {"table": "lake.bronze.credits", "mode": "append"},
    }
    silver_config = {
        "source": table_source("lake.bronze.credits", optional=True),
        "transform": [
            {"deduplicate": {"keys": PAYMENT_FIELDS, "order_by": "file_path"}},
            {
                "standardize": {
                    "strip_whitespace": "currency",
                    "uppercase": "currency",
                },
                "casts": well_formed_casts(
                    txn_id="bigint", txn_time="timestamp_ntz", amount=MONEY
                ),
            },
        ],
        "data_quality": {
            "rules": required("txn_id", "txn_time", "amount"),
            "quarantine": True,
        },
        "destination": {"table": "lake.silver.credits", "mode": "overwrite"},
    }
    metrics = _TOTAL_METRICS + named_expressions(refund_count="count_if(amount < 0)")
    export = {
        "path": workspace.lake.root / "export",
        "format": "csv",
        "options": {"header": True},
    }
    gold_config = {
        "source": table_source("lake.silver.credits", optional=True),
        "transform": {
            "with_columns": named_expressions(txn_date="DATE(txn_time)"),
            "aggregations": {"group_by": ["txn_date", "currency"], "metrics": metrics},
        },
        "destination": {
            "table": "lake.gold.daily_credits",
            "mode": "overwrite",
            "export": export,
        },
    }
    run_chain(
        workspace.lake,
        [("bronze", bronze_config), ("silver", silver_config), ("gold", gold_config)],
        job_run(),
    )
    columns = f"txn_date date, currency string, {_TOTAL_COLUMNS}, refund_count bigint"
    return workspace.result("lake.gold.daily_credits", columns)


LAYERS_END_TO_END_SQL = f"""
    SELECT txn_date, currency, {_DUCK_TOTALS}, count(*) FILTER (amount < 0) AS refund_count
    FROM (
        SELECT {duck.integer("txn_id")} AS txn_id, {duck.time("txn_time")}::DATE AS txn_date,
            {duck.amount("amount")} AS amount, upper(trim(currency, ' ')) AS currency
        FROM (
            SELECT DISTINCT {duck.by_position()}
            FROM {duck.records(duck.DATED_CREDIT_FILE)} WHERE record_no > 1))
    WHERE txn_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
