"""Compare jobs that are hard to express in SQL with plain Python reference implementations."""

import json
from collections import defaultdict

import pytest

from lakesmelt.jobs import audits, protection, quality, transforms, writes
from lakesmelt.operators.protection import SECRET_SETTING, ColumnCipher
from lakesmelt.session import session_settings
from tests.support import assert_rows_equal, query_duckdb, read_table_rows


def test_standardize_columns_uses_unicode_case_mapping(spark, data_dir):
    def normalize_upper(text):
        return text and text.lower().strip(" ").upper()

    def to_lower(text):
        return text and text.lower()

    expected = [
        (
            normalize_upper(row["merchant_name"]),
            normalize_upper(row["currency"]),
            to_lower(row["txn_status"]),
            to_lower(row["memo"]),
            row["load_create_dtm"],
        )
        for row in read_table_rows(data_dir, "bronze_debits")
    ]
    assert_rows_equal(transforms.standardize_columns(spark, data_dir), expected)


def test_flattens_nested_events(spark, data_dir):
    def get_field(record, key, expected_type):
        value = record.get(key) if type(record) is dict else None
        return value if type(value) is expected_type else None

    expected = []
    for event in read_table_rows(data_dir, "web_events"):
        try:
            props = json.loads(event["props"] or "")
        except ValueError:
            props = None
        dwell_ms = get_field(props, "dwell_ms", int)
        dwell_ms = dwell_ms if -(2**63) <= (dwell_ms or 0) < 2**63 else None
        offer_code = get_field(get_field(props, "offer", dict), "code", str)
        device_kind = get_field(event["device"], "kind", str)
        for position, tag in list(enumerate(event["tags"] or [], 1)) or [(None, None)]:
            expected.append(
                (event["event_id"], position, tag, device_kind, dwell_ms, offer_code)
            )
    assert_rows_equal(transforms.nested_columns(spark, data_dir), expected)


def test_encryption_and_tokenization_round_trip(spark, data_dir):
    # Dummy secret used only in this test.
    secret = "not a real secret, only a test's"
    with session_settings(spark, {SECRET_SETTING: secret}):
        result_df = protection.encrypt_tokenize_columns(spark, data_dir)
    plaintext_rows = [
        (row["account_id"], row["card_number"], row["ssn"])
        for row in read_table_rows(data_dir, "cardholders")
    ]
    protected_df = result_df.selectExpr(
        "account_id", "card_token AS card_number", "ssn_encrypted AS ssn"
    )
    assert_rows_equal(
        ColumnCipher(secret.encode()).reveal(protected_df, ["card_number", "ssn"]),
        plaintext_rows,
    )
    protected_values = {value for row in protected_df.collect() for value in row[1:]}
    assert protected_values & {
        value for row in plaintext_rows for value in row[1:]
    } <= {None}


def test_failure_summary_counts_each_failed_rule(spark, data_dir):
    checked_sql = quality.CHECKED_TRANSACTIONS_SQL
    _, expected = query_duckdb(
        data_dir,
        f"""SELECT *, count(*), 'lake.silver.card_txns' FROM (
            SELECT correlation_id, unnest(errors), 'error' FROM ({checked_sql})
            UNION ALL SELECT correlation_id, unnest(warnings), 'warn' FROM ({checked_sql}))
        GROUP BY ALL""",
    )
    summary_df = quality.failure_summary(spark, data_dir)
    assert_rows_equal(summary_df.drop("message"), expected)
    messages = summary_df.select("name", "message").distinct().collect()
    assert len(messages) == len(dict(messages)) and all(text for _, text in messages)


def test_batches_are_merged_in_order(spark, data_dir):
    table = {
        row["account_id"]: (
            row["email"],
            row["credit_limit"],
            row["updated_ts"],
            0,
            None,
        )
        for row in read_table_rows(data_dir, "cardholders")
    }
    changes = sorted(
        read_table_rows(data_dir, "cardholder_updates"),
        key=lambda row: row["change_id"],
    )
    latest_changes = {
        (c["batch_date"], c["account_id"]): c
        for c in changes
        if c["account_id"] is not None
    }
    for (batch_date, account_id), change in sorted(latest_changes.items()):
        _, limit, target_ts, change_count, _ = table.get(
            account_id, (None, None, None, 0, None)
        )
        source_ts = change["updated_ts"]
        if account_id not in table or (
            source_ts and (target_ts is None or target_ts < source_ts)
        ):
            limit = limit if change["credit_limit"] is None else change["credit_limit"]
            table[account_id] = (
                change["email"],
                limit,
                source_ts,
                change_count + 1,
                batch_date,
            )
    expected = [(account_id, *values) for account_id, values in table.items()]
    assert_rows_equal(writes.batches_in_order(spark, data_dir), expected)


@pytest.fixture(scope="module")
def history(data_dir):
    return read_table_rows(data_dir, "run_history")


def get_load_edges(history):
    return {
        (row["source_name"], row["target_name"])
        for row in history
        if row["load_stage_name"] in ("BronzeToSilver", "SilverToGold")
        and row["load_status"] == "Success"
        and None not in (row["source_name"], row["target_name"])
    }


def compute_hop_distances(start, edges):
    hops, queue = {start: 0}, [start]
    for table in queue:
        for source, target in edges:
            if source == table and target not in hops:
                hops[target] = hops[table] + 1
                queue.append(target)
    return hops


def test_downstream_closure_finds_reachable_tables(spark, data_dir, history):
    edges = get_load_edges(history)
    expected = [
        (start, table, hops)
        for start in {source for source, _ in edges}
        for table, hops in compute_hop_distances(start, edges).items()
        if hops
    ]
    assert_rows_equal(audits.downstream_closure(spark, data_dir), expected)


def test_failure_impact_finds_affected_tables(spark, data_dir, history):
    edges = get_load_edges(history)
    runs_by_table = defaultdict(list)
    causes = defaultdict(list)
    for row in history:
        runs_by_table[row["target_name"]].append(
            (row["start_dtm"], row["load_status"] == "Failed")
        )
    for name, runs in runs_by_table.items():
        if name is not None and max(runs)[1]:
            for table, hops in compute_hop_distances(name, edges).items():
                causes[table].append((hops, name))
    expected = [
        (table, *min(failures), len(failures)) for table, failures in causes.items()
    ]
    assert_rows_equal(audits.failure_impact(spark, data_dir), expected)
