"""Check that approximate and model-based jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from lakesmelt.jobs import audits, gold, quality
from tests.support import assert_rows_equal, sample_dir, read_table_rows

CUTOFF = datetime(2024, 12, 20)


@pytest.fixture(params=["odd rows", "larger sample"])
def tables(request, data_dir):
    return data_dir if request.param == "odd rows" else sample_dir("sf0.01")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sorted_non_null_values(rows, column):
    return sorted(row[column] for row in rows if row[column] is not None)


def test_distinct_counts_are_within_five_percent(spark, tables):
    def get_week_and_region(row):
        txn_ts = row["txn_ts"]
        return (
            txn_ts and txn_ts.date() - timedelta(txn_ts.weekday()),
            row["region_name"],
        )

    groups = group_rows(read_table_rows(tables, "card_txns"), get_week_and_region)
    result = gold.approx_distinct_accounts(spark, tables).collect()
    assert_rows_equal(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in result:
        for column, estimate in zip(("account_id", "merchant_id"), row[3:]):
            exact = len(set(sorted_non_null_values(groups[row[:2]], column)))
            assert abs(estimate - exact) <= 0.05 * exact


def test_percentiles_are_within_rank_error_tolerance(spark, tables):
    txns = read_table_rows(tables, "card_txns")
    groups = group_rows(txns, lambda row: (row["merchant_id"], row["currency"]))
    result = gold.approx_percentiles(spark, tables).collect()
    assert len(result) == len(groups)
    for row in result:
        amounts = sorted_non_null_values(groups[row[:2]], "amount")
        assert row.amount_count == len(amounts)
        if not amounts:
            assert row[3:] == (None, None, None)
            continue
        tolerance = 0.001 * len(amounts) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_column_profile(spark, tables):
    debits = read_table_rows(tables, "bronze_debits")
    profiles = quality.column_profile(spark, tables).collect()
    assert sorted(row.column_name for row in profiles) == sorted(list(debits[0])[:8])
    for (
        column,
        null_count,
        blank_count,
        padded_count,
        max_length,
        distinct_count,
    ) in profiles:
        values = sorted_non_null_values(debits, column)
        non_blank = [value for value in values if value.strip(" ")]
        assert (null_count, blank_count) == (
            len(debits) - len(values),
            len(values) - len(non_blank),
        )
        assert padded_count == sum(value != value.strip(" ") for value in non_blank)
        assert max_length == max(map(len, values))
        assert distinct_count == pytest.approx(len(set(values)), rel=0.04)


def test_learned_amount_limits_flag_outliers(spark, tables):
    txns = [
        row for row in read_table_rows(tables, "card_txns") if row["amount"] is not None
    ]
    groups = group_rows(txns, lambda row: (row["currency"], row["channel"]))
    result = quality.learned_amount_limits(spark, tables).collect()
    assert len(result) == len(groups)
    for *key, train_count, checked_count, lower, upper, flagged_count in result:
        splits = group_rows(
            groups[tuple(key)], lambda row: row["load_create_dtm"] < CUTOFF
        )
        train, checked = sorted_non_null_values(
            splits[True], "amount"
        ), sorted_non_null_values(splits[False], "amount")
        assert (train_count, checked_count) == (len(train), len(checked))
        if len(train) < 100:
            assert (lower, upper, flagged_count) == (None, None, 0)
            continue
        exclusive_tail_counts = bisect_left(train, lower), len(train) - bisect_right(
            train, upper
        )
        inclusive_tail_counts = bisect_right(train, lower), len(train) - bisect_left(
            train, upper
        )
        assert max(exclusive_tail_counts) <= 0.02 * len(train) and min(
            inclusive_tail_counts
        ) >= 0.005 * len(train)
        assert flagged_count == sum(not lower <= amount <= upper for amount in checked)


def test_duration_model_is_comparable_to_linear_baseline_on_holdout(spark, tables):
    def get_duration_seconds(row):
        return (row["end_dtm"] - row["start_dtm"]).total_seconds()

    loads = [
        (row["start_dtm"], row["records_total"], get_duration_seconds(row))
        for row in read_table_rows(tables, "run_history")
        if row["load_status"] == "Success"
        and row["load_stage_name"] in ("BronzeToSilver", "SilverToGold")
    ]
    splits = group_rows(
        (load for load in loads if min(load[1:]) >= 0), lambda load: load[0] < CUTOFF
    )
    baseline_coeffs = np.polyfit(*np.log1p([load[1:] for load in splits[True]]).T, 1)

    result = audits.load_duration_model(spark, tables).collect()
    assert_rows_equal(
        [row[3:5] for row in result], [load[1:] for load in splits[False]]
    )
    log_sizes, log_actual, log_predicted = np.log1p([row[3:] for row in result]).T
    assert np.isfinite(log_predicted).all() and (log_predicted >= 0).all()
    baseline_error = np.linalg.norm(np.polyval(baseline_coeffs, log_sizes) - log_actual)
    assert np.linalg.norm(log_predicted - log_actual) <= 1.05 * baseline_error
