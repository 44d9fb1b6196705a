"""Build a copy of the smallest sample dataset with edge-case rows and files added.

All names, card numbers, SSNs and malformed files are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import sample_dir

EARLY = datetime(2024, 11, 10, 8, 0, 0, 120000)
LATE = datetime(2024, 12, 29, 23, 59, 59, 999999)

# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

HEADER = "txn_id,card_number,txn_time,amount,currency,memo"
PAYMENT_LINES = [
    '1,4000-0000-0000-0002,2024-12-30 10:00:00, 12.50 , usd ,"a, ""quoted"" memo"',
    '1,4000-0000-0000-0002,2024-12-30 10:00:00, 12.50 , usd ,"a, ""quoted"" memo"',
    "   ",
    ' 1,123,2024-03-10 02:30:00,-0.5,"",back\\slash\\',
    "",
    "#2,short",
    ",,,,,",
    "3,x,2024-02-30 00:00:00,1.005,EUR,long,extra,fields",
]


def _card_txns() -> list[dict]:
    max_amount = Decimal("9999999999.99")
    defaults = {
        "account_id": 1,
        "merchant_id": 1,
        "txn_status": "approved",
        "currency": "USD",
    }
    rows = [
        {},
        {"txn_id": 1},
        {
            **defaults,
            "txn_id": 1,
            "amount": max_amount,
            "txn_ts": datetime(9999, 12, 31, 23, 59, 59),
        },
        {
            **defaults,
            "txn_id": 2,
            "amount": -max_amount,
            "txn_ts": datetime(1000, 1, 1),
        },
        {**defaults, "txn_id": 3, "amount": Decimal("-1.00"), "txn_ts": DST_GAP_TIME},
        {
            **defaults,
            "txn_id": -(2**63),
            "amount": Decimal("0.00"),
            "txn_ts": EARLY,
            "memo": "",
        },
        {
            "txn_id": 4,
            "account_id": 99,
            "currency": "USD\n",
            "channel": "",
            "region_name": " ",
        },
        {"currency": "x", "memo": None},
        {"currency": None, "memo": "x"},
    ]
    loads = [("early.csv", EARLY), ("early.csv", EARLY), ("late.csv", LATE)]
    return [
        {**row, "file_name": name, "load_create_dtm": ts}
        for row in rows
        for name, ts in loads
    ]


def _bronze_debits() -> list[dict]:
    raw_numbers = [
        None,
        "",
        " +7 ",
        "7\t",
        "7\n",
        "1.",
        ".5",
        "1e3",
        "12,50",
        "٣",
        "9" * 18,
        "9" * 19,
    ]
    raw_timestamps = [
        "2024-03-10 02:30:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "1582-10-10 00:00:00",
    ]
    valid_row = {"txn_id": "7", "txn_time": " 2024-02-29 23:59:59 ", "amount": "-0.5"}
    rows = [
        {**valid_row, column: text}
        for text in raw_numbers
        for column in ("txn_id", "amount")
    ]
    rows += [
        {**valid_row, "txn_time": text, "currency": " chf"} for text in raw_timestamps
    ]
    rows += [
        {
            "merchant_name": "\u00a0 Straße İ ΟΔΟΣ ",
            "memo": " ΟΔΟΣ İ\t",
            "txn_status": " ",
        }
    ] * 2
    return [{**row, "file_name": "odd.csv", "load_create_dtm": LATE} for row in rows]


def _cardholders() -> list[dict]:
    return [
        {"account_id": 1},
        {
            "account_id": 2,
            "email": "",
            "ssn": "123",
            "card_number": "1é2\n345",
            "segment": " X ",
        },
        {
            "account_id": 3,
            "email": " A@Example.com ",
            "segment": "premium",
            "updated_ts": EARLY,
        },
    ]


def _cardholder_updates() -> list[dict]:
    first_date = date(2024, 11, 6)
    last_date = date(2024, 12, 24)
    changes = [
        {"account_id": None, "batch_date": first_date},
        {
            "account_id": 1,
            "batch_date": first_date,
            "updated_ts": LATE,
            "credit_limit": Decimal(5),
        },
        {
            "account_id": 1,
            "batch_date": last_date,
            "updated_ts": EARLY,
            "region_name": "south",
        },
        {"account_id": 2, "batch_date": last_date},
        {"account_id": 3, "batch_date": last_date, "updated_ts": EARLY},
        {"account_id": 4, "batch_date": last_date, "updated_ts": EARLY},
        {"account_id": 4, "batch_date": first_date, "credit_limit": Decimal(1)},
    ]
    return [
        {"change_id": change_id, **change} for change_id, change in enumerate(changes)
    ] * 2


def _web_events() -> list[dict]:
    half_hour = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    start = datetime(1969, 12, 31, 23, 15)
    timestamps = [
        None,
        start,
        start,
        start + half_hour,
        start + 2 * half_hour + microsecond,
        DST_GAP_TIME,
    ]
    props = [
        '{"dwell_ms": "900", "offer": {"code": 5}}',
        '{"dwell_ms": 1.0, "offer": [{"code": "x"}]}',
        '{"dwell_ms": 9223372036854775807, "offer": {"code": "\\u00e9\\n"}}',
        '{"dwell_ms": 9223372036854775808, "Offer": {"code": "x"}}',
        '{"dwell_ms": 1} and more',
        '[{"dwell_ms": 1}]',
        "{'dwell_ms': 1}",
        "",
    ]
    rows = [
        {"visitor_id": 1, "event_ts": ts, "device": {}, "tags": []} for ts in timestamps
    ]
    rows += [{"props": text, "tags": ["a", None, "a", ""]} for text in props]
    defaults = {"received_ts": LATE, "schema_version": 1, "campaign": "early"}
    return [
        {"event_id": event_id, **defaults, **row} for event_id, row in enumerate(rows)
    ] * 2


def _landing_files() -> list[dict]:
    csv_with_header = "\n".join([HEADER, *PAYMENT_LINES])
    headerless_csv = "\n".join(PAYMENT_LINES)
    partner_header = "txn id|store (name)|amount=gross|_ref_|()|txn;id|fee.rate"
    dispute_lines = [
        '\ufeff{"dispute_id": 1, "amount": 0.005, "evidence": [], "contact": {}}',
        '{"amount": -1e2, "reason": "\\"\\u00e9", "contact": null, "Reason": 5}',
        "  ",
        "{}",
        '{"reason": "first", "reason": "last", "more": {"a": 1, "a": 2}}',
        '{"dispute_id": "1"}',
        '{"dispute_id": 1.0}',
        '{"dispute_id": 9223372036854775808}',
        '{"amount": 9999999999.995}',
        '{"amount": "1.50"}',
        '{"reason": 5}',
        '{"contact": {"channel": true}}',
        '{"contact": "phone"}',
        '{"evidence": ["a", 1]}',
        '{"evidence": "a"}',
        '{"dispute_id": 1} {"dispute_id": 2}',
        '[{"dispute_id": 1}]',
        "null",
        '{"dispute_id": 1, "rea',
    ]
    files = {
        "loose.csv": csv_with_header,
        "credit/2024/12/27/credit_odd.csv": "\ufeff \r"
        + csv_with_header.replace("\n", "\r"),
        "credit/2024/12/28/credit_odd.csv": csv_with_header.replace("\n", "\r\n")
        + "\r\n",
        "credit/2024/12/28/credit_odd0.csv": "\n".join([HEADER, *PAYMENT_LINES[:5]]),
        "credit/2024/12/28/credit_blank.csv": "\ufeff\n  \n",
        "credit/2024/13/45/credit_odd.csv": HEADER,
        "credit/2025/1/2/credit_odd.csv": csv_with_header,
        "credit/2025/01/02/old/credit_odd.csv": csv_with_header,
        "debit/debit_odd_1.txt": csv_with_header,
        "debit/debit_odd_11.csv": csv_with_header,
        "debit/debit_odd_1.csv.tmp": csv_with_header,
        "refund/a_1.csv": "",
        "refund/odd_2.csv": '\n"txn_id"' + csv_with_header.removeprefix("txn_id"),
        "refund/odd_3.csv": "\ufeff" + headerless_csv,
        "refund/odd_4.csv": "#1,only",
        "settle/settle_odd_1.csv": csv_with_header,
        "settle/settle_odd_2.csv": " \n",
        "settle/old/settle_odd_3.csv": headerless_csv,
        "partner/partner-odd00000.csv": f'{partner_header}\n1|"a|b"|2.50\n',
        "fees/names.csv": 'a,a,a_1,A,"",__, x =y ,"q,""r"',
        "notes/odd.csv": "\ufeff\nnote_id;noted_on;author;note_text\r\n"
        ' 1 ;10.03.2024;NULL;"one\r\n\n  \rtwo; ""three"""\r'
        "x;30.02.2024;null\n  \n"
        '2;1.2.2024;"";NULL ;extra',
        "disputes/odd.json": "\r\n".join(dispute_lines),
        "terminals/odd_1.json": '\ufeff/* [ */ {"model": "a // b /* c */", // "active": 1\n'
        '"fee_rate": 1.50, "terminal_id": -0, "active": false, "more": [1e5]}',
        "terminals/odd_2.json": '[{"fee_rate": 1E+2, "model": "\\\\"}, {}, {"model": null}] // end',
        "terminals/odd_3.json": "[ ]",
        "terminals/odd_4.json": " \n",
        "terminals/odd_5.json": '[{"model": "a"}, 1]',
        "terminals/odd_6.json": '{"model": "a"}, {"model": "b"}',
        "terminals/odd_7.json": '[{"model": "a"}] /* cut',
        "terminals/odd_8.json": "[null]",
        "legacy/legacy-odd.txt": "\ufeffH\r\n"
        f"D{7:014}{' Zoë 😀':20}20240229-0000000150\n"
        f"D{'7':14}{'':20}20230229+000000015\rD\n\nT",
    }
    return [
        {"file_path": p, "modified_ts": LATE, "file_text": text}
        for p, text in files.items()
    ]


def _mainframe_files() -> list[dict]:
    def build_record(account_hex: str, name: bytes, numeric_hex: str) -> bytes:
        return (
            bytes.fromhex(account_hex)
            + name.ljust(24, b"@")
            + bytes.fromhex(numeric_hex)
        ).ljust(60)

    records = [
        build_record(
            "F9" * 14,
            b"\0@\x25\xc1\0\x0d@",
            "99999999999D" + "F9" * 6 + "D9" + "80000000",
        ),
        build_record(
            "F0" * 13 + "C1", b"", "00000000000D" + "F0" * 6 + "A1" + "0A0D0A0D"
        ),
        build_record(
            "F0" * 13 + "FA", b"\x4a\x5a", "0000000A000C" + "C0" * 7 + "FFFFFFFF"
        ),
    ]
    files = {
        "mainframe/odd.dat": b"".join(records) + bytes(range(256)) + bytes(45),
        "mainframe/short.dat": records[0][:59],
        "mainframe/odd.DAT": records[0],
        "mainframe/old/odd.dat": records[0],
    }
    return [
        {"file_path": p, "modified_ts": DST_GAP_TIME, "file_bytes": files[p]}
        for p in files
    ]


def _load_tracker() -> list[dict]:
    attempts = [
        {},
        {"source_path": "loose.csv", "load_status": "FAILED"},
        {
            "source_path": "loose.csv",
            "load_status": "QUARANTINED",
            "load_timestamp": LATE,
        },
        {"source_path": "loose.csv", "load_timestamp": LATE},
        {"source_path": "credit/2024/12/28/credit_odd.csv", "load_status": "SUCCESS"},
    ]
    return [{"tracker_id": f"odd-{i}", **row} for i, row in enumerate(attempts)]


def _run_history() -> list[dict]:
    def make_run(
        source, target, status="Success", start=0, end=1, run_id="odd"
    ) -> dict:
        counter_names = ("total", "succeeded", "rejected", "deleted", "duplicate")
        return {
            "run_id": run_id,
            "source_name": source,
            "target_name": target,
            "load_stage_name": "BronzeToSilver",
            "load_status": status,
            "start_dtm": LATE + timedelta(seconds=start),
            "end_dtm": LATE + timedelta(seconds=end),
            "load_type_name": "Manual",
            **{f"records_{name}": 0 for name in counter_names},
        }

    rows = [make_run(f"t{step}", f"t{(step + 1) % 11}") for step in range(11)]
    rows += [
        make_run("t0", "t5"),
        make_run("t3", "t3"),
        make_run(None, "t1"),
        make_run("t1", None),
    ]
    rows += [
        make_run("t1", "t2", "Failed"),
        make_run("t9", "t8", "Failed", 5),
        make_run(None, None, "Failed"),
    ]
    rows += [make_run(None, "lake.bronze.debits", run_id=None)]
    intervals = {
        "a": (0, 10),
        "b": (10, 20),
        "c": (5, 15),
        "d": (5, 15),
        "e": (7, 7),
        "f": (9, 3),
    }
    rows += [
        make_run("t0", "busy", "Success", *interval, run_id)
        for run_id, interval in intervals.items()
    ]
    return rows * 2


def _path_configs() -> list[dict]:
    path_variants = [
        None,
        "\u00a0\t",
        "/",
        "\\",
        " Odd\\Path// ",
        "odd/path",
        "odd/path /",
        "x.csv",
    ]
    return [
        {
            "env": "dev",
            "config_name": name,
            "row_no": row_no,
            "source_path": path,
            "file_ext": ".csv",
        }
        for name in ("event", "manual", "other")
        for row_no, path in enumerate(path_variants, 10**6)
    ]


def write_edge_case_sample(output_dir: Path) -> str:
    """Write all source tables, with edge-case rows appended, to `output_dir` and return its path."""
    extra_rows_by_table = {
        "card_txns": _card_txns(),
        "bronze_debits": _bronze_debits(),
        "cardholders": _cardholders(),
        "cardholder_updates": _cardholder_updates(),
        "web_events": _web_events(),
        "landing_files": _landing_files(),
        "mainframe_files": _mainframe_files(),
        "file_config": [],
        "config_uploads": [{"row_no": 99}],
        "load_tracker": _load_tracker(),
        "run_history": _run_history(),
        "path_configs": _path_configs(),
    }
    for name, rows in extra_rows_by_table.items():
        sample = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
        table = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
