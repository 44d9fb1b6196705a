"""Edge-case tests for the column expressions."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakesmelt.functions import delimited, ebcdic, names, paths, times
from lakesmelt.functions.basics import find_referenced_columns
from lakesmelt.functions.parsing import parse_datetime, well_formed
from tests.odd_rows import DST_GAP_TIME
from tests.support import evaluate_expression


def assert_expression_results(spark, build_expr, cases, input_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, build_expr, cases, input_type)))
        == cases
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "bigint",
            {" +07 ": 7, "-0": 0},
            ["", "1.0", "1e3", "7\n", "\t7", "9" * 19, None],
        ),
        ("tinyint", {"127": 127}, ["128"]),
        (
            "decimal(5,2)",
            {"-999.5": Decimal("-999.50")},
            ["1000", "1.005", ".5", "1.", "1,5"],
        ),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024-2-9", "2024"]),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": DST_GAP_TIME},
            ["2024-01-01 23:59:60"],
        ),
    ],
)
def test_casts_only_well_formed_strings(spark, kind, accepted, refused):
    data_type = DataType.fromDDL(kind)
    assert_expression_results(
        spark,
        lambda text: well_formed(text, data_type),
        accepted | dict.fromkeys(refused),
    )


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            "dd.MM.yyyy HH:mm",
            {"10.03.2024 02:30": DST_GAP_TIME, "31.04.2024 00:00": None},
        ),
        (
            "yyyyMMdd",
            {"20240229": datetime(2024, 2, 29), "00000101": None, "202402": None},
        ),
        ("yyyy-MM-dd'T'HH:mmXXX", {"2024-03-10T04:30+02:00": DST_GAP_TIME}),
    ],
)
def test_parse_datetime_with_format_pattern(spark, pattern, cases):
    data_type = DataType.fromDDL("timestamp_ntz")
    assert_expression_results(
        spark, lambda text: parse_datetime(text, pattern, data_type), cases
    )


def test_timestamp_ntz_round_trips_through_epoch_micros(spark):
    timestamps = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2035, 1, 1),
        None,
    ]
    round_tripped = evaluate_expression(
        spark,
        lambda t: times.from_epoch_micros(times.epoch_micros(t)),
        timestamps,
        "timestamp_ntz",
    )
    assert round_tripped == timestamps


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_split_fields_parses_csv_writer_output(spark, delimiter):
    random_choices = random.Random(1).choices
    records = [
        ["".join(random_choices('a ,|\t"\\é', k=n % 4)) for n in range(i, 9)]
        for i in range(8)
    ] * 2
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(
            spark, lambda line: delimited.split_fields(line, delimiter), lines
        )
        == records
    )


def test_field_count_handles_long_quoted_field(spark):
    assert evaluate_expression(
        spark, delimited.field_count, ['a,"' + 'x,""' * 50_000 + '",']
    ) == [3]


def test_first_record_skips_bom_and_blank_lines(spark):
    cases = {
        "\N{BOM} \r\n\r a,b\nc": " a,b",
        "\N{BOM}": None,
        "  \n ": None,
        "\t": "\t",
    }
    assert_expression_results(spark, delimited.first_record, cases)


def test_column_name_sanitization_matches_in_python_and_spark(spark):
    random_choices = random.Random(2).choices
    raw_names = ["a", "A", "a_1", "a 1", "_a_", "()", "", "col", "x.y"]
    headers = [random_choices(raw_names, k=7) for _ in range(40)]
    sanitized_headers = evaluate_expression(
        spark, names.cleaned_name_array, headers, "array<string>"
    )
    assert sanitized_headers == [
        names.sanitize_column_names(header) for header in headers
    ]
    assert names.sanitize_column_names(["a b", "a;b", "a_b_1", "="]) == [
        "a_b",
        "a_b_1",
        "a_b_1_1",
        "col",
    ]


def test_find_referenced_columns_matches_whole_identifiers():
    assert find_referenced_columns(
        "tgt.ID = src.`a b` + id2", ["id", "a b", "d", "id2"]
    ) == ["id", "a b", "id2"]


def test_glob_treats_only_star_and_question_mark_as_wildcards(spark):
    cases = {
        "[a]_%!x.csv": True,
        "[a]_%!xyz.csv": True,
        "[a]_%!.csv": False,
        "ab%!x.csv": False,
    }
    assert_expression_results(
        spark, lambda name: paths.matches_glob(name, F.lit("[a]_%!?*.csv")), cases
    )


def test_extracts_path_components(spark):
    def split_path(path):
        return F.struct(
            paths.parent_folder(path),
            paths.file_name(path),
            paths.ancestor_folders(path),
        )

    assert_expression_results(
        spark,
        split_path,
        {"a/b/c": ("a/b", "c", ["", "a", "a/b"]), "c": ("", "c", [""])},
    )


def test_normalizes_paths(spark):
    cases = {
        "\N{NO-BREAK SPACE}A\\B//\t": "a/b",
        "a //": "a ",
        "/": "",
        " \t": None,
        None: None,
    }
    assert_expression_results(spark, paths.normalized, cases)


@pytest.mark.parametrize("code_page", ["cp037", "cp500", "cp1140"])
def test_ebcdic_decoding_matches_python_for_all_bytes(spark, code_page):
    data = b"\xc1" + bytes(range(256)) + b"\xc1"
    cases = {b"\0@" + data + b"@": data.decode(code_page)}
    assert_expression_results(
        spark, lambda field: ebcdic.text(field, code_page), cases, "binary"
    )


@pytest.mark.parametrize(
    ("decode", "options", "cases"),
    [
        (
            ebcdic.packed,
            {"scale": 2},
            {"123D": Decimal("-1.23"), "000F": 0, "12AC": None},
        ),
        (ebcdic.packed, {"signed": False}, {"999F": 999, "999C": None}),
        (ebcdic.zoned, {}, {"F1D2": -12, "F0C0": 0, "C1F2": None, "4040": None}),
        (ebcdic.binary_integer, {}, {"8000": -32768, "7FFF": 32767}),
        (
            ebcdic.binary_integer,
            {"signed": False, "scale": 1},
            {"FFFF": Decimal("6553.5")},
        ),
    ],
)
def test_decodes_mainframe_numeric_fields(spark, decode, options, cases):
    cases = {bytes.fromhex(hex_string): value for hex_string, value in cases.items()}
    assert_expression_results(
        spark, lambda field: decode(field, 2, **options), cases, "binary"
    )
