"""Compare the file ingestion jobs with pure Python reference parsers."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from lakesmelt.jobs import bronze
from tests.support import assert_rows_equal, read_table_rows


def texts(data_dir, path_pattern):
    """Yield the path and text of each matching landing file, with any BOM removed."""
    for file in read_table_rows(data_dir, "landing_files"):
        if re.fullmatch(path_pattern, file["file_path"]):
            yield file["file_path"], file["file_text"].removeprefix("\ufeff")


def get_file_name(path):
    return path.rpartition("/")[2]


def non_blank_lines(text):
    return [line for line in re.split("\r\n|\r|\n", text) if line.strip(" ")]


def records(text, delimiter):
    """Yield the fields of each CSV record. Quoted fields may span multiple lines."""
    for record in re.findall(r'(?:"[^"]*"|[^\r\n])+', text):
        if record.strip(" "):
            raw_fields = re.findall(
                f'((?:"[^"]*")+|[^{delimiter}]*)[{delimiter}]', record + delimiter
            )
            yield [
                f[1:-1].replace('""', '"') if f.startswith('"') else f
                for f in raw_fields
            ]


def test_multiline_notes(spark, data_dir):
    def parse_id(text):
        return int(text) if re.fullmatch(" *[+-]?[0-9]{1,18} *", text or "") else None

    def parse_date(text):
        try:
            return (
                datetime.strptime(text, "%d.%m.%Y").date()
                if len(text or "") == 10
                else None
            )
        except ValueError:
            return None

    expected = []
    for path, text in texts(data_dir, "notes/[^/]*[.]csv"):
        for fields in list(records(text, ";"))[1:]:
            values = [
                None if field in ("", "NULL") else field for field in fields + [""] * 3
            ]
            expected.append(
                (
                    parse_id(values[0]),
                    parse_date(values[1]),
                    *values[2:4],
                    get_file_name(path),
                )
            )
    assert_rows_equal(bronze.csv_multiline_load(spark, data_dir), expected)


def test_schema_inference_is_lossless(spark, data_dir):
    loaded_df = bronze.inferred_schema_load(spark, data_dir)
    parsers_by_type = {
        "string": str,
        "bigint": int,
        "decimal": Decimal,
        "double": float,
    }
    parsers = [
        parsers_by_type[dtype.partition("(")[0]] for _, dtype in loaded_df.dtypes[:-1]
    ]
    expected = [
        (
            *(parse(f) if f else None for parse, f in zip(parsers, fields + [""] * 7)),
            get_file_name(path),
        )
        for path, text in texts(data_dir, "partner/[^/]*[.]csv")
        for fields in list(records(text, "|"))[1:]
    ]
    assert set(parsers) != {str}
    assert_rows_equal(loaded_df, expected)


def test_mainframe_records(spark, data_dir):
    def parse_signed_int(digits, sign, valid_signs):
        if not digits.isdigit() or sign not in valid_signs:
            return None
        return -int(digits) if sign == "d" else int(digits)

    def decode_zoned_decimal(data, valid_signs):
        zones, digits = data.hex()[::2], data.hex()[1::2]
        return (
            parse_signed_int(digits, zones[-1], valid_signs)
            if set(zones[:-1]) == {"f"}
            else None
        )

    def decode_record(record):
        cents = parse_signed_int(
            record[38:44].hex()[:-1], record[38:44].hex()[-1], "cdf"
        )
        return (
            decode_zoned_decimal(record[:14], "f"),
            record[14:38].decode("cp037").strip(" \0"),
            None if cents is None else Decimal(cents) / 100,
            decode_zoned_decimal(record[44:51], "cdf"),
            int.from_bytes(record[51:55], signed=True),
        )

    expected = [
        (
            *decode_record(file["file_bytes"][end - 60 : end]),
            get_file_name(file["file_path"]),
        )
        for file in read_table_rows(data_dir, "mainframe_files")
        if re.fullmatch("mainframe/[^/]*[.]dat", file["file_path"])
        for end in range(60, len(file["file_bytes"]) + 1, 60)
    ]
    assert_rows_equal(bronze.ebcdic_load(spark, data_dir), expected)


def test_json_lines(spark, data_dir):
    def validate_type(value, *allowed_types):
        if value is not None and type(value) not in allowed_types:
            raise ValueError(value)
        return value

    def parse_dispute(line):
        body = json.loads(line, parse_float=Decimal)
        if type(body) is not dict:
            raise ValueError(body)
        amount = validate_type(body.get("amount"), int, Decimal)
        if amount is not None:
            if abs(amount) >= Decimal("9999999999.995"):
                raise ValueError(amount)
            amount = Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        evidence = validate_type(body.get("evidence"), list)
        dispute_id = validate_type(body.get("dispute_id"), int)
        if not -(2**63) <= (dispute_id or 0) < 2**63:
            raise ValueError(dispute_id)
        channel = validate_type(
            (validate_type(body.get("contact"), dict) or {}).get("channel"), str
        )
        evidence = evidence and [validate_type(item, str) for item in evidence]
        return (
            dispute_id,
            validate_type(body.get("reason"), str),
            amount,
            channel,
            evidence,
            None,
        )

    expected = []
    for path, text in texts(data_dir, "disputes/[^/]*[.]json"):
        for line in non_blank_lines(text):
            try:
                expected.append((*parse_dispute(line), get_file_name(path)))
            except ValueError:
                expected.append((*[None] * 5, line, get_file_name(path)))
    assert_rows_equal(bronze.json_lines_load(spark, data_dir), expected)


def test_json_documents(spark, data_dir):
    def parse_terminals(text):
        string_or_comment = r'("(?:\\.|[^"\\])*")|//[^\r\n]*|/\*.*?\*/'
        json_text = re.sub(
            string_or_comment, lambda match: match[1] or " ", text, flags=re.DOTALL
        )
        body = json.loads(json_text.strip() or "[]", parse_int=str, parse_float=str)
        objects = body if type(body) is list else [body]
        if any(type(obj) is not dict for obj in objects):
            raise ValueError(body)
        keys = ("terminal_id", "model", "active", "fee_rate")
        bool_strings = {True: "true", False: "false"}
        return [
            [bool_strings.get(obj.get(key), obj.get(key)) for key in keys]
            for obj in objects
        ]

    expected = []
    for path, text in texts(data_dir, "terminals/[^/]*[.]json"):
        try:
            expected += [
                (*values, False, get_file_name(path))
                for values in parse_terminals(text)
            ]
        except ValueError:
            expected.append((*[None] * 4, True, get_file_name(path)))
    assert_rows_equal(bronze.json_documents_load(spark, data_dir), expected)
