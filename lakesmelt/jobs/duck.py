"""DuckDB SQL fragments shared by the `*_SQL` reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from lakesmelt.jobs.workspace import PAYMENT_FIELDS

FILE_NAME = "regexp_extract(file_path, '[^/]*$')"
LOADED_EARLY = "load_create_dtm < TIMESTAMP '2024-12-20'"
DATED_CREDIT_FILE = r"credit/\d{4}/\d\d/\d\d/[^/]*[.]csv"

LINES = r"string_split_regex(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n')"
RECORDS = rf"list_filter({LINES}, lambda line: regexp_matches(line, '[^\x00-\x20]'))"

LATEST_CHANGES = """(
    SELECT * FROM cardholder_updates WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_id DESC) = 1)"""

CONFIG_MATCHES_FILE = rf"""starts_with(file_path, source_path) AND regexp_full_match({FILE_NAME},
    replace(replace(regexp_escape(file_pattern), '\*', '.*'), '\?', '.'))"""


def fields(record: str, delimiter: str = "','") -> str:
    """Build a SQL expression that splits a delimited record into a list of unquoted fields."""
    quoted_pattern = '"(?:[^"]|"")*"'
    pattern = f"'({quoted_pattern}|[^' || {delimiter} || ']*)[' || {delimiter} || ']'"
    return f"""list_transform(regexp_extract_all({record} || {delimiter}, {pattern}, 1),
        lambda f: if(regexp_full_match(f, '{quoted_pattern}'), replace(f[2:-2], '""', '"'), f))"""


def records(path_pattern: str, delimiter: str = "','") -> str:
    """Build a subquery returning `record_no` and `fields` for each record in the matching files."""
    return f"""(
        SELECT *, {FILE_NAME} AS file_name, {fields("record", delimiter)} AS fields
        FROM (
            SELECT file_path, unnest(kept) AS record, generate_subscripts(kept, 1) AS record_no
            FROM (SELECT file_path, {RECORDS} AS kept FROM landing_files)
            WHERE regexp_full_match(file_path, '{path_pattern}')))"""


def by_position(names: Iterable[str] = PAYMENT_FIELDS) -> str:
    return ", ".join(
        f"nullif(fields[{idx}], '') AS {name}" for idx, name in enumerate(names, 1)
    )


def row_hash(*columns: str) -> str:
    return f"sha256(concat_ws('||', {', '.join(columns)}))"


def are_valid_column_names(field_list: str) -> str:
    return rf"(NOT regexp_matches(array_to_string({field_list}, ''), '[ \t,;{{}}()=]'))"


def last_four(text: str) -> str:
    return f"regexp_replace({text}[:-5], '[0-9]', '*', 'g') || right({text}, 4)"


def _cast_if_well_formed(text: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS {data_type}), NULL)"


def integer(text: str) -> str:
    return _cast_if_well_formed(text, r"[+-]?\d{1,18}", "BIGINT")


def amount(text: str) -> str:
    return _cast_if_well_formed(text, r"[+-]?\d{1,10}(\.\d{1,2})?", "DECIMAL(12, 2)")


def time(text: str) -> str:
    parsed = _cast_if_well_formed(
        text, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "TIMESTAMP"
    )
    return f"if(year({parsed}) > 0, {parsed}, NULL)"
