"""Parse delimited records whose field count is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmelt.functions.basics import matches, null_if_empty


def _escape_regex(text: str) -> str:
    """Escape the text so a regular expression matches it literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _escaped_character_pattern(quote: str, escape: str) -> str:
    return f"{_escape_regex(escape)}([{_escape_regex(quote + escape)}])"


def _quoted_field_pattern(quote: str, escape: str) -> str:
    quote_pattern = _escape_regex(quote)
    return f"{quote_pattern}(?:{_escaped_character_pattern(quote, escape)}|[^{quote_pattern}])*+{quote_pattern}"


def _extract_raw_fields(
    record: Column, delimiter: str, quote: str, escape: str
) -> Column:
    field_pattern = (
        rf"(?s)\G({_quoted_field_pattern(quote, escape)}|.*?){_escape_regex(delimiter)}"
    )
    return F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)), F.lit(field_pattern), 1
    )


def field_count(record: Column, delimiter: str = ",") -> Column:
    """Count the fields in a record, ignoring delimiters inside double quotes."""
    return F.array_size(_extract_raw_fields(record, delimiter, '"', '"'))


def split_fields(
    record: Column, delimiter: str = ",", quote: str = '"', escape: str = '"'
) -> Column:
    """Split a record into unquoted fields. Empty fields are empty strings; null returns null."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.regexp_replace(
            inner, _escaped_character_pattern(quote, escape), "$1"
        )
        return F.when(
            matches(field, _quoted_field_pattern(quote, escape)), unescaped
        ).otherwise(field)

    return F.transform(_extract_raw_fields(record, delimiter, quote, escape), unquote)


def split_records(text: Column, delimiter: str, quote: str, escape: str) -> Column:
    """Split file contents into non-blank records, preserving line breaks inside quoted fields."""
    field_start = rf"(?<=\A|[\r\n]|{_escape_regex(delimiter)})"
    record_pattern = (
        rf"(?:{field_start}{_quoted_field_pattern(quote, escape)}|[^\r\n])++"
    )
    records = F.regexp_extract_all(
        F.regexp_replace(text, r"\A\x{FEFF}", ""), F.lit(record_pattern), 0
    )
    return F.filter(records, lambda record: F.trim(record) != "")


def first_record(text: Column) -> Column:
    """Return a file's first non-blank line without the byte-order mark, or null if it has none."""
    return null_if_empty(
        F.regexp_extract(text, r"\A\x{FEFF}?+(?: *+[\r\n])*+( *+[^\r\n]++)", 1)
    )
