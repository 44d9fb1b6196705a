"""Column expressions for file paths and glob patterns."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmelt.functions.basics import any_of, null_if_empty

# Configured source paths with these prefixes are absolute and are not resolved against a root.
ABSOLUTE_PREFIXES = ("/", "abfss://")

# Unicode whitespace: the separator categories, the control characters from tab to CR, and NEL.
_WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character)[0] == "Z"
)


def file_name(path: Column | str) -> Column:
    """Return the segment after the last slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def ancestor_folders(path: Column | str) -> Column:
    """Return all ancestor folders of a path, e.g. `["", "a", "a/b"]` for `a/b/c.csv`."""
    parts = F.split(path, "/")
    return F.transform(
        parts, lambda _, depth: F.array_join(F.slice(parts, 1, depth), "/")
    )


def matches_glob(name: Column | str, pattern: Column | str) -> Column:
    """Check whether a name fully matches a glob pattern. Only `*` and `?` are wildcards."""
    escaped = F.regexp_replace(pattern, "([!%_])", "!$1")
    return F.like(name, F.translate(escaped, "*?", "%_"), F.lit("!"))


def normalized(path: Column | str) -> Column:
    """Normalize a configured path, returning null if it is blank.

    Trims whitespace, converts backslashes to slashes, lowercases, and strips trailing slashes.
    """
    stripped = null_if_empty(F.trim(path, F.lit(_WHITE_SPACE)))
    return F.rtrim(F.lower(F.replace(stripped, F.lit("\\"), F.lit("/"))), F.lit("/"))


def is_absolute(path: Column) -> Column:
    return any_of(path.startswith(prefix) for prefix in ABSOLUTE_PREFIXES)


def resolve_path_pattern(path: Column, extension: Column, root: str) -> Column:
    """Build the full glob pattern for a configured path.

    Prepends `root` to relative paths and appends `/*<ext>` unless the path ends with `extension`.
    """
    full_path = F.concat(
        F.when(is_absolute(path), "").otherwise(root.rstrip("/") + "/"), path
    )
    wildcard = F.when(extension.startswith("*"), "/").otherwise("/*")
    lacks_extension = ~full_path.endswith(extension)
    return F.when(lacks_extension, F.concat(full_path, wildcard, extension)).otherwise(
        full_path
    )
