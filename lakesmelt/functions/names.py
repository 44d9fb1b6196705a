"""Which column names a table accepts, and what the others become.

The rule exists twice: in Python for the names of one DataFrame, and as an expression for the
headers of many files at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmelt.functions.basics import null_if_empty

# The characters that a column name must not hold.
INVALID_CHARACTERS = r" ,;{}()\n\t="

_SEPARATORS = f"[{INVALID_CHARACTERS}_]+"
_EMPTY_NAME = "col"


def sanitize_column_names(
    names: Iterable[str], identity: Callable[[str], str] = str
) -> list[str]:
    """Valid, distinct names: words joined by `_`, `col` if none, and `_1`, `_2` for repeats.

    A name repeats another if `identity` gives the same for both.
    """
    given: dict[str, str] = {}
    for name in names:
        stem = (
            "_".join(word for word in re.split(_SEPARATORS, name) if word)
            or _EMPTY_NAME
        )
        candidates = chain([stem], (f"{stem}_{number}" for number in count(1)))
        free = next(
            candidate for candidate in candidates if identity(candidate) not in given
        )
        given[identity(free)] = free
    return list(given.values())


def is_invalid_name(name: Column) -> Column:
    """Whether a table would reject the name."""
    return name.rlike(f"[{INVALID_CHARACTERS}]")


def cleaned_name_array(names: Column) -> Column:
    """What `clean_names` makes of an array of names."""

    def stem_of(name: Column) -> Column:
        words = F.trim(F.regexp_replace(name, _SEPARATORS, "_"), F.lit("_"))
        return F.coalesce(null_if_empty(words), F.lit(_EMPTY_NAME))

    def with_free_name(given: Column, stem: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.size(given))
        numbered = F.transform(numbers, lambda number: F.concat_ws("_", stem, number))
        free = F.when(F.array_contains(given, stem), F.array_except(numbered, given)[0])
        return F.array_append(given, free.otherwise(stem))

    return F.aggregate(
        F.transform(names, stem_of), F.array().cast("array<string>"), with_free_name
    )
