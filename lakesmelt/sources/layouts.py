"""Map the fields of delimited files to columns based on each file's header."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions.names import sanitize_column_names

# If one load has more distinct headers than this, they are assumed to be data rows.
MAX_HEADERS = 200

# A file's first record is classified as `names` (a header), `doubtful` (ambiguous, as it contains
# a number or date) or `data`. A digit after a word, as in `line_2` or `line 2`, is part of a name.
_NAMES = "names"
_DOUBTFUL = "doubtful"
_DATA = "data"
_NUMBER = r"(?<![\p{L}\p{N}_ ]) *[0-9]"


def _classify_header() -> Column:
    has_number = F.exists("fields", lambda field: field.rlike(_NUMBER))
    return (
        F.when(~F.col("has_header"), _DATA)
        .when(has_number, _DOUBTFUL)
        .otherwise(_NAMES)
    )


def count_files_by_header(first_records_df: DataFrame, *keys: str) -> DataFrame:
    """Count files by header, given each file's first-record `fields` and `has_header` flag.

    Ambiguous headers share one row because they may all differ. Empty files have a null `kind`.
    """
    kind = F.when(F.isnotnull("fields"), _classify_header())
    grouped = first_records_df.groupBy(
        *keys, kind.alias("kind"), F.when(kind == _NAMES, F.col("fields"))
    )
    return grouped.agg(
        F.when(F.min("fields") == F.max("fields"), F.min("fields")).alias("header"),
        F.count("*").alias("files"),
        F.max(F.array_size("fields")).alias("width"),
    ).select(*keys, "kind", "header", "files", "width")


@dataclass(frozen=True)
class ColumnLayout:
    """The default column names (`usual`) and alternative headers (`others`) of a set of files.

    Files without a header use the default names, as do files with an ambiguous header unless the
    headers differ. In that case they use the `by_position` names to avoid misaligned columns.
    """

    usual: Sequence[str]
    others: Sequence[Sequence[str]] = ()
    by_position: Sequence[str] = ()

    @classmethod
    def of(
        cls, header_counts: Sequence[Row], fallback: Sequence[str] = ()
    ) -> ColumnLayout:
        """Infer the layout from `count_files_by_header`, using `fallback` for unnamed fields."""
        if len(header_counts) > MAX_HEADERS:
            raise ConfigError(
                f"The files have over {MAX_HEADERS} headers; declare their schema."
            )
        ranked_headers = sorted(
            (-row.files, row.header) for row in header_counts if row.kind == _NAMES
        )
        headers = [header for _, header in ranked_headers]
        ambiguous = next((row for row in header_counts if row.kind == _DOUBTFUL), None)
        if ambiguous and ambiguous.header and not headers:
            headers, ambiguous = [ambiguous.header], None
        if not headers:
            return cls(
                fallback
                or _default_column_names(
                    max((row.width or 1 for row in header_counts), default=1)
                )
            )
        default_names = _sanitize_header([*headers[0], *fallback[len(headers[0]) :]])
        return cls(
            default_names,
            headers[1:],
            _default_column_names(ambiguous.width) if ambiguous else (),
        )

    @property
    def variants(self) -> list[Sequence[str]]:
        return list(
            filter(
                None,
                [self.usual, *map(_sanitize_header, self.others), self.by_position],
            )
        )

    def variant_of_file(self) -> Column:
        """Return a file's index in `variants`, based on its `fields` and `has_header`."""
        conditions = [
            (_classify_header() == _NAMES) & (F.col("fields") == F.lit(header))
            for header in self.others
        ]
        conditions += [_classify_header() == _DOUBTFUL] if self.by_position else []
        return F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(conditions, 1)),
            F.lit(0),
        )

    def columns(self, fields: Sequence[str], variant: Column) -> dict[str, Column]:
        """Map positional fields to the union of the columns in all header variants."""
        if len(self.variants) == 1:
            return dict(zip(self.usual, map(F.col, fields)))
        canonical_names, candidates = {}, {}
        for index, names in enumerate(self.variants):
            for name, field in zip(names, fields):
                column = canonical_names.setdefault(name.lower(), name)
                candidates.setdefault(column, []).append(
                    F.when(variant == index, F.col(field))
                )
        return {name: F.coalesce(*values) for name, values in candidates.items()}


def _sanitize_header(header: Sequence[str]) -> list[str]:
    """Sanitize header names. Like Spark, treat names that differ only in case as duplicates."""
    return sanitize_column_names(header, identity=str.lower)


def _default_column_names(width: int) -> list[str]:
    return [f"c{position}" for position in range(width)]
