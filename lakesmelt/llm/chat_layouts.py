"""Normalize chat records with different layouts into a canonical list of turns.

Each JSON record's set of nested field paths is hashed into a schema fingerprint. Each fingerprint
is matched once to a `Layout`, which defines the role and text paths for Spark to extract.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.corpus import map_texts, expand_struct


def _get_json_value(record: Column, path: str) -> Column:
    return F.get_json_object(record, f"$.{path}")


def build_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


@dataclass(frozen=True)
class Field:
    """Maps the text at a dotted path to a single turn with a fixed role.

    Text at `context` is appended after a blank line. An `optional` turn is omitted if missing.
    """

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        text = full_text = _get_json_value(record, self.path)
        if self.context:
            full_text = F.concat_ws(
                "\n\n", text, F.nullif(_get_json_value(record, self.context), F.lit(""))
            )
        turns = F.array(build_turn(F.lit(self.role), full_text))
        return (
            F.when(text.isNull(), F.array()).otherwise(turns)
            if self.optional
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each array element to a turn. `roles` renames roles; unmapped roles pass through."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = raw_role = _get_json_value(message, self.role)
            for name, canonical in self.roles.items():
                role = F.when(raw_role == name, canonical).otherwise(role)
            return build_turn(role, _get_json_value(message, self.text))

        return F.transform(
            F.from_json(_get_json_value(record, self.path), "array<string>"),
            parse_message,
        )


Layout = Sequence[Field | Messages]

_SYSTEM = Field("system", "system", optional=True)

LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "thread": (Messages("thread.posts", "author.role", "body.text"),),
    "instruction": (
        _SYSTEM,
        Field("user", "instruction", context="input"),
        Field("assistant", "output"),
    ),
    "prompt": (_SYSTEM, Field("user", "prompt"), Field("assistant", "completion")),
    "question": (
        _SYSTEM,
        Field("user", "question", context="context"),
        Field("assistant", "answer"),
    ),
}


def extract_canonical_turns(
    records_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (role, text) columns for each JSON `record`.

    A layout matches if all its required paths resolve to scalars. The match with the most required
    paths is selected, with ties broken by declaration order. Extra fields are ignored. Null,
    malformed and unmatched records get a null layout and null turns; count these by fingerprint to
    identify missing layouts. Null roles and texts become empty strings, and text length is not
    limited. Duplicate rows are preserved, empty input gives empty output, and no shuffle is needed.
    """
    required_paths = {
        name: set().union(*(part.required_paths() for part in layout))
        for name, layout in layouts.items()
    }
    ranked_layouts = sorted(required_paths, key=lambda name: -len(required_paths[name]))
    result_type = pa.struct({"fingerprint": pa.string(), "layout": pa.string()})

    def fingerprint_records(texts: pa.Array) -> pa.Array:
        layout_cache, results = {}, []
        for paths in map(_extract_field_paths, texts.to_pylist()):
            fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))
            if fingerprint not in layout_cache:
                layout_cache[fingerprint] = next(
                    (n for n in ranked_layouts if required_paths[n] <= paths), None
                )
            results.append((fingerprint, layout_cache[fingerprint]))
        return pa.array(results, result_type)

    record = F.col("record")
    text = F.coalesce(F.make_valid_utf8(record), F.lit(""))
    layout_match = map_texts(
        fingerprint_records, "fingerprint string, layout string", text
    )
    turn_exprs = (
        F.when(
            F.col("layout") == name, F.concat(*(part.turns(record) for part in layout))
        )
        for name, layout in layouts.items()
    )
    return expand_struct(records_df, layout_match).withColumn(
        "turns", F.coalesce(*turn_exprs)
    )


def _extract_field_paths(record: str) -> set[str]:
    """Return the paths to a record's scalar values, using `[]` for any array index."""

    def iter_leaf_paths(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for key, child in value.items():
                segment = key if key.isidentifier() else json.dumps(key)
                yield from iter_leaf_paths(
                    child, f"{path}.{segment}" if path else segment
                )
        elif isinstance(value, list):
            for child in value:
                yield from iter_leaf_paths(child, f"{path}[]")
        else:
            yield path

    try:
        return set(iter_leaf_paths(json.loads(record), ""))
    except (ValueError, RecursionError):
        return set()
