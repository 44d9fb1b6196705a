"""Table properties used by catalogs and maintenance tools."""

from __future__ import annotations

from collections.abc import Mapping

# Defaults for all tables, followed by layer-specific additions.
DEFAULT_PROPERTIES = {
    "lake.appendOnly": "false",
    "lake.autoOptimize.optimizeWrite": "true",
    "lake.autoOptimize.autoCompact": "true",
    "lake.enableChangeDataFeed": "true",
    "lake.minReaderVersion": "3",
    "lake.minWriterVersion": "7",
    "lake.isolationLevel": "WriteSerializable",
}
LAYER_PROPERTIES = {"bronze": {"lake.enableRowTracking": "true"}}


def _normalize_value(value: object) -> str:
    return str(value).strip().strip("'\"").lower()


def diff_properties(
    current: Mapping[str, str], required: Mapping[str, object]
) -> dict[str, str]:
    """Return required properties that are missing or differ, ignoring padding, quotes and case."""
    return {
        key: str(value)
        for key, value in required.items()
        if key not in current
        or _normalize_value(current[key]) != _normalize_value(value)
    }
