"""Helpers for parsing and validating config values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from lakesmelt.errors import ConfigError

Settings = Mapping[str, Any]


def require_keys(section: Settings, section_name: str, *keys: str) -> None:
    """Raise `ConfigError` if any of `keys` is missing or empty in the config section."""
    missing = [key for key in keys if section.get(key) in (None, "", [], {})]
    if missing:
        raise ConfigError(f"{section_name} lacks {', '.join(missing)}.")


def validate_choice(value: Any, choices: Iterable[str], setting_name: str) -> str:
    """Return `value` if it is one of `choices`; otherwise raise a `ConfigError` listing them."""
    choices = list(choices)
    if value not in choices:
        raise ConfigError(
            f"Unknown {setting_name} {value!r}; supported: {', '.join(choices)}."
        )
    return value


def is_on(value: Any) -> bool:
    """Parse a flag given as a boolean, a string, or a section with an `enabled` key."""
    if isinstance(value, Mapping):
        return is_on(value.get("enabled", True))
    if isinstance(value, str):
        return value.strip().lower() in ("true", "yes", "y", "1", "on")
    return bool(value)


def as_list(value: str | Iterable[str] | None) -> list[str]:
    """Normalize a string, an iterable of strings or None to a list."""
    if value is None:
        return []
    return [value] if isinstance(value, str) else list(value)


def as_date(value: str | date | None) -> date | None:
    """Normalize a date or `yyyy-MM-dd` string to a date. Return None for empty values."""
    if not value:
        return None
    return value if isinstance(value, date) else date.fromisoformat(value)
