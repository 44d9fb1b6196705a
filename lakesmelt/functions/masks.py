"""Named masks for sensitive columns. Every mask returns a string and preserves nulls.

Masks are defined as SQL strings because they are embedded in the view that consumers query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import quoted
from lakesmelt.settings import validate_choice

_LAST_FOUR = (
    "translate(left({0}, length({0}) - 4), '0123456789', '**********') || right({0}, 4)"
)

MASKS = {
    # Replace every digit before the last four characters with an asterisk.
    "last_four": _LAST_FOUR,
    "mask_ssn": _LAST_FOUR,
    "redact": "IF({0} IS NULL, NULL, 'REDACTED')",
    # Trim and lowercase before hashing so that masked values still work as join keys.
    "hash": "sha2(lower(trim({0})), 256)",
}


def build_mask_expressions(
    columns: Sequence[str], masks: Mapping[str, str]
) -> list[str]:
    """Build a select expression for each column, applying its mask if one is configured.

    Raises `ConfigError` for an unknown column or mask.
    """
    unknown_columns = [name for name in masks if name not in columns]
    if unknown_columns:
        raise ConfigError(
            f"Cannot mask columns that do not exist: {', '.join(unknown_columns)}."
        )
    select_exprs = {name: quoted(name) for name in columns}
    for name, mask in masks.items():
        mask_expr = MASKS[validate_choice(mask, MASKS, "mask")].format(
            f"CAST({quoted(name)} AS STRING)"
        )
        select_exprs[name] = f"{mask_expr} AS {quoted(name)}"
    return list(select_exprs.values())
