"""Extraction of equi-join keys from a merge condition, used to partition the merge."""

from __future__ import annotations

import re
from typing import NamedTuple

_IDENTIFIER = r"(\w+|`(?:[^`]|``)+`)"
_EQUALS = r"(<=>|(?<![<>!=])==?|IS\s+NOT\s+DISTINCT\s+FROM)"
_COLUMNS_EQUAL = re.compile(
    rf"(tgt|src)\.{_IDENTIFIER}\s*{_EQUALS}\s*(?!\1)(?:tgt|src)\.{_IDENTIFIER}", re.I
)

_STRING_OR_COMMENT = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
_STRUCTURAL_TOKEN = re.compile(
    r"`[^`]*`|[()]|(?<![\w.])(?:AND|OR|BETWEEN|CASE|END)\b", re.I
)


class JoinKeyPair(NamedTuple):
    """A target column and a source column that must be equal for rows to match."""

    target: str
    source: str
    nulls_match: bool


def extract_join_keys(condition: str) -> list[JoinKeyPair]:
    pairs = []
    for match in filter(
        None, map(_COLUMNS_EQUAL.fullmatch, _split_conjuncts(condition))
    ):
        left_alias, left_col, operator, right_col = match.groups()
        names = [name.strip("`").replace("``", "`") for name in (left_col, right_col)]
        target, source = names if left_alias.lower() == "tgt" else reversed(names)
        pairs.append(JoinKeyPair(target, source, not operator.startswith("=")))
    return pairs


def is_equi_join(condition: str) -> bool:
    """Return whether the condition requires a target-only expression to equal a source-only one."""
    for term in _split_conjuncts(condition):
        operands = re.split(_EQUALS, term, flags=re.I)[::2]
        aliases = sorted(
            "".join(set(re.findall(r"\b(tgt|src)\.", operand.lower())))
            for operand in operands
        )
        if aliases == ["src", "tgt"] and not re.search(r"^NOT\b|\bOR\b", term, re.I):
            return True
    return False


def _split_conjuncts(condition: str) -> list[str]:
    """Split a condition on top-level ANDs, stripping comments and string literal contents."""

    def mask_token(match: re.Match) -> str:
        return match[1] or ("''" if match[0][0] in "'\"" else " ")

    sql = re.sub(
        f"(`[^`]*`)|{_STRING_OR_COMMENT}", mask_token, condition, flags=re.S
    ).strip()
    depth, open_betweens, start, terms, first_close = 0, 0, 0, [], None
    for match in _STRUCTURAL_TOKEN.finditer(sql):
        token = match[0].upper()
        depth += (token in ("(", "CASE")) - (token in (")", "END"))
        if depth:
            continue
        if token == "OR":
            return [sql]
        if token == ")":
            first_close = first_close or match.end()
        elif token == "AND" and not open_betweens:
            terms.append(sql[start : match.start()])
            start = match.end()
        else:
            open_betweens += (token == "BETWEEN") - (token == "AND")
    if terms:
        return [
            conjunct
            for term in [*terms, sql[start:]]
            for conjunct in _split_conjuncts(term)
        ]
    is_parenthesized = sql.startswith("(") and first_close == len(sql)
    return _split_conjuncts(sql[1:-1]) if is_parenthesized else [sql]
