"""Validate rows against configured data quality rules.

`criticality` defaults to `error`, and `filter` restricts a rule to matching rows. For example:

    name: amount_range
    criticality: warn
    filter: currency = 'USD'
    check: {function: is_in_range, arguments: {column: amount, min_limit: 0, max_limit: 500}}
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.errors import AnalysisException, IllegalArgumentException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import any_of
from lakesmelt.quality.checks import CHECK_FUNCTIONS, Check, Checks
from lakesmelt.settings import Settings, as_list, validate_choice, require_keys

# Maps each criticality to the column that lists a row's failures at that level.
FAILURE_COLUMNS = {"error": "dq_errors", "warn": "dq_warnings"}
FAILURES_TYPE = "array<struct<name: string, message: string>>"

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Rule:
    name: str
    criticality: str
    check: Check


def rule(
    name: str, function: str, criticality: str = "error", **arguments: Any
) -> Settings:
    """Build a rule's config entry, for configs defined in Python."""
    check = {"function": function, "arguments": arguments}
    return {"name": name, "criticality": criticality, "check": check}


def validate_rules(
    df: DataFrame,
    rule_configs: Sequence[Settings],
    read_table: TableReader | None = None,
) -> list[Rule]:
    """Resolve rules against the schema without reading data. Report all errors together."""
    rules, errors = [], []
    for index, rule_config in enumerate(rule_configs):
        checks = Checks(df, read_table or df.sparkSession.table, f"_evidence_{index}")
        try:
            rules.append(_fitted(rule_config, checks))
        except (
            ConfigError,
            TypeError,
            AnalysisException,
            IllegalArgumentException,
        ) as error:
            errors.append(f"rule {index + 1}: {str(error).splitlines()[0]}")
    names = [dq_rule.name for dq_rule in rules]
    errors += [
        f"{name} names several rules" for name in set(names) if names.count(name) > 1
    ]
    if errors:
        raise ConfigError("Invalid data quality rules: " + "; ".join(errors))
    return rules


def _fitted(rule_config: Settings, checks: Checks) -> Rule:
    require_keys(rule_config, "The rule", "check")
    criticality = validate_choice(
        rule_config.get("criticality", "error"), FAILURE_COLUMNS, "criticality"
    )
    function = validate_choice(
        rule_config["check"].get("function"), CHECK_FUNCTIONS, "check function"
    )
    arguments = rule_config["check"].get("arguments") or {}
    check = getattr(checks, function)(**arguments)
    if rule_config.get("filter"):
        check = replace(check, failed=F.expr(rule_config["filter"]) & check.failed)
    if "regex" in arguments:
        _compile_pattern(checks.rows, arguments["regex"])
    _analyze(checks.rows, check)
    columns = as_list(arguments.get("column") or arguments.get("columns"))
    return Rule(
        rule_config.get("name") or "_".join([*columns, function]), criticality, check
    )


def _analyze(df: DataFrame, check: Check) -> None:
    """Build a plan with the check so that Spark resolves its column names and types."""
    if check.evidence is not None:
        df = df.join(check.evidence, list(check.keys), "left")
    df.filter(check.failed)


def _compile_pattern(df: DataFrame, pattern: str) -> None:
    """Validate a regex against a literal, since Spark only compiles it at execution time."""
    try:
        df.sparkSession.sql("VALUES ('' RLIKE ?)", [pattern]).collect()
    except PySparkException as error:
        raise ConfigError(f"{pattern!r} is not a regular expression.") from error


def check_rows(
    df: DataFrame,
    rule_configs: Sequence[Settings],
    read_table: TableReader | None = None,
) -> DataFrame:
    """Validate the rules, then `annotate` each row with its failures."""
    return annotate(df, validate_rules(df, rule_configs, read_table))


def annotate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `dq_errors` and `dq_warnings`: the failed rules in order, or null if there are none.

    All row-level checks run in one projection. If there are no rules, `df` is returned unchanged.
    """
    if not rules:
        return df
    checked_df = df
    for dq_rule in rules:
        checked_df = dq_rule.check.with_evidence(checked_df)
    rules_by_flag = {f"_failed_{index}": dq_rule for index, dq_rule in enumerate(rules)}
    checked_df = checked_df.withColumns(
        {flag: dq_rule.check.failed for flag, dq_rule in rules_by_flag.items()}
    )
    failure_cols = {
        column: _build_failure_array(
            {
                flag: dq_rule
                for flag, dq_rule in rules_by_flag.items()
                if dq_rule.criticality == level
            }
        )
        for level, column in FAILURE_COLUMNS.items()
    }
    temp_cols = [name for name in checked_df.columns if name not in df.columns]
    return checked_df.withColumns(failure_cols).drop(*temp_cols)


def _build_failure_array(rules_by_flag: dict[str, Rule]) -> Column:
    """Build the array of failed rules. Unlike `filter`, `concat` supports whole-stage codegen."""
    if not rules_by_flag:
        return F.lit(None).cast(FAILURES_TYPE)
    flags = [F.col(flag) for flag in rules_by_flag]
    arrays = []
    for flag, dq_rule in zip(flags, rules_by_flag.values()):
        failure = F.struct(
            F.lit(dq_rule.name).alias("name"),
            F.lit(dq_rule.check.message).alias("message"),
        )
        arrays.append(F.when(flag, F.array(failure)).otherwise(F.array()))
    return F.when(any_of(flags), F.concat(*arrays))


def get_valid_rows(annotated_df: DataFrame) -> DataFrame:
    """Return rows without errors and drop the failure columns. Warnings do not exclude a row."""
    return annotated_df.filter("dq_errors IS NULL").drop(*FAILURE_COLUMNS.values())


def flagged_rows(annotated_df: DataFrame) -> DataFrame:
    """Return rows with at least one error or warning."""
    return annotated_df.filter("dq_errors IS NOT NULL OR dq_warnings IS NOT NULL")
