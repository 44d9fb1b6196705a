"""Credential detection that uses ownership counts to distinguish leaks from examples.

A regex cannot distinguish a live key from a tutorial key, but corpus frequency can: a tutorial key
appears in many repositories across many owners, while a leaked key has a single owner.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesmelt.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    join_key_counts,
    select_keyed_texts,
    map_batches,
    array_or_empty,
    materialize_stage,
    join_findings,
)
from lakesmelt.scratch import scratch_scope

# Values below this entropy (bits per character) or containing one of these words are not random.
_MIN_ENTROPY = 2.5
_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|placeholder|your|xxxx|12345678", re.I
)

_CANDIDATE_SCHEMA = """doc_id long, text_hash long, repository string, owner string,
    start int, rule int, kind string, end int, value_hash binary, looks_live boolean"""


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. The pattern must work in both Python and RE2.

    The span is the full match. The secret is the `value` group if present, otherwise the full
    match. It must have at least `min_chars` characters and match every pattern in `needs`. Matches
    of a `certain` rule are always reported; others only if classified as `live` or `shared`.
    """

    kind: str
    pattern: str
    min_chars: int = 0
    needs: Sequence[str] = ()
    certain: bool = False

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match.groupdict().get("value", match[0])
            if len(value) >= self.min_chars and all(
                re.search(regex, value) for regex in self.needs
            ):
                yield *match.span(), value


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_chars=8,
        certain=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    Rule("hex", r"[0-9a-f]{32,}", certain=True),
    Rule(
        "prefixed",
        r"\b(gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Rule("bearer", r"\bBearer +(?P<value>[A-Za-z0-9+/_.=-]{16,})"),
    Rule("url", r"://[^\s:/@]+:(?P<value>[^\s/@]{6,})@"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]{32,})"),
    Rule("random", r"[A-Za-z0-9+_]{24,}", needs=("[0-9]", "[a-z]", "[A-Z]")),
)


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    rules: Sequence[Rule] = RULES,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Add a `secrets` column of detected spans, sorted by start offset and then by rule order.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, the counts of distinct
    `repositories` and `owners` with the same value, and one of these as its `verdict`:

    - `example`: seen in at least `example_owners` owners and `example_repositories` repositories.
    - `placeholder`: does not look random.
    - `live`: looks random and has a single owner.
    - `shared`: looks random and has a few owners, for example through a fork.

    Secret values leave the scanning task only as hashes. Null or empty texts have no spans; there
    is no maximum text length. A null owner or repository counts as a single unknown value.
    Duplicate rows are each returned without inflating the counts, and IDs may be null. Empty input
    yields empty output.
    """
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    is_certain = F.col("rule").isin(
        [index for index, rule in enumerate(rules) if rule.certain]
    )
    span = F.struct("start", "rule", "end", "kind", "repositories", "owners", "verdict")
    spans = F.transform(
        F.sort_array(F.collect_set(span)), lambda s: s.dropFields("rule")
    )
    ownership_columns = repository.cast("string").alias("repository"), owner.cast(
        "string"
    ).alias("owner")
    with scratch_scope():
        candidates = materialize_stage(
            _extract_candidates(select_keyed_texts(docs, *ownership_columns), rules)
        ).rows
        ownership = _aggregate_ownership(candidates)
        classified = join_key_counts(candidates, ownership, "value_hash").withColumn(
            "verdict", verdict
        )
        reported = classified.filter(
            is_certain | F.col("verdict").isin("live", "shared")
        )
        findings = materialize_stage(
            reported.groupBy(*DOCUMENT_KEY).agg(spans.alias("secrets")), lasting=True
        )
    return join_findings(docs, findings).withColumn(
        "secrets", array_or_empty("secrets")
    )


def _extract_candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    column_names = StructType.fromDDL(_CANDIDATE_SCHEMA).names

    def find_candidates(batch: pa.RecordBatch) -> Columns:
        candidates = []
        for index, rule in enumerate(rules):
            # Prefilter with RE2, which skips the many non-matching texts far faster than Python.
            matching = batch.filter(
                pc.match_substring_regex(batch["text"], rule.pattern)
            )
            for row in matching.to_pylist():
                for start, end, value in rule.find(row["text"]):
                    span = {
                        "start": start,
                        "end": end,
                        "rule": index,
                        "kind": rule.kind,
                    }
                    candidates.append(row | span | _summarize_secret(value))
        return {
            name: [candidate[name] for candidate in candidates] for name in column_names
        }

    return map_batches(texts, find_candidates, _CANDIDATE_SCHEMA)


def _summarize_secret(value: str) -> dict[str, bytes | bool]:
    """Return a secret's hash and whether it looks live. The raw value is not retained."""
    probabilities = (count / len(value) for count in Counter(value).values())
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return {
        "value_hash": hashlib.sha256(value.encode()).digest()[:16],
        "looks_live": entropy >= _MIN_ENTROPY and not _PLACEHOLDER.search(value),
    }


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count owners, repositories and occurrences per value, in stages to avoid hot-key skew."""
    per_repository = candidates.groupBy("value_hash", "owner", "repository").count()
    per_owner = per_repository.groupBy("value_hash", "owner").agg(
        F.count("*").alias("repositories"), F.sum("count").alias("occurrences")
    )
    return per_owner.groupBy("value_hash").agg(
        F.count("*").alias("owners"),
        F.sum("repositories").alias("repositories"),
        F.sum("occurrences").alias("occurrences"),
    )
