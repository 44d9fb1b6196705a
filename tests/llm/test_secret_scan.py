"""Tests for secret scanning. All credentials are synthetic test data."""

import re

from pyspark.sql import functions as F

from lakesmelt.llm import queries
from lakesmelt.llm.secret_scan import scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered_by_id, sha256
from tests.support import assert_rows_equal, frame, sample_dir, read_table_rows

PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def summarize_expected_spans(text):
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    counts = (sum(span[2] == kind for span in spans) for kind in PATTERNS)
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
    )


def collect_secrets(spark, rows):
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    docs_df = frame(
        spark, "doc_id long, owner string, repo string, text string", *rows_with_ids
    )
    return collect_ordered_by_id(
        scan_secrets(docs_df.repartition(3), F.col("repo"), F.col("owner")), "secrets"
    )


def test_pattern_based_spans_match_brute_force(spark, tmp_path):
    texts = [
        row["text"] for row in read_table_rows(sample_dir("sf0.01"), "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"😀 é API_KEY' : \"{'0a' * 20}\" Token=short passwd=12345678",
        "token=secret: abcdefghij ſecret=abcdefghij toKen=abcdefghij",
        f"AKIA{'B' * 11} xAKIA{'B' * 12}x {'a' * 31} {'a' * 32}pikey=abcdefgh",
    ]
    docs_df = documents(spark, texts).withColumn("source", F.lit(None).cast("string"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        [
            (doc_id, *summarize_expected_spans(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, large_cluster):
    rows = [(f"owner{i}", "app", "token=q8Zr41LmPx") for i in range(40)]
    rows += [("ann", f"repo{i}", "token=Vb72kQw9Ty") for i in range(9)]
    rows += [("ann", "app", "secret=Hn5s0RcU3e"), (None, None, "password: Hn5s0RcU3e")]
    rows += [("bo", "app", "password=changeme123")] * 2
    verdicts = [
        (span.verdict, span.owners, span.repositories)
        for (span,) in collect_secrets(spark, rows)
    ]
    assert verdicts == [
        *[("example", 40, 40)] * 40,
        *[("live", 1, 9)] * 9,
        *[("shared", 2, 2)] * 2,
        *[("placeholder", 1, 1)] * 2,
    ]


def test_random_string_is_reported_only_when_private(spark):
    private_token = "Zq3Xv8Lm1Tr6Yb0Nk5Wd9Hs2"
    public_token = "Pa7Cj4Fu2Ge8Ik6Mo1Qs5Ux3"
    rows = [("ann", "app", f"use {private_token} or {public_token}")]
    rows += [(f"owner{i}", "app", public_token) for i in range(5)]
    first_doc_spans, *other_doc_spans = collect_secrets(spark, rows)
    assert [(span.kind, span.start, span.end) for span in first_doc_spans] == [
        ("random", 4, 28)
    ]
    assert other_doc_spans == [[]] * 5
