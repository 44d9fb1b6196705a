"""Synthetic test data and shared helpers for the LLM tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "no\u00a0break\u2028and\u0085other\u3000spaces \x00 nul \x1c",
    "émoji 😀👩\u200d👩\u200d👧 İstanbul ǅ ß 漢字 ▁mark \ufffd",
    "x" * 5_000,
    "12345 !!! ???",
]

# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "added",
    "text_hash",
    "count",
    "words",
    "l",
    "_salt",
    "`a.b`",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts, using each text's index as its doc_id."""
    return frame(spark, "doc_id long, text string", *enumerate(texts)).repartition(3)


def generate_words(
    seed: int, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(count)]


def generate_text(
    seed: int, word_count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(generate_words(seed, word_count, alphabet))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case and long texts, nulls in every column, duplicate rows
    and IDs, and conflicting column names.
    """
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, generate_text(1, 60), "de", None)] * 2
    rows += [
        (20, generate_text(2, 60), None, "web"),
        (None, generate_text(3, 60), "en", "web"),
        (None,) * 4,
    ]
    rows += [(-1, generate_text(4, 400_000), "en", "web")]
    docs = frame(spark, "doc_id long, text string, lang string, source string", *rows)
    return docs.withColumns(
        {name.strip("`"): F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
