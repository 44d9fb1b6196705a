"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.corpus import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    join_key_counts,
    select_keyed_texts,
    array_or_empty,
    materialize_stage,
    text_or_empty,
    join_findings,
)
from lakesmelt.llm.spans import filter_outside_spans
from lakesmelt.scratch import Counted, scratch_scope


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines, adding `kept_text`, `n_lines` and `dropped_lines` (0-based positions).

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least `min_chars` characters that appears in at least `min_documents`
    documents is kept only in the one with the largest id, which retains every occurrence. Only
    line digests and positions are shuffled.

    A null or empty text counts as one empty line, and there is no text length limit. Rows that
    share an id count as one document, but all are returned. Null ids sort first. Empty input
    produces empty output.
    """
    lines_to_drop = _find_lines_to_drop(docs, min_documents, min_chars)
    dropped_positions = array_or_empty("dropped_lines")
    return join_findings(docs, lines_to_drop).withColumns(
        {
            "dropped_lines": dropped_positions,
            "n_lines": F.size(F.split(text_or_empty(), "\n")).cast("long"),
            "kept_text": _remove_lines(text_or_empty(), dropped_positions),
        }
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Replace `text` with its `dedup_lines` result, preserving all rows, columns and null texts."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    packed = packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    new_text = F.when(F.isnotnull("text"), F.col("kept_text"))
    deduped = dedup_lines(packed, min_documents, min_chars)
    return deduped.select(F.col("row").withField("text", new_text).alias("row")).select(
        "row.*"
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    ends = F.transform(positions, lambda position: position + 1)
    return F.array_join(
        filter_outside_spans(F.split(text, "\n"), positions, ends), "\n"
    )


def _find_lines_to_drop(docs: DataFrame, min_documents: int, min_chars: int) -> Counted:
    with scratch_scope():
        lines = materialize_stage(_compute_line_digests(docs, min_chars)).rows
        common_lines = _find_common_lines(lines, min_documents)
        duplicates = join_key_counts(lines, common_lines, "digest").filter(
            "NOT doc_id <=> keeper"
        )
        positions = F.sort_array(F.collect_set("position")).alias("dropped_lines")
        return materialize_stage(
            duplicates.groupBy(*DOCUMENT_KEY).agg(positions), lasting=True
        )


def _compute_line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    exploded = F.posexplode(F.split("text", "\n")).alias("position", "line")
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    lines = (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, exploded)
        .filter(F.length(trimmed) >= min_chars)
    )
    return lines.select(*DOCUMENT_KEY, "position", _hash_line(trimmed).alias("digest"))


def _hash_line(line: Column) -> Column:
    """Hash the ASCII-lowercased line to 128 bits; 64 would collide across billions of lines."""
    lowercased = F.translate(line, ascii_uppercase, ascii_lowercase)
    return F.unhex(F.substring(F.sha2(lowercased, 256), 1, 32))


def _find_common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    counts_per_doc = lines.groupBy("digest", "doc_id").count()
    line_stats = counts_per_doc.groupBy("digest").agg(
        F.count("*").alias("documents"),
        F.max("doc_id").alias("keeper"),
        F.sum("count").alias("occurrences"),
    )
    return line_stats.filter(F.col("documents") >= min_documents).drop("documents")
