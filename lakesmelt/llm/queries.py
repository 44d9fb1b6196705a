"""Queries that run the operators on corpus tables, each returning one narrow row per document.

Long outputs are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.llm.chat_layouts import extract_canonical_turns
from lakesmelt.llm.chat_template import ChatTemplate, format_chats
from lakesmelt.llm.decontamination import find_contamination
from lakesmelt.llm.digests import digest_parts
from lakesmelt.llm.language_id import identify_language, train_language_model
from lakesmelt.llm.line_dedup import dedup_lines
from lakesmelt.llm.near_dedup import near_duplicate_classes
from lakesmelt.llm.pieces import decode_pieces, encode_pieces
from lakesmelt.llm.quality_rules import assess_quality
from lakesmelt.llm.secret_scan import RULES, scan_secrets
from lakesmelt.llm.substring_dedup import dedup_substrings
from lakesmelt.llm.tables import load_default_piece_model, read_table
from lakesmelt.llm.toxicity import score_toxicity, train_toxicity


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a deterministic fold for the train/holdout split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in at least three documents and summarize each document."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _count("dropped_lines").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


COMMON_LINES_SQL = r"""
WITH parts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM parts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS goes
    FROM keyed LEFT JOIN common USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and summarize each document."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (_count("kept_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept_words", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH lists AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM lists),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
starts AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM phrases),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts of those classified as live or example.

    The corpus has no repository metadata, so each source is treated as an owner and each of its
    distinct texts as a repository.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, repository=F.xxhash64("text"), owner=F.col("source"))
    certain_kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            _count(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            _count(filter_secrets("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into subword tokens and decode it again."""
    model = load_default_piece_model()
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    n_bytes = F.element_at("token_offsets", -1) - F.element_at("token_offsets", 1)
    projected = encoded.select(
        "doc_id", "token_ids", n_bytes.cast("long").alias("covered_bytes")
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_pieces(projected, model).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "covered_bytes",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the closest matching item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("benchmark_matches", 0)
    return find_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        _count("benchmark_matches").alias("n_items"),
        *(best_match[name].alias(name) for name in ("item_id", "edit_distance")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster ID of each document."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    return identify_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format JSON chat records of any supported layout, parse the text back and hash the result.

    Each `record` has a `conv_id`, plus a `part` if the conversation spans multiple records.
    """
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = format_chats(extract_canonical_turns(records), template).select(
        "conv_id",
        "part",
        "layout",
        F.length(formatted).cast("long").alias("formatted_chars"),
        template.read_turns(formatted).alias("turns"),
        F.array_join(template.read_masked(formatted, F.col("loss_spans")), "").alias(
            "learned"
        ),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    texts = parsed.select(
        "conv_id",
        "part",
        _count("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.col("learned").alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
    count_columns = ["n_turns", "loss_chars", "formatted_chars"]
    return digest_parts(
        texts, "conv_id", ["turns_sha256", "loss_sha256"], count_columns
    )
