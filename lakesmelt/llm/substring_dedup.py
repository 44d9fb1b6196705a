"""Cross-document substring deduplication using a compacted De Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to that of its last k - 1.

1. A prefilter selects the text segments whose edges may repeat. It has no false negatives.
2. A node in these segments is a junction if its occurrences differ in incoming or outgoing edges.
3. Joining the junctions back splits the segments into nonbranching paths (as in Minkin, Pham and
   Medvedev, 2017). Wherever one edge of such a path occurs, the whole path does, so duplicates are
   checked per path rather than per edge. This takes two joins regardless of path length.
4. A path's minimum (document, position) is its source; occurrences in later documents are removed.
   Paths that are consecutive in one text need not be consecutive elsewhere, so they are merged into
   one span only if their source coordinates are consecutive too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import (
    TokenizedTexts,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from lakesmelt.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    filter_groups,
    join_key_counts,
    select_keyed_texts,
    map_batches,
    array_or_empty,
    materialize_stage,
    text_or_empty,
    join_findings,
    extract_words,
)
from lakesmelt.llm.spans import filter_outside_spans
from lakesmelt.scratch import scratch_scope
from lakesmelt.session import session_settings

# Sentinel edge hash for a node at the start or end of a segment.
_NO_EDGE = 0

_HASH_JOIN_THRESHOLD_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def dedup_substrings(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Add `repeated_spans`, `kept_words` and `n_removed` (the number of words removed).

    A word is removed if it lies in a window of `window_words` words that also occurs in a document
    with a smaller ID. Words are split on ASCII whitespace and compared without normalization. Each
    span has `start` and `end` word offsets, plus the `source_doc_id` and `source_start` of its
    first occurrence. Adjacent spans overlap.

    Null or empty texts have no words; there is no maximum text length. Rows with the same ID are
    not deduplicated against each other, and each is returned. Rows with a null ID are excluded
    from matching and keep all their words. Empty input yields empty output.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    with scratch_scope(), session_settings(spark, _get_hash_join_settings(spark)):
        segments = materialize_stage(_find_candidate_segments(texts, window_words)).rows
        paths = materialize_stage(_find_nonbranching_paths(segments, window_words)).rows
        duplicates = materialize_stage(_find_repeated_spans(paths), lasting=True)
    spans = F.col("repeated_spans")
    joined = join_findings(docs, duplicates).withColumn(
        "repeated_spans", array_or_empty("repeated_spans")
    )
    kept_words = filter_outside_spans(
        extract_words(text_or_empty()), spans["start"], spans["end"]
    )
    return joined.withColumns(
        {"kept_words": kept_words, "n_removed": _count_covered_words(spans)}
    )


def _get_hash_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return shuffled hash join settings, to avoid sorting all occurrences to look up a few keys.

    Spark measures the smaller side first and still uses a sort-merge join if any of its partitions
    exceeds the threshold. Use the session's threshold if set, or else its advisory partition size.
    """
    return {
        _HASH_JOIN_THRESHOLD_SETTING: spark.conf.get(_HASH_JOIN_THRESHOLD_SETTING, None)
        or spark.conf.get(_PARTITION_SIZE_SETTING)
    }


def _count_covered_words(spans: Column) -> Column:
    def count_new_words(span: Column, index: Column) -> Column:
        return span["end"] - F.greatest(span["start"], F.get(spans, index - 1)["end"])

    return F.aggregate(
        F.transform(spans, count_new_words),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def _compute_minimizers(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per run of edges with the same minimizer (minimum half-window hash).

    Equal edges have equal minimizers, so an edge whose minimizer occurs in only one document
    cannot occur in another. There are about a quarter as many runs as edges.
    """
    half_width = (width + 1) // 2

    def find_minimizer_runs(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        rows, positions = words.windows(width)
        minimizers = window_hashes(words.hashes(), half_width)
        for _ in range(width - half_width):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        minimizers = minimizers[positions]
        run_starts = np.flatnonzero(run_start_mask(rows, minimizers))
        return {
            "minimizer": minimizers[run_starts].view(np.int64),
            "doc_id": batch["doc_id"].take(rows[run_starts]),
            "start": positions[run_starts] - words.offsets[rows[run_starts]],
            "edges": np.diff(run_starts, append=len(rows)),
        }

    schema = "minimizer long, doc_id long, start int, edges int"
    return map_batches(texts.select("doc_id", "text"), find_minimizer_runs, schema)


def _find_candidate_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the maximal runs of edges that pass the prefilter, each with its text and an ID."""
    is_shared = F.min("doc_id") < F.max("doc_id")
    runs = filter_groups(_compute_minimizers(texts, width), "minimizer", is_shared)
    # Pack each run's start and end into one long, which is cheap to collect and sort. Collecting a
    # set bounds the runs per ID by its longest text, however many rows share that ID.
    packed = (
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + F.col("edges")
    )
    grouped = runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(packed)).alias("runs")
    )
    per_document = materialize_stage(
        grouped.select("doc_id", *_merge_adjacent_runs(F.col("runs")))
    )

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        parent_rows = batch["starts"].value_parent_indices().to_numpy()
        starts, ends = (batch[name].flatten().to_numpy() for name in ("starts", "ends"))
        # Clip each run, since it may come from a longer text with the same ID.
        lengths = np.maximum(
            np.minimum(ends, words.counts[parent_rows] - width + 1) - starts, 0
        )
        is_edge = np.zeros(len(words.codes) + 1, bool)
        is_edge[concat_ranges(words.offsets[parent_rows] + starts, lengths)] = True
        segment_starts, ends = (
            np.flatnonzero(np.diff(is_edge, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(words.offsets, segment_starts, "right") - 1
        sizes = ends - segment_starts + width - 1
        return {
            **{key: batch[key].take(rows) for key in DOCUMENT_KEY},
            "start": segment_starts - words.offsets[rows],
            "text": words.spelled(segment_starts, sizes),
        }

    candidates = join_findings(texts, per_document, ["doc_id"], "inner")
    schema = "doc_id long, text_hash long, start int, text string"
    segments = map_batches(candidates, extract_segments, schema)
    return segments.withColumn("stretch", F.monotonically_increasing_id())


def _merge_adjacent_runs(runs: Column) -> tuple[Column, Column]:
    """Merge adjacent runs in a sorted array and return their `starts` and `ends`."""

    def start(run: Column) -> Column:
        return F.shiftright(run, 32).cast("int")

    def end(run: Column) -> Column:
        return run.bitwiseAND(0x7FFFFFFF).cast("int")

    first_runs = F.filter(
        runs, lambda run, i: ~start(run).eqNullSafe(end(F.get(runs, i - 1)))
    )
    last_runs = F.filter(
        runs, lambda run, i: ~end(run).eqNullSafe(start(F.get(runs, i + 1)))
    )
    return F.transform(first_runs, start).alias("starts"), F.transform(
        last_runs, end
    ).alias("ends")


def _extract_nodes(segments: DataFrame, width: int) -> DataFrame:
    """Return one row per node occurrence, with one hash of its incoming and outgoing edges."""

    def hash_nodes(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        rows, positions = words.windows(width - 1)
        offsets = positions - words.offsets[rows]
        is_interior = (offsets > 0) & (offsets + width <= words.counts[rows])
        edges = np.full(len(rows), _NO_EDGE, np.uint64)
        edges[is_interior] = window_hashes(hashes, width + 1)[
            positions[is_interior] - 1
        ]
        return {
            "node": window_hashes(hashes, width - 1)[positions].view(np.int64),
            "edges": edges.view(np.int64),
            "stretch": batch["stretch"].take(rows),
            "offset": offsets,
        }

    schema = "node long, edges long, stretch long, offset int"
    return map_batches(segments.select("stretch", "text"), hash_nodes, schema)


def _find_nonbranching_paths(segments: DataFrame, width: int) -> DataFrame:
    """Return one row per occurrence of a path between consecutive junctions.

    Node hash collisions create false junctions, which shorten paths but do not affect the result.
    """
    is_junction = (F.min("edges") != F.max("edges")) | (F.min("edges") == _NO_EDGE)
    junctions = filter_groups(_extract_nodes(segments, width), "node", is_junction)
    # A segment's junctions span all partitions, so partial aggregation would build many tiny lists.
    partitioned = junctions.repartition("stretch")
    split_points = partitioned.groupBy("stretch").agg(
        F.sort_array(F.collect_list("offset")).alias("cuts")
    )

    def split_into_paths(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(batch["text"])
        parent_rows = batch["cuts"].value_parent_indices().to_numpy()
        offsets = batch["cuts"].flatten().to_numpy()
        has_next = parent_rows[:-1] == parent_rows[1:]
        rows = parent_rows[:-1][has_next]
        path_offsets = offsets[:-1][has_next]
        sizes = np.diff(offsets)[has_next] + width - 1
        path_texts = words.spelled(words.offsets[rows] + path_offsets, sizes).cast(
            pa.binary()
        )
        starts = batch["start"].to_numpy()[rows] + path_offsets
        return {
            **{key: batch[key].take(rows) for key in DOCUMENT_KEY},
            "start": starts,
            "end": starts + sizes,
            "path": list(
                map(xxhash.xxh3_128_digest, path_texts.to_numpy(zero_copy_only=False))
            ),
        }

    schema = "doc_id long, text_hash long, start int, end int, path binary"
    return map_batches(
        segments.join(materialize_stage(split_points).rows, "stretch"),
        split_into_paths,
        schema,
    )


def _find_repeated_spans(paths: DataFrame) -> DataFrame:
    path_stats = paths.groupBy("path").agg(
        F.min(F.struct("doc_id", "start")).alias("source"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("occurrences"),
    )
    sources = path_stats.filter("source.doc_id < last_doc_id").selectExpr(
        "path",
        "occurrences",
        "source.doc_id AS source_doc_id",
        "source.start AS source_start",
    )
    duplicates = join_key_counts(paths, sources, "path").filter(
        "doc_id > source_doc_id"
    )
    ordered = F.sort_array(
        F.collect_set(F.struct("start", "end", "source_doc_id", "source_start"))
    )
    grouped = duplicates.groupBy(*DOCUMENT_KEY).agg(ordered.alias("paths"))
    return grouped.select(
        *DOCUMENT_KEY, _merge_overlapping_paths(F.col("paths")).alias("repeated_spans")
    )


def _merge_overlapping_paths(paths: Column) -> Column:
    """Merge overlapping paths that have the same source document and relative offset."""

    def is_boundary(left: Column, right: Column) -> Column:
        shifts = [path["source_start"] - path["start"] for path in (left, right)]
        is_aligned = (left["source_doc_id"] == right["source_doc_id"]) & (
            shifts[0] == shifts[1]
        )
        return ~(is_aligned & (right["start"] < left["end"])).eqNullSafe(True)

    first_paths = F.filter(
        paths, lambda path, i: is_boundary(F.get(paths, i - 1), path)
    )
    last_paths = F.filter(paths, lambda path, i: is_boundary(path, F.get(paths, i + 1)))
    return F.zip_with(
        first_paths, last_paths, lambda first, last: first.withField("end", last["end"])
    )
