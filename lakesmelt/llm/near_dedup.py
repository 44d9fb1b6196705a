"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

1. Texts with identical shingles are collapsed into a single node.
2. Nodes whose signatures match in a band are assigned to the same bucket.
3. Each member is verified against its bucket's pivot, which connects most of a near-duplicate
   cluster in time linear in its size.
4. A bucket whose non-pivot members still span several components may contain more edges. These
   members are compared in bounded-size tiles, which emit only edges that merge two components.
   If that would take many tiles, members with too little overlap with other components (such as
   texts that share only a common passage) are pruned first. As a result, no bucket is truncated
   or exploded into all its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import to_list_array, mix64, offsets_to_row_indices
from lakesmelt.llm.components import connected_components, relabel_nodes
from lakesmelt.llm.corpus import (
    DOCUMENT_KEY,
    Columns,
    filter_groups,
    join_key_counts,
    select_keyed_texts,
    map_batches,
    materialize_stage,
    text_or_empty,
    join_findings,
)
from lakesmelt.llm.probminhash import Shingles
from lakesmelt.operators.skew import find_hot_keys, lookup
from lakesmelt.scratch import Counted, scratch_scope

# Skip verifying pairs whose estimated similarity is this many standard errors below the threshold.
_ESTIMATE_SLACK = 6

# Approximate maximum number of texts and bytes on each side of a tile.
_TILE_TEXTS, _TILE_BYTES = 512, 2 * 1024**2

# Floating-point tolerance, so that pairs exactly at the threshold still match.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH banding parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 17,000 at the threshold
    and 1 in 4 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `class_id` and `class_size` for each input row.

    Two texts are connected if the probability Jaccard similarity of their frequency-weighted
    shingles is at least the threshold. Each connected component is a cluster, and its `class_id`
    is its smallest `doc_id`.

    Null texts and texts with no words are duplicates of each other, and there is no text length
    limit. Rows that share an id are each clustered by their own text. A cluster with only null ids
    has a null `class_id`. Other columns are ignored, and empty input produces empty output.
    """
    with scratch_scope():
        members = _cluster_documents(docs, similarity).withColumn(
            "class_id", F.col("first.doc_id")
        )
        clusters = members.select(*DOCUMENT_KEY, "class_id", "class_size")
        return materialize_stage(clusters, lasting=True).rows


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `near_duplicate_classes` cluster, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    then by a hash of the whole row.
    """
    is_first = F.expr("doc_id <=> first.doc_id AND text_hash = first.text_hash").alias(
        "is_first"
    )
    with scratch_scope():
        keys = (
            _cluster_documents(docs, similarity)
            .groupBy(*DOCUMENT_KEY, is_first)
            .count()
        )
        duplicate_keys = materialize_stage(
            keys.filter("NOT is_first OR count > 1"), lasting=True
        )
    unique_docs = join_findings(docs, duplicate_keys, how="anti")
    tied_keys = materialize_stage(
        duplicate_keys.rows.filter("is_first").select(*DOCUMENT_KEY), lasting=True
    )
    if not tied_keys.row_count:
        return unique_docs
    row = F.struct("*")
    tied_groups = join_findings(docs, tied_keys, how="inner").groupBy(
        "doc_id", F.xxhash64("text")
    )
    representatives = tied_groups.agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    )
    return unique_docs.union(representatives.select("row.*"))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, its cluster representative's key (`first`) and the `class_size`."""
    signatures, row_count = materialize_stage(_compute_signatures(docs, similarity))
    content_groups = signatures.groupBy("content").agg(
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        F.count("*").alias("occurrences"),
    )
    rows = join_key_counts(signatures, content_groups, "content")
    members = materialize_stage(_get_bucket_members(rows.filter("row = node")))
    candidate_ids = members.rows.select(F.col("node").alias("row")).distinct()
    candidates = materialize_stage(
        _join_texts(docs, signatures.join(candidate_ids, "row"))
    ).rows

    components = connected_components(
        _find_pivot_edges(members.rows, candidates, similarity)
    )
    non_pivots = members.rows.filter("node <> pivot").selectExpr(
        "bucket", "node", "node AS component"
    )
    non_pivots = relabel_nodes(
        non_pivots, "component", components.rows, members.row_count
    )
    unresolved = materialize_stage(
        filter_groups(non_pivots, "bucket", _spans_components())
    )
    if unresolved.row_count:
        edges, edge_count = _find_remaining_edges(
            unresolved.rows, candidates, similarity
        )
        all_edges = Counted(
            edges.union(components.rows), edge_count + components.row_count
        )
        components = connected_components(all_edges)

    rows = rows.select(*DOCUMENT_KEY, "node")
    rows = materialize_stage(
        relabel_nodes(rows, "node", components.rows, row_count)
    ).rows
    clusters = rows.groupBy("node").agg(
        F.min(F.struct(F.isnull("doc_id").alias("is_last"), *DOCUMENT_KEY)).alias(
            "first"
        ),
        F.count("*").alias("class_size"),
        F.count("*").alias("occurrences"),
    )
    return join_key_counts(rows, clusters, "node")


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's id, content digest, LSH buckets and sketch (one byte per register)."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        registers = shingles.signatures(similarity.registers)
        hashes = mix64(registers + np.arange(similarity.registers, dtype=np.uint64))
        buckets = (
            hashes.reshape(-1, similarity.band_registers).sum(axis=1).view(np.int64)
        )
        return {
            **{key: batch[key] for key in DOCUMENT_KEY},
            "content": [shingles.digest(row) for row in range(len(shingles))],
            "buckets": to_list_array(
                np.arange(len(shingles) + 1) * similarity.bands, buckets
            ),
            "sketch": [row.tobytes() for row in hashes.astype(np.uint8)],
        }

    schema = "doc_id long, text_hash long, content binary, buckets array<long>, sketch binary"
    signatures = map_batches(select_keyed_texts(docs), hash_batch, schema)
    return signatures.withColumn("row", F.monotonically_increasing_id())


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two nodes, each with its bucket's `pivot`.

    The pivot is the member with the most exact duplicates, as it is most likely the original. Ties
    are broken consistently across buckets, so the bands mostly generate the same candidate pairs.
    """
    priority = F.col("copies") + F.hash("node") / 2.0**33
    members = nodes.select(
        "node", priority.alias("standing"), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.max_by("node", "standing").alias("pivot"), F.count("*").alias("occurrences")
    )
    return join_key_counts(
        members.drop("standing"), buckets.filter("occurrences > 1"), "bucket"
    )


def _join_texts(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Join signature rows to their texts, returning `node`, `sketch`, `text` and size in `bytes`."""
    keys = materialize_stage(signed.select(*DOCUMENT_KEY, "row"))
    texts = join_findings(docs.select("doc_id", "text"), keys, how="inner")
    texts = texts.select("row", text_or_empty().alias("text")).dropDuplicates(["row"])
    joined = texts.join(signed.select("row", "sketch"), "row")
    return joined.selectExpr(
        "row AS node", "sketch", "text", "octet_length(text) AS bytes"
    )


def _find_pivot_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> Counted:
    """Pair members with their pivots, then filter by estimated and finally exact similarity."""
    threshold = similarity.threshold
    sketch_size = similarity.registers
    min_estimate = (
        threshold - _ESTIMATE_SLACK * (threshold * (1 - threshold) / sketch_size) ** 0.5
    )

    def prefilter_pairs(batch: pa.RecordBatch) -> Columns:
        left, right = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(
                -1, sketch_size
            )
            for name in ("one_sketch", "other_sketch")
        )
        is_candidate = (left == right).mean(axis=1) >= min_estimate
        return {side: batch[side].filter(is_candidate) for side in ("one", "other")}

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        texts = pa.concat_arrays(
            [batch["one_text"], batch["other_text"]]
        ).dictionary_encode()
        shingles = Shingles.of(texts.dictionary, similarity.shingle_words)
        scores = map(shingles.similarity, *texts.indices.to_numpy().reshape(2, -1))
        is_match = np.fromiter(scores, float) >= threshold - _ROUNDING
        return {side: batch[side].filter(is_match) for side in ("one", "other")}

    candidate_pairs = members.filter("node <> pivot").selectExpr(
        "node AS one", "pivot AS other"
    )
    pairs = materialize_stage(candidate_pairs.distinct())
    for column, filter_fn in (("sketch", prefilter_pairs), ("text", verify_pairs)):
        rows = pairs.rows
        for side in ("other", "one"):
            values = candidates.selectExpr(
                f"node AS {side}", f"{column} AS {side}_{column}"
            )
            hot_keys = find_hot_keys(pairs.rows, [side], pairs.row_count)
            rows = lookup(rows, values, [side], "inner", hot=hot_keys)
        pairs = materialize_stage(map_batches(rows, filter_fn, "one long, other long"))
    return pairs


def _find_remaining_edges(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> Counted:
    """Find edges between components that share a bucket but were not connected through a pivot."""
    blocked = _add_block_counts(
        members.join(candidates.select("node", "bytes"), "node")
    )
    oversized = blocked.filter("stray_blocks > 1").select(
        "bucket", "node", "component", "bytes"
    )
    if not oversized.isEmpty():
        nodes = oversized.select("node", "component").distinct()
        texts = materialize_stage(
            nodes.join(candidates.select("node", "text"), "node")
        ).rows
        linkable = materialize_stage(
            oversized.join(_filter_linkable_nodes(texts, similarity), "node")
        ).rows
        blocked = blocked.filter("stray_blocks = 1").unionByName(
            _add_block_counts(linkable)
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_stray", "descending")])
        num_left = int(np.count_nonzero(tile["is_stray"].to_numpy()))
        shingles = Shingles.of(tile["text"].combine_chunks(), similarity.shingle_words)
        is_candidate = (
            shingles.similarity_bounds(num_left) >= similarity.threshold - _ROUNDING
        )
        components = tile["component"].to_numpy().copy()
        edges = []
        for left in np.flatnonzero(is_candidate.any(axis=1)):
            needs_check = is_candidate[left] & (
                components[num_left:] != components[left]
            )
            for right in num_left + np.flatnonzero(needs_check):
                if components[left] == components[right]:
                    continue
                if shingles.similarity(left, right) >= similarity.threshold - _ROUNDING:
                    edges.append((components[left], components[right]))
                    components[components == components[left]] = components[right]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    assignments = _assign_tiles(blocked).join(candidates.select("node", "text"), "node")
    tiles = assignments.groupBy("bucket", "stray_block", "block")
    return materialize_stage(
        tiles.applyInArrow(find_tile_edges, "one long, other long").distinct()
    )


def _spans_components() -> Column:
    return F.min("component") < F.max("component")


def _filter_linkable_nodes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep nodes that share enough shingle weight with other components to reach the threshold.

    A pair's similarity is bounded above by the fraction of either text's weight on shared shingles.
    """

    def compute_shingle_weights(batch: pa.RecordBatch) -> Columns:
        shingles = Shingles.of(batch["text"], similarity.shingle_words)
        row_indices = offsets_to_row_indices(shingles.offsets)
        return {
            "node": batch["node"].take(row_indices),
            "component": batch["component"].take(row_indices),
            "shingle": shingles.hashes.view(np.int64),
            "share": shingles.shares(),
        }

    schema = "node long, component long, shingle long, share double"
    shingle_weights = map_batches(nodes, compute_shingle_weights, schema)
    shared_shingles = filter_groups(shingle_weights, "shingle", _spans_components())
    overlap = shared_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    return overlap.filter(F.col("share") >= similarity.threshold - _ROUNDING).select(
        "node"
    )


def _add_block_counts(members: DataFrame) -> DataFrame:
    """Add each bucket's block counts: `blocks` for all members, `stray_blocks` for non-main ones.

    `main` is the bucket's largest component, whose members need not be compared with each other.
    Buckets from different bands often have identical members, so they are deduplicated.
    """

    def count_blocks(num_texts: Column, num_bytes: Column) -> Column:
        return F.ceil(F.greatest(num_texts / _TILE_TEXTS, num_bytes / _TILE_BYTES))

    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("texts"),
        F.sum("bytes").alias("bytes"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    main = F.max(F.struct("texts", "bytes", "component"))
    num_texts = F.sum("texts")
    num_bytes = F.sum("bytes")
    buckets = component_stats.groupBy("bucket").agg(
        main["component"].alias("main"),
        count_blocks(num_texts, num_bytes).alias("blocks"),
        count_blocks(num_texts - main["texts"], num_bytes - main["bytes"]).alias(
            "stray_blocks"
        ),
        num_texts.alias("occurrences"),
        F.bit_xor("roster").alias("roster"),
    )
    distinct_buckets = (
        buckets.filter("stray_blocks > 0").dropDuplicates(["roster"]).drop("roster")
    )
    return materialize_stage(join_key_counts(members, distinct_buckets, "bucket")).rows


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so each member outside `main` shares a tile with every member of its bucket."""

    def replicate(rows: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        return rows.select(
            "bucket",
            "node",
            "component",
            F.lit(hashed_col == "stray_block").alias("is_stray"),
            F.pmod(F.xxhash64("node"), F.col(f"{hashed_col}s")).alias(hashed_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{exploded_col}s") - 1)).alias(
                exploded_col
            ),
        )

    left_side = replicate(members.filter("component <> main"), "stray_block", "block")
    return left_side.unionByName(replicate(members, "block", "stray_block"))
