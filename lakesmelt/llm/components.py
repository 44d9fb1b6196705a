"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.arrays import mix64
from lakesmelt.llm.corpus import materialize_stage
from lakesmelt.operators.skew import lookup
from lakesmelt.operators.tally import Tally
from lakesmelt.scratch import Counted


def connected_components(edges: Counted, links_per_task: int = 500_000) -> Counted:
    """Label each `node` in the edges (`one`, `other`) with a representative `component` node.

    Edges are distributed round-robin into partitions of bounded size, so high-degree nodes do not
    cause skew. Each task contracts its local components. If tasks assign different roots to a node,
    those roots are connected in the next iteration. Each iteration picks roots in a new
    pseudo-random order, so even a long chain shrinks by a constant fraction.
    """
    edges_df, edge_count = edges
    mappings = []
    while edge_count or not mappings:
        partitioned_df = edges_df.repartition(
            max(math.ceil(edge_count / links_per_task), 1)
        )
        contracted_df = partitioned_df.mapInArrow(
            partial(_contract_edges, len(mappings)), "node long, root long"
        )
        nodes_df = contracted_df.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        counters = Tally()
        roots_df, node_count = materialize_stage(
            counters.watch(nodes_df, "links", F.sum(F.size("roots") - 1))
        )
        mappings.append(
            Counted(roots_df.selectExpr("node", "roots[0] AS component"), node_count)
        )
        edges_df = roots_df.selectExpr(
            "roots[0] AS one", "explode(roots) AS other"
        ).filter("one <> other")
        edge_count = counters.totals()["links"]
    components = mappings.pop()
    for mapping_df, node_count in reversed(mappings):
        components = materialize_stage(
            relabel_nodes(mapping_df, "component", components.rows, node_count)
        )
    return components


def _contract_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression, rooting each component at its lowest-hash node."""
    edge_arrays = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()], 1)
        for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays).ravel()
    _, first_indices, ranks = np.unique(
        mix64(endpoints.view(np.uint64) + seed), True, True
    )
    parents = np.arange(len(first_indices))
    edges = ranks.reshape(-1, 2)
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch(
        {"node": endpoints[first_indices], "root": endpoints[first_indices][parents]}
    )


def relabel_nodes(
    df: DataFrame, column: str, components_df: DataFrame, row_count: int
) -> DataFrame:
    """Replace the node ids in `column` with component ids, leaving unmatched nodes unchanged."""
    mapping_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("moved_to")
    )
    joined_df = lookup(df, mapping_df, [column], max_key_rows=row_count)
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
