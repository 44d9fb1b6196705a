"""Reachability in a directed graph, given as an edge list with `origin` and `target` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.skew import HotKeys, find_hot_keys
from lakesmelt.scratch import Counted, materialized

# Number of hops the breadth-first search takes between checkpoints.
_HOPS_PER_PASS = 4


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the minimum `hops`.

    Once all distances up to n are known, any longer shortest path of up to 2n hops is a path of
    exactly n hops followed by a known path. Each iteration therefore doubles the search depth, so
    even deep graphs need few iterations. The search terminates on cyclic graphs because known
    pairs never re-enter the frontier.
    """
    paths, frontier_size = _build_one_hop_paths(edges)
    frontier = paths
    depth = 1
    path_count = frontier_size
    while frontier_size:
        longest = frontier.filter(F.col("hops") == depth)
        extended = _extend_paths(
            longest, paths, _find_hot_nodes(longest, paths, frontier_size * path_count)
        )
        frontier, frontier_size = materialized(
            _keep_shortest_paths(paths, extended).filter(F.col("hops") > depth)
        )
        paths = paths.unionByName(frontier)
        depth = 2 * depth
        path_count = path_count + frontier_size
    return paths


def find_reachable_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `target` reachable from each `origin`, itself included, with the minimum `hops`.

    Only paths from the given origins are traversed, so the cost scales with the result rather
    than with the full transitive closure.
    """
    one_hop_paths, edge_count = _build_one_hop_paths(edges)
    start_nodes = origins.select("origin").distinct()
    paths, frontier_size = materialized(
        start_nodes.selectExpr("origin", "origin AS target", "0 AS hops")
    )
    # In the worst case, every origin reaches a node and follows each of its outgoing edges.
    fan_out = one_hop_paths.select(
        F.col("origin").alias("via"), F.lit(frontier_size).alias("paths")
    )
    hot_outbound = find_hot_keys(
        fan_out, ["via"], frontier_size * edge_count, weight="paths"
    )
    frontier = paths
    depth = 0
    origin_count = frontier_size
    while frontier_size:
        levels = [frontier.filter(F.col("hops") == depth)]
        for _ in range(_HOPS_PER_PASS):
            endpoints = levels[-1].select(F.col("target").alias("via"))
            hot_inbound = find_hot_keys(endpoints, ["via"], origin_count)
            hot_nodes = HotKeys(["via"], {**hot_inbound.tasks, **hot_outbound.tasks})
            levels.append(
                _keep_shortest_paths(
                    _extend_paths(levels[-1], one_hop_paths, hot_nodes)
                )
            )
        frontier, frontier_size = materialized(
            _keep_shortest_paths(paths, *levels[1:]).filter(F.col("hops") > depth)
        )
        paths = paths.unionByName(frontier)
        depth = depth + _HOPS_PER_PASS
    return paths


def _build_one_hop_paths(edges: DataFrame) -> Counted:
    distinct_edges = (
        edges.filter("origin <> target").select("origin", "target").distinct()
    )
    return materialized(distinct_edges.withColumn("hops", F.lit(1)))


def _find_hot_nodes(paths: DataFrame, next_paths: DataFrame, max_pairs: int) -> HotKeys:
    """Find nodes whose join output (incoming times outgoing paths) is too large for one task."""
    endpoints = paths.selectExpr("target AS via", "true AS arrives")
    endpoints = endpoints.union(next_paths.selectExpr("origin", "false"))
    pair_count = F.count_if("arrives") * F.count_if(~F.col("arrives"))
    return find_hot_keys(
        endpoints.groupBy("via").agg(pair_count.alias("pairs")),
        ["via"],
        max_pairs,
        "pairs",
    )


def _extend_paths(
    paths: DataFrame, next_paths: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Extend each path with every path in `next_paths` that starts at its target."""
    left = paths.selectExpr("origin", "target AS via", "hops")
    right = next_paths.selectExpr("origin AS via", "target", "hops AS more")
    join_keys = ["via"]
    if hot_nodes:
        join_keys.append("salt")
        left = left.withColumn(
            "salt", F.pmod(F.xxhash64("origin"), hot_nodes.task_count)
        )
        right = right.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), hot_nodes.task_count - 1))
        )
        # AQE sizes partitions by input, so it would coalesce a hot node's small salted partitions.
        num_partitions = int(
            paths.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        left = left.repartition(num_partitions, *join_keys)
        right = right.hint("shuffle_hash")
    joined_df = left.join(right, join_keys).filter("origin <> target")
    return joined_df.selectExpr("origin", "target", "hops + more AS hops")


def _keep_shortest_paths(*paths: DataFrame) -> DataFrame:
    return (
        union_by_name(*paths)
        .groupBy("origin", "target")
        .agg(F.min("hops").alias("hops"))
    )
