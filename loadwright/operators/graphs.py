"""Equivalents of recursive SQL queries, using iterative joins that can double the depth covered each time.

Each iteration is materialized to scratch storage, so query plans stay small and losing an executor
only requires recomputing one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, xxhash64

from loadwright.functions.columns import column
from loadwright.scratch import Scratch

# Maximum number of 64-bit hashes to broadcast.
_MAX_BROADCAST_HASHES = 500_000


def flatten_hierarchy(
    nodes: DataFrame, key_col: str, parent_col: str, scratch: Scratch
) -> DataFrame:
    """Resolve each node to its root, returning the columns node, root, depth and outcome.

    ``key_col`` must be unique. The outcome is 'rooted' if following ``parent_col`` reaches a node
    with no parent, 'orphaned' if a referenced parent is missing and 'cyclic' if the path enters a
    cycle. Only rooted nodes have a root and a depth.

    Uses pointer jumping: in each iteration, unresolved nodes advance to the farthest known ancestor
    of their own farthest ancestor. If an iteration resolves no nodes, the rest are cyclic. A parent
    with many children skews only the left side of the join, which adaptive query execution splits.
    """
    current = nodes.select(
        column(key_col).alias("node"), column(parent_col).alias("parent")
    ).selectExpr(
        "node",
        "coalesce(parent, node) AS ancestor",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "if(parent IS NULL, 'rooted', NULL) AS outcome",
    )
    resolved_dfs = []
    while True:
        all_nodes = reduce(DataFrame.union, resolved_dfs, current)
        resolved_dfs.append(current.where("outcome IS NOT NULL"))
        advanced = (
            current.where("outcome IS NULL")
            .alias("low")
            .join(all_nodes.alias("high"), expr("low.ancestor = high.node"), "left")
            .selectExpr(
                "low.node",
                "high.ancestor",
                "low.depth + high.depth AS depth",
                "if(high.node IS NULL, 'orphaned', high.outcome) AS outcome",
            )
        )
        current, row_count, metrics = scratch.keep(advanced, settled=count("outcome"))
        if metrics["settled"] in (0, row_count):
            break
    return reduce(DataFrame.union, resolved_dfs, current).selectExpr(
        "node",
        "if(outcome = 'rooted', ancestor, NULL) AS root",
        "if(outcome = 'rooted', CAST(depth AS int), NULL) AS depth",
        "coalesce(outcome, 'cyclic') AS outcome",
    )


def find_shortest_paths(
    edges: DataFrame, source_col: str, target_col: str, scratch: Scratch
) -> DataFrame:
    """Return the shortest path length for every reachable pair of nodes, as origin, destination and hops.

    Once all paths of up to ``max_hops`` hops are known, every longer shortest path has a prefix of
    exactly that length. Each iteration extends those prefixes by the known paths of up to ``stride``
    hops. The stride increases only while the path count grows slowly, so a deep, sparse graph needs few
    iterations and a dense graph is never joined with its own transitive closure. A node is paired with
    itself only if it lies on a cycle.
    """
    unique_edges = edges.select(
        column(source_col).alias("origin"), column(target_col).alias("destination")
    ).distinct()
    new_paths, edge_count, _ = scratch.keep(unique_edges.withColumn("hops", lit(1)))
    paths = new_paths
    path_count = edge_count
    frontier_count = edge_count
    max_hops = stride = 1
    while frontier_count:
        if path_count <= 2 * max_hops * edge_count:
            stride = max_hops
        frontier = new_paths.where(f"hops = {max_hops}")
        paths_to_compare = paths
        if frontier_count <= min(_MAX_BROADCAST_HASHES, path_count // 4):
            # When only a few origins are still active, avoid reshuffling the paths of all the others.
            active_origins = broadcast(
                frontier.select(xxhash64("origin").alias("unfinished"))
            )
            paths_to_compare = paths.join(
                active_origins, xxhash64("origin") == col("unfinished"), "left_semi"
            )
        extended = (
            frontier.alias("head")
            .join(
                paths.where(f"hops <= {stride}").alias("tail"),
                expr("head.destination = tail.origin"),
            )
            .selectExpr(
                "head.origin", "tail.destination", "head.hops + tail.hops AS hops"
            )
        )
        shortest = (
            extended.union(paths_to_compare)
            .groupBy("origin", "destination")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths, new_count, metrics = scratch.keep(
            shortest.where(f"hops > {max_hops}"),
            longest=count_if(expr(f"hops = {max_hops + stride}")),
        )
        paths = paths.union(new_paths)
        path_count = path_count + new_count
        frontier_count = metrics["longest"]
        max_hops += stride
    return paths
