"""Iterative graph algorithms built on joins and aggregations. A directed edge is a row ``node, parent, length``.

Each iteration is materialized in the shared scratch directory. This truncates the lineage and gives each join
two inputs with size statistics, so Spark can broadcast a small side, or split skewed partitions if neither is small.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.dataframes import union_all
from coinwake.functions.pointers import follow_nearby
from coinwake.operators.pinned import pinned
from coinwake.scratch import materialize, materialize_with_metric

# Each pointer-jumping pass multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 3
# Add shortcut edges if a search has not converged after this many passes.
_PASSES_BEFORE_SHORTCUTS = 12
# Compact a search's per-pass results once there are more than this many.
_MAX_PARTITIONS = 16


def compress_paths(edges: DataFrame, near: str) -> DataFrame:
    """Apply path compression within each partition. Each node must have at most one outgoing edge.

    ``near`` names a column in which a node is usually close to its parent, such as a log offset. Edges are
    range-partitioned on it, so most of a chain is handled by one task and few further passes are needed.
    """
    partitioned = (
        edges.repartitionByRange(near)
        .sortWithinPartitions(near)
        .select("node", "parent", "length")
    )
    return partitioned.mapInArrow(follow_nearby, partitioned.schema)


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` using pointer jumping. Each node must have at most one outgoing edge.

    A root is a parent with no outgoing edge. Roots are omitted, as are nodes in or leading into a cycle.
    """
    pending = materialize(
        edges.selectExpr("node", "parent AS root", "length AS depth", "false AS done")
    )
    resolved = []
    while True:
        # A tree's shallowest pending node always resolves, so if a pass resolves nothing, only cycles remain.
        updated, should_continue = materialize_with_metric(
            _jump_pointers(pending, union_all([pending, *resolved])),
            "bool_or(done) AND NOT bool_and(done)",
        )
        resolved.append(updated.filter("done"))
        if not should_continue:
            return union_all(resolved).drop("done")
        pending = updated.filter("NOT done")


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each pending node's ``root`` along the pointers, and mark it ``done`` once it reaches a root."""
    ancestors = pointers.selectExpr("node AS via", "struct(root, depth, done) AS above")
    for _ in range(_JUMPS_PER_PASS):
        # Resolved nodes join on their own ID to avoid skew on the root of a large tree.
        pending = pending.join(
            ancestors, F.expr("via = if(done, node, root)"), "left"
        ).selectExpr(
            "node",
            "if(done OR above IS NULL, root, above.root) AS root",
            "if(done OR above IS NULL, depth, depth + above.depth) AS depth",
            "done OR above IS NULL OR above.done AS done",
        )
    return pending


def with_ancestors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct ``node`` values and all their ancestors along the edges of a forest."""
    edges = materialize(edges)
    has_edges = True
    while has_edges:
        parent_edges = edges.selectExpr("node AS parent", "parent AS grandparent")
        paths = edges.selectExpr("node", "parent", "array(parent) AS passed")
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(parent_edges, "parent", "left").selectExpr(
                "node",
                "grandparent AS parent",
                "passed || array(grandparent) AS passed",
            )
        paths, has_edges = materialize_with_metric(paths, "count(parent) > 0")
        ancestors = paths.join(nodes, "node", "left_semi").selectExpr(
            "explode(array_compact(passed)) AS node"
        )
        nodes = materialize(nodes.unionByName(ancestors).distinct())
        edges = paths.select("node", "parent").dropna()
    return nodes


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, hops, source`` for the ``node`` values in ``sources`` and all their descendants.

    ``hops`` is the shortest distance from any source, and ties go to the smallest ``source``. Each pass
    extends only the paths improved by the previous pass. If the search is slow to converge, shortcut edges of
    doubling length are added along each node's maximum parent, so a deep chain takes logarithmic time. Edges and
    shortcuts are partitioned once, and only the frontier is shuffled.
    """
    edges, edge_count = materialize_with_metric(
        edges.select("node", "parent", "length"), "count(*)"
    )
    frontier, frontier_size = materialize_with_metric(
        sources.selectExpr("node", "struct(0L AS hops, node AS source) AS path"),
        "count(*)",
    )
    known_paths, pass_count = [frontier], 0
    with ExitStack() as stack:
        edge_joins = [stack.enter_context(pinned(edges, "parent"))]
        while frontier_size:
            pass_count += 1
            if pass_count == _PASSES_BEFORE_SHORTCUTS + 1:
                edge_joins.append(
                    stack.enter_context(
                        pinned(
                            _build_shortcut_edges(edges, edge_count.bit_length()),
                            "parent",
                        )
                    )
                )
            if len(known_paths) > _MAX_PARTITIONS:
                known_paths = [
                    materialize(_keep_shortest_paths(union_all(known_paths)))
                ]
            frontier, frontier_size = materialize_with_metric(
                _relax_frontier(frontier, edge_joins, union_all(known_paths)),
                "count(*)",
            )
            known_paths.append(frontier)
    return _keep_shortest_paths(union_all(known_paths)).select("node", "path.*")


def _build_shortcut_edges(edges: DataFrame, max_levels: int) -> DataFrame:
    """Return shortcut edges spanning 2, 4, 8 and more hops along each node's maximum parent."""
    level = edges.groupBy("node").agg(
        F.expr("max(parent) AS parent"), F.expr("max_by(length, parent) AS length")
    )
    levels, has_edges = [], True
    while has_edges and len(levels) < max_levels:
        level, has_edges = materialize_with_metric(
            _build_two_hop_edges(level), "count(*) > 0"
        )
        levels.append(level)
    return union_all(levels)


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    """Return an edge from each node of a forest to its grandparent."""
    parent_edges = edges.selectExpr(
        "node AS parent", "parent AS grandparent", "length AS further"
    )
    return edges.join(parent_edges, "parent").selectExpr(
        "node", "grandparent AS parent", "length + further AS length"
    )


def _relax_frontier(
    frontier: DataFrame,
    edge_joins: list[Callable[..., DataFrame]],
    known_paths: DataFrame,
) -> DataFrame:
    """Extend each frontier path by one edge, and keep those that improve on every known path to their node."""
    candidates = union_all(
        join(frontier.withColumnRenamed("node", "parent")) for join in edge_joins
    ).selectExpr(
        "node", "struct(path.hops + length AS hops, path.source AS source) AS path"
    )
    known = known_paths.toDF("known_node", "known_path")
    return _keep_shortest_paths(candidates).join(
        known, F.expr("node = known_node AND known_path <= path"), "left_anti"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("path").alias("path"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for edges ``a, b``, where ``root`` is the smallest node in the connected component.

    Roots have no row of their own. Each pass links every node to the minimum of its smaller neighbours and
    contracts the resulting trees, which at least halves the number of connected nodes every two passes.
    """
    edges, _ = _canonicalize_edges(edges)
    root_mappings = []
    while True:
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        root_mappings.append(
            find_roots(parents.selectExpr("*", "1L AS length")).drop("depth")
        )
        edges, edge_count = _canonicalize_edges(
            _relabel(_relabel(edges, "a", root_mappings[-1]), "b", root_mappings[-1])
        )
        if not edge_count:
            return reduce(
                lambda acc, mapping: _relabel(mapping, "root", acc).unionByName(acc),
                reversed(root_mappings),
            )


def _canonicalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, orient edges so that ``a > b`` and deduplicate. Return the materialized edges and count."""
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    return materialize_with_metric(distinct_edges, "count(*)")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots."""
    joined = df.join(
        roots.toDF("old_label", "new_label"),
        F.col(column) == F.col("old_label"),
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )
