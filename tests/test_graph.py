"""Tests comparing graph algorithms with brute-force results on graphs with long chains, hubs and cycles."""

import random

import pytest

from coinwake.operators.graph import (
    find_roots,
    find_connected_components,
    find_nearest_sources,
    compress_paths,
    with_ancestors,
)
from coinwake.schemas import LONG, struct
from tests.support import frame, collect_sorted_values


def table(spark, columns: str, rows):
    names = columns.split()
    return frame(
        spark,
        (dict(zip(names, row, strict=True)) for row in rows),
        struct(**dict.fromkeys(names, LONG)),
    )


def create_unit_edges_df(spark, pairs):
    return (
        table(spark, "node parent", pairs).selectExpr("*", "1L AS length").coalesce(2)
    )


@pytest.fixture(scope="module")
def forest() -> dict[int, int]:
    """Return a node-to-parent map: a 300-edge chain with branches, a star, a self-loop, and a cycle with a long tail."""
    rng = random.Random(1)
    chain = {node: node - 1 for node in range(1, 301)}
    branches = {node: rng.randrange(node) for node in range(301, 400)}
    star = dict.fromkeys(range(501, 700), 500)
    cycles = {800: 800, 900: 903} | {node: node - 1 for node in range(901, 960)}
    return chain | branches | star | cycles


def find_path_to_root(parents: dict[int, int], node: int) -> list[int] | None:
    path = [node]
    while path[-1] in parents:
        if len(path) > len(parents):
            return None
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("shortened", [False, True])
def test_find_roots_resolves_each_root_and_excludes_cycles(
    spark, forest, many_slices, shortened
):
    edges_df = create_unit_edges_df(spark, forest.items())
    expected = sorted(
        (node, path[-1], len(path) - 1)
        for node in forest
        if (path := find_path_to_root(forest, node))
    )
    assert (
        collect_sorted_values(
            find_roots(compress_paths(edges_df, "node") if shortened else edges_df),
            "node",
            "root",
            "depth",
        )
        == expected
    )


def test_finds_ancestors_at_any_depth(spark, forest):
    edges_df = table(
        spark, "node parent", (edge for edge in forest.items() if edge[0] < 800)
    )
    start_nodes = [70, 399, 501, 501, 5000]
    result_df = with_ancestors(table(spark, "node", zip(start_nodes)), edges_df)
    assert collect_sorted_values(result_df, "node") == sorted(
        {node for start in start_nodes for node in find_path_to_root(forest, start)}
    )


def test_path_compression_preserves_nearest_source(spark):
    rng = random.Random(2)
    edges = [(node, node - 1) for node in range(1, 400)] + [
        (5, 9),
        (390, 200),
        (390, 200),
        (300, 300),
        (1001, 1000),
    ]
    edges += [
        (node, node - rng.randrange(2, 9)) for node in rng.sample(range(10, 400), 8)
    ]
    edges += [(40, 600), (40, 500)]
    expected = frontier = {source: (0, source) for source in (0, 500, 600)}
    while frontier:
        candidates = sorted(
            ((frontier[parent], node) for node, parent in edges if parent in frontier),
            reverse=True,
        )
        frontier = {
            node: (hops + 1, source)
            for (hops, source), node in candidates
            if node not in expected
        }
        expected = expected | frontier

    result_df = find_nearest_sources(
        table(spark, "node", zip([0, 500, 600])), create_unit_edges_df(spark, edges)
    )
    assert collect_sorted_values(result_df, "node", "hops", "source") == sorted(
        (node, *path) for node, path in expected.items()
    )


def test_connected_components_use_minimum_node_as_root(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 700)
    path = nodes[:400]
    star = nodes[400:650]
    ring = nodes[650:]
    edges = [*zip(path, path[1:], strict=False), *((max(star), node) for node in star)]
    edges += [*zip(ring, ring[1:] + ring[:1], strict=True), (-1, -1)]

    expected = sorted(
        (node, min(component))
        for component in (path, star, ring)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_values(
            find_connected_components(table(spark, "a b", edges)), "node", "root"
        )
        == expected
    )
