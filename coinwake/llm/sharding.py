"""Partition documents into size-balanced shards with a k-d tree, co-locating documents with similar metadata.

Each node is split along its widest dimension at the byte-weighted median. A node with an odd number of leaves is
split at the quantile that gives each leaf an equal share. All medians in a level are computed together by iterative
histogram refinement, so input rows are never shuffled and only histogram bins are collected to the driver.

A hash of the row ID breaks ties in every dimension, so even a skewed value, such as a source with a third of all
rows, can be split evenly.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coinwake.llm.steps import unique_column_name, store
from coinwake.operators.ordered import scan_rows, total
from coinwake.scratch import temporary_steps

# Quantization steps per dimension. A key holds the quantized value in its high bits, above a 32-bit tiebreaker.
_QUANTIZATION_STEPS = 1 << 24
# Total bins shared by all histograms in one pass, and the minimum per histogram.
_BINS, _LEAST_BINS = 1 << 14, 16


@dataclass(frozen=True)
class KdTree:
    """A k-d tree that maps rows to shards. ``keys`` computes a row's key in each dimension.

    A node's ID is its first shard number. ``levels`` lists the splits at each depth: a row in ``node`` moves to node
    ``right`` if its key in ``dimension`` exceeds ``cut``. There are at most ``shards - 1`` splits, which bounds the
    broadcast size.
    """

    keys: Column
    levels: tuple[list[dict[str, int]], ...] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column without a shuffle. ``df`` must have the columns the tree was fitted on."""
        keys_col, node_col, split_col = (
            unique_column_name(df, name) for name in ("keys", "node", "split")
        )
        df = df.withColumns({keys_col: self.keys, node_col: F.lit(0).cast("long")})
        for depth, level in enumerate(self.levels):
            if depth == 0:
                df = df.withColumn(
                    split_col,
                    F.struct(
                        *(F.lit(value).alias(name) for name, value in level[0].items())
                    ),
                )
            else:
                splits = _build_lookup_table(df, level).select(
                    F.struct("*").alias(split_col)
                )
                df = df.join(splits, F.expr(f"{node_col} = {split_col}.node"), "left")
            goes_right = f"{node_col} = {split_col}.node AND get({keys_col}, int({split_col}.dimension)) > {split_col}.cut"
            df = df.withColumn(
                node_col, F.expr(f"if({goes_right}, {split_col}.right, {node_col})")
            ).drop(split_col)
        return df.withColumn("shard", F.col(node_col).cast("int")).drop(
            keys_col, node_col
        )


def fit_kd_tree(
    df: DataFrame,
    dimensions: Sequence[Column],
    row_bytes: Column,
    shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = 0.002,
) -> KdTree:
    """Fit a tree that splits ``df`` into either ``shards`` shards or shards of about ``target_bytes`` each.

    ``df`` must have a ``doc_id`` column. Numeric dimensions are min-max scaled, with null and non-finite values sorted
    first. Other dimensions are categorical, with equal values kept adjacent. Null or negative sizes count as 0.
    A split point deviates from its median by at most half a row, or by ``tolerance`` times the shard size. Rows with
    the same ID and dimension values go to the same shard. Some shards stay empty if there are too few rows or if a
    row is larger than a shard.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give a dimension, and a positive value for either shards or target_bytes"
        )
    keys = _build_dimension_keys(df, dimensions)
    weight = F.greatest(row_bytes, F.lit(0)).cast("long").alias("size")
    with temporary_steps(df.sparkSession):
        points = store(df.select(keys.alias("keys"), weight, F.lit(0).alias("shard")))
        total_bytes = points.agg(F.sum("size")).first()[0] or 0
        shards = shards or max(ceil(total_bytes / target_bytes), 1)
        tree, leaf_counts, assigned_points = KdTree(F.col("keys")), {0: shards}, points
        while searches := _find_widest_dimensions(assigned_points, leaf_counts):
            split_keys = _find_weighted_quantiles(
                assigned_points, searches, tolerance * total_bytes / shards
            )
            level = []
            for search in searches:
                node, n_left = search["node"], leaf_counts[search["node"]] // 2
                level.append(
                    {
                        "node": node,
                        "dimension": search["dimension"],
                        "cut": split_keys[node],
                        "right": node + n_left,
                    }
                )
                leaf_counts |= {node: n_left, node + n_left: leaf_counts[node] - n_left}
            tree = replace(tree, levels=(*tree.levels, level))
            assigned_points = tree.assign(points)
    return replace(tree, keys=keys)


def with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``, the zero-based row number per ``shard`` in ``doc_id`` order. No task processes a whole shard."""
    packed = df.select("shard", "doc_id", F.struct("*").alias("row"))
    numbered = scan_rows(packed, ["shard"], ["doc_id"], place=total("1L"))
    rank_col = unique_column_name(df, "place")
    return (
        numbered.select("row.*", F.col("place").alias(rank_col))
        .withColumn("slot", F.col(rank_col) - 1)
        .drop(rank_col)
    )


def write_shards(docs: DataFrame, tree: KdTree, output_dir: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard."""
    tree.assign(docs).hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )


def _build_lookup_table(df: DataFrame, entries: list[dict]) -> DataFrame:
    """Build a broadcast lookup table to join with ``df``. It has at most one entry per shard."""
    return F.broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(entries)))


def _build_dimension_keys(df: DataFrame, dimensions: Sequence[Column]) -> Column:
    """Return an array of non-negative integer keys, one per dimension, scaled so their ranges are comparable."""
    quantized = []
    for value, field in zip(dimensions, df.select(*dimensions).schema):
        if isinstance(field.dataType, NumericType):
            # Halve the values so that subtracting any two finite values cannot overflow.
            finite = F.when(
                F.abs(value.cast("double")) < float("inf"), value.cast("double") / 2
            )
            low, high = df.agg(
                F.zeroifnull(F.min(finite)), F.zeroifnull(F.max(finite))
            ).first()
            scaled = F.least(
                F.greatest((finite - low) / (high - low or 1.0), F.lit(0.0)), F.lit(1.0)
            )
            quantized.append(
                F.when(
                    finite.isNotNull(), 1 + F.floor(scaled * (_QUANTIZATION_STEPS - 2))
                ).otherwise(0)
            )
        else:
            quantized.append(F.pmod(F.xxhash64(value), F.lit(_QUANTIZATION_STEPS)))
    return F.array(
        *(
            F.shiftleft(col, 32) + F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
            for col in quantized
        )
    )


def _find_widest_dimensions(
    points: DataFrame, leaf_counts: dict[int, int]
) -> list[dict]:
    """Return the widest dimension, its key range and the target left-child bytes for each non-empty internal node."""
    if max(leaf_counts.values()) == 1:
        return []
    extents = (
        points.select("shard", "size", F.posexplode("keys").alias("dimension", "key"))
        .groupBy(F.col("shard").alias("node"), "dimension")
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("goal"),
        )
    )
    widest = {
        row.node: row
        for row in sorted(
            extents.collect(), key=lambda row: (row.high - row.low, -row.dimension)
        )
    }
    return [
        row.asDict()
        | {"goal": row.goal * (leaf_counts[node] // 2) // leaf_counts[node]}
        for node, row in widest.items()
        if leaf_counts[node] > 1
    ]


def _find_weighted_quantiles(
    points: DataFrame, searches: list[dict], tolerance_bytes: float
) -> dict[int, int]:
    """Find the key where each node's cumulative size reaches ``goal``, within row granularity or the tolerance."""
    split_keys = {}
    while searches:
        n_bins = max(_BINS // len(searches), _LEAST_BINS)
        histograms = (
            points.join(_build_lookup_table(points, searches), F.expr("shard = node"))
            .withColumn("key", F.expr("keys[int(dimension)]"))
            .filter("key BETWEEN low AND high")
            .groupBy(
                "node",
                F.expr(f"(key - low) div ((high - low) div {n_bins} + 1) AS bin"),
            )
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("size"),
            )
            .toArrow()
            .sort_by("low")
        )
        pending_by_node, searches = {
            search["node"]: dict(search) for search in searches
        }, []
        for node, _, low, high, bin_bytes in zip(*histograms.to_pydict().values()):
            if node not in pending_by_node:
                continue
            if (remaining_bytes := pending_by_node[node]["goal"]) > bin_bytes:
                pending_by_node[node]["goal"] -= bin_bytes
            elif (
                low < high
                and min(remaining_bytes, bin_bytes - remaining_bytes) > tolerance_bytes
            ):
                searches.append(pending_by_node.pop(node) | {"low": low, "high": high})
            else:
                split_keys[pending_by_node.pop(node)["node"]] = (
                    high if 2 * remaining_bytes >= bin_bytes else low - 1
                )
    return split_keys
