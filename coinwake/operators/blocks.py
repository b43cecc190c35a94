"""Blockchain fork resolution and confirmation counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.operators.firsts import deduplicate_blocks
from coinwake.operators.graph import find_roots, compress_paths, with_ancestors
from coinwake.scratch import materialize


def mark_main_chain(blocks: DataFrame) -> DataFrame:
    """Find each block's root and depth, and flag whether it is on the path to its tree's deepest block.

    Missing announcements split the chain into several trees, each with its own root and tip. Ties for the tip
    are broken by earliest announcement. Reported heights are ignored, and blocks in a cycle are dropped.
    """
    nodes = materialize(
        deduplicate_blocks(blocks, "prev_hash").toDF("node", "arrival", "parent")
    )
    known_hashes = nodes.selectExpr("node AS parent")
    roots = nodes.join(known_hashes, "parent", "left_anti").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    edges = nodes.join(known_hashes, "parent", "left_semi").selectExpr(
        "*", "1L AS length"
    )
    tree_nodes = materialize(
        find_roots(compress_paths(edges, near="arrival"))
        .unionByName(roots)
        .join(nodes, "node")
    )

    levels = materialize(
        tree_nodes.groupBy("root", "depth").agg(
            F.count("*").alias("rivals"), F.min_by("node", "arrival").alias("node")
        )
    )
    tips = materialize(
        levels.groupBy("root").agg(
            F.max("depth").alias("tip_depth"), F.max_by("node", "depth").alias("node")
        )
    )
    # A block that is alone at its depth must be on the main chain, so only forked segments need traversal.
    unforked_nodes = levels.filter("rivals = 1").select("node")
    fork_edges = (
        tree_nodes.filter("depth > 0")
        .join(unforked_nodes.toDF("parent"), "parent", "left_anti")
        .select("node", "parent")
    )
    main_chain = with_ancestors(
        unforked_nodes.unionByName(tips.select("node")), fork_edges
    ).withColumn("on_main", F.lit(True))
    return (
        tree_nodes.join(main_chain, "node", "left")
        .join(tips.drop("node"), "root")
        .selectExpr(
            "node AS block_hash",
            "root AS root_hash",
            "depth",
            "coalesce(on_main, false) AS on_main",
            "if(on_main, tip_depth - depth + 1, 0) AS confirmations",
        )
    )


def resolve_transaction_blocks(blocks: DataFrame) -> DataFrame:
    """Return each included transaction's main-chain block with the most confirmations, and its stale block count.

    A transaction that appears only in stale blocks has a null block hash and 0 confirmations.
    """
    marked_blocks = deduplicate_blocks(blocks, "tx_indexes").join(
        mark_main_chain(blocks), "block_hash"
    )
    return (
        marked_blocks.selectExpr(
            "block_hash",
            "on_main",
            "confirmations",
            "explode(array_distinct(tx_indexes)) AS tx_index",
        )
        .filter("tx_index IS NOT NULL")
        .groupBy("tx_index")
        .agg(
            F.expr(
                "max_by(block_hash, struct(confirmations, block_hash)) FILTER (WHERE on_main) AS block_hash"
            ),
            F.max("confirmations").alias("confirmations"),
            F.expr("count_if(NOT on_main) AS stale_blocks"),
        )
    )
