"""Graph analysis of addresses linked by transactions. Transactions are deduplicated to their first record."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.dataframes import create_empty_df
from coinwake.functions.amounts import NULL_ADDRESS
from coinwake.operators.firsts import transactions
from coinwake.operators.graph import find_connected_components
from coinwake.operators.pinned import pinned
from coinwake.schemas import DOUBLE, LONG, struct
from coinwake.scratch import materialize, materialize_with_metric

DAMPING = 0.85
RANK_ITERATIONS = 20


def cluster_addresses_by_owner(records: DataFrame) -> DataFrame:
    """Cluster addresses that are co-spent, directly or transitively, labelling each cluster by its minimum address."""
    tx_senders = transactions(
        records, _distinct_addresses("inputs.prev_out.addr", "senders")
    )
    # A star graph centred on one input gives the same connected components as all pairwise edges.
    edges = materialize(
        tx_senders.withColumn("b", F.array_min("senders")).selectExpr(
            "explode(senders) AS a", "b"
        )
    )
    components = materialize(find_connected_components(edges))
    cluster_sizes = materialize(
        components.groupBy("root").agg(F.expr("count(*) + 1 AS cluster_size"))
    )
    members = components.join(cluster_sizes, "root").selectExpr(
        "node AS addr", "root AS cluster_addr", "cluster_size"
    )
    roots = (
        edges.selectExpr("b AS root")
        .distinct()
        .join(components.selectExpr("node AS root"), "root", "left_anti")
        .join(cluster_sizes, "root", "left")
        .selectExpr(
            "root AS addr",
            "root AS cluster_addr",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
    return members.unionByName(roots)


def compute_address_pagerank(
    records: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each address's PageRank over the payment graph; the scores sum to 1.

    Rank propagates from senders to transactions and then to receivers, so the cost per transaction is
    O(inputs + outputs) rather than O(inputs * outputs). Dangling addresses (no outgoing payments) distribute
    their score uniformly. Since the total is known, only the senders' scores are needed between iterations.

    Scores are represented as ``base_score * (1 + inflow)``, where ``base_score`` is the same for every address.
    The joins therefore contain no literals that change between iterations, and Spark compiles them once. The
    edges are partitioned once, so only the scores are shuffled.
    """
    if iterations < 1 or not 0 <= damping < 1:
        raise ValueError(
            f"expected at least 1 iteration and a damping in [0, 1), got {iterations} and {damping}"
        )
    address_columns = _distinct_addresses(
        "inputs.prev_out.addr", "senders"
    ), _distinct_addresses("outs.addr", "receivers")
    tx_addresses = materialize(transactions(records, *address_columns))
    addresses, (address_count, sender_count) = materialize_with_metric(
        _assign_address_ids(tx_addresses),
        "struct(greatest(count(*), 1), count_if(payments > 0))",
    )
    payments = tx_addresses.filter(
        "array_size(senders) > 0 AND array_size(receivers) > 0"
    )
    senders = addresses.filter("payments > 0")
    spends = (
        payments.selectExpr("tx_index", "explode(senders) AS addr")
        .join(senders, "addr")
        .drop("addr")
    )
    receipts = payments.selectExpr(
        "tx_index", "array_size(receivers) AS shares", "explode(receivers) AS addr"
    )
    sender_receipts = receipts.join(senders, "addr").select(
        "tx_index", "shares", "number"
    )

    base_score, total_inflow = 1 / address_count, 0.0
    inflows = create_empty_df(records.sparkSession, struct(number=LONG, inflow=DOUBLE))
    with pinned(spends, "number") as join_spends, pinned(
        sender_receipts, "tx_index"
    ) as join_sender_receipts:
        for remaining in reversed(range(iterations)):
            next_base_score = (
                1 - damping * base_score * (sender_count + total_inflow)
            ) / address_count
            scale, base_score = damping * base_score / next_base_score, next_base_score
            tx_ranks = _propagate_rank_to_transactions(join_spends, inflows)
            receiver_key, contribs = (
                ("number", join_sender_receipts(tx_ranks))
                if remaining
                else ("addr", receipts.join(tx_ranks, "tx_index"))
            )
            contribs, total_contrib = materialize_with_metric(
                contribs.groupBy(receiver_key).agg(
                    F.expr("sum(carried / shares) AS paid")
                ),
                "nvl(sum(paid), 0)",
            )
            inflows, total_inflow = (
                contribs.select(receiver_key, (F.col("paid") * scale).alias("inflow")),
                total_contrib * scale,
            )
    score = base_score * (1 + F.zeroifnull("inflow"))
    return addresses.join(inflows, "addr", "left").select("addr", score.alias("score"))


def _distinct_addresses(array_expr: str, alias: str) -> Column:
    return F.expr(
        f"array_except({array_expr}, array('{NULL_ADDRESS}', NULL)) AS {alias}"
    )


def _assign_address_ids(tx_addresses: DataFrame) -> DataFrame:
    """Return each address with its outgoing ``payments`` count and ``number``, a numeric ID for faster joins."""
    return (
        tx_addresses.selectExpr(
            "explode(senders) AS addr", "array_size(receivers) > 0 AS pays"
        )
        .unionByName(
            tx_addresses.selectExpr("explode(receivers) AS addr", "false AS pays")
        )
        .groupBy("addr")
        .agg(F.count_if("pays").alias("payments"))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _propagate_rank_to_transactions(
    join_spends: Callable[..., DataFrame], inflows: DataFrame
) -> DataFrame:
    """Split each sender's score evenly across its transactions and sum the contributions per transaction."""
    return (
        join_spends(inflows, "left")
        .groupBy("tx_index")
        .agg(F.expr("sum((1 + nvl(inflow, 0)) / payments) AS carried"))
    )
