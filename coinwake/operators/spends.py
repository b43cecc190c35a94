"""Analysis of how transactions spend earlier outputs. Transactions are deduplicated to their first record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinwake.functions.amounts import (
    SATOSHI_PER_COIN,
    is_finite,
    severity,
    size_category,
    to_satoshi,
)
from coinwake.functions.times import DAY, HOUR, MINUTE, seconds_between, window_start
from coinwake.operators.firsts import transactions
from coinwake.operators.graph import find_roots, find_nearest_sources, compress_paths
from coinwake.schemas import LONG, TIMESTAMP, struct
from coinwake.scratch import materialize

SPENT_OUTPUT_KEY = ["prev_tx_index", "prev_n"]
DOUBLE_SPEND = struct(
    **dict.fromkeys(
        [*SPENT_OUTPUT_KEY, "spenders", "first_tx_index", "second_tx_index"], LONG
    ),
    conflict_time=TIMESTAMP,
)
# Lower bounds of the coin age buckets, in seconds. The first bucket implicitly starts at 0.
AGE_BOUNDS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)

_SPENT_VALUES = "transform(array_compact(inputs.prev_out), p -> struct(p.tx_index, p.value)) AS spent"
_SPENT_KEY_ARRAYS = [
    "inputs.prev_out.tx_index AS prev_tx_index",
    "inputs.prev_out.n AS prev_n",
]
_EXPLODE_SPENT_KEYS = "inline(arrays_zip(prev_tx_index, prev_n))"


def find_unspent_outputs(records: DataFrame) -> DataFrame:
    """Return the outputs that no stored transaction references as an input (UTXOs)."""
    array_exprs = [
        *_SPENT_KEY_ARRAYS,
        "transform(outs, o -> if(o IS NULL, NULL, struct(o.n, o.addr, o.value))) AS outs",
    ]
    unique_txs = materialize(
        transactions(records, "event_time", *map(F.expr, array_exprs))
    )
    spent_keys = (
        unique_txs.selectExpr(_EXPLODE_SPENT_KEYS)
        .dropna()
        .distinct()
        .toDF("tx_index", "n")
    )
    return (
        unique_txs.selectExpr(
            "tx_index", "event_time", "posexplode(outs) AS (pos, output)"
        )
        .filter("output IS NOT NULL")
        .select("tx_index", "pos", "event_time", "output.*")
        .join(spent_keys, ["tx_index", "n"], "left_anti")
        .selectExpr("tx_index", "pos", "n", "addr", "value AS amount", "event_time")
    )


def extract_spend_claims(records: DataFrame) -> DataFrame:
    """Return the output that each input claims to spend, with the record's event time. Supports streaming input."""
    claims = records.selectExpr("tx_index", "event_time", *_SPENT_KEY_ARRAYS)
    return claims.selectExpr(_EXPLODE_SPENT_KEYS, "tx_index", "event_time").dropna()


def find_contested_outputs(claims: DataFrame) -> DataFrame:
    """Return outputs claimed by multiple transactions, with their ``first_claim`` and ``last_claim`` times.

    Supports streaming input, with fixed-size state per output.
    """
    claim_times = F.min("event_time").alias("first_claim"), F.max("event_time").alias(
        "last_claim"
    )
    claim_stats = claims.groupBy(*SPENT_OUTPUT_KEY).agg(
        *claim_times, F.expr("min(tx_index) < max(tx_index) AS contested")
    )
    return claim_stats.filter("contested").drop("contested")


def get_earliest_claims(claims: DataFrame) -> DataFrame:
    """Keep each transaction's earliest claim to each output."""
    return claims.groupBy(*SPENT_OUTPUT_KEY, "tx_index").agg(
        F.min("event_time").alias("event_time")
    )


def find_double_spends(claims: DataFrame) -> DataFrame:
    """Return outputs claimed by multiple transactions, with the first two spenders and the time of the second."""
    claims = get_earliest_claims(claims)
    contested = (
        claims.groupBy(*SPENT_OUTPUT_KEY)
        .agg(F.count("*").alias("spenders"))
        .filter("spenders > 1")
    )
    # Spark applies the rank limit inside each task before the shuffle.
    claim_rank = F.row_number().over(
        Window.partitionBy(*SPENT_OUTPUT_KEY).orderBy("event_time", "tx_index")
    )
    first_two_claims = (
        claims.withColumn("place", claim_rank)
        .filter("place <= 2")
        .groupBy(*SPENT_OUTPUT_KEY)
        .agg(
            F.min_by("tx_index", "place").alias("first_tx_index"),
            F.max_by("tx_index", "place").alias("second_tx_index"),
            F.max("event_time").alias("conflict_time"),
        )
    )
    return contested.join(first_two_claims, SPENT_OUTPUT_KEY)


def compute_category_flows(records: DataFrame) -> DataFrame:
    """Count and sum inputs by the size categories of the source and the spending transaction.

    Category 0 represents a transaction that is not stored or has no usable amount.
    """
    category = F.coalesce(size_category(F.col("total_input")), F.lit(0)).alias(
        "category"
    )
    unique_txs = materialize(transactions(records, category, F.expr(_SPENT_VALUES)))
    # Pre-aggregate inputs per source transaction, so that a heavily referenced one does not skew the join.
    flows = (
        unique_txs.selectExpr("category AS to_category", "inline(spent)")
        .groupBy("tx_index", "to_category")
        .agg(
            F.count("*").alias("flows"),
            F.sum(to_satoshi(F.col("value"))).alias("satoshi"),
        )
    )
    return (
        flows.join(unique_txs.select("tx_index", "category"), "tx_index", "left")
        .groupBy(F.expr("coalesce(category, 0) AS from_category"), "to_category")
        .agg(F.sum("flows").alias("flows"), F.sum("satoshi").alias("satoshi"))
    )


def compute_coin_ages(
    records: DataFrame, bounds: Sequence[int] = AGE_BOUNDS, window: float = HOUR
) -> DataFrame:
    """Aggregate inputs by time window and coin age bucket, where ``min_age`` is the bucket's lower bound.

    An input's age is the time since the stored transaction that it spends, clamped at 0. Inputs that spend outputs
    from before the stored history have no age and are excluded. ``coin_days`` is the sum of amount times age.
    """
    unique_txs = materialize(transactions(records, "event_time", F.expr(_SPENT_VALUES)))
    age = F.greatest(seconds_between("made_at", "spent_at"), F.lit(0.0))
    satoshi = to_satoshi(F.col("value"))
    age_bucket = F.coalesce(
        *(F.when(age >= bound, bound) for bound in sorted(bounds, reverse=True)),
        F.lit(0),
    )
    return (
        unique_txs.selectExpr("event_time AS spent_at", "inline(spent)")
        .join(unique_txs.selectExpr("tx_index", "event_time AS made_at"), "tx_index")
        .groupBy(
            window_start("spent_at", window).alias("window_start"),
            age_bucket.alias("min_age"),
        )
        .agg(
            F.count("*").alias("inputs"),
            F.sum(satoshi).alias("satoshi"),
            (F.sum(satoshi * age) / (SATOSHI_PER_COIN * DAY)).alias("coin_days"),
        )
    )


def verify_inputs(records: DataFrame) -> DataFrame:
    """Reconcile each transaction's stated input amounts against the stored outputs that they spend.

    An input is ``traced`` if the first output with its number has a finite value, and ``mismatched`` if its stated
    amount differs. ``checked_input`` sums the inputs in order, with the traced values in place of the stated ones.
    """
    array_exprs = [
        *_SPENT_KEY_ARRAYS,
        "inputs.prev_out.value AS stated",
        "outs.n AS n",
        "outs.value AS value",
    ]
    unique_txs = materialize(
        transactions(records, "total_input", *map(F.expr, array_exprs))
    )
    source_outputs = materialize(
        unique_txs.selectExpr(
            "tx_index", "posexplode(arrays_zip(n, value)) AS (pos, output)"
        )
        .groupBy(
            F.col("tx_index").alias("prev_tx_index"), F.col("output.n").alias("prev_n")
        )
        .agg(F.min_by("output.value", "pos").alias("value"))
        .filter(is_finite(F.col("value")))
    )
    inputs = unique_txs.selectExpr(
        "tx_index",
        "posexplode(arrays_zip(prev_tx_index, prev_n, stated)) AS (pos, input)",
    )
    corrections = "map_from_entries(collect_list(struct(pos, value)) FILTER (WHERE NOT stated <=> value))"
    trace_results = (
        inputs.select("tx_index", "pos", "input.*")
        .join(source_outputs, SPENT_OUTPUT_KEY)
        .groupBy("tx_index")
        .agg(F.count("*").alias("traced"), F.expr(corrections).alias("corrections"))
    )
    corrected_amounts = (
        "transform(stated, (amount, pos) -> coalesce(corrections[pos], amount))"
    )
    reconciled = unique_txs.join(trace_results, "tx_index", "left").selectExpr(
        "tx_index",
        "nvl(traced, 0) AS traced",
        "bigint(nvl(array_size(map_keys(corrections)), 0)) AS mismatched",
        "total_input",
        f"aggregate({corrected_amounts}, 0D, (total, amount) -> total + amount) AS checked_input",
    )
    return reconciled.withColumns(
        {
            "stored_category": size_category(reconciled.total_input),
            "checked_category": size_category(reconciled.checked_input),
        }
    )


def trace_alerted_funds(records: DataFrame) -> DataFrame:
    """Return every transaction downstream of a ``very_high`` severity alert, with the nearest such alert."""
    is_alerted = severity(F.col("total_input")).eqNullSafe("very_high").alias("alerted")
    parents = F.expr("array_except(inputs.prev_out.tx_index, array(NULL)) AS parents")
    nodes = materialize(
        transactions(records, is_alerted, parents).selectExpr(
            "tx_index AS node", "alerted", "parents"
        )
    )
    edges = nodes.filter("NOT alerted").selectExpr(
        "*", "explode(parents) AS parent", "1L AS length"
    )
    # A single-parent transaction is only reachable through that parent, so chains of them can be compressed.
    chains = compress_paths(edges.filter("array_size(parents) = 1"), near="node")
    multi_parent_edges = edges.filter("array_size(parents) > 1").select(*chains.columns)
    reachable = find_nearest_sources(
        nodes.filter("alerted"), chains.unionByName(multi_parent_edges)
    )
    return reachable.selectExpr(
        "node AS tx_index", "int(hops) AS hops", "source AS source_tx_index"
    )


def trace_single_input_chains(records: DataFrame) -> DataFrame:
    """Trace each single-input transaction that spends a stored transaction back to the root of its chain."""
    single_parent = "if(array_size(inputs.prev_out.tx_index) = 1, inputs.prev_out.tx_index[0], NULL) AS parent"
    nodes = materialize(
        transactions(records, F.expr(single_parent)).selectExpr(
            "tx_index AS node", "parent"
        )
    )
    edges = nodes.join(
        nodes.selectExpr("node AS parent"), "parent", "left_semi"
    ).selectExpr("*", "1L AS length")
    members = find_roots(compress_paths(edges, near="node"))
    chain_sizes = materialize(
        members.groupBy("root").agg(F.count("*").alias("chain_size"))
    )
    return members.join(chain_sizes, "root").selectExpr(
        "node AS tx_index", "root AS root_tx_index", "depth", "chain_size"
    )
