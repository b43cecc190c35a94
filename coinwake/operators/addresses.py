"""Amounts received and sent per address. Transactions are deduplicated to their first record."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinwake.dataframes import union_all
from coinwake.functions.amounts import (
    SATOSHI_PER_COIN,
    is_address,
    size_category,
    to_satoshi,
)
from coinwake.functions.times import HOUR, window_start
from coinwake.operators.firsts import deduplicate_by_key
from coinwake.operators.ordered import scan_rows, total
from coinwake.schemas import LONG, STRING, TIMESTAMP, struct

_COUNTER_COLUMNS = [
    "receipts",
    "spends",
    "received_satoshi",
    "sent_satoshi",
    "transactions",
]
ADDRESS_TOTALS_SCHEMA = struct(
    addr=STRING,
    **dict.fromkeys(_COUNTER_COLUMNS, LONG),
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
)
ADDRESS_CHANGE_SCHEMA = struct(ADDRESS_TOTALS_SCHEMA, revision=LONG)


def extract_transfers(records: DataFrame) -> DataFrame:
    """Project records to ``addresses`` and ``amounts`` arrays, with inputs before outputs. Supports streaming."""
    return records.filter("tx_index IS NOT NULL").selectExpr(
        "tx_index",
        "rec_id",
        "event_time",
        "nvl(array_size(inputs.prev_out.addr), 0) AS input_count",
        "nvl(inputs.prev_out.addr, array()) || nvl(outs.addr, array()) AS addresses",
        "nvl(inputs.prev_out.value, array()) || nvl(outs.value, array()) AS amounts",
    )


def compute_address_totals(transfers: DataFrame) -> DataFrame:
    """Compute received and sent totals per address. Expects one ``extract_transfers`` row per transaction."""
    entries = _explode_transfers(transfers).selectExpr(
        "addr",
        "bigint(incoming) AS receipts",
        "bigint(NOT incoming) AS spends",
        "if(incoming, satoshi, 0) AS received_satoshi",
        "if(incoming, 0, satoshi) AS sent_satoshi",
    )
    return (
        union_all(
            [
                entries,
                extract_address_appearances(transfers).selectExpr(
                    "* EXCEPT (tx_index)", "1L AS transactions"
                ),
            ]
        )
        .groupBy("addr")
        .agg(
            *_sum_counters(),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def extract_address_appearances(transfers: DataFrame) -> DataFrame:
    """Return ``addr, tx_index, first_seen, last_seen`` for each distinct address in each row of ``transfers``."""
    time_exprs = "event_time AS first_seen", "event_time AS last_seen"
    appearances = transfers.selectExpr(
        "explode(array_distinct(addresses)) AS addr", "tx_index", *time_exprs
    )
    return appearances.filter(is_address(F.col("addr")))


def to_retractions(totals: DataFrame) -> DataFrame:
    """Return change rows that retract the given address totals by negating their counters."""
    return totals.selectExpr(
        "addr", *(f"-{name} AS {name}" for name in _COUNTER_COLUMNS)
    )


def aggregate_address_changes(changes: DataFrame) -> DataFrame:
    """Sum signed changes into address totals, taking timestamps only from each address's highest ``revision``.

    Supports streaming.
    """
    first_seen_expr = (
        "min(struct(-revision, first_seen)) FILTER (WHERE first_seen IS NOT NULL)"
    )
    return changes.groupBy("addr").agg(
        *_sum_counters(),
        F.expr(f"({first_seen_expr}).first_seen AS first_seen"),
        F.expr("max(struct(revision, last_seen)).last_seen AS last_seen"),
    )


def compute_running_balances(records: DataFrame) -> DataFrame:
    """Return the net change and running balance for each address and transaction."""
    # The rows are still partitioned by transaction here, so this aggregation needs no shuffle.
    changes = (
        _explode_transfers(
            deduplicate_by_key(extract_transfers(records), "tx_index", "rec_id")
        )
        .groupBy("addr", "tx_index", "event_time", "rec_id")
        .agg(F.expr("sum(if(incoming, satoshi, -satoshi)) AS change_satoshi"))
    )
    balances = scan_rows(
        changes,
        ["addr"],
        ["event_time", "rec_id"],
        balance_satoshi=total("change_satoshi"),
    )
    return balances.drop("rec_id")


def compute_net_transfers(records: DataFrame) -> DataFrame:
    """Split each transaction's output total into change returned to its input addresses and the net amount.

    ``net_category`` is the size category of the net amount, and ``category`` that of the total input. Records are
    reduced to scalar columns before deduplication to avoid shuffling arrays.
    """

    def sum_outputs(outputs: Column) -> Column:
        return F.zeroifnull(
            F.aggregate(
                outputs,
                F.expr("0L"),
                lambda acc, output: acc + to_satoshi(output.value),
            )
        )

    array_exprs = (
        "array_intersect(outs.addr, inputs.prev_out.addr) AS own",
        "outs.addr AS addr",
        "outs.value AS value",
    )
    outputs = F.arrays_zip("addr", "value")
    change_outputs = F.filter(
        outputs,
        lambda output: is_address(output.addr) & F.array_contains("own", output.addr),
    )
    amounts = (
        records.selectExpr("tx_index", "rec_id", "total_input", *array_exprs)
        .withColumns(
            {
                "paid": sum_outputs(outputs),
                "change_satoshi": sum_outputs(change_outputs),
            }
        )
        .drop("own", "addr", "value")
    )
    net_satoshi = F.col("paid") - F.col("change_satoshi")
    return deduplicate_by_key(amounts, "tx_index", "rec_id").select(
        "tx_index",
        "change_satoshi",
        net_satoshi.alias("net_satoshi"),
        size_category(F.col("total_input")).alias("category"),
        size_category(net_satoshi / SATOSHI_PER_COIN).alias("net_category"),
    )


def compute_address_cohorts(records: DataFrame, window: float = HOUR) -> DataFrame:
    """Count active addresses per time window and cohort (the window of their first appearance).

    Rows are pre-aggregated per address and window, so even a hot key has at most one row per window.
    """
    appearances = extract_address_appearances(
        deduplicate_by_key(
            extract_transfers(records).drop("amounts"), "tx_index", "rec_id"
        )
    )
    activity = appearances.groupBy(
        "addr", window_start("first_seen", window).alias("window_start")
    ).count()
    return (
        activity.withColumn(
            "cohort_start", F.min("window_start").over(Window.partitionBy("addr"))
        )
        .groupBy("cohort_start", "window_start")
        .agg(F.count("*").alias("addresses"), F.sum("count").alias("appearances"))
    )


def _sum_counters() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTER_COLUMNS]


def _explode_transfers(transfers: DataFrame) -> DataFrame:
    """Return a row for every input and output that has an address."""
    return (
        transfers.selectExpr("*", "posexplode(addresses) AS (pos, addr)")
        .filter(is_address(F.col("addr")))
        .withColumns(
            {
                "incoming": F.expr("pos >= input_count"),
                "satoshi": to_satoshi(F.expr("amounts[pos]")),
            }
        )
    )
