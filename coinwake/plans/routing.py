"""Queries on size categories, alerts and traffic."""

from pyspark.sql import DataFrame, SparkSession

from coinwake.batch.backfill import route_days
from coinwake.operators.alerts import build_hourly_digest
from coinwake.operators.parsing import parse_transactions
from coinwake.operators.routing import compute_category_totals, route_by_rules
from coinwake.plans.running import run_to_completion
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.routing import (
    AlertBurstJob,
    AlertJob,
    BranchingJob,
    CategoryVolumeJob,
    MovingVolumeJob,
    RoutingJob,
)

# Predicates that flag records for review, in priority order. A sequence below 2**32 - 2 signals replace-by-fee.
REVIEW_BRANCHES = (
    ("no_key", "tx_hash IS NULL"),
    ("no_inputs", "array_size(inputs) = 0"),
    ("large", "total_input >= 100 AND NOT isnan(total_input)"),
    ("high_fee", "fees > total_input / 100 AND NOT isnan(fees)"),
    ("no_address", "array_contains(outs.addr, 'null')"),
    ("replaceable", "array_min(inputs.sequence) < 4294967294"),
)


def route_by_size_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the routing job's six output logs, with their size categories.

    Separate logs let a consumer read a single category. Records with a null or NaN amount are dropped.
    """
    routed = run_to_completion(RoutingJob, spark, data_dir, "tx_records").routed.read()
    return routed.select("rec_id", "category", "event_time", "tx_hash", "total_input")


def size_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert raised for each record of at least 100 coins.

    Severity is very high at 1,000 coins or more. The message includes the full record, so no lookup is needed.
    """
    return run_to_completion(AlertJob, spark, data_dir, "tx_records").alerts.read()


def size_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, coins and fees per size category, over the union of typed records and the raw feed.

    This shows whether the routing thresholds still split the traffic usefully. Only finite amounts are included.
    """
    data = DataFolder(spark, data_dir)
    parsed = parse_transactions(data.read("raw_messages", spread=True))
    return compute_category_totals(data.read("tx_records").unionByName(parsed))


def route_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch assigned to each record by each configured rule set.

    This allows routing to change without a code change. The first matching rule in a set applies, and a set
    with no match produces no row.
    """
    data = DataFolder(spark, data_dir)
    routed = route_by_rules(data.read("tx_records"), data.read("route_rules"))
    return routed.select("rec_id", "rule_set", "rule_id", "branch_name", "total_input")


def route_by_predicates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records flagged by the branching job, each with its first match in ``REVIEW_BRANCHES``.

    Predicates can reference any field, including nested input and output fields. Unmatched records are dropped.
    """
    routed = run_to_completion(
        BranchingJob, spark, data_dir, "tx_records", branches=REVIEW_BRANCHES
    ).routed.read()
    return routed.select(
        "rec_id", "branch_name", "event_time", "tx_hash", "total_input"
    )


def route_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored records partitioned by day and size category, and return the manifest.

    The manifest is computed from the written files, so it reflects the actual contents of each partition.
    """
    return route_days(
        DataFolder(spark, data_dir).read("tx_records"), scratch_path(spark, "backfill")
    )


def category_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, volume and record share per size category and minute.

    Shares sum to 1 within each minute, which makes a shift towards large transactions easy to see.
    """
    return run_to_completion(
        CategoryVolumeJob, spark, data_dir, "tx_records"
    ).table.read()


def moving_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, mean and maximum of amounts over five-minute windows that slide every minute.

    Sliding windows smooth out per-minute spikes. Each record with a finite amount falls into five windows.
    """
    return run_to_completion(
        MovingVolumeJob, spark, data_dir, "tx_records"
    ).table.read()


def top_alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transactions that raised an alert in each hour.

    Transactions are deduplicated before ranking, and ties are broken by arrival order.
    """
    return build_hourly_digest(DataFolder(spark, data_dir).read("tx_records"))


def alert_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each relay's alerts into incidents, using a five-minute gap.

    One incident is easier to act on than many separate alerts. A late alert may merge two incidents.
    """
    return run_to_completion(AlertBurstJob, spark, data_dir, "tx_records").table.read()
