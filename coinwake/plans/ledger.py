"""Queries on address activity and transaction output spending."""

from pyspark.sql import DataFrame, SparkSession

from coinwake.operators import address_graph, addresses, spends
from coinwake.plans.running import run_to_completion
from coinwake.schemas import TX_RECORD, without_fields
from coinwake.sources.tables import DataFolder
from coinwake.streaming.ledger import AddressTotalsJob, DoubleSpendJob


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("tx_records")


def _read_records_without_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records with ``script`` pruned, since Spark reads every field of an array element to check it for null."""
    return (
        DataFolder(spark, data_dir)
        .log("tx_records", without_fields(TX_RECORD, "script"))
        .read()
    )


def address_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals received and sent per address, over deduplicated transactions.

    All conflicting spends are counted, since only the blockchain can determine which one is valid.
    """
    return run_to_completion(
        AddressTotalsJob, spark, data_dir, "tx_records"
    ).table.read()


def address_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's net change and running balance per transaction.

    Balances start at 0, so they can go negative when coins that predate the stored history are spent.
    """
    return addresses.compute_running_balances(_records(spark, data_dir))


def address_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly active address counts per cohort, where a cohort is the hour an address was first seen.

    This distinguishes growth from new addresses from the activity of returning ones.
    """
    return addresses.compute_address_cohorts(_records(spark, data_dir))


def net_transfer_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's net transfer and change amounts, with its gross and net size categories.

    Routing uses total input, so a small payment from a large holding raises an alert. This identifies such cases.
    """
    return addresses.compute_net_transfers(_records(spark, data_dir))


def spent_coin_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input count, satoshi and coin-days destroyed per hour and coin age bucket.

    Coins that are respent immediately inflate volume, whereas spends of old coins indicate long-term holder activity.
    """
    return spends.compute_coin_ages(_read_records_without_scripts(spark, data_dir))


def unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs not spent by any stored transaction (UTXOs).

    These are derived from the inputs of all transactions; the ``spent`` flags are stale and are ignored.
    """
    return spends.find_unspent_outputs(_read_records_without_scripts(spark, data_dir))


def double_spend_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs spent by more than one distinct transaction, with the time of the conflict.

    At most one of these transactions can be confirmed. Duplicates of the same transaction are not a conflict.
    """
    return run_to_completion(DoubleSpendJob, spark, data_dir, "tx_records").table.read()


def category_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input count and satoshi for each pair of source and destination size categories.

    This shows whether coins are being split or consolidated. Category 0 means an unknown source or amount.
    """
    return spends.compute_category_flows(_read_records_without_scripts(spark, data_dir))


def verify_input_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each transaction's reported total input and size category against the outputs it spends.

    Routing, alerts and trends use the reported amounts without validation. Inputs that spend outputs from before
    the stored history keep their reported amounts.
    """
    return spends.verify_inputs(_records(spark, data_dir))


def alert_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction reached by funds from an alert of very high severity, with its hop count.

    Each transaction is attributed to its nearest alert, with ties broken by the lowest transaction index.
    """
    return spends.trace_alerted_funds(_records(spark, data_dir))


def single_input_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each chain of single-input spends to its root, to detect funds paid out in many small steps.

    ``depth`` is the number of hops to the root, and ``chain_size`` is the number of the root's descendants.
    """
    return spends.trace_single_input_chains(_records(spark, data_dir))


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spending addresses by likely owner, using the common-input-ownership heuristic.

    A transaction's inputs are signed together, which suggests a single owner. Receive-only addresses provide
    no such evidence and are excluded. Each cluster is identified by its minimum address.
    """
    return address_graph.cluster_addresses_by_owner(_records(spark, data_dir))


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's centrality in the payment graph.

    The score is PageRank after 20 iterations. Edges are not weighted by amount.
    """
    return address_graph.compute_address_pagerank(_records(spark, data_dir))
