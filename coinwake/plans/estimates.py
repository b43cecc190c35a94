"""Queries based on approximate sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.batch.learning import (
    save_known_indexes,
    save_size_rules,
    save_unusual_transactions,
)
from coinwake.models.series import train_direction_model, train_traffic_model
from coinwake.models.transactions import train_confirmation_model, train_fee_model
from coinwake.operators.membership import probe_bloom_filter
from coinwake.operators.sketches import (
    estimate_active_addresses,
    estimate_amount_quantiles,
)
from coinwake.plans.running import run_to_completion
from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.ledger import HeavyAddressJob
from coinwake.streaming.routing import FeeRateJob


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("tx_records")


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active addresses per hour and per day.

    This measures network usage without shuffling addresses. The ``mentions`` count is exact.
    """
    return estimate_active_addresses(_records(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily amount quantiles for validating the routing and alert thresholds.

    Each quantile is an amount observed that day, with a rank error of at most 0.05%.
    """
    return estimate_amount_quantiles(_records(spark, data_dir))


def approx_fee_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, typical and high fee rates for each ten-minute window.

    Senders can use these to choose a fee. Each estimate is an observed rate, in satoshi per byte.
    """
    return run_to_completion(FeeRateJob, spark, data_dir, "tx_records").table.read()


def approx_heavy_addresses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that receive roughly 0.2% or more of all payments.

    These are the network's hubs. State size is constant regardless of address cardinality.
    """
    return run_to_completion(HeavyAddressJob, spark, data_dir, "tx_records").addresses()


def approx_link_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of stored transaction indexes and probe it with each linked transaction.

    Links that miss can be dropped before a join. There are no false negatives; the false positive rate is about 0.5%.
    """
    bloom_filter = save_known_indexes(
        _records(spark, data_dir), scratch_path(spark, "known-indexes")
    )
    links_df = (
        DataFolder(spark, data_dir).read("block_links").filter("tx_index IS NOT NULL")
    )
    return probe_bloom_filter(
        links_df.groupBy("tx_index").agg(F.count("*").alias("links")),
        "tx_index",
        bloom_filter,
    )


def learned_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster amounts into six bands and save them as a routing rule set.

    The boundaries minimize the spread of log amounts within each band.
    """
    return save_size_rules(
        _records(spark, data_dir), scratch_path(spark, "size-rules")
    ).drop("next_min")


def fee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fee model, and return each transaction's actual and predicted log fee.

    A large residual indicates an overpayment. Every fifth transaction is held out of training.
    """
    training_result = train_fee_model(
        _records(spark, data_dir), scratch_path(spark, "fee-model")
    )
    return training_result.scored.selectExpr(
        "tx_index", "held_out", "log_fee", "prediction AS predicted_log_fee"
    )


def confirmation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for confirmation within five minutes, and return labels and probabilities.

    Features come from each record's own fee and size. Every fifth transaction is held out of training.
    """
    links_df = DataFolder(spark, data_dir).read("block_links")
    training_result = train_confirmation_model(
        _records(spark, data_dir), links_df, scratch_path(spark, "confirmation-model")
    )
    return training_result.scored.selectExpr(
        "tx_index", "held_out", "confirmed_fast", "prediction AS probability"
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a traffic model, and return actual and forecast record counts for held-out minutes.

    Forecasts are meant for capacity planning and use only earlier minutes. The first 80% of minutes are training data.
    """
    training_result = train_traffic_model(
        _records(spark, data_dir), scratch_path(spark, "traffic-model")
    )
    return training_result.scored.filter("held_out").select(
        "minute_start", "records", "forecast"
    )


def trend_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for whether the next window closes higher, and return labels and probabilities.

    The last 20% of windows are held out to test whether the indicators have predictive power.
    """
    training_result = train_direction_model(
        _records(spark, data_dir), scratch_path(spark, "direction-model")
    )
    return training_result.scored.selectExpr(
        "window_start", "held_out", "next_up", "prediction AS probability"
    )


def unusual_transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier transactions that trigger no size alert, with their score and most anomalous feature.

    Outliers are the top 0.5% of stored transactions by an anomaly score based on amount, fee and size.
    """
    return save_unusual_transactions(
        _records(spark, data_dir), scratch_path(spark, "unusual")
    )
