"""Batch jobs that build models and filters from historical data and save them to an unused target path."""

from pyspark.sql import DataFrame

from coinwake.models.anomalies import (
    ALERT_RATE,
    fit_anomaly_model,
    extract_anomaly_features,
    detect_anomalous_transactions,
)
from coinwake.models.bands import DEFAULT_NUM_BANDS, bands_to_rules, fit_bands
from coinwake.operators.membership import build_bloom_filter
from coinwake.scratch import materialize, save


def save_size_rules(
    records: DataFrame, target: str, bands: int = DEFAULT_NUM_BANDS
) -> DataFrame:
    """Fit amount bands, save them as contiguous routing rules, and return the bands."""
    bands_df = fit_bands(records, bands)
    save(bands_to_rules(bands_df).coalesce(1), f"{target}/rules")
    return bands_df


def save_known_indexes(records: DataFrame, target: str) -> DataFrame:
    """Save and return a Bloom filter of transaction indexes for pre-filtering links before a join."""
    return save(build_bloom_filter(records, "tx_index"), f"{target}/filter")


def save_unusual_transactions(
    records: DataFrame, target: str, alert_share: float = ALERT_RATE
) -> DataFrame:
    """Fit and save an anomaly model, then save and return the transactions it flags."""
    features_df = materialize(extract_anomaly_features(records))
    model_df = save(fit_anomaly_model(features_df, alert_share), f"{target}/model")
    return save(
        detect_anomalous_transactions(features_df, model_df), f"{target}/alerts"
    )
