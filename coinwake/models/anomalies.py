"""Transaction anomaly detection using the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).

The model is one histogram per transaction feature. A transaction's score is the sum over its features of
the surprisal, in bits, of the bin it falls into, which makes every alert explainable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import is_alert_amount
from coinwake.operators.firsts import transactions
from coinwake.scratch import materialize

ALERT_RATE = 0.005

_FEATURES = {
    "amount": "total_input",
    "inputs": "vin_sz",
    "outputs": "vout_sz",
    "bytes_per_entry": "try_divide(tx_size, double(vin_sz) + vout_sz)",
    "fee_rate": "try_divide(fees, tx_size)",
    "fee_share": "try_divide(fees, total_input)",
}
# Each feature has bins for missing, negative and zero values, plus one per power of two within +/- this exponent.
_MAX_EXPONENT = 40
_BINS = 3 + 2 * _MAX_EXPONENT + 1
_QUANTILE_ACCURACY = 20_000


def extract_anomaly_features(records: DataFrame) -> DataFrame:
    """Return each transaction's first record, with only the columns needed for scoring and alerts."""
    return transactions(
        records,
        "event_time",
        "tx_hash",
        "total_input",
        "fees",
        "tx_size",
        "vin_sz",
        "vout_sz",
    )


def fit_anomaly_model(features: DataFrame, alert_rate: float = ALERT_RATE) -> DataFrame:
    """Return each feature's bin counts and the score threshold exceeded by ``alert_rate`` of the training data."""
    stack_args = ", ".join(
        f"'{feature}', {_bin_index_sql(value_sql)}"
        for feature, value_sql in _FEATURES.items()
    )
    binned = features.selectExpr(
        f"stack({len(_FEATURES)}, {stack_args}) AS (trait, bin)"
    )
    counts = materialize(binned.groupBy("trait", "bin").count())
    threshold = _with_score(features, counts).select(
        F.percentile_approx("score", 1 - alert_rate, _QUANTILE_ACCURACY)
    )
    return counts.withColumn("threshold", threshold.scalar())


def detect_anomalous_transactions(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return transactions that score above the model's threshold but do not trigger a large-amount alert."""
    return (
        _with_score(features, model)
        .filter(F.col("score") > model.select(F.max("threshold")).scalar())
        .filter(~is_alert_amount(F.col("total_input")).eqNullSafe(True))
    )


def _with_score(features: DataFrame, model: DataFrame) -> DataFrame:
    # Safe to collect: the model has at most one row per feature and bin, regardless of the training data size.
    counts = {(row.trait, row.bin): row["count"] for row in model.collect()}
    surprisals = features.selectExpr(
        "*", *(f"{_surprisal_sql(name, counts)} AS {name}_bits" for name in _FEATURES)
    )
    structs = ", ".join(
        f"struct({name}_bits AS bits, '{name}' AS trait)" for name in _FEATURES
    )
    score = " + ".join(f"{name}_bits" for name in _FEATURES)
    return surprisals.selectExpr(
        *features.columns,
        f"{score} AS score",
        f"greatest({structs}).trait AS oddest_trait",
    )


def _surprisal_sql(feature: str, counts: dict[tuple[str, int], int]) -> str:
    """Return SQL for a feature's surprisal, with Laplace (add-one) smoothing so unseen bins have a finite score."""
    smoothed = [counts.get((feature, bin_index), 0) + 1 for bin_index in range(_BINS)]
    return f"log2({sum(smoothed)} / array({', '.join(map(str, smoothed))})[{_bin_index_sql(_FEATURES[feature])}])"


def _bin_index_sql(value_sql: str) -> str:
    exponent = f"int(rint(least(greatest(log2({value_sql}), -{_MAX_EXPONENT}), {_MAX_EXPONENT})))"
    return f"""CASE WHEN {value_sql} IS NULL OR isnan({value_sql}) THEN 0 WHEN {value_sql} < 0 THEN 1 WHEN {value_sql} = 0 THEN 2
        ELSE 3 + {_MAX_EXPONENT} + {exponent} END"""
