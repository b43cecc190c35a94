"""Transaction-level models that predict fees and the probability of fast confirmation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import SATOSHI_PER_COIN, is_finite
from coinwake.functions.times import interval
from coinwake.models.linear import (
    TRANSACTION_HOLDOUT_CONDITION,
    Trained,
    fit,
    compute_holdout_metrics,
    train_classifier,
)
from coinwake.operators.confirmations import (
    FAST_CONFIRMATION_SECONDS,
    get_confirmation_times,
)
from coinwake.operators.firsts import transactions
from coinwake.scratch import materialize

# Sizes and counts are heavy-tailed, so they are log-transformed. greatest() also replaces nulls.
_FEE_FEATURES = {
    "size": "ln(greatest(tx_size, 1))",
    "inputs": "ln(greatest(vin_sz, 1))",
    "outputs": "ln(greatest(vout_sz, 1))",
}
_CONFIRMATION_FEATURES = {
    "fee_rate": f"asinh(least(greatest(fees, 0), 1e9) * {SATOSHI_PER_COIN}D / greatest(tx_size, 1))",
    "mints_coins": "coalesce(fees < 0, false)",
    "size": "ln(greatest(tx_size, 1))",
}


def train_fee_model(records: DataFrame, target: str) -> Trained:
    """Train a model that predicts ln(fee in satoshi) from a transaction's size and input and output counts."""
    examples = materialize(
        transactions(records, "fees", "tx_size", "vin_sz", "vout_sz")
        .filter(is_finite(F.col("fees")) & F.expr("fees >= 1e-8 AND tx_size > 0"))
        .selectExpr(
            "*",
            f"ln(fees * {SATOSHI_PER_COIN}D) AS log_fee",
            f"{TRANSACTION_HOLDOUT_CONDITION} AS held_out",
        )
    )
    model = fit(
        examples.filter(~F.col("held_out") & is_finite(F.col("log_fee"))),
        _FEE_FEATURES,
        "log_fee",
        "gaussian",
    )
    scored = model.transform(examples)
    report = compute_holdout_metrics(
        scored, rms_error="sqrt(avg(pow(prediction - log_fee, 2)))"
    )
    return Trained(model, scored, report).save(target)


def train_confirmation_model(
    records: DataFrame,
    links: DataFrame,
    target: str,
    within: float = FAST_CONFIRMATION_SECONDS,
) -> Trained:
    """Train a classifier on a record's own fields to predict a link to a block in at most ``within`` seconds."""
    is_fast = F.col("confirmed_time") <= F.col("event_time") + interval(within)
    examples = materialize(
        transactions(records, "event_time", "fees", "tx_size")
        .filter(is_finite(F.col("fees")) & F.expr("tx_size > 0"))
        .join(get_confirmation_times(links), "tx_index", "left")
        .withColumns(
            {
                "confirmed_fast": F.coalesce(is_fast, F.lit(False)),
                "held_out": F.expr(TRANSACTION_HOLDOUT_CONDITION),
            }
        )
    )
    return train_classifier(examples, _CONFIRMATION_FEATURES, "confirmed_fast").save(
        target
    )
