"""Time series models. Each is trained on the first 80% of its history and evaluated on the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.times import MINUTE, window_start
from coinwake.models.linear import (
    Trained,
    fit,
    compute_holdout_metrics,
    train_classifier,
)
from coinwake.operators.bars import to_ticks
from coinwake.operators.indicators import trends
from coinwake.operators.ordered import scan_windows, total
from coinwake.scratch import materialize, materialize_with_metric

_LAGS = (1, 2, 3)
_REWEIGHTING_ITERATIONS = 2

# Indicators default to a neutral value during their warm-up period.
_DIRECTION_FEATURES = {
    "close": "ln(greatest(close, 0) + 1e-5)",
    "rsi": "coalesce(rsi - 50, 0) / 100",
    "trend": "coalesce(adx * sign(plus_di - minus_di), 0) / 100",
}


def _hold_out_latest(series: DataFrame) -> DataFrame:
    series, row_count = materialize_with_metric(series, "count(*)")
    return series.withColumn("held_out", F.col("position") > row_count * 4 // 5)


def build_traffic_history(records: DataFrame) -> DataFrame:
    """Return each non-empty minute with its ``position``, record count and three lagged counts."""
    minute_counts = records.groupBy(
        window_start("event_time", MINUTE).alias("minute_start")
    ).count()
    # Fall back to the oldest available count when the history is shorter than the lag.
    lag_exprs = (
        f"max_by(count, if(lag BETWEEN 1 AND {lag}, lag, NULL)) AS before_{lag}"
        for lag in _LAGS
    )
    return (
        scan_windows(minute_counts, [], "minute_start", MINUTE, position=total("1"))
        .selectExpr("*", f"explode(sequence(0, {max(_LAGS)})) AS lag")
        .groupBy(F.expr("position + lag AS position"))
        .agg(
            F.max("minute_start").alias("minute_start"),
            F.expr("max(count) FILTER (WHERE lag = 0) AS records"),
            *map(F.expr, lag_exprs),
        )
        .filter("records IS NOT NULL")
    )


def train_traffic_model(records: DataFrame, target: str) -> Trained:
    """Train a model that forecasts the per-minute record count from lagged counts.

    Bursts would dominate a least-squares fit, so it is iteratively reweighted towards least absolute error,
    starting from the residuals of a naive last-value forecast. Minutes that follow a burst are downweighted.
    """
    examples = _hold_out_latest(build_traffic_history(records))
    features = {f"before_{lag}": f"coalesce(before_{lag}, 0)" for lag in _LAGS}
    weight = f"1 / greatest(error, 1) / greatest({', '.join(features)}, 1)"
    scored = examples.selectExpr("*", "coalesce(before_1, 0) AS prediction")
    for _ in range(_REWEIGHTING_ITERATIONS):
        residuals = scored.selectExpr(
            *examples.columns, "abs(records - prediction) AS error"
        )
        model = fit(
            residuals.filter("NOT held_out AND position > 1"),
            features,
            "records",
            "gaussian",
            weight,
        )
        scored = model.transform(examples)
    scored = scored.selectExpr("*", "greatest(prediction, 0) AS forecast")
    report = compute_holdout_metrics(
        scored,
        mean_error="avg(abs(records - forecast))",
        mean_error_of_repeating="avg(abs(records - before_1))",
    )
    return Trained(model, scored, report).save(target)


def train_direction_model(records: DataFrame, target: str) -> Trained:
    """Train a classifier on each window's trend indicators to predict whether the next window closes higher."""
    windows = materialize(trends(to_ticks(records)))
    next_closes = windows.selectExpr("position - 1 AS position", "close AS next_close")
    labelled = windows.join(next_closes, "position").selectExpr(
        "* EXCEPT (next_close)", "next_close > close AS next_up"
    )
    return train_classifier(
        _hold_out_latest(labelled), _DIRECTION_FEATURES, "next_up"
    ).save(target)
