"""Tests comparing the accuracy of trained models with simple baselines on held-out data."""

import json
import math
import random
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinwake.batch.learning import save_size_rules, save_unusual_transactions
from coinwake.commands import score_records
from coinwake.models.anomalies import (
    fit_anomaly_model,
    extract_anomaly_features,
    detect_anomalous_transactions,
)
from coinwake.models.bands import fit_bands
from coinwake.models.linear import score
from coinwake.models.series import train_traffic_model
from coinwake.models.transactions import train_confirmation_model, train_fee_model
from coinwake.operators.routing import route_by_rules
from coinwake.plans import estimates, trends
from coinwake.sources.tables import DataFolder
from tests.support import record, records, collect_rows, collect_sorted_values


def to_sorted_pandas(df, sort_column: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(sort_column, ignore_index=True)


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_report(target: Path) -> dict:
    return json.loads(
        "".join(file.read_text() for file in (target / "report").glob("*.json"))
    )


def test_fee_model_matches_linear_size_baseline_and_can_be_reloaded(sample, tmp_path):
    trained = train_fee_model(sample.read("tx_records"), str(tmp_path))
    scored = to_sorted_pandas(
        trained.scored.select("rec_id", "held_out", "tx_size", "log_fee", "prediction"),
        "rec_id",
    )
    training = scored[~scored.held_out]
    held_out = scored[scored.held_out]
    baseline = np.polynomial.Polynomial.fit(
        np.log(training.tx_size), training.log_fee, 1
    )

    rmse = math.sqrt(((held_out.prediction - held_out.log_fee) ** 2).mean())
    assert rmse <= 1.02 * math.sqrt(
        ((baseline(np.log(held_out.tx_size)) - held_out.log_fee) ** 2).mean()
    )
    assert load_report(tmp_path) == pytest.approx(
        {"examples": len(held_out), "rms_error": rmse}
    )
    rescored = dict(
        collect_sorted_values(
            score(sample.read("tx_records"), str(tmp_path)), "rec_id", "prediction"
        )
    )
    assert [rescored[rec_id] for rec_id in scored.rec_id] == pytest.approx(
        list(scored.prediction)
    )


def test_held_out_fees_do_not_leak_into_training(sample, tmp_path):
    original_df = sample.read("tx_records").where("fees >= 1e-8")
    perturbed_df = original_df.withColumn(
        "fees", F.expr("if(tx_index % 5 = 0, fees * 50, fees)")
    )
    original_scored_df, perturbed_scored_df = (
        train_fee_model(df, f"{tmp_path}/{n}").scored
        for n, df in enumerate([original_df, perturbed_df])
    )
    assert collect_sorted_values(perturbed_scored_df, "prediction") == pytest.approx(
        collect_sorted_values(original_scored_df, "prediction")
    )


def test_confirmation_model_matches_fee_rate_auc_and_is_calibrated(sample, tmp_path):
    trained = train_confirmation_model(
        sample.read("tx_records"), sample.read("block_links"), str(tmp_path)
    )
    columns = [
        "tx_index",
        "held_out",
        "confirmed_fast",
        "prediction",
        "fees / tx_size AS rate",
    ]
    scored = to_sorted_pandas(trained.scored.selectExpr(*columns), "tx_index")
    held_out = scored[scored.held_out]
    base_rate = scored[~scored.held_out].confirmed_fast.mean()

    auc = roc_area(held_out.prediction, held_out.confirmed_fast)
    assert auc >= roc_area(held_out.rate, held_out.confirmed_fast) - 0.03
    assert load_report(tmp_path)["roc_area"] == pytest.approx(auc, abs=1e-3)
    assert (
        load_report(tmp_path)["brier_score"]
        <= 1.02 * ((base_rate - held_out.confirmed_fast) ** 2).mean()
    )

    new_df = records(
        sample.spark,
        [
            record(1, fees=1e-6),
            record(2, fees=1e-2),
            record(3, fees=None, tx_size=None),
        ],
    )
    probabilities = dict(
        collect_sorted_values(
            score_records(new_df, str(tmp_path), f"{tmp_path}/scored"),
            "rec_id",
            "prediction",
        )
    )
    assert 0 <= probabilities[3] <= probabilities[1] < probabilities[2] <= 1


def test_traffic_forecast_is_comparable_to_naive_baseline(sample, tmp_path):
    trained = train_traffic_model(sample.read("tx_records"), str(tmp_path))
    scored = to_sorted_pandas(
        trained.scored.select("minute_start", "held_out", "records", "forecast"),
        "minute_start",
    )
    mae = (scored.records - scored.forecast).abs()[scored.held_out].mean()
    naive_mae = scored.records.diff().abs()[scored.held_out].mean()

    assert list(scored.held_out) == [
        index >= len(scored) * 4 // 5 for index in range(len(scored))
    ]
    assert scored.records.sum() == sample.read("tx_records").count()
    assert mae <= 1.15 * naive_mae
    report = load_report(tmp_path)
    assert (report["mean_error"], report["mean_error_of_repeating"]) == pytest.approx(
        (mae, naive_mae)
    )


def test_traffic_forecast_is_robust_to_one_minute_spike(sample, tmp_path):
    times_df = sample.read("tx_records").select("event_time")
    spike_df = times_df.select(
        F.percentile_approx("event_time", 0.3).alias("event_time"),
        F.count("*").alias("copies"),
    )
    times_with_spike_df = times_df.union(
        spike_df.selectExpr("explode(array_repeat(event_time, int(copies)))")
    )
    report = train_traffic_model(times_with_spike_df, str(tmp_path)).report
    assert report["mean_error"] <= 1.05 * report["mean_error_of_repeating"]


def test_direction_model_matches_mean_reversion_baseline_auc(spark, sample_dir):
    scored = to_sorted_pandas(
        estimates.trend_direction_model(spark, sample_dir), "window_start"
    )
    closes = to_sorted_pandas(
        trends.trend_bars(spark, sample_dir), "window_start"
    ).close
    held_out = scored.assign(close=closes)[scored.held_out]

    assert list(scored.next_up) == [
        next_close > close for close, next_close in pairwise(closes)
    ]
    assert held_out.index[0] == len(scored) * 4 // 5
    assert (
        roc_area(held_out.probability, held_out.next_up)
        >= roc_area(-held_out.close, held_out.next_up) - 0.03
    )


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (estimates.fee_model, "predicted_log_fee", -1e3, 1e3),
        (estimates.confirmation_model, "probability", 0, 1),
        (estimates.traffic_forecast, "forecast", 0, 1e3),
        (estimates.trend_direction_model, "probability", 0, 1),
    ],
)
def test_edge_case_rows_get_predictions_within_bounds(
    spark, awkward_dir, query, column, lowest, highest
):
    predictions = collect_sorted_values(query(spark, awkward_dir), column)
    assert predictions and all(
        lowest <= prediction <= highest for prediction in predictions
    )


@pytest.mark.parametrize("spread", [4, 1e-4])
def test_band_error_is_close_to_brute_force_optimum(spark, spread):
    rng = random.Random(1)
    distinct_amounts = sorted(rng.lognormvariate(0, spread) for _ in range(13))
    amounts = np.repeat(
        distinct_amounts, [rng.choice([1, 2, 30]) for _ in distinct_amounts]
    )
    invalid_amounts = [None, math.nan, math.inf, 0.0, -1.0]
    bands_df = fit_bands(
        records(
            spark,
            (
                record(n, amount=amount)
                for n, amount in enumerate([*amounts, *invalid_amounts])
            ),
        )
    )

    def sum_squared_errors(split_points) -> float:
        return sum(
            band.var() * len(band)
            for band in np.split(
                np.log10(amounts), np.searchsorted(amounts, split_points)
            )
        )

    assert sum_squared_errors(
        collect_sorted_values(bands_df, "min_input")[1:]
    ) <= 1.01 * min(map(sum_squared_errors, combinations(distinct_amounts[1:], 5)))
    assert collect_sorted_values(bands_df, "count(*)", "sum(records)") == [
        (6, len(amounts))
    ]


def test_band_statistics_are_exact_for_edge_case_rows(spark, awkward_dir):
    rows = collect_rows(DataFolder(spark, awkward_dir).read("tx_records"))
    amounts = [
        row["total_input"]
        for row in rows
        if row["total_input"] and 0 < row["total_input"] < math.inf
    ]
    bands = collect_rows(
        estimates.learned_size_bands(spark, awkward_dir).orderBy("band")
    )

    assert len(bands) == 6 and sum(band["records"] for band in bands) == len(amounts)
    assert all(
        lower["max_input"] < upper["min_input"] for lower, upper in pairwise(bands)
    )
    for band in bands:
        band_amounts = [
            amount
            for amount in amounts
            if band["min_input"] <= amount <= band["max_input"]
        ]
        assert (min(band_amounts), max(band_amounts), len(band_amounts)) == (
            band["min_input"],
            band["max_input"],
            band["records"],
        )
        assert band["mean_log10"] == pytest.approx(np.log10(band_amounts).mean())


def test_low_cardinality_input_yields_one_band_per_value_and_rules_without_gaps(
    spark, tmp_path
):
    training_df = records(
        spark,
        (
            record(n, amount=amount)
            for n, amount in enumerate([1e-300, 2.0, 2.0, 1e300])
        ),
    )
    bands_df = save_size_rules(training_df, str(tmp_path))
    assert collect_sorted_values(bands_df, "band", "max_input", "records") == [
        (1, 1e-300, 1),
        (2, 2.0, 2),
        (3, 1e300, 1),
    ]

    new_df = records(
        spark,
        (
            record(n, amount=amount)
            for n, amount in enumerate([-math.inf, 1.0, 2.0, 9.0, math.inf])
        ),
    )
    routed_df = route_by_rules(new_df, spark.read.parquet(f"{tmp_path}/rules"))
    assert collect_sorted_values(routed_df, "rec_id", "rule_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
    ]


def test_injected_anomalies_are_detected_and_attributed_to_a_feature(
    spark, sample, tmp_path
):
    injected_rows = [
        record(-1, amount=2.0, vin_sz=90_000, vout_sz=70_000, tx_size=150),
        record(-2, amount=3e-7, fees=40.0),
        record(-3, amount=5000.0, vin_sz=90_000, vout_sz=70_000, fees=4000.0),
    ]
    history_df = sample.read("tx_records").unionByName(records(spark, injected_rows))
    anomalies = {
        row["rec_id"]: row
        for row in collect_rows(save_unusual_transactions(history_df, str(tmp_path)))
    }

    assert anomalies[-1]["oddest_trait"] in ("inputs", "outputs", "bytes_per_entry")
    assert anomalies[-2]["oddest_trait"] in ("amount", "fee_rate", "fee_share")
    assert -3 not in anomalies, "a size alert already covers it"
    assert len(anomalies) < 0.01 * history_df.count()


def test_anomaly_score_sums_feature_surprisal_including_missing_values(spark):
    model = fit_anomaly_model(
        extract_anomaly_features(records(spark, map(record, range(16))))
    )
    new_rows = [
        record(1),
        record(2, tx_size=None),
        record(3, amount=math.nan, fees=-math.inf, vin_sz=-1, vout_sz=None),
    ]

    # Laplace smoothing starts each of a feature's 84 bins at 1; the 16 training rows all fall in the same bin.
    seen_surprisal = math.log2(100 / 17)
    unseen_surprisal = math.log2(100)
    expected = [
        (2, pytest.approx(4 * seen_surprisal + 2 * unseen_surprisal)),
        (3, pytest.approx(6 * unseen_surprisal)),
    ]
    assert (
        collect_sorted_values(
            detect_anomalous_transactions(
                extract_anomaly_features(records(spark, new_rows)), model
            ),
            "rec_id",
            "score",
        )
        == expected
    )
