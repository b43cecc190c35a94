"""Tests for bars and indicators against a sequential reference implementation, and for the jobs that update them."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from coinwake.batch.backfill import restate_trends
from coinwake.functions.times import DAY, HOUR
from coinwake.operators import ordered
from coinwake.operators.bars import SERIES_KEY, TICK_SCHEMA, build_bars, to_ticks
from coinwake.operators.charts import to_chart_points, decode_points
from coinwake.operators.indicators import trends
from coinwake.plans import trends_sql, wire
from coinwake.schemas import TX_RECORD
from coinwake.session import session_defaults
from coinwake.sources.tables import DataFolder
from coinwake.streaming.trends import TrendJob, TrendStore, TrendTableJob
from tests.support import (
    Folder,
    assert_same_rows,
    timestamp_at,
    frame,
    record,
    records,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def ticks(spark, series: dict[str, list[tuple[float, float]]]):
    """Build a tick DataFrame from the (seconds, price) pairs of each series."""
    rows = [
        {
            "window_start": timestamp_at(seconds // 10 * 10),
            "series_key": name,
            "event_time": timestamp_at(seconds),
            "price": price,
        }
        for name, points in series.items()
        for seconds, price in points
    ]
    return frame(
        spark,
        (row | {"rec_id": rec_id} for rec_id, row in enumerate(rows)),
        TICK_SCHEMA,
    )


def compute_smoothed_averages(values: list[float], periods: int) -> list[float]:
    averages = [sum(values[:periods]) / periods] if len(values) >= periods else []
    for value in values[periods:]:
        averages.append(((periods - 1) * averages[-1] + value) / periods)
    return averages


def reference_rsi_adx(
    prices: list[float], periods: int
) -> tuple[list[float], list[float]]:
    """Compute the RSI and ADX of a series with one tick per window, omitting their warm-up periods."""
    changes = [
        current - previous
        for previous, current in zip(prices, prices[1:], strict=False)
    ]
    avg_gains, avg_losses = (
        compute_smoothed_averages(
            [max(sign * change, 0) for change in changes], periods
        )
        for sign in (1, -1)
    )
    rsi = [
        100 * up / (up + down) if up + down else 50
        for up, down in zip(avg_gains, avg_losses, strict=True)
    ]
    dx = [
        100 * abs(up - down) / (up + down) if up + down else 0
        for up, down in zip(avg_gains, avg_losses, strict=True)
    ]
    return rsi, compute_smoothed_averages(dx, periods)


@pytest.mark.parametrize("periods", [2, 14])
def test_indicators_across_slices_match_sequential_reference(
    spark, monkeypatch, periods
):
    monkeypatch.setattr(ordered, "WINDOWS_PER_SLICE", 2500)
    rng = random.Random(1)
    prices = [rng.lognormvariate(0, 3) for _ in range(24_000)]
    # An extreme outlier, then flat prices across a slice boundary: the worst case for carrying an average forward.
    prices[8400:9900] = [1e300] + [1.0] * 1499
    # The first bars are far apart, so the warm-up period spans multiple slices.
    times = sorted(
        [
            *rng.sample(range(-100_000, 400_000, 10), len(prices) - 20),
            *range(-400_000, -200_000, 10_000),
        ]
    )
    series = {
        "long": list(zip(times, prices, strict=True)),
        "short": [(0, 1.0), (10, 2.0)],
    }

    trends_df = trends(ticks(spark, series), periods=periods).orderBy(
        "series_key", "window_start"
    )
    *long_rows, short_first, short_second = collect_rows(
        trends_df.select("position", "rsi", "adx")
    )
    rsi, adx = reference_rsi_adx(prices, periods)
    assert [row["position"] for row in long_rows] == list(range(1, len(prices) + 1))
    assert [row["rsi"] for row in long_rows[periods:]] == pytest.approx(rsi, rel=1e-12)
    assert [row["adx"] for row in long_rows[2 * periods - 1 :]] == pytest.approx(
        adx, rel=1e-12
    )
    assert (
        long_rows[periods - 1]["rsi"] is None
        and long_rows[2 * periods - 2]["adx"] is None
    )
    assert (short_first["position"], short_second["position"], short_second["rsi"]) == (
        1,
        2,
        None,
    )


def test_indicators_keep_their_values_through_a_long_flat_period(spark):
    prices = [float(min(index, 40)) for index in range(200_000)]
    trends_df = trends(
        ticks(
            spark,
            {"calm": [(10 * index - 500, price) for index, price in enumerate(prices)]},
        )
    )
    assert collect_sorted_values(
        trends_df.filter("position >= 28"), "count(*)", "min(rsi)", "round(min(adx), 9)"
    ) == [(199_973, 100, 100)]


def test_advance_decline_line_accumulates_across_slices(spark, many_slices):
    num_windows = 20_000
    rising_points = [
        (10 * window + step, float(step))
        for window in range(num_windows)
        for step in range(2)
    ]
    trends_df = trends(ticks(spark, {"rising": rising_points}), periods=2)
    assert collect_sorted_values(
        trends_df, "count_if(ad_line = position)", "max(ad_line)"
    ) == [(num_windows, num_windows)]


def test_flat_and_monotonic_series_produce_documented_limit_values(spark):
    slopes = {"flat": 0, "rising": 0.1, "falling": -0.1}
    trends_df = trends(
        ticks(
            spark,
            {
                name: [(10 * n, n * slope) for n in range(28)]
                for name, slope in slopes.items()
            },
        )
    )

    assert collect_sorted_values(
        trends_df.filter("adx IS NOT NULL"),
        "series_key",
        "position",
        "rsi",
        "round(adx, 9)",
    ) == [
        ("falling", 28, 0, 100),
        ("flat", 28, 50, 0),
        ("rising", 28, 100, 100),
    ]
    assert collect_sorted_values(
        trends_df.filter("rsi IS NOT NULL"), "min(position)"
    ) == [15]


def test_skewed_window_aggregated_across_tasks_matches_reference_bar(
    spark, many_slices
):
    rng = random.Random(2)
    points = [
        (rng.choice([5, 5, 5, 7, rng.randrange(100)]), float(rng.randrange(5)))
        for _ in range(2000)
    ]
    skewed_df = ticks(spark, {"a": points, "b": points[:50]})
    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        bars = collect_sorted_values(
            build_bars(skewed_df).filter("series_key = 'a'"),
            "window_start",
            "open",
            "close",
            "advances",
            "losses",
        )

    prices = [
        price
        for seconds, price in sorted(points, key=lambda point: point[0])
        if seconds < 10
    ]
    changes = [current - previous for previous, current in pairwise(prices)]
    assert bars[0] == (
        timestamp_at(0),
        prices[0],
        prices[-1],
        sum(change > 0 for change in changes),
        sum(max(-change, 0) for change in changes),
    )


def test_interrupted_late_data_update_is_applied_exactly_once_on_retry(
    spark, tmp_path, crash_before
):
    rng = random.Random(3)
    ticks_df = ticks(
        spark,
        {
            name: [(rng.uniform(0, 600), rng.random()) for _ in range(150)]
            for name in "abc"
        },
    )
    late_filter = "(series_key = 'a' AND rec_id % 9 = 0 AND unix_seconds(event_time) > 400) OR series_key = 'c'"
    store = TrendStore(spark, str(tmp_path))
    store.add(ticks_df.filter(f"NOT ({late_filter})"))
    rows_before_crash = collect_rows(store.trends.read())

    crash_before("trends/batch=1")
    with pytest.raises(RuntimeError, match="crash"):
        store.add(ticks_df.filter(late_filter))
    assert_same_rows(collect_rows(store.trends.read()), rows_before_crash)

    store.add(ticks_df.filter(late_filter))
    assert_same_rows(collect_rows(store.trends.read()), collect_rows(trends(ticks_df)))
    unaffected_filter = (
        "series_key = 'b' OR (series_key = 'a' AND unix_seconds(window_start) < 400)"
    )
    assert store.trends.batch(1).filter(unaffected_filter).isEmpty()


def test_restatement_returns_same_result_after_crash_and_rerun(
    spark, awkward_dir, tmp_path, crash_before
):
    records_df = DataFolder(spark, awkward_dir).read("tx_records")
    expected = collect_rows(restate_trends(records_df, f"{tmp_path}/once"))
    assert any(row["old"] and row["old"]["ticks"] != row["ticks"] for row in expected)

    crash_before("trends/batch=1")
    with pytest.raises(RuntimeError, match="crash"):
        restate_trends(records_df, f"{tmp_path}/again")
    for _ in range(2):
        assert_same_rows(
            collect_rows(restate_trends(records_df, f"{tmp_path}/again")), expected
        )


def test_chart_points_are_serialized_in_consumer_format(spark):
    columns = [
        "'k' AS series_key",
        "timestamp_seconds(-10) AS window_start",
        "-3L AS ad_line",
        "1e-5D AS rsi",
    ]
    trends_df = spark.range(1).selectExpr(*columns, "double(NULL) AS adx")
    points_df = decode_points(
        to_chart_points(trends_df.union(trends_df.withColumn("ad_line", F.lit(10**7))))
    )

    assert set(collect_sorted_values(points_df, "value_text")) == {
        "-3.0",
        "1.0E7",
        "1.0E-5",
        "0.0",
    }
    assert set(
        collect_sorted_values(
            points_df, "hex(window_key)", "series_key", "window_start_ms"
        )
    ) == {("6BFFFFFFFFFFFFD8F0", "k", -10_000)}


def test_chart_returns_latest_version_of_each_point(spark, tmp_path):
    source = Folder(tmp_path / "records", TX_RECORD)
    for batch in (
        [record(1, 1, 1.0), record(2, 3, 2.0), record(3, 70, 1.0)],
        [record(4, 2, 1.5)],
    ):
        job = TrendJob(
            source.add(batch).stream(spark), f"{tmp_path}/out", window=60
        ).drain(f"{tmp_path}/checkpoint")

    ad_line = collect_sorted_values(
        decode_points(job.chart("ad")), "series_key", "window_start_ms", "value_text"
    )
    assert ad_line == [(SERIES_KEY, 0, "2.0"), (SERIES_KEY, 60_000, "2.0")]
    assert collect_sorted_values(
        job.charts.batch(0).filter("chart = 'ad'"), "value_text"
    ) == ["1.0", "1.0"]


def test_ticks_beyond_allowed_lateness_are_dropped(spark, tmp_path):
    source = Folder(tmp_path / "records", TX_RECORD)
    for batch in ([record(1, 2 * DAY)], [record(2, DAY), record(3, 2 * DAY - 60)]):
        job = TrendTableJob(
            source.add(batch).stream(spark), f"{tmp_path}/out", lateness=HOUR
        )
        job.drain(f"{tmp_path}/checkpoint")
    assert collect_sorted_values(job.trends.read(), "window_start", "position") == [
        (timestamp_at(2 * DAY - 60), 1),
        (timestamp_at(2 * DAY), 2),
    ]


def test_published_record_has_24_fields_and_matches_trend_table(spark, awkward_dir):
    published_df = wire.trend_full_state_record(spark, awkward_dir)
    assert [dtype for _, dtype in published_df.dtypes[2:]] == ["double"] * 23 + [
        "bigint"
    ]
    select_clause = "SELECT * REPLACE (ad_line::DOUBLE AS ad_line, coalesce(rsi, 0) AS rsi, coalesce(adx, 0) AS adx)"
    expected = run_sql(f"{select_clause} FROM ({trends_sql.TREND_TABLE})", awkward_dir)
    assert_same_rows(
        collect_rows(published_df.select(*expected.column_names)), expected.to_pylist()
    )


def test_smoothing_requires_at_least_two_periods(spark):
    with pytest.raises(ValueError, match="at least 2 periods"):
        trends(to_ticks(records(spark, [])), periods=1)
