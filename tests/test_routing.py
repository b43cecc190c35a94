"""Tests for size categories, alerts and the jobs that write them."""

import json
import math
from bisect import bisect_right
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinwake.batch.backfill import route_days, open_routed_records_table
from coinwake.functions.amounts import SIZE_BOUNDS, size_category, to_satoshi
from coinwake.functions.times import DAY
from coinwake.operators.alerts import alerts
from coinwake.operators.routing import categorize
from coinwake.schemas import TX_RECORD
from coinwake.streaming.routing import AlertBurstJob, AlertJob, BranchingJob, RoutingJob
from tests.awkward import EDGE_CASE_AMOUNTS
from tests.support import (
    Folder,
    assert_same_rows,
    timestamp_at,
    record,
    records,
    collect_rows,
    collect_sorted_values,
)


def create_records_with_amounts(spark, amounts):
    return records(
        spark, (record(rec_id, amount=amount) for rec_id, amount in enumerate(amounts))
    )


@settings(max_examples=8, deadline=None, database=None)
@given(amounts=st.lists(st.none() | st.floats() | st.floats(0, 2000), min_size=20))
@example(amounts=EDGE_CASE_AMOUNTS)
def test_categorize_buckets_amounts_and_drops_null_and_nan(spark, amounts):
    expected = [
        (rec_id, bisect_right(SIZE_BOUNDS, amount) + 1)
        for rec_id, amount in enumerate(amounts)
        if amount is not None and not math.isnan(amount)
    ]
    assert (
        collect_sorted_values(
            categorize(create_records_with_amounts(spark, amounts)),
            "rec_id",
            "category",
        )
        == expected
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    amounts=st.lists(
        st.floats(-21e6, 21e6) | st.integers(-99, 99).map(lambda n: n / 2e8),
        min_size=20,
    )
)
def test_to_satoshi_rounds_half_away_from_zero(spark, amounts):
    converted_df = create_records_with_amounts(spark, amounts).withColumn(
        "satoshi", to_satoshi(F.col("total_input"))
    )
    expected = [
        int(Decimal(amount * 1e8).to_integral_value(ROUND_HALF_UP))
        for amount in amounts
    ]
    assert collect_sorted_values(converted_df, "rec_id", "satoshi") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("bounds", [[1], [2, 1], [1, 1], [1, math.nan]])
def test_size_category_rejects_invalid_bounds(spark, bounds):
    with pytest.raises(ValueError, match="rising bounds"):
        size_category(F.col("total_input"), bounds)


def test_alert_message_has_two_lines_and_includes_full_record(spark):
    relay = "100%s ü\n\N{LINE SEPARATOR}"
    rows = [
        record(1, amount=100.0, tx_hash="%d", relayed_by=relay),
        record(2, amount=math.inf, tx_hash=None),
    ]
    high, very_high = collect_rows(
        alerts(records(spark, [*rows, record(3, amount=math.nan)])).orderBy("rec_id")
    )

    headline, value_line = high["message"].splitlines()
    assert headline == high["headline"] == "ALERT_high: transaction with hash: %d"
    embedded_record = json.loads(
        value_line.removeprefix("100 <= Value: ").removesuffix(" < 1000 btc")
    )
    assert embedded_record == rows[0] | {"event_time": "1970-01-01T00:00:00.000000Z"}
    assert very_high["message"].startswith(
        "ALERT_very_high: transaction with hash: null\n1000 <= Value: {"
    )
    assert very_high["message"].endswith("} btc\n")


def test_routing_writes_full_records_to_separate_logs_and_resumes(spark, tmp_path):
    rows = [
        record(rec_id, amount=amount)
        for rec_id, amount in enumerate([0.5, 5.0, 20.0, 500.0, 5000.0, 700.0])
    ]
    source = Folder(tmp_path / "records", TX_RECORD)
    for batch in (rows[:4], rows[4:], []):
        job = RoutingJob(source.add(batch).stream(spark), f"{tmp_path}/out").drain(
            f"{tmp_path}/checkpoint"
        )

    assert [
        collect_sorted_values(route.read(), "rec_id") for route in job.routes.values()
    ] == [[0], [1], [2], [], [3, 5], [4]]
    assert_same_rows(collect_rows(job.routed.read().drop("category")), rows)
    assert [
        job.feeds.logged(severity).count() for severity in ("high", "very_high")
    ] == [2, 1]


def test_alert_with_newline_in_hash_is_counted_once(spark, tmp_path):
    # The hash is crafted to look like the second line of an alert message.
    source = Folder(tmp_path / "records", TX_RECORD).add(
        [record(7, amount=100.0, tx_hash="a\n100 <= Value: {")]
    )
    job = RoutingJob(source.stream(spark), f"{tmp_path}/out").drain(
        f"{tmp_path}/checkpoint"
    )
    assert collect_sorted_values(job.feeds.logged("high"), "rec_id") == [7]


def test_branching_routes_full_record_to_first_matching_branch(spark, tmp_path):
    rows = [
        record(0, amount=None),
        record(1, amount=9.0),
        record(2, outs=None),
        record(3, amount=9.0, outs=None),
    ]
    branches = [
        ("large", F.col("total_input") > 5),
        ("paying", "exists(outs, o -> o.value > 0)"),
        ("never", "false"),
    ]
    source = Folder(tmp_path / "records", TX_RECORD)
    for batch in (rows[:2], rows[2:]):
        job = BranchingJob(
            source.add(batch).stream(spark), f"{tmp_path}/out", branches
        ).drain(f"{tmp_path}/checkpoint")

    rows_by_branch = {
        name: collect_rows(log.read().orderBy("rec_id"))
        for name, log in job.branches.items()
    }
    assert rows_by_branch == {
        "large": [rows[1], rows[3]],
        "paying": [rows[0]],
        "never": [],
    }
    with pytest.raises(ValueError, match="name"):
        BranchingJob(source.stream(spark), f"{tmp_path}/other", [("../up", "true")])


def test_alert_job_writes_to_feeds_and_console_with_custom_bounds(
    spark, tmp_path, capsys
):
    source = Folder(tmp_path / "records", TX_RECORD).add(
        record(amount, amount=amount) for amount in (1, 3, 9)
    )
    job = AlertJob(
        source.stream(spark), f"{tmp_path}/out", [2.5, 8], console=True
    ).drain(f"{tmp_path}/checkpoint")

    messages = dict(collect_sorted_values(job.alerts.read(), "severity", "message"))
    assert "\n2.5 <= Value: {" in messages["high"] and messages["high"].endswith(
        "} < 8 btc\n"
    )
    stdout = capsys.readouterr().out
    for severity, prefix in (("high", "1) "), ("very_high", "2) ")):
        files = (tmp_path / "out" / "feeds" / f"severity={severity}").glob("*.txt")
        assert "".join(file.read_text() for file in files) == messages[severity]
        assert prefix + messages[severity] in stdout


def test_late_alert_merges_two_bursts_and_removes_the_originals(spark, tmp_path):
    source = Folder(tmp_path / "records", TX_RECORD)

    def ingest_and_collect_bursts(*event_times):
        source.add(
            record(round(seconds), seconds, 200.0, relayed_by=None)
            for seconds in event_times
        )
        job = AlertBurstJob(source.stream(spark), f"{tmp_path}/out").drain(
            f"{tmp_path}/checkpoint"
        )
        return collect_sorted_values(job.table.read(), "first_time", "alerts")

    assert ingest_and_collect_bursts(0, 300, 600.000001) == [
        (timestamp_at(0), 2),
        (timestamp_at(600.000001), 1),
    ]
    assert ingest_and_collect_bursts(450, -10) == [(timestamp_at(-10), 5)]


def test_backfill_rerun_overwrites_only_requested_days(spark, tmp_path):
    route_days(
        records(spark, [record(day, day * DAY, 500.0) for day in range(3)]),
        str(tmp_path),
    )
    corrected_df = records(spark, [record(10, DAY - 1e-6, 0.5), record(11, DAY, 0.5)])
    manifest_df = route_days(
        corrected_df, str(tmp_path), days=[date(1970, 1, 2), date(1970, 1, 3)]
    )

    assert collect_sorted_values(manifest_df, "event_day", "category") == [
        (date(1970, 1, 1), 5),
        (date(1970, 1, 2), 1),
    ]
    assert collect_sorted_values(
        open_routed_records_table(spark, str(tmp_path)).read(), "rec_id"
    ) == [0, 11]
