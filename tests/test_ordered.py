"""Tests comparing running aggregates over sliced groups with standard window functions."""

import pytest
from pyspark.sql import functions as F

from coinwake.operators.ordered import (
    SLICE,
    running_max,
    previous_non_null,
    scan_rows,
    scan_windows,
    slice_by_range,
    total,
)
from tests.support import assert_same_rows, collect_rows

RUNNING_AGGREGATES = {
    "so_far": total("amount"),
    "highest": running_max("rare"),
    "last_rare": previous_non_null("rare"),
}


@pytest.fixture
def rows(spark):
    """Return skewed data: one key has two thirds of the rows, and ``rare`` is null across several consecutive slices."""
    return spark.range(-1500, 1500).selectExpr(
        "if(id % 3 = 0, id % 60, 1000) AS key",
        "timestamp_seconds(10 * id) AS time",
        "hash(id) % 100 AS amount",
        "if(hash(id) % 200 = 0, hash(id, 1), NULL) AS rare",
    )


def reference_running_aggregates(df):
    window_spec = "PARTITION BY key ORDER BY time"
    return df.selectExpr(
        "*",
        f"sum(amount) OVER ({window_spec}) AS so_far",
        f"max(rare) OVER ({window_spec}) AS highest",
        f"lag(rare) IGNORE NULLS OVER ({window_spec}) AS last_rare",
    )


def test_running_aggregates_carry_across_range_slices(rows, many_slices):
    assert_same_rows(
        collect_rows(scan_rows(rows, ["key"], ["time"], **RUNNING_AGGREGATES)),
        collect_rows(reference_running_aggregates(rows)),
    )


def test_running_aggregates_carry_across_time_slices(rows, many_slices):
    assert_same_rows(
        collect_rows(scan_windows(rows, ["key"], "time", 10, **RUNNING_AGGREGATES)),
        collect_rows(reference_running_aggregates(rows)),
    )


def test_hot_key_is_distributed_across_slices(rows, many_slices):
    slice_sizes_df = slice_by_range(rows, ["key"], ["time"]).groupBy(SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < rows.count() / 4
