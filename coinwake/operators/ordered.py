"""Running aggregates over ordered groups of any size, computed as a parallel prefix scan.

A plain window function sends a whole group to one task. Here each group is first split into slices that are
contiguous in sort order. Each slice is aggregated to one row, these partial aggregates give every slice its
carry-in from the preceding slices, and then all slices are scanned in parallel. Group keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinwake.functions.times import window_number
from coinwake.scratch import materialize_with_metric

SLICE = "slice"
WINDOWS_PER_SLICE = 1 << 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of the SQL expression ``value``.

    ``fold`` aggregates it over an ordered window frame that ends at ``last_row``. ``summarise`` computes the
    same aggregate for a whole slice, from the values and their sort keys. ``combine`` merges a row's result
    within its own slice with the carry-in from earlier slices, which may be null.
    """

    value: str
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def total(value: str) -> RunningAggregate:
    """Define the running sum of an SQL expression, up to and including the current row."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        combine=lambda local, carry_in: local + F.zeroifnull(carry_in),
    )


def running_max(value: str) -> RunningAggregate:
    """Define the running maximum of an SQL expression, up to and including the current row."""
    return RunningAggregate(
        value, fold=F.max, summarise=lambda values, _: F.max(values), combine=F.greatest
    )


def previous_non_null(value: str) -> RunningAggregate:
    """Define a running aggregate for the last non-null value of an SQL expression before the current row."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarise=lambda values, sort_keys: F.max_by(
            values, F.when(values.isNotNull(), sort_keys)
        ),
        combine=F.coalesce,
        last_row=-1,
    )


def scan_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to any DataFrame, slicing it by range partitioning."""
    return _scan_slices(slice_by_range(df, keys, order_by), keys, order_by, aggregates)


def scan_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    seconds: float,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to series with at most one row per window of ``seconds``, slicing them by time."""
    return _scan_slices(slice_by_time(df, time, seconds), keys, [time], aggregates)


def slice_by_time(df: DataFrame, time: str, seconds: float) -> DataFrame:
    """Split series with at most one row per window of ``seconds`` into time slices of bounded size."""
    return df.withColumn(SLICE, window_number(time, seconds * WINDOWS_PER_SLICE))


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into slices of about equal size, regardless of skew in the key and sort columns.

    The range boundaries are sampled, so the result must be materialized before it is read more than once.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    sliced, has_multiple_slices = materialize_with_metric(
        sliced, f"min({SLICE}) < max({SLICE})"
    )
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    values = {
        name: agg.fold(F.expr(agg.value)).over(
            slice_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
        )
        for name, agg in aggregates.items()
    }
    if has_multiple_slices:
        sliced = sliced.join(
            _compute_carry_in_states(sliced, keys, order_by, aggregates),
            [*keys, SLICE],
            "left",
        )
        values = {
            name: aggregates[name].combine(local, F.col(f"inherited.{name}"))
            for name, local in values.items()
        }
    return sliced.withColumns(values).drop(SLICE, "inherited")


def _compute_carry_in_states(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return the carry-in state, as ``inherited``, for each slice of a group after the first."""
    partials = sliced.groupBy(*keys, SLICE).agg(
        *(
            agg.summarise(F.expr(agg.value), F.struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_cols = (
        agg.fold(F.col(name)).over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    )
    has_carry_in = " OR ".join(f"inherited.{name} IS NOT NULL" for name in aggregates)
    return partials.select(
        *keys, SLICE, F.struct(*carry_in_cols).alias("inherited")
    ).filter(has_carry_in)
