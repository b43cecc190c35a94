"""Record counts and coin volume over time. Each function is a single aggregation, so it supports streaming input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import SIZE_BOUNDS, is_finite
from coinwake.operators.routing import categorize


def compute_category_volume(
    records: DataFrame, bounds: Sequence[float] = SIZE_BOUNDS
) -> DataFrame:
    """Return the count, volume and share of the minute's records for each minute and size category.

    All categories of a minute are aggregated in one row, because a new record changes every category's share.
    """
    category_aggs = ", ".join(
        f"""struct({category} AS category, count_if(category = {category}) AS records,
            sum(total_input) FILTER (WHERE category = {category}) AS volume)"""
        for category in range(1, len(bounds) + 2)
    )
    return (
        categorize(records.filter(is_finite(F.col("total_input"))), bounds)
        .groupBy(F.window("event_time", "1 minute"))
        .agg(
            F.count("*").alias("all_records"),
            F.expr(f"array({category_aggs}) AS cells"),
        )
        .selectExpr("window.start AS minute_start", "all_records", "inline(cells)")
        .filter("records > 0")
        .selectExpr(
            "minute_start",
            "category",
            "records",
            "volume",
            "records / all_records AS record_share",
        )
    )


def compute_moving_volume(
    records: DataFrame, window: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Return the count, sum, mean and maximum of the finite amounts in sliding windows."""
    return (
        records.filter(is_finite(F.col("total_input")))
        .groupBy(F.window("event_time", window, slide))
        .agg(
            F.count("*").alias("ticks"),
            F.sum("total_input").alias("volume"),
            F.max("total_input").alias("top"),
        )
        .selectExpr(
            "window.start AS window_start",
            "ticks",
            "volume",
            "volume / ticks AS mean_input",
            "top AS max_input",
        )
    )
