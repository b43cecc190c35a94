"""Streaming jobs that maintain trend tables, chart feeds and signals."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.dataframes import create_empty_df
from coinwake.functions.amounts import SIZE_BOUNDS
from coinwake.functions.times import MINUTE, utc_day
from coinwake.operators.bars import (
    BAR_SCHEMA,
    BAR_KEY,
    SERIES_KEY,
    TICK_SCHEMA,
    TREND_WINDOW,
    build_bars,
    to_ticks,
)
from coinwake.operators.charts import (
    CHART_POINT,
    TREND_FRAME,
    to_chart_points,
    encode_trends,
    get_latest_updates,
)
from coinwake.operators.indicators import (
    PERIODS,
    SERIES_STATE,
    TREND,
    compute_indicators,
    trends,
    with_window_rsi,
)
from coinwake.operators.routing import categorize
from coinwake.operators.signals import (
    RSI_HIGH,
    RSI_LOW,
    ZONE_CHANGE,
    detect_zone_changes,
)
from coinwake.schemas import DOUBLE, LONG, struct
from coinwake.sources.ranges import Ranges
from coinwake.sources.store import HistoryTable, KeyedTable
from coinwake.streaming.job import (
    AggregateJob,
    RefreshJob,
    TableJob,
    commit_stateful,
    apply_watermark,
)


class TrendStore:
    """A trend table stored with its source ticks, so that any window can be recomputed.

    New ticks change the bars of their own windows and, through the indicators, every later row in their
    series. A series resumes from its ``latest`` state or, for late ticks, from the prior state of the first
    affected row. History older than a batch's earliest window is therefore never read.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        window: float = TREND_WINDOW,
        periods: int = PERIODS,
    ):
        self.window, self.periods = window, periods
        self.ticks = HistoryTable(
            spark, f"{target}/ticks", TICK_SCHEMA, dated_by="window_start"
        )
        self.trends = KeyedTable(
            spark, f"{target}/trends", TREND, BAR_KEY, dated_by="window_start"
        )
        self.latest = KeyedTable(
            spark, f"{target}/latest", SERIES_STATE, ["series_key"]
        )

    def add(self, ticks_df: DataFrame) -> None:
        """Ingest ticks that are not yet stored, in batch mode, and complete any interrupted update."""
        self.ticks.add_missing(ticks_df, ["window_start", "rec_id"])
        for batch_id in range(self.latest.next_batch(), self.ticks.next_batch()):
            self.revise(batch_id)

    def revise(self, batch_id: int) -> None:
        """Upsert the rows affected by a committed batch of ticks."""
        ticks_df = self.ticks.batch(batch_id)
        self.trends.upsert(
            (
                self._resumed(ticks_df, batch_id)
                if batch_id
                else trends(ticks_df, self.window, self.periods)
            ),
            batch_id,
        )
        latest_state = F.max_by(F.struct(*SERIES_STATE.names), "window_start").alias(
            "state"
        )
        self.latest.upsert(
            self.trends.batch(batch_id)
            .groupBy("series_key")
            .agg(latest_state)
            .select("state.*"),
            batch_id,
        )

    def _resumed(self, ticks_df: DataFrame, batch_id: int) -> DataFrame:
        ranges = Ranges.covering(ticks_df, "window_start")
        if not ranges.bounds:
            return create_empty_df(ticks_df.sparkSession, TREND)
        keys_df = ticks_df.select(*BAR_KEY).distinct()
        updated_df = build_bars(
            ticks_df.unionByName(
                self.ticks.during(ranges, batch_id).join(keys_df, BAR_KEY, "left_semi")
            )
        )

        first_changed_df = keys_df.groupBy("series_key").agg(
            F.min("window_start").alias("first_changed")
        )
        latest_states_df = self.latest.read(batch_id).join(
            first_changed_df, "series_key"
        )
        # Include the day in the join key to avoid skew from sending a whole series to one task.
        days_df = latest_states_df.filter("window_start >= first_changed").select(
            "series_key",
            "first_changed",
            F.explode(
                F.sequence(*map(utc_day, ("first_changed", "window_start")))
            ).alias("day"),
        )
        affected_df = (
            self.trends.during(ranges.onward(), batch_id)
            .withColumn("day", utc_day("window_start"))
            .join(days_df, ["series_key", "day"])
            .filter("window_start >= first_changed")
        )
        states_df = latest_states_df.unionByName(
            affected_df.select("series_key", "first_changed", "prior_state.*")
        )
        series = updated_df.unionByName(
            affected_df.join(keys_df, BAR_KEY, "left_anti").select(*BAR_SCHEMA.names)
        )
        return compute_indicators(
            series,
            self.window,
            self.periods,
            states_df.filter("window_start < first_changed"),
        )


class TrendTableJob(TableJob):
    """Maintain bars and indicators for a single series, or for each value of the column named by ``series``."""

    def __init__(
        self,
        records: DataFrame,
        target: str,
        window: float = TREND_WINDOW,
        periods: int = PERIODS,
        lateness: float | None = None,
        series: str | None = None,
    ):
        ticks_df = to_ticks(records, window, series)
        if lateness is not None:
            # A watermark needs a stateful operator to drop late rows. rec_id is unique, so no other rows are dropped.
            ticks_df = apply_watermark(
                ticks_df, lateness
            ).dropDuplicatesWithinWatermark(["rec_id"])
        super().__init__(
            ticks_df,
            target,
            window=window,
            periods=periods,
            series=series or SERIES_KEY,
        )
        self.store = TrendStore(self.spark, target, window, periods)
        self.trends = self.store.trends

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_stateful(self.store.ticks, batch_df, batch_id)
        self.store.revise(batch_id)


class TrendJob(TrendTableJob):
    """Maintain the advance/decline line, RSI and ADX of the amounts, and publish each as a chart feed."""

    @cached_property
    def charts(self) -> KeyedTable:
        """The three feeds of windowed keys and text values, partitioned by chart."""
        return KeyedTable(
            self.spark,
            f"{self.target}/charts",
            CHART_POINT,
            ["chart", "window_key"],
            ["chart"],
        )

    def chart(self, name: str) -> DataFrame:
        """Return the current points of one feed, reading only its partition."""
        return self.charts.read().filter(F.col("chart") == name).drop("chart")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        self.charts.upsert(to_chart_points(self.trends.batch(batch_id)), batch_id)


class TrendRecordJob(TrendTableJob):
    """Publish each new version of a window's full trend record, binary-encoded, under its windowed key."""

    @cached_property
    def frames(self) -> KeyedTable:
        """The table of published trend records."""
        return KeyedTable(
            self.spark, f"{self.target}/frames", TREND_FRAME, ["window_key"]
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        self.frames.upsert(encode_trends(self.trends.batch(batch_id)), batch_id)


class CategoryTrendJob(TrendTableJob):
    """Maintain trend indicators for each size category, using the category number as the series key."""

    def __init__(
        self,
        records: DataFrame,
        target: str,
        bounds: Sequence[float] = SIZE_BOUNDS,
        window: float = MINUTE,
        periods: int = PERIODS,
        lateness: float | None = None,
    ):
        super().__init__(
            categorize(records, bounds),
            target,
            window,
            periods,
            lateness,
            series="category",
        )
        self.settings |= {"bounds": list(bounds)}


class RsiSignalJob(TrendTableJob):
    """Emit a signal when the RSI enters or leaves its high or low zone. A late tick may retract a signal."""

    def __init__(
        self,
        records: DataFrame,
        target: str,
        low: float = RSI_LOW,
        high: float = RSI_HIGH,
        window: float = TREND_WINDOW,
        periods: int = PERIODS,
        lateness: float | None = None,
    ):
        super().__init__(records, target, window, periods, lateness)
        self.low, self.high = low, high
        self.settings |= {"low": low, "high": high}
        self.signals = KeyedTable(
            self.spark,
            f"{target}/signals",
            ZONE_CHANGE,
            BAR_KEY,
            dated_by="window_start",
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        updated_trends_df = self.trends.batch(batch_id)
        existing_df = self.signals.lookup(updated_trends_df.select(*BAR_KEY), batch_id)
        self.signals.replace(
            existing_df,
            detect_zone_changes(updated_trends_df, self.low, self.high),
            batch_id,
        )


class WindowFoldJob(RefreshJob):
    """Aggregate each window's ticks, in order, into advances, declines and an RSI for that window only."""

    schema = struct(BAR_SCHEMA, unchanged=LONG, window_rsi=DOUBLE)
    key = group = BAR_KEY
    fact_schema = TICK_SCHEMA
    dated_by = "window_start"

    def __init__(self, records: DataFrame, target: str, window: float = TREND_WINDOW):
        super().__init__(to_ticks(records, window), target, window=window)

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        return with_window_rsi(build_bars(facts_df))


class ChartCompactionJob(AggregateJob):
    """Compact a chart changelog to the latest value per point. A null value is a tombstone that deletes the point."""

    def __init__(self, updates: DataFrame, target: str):
        super().__init__(
            get_latest_updates(updates),
            target,
            ["chart", "window_key"],
            "value_text IS NULL",
        )
