"""Streaming jobs that route typed records by size, emit alerts and compute traffic metrics."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.dataframes import join_on_keys
from coinwake.functions.amounts import SIZE_BOUNDS, is_alert_amount
from coinwake.operators.alerts import (
    BURST_GAP,
    CONSOLE_PREFIXES,
    alerts,
    aggregate_partial_bursts,
    merge_bursts,
)
from coinwake.operators.routing import categorize, route_by_conditions
from coinwake.operators.sketches import estimate_fee_rate_quantiles
from coinwake.operators.volumes import compute_category_volume, compute_moving_volume
from coinwake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from coinwake.scratch import materialize
from coinwake.sources.logs import Log, build_file_sink_writer
from coinwake.sources.ranges import Ranges
from coinwake.sources.store import KeyedTable
from coinwake.streaming.job import (
    AggregateJob,
    Steps,
    StreamJob,
    TableJob,
    apply_watermark,
)

_BURST_SCHEMA = struct(
    relayed_by=STRING,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    alerts=LONG,
    very_high=LONG,
    max_input=DOUBLE,
)


class AlertFeeds:
    """Plain-text feeds of concatenated alert messages, one feed per severity.

    Messages include the hash unescaped, so line counts cannot be used to count alerts. The same commit therefore
    appends one JSON line per alert to a log, stored alongside the feeds under severity ``any``.
    """

    def __init__(self, spark: SparkSession, path: str, console: bool = False):
        self.spark = spark
        self.path = path
        self.console = console

    def steps(self, alerts_df: DataFrame) -> Steps:
        """Yield the queries that append an alert stream. Console output may contain duplicates after a failure."""
        # Strip the trailing newline because the text sink appends one to each row.
        message_expr = r"trim(TRAILING '\n' FROM message)"
        log_entry_expr = "to_json(struct(rec_id, severity))"
        text_df = alerts_df.selectExpr(
            f"stack(2, {message_expr}, severity, {log_entry_expr}, 'any') AS (value, severity)"
        )
        yield "feeds", build_file_sink_writer(
            text_df, self.path, "severity", file_format="text"
        )
        if self.console:
            yield "console", alerts_df.select(
                "severity", "message"
            ).writeStream.foreachBatch(_print_alerts)

    def lines(self, severity: str) -> DataFrame:
        """Return the lines of a feed in a ``value`` column."""
        return Log(
            self.spark, f"{self.path}/severity={severity}", struct(value=STRING), "text"
        ).read()

    def logged(self, severity: str) -> DataFrame:
        """Return the ``rec_id`` and ``severity`` of every alert written to a feed."""
        entries_df = self.lines("any").selectExpr(
            "from_json(value, 'rec_id bigint, severity string') AS entry"
        )
        return entries_df.select("entry.*").filter(F.col("severity") == severity)


def _print_alerts(batch: DataFrame, _batch_id: int) -> None:
    for alert in batch.toLocalIterator():
        print(CONSOLE_PREFIXES[alert.severity] + alert.message)


class RoutingJob(StreamJob):
    """Route each full record to the log for its size category, and emit alerts for the two largest categories.

    All categories are written in a single pass. The alert queries read only the logs of those two categories.
    """

    def __init__(
        self,
        records: DataFrame,
        target: str,
        bounds: Sequence[float] = SIZE_BOUNDS,
        console: bool = False,
    ):
        super().__init__(categorize(records, bounds), target)
        self.bounds = bounds
        self.routed = Log(
            self.spark, f"{target}/routes", self.rows.schema, partitioned=True
        )
        self.routes = {
            category: Log(
                self.spark, f"{self.routed.path}/category={category}", records.schema
            )
            for category in range(1, len(bounds) + 2)
        }
        self.feeds = AlertFeeds(self.spark, f"{target}/feeds", console)

    def steps(self) -> Steps:
        yield "routes", build_file_sink_writer(self.rows, self.routed.path, "category")
        large_records_df = (
            self.routed.stream()
            .filter(f"category >= {len(self.bounds)}")
            .drop("category")
        )
        yield from self.feeds.steps(alerts(large_records_df, self.bounds))


class BranchingJob(StreamJob):
    """Route each full record to the log of the first named branch whose condition it matches."""

    def __init__(
        self,
        records: DataFrame,
        target: str,
        branches: Sequence[tuple[str, Column | str]],
    ):
        if invalid_names := [
            name for name, _ in branches if not re.fullmatch(r"[\w.-]+", name, re.ASCII)
        ]:
            raise ValueError(
                f"a branch's name is that of its folder, and these cannot be: {invalid_names}"
            )
        super().__init__(route_by_conditions(records, branches), target)
        self.routed = Log(
            self.spark, f"{target}/branches", self.rows.schema, partitioned=True
        )
        self.branches = {
            name: Log(
                self.spark, f"{self.routed.path}/branch_name={name}", records.schema
            )
            for name, _ in branches
        }

    def steps(self) -> Steps:
        yield "branches", build_file_sink_writer(
            self.rows, self.routed.path, "branch_name"
        )


class AlertJob(StreamJob):
    """Write alerts to the two text feeds and a queryable log, without routing the records."""

    def __init__(
        self,
        records: DataFrame,
        target: str,
        bounds: Sequence[float] = SIZE_BOUNDS,
        console: bool = False,
    ):
        super().__init__(alerts(records, bounds), target)
        self.alerts = Log(self.spark, f"{target}/alerts", self.rows.schema)
        self.feeds = AlertFeeds(self.spark, f"{target}/feeds", console)

    def steps(self) -> Steps:
        yield "alerts", build_file_sink_writer(self.rows, self.alerts.path)
        yield from self.feeds.steps(self.alerts.stream())


class AlertBurstJob(TableJob):
    """Sessionize each relay's alerts into bursts. A late alert may merge two bursts.

    New alerts are merged directly with the stored bursts. Only bursts that end late enough to be affected are read.
    """

    def __init__(self, records: DataFrame, target: str, gap: float = BURST_GAP):
        alert_records_df = records.filter(is_alert_amount(F.col("total_input")))
        super().__init__(
            alert_records_df.select("relayed_by", "event_time", "total_input"),
            target,
            gap=gap,
        )
        self.gap = gap
        self.table = KeyedTable(
            self.spark,
            f"{target}/table",
            _BURST_SCHEMA,
            ["relayed_by", "first_time"],
            dated_by="last_time",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        partials_df = materialize(aggregate_partial_bursts(batch, self.gap))
        recent_df = self.table.during(
            Ranges.covering(partials_df, "first_time", reach=self.gap).onward(),
            batch_id,
        )
        existing_df = join_on_keys(
            recent_df, partials_df.select("relayed_by").distinct(), "left_semi"
        )
        self.table.replace(
            existing_df,
            merge_bursts(partials_df.unionByName(existing_df), self.gap),
            batch_id,
        )


class CategoryVolumeJob(AggregateJob):
    """Maintain the per-minute count, volume and traffic share of each size category."""

    def __init__(
        self,
        records: DataFrame,
        target: str,
        bounds: Sequence[float] = SIZE_BOUNDS,
        lateness: float | None = None,
    ):
        volumes_df = compute_category_volume(apply_watermark(records, lateness), bounds)
        super().__init__(
            volumes_df, target, ["minute_start", "category"], bounds=list(bounds)
        )


class MovingVolumeJob(AggregateJob):
    """Maintain the count, volume, mean and maximum of amounts over a five-minute window sliding every minute."""

    def __init__(self, records: DataFrame, target: str, lateness: float | None = None):
        super().__init__(
            compute_moving_volume(apply_watermark(records, lateness)),
            target,
            ["window_start"],
        )


class FeeRateJob(AggregateJob):
    """Maintain approximate lower, middle and upper fee-per-byte quantiles for each ten-minute window."""

    def __init__(self, records: DataFrame, target: str, lateness: float | None = None):
        super().__init__(
            estimate_fee_rate_quantiles(apply_watermark(records, lateness)),
            target,
            ["window_start"],
        )
