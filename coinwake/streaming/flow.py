"""Streaming pipeline of the five core jobs: landing and parsing, followed by routing, correlation and trends."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from coinwake.dataframes import union_all
from coinwake.functions.amounts import SIZE_BOUNDS
from coinwake.operators.alerts import SEVERITIES
from coinwake.operators.bars import TREND_WINDOW
from coinwake.operators.charts import CHART_COLUMNS
from coinwake.operators.correlation import JOIN_WINDOW
from coinwake.operators.indicators import PERIODS
from coinwake.streaming.correlation import CorrelationJob
from coinwake.streaming.ingest import LandingJob, ParsingJob
from coinwake.streaming.routing import RoutingJob
from coinwake.streaming.stages import StagedPipeline
from coinwake.streaming.trends import TrendJob

_STAGE_LEVELS = (("landing",), ("parsing",), ("routing", "correlation", "trends"))
STAGES = tuple(stage for level in _STAGE_LEVELS for stage in level)


@dataclass
class StreamingPipeline(StagedPipeline):
    """Run landing, parsing, routing, correlation and trends as one pipeline.

    Each stage streams from its upstream stage's log. ``stages`` can select a subset: without landing,
    messages are parsed directly from the source, and only correlation requires links and blocks.
    """

    messages: DataFrame
    target: str
    links: DataFrame | None = None
    blocks: DataFrame | None = None
    stages: Sequence[str] = STAGES
    bounds: Sequence[float] = SIZE_BOUNDS
    join_window: float = JOIN_WINDOW
    trend_window: float = TREND_WINDOW
    periods: int = PERIODS
    lateness: float | None = None
    console: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        if "correlation" in self.stages and (self.links is None or self.blocks is None):
            raise ValueError("correlation needs the link and block streams")

    def tiers(self) -> Sequence[Sequence[str]]:
        return [
            [stage for stage in level if stage in self.stages]
            for level in _STAGE_LEVELS
        ]

    @cached_property
    def landing(self) -> LandingJob:
        """The stage that stores the raw feed."""
        return LandingJob(self.messages, f"{self.target}/landing")

    @cached_property
    def parsing(self) -> ParsingJob:
        """The stage that writes the typed records consumed by routing, correlation and trends."""
        messages_df = (
            self.landing.landed.stream(spread=True)
            if "landing" in self.stages
            else self.messages
        )
        return ParsingJob(messages_df, f"{self.target}/parsing")

    @cached_property
    def routing(self) -> RoutingJob:
        """The stage that routes records by size category and raises alerts."""
        return RoutingJob(
            self.parsing.parsed.stream(),
            f"{self.target}/routing",
            self.bounds,
            self.console,
        )

    @cached_property
    def correlation(self) -> CorrelationJob:
        """The stage that joins records to their blocks."""
        records_df = self.parsing.parsed.stream()
        target = f"{self.target}/correlation"
        return CorrelationJob(
            records_df, self.links, self.blocks, target, self.join_window, self.lateness
        )

    @cached_property
    def trends(self) -> TrendJob:
        """The stage that maintains the trend table and its charts."""
        records_df = self.parsing.parsed.stream()
        target = f"{self.target}/trends"
        return TrendJob(
            records_df, target, self.trend_window, self.periods, self.lateness
        )

    def row_counts(self) -> DataFrame:
        """Return the row count of each output for reconciliation across stages."""
        outputs = {
            "landed": self.landing.landed.read(),
            "parsed": self.parsing.parsed.read(),
            "quarantined": self.parsing.quarantined.read(),
            **{
                f"alerts_{severity}": self.routing.feeds.logged(severity)
                for severity in SEVERITIES
            },
            "correlated": self.correlation.joined.read(),
            "trends": self.trends.trends.read(),
        }
        names = [
            *outputs,
            *(f"category_{n}" for n in self.routing.routes),
            *(f"chart_{chart}" for chart in CHART_COLUMNS),
        ]
        combined_df = union_all(
            [
                *(df.selectExpr(f"'{name}' AS name") for name, df in outputs.items()),
                self.routing.routed.read().selectExpr(
                    "'category_' || category AS name"
                ),
                self.trends.charts.read().selectExpr("'chart_' || chart AS name"),
            ]
        )
        # Use one aggregate per output, since grouping by name would omit empty outputs.
        count_exprs = ", ".join(
            f"'{name}', count_if(name = '{name}')" for name in names
        )
        return combined_df.selectExpr(f"map({count_exprs}) AS counts").selectExpr(
            "explode(counts) AS (output_name, row_count)"
        )
