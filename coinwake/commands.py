"""Registry that maps CLI command names to jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coinwake.batch import backfill, feed, learning
from coinwake.batch.ledger import merge_into_ledger
from coinwake.batch.repairs import replay_repairs
from coinwake.models import linear, series, transactions
from coinwake.plans import catalog
from coinwake.scratch import save
from coinwake.sources.store import KeyedTable
from coinwake.streaming import allowance, correlation, ingest, ledger, routing, trends
from coinwake.streaming.bridge import Bridge
from coinwake.streaming.flow import StreamingPipeline


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a catalog query against a data directory, and write the full result if an output path is given."""
    result_df = catalog.all_queries()[name](spark, data_dir)
    return save(result_df, output) if output else result_df


def score_records(records: DataFrame, model: str, output: str) -> DataFrame:
    """Score each record with a saved fee or confirmation model and write the predictions."""
    return save(
        linear.score(records, model).select("rec_id", "tx_index", "prediction"), output
    )


def snapshot(
    spark: SparkSession, table: str, key: Sequence[str], output: str
) -> DataFrame:
    """Export the current snapshot of a keyed (upsert) table as plain Parquet."""
    return save(KeyedTable.open(spark, table, key).read(), output)


STREAM_COMMANDS: dict[str, Callable] = {
    "all": StreamingPipeline,
    "bridge": Bridge,
    "land": ingest.LandingJob,
    "parse": ingest.ParsingJob,
    "parse-blocks": ingest.BlockParsingJob,
    "split-blocks": ingest.BlockSplitJob,
    "feed-health": ingest.FeedHealthJob,
    "route": routing.RoutingJob,
    "branch": routing.BranchingJob,
    "alerts": routing.AlertJob,
    "alert-bursts": routing.AlertBurstJob,
    "category-volume": routing.CategoryVolumeJob,
    "moving-volume": routing.MovingVolumeJob,
    "fee-rates": routing.FeeRateJob,
    "link": correlation.LinkJoinJob,
    "correlate": correlation.CorrelationJob,
    "correlate-in-time": allowance.WatermarkedCorrelationJob,
    "unlinked": correlation.UnlinkedJob,
    "status": correlation.StatusJob,
    "block-summary": correlation.BlockSummaryJob,
    "trends": trends.TrendJob,
    "trend-records": trends.TrendRecordJob,
    "category-trends": trends.CategoryTrendJob,
    "rsi-signals": trends.RsiSignalJob,
    "window-fold": trends.WindowFoldJob,
    "compact-charts": trends.ChartCompactionJob,
    "dedupe": ledger.DedupeJob,
    "address-totals": ledger.AddressTotalsJob,
    "double-spends": ledger.DoubleSpendJob,
    "heavy-addresses": ledger.HeavyAddressJob,
}

BATCH_COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "snapshot": snapshot,
    "quarantine": feed.quarantine,
    "replay-repairs": replay_repairs,
    "import-frames": feed.import_frames,
    "import-any-layout": feed.import_any_layout,
    "export-frames": feed.export_frames,
    "export-correlations": feed.export_correlations,
    "merge-ledger": merge_into_ledger,
    "route-days": backfill.route_days,
    "correlate-history": backfill.correlate_stored,
    "roll-up-bars": backfill.write_rollups,
    "restate-trends": backfill.restate_trends,
    "learn-size-rules": learning.save_size_rules,
    "learn-known-indexes": learning.save_known_indexes,
    "find-unusual": learning.save_unusual_transactions,
    "train-fee-model": transactions.train_fee_model,
    "train-confirmation-model": transactions.train_confirmation_model,
    "train-traffic-model": series.train_traffic_model,
    "train-direction-model": series.train_direction_model,
    "score": score_records,
}
