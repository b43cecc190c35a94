"""Compare every query that has a SQL equivalent with DuckDB, on sample, edge-case and empty tables."""

import pytest

from coinwake.plans import (
    correlation,
    correlation_sql,
    feed,
    feed_sql,
    flows,
    flows_sql,
    ledger,
    ledger_sql,
    routing,
    routing_sql,
    trends,
    trends_sql,
    wire,
    wire_sql,
)
from coinwake.plans.catalog import all_queries
from tests.support import assert_matches_sql

BATCH_QUERIES = {
    feed.parse_inputs: feed_sql.PARSED_INPUTS,
    feed.parse_outputs: feed_sql.PARSED_OUTPUTS,
    feed.merge_feed_into_ledger: feed_sql.MERGED_LEDGER,
    feed.validate_tx_records: feed_sql.RECORD_PROBLEMS,
    feed.feed_gaps: feed_sql.FEED_GAPS,
    feed.feed_schema_profile: feed_sql.SCHEMA_PROFILE,
    feed.late_arrival_report: feed_sql.LATE_ARRIVALS,
    feed.quarantine_messages: feed_sql.REJECTED_MESSAGES,
    feed.replay_quarantine: feed_sql.REPLAYED_MESSAGES,
    wire.encode_link_frames: wire_sql.LINK_FRAMES,
    wire.decode_link_frames: wire_sql.LINK_FRAME_INDEXES,
    routing.size_category_totals: routing_sql.CATEGORY_TOTALS,
    routing.route_by_rule_table: routing_sql.RULE_BRANCHES,
    routing.route_backfill_by_day: routing_sql.DAILY_MANIFEST,
    routing.top_alerts_per_hour: routing_sql.HOURLY_TOP_ALERTS,
    correlation.correlate_blocks_backfill: correlation_sql.CORRELATED_HISTORY,
    correlation.correlate_blocks_with_allowance: correlation_sql.CORRELATED_IN_TIME,
    correlation.correlation_loss_audit: correlation_sql.LINK_OUTCOMES,
    correlation.join_window_coverage: correlation_sql.WINDOW_COVERAGE,
    correlation.block_link_reconciliation: correlation_sql.LINK_RECONCILIATION,
    correlation.confirmation_delay_by_category: correlation_sql.CONFIRMATION_DELAYS,
    correlation.block_fee_rates: correlation_sql.BLOCK_FEE_RATES,
    correlation.pending_backlog_by_minute: correlation_sql.PENDING_BACKLOG,
    correlation.main_chain_blocks: correlation_sql.MAIN_CHAIN,
    correlation.transaction_confirmations: correlation_sql.TRANSACTION_CONFIRMATIONS,
    trends.trend_bars: trends_sql.CANDLES,
    trends.trend_advance_decline: trends_sql.ADVANCE_DECLINE,
    trends.trend_rsi: trends_sql.RELATIVE_STRENGTH,
    trends.trend_adx: trends_sql.DIRECTIONAL_INDEX,
    trends.trends_by_relay: trends_sql.RELAY_TRENDS,
    trends.trend_bar_rollups: trends_sql.ROLLED_UP_CANDLES,
    trends.trend_late_restatement: trends_sql.RESTATED_TRENDS,
    trends.strong_trend_episodes: trends_sql.STRONG_EPISODES,
    trends.trend_at_alert: trends_sql.ALERT_CONTEXT,
    ledger.address_running_balance: ledger_sql.RUNNING_BALANCES,
    ledger.unspent_outputs: ledger_sql.UNSPENT_OUTPUTS,
    ledger.address_retention: ledger_sql.ADDRESS_COHORTS,
    ledger.net_transfer_sizes: ledger_sql.NET_TRANSFERS,
    ledger.spent_coin_ages: ledger_sql.COIN_AGES,
    ledger.category_flow_matrix: ledger_sql.CATEGORY_FLOWS,
    ledger.verify_input_amounts: ledger_sql.VERIFIED_INPUTS,
    ledger.alert_fund_tracing: ledger_sql.TRACED_FUNDS,
    ledger.single_input_chains: ledger_sql.SINGLE_INPUT_CHAINS,
    ledger.address_clusters: ledger_sql.OWNER_CLUSTERS,
    ledger.address_flow_rank: ledger_sql.FLOW_RANKS,
}
STREAM_QUERIES = {
    feed.land_raw_feed: feed_sql.LANDED_MESSAGES,
    feed.parse_transactions_stream: feed_sql.PARSED_TRANSACTIONS,
    feed.parse_block_messages_stream: feed_sql.ANNOUNCED_BLOCKS,
    feed.split_block_messages_stream: feed_sql.ANNOUNCED_LINKS,
    feed.dedupe_transactions_stream: feed_sql.FIRST_ARRIVALS,
    feed.feed_health_stream: feed_sql.FEED_HEALTH,
    wire.compact_chart_updates_stream: wire_sql.CURRENT_CHART_POINTS,
    routing.route_by_size_stream: routing_sql.ROUTED_RECORDS,
    routing.route_by_predicates_stream: routing_sql.REVIEWED_RECORDS,
    routing.category_volume_stream: routing_sql.CATEGORY_VOLUME,
    routing.moving_volume_stream: routing_sql.MOVING_VOLUME,
    routing.alert_bursts_stream: routing_sql.ALERT_BURSTS,
    routing.size_alerts_stream: routing_sql.ALERT_HEADLINES,
    correlation.correlate_blocks_stream: correlation_sql.CORRELATED_RECORDS,
    correlation.join_links_to_transactions_stream: correlation_sql.LINKED_RECORDS,
    correlation.unlinked_transactions_stream: correlation_sql.UNLINKED_RECORDS,
    correlation.transaction_status_stream: correlation_sql.TRANSACTION_STATUS,
    correlation.block_summary_stream: correlation_sql.BLOCK_SUMMARIES,
    trends.detect_trends_stream: trends_sql.TREND_TABLE,
    trends.trend_window_fold_stream: trends_sql.WINDOW_FOLDS,
    trends.trends_by_category_stream: trends_sql.CATEGORY_TRENDS,
    trends.rsi_threshold_signals_stream: trends_sql.RSI_SIGNALS,
    trends.chart_feeds_stream: trends_sql.CHART_VALUES,
    ledger.address_totals_stream: ledger_sql.ADDRESS_TOTALS,
    ledger.double_spend_alerts_stream: ledger_sql.DOUBLE_SPENDS,
    flows.feed_to_routes: flows_sql.ROUTED_MESSAGES,
    flows.feed_to_block_correlation: flows_sql.CORRELATED_MESSAGES,
    flows.feed_to_trends: flows_sql.MESSAGE_TRENDS,
    flows.run_all_jobs: flows_sql.OUTPUT_COUNTS,
}
QUERIES = BATCH_QUERIES | STREAM_QUERIES


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), QUERIES[query], sample_dir)


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_matches_sql_on_edge_cases(spark, awkward_dir, many_slices, query):
    assert_matches_sql(query(spark, awkward_dir), QUERIES[query], awkward_dir)


@pytest.mark.parametrize("query", STREAM_QUERIES)
def test_stream_matches_sql_on_out_of_order_edge_cases_after_crash(
    spark, awkward_dir, crashes, query
):
    assert_matches_sql(query(spark, awkward_dir), QUERIES[query], awkward_dir)
    assert crashes


@pytest.mark.parametrize("query", all_queries().values())
def test_handles_empty_tables(spark, empty_dir, query):
    result = query(spark, empty_dir)
    if query in QUERIES:
        assert_matches_sql(result, QUERIES[query], empty_dir)
    else:
        assert result.isEmpty()
