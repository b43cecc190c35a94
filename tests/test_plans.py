"""Tests for the physical plans of the core operators: column pruning, pushdown, shuffles and JVM-only execution."""

import re

import pytest

from coinwake import scratch
from coinwake.operators import pinned
from coinwake.operators.alerts import alerts, build_hourly_digest
from coinwake.operators.bars import build_bars, build_candles, to_ticks
from coinwake.operators.correlation import correlate
from coinwake.operators.frames import decode_transactions
from coinwake.operators.parsing import parse_transactions
from coinwake.operators.routing import categorize, route_by_rules
from coinwake.operators.sketches import estimate_active_addresses
from coinwake.plans import feed, ledger
from coinwake.scratch import materialize
from coinwake.session import session_defaults


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_parsing_and_routing_scan_and_parse_once_without_shuffle(sample, plan_of):
    plan = plan_of(categorize(parse_transactions(sample.read("raw_messages"))))
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), plan.count("parseJson")) == (
        1,
        0,
        1,
    )
    assert "Python" not in plan


def test_alert_threshold_is_pushed_down_to_scan(sample, plan_of):
    assert "GreaterThanOrEqual(total_input,100.0)" in plan_of(
        alerts(sample.read("tx_records"))
    )


def test_candles_prune_columns_and_partially_aggregate_before_single_shuffle(
    sample, plan_of
):
    plan = plan_of(build_candles(to_ticks(sample.read("tx_records"))))
    assert (
        "ReadSchema: struct<rec_id:bigint,event_time:timestamp,total_input:double>"
        in plan
    )
    assert steps(plan, "Exchange") == 1 and "partial_min_by" in plan


def test_address_reports_prune_script_fields(sample, plan_of):
    assert (
        "script"
        not in re.search(
            "ReadSchema: .*",
            plan_of(estimate_active_addresses(sample.read("tx_records"))),
        )[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        feed.validate_tx_records,
        ledger.address_retention,
        ledger.net_transfer_sizes,
        ledger.spent_coin_ages,
        ledger.unspent_outputs,
        ledger.category_flow_matrix,
        ledger.verify_input_amounts,
    ],
)
def test_audits_prune_script_fields_in_every_scan(
    spark, sample_dir, plan_of, monkeypatch, query
):
    plans, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, path: plans.append(plan_of(df)) or original_save(df, path),
    )
    plans.append(plan_of(query(spark, sample_dir)))
    schemas = re.findall("ReadSchema: .*", "".join(plans))
    assert any("inputs" in schema for schema in schemas) and not any(
        "script" in schema for schema in schemas
    )


def test_build_bars_shuffles_ticks_once(sample, plan_of):
    upstream_plan = plan_of(build_bars(to_ticks(sample.read("tx_records")))).split(
        ") MapInArrow"
    )[0]
    assert (steps(upstream_plan, "Scan"), steps(upstream_plan, "Exchange")) == (1, 1)


@pytest.mark.parametrize("rows_per_part", [100, 10_000], ids=["with a hub", "without"])
def test_join_does_not_shuffle_cached_edges(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(pinned, "ROWS_PER_PART", rows_per_part)
    edges_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS parent", "id AS node"
    )
    frontier_df = materialize(spark.range(0, 3000, 2).toDF("parent"))
    with session_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pinned.pinned(edges_df, "parent") as join_edges:
        joined_df = join_edges(frontier_df)
        assert sorted(row.node for row in joined_df.collect()) == [
            n for n in range(3000) if n % 3 == 0 or n % 2 == 0
        ]
        assert (
            "Exchange"
            not in joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("InMemoryTableScan")[0]
        )


def test_joins_are_equi_joins(sample, plan_of):
    correlated_df = correlate(
        *map(sample.read, ("tx_records", "block_links", "block_records"))
    )
    for result_df in (
        correlated_df,
        route_by_rules(sample.read("tx_records"), sample.read("route_rules")),
    ):
        assert not re.search("Cartesian|NestedLoop|Python", plan_of(result_df))


def test_hourly_digest_applies_group_limit_before_shuffle(sample, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        build_hourly_digest(sample.read("tx_records"))
    )


def test_filtering_decoded_frames_evaluates_udf_once(sample, plan_of):
    assert (
        steps(
            plan_of(decode_transactions(sample.read("wire_frames")).filter("decoded")),
            "ArrowEvalPython",
        )
        == 1
    )
