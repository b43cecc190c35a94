"""Compare sketch estimates with exact results, on data whose cardinality exceeds the sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coinwake.operators.membership import build_bloom_filter, probe_bloom_filter
from coinwake.plans import estimates
from coinwake.sources.tables import DataFolder
from tests.support import record, records, collect_rows, run_sql, collect_sorted_values

PAYMENTS_SQL = "(SELECT event_time, unnest(outs).addr AS addr FROM tx_records)"
SPENDS_SQL = "(SELECT event_time, unnest(inputs).prev_out.addr AS addr FROM tx_records)"


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write three files of high-cardinality records spanning 30 minutes. Half the records pay a single-use address."""
    output_dir = tmp_path_factory.mktemp("crowded")
    addr_expr = "if(id % 2 = 0, 'once-' || id, 'often-' || int(1 / rand(1)))"
    records(spark, [record(0)]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(150_000)))
    ).withColumns(
        {
            "rec_id": F.expr("bigint(id)"),
            "event_time": F.expr("timestamp_seconds(id % 1800 - 900)"),
            "total_input": F.expr("exp(3 * randn(2))"),
            "fees": F.expr("rand(3) / 1000"),
            "outs": F.array(F.col("outs")[0].withField("addr", F.expr(addr_expr))),
        }
    ).drop(
        "id"
    ).repartition(
        3
    ).write.parquet(
        f"{output_dir}/tx_records.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_sorted_groups(statement: str, data_dir: str) -> dict:
    values_by_period = defaultdict(list)
    for row in run_sql(f"{statement} ORDER BY value", data_dir).to_pylist():
        values_by_period[row["period"]].append(row["value"])
    return values_by_period


def assert_is_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank, "the estimate is none of the values"
    assert (
        upper_rank >= (quantile - rank_error) * len(values) - 1
        and lower_rank <= (quantile + rank_error) * len(values) + 1
    )


def test_distinct_address_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT grain, floor(epoch(event_time) / seconds) * seconds AS start, count(*) AS mentions,
            count(DISTINCT addr) AS addresses
        FROM ({PAYMENTS_SQL} UNION ALL {SPENDS_SQL}), (VALUES ('hour', 3600), ('day', 86400)) AS grains(grain, seconds)
        WHERE addr != 'null' GROUP BY 1, 2 ORDER BY 1, 2""",
        data_dir,
    ).to_pylist()
    result = estimates.approx_active_addresses(spark, data_dir)
    estimated = collect_sorted_values(
        result, "grain", "unix_seconds(period_start)", "mentions", "addresses"
    )
    assert estimated == [
        (
            row["grain"],
            row["start"],
            row["mentions"],
            pytest.approx(row["addresses"], rel=0.05, abs=2),
        )
        for row in exact
    ]


def test_daily_quantiles_are_within_rank_error(spark, data_dir):
    amounts_by_day = query_sorted_groups(
        "SELECT floor(epoch(event_time) / 86400) AS period, total_input AS value FROM tx_records WHERE isfinite(value)",
        data_dir,
    )
    result = collect_rows(
        estimates.approx_amount_quantiles(spark, data_dir).withColumn(
            "day", F.unix_date("event_day")
        )
    )
    assert len(result) == 7 * len(amounts_by_day)
    for row in result:
        assert row["records"] == len(amounts_by_day[row["day"]])
        assert_is_quantile(
            row["amount"], amounts_by_day[row["day"]], row["pct"] / 100, 0.002
        )


def test_fee_rates_stay_within_rank_error_across_batches_and_a_crash(
    spark, data_dir, crashes
):
    rates_by_window = query_sorted_groups(
        """SELECT floor(epoch(event_time) / 600) * 600 AS period, fees * 1e8 / tx_size AS value
        FROM tx_records WHERE isfinite(fees) AND fees >= 0 AND tx_size > 0""",
        data_dir,
    )
    result = collect_rows(estimates.approx_fee_rates_stream(spark, data_dir))
    assert len(result) == len(rates_by_window)
    for row in result:
        rates = rates_by_window[row["window_start"].timestamp()]
        assert row["records"] == len(rates)
        for percentile in (10, 50, 90):
            assert_is_quantile(
                row[f"p{percentile}_rate"], rates, percentile / 100, 0.01
            )


def test_finds_all_heavy_hitters_across_batches_and_a_crash(spark, data_dir, crashes):
    counts_table = run_sql(
        f"SELECT addr, count(*) AS n FROM {PAYMENTS_SQL} WHERE addr != 'null' GROUP BY 1",
        data_dir,
    )
    exact_counts = {row["addr"]: row["n"] for row in counts_table.to_pylist()}
    total_payments = sum(exact_counts.values())
    result = collect_rows(estimates.approx_heavy_addresses_stream(spark, data_dir))

    assert {
        addr for addr, n in exact_counts.items() if n >= 0.002 * total_payments
    } <= {row["addr"] for row in result}
    for row in result:
        assert row["total_payments"] == total_payments
        assert (
            exact_counts[row["addr"]]
            >= 0.001 * total_payments
            >= abs(row["payments"] - exact_counts[row["addr"]])
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(0, 200_000, 2), "id")
    probed_df = probe_bloom_filter(spark.range(200_000), "id", bloom_filter)
    ((true_positives, false_positives),) = collect_sorted_values(
        probed_df.filter("maybe_known"), "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    )
    assert true_positives == 100_000 and false_positives < 1000
    assert collect_sorted_values(bloom_filter, "sum(length(bits))")[0] < 1.5 * 100_000


def test_prefilter_keeps_all_links_to_stored_transactions(spark, awkward_dir):
    stored_tx_indexes = {
        row["tx_index"]
        for row in collect_rows(DataFolder(spark, awkward_dir).read("tx_records"))
    }
    result = collect_rows(estimates.approx_link_prefilter(spark, awkward_dir))
    link_counts = run_sql(
        "SELECT tx_index, count(*) AS n FROM block_links WHERE tx_index NOT NULL GROUP BY 1",
        awkward_dir,
    )

    assert {row["tx_index"]: row["links"] for row in result} == {
        row["tx_index"]: row["n"] for row in link_counts.to_pylist()
    }
    assert all(
        row["maybe_known"] for row in result if row["tx_index"] in stored_tx_indexes
    )
    assert (
        sum(
            row["maybe_known"]
            for row in result
            if row["tx_index"] not in stored_tx_indexes
        )
        <= 5
    )
