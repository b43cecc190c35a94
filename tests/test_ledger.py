"""Tests for address and spend reports, using cases small enough to verify by hand."""

from coinwake.functions.times import DAY, HOUR
from coinwake.operators.addresses import compute_address_cohorts, compute_net_transfers
from coinwake.operators.spends import compute_coin_ages
from tests.support import (
    timestamp_at,
    make_tx_output,
    record,
    records,
    make_tx_input,
    collect_sorted_values,
)


def test_net_transfers_exclude_change_outputs(spark):
    inputs = [make_tx_input(addr="holder", value=2000.0), make_tx_input(addr="null")]
    outputs = [
        make_tx_output("holder", 1990.0),
        make_tx_output("shop", 2.0),
        make_tx_output("null", 3.0),
        make_tx_output("holder", float("nan")),
        None,
    ]
    rows = [
        record(1, amount=2001.0, inputs=inputs, outs=outputs),
        record(2, tx_index=1),
        record(3, 0, None, outs=None),
    ]
    result_df = compute_net_transfers(records(spark, rows))
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (1, 1990 * 10**8, 5 * 10**8, 6, 2),
        (3, 0, 0, None, 1),
    ]


def test_coin_age_is_measured_from_funding_transaction(spark):
    inputs = [
        make_tx_input(1, value=3.0),
        make_tx_input(2, value=5.0),
        make_tx_input(99),
        None,
    ]
    rows = [
        record(1, 0, inputs=[]),
        record(2, DAY + 1, inputs=None),
        record(3, DAY, inputs=inputs),
    ]
    result_df = compute_coin_ages(records(spark, rows))
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (timestamp_at(DAY), 0, 1, 5 * 10**8, 0.0),
        (timestamp_at(DAY), DAY, 1, 3 * 10**8, 3.0),
    ]


def test_address_cohort_is_fixed_by_first_seen_hour(spark):
    payments = [(0, "a", "b"), (HOUR, "a", "c"), (HOUR + 1, "a", "a")]
    rows = [
        record(
            rec_id,
            seconds,
            inputs=[make_tx_input(addr=payer)],
            outs=[make_tx_output(payee)],
        )
        for rec_id, (seconds, payer, payee) in enumerate(payments)
    ]
    result_df = compute_address_cohorts(records(spark, rows))
    expected = [
        (timestamp_at(0), timestamp_at(0), 2, 2),
        (timestamp_at(0), timestamp_at(HOUR), 1, 2),
        (timestamp_at(HOUR), timestamp_at(HOUR), 1, 1),
    ]
    assert collect_sorted_values(result_df, *result_df.columns) == expected
