"""Test that micro-batches are processed incrementally, without scanning unaffected historical data.

The tests deliberately corrupt the files that a job must not read and restore them afterwards.
"""

from contextlib import contextmanager
from pathlib import Path

import pytest

from coinwake.batch.ledger import Ledger
from coinwake.functions.times import DAY, HOUR
from coinwake.operators.bars import to_ticks
from coinwake.operators.indicators import trends
from coinwake.schemas import BLOCK_LINK, BLOCK_RECORD, TX_RECORD
from coinwake.sources.store import AppendTable
from coinwake.streaming.correlation import BlockSummaryJob, LinkJoinJob
from coinwake.streaming.ledger import AddressTotalsJob, DedupeJob, DoubleSpendJob
from coinwake.streaming.routing import AlertBurstJob
from coinwake.streaming.trends import TrendTableJob
from tests.support import (
    Folder,
    assert_same_rows,
    make_block_record,
    make_block_link,
    record,
    records,
    collect_rows,
    make_tx_input,
    collect_sorted_values,
)


@contextmanager
def unreadable(folder: Path, pattern: str):
    contents = {path: path.read_bytes() for path in folder.glob(f"{pattern}/*.parquet")}
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def make_hourly_records(hours: range) -> list[dict]:
    return [
        record(hour, hour * HOUR, 100.0 + hour % 7, inputs=[make_tx_input(hour - 1)])
        for hour in hours
    ]


@pytest.fixture
def rows_looked_at(monkeypatch) -> list[int]:
    """Record how many stored rows pass the pushed-down filters of each lookup."""
    counts, original_within = [], AppendTable._within

    def spy_within(table, *args):
        df = original_within(table, *args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(AppendTable, "_within", spy_within)
    return counts


def test_trend_batch_prunes_earlier_day_partitions(spark, tmp_path):
    source = Folder(tmp_path / "records", TX_RECORD)
    rows = []

    def run_batch(new_rows):
        rows.extend(new_rows)
        return TrendTableJob(
            source.add(new_rows).stream(spark), f"{tmp_path}/out"
        ).drain(f"{tmp_path}/checkpoint")

    run_batch(make_hourly_records(range(48)))
    with unreadable(tmp_path, "out/*/batch=0/day=*"):
        run_batch([record(100, 2 * DAY + 30, 5.0)])
        job = run_batch([record(101, 2 * DAY + 31, 7.0), record(102, 2 * DAY, 900.0)])
    assert_same_rows(
        collect_rows(job.trends.read()),
        collect_rows(trends(to_ticks(records(spark, rows)))),
    )


def test_join_with_late_row_skips_intervening_hours(spark, tmp_path, rows_looked_at):
    transactions = Folder(tmp_path / "records", TX_RECORD).add(
        record(minute, 60 * minute) for minute in range(600)
    )
    links = Folder(tmp_path / "links", BLOCK_LINK)
    for new_links in (
        [],
        [make_block_link("b", 299, 60 * 299), make_block_link("b", 599, 60 * 599)],
    ):
        streams = transactions.stream(spark), links.add(new_links).stream(spark)
        job = LinkJoinJob(*streams, f"{tmp_path}/out").drain(f"{tmp_path}/checkpoint")
    assert collect_sorted_values(job.joined.read(), "rec_id") == [299, 599]
    assert rows_looked_at == [11 + 6]


def test_block_summary_reads_only_partitions_of_changed_blocks(spark, tmp_path):
    hours = range(120)
    transactions = Folder(tmp_path / "records", TX_RECORD).add(
        make_hourly_records(hours)
    )
    links = Folder(tmp_path / "links", BLOCK_LINK).add(
        make_block_link(f"b{hour}", hour, hour * HOUR) for hour in hours
    )
    blocks = Folder(tmp_path / "blocks", BLOCK_RECORD)
    blocks.add(
        make_block_record(hour, f"b{hour}", seconds=hour * HOUR) for hour in hours
    )

    def run_batch():
        streams = (folder.stream(spark) for folder in (transactions, links, blocks))
        return BlockSummaryJob(*streams, f"{tmp_path}/out").drain(
            f"{tmp_path}/checkpoint"
        )

    run_batch()
    transactions.add([record(1000, 108 * HOUR, 1.5)])
    links.add(
        [
            make_block_link("b108", 1000, 108 * HOUR + 60),
            make_block_link("b108", 108, 108 * HOUR + 90),
        ]
    )
    with unreadable(tmp_path, "out/members/batch=0/day=1970-01-0[1-4]"), unreadable(
        tmp_path, "out/table/batch=0"
    ):
        job = run_batch()
    updated_rows = collect_sorted_values(
        job.table.batch(1), "block_hash", "joined_rows", "transactions", "volume"
    )
    assert updated_rows == [("b108", 3, 2, 104.5)] and job.table.read().count() == len(
        hours
    )


@pytest.mark.parametrize(
    ("job", "history", "changed"),
    [
        (DedupeJob, "table/batch=0", "rec_id = 1000"),
        (AddressTotalsJob, "[tc][ah]*/batch=0", "transactions = 481"),
        (DoubleSpendJob, "claims/batch=0/day=1970-01-[01]*", "second_tx_index = 1000"),
        (AlertBurstJob, "table/batch=0/day=1970-01-[01]*", "alerts = 3"),
    ],
)
def test_keyed_job_does_not_scan_unaffected_history(
    spark, tmp_path, rows_looked_at, job, history, changed
):
    source = Folder(tmp_path / "records", TX_RECORD)

    def run_batch(new_rows):
        rows_looked_at.clear()
        return job(source.add(new_rows).stream(spark), f"{tmp_path}/out").drain(
            f"{tmp_path}/checkpoint"
        )

    *_, last = initial_rows = make_hourly_records(range(480))
    run_batch(initial_rows)
    with unreadable(tmp_path / "out", history):
        table = run_batch(
            [
                last | {"rec_id": 999},
                last | {"rec_id": 1000, "tx_index": 1000, "tx_hash": "new"},
            ]
        ).table
    assert table.read().filter(changed).count() == 1 and sum(rows_looked_at) <= 3


def test_merge_does_not_scan_ledger(spark, tmp_path, rows_looked_at):
    ledger = Ledger(spark, str(tmp_path))
    ledger.merge_records(records(spark, make_hourly_records(range(480))))
    with unreadable(tmp_path, "entries/table/batch=0"):
        ledger.merge_records(
            records(spark, [record(479), record(1000, tx_hash="hash-5")])
        )
    assert (
        collect_sorted_values(ledger.read().filter("sightings > 1"), "tx_hash")
        == ["hash-5"]
        and sum(rows_looked_at) == 1
    )
