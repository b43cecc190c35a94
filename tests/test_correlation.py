"""Tests for windowed joins: boundary conditions and streaming with and without a watermark."""

import random
from functools import partial
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from coinwake import scratch
from coinwake.batch.backfill import correlate_stored
from coinwake.functions.times import DAY, HOUR
from coinwake.operators.correlation import (
    correlate,
    join_records_to_links,
    find_unlinked_records,
)
from coinwake.operators.link_audits import (
    classify_link_outcomes,
    compute_window_coverage,
)
from coinwake.plans import correlation_sql
from coinwake.schemas import BLOCK_LINK, BLOCK_RECORD, LOGGED_LINK, TX_RECORD
from coinwake.scratch import materialize
from coinwake.session import session_defaults
from coinwake.sources.tables import DataFolder
from coinwake.streaming.allowance import (
    POSITIONS_PER_BATCH,
    WatermarkedCorrelationJob,
    replay_arrivals,
)
from coinwake.streaming.correlation import CorrelationJob, LinkJoinJob
from tests.support import (
    Folder,
    assert_same_rows,
    timestamp_at,
    make_block_record,
    frame,
    make_block_link,
    record,
    records,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

SCHEMAS = {
    "tx_records": TX_RECORD,
    "block_links": BLOCK_LINK,
    "block_records": BLOCK_RECORD,
}
OFFSETS = [-300.000001, -300, 0, 300, 300.000001]


@pytest.mark.parametrize("start", [0, -1199.5])
def test_join_window_is_symmetric_and_inclusive(spark, start):
    records_df = records(
        spark,
        (
            record(rec_id, start + offset, tx_index=7)
            for rec_id, offset in enumerate(OFFSETS)
        ),
    )
    links_df = frame(
        spark,
        [
            make_block_link("b", 7, start),
            make_block_link("b", 7, start),
            make_block_link(None, 7, start + 300),
        ],
        BLOCK_LINK,
    )

    expected = [
        (1, timestamp_at(start)),
        (2, timestamp_at(start)),
        (3, timestamp_at(start + 300)),
    ]
    assert collect_sorted_values(
        join_records_to_links(records_df, links_df, salts=3), "rec_id", "pair_time"
    ) == sorted(2 * expected)
    assert collect_sorted_values(
        find_unlinked_records(records_df, links_df), "rec_id"
    ) == [0, 4]


def test_block_window_is_centered_on_later_of_link_and_record(spark):
    blocks = [
        make_block_record(block_rec_id, "b", 300 + offset, tx_indexes=[1, None])
        for block_rec_id, offset in enumerate(OFFSETS)
    ]
    tables = map(
        frame,
        [spark] * 3,
        ([record(1, 300)], [make_block_link("b", 1, 0)], blocks),
        SCHEMAS.values(),
    )
    joined = collect_rows(correlate(*tables).orderBy("block.block_rec_id"))

    assert [row["block"] for row in joined] == blocks[1:4]
    assert [row["tx"] for row in joined] == [record(1, 300)] * 3


def test_match_is_written_exactly_once_regardless_of_arrival_order(spark, tmp_path):
    folders = [Folder(tmp_path / table, schema) for table, schema in SCHEMAS.items()]
    arrival_orders = [
        *permutations(range(3)),
        (1, 1, 1),
        (0, 2, 2),
        (2, 0, 2),
        (2, 2, 0),
    ]
    # Use the largest time gap between link and block that still matches.
    matches = [
        (
            record(n, 300),
            make_block_link(f"b{n}", n, 0),
            make_block_record(n, f"b{n}", 600),
        )
        for n in range(len(arrival_orders))
    ]
    for batch in range(3):
        for side, folder in enumerate(folders):
            folder.add(
                rows[side]
                for rows, order in zip(matches, arrival_orders, strict=True)
                if order[side] == batch
            )
        streams = (folder.stream(spark) for folder in folders)
        job = CorrelationJob(*streams, f"{tmp_path}/out").drain(
            f"{tmp_path}/checkpoint"
        )
        assert collect_sorted_values(job.joined.read(), "tx.rec_id") == [
            n for n, order in enumerate(arrival_orders) if max(order) <= batch
        ]


def test_watermarked_join_matches_batch_join_after_crash_recovery(
    spark, awkward_dir, tmp_path, crashes
):
    def read_shifted_past_epoch(read):
        return [
            read(table).withColumn("event_time", F.expr("event_time + INTERVAL 1 HOUR"))
            for table in SCHEMAS
        ]

    data = DataFolder(spark, awkward_dir)
    job = CorrelationJob(
        *read_shifted_past_epoch(data.stream), f"{tmp_path}/out", lateness=DAY
    ).drain(f"{tmp_path}/checkpoint")

    columns = ["block_hash", "tx.rec_id", "block.block_rec_id", "pair_time"]
    expected = collect_rows(
        correlate(*read_shifted_past_epoch(data.read)).select(*columns)
    )
    assert expected and crashes
    assert_same_rows(collect_rows(job.joined.read().select(*columns)), expected)


def test_short_watermark_delay_evicts_state_without_losing_on_time_matches(
    spark, tmp_path
):
    rng = random.Random(1)
    times = [
        (HOUR + 10 * n, rng.randrange(-330, 331, 30), rng.randrange(-330, 631, 30))
        for n in range(150)
    ]
    tables = (
        [
            record(n, link_time + record_offset)
            for n, (link_time, record_offset, _) in enumerate(times)
        ],
        [
            make_block_link(f"b{n}", n, link_time)
            for n, (link_time, _, _) in enumerate(times)
        ],
        [
            make_block_record(n, f"b{n}", link_time + block_offset)
            for n, (link_time, _, block_offset) in enumerate(times)
        ],
    )
    folders = [Folder(tmp_path / table, schema) for table, schema in SCHEMAS.items()]
    streams = [folder.stream(spark) for folder in folders]
    job = CorrelationJob(*streams, f"{tmp_path}/out", lateness=1)
    eviction_counts = []
    for start in range(HOUR - 500, HOUR + 2500, 500):
        for folder, rows in zip(folders, tables, strict=True):
            folder.add(
                row
                for row in rows
                if timestamp_at(start) <= row["event_time"] < timestamp_at(start + 500)
            )
        (query,) = job.launch(f"{tmp_path}/checkpoint")
        query.awaitTermination()
        eviction_counts += [
            [operator.numRowsRemoved for operator in progress.stateOperators]
            for progress in query.recentProgress
        ]

    expected = collect_sorted_values(
        correlate(*map(frame, [spark] * 3, tables, SCHEMAS.values())), "tx.rec_id"
    )
    assert (
        len(expected) > 50
        and collect_sorted_values(job.joined.read(), "tx.rec_id") == expected
    )
    assert any(all(counts) for counts in eviction_counts), "both joins forget old rows"
    with pytest.raises(ValueError, match="cannot resume"):
        CorrelationJob(*streams, f"{tmp_path}/out", lateness=1, link_salts=3).drain(
            f"{tmp_path}/checkpoint"
        )


def test_watermark_drops_only_rows_beyond_allowed_lateness(spark, tmp_path):
    records_folder = Folder(tmp_path / "records", TX_RECORD)
    links_folder = Folder(tmp_path / "links", BLOCK_LINK)

    def run_link_join():
        job = LinkJoinJob(
            records_folder.stream(spark),
            links_folder.stream(spark),
            f"{tmp_path}/out",
            lateness=HOUR,
        )
        return collect_sorted_values(
            job.drain(f"{tmp_path}/checkpoint").joined.read(), "rec_id"
        )

    records_folder.add([record(1, DAY), record(2, 2 * DAY - 600), record(3, 2 * DAY)])
    links_folder.add([make_block_link("b", 3, 2 * DAY)])
    assert run_link_join() == [3]
    links_folder.add(
        [make_block_link("b", 1, DAY), make_block_link("b", 2, 2 * DAY - 600)]
    )
    assert run_link_join() == [2, 3]


@pytest.mark.parametrize("tx_index", ["7L", "id"], ids=["one transaction", "one block"])
def test_skewed_join_key_with_single_timestamp_is_split_across_tasks(spark, tx_index):
    num_rows = 40_000
    columns = [
        "id AS rec_id",
        f"{tx_index} AS tx_index",
        "timestamp_micros(0) AS event_time",
    ]
    # Spark measures skew in compressed bytes, so the rows need a payload column that survives column pruning.
    records_df = materialize(
        spark.range(num_rows, numPartitions=16).selectExpr(
            *columns, "sha2(string(id), 256) AS tx_hash"
        )
    )
    links_df = materialize(
        records_df.selectExpr("'b' AS block_hash", "tx_index", "event_time").distinct()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, skew_join_conf):
        joined_df = correlate(
            records_df,
            links_df,
            frame(spark, [make_block_record(1, "b")], BLOCK_RECORD),
        )
        rows_per_task = collect_sorted_values(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("tx.tx_hash").alias("n")
            ),
            "n",
        )
    assert sum(rows_per_task) == num_rows and max(rows_per_task) <= num_rows / 2


def test_audits_count_billions_of_matches_without_materializing_them(spark):
    num_rows = 100_000
    same_key_df = spark.range(num_rows).selectExpr(
        "'b' AS block_hash", "7L AS tx_index", "timestamp_micros(id) AS event_time"
    )

    assert set(
        collect_sorted_values(
            compute_window_coverage(same_key_df, same_key_df), "pairs", "matched_links"
        )
    ) == {(num_rows**2, num_rows)}
    outcomes_df = (
        classify_link_outcomes(same_key_df, same_key_df, same_key_df)
        .groupBy("outcome", "joined_rows")
        .count()
    )
    assert collect_sorted_values(outcomes_df, "outcome", "joined_rows", "count") == [
        ("joined", num_rows**2, num_rows)
    ]


def test_backfill_rerun_adds_only_new_pairs(spark, tmp_path):
    records_df = records(spark, [record(1), record(2, DAY)])
    blocks_df = frame(spark, [make_block_record(1, "b")], BLOCK_RECORD)
    for links in (
        [make_block_link("b", 1)],
        [make_block_link("b", 1), make_block_link("b", 1), make_block_link("b", 2)],
    ):
        table = correlate_stored(
            records_df, frame(spark, links, BLOCK_LINK), blocks_df, str(tmp_path)
        )
    assert collect_sorted_values(table.read(), "tx_index", "seen_live") == [
        (1, True),
        (2, False),
    ]


def test_audit_joins_repeated_blocks_only_to_records_near_their_link_times(
    spark, monkeypatch
):
    hourly_df = spark.range(2000).selectExpr(
        "'b' || id AS block_hash",
        "7L AS tx_index",
        "timestamp_seconds(3600 * id) AS event_time",
    )
    links_df = hourly_df.filter("event_time < timestamp_seconds(3600 * 100)")
    blocks_df = links_df.withColumn("copy", F.expr("explode(sequence(1, 40))"))
    saved_dfs, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, path: saved_dfs.append(original_save(df, path)) or saved_dfs[-1],
    )

    assert (
        collect_sorted_values(
            classify_link_outcomes(links_df, hourly_df, blocks_df), "joined_rows"
        )
        == [40] * 100
    )
    assert {
        df.count()
        for df in saved_dfs
        if {"block_hash", "tx_index", "at"} <= set(df.columns)
    } == {100}
    assert max(df.count() for df in saved_dfs) <= blocks_df.count()


def test_replay_drops_late_rows_and_evicts_state(spark, tmp_path, crashes):
    # (arrival batch, event time) for the record, link and block of each match. The late-data cutoff is -400 in batch 1.
    arrivals = [
        [(-1, -5000), (-1, -5000), (0, -5000)],
        [(0, 900), (0, 800), (0, 200)],
        [(1, -400), (1, -400), (1, -400)],
        [(1, -400.000001), (1, -400), (1, -400)],
        [(0, -1000), (0, -700), (1, -400)],
        [(0, -700), (0, -1000), (1, -400)],
        [(1, -400), (0, -700), (0, -700)],
        [(1, 2 * DAY), (1, 2 * DAY), (1, 2 * DAY)],
    ]
    positions = [
        [batch * POSITIONS_PER_BATCH + n for batch, _ in rows]
        for n, rows in enumerate(arrivals)
    ]
    event_times = [[seconds for _, seconds in rows] for rows in arrivals]
    tables = {
        "tx_records": (
            TX_RECORD,
            lambda n: record(positions[n][0], event_times[n][0], tx_index=n),
        ),
        "link_log": (
            LOGGED_LINK,
            lambda n: make_block_link(f"b{n}", n, event_times[n][1])
            | {"link_id": positions[n][1]},
        ),
        "block_records": (
            BLOCK_RECORD,
            lambda n: make_block_record(positions[n][2], f"b{n}", event_times[n][2]),
        ),
    }
    for table, (schema, make_row) in tables.items():
        Folder(tmp_path / f"{table}.parquet", schema).add(
            map(make_row, range(len(arrivals)))
        )
    logs = [DataFolder(spark, str(tmp_path)).log(table) for table in tables]
    job = replay_arrivals(
        logs,
        partial(WatermarkedCorrelationJob, target=f"{tmp_path}/out"),
        f"{tmp_path}/checkpoint",
    )

    matched_indexes = [0, 2, 4, 5, 6, 7]
    assert (
        sorted(
            run_sql(correlation_sql.CORRELATED_IN_TIME, str(tmp_path))[
                "tx_index"
            ].to_pylist()
        )
        == matched_indexes
    )
    joined = collect_rows(job.joined.read().orderBy("tx.tx_index"))
    assert crashes and [row["tx"] for row in joined] == list(
        map(tables["tx_records"][1], matched_indexes)
    )
    read_state = partial(
        spark.read.load,
        f"{tmp_path}/checkpoint/join-tables",
        "statestore",
        joinSide="left",
    )
    assert [read_state(operatorId=operator_id).count() for operator_id in range(2)] == [
        1,
        1,
    ], "only the last match is still waiting"


def replay_and_verify(spark, base_dir, arrivals):
    """Replay the (arrival batch, event time) of each record, link and block, and verify the output against the SQL reference."""
    tables = {
        "tx_records": TX_RECORD,
        "link_log": LOGGED_LINK,
        "block_records": BLOCK_RECORD,
    }
    matches = [
        (
            record(
                record_arrival[0] * POSITIONS_PER_BATCH + n,
                record_arrival[1],
                tx_index=n,
            ),
            make_block_link(f"b{n}", n, link_arrival[1])
            | {"link_id": link_arrival[0] * POSITIONS_PER_BATCH + n},
            make_block_record(
                block_arrival[0] * POSITIONS_PER_BATCH + n,
                f"b{n}",
                block_arrival[1],
                tx_indexes=[n, None],
            ),
        )
        for n, (record_arrival, link_arrival, block_arrival) in enumerate(arrivals)
    ]
    for (table, schema), rows in zip(
        tables.items(), zip(*matches, strict=True), strict=True
    ):
        Folder(base_dir / f"{table}.parquet", schema).add(rows)
    logs = [DataFolder(spark, str(base_dir)).log(table) for table in tables]
    job = replay_arrivals(
        logs,
        partial(WatermarkedCorrelationJob, target=f"{base_dir}/out"),
        f"{base_dir}/checkpoint",
    )

    matched_indexes = sorted(
        run_sql(correlation_sql.CORRELATED_IN_TIME, str(base_dir))[
            "tx_index"
        ].to_pylist()
    )
    joined = collect_rows(job.joined.read().orderBy("tx.tx_index"))
    assert matched_indexes and [(row["tx"], row["block"]) for row in joined] == [
        matches[n][::2] for n in matched_indexes
    ]
    return job


def test_replay_reuses_join_queries_and_forwards_only_pending_rows(
    spark, tmp_path, monkeypatch
):
    started_queries = []
    original_start = DataStreamWriter.start

    def start_and_track_query(writer, **options):
        started_queries.append(original_start(writer, **options))
        return started_queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_track_query)
    job = replay_and_verify(
        spark,
        tmp_path,
        [
            [(day, day * DAY + hour * HOUR)] * 3
            for day in range(4)
            for hour in range(10)
        ],
    )

    assert (
        job.clock.next_batch() == 4
    ), "the arrival batches are judged one after another"
    assert sum(query.name.endswith("join-tables") for query in started_queries) == 2
    assert not any(query.isActive for query in started_queries)
    pending_df = spark.read.parquet(f"{tmp_path}/out/passed_on").filter(
        "side != 'matches'"
    )
    match_indexes = collect_sorted_values(
        pending_df, f"coalesce(rec_id, link_id, block_rec_id) % {POSITIONS_PER_BATCH}"
    )
    assert match_indexes == sorted(
        3 * [9, 19, 29, 39]
    ), "only the rows of each day's last match"


def test_match_is_emitted_exactly_once_at_any_offset_between_cutoffs(
    spark, tmp_path, crashes
):
    # Cap event times at each batch's end time so that the rows of a match hit each boundary in turn.
    batch_end_times = [-3600, 0, 3600]
    event_times = [
        (
            record_time,
            record_time + link_offset,
            record_time + max(link_offset, 0) + block_offset,
        )
        for record_time in range(-5400, 900, 150)
        for link_offset, block_offset in product([-300, 0, 300], repeat=2)
    ]
    arrivals = [
        list(zip(batches, times, strict=True))
        for batches in product(range(3), repeat=3)
        for times in event_times
    ]
    replay_and_verify(
        spark,
        tmp_path,
        [
            rows
            for rows in arrivals
            if all(time <= batch_end_times[batch] for batch, time in rows)
        ],
    )

    sides = collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/out/passed_on").filter("batch = 1"), "side"
    )
    assert crashes and set(sides) == {"records", "links", "blocks", "matches"}
