"""Tests for tables, logs and the scratch directory."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coinwake import scratch
from coinwake.batch.ledger import Ledger
from coinwake.schemas import LONG, RAW_MESSAGE, STRING, struct
from coinwake.scratch import (
    materialize,
    materialize_with_metric,
    scratch_path,
    temporary_steps,
)
from coinwake.session import session_defaults
from coinwake.sources.logs import Log
from coinwake.sources.ranges import Ranges
from coinwake.sources.store import AppendTable, HistoryTable, KeyedTable, to_changelog
from coinwake.streaming.ingest import ParsingJob
from tests.support import (
    Folder,
    frame,
    message,
    record,
    records,
    make_transaction_json,
    collect_sorted_values,
)

ENTRY_SCHEMA = struct(name=STRING, value=LONG)


def entries(spark, *pairs):
    return frame(
        spark, ({"name": name, "value": value} for name, value in pairs), ENTRY_SCHEMA
    )


def content(df) -> dict:
    pairs = df.collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_commit_is_idempotent_and_rejects_batch_id_gaps(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA)
    assert table.next_batch() == 0 and table.read().isEmpty()
    table.commit(entries(spark, ("a", 1)), 0)
    table.commit(entries(spark, ("b", 2)), 0)
    with pytest.raises(ValueError, match="lacks batch 1"):
        table.commit(entries(spark, ("c", 3)), 2)
    assert content(table.read()) == {"a": 1}


def test_keyed_table_reads_are_consistent_across_compaction_levels(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["name"])
    table.spans = (2, 4)
    expected = {}
    for batch_id, name in enumerate(
        ["a", None, "b", "a", "c", None, "b", "d", "a", "e"]
    ):
        is_delete = batch_id in (3, 6)
        table.commit(
            to_changelog(entries(spark, (name, batch_id)), str(is_delete)), batch_id
        )
        expected[name] = batch_id
        if is_delete:
            del expected[name]
        assert table.next_batch() == batch_id + 1
        assert content(table.read()) == expected

    assert content(table.read(before=3)) == {"a": 0, None: 1, "b": 2}
    lookup_keys_df = entries(spark, ("b", 0), ("c", 0), (None, 0), ("e", 0)).select(
        "name"
    )
    assert content(table.lookup(lookup_keys_df, before=9)) == {"c": 4, None: 5}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_skips_large_batches(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), ENTRY_SCHEMA)
    table.spans, table.max_compacted_bytes = (2, 4), 20_000
    for batch_id, row_count in enumerate([1, 2000, 1, 1]):
        table.commit(
            spark.range(row_count).selectExpr(
                "sha2(string(id), 256) AS name", "id AS value"
            ),
            batch_id,
        )

    batch_dirs = {
        str(Path(file).parent).removeprefix(f"file:{tmp_path}/")
        for file in table.read().inputFiles()
    }
    assert batch_dirs == {"batch=0", "batch=1", "_compacted/2/batch=3"}
    assert table.read().count() == 2003


def test_replacing_groups_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["name"])
    table.upsert(
        entries(spark, ("same", 1), ("changed", 1), ("gone", 1), ("other", 1)), 0
    )
    group_keys_df = entries(
        spark, *((name, 0) for name in ("same", "changed", "gone", "new"))
    ).select("name")
    table.replace(
        table.lookup(group_keys_df, 1),
        entries(spark, ("same", 1), ("changed", 2), ("new", 2)),
        1,
    )

    assert content(table.batch(1)) == {"changed": 2, "new": 2}
    reopened_table = KeyedTable.open(spark, str(tmp_path), ["name"])
    assert content(reopened_table.read()) == {
        "same": 1,
        "changed": 2,
        "new": 2,
        "other": 1,
    }


@pytest.mark.parametrize("count", [0, 3, 500, 70_000])
def test_ranges_cover_all_values_and_exclude_the_widest_gap(spark, count):
    values_df = spark.range(count).selectExpr(
        "if(id = 0, -9223372036854775808, id * 1000) AS value"
    )
    ranges = Ranges.covering(values_df, "value")
    assert (
        len(ranges.bounds) <= 64
        and values_df.filter(ranges.holds("value")).count() == count
    )
    assert count > 1 << 16 or spark.range(1).filter(ranges.holds("id")).isEmpty()


def test_log_ignores_files_not_committed_by_sink(spark, tmp_path):
    source = Folder(tmp_path / "messages", RAW_MESSAGE).add(
        [message(1, make_transaction_json()), message(2, "junk")]
    )
    job = ParsingJob(source.stream(spark), f"{tmp_path}/out").drain(
        f"{tmp_path}/checkpoint"
    )
    Folder(Path(job.parsed.path), job.parsed.schema).add([record(99)])

    assert collect_sorted_values(job.parsed.read(), "rec_id") == [1]
    assert collect_sorted_values(job.quarantined.read(), "msg_id", "payload") == [
        (2, "junk")
    ]


def test_log_is_repartitioned_only_when_read_parallelism_is_too_low(
    spark, tmp_path, capsys
):
    arrow_table = pa.table(
        {
            "name": [random.Random(n).randbytes(100).hex() for n in range(3000)],
            "value": range(3000),
        }
    )
    pq.write_table(arrow_table, tmp_path / "single.parquet")
    pq.write_to_dataset(
        arrow_table, tmp_path / "many", max_rows_per_file=300, row_group_size=300
    )

    for name, expect_shuffle in (
        ("single.parquet", spark.sparkContext.defaultParallelism > 1),
        ("many", False),
    ):
        log_df = Log(spark, str(tmp_path / name), ENTRY_SCHEMA).read(spread=True)
        log_df.explain()
        assert ("Exchange" in capsys.readouterr().out, log_df.count()) == (
            expect_shuffle,
            3000,
        )


def test_interrupted_merge_leaves_ledger_readable_and_can_be_retried(
    spark, tmp_path, crash_before
):
    ledger = Ledger(spark, str(tmp_path))
    ledger.merge_records(
        records(spark, [record(1, tx_hash="hash", relayed_by="first")])
    )
    messages_df = frame(
        spark,
        [message(1, make_transaction_json(relayed_by="second")), message(2, "junk")],
        RAW_MESSAGE,
    )

    crash_before("entries/table/batch=1")
    with pytest.raises(StreamingQueryException, match="crash"):
        ledger.merge_messages(messages_df)
    assert collect_sorted_values(
        ledger.read(), "relayed_by", "sightings", "outcome"
    ) == [("first", 1, "kept")]

    ledger.merge_messages(messages_df)
    assert collect_sorted_values(
        ledger.read(), "relayed_by", "sightings", "outcome"
    ) == [("second", 2, "updated")]
    assert collect_sorted_values(ledger.quarantined.read(), "msg_id") == [2]


def test_temporary_steps_cleans_up_only_its_own_files_even_on_error(spark):
    retained_df, row_count = materialize_with_metric(spark.range(3), "count(*)")
    with pytest.raises(RuntimeError), temporary_steps(spark):
        temp_files = materialize(
            retained_df.withColumn("id", F.col("id") + 1)
        ).inputFiles()
        raise RuntimeError("failure made up for the test")
    assert retained_df.count() == row_count == 3
    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_a_cluster(spark, monkeypatch):
    settings = {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    monkeypatch.setattr(spark.conf, "get", settings.get)
    assert scratch_path(spark, "label").startswith("hdfs://cluster/shared/coinwake-")

    settings.clear()
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "runs_locally", lambda _: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(spark, "label")


def test_session_defaults_preserve_explicit_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
