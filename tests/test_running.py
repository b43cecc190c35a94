"""Tests for starting, continuously running, stopping and resuming jobs, from Python and from the CLI."""

import inspect
import os
import signal
import time
from threading import Event, Thread

import pytest
from pyspark.errors import StreamingQueryException

from coinwake.cli import build_parser, main
from coinwake.commands import BATCH_COMMANDS, STREAM_COMMANDS
from coinwake.functions.times import DAY, HOUR
from coinwake.schemas import BLOCK_LINK, BLOCK_RECORD, RAW_MESSAGE, TX_RECORD
from coinwake.streaming.flow import StreamingPipeline
from coinwake.streaming.ingest import LandingJob
from coinwake.streaming.ledger import HeavyAddressJob
from coinwake.streaming.routing import CategoryVolumeJob
from coinwake.streaming.stages import stop_queries, supervise_queries
from coinwake.streaming.trends import CategoryTrendJob, TrendJob
from tests.support import (
    Folder,
    timestamp_at,
    make_block_record,
    make_block_link,
    message,
    record,
    make_transaction_json,
    collect_sorted_values,
)


def make_tx_message(msg_id: int, amount_btc: int) -> dict:
    return message(
        msg_id,
        make_transaction_json([amount_btc * 10**8], tx_index=msg_id),
        seconds=10 * msg_id,
    )


def test_pipeline_processes_new_input_stops_and_resumes(spark, tmp_path):
    messages = Folder(tmp_path / "messages", RAW_MESSAGE)
    links = Folder(tmp_path / "links", BLOCK_LINK).add(
        [make_block_link("b", 1), make_block_link("b", 3)]
    )
    blocks = Folder(tmp_path / "blocks", BLOCK_RECORD).add([make_block_record(1, "b")])

    def build_pipeline() -> StreamingPipeline:
        return StreamingPipeline(
            messages.stream(spark),
            f"{tmp_path}/out",
            links.stream(spark),
            blocks.stream(spark),
        )

    def get_row_counts() -> dict[str, int]:
        return {
            name: count
            for name, count in collect_sorted_values(
                build_pipeline().row_counts(), "output_name", "row_count"
            )
            if count
        }

    queries = build_pipeline().start(f"{tmp_path}/checkpoint", interval=0.1)
    try:
        messages.add([make_tx_message(1, 500), message(2, "junk")])
        for query in queries:
            query.processAllAvailable()
    finally:
        stop_queries(queries)
    per_tx_outputs = [
        "parsed",
        "correlated",
        "trends",
        "chart_ad",
        "chart_rsi",
        "chart_adx",
    ]
    initial_counts = {
        "landed": 2,
        "quarantined": 1,
        "category_5": 1,
        "alerts_high": 1,
    } | dict.fromkeys(per_tx_outputs, 1)
    assert get_row_counts() == initial_counts

    messages.add([make_tx_message(3, 2)])
    for _ in range(2):
        build_pipeline().drain(f"{tmp_path}/checkpoint")
    assert get_row_counts() == initial_counts | {
        "landed": 3,
        "category_2": 1,
    } | dict.fromkeys(per_tx_outputs, 2)


def test_one_failed_query_stops_the_others(spark, tmp_path, crash_before):
    messages = Folder(tmp_path / "messages", RAW_MESSAGE).add([make_tx_message(1, 1)])
    pipeline = StreamingPipeline(
        messages.stream(spark), f"{tmp_path}/out", stages=["parsing", "trends"]
    )
    crash_before("ticks/batch=0")
    with pytest.raises(StreamingQueryException, match="crash"):
        supervise_queries(
            pipeline.start(f"{tmp_path}/checkpoint", interval=0.1), Event()
        )
    assert not spark.streams.active


def test_pipeline_rejects_missing_inputs_and_unknown_stages(spark, tmp_path):
    messages_df = Folder(tmp_path, RAW_MESSAGE).stream(spark)
    with pytest.raises(ValueError, match="link and block streams"):
        StreamingPipeline(messages_df, "out")
    with pytest.raises(ValueError, match="unknown stages"):
        StreamingPipeline(messages_df, "out", stages=["mining"])


def test_new_checkpoint_requires_new_target_and_rebuilds_same_rows(spark, tmp_path):
    source = Folder(tmp_path / "messages", RAW_MESSAGE).add(
        [message(1, " a\r\n"), message(2, "")]
    )
    LandingJob(source.stream(spark), f"{tmp_path}/out").drain(f"{tmp_path}/first")
    with pytest.raises(ValueError, match="another checkpoint"):
        LandingJob(source.stream(spark), f"{tmp_path}/out").drain(f"{tmp_path}/second")
    job = LandingJob(source.stream(spark), f"{tmp_path}/new").drain(
        f"{tmp_path}/second"
    )
    assert collect_sorted_values(job.landed.read(), "msg_id", "payload") == [
        (1, " a\r\n"),
        (2, ""),
    ]


@pytest.mark.parametrize(
    ("job", "setting", "first", "same", "other"),
    [
        (TrendJob, "window", 10, 10.0, 60),
        (CategoryTrendJob, "bounds", (1, 2), [1.0, 2.0], (1, 3)),
        (CategoryVolumeJob, "bounds", (1, 2), [1.0, 2.0], (1, 3)),
        (HeavyAddressJob, "share", 0.1, 0.1, 0.2),
    ],
)
def test_job_rejects_resume_with_changed_settings(
    spark, tmp_path, job, setting, first, same, other
):
    def run_job(value):
        source_df = Folder(tmp_path / "records", TX_RECORD).stream(spark)
        job(source_df, f"{tmp_path}/out", **{setting: value}).drain(
            f"{tmp_path}/checkpoint"
        )

    run_job(first)
    run_job(same)
    with pytest.raises(ValueError, match="cannot resume"):
        run_job(other)


def test_stage_startup_failure_leaves_no_active_queries(spark, tmp_path):
    messages_df = Folder(tmp_path / "messages", RAW_MESSAGE).stream(spark)
    with pytest.raises(ValueError, match="rising bounds"):
        StreamingPipeline(
            messages_df, f"{tmp_path}/out", stages=["parsing", "routing"], bounds=[2, 1]
        ).start(f"{tmp_path}/checkpoint")
    assert not spark.streams.active


def test_watermarked_aggregation_does_not_update_closed_windows(spark, tmp_path):
    source = Folder(tmp_path / "records", TX_RECORD)
    for rec_id in (0, 2):
        source.add([record(rec_id, DAY), record(rec_id + 1, 2 * DAY)])
        job = CategoryVolumeJob(
            source.stream(spark), f"{tmp_path}/out", lateness=HOUR
        ).drain(f"{tmp_path}/checkpoint")
    assert collect_sorted_values(job.table.read(), "minute_start", "records") == [
        (timestamp_at(DAY), 1),
        (timestamp_at(2 * DAY), 2),
    ]


@pytest.mark.parametrize(("command", "job"), (STREAM_COMMANDS | BATCH_COMMANDS).items())
def test_every_job_parameter_has_a_cli_option(command, job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "--help"])
    usage = capsys.readouterr().out
    for parameter in inspect.signature(job).parameters.keys() - {"spark"}:
        assert "--" + parameter.replace("_", "-") in usage


def test_commands_read_upstream_output_directories(spark, tmp_path):
    block_payload = {
        "op": "block",
        "x": {"hash": "b", "height": 7, "tx_indexes": [1, 20]},
    }
    Folder(tmp_path / "feed", RAW_MESSAGE).add(
        [make_tx_message(1, 3), make_tx_message(20, 3), message(30, block_payload)]
    )

    def run_command(command: str, options: str) -> None:
        args_file = tmp_path / f"{command}.txt"
        args_file.write_text(
            f"{options}  # inputs\n--target {tmp_path}/{command}\n--checkpoint {tmp_path}/at-{command}"
        )
        main([command, f"@{args_file}"])

    run_command("land", f"--messages {tmp_path}/feed")
    for command in ("parse", "parse-blocks", "split-blocks"):
        run_command(command, f"--messages {tmp_path}/land/landed")
    input_options = f"--records {tmp_path}/parse/messages/outcome=parsed --links {tmp_path}/split-blocks/links"
    run_command(
        "correlate",
        f"{input_options} --blocks {tmp_path}/parse-blocks/blocks --window 60",
    )
    run_command("status", input_options)
    main(
        [
            "snapshot",
            "--table",
            f"{tmp_path}/status/table",
            "--key",
            "tx_index",
            "--output",
            f"{tmp_path}/snapshot",
        ]
    )

    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/correlate/joined"), "tx.rec_id", "block.height"
    ) == [(1, 7)]
    assert (
        collect_sorted_values(spark.read.parquet(f"{tmp_path}/snapshot"), "status")
        == ["confirmed"] * 2
    )


def test_query_command_prints_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "query",
            "--name",
            "late_arrival_report",
            "--data-dir",
            awkward_dir,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert "allowance_seconds" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/report").count() == 6


def test_follow_mode_shuts_down_gracefully_on_sigterm(spark, tmp_path):
    Folder(tmp_path / "feed", RAW_MESSAGE).add([message(1, "text")])

    def send_sigterm_after_first_batch() -> None:
        while not (tmp_path / "checkpoint" / "landed" / "commits" / "0").exists():
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    Thread(target=send_sigterm_after_first_batch, daemon=True).start()
    path_options = f"--messages {tmp_path}/feed --target {tmp_path}/out --checkpoint {tmp_path}/checkpoint"
    main(["land", *path_options.split(), "--follow"])

    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) == signal.SIG_DFL
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/out/landed"), "payload"
    ) == ["text"]
