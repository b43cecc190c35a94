"""Streaming and batch analytics over a feed of coin transactions.

Each command runs one job. A streaming job processes the available input and exits, or with --follow runs
until it is interrupted; either way it resumes from its checkpoint. Arguments can be read from a file
passed as @FILE. Durations are in seconds.
"""

import inspect
import json
import logging
import shlex
import signal
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from coinwake import schemas
from coinwake.commands import BATCH_COMMANDS, STREAM_COMMANDS
from coinwake.functions.avro_layouts import avro_to_spark_type
from coinwake.plans.catalog import all_queries
from coinwake.scratch import temporary_steps
from coinwake.session import JOB_DEFAULTS, build_session, session_defaults
from coinwake.sources.logs import Log
from coinwake.sources.registry import SchemaRegistry
from coinwake.sources.topics import KafkaBroker
from coinwake.streaming.bridge import Topics
from coinwake.streaming.flow import STAGES
from coinwake.streaming.job import EMIT_INTERVAL
from coinwake.streaming.stages import supervise_queries


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(assignment.split("=", 1) for assignment in text.split(","))


def _parse_topics(text: str) -> Topics:
    return Topics(**_parse_key_value_pairs(text))


def _parse_branch(text: str) -> tuple[str, str]:
    name, condition = text.split("=", 1)
    return name, condition


def _load_avro_schema(path: str) -> DataType:
    return avro_to_spark_type(json.loads(Path(path).read_text()))


def _load_avro_schemas(text: str) -> dict[int, DataType]:
    return {
        int(schema_id): _load_avro_schema(path)
        for schema_id, path in _parse_key_value_pairs(text).items()
    }


# CLI options are derived from each job's parameters. These are DataFrame inputs, read from a Parquet file or directory.
_INPUT_OPTIONS = {
    "messages": ("raw messages", schemas.RAW_MESSAGE),
    "records": ("typed transaction records", schemas.TX_RECORD),
    "links": ("links from blocks to transactions", schemas.BLOCK_LINK),
    "link_log": ("links with their log positions", schemas.LOGGED_LINK),
    "repairs": ("corrected texts for rejected messages", schemas.MESSAGE_REPAIR),
    "blocks": ("typed block records", schemas.BLOCK_RECORD),
    "frames": ("archived frames", schemas.WIRE_FRAME),
    "updates": ("chart updates", schemas.CHART_UPDATE),
}

# These are settings whose parsed values are passed directly to the job.
_SETTING_OPTIONS: dict[str, dict[str, Any]] = {
    "target": {"help": "folder for the job's outputs"},
    "output": {"help": "new folder for the result"},
    "data_dir": {"help": "folder that holds the input tables as NAME.parquet"},
    "name": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "model": {"help": "target of the command that trained the model"},
    "table": {"help": "folder of the table"},
    "key": {"nargs": "+", "help": "the table's key columns"},
    "stages": {"nargs": "+", "choices": STAGES, "help": "the stages to run"},
    "bounds": {
        "nargs": "+",
        "type": float,
        "help": "amounts at which the second and later size categories begin",
    },
    "branches": {
        "nargs": "+",
        "type": _parse_branch,
        "help": "branches in order, each as NAME=CONDITION in SQL",
    },
    "layouts": {
        "type": _load_avro_schemas,
        "help": "Avro schema files by id, as ID=FILE,ID=FILE; by default the known ones",
    },
    "delivered": {
        "type": _load_avro_schema,
        "help": "Avro schema file of the layout to deliver, with aliases and defaults",
    },
    "schema_id": {"type": int, "help": "id that tags the values"},
    "batch_positions": {"type": int, "help": "log positions in one arrival batch"},
    "console": {"action": "store_true", "help": "also print every alert"},
    "window": {"type": float, "help": "length of the job's window"},
    "join_window": {"type": float, "help": "how far apart joined rows may lie"},
    "trend_window": {"type": float, "help": "length of a bar"},
    "series": {
        "help": "column whose values each make a series, in place of the one overall series"
    },
    "periods": {"type": int, "help": "number of bars that the indicators smooth over"},
    "lateness": {
        "type": float,
        "help": "how late a row may come; without it every row counts",
    },
    "link_salts": {
        "type": int,
        "help": "with --lateness, the tasks that share one transaction's rows",
    },
    "block_salts": {
        "type": int,
        "help": "with --lateness, the tasks that share one block's rows",
    },
    "within": {
        "type": float,
        "help": "longest wait that counts as a fast confirmation",
    },
    "gap": {"type": float, "help": "longest pause within a burst"},
    "low": {"type": float, "help": "RSI below which the low zone lies"},
    "high": {"type": float, "help": "RSI above which the high zone lies"},
    "share": {
        "type": float,
        "help": "share of all payments that makes an address heavy",
    },
    "alert_share": {
        "type": float,
        "help": "share of the history that counts as unusual",
    },
    "bands": {"type": int, "help": "number of bands"},
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "UTC days to route, by default all",
    },
    "lengths": {"nargs": "+", "type": int, "help": "lengths of the bars"},
    "registry": {"type": SchemaRegistry, "help": "URL of the schema registry"},
    "topics": {
        "type": _parse_topics,
        "help": "other topic names, as ROLE=NAME,ROLE=NAME",
    },
}


class _ArgFileParser(ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coinwake").setLevel(logging.INFO)
    spark = build_session(f"coinwake {args.command}")
    with session_defaults(spark, JOB_DEFAULTS):
        if args.command in STREAM_COMMANDS:
            _run_stream(spark, args)
        else:
            _run_batch(spark, args)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = _ArgFileParser(
        "coinwake",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in (STREAM_COMMANDS | BATCH_COMMANDS).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for param in inspect.signature(job).parameters.values():
            _add_option(subparser, param)
        if name in STREAM_COMMANDS:
            subparser.add_argument(
                "--checkpoint", required=True, help="folder from which the job resumes"
            )
            subparser.add_argument(
                "--follow", action="store_true", help="keep running until interrupted"
            )
            subparser.add_argument(
                "--interval",
                type=float,
                default=EMIT_INTERVAL,
                help="time between micro-batches",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="most input files in one micro-batch",
            )
    return parser


def _add_option(subparser: ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    required = param.default is param.empty
    if param.name in _INPUT_OPTIONS:
        subparser.add_argument(
            flag, required=required, metavar="PATH", help=_INPUT_OPTIONS[param.name][0]
        )
    elif param.name in _SETTING_OPTIONS:
        option = subparser.add_argument(
            flag,
            required=required,
            default=param.default,
            **_SETTING_OPTIONS[param.name],
        )
        if not required and param.default:
            option.help += " (default: %(default)s)"
    elif param.name == "broker":
        subparser.add_argument(
            "--servers", required=True, help="bootstrap servers of the broker"
        )
        subparser.add_argument(
            "--broker-options",
            type=_parse_key_value_pairs,
            default={},
            help="as OPTION=VALUE,OPTION=VALUE",
        )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job = _call(
        STREAM_COMMANDS[args.command],
        spark,
        args,
        lambda log: log.stream(files_per_batch=args.files_per_batch),
    )
    if args.follow:
        with _trap_shutdown_signals() as shutdown:
            supervise_queries(job.start(args.checkpoint, args.interval), shutdown)
    else:
        job.drain(args.checkpoint)


@contextmanager
def _trap_shutdown_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, and restore the previous signal handlers on exit."""
    shutdown = Event()
    handlers = {
        signum: signal.signal(signum, lambda *_: shutdown.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield shutdown
    finally:
        for signum, handler in handlers.items():
            signal.signal(signum, handler)


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    with temporary_steps(spark):
        result = _call(BATCH_COMMANDS[args.command], spark, args, Log.read)
        if isinstance(result, DataFrame):
            result.show()


def _call(
    job: Callable,
    spark: SparkSession,
    args: Namespace,
    read_input: Callable[[Log], DataFrame],
) -> Any:
    """Call a job with its parsed arguments, loading its input paths as DataFrames."""
    kwargs = {}
    for name in inspect.signature(job).parameters:
        if name in _INPUT_OPTIONS and (path := getattr(args, name)):
            kwargs[name] = read_input(Log(spark, path, _INPUT_OPTIONS[name][1]))
        elif name in _SETTING_OPTIONS:
            kwargs[name] = getattr(args, name)
        elif name == "broker":
            kwargs[name] = KafkaBroker(spark, args.servers, args.broker_options)
        elif name == "spark":
            kwargs[name] = spark
    return job(**kwargs)
