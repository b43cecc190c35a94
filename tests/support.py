"""Test helpers for building small input datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinwake.schemas import TX_RECORD
from coinwake.sources.logs import Log

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Convert seconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def make_tx_output(addr="someone", value=1.0, tx_index=0, n=0) -> dict:
    return {
        "spent": False,
        "tx_index": tx_index,
        "type": 0,
        "addr": addr,
        "value": value,
        "n": n,
        "script": "76",
    }


def make_tx_input(tx_index=0, n=0, addr="someone", value=1.0) -> dict:
    return {
        "sequence": 7,
        "prev_out": make_tx_output(addr, value, tx_index, n),
        "script": "48",
    }


def record(
    rec_id: int, seconds: float = 0, amount: float | None = 1.0, **fields
) -> dict:
    return {
        "rec_id": rec_id,
        "event_time": timestamp_at(seconds),
        "tx_hash": f"hash-{rec_id}",
        "op": "utx",
        "lock_time": 0,
        "ver": 1,
        "tx_size": 200,
        "inputs": [make_tx_input()],
        "tx_time": 5,
        "tx_index": rec_id,
        "vin_sz": 1,
        "vout_sz": 1,
        "relayed_by": "relay",
        "total_input": amount,
        "total_output": 0.5,
        "fees": 0.0001,
        "outs": [make_tx_output()],
    } | fields


def make_block_link(
    block_hash: str | None, tx_index: int | None, seconds: float = 0
) -> dict:
    return {
        "block_hash": block_hash,
        "tx_index": tx_index,
        "event_time": timestamp_at(seconds),
    }


def make_block_record(
    block_rec_id: int, block_hash: str | None, seconds: float = 0, **fields
) -> dict:
    return {
        "block_rec_id": block_rec_id,
        "event_time": timestamp_at(seconds),
        "block_hash": block_hash,
        "prev_hash": None,
        "height": block_rec_id,
        "block_time": 5,
        "tx_indexes": [],
    } | fields


def make_transaction_json(
    inputs: Sequence = (100_000_000,), outputs: Sequence = (50_000_000,), **fields
) -> dict:
    """Build a valid transaction message with the given input and output values in satoshi."""
    return {
        "op": "utx",
        "x": {
            "lock_time": 0,
            "ver": 1,
            "size": 200,
            "time": 5,
            "tx_index": 9,
            "vin_sz": len(inputs),
            "vout_sz": len(outputs),
            "hash": "hash",
            "relayed_by": "relay",
            "inputs": [make_tx_input(value=value) for value in inputs],
            "out": [
                make_tx_output(value=value, n=n) for n, value in enumerate(outputs)
            ],
        }
        | fields,
    }


def message(msg_id: int, payload: dict | str | None, seconds: float = 0) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"msg_id": msg_id, "event_time": timestamp_at(seconds), "payload": text}


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, TX_RECORD)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    rows = sorted(tuple(row.values()) for row in collect_rows(df.selectExpr(*columns)))
    return [row[0] for row in rows] if len(columns) == 1 else rows


class Folder:
    """An append-only table that writes one Parquet file per append."""

    def __init__(self, path: Path, schema: StructType):
        self.path, self.schema = path, schema
        path.mkdir(parents=True, exist_ok=True)

    def add(self, rows: Iterable[dict]) -> "Folder":
        name = f"{len(list(self.path.iterdir())):04}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(self.schema)),
            self.path / f".{name}",
        )
        (self.path / f".{name}").rename(self.path / name)
        return self

    def stream(self, spark: SparkSession) -> DataFrame:
        return Log(spark, str(self.path), self.schema).stream()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query result, comparing only the columns the query returns."""
    expected = run_sql(query, data_dir)
    assert_same_rows(
        df.toArrow().select(expected.column_names).to_pylist(), expected.to_pylist()
    )


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, allowing float rounding error and treating NaNs as equal."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: dict) -> tuple:
    values = [
        value.timestamp().hex() if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | dict | list)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
