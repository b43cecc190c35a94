"""What the corpus operators share on the Spark side: stored steps, checked broadcasts and added columns."""

import uuid
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinwake.scratch import (
    materialize,
    materialize_with_metric,
    save,
    scratch_path,
    temporary_steps,
)
from coinwake.session import apply_session_defaults, session_defaults
from coinwake.sources.files import FileSystem

BROADCAST_BYTES = 16 << 20

# Once a step is stored, nothing reads its shuffle files again.
_DEFAULT_STEP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def store(rows: DataFrame) -> DataFrame:
    """Compute rows once into the shared folder, free their shuffle files and return a scan of the result.

    An aggregate is also stored before it is joined back to its rows, because Spark splits a crowded key only
    between plain inputs.
    """
    with session_defaults(rows.sparkSession, _DEFAULT_STEP_CONF):
        return materialize(rows)


def store_with_metric(rows: DataFrame, measure: str) -> tuple[DataFrame, Any]:
    """Return ``store(rows)`` and the value of an SQL aggregate over them."""
    with session_defaults(rows.sparkSession, _DEFAULT_STEP_CONF):
        return materialize_with_metric(rows, measure)


def store_for_join(rows: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Store one side of a join, and mark it for broadcast if it proves small. A larger one is shuffled.

    ``row_bytes`` is an SQL expression for the memory that a row takes.
    """
    stored, size = store_with_metric(rows, f"zeroifnull(sum({row_bytes}))")
    return F.broadcast(stored) if size <= BROADCAST_BYTES else stored


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a scan of ``folder``, which is first filled with the result of ``compute`` unless it is there already.

    The folder appears only when it is complete. The steps that ``compute`` has stored on the way are removed.
    """
    files = FileSystem(spark, folder)
    if not files.exists(folder):
        staged = f"{folder.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
        with temporary_steps(spark):
            rows = compute()
            with session_defaults(spark, _DEFAULT_STEP_CONF):
                save(rows, staged)
        files.publish(staged, folder)
    return spark.read.parquet(folder)


def keeps_only_result[**Arguments](
    operator: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make an operator on DataFrames store its result and then remove the steps that it has stored on the way."""

    @wraps(operator)
    def tidy(*arguments: Arguments.args, **named: Arguments.kwargs) -> DataFrame:
        spark = next(
            given.sparkSession
            for given in (*arguments, *named.values())
            if isinstance(given, DataFrame)
        )
        with temporary_steps(spark):
            return save(
                operator(*arguments, **named), scratch_path(spark, operator.__name__)
            )

    return tidy


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Hand texts to Python two megabytes at a time, unless the session says otherwise.

    The arrays that a task makes of a batch are some twenty times its size. The setting stays, because
    the DataFrames that need it run later.
    """
    apply_session_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a column name like ``name`` that ``rows`` does not use."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct, which is computed once per row, as columns."""
    name = unique_column_name(rows, "added")
    rows = rows.withColumn(name, fields)
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)
