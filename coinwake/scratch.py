"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that is used more than once, or by the next pass of a loop, is written there as Parquet. Unlike a
cache it survives the loss of any executor, it has no lineage, and it gives the optimizer a measured size
to decide on broadcasts with.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinwake.session import JOB_DEFAULTS, runs_locally, session_defaults
from coinwake.sources.files import FileSystem

_temporary_steps: ContextVar[list[str] | None] = ContextVar(
    "temporary_steps", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory.

    Only a local session may fall back to a temporary directory: on a cluster, every executor must be able
    to read files written by the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not runs_locally(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coinwake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/coinwake-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame that reads them back. ``path`` must not already exist."""
    with session_defaults(rows.sparkSession, JOB_DEFAULTS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and return a DataFrame that reads them back."""
    path = scratch_path(rows.sparkSession, "step")
    materialized = save(rows, path)
    if (temp_paths := _temporary_steps.get()) is not None:
        temp_paths.append(path)
    return materialized


def materialize_with_metric(rows: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Return ``materialize(rows)`` and the value of the SQL aggregate ``metric_expr``, observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.expr(metric_expr).alias("measure"))
    )
    return materialized, observation.get["measure"]


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the directories created by ``materialize`` within this context on exit, even if an error occurs."""
    temp_paths: list[str] = []
    token = _temporary_steps.set(temp_paths)
    try:
        yield
    finally:
        _temporary_steps.reset(token)
        for path in temp_paths:
            FileSystem(spark, path).remove(path)
