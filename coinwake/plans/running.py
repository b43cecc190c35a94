"""Run a streaming job over a data directory, for queries that return a job's output."""

from pyspark.sql import SparkSession

from coinwake.scratch import scratch_path
from coinwake.sources.tables import DataFolder
from coinwake.streaming.job import StreamJob


def run_to_completion[Job: StreamJob](
    job_class: type[Job],
    spark: SparkSession,
    data_dir: str,
    table: str,
    *other_tables: str,
    spread: bool = False,
    **job_kwargs: object,
) -> Job:
    """Run a streaming job on the named tables from a fresh checkpoint until all input is processed.

    ``spread`` repartitions the first table across the available cores if it is too small to use them all.
    """
    data = DataFolder(spark, data_dir)
    job_dir = scratch_path(spark, job_class.__name__)
    streams = data.stream(table, spread), *map(data.stream, other_tables)
    return job_class(*streams, f"{job_dir}/output", **job_kwargs).drain(
        f"{job_dir}/checkpoint"
    )
