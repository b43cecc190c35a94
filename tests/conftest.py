import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from coinwake.operators import ordered, pinned
from coinwake.sources.files import FileSystem
from coinwake.sources.store import HistoryTable
from coinwake.sources.tables import TABLE_SCHEMAS, DataFolder
from coinwake.streaming.job import StreamJob
from tests.awkward import write_edge_case_tables
from tests.support import Folder

SIMULATED_CRASH_MESSAGE = "crash made up for the test"

# The tests run thousands of tiny jobs, so runtime is dominated by codegen, plan descriptions and file creation.
LOW_OVERHEAD_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark():
    """Return a SparkSession with a fractional-hour UTC offset. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which contains five hours of realistic feed data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in TABLE_SCHEMAS.items():
        Folder(data_dir / f"{table}.parquet", schema).add([])
    return str(data_dir)


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> DataFolder:
    return DataFolder(spark, sample_dir)


@pytest.fixture
def many_slices(spark, monkeypatch):
    """Split small inputs into many slices and tasks to mimic the partitioning of large inputs."""
    monkeypatch.setattr(ordered, "WINDOWS_PER_SLICE", 8)
    monkeypatch.setattr(pinned, "ROWS_PER_PART", 16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def crash_before(monkeypatch):
    """Return a function that injects a failure into the next commit to a path with the given suffix."""
    original_publish = FileSystem.publish

    def inject_failure(suffix: str) -> None:
        def crash_or_publish(fs, staging_path, final_path):
            if final_path.endswith(suffix):
                monkeypatch.setattr(FileSystem, "publish", original_publish)
                raise RuntimeError(SIMULATED_CRASH_MESSAGE)
            original_publish(fs, staging_path, final_path)

        monkeypatch.setattr(FileSystem, "publish", crash_or_publish)

    return inject_failure


@pytest.fixture
def crashes(monkeypatch) -> set[str]:
    """Crash and restart each job once, with one file per micro-batch and early table compaction.

    Jobs that write tables crash between two commits of their second batch. Other jobs have their last checkpoint
    commit marker deleted, simulating a crash just after the batch was written. Returns the paths of the crashed jobs.
    """
    crashed_paths = set()
    original_publish = FileSystem.publish
    original_launch = StreamJob.launch

    def publish_and_crash(fs, staging_path, final_path):
        original_publish(fs, staging_path, final_path)
        target, _, batch_dir = final_path.rsplit("/", 2)
        if (
            batch_dir == "batch=1"
            and "_compacted" not in final_path
            and target not in crashed_paths
        ):
            crashed_paths.add(target)
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    def launch_with_restart(job, checkpoint):
        try:
            for query in original_launch(job, checkpoint):
                query.awaitTermination()
        except StreamingQueryException as error:
            assert SIMULATED_CRASH_MESSAGE in str(error)
        else:
            for commits_dir in Path(checkpoint.removeprefix("file:")).glob("*/commits"):
                for last_commit in sorted(
                    commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
                )[-1:]:
                    last_commit.unlink()
                    crashed_paths.add(checkpoint)
        return original_launch(job, checkpoint)

    monkeypatch.setattr(
        DataFolder,
        "stream",
        lambda data, table, spread=False: data.log(table).stream(False, 1),
    )
    monkeypatch.setattr(FileSystem, "publish", publish_and_crash)
    monkeypatch.setattr(HistoryTable, "spans", (2, 4))
    monkeypatch.setattr(StreamJob, "launch", launch_with_restart)
    return crashed_paths
