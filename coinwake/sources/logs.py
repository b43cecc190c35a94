"""File-based append-only logs: job inputs and the outputs of Spark's file sink."""

from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from coinwake.dataframes import create_empty_df
from coinwake.schemas import STRING, TIMESTAMP, struct
from coinwake.sources.files import FileSystem

# With this many bytes per core, a scan uses all cores regardless of file layout.
_SUFFICIENT_BYTES_PER_CORE = 64 << 20
# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 256 << 10


def build_file_sink_writer(
    df: DataFrame, path: str, *partition_by: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Build a writer for Spark's file sink, whose manifest gives exactly-once output for each micro-batch."""
    return (
        df.writeStream.format(file_format)
        .partitionBy(*partition_by)
        .option("path", path)
    )


@dataclass(frozen=True)
class Log:
    """A log stored in a file or directory, read with an explicit schema.

    File sink output is read through its manifest, which excludes files from failed tasks. This also applies
    when ``path`` is a single sink partition, such as ``routes/category=5``. Partition discovery is disabled
    unless ``partitioned`` is set, in which case the last schema column is the partition column.

    Use ``spread`` when per-row processing is expensive. If the log has too few files or row groups to use all
    cores, it is repartitioned by its first column and timestamp columns. Large logs are never shuffled.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partitioned: bool = False

    def read(self, spread: bool = False) -> DataFrame:
        """Read the log's current contents as a batch DataFrame."""
        if not self._is_sink_partition():
            df = self._load(self.spark.read, self.path)
        elif self._files.exists(self.path):
            df = self._load_partition(self.spark.read)
        else:
            df = create_empty_df(self.spark, self.schema)
        return self._spread(df) if spread else df

    def stream(
        self, spread: bool = False, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and future rows. Each trigger reads all new files unless ``files_per_batch`` is set."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._is_sink_partition():
            df = self._load_partition(reader)
        elif self._files.is_file(self.path):
            # Spark can only stream a single file if its path is a glob pattern.
            parent, name = self._split_path()
            df = self._load(reader, f"{parent}/{{{name}}}")
        else:
            df = self._load(reader, self.path)
        return self._spread(df) if spread else df

    @property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _split_path(self) -> tuple[str, str]:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return (parent if separator else "."), name

    def _is_sink_partition(self) -> bool:
        parent, name = self._split_path()
        return "=" in name and self._files.exists(f"{parent}/_spark_metadata")

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.load(
            path,
            self.file_format,
            self.schema,
            recursiveFileLookup=not self.partitioned,
        )

    def _load_partition(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        parent, name = self._split_path()
        column, _, value = name.partition("=")
        df = reader.load(
            parent, self.file_format, struct(self.schema, **{column: STRING})
        )
        return df.filter(F.col(column) == value).drop(column)

    def _spread(self, df: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        file_sizes = list(islice(self._files.file_sizes(self.path), num_cores))
        num_tasks = min(num_cores, sum(file_sizes) // _MIN_TASK_BYTES)
        if (
            num_tasks < 2
            or sum(file_sizes) >= num_cores * _SUFFICIENT_BYTES_PER_CORE
            or self._splits(file_sizes) >= num_tasks
        ):
            return df
        # Use hash partitioning: round-robin would first sort the rows in the task that is already the bottleneck.
        timestamp_columns = (
            field.name for field in self.schema if field.dataType == TIMESTAMP
        )
        return df.repartition(num_tasks, self.schema.names[0], *timestamp_columns)

    def _splits(self, file_sizes: list[int]) -> int:
        """Estimate the number of input splits from the sizes of the log's first files."""
        if self._files.is_file(self.path):
            return min(
                self._files.row_groups(self.path),
                sum(file_sizes) // _MIN_SPLIT_BYTES + 1,
            )
        return len(file_sizes)
