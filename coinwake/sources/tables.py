"""Readers for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinwake import schemas
from coinwake.session import JOIN_DEFAULTS, apply_session_defaults
from coinwake.sources.logs import Log

TABLE_SCHEMAS = {
    "raw_messages": schemas.RAW_MESSAGE,
    "tx_records": schemas.TX_RECORD,
    "block_links": schemas.BLOCK_LINK,
    "block_records": schemas.BLOCK_RECORD,
    "wire_frames": schemas.WIRE_FRAME,
    "chart_updates": schemas.CHART_UPDATE,
    "route_rules": schemas.ROUTE_RULE,
    "link_log": schemas.LOGGED_LINK,
    "message_repairs": schemas.MESSAGE_REPAIR,
}


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each input table as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        apply_session_defaults(self.spark, JOIN_DEFAULTS)

    def log(self, table: str, schema: StructType | None = None) -> Log:
        """Open a table with its declared schema, or with the subset given in ``schema``."""
        return Log(
            self.spark, f"{self.path}/{table}.parquet", schema or TABLE_SCHEMAS[table]
        )

    def read(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.log(table).read(spread)

    def stream(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table as a stream."""
        return self.log(table).stream(spread)
