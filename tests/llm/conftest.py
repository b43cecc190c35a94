import pyarrow.parquet as pq
import pytest

from coinwake.llm import steps


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so small inputs use the same join strategy as large ones."""
    monkeypatch.setattr(steps, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
