"""Deduplicate transaction and block records, keeping the first to arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType


def deduplicate_by_key(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """For each non-null key, keep the row with the lowest ``order_column``, whose values must be unique.

    Uses an aggregation, so each task deduplicates its own rows before the shuffle.
    """
    value_columns = [name for name in df.columns if name != key]
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key)
    # Fixed-width types allow hash aggregation. Other types need sort aggregation, which is faster on a single struct.
    if all(
        isinstance(df.schema[name].dataType, NumericType | TimestampType | BooleanType)
        for name in value_columns
    ):
        return grouped.agg(
            *(
                F.expr(f"min_by({name}, {order_column}) AS {name}")
                for name in value_columns
            )
        )
    return grouped.agg(
        F.expr(f"min_by(struct({', '.join(value_columns)}), {order_column}) AS first")
    ).select(key, "first.*")


def transactions(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``tx_index``, ``rec_id`` and the given columns of each transaction's first record."""
    return deduplicate_by_key(
        records.select("tx_index", "rec_id", *columns), "tx_index", "rec_id"
    )


def deduplicate_blocks(blocks: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``block_hash``, ``block_rec_id`` and the given columns of each block's first record."""
    return deduplicate_by_key(
        blocks.select("block_hash", "block_rec_id", *columns),
        "block_hash",
        "block_rec_id",
    )
