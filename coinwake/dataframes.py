"""General-purpose DataFrame utilities."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on all columns of ``keys_df`` using null-safe equality."""
    key_cols = keys_df.columns
    right_df = keys_df.toDF(*(f"other_{name}" for name in key_cols))
    return df.join(
        right_df,
        F.expr(" AND ".join(f"{name} <=> other_{name}" for name in key_cols)),
        how,
    )
