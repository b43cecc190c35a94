"""Routing of transaction records by total input or by arbitrary conditions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinwake.functions.amounts import (
    SATOSHI_PER_COIN,
    SIZE_BOUNDS,
    is_finite,
    size_category,
    to_satoshi,
)
from coinwake.scratch import materialize


def categorize(records: DataFrame, bounds: Sequence[float] = SIZE_BOUNDS) -> DataFrame:
    """Add the size ``category`` to each record, dropping records with a null or NaN amount."""
    routable = records.filter("total_input IS NOT NULL AND NOT isnan(total_input)")
    return routable.withColumn("category", size_category(F.col("total_input"), bounds))


def route_by_conditions(
    records: DataFrame, branches: Sequence[tuple[str, Column | str]]
) -> DataFrame:
    """Add the ``branch_name`` of each record's first matching condition, and drop unmatched records.

    A condition is a Column or SQL expression over any fields. A null result does not match. Spark treats NaN as
    greater than any number, so a condition on amounts should exclude it, as ``at_least`` does.
    """
    cases = (
        F.when(F.expr(cond) if isinstance(cond, str) else cond, name)
        for name, cond in branches
    )
    routed = records.withColumn(
        "branch_name", F.coalesce(*cases, F.lit(None).cast("string"))
    )
    return routed.filter("branch_name IS NOT NULL")


def compute_category_totals(
    records: DataFrame, bounds: Sequence[float] = SIZE_BOUNDS
) -> DataFrame:
    """Count records and sum their inputs and fees per size category, without accumulating floating-point error."""

    def sum_coins(amount_col: str) -> Column:
        return (
            F.sum(to_satoshi(F.col(amount_col)).cast("decimal(18, 0)")).cast("double")
            / SATOSHI_PER_COIN
        )

    return (
        categorize(records.filter(is_finite(F.col("total_input"))), bounds)
        .groupBy("category")
        .agg(
            F.count("*").alias("records"),
            sum_coins("total_input").alias("input_coins"),
            sum_coins("fees").alias("fee_coins"),
        )
    )


def route_by_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule_set``, ``rule_id`` and ``branch_name`` of the first matching rule in each rule set.

    Rules are tried by priority, then id, and match ``lower_bound <= total_input < upper_bound``, where a
    null bound means unbounded. A record appears once for every set that has a match. Rules are bucketed by the
    orders of magnitude they cover, so a single equi-join pairs each record with only its few candidate rules.
    The buckets are materialized first, so Spark can broadcast them based on actual size or split a skewed bucket.
    """
    min_bucket = _magnitude_bucket(F.coalesce("lower_bound", F.lit(-math.inf)))
    max_bucket = _magnitude_bucket(F.coalesce("upper_bound", F.lit(math.inf)))
    rule = F.struct("priority", "rule_id", "lower_bound", "upper_bound", "branch_name")
    bucketed_rules = (
        rules.filter("NOT isnan(lower_bound) AND NOT isnan(upper_bound)")
        .withColumn("magnitude", F.explode(F.sequence(min_bucket, max_bucket)))
        .groupBy("magnitude", "rule_set")
        .agg(F.sort_array(F.collect_list(rule)).alias("candidates"))
    )
    first_match = """explode(slice(filter(candidates, rule ->
        coalesce(rule.lower_bound <= total_input, true) AND coalesce(total_input < rule.upper_bound, true)
    ), 1, 1)) AS winner"""
    return (
        records.filter("total_input IS NOT NULL AND NOT isnan(total_input)")
        .withColumn("magnitude", _magnitude_bucket(F.col("total_input")))
        .join(materialize(bucketed_rules), "magnitude")
        .selectExpr("*", first_match)
        .select(*records.columns, "rule_set", "winner.rule_id", "winner.branch_name")
    )


def _magnitude_bucket(amount: Column) -> Column:
    """Map amounts to buckets -64..64 by binary exponent. The mapping is monotonically non-decreasing."""
    exponent = F.least(F.greatest(F.log2(F.abs(amount)) + 32, F.lit(0.0)), F.lit(64.0))
    return (F.signum(amount) * exponent).cast("int")
