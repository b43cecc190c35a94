"""Column expressions for coin amounts and addresses."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SATOSHI_PER_COIN = 1e8
COIN_SUPPLY = 21e6

# Lower bounds, in coins, of size categories 2 to 6. The last two are also the alert severity thresholds.
SIZE_BOUNDS = (1.0, 10.0, 50.0, 100.0, 1000.0)

# Sentinel used in typed records for an output that has no address.
NULL_ADDRESS = "null"


def is_finite(amount: Column) -> Column:
    """Test for a finite value. Spark sorts NaN above infinity, so two comparisons suffice and can be pushed down."""
    return (amount > -math.inf) & (amount < math.inf)


def at_least(amount: Column, bound: float) -> Column:
    """Test ``amount >= bound``, excluding NaN, which Spark treats as greater than any number."""
    return (amount >= bound) & ~F.isnan(amount)


def size_category(amount: Column, bounds: Sequence[float] = SIZE_BOUNDS) -> Column:
    """Bucket the amount by ``bounds`` into a 1-based size category; return null for null and NaN."""
    if len(bounds) < 2 or not all(lower < upper for lower, upper in pairwise(bounds)):
        raise ValueError(f"expected two or more rising bounds, got {bounds}")
    category = F.when(at_least(amount, bounds[-1]), len(bounds) + 1)
    for category_id, upper in enumerate(bounds, start=1):
        category = category.when(amount < upper, category_id)
    return category


def is_alert_amount(amount: Column, bounds: Sequence[float] = SIZE_BOUNDS) -> Column:
    """Test whether the amount falls in one of the two largest size categories."""
    return at_least(amount, bounds[-2])


def severity(amount: Column, bounds: Sequence[float] = SIZE_BOUNDS) -> Column:
    """Return ``very_high`` for the largest size category, ``high`` for the second largest, otherwise null."""
    return F.when(at_least(amount, bounds[-1]), "very_high").when(
        is_alert_amount(amount, bounds), "high"
    )


def to_satoshi(amount: Column) -> Column:
    """Convert coins to satoshi, rounding half away from zero; null, NaN and out-of-range amounts become 0."""
    unrounded = F.when(
        F.abs(amount) <= COIN_SUPPLY, amount * SATOSHI_PER_COIN
    ).otherwise(0.0)
    # Two truncations give the same result as round(), which allocates a decimal for every value.
    return (unrounded * 2).cast("long") - unrounded.cast("long")


def is_address(addr: Column) -> Column:
    """Test that the address is neither null nor the ``NULL_ADDRESS`` sentinel."""
    return addr.isNotNull() & (addr != NULL_ADDRESS)
