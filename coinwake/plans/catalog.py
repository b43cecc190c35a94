"""Look up the predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from coinwake.plans import (
    correlation,
    estimates,
    feed,
    flows,
    ledger,
    routing,
    trends,
    wire,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            feed,
            wire,
            routing,
            correlation,
            trends,
            ledger,
            estimates,
            flows,
        )
        for name, function in getmembers(module, isfunction)
        if getmodule(function) is module and not name.startswith("_")
    }
