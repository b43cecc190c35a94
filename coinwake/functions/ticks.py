"""Vectorized aggregation of sorted ticks into partial OHLC bars."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_ticks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's consecutive ticks by window and series, yielding each group's first tick and bar metrics."""
    for batch in filter(len, batches):
        key_changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1])
            for key in ("window_start", "series_key")
        )
        group_starts = np.flatnonzero(
            np.append(True, pc.or_(*key_changes).to_numpy(zero_copy_only=False))
        )
        prices = batch["price"].to_numpy()
        counts = np.diff(group_starts, append=len(batch))
        price_changes = np.diff(prices, prepend=0.0)
        price_changes[group_starts] = 0
        aggregates = {
            "open": prices[group_starts],
            "high": np.maximum.reduceat(prices, group_starts),
            "low": np.minimum.reduceat(prices, group_starts),
            "close": prices[group_starts + counts - 1],
            "volume": np.add.reduceat(prices, group_starts),
            "ticks": counts,
            "advances": np.add.reduceat(
                price_changes > 0, group_starts, dtype=np.int64
            ),
            "declines": np.add.reduceat(
                price_changes < 0, group_starts, dtype=np.int64
            ),
            "gains": np.add.reduceat(np.maximum(price_changes, 0), group_starts),
            "losses": np.add.reduceat(np.maximum(-price_changes, 0), group_starts),
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.take(group_starts).columns, strict=True))
            | aggregates
        )
