"""A fixed-size frequency sketch of the common words and n-grams in a corpus.

Operators use it to rank n-grams so that frequent ones rarely become join keys. It only reduces skew and never
affects results: any sketch produces the same rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.llm.arrays import changes
from coinwake.llm.steps import configure_arrow_batch_size

_SLOT_BITS = 22
# Emit an n-gram only if it occurs at least ``_MIN_COUNT`` times in a group of ``_BATCHES_PER_COUNT`` batches,
# so rare n-grams are never shuffled.
_MIN_COUNT = 3
_BATCHES_PER_COUNT = 8


def hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each n-gram fingerprint to its slot in the sketch."""
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def count_common_ngrams(
    texts_df: DataFrame, ngrams: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Estimate per-slot counts of the fingerprints that ``ngrams`` extracts from the ``text`` column.

    Background noise from hash collisions is subtracted, so rare n-grams have a count of 0 at any corpus size.
    """
    configure_arrow_batch_size(texts_df.sparkSession)
    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(_count_partition_ngrams, ngrams=ngrams), "slot long, count long"
    )
    slot_totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << _SLOT_BITS, np.float32)
    counts[slot_totals["slot"].to_numpy()] = slot_totals["count"].to_numpy()
    return np.maximum(counts - 4 * np.median(counts), 0)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: Callable
) -> Iterator[pa.RecordBatch]:
    for group in batched(
        (ngrams(batch["text"]) for batch in batches), _BATCHES_PER_COUNT
    ):
        hashes = np.concatenate(group)
        hashes.sort()
        lag = _MIN_COUNT - 1
        frequent_hashes = hashes[lag:][hashes[lag:] == hashes[:-lag]]
        run_starts = np.flatnonzero(changes(frequent_hashes))
        yield pa.record_batch(
            {
                "slot": hash_to_slots(frequent_hashes[run_starts]),
                "count": np.diff(run_starts, append=len(frequent_hashes)) + lag,
            }
        )
