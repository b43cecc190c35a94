"""Partition-local pointer jumping over the edges of a forest."""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 64


def follow_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply path compression to ``node, parent, length`` edges within each chunk of rows, summing their lengths."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        # ``last_edge`` indexes the end of each row's current path, and ``next_edge`` the edge after it (-1 if none).
        last_edge = np.arange(len(edges))
        next_edge = (
            pc.index_in(edges["parent"], edges["node"]).fill_null(-1).to_numpy().copy()
        )
        path_lengths = edges["length"].to_numpy().copy()
        for _ in range(len(edges).bit_length()):
            active_rows = np.flatnonzero(next_edge >= 0)
            successors = next_edge[active_rows]
            path_lengths[active_rows] += path_lengths[successors]
            last_edge[active_rows], next_edge[active_rows] = (
                last_edge[successors],
                next_edge[successors],
            )
        yield from pa.table(
            [edges["node"], edges["parent"].take(last_edge), path_lengths],
            edges.column_names,
        ).to_batches()
