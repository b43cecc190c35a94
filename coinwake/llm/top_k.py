"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into slices. Each slice produces a list of partial scores per query, and a row's full score
is the sum of its partial scores.

1. Collect the head (top entries) of every local list. The k-th highest full score among them is the cutoff, a lower
   bound on the true k-th highest score.
2. Send the cutoff to every list. A row that meets it must score at least the cutoff divided by the number of lists in
   some list, so each list returns only entries at or above that uniform threshold. A row block is rescanned only for
   queries where a row outside all its heads could still meet the cutoff, which becomes rarer as the data grows.
3. Look up the remaining partial scores of those entries to get their exact scores.

Each task processes one tile: a bounded query block and a bounded row block with all their slices, so partial scores
are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinwake.functions.amounts import is_finite
from coinwake.llm.arrays import changes, list_offsets, concat_ranges
from coinwake.llm.steps import (
    keeps_only_result,
    store,
    store_for_join,
    store_with_metric,
)

# Bound on the magnitude of a row's summed partial scores. It keeps scores within int64 and above _NO_SCORE.
_MAX_SCORE = 9 * 10**18
_NO_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 20
# ``ceiling`` is an upper bound on the score of any row in the entry's block that no list selected.
_ENTRY_COLUMNS = ("query_id", "vec_id", "score", "row_block", "ceiling")


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the int64 range. Non-finite values become null."""
    return F.transform(
        embedding, lambda x: F.when(is_finite(x), F.floor(x.cast("double") * scale))
    )


@keeps_only_result
def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    slices: int = 2,
    block_values: int = 1 << 21,
    head_share: float = 0.01,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` highest inner products per query.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. A query never matches its own ID, and ties
    go to the smaller ``vec_id``. Shorter vectors are zero-padded. Rows with a null ID, vector or component are
    ignored. Rows that share an ID are deduplicated by keeping the smallest vector. Partial scores saturate at
    9e18 divided by ``slices``.

    Each block holds about ``block_values`` components. The head of a list is the top ``head_share`` fraction of its
    entries, with a minimum of ``k``. Neither setting affects the result.
    """
    if min(k, slices, block_values) < 1 or not 0 <= head_share <= 1:
        raise ValueError(
            "k, slices and block_values must be positive, and head_share between 0 and 1"
        )
    metric_sql = "struct(count(*), greatest(max(size(vector)), 1))"
    queries, (query_count, query_width) = store_with_metric(
        _get_valid_vectors(queries), metric_sql
    )
    vectors, (row_count, row_width) = store_with_metric(
        _get_valid_vectors(vectors), metric_sql
    )
    width = max(query_width, row_width)
    search = _TileSearch(k, min(slices, width), width, head_share)
    queries_per_block = max(block_values // max(width, k), 1)
    grid = _TileGrid(
        query_blocks=max(ceil(query_count / queries_per_block), 1),
        row_blocks=max(
            ceil(row_count * width / block_values),
            vectors.sparkSession.sparkContext.defaultParallelism,
        ),
    )

    heads = store(grid.apply(search.list_heads, grid.in_all_tiles(queries), vectors))
    initial_top_k = store(_select_top_k(heads, k))
    cutoffs = store_for_join(
        initial_top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS cutoff"
        )
    )
    rescan_requests = store(_open_requests(heads, cutoffs))
    max_requests_per_block = (
        rescan_requests.groupBy("row_block").count().agg(F.max("count")).first()[0]
    )
    if not max_requests_per_block:
        return initial_top_k
    # The remaining queries need fewer query blocks, which reduces row replication.
    grid = _TileGrid(ceil(max_requests_per_block / queries_per_block), grid.row_blocks)
    candidates = grid.apply(
        search.sufficient_entries, queries.join(rescan_requests, "vec_id"), vectors
    )
    return _select_top_k(
        candidates.select("query_id", "vec_id", "score")
        .union(initial_top_k.drop("rank"))
        .distinct(),
        k,
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _open_requests(heads: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return a query's ``vec_id`` and ``cutoff`` for each ``row_block`` whose remaining rows could meet the cutoff."""
    unresolved = heads.join(cutoffs, "query_id").filter("ceiling >= cutoff")
    return unresolved.selectExpr("query_id AS vec_id", "row_block", "cutoff").distinct()


@dataclass(frozen=True)
class _TileGrid:
    """The cross product of query blocks and row blocks, with one tile per pair."""

    query_blocks: int
    row_blocks: int

    def in_all_tiles(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every ``row_block``."""
        return queries.withColumn(
            "row_block", F.expr(f"explode(sequence(0L, {self.row_blocks - 1}L))")
        )

    def apply(
        self,
        phase_fn: Callable[[pa.Table, pa.Table], pa.Table],
        queries: DataFrame,
        vectors: DataFrame,
    ) -> DataFrame:
        """Cogroup queries with the vectors in their ``row_block`` and apply ``phase_fn`` to each tile."""
        queries = queries.withColumn(
            "query_block", F.pmod(F.xxhash64("vec_id"), F.lit(self.query_blocks))
        )
        vectors = vectors.withColumn(
            "row_block", F.pmod(F.xxhash64("vec_id"), F.lit(self.row_blocks))
        )
        vectors = vectors.withColumn(
            "query_block", F.expr(f"explode(sequence(0L, {self.query_blocks - 1}L))")
        )
        tiles = queries.groupBy("query_block", "row_block").cogroup(
            vectors.groupBy("query_block", "row_block")
        )
        return tiles.applyInArrow(
            lambda left, right: phase_fn(left, right),
            ", ".join(f"{name} long" for name in _ENTRY_COLUMNS),
        )


@dataclass(frozen=True)
class _TileSearch:
    """Top-k search within a tile. Each phase filters the lists by a threshold and returns the top ``k`` per query."""

    k: int
    slices: int
    width: int
    head_share: float

    def list_heads(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Return each query's top ``k`` among the heads of the local lists. A head includes ties with its last entry."""
        head_size = min(max(self.k, ceil(self.head_share * len(vectors))), len(vectors))

        def get_head_threshold(partial: np.ndarray, _: pa.Table) -> np.ndarray:
            return np.partition(partial, -head_size)[:, -head_size]

        return self._resolve(queries, vectors, get_head_threshold)

    def sufficient_entries(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """Return each query's top ``k`` among the entries that meet the uniform threshold in any list."""

        def get_uniform_threshold(_: np.ndarray, query_batch: pa.Table) -> np.ndarray:
            return -(-query_batch["cutoff"].to_numpy() // self.slices)

        return self._resolve(queries, vectors, get_uniform_threshold)

    def _resolve(
        self, queries: pa.Table, vectors: pa.Table, threshold_fn: Callable
    ) -> pa.Table:
        """Compute full scores for the entries that meet any list's threshold, and keep the top ``k`` per query."""
        vectors = vectors.sort_by("vec_id")
        vec_ids = vectors["vec_id"].to_numpy()
        results = [np.zeros((len(_ENTRY_COLUMNS), 0), np.int64)]
        for query_batch, partials in self._lists(queries, vectors):
            thresholds = [threshold_fn(partial, query_batch) for partial in partials]
            is_candidate = reduce(
                np.logical_or,
                (
                    partial >= threshold[:, None]
                    for partial, threshold in zip(partials, thresholds)
                ),
            )
            query_idx, row_idx = np.nonzero(is_candidate & (partials[0] != _NO_SCORE))
            scores = sum(partial[query_idx, row_idx] for partial in partials)
            starts = np.flatnonzero(changes(query_idx))
            top_idx = np.lexsort((-scores, query_idx))[
                concat_ranges(
                    starts, np.minimum(np.diff(starts, append=len(query_idx)), self.k)
                )
            ]

            query_ids, block_ids = (
                query_batch[name].to_numpy()[query_idx[top_idx]]
                for name in ("vec_id", "row_block")
            )
            upper_bounds = np.where(
                is_candidate.all(axis=1), _NO_SCORE, sum(thresholds) - self.slices
            )[query_idx[top_idx]]
            results.append(
                np.stack(
                    (
                        query_ids,
                        vec_ids[row_idx[top_idx]],
                        scores[top_idx],
                        block_ids,
                        upper_bounds,
                    )
                )
            )
        return pa.table(list(np.hstack(results)), _ENTRY_COLUMNS)

    def _lists(
        self, queries: pa.Table, vectors: pa.Table
    ) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
        """Yield batches of queries, each with one query-by-vector matrix of partial scores per slice."""
        if not len(queries) or not len(vectors):
            return
        vector_slices = np.array_split(self._matrix(vectors).T, self.slices)
        batch_size = max(_SCORES_PER_BATCH // len(vectors), 1)
        for offset in range(0, len(queries), batch_size):
            query_batch = queries.slice(offset, batch_size)
            query_slices = np.array_split(
                self._matrix(query_batch), self.slices, axis=1
            )
            partials = list(map(self._partial_scores, query_slices, vector_slices))
            is_self_match = (
                query_batch["vec_id"].to_numpy()[:, None]
                == vectors["vec_id"].to_numpy()
            )
            for partial in partials:
                partial[is_self_match] = _NO_SCORE
            yield query_batch, partials

    def _partial_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Multiply matrices in float64, which is fast and exact while all sums fit in 53 bits; otherwise use int64."""
        left_f64 = left.astype(np.float64)
        right_f64 = right.astype(np.float64)
        approx = left_f64 @ right_f64
        limit = _MAX_SCORE // self.slices
        if (
            np.abs(left_f64).sum(axis=1).max() * max(right_f64.max(), -right_f64.min())
            < 2**52
        ):
            return approx.astype(np.int64)
        return np.where(
            np.abs(approx) < limit,
            np.clip(left @ right, -limit, limit),
            np.where(approx < 0, -limit, limit),
        )

    def _matrix(self, table: pa.Table) -> np.ndarray:
        vectors = table["vector"].combine_chunks()
        matrix = np.zeros((len(table), self.width), np.int64)
        matrix[np.arange(self.width) < np.diff(list_offsets(vectors))[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix
