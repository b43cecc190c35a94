"""Timestamp or numeric ranges covering a batch, used for predicate pushdown into Parquet scans."""

from dataclasses import dataclass
from heapq import nlargest
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.functions.times import DAY, MINUTE, to_micros
from coinwake.schemas import TIMESTAMP

# Bucket widths and the bucket count limit. A batch that reaches the limit falls back to a single min/max range.
_TIME_CELL = to_micros(MINUTE)
_NUMBER_CELL = 256
_MAX_CELLS = 1 << 16
_MAX_RANGES = 64


@dataclass(frozen=True)
class Ranges:
    """Sorted, disjoint ranges with inclusive ``bounds``. Timestamps are in microseconds."""

    bounds: list[tuple[int, int]]
    of_time: bool

    @classmethod
    def covering(
        cls,
        df: DataFrame,
        start_column: str,
        end_column: str | None = None,
        reach: float = 0,
    ) -> Self:
        """Build ranges covering each row's value or start-to-end interval, padding timestamps by ``reach`` seconds.

        Ranges are split at the largest gaps, so a single outlier does not force a scan of everything in between.
        """
        is_timestamp = df.schema[start_column].dataType == TIMESTAMP
        cast_fn, bucket_width = (
            ("unix_micros", _TIME_CELL) if is_timestamp else ("bigint", _NUMBER_CELL)
        )
        intervals_df = df.selectExpr(
            f"{cast_fn}({start_column}) AS low",
            f"{cast_fn}({end_column or start_column}) AS high",
        ).dropna()
        bound_exprs = F.min("low") - to_micros(reach), F.max("high") + to_micros(reach)
        buckets_df = (
            intervals_df.groupBy(F.expr(f"low div {bucket_width} AS cell"))
            .agg(*bound_exprs)
            .orderBy("cell")
            .drop("cell")
        )
        bounds = buckets_df.limit(_MAX_CELLS).collect()
        if len(bounds) == _MAX_CELLS:
            bounds = intervals_df.agg(*bound_exprs).collect()
        lows = [low for low, _ in bounds]
        highs = list(accumulate((high for _, high in bounds), max))
        gaps = [
            (lows[index] - highs[index - 1], index) for index in range(1, len(bounds))
        ]
        split_indices = sorted(
            {
                0,
                len(bounds),
                *(
                    index
                    for width, index in nlargest(_MAX_RANGES - 1, gaps)
                    if width > 1
                ),
            }
        )
        return cls(
            [(lows[start], highs[end - 1]) for start, end in pairwise(split_indices)],
            is_timestamp,
        )

    def holds(self, column: str) -> str:
        """Return a SQL predicate testing whether a column falls within any range."""
        return _ranges_predicate(
            column, "timestamp_micros" if self.of_time else "bigint", self.bounds
        )

    def touches_day(self, column: str) -> str:
        """Return a SQL predicate testing whether a UTC date column overlaps any time range."""
        day_bounds = {
            (low // to_micros(DAY), high // to_micros(DAY)) for low, high in self.bounds
        }
        return _ranges_predicate(column, "date_from_unix_date", sorted(day_bounds))

    def onward(self) -> Self:
        """Return a single open-ended range starting at the lowest bound."""
        return type(self)([(low, 2**62) for low, _ in self.bounds[:1]], self.of_time)


def _ranges_predicate(column: str, cast_fn: str, bounds: list[tuple[int, int]]) -> str:
    predicates = [
        f"{column} >= {cast_fn}({low}L) AND {column} <= {cast_fn}({high}L)"
        for low, high in bounds
    ]
    return f"({' OR '.join(predicates) or 'false'})"
