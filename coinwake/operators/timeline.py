"""Count a key's occurrences in time ranges without the row explosion of a range join."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinwake.operators.ordered import scan_rows, total
from coinwake.scratch import materialize, materialize_with_metric

MAX_INLINE_OCCURRENCES = 32


class Timeline:
    """An index of key occurrences: rows of ``key`` columns, ``at`` in microseconds and an integer ``weight``.

    Most keys occur only a few times, so their occurrences are inlined as a short array. A key with more than
    ``MAX_INLINE_OCCURRENCES`` is a hot key, flagged as ``busy``, and has no array. Its counts are differences of a
    running total, which costs one distributed sort regardless of its row count.
    """

    def __init__(self, occurrences: DataFrame, key: Sequence[str]):
        self.key = list(key)
        self.occurrences = occurrences.select(*key, "at", "weight").dropna(
            subset=self.key
        )
        # One occurrence over the inline limit identifies a hot key. Each task drops the rest before the shuffle.
        row_number = F.row_number().over(Window.partitionBy(*key).orderBy("at"))
        occurrence_lists = (
            self.occurrences.withColumn("place", row_number)
            .filter(f"place <= {MAX_INLINE_OCCURRENCES + 1}")
            .groupBy(*key)
            .agg(
                F.expr(f"count(*) > {MAX_INLINE_OCCURRENCES} AS busy"),
                F.expr("collect_list(struct(at, weight)) AS seen"),
            )
            .selectExpr(
                *key,
                "busy",
                "CASE WHEN NOT busy THEN seen END AS listed",
                "0 AS scatter",
            )
        )
        self._lists, self.has_busy_keys = materialize_with_metric(
            occurrence_lists, "count_if(busy) > 0"
        )

    @classmethod
    def of_log(cls, df: DataFrame, key: str) -> Self:
        """Build a timeline in which each log row is an occurrence of weight 1 at its ``event_time``."""
        return cls(
            df.selectExpr(key, "unix_micros(event_time) AS at", "1L AS weight"), [key]
        )

    def quiet(self, df: DataFrame) -> DataFrame:
        """Drop rows with a hot key and add each remaining key's occurrences as ``listed``, null if it has none."""
        if self.has_busy_keys:
            df = df.join(self._busy_keys, self.key, "left_anti")
        # Null keys never match, so salt them to avoid sending them all to one task.
        salt = F.expr(
            f"if({' OR '.join(f'{name} IS NULL' for name in self.key)}, hash(*), 0)"
        )
        joined = df.withColumn("scatter", salt).join(
            self._lists, [*self.key, "scatter"], "left"
        )
        return joined.drop("busy", "scatter")

    def busy(self, df: DataFrame) -> DataFrame:
        """Keep only the rows with a hot key."""
        return df.join(self._busy_keys, self.key, "left_semi")

    def count(self, probes: DataFrame, ranges_sql: str, output_col: str) -> DataFrame:
        """Add the array ``output_col`` to each probe, holding its key's total weight in each of the probe's ranges.

        ``ranges_sql`` must evaluate to a non-empty array of inclusive ``array(first, last)`` pairs. The result is
        null if the key never occurs.
        """
        with_ranges = probes.withColumn("ranges", F.expr(ranges_sql))
        inline_counts_sql = f"""CASE WHEN listed IS NOT NULL THEN transform(ranges, r ->
            aggregate(listed, 0L, (n, o) -> n + if(o.at >= r[0] AND o.at <= r[1], o.weight, 0))) END AS {output_col}"""
        counts = self.quiet(with_ranges).selectExpr(*probes.columns, inline_counts_sql)
        if self.has_busy_keys:
            counts = counts.unionByName(
                self._count_busy(self.busy(with_ranges), output_col).select(
                    *counts.columns
                )
            )
        return counts

    @cached_property
    def _busy_keys(self) -> DataFrame:
        return materialize(self._lists.filter("busy").select(*self.key))

    @cached_property
    def _busy_instants(self) -> DataFrame:
        # Materialize first, or the aggregation would reuse the join's partitioning and process a hot key in one task.
        return (
            materialize(self.busy(self.occurrences))
            .groupBy(*self.key, "at")
            .agg(F.sum("weight").alias("weight"))
        )

    def _count_busy(self, with_ranges: DataFrame, output_col: str) -> DataFrame:
        """Compute hot-key counts as the running total at the end of each range minus the total just before it."""
        probes = materialize(
            with_ranges.withColumn("probe", F.monotonically_increasing_id())
        )
        endpoints = probes.selectExpr(
            *self.key,
            "probe",
            "posexplode(flatten(transform(ranges, r -> array(r[0] - 1, r[1])))) AS (end, at)",
        )
        # Occurrences have a null probe id and nulls sort first, so they precede endpoints with the same timestamp.
        events = endpoints.unionByName(self._busy_instants, allowMissingColumns=True)
        endpoint_totals = (
            scan_rows(
                events, self.key, ["at", "probe"], so_far=total("coalesce(weight, 0)")
            )
            .filter("probe IS NOT NULL")
            .groupBy("probe")
            .agg(
                F.expr("sort_array(collect_list(struct(end, so_far))).so_far AS so_far")
            )
        )
        counts_sql = f"transform(ranges, (r, i) -> greatest(so_far[2 * i + 1] - so_far[2 * i], 0)) AS {output_col}"
        return probes.join(endpoint_totals, "probe").selectExpr("*", counts_sql)
