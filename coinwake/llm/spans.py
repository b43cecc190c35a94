"""Utilities for spans (ranges of word positions) in documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans_by_document(
    ranges: DataFrame, doc_id_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per document with its merged ``spans`` and any additional ``aggregates``.

    ``spans`` is a sorted array of ``start, end`` ranges, with adjacent or overlapping ranges merged. Its size is
    bounded by the document length.
    """
    preceding_window = (
        Window.partitionBy(doc_id_col)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A new span begins when a range starts after ``reach``, the maximum preceding end. The previous span ends there.
    span_starts_sql = "array_sort(collect_list(struct(start, reach)) FILTER (WHERE reach IS NULL OR start > reach))"
    spans_sql = "transform(spans, (span, i) -> struct(span.start AS start, ifnull(get(spans, i + 1).reach, last) AS end))"
    return (
        ranges.withColumn("reach", F.max("end").over(preceding_window))
        .groupBy(doc_id_col)
        .agg(
            F.expr(span_starts_sql).alias("spans"),
            F.max("end").alias("last"),
            *aggregates
        )
        .withColumn("spans", F.expr(spans_sql))
        .drop("last")
    )
