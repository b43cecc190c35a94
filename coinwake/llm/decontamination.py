"""Benchmark contamination detection, using a prefix-filtered set join built only from DataFrame functions.

Each window of a benchmark item is represented as a set of positional shingles. A document span that contains enough
of them must contain one of the window's few rarest shingles (its prefix), so only prefixes are joined with the
documents. Each match determines a candidate window position. Length and position filters prune candidates that
cannot fit, and the rest are verified by an exact count of matching shingles.

The corpus is scanned once and never shuffled. A bounded-size Bloom filter keeps the shingles that may appear in the
benchmark, and all later steps compare the shingle text.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinwake.llm.columns import lower_ascii
from coinwake.llm.spans import merge_spans_by_document
from coinwake.llm.steps import (
    unique_column_name,
    store,
    store_for_join,
    store_with_metric,
)

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of 64-bit rows in the Bloom filter, regardless of benchmark size.
_BLOOM_FILTER_ROWS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None = 10,
    containment: float = 1.0,
    width: int = 5,
) -> DataFrame:
    """Find the spans in each row of ``docs`` that match windows of the benchmark items (``item_id, text``).

    Words are matches of ``WORD_PATTERN`` after ASCII lowercasing. A window is ``window`` consecutive words of an item.
    The whole item is one window if it is shorter or if ``window`` is None. A window matches a span of equal length if
    at least the fraction ``containment`` of its ``width``-word shingles appear at the same positions. A containment
    of 1 requires an exact match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (zero-based, end-exclusive
    ``start, end`` ranges) and the sorted distinct ``item_ids``. Null text has no words. Items with a null id can match
    but are not listed. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text.
    """
    word_counts, occurrences = _find_occurrences(
        docs, benchmark, window, containment, width
    )
    hits = merge_spans_by_document(
        occurrences, "doc", F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    return word_counts.join(hits, "doc", "left").selectExpr(
        "doc.doc_id",
        "bigint(n_words) AS n_words",
        "zeroifnull(aggregate(spans, 0L, (total, span) -> total + span.end - span.start)) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None = 10,
    containment: float = 1.0,
    width: int = 5,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    _, occurrences = _find_occurrences(docs, benchmark, window, containment, width)
    key_col = unique_column_name(docs, "contaminated")
    contaminated = store_for_join(
        occurrences.select(F.col("doc").alias(key_col)).distinct(), "64"
    )
    return docs.join(contaminated, _document_key() == F.col(key_col), "left_anti")


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _extract_words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int | None,
    containment: float,
    width: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc, n_words`` for every row, and ``doc, start, end, item_id`` for every occurrence."""
    if width < 1 or not 0 < containment <= 1 or (window is not None and window < 1):
        raise ValueError(
            "windows and shingles need a word, and containment must be above 0 and at most 1"
        )
    item_windows = store(_build_item_windows(benchmark, window))
    windows, widths = store_with_metric(
        _build_shingle_sets(item_windows, containment, width), "collect_set(width)"
    )
    shingles = windows.select("*", F.posexplode("shingles").alias("place", "shingle"))
    scanned = store(_scan_candidate_shingles(docs, shingles, widths or [width]))
    postings = scanned.filter("shingle IS NOT NULL")

    prefixes = store_for_join(
        _select_prefix_shingles(shingles, postings),
        "64 + octet_length(window) * (width + 2)",
    )
    candidates = (
        postings.join(prefixes, "shingle")
        .withColumn("start", F.expr("position - place"))
        .filter("n_words >= length AND start BETWEEN 0 AND n_words - length")
        .select("doc", "start", "window", "length", "needed", "shingles")
        .distinct()
    )
    verified = (
        candidates.select(
            "doc",
            "start",
            "window",
            "length",
            "needed",
            F.posexplode("shingles").alias("place", "shingle"),
        )
        .withColumn("position", F.expr("start + place"))
        .join(postings, ["doc", "position", "shingle"], "left_semi")
        .groupBy("doc", "start", "window", "length", "needed")
        .count()
        .filter("count >= needed")
    )
    occurrences = verified.join(item_windows, "window").selectExpr(
        "doc", "start", "start + length AS end", "item_id"
    )
    return scanned.filter("shingle IS NULL").select("doc", "n_words"), occurrences


def _build_item_windows(benchmark: DataFrame, window: int | None) -> DataFrame:
    """Return distinct ``item_id, window`` rows, with each window's words joined by spaces."""
    length_sql = f"least(size(words), {window})" if window else "size(words)"
    return (
        benchmark.select("item_id", _extract_words())
        .filter("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, size(words) - {length_sql} + 1)) AS first"
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {length_sql}), ' ') AS window"
        )
        .distinct()
    )


def _build_shingle_sets(
    item_windows: DataFrame, containment: float, width: int
) -> DataFrame:
    """Compute each distinct window's word count (``length``), ``shingles`` and minimum overlap (``needed``)."""
    numer, denom = Fraction(containment).limit_denominator(1_000_000).as_integer_ratio()
    shingles_sql = "transform(sequence(1, length - width + 1), first -> array_join(slice(words, first, width), ' '))"
    return (
        item_windows.select("window")
        .distinct()
        .selectExpr("window", "split(window, ' ') AS words")
        .selectExpr(
            "*", "size(words) AS length", f"least(size(words), {width}) AS width"
        )
        .selectExpr("window", "length", "width", f"{shingles_sql} AS shingles")
        .withColumn(
            "needed",
            F.expr(f"((length - width + 1L) * {numer} + {denom - 1}) div {denom}"),
        )
    )


def _bloom_filter_bits(words_sql: str) -> dict[str, Column]:
    """Return the Bloom filter ``row`` and two-bit mask (``bits``) for a shingle given as a SQL array of words."""
    hash_sql = f"xxhash64({words_sql})"
    return {
        "row": F.expr(f"{hash_sql} & {_BLOOM_FILTER_ROWS - 1}"),
        "bits": F.expr(
            f"shiftleft(1L, int({hash_sql} >>> 58)) | shiftleft(1L, int(({hash_sql} >>> 52) & 63))"
        ),
    }


def _scan_candidate_shingles(
    docs: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``doc, n_words, position, shingle`` for Bloom filter hits, plus one null-shingle row per document."""
    bloom_filter = (
        shingles.withColumns(_bloom_filter_bits("split(shingle, ' ')"))
        .groupBy("row")
        .agg(F.bit_or("bits").alias("known"))
    )
    shingle_sql = "slice(words, greatest(position, 0) + 1, width)"
    is_candidate_sql = "position + width <= size(words) AND known & bits = bits"
    return (
        docs.select(_document_key().alias("doc"), _extract_words())
        .withColumn("width", F.explode(F.lit(widths)))
        .selectExpr("*", "explode(sequence(-1, size(words) - 1)) AS position")
        .withColumns(_bloom_filter_bits(shingle_sql))
        .join(F.broadcast(bloom_filter), "row", "left")
        .filter(f"if(position < 0, width = {widths[0]}, {is_candidate_sql})")
        .selectExpr(
            "doc",
            "size(words) AS n_words",
            "position",
            f"if(position < 0, NULL, array_join({shingle_sql}, ' ')) AS shingle",
        )
    )


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, one more than the number of allowed mismatches."""
    rarest_first = Window.partitionBy("window").orderBy(
        F.col("count").asc_nulls_first(), "shingle", "place"
    )
    return (
        shingles.join(postings.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= size(shingles) - needed + 1 AND count > 0")
        .drop("rank", "count")
    )
