"""Exact substring deduplication: remove passages found in an earlier document, using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is its lowest-ranked short n-gram. Identical
windows have the same minimiser, and adjacent windows usually do too. Each run of windows sharing a minimiser (a
super-k-mer) is compressed into one string and shuffled to that minimiser's bucket. Within a bucket, windows are
sorted by their words, so duplicate detection is exact; hashes are only used for bucketing.

A bucket never has to fit in memory. Frequent n-grams rank last, so they only become minimisers inside boilerplate,
and their buckets are salted. Each partial bucket is deduplicated locally and emits one occurrence of each window
for comparison in a final aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinwake.llm.arrays import (
    changes,
    extract_byte_ranges,
    list_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    buffers_to_strings,
)
from coinwake.llm.census import count_common_ngrams, hash_to_slots
from coinwake.llm.spans import merge_spans_by_document
from coinwake.llm.steps import (
    unique_column_name,
    store,
    store_for_join,
    with_struct_fields,
)
from coinwake.llm.words import hash_ngrams, hash_words, split_words, window_starts

_MINIMISER_WORDS = 8
_ROWS_PER_SORT = 4096
_DICTIONARY_BYTES = 112 << 10
_SUPER_KMER_SCHEMA = (
    "bucket long, salted boolean, doc_id long, start int, packed binary"
)
_MATCH_SCHEMA = "doc_id long, start long, end long, open_window binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, salt_threshold: int = 1024
) -> DataFrame:
    """Remove from each text the words of any window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; windows are matched against the original input. Replaces
    ``text`` and adds ``n_words``, ``n_removed`` and ``removed`` (zero-based, half-open ``start, end`` ranges of word
    positions). Each word is removed with its trailing whitespace, and the rest of the text is unchanged.

    Null text stays null and has no words. Repeats within a single document are kept. Rows with a null ID are excluded
    from matching. Rows that share an ID are not deduplicated against each other, and a span removed from one of them
    is removed from all.
    """
    result_col = unique_column_name(docs, "cut")
    return with_struct_fields(
        _with_dedup_result(docs, result_col, window, salt_threshold), F.col(result_col)
    ).drop(result_col)


def strip_repeated_passages(
    docs: DataFrame, window: int = 50, salt_threshold: int = 1024
) -> DataFrame:
    """Replace ``text`` like ``remove_repeated_passages``, but add no columns and drop rows that lose every word."""
    result_col = unique_column_name(docs, "cut")
    deduped = _with_dedup_result(docs, result_col, window, salt_threshold).filter(
        f"{result_col}.n_removed < greatest({result_col}.n_words, 1)"
    )
    return deduped.withColumn("text", F.col(result_col)["text"]).drop(result_col)


def find_repeated_spans(
    docs: DataFrame, window: int = 50, salt_threshold: int = 1024
) -> DataFrame:
    """Return possibly overlapping ``doc_id, start, end`` word ranges that cover exactly the duplicate windows.

    ``salt_threshold`` is the row count above which a minimiser's bucket is salted. It does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    width = min(_MINIMISER_WORDS, window)
    salts = (
        count_common_ngrams(texts, partial(_hash_all_ngrams, width=width))
        // salt_threshold
    ).astype(np.uint32)
    dictionary = _train_compression_dictionary(texts)
    pack = partial(
        _pack_super_kmers,
        window=window,
        width=width,
        salts=docs.sparkSession.sparkContext.broadcast(salts),
    )
    matches = store(
        texts.mapInArrow(partial(pack, dictionary=dictionary), _SUPER_KMER_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_scan_sorted_buckets, window=window, dictionary=dictionary),
            _MATCH_SCHEMA,
        )
    )
    unresolved = matches.filter("open_window IS NOT NULL")
    min_doc_ids = unresolved.groupBy("open_window").agg(
        F.min("doc_id").alias("first_id")
    )
    global_duplicates = (
        unresolved.join(store(min_doc_ids), "open_window")
        .filter("doc_id > first_id")
        .drop("first_id")
    )
    return (
        matches.filter("open_window IS NULL")
        .unionByName(global_duplicates)
        .drop("open_window")
    )


def _hash_all_ngrams(texts: pa.Array, width: int) -> np.ndarray:
    """Hash every n-gram occurrence, since repeats within a document skew a bucket just like repeats across them."""
    return hash_ngrams(hash_words(split_words(texts)), width)


def _train_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary for short strings on a corpus sample. Compression is lossless with any dictionary."""
    samples = (
        texts.select(F.substring("text", 1, 500).cast("binary")).limit(4000).collect()
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row[0]) for row in samples], k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return b""


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch],
    window: int,
    width: int,
    salts: Broadcast,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Split documents into compressed super-k-mers of at most ``window`` windows each."""
    compressor = zstandard.ZstdCompressor(
        3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    for batch in batches:
        words = split_words(batch["text"])
        starts, offsets = window_starts(words.offsets, window)
        row_idx = offsets_to_row_indices(offsets)
        ngram_hashes = hash_ngrams(hash_words(words), width)
        # Set the high bit on frequent n-grams so they rank last.
        ranks = (
            ngram_hashes >> 1
            | (salts.value[hash_to_slots(ngram_hashes)] > 0).astype(np.uint64) << 63
        )
        minimisers = _sliding_minimum(ranks, window - width + 1)[starts]

        run_starts = np.flatnonzero(changes(minimisers) | changes(row_idx))
        first_idx = np.flatnonzero(
            concat_ranges(
                np.zeros_like(run_starts), np.diff(run_starts, append=len(starts))
            )
            % window
            == 0
        )
        last_idx = first_idx + np.diff(first_idx, append=len(starts)) - 1
        minimisers = minimisers[first_idx]
        row_idx = row_idx[first_idx]
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        salt_counts = salts.value[hash_to_slots(minimisers << 1)].astype(np.uint64) + 1
        byte_ranges = zip(
            words.starts[starts[first_idx]].tolist(),
            words.ends[starts[last_idx] + window - 1].tolist(),
        )
        data = words.data.tobytes()
        yield pa.record_batch(
            {
                "bucket": mix64(
                    minimisers + mix64(doc_ids.view(np.uint64)) % salt_counts
                ).view(np.int64),
                "salted": salt_counts > 1,
                "doc_id": doc_ids,
                "start": (starts[first_idx] - words.offsets[row_idx]).astype(np.int32),
                "packed": pa.array(
                    [
                        compressor.compress(data[start:end])
                        for start, end in byte_ranges
                    ],
                    pa.binary(),
                ),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _scan_sorted_buckets(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Scan super-k-mers sorted by bucket for duplicate windows, in chunks of bounded size."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_SORT):
            chunk = batch.slice(offset, _ROWS_PER_SORT)
            buckets = np.cumsum(changes(chunk["bucket"].to_numpy()))
            # The first and last buckets may extend into adjacent chunks.
            is_partial = (
                chunk["salted"].to_numpy(zero_copy_only=False)
                | (buckets == 1)
                | (buckets == buckets[-1])
            )
            is_candidate = is_partial | (np.bincount(buckets)[buckets] > 1)
            yield from _find_duplicate_windows(
                chunk.filter(is_candidate),
                is_partial[is_candidate],
                window,
                decompressor,
            )


def _find_duplicate_windows(
    chunk: pa.RecordBatch,
    is_partial: np.ndarray,
    window: int,
    decompressor: zstandard.ZstdDecompressor,
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within ``chunk``, then the unresolved windows from partial buckets."""
    packed = chunk["packed"].dictionary_encode()
    words = split_words(
        pa.array(
            [
                decompressor.decompress(payload)
                for payload in packed.dictionary.to_pylist()
            ]
        )
    )
    word_ids = (
        extract_byte_ranges(words.data, words.starts, words.ends)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts, offsets = window_starts(words.offsets, window)
    _, content_ids = np.unique(
        sliding_window_view(word_ids, window)[starts].view(f"V{4 * window}").ravel(),
        return_inverse=True,
    )

    # Each distinct payload was decompressed once. Expand back to one element per window of every row.
    payload_ids = packed.indices.to_numpy()
    counts = np.diff(offsets)[payload_ids]
    window_idx = concat_ranges(offsets[payload_ids], counts)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
    positions = concat_ranges(chunk["start"].to_numpy(), counts)
    min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids[window_idx], doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids[window_idx]]
    yield _merge_consecutive_windows(
        doc_ids[is_duplicate], positions[is_duplicate], window
    )

    is_unresolved = np.repeat(is_partial, counts) & ~is_duplicate
    texts = [
        words.data[words.starts[i] : words.ends[i + window - 1]]
        for i in starts[window_idx[is_unresolved]]
    ]
    yield pa.record_batch(
        {
            "doc_id": doc_ids[is_unresolved],
            "start": positions[is_unresolved],
            "end": positions[is_unresolved] + window,
            "open_window": pa.array(
                [b" ".join(text.tobytes().split()) for text in texts], pa.binary()
            ),
        }
    )


def _merge_consecutive_windows(
    doc_ids: np.ndarray, positions: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge windows at consecutive positions in a document into spans."""
    run_starts = np.flatnonzero(
        changes(doc_ids) | changes(positions - np.arange(len(positions)))
    )
    ends = (
        positions[run_starts] + np.diff(run_starts, append=len(positions)) + window - 1
    )
    nulls = pa.nulls(len(run_starts), pa.binary())
    return pa.record_batch(
        {
            "doc_id": doc_ids[run_starts],
            "start": positions[run_starts],
            "end": ends,
            "open_window": nulls,
        }
    )


def _with_dedup_result(
    docs: DataFrame, name: str, window: int, salt_threshold: int
) -> DataFrame:
    """Add the output columns of ``remove_repeated_passages`` as a single struct column called ``name``."""
    spans = merge_spans_by_document(
        find_repeated_spans(docs, window, salt_threshold), "doc_id"
    ).toDF("doc_id", name)
    joined = docs.join(
        store_for_join(spans, f"48 + 32 * size({name})"), "doc_id", "left"
    ).select(docs["*"], name)
    schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return joined.withColumn(
        name, F.arrow_udf(_remove_spans, schema).asNondeterministic()("text", name)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted, non-overlapping word ranges from each text."""
    words = split_words(texts)
    row_idx, word_counts = offsets_to_row_indices(list_offsets(spans)), np.diff(
        words.offsets
    )
    starts, ends = (
        np.minimum(bound.to_numpy(), word_counts[row_idx])
        for bound in spans.flatten().flatten()
    )
    row_idx, starts, ends = (
        row_idx[starts < ends],
        starts[starts < ends],
        ends[starts < ends],
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[row_idx] + starts]
    sizes = (
        np.minimum(
            word_starts[words.offsets[row_idx] + ends], words.bounds[row_idx + 1]
        )
        - byte_starts
    )
    deduped = buffers_to_strings(
        np.delete(words.data, concat_ranges(byte_starts, sizes)),
        words.bounds - lengths_to_offsets(sizes)[span_offsets],
    )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = {
        "text": pc.if_else(
            texts.is_valid(), deduped.view(pa.large_string()).cast(pa.string()), None
        ),
        "n_words": word_counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "removed": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), removed_spans
        ),
    }
    return pa.record_batch(columns).to_struct_array()
