"""BPE encoding and decoding, with content-defined chunking to reuse the tokens of duplicate text.

A rolling hash over the last 16 bytes selects chunk boundaries, often mid-word, so duplicate documents and shared
passages produce the same chunks regardless of position. Chunks are counted across the corpus, and shared chunks are
encoded once and broadcast. Tokens next to a boundary may be wrong, so each boundary is re-encoded with a growing
context window until the new tokens align with the chunks on both sides. The IDs are identical to those from encoding
the whole text.

Documents and tokens are never shuffled. The broadcast table has a fixed size and holds the most frequent chunks.
All other chunks are encoded locally, once per batch, which is cheaper than shuffling their tokens.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from coinwake.llm.arrays import (
    strings_to_buffers,
    extract_byte_ranges,
    list_offsets,
    mix64,
    lengths_to_offsets,
    buffers_to_strings,
)
from coinwake.llm.columns import sanitize_text
from coinwake.llm.steps import configure_arrow_batch_size, with_struct_fields
from coinwake.llm.word_encoder import encode_words, load_tokenizer, find_word_boundaries
from coinwake.llm.words import hash_ranges

_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)
_INITIAL_CONTEXT_BYTES = 16
_WORD_IDS_TYPE = pa.large_list(pa.large_list(pa.int32()))

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, pa.Array]]


class _Tokens(NamedTuple):
    """Encoded words, each with its start and end byte offsets in the batch and its token IDs."""

    starts: np.ndarray
    ends: np.ndarray
    ids: pa.Array


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    max_shared_bytes: int = 8 << 20,
    decode: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column matching the ``tokenizers`` encoding of each text, without adding special tokens.

    Null text produces no tokens, and invalid UTF-8 is treated as U+FFFD. Only the ``text`` column is read.
    ``chunk_bytes`` is the average chunk size and ``max_shared_bytes`` caps the text in the broadcast table; neither
    affects the result. ``decode`` also adds the ``decoded`` column, avoiding the second Python worker that a separate
    ``decode_tokens`` call would need.
    """
    configure_arrow_batch_size(docs_df.sparkSession)
    sc = docs_df.sparkSession.sparkContext
    tokenizer = load_tokenizer(tokenizer_path)
    # Workers reuse broadcast values across tasks, so the word cache in this one persists too.
    encoder_bc = sc.broadcast((tokenizer, {}))
    shared_chunks = encode_shared_chunks(
        docs_df.select(sanitize_text().alias("text")),
        encoder_bc,
        chunk_bytes,
        max_shared_bytes,
    ).toArrow()
    chunk_index = {
        chunk: idx for idx, chunk in enumerate(shared_chunks["chunk"].to_pylist())
    }
    shared_chunks_bc = sc.broadcast(
        (chunk_index, shared_chunks["words"].combine_chunks())
    )
    vocabulary_bc = sc.broadcast(_extract_vocabulary(tokenizer))

    @F.arrow_udf("token_ids array<int>" + (", decoded string" if decode else ""))
    def encode(texts: pa.Array) -> pa.Array:
        columns = {
            "token_ids": _encode(
                texts,
                partial(encode_words, *encoder_bc.value),
                *shared_chunks_bc.value,
                chunk_bytes,
            )
        }
        if decode:
            columns["decoded"] = _decode(columns["token_ids"], *vocabulary_bc.value)
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(docs_df, encode.asNondeterministic()(sanitize_text()))


def decode_tokens(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column matching the ``tokenizers`` decoding of ``token_ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown IDs are skipped.
    """
    configure_arrow_batch_size(df.sparkSession)
    vocabulary_bc = df.sparkSession.sparkContext.broadcast(
        _extract_vocabulary(load_tokenizer(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, *vocabulary_bc.value)

    return df.withColumn("decoded", decode("token_ids"))


def encode_shared_chunks(
    texts_df: DataFrame, encoder_bc: Broadcast, chunk_bytes: int, max_shared_bytes: int
) -> DataFrame:
    """Encode the most frequently repeated chunks once each, up to ``max_shared_bytes``, as ``chunk, words`` rows."""
    counts_df = (
        texts_df.mapInArrow(
            partial(_fingerprint_chunks, chunk_bytes=chunk_bytes),
            "fingerprint long, size long",
        )
        .groupBy("fingerprint", "size")
        .count()
        .filter(f"count > 1 AND size <= {max_shared_bytes // 16}")
    )
    top_chunks = (
        counts_df.orderBy(F.desc("count"), "fingerprint")
        .limit(2 * max_shared_bytes // chunk_bytes)
        .toArrow()
    )
    shared_fingerprints = top_chunks["fingerprint"].to_numpy()[
        np.cumsum(top_chunks["size"].to_numpy()) <= max_shared_bytes
    ]

    @F.arrow_udf("array<array<int>>")
    def encode(chunks: pa.Array) -> pa.Array:
        offsets, _, words = encode_words(*encoder_bc.value, chunks)
        return pa.LargeListArray.from_arrays(offsets, words).cast(
            pa.list_(pa.list_(pa.int32()))
        )

    chunks_df = texts_df.mapInArrow(
        partial(
            _filter_chunks_by_fingerprint,
            chunk_bytes=chunk_bytes,
            wanted=shared_fingerprints,
        ),
        "chunk binary",
    )
    return chunks_df.distinct().select("chunk", encode("chunk").alias("words"))


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk offsets: the text boundaries plus UTF-8 character starts where the rolling hash is low enough."""
    rolling_hash = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash <= 0xFFFF // chunk_bytes)
    candidates = candidates[
        (data[candidates] & 0xC0 != 0x80)
        & (
            candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
            >= 16
        )
    ]
    # Enforce a minimum gap so repetitive text is not split into tiny chunks.
    return np.union1d(
        offsets,
        candidates[np.diff(candidates, prepend=-chunk_bytes) > chunk_bytes // 32],
    )


def _split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = strings_to_buffers(texts)
    chunk_offsets = find_chunk_boundaries(data, offsets, chunk_bytes)
    return buffers_to_strings(data, chunk_offsets), hash_ranges(
        data, chunk_offsets[:-1], chunk_offsets[1:]
    ).view(np.int64)


def _fingerprint_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks, fingerprints = _split_into_chunks(batch["text"], chunk_bytes)
        yield pa.record_batch(
            {"fingerprint": fingerprints, "size": pc.binary_length(chunks)}
        )


def _filter_chunks_by_fingerprint(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks, fingerprints = _split_into_chunks(batch["text"], chunk_bytes)
        yield pa.record_batch(
            {
                "chunk": chunks.filter(np.isin(fingerprints, wanted))
                .unique()
                .cast(pa.binary())
            }
        )


def _encode(
    texts: pa.Array,
    encode_fn: EncodeFn,
    chunk_index: dict[bytes, int],
    shared_tokens: pa.Array,
    chunk_bytes: int,
) -> pa.Array:
    """Assemble each text's token IDs from its chunks. ``chunk_index`` maps a chunk to its row in ``shared_tokens``."""
    data, offsets = strings_to_buffers(texts)
    chunk_offsets = find_chunk_boundaries(data, offsets, chunk_bytes)
    chunks = buffers_to_strings(data, chunk_offsets)
    shared_idx = np.array(
        [chunk_index.get(chunk, -1) for chunk in chunks.to_pylist()], np.int64
    )
    local_chunks = chunks.filter(shared_idx < 0).dictionary_encode()
    word_offsets, _, words = encode_fn(local_chunks.dictionary)
    encoded = [
        pa.LargeListArray.from_arrays(word_offsets, words),
        shared_tokens.take(shared_idx[shared_idx >= 0]).cast(_WORD_IDS_TYPE),
    ]
    order = len(local_chunks.dictionary) + np.cumsum(shared_idx >= 0) - 1
    order[shared_idx < 0] = local_chunks.indices.to_numpy()

    _, word_boundaries, _ = find_word_boundaries(chunks)
    chunk_tokens = _Tokens(
        word_boundaries[:-1],
        word_boundaries[1:],
        pa.concat_arrays(encoded).take(order).flatten(),
    )
    patched_tokens = _apply_token_patches(
        chunk_tokens,
        list(
            _reencode_boundaries(
                data, offsets, np.setdiff1d(chunk_offsets, offsets), encode_fn
            )
        ),
    )
    id_offsets = list_offsets(patched_tokens.ids)[
        np.searchsorted(patched_tokens.starts, offsets)
    ]
    return pa.ListArray.from_arrays(
        id_offsets.astype(np.int32), patched_tokens.ids.flatten()
    )


def _reencode_boundaries(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray, encode_fn: EncodeFn
) -> Iterator[_Tokens]:
    """Yield the correct tokens at each chunk boundary by re-encoding a growing context window around it.

    A chunk boundary is resolved once there is a word or text boundary on each side of it. Beyond those points the
    tokenizer sees the same input as it did for the chunks, so the tokens match exactly. The edges of a context window
    are arbitrary splits themselves and do not count as word boundaries.
    """
    context_bytes = _INITIAL_CONTEXT_BYTES
    while len(boundaries):
        range_starts, range_ends = _get_context_ranges(
            data, offsets, boundaries, context_bytes
        )
        word_offsets, lengths, ids = encode_fn(
            extract_byte_ranges(data, range_starts, range_ends)
        )
        starts = lengths_to_offsets(lengths)[:-1] + np.repeat(
            range_starts - lengths_to_offsets(range_ends - range_starts)[:-1],
            np.diff(word_offsets),
        )
        ends = starts + lengths
        is_complete = np.ones(len(starts), bool)
        is_complete[word_offsets[:-1][~np.isin(range_starts, offsets)]] = False
        is_complete[word_offsets[1:][~np.isin(range_ends, offsets)] - 1] = False

        boundary_words = np.searchsorted(starts, boundaries, "right") - 1
        resolved_words = np.unique(boundary_words[is_complete[boundary_words]])
        yield _Tokens(
            starts[resolved_words], ends[resolved_words], ids.take(resolved_words)
        )
        boundaries = boundaries[~is_complete[boundary_words]]
        context_bytes = 4 * context_bytes


def _get_context_ranges(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray, context_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return disjoint, UTF-8-aligned ranges covering ``context_bytes`` around each boundary, clipped to its text."""
    text_idx = np.searchsorted(offsets, boundaries, "right") - 1
    starts = np.maximum(boundaries - context_bytes, offsets[text_idx])
    ends = np.minimum(boundaries + context_bytes, offsets[text_idx + 1])
    for _ in range(3):
        starts -= data[starts] & 0xC0 == 0x80
        ends += (ends < len(data)) & (data[ends % len(data)] & 0xC0 == 0x80)
    is_disjoint = starts[1:] >= ends[:-1]
    return starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]


def _apply_token_patches(tokens: _Tokens, patches: list[_Tokens]) -> _Tokens:
    """Replace word fragments with the re-encoded words that cover them."""
    coverage_deltas = np.zeros(len(tokens.starts) + 1, np.int32)
    for patch in patches:
        coverage_deltas[np.searchsorted(tokens.starts, patch.starts)] += 1
        coverage_deltas[np.searchsorted(tokens.starts, patch.ends)] -= 1
    starts, ends, ids = zip(tokens, *patches)
    starts = np.concatenate(starts)
    ends = np.concatenate(ends)
    output_idx = np.append(
        np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0),
        np.arange(len(tokens.starts), len(starts)),
    )
    output_idx = output_idx[np.argsort(starts[output_idx], kind="stable")]
    return _Tokens(
        starts[output_idx], ends[output_idx], pa.concat_arrays(ids).take(output_idx)
    )


def _extract_vocabulary(tokenizer: Tokenizer) -> tuple[pa.Array, Decoder | None]:
    ids = range(max(tokenizer.get_vocab().values()) + 1)
    return pa.array(map(tokenizer.id_to_token, ids), pa.string()), tokenizer.decoder


def _decode(
    token_ids: pa.Array, vocabulary: pa.Array, decoder: Decoder | None
) -> pa.Array:
    """Decode lists of token IDs to strings. Without a decoder, join tokens with spaces, as ``tokenizers`` does."""
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
        list_offsets(token_ids)
    ]
    token_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.drop_null())
    return (
        pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())
        if decoder
        else pc.binary_join(token_lists, " ")
    )
