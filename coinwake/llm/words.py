"""Vectorized word splitting and n-gram hashing for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from coinwake.llm.arrays import (
    strings_to_buffers,
    changes,
    list_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Words up to this many bytes use vectorized hashing, eight bytes at a time; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Word spans for a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets`` holds the text boundaries as word indices, and ``bounds`` holds them as byte offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return). Null texts produce no words."""
    data, byte_offsets = strings_to_buffers(
        texts.cast(pa.large_binary()).fill_null(b"")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(
        data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER
        ^ blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    hashes[pending] = np.array(
        [xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending],
        np.uint64,
    )
    return hashes


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return hash_ranges(words.data, words.starts, words.ends)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = np.full(count, width, np.uint64)
    for offset in range(width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``width``-word window that fits within one text, and the per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array. Return the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = changes(values)
    is_first_occurrence[offsets[offsets < len(values)]] = True
    return values[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def extract_letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Extract lowercased runs of letters and combining marks. ``texts`` must not contain nulls.

    Return the vocabulary, the texts as a flat array of vocabulary indices, and the per-text offsets into that array.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    # Regex matching is slow, so apply it only to distinct tokens.
    runs = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
    )
    words = runs.flatten().dictionary_encode()
    is_word = (
        pc.match_substring_regex(words.dictionary, r"\pL")
        .take(words.indices)
        .to_numpy(zero_copy_only=False)
    )
    words_by_token = pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_word)[list_offsets(runs)], words.indices.filter(is_word)
    )
    word_indices = words_by_token.take(encoded_tokens.indices)
    return (
        words.dictionary,
        word_indices.flatten().to_numpy(),
        list_offsets(word_indices)[list_offsets(tokens)],
    )
