"""Batch encoding with a ``tokenizers`` BPE and a word-level cache, so that only cache misses are tokenized.

A *word* here is the span between two pre-tokenization boundaries. These occur before whitespace that follows
non-whitespace, and before a comma or period that follows a letter. Neither tokens nor normalization cross a boundary,
so a string's tokens are the concatenation of its words' tokens. ``load_tokenizer`` rejects tokenizers that violate
this assumption.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from coinwake.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    buffers_to_strings,
)

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 4096

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_LETTER = np.isin(_BYTES | 0x20, list(b"abcdefghijklmnopqrstuvwxyz"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xC2])
# Tokenizers are validated on load against every sequence of three of these strings.
_PROBE_STRINGS = (
    "Ab",
    "7",
    "'s",
    ".",
    ",",
    "!",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\u00a0",
    "é",
    "\u0301",
    "中",
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, and validate that it respects word boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = "".join(map("".join, product(_PROBE_STRINGS, repeat=3))) + "".join(
        f"a {token} a{token}." for token in added_tokens
    )
    _, _, token_ids = encode_words(tokenizer, {}, pa.array([probe]))
    if (
        token_ids.flatten().to_pylist()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"the tokenizer in {path} does not start afresh at each word")
    return tokenizer


def find_word_boundaries(
    strings: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, each word's byte offset, and each string's offset into the words."""
    data, offsets = strings_to_buffers(strings)
    candidates = 1 + np.flatnonzero(
        (data[1:] <= 0x20) | (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    after_space = (prev_byte <= 0x20) | (prev_byte >= 0x80) & _IS_UNICODE_SPACE_BYTE[
        data[candidates - 2]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        byte <= 0x20, _IS_SPACE[byte] & ~after_space, _IS_LETTER[prev_byte]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return data, boundaries, np.searchsorted(boundaries, offsets)


def encode_words(
    tokenizer: Tokenizer, known: dict[bytes, bytes], strings: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each string's offset into the words, and each word's byte length and token ids.

    ``known`` is a bounded cache of packed token ids by word, updated in place for reuse across calls.
    """
    data, boundaries, offsets = find_word_boundaries(strings)
    words = buffers_to_strings(data, boundaries).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    packed_ids = list(map(known.get, unique_words))
    cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
    for start in range(0, len(cache_misses), _WORDS_PER_CALL):
        indices = cache_misses[start : start + _WORDS_PER_CALL]
        for i, ids in zip(
            indices,
            _tokenize_words(tokenizer, [unique_words[i].decode() for i in indices]),
        ):
            packed_ids[i] = ids
    if len(known) + len(cache_misses) > _MAX_CACHED_WORDS:
        # Evict the newest entries, since frequent words tend to be cached early.
        for _ in range(len(known) // 4):
            known.popitem()
    cacheable = (
        i for i in cache_misses if len(unique_words[i]) <= _MAX_CACHED_WORD_BYTES
    )
    known.update((unique_words[i], packed_ids[i]) for i in cacheable)

    ids, id_offsets = strings_to_buffers(pa.array(packed_ids, pa.large_binary()))
    ids_by_word = pa.LargeListArray.from_arrays(id_offsets // 4, ids.view(np.int32))
    return offsets, np.diff(boundaries), ids_by_word.take(words.indices)


def _tokenize_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return each word's token ids as packed 32-bit integers."""
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
    packed_ids = buffers_to_strings(
        np.array(encoding.ids, np.int32).view(np.uint8), 4 * lengths_to_offsets(counts)
    )
    return packed_ids.to_numpy(zero_copy_only=False).tolist()
