"""Trie-based Jaccard similarity self-join over a bounded number of ordered sets."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from coinwake.llm.arrays import changes, lengths_to_offsets


def trie_join(
    elements: np.ndarray,
    offsets: np.ndarray,
    groups: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield each pair of similar sets from different ``groups``, along with its Jaccard similarity.

    ``elements`` and ``offsets`` form a ragged array of sets, each sorted ascending by the same global order. If
    ``spanning`` is true, the groups of each yielded pair are merged, so only a spanning forest of the similarity
    graph is produced.

    Each set is a path in a trie. A single traversal probes the trie with all sets and tracks their running overlaps,
    so the overlap with a shared prefix is computed once per subtree. A probe is pruned from a subtree if even the
    longest suffix cannot provide enough overlap, or if the entire subtree belongs to the probe's group.
    """
    set_ids, paths = _build_trie_paths(elements, offsets, threshold)
    if len(set_ids) < 2:
        return
    sizes = np.diff(offsets)[set_ids]
    groups = groups[set_ids]
    lengths = np.array([len(path) for path in paths])
    bit_matrix = _build_bit_matrix(paths)
    ratio_num = threshold.numerator
    ratio_den = threshold.numerator + threshold.denominator

    # A node is represented by the range of sorted paths in its subtree, which share a prefix of length ``depth``.
    stack = [(0, len(paths), 0, np.arange(len(paths)), np.zeros(len(paths), np.int64))]
    while stack:
        low, high, depth, probes, overlaps = stack.pop()
        max_overlaps = np.minimum(
            overlaps + lengths[low:high].max() - depth, lengths[probes]
        )
        is_candidate = (probes < high - 1) & (
            ratio_den * max_overlaps
            >= ratio_num * (sizes[probes] + sizes[low:high].min())
        )
        if (groups[low:high] == groups[low]).all():
            is_candidate &= groups[probes] != groups[low]
        if not is_candidate.any():
            continue
        prefix_len = _common_prefix_length(paths[low], paths[high - 1])
        probes = probes[is_candidate]
        overlaps = overlaps[is_candidate] + _count_members(
            bit_matrix, probes, paths[low][depth:prefix_len]
        )

        while low < high and lengths[low] == prefix_len:
            is_similar = ratio_den * overlaps >= ratio_num * (
                sizes[probes] + sizes[low]
            )
            matches = np.flatnonzero(
                is_similar & (probes < low) & (groups[probes] != groups[low])
            )
            if spanning:
                matched_groups, first_indices = np.unique(
                    groups[probes[matches]], return_index=True
                )
                matches, groups[np.isin(groups, matched_groups)] = (
                    matches[first_indices],
                    groups[low],
                )
            for probe, overlap in zip(probes[matches], overlaps[matches]):
                yield set_ids[low], set_ids[probe], overlap / (
                    sizes[low] + sizes[probe] - overlap
                )
            low += 1
        child_starts = low + np.flatnonzero(
            changes(np.array([path[prefix_len] for path in paths[low:high]]))
        )
        stack.extend(
            (start, end, prefix_len, probes, overlaps)
            for start, end in pairwise([*child_starts.tolist(), high])
        )


def _build_trie_paths(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the indices and trie paths of the sets that could have a match, in lexicographic path order.

    Elements unique to one set cannot contribute to an overlap and are omitted from its path. The rest are numbered
    in reverse order, which puts frequent elements first so that paths share prefixes.
    """
    _, element_ids, counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    ranks = (np.cumsum(counts[::-1] > 1)[::-1] - 1)[element_ids[is_shared]]
    bounds = lengths_to_offsets(is_shared)[offsets]
    candidates = np.flatnonzero(
        np.diff(bounds) * threshold.denominator
        >= np.diff(offsets) * threshold.numerator
    )
    paths = {
        i: ranks[bounds[i] : bounds[i + 1]][::-1]
        for i in candidates
        if bounds[i] < bounds[i + 1]
    }
    set_ids = sorted(paths, key=lambda i: paths[i].astype(">u4").tobytes())
    return np.array(set_ids, np.int64), [paths[i] for i in set_ids]


def _to_sparse_bitset(path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ascending elements as the indices of their 64-bit words and a bitmask for each word."""
    word_starts = np.flatnonzero(changes(path >> 6))
    return path[word_starts] >> 6, np.bitwise_or.reduceat(
        np.uint64(1) << (path & 63).astype(np.uint64), word_starts
    )


def _build_bit_matrix(paths: list[np.ndarray]) -> np.ndarray:
    bit_matrix = np.zeros(
        (len(paths), max(path[-1] for path in paths) // 64 + 1), np.uint64
    )
    for row, path in zip(bit_matrix, paths):
        word_indices, masks = _to_sparse_bitset(path)
        row[word_indices] = masks
    return bit_matrix


def _count_members(
    bit_matrix: np.ndarray, probes: np.ndarray, edge: np.ndarray
) -> np.ndarray:
    """Count how many elements of a trie edge each probe set contains."""
    word_indices, masks = _to_sparse_bitset(edge)
    return np.bitwise_count(bit_matrix[probes[:, None], word_indices] & masks).sum(
        axis=1, dtype=np.int64
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
