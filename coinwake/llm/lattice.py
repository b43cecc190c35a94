"""Subword segmentation lattices for batches of words, marginalised with the forward algorithm."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from coinwake.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Word terminator. This byte never occurs in UTF-8, so no piece can cross a word boundary.
_END_MARKER = b"\xff"


def build_piece_trie(pieces: Sequence[bytes]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's edges, encoded as ``256 * node + byte``, and the id of the piece each edge completes, or -1.

    Edge ``i`` leads to node ``i + 1``.
    """
    transitions: dict[int, int] = {}
    terminal_edges = []
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        terminal_edges.append(node - 1)
    edge_to_piece = np.full(len(transitions), -1)
    edge_to_piece[terminal_edges] = np.arange(len(pieces))
    return pd.Index(list(transitions)), edge_to_piece


class Lattice(NamedTuple):
    """A segmentation lattice in which each piece match in a word is an edge between two byte positions.

    ``offsets`` holds the word boundaries, and ``words`` holds the word index of each edge.
    """

    offsets: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def log_totals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, for each column of piece weights."""
        return self._forward(log_probabilities[self.pieces])[self.offsets[1:] - 1]

    def edge_shares(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability from the edge log weights, using the forward-backward algorithm."""
        word_starts = self.offsets[:-1]
        word_ends = self.offsets[1:] - 1
        alpha = self._forward(log_weights)
        beta = self._sweep(log_weights, word_ends, self.targets, self.sources)
        return np.exp(
            alpha[self.sources]
            + log_weights
            + beta[self.targets]
            - beta[word_starts][self.words]
        )

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        return self._sweep(log_weights, self.offsets[:-1], self.sources, self.targets)

    def _sweep(
        self,
        log_weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Sum paths in log space from each word's origin to every position, advancing all words one byte per step."""
        log_sums = np.full((self.offsets[-1], *log_weights.shape[1:]), -np.inf)
        log_sums[origins] = 0
        distances = np.abs(sources - origins[self.words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        for start, end in pairwise(lengths_to_offsets(np.bincount(distances)).tolist()):
            edges = order[start:end]
            next_nodes = targets[edges]
            log_sums[next_nodes] = np.logaddexp(
                log_sums[next_nodes], log_sums[sources[edges]] + log_weights[edges]
            )
        return log_sums


def build_lattice(
    words: pa.Array, trie_edges: pd.Index, edge_to_piece: np.ndarray
) -> Lattice:
    """Build a lattice by matching each word, prefixed with a space, against a trie from ``build_piece_trie``."""
    delimited_words = pc.binary_join_element_wise(
        b" ", words.cast(pa.binary()), _END_MARKER, b""
    )
    data, offsets = strings_to_buffers(delimited_words)
    sources = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    length = 0
    matches = [np.zeros((3, 0), np.int64)]
    while len(sources):
        edge_ids = trie_edges.get_indexer(256 * nodes + data[sources + length])
        sources = sources[edge_ids >= 0]
        edge_ids = edge_ids[edge_ids >= 0]
        length = length + 1
        nodes = edge_ids + 1
        pieces = edge_to_piece[edge_ids]
        matches.append(np.stack((sources, sources + length, pieces))[:, pieces >= 0])
    sources, targets, pieces = np.ascontiguousarray(np.hstack(matches))
    return Lattice(
        offsets, offsets_to_row_indices(offsets)[sources], sources, targets, pieces
    )
