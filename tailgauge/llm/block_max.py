"""Exact top-k search over sparse unit vectors using a block-max inverted index.

Postings are partitioned into blocks of vectors, and the index stores each term's maximum weight per
block (Ding and Suel, SIGIR 2011). This gives an upper bound on cosine similarity within a block.
Blocks are scored in descending order of that bound and pruned once it is below the k-th best score.
"""

from typing import NamedTuple

import numpy as np

from tailgauge.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

# Round scores to this many decimals so that equal vectors tie regardless of summation order.
_DECIMALS = 12
_INITIAL_BATCH_SIZE = 4


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``values``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and values of one row."""
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[span], self.values[span]

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[positions], self.values[positions]
        )


class BlockMaxIndex:
    """Inverted index of unit vectors with positive weights. Empty vectors never match."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 32):
        row_ids = offsets_to_parent_indices(vectors.offsets)
        # Group vectors into blocks by their highest-weighted term to tighten the upper bounds.
        top_terms, top_weights = np.zeros((2, len(vectors.offsets) - 1))
        row_argmax = np.lexsort((vectors.values, row_ids))[
            np.unique(vectors.offsets)[1:] - 1
        ]
        top_terms[row_ids[row_argmax]], top_weights[row_ids[row_argmax]] = (
            array[row_argmax] for array in vectors[1:]
        )
        block_ids = np.argsort(np.lexsort((top_weights, top_terms))) // block_size
        self._n_blocks = len(top_terms) // block_size + 1

        keys = vectors.terms.astype(np.int64) * self._n_blocks + block_ids[row_ids]
        order = np.argsort(keys, kind="stable")
        self._owners = row_ids[order]
        self._values = vectors.values[order]
        keys, self._starts, self._lengths = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._maxima = np.maximum.reduceat(self._values, self._starts)
        self._blocks = keys % self._n_blocks
        self._term_offsets = np.searchsorted(
            keys // self._n_blocks, np.arange(n_terms + 1)
        )

    def search(
        self, terms: np.ndarray, values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the k nearest vectors.

        Only vectors that share a term with the query can match. Ties are broken by row index.
        """
        counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        entries = concat_ranges(self._term_offsets[terms], counts)
        query_weights = np.repeat(values, counts)
        blocks = self._blocks[entries]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[entries], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int32)
        top_scores = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending[:batch_size]] = True
            entry_mask = block_mask[blocks]
            row_ids, scores = self._score(
                entries[entry_mask], query_weights[entry_mask]
            )
            top_ids = np.concatenate([top_ids, row_ids])
            top_scores = np.concatenate([top_scores, scores])
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] + 10.0**-_DECIMALS >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, entries: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[entries]
        postings = concat_ranges(self._starts[entries], lengths)
        row_ids, inverse = np.unique(self._owners[postings], return_inverse=True)
        products = np.repeat(query_weights, lengths) * self._values[postings]
        return row_ids, np.bincount(inverse, products).round(_DECIMALS)
