"""Task-local helpers for word shingling, MinHash signatures and shingle set comparison."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailgauge.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64_mix,
    split_words,
)

# Length of each MinHash signature.
NUM_PERMUTATIONS = 128

_HASH_BATCH_SIZE = 1024
_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercase ``size``-word shingles.

    A text with fewer than ``size`` words, including an empty one, is padded to a single shingle.
    """
    words = split_words(texts)
    hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    lengths = np.diff(words.offsets)
    padded = np.insert(
        hashes, np.repeat(words.offsets[1:], np.maximum(size - lengths, 0)), 0
    )
    count = len(padded) - size + 1
    shingles = np.zeros(count, np.uint64)
    for offset in range(size):
        shingles = splitmix64_mix(shingles ^ padded[offset : offset + count])
    spans = pairwise(lengths_to_offsets(np.maximum(lengths, size)).tolist())
    sorted_shingles = (
        np.sort(shingles[start : end - size + 1]) for start, end in spans
    )
    return [
        tokens[np.append(True, tokens[1:] != tokens[:-1])] for tokens in sorted_shingles
    ]


def minhash_signatures(sets: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Compute a MinHash signature of length ``NUM_PERMUTATIONS`` for each set.

    Each entry is the low 32 bits of the token that ranks first under a random permutation. Two
    signatures match at a position with probability equal to the Jaccard similarity of their sets.
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=NUM_PERMUTATIONS, dtype=np.uint32
        )
        | 1
    )
    min_hashes = np.full((len(sets), NUM_PERMUTATIONS), 2**32 - 1, np.uint32)
    for tokens, row in zip(sets, min_hashes):
        for start in range(0, len(tokens), _HASH_BATCH_SIZE):
            batch = tokens[start : start + _HASH_BATCH_SIZE].astype(np.uint32)
            np.minimum(row, np.multiply.outer(multipliers, batch).min(axis=1), out=row)
    # Minima cluster near zero and would collide, so recover the tokens with the modular inverse.
    return min_hashes * np.array(
        [pow(m, -1, 2**32) for m in multipliers.tolist()], np.uint32
    )


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes for the sets indexed by ``left`` and ``right``.

    Tokens unique to one set are skipped, so a set's intersection with itself may be undercounted.
    """
    set_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(tokens) for tokens in sets])
    )
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    set_indices = set_indices[is_shared]
    columns = lengths_to_offsets(counts > 1)[codes[is_shared]]
    n_shared = np.count_nonzero(counts > 1)
    block_width = _MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, n_shared, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        membership = np.zeros(
            (len(sets), min(block_width, n_shared - start)), np.float32
        )
        membership[set_indices[in_block], columns[in_block] - start] = 1
        intersections += membership[left] @ membership[right].T
    return intersections


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
