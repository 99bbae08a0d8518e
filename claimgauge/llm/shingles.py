"""Build shingle sets and MinHash signatures, and compare a bounded number of sets within one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from claimgauge.llm.batches import splitmix64_hash

SIGNATURE_LENGTH = 128
SHINGLE_BATCH_SIZE = 1024
MATRIX_CELLS = 1 << 22

_SEEDS = splitmix64_hash(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64))[:, None]
MASKS = (_SEEDS >> 32).astype(np.uint32)
MULTIPLIERS = _SEEDS.astype(np.uint32) | 1


def hash_shingles(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``shingle_size`` words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words yields one
    shingle, and a text with no words yields none.
    """
    words = text.encode().lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = word_hashes
    for offset in range(1, min(shingle_size, len(words))):
        shingles = splitmix64_hash(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def signature(shingles: np.ndarray) -> bytes:
    """Compute a MinHash signature with 16 bits per hash.

    All low bytes come first, followed by the high bytes. The low bytes alone are sufficient for comparison.
    """
    min_hashes = np.full(SIGNATURE_LENGTH, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        permuted = (
            shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32) ^ MASKS
        )
        permuted *= MULTIPLIERS
        min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
    return np.concatenate([min_hashes, min_hashes >> 8]).astype(np.uint8).tobytes()


def unpack_minhash_signatures(signatures: Sequence[bytes]) -> np.ndarray:
    """Unpack signatures into a matrix of MinHash values with one row per signature."""
    byte_planes = (
        np.frombuffer(b"".join(signatures), np.uint8)
        .reshape(-1, 2, SIGNATURE_LENGTH)
        .astype(np.uint64)
    )
    return byte_planes[:, 0] | byte_planes[:, 1] << 8


def build_adjacency_matrix(
    shingle_sets: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of the pairs that overlap with Jaccard similarity of at least ``threshold_pct`` percent."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, col_indices, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Among near-duplicates, most shingles occur in every set or in only one. Neither case needs an incidence column.
    overlaps = np.full(
        (len(shingle_sets), len(shingle_sets)),
        np.count_nonzero(doc_freqs == len(shingle_sets)),
        np.float64,
    )
    is_partly_shared = (doc_freqs > 1) & (doc_freqs < len(shingle_sets))
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
        is_partly_shared[col_indices]
    ]
    col_indices = (np.cumsum(is_partly_shared) - 1)[
        col_indices[is_partly_shared[col_indices]]
    ]
    num_columns = np.count_nonzero(is_partly_shared)
    batch_size = MATRIX_CELLS // len(shingle_sets) + 1
    for start in range(0, num_columns, batch_size):
        in_batch = (col_indices >= start) & (col_indices < start + batch_size)
        incidence = np.zeros(
            (len(shingle_sets), min(batch_size, num_columns - start)), np.float32
        )
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return (overlaps > 0) & (
        100 * overlaps >= threshold_pct * (sizes[:, None] + sizes - overlaps)
    )


def find_component_roots(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest node index in each node's connected component.

    ``is_adjacent(node, candidates)`` returns a boolean mask of the candidates adjacent to the node. Pairs already
    known to be connected are never compared, so a group of duplicates takes linear time.
    """
    roots = np.arange(num_nodes)
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            neighbor_mask = is_adjacent(frontier.pop(), unvisited)
            neighbors = unvisited[neighbor_mask]
            unvisited = unvisited[~neighbor_mask]
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots
