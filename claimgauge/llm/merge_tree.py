"""Byte-pair encoding (BPE) as a monoid: a byte sequence is encoded by combining the encodings of its two halves.

A token sequence is the encoding of its bytes if and only if every adjacent pair, re-encoded in isolation, yields the
same two tokens: the first merge to cross a boundary would also happen without the surrounding context. Joining two
encodings therefore only requires re-encoding a window around the boundary. If the window's first and last tokens
are unchanged, all adjacent pairs are valid and no token outside the window can change.

All sequences in a batch are split and merged together, level by level. Halves and windows repeat far more often than
words do, so each level deduplicates its inputs first.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from claimgauge.llm.batches import lengths_to_offsets, spread

NO_TOKEN, NO_MERGE = -1, (1 << 31) - 1
# Windows of up to this many bytes are merged in one vectorized batch; longer ones are merged individually with a heap.
SHORT_WINDOW = 32


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return a (left token, right token, merged rank) row for every split of a token into two other tokens."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
    )
    merges = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in splits
        if left in ranks and right in ranks
    ]
    return np.array(merges, np.int32).reshape(-1, 3)


def build_token_bytes(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Return the bytes of each token, indexed by rank. Unused ranks map to empty bytes."""
    bytes_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [bytes_by_rank.get(rank, b"") for rank in range(max(bytes_by_rank) + 1)],
        pa.binary(),
    )


class MergeTree:
    """BPE encoder and decoder, built from the output of :func:`build_token_bytes` and :func:`build_merge_table`."""

    def __init__(self, pieces: pa.BinaryArray, merges: np.ndarray) -> None:
        self.pieces = pieces
        self.byte_ids = pc.index_in(
            pa.array([bytes([byte]) for byte in range(0x100)]), pieces
        ).to_numpy()
        self.pairs = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))
        self.pair_ranks = np.append(merges[:, 2], NO_MERGE)

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenize each word. A word in the vocabulary maps to that single token, even if no merges produce it."""
        token_ids = pc.index_in(words, self.pieces)
        single_tokens = pa.ListArray.from_arrays(np.arange(len(words) + 1), token_ids)
        return pc.if_else(token_ids.is_valid(), single_tokens, self.reduce(words))

    def reduce(self, sequences: pa.BinaryArray) -> pa.ListArray:
        """Tokenize each byte sequence by recursively halving it down to single bytes and joining the results."""
        distinct = sequences.dictionary_encode()
        data, offsets = _flatten_bytes(distinct.dictionary)
        if np.diff(offsets).max(initial=0) < 2:
            return pa.ListArray.from_arrays(offsets, self.byte_ids[data]).take(
                distinct.indices
            )
        splits = np.append(
            np.column_stack([offsets[:-1], offsets[:-1] + np.diff(offsets) // 2]),
            offsets[-1:],
        )
        halves = pa.Array.from_buffers(
            pa.binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        return self.join(self.reduce(halves)).take(distinct.indices)

    def join(self, halves: pa.ListArray) -> pa.ListArray:
        """Join token lists pairwise: the first with the second, the third with the fourth, and so on.

        The re-encoded window starts with one token on each side of the boundary, and doubles on any side whose
        outermost token changes.
        """
        tokens = halves.values.to_numpy()
        offsets = halves.offsets.to_numpy().astype(np.int64)
        starts = offsets[:-1:2]
        splits = offsets[1::2]
        ends = offsets[2::2]
        both_nonempty = (starts < splits) & (splits < ends)
        lows = splits - both_nonempty
        highs = splits + both_nonempty
        pending = np.flatnonzero(both_nonempty)
        buffers = [tokens]
        window_starts = np.zeros_like(splits)
        window_sizes = np.zeros_like(splits)
        while len(pending):
            low, high = lows[pending], highs[pending]
            merged = self._merge_anew(
                self._concatenate(
                    self.pieces.take(tokens[spread(low, high - low)]), high - low
                )
            )
            values = merged.values.to_numpy()
            bounds = merged.offsets.to_numpy()
            window_starts[pending], window_sizes[pending] = bounds[:-1] + sum(
                map(len, buffers)
            ), np.diff(bounds)
            buffers.append(values)
            grow_left = pending[
                (low > starts[pending]) & (values[bounds[:-1]] != tokens[low])
            ]
            grow_right = pending[
                (high < ends[pending]) & (values[bounds[1:] - 1] != tokens[high - 1])
            ]
            lows[grow_left] = np.maximum(
                2 * lows[grow_left] - splits[grow_left], starts[grow_left]
            )
            highs[grow_right] = np.minimum(
                2 * highs[grow_right] - splits[grow_right], ends[grow_right]
            )
            pending = np.union1d(grow_left, grow_right)
        sizes = np.column_stack([lows - starts, window_sizes, ends - highs])
        indices = spread(
            np.column_stack([starts, window_starts, highs]).ravel(), sizes.ravel()
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes.sum(axis=1)), np.concatenate(buffers)[indices]
        )

    def decode(self, token_lists: pa.Array) -> pa.BinaryArray:
        """Decode each token list by pairwise concatenation. Null and unknown token ids decode to empty bytes."""
        ids = token_lists.flatten().fill_null(NO_TOKEN).to_numpy()
        nodes = self.pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.pieces)))
        ).fill_null(b"")
        counts = token_lists.value_lengths().fill_null(0).to_numpy()
        while (counts != 1).any():
            parent_counts = np.maximum((counts + 1) // 2, 1)
            child_counts = np.full(parent_counts.sum(), 2)
            child_counts[np.cumsum(parent_counts) - 1] = counts - 2 * (
                parent_counts - 1
            )
            nodes = self._concatenate(nodes, child_counts)
            counts = parent_counts
        return nodes

    @staticmethod
    def _concatenate(nodes: pa.BinaryArray, counts: np.ndarray) -> pa.BinaryArray:
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(counts), nodes), b""
        )

    def _merge_anew(self, windows: pa.BinaryArray) -> pa.ListArray:
        """Re-encode windows from their bytes by repeatedly merging the leftmost lowest-rank pair."""
        distinct = windows.dictionary_encode()
        is_short = pc.less_equal(pc.binary_length(distinct.dictionary), SHORT_WINDOW)
        short = distinct.dictionary.filter(is_short)
        long = distinct.dictionary.filter(pc.invert(is_short))
        long_encoded = pa.array(
            [self._merge_by_heap(window) for window in long.to_pylist()],
            pa.list_(pa.int32()),
        )
        positions = np.argsort(
            np.argsort(~is_short.to_numpy(zero_copy_only=False), kind="stable"),
            kind="stable",
        )
        return pa.concat_arrays([self._merge_in_step(short), long_encoded]).take(
            positions[distinct.indices.to_numpy()]
        )

    def _merge_in_step(self, windows: pa.BinaryArray) -> pa.ListArray:
        """Encode all windows in one array, separated by unmergeable sentinels, with one merge per window per pass."""
        data, offsets = _flatten_bytes(windows)
        tokens = np.insert(self.byte_ids[data], offsets, NO_TOKEN)
        sentinels = offsets + np.arange(len(offsets))
        ranks = self._ranks_at(tokens, np.arange(len(tokens) - 1))
        while (ranks < NO_MERGE).any():
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sentinels[:-1]
            )
            can_merge = best_pairs >> 32 < NO_MERGE
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[positions] = ranks[positions]
            tokens = np.delete(tokens, positions + 1)
            ranks = np.delete(ranks, positions)
            sentinels = sentinels - lengths_to_offsets(can_merge)
            positions -= np.arange(len(positions))
            for affected in (positions - 1, positions):
                ranks[affected] = self._ranks_at(tokens, affected)
        return pa.ListArray.from_arrays(
            sentinels - np.arange(len(sentinels)), tokens[tokens != NO_TOKEN]
        )

    def _merge_by_heap(self, window: bytes) -> list[int]:
        tokens = [*self.byte_ids[np.frombuffer(window, np.uint8)].tolist(), NO_TOKEN]
        get_rank = self._rank_by_pair.get
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))

        def make_heap_entry(pos: int) -> tuple[int, int]:
            return get_rank(tokens[pos] << 32 | tokens[next_pos[pos]], NO_MERGE), pos

        heap = sorted(map(make_heap_entry, range(len(window))))
        while heap[0][0] < NO_MERGE:
            rank, pos = entry = heapq.heappop(heap)
            if entry == make_heap_entry(pos):
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = rank, NO_TOKEN
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for affected in {pos, max(prev_pos[pos], 0)}:
                    heapq.heappush(heap, make_heap_entry(affected))
        return [token for token in tokens if token != NO_TOKEN]

    def _ranks_at(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer(_pair_keys(tokens[positions], tokens[positions + 1]))
        ]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(
            zip(self.pairs.tolist(), self.pair_ranks[:-1].tolist(), strict=True)
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _flatten_bytes(sequences: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a binary array, which must be freshly built rather than a slice."""
    _, offsets, data = sequences.buffers()
    offsets = (
        np.frombuffer(offsets, np.int32, len(sequences) + 1)
        if len(sequences)
        else np.zeros(1, np.int32)
    )
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets
