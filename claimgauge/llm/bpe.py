"""Byte-pair encoding (BPE) using a pair occurrence index, and the corresponding decoder.

Instead of merging word by word, each task concatenates the distinct words in its partition, indexes the
positions of every mergeable pair, and applies the matching merges in ascending rank order. Each merge is
applied to all its positions at once, and only the adjacent pairs are reindexed. A partition with more than
``block_bytes`` of text is indexed in several blocks, which bounds memory without affecting the result. Texts
are never split across blocks, so task memory also scales with the longest text.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimgauge.llm.batches import (
    blocks,
    apply_in_batches,
    lengths_to_offsets,
    flatten_utf8_bytes,
)
from claimgauge.llm.expressions import text_or_empty, expand_struct
from claimgauge.llm.segments import dictionary_encode_segments, gather_lists
from claimgauge.llm.vocabulary import Vocabulary

BLOCK_BYTES = 6 << 20
REMOVED_TOKEN = -1


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column. All rows are kept; null or empty text yields no tokens.

    Special tokens that appear in the text map to their ids, but none are inserted. Character classification,
    composition and lowercasing each use the same Unicode version as the tokenizers library.
    """
    batch_fn = _bind_broadcast_vocabulary(_encode_batch, docs, vocabulary)
    return docs.withColumn(
        "token_ids",
        apply_in_batches(batch_fn, text_or_empty(text_col), "array<int>", block_bytes),
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each token list into a ``decoded`` string column. All rows are kept.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes become
    replacement characters. If the vocabulary has no decoder, the raw tokens are joined with spaces.
    """
    return docs.withColumn(
        "decoded",
        apply_in_batches(
            _bind_broadcast_vocabulary(_decode_batch, docs, vocabulary),
            col(token_ids_col),
            "string",
        ),
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, so each task needs one Python worker instead of two."""

    def encode_and_decode(
        texts: pa.Array, broadcast_vocabulary: Vocabulary
    ) -> pa.Array:
        token_lists = _encode_batch(texts, broadcast_vocabulary)
        decoded = pa.concat_arrays(
            [
                _decode_batch(token_lists[block], broadcast_vocabulary)
                for block in blocks(token_lists)
            ]
        )
        return pa.StructArray.from_arrays(
            [token_lists, decoded], ["token_ids", "decoded"]
        )

    batch_fn = _bind_broadcast_vocabulary(encode_and_decode, docs, vocabulary)
    return_type = "token_ids array<int>, decoded string"
    return expand_struct(
        docs,
        apply_in_batches(batch_fn, text_or_empty(text_col), return_type, BLOCK_BYTES),
    )


class PairIndex:
    """An index of mergeable pair positions over words stored as doubly linked lists of tokens.

    A pair is indexed by the position of its left token. Positions invalidated by a merge stay in the index and are
    skipped when their rank is applied. Links past a word boundary point to a trailing ``REMOVED_TOKEN`` sentinel.
    """

    def __init__(
        self, tokens: np.ndarray, word_offsets: np.ndarray, merges: np.ndarray
    ) -> None:
        self.tokens = np.append(tokens, np.int32(REMOVED_TOKEN))
        self.word_offsets = word_offsets
        self.next = np.arange(1, len(self.tokens) + 1, dtype=np.int32)
        self.previous = self.next - 2
        self.next[word_offsets - 1] = self.previous[word_offsets] = len(tokens)
        self.merges = merges
        self.ranks = pd.Index(self._pair_keys(merges[:, 0], merges[:, 1]))
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._list_pairs(np.arange(len(tokens), dtype=np.int32))

    def merge_all(self) -> pa.ListArray:
        """Apply all matching merges, lowest rank first, and return the tokens of each word."""
        while self.active_ranks:
            self._apply(heapq.heappop(self.active_ranks))
        remaining_positions = np.flatnonzero(self.tokens != REMOVED_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining_positions, self.word_offsets),
            self.tokens[remaining_positions],
        )

    def _apply(self, rank: int) -> None:
        left, right, merged = self.merges[rank]
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self.next[positions]
        next_positions = self.next[right_positions]
        self.tokens[positions], self.tokens[right_positions] = merged, REMOVED_TOKEN
        self.next[positions], self.previous[next_positions] = next_positions, positions
        prev_positions = self.previous[positions]
        self._list_pairs(
            np.concatenate(
                [positions, prev_positions[self.tokens[prev_positions] != merged]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _list_pairs(self, positions: np.ndarray) -> None:
        ranks = self.ranks.get_indexer(
            self._pair_keys(self.tokens[positions], self.tokens[self.next[positions]])
        )
        order = np.flatnonzero(ranks >= 0)
        if not len(order):
            return
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)], strict=True
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:stop])

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


def _bind_broadcast_vocabulary(
    batch_fn: Callable[[pa.Array, Vocabulary], pa.Array],
    docs: DataFrame,
    vocabulary: Vocabulary,
) -> Callable[[pa.Array], pa.Array]:
    """Bind ``batch_fn`` to the vocabulary, which is broadcast to avoid serializing it with every task."""
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return lambda values: batch_fn(values, Vocabulary(**broadcast_fields.value))


def _decode_batch(token_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = token_lists.flatten().fill_null(REMOVED_TOKEN).to_numpy()
    is_known = (ids >= 0) & (ids < len(vocabulary.pieces))
    offsets = lengths_to_offsets(is_known)[
        lengths_to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
    ]
    pieces = pa.ListArray.from_arrays(offsets, vocabulary.pieces.take(ids[is_known]))
    joined = pc.binary_join(pieces, vocabulary.separator)
    return pa.array(
        [content.decode(errors="replace") for content in joined.to_pylist()],
        pa.string(),
    )


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split texts into segments, words and then tokens, processing each distinct segment and word only once."""
    segments, segment_ids_by_text = dictionary_encode_segments(
        texts, vocabulary.special_ids
    )
    # Arrow's pool would otherwise retain its hash table memory, leaving it unavailable for the words and pair index.
    pa.default_memory_pool().release_unused()
    split_words = vocabulary.splitter()
    word_to_id = {}
    for special_id in vocabulary.special_ids.values():
        word_to_id[special_id] = len(word_to_id)
    special_tokens = pa.array(
        [[special_id] for special_id in word_to_id], pa.list_(pa.int32())
    )
    word_ids = array("i")
    segment_offsets = array("i", [0])
    for block in blocks(segments):
        for segment in segments[block].to_numpy(zero_copy_only=False):
            for word in split_words(segment):
                word_ids.append(word_to_id.setdefault(word, len(word_to_id)))
            segment_offsets.append(len(word_ids))
    word_bytes, word_offsets = flatten_utf8_bytes(
        pa.array(list(word_to_id)[len(special_tokens) :], pa.string())
    )
    word_to_id.clear()

    tokens = vocabulary.byte_ids[0][word_bytes]
    tokens[word_offsets[1:] - 1] = vocabulary.byte_ids[1][
        word_bytes[word_offsets[1:] - 1]
    ]
    tokens_by_word = pa.concat_arrays(
        [special_tokens, PairIndex(tokens, word_offsets, vocabulary.merges).merge_all()]
    )
    word_ids_by_segment = pa.ListArray.from_arrays(
        np.asarray(segment_offsets), np.asarray(word_ids)
    )
    return gather_lists(
        segment_ids_by_text, gather_lists(word_ids_by_segment, tokens_by_word)
    )
