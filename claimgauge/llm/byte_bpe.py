"""Byte-level BPE for tiktoken-format rank files, using tree reduction for both encoding and decoding.

Texts are pre-tokenized into words with the regex used by the public vocabularies. Tokens never span words, so each
distinct word in a block passes through the ``MergeTree`` once, and Arrow reassembles each text's tokens. No shuffle
is needed. The vocabulary is broadcast; its size depends on the rank file, not the corpus. Texts are never split
across blocks, so task memory scales with ``block_bytes`` or the longest text, whichever is larger.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimgauge.llm.batches import blocks, apply_in_batches
from claimgauge.llm.expressions import text_or_empty, expand_struct
from claimgauge.llm.merge_tree import MergeTree, build_merge_table, build_token_bytes
from claimgauge.llm.segments import dictionary_encode_segments, gather_lists
from claimgauge.llm.vocabulary import (
    SPACE_PREFIXED_WORD_PATTERN,
    UnsupportedVocabularyError,
)
from claimgauge.llm.word_split import build_word_splitter

BLOCK_BYTES = 6 << 20
PACKED_ID_DTYPE = np.dtype("<u4")

Ranks = dict[bytes, int]


def load_ranks(path: str | Path) -> Ranks:
    """Load a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(0x100)):
        raise UnsupportedVocabularyError(
            "not supported: an alphabet that lacks some bytes"
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column. All rows are kept; null or empty text yields no tokens.

    Special tokens are not recognized and are encoded as ordinary text. Letters and digits are classified using
    Unicode 16, as in tiktoken.
    """
    batch_fn = _bind_broadcast_ranks(_encode_batch, docs, ranks)
    return docs.withColumn(
        "token_ids",
        apply_in_batches(batch_fn, text_or_empty(text_col), "array<int>", block_bytes),
    )


def decode(
    docs: DataFrame, ranks: Ranks, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each token list into a ``decoded`` binary column, which may not be valid UTF-8. All rows are kept.

    Null and unknown ids are skipped, and a null list decodes to empty bytes.
    """
    batch_fn = _bind_broadcast_ranks(MergeTree.decode, docs, ranks)
    return docs.withColumn(
        "decoded", apply_in_batches(batch_fn, col(token_ids_col), "binary")
    )


def round_trip(docs: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Encode and decode in one Python worker per task, adding ``packed_ids`` and ``decoded`` columns.

    Token ids are packed as little-endian uint32, the format that training jobs memory-map.
    """

    def encode_and_decode(tree: MergeTree, texts: pa.Array) -> pa.Array:
        token_lists = _encode_batch(tree, texts)
        buffers = (
            token_lists.offsets.to_numpy() * PACKED_ID_DTYPE.itemsize,
            token_lists.values.to_numpy().astype(PACKED_ID_DTYPE),
        )
        packed_ids = pa.Array.from_buffers(
            pa.binary(), len(token_lists), [None, *map(pa.py_buffer, buffers)]
        )
        decoded = pa.concat_arrays(
            [tree.decode(token_lists[block]) for block in blocks(token_lists)]
        )
        return pa.StructArray.from_arrays(
            [packed_ids, decoded], ["packed_ids", "decoded"]
        )

    batch_fn = _bind_broadcast_ranks(encode_and_decode, docs, ranks)
    return_type = "packed_ids binary, decoded binary"
    return expand_struct(
        docs,
        apply_in_batches(batch_fn, text_or_empty(text_col), return_type, BLOCK_BYTES),
    )


def _bind_broadcast_ranks(
    batch_fn: Callable[[MergeTree, pa.Array], pa.Array], docs: DataFrame, ranks: Ranks
) -> Callable[[pa.Array], pa.Array]:
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (build_token_bytes(ranks), build_merge_table(ranks))
    )
    return lambda values: batch_fn(MergeTree(*broadcast_tables.value), values)


def _encode_batch(tree: MergeTree, texts: pa.Array) -> pa.ListArray:
    segments, segment_ids_by_text = dictionary_encode_segments(texts)
    split_words = build_word_splitter(SPACE_PREFIXED_WORD_PATTERN)
    word_list_type = pa.list_(pa.binary())
    segment_blocks = (
        segments[block].to_numpy(zero_copy_only=False) for block in blocks(segments)
    )
    word_chunks = [
        pa.array(map(split_words, segment_block), word_list_type)
        for segment_block in segment_blocks
    ]
    words = pa.chunked_array(word_chunks, word_list_type).combine_chunks()
    tokens = tree.encode_words(words.values)
    return gather_lists(
        segment_ids_by_text,
        pa.ListArray.from_arrays(tokens.offsets.take(words.offsets), tokens.values),
    )
