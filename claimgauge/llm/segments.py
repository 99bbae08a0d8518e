"""Split texts into independently tokenizable segments without converting them to Python strings."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from claimgauge.llm.batches import flatten_utf8_bytes

# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def dictionary_encode_segments(
    texts: pa.Array, special_tokens: Iterable[str] = ()
) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of distinct segments and each text as a list of dictionary indices.

    A segment starts at a space or newline that is not followed by whitespace or a special token. No word
    pattern or normalizer spans such a boundary, so segments can be tokenized independently.
    """
    utf8_bytes, offsets = flatten_utf8_bytes(texts)
    separator_positions = np.flatnonzero(
        (utf8_bytes[:-1] == ord(" ")) | (utf8_bytes[:-1] == ord("\n"))
    )
    next_bytes = utf8_bytes[separator_positions + 1]
    unsafe_lead_bytes = [
        *UNICODE_SPACE_LEAD_BYTES,
        *(token.encode()[0] for token in special_tokens),
    ]
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[
        separator_positions[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, unsafe_lead_bytes)
        ]
    ] = True
    # Do not split at a text's last byte, since the following byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8_bytes)
    )
    encoded = segments.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), encoded.indices
    )


def gather_lists(index_lists: pa.ListArray, value_lists: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``index_lists`` with the elements of the corresponding list in ``value_lists``."""
    gathered = value_lists.take(index_lists.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(index_lists.offsets), gathered.values
    )
