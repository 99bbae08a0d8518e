"""Language-agnostic features that distinguish prose from menus, tables, all-caps text and repetitive content."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimgauge.llm.batches import flatten_code_points, splitmix64_hash

CHARACTER_CLASSES = (
    "upper",
    "letter",
    "digit",
    "space",
    "sentence_end",
    "comma",
    "quote",
    "symbol",
)
FEATURES = (
    "log_chars",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "capitalized_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "log_line_length",
    "short_line_share",
    "closed_line_share",
    "distinct_line_share",
)
ITEM_BITS = 40


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` over each full text. Texts must be non-null. Ratios with a zero denominator are 0."""
    features = {
        **_character_features(texts),
        **_word_features(texts),
        **_line_features(texts),
    }
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


class _TextSegments:
    """The flattened, non-empty words or lines of a batch of texts."""

    def __init__(self, segment_lists: pa.ListArray) -> None:
        is_non_empty = pc.greater(pc.binary_length(segment_lists.flatten()), 0)
        self.values = segment_lists.flatten().filter(is_non_empty)
        self.owners = (
            segment_lists.value_parent_indices().filter(is_non_empty).to_numpy()
        )
        self.lengths = pc.utf8_length(self.values).to_numpy()
        self.numbers = (
            self.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        self.counts = np.bincount(self.owners, minlength=len(segment_lists))

    def mean(self, values: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(
            self.owners, np.asarray(values), len(self.counts)
        ) / np.maximum(self.counts, 1)


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, text_indices = flatten_code_points(texts)
    characters = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    class_masks = [
        predicate(characters)
        for predicate in (
            np.char.isupper,
            np.char.isalpha,
            np.char.isdigit,
            np.char.isspace,
        )
    ]
    class_masks += [
        np.isin(characters, list(punctuation))
        for punctuation in (".?。", ",;:、，", "'\"()-’“”«»")
    ]
    class_ids = np.select(
        class_masks, range(len(class_masks)), len(class_masks)
    ).astype(np.uint8)
    num_classes = len(CHARACTER_CLASSES)
    counts = np.bincount(
        text_indices * num_classes + class_ids[code_points],
        minlength=len(texts) * num_classes,
    ).reshape(-1, num_classes)
    totals = counts.sum(axis=1)
    ratios = {
        f"{name}_share": counts[:, i] / np.maximum(totals, 1)
        for i, name in enumerate(CHARACTER_CLASSES)
    }
    return {"log_chars": np.log1p(totals), **ratios}


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    in_same_text = words.owners[1:] == words.owners[:-1]
    bigram_hashes = splitmix64_hash(words.numbers[:-1] << 32 | words.numbers[1:]) >> (
        64 - ITEM_BITS
    )
    distinct_word_ratio, top_word_ratio = _repetition_ratios(
        words.owners, words.numbers, len(texts)
    )
    distinct_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        words.owners[1:][in_same_text], bigram_hashes[in_same_text], len(texts)
    )
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_length": words.mean(words.lengths),
        "short_word_share": words.mean(words.lengths <= 3),
        "long_word_share": words.mean(words.lengths >= 20),
        "plain_word_share": words.mean(pc.utf8_is_alpha(words.values)),
        "capitalized_word_share": words.mean(pc.utf8_is_title(words.values)),
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "distinct_pair_share": distinct_bigram_ratio,
        "top_pair_share": top_bigram_ratio,
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.values), -1)
    return {
        "log_line_length": np.log1p(lines.mean(lines.lengths)),
        "short_line_share": lines.mean(lines.lengths < 30),
        "closed_line_share": lines.mean(
            pc.is_in(last_chars, pa.array(list('.!?"”。'), last_chars.type))
        ),
        "distinct_line_share": _repetition_ratios(
            lines.owners, lines.numbers, len(texts)
        )[0],
    }


def _repetition_ratios(
    text_indices: np.ndarray, item_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct to total items and the relative frequency of its most common item."""
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << ITEM_BITS | item_ids, return_counts=True
    )
    key_text_indices = (keys >> ITEM_BITS).astype(np.int64)
    totals = np.maximum(np.bincount(text_indices, minlength=num_texts), 1)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, key_text_indices, counts)
    return (
        np.bincount(key_text_indices, minlength=num_texts) / totals,
        max_counts / totals,
    )
