"""Load byte-level BPE vocabularies in the ``tokenizers`` JSON format and pre-tokenize text with them."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from claimgauge.llm.normal_forms import normalizer
from claimgauge.llm.word_split import build_word_splitter

# The format maps these bytes to the code points of the same value, and all other bytes to U+0100 onwards.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The two pre-tokenization patterns used by public vocabularies: one keeps a leading space, the other drops whitespace.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

BARE_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
SUPPORTED_NORMALIZERS = ("NFC", "NFD", "Lowercase")


class UnsupportedVocabularyError(ValueError):
    """Raised when a vocabulary file requires a feature that the encoder cannot reproduce exactly."""


@dataclass(frozen=True)
class Vocabulary:
    """The data needed for encoding and decoding, a few megabytes regardless of corpus size.

    ``byte_ids`` maps each byte to its token id, with one row for bytes inside a word and one for word-final bytes.
    ``merges`` holds the left, right and merged token ids by rank. Decoding joins ``pieces`` with ``separator``.
    """

    special_ids: dict[str, int]
    normal_forms: tuple[str, ...]
    word_pattern: str
    byte_ids: np.ndarray
    merges: np.ndarray
    pieces: pa.BinaryArray
    separator: bytes

    def splitter(self) -> Callable[[str], list[str | int]]:
        """Return a function that splits a text into normalized words and special token ids."""
        normalizers = [normalizer(form) for form in self.normal_forms]
        find_words = build_word_splitter(self.word_pattern)
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        split_on_special_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split
        special_first_chars = {token[0] for token in special_tokens}

        def pre_tokenize(text: str) -> list[str]:
            for normalize in normalizers:
                text = normalize(text)
            return find_words(text)

        def split(text: str) -> list[str | int]:
            if special_first_chars.isdisjoint(text):
                return pre_tokenize(text)
            parts = enumerate(split_on_special_tokens(text))
            return [
                word
                for i, part in parts
                for word in ([self.special_ids[part]] if i % 2 else pre_tokenize(part))
            ]

        return split


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a vocabulary file, ignoring its settings for truncation, padding and added end tokens."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    _require_supported(model["type"] == "BPE", "a model other than BPE")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require_supported(not model.get(option), option)
    for option in ("normalized", "single_word", "lstrip", "rstrip"):
        _require_supported(
            not any(token[option] for token in added_tokens),
            f"added tokens with {option}",
        )
    _require_supported(
        not any(regex.search(r"\s", token["content"]) for token in added_tokens),
        "added tokens with white space",
    )
    decoders = [
        step["type"] for step in _get_component_steps(spec["decoder"], "decoders")
    ]
    _require_supported(decoders in ([], ["ByteLevel"]), f"the decoders {decoders}")

    pattern = _select_word_pattern(
        _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    )
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    # Collapsing whitespace is a no-op when the word pattern already drops it.
    forms = tuple(
        step["type"]
        for step in normalizers
        if (step, pattern) != (WHITESPACE_NORMALIZER, BARE_WORD_PATTERN)
    )
    _require_supported(
        all(form in SUPPORTED_NORMALIZERS for form in forms), f"the normalizers {forms}"
    )

    token_to_id = model["vocab"]
    alphabet = _byte_alphabet()
    suffixes = ("", model.get("end_of_word_suffix") or "")
    byte_ids = np.array(
        [
            [token_to_id.get(char + suffix, -1) for char in alphabet]
            for suffix in suffixes
        ],
        np.int32,
    )
    _require_supported((byte_ids >= 0).all(), "an alphabet that lacks some bytes")

    special_ids = {token["content"]: token["id"] for token in added_tokens}
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token)) if decoders else token.encode()
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pieces = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
    return Vocabulary(
        special_ids,
        forms,
        pattern,
        byte_ids,
        _parse_merges(model),
        pieces,
        b"" if decoders else b" ",
    )


def _byte_alphabet() -> list[str]:
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in VISIBLE_BYTES else next(fallback_code_points))
        for byte in range(0x100)
    ]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _select_word_pattern(steps: list[dict]) -> str:
    _require_supported(
        bool(steps) and steps[-1]["type"] == "ByteLevel",
        "words that are not read as bytes",
    )
    *split_steps, byte_level_step = steps
    _require_supported(not byte_level_step["add_prefix_space"], "add_prefix_space")
    _require_supported(
        split_steps
        == (
            [] if byte_level_step.get("use_regex", True) else [BARE_WORD_PRE_TOKENIZER]
        ),
        "this way to split words",
    )
    return BARE_WORD_PATTERN if split_steps else SPACE_PREFIXED_WORD_PATTERN


def _parse_merges(model: dict) -> np.ndarray:
    token_to_id = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        np.int32,
    ).reshape(-1, 3)
    merge_rank_by_id = np.full(max(token_to_id.values()) + 1, -1)
    merge_rank_by_id[merges[:, 2]] = np.arange(len(merges))
    _require_supported(
        (merge_rank_by_id[merges[:, :2]].T < np.arange(len(merges))).all(),
        "merges of tokens that later merges make",
    )
    return merges


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise UnsupportedVocabularyError(f"not supported: {feature}")
