"""Text normalization matching the tokenizers library, which uses different Unicode versions than Python."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import partial

# Uppercase letters added in Unicode 16 and 17, as (first code point, last code point, lowercase of the first).
EXTRA_UPPERCASE_RANGES = (
    (0x1C89, 0x1C89, 0x1C8A),
    (0xA7CB, 0xA7CB, 0x0264),
    (0xA7CC, 0xA7CC, 0xA7CD),
    (0xA7CE, 0xA7CE, 0xA7CF),
    (0xA7D2, 0xA7D2, 0xA7D3),
    (0xA7D4, 0xA7D4, 0xA7D5),
    (0xA7DA, 0xA7DA, 0xA7DB),
    (0xA7DC, 0xA7DC, 0x019B),
    (0x10D50, 0x10D65, 0x10D70),
    (0x16EA0, 0x16EB8, 0x16EBB),
)
# Combining marks and one composition added after Unicode 9, the version the library uses to compose and reorder.
EXTRA_COMBINING_MARKS = (
    r"\u07fd\u0898-\u089f\u08ca-\u08d3\u09fe\u0c3c\u0d3b-\u0d3c\u0eba\u1715\u1abf-\u1ace\u1df6-\u1dfa\ua82c"
    r"\U00010d24-\U00010d27\U00010eab-\U00010eac\U00010efd-\U00010eff\U00010f46-\U00010f50\U00010f82-\U00010f85"
    r"\U00011070\U0001133b\U0001145e\U00011839-\U0001183a\U00011930\U00011938\U0001193d-\U0001193e\U00011943"
    r"\U000119e0\U00011a34\U00011a47\U00011a99\U00011d42\U00011d44-\U00011d45\U00011d97\U00011f41-\U00011f42"
    r"\U00016ff0-\U00016ff1\U0001e08f\U0001e130-\U0001e136\U0001e2ae\U0001e2ec-\U0001e2ef\U0001e4ec-\U0001e4ef"
)

_EXTRA_LOWERCASE_MAP = {
    code: lower + code - first
    for first, last, lower in EXTRA_UPPERCASE_RANGES
    for code in range(first, last + 1)
}
_NORMALIZABLE_RUN_PATTERN = re.compile(f"[^{EXTRA_COMBINING_MARKS}]+")


def normalizer(form: str) -> Callable[[str], str]:
    """Return the normalization function for ``Lowercase``, ``NFC`` or ``NFD``."""
    return _lower if form == "Lowercase" else partial(_normalize, form)


def _lower(text: str) -> str:
    """Lowercase each character independently; plain ``str.lower`` would apply the Greek final-sigma rule."""
    return (
        text.lower()
        if text.isascii()
        else text.replace("Σ", "σ").lower().translate(_EXTRA_LOWERCASE_MAP)
    )


def _normalize(form: str, text: str) -> str:
    """Normalize text, leaving marks unknown to the library in place and never composing or reordering across them."""
    return (
        text
        if text.isascii()
        else _NORMALIZABLE_RUN_PATTERN.sub(
            lambda match: unicodedata.normalize(form, match[0]), text
        )
    )
