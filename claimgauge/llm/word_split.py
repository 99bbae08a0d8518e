"""Word splitting pinned to Unicode 16 to match tiktoken and tokenizers; the regex module uses a newer version."""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

# Code point ranges containing letters and digits added after Unicode 16.
NEWER_UNICODE_CHARACTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1"
    r"\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    r"\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)


def build_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that finds all matches of ``pattern`` using Unicode 16 letter and digit classes.

    Excluding newer characters slows down every letter check, so it is done only for texts that contain one.
    """
    unicode16_pattern = re.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{NEWER_UNICODE_CHARACTERS}]]",
        pattern,
    )
    find_all = regex.compile(pattern).findall
    find_all_unicode16 = regex.compile(unicode16_pattern, regex.VERSION1).findall
    has_newer_chars = re.compile(f"[{NEWER_UNICODE_CHARACTERS}]").search
    return lambda text: (
        find_all(text)
        if text.isascii() or not has_newer_chars(text)
        else find_all_unicode16(text)
    )
