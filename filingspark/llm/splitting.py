"""Split patterns of public tokenizers, read as the tokenizer libraries read them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import regex

#: The pattern that belongs to the public byte-level vocabularies: English endings, letters, numbers,
#: other characters, each with a space before it, and white space.
PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
#: Ranges that hold every letter and number added after Unicode 16, and no earlier one. The
#: tokenizer libraries don't know them yet; the ``regex`` module does.
NEWER_LETTERS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1"
    r"\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    r"\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U0003fc3f")
BLOCK_CHARS = 1 << 20

_NEWER = re.compile(f"[{NEWER_LETTERS}]")
_WORD_END = regex.compile(r"(?<=\S)\s")


def _has_newer_letters(text: str) -> bool:
    try:
        # Much faster than searching, and enough for most texts.
        text.encode("latin-1")
        return False
    except UnicodeEncodeError:
        return _NEWER.search(text) is not None


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Function from a text to the matches of ``pattern``, in which newer letters are neither letters nor numbers."""
    usual = regex.compile(pattern).findall
    older = pattern
    for kind in (r"\p{L}", r"\p{N}"):
        older = older.replace(kind, f"[{kind}--[{NEWER_LETTERS}]]")
    careful = regex.compile(older, regex.V1).findall
    return lambda text: careful(text) if _has_newer_letters(text) else usual(text)


def blocks(text: str) -> Iterator[str]:
    """The text in blocks of about a million characters that can be split on their own.

    A block ends where white space follows another character. No match of a
    split pattern goes on there, so memory doesn't grow with a text of words.
    """
    low = 0
    while len(text) - low > BLOCK_CHARS and (end := _WORD_END.search(text, low + BLOCK_CHARS)):
        yield text[low:end.start()]
        low = end.start()
    yield text[low:] if low else text
