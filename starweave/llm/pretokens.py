"""Splitting text for byte-level BPE, and a cache of results per word.

Byte-level BPE never merges across the pieces its split pattern makes, and those
pieces never reach over a single white-space character.  So a text whose white
space comes one character at a time can be cut into words, each word's result
cached, and the results added up.  Texts with runs of white space are split by
the pattern as a whole.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable

import regex

# Contractions, letters, numbers, other signs (each after one optional space), white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_SPLIT = regex.compile(SPLIT_PATTERN)
_SPACE_RUN = re.compile(r"\s\s")
UNASSIGNED = "Cn"


def split_pretokens(text: str) -> list[str]:
    """The pieces of text that are encoded separately; joined they give the text.

    Code points without a Unicode assignment count as signs, as the tokenizer
    libraries have them, even where the pattern's engine already knows them.
    """
    if text.isascii():
        return _SPLIT.findall(text)
    unknown = {c for c in set(text) if unicodedata.category(c) == UNASSIGNED}
    if not unknown:
        return _SPLIT.findall(text)
    masked = text.translate({ord(c): "\N{REPLACEMENT CHARACTER}" for c in unknown})
    return [text[m.start():m.end()] for m in _SPLIT.finditer(masked)]


def split_words(text: str) -> list[str]:
    """Larger pieces that can be encoded separately, mostly one per word.

    A word keeps the space or line break before it.
    """
    if not text or text[0].isspace() or text[-1].isspace() or _SPACE_RUN.search(text):
        return split_pretokens(text)
    first, *rest = text.replace("\n", " \n").split(" ")
    return [first, *(w if w[0] == "\n" else " " + w for w in rest)]


class WordCache(dict):
    """Results of a function by word, for at most twice `limit` words.

    When `limit` new words have come, the older half is dropped; words seen since
    then are kept.  A dropped word is computed again, so no result depends on it.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 400_000,
                 longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
            if len(word) > self.longest:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value

    def of(self, words: Iterable[str]) -> Iterable:
        return map(self.__getitem__, words)
