"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.llm.pretokens import WordCache, split_pretokens, split_words

_POSITION_BITS = 40  # of a heap entry; above them stands the rank


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeCounter:
    """Counts a text's tokens without making their ids.

    Every merge joins two symbols into one, so a piece has as many tokens as bytes
    less merges.  A heap gives the lowest-ranked adjacent pair (the leftmost among
    equals) and a linked list gives each symbol's neighbours, so a piece of n bytes
    takes n log n steps.
    """

    def __init__(self, vocabulary: dict):
        letters = {letter: byte for byte, letter in byte_letters().items()}
        symbols = dict(letters)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(vocabulary["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            joined = symbols.setdefault(left + right, len(symbols))
            self.merges.setdefault((symbols[left], symbols[right]), (rank, joined))
        added = [t["content"] for t in vocabulary.get("added_tokens") or []]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.words = WordCache(self._count_word)

    def count_piece(self, piece: str) -> int:
        symbols: list = list(piece.encode("utf-8", "replace"))
        size = len(symbols)
        if size == 1:
            return 1
        merges = self.merges
        heap = [found[0] << _POSITION_BITS | at
                for at, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := merges.get(pair))]
        heapq.heapify(heap)
        following = list(range(1, size + 1))
        previous = list(range(-1, size - 1))
        tokens = size
        while heap:
            entry = heapq.heappop(heap)
            at = entry & (1 << _POSITION_BITS) - 1
            right = following[at]
            if symbols[at] is None or right >= size:
                continue
            found = merges.get((symbols[at], symbols[right]))
            if found is None or found[0] != entry >> _POSITION_BITS:
                continue  # one of the pair has been merged since
            tokens -= 1
            symbols[at], symbols[right] = found[1], None
            after = following[at] = following[right]
            if after < size:
                previous[after] = at
                if found := merges.get((symbols[at], symbols[after])):
                    heapq.heappush(heap, found[0] << _POSITION_BITS | at)
            before = previous[at]
            if before >= 0 and (found := merges.get((symbols[before], symbols[at]))):
                heapq.heappush(heap, found[0] << _POSITION_BITS | before)
        return tokens

    def _count_word(self, word: str) -> int:
        pieces = split_pretokens(word)
        return self.count_piece(word) if len(pieces) == 1 else sum(self.words.of(pieces))

    def count(self, text: str) -> int:
        """Tokens of a text; an added token's own string counts as one token."""
        if self.added is None:
            return sum(self.words.of(split_words(text)))
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(self.words.of(split_words(p))) for p in parts if p)


@lru_cache(maxsize=1)
def _counter(path: str) -> MergeCounter:
    with open(path, encoding="utf-8") as file:
        return MergeCounter(json.load(file))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of each text (long), without added begin or end tokens; NULL and '' have 0.

    `tokenizer_file` is a byte-level BPE vocabulary in the JSON form of the
    `tokenizers` library and must be readable on every machine.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer_file)
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
