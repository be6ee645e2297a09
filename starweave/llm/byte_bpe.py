"""Byte-level BPE encoding of whole texts, and decoding of the ids."""

from __future__ import annotations

import base64
import sys
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.llm.pretokens import WordCache, split_pretokens, split_words


class RankQueue:
    """Positions waiting for a merge, in a bucket per merge rank.

    A two-level bitmap marks the ranks whose bucket holds something: the top word
    has a bit per group of 256 ranks and each group a word with a bit per rank.
    The lowest set bit of the top word and of its group give the next rank.
    """

    def __init__(self, ranks: int):
        self.top = 0
        self.groups = [0] * ((ranks >> 8) + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
            return
        self.buckets[rank] = [position]
        self.groups[rank >> 8] |= 1 << (rank & 255)
        self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank that has positions, and all of them; call only if top is set."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        rest = self.groups[group] = bits & bits - 1
        if not rest:
            self.top &= self.top - 1
        rank = (group << 8) + (bits ^ rest).bit_length() - 1
        return rank, self.buckets.pop(rank)


class ByteEncoder:
    """Encodes and decodes by a table of byte strings and their ranks.

    A piece starts as one symbol per byte.  The adjacent pair whose joined bytes
    rank lowest merges first, the leftmost among equals; a symbol's id is its rank.
    Entries of pairs that have changed since are skipped when their turn comes.  In a
    trained table a string ranks above its parts, so a merge never makes a pair that
    should have come earlier.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.strings = {rank: string for string, rank in ranks.items()}
        self.queue = RankQueue(max(ranks.values()))
        self.words = WordCache(self._encode_word)

    def encode_piece(self, piece: bytes) -> array:
        """Ids of one piece of the split pattern."""
        get = self.ranks.get
        whole = get(piece)
        if whole is not None:
            return array("I", (whole,))
        size, queue = len(piece), self.queue
        push, pop = queue.push, queue.pop
        ends = list(range(1, size + 1))  # of the symbol that starts here; 0 once merged away
        starts = list(range(-1, size))  # of the symbol that ends before this one
        for at in range(size - 1):
            rank = get(piece[at:at + 2])
            if rank is not None:
                push(rank, at)
        while queue.top:
            rank, positions = pop()
            if len(positions) > 1:
                positions.sort()
            for at in positions:
                middle = ends[at]
                if not middle or middle == size:
                    continue
                end = ends[middle]
                if get(piece[at:end]) != rank:
                    continue
                ends[at], ends[middle] = end, 0
                if end < size:
                    starts[end] = at
                    new = get(piece[at:ends[end]])
                    if new is not None:
                        push(new, at)
                before = starts[at]
                if before >= 0:
                    new = get(piece[before:end])
                    if new is not None:
                        push(new, before)
        ids, at = array("I"), 0
        while at < size:
            ids.append(get(piece[at:ends[at]]))
            at = ends[at]
        return ids

    def _encode_word(self, word: str) -> bytes:
        pieces = split_pretokens(word)
        if len(pieces) == 1:
            return self.encode_piece(word.encode("utf-8", "replace")).tobytes()
        return b"".join(self.words.of(pieces))

    def encode(self, text: str) -> bytes:
        """Ids of a text as unsigned 32-bit integers (little-endian)."""
        packed = b"".join(self.words.of(split_words(text)))
        return packed if sys.byteorder == "little" else np.frombuffer(packed, ">u4").astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids, given as `encode` returns them, stand for."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a base64 byte string and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(string): int(rank)
                for string, rank in map(bytes.split, file) if string}


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteEncoder:
    """The encoder of a rank file, read once per Python process."""
    return ByteEncoder(read_ranks(path))


def token_ids(text: Column, rank_file: str) -> Column:
    """Ids of each text, packed as little-endian unsigned 32-bit integers (binary).

    No special tokens are added or recognised; NULL and '' give no bytes.
    `rank_file` must be readable on every machine.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        table = encoder(rank_file)
        return pd.Series([table.encode(t) if t else b"" for t in texts], dtype=object)

    # Nondeterministic: ids that are used twice would else be computed twice.
    return encode.asNondeterministic()(text)


def token_bytes(ids: Column, rank_file: str) -> Column:
    """The UTF-8 bytes that packed ids stand for (binary); NULL gives no bytes."""
    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        table = encoder(rank_file)
        return pd.Series([table.decode(i) if i else b"" for i in packed], dtype=object)

    return decode(ids)
