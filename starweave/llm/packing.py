"""Packing token pieces of texts into training sequences of a fixed length."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starweave.llm.byte_bpe import ByteEncoder
from starweave.llm.pretokens import SPLIT_PATTERN
from starweave.llm.token_counts import byte_letters

CAPACITY = 1024
OPEN_SEQUENCES = 8192

# Runs of white space that tiktoken can't split, as its pattern engine keeps a state per character.
_LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


class TextEncoder:
    """Encodes whole texts, however long their runs of white space are."""

    def __init__(self, encoding: tiktoken.Encoding, ranks: dict[bytes, int]):
        self.encoding, self.spaces = encoding, ByteEncoder(ranks)

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character goes with what follows; the ones before it are one piece.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode(text[at:run.start()], allowed_special="all")
            ids += self.spaces.encode_piece(text[run.start():end].encode("utf-8"))
            at = end
        return ids + self.encoding.encode(text[at:], allowed_special="all")


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """A byte-level BPE vocabulary in JSON form whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    byte = {letter: value for value, letter in byte_letters().items()}
    added = {t["content"]: t["id"] for t in vocabulary.get("added_tokens") or []}
    ranks = {bytes(map(byte.__getitem__, token)): number
             for token, number in vocabulary["model"]["vocab"].items() if token not in added}
    merged = [ranks[bytes(map(byte.__getitem__, "".join(pair)))]
              for pair in vocabulary["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids of {path} don't follow its merges")
    return TextEncoder(tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                         special_tokens=added), ranks)


def token_pieces(text: Column, tokenizer_file: str, end_id: int,
                 capacity: int = CAPACITY) -> Column:
    """Each text's ids and end_id, in pieces of at most `capacity` ids.

    An array of structs (start, ids), ids as little-endian unsigned 32-bit
    integers.  Only longer texts are cut; all their pieces but the first are full.
    NULL counts as an empty text, whose one piece holds end_id alone.
    """
    @F.pandas_udf("array<struct<start: bigint, ids: binary>>")
    def pieces(texts: pd.Series) -> pd.Series:
        encoder = text_encoder(tokenizer_file)
        found = []
        for value in texts:
            ids = encoder.encode(value or "")
            ids.append(end_id)
            packed = np.array(ids, "<u4").tobytes()
            first = len(ids) % capacity or capacity
            edges = [0, *range(first, len(ids) + 1, capacity)]
            found.append([{"start": a, "ids": packed[4 * a:4 * b]}
                          for a, b in zip(edges, edges[1:])])
        return pd.Series(found, dtype=object)

    return pieces(text)


class OpenSequences:
    """Best fit among a bounded number of open sequences.

    Bit f of `free` is set if an open sequence has f places left, so the lowest set
    bit from a piece's length on gives the fullest sequence that still takes it.
    When one too many is open, the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free = 0
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of this length."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.free ^= 1 << room
        self.count -= 1
        return sequence


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY,
         most: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces with the sequence_id and offset they take in sequences of `capacity` tokens.

    `length` names a column of whole numbers from 1 to `capacity`; columns named
    sequence_id or offset are replaced.  Pieces are spread evenly by hash, each
    partition packs its own in one pass with at most `most` open sequences, and
    every batch comes longest first.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = StructType([*kept.schema, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, most)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(length).to_numpy()
            places = np.zeros((len(lengths), 2), "i8")
            for row in np.argsort(-lengths, kind="stable").tolist():
                places[row] = sequences.place(int(lengths[row]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                names=schema.names)

    spread = F.xxhash64(*kept.columns)
    return kept.repartition(spread).sortWithinPartitions(spread).mapInArrow(place, schema)
