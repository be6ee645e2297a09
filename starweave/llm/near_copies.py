"""Near-duplicate texts by SimHash fingerprints and anchor points.

Two fingerprints of 64 bits that differ in few bits differ in at most a third of
them within one of three views of 21 or 22 bits.  In each view the codewords of a
covering code serve as anchors: every fingerprint lies within the code's radius of
one.  A fingerprint is sent to all anchors within that radius plus the view's share
of the bit distance, so both of any close pair meet at some anchor, and only
fingerprints of one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.components import connected_components, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
VIEWS = ((0, 21), (21, 21), (42, 22))  # first bit and width

# The Hamming code of length 15: a codeword's set positions, counted from 1, XOR to 0.
# It has radius 1.  A view's bits above these stay as they are.
CODE_BITS = 15
CODE_RADIUS = 1

SHINGLE_BLOCK = 1 << 18  # hashes whose bits are counted at a time
COMPARE_ROWS = 1 << 18  # rows that are compared at a time, whole anchors only


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; no words give 0.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.  Letters
    A to Z are lower-cased and words end at ASCII white space.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    count = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, "i8")
    for at in range(0, count, SHINGLE_BLOCK):
        block = words[at:at + SHINGLE_BLOCK + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words)))
        hashes = (np.fromiter((digest(join(s), HASH_SEED) for s in shingles), "<u8")
                  if len(words) >= shingle_words
                  else np.array([digest(join(words), HASH_SEED)], "<u8"))
        bits = np.unpackbits(hashes.view("u1"), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype="i4")
    bits = np.packbits(votes * 2 > count, bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text (long)."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def flips_to_anchors(width: int, bits: int) -> list[list[int]]:
    """Per syndrome, the bit flips that lead from a view's value to the anchors it is sent to.

    Flips within the code's part may number its radius more than the distance left
    over by flips in the rest.
    """
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for rest in range(bits + 1):
        for free in combinations(range(CODE_BITS, width), rest):
            for coded in range(CODE_RADIUS + bits - rest + 1):
                for chosen in combinations(range(CODE_BITS), coded):
                    syndrome = reduce(lambda x, i: x ^ (i + 1), chosen, 0)
                    flips[syndrome].append(sum(1 << i for i in (*free, *chosen)))
    return flips


def flipped(value: Column, offset: int) -> Callable[[Column], Column]:
    """Turns bit flips of a view's value into an anchor's number."""
    return lambda flips: value.bitwiseXOR(flips) + F.lit(offset)


def anchors(fingerprint: Column, max_bits: int = MAX_BITS) -> Column:
    """The numbers of all anchors that a fingerprint is sent to (array of long)."""
    found = []
    for view, (start, width) in enumerate(VIEWS):
        value = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1))
        checks = [sum(1 << i for i in range(CODE_BITS) if (i + 1) >> k & 1)
                  for k in range(CODE_BITS.bit_length())]
        syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
                        for k, mask in enumerate(checks)), F.lit(0))
        flips = F.array(*[F.array(*[F.lit(f) for f in per])
                          for per in flips_to_anchors(width, max_bits // len(VIEWS))])
        found.append(F.transform(F.element_at(flips, syndrome + 1), flipped(value, view << 32)))
    return F.concat(*found)


def join_close(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links (a, b) that connect all fingerprints with a close one at the same anchor.

    Rows come sorted by anchor.  Each row is compared with those before it at its
    anchor; rows that are known to belong together are linked once, so there are
    fewer links than rows.
    """
    nodes, node = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    place = np.arange(len(anchor)) - np.repeat(first, np.diff(np.r_[first, len(anchor)]))
    rows, lag = np.flatnonzero(place), 1
    while len(rows):
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows - lag]) <= max_bits]
        left, right = node[close], node[close - lag]
        while True:
            apart = root[left] != root[right]
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            high, low = (f(root[left], root[right]) for f in (np.maximum, np.minimum))
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        lag += 1
        rows = rows[place[rows] >= lag]
    moved = root != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[moved].view("i8"), "b": nodes[root[moved]].view("i8")})


def whole_groups(batches: Iterable[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Batches of at least `rows` rows (but for the last) that never split a key."""
    kept: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        kept.append(batch)
        size += len(batch)
        if size < rows:
            continue
        joined = pd.concat(kept, ignore_index=True)
        cut = int(joined[key].searchsorted(joined[key].iloc[-1]))
        if cut:
            yield joined.iloc[:cut]
        kept, size = [joined.iloc[cut:]], 0
    if kept:
        yield pd.concat(kept, ignore_index=True)


def close_links(prints: DataFrame, column: str = "fingerprint",
                max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two different fingerprints at most max_bits apart."""
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "anchor", COMPARE_ROWS):
            if len(group) > 1:
                yield join_close(group["anchor"].to_numpy(),
                                 group["print"].to_numpy().view("u8"), max_bits)

    distinct = prints.select(F.col(column).alias("print")).where("print IS NOT NULL").distinct()
    sent = distinct.select(F.explode(anchors(F.col("print"), max_bits)).alias("anchor"), "print")
    return (sent.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "a long, b long").distinct())


def near_copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most max_bits bits are linked;
    component_id is the smallest id that links reach, NULL ids aside.  Texts
    without words have fingerprint 0 and are linked like any other.
    """
    printed = stored(documents.select(F.col(id_column).alias("id"),
                                      simhash(F.col(text), shingle_words).alias("fingerprint")))
    groups = connected_components(close_links(printed, max_bits=max_bits))
    first = printed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = stored(first.join(groups, first.fingerprint == groups.node, "left")
                    .select("fingerprint", "first",
                            F.coalesce("component", "fingerprint").alias("component")))
    lowest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    return (printed.join(rooted.join(lowest, "component").select("fingerprint", "component_id"),
                         "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
