"""Fingerprints and groups of near copies against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import xxhash

from starweave.llm.components import connected_components
from starweave.llm.near_copies import close_links, near_copies

ROWS = "doc_id long, text string, fingerprint string, anchor int"


def brute_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: dict[int, int], most: int) -> set[frozenset[int]]:
    """Ids whose fingerprints are linked by at most `most` differing bits, directly or not."""
    left, groups = set(prints), set()
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {j for j in left if any((prints[i] ^ prints[j]).bit_count() <= most for i in new)}
            left -= new
        groups.add(frozenset(group))
    return groups


def texts() -> list[str | None]:
    """Invented texts: copies, near copies and odd rows."""
    rng = random.Random(2)
    found = [None, "", " \n\t", "One", "one", "ONE two three", "É É\x85é", "same text again and again"] * 2
    for _ in range(40):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 6)):
            found.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    return found


def test_fingerprints_and_groups(spark):
    rows = texts()
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(rows)], ROWS)
    found = {r.doc_id: r for r in near_copies(documents).collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(rows)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    expected = {i: min(group) for group in groups_of(prints, 4) for i in group}
    assert {i: r.component_id for i, r in found.items()} == expected


def test_every_close_pair_is_linked(spark):
    rng = random.Random(3)
    prints = {0: 0}
    for _ in range(300):
        last = prints[len(prints) - 1] if rng.random() < 0.8 else rng.getrandbits(64)
        prints[len(prints)] = last ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
    signed = {i: p - 2**64 if p >> 63 else p for i, p in prints.items()}
    frame = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long")
    for most in (2, 4):
        links = connected_components(close_links(frame, max_bits=most)).collect()
        component = {r.node: r.component for r in links}
        found = defaultdict(set)
        for i, p in signed.items():
            found[component.get(p, p)].add(i)
        assert set(map(frozenset, found.values())) == groups_of(prints, most)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(5, 5)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {
        (i, 0) for i in range(301)}


def test_missing_ids_and_no_rows(spark):
    rows = [(None, "a b c d e", "", 0), (7, "a b c d e", "", 0), (7, "a b c d e", "", 0)]
    found = near_copies(spark.createDataFrame(rows, ROWS)).collect()
    assert [r.component_id for r in found] == [7, 7, 7]
    assert near_copies(spark.createDataFrame([], ROWS)).count() == 0
