"""Source audit and resampling against plain Python over whole small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

from starweave.llm.resampling import features, resample
from starweave.llm.source_audit import source_audit

ROWS = "doc_id long, text string, lang string, source string, score int, total string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), text or "")


def invented() -> list[tuple]:
    """Made-up documents: three languages, one rare source, odd and very long texts."""
    rows = [(i, f"Alpha b{i % 7} Élan x{'yz'[i % 2]} gamma" + " delta" * (i % 5), "aa",
             f"s{i * i % 5}") for i in range(80)]
    rows += [(100 + i, "alpha beta 12 beta" if i % 3 else None, "bb", f"s{i % 2}") for i in range(40)]
    rows += [(200, "only once", "cc", "s0"), (201, None, None, None), (None, "", "aa", "quiet"),
             (202, "Alpha " * 50_000, "aa", "s1"), (3, "Alpha repeated id", "aa", "s3")]
    return [(*row, 1, "clash") for row in rows]


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [lowered(t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        groups[None] = sum(groups.values(), Counter())

        def part(source, term, kept=kept, groups=groups):
            total = sum(groups[source][t] for t in kept)
            return 1 + 10**9 * (groups[source][term] + 5) // (total + 5 * len(kept))

        for source in groups.keys() - {None}:
            pairs = [(sum(abs(part(source, t) - part(o, t)) for t in kept), o)
                     for o in groups.keys() - {None, source}]
            terms = [(part(source, t) - part(None, t), t) for t in kept
                     if groups[source][t] and part(source, t) > part(None, t)]
            for name, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, source, name, item, value, rank)
                          for rank, (value, item) in enumerate(items[:most], 1)}
    return found


def test_audit_equals_plain_sums(spark, monkeypatch):
    rows = invented()
    documents = spark.createDataFrame(rows, ROWS)
    expected = plain_audit(rows, 30, 3)
    assert {tuple(r) for r in source_audit(documents, 30, 3).collect()} == expected
    assert len({r[2] for r in expected}) == 2
    monkeypatch.setattr("starweave.llm.source_audit.BLOCK_ENTRIES", 2)
    monkeypatch.setattr("starweave.llm.source_audit.BLOCK_SOURCES", 2)
    assert {tuple(r) for r in source_audit(documents, 30, 3).collect()} == expected


def test_audit_of_no_documents(spark):
    assert source_audit(spark.createDataFrame([], ROWS)).count() == 0


def test_longer_runs_continue_the_hash():
    words, found = features("One two, THREE é one two", 3)
    split = ["one", "two", "three", "é", "one", "two"]
    runs = [" ".join(split[i:i + n]) for n in (1, 2, 3) for i in range(len(split) - n + 1)]
    assert words == 6 and found == Counter(zlib.crc32(r.encode()) for r in runs)


def plain_draw(rows: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    def buckets(text):
        return Counter(zlib.crc32(w.encode()) % 10_000
                       for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))

    here = sum((buckets(r[1]) for r in rows), Counter())
    there = sum((buckets(t) for t in target), Counter())
    s, t = here.total(), there.total()
    found = {}
    for doc_id, text, *_ in rows:
        own = buckets(text)
        weight = sum(n * math.floor(1000 * math.log((there[b] + 1) * (s + 10_000) / ((here[b] + 1) * (t + 10_000))))
                     for b, n in own.items()) // max(1, own.total())
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found[doc_id] = (own.total(), weight, score)
    able = sorted((-v[2], i) for i, v in found.items() if v[0] >= 20)
    ranks = {i: n for n, (_, i) in enumerate(able[:len(able) * 10 // 100], 1)}
    return {i: (*v, ranks.get(i)) for i, v in found.items()}


def test_draw_equals_plain_sums(spark):
    rows = [(i, " ".join(f"w{i * j % 97}" for j in range(i % 60)) + " Ärger 2024", "", "", 1, "")
            for i in range(400)] + [(900, None, None, None, None, None), (901, "", "", "", 1, ""),
                                    (902, "w5 " * 100_000, "", "", 1, "")]
    target = ["w5 w10 ärger", None, "w15 W20 new"]
    found = resample(spark.createDataFrame(rows, ROWS), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_draw(rows, target)


def test_draw_of_odd_tables(spark):
    none = spark.createDataFrame([], ROWS)
    assert resample(none, none).count() == 0
    rows = [(i, "a b", "", "", 1, "") for i in (1, 1, 1, None)]
    found = resample(spark.createDataFrame(rows, ROWS), none, least_words=1, percent=50).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 0, 1, 2]
