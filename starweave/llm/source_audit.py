"""How the vocabulary of each source differs from its language's other sources.

Every group of documents (a source within a language) gives each term of the
language a smoothed share.  Terms with equal counts in all groups count as one entry
with a weight, and entries are sorted by their counts, so a group's column of counts
consists of few runs of equal values.  Two groups are compared run by run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.byte_words import LOWER, split_words, word_table
from starweave.llm.components import stored

TERMS = word_table(LOWER)
SCALE = 1_000_000_000  # what all shares of a group add up to, about
SMOOTHING = 5  # added to every count

HELD_TERMS = 1 << 18  # different terms that a task adds up before it passes them on
BLOCK_ENTRIES = 1 << 16  # entries of a language that are compared in one task
BLOCK_SOURCES = 256  # sources that one task compares with all others


def count_terms(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of terms and the documents that hold them, per language and source."""
    times: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

    def found() -> pd.DataFrame:
        rows = [(*group, term.decode("utf-8", "replace"), n, documents[group][term])
                for group, counts in times.items() for term, n in counts.items()]
        return pd.DataFrame(rows, columns=["lang", "source", "term", "times", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            words = split_words(text, TERMS)
            times[lang, source].update(words)
            documents[lang, source].update(set(words))
        if sum(map(len, times.values())) > HELD_TERMS:
            yield found()
            times.clear()
            documents.clear()
    yield found()


def kept_terms(documents: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, counts) of the terms in enough documents of a language.

    counts lists (source, times) for the sources that use the term, by source.
    """
    per_source = (documents.mapInPandas(count_terms, "lang string, source string, term string, "
                                                     "times long, documents long")
                  .groupBy("lang", "source", "term")
                  .agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")))
    return (per_source.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"),
                 F.array_sort(F.collect_list(F.struct("source", "times"))).alias("counts"))
            .where(F.col("documents") >= least_documents).select("lang", "term", "counts"))


def share(times: str, total: str) -> Column:
    """A count's smoothed share of a group's total, in whole parts of SCALE."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10,0)) * CAST({times} + {SMOOTHING} AS DECIMAL(19,0))"
                  f" DIV {total}")


def runs(counts: np.ndarray, edges: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """A group's shares over all entries, as (ends, shares) of its runs of equal counts.

    `edges` holds, for each entry, how many terms stand before it, and their number at the end.
    """
    first = np.flatnonzero(np.r_[True, counts[1:] != counts[:-1]])
    shares = [1 + SCALE * (int(c) + SMOOTHING) // total for c in counts[first]]
    return np.r_[edges[first[1:]], edges[-1]], np.array(shares, "int64")


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum over all terms of how far two groups' shares lie apart."""
    ends = np.union1d(a[0], b[0])
    apart = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int((apart * np.diff(ends, prepend=0)).sum())


def compare_block(entries: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Differences of each pair of a language's groups over one block of entries.

    `groups` lists all sources of the language; those of this block are marked `mine`
    and are compared with every source that sorts after them.
    """
    groups = groups.sort_values("source", ignore_index=True)
    number = {source: i for i, source in enumerate(groups["source"])}
    listed = sorted((sorted((number[c["source"]], c["times"]) for c in counts), terms)
                    for counts, terms in zip(entries["counts"], entries["terms"]))
    edges = np.r_[0, np.cumsum([terms for _, terms in listed], dtype="int64")]
    cells = np.array([(source, entry, times) for entry, (counts, _) in enumerate(listed)
                      for source, times in counts], "int64").reshape(-1, 3)
    cells = cells[np.argsort(cells[:, 0], kind="stable")]
    cut = np.searchsorted(cells[:, 0], np.arange(len(groups) + 1))
    columns = []
    for i, total in enumerate(groups["total"] if listed else []):
        counts = np.zeros(len(listed), "int64")
        own = cells[cut[i]:cut[i + 1]]
        counts[own[:, 1]] = own[:, 2]
        columns.append(runs(counts, edges, int(total)))
    names, mine = groups["source"], groups["mine"]
    return pd.DataFrame([(groups["lang"][0], names[i], names[j],
                          difference(columns[i], columns[j]) if columns else 0)
                         for i, j in combinations(range(len(groups)), 2) if mine[i]],
                        columns=["lang", "a", "b", "value"])


def pair_differences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each two sources of a language lie apart.

    The entries of a language are dealt over blocks, and many sources over several
    tasks, so neither a common language nor a long vocabulary ends up in one task.
    """
    entries = stored(terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms")))
    blocks = entries.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ENTRIES).alias("blocks"))
    parts = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SOURCES).alias("parts"))
    sizes = parts.join(blocks, "lang", "left").select("lang", "parts", F.coalesce("blocks", F.lit(1))
                                                      .alias("blocks"))

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    left = (entries.join(sizes, "lang")
            .withColumn("block", F.pmod(F.xxhash64("counts"), "blocks").cast("int"))
            .withColumn("part", numbers("parts")))
    right = (groups.join(sizes, "lang").withColumn("block", numbers("blocks"))
             .withColumn("part", numbers("parts"))
             .withColumn("mine", F.pmod(F.xxhash64("source"), "parts") == F.col("part")))
    key = ["lang", "part", "block"]
    found = (left.select(*key, "counts", "terms").groupBy(*key)
             .cogroup(right.select(*key, "source", "total", "mine").groupBy(*key))
             .applyInPandas(compare_block, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item"))
                               for x, y in (("a", "b"), ("b", "a"))]))
    return found.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")


def source_audit(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart in its language.

    `documents` has text, lang and source; missing ones read as ''.  A language keeps
    the terms (runs of letters, only A to Z lower-cased) in at least `least_documents`
    of its documents.  Part 'pair' lists the language's other sources by how far the
    two groups' shares lie apart, all terms added up; part 'term' the `top_terms` terms
    that the source uses more than the language does.  Ranks count from 1, highest
    value first, ties by item.  Groups without terms take part like any other.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(documents, least_documents))
    overall = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["times"])
    used = terms.select("lang", "term", overall.alias("lang_times"), F.inline("counts"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    counted = used.groupBy("lang", "source").agg(F.sum("times").alias("times"))
    everyone = Window.partitionBy("lang")
    smoothed = F.col("kept") * SMOOTHING
    groups = stored(documents.select("lang", "source").distinct()
                    .join(counted, ["lang", "source"], "left").join(kept, "lang", "left")
                    .na.fill(0, ["times", "kept"])
                    .select("lang", "source", (F.col("times") + smoothed).alias("total"),
                            (F.sum("times").over(everyone) + smoothed).alias("lang_total")))

    more = (used.join(groups, ["lang", "source"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    (share("times", "total") - share("lang_times", "lang_total")).alias("value"))
            .where("value > 0"))
    pairs = pair_differences(terms, groups).select("lang", "source", F.lit("pair").alias("part"),
                                                   "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)
