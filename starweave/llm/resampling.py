"""Importance resampling: draws the documents that resemble a target collection most.

Runs of words are hashed into buckets.  A document's weight is the mean log ratio of
its buckets' shares in the target texts and in all documents; noise that depends only
on its id (Gumbel's distribution) turns the highest scores into a random draw in
proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from string import digits
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.byte_words import LOWER, split_words, word_table
from starweave.llm.components import stored

WORDS = word_table(LOWER + digits.encode())
HASHES = 2**32


def features(text: str | None, run_words: int) -> tuple[int, Counter[int]]:
    """How many words a text has, and the CRC-32 of each run of 1 to `run_words` words.

    A run's words are joined by one space; a longer run's hash goes on from the
    shorter one's.
    """
    words = split_words(text, WORDS)
    hashes = list(map(crc32, words))
    counts = Counter(hashes)
    joined = [b" " + word for word in words] if run_words > 1 else []
    for length in range(1, run_words):
        hashes = list(map(crc32, joined[length:], hashes))
        counts.update(hashes)
    return len(words), counts


def bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    `texts` has the column text.  Each task adds up its own texts first, so it
    passes on at most one row per bucket.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for feature, times in features(text, run_words)[1].items():
                    total[feature % buckets] += times
        yield pd.DataFrame({"bucket": list(total), "times": list(total.values())}, dtype="int64")

    found = np.zeros(buckets, "int64")
    for row in (texts.select("text").mapInPandas(count, "bucket long, times long")
                .groupBy("bucket").agg(F.sum("times").alias("times")).collect()):
        found[row.bucket] = row.times
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target and documents."""
    s, t, buckets = float(documents.sum()), float(target.sum()), len(documents)
    return [math.floor(1000 * math.log((float(b) + 1) * (s + buckets) / ((float(a) + 1) * (t + buckets))))
            for a, b in zip(documents, target)]


def weighed(documents: DataFrame, gains: list[int], run_words: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found = features(text, run_words)
            total = sum(gains[f % len(gains)] * times for f, times in found.items())
            rows.append((words, found.total(), total // max(1, found.total())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return documents.select("doc_id", weigh("text").alias("found")).select("doc_id", "found.*")


def ranked(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """The scored documents with the rank of those drawn: the given percentage with the highest scores.

    Documents of one score are ranked by id within the score, after all documents of
    higher scores.  Scores are whole thousandths of logarithms, so there are at most
    some ten thousands of them, however many documents there are.
    """
    able = F.expr(eligible)
    per_score = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    drawn = scored.where(able).count() * percent // 100
    before = (per_score.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"))
              .where(F.col("before") < drawn))
    within = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    place = F.col("before") + F.row_number().over(within)
    first = (scored.where(able).join(before, "score").withColumn("rank", place.cast("long"))
             .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    rest = (scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
            .unionByName(scored.where(able).join(before, "score", "left_anti")
                         .withColumn("rank", F.lit(None).cast("long"))))
    return first.select(*rest.columns).unionByName(rest)


def resample(documents: DataFrame, target: DataFrame, run_words: int = 1, buckets: int = 10_000,
             least_words: int = 20, percent: int = 10, seed: str = "2024") -> DataFrame:
    """Draw `percent` of the documents with `least_words` words that best fit the target texts.

    `documents` has doc_id and text, `target` text.  Returns every document's
    doc_id, n_features, weight, score and rank from 1, NULL if it isn't drawn.  A
    missing text has no features and weight 0; a missing id reads as empty text and
    comes last among equal scores.  The same seed gives the same draw.
    """
    gains = bucket_gains(bucket_counts(documents, run_words, buckets),
                         bucket_counts(target, run_words, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / HASHES)))
    scored = stored(weighed(documents, gains, run_words)
                    .withColumn("score", (F.col("weight") + noise).cast("long")))
    return (ranked(scored, f"n_words >= {least_words}", percent)
            .select("doc_id", "n_features", "weight", "score", "rank"))
