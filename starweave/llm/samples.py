"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   chars: int) -> tuple[list[str], list[int]]:
    """Texts and their 0/1 labels: at most `per_class` rows of each, `chars` characters of each.

    `documents` has doc_id and text, `labels` doc_id and the label.  Ids with the
    lowest hashes are taken, so a sample repeats; each task passes on only its own
    lowest ones.  An id that several documents share gives one text, the least; rows
    with a NULL label or id take no part.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL")

    def lowest(value: int) -> DataFrame:
        return (known.where(F.col("label") == value).groupBy("doc_id").agg(F.min("label").alias("label"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))

    text = F.substring(F.coalesce("text", F.lit("")), 1, chars)
    rows = (documents.select("doc_id", text.alias("text"))
            .join(F.broadcast(lowest(0).union(lowest(1))), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.label))
    return [r.text for r in rows], [r.label for r in rows]
