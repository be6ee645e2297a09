"""Similarity join of texts by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered_letters(text: Column) -> Column:
    """The characters of a text, each with how often it has occurred before: AA gives A0, A1.

    Two texts at edit distance d share all but d of the longer one's.  An empty text
    has one mark of its own.
    """
    letters = F.array_sort(F.split(text, ""))
    numbered = F.transform(letters, lambda c, i: F.concat(
        c, (i - F.array_position(letters, c) + 1).cast("string")))
    return F.when(text == "", F.array(F.lit(""))).otherwise(numbered)


def similar_texts(left: DataFrame, right: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Pairs of texts whose edit distance is at most `ratio` of the longer one's length.

    Both inputs have a column text; returns (left, right, distance) for different
    texts of each side, NULLs aside.  Texts meet only where they share one of their
    rarest letters, then only those that share enough letters are compared in full:
    a text may lose at most ratio * length of them, so some of the first
    ratio * length + 1 must be found again.
    """
    def lettered(texts: DataFrame, name: str) -> DataFrame:
        return (texts.select(F.col("text").alias(name)).where(F.col(name).isNotNull()).distinct()
                .withColumn(f"{name}_letters", numbered_letters(F.col(name))))

    sides = {name: lettered(texts, name) for name, texts in (("left", left), ("right", right))}
    used = sides["left"].select(F.explode("left_letters").alias("letter")).union(
        sides["right"].select(F.explode("right_letters")))
    # Few different letters exist, however many texts there are.
    rarity = F.broadcast(used.groupBy("letter").agg(F.count(F.lit(1)).alias("uses")))

    def rarest(name: str) -> DataFrame:
        letters = sides[name].select(name, F.explode(f"{name}_letters").alias("letter")).join(rarity, "letter")
        ordered = F.array_sort(F.collect_list(F.struct("uses", "letter")))["letter"]
        first = F.floor(F.length(name) * ratio).cast("int") + 1
        return (letters.groupBy(name).agg(ordered.alias("letters"))
                .select(name, F.explode(F.slice("letters", F.lit(1), first)).alias("letter")))

    longer = F.greatest(F.length("left"), F.length("right"))
    most = F.floor(longer * ratio).cast("int")
    shared = F.size(F.array_intersect("left_letters", "right_letters"))
    return (rarest("left").join(rarest("right"), "letter").select("left", "right").distinct()
            .where(F.abs(F.length("left") - F.length("right")) <= most)
            .join(sides["left"], "left").join(sides["right"], "right")
            .where(shared >= longer - most)
            .select("left", "right", F.levenshtein("left", "right").alias("distance"))
            .where(F.col("distance") <= most))
