"""Aggregations and reshaping: per-key maxima, pivots and upserts.

Every aggregation here is an ordinary ``groupBy().agg()``, so Spark combines
partial results map-side before the shuffle and a hot key never has to sit in
one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_by_max(df: DataFrame, key: str | Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """One row per non-NULL key; each column is its own maximum over the key's rows.

    Separate maxima can combine values of different rows.  Strings compare in
    binary order and NULLs are ignored.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def pivot_values(df: DataFrame, category: str) -> list:
    """The sorted distinct non-NULL values of a category column.

    They become output columns, so all of them are collected.
    """
    values = df.select(category).where(F.col(category).isNotNull()).distinct().collect()
    return sorted(r[0] for r in values)


def pivot_max(category: str, value: str, values: Sequence, name_of=lambda v: str(v),
              default=0) -> list[Column]:
    """Aggregate expressions of a long-to-wide pivot: for each category value, the
    maximum of ``value`` where the category matches and ``default`` elsewhere.

    An absent category gives ``default``; a value below ``default`` only shows
    when the group has no other row.
    """
    return [F.max(F.when(F.col(category) == F.lit(v), F.col(value))
                  .otherwise(F.lit(default))).alias(name_of(v))
            for v in values]


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   values: Sequence[str], by_range: bool = False) -> DataFrame:
    """One row per key: the values of the row greatest in ``order``, ties broken by
    the greatest values.  A single ``max(struct)`` aggregate, combined map-side.

    With ``by_range`` each partition gets a range of keys, ready to be stored so.  Rows
    are then moved once, but not combined before, which suits keys with few rows each.
    """
    if by_range:
        df = df.repartitionByRange(*key)
    best = F.max(F.struct(*dict.fromkeys([*order, *values]))).alias("__best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col("__best")[c].alias(c) for c in values])


def upsert_keyed(current: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``current`` by primary key: a key present in the batch
    takes the batch row, other keys keep their stored row.

    Both inputs must already be unique on ``key``.  Rerunning the same batch
    gives the same table.
    """
    values = [c for c in current.columns if c not in key]
    tagged = (current.select(*key, *values).withColumn("__src", F.lit(0))
              .unionByName(batch.select(*key, *values).withColumn("__src", F.lit(1))))
    return latest_per_key(tagged, key, ["__src"], values).select(*current.columns)
