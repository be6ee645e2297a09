"""Row keys: dense repeatable integers, partition-dependent unique ids and content hashes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.session import checkpoint_root

COPY_BLOCK = 1_000_000  # numbers made at a time for a row that is repeated


def key_hash(session_id: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed by the time
    as ``yyyy-MM-dd HH:mm:ss`` (no separator).  NULL when either part is NULL."""
    text = F.concat(session_id.cast("string"),
                    F.date_format(start_time, "yyyy-MM-dd HH:mm:ss"))
    return F.md5(text)


def key_unique(name: str = "id") -> Column:
    """A unique 64-bit id with gaps; values depend on partitioning."""
    return F.monotonically_increasing_id().alias(name)


def key_identity(df: DataFrame, order: Sequence[Column], levels: Sequence[Column],
                 name: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without gaps, repeatably.

    ``levels`` are coarse-to-fine non-NULL prefixes of the order (for example
    the day of a timestamp, then the timestamp).  The rows never meet in one
    partition:

    * exact copies collapse first (map-side, before any shuffle) into one row
      with a count, so a row repeated a billion times is one row to sort;
    * distinct rows are ranked by a running sum of counts in a window
      partitioned by the finest bucket;
    * each bucket's offset is a running sum of the counts of the buckets
      before it, computed level by level (the coarsest level has one row per
      bucket, e.g. one per day, so its running sum is small);
    * copies get consecutive numbers, generated from their one row in blocks of
      a million (no task ever buffers or sorts them).

    The ranked rows are written to the checkpoint folder once; counts, offsets and
    the result are read from there.  Rows that are equal in every column take their numbers in any order.
    """
    if not levels:
        raise ValueError("key_identity needs at least one bucketing level")
    cols = list(df.columns)
    keys = [f"__lvl{i}" for i in range(len(levels))]
    copies = (df.withColumns(dict(zip(keys, levels)))
              .groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("__w")))
    running = (Window.partitionBy(*keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    checkpoint_root(df.sparkSession)
    ranked = copies.withColumn("__cw", F.sum("__w").over(running)).checkpoint()

    # Offsets: rows in all earlier buckets.  Start at the coarsest level.
    counts = ranked.groupBy(*keys).agg(F.max("__cw").alias("__n"))
    level = counts.groupBy(keys[0]).agg(F.sum("__n").alias("__n"))
    w0 = Window.orderBy(keys[0]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = level.select(keys[0], F.coalesce(F.sum("__n").over(w0), F.lit(0)).alias("__off"))
    for i in range(1, len(keys)):
        parent, here = keys[:i], keys[: i + 1]
        level = counts.groupBy(*here).agg(F.sum("__n").alias("__n")) if i < len(keys) - 1 \
            else counts
        wi = (Window.partitionBy(*parent).orderBy(keys[i])
              .rowsBetween(Window.unboundedPreceding, -1))
        local = level.select(*here, F.coalesce(F.sum("__n").over(wi), F.lit(0)).alias("__loc"))
        offsets = (local.join(offsets, parent)
                   .select(*here, (F.col("__off") + F.col("__loc")).alias("__off")))

    first = (F.col("__off") + F.col("__cw") - F.col("__w") + F.lit(start)).cast("bigint")
    placed = ranked.join(offsets, keys).select(*cols, first.alias("__first"), "__w")

    last = F.col("__first") + F.col("__w") - 1
    blocks = placed.select(*cols, last.alias("__last"), F.explode(
        F.sequence("__first", last, F.lit(COPY_BLOCK).cast("bigint"))).alias("__from"))
    ids = F.sequence("__from", F.least(F.col("__from") + (COPY_BLOCK - 1), "__last"))
    return blocks.select(*cols, F.explode(ids).alias(name))


def row_hash(columns: Iterable[str], start: int = 0) -> Column:
    """A 64-bit hash of a row, equal for rows that are equal with NULL equal to NULL.

    Another `start` gives an independent hash.  A hash passes over NULLs, so it also takes
    where they are.
    """
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(start), *[part for v in values for part in (v, v.isNull())])
