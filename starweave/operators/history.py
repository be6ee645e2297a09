"""Values over time: versions of a key's state, and joins as of a moment.

Both work in buckets of time, so a key with very many rows is spread over tasks.
What a bucket needs to know of earlier ones travels over one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 3_600_000  # an hour of epoch milliseconds


def _bucket(at: Column, width: int) -> Column:
    return F.floor(at / width)


def state_versions(rows: DataFrame, key: str, at: str, state: Sequence[str],
                   bucket: int = BUCKET) -> DataFrame:
    """One row per unbroken run of equal states of a key, in the order of `at`.

    Returns the key, version (from 1), the state's columns, valid_from and valid_to
    (the next version's start, NULL for the last).  Of several states at one moment
    the greatest holds, compared column by column with NULL least.  NULL equals NULL.
    """
    moments = (rows.groupBy(key, F.col(at).alias("__at")).agg(F.max(F.struct(*state)).alias("__state"))
               .withColumn("__bucket", _bucket(F.col("__at"), bucket)))
    within = Window.partitionBy(key, "__bucket").orderBy("__at")
    marked = moments.withColumn("__before", F.lag("__state").over(within))
    # A bucket's first state is compared with the last one of the key's bucket before it.
    buckets = (moments.groupBy(key, "__bucket")
               .agg(F.min("__at").alias("__at"), F.max_by("__state", "__at").alias("__last"))
               .withColumn("__carried", F.lag("__last").over(Window.partitionBy(key).orderBy("__bucket")))
               .select(key, "__bucket", "__at", "__carried"))
    changes = (marked.join(buckets, [key, "__bucket", "__at"], "left")
               .where(~F.coalesce("__before", "__carried").eqNullSafe(F.col("__state"))))
    by_time = Window.partitionBy(key).orderBy("__at")
    return changes.select(
        key, F.row_number().over(by_time).alias("version"), "__state.*",
        F.col("__at").alias("valid_from"), F.lead("__at").over(by_time).alias("valid_to"))


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str,
               columns: Sequence[str], bucket: int = BUCKET) -> DataFrame:
    """Each row with `columns` of the latest version of its key that began by then.

    A key's versions must begin at different moments; rows before the first get NULLs.
    Columns of `rows` with the same names are replaced.
    """
    kept = [c for c in rows.columns if c not in columns]
    value = F.struct(F.lit(True).alias("__known"), *columns)
    begun = versions.select(key, F.col(valid_from).alias("__at"), value.alias("__version"))
    asked = rows.select(key, F.col(at).alias("__at"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("__row"))
    both = (begun.withColumn("__row", F.lit(None).cast(asked.schema["__row"].dataType))
            .unionByName(asked.withColumn("__version", F.lit(None).cast(begun.schema["__version"].dataType)))
            .withColumn("__bucket", _bucket(F.col("__at"), bucket)))
    # At one moment the version comes before the rows.
    within = (Window.partitionBy(key, "__bucket").orderBy("__at", F.col("__row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("__found", F.last("__version", ignorenulls=True).over(within))
    earlier = (Window.partitionBy(key).orderBy("__bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (both.groupBy(key, "__bucket")
               .agg(F.max_by("__version", F.when(F.col("__version").isNotNull(), F.col("__at"))).alias("__last"))
               .select(key, "__bucket", F.last("__last", ignorenulls=True).over(earlier).alias("__carried")))
    version = F.coalesce("__found", "__carried")
    joined = (found.where("__row IS NOT NULL").join(carried, [key, "__bucket"], "left")
              .select("__row.*", version.alias("__version")))
    return joined.select(*[F.col(f"`{c}`") for c in kept],
                         *[F.col("__version")[c].alias(c) for c in columns])
