"""The schema of a growing tree of JSON files, kept between runs.

Every file is read once, when it is new; what it tells about each key is stored as
counts, which add up to the schema of the whole tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("text_values", "fractional_values", "whole_values")


def count_kinds(lines: DataFrame) -> DataFrame:
    """How many of the JSON objects hold text, a fraction or a whole number under each key.

    `lines` has one object per row in the column value.  The row without a key counts
    the objects.  A null value counts as an absent key, and anything but a number as text.
    """
    objects = lines.select(F.from_json("value", "map<string,variant>").alias("o")).where("o IS NOT NULL")
    entry = F.explode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                                F.lit(None).cast("variant").alias("value"))),
                               F.map_entries("o")))
    entries = objects.select(entry.alias("e")).select("e.*")
    kind, number = F.schema_of_variant("value"), F.try_variant_get("value", "$", "double")
    numeric = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    whole = number == F.floor(number)
    return (entries.where(F.col("key").isNull() | (kind != "VOID")).groupBy("key").agg(
        F.count_if(~numeric).alias("text_values"), F.count_if(numeric & ~whole).alias("fractional_values"),
        F.count_if(numeric & whole).alias("whole_values"), F.count(F.lit(1)).alias("objects")))


def observe_json_tree(spark: SparkSession, pattern: str, store: str, checkpoint: str,
                      files_per_batch: int = 10_000) -> None:
    """Add the files under a wildcard that earlier runs have not seen to the stored counts.

    Each batch writes its own folder, replaced if the batch runs again after a stop.
    """
    def write(batch: DataFrame, number: int) -> None:
        count_kinds(batch).write.mode("overwrite").parquet(f"{store}/batch_id={number}")

    query = (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
             .option("maxFileAge", "36500d").text(pattern)
             .writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def json_tree_schema(spark: SparkSession, store: str) -> DataFrame:
    """(key, type, text_values, fractional_values, whole_values, absent) of the tree so far.

    The type fits all values: string, else double, else bigint.
    """
    counts = (spark.read.parquet(store).groupBy("key")
              .agg(*[F.sum(c).alias(c) for c in (*KINDS, "objects")]))
    objects = counts.where("key IS NULL").select(F.col("objects").alias("all_objects"))
    kind = (F.when(F.col("text_values") > 0, "string").when(F.col("fractional_values") > 0, "double")
            .otherwise("bigint"))
    return (counts.where("key IS NOT NULL").join(F.broadcast(objects))
            .select("key", kind.alias("type"), *KINDS,
                    (F.col("all_objects") - F.col("objects")).alias("absent")))
