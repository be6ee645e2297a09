"""Monthly refresh of the arrivals fact: a delivered file replaces its month's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import truncate_to_int
from starweave.operators.quality import check_not_empty, foreign_key_report, raise_on_failure
from starweave.plans.arrivals import Star, arrivals_fact, clean_arrivals, read_raw

FILE_MONTH = ("file_year", "file_month")


def deliver(records: DataFrame, crosswalk: DataFrame, states: DataFrame, path: str,
            delivery: int) -> None:
    """Replace the months that ``records`` brings in the stored fact, and no others.

    The fact is partitioned by file month, so only those folders are rewritten, and
    delivering the same records again changes nothing.  No records are an error.
    """
    if records.isEmpty():
        raise ValueError("the delivery has no rows")
    months = {name: truncate_to_int(column) for name, column in zip(FILE_MONTH, ("i94yr", "i94mon"))}
    fact = arrivals_fact(clean_arrivals(records.withColumns(months), crosswalk, states, FILE_MONTH))
    (fact.withColumn("delivery", F.lit(delivery)).hint("rebalance", *FILE_MONTH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FILE_MONTH).parquet(path))


def run_arrivals_month_refresh(spark: SparkSession, root: str, late_year: int = 2016,
                               late_month: int = 4) -> DataFrame:
    """The stored fact after two deliveries: all months, one of them incomplete, then that one whole.

    The first delivery lacks the late month's travellers who have not departed.
    """
    sw_session.configure(spark)
    raw = read_raw(spark, root)
    records, states, crosswalk = raw["arrival_records"], raw["state_codes"], Star(raw).crosswalk
    late = ((truncate_to_int("i94yr") == late_year) & (truncate_to_int("i94mon") == late_month))
    path = sw_session.scratch_path(spark, "arrivals-by-file-month")
    deliver(records.where(~late | F.col("depdate").isNotNull()), crosswalk, states, path, 1)
    deliver(records.where(late), crosswalk, states, path, 2)
    stored = spark.read.parquet(path)
    raise_on_failure(check_not_empty({"immigration": stored}), "arrivals refresh")
    raise_on_failure(foreign_key_report(stored, "State", states, "Code", "State->state_codes.Code"),
                     "arrivals refresh")
    return stored.select(*[c for c in stored.columns if c not in (*FILE_MONTH, "delivery")],
                         *FILE_MONTH, "delivery")
