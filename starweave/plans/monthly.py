"""Tables that grow month by month: nothing stored before is computed again.

* :func:`load_songplays` extends the warehouse fact by the newest log files; rows keep
  the integer keys they have.
* :func:`add_arrivals` adds one monthly file to the arrivals to date, from sums and
  counts per length of stay that the month before has left.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import sas_days_to_date, truncate_to_int
from starweave.functions.keys import key_identity
from starweave.operators import loads
from starweave.plans.music import read_events, read_songs
from starweave.plans.warehouse import FACT_ORDER, matched_plays
from starweave.sources.tables import read_table


def log_month() -> Column:
    """The YYYY-MM of a row's daily log file."""
    return F.regexp_extract("log_file", r"(\d{4}-\d{2})-\d{2}-events\.json$", 1)


# ------------------------------------------------------------------ the warehouse fact with lasting keys

FACT_COLUMNS = ("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
                "user_agent")
SONGPLAYS = ("songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
             "artist_id string, session_id bigint, location string, user_agent string, "
             "load int, log_month string")


def load_songplays(spark: SparkSession, events: DataFrame, songs: DataFrame, path: str) -> None:
    """Add the months of log files that the stored fact lacks, one numbered load each.

    New rows get the whole numbers after the greatest stored key.  `events` may hold
    older files again: their months are known and stay as they are.  A month is
    written as one folder, so a load that is stopped leaves nothing behind.
    """
    stored = loads.read_stored(spark, path, SONGPLAYS)
    known = [re.search(r"load=(\d+)/log_month=([^/]+)/", file).groups() for file in stored.inputFiles()]
    new = events.withColumn("log_month", log_month()).where(~F.col("log_month").isin([m for _, m in known]))
    months = sorted(r[0] for r in new.select("log_month").distinct().collect())
    following = stored.agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0))).first()[0]
    for number, month in enumerate(months, 1 + max((int(n) for n, _ in known), default=0)):
        fact = matched_plays(new.where(F.col("log_month") == month), songs)
        keyed = key_identity(fact, [F.col(c).asc_nulls_first() for c in FACT_ORDER],
                             [F.to_date("start_time"), F.col("start_time")], "songplay_id", following)
        folder = f"{path}/load={number}/log_month={month}"
        loads.write_parquet(keyed, folder)
        following += spark.read.parquet(folder).count()


def run_stable_songplay_keys(spark: SparkSession, root: str) -> DataFrame:
    """The fact after one load per calendar month of log files, and the last load once more."""
    events, songs = read_events(spark, root), read_songs(spark, root)
    path = sw_session.scratch_path(spark, "songplays-by-load")
    months = sorted(r[0] for r in events.select(log_month()).distinct().collect())
    for upto in [*months, *months[-1:]]:
        load_songplays(spark, events.where(log_month() <= upto), songs, path)
    return loads.read_stored(spark, path, SONGPLAYS).select("songplay_id", "load", *FACT_COLUMNS)


# ------------------------------------------------------------------ arrivals to date

STAYS = "visatype string, stay int, arrivals bigint, file_year int, file_month int"


def to_date(stays: DataFrame) -> DataFrame:
    """Arrivals, mean, median and 90th percentile of stay per month and visa type.

    `stays` has one row per length of stay with its arrivals, NULL for those without a
    valid stay.  A percentile is the shortest stay that covers its share of the
    departed, so it is always one that occurred.
    """
    key = ["file_year", "file_month", "visatype"]
    departed = F.coalesce(F.sum(F.when(F.col("stay").isNotNull(), F.col("arrivals")))
                          .over(Window.partitionBy(*key)), F.lit(0))
    upto = F.sum("arrivals").over(Window.partitionBy(*key).orderBy("stay").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    known = F.coalesce(F.max(F.when(F.col("stay").isNull(), F.col("arrivals"))).over(Window.partitionBy(*key)),
                       F.lit(0))
    placed = stays.withColumn("departed", departed).withColumn("upto", upto - known)

    def percentile(share: float) -> Column:
        return F.min(F.when(F.col("upto") >= F.col("departed") * share, F.col("stay")))

    return placed.groupBy(*key).agg(
        F.sum("arrivals").alias("arrivals"), F.max("departed").alias("departed"),
        F.try_divide(F.sum(F.col("stay") * F.col("arrivals")), F.max("departed")).alias("mean_stay"),
        percentile(0.5).alias("median_stay"), percentile(0.9).alias("p90_stay"))


def add_arrivals(spark: SparkSession, records: DataFrame, year: int, month: int, path: str) -> None:
    """Add the records of one monthly file to the arrivals per visa type and stay.

    The month's folder holds the counts of all files up to it, so the next month needs
    only these and its own records.  Stays are whole days: there are few of them, and
    the counts give exact percentiles.  Adding a month again replaces its folder.
    """
    stay = F.date_diff(sas_days_to_date("depdate"), sas_days_to_date("arrdate"))
    new = (records.select("visatype", F.when(stay >= 0, stay).alias("stay"))
           .groupBy("visatype", "stay").agg(F.count(F.lit(1)).alias("arrivals")))
    stored = loads.read_stored(spark, path, STAYS)
    before = F.struct("file_year", "file_month")
    last = stored.where(before < F.struct(F.lit(year), F.lit(month))).agg(F.max(before).alias("m")).select("m.*").first()
    earlier = stored.where((F.col("file_year") == last[0]) & (F.col("file_month") == last[1]))
    total = (new.unionByName(earlier.select(*new.columns)).groupBy("visatype", "stay")
             .agg(F.sum("arrivals").alias("arrivals")))
    loads.write_parquet(total, f"{path}/file_year={year}/file_month={month}")


def run_arrivals_to_date(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals to date after every monthly file was added in turn."""
    sw_session.configure(spark)
    records = read_table(spark, root, "arrival_records")
    file_month = [truncate_to_int(c).alias(name) for c, name in (("i94yr", "year"), ("i94mon", "month"))]
    path = sw_session.scratch_path(spark, "arrivals-to-date")
    for year, month in sorted(tuple(r) for r in records.select(*file_month).distinct().collect()):
        one = records.where((file_month[0] == year) & (file_month[1] == month))
        add_arrivals(spark, one, year, month, path)
    return to_date(loads.read_stored(spark, path, STAYS)).select(
        "file_year", "file_month", "visatype", "arrivals", "departed", "mean_stay", "median_stay", "p90_stay")


# ------------------------------------------------------------------ DuckDB statements of the results

ARRIVALS_TO_DATE_SQL = """
WITH r AS (SELECT CAST(trunc(i94yr) AS INTEGER) AS y, CAST(trunc(i94mon) AS INTEGER) AS m, visatype,
                  CASE WHEN trunc(depdate) >= trunc(arrdate)
                       THEN CAST(trunc(depdate) - trunc(arrdate) AS INTEGER) END AS stay
           FROM arrival_records),
f AS (SELECT DISTINCT y, m FROM r)
SELECT f.y AS file_year, f.m AS file_month, visatype, count(*) AS arrivals, count(stay) AS departed,
       avg(stay) AS mean_stay, quantile_disc(stay, 0.5) AS median_stay, quantile_disc(stay, 0.9) AS p90_stay
FROM f JOIN r ON (r.y, r.m) <= (f.y, f.m) GROUP BY ALL
"""
