"""The activity log as a table by event day: late rows in their own day, repeats once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.operators import loads
from starweave.plans.monthly import log_month
from starweave.plans.music import EVENT_KEYS, EVENTS_DDL, read_events

EVENT_LOG = (f"{EVENTS_DDL}, log_file string, "
             "files array<struct<day: date, log_file: string, copies: bigint>>, event_date date")


def file_day() -> Column:
    """The day of a row's daily log file."""
    return F.try_to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def one_row_per_event(rows: DataFrame) -> DataFrame:
    """Rows of log files with their `day` and number of `copies`, as one row per event.

    Equal rows meet in one task by a few columns that nearly tell events apart, so that the
    whole rows are moved only once.
    """
    key = [*EVENT_KEYS, "event_date"]
    copies = (rows.repartition("ts", "sessionId", "itemInSession", "userId")
              .groupBy(*key, "day", "log_file").agg(F.sum("copies").alias("copies")))
    files = F.array_sort(F.collect_list(F.struct("day", "log_file", "copies"))).alias("files")
    return copies.groupBy(*key).agg(files).withColumn("log_file", F.col("files")[0]["log_file"])


def add_log_files(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Add the rows of new log files to the stored log, and rewrite only the days they belong to.

    Rows that are equal but for their file are one event, stored with the file of the
    earliest day; `files` keeps how often each file holds it, so a file that comes
    again takes the place of its former rows.
    """
    new = events.select(*EVENT_KEYS, F.to_date(F.timestamp_millis("ts")).alias("event_date"),
                        file_day().alias("day"), "log_file", F.lit(1).cast("bigint").alias("copies"))
    stored = loads.read_stored(spark, path, EVENT_LOG)
    # Days and files of a delivery are few, and equal folders are skipped by their name.
    days = [r[0] for r in new.select("event_date").distinct().collect()]
    again = F.broadcast(events.select("log_file").distinct())
    kept = (stored.where(F.col("event_date").isin(days)).select(*EVENT_KEYS, "event_date", F.inline("files"))
            .join(again, "log_file", "left_anti"))
    sw_session.checkpoint_root(spark)
    (one_row_per_event(new.unionByName(kept)).select(*EVENT_KEYS, "log_file", "files", "event_date").checkpoint()
     .hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def day_report(log: DataFrame) -> DataFrame:
    """Per event day: its events, the rows that repeat one, and events that came in a later day's file."""
    rows = F.aggregate("files", F.lit(0).cast("bigint"), lambda total, f: total + f["copies"])
    return log.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum(rows - 1).alias("repeats"),
        F.count_if(F.col("files")[0]["day"] > F.col("event_date")).alias("late_events"))


def run_event_log_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The report on the log after one delivery per month of files, the last one delivered twice."""
    events = read_events(spark, root)
    path = sw_session.scratch_path(spark, "event-log")
    months = sorted(r[0] for r in events.select(log_month()).distinct().collect())
    for month in [*months, *months[-1:]]:
        add_log_files(spark, events.where(log_month() == month), path)
    return day_report(loads.read_stored(spark, path, EVENT_LOG))


# ------------------------------------------------------------------ DuckDB statements of the results

EVENT_LOG_BY_DAY_SQL = """
WITH e AS (SELECT * EXCLUDE (log_file), CAST(regexp_extract(log_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS f
           FROM app_events),
g AS (SELECT * EXCLUDE (f), min(f) AS f, count(*) AS n FROM e GROUP BY ALL)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, count(*) AS events,
       CAST(sum(n - 1) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE f > CAST(make_timestamp(ts * 1000) AS DATE)) AS late_events
FROM g GROUP BY 1
"""
