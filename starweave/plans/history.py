"""The users dimension with history, and the level that was valid at each play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import text_to_int
from starweave.operators import loads
from starweave.operators.history import join_as_of, state_versions
from starweave.plans.music import plays, read_events

STATE = ("level", "first_name", "last_name", "gender")


def user_events(events: DataFrame) -> DataFrame:
    """The log rows of users with an integer id, under the dimension's column names."""
    return (events.withColumn("user_id", text_to_int("userId")).where("user_id IS NOT NULL")
            .withColumnsRenamed({"firstName": "first_name", "lastName": "last_name"}))


def user_history(events: DataFrame) -> DataFrame:
    """One row per user and period in which level, names and gender stayed the same.

    Rows count at the time of their event, in whatever file they came.
    """
    return state_versions(user_events(events), "user_id", "ts", STATE).select(
        "user_id", "version", *STATE, "valid_from", "valid_to")


def plays_with_version(events: DataFrame, history: DataFrame) -> DataFrame:
    """Every play of a known user with the user's version, and its level, at that time."""
    played = plays(user_events(events)).select(
        "user_id", "ts", F.col("sessionId").alias("session_id"), "song", "artist", "length",
        "location", F.col("userAgent").alias("user_agent"))
    return join_as_of(played, history, "user_id", "ts", "valid_from", ["version", "level"])


def run_user_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the user history and the plays with their versions; count the plays of each version."""
    events = read_events(spark, root)
    folder = sw_session.scratch_path(spark, "user-history")
    loads.write_parquet(user_history(events), f"{folder}/users")
    history = spark.read.parquet(f"{folder}/users")
    loads.write_parquet(plays_with_version(events, history), f"{folder}/plays")
    counts = (spark.read.parquet(f"{folder}/plays").groupBy("user_id", "version")
              .agg(F.count(F.lit(1)).alias("plays")))
    return history.join(counts, ["user_id", "version"], "left").select(
        *history.columns, F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))


# ------------------------------------------------------------------ DuckDB statements of the results

USER_HISTORY_SQL = """
WITH e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, page,
                  {'a': level, 'b': firstName, 'c': lastName, 'd': gender} AS s,
                  [coalesce('1' || level, '0'), coalesce('1' || firstName, '0'),
                   coalesce('1' || lastName, '0'), coalesce('1' || gender, '0')] AS o
           FROM app_events WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
m AS (SELECT user_id, ts, arg_max(s, o) AS s, max(o) AS o FROM e GROUP BY user_id, ts),
c AS (SELECT *, lag(o) OVER (PARTITION BY user_id ORDER BY ts) AS p FROM m),
v AS (SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, s, ts AS valid_from,
             lead(ts) OVER w AS valid_to FROM c WHERE o IS DISTINCT FROM p
      WINDOW w AS (PARTITION BY user_id ORDER BY ts))
SELECT v.user_id, version, v.s.a AS level, v.s.b AS first_name, v.s.c AS last_name, v.s.d AS gender,
       valid_from, valid_to, count(e.ts) AS plays
FROM v LEFT JOIN e ON e.user_id = v.user_id AND e.page = 'NextSong' AND e.ts >= valid_from
     AND (valid_to IS NULL OR e.ts < valid_to)
GROUP BY ALL
"""
