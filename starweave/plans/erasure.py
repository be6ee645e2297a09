"""Erasing one user's rows from the stored music tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.operators import loads
from starweave.plans import keyed, scheduled
from starweave.plans.music import read_events, read_songs

# The user column of each stored table; the time table has none.
USER_COLUMNS = {"app_events": "userId", "staging_events": "userid", "songplays": "userid",
                "users": "userid", "user_sessions": "user_id", "song_listeners": "user_id"}


def without_user(tables: Mapping[str, DataFrame], user_id: int) -> dict[str, DataFrame]:
    """The tables without the user's rows; rows without a user id stay.

    The time table loses one row for each of the user's songplays, with its start time.
    """
    def theirs(name: str):
        return F.coalesce(F.col(USER_COLUMNS[name]).try_cast("int") == user_id, F.lit(False))

    kept = {name: tables[name].where(~theirs(name)) for name in USER_COLUMNS}
    plays = tables["songplays"].where(theirs("songplays"))
    kept["time"] = tables["time"].exceptAll(scheduled.scheduled_time(plays))
    return kept


def erase_user(spark: SparkSession, folder: str, user_id: int, out: str) -> DataFrame:
    """Write the tables stored under ``folder`` to ``out`` without one user's rows.

    Returns (table_name, rows_before, rows_removed, rows_after).  A user that no
    table knows is no error.
    """
    names = [*USER_COLUMNS, "time"]
    before = {name: spark.read.parquet(f"{folder}/{name}") for name in names}
    for name, table in without_user(before, user_id).items():
        loads.write_parquet(table, f"{out}/{name}")
    counts = loads.count_report(spark, before).withColumnRenamed("row_count", "rows_before")
    after = loads.count_report(spark, {n: spark.read.parquet(f"{out}/{n}") for n in names})
    return counts.join(after, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("row_count")).alias("rows_removed"),
        F.col("row_count").alias("rows_after"))


def run_erase_user(spark: SparkSession, root: str, user_id: int = 77) -> DataFrame:
    """Store the log and the tables made from it, then erase a user from all of them."""
    folder = sw_session.scratch_path(spark, "music")

    def stored(name: str, table: DataFrame) -> DataFrame:
        loads.write_parquet(table, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    events = stored("app_events", read_events(spark, root))
    staged = stored("staging_events", scheduled.stage_events(events))
    songs = scheduled.stage_songs(read_songs(spark, root))
    songplays = stored("songplays", scheduled.scheduled_songplays(staged, songs))
    stored("time", scheduled.scheduled_time(songplays))
    stored("users", scheduled.scheduled_users(staged))
    stored("user_sessions", keyed.keyed_user_sessions(events))
    stored("song_listeners", keyed.keyed_song_listeners(events))
    return erase_user(spark, folder, user_id, f"{folder}-erased")
