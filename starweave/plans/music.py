"""Shared pieces of the music jobs: the raw log and catalog shapes, and plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import text_to_long
from starweave.sources.tables import read_table

# Keys of one activity-log JSON record, in the order the log writes them.
EVENT_KEYS = ("artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userAgent", "userId")

# Keys of one song-catalog JSON record.
SONG_KEYS = ("song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
             "artist_location", "artist_name", "title", "duration", "year")

# The raw activity log, typed.  ``log_file`` is the daily file a row came in.
EVENTS_DDL = ("artist string, auth string, firstName string, gender string, "
              "itemInSession int, lastName string, length double, level string, "
              "location string, method string, page string, registration double, "
              "sessionId bigint, song string, status int, ts bigint, userAgent string, "
              "userId string")

SONGS_DDL = ("song_id string, num_songs int, artist_id string, artist_latitude double, "
             "artist_longitude double, artist_location string, artist_name string, "
             "title string, duration double, year int")

PLAY_PAGE = "NextSong"


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The activity log stored under root."""
    sw_session.configure(spark)
    return read_table(spark, root, "app_events")


def read_songs(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog stored under root."""
    sw_session.configure(spark)
    return read_table(spark, root, "song_files")


def plays(events: DataFrame, page_column: str = "page") -> DataFrame:
    """Play events: ``page = 'NextSong'`` exactly.  Repeated rows stay."""
    return events.where(F.col(page_column) == PLAY_PAGE)


def type_events(text: DataFrame) -> DataFrame:
    """Type an activity log read as text under its JSON keys (camelCase names kept)."""
    return text.select(
        "artist", "auth", "firstName", "gender",
        F.col("itemInSession").try_cast("int").alias("itemInSession"),
        "lastName", F.col("length").try_cast("double").alias("length"), "level", "location",
        "method", "page", F.col("registration").try_cast("double").alias("registration"),
        text_to_long("sessionId").alias("sessionId"), "song",
        F.col("status").try_cast("int").alias("status"),
        text_to_long("ts").alias("ts"), "userAgent", "userId")


def type_songs(text: DataFrame) -> DataFrame:
    """Type a song catalog read as text under its JSON keys."""
    return text.select(
        "song_id", F.col("num_songs").try_cast("int").alias("num_songs"), "artist_id",
        F.col("artist_latitude").try_cast("double").alias("artist_latitude"),
        F.col("artist_longitude").try_cast("double").alias("artist_longitude"),
        "artist_location", "artist_name", "title",
        F.col("duration").try_cast("double").alias("duration"),
        F.col("year").try_cast("int").alias("year"))
