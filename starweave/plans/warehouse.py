"""The warehouse music star: staged events and songs into a five-table star.

The fact keeps one row per play and catalog file whose title and artist name
both equal the play's; dimensions take each attribute's maximum per key (so a
user's level is 'paid' if they ever paid); the time table covers every event's
whole second, plays or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import epoch_ms_to_second, time_parts, weekday_from_sunday0
from starweave.functions.keys import key_identity, key_unique
from starweave.operators import loads
from starweave.operators.loads import TableSpec
from starweave.operators.reshape import collapse_by_max
from starweave.plans.music import (EVENT_KEYS, SONG_KEYS, plays, read_events, read_songs,
                                   type_events, type_songs)
from starweave.sources.files import scan_json_by_name

STAGING_EVENTS = TableSpec(
    "staging_events",
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId string")
STAGING_SONGS = TableSpec(
    "staging_songs",
    "song_id string, num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, title string, "
    "duration double, year int")
SONGPLAYS = TableSpec(
    "songplays",
    "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string",
    not_null=("songplay_id", "start_time"), key=("songplay_id",))
USERS = TableSpec("users", "user_id int, first_name string, last_name string, gender string, "
                  "level string", not_null=("user_id",), key=("user_id",))
SONGS = TableSpec("songs", "song_id string, title string, artist_id string, year int, "
                  "duration double", not_null=("song_id",), key=("song_id",))
ARTISTS = TableSpec("artists", "artist_id string, name string, location string, "
                    "latitude double, longitude double", not_null=("artist_id",),
                    key=("artist_id",))
TIME = TableSpec("time", "start_time timestamp, hour int, day int, week int, month int, "
                 "year int, weekday int", not_null=("start_time",), key=("start_time",))
STAR_SPECS = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Total order that makes the fact's dense key repeatable.
FACT_ORDER = ("start_time", "session_id", "user_id", "song_id", "artist_id", "level",
              "location", "user_agent")


def matched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays joined to every catalog file with the same title and artist name."""
    p = plays(events).select(
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").try_cast("int").alias("user_id"), "level",
        "song", "artist", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))
    c = songs.select(F.col("title").alias("__title"), F.col("artist_name").alias("__name"),
                     "song_id", "artist_id")
    return (p.join(c, (p["song"] == c["__title"]) & (p["artist"] == c["__name"]), "inner")
            .select("start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                    "location", "user_agent"))


def dense_songplay_keys(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact with ``songplay_id`` = 1..n in :data:`FACT_ORDER` (NULLs first).

    Numbered per (day, second) bucket and offset by running bucket counts, so
    the fact is never moved to a single partition and reruns give equal ids.
    """
    fact = matched_plays(events, songs)
    keyed = key_identity(fact, [F.col(c).asc_nulls_first() for c in FACT_ORDER],
                         [F.to_date("start_time"), F.col("start_time")],
                         name="songplay_id")
    return keyed.select("songplay_id", "start_time", "user_id", "level", "song_id",
                        "artist_id", "session_id", "location", "user_agent")


def warehouse_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per play and matching catalog file, with a generated unique key."""
    return matched_plays(events, songs).select(key_unique("songplay_id"), "*")


def warehouse_users(events: DataFrame) -> DataFrame:
    """One row per user with a play; each attribute its maximum over the user's plays."""
    p = plays(events).select(F.col("userId").try_cast("int").alias("user_id"),
                             F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level")
    return collapse_by_max(p, "user_id", ["first_name", "last_name", "gender", "level"])


def warehouse_songs(songs: DataFrame) -> DataFrame:
    """One row per song id; each attribute its maximum over the song's catalog files."""
    return collapse_by_max(songs, "song_id", ["title", "artist_id", "year", "duration"])


def warehouse_artists(songs: DataFrame) -> DataFrame:
    """One row per artist id; name, location and coordinates each their maximum."""
    s = songs.select("artist_id", F.col("artist_name").alias("name"),
                     F.col("artist_location").alias("location"),
                     F.col("artist_latitude").alias("latitude"),
                     F.col("artist_longitude").alias("longitude"))
    return collapse_by_max(s, "artist_id", ["name", "location", "latitude", "longitude"])


def warehouse_time(events: DataFrame) -> DataFrame:
    """Calendar parts of every distinct whole-second event time, plays or not.

    Distinct seconds are found on the bigint second first (a narrow shuffle),
    then expanded into parts.
    """
    seconds = events.select(F.floor(F.col("ts") / 1000).alias("__s")).distinct()
    t = F.timestamp_seconds("__s")
    parts = time_parts(t)
    return seconds.select(t.alias("start_time"), *[v.alias(k) for k, v in parts.items()],
                          weekday_from_sunday0(t).alias("weekday"))


def artist_play_counts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and distinct listeners per catalog artist over the warehouse fact."""
    fact = matched_plays(events, songs)
    counts = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"),
                                           F.count_distinct("user_id").alias("listeners"))
    names = warehouse_artists(songs).select("artist_id", "name")
    return counts.join(names, "artist_id", "left").select("artist_id", "name", "plays",
                                                          "listeners")


def catalog_conflicts(songs: DataFrame) -> DataFrame:
    """Song ids whose catalog files disagree on duration or artist location.

    These are the ids that the per-key maxima of the songs and artists
    dimensions collapse; NULL counts as a location of its own.  One grouped
    aggregation, combined map-side.
    """
    loc = F.coalesce(F.col("artist_location"), F.lit("\u0000"))
    return (songs.where(F.col("song_id").isNotNull())
            .groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_distinct("duration").alias("durations"),
                 F.min("duration").alias("min_duration"),
                 F.max("duration").alias("max_duration"),
                 F.count_distinct(loc).alias("locations"))
            .where((F.col("durations") > 1) | (F.col("locations") > 1)))


# ------------------------------------------------------------------ over stored tables

def _written(spark: SparkSession, df: DataFrame, spec: TableSpec) -> DataFrame:
    return loads.load_into_new_table(df, spec, sw_session.scratch_path(spark, "warehouse"))


def run_warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, warehouse_songplays(read_events(spark, root), read_songs(spark, root)), SONGPLAYS)


def run_dense_songplay_keys(spark: SparkSession, root: str) -> DataFrame:
    return dense_songplay_keys(read_events(spark, root), read_songs(spark, root))


def run_warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, warehouse_users(read_events(spark, root)), USERS)


def run_warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, warehouse_songs(read_songs(spark, root)), SONGS)


def run_warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, warehouse_artists(read_songs(spark, root)), ARTISTS)


def run_warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, warehouse_time(read_events(spark, root)), TIME)


def run_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return catalog_conflicts(read_songs(spark, root))


def run_artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    return artist_play_counts(read_events(spark, root), read_songs(spark, root))


# ------------------------------------------------------------------ the warehouse job

def run_warehouse_load(spark: SparkSession, log_prefix: str, song_prefix: str,
                       database: str, location: str) -> DataFrame:
    """Recreate the seven tables, stage both JSON inputs by key name, load the fact
    and then the four dimensions; report ``(table_name, row_count)``."""
    sw_session.configure(spark)
    events_text = spark.read.schema(", ".join(f"`{k}` string" for k in EVENT_KEYS)).option(
        "recursiveFileLookup", True).json(log_prefix)
    songs_text = scan_json_by_name(spark, song_prefix, SONG_KEYS)
    loads.reset_tables(spark, database, location, STAR_SPECS)
    t = {spec.name: f"`{database}`.`{spec.name}`" for spec in STAR_SPECS}
    loads.stage_table(type_events(events_text), t["staging_events"], STAGING_EVENTS)
    loads.stage_table(type_songs(songs_text), t["staging_songs"], STAGING_SONGS)
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])
    loads.load_fact(warehouse_songplays(events, songs), t["songplays"], SONGPLAYS)
    loads.load_dimension(warehouse_users(events), t["users"], USERS)
    loads.load_dimension(warehouse_songs(songs), t["songs"], SONGS)
    loads.load_dimension(warehouse_artists(songs), t["artists"], ARTISTS)
    loads.load_dimension(warehouse_time(events), t["time"], TIME)
    return loads.count_report(spark, {s.name: spark.table(t[s.name]) for s in STAR_SPECS})


# ------------------------------------------------------------------ DuckDB statements of the results

WAREHOUSE_MATCH_SQL = """
SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       TRY_CAST(p.userId AS INTEGER) AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM app_events p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name
WHERE p.page = 'NextSong'
"""

DENSE_SONGPLAY_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST,
         user_id NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, level NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) AS BIGINT) AS songplay_id, *
FROM (""" + WAREHOUSE_MATCH_SQL + """) f
"""

WAREHOUSE_USERS_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, max(firstName) AS first_name,
       max(lastName) AS last_name, max(gender) AS gender, max(level) AS level
FROM app_events WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
GROUP BY 1
"""

WAREHOUSE_SONGS_SQL = """
SELECT song_id, max(title) AS title, max(artist_id) AS artist_id, max(year) AS year,
       max(duration) AS duration
FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id
"""

WAREHOUSE_ARTISTS_SQL = """
SELECT artist_id, max(artist_name) AS name, max(artist_location) AS location,
       max(artist_latitude) AS latitude, max(artist_longitude) AS longitude
FROM song_files WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

WAREHOUSE_TIME_SQL = """
WITH s AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM app_events)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM s
"""

ARTIST_PLAY_COUNTS_SQL = """
WITH f AS (""" + WAREHOUSE_MATCH_SQL + """),
a AS (""" + WAREHOUSE_ARTISTS_SQL + """)
SELECT f.artist_id, a.name, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM f LEFT JOIN a ON f.artist_id = a.artist_id
GROUP BY f.artist_id, a.name
"""

CATALOG_CONFLICTS_SQL = r"""
SELECT song_id, count(*) AS files, count(DISTINCT duration) AS durations,
       min(duration) AS min_duration, max(duration) AS max_duration,
       count(DISTINCT coalesce(artist_location, chr(0))) AS locations
FROM song_files WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT duration) > 1 OR count(DISTINCT coalesce(artist_location, chr(0))) > 1
"""
