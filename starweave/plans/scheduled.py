"""The scheduled music star: stage raw JSON, append the fact, delete-load four
dimensions, then run quality checks.  Built to be rerun on a schedule or for a
list of backfill days.

Differences from the other music stars: the catalog match also requires equal
whole-second lengths, unmatched plays are kept with NULL ids, the fact key is
an MD5 of session and second, and lengths and coordinates are staged as whole
numbers (``decimal(18,0)``, truncated toward zero).
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import (epoch_ms_to_second, text_to_long, time_parts,
                                         weekday_from_sunday0, whole_decimal)
from starweave.functions.keys import key_hash
from starweave.operators import loads
from starweave.operators.loads import TableSpec
from starweave.operators.quality import (DataQualityError, ScalarRule, check_scalar,
                                         constraint_report, null_counts, raise_on_failure)
from starweave.plans.music import EVENT_KEYS, SONG_KEYS, plays, read_events, read_songs
from starweave.sources.files import scan_json_by_paths, scan_run_dates

# ------------------------------------------------------------------ table specs

STAGING_EVENTS = TableSpec(
    "staging_events",
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length double, level string, location string, method string, "
    "page string, registration bigint, sessionid bigint, song string, status int, "
    "ts bigint, useragent string, userid int",
    max_length=256)

STAGING_SONGS = TableSpec(
    "staging_songs",
    "song_id string, num_songs int, artist_id string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, artist_name string, "
    "title string, duration decimal(18,0), year int",
    max_length=256)

SONGPLAYS = TableSpec(
    "songplays",
    "playid string, start_time timestamp, userid int, level string, songid string, "
    "artistid string, sessionid bigint, location string, user_agent string",
    not_null=("playid", "start_time"), key=("playid",), max_length=256)

USERS = TableSpec("users", "userid int, first_name string, last_name string, gender string, "
                  "level string", not_null=("userid",), key=("userid",), max_length=256)

SONGS = TableSpec("songs", "songid string, title string, artistid string, year int, "
                  "duration decimal(18,0)", not_null=("songid",), key=("songid",),
                  max_length=256)

ARTISTS = TableSpec("artists", "artistid string, name string, location string, "
                    "latitude decimal(18,0), longitude decimal(18,0)",
                    not_null=("artistid",), max_length=256)

TIME = TableSpec("time", "start_time timestamp, hour int, day int, week int, month string, "
                 "year int, weekday string", not_null=("start_time",), key=("start_time",),
                 max_length=256)

STAR_SPECS = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)


# ------------------------------------------------------------------ staging

def _long(df: DataFrame, name: str):
    """A column as bigint: integral columns are cast directly; text (including
    exponent forms such as '1.5E+12') and fractional values are truncated."""
    kind = df.schema[name].dataType.typeName()
    if kind in ("long", "integer", "short", "byte"):
        return F.col(name).cast("bigint")
    return text_to_long(name)


def stage_events(events: DataFrame) -> DataFrame:
    """The staging form of the activity log: JSON keys lower-cased, values typed.

    Accepts the log typed (from Parquet) or as text (from a by-name JSON read).
    ``userid`` is the user id as int ('' or non-numeric gives NULL);
    ``registration`` is the epoch-ms value as an exact bigint.
    """
    return events.select(
        F.col("artist").cast("string").alias("artist"),
        F.col("auth").cast("string").alias("auth"),
        F.col("firstName").cast("string").alias("firstname"),
        F.col("gender").cast("string").alias("gender"),
        F.col("itemInSession").try_cast("int").alias("iteminsession"),
        F.col("lastName").cast("string").alias("lastname"),
        F.col("length").try_cast("double").alias("length"),
        F.col("level").cast("string").alias("level"),
        F.col("location").cast("string").alias("location"),
        F.col("method").cast("string").alias("method"),
        F.col("page").cast("string").alias("page"),
        _long(events, "registration").alias("registration"),
        _long(events, "sessionId").alias("sessionid"),
        F.col("song").cast("string").alias("song"),
        F.col("status").try_cast("int").alias("status"),
        _long(events, "ts").alias("ts"),
        F.col("userAgent").cast("string").alias("useragent"),
        F.col("userId").cast("string").try_cast("int").alias("userid"))


def stage_songs(songs: DataFrame, rounded: bool = False) -> DataFrame:
    """The staging form of the catalog: duration and coordinates as whole numbers,
    truncated toward zero or, with ``rounded``, rounded half away from zero."""
    return songs.select(
        F.col("song_id").cast("string").alias("song_id"),
        F.col("num_songs").try_cast("int").alias("num_songs"),
        F.col("artist_id").cast("string").alias("artist_id"),
        whole_decimal("artist_latitude", rounded).alias("artist_latitude"),
        whole_decimal("artist_longitude", rounded).alias("artist_longitude"),
        F.col("artist_location").cast("string").alias("artist_location"),
        F.col("artist_name").cast("string").alias("artist_name"),
        F.col("title").cast("string").alias("title"),
        whole_decimal("duration", rounded).alias("duration"),
        F.col("year").try_cast("int").alias("year"))


# ------------------------------------------------------------------ star tables

def scheduled_songplays(staged_events: DataFrame, staged_songs: DataFrame,
                        rounded: bool = False) -> DataFrame:
    """Every play, with catalog ids where title, artist name and whole-second
    length all match; k matches give k rows, none gives one row with NULL ids.
    ``rounded`` tells how the catalog was staged, so lengths are treated alike."""
    p = plays(staged_events).select(
        "sessionid", "userid", "level", "location", "useragent", "song", "artist",
        epoch_ms_to_second("ts").alias("start_time"),
        whole_decimal("length", rounded).alias("__len"))
    catalog = staged_songs.select(
        F.col("song_id").alias("__song_id"), F.col("title").alias("__title"),
        F.col("artist_id").alias("__artist_id"), F.col("artist_name").alias("__artist_name"),
        F.col("duration").alias("__dur")).distinct()
    matched = p.join(catalog, (p["song"] == catalog["__title"])
                     & (p["artist"] == catalog["__artist_name"])
                     & (p["__len"] == catalog["__dur"]), "left")
    return matched.select(
        key_hash(F.col("sessionid"), F.col("start_time")).alias("playid"),
        "start_time", "userid", "level",
        F.col("__song_id").alias("songid"), F.col("__artist_id").alias("artistid"),
        "sessionid", "location", F.col("useragent").alias("user_agent"))


def scheduled_users(staged_events: DataFrame) -> DataFrame:
    """Distinct user rows over plays with a user id; a user seen free and paid has two."""
    return (plays(staged_events).where(F.col("userid").isNotNull())
            .select("userid", F.col("firstname").alias("first_name"),
                    F.col("lastname").alias("last_name"), "gender", "level")
            .distinct())


def scheduled_songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song rows with whole-second duration."""
    return staged_songs.select(F.col("song_id").alias("songid"), "title",
                               F.col("artist_id").alias("artistid"), "year",
                               "duration").distinct()


def scheduled_artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist rows with whole-degree coordinates."""
    return staged_songs.select(F.col("artist_id").alias("artistid"),
                               F.col("artist_name").alias("name"),
                               F.col("artist_location").alias("location"),
                               F.col("artist_latitude").alias("latitude"),
                               F.col("artist_longitude").alias("longitude")).distinct()


def scheduled_time(songplays: DataFrame) -> DataFrame:
    """Calendar parts for each fact row (repeats kept); month and weekday as text."""
    t = F.col("start_time")
    parts = time_parts(t)
    return songplays.select(
        "start_time", parts["hour"].alias("hour"), parts["day"].alias("day"),
        parts["week"].alias("week"), parts["month"].cast("string").alias("month"),
        parts["year"].alias("year"), weekday_from_sunday0(t).cast("string").alias("weekday"))


def scalar_rules(users: DataFrame, songplays: DataFrame) -> list[ScalarRule]:
    """The star's standing checks: users were loaded; no fact row lacks its key."""
    return [
        ScalarRule("users_count", users.agg(F.count(F.lit(1))), ">", 0),
        ScalarRule("null_playid",
                   songplays.agg(F.count_if(F.col("playid").isNull())), "==", 0),
    ]


# ------------------------------------------------------------------ over stored tables

def _staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return stage_events(read_events(spark, root)), stage_songs(read_songs(spark, root))


def _loaded(spark: SparkSession, df: DataFrame, spec: TableSpec) -> DataFrame:
    return loads.load_into_new_table(df, spec, sw_session.scratch_path(spark, "scheduled"))


def run_scheduled_songplays(spark: SparkSession, root: str) -> DataFrame:
    """The fact appended to an empty songplays table, as stored."""
    events, songs = _staged(spark, root)
    return _loaded(spark, scheduled_songplays(events, songs), SONGPLAYS)


def run_scheduled_users(spark: SparkSession, root: str) -> DataFrame:
    events = stage_events(read_events(spark, root))
    return _loaded(spark, scheduled_users(events), USERS)


def run_scheduled_songs(spark: SparkSession, root: str) -> DataFrame:
    songs = stage_songs(read_songs(spark, root))
    return _loaded(spark, scheduled_songs(songs), SONGS)


def run_scheduled_artists(spark: SparkSession, root: str) -> DataFrame:
    songs = stage_songs(read_songs(spark, root))
    return _loaded(spark, scheduled_artists(songs), ARTISTS)


def run_scheduled_time(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension over the fact rows, delete-loaded into its table.

    (The full job reads the loaded fact table instead; the rows are the same.)
    """
    events, songs = _staged(spark, root)
    return _loaded(spark, scheduled_time(scheduled_songplays(events, songs)), TIME)


def run_stage_songs(spark: SparkSession, root: str) -> DataFrame:
    songs = stage_songs(read_songs(spark, root))
    return songs


def stored_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Both staging tables and the five star tables, each written once and read back."""
    where = sw_session.scratch_path(spark, "scheduled-star")

    def stored(name: str, df: DataFrame) -> DataFrame:
        loads.write_parquet(df, f"{where}/{name}")
        return spark.read.parquet(f"{where}/{name}")

    events, songs = _staged(spark, root)
    events, songs = stored("staging_events", events), stored("staging_songs", songs)
    fact = stored("songplays", scheduled_songplays(events, songs))
    return {"staging_events": events, "staging_songs": songs, "songplays": fact,
            "users": stored("users", scheduled_users(events)),
            "songs": stored("songs", scheduled_songs(songs)),
            "artists": stored("artists", scheduled_artists(songs)),
            "time": stored("time", scheduled_time(fact))}


def run_check_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the star's key and not-null columns, one pass per table."""
    star = stored_star(spark, root)
    parts = [null_counts(star[spec.name], spec.name, spec.not_null)
             for spec in STAR_SPECS if spec.not_null]
    return reduce(DataFrame.unionByName, parts)


def check_star(spark: SparkSession, users: DataFrame, songplays: DataFrame, path: str) -> None:
    """Run the standing scalar rules, store their report under ``path``, then raise
    :class:`~starweave.operators.quality.DataQualityError` if a rule failed."""
    loads.write_parquet(check_scalar(spark, scalar_rules(users, songplays)), path)
    raise_on_failure(spark.read.parquet(path), f"scalar rules (report at {path})")


def run_check_scalar_rules(spark: SparkSession, root: str) -> DataFrame:
    """The stored report of the standing scalar rules, failed ones included."""
    events, songs = _staged(spark, root)
    path = sw_session.scratch_path(spark, "scalar-rules-report")
    with suppress(DataQualityError):  # the report says which rules failed
        check_star(spark, scheduled_users(events), scheduled_songplays(events, songs), path)
    return spark.read.parquet(path)


def run_check_declared_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Declared not-null, 256-character and primary-key rules of every star table."""
    star = stored_star(spark, root)
    return constraint_report({spec.name: (star[spec.name], spec) for spec in STAR_SPECS})


# ------------------------------------------------------------------ staging from files

# JSON paths of the staging columns, in staging-table order (path i feeds column i).
EVENT_JSON_PATHS = tuple(f"$.{k}" for k in EVENT_KEYS)


def write_path_list(spark: SparkSession, path: str,
                    json_paths: Sequence[str] = EVENT_JSON_PATHS) -> None:
    """Write a path-list file: a JSON object whose array ``jsonpaths`` holds the paths."""
    text = json.dumps({"jsonpaths": list(json_paths)})
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_path_list(spark: SparkSession, path: str) -> list[str]:
    return json.loads("".join(r.value for r in spark.read.text(path, wholetext=True).collect()))[
        "jsonpaths"]


def _staging_table(spark: SparkSession, database: str, location: str, spec: TableSpec) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({spec.ddl}) USING parquet")
    return f"`{database}`.`{spec.name}`"


def run_stage_events_files(spark: SparkSession, log_root: str, database: str, location: str,
                           run_dates: Sequence[dt.date | str] | None = None) -> DataFrame:
    """Stage the event JSON by key name into ``staging_events``, replacing it.

    With ``run_dates`` only those days' files are read; the files are
    resolved before the table is touched, so a missing day leaves the old
    contents in place.
    """
    sw_session.configure(spark)
    events = read_staged_events(spark, log_root, run_dates)
    table = _staging_table(spark, database, location, STAGING_EVENTS)
    loads.stage_table(events, table, STAGING_EVENTS)
    return spark.table(table)


def run_stage_events_by_paths(spark: SparkSession, log_root: str, database: str,
                              location: str, path_list: str) -> DataFrame:
    """Stage the event JSON through a path-list file: path *i* feeds staging column *i*.

    A list of another length than the table raises before the table is emptied.
    """
    sw_session.configure(spark)
    text = scan_json_by_paths(spark, f"{log_root.rstrip('/')}/*/*/*.json",
                              read_path_list(spark, path_list), EVENT_KEYS)
    table = _staging_table(spark, database, location, STAGING_EVENTS)
    loads.stage_table(stage_events(text), table, STAGING_EVENTS, by="position")
    return spark.table(table)


def run_stage_songs_files(spark: SparkSession, song_root: str, database: str,
                          location: str) -> DataFrame:
    """Stage the song JSON into ``staging_songs`` (whole-number duration and
    coordinates), replacing it."""
    sw_session.configure(spark)
    songs = read_staged_songs(spark, song_root)
    table = _staging_table(spark, database, location, STAGING_SONGS)
    loads.stage_table(songs, table, STAGING_SONGS)
    return spark.table(table)


def run_append_fact_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact twice into an empty table without clearing it; each run
    appends, so every fact row appears twice."""
    events, songs = _staged(spark, root)
    location = sw_session.scratch_path(spark, "scheduled-db")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    table = f"`{database}`.`songplays`"
    spark.sql(f"CREATE TABLE {table} ({SONGPLAYS.ddl}) USING parquet")
    fact = scheduled_songplays(events, songs)
    loads.load_fact(fact, table, SONGPLAYS)
    loads.load_fact(fact, table, SONGPLAYS)
    return spark.table(table)


# ------------------------------------------------------------------ the scheduled job

def read_staged_events(spark: SparkSession, log_prefix: str,
                       run_dates: Sequence[dt.date | str] | None = None) -> DataFrame:
    """Resolve the log input: every file under ``log_prefix``, or only the daily
    files of ``run_dates``.  Raises here if a requested day has no file."""
    if run_dates is not None:
        text = scan_run_dates(spark, log_prefix, run_dates, EVENT_KEYS)
    else:
        text = spark.read.schema(
            ", ".join(f"`{k}` string" for k in EVENT_KEYS)).option(
            "recursiveFileLookup", True).json(log_prefix)
    return stage_events(text)


def read_staged_songs(spark: SparkSession, song_prefix: str, rounded: bool = False) -> DataFrame:
    text = (spark.read.schema(", ".join(f"`{k}` string" for k in SONG_KEYS))
            .option("recursiveFileLookup", True).json(song_prefix))
    return stage_songs(text, rounded)


def run_scheduled_load(spark: SparkSession, log_prefix: str, song_prefix: str,
                       database: str, location: str,
                       run_dates: Sequence[dt.date | str] | None = None,
                       rounded: bool = False) -> DataFrame:
    """Stage both inputs, append the fact, delete-load four dimensions, check.

    Lengths and coordinates become whole numbers: truncated or, with ``rounded``, rounded.

    Tables are created if missing (a rerun keeps the appended fact rows).  The
    time dimension reads the loaded fact.  The report, ``(table_name, row_count,
    failed_checks)``, is stored as the table ``load_report`` before a failed rule
    raises; the loaded tables stay.
    """
    sw_session.configure(spark)
    events = read_staged_events(spark, log_prefix, run_dates)
    songs = read_staged_songs(spark, song_prefix, rounded)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for spec in STAR_SPECS:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({spec.ddl}) "
                  "USING parquet")
    t = {spec.name: f"`{database}`.`{spec.name}`" for spec in STAR_SPECS}

    loads.stage_table(events, t["staging_events"], STAGING_EVENTS)
    loads.stage_table(songs, t["staging_songs"], STAGING_SONGS)
    staged_events, staged_songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])

    loads.load_fact(scheduled_songplays(staged_events, staged_songs, rounded), t["songplays"], SONGPLAYS)
    loads.load_dimension(scheduled_users(staged_events), t["users"], USERS)
    loads.load_dimension(scheduled_songs(staged_songs), t["songs"], SONGS)
    loads.load_dimension(scheduled_artists(staged_songs), t["artists"], ARTISTS)
    loads.load_dimension(scheduled_time(spark.table(t["songplays"])), t["time"], TIME)

    report = check_scalar(spark, scalar_rules(spark.table(t["users"]), spark.table(t["songplays"])))
    failed = report.where(~F.col("passed")).count()
    counts = loads.count_report(spark, {spec.name: spark.table(t[spec.name]) for spec in STAR_SPECS})
    (counts.withColumn("failed_checks", F.lit(failed).cast("int"))
     .write.mode("overwrite").saveAsTable(f"`{database}`.`load_report`"))
    raise_on_failure(report, "scheduled load")
    return spark.table(f"`{database}`.`load_report`")


# ------------------------------------------------------------------ DuckDB statements of the results

SCHEDULED_SONGPLAYS_SQL = """
WITH p AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS st FROM app_events WHERE page = 'NextSong'
), c AS (
  SELECT DISTINCT song_id, title, artist_id, artist_name,
         CAST(trunc(duration) AS DECIMAL(18,0)) AS dur FROM song_files
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.st AS start_time, TRY_CAST(p.userId AS INTEGER) AS userid, p.level,
       c.song_id AS songid, c.artist_id AS artistid, p.sessionId AS sessionid,
       p.location, p.userAgent AS user_agent
FROM p LEFT JOIN c
  ON p.song = c.title AND p.artist = c.artist_name
 AND CAST(trunc(p.length) AS DECIMAL(18,0)) = c.dur
"""

SCHEDULED_USERS_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS userid, firstName AS first_name,
       lastName AS last_name, gender, level
FROM app_events WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
"""

SCHEDULED_SONGS_SQL = """
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration
FROM song_files
"""

SCHEDULED_ARTISTS_SQL = """
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_files
"""

SCHEDULED_TIME_SQL = """
WITH f AS (""" + SCHEDULED_SONGPLAYS_SQL + """)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS VARCHAR) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM f
"""

STAGE_SONGS_SQL = """
SELECT song_id, num_songs, artist_id,
       CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
       artist_location, artist_name, title,
       CAST(trunc(duration) AS DECIMAL(18,0)) AS duration, year
FROM song_files
"""

STAGE_EVENTS_SQL = """
SELECT artist, auth, firstName AS firstname, gender, itemInSession AS iteminsession,
       lastName AS lastname, length, level, location, method, page,
       CAST(trunc(registration) AS BIGINT) AS registration, sessionId AS sessionid, song,
       status, ts, userAgent AS useragent, TRY_CAST(userId AS INTEGER) AS userid
FROM app_events
"""

CHECK_KEY_NULLS_SQL = """
WITH f AS (""" + SCHEDULED_SONGPLAYS_SQL + """),
u AS (""" + SCHEDULED_USERS_SQL + """),
s AS (""" + SCHEDULED_SONGS_SQL + """),
a AS (""" + SCHEDULED_ARTISTS_SQL + """)
SELECT 'songplays' AS "table", 'playid' AS "column", count(*) FILTER (WHERE playid IS NULL) AS null_count,
       count(*) AS rows, count(*) FILTER (WHERE playid IS NULL) = 0 AS passed FROM f
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL), count(*),
       count(*) FILTER (WHERE start_time IS NULL) = 0 FROM f
UNION ALL SELECT 'users', 'userid', count(*) FILTER (WHERE userid IS NULL), count(*),
       count(*) FILTER (WHERE userid IS NULL) = 0 FROM u
UNION ALL SELECT 'songs', 'songid', count(*) FILTER (WHERE songid IS NULL), count(*),
       count(*) FILTER (WHERE songid IS NULL) = 0 FROM s
UNION ALL SELECT 'artists', 'artistid', count(*) FILTER (WHERE artistid IS NULL), count(*),
       count(*) FILTER (WHERE artistid IS NULL) = 0 FROM a
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL), count(*),
       count(*) FILTER (WHERE start_time IS NULL) = 0 FROM f
"""
