"""Query-shaped keyed tables over the activity log, and their lookups.

Each table answers one question by key: what was played at a session and item,
what a user played in a session (in item order), and who listened to a title.
A key keeps one row: the row with the greatest ``ts`` wins, then the greatest
remaining values, so loading the same rows in any order gives the same table.
Tables are stored range-partitioned and sorted by key, so an equality lookup on
the key (or a leading part of it) reads few row groups.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.operators import loads
from starweave.operators.loads import TableSpec
from starweave.operators.reshape import latest_per_key, upsert_keyed
from starweave.sources.files import scan_csv_dir, scan_parquet
from starweave.sources.tables import read_table

EXTRACT_COLUMNS = ("artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId")
EXTRACT_SCHEMA = ("artist string, firstName string, gender string, itemInSession int, "
                  "lastName string, length double, level string, location string, "
                  "sessionId bigint, song string, userId string")

SESSIONS = TableSpec("sessions", "session_id bigint, item_in_session int, artist string, "
                     "song_title string, song_length float",
                     not_null=("session_id", "item_in_session"),
                     key=("session_id", "item_in_session"))
USER_SESSIONS = TableSpec("user_sessions", "user_id int, session_id bigint, "
                          "item_in_session int, artist string, song_title string, "
                          "user_first_name string, user_last_name string",
                          not_null=("user_id", "session_id", "item_in_session"),
                          key=("user_id", "session_id", "item_in_session"))
SONG_LISTENERS = TableSpec("song_listeners", "song_title string, user_id int, "
                           "user_first_name string, user_last_name string",
                           not_null=("song_title", "user_id"), key=("song_title", "user_id"))

# How each table is stored: (partition key, clustering columns).
LAYOUT = {
    "sessions": (("session_id",), ("item_in_session",)),
    "user_sessions": (("user_id", "session_id"), ("item_in_session",)),
    "song_listeners": (("song_title",), ("user_id",)),
}


def keyed_play_extract(events: DataFrame) -> DataFrame:
    """Rows with an artist (neither NULL nor empty) and the 11 columns the keyed
    tables need; repeated rows stay."""
    return events.where(F.col("artist") != "").select(*EXTRACT_COLUMNS)


def _plays_with_ts(events: DataFrame) -> DataFrame:
    """Rows with an artist; exact repeats collapse (they cannot change a winner)."""
    return events.where(F.col("artist") != "")


def keyed_sessions(events: DataFrame, by_range: bool = False) -> DataFrame:
    """One row per (session, item): artist, title and 32-bit length of the winning row."""
    rows = _plays_with_ts(events).where(F.col("sessionId").isNotNull()).select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "artist",
        F.col("song").alias("song_title"), F.col("length").cast("float").alias("song_length"))
    return latest_per_key(rows, ["session_id", "item_in_session"],
                          ["ts", "artist", "song_title", "song_length"],
                          ["artist", "song_title", "song_length"], by_range)


def keyed_user_sessions(events: DataFrame, by_range: bool = False) -> DataFrame:
    """One row per (user, session, item) with the winning row's artist, title and names."""
    rows = _plays_with_ts(events).select(
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "artist",
        F.col("song").alias("song_title"), F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name")
    ).where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    values = ["artist", "song_title", "user_first_name", "user_last_name"]
    return latest_per_key(rows, ["user_id", "session_id", "item_in_session"],
                          ["ts", *values], values, by_range)


def keyed_song_listeners(events: DataFrame, by_range: bool = False) -> DataFrame:
    """One row per (title, user): repeat plays and same-titled songs merge."""
    rows = _plays_with_ts(events).select(
        F.col("song").alias("song_title"), F.col("userId").try_cast("int").alias("user_id"),
        "ts", F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name")
    ).where(F.col("user_id").isNotNull() & F.col("song_title").isNotNull())
    values = ["user_first_name", "user_last_name"]
    return latest_per_key(rows, ["song_title", "user_id"], ["ts", *values], values, by_range)


BUILDERS = {
    "sessions": keyed_sessions,
    "user_sessions": keyed_user_sessions,
    "song_listeners": keyed_song_listeners,
}


def write_keyed(df: DataFrame, name: str, path: str) -> None:
    """Store a keyed table clustered by its key."""
    partition, clustering = LAYOUT[name]
    loads.write_clustered(df, path, partition, clustering)


# ------------------------------------------------------------------ lookups

def lookup_session_item(sessions: DataFrame, session_id: int, item: int) -> DataFrame:
    """The play at one session and item: zero or one row."""
    return sessions.where((F.col("session_id") == F.lit(session_id))
                          & (F.col("item_in_session") == F.lit(item)))


def lookup_user_session(user_sessions: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """A user's playlist for one session, sorted by item."""
    return (user_sessions.where((F.col("user_id") == F.lit(user_id))
                                & (F.col("session_id") == F.lit(session_id)))
            .select("item_in_session", "artist", "song_title", "user_first_name",
                    "user_last_name")
            .orderBy("item_in_session"))


def lookup_song_listeners(song_listeners: DataFrame, title: str) -> DataFrame:
    """One name row per listener of an exact title."""
    return (song_listeners.where(F.col("song_title") == F.lit(title))
            .select("user_id", "user_first_name", "user_last_name"))


def earliest_play_key(events: DataFrame) -> DataFrame:
    """(session_id, item_in_session) of the earliest keyed play (ties: smallest session, item)."""
    rows = _plays_with_ts(events).where(F.col("sessionId").isNotNull())
    return (rows.orderBy("ts", "sessionId", "itemInSession").limit(1)
            .select(F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session")))


def most_listened_title(song_listeners: DataFrame) -> DataFrame:
    """The title with the most listener rows (ties: smallest title), as one row."""
    return (song_listeners.groupBy("song_title").agg(F.count(F.lit(1)).alias("__n"))
            .orderBy(F.desc("__n"), F.asc("song_title")).limit(1).select("song_title"))


# ------------------------------------------------------------------ over stored tables

def _events(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return read_table(spark, root, "app_events")


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = sw_session.scratch_path(spark, f"keyed-{name}")
    write_keyed(df, name, path)
    return scan_parquet(spark, path)


def run_keyed_play_extract(spark: SparkSession, root: str) -> DataFrame:
    return keyed_play_extract(_events(spark, root))


def run_keyed_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "sessions", keyed_sessions(_events(spark, root)))


def run_keyed_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "user_sessions", keyed_user_sessions(_events(spark, root)))


def run_keyed_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "song_listeners", keyed_song_listeners(_events(spark, root)))


def run_lookup_session_item(spark: SparkSession, root: str, session_id: int | None = None,
                            item: int | None = None) -> DataFrame:
    """Look up one play; by default the earliest keyed play.

    The log is filtered by the key before it is grouped.
    """
    events = _events(spark, root)
    if session_id is None or item is None:
        first = earliest_play_key(events).first()
        session_id, item = first or (None, None)
    return keyed_sessions(events.where((F.col("sessionId") == F.lit(session_id))
                                       & (F.col("itemInSession") == F.lit(item))))


def run_lookup_user_session(spark: SparkSession, root: str, user_id: int = 77,
                            session_id: int | None = None) -> DataFrame:
    """A user's playlist; by default user 77's first session."""
    events = _events(spark, root).where(F.col("userId").try_cast("int") == F.lit(user_id))
    if session_id is None:
        session_id = keyed_user_sessions(events).agg(F.min("session_id")).first()[0]
    return lookup_user_session(
        keyed_user_sessions(events.where(F.col("sessionId") == F.lit(session_id))),
        user_id, session_id)


def run_lookup_song_listeners(spark: SparkSession, root: str,
                              title: str | None = None) -> DataFrame:
    """Listeners of a title; by default the title with the most listeners."""
    events = _events(spark, root)
    if title is None:
        first = most_listened_title(keyed_song_listeners(events)).first()
        title = first and first[0]
    return lookup_song_listeners(keyed_song_listeners(events.where(F.col("song") == F.lit(title))),
                                 title)


def run_export_plays_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the play extract as quoted CSV with a header and read it back."""
    extract = keyed_play_extract(_events(spark, root))
    path = sw_session.scratch_path(spark, "plays-csv")
    loads.write_csv_quoted(extract, path)
    return loads.read_csv_quoted(spark, path, EXTRACT_SCHEMA)


def upsert_batch(stored: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Merge the keyed-sessions form of a new batch into a stored sessions table."""
    return upsert_keyed(stored, keyed_sessions(batch_events), ["session_id", "item_in_session"])


def run_keyed_upsert_batch(spark: SparkSession, root: str,
                           cutoff: str = "2026-04-15") -> DataFrame:
    """Store sessions from files dated before ``cutoff``, then upsert the rest as a
    batch into a new location; returns the merged table as stored."""
    events = _events(spark, root)
    file_day = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    before = events.where(file_day < F.lit(cutoff).cast("date"))
    after = events.where(~(file_day < F.lit(cutoff).cast("date")) | file_day.isNull())
    stored = _stored(spark, "sessions", keyed_sessions(before))
    return _stored(spark, "sessions", upsert_batch(stored, after))


# ------------------------------------------------------------------ the keyed job

def run_keyed_load(spark: SparkSession, csv_root: str, database: str, location: str,
                   multi_line: bool | None = None) -> DataFrame:
    """Read every daily CSV under ``csv_root`` (nested folders), write the play
    extract as compressed, quoted CSV, create the namespace and tables if missing, and load
    the three keyed tables from one pass.  Returns ``(table_name, row_count)``.
    A rerun replaces the tables with the same rows.

    Quoted fields may span lines; where none does, large files are split over
    several tasks.  ``multi_line`` says so beforehand and saves the search."""
    sw_session.configure(spark)
    raw = scan_csv_dir(spark, csv_root, multi_line=multi_line)
    typed = raw.select(
        "artist", "firstName", "gender",
        F.col("itemInSession").try_cast("int").alias("itemInSession"), "lastName",
        F.col("length").try_cast("double").alias("length"), "level", "location",
        F.col("sessionId").try_cast("bigint").alias("sessionId"), "song", "userId",
        F.col("ts").try_cast("bigint").alias("ts"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    specs = {"sessions": SESSIONS, "user_sessions": USER_SESSIONS,
             "song_listeners": SONG_LISTENERS}
    for spec in specs.values():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({spec.ddl}) "
                  "USING parquet")

    def write(name: str, table: DataFrame) -> None:
        if name == "play_extract":
            loads.write_csv_quoted(table, f"{location}/{name}", compression="gzip")
            return
        partition, clustering = LAYOUT[name]
        loads.load_table(table.sortWithinPartitions(*partition, *clustering), f"`{database}`.`{name}`", specs[name], "delete-load")

    targets = {"play_extract": keyed_play_extract, **{name: partial(BUILDERS[name], by_range=True) for name in specs}}
    loads.load_fanout(_plays_with_ts(typed), f"{location}/plays", targets, write)
    return loads.count_report(spark, {n: spark.table(f"`{database}`.`{n}`") for n in specs})


# ------------------------------------------------------------------ DuckDB statements of the results

KEYED_PLAY_EXTRACT_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId,
       song, userId
FROM app_events WHERE artist <> ''
"""

KEYED_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, ts, artist,
                  song AS song_title, CAST(length AS FLOAT) AS song_length
           FROM app_events WHERE artist <> '' AND sessionId IS NOT NULL)
SELECT session_id, item_in_session, artist, song_title, song_length FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session
    ORDER BY ts DESC, artist COLLATE "C" DESC NULLS LAST, song_title COLLATE "C" DESC NULLS LAST,
             song_length DESC NULLS LAST) AS rn FROM r) WHERE rn = 1
"""

KEYED_USER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id,
                  itemInSession AS item_in_session, ts, artist, song AS song_title,
                  firstName AS user_first_name, lastName AS user_last_name
           FROM app_events WHERE artist <> '')
SELECT user_id, session_id, item_in_session, artist, song_title, user_first_name, user_last_name
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, session_id, item_in_session
        ORDER BY ts DESC, artist COLLATE "C" DESC NULLS LAST, song_title COLLATE "C" DESC NULLS LAST,
                 user_first_name COLLATE "C" DESC NULLS LAST, user_last_name COLLATE "C" DESC NULLS LAST) AS rn
      FROM r WHERE user_id IS NOT NULL AND session_id IS NOT NULL) WHERE rn = 1
"""

KEYED_SONG_LISTENERS_SQL = """
WITH r AS (SELECT DISTINCT song AS song_title, TRY_CAST(userId AS INTEGER) AS user_id, ts,
                  firstName AS user_first_name, lastName AS user_last_name
           FROM app_events WHERE artist <> '')
SELECT song_title, user_id, user_first_name, user_last_name
FROM (SELECT *, row_number() OVER (PARTITION BY song_title, user_id
        ORDER BY ts DESC, user_first_name COLLATE "C" DESC NULLS LAST,
                 user_last_name COLLATE "C" DESC NULLS LAST) AS rn
      FROM r WHERE user_id IS NOT NULL AND song_title IS NOT NULL) WHERE rn = 1
"""

LOOKUP_SESSION_ITEM_SQL = """
WITH k AS (""" + KEYED_SESSIONS_SQL + """),
f AS (SELECT sessionId, itemInSession FROM app_events WHERE artist <> '' AND sessionId IS NOT NULL
      ORDER BY ts, sessionId, itemInSession LIMIT 1)
SELECT k.* FROM k JOIN f ON k.session_id = f.sessionId AND k.item_in_session = f.itemInSession
"""

LOOKUP_USER_SESSION_SQL = """
WITH k AS (""" + KEYED_USER_SESSIONS_SQL + """)
SELECT item_in_session, artist, song_title, user_first_name, user_last_name FROM k
WHERE user_id = 77 AND session_id = (SELECT min(session_id) FROM k WHERE user_id = 77)
ORDER BY item_in_session
"""

LOOKUP_SONG_LISTENERS_SQL = """
WITH k AS (""" + KEYED_SONG_LISTENERS_SQL + """),
t AS (SELECT song_title FROM k GROUP BY song_title ORDER BY count(*) DESC, song_title COLLATE "C" LIMIT 1)
SELECT user_id, user_first_name, user_last_name FROM k WHERE song_title = (SELECT song_title FROM t)
"""

KEYED_UPSERT_BATCH_SQL = """
WITH e AS (SELECT *, CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd
           FROM app_events),
k AS (SELECT *, row_number() OVER (PARTITION BY part, session_id, item_in_session
        ORDER BY ts DESC, artist COLLATE "C" DESC NULLS LAST, song_title COLLATE "C" DESC NULLS LAST,
                 song_length DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT CASE WHEN fd < DATE '2026-04-15' THEN 0 ELSE 1 END AS part,
                   sessionId AS session_id, itemInSession AS item_in_session, ts, artist,
                   song AS song_title, CAST(length AS FLOAT) AS song_length
            FROM e WHERE artist <> '' AND sessionId IS NOT NULL)),
w AS (SELECT * FROM k WHERE rn = 1)
SELECT session_id, item_in_session, artist, song_title, song_length
FROM (SELECT *, row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY part DESC) AS r2 FROM w)
WHERE r2 = 1
"""
