"""Reports on how plays match the catalog, and on listeners who come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import whole_decimal
from starweave.plans.music import plays, read_events, read_songs

CONVENTIONS = {"truncate": False, "round": True}


def weekly_listener_retention(events: DataFrame) -> DataFrame:
    """Per week of first play: how many of its listeners play in each later week.

    Weeks start on Monday.  The log is reduced to one row per listener and week first.
    """
    week = F.date_trunc("week", F.timestamp_millis("ts")).cast("date")
    weeks = plays(events).where("userId <> ''").select("userId", week.alias("week")).distinct()
    first = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    counts = (weeks.join(first, "userId")
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int")
                       .alias("weeks_since")).agg(F.count(F.lit(1)).alias("listeners")))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_since", "listeners", "cohort_size",
        (F.col("listeners") / F.col("cohort_size")).alias("retention"))


def staging_rounding_impact(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays that match the catalog when lengths are truncated or rounded to whole seconds.

    Equal plays are counted first, so each (song, artist, length) meets the catalog once.
    """
    def whole(column: str) -> list[Column]:
        return [whole_decimal(column, rounded).alias(f"{column}_{name}")
                for name, rounded in CONVENTIONS.items()]

    played = (plays(events).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
              .select("*", *whole("length")))
    catalog = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"),
                           "song_id", *whole("duration")).distinct()
    found = (played.join(catalog, ["song", "artist"])
             .groupBy("song", "artist", "length", "plays")
             .agg(*[F.count_distinct(F.when(F.col(f"length_{c}") == F.col(f"duration_{c}"),
                                            F.col("song_id"))).alias(c) for c in CONVENTIONS]))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("plays"))), F.lit(0)).cast("bigint")

    totals = found.agg(*[F.struct(
        F.lit(c).alias("convention"), total(F.col(c) > 0).alias("matched_plays"),
        total(F.col(c) > 1).alias("ambiguous_plays"),
        total((F.col(c) > 0) & (F.col(other) == 0)).alias("only_here")).alias(c)
        for c, other in zip(CONVENTIONS, reversed(CONVENTIONS))])
    return reduce(DataFrame.union, [totals.select(f"{c}.*") for c in CONVENTIONS])


def repaired(text: Column) -> Column:
    """UTF-8 text that was read as Latin-1, read again; other text stays as it is."""
    data = F.when(text.rlike("\\A[\\x{00}-\\x{FF}]*\\z"), F.encode(text, "ISO-8859-1"))
    again = data.cast("string")
    return F.when(F.is_valid_utf8(again), again).otherwise(text)


def misencoded_play_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays that match no catalog song until their wrongly decoded text is repaired."""
    catalog = songs.select("song_id", F.col("title").alias("repaired_song"),
                           F.col("artist_name").alias("repaired_artist")).distinct()
    known = catalog.select(F.col("repaired_song").alias("song"),
                           F.col("repaired_artist").alias("artist")).distinct()
    played = plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return (played.join(known, ["song", "artist"], "left_anti")
            .select("*", repaired(F.col("song")).alias("repaired_song"),
                    repaired(F.col("artist")).alias("repaired_artist"))
            .join(catalog, ["repaired_song", "repaired_artist"])
            .select("song", "artist", "song_id", "repaired_song", "repaired_artist", "plays"))


def run_weekly_listener_retention(spark: SparkSession, root: str) -> DataFrame:
    return weekly_listener_retention(read_events(spark, root))


def run_staging_rounding_impact(spark: SparkSession, root: str) -> DataFrame:
    return staging_rounding_impact(read_events(spark, root), read_songs(spark, root))


def run_misencoded_play_matches(spark: SparkSession, root: str) -> DataFrame:
    return misencoded_play_matches(read_events(spark, root), read_songs(spark, root))


# ------------------------------------------------------------------ DuckDB statements of the results

WEEKLY_LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS wk
           FROM app_events WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(wk) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT f.cohort_week, CAST((w.wk - f.cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS listeners, s.cohort_size, count(*) / s.cohort_size AS retention
FROM w JOIN f USING (userId) JOIN s ON s.cohort_week = f.cohort_week
GROUP BY f.cohort_week, w.wk, s.cohort_size
"""

STAGING_ROUNDING_IMPACT_SQL = """
WITH p AS (SELECT row_number() OVER () AS id, song, artist, length FROM app_events
           WHERE page = 'NextSong'),
m AS (SELECT p.id, count(DISTINCT CASE WHEN trunc(length) = trunc(duration) THEN song_id END) AS t,
             count(DISTINCT CASE WHEN round(length) = round(duration) THEN song_id END) AS r
      FROM p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name GROUP BY p.id)
SELECT 'truncate' AS convention, count(*) FILTER (WHERE t > 0) AS matched_plays,
       count(*) FILTER (WHERE t > 1) AS ambiguous_plays,
       count(*) FILTER (WHERE t > 0 AND r = 0) AS only_here FROM m
UNION ALL SELECT 'round', count(*) FILTER (WHERE r > 0), count(*) FILTER (WHERE r > 1),
       count(*) FILTER (WHERE r > 0 AND t = 0) FROM m
"""
