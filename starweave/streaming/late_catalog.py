"""Scheduled-form songplays from two streams, whichever of them comes first.

Daily log files and song files arrive in any order.  A play without a catalog song is
stored with NULL ids and keeps waiting; when its song arrives, it moves to the matched
plays.  Stored under one folder:

* ``catalog/batch=<n>``: the catalog rows that batch n brought first;
* ``plays/since=<s>/batch=<n>``: the (play, song) rows that became known in batch n, and
  the plays that it left without a song.  A batch with new songs stores all plays that
  still wait under a new ``since``; of those without a song only the newest ones count.

Each batch reads only what earlier ones stored and replaces its own folders, so a batch
that runs again after a stop gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import epoch_ms_to_second, whole_decimal
from starweave.functions.keys import key_hash
from starweave.operators import loads
from starweave.plans.music import SONG_KEYS, plays
from starweave.plans.scheduled import stage_events, stage_songs
from starweave.streaming.incremental import MAX_FILE_AGE, await_end, read_log_stream

FACT = ("playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location",
        "user_agent")
MATCH = ("song", "artist", "length")
PLAY = ("start_time timestamp, userid int, level string, sessionid bigint, "
        "location string, user_agent string, song string, artist string, length decimal(18,0)")
SONG = "songid string, artistid string, song string, artist string, length decimal(18,0)"


def fact_plays(staged_events: DataFrame) -> DataFrame:
    """Plays with the fact's columns, but for the key made from them, and what they are matched by."""
    return plays(staged_events).select(
        epoch_ms_to_second("ts").alias("start_time"), "userid",
        "level", "sessionid", "location", F.col("useragent").alias("user_agent"), "song", "artist",
        whole_decimal("length").alias("length"))


def catalog_rows(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"),
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"))


def matches(plays: DataFrame, songs: DataFrame, how: str = "inner") -> DataFrame:
    """A row per play and song that fit; `first` marks one row of each play.

    With `how` left, a play that no song fits has one row, without `first`.
    """
    order = Window.partitionBy(*MATCH).orderBy("songid", "artistid")
    return plays.join(songs.withColumn("first", F.row_number().over(order) == 1), list(MATCH), how)


class LateCatalogFact:
    """The stored fact and what it takes to extend it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def part(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """One of the stored tables, or what was stored before a batch."""
        stored = loads.read_stored(self.spark, f"{self.folder}/{name}", schema)
        return stored if before is None else stored.where(F.col("batch") < before)

    def plays(self, before: int | None = None) -> tuple[int, DataFrame]:
        """The plays with their songs or none, and the batch that last stored all that wait."""
        stored = self.part("plays", f"{PLAY}, songid string, artistid string, first boolean, "
                                    "since int, batch int", before)
        since = stored.agg(F.coalesce(F.max("since"), F.lit(0))).first()[0]
        return since, stored.where(F.col("first").isNotNull() | (F.col("since") == since))

    def add(self, batch: DataFrame, number: int) -> None:
        """Store a batch of new plays and catalog rows, given in the columns play and song."""
        batch = batch.persist()
        columns = batch.select("play.*").columns
        left = batch.where("play IS NOT NULL").select("play.*")
        known = self.part("catalog", f"{SONG}, batch int", number).drop("batch")
        path = f"{self.folder}/catalog/batch={number}"
        loads.write_parquet(batch.where("song IS NOT NULL").select("song.*").subtract(known), path)
        fresh = self.spark.read.schema(SONG).parquet(path)
        catalog = known.unionByName(fresh)

        since, stored = self.plays(number)
        # New songs that fit plays with another song already: few, so those plays need not move.
        more = fresh.join(known.select(*MATCH).distinct(), list(MATCH), "left_semi").persist()
        if not fresh.isEmpty():
            since, left = number, left.unionByName(stored.where("first IS NULL").select(*columns))
        if catalog.isEmpty():
            placed = left.selectExpr("*", "string(NULL) songid", "string(NULL) artistid", "boolean(NULL) first")
        else:
            placed = matches(left, catalog, "left")
        if more.count():
            placed = placed.unionByName(matches(stored.where("first").select(*columns), more)
                                        .withColumn("first", F.lit(False)))
        loads.write_parquet(placed, f"{self.folder}/plays/since={since}/batch={number}")
        more.unpersist()
        batch.unpersist()

    def songplays(self) -> DataFrame:
        """Every play, once per song that fits or once with NULL ids."""
        key = key_hash(F.col("sessionid"), F.col("start_time"))
        return self.plays()[1].withColumn("playid", key).select(*FACT)


def load_late_catalog_songplays(spark: SparkSession, log_root: str, song_root: str, folder: str,
                                checkpoint: str, files_per_batch: int = 100) -> None:
    """Add the plays and songs of all files that have arrived since the last run, then stop.

    Log files lie as in :func:`read_log_stream`, song files two folders deep.
    """
    sw_session.configure(spark)
    songs = (spark.readStream.schema(", ".join(f"`{k}` string" for k in SONG_KEYS))
             .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
             .json(f"{song_root.rstrip('/')}/*/*/*.json"))
    arrived = fact_plays(stage_events(read_log_stream(spark, log_root, files_per_batch)))
    added = catalog_rows(stage_songs(songs))
    play, song = F.struct(*arrived.columns).alias("play"), F.struct(*added.columns).alias("song")
    both = (arrived.select(play).withColumn("song", F.lit(None).cast(added.select(song).schema["song"].dataType))
            .unionByName(added.select(song).withColumn(
                "play", F.lit(None).cast(arrived.select(play).schema["play"].dataType))))
    query = (both.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, n: LateCatalogFact(batch.sparkSession, folder).add(batch, n))
             .trigger(availableNow=True).start())
    await_end(query)
