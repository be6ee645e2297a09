"""Incremental loads over daily log files as they arrive.

All three jobs are Structured Streaming queries over a file source: the source
records which files it has taken in the checkpoint, so a restarted run resumes
where it stopped and a run with no new files adds nothing.  They run with an
``availableNow`` trigger: process what has arrived, then stop, which suits a
scheduled run.

* :func:`load_incremental_songplays` appends scheduled-form fact rows for new
  files only (stream-static join to the catalog, Parquet file sink).
* :func:`run_daily_plays` stores each batch's plays per day, level and user; their
  sums are right however late a day's rows arrive.
* :func:`run_latest_level_upsert` merges each batch into a versioned users
  table keyed by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.operators.reshape import latest_per_key
from starweave.plans.music import EVENT_KEYS
from starweave.plans.scheduled import scheduled_songplays, stage_events

# Daily log files under a log root: YYYY/MM/YYYY-MM-DD-events.json.
DAILY_FILES = "*/*/*-events.json"

# A file source ignores files much older than the newest one it has seen, 7 days by
# default; late log files must count however old they are.
MAX_FILE_AGE = "36500d"

EVENTS_TEXT_SCHEMA = ", ".join(f"`{k}` string" for k in EVENT_KEYS)


def read_log_stream(spark: SparkSession, log_root: str, files_per_batch: int = 1) -> DataFrame:
    """The activity log as a stream of daily files (oldest first), as text."""
    return (spark.readStream.schema(EVENTS_TEXT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .option("maxFileAge", MAX_FILE_AGE)
            .json(f"{log_root.rstrip('/')}/{DAILY_FILES}"))


def await_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ fact rows for new files

def load_incremental_songplays(spark: SparkSession, log_root: str, staged_songs: DataFrame,
                               out: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append scheduled-form songplays for daily files not seen before.

    ``staged_songs`` is the static catalog in staging form.  Progress (files
    taken, batches committed) lives in ``checkpoint``; the Parquet sink's own
    log makes each batch's output appear exactly once, so a stop and restart
    neither loses nor repeats a file's rows.

    The catalog is dealt by what plays are matched by and kept for the run, so a
    batch moves only its own plays, however many batches there are.
    """
    sw_session.configure(spark)
    events = stage_events(read_log_stream(spark, log_root, files_per_batch))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    catalog = (staged_songs.select("song_id", "title", "artist_id", "artist_name", "duration")
               .repartition(tasks, "title", "artist_name", "duration").persist())
    try:
        query = (scheduled_songplays(events, catalog).writeStream.format("parquet")
                 .option("checkpointLocation", checkpoint)
                 .outputMode("append")
                 .trigger(availableNow=True)
                 .start(out))
        await_end(query)
    finally:
        catalog.unpersist()


# ------------------------------------------------------------------ plays per day and level

def daily_plays_partials(events: DataFrame) -> DataFrame:
    """Plays per (UTC day, level, user) of a batch of log rows."""
    day = F.to_date(F.timestamp_millis(F.col("ts").try_cast("bigint")))
    return (events.where(F.col("page") == "NextSong")
            .groupBy(day.alias("play_date"), "level",
                     F.coalesce(F.col("userId"), F.lit("")).alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays")))


def run_daily_plays(spark: SparkSession, log_root: str, partials: str, checkpoint: str,
                    files_per_batch: int = 1) -> None:
    """Add the per-(day, level, user) play counts of newly arrived files.

    Each micro-batch's own counts are written under ``batch_id=<n>``, replacing
    that folder if the batch is replayed, so every row counts once whatever the
    restarts, and no state has to be kept for days whose rows may still come.
    :func:`daily_plays_result` adds the counts up.
    """
    sw_session.configure(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (daily_plays_partials(batch).write.mode("overwrite")
         .parquet(f"{partials}/batch_id={batch_id}"))

    query = (read_log_stream(spark, log_root, files_per_batch)
             .writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    await_end(query)


def daily_plays_result(spark: SparkSession, partials: str) -> DataFrame:
    """Plays and distinct listeners per (play_date, level) from the stored counts."""
    counts = (spark.read.parquet(partials)
              .groupBy("play_date", "level", "user_id").agg(F.sum("plays").alias("plays")))
    return counts.groupBy("play_date", "level").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count_if(F.col("user_id") != "").alias("listeners"))


# ------------------------------------------------------------------ latest level per user

USERS_COLUMNS = ("user_id", "first_name", "last_name", "gender", "level", "last_play_ts")


def latest_user_rows(events: DataFrame) -> DataFrame:
    """One row per user from a batch of events: the values of the user's play with
    the greatest ts (ties: greatest level, then names)."""
    plays = events.where((F.col("page") == "NextSong") & (F.col("userId") != "")).select(
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("ts").try_cast("bigint").alias("last_play_ts"), "level",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender").where(F.col("user_id").isNotNull())
    return latest_per_key(plays, ["user_id"],
                          ["last_play_ts", "level", "first_name", "last_name", "gender"],
                          ["first_name", "last_name", "gender", "level", "last_play_ts"]
                          ).select(*USERS_COLUMNS)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's latest rows into the stored table: per user, the row with
    the greatest play time wins, whichever side it comes from."""
    both = current.select(*USERS_COLUMNS).unionByName(batch.select(*USERS_COLUMNS))
    return latest_per_key(both, ["user_id"],
                          ["last_play_ts", "level", "first_name", "last_name", "gender"],
                          ["first_name", "last_name", "gender", "level", "last_play_ts"]
                          ).select(*USERS_COLUMNS)


def run_latest_level_upsert(spark: SparkSession, log_root: str, table_root: str,
                            checkpoint: str, files_per_batch: int = 1) -> None:
    """Merge each new batch of daily files into the users table.

    The table is versioned: batch ``n`` reads the newest version below ``n``,
    merges, and writes ``version=n`` (replaced if the batch is replayed).  Of the
    versions that a run writes it keeps the last two.
    """
    sw_session.configure(spark)
    stream = read_log_stream(spark, log_root, files_per_batch)

    made: list[str] = []

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        new = latest_user_rows(batch)
        if batch_id > 0:
            # Every batch writes its version, so the newest one below is n - 1.
            current = spark.read.parquet(f"{table_root}/version={batch_id - 1}")
            new = merge_latest(current, new)
        made.append(f"{table_root}/version={batch_id}")
        new.write.mode("overwrite").parquet(made[-1])
        if len(made) > 2:
            path = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    query = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(merge_batch).trigger(availableNow=True).start())
    await_end(query)


def latest_users(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of the users table.

    Only the partition column is read to find it, so this touches file
    metadata, not rows.
    """
    versions = spark.read.parquet(table_root)
    newest = versions.select("version").distinct().agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(newest), "version", "left_semi").select(*USERS_COLUMNS)
