"""Activity analytics over the raw log: popularity, time-of-day, daily activity,
sessions, subscription changes, late files, approximate reach and the catalog
match rate of the three star designs.

Most reports are one or two grouped aggregations with map-side combining, so a
user or song holding a large share of the log does not pile up in one task;
the level-change report orders rows within (user, minute) windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import (epoch_ms_to_timestamp, non_empty,
                                         weekday_from_monday1, whole_decimal)
from starweave.functions.keys import row_hash
from starweave.plans.music import plays
from starweave.sources.tables import read_table

# Relative standard error allowed for approximate distinct listeners; HLL with
# 2^12 registers gives about 1.6%.
HLL_LG_K = 12

# Rank accuracy of approximate quantiles: 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
QUARTILES = (0.25, 0.5, 0.75, 0.99)


def _day(ts_ms) -> F.Column:
    return F.to_date(epoch_ms_to_timestamp(ts_ms))


def top_songs_by_plays(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played (song, artist) pairs with their distinct listeners.

    Ties go to the smaller song, then artist (binary order, NULL artist first).
    The top-n is a per-partition take-ordered merged once, not a global sort.
    """
    counts = (plays(events).where(F.col("song").isNotNull())
              .groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("plays"),
                   F.count_distinct(non_empty("userId")).alias("listeners")))
    top = counts.orderBy(F.desc("plays"), F.asc("song"), F.asc_nulls_first("artist")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song"),
                                              F.asc_nulls_first("artist")))
    return top.select(rank.cast("int").alias("rank"), "song", "artist", "plays", "listeners")


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Play counts by UTC weekday (Monday = 1), hour and level."""
    t = epoch_ms_to_timestamp("ts")
    return (plays(events)
            .groupBy(weekday_from_monday1(t).alias("weekday"), F.hour(t).alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("plays")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct active users, distinct listeners, sessions and plays."""
    is_play = F.col("page") == "NextSong"
    user = non_empty("userId")
    return (events.groupBy(_day("ts").alias("day"))
            .agg(F.count_distinct(user).alias("active_users"),
                 F.count_distinct(F.when(is_play, user)).alias("listeners"),
                 F.count_distinct("sessionId").alias("sessions"),
                 F.count_if(is_play).alias("plays")))


def session_play_stats(events: DataFrame) -> DataFrame:
    """Per session: its user, events, plays, listening seconds and time span.

    Exact repeated rows count once.  Deduplication is one aggregation over the
    columns in use and 128 bits of hashes of the whole row, so tasks hold no long
    texts; the per-session roll-up is a second, map-side combined, so a very
    long session does not have to fit in one task as raw rows.
    """
    is_play = F.col("page") == "NextSong"
    distinct = (events.where(F.col("sessionId").isNotNull())
                .select("sessionId", "userId", "page", "length", "ts", row_hash(events.columns).alias("__row"),
                        row_hash(events.columns, 1).alias("__row2")).dropDuplicates())
    return (distinct.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.min(non_empty("userId")).alias("user_id"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(is_play).alias("plays"),
                 F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0))
                 .alias("listen_seconds"),
                 ((F.max("ts") - F.min("ts")) / 1000.0).alias("span_seconds")))


def user_level_changes(events: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Every change of a user's level, in time order (equal times ordered by level).

    Skew-proof form of ``lag`` over the user's history: rows are ordered
    within (user, minute) windows, so a user with a large share of the log is
    spread over many tasks and no window holds more than one minute of one
    user; the first row of each bucket takes its predecessor from the last
    row of the user's previous non-empty bucket, found over the per-bucket
    summary, whose windows hold at most one row per minute of a user's
    history.
    """
    rows = (events.where(F.col("userId") != "")
            .select(F.col("userId").alias("user_id"), "ts", "level").distinct()
            .withColumn("__b", F.floor(F.col("ts") / bucket_ms)))
    order = [F.col("ts"), F.col("level").asc_nulls_first()]
    in_bucket = Window.partitionBy("user_id", "__b").orderBy(*order)
    rows = rows.withColumn("__prev", F.lag("level").over(in_bucket)) \
               .withColumn("__first", F.row_number().over(in_bucket) == 1)

    summary = rows.groupBy("user_id", "__b").agg(
        F.max_by("level", F.struct("ts", "level")).alias("__last"))
    by_user = Window.partitionBy("user_id").orderBy("__b")
    boundary = summary.select("user_id", "__b",
                              F.lag("__last").over(by_user).alias("__carry"))

    firsts = rows.where("__first").join(boundary, ["user_id", "__b"], "left") \
                 .withColumn("__prev", F.col("__carry")).drop("__carry")
    prev_known = rows.where(~F.col("__first"))
    allrows = prev_known.unionByName(firsts)
    changed = allrows.where(F.col("__prev").isNotNull()
                            & ~F.col("level").eqNullSafe(F.col("__prev")))
    return changed.select("user_id", F.col("ts").alias("change_ts"),
                          F.col("__prev").alias("from_level"), F.col("level").alias("to_level"))


def listener_state_share(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per listener state, with each state's share.

    The state is the code after the last comma of the play's location; an
    area spanning several states ('City, AA-BB') counts for each of them, so
    shares can add up to more than one.  Plays without a location are left out
    of the states but count in the total.
    """
    p = plays(events)
    codes = F.split(F.trim(F.regexp_extract("location", r",([^,]*)$", 1)), "-")
    per_state = (p.where(F.col("location").contains(","))
                 .select(F.explode(codes).alias("state"), non_empty("userId").alias("__u"))
                 .where(F.col("state") != "")
                 .groupBy("state").agg(F.count(F.lit(1)).alias("plays"),
                                       F.count_distinct("__u").alias("listeners")))
    total = p.agg(F.count(F.lit(1)).cast("double")).scalar()
    return per_state.select("state", "plays", "listeners",
                            F.try_divide(F.col("plays").cast("double"), total).alias("share"))


def level_changes_by_week(events: DataFrame) -> DataFrame:
    """Upgrades (free to paid) and downgrades (paid to free) per UTC week, with
    the users who upgraded; weeks start on Monday."""
    changes = user_level_changes(events)
    week = F.date_trunc("week", F.timestamp_millis("change_ts")).cast("date")
    up = (F.col("from_level") == "free") & (F.col("to_level") == "paid")
    down = (F.col("from_level") == "paid") & (F.col("to_level") == "free")
    return (changes.groupBy(week.alias("week_start"))
            .agg(F.count_if(up).alias("upgrades"), F.count_if(down).alias("downgrades"),
                 F.count_distinct(F.when(up, F.col("user_id"))).alias("upgrading_users")))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session level, how many sessions reach a play, then an upgrade page,
    then a submitted upgrade, in that order within the session.

    A session's level is that of its earliest row (least ts, item, level).
    The upgrade page counts when it comes at or after the session's first play,
    the submission when it comes at or after that upgrade page.  Each step is a
    minimum joined on the session, so no session's rows are gathered in one place.
    """
    rows = events.where(F.col("sessionId").isNotNull())

    def first_after(page: str, steps: DataFrame, before: str, name: str) -> DataFrame:
        return (rows.where(F.col("page") == page).select("sessionId", "ts")
                .join(steps.select("sessionId", before), "sessionId")
                .where(F.col("ts") >= F.col(before))
                .groupBy("sessionId").agg(F.min("ts").alias(name)))

    per = rows.groupBy("sessionId").agg(
        F.min(F.struct("ts", "itemInSession", "level"))["level"].alias("level"),
        F.min(F.when(F.col("page") == "NextSong", F.col("ts"))).alias("first_play"))
    upgrades = first_after("Upgrade", per, "first_play", "first_upgrade")
    done = first_after("Submit Upgrade", upgrades, "first_upgrade", "__done")
    funnel = per.join(upgrades, "sessionId", "left").join(done, "sessionId", "left")
    counted = funnel.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("first_play").alias("with_play"),
        F.count("first_upgrade").alias("with_upgrade_page"),
        F.count("__done").alias("with_upgrade"))
    sessions = F.col("sessions").cast("double")
    return counted.select(
        "level", "sessions", "with_play", "with_upgrade_page", "with_upgrade",
        F.try_divide(F.col("with_play").cast("double"), sessions).alias("play_share"),
        F.try_divide(F.col("with_upgrade").cast("double"), sessions).alias("upgrade_share"))


def late_file_report(events: DataFrame) -> DataFrame:
    """Per daily log file: rows, rows of earlier days, the largest delay in whole
    days, and rows of later days."""
    file_day = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    delay = F.datediff(file_day, _day("ts"))
    return (events.select("log_file", delay.alias("__d"))
            .groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("__d") > 0).alias("late_rows"),
                 F.coalesce(F.max(F.when(F.col("__d") > 0, F.col("__d"))), F.lit(0))
                 .cast("int").alias("max_days_late"),
                 F.count_if(F.col("__d") < 0).alias("early_rows")))


def approx_listeners_per_song(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct listeners per played title with exact play counts.

    HyperLogLog sketches (``hll_sketch_agg``) merge map-side, so a title
    played by most users costs a fixed-size sketch, not a set of ids.  Small
    counts are held exactly by the sketch's coupon list.
    """
    p = plays(events).where(F.col("song").isNotNull() & (F.col("userId") != ""))
    return (p.groupBy("song")
            .agg(F.hll_sketch_agg("userId", lg_k).alias("__sk"),
                 F.count(F.lit(1)).alias("plays"))
            .select("song", F.hll_sketch_estimate("__sk").cast("bigint").alias("listeners"),
                    "plays"))


def approx_play_length_quantiles(events: DataFrame,
                                 quantiles=QUARTILES,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 99th percentile of play length per level.

    ``percentile_approx`` keeps a mergeable summary per group; each returned
    length occurs in the data and its rank is within ``n / accuracy`` of the
    exact rank.
    """
    p = plays(events).where(F.col("length").isNotNull())
    agg = p.groupBy("level").agg(
        F.percentile_approx("length", list(quantiles), accuracy).alias("__v"),
        F.count(F.lit(1)).alias("plays"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select("level", F.explode(F.arrays_zip(qs.alias("q"), F.col("__v").alias("length")))
                      .alias("__z"), "plays") \
        .select("level", F.col("__z.q").alias("q"), F.col("__z.length").alias("length"), "plays")


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def catalog_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """How many plays each star design matches to the catalog, and its fact size.

    Plays are first reduced to one row per (song, artist, whole length) with a
    count, and the catalog to match counts per key, so fact sizes come from
    products of counts; no fan-out join is materialised.
    """
    p = (plays(events)
         .groupBy("song", "artist", whole_decimal("length").alias("__len"))
         .agg(F.count(F.lit(1)).alias("__n")))
    both = songs.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")) \
        .agg(F.count(F.lit(1)).alias("__w"))
    titles = songs.select("song_id", "title").distinct().groupBy(
        F.col("title").alias("song")).agg(F.count(F.lit(1)).alias("__s"))
    names = songs.select("artist_id", "artist_name").distinct().groupBy(
        F.col("artist_name").alias("artist")).agg(F.count(F.lit(1)).alias("__a"))
    whole = songs.select("song_id", "title", "artist_id", "artist_name",
                         whole_decimal("duration").alias("__len")).distinct() \
        .groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "__len") \
        .agg(F.count(F.lit(1)).alias("__d"))

    j = (p.join(both, ["song", "artist"], "left")
         .join(titles, ["song"], "left")
         .join(names, ["artist"], "left")
         .join(whole, ["song", "artist", "__len"], "left"))
    totals = j.agg(
        F.sum("__n").alias("plays"),
        F.sum(F.col("__n") * _zero_if_null("__w")).alias("w_rows"),
        F.sum(F.when(_zero_if_null("__w") > 0, F.col("__n")).otherwise(0)).alias("w_matched"),
        F.sum(F.col("__n") * _zero_if_null("__s") * _zero_if_null("__a")).alias("l_rows"),
        F.sum(F.when(_zero_if_null("__s") * _zero_if_null("__a") > 0, F.col("__n")).otherwise(0)).alias("l_matched"),
        F.sum(F.col("__n") * F.greatest(_zero_if_null("__d"), F.lit(1))).alias("d_rows"),
        F.sum(F.when(_zero_if_null("__d") > 0, F.col("__n")).otherwise(0)).alias("d_matched"))
    rows = F.explode(F.array(
        F.struct(F.lit("warehouse").alias("design"), F.col("w_rows").alias("fact_rows"),
                 F.col("w_matched").alias("matched_plays")),
        F.struct(F.lit("lake").alias("design"), F.col("l_rows").alias("fact_rows"),
                 F.col("l_matched").alias("matched_plays")),
        F.struct(F.lit("scheduled").alias("design"), F.col("d_rows").alias("fact_rows"),
                 F.col("d_matched").alias("matched_plays"))))
    out = totals.select(F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"), rows.alias("r"))
    return out.select("r.design", "plays", F.col("r.fact_rows").cast("bigint").alias("fact_rows"),
                      F.col("r.matched_plays").cast("bigint").alias("matched_plays"),
                      F.try_divide(F.col("r.matched_plays").cast("double"),
                                   F.col("plays").cast("double")).alias("match_rate"))


# ------------------------------------------------------------------ over stored tables

def _events(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return read_table(spark, root, "app_events")


def run_top_songs_by_plays(spark: SparkSession, root: str) -> DataFrame:
    return top_songs_by_plays(_events(spark, root))


def run_plays_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour_weekday(_events(spark, root))


def run_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(_events(spark, root))


def run_session_play_stats(spark: SparkSession, root: str) -> DataFrame:
    return session_play_stats(_events(spark, root))


def run_user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    return user_level_changes(_events(spark, root))


def run_listener_state_share(spark: SparkSession, root: str) -> DataFrame:
    return listener_state_share(_events(spark, root))


def run_level_changes_by_week(spark: SparkSession, root: str) -> DataFrame:
    return level_changes_by_week(_events(spark, root))


def run_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return session_funnel(_events(spark, root))


def run_late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return late_file_report(_events(spark, root))


def run_approx_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    return approx_listeners_per_song(_events(spark, root))


def run_approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_play_length_quantiles(_events(spark, root))


def run_catalog_match_rate(spark: SparkSession, root: str) -> DataFrame:
    return catalog_match_rate(_events(spark, root), read_table(spark, root, "song_files"))


# ------------------------------------------------------------------ DuckDB statements of the results

TOP_SONGS_BY_PLAYS_SQL = """
WITH g AS (
  SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
  FROM app_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song, artist
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song COLLATE "C" ASC, artist COLLATE "C" ASC NULLS FIRST) AS INTEGER) AS rank,
       song, artist, plays, listeners
FROM g ORDER BY rank LIMIT 20
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = """
WITH p AS (SELECT make_timestamp(ts * 1000) AS t, level FROM app_events WHERE page = 'NextSong')
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, level,
       count(*) AS plays
FROM p GROUP BY 1, 2, 3
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(DISTINCT NULLIF(userId, '')) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN NULLIF(userId, '') END) AS listeners,
       count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM app_events GROUP BY 1
"""

SESSION_PLAY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_events WHERE sessionId IS NOT NULL)
SELECT sessionId AS session_id, min(NULLIF(userId, '')) AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds,
       (max(ts) - min(ts)) / 1000.0 AS span_seconds
FROM d GROUP BY sessionId
"""

USER_LEVEL_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level FROM app_events WHERE userId <> ''),
l AS (SELECT userId, ts, level,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, level NULLS FIRST) AS prev FROM r)
SELECT userId AS user_id, ts AS change_ts, prev AS from_level, level AS to_level
FROM l WHERE prev IS NOT NULL AND level IS DISTINCT FROM prev
"""

LATE_FILE_REPORT_SQL = """
WITH d AS (SELECT log_file,
                  CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)
                  - CAST(make_timestamp(ts * 1000) AS DATE) AS dd FROM app_events)
SELECT log_file, count(*) AS rows, count(*) FILTER (WHERE dd > 0) AS late_rows,
       CAST(coalesce(max(dd) FILTER (WHERE dd > 0), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE dd < 0) AS early_rows
FROM d GROUP BY log_file
"""

CATALOG_MATCH_RATE_SQL = """
WITH p AS (SELECT *, CAST(trunc(length) AS DECIMAL(18,0)) AS len FROM app_events WHERE page = 'NextSong'),
n AS (SELECT count(*) AS plays FROM p),
w AS (SELECT count(*) AS fact_rows FROM p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name),
wm AS (SELECT count(*) AS m FROM p WHERE EXISTS (SELECT 1 FROM song_files s WHERE p.song = s.title AND p.artist = s.artist_name)),
ss AS (SELECT DISTINCT song_id, title FROM song_files),
aa AS (SELECT DISTINCT artist_id, artist_name FROM song_files),
l AS (SELECT count(*) AS fact_rows FROM p JOIN ss ON p.song = ss.title JOIN aa ON p.artist = aa.artist_name),
lm AS (SELECT count(*) AS m FROM p WHERE EXISTS (SELECT 1 FROM ss WHERE p.song = ss.title)
                                  AND EXISTS (SELECT 1 FROM aa WHERE p.artist = aa.artist_name)),
c AS (SELECT DISTINCT song_id, title, artist_id, artist_name, CAST(trunc(duration) AS DECIMAL(18,0)) AS dur FROM song_files),
d AS (SELECT count(*) AS fact_rows FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.len = c.dur),
dm AS (SELECT count(*) AS m FROM p WHERE EXISTS (SELECT 1 FROM c WHERE p.song = c.title AND p.artist = c.artist_name AND p.len = c.dur))
SELECT 'warehouse' AS design, n.plays, w.fact_rows, wm.m AS matched_plays, wm.m / n.plays AS match_rate FROM n, w, wm
UNION ALL SELECT 'lake', n.plays, l.fact_rows, lm.m, lm.m / n.plays FROM n, l, lm
UNION ALL SELECT 'scheduled', n.plays, d.fact_rows, dm.m, dm.m / n.plays FROM n, d, dm
"""

LISTENER_STATE_SHARE_SQL = r"""
WITH p AS (SELECT * FROM app_events WHERE page = 'NextSong'),
t AS (SELECT count(*) AS total FROM p),
s AS (SELECT unnest(string_split(trim(regexp_extract(location, ',([^,]*)$', 1)), '-')) AS state,
             NULLIF(userId, '') AS u
      FROM p WHERE contains(location, ','))
SELECT state, count(*) AS plays, count(DISTINCT u) AS listeners, count(*) / t.total AS share
FROM s, t WHERE state <> '' GROUP BY state, t.total
"""

LEVEL_CHANGES_BY_WEEK_SQL = r"""
WITH c AS (""" + USER_LEVEL_CHANGES_SQL + r""")
SELECT CAST(date_trunc('week', make_timestamp(change_ts * 1000)) AS DATE) AS week_start,
       count(*) FILTER (WHERE from_level = 'free' AND to_level = 'paid') AS upgrades,
       count(*) FILTER (WHERE from_level = 'paid' AND to_level = 'free') AS downgrades,
       count(DISTINCT CASE WHEN from_level = 'free' AND to_level = 'paid' THEN user_id END)
         AS upgrading_users
FROM c GROUP BY 1
"""

SESSION_FUNNEL_SQL = r"""
WITH r AS (SELECT * FROM app_events WHERE sessionId IS NOT NULL),
per AS (SELECT sessionId,
               arg_min(level, (ts, itemInSession, level)) AS level,
               min(ts) FILTER (WHERE page = 'NextSong') AS first_play
        FROM r GROUP BY sessionId),
ups AS (SELECT r.sessionId, min(r.ts) AS first_upgrade FROM r JOIN per USING (sessionId)
        WHERE r.page = 'Upgrade' AND r.ts >= per.first_play GROUP BY r.sessionId),
subs AS (SELECT DISTINCT r.sessionId FROM r JOIN ups USING (sessionId)
         WHERE r.page = 'Submit Upgrade' AND r.ts >= ups.first_upgrade)
SELECT per.level, count(*) AS sessions, count(per.first_play) AS with_play,
       count(ups.first_upgrade) AS with_upgrade_page, count(subs.sessionId) AS with_upgrade,
       count(per.first_play) / count(*) AS play_share,
       count(subs.sessionId) / count(*) AS upgrade_share
FROM per LEFT JOIN ups USING (sessionId) LEFT JOIN subs USING (sessionId)
GROUP BY per.level
"""
