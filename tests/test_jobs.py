"""Whole jobs over small raw-file trees built by the tests, and plan checks."""

from __future__ import annotations

import contextlib
import io
import json
import os
import tempfile
import uuid

import pytest

from starweave.plans import activity, arrivals, keyed, scheduled, warehouse
from starweave.sources.files import scan_csv_dir

# A made-up listening event for the tests.
EVENT = {"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F",
         "itemInSession": 0, "lastName": "Lee", "length": 200.4, "level": "free",
         "location": "Town, ST", "method": "PUT", "page": "NextSong",
         "registration": 1.5e12, "sessionId": 7, "song": "Song A", "status": 200,
         "ts": 1_772_323_200_000, "userAgent": "agent", "userId": "1"}


def _json_day(root: str, day: str, rows: list[dict]) -> None:
    y, m, _ = day.split("-")
    os.makedirs(f"{root}/{y}/{m}", exist_ok=True)
    with open(f"{root}/{y}/{m}/{day}-events.json", "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def test_missing_run_date_raises_before_staging_is_emptied(spark):
    root = tempfile.mkdtemp(prefix="days-")
    logs = f"{root}/log_data"
    _json_day(logs, "2026-03-01", [EVENT, {**EVENT, "itemInSession": 1}])
    # Numbers written as strings and a long in exponent form still stage.
    _json_day(logs, "2026-03-02", [{**EVENT, "ts": "1772409600000", "registration": "1.5E+12",
                                    "sessionId": "8"}])
    db = "t_" + uuid.uuid4().hex[:8]
    staged = scheduled.run_stage_events_files(spark, logs, db, f"{root}/db",
                                              run_dates=["2026-03-01"])
    assert staged.count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scheduled.run_stage_events_files(spark, logs, db, f"{root}/db",
                                         run_dates=["2026-03-01", "2026-03-05"])
    assert spark.table(f"{db}.staging_events").count() == 2
    both = scheduled.run_stage_events_files(spark, logs, db, f"{root}/db",
                                            run_dates=["2026-03-01", "2026-03-02"])
    row = both.where("sessionid = 8").collect()[0]
    assert (row["ts"], row["registration"], row["userid"]) == (1772409600000, 1500000000000, 1)


def test_csv_tree_reads_every_nested_file(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    header = '"artist","song","length","sessionId","itemInSession","userId","ts"\n'
    files = {
        "a/2026-03-01.csv": header + '"Band","Title, with comma",200.4,7,0,"1",1\n',
        "b/c/2026-03-02.csv": header + '"Band","Say ""hi""",100.0,7,1,"",2\n'
                                      '"Band","Two\nlines",50.0,8,0,"2",3\n',
        "b/header-only.csv": header,
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w", encoding="utf-8") as f:
            f.write(text)
    got = sorted((r["song"], r["userId"]) for r in scan_csv_dir(spark, root).collect())
    assert got == [("Say \"hi\"", None), ("Title, with comma", "1"), ("Two\nlines", "2")]


def test_keyed_job_reruns_to_the_same_tables(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    header = ",".join(f'"{k}"' for k in EVENT) + "\n"

    def line(**kw):
        r = {**EVENT, **kw}
        return ",".join('"' + str(v).replace('"', '""') + '"' for v in r.values()) + "\n"
    os.makedirs(f"{root}/2026/03", exist_ok=True)
    with open(f"{root}/2026/03/2026-03-01-events.csv", "w", encoding="utf-8") as f:
        f.write(header + line() + line(ts=EVENT["ts"] + 5, song="Song B") + line(userId="2"))
    with open(f"{root}/2026/03/2026-03-02-events.csv", "w", encoding="utf-8") as f:
        f.write(header + line(sessionId=9, itemInSession=3, artist=""))
    db, loc = "k_" + uuid.uuid4().hex[:8], tempfile.mkdtemp(prefix="keyspace-")
    first = {r[0]: r[1] for r in keyed.run_keyed_load(spark, root, db, loc).collect()}
    second = {r[0]: r[1] for r in keyed.run_keyed_load(spark, root, db, loc).collect()}
    assert first == second == {"sessions": 1, "user_sessions": 2, "song_listeners": 3}
    # The later row wins the (session, item) key.
    assert spark.table(f"{db}.sessions").collect()[0]["song_title"] == "Song B"


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", [
    activity.run_top_songs_by_plays, activity.run_daily_active_users,
    activity.run_session_play_stats, activity.run_user_level_changes,
    activity.run_catalog_match_rate, activity.run_approx_listeners_per_song,
    warehouse.run_dense_songplay_keys, warehouse.run_artist_play_counts,
    scheduled.run_check_key_nulls, keyed.run_lookup_song_listeners,
    arrivals.run_clean_arrivals, arrivals.run_state_summary, arrivals.run_check_foreign_keys,
], ids=lambda f: f.__name__)
def test_plans_stay_in_the_jvm_and_avoid_cross_products(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    assert "PushedFilters" in plan or "Scan" in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/app_events.parquet")
    plan = _plan(scheduled.scheduled_users(scheduled.stage_events(events)))
    assert "EqualTo(page,NextSong)" in plan
    scan = plan[plan.index("Scan parquet"):]
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "userAgent" not in read_schema and "registration" not in read_schema


def test_dense_key_window_over_the_fact_is_partitioned(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/app_events.parquet")
    songs = spark.read.parquet(f"{sf0001}/song_files.parquet")
    plan = _plan(warehouse.dense_songplay_keys(events, songs))
    # The window over fact rows is partitioned by (day, second); only the
    # running sum over per-day totals has no partition.
    windows = [ln for ln in plan.splitlines() if ln.startswith("Arguments:") and "__cw" in ln]
    assert windows and all("__lvl1" in w for w in windows)


def _song_tree(root: str, rows: list[dict]) -> None:
    os.makedirs(f"{root}/A/B", exist_ok=True)
    with open(f"{root}/A/B/songs.json", "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


SONG = {"song_id": "S1", "num_songs": 1, "artist_id": "A1", "artist_latitude": 45.9,
        "artist_longitude": -73.2, "artist_location": "Town", "artist_name": "Band",
        "title": "Song A", "duration": 200.9, "year": 2001}


def test_scheduled_job_appends_the_fact_and_replaces_dimensions(spark):
    from starweave.operators.quality import DataQualityError
    root = tempfile.mkdtemp(prefix="sched-")
    logs, songs = f"{root}/log_data", f"{root}/song_data"
    _json_day(logs, "2026-03-01", [EVENT, {**EVENT, "itemInSession": 1, "ts": EVENT["ts"] + 1500,
                                           "song": "Song B"},
                                   {**EVENT, "page": "Home", "song": None, "artist": None}])
    _song_tree(songs, [SONG, SONG])
    db, loc = "s_" + uuid.uuid4().hex[:8], tempfile.mkdtemp(prefix="sched-db-")
    first = {r[0]: r[1] for r in scheduled.run_scheduled_load(spark, logs, songs, db, loc).collect()}
    assert first == {"staging_events": 3, "staging_songs": 2, "songplays": 2, "users": 1,
                     "songs": 1, "artists": 1, "time": 2}
    second = {r[0]: r[1] for r in scheduled.run_scheduled_load(spark, logs, songs, db, loc).collect()}
    assert second == {**first, "songplays": 4, "time": 4}
    fact = spark.table(f"{db}.songplays").where("songid = 'S1'").collect()
    assert len(fact) == 2 and fact[0]["playid"] is not None
    artist = spark.table(f"{db}.artists").collect()[0]
    assert (int(artist["latitude"]), int(artist["longitude"])) == (45, -73)

    # A play without a session has no key: the run loads, reports, then fails.
    _json_day(logs, "2026-03-02", [{**EVENT, "sessionId": None, "ts": EVENT["ts"] + 86_400_000}])
    with pytest.raises(DataQualityError, match="null_playid"):
        scheduled.run_scheduled_load(spark, logs, songs, db, loc)


def test_delimited_lists_and_numbered_lines(spark):
    from starweave.sources.files import numbered_lines, scan_delimited
    root = tempfile.mkdtemp(prefix="lists-")
    with open(f"{root}/states.csv", "w", encoding="utf-8") as f:
        f.write("Name-Code\nNorth Land-NL\nSouth Land-SL\n")
    with open(f"{root}/countries.tsv", "w", encoding="utf-8") as f:
        f.write("Country\tAlpha2Code\nNamibia\tNA\nNowhere (the)\t\n")
    with open(f"{root}/labels.txt", "w", encoding="utf-8") as f:
        f.write("value i94cntyl\n  1 = 'ONE'\n\n  2 = 'TWO'\n")
    states = sorted(map(tuple, scan_delimited(spark, f"{root}/states.csv", "-").collect()))
    assert states == [("North Land", "NL"), ("South Land", "SL")]
    countries = sorted(map(tuple, scan_delimited(spark, f"{root}/countries.tsv", "\t").collect()),
                       key=str)
    assert countries == [("Namibia", "NA"), ("Nowhere (the)", None)]  # 'NA' stays text
    lines = numbered_lines(spark, f"{root}/labels.txt")
    assert sorted(map(tuple, arrivals.parse_value_labels(lines).collect())) == [("ONE", 1)]
    assert lines.where("line_no = 2").collect()[0]["line"] == "  1 = 'ONE'"


def test_rounded_staging_treats_plays_and_songs_alike(spark):
    events = spark.createDataFrame([("NextSong", "T", "N", 200.7)], "page string, song string, artist string, length double")
    events = events.selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in (
        "auth", "firstName", "gender", "itemInSession", "lastName", "level", "location", "method",
        "registration", "sessionId", "status", "ts", "userAgent", "userId")])
    songs = spark.createDataFrame([("S", "A", "N", "T", 200.7)],
                                  "song_id string, artist_id string, artist_name string, title string, duration double")
    songs = songs.selectExpr("*", *[f"CAST(NULL AS STRING) AS {c}" for c in (
        "num_songs", "artist_latitude", "artist_longitude", "artist_location", "year")])
    for rounded in (False, True):
        fact = scheduled.scheduled_songplays(scheduled.stage_events(events),
                                             scheduled.stage_songs(songs, rounded), rounded)
        assert [r.songid for r in fact.collect()] == ["S"]


def _song_rows(spark, count: int):
    return spark.range(count).selectExpr(
        "concat('S', id) AS song_id", "1 AS num_songs", "concat('A', id) AS artist_id",
        "1.5D AS artist_latitude", "2.5D AS artist_longitude", "'Town' AS artist_location",
        "concat('Band ', id) AS artist_name", "concat('Song ', id) AS title", "9.5D AS duration",
        "CAST(1990 + id % 3 AS INT) AS year")


def _writing_tasks(folder: str) -> set[str]:
    """Numbers of the tasks that wrote the files under a folder."""
    return {f.split("-")[1] for _, _, files in os.walk(folder) for f in files if f.startswith("part-")}
