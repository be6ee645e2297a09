"""Incremental loads over daily files: restarts resume, reruns add nothing,
late rows land on their own day."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.plans import scheduled
from starweave.sources.json_schema import json_tree_schema, observe_json_tree
from starweave.streaming import incremental
from starweave.streaming.late_catalog import MATCH, LateCatalogFact, load_late_catalog_songplays, matches

DAY_MS = 86_400_000
START = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC


def _event(day: int, minute: int, user: str, level: str, song: str | None, session: int,
           page: str = "NextSong", length: float = 200.4) -> dict:
    # Made-up listening events for the test.
    return {"artist": "Band" if song else None, "auth": "Logged In", "firstName": "Ann",
            "gender": "F", "itemInSession": minute, "lastName": "Lee",
            "length": length if song else None, "level": level, "location": "Town, ST",
            "method": "PUT", "page": page, "registration": 1.5e12, "sessionId": session,
            "song": song, "status": 200, "ts": START + day * DAY_MS + minute * 60_000,
            "userAgent": "agent", "userId": user}


def _write_day(root: str, day: int, rows: list[dict], order: int) -> str:
    name = f"2026-03-{day + 1:02d}"
    path = os.path.join(root, "2026", "03", f"{name}-events.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))
    return path


DAYS = {
    0: [_event(0, 1, "1", "free", "Song A", 10), _event(0, 2, "1", "free", "Song B", 10),
        _event(0, 3, "", "free", "Song A", 11)],
    1: [_event(1, 5, "2", "paid", "Song A", 20), _event(1, 6, "1", "paid", "Song A", 12),
        _event(1, 7, "2", "paid", None, 20, page="Home")],
    # Day 3's file carries a row from day 0, three days late.
    3: [_event(3, 1, "2", "paid", "Song B", 21), _event(0, 30, "3", "free", "Song A", 30)],
    4: [_event(4, 2, "3", "free", "Song B", 31)],
}


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_fact_resumes_and_reruns_add_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    logs, out, ckpt = f"{root}/logs", f"{root}/fact", f"{root}/ckpt"
    songs = spark.createDataFrame(
        [("S1", 1, "A1", None, None, None, "Band", "Song A", 200.9, 2000)],
        "song_id string, num_songs int, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, title string, "
        "duration double, year int")
    staged_songs = scheduled.stage_songs(songs)
    for order, day in enumerate([0, 1]):
        _write_day(logs, day, DAYS[day], order)
    incremental.load_incremental_songplays(spark, logs, staged_songs, out, ckpt)
    first = spark.read.parquet(out).count()
    for order, day in enumerate([3, 4], start=2):
        _write_day(logs, day, DAYS[day], order)
    incremental.load_incremental_songplays(spark, logs, staged_songs, out, ckpt)
    incremental.load_incremental_songplays(spark, logs, staged_songs, out, ckpt)  # nothing new
    all_rows = [r for d in DAYS.values() for r in d]
    text = spark.createDataFrame([{k: (None if v is None else str(v)) for k, v in r.items()}
                                  for r in all_rows])
    want = scheduled.scheduled_songplays(scheduled.stage_events(text), staged_songs)
    got = spark.read.parquet(out)
    assert first == 5
    assert _bag(got) == _bag(want)
    assert got.where(F.col("songid") == "S1").count() == 5  # Song A by Band, 200 s


def test_catalog_is_read_once_for_all_batches_of_a_run(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        reads.add(1)
        return title

    songs = spark.createDataFrame([("S1", "A1", "Band", "Song A", 200)],
                                  "song_id string, artist_id string, artist_name string, title string, "
                                  "duration int").withColumn("title", counted("title"))
    for order, day in enumerate(DAYS):
        _write_day(f"{tmp_path}/logs", day, DAYS[day], order)
    incremental.load_incremental_songplays(spark, f"{tmp_path}/logs", songs, f"{tmp_path}/fact",
                                           f"{tmp_path}/progress", files_per_batch=1)
    assert spark.read.parquet(f"{tmp_path}/fact").where("songid = 'S1'").count() == 5
    assert reads.value == 1


def test_daily_plays_count_late_rows_on_their_day(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    logs, partials, ckpt = f"{root}/logs", f"{root}/partials", f"{root}/ckpt"
    for order, day in enumerate([0, 1]):
        _write_day(logs, day, DAYS[day], order)
    incremental.run_daily_plays(spark, logs, partials, ckpt)
    for order, day in enumerate([3, 4], start=2):
        _write_day(logs, day, DAYS[day], order)
    incremental.run_daily_plays(spark, logs, partials, ckpt)
    incremental.run_daily_plays(spark, logs, partials, ckpt)
    got = {(str(r["play_date"]), r["level"]): (r["plays"], r["listeners"])
           for r in incremental.daily_plays_result(spark, partials).collect()}
    assert got == {("2026-03-01", "free"): (4, 2), ("2026-03-02", "paid"): (2, 2),
                   ("2026-03-04", "paid"): (1, 1), ("2026-03-05", "free"): (1, 1)}


def test_latest_level_takes_the_latest_play_whatever_the_file(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    logs, table, ckpt = f"{root}/logs", f"{root}/users", f"{root}/ckpt"
    for order, day in enumerate([0, 1]):
        _write_day(logs, day, DAYS[day], order)
    incremental.run_latest_level_upsert(spark, logs, table, ckpt)
    for order, day in enumerate([3, 4], start=2):
        _write_day(logs, day, DAYS[day], order)
    incremental.run_latest_level_upsert(spark, logs, table, ckpt)
    got = {r["user_id"]: (r["level"], r["last_play_ts"])
           for r in incremental.latest_users(spark, table).collect()}
    assert got == {1: ("paid", START + DAY_MS + 6 * 60_000),
                   2: ("paid", START + 3 * DAY_MS + 60_000),
                   3: ("free", START + 4 * DAY_MS + 2 * 60_000)}


def _write_songs(root: str, name: str, rows: list[tuple]) -> None:
    """Invented catalog files: (song_id, title, duration) rows of one artist."""
    os.makedirs(f"{root}/A/B", exist_ok=True)
    with open(f"{root}/A/B/{name}.json", "w", encoding="utf-8") as f:
        for song_id, title, duration in rows:
            f.write(json.dumps({"song_id": song_id, "title": title, "artist_id": "AR", "year": 0,
                                "num_songs": 1, "artist_name": "Band", "duration": duration}) + "\n")


SONGS = {"one": [("S1", "Song A", 200.9), ("S1", "Song A", 200.9)], "two": [("S2", "Song A", 200.1)],
         "three": [("S3", "Song B", 199.0), ("S1", "Song A", 200.2), ("S4", "Never", 200.0)]}


@pytest.mark.parametrize("order", ["0 1 3 4 | one | two three", "one two | 0 1 | 3 three | 4", "0 one | 1 two | 4 | three 3"])
def test_plays_get_their_song_whenever_its_file_comes(spark, tmp_path, order):
    logs, songs, fact, progress = (str(tmp_path / n) for n in ("logs", "songs", "fact", "progress"))
    for group in [*order.split("|"), "", ""]:
        for name in group.split():
            if name in SONGS:
                _write_songs(songs, name, SONGS[name])
            else:
                _write_day(logs, int(name), DAYS[int(name)] + DAYS[int(name)][:1], int(name))
        load_late_catalog_songplays(spark, logs, songs, fact, progress, files_per_batch=1)
    events = spark.read.schema(incremental.EVENTS_TEXT_SCHEMA).json(f"{logs}/*/*/*.json")
    expected = scheduled.scheduled_songplays(scheduled.stage_events(events),
                                             scheduled.read_staged_songs(spark, songs))
    assert _bag(LateCatalogFact(spark, fact).songplays()) == _bag(expected)


def test_one_join_places_plays_with_and_without_a_song(spark):
    names = ", ".join(f"{c} string" for c in MATCH)
    plays = spark.createDataFrame([(1, "Song A", "Band", "200"), (2, "Song B", "Band", "200")], f"play int, {names}")
    songs = spark.createDataFrame([("S1", "A1", "Song A", "Band", "200"), ("S2", "A1", "Song A", "Band", "200")],
                                  f"songid string, artistid string, {names}")
    placed = matches(plays, songs, "left").select("play", "songid", "first")
    assert _bag(placed) == Counter([(1, "S1", True), (1, "S2", False), (2, None, None)])


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    logs, songs, fact, progress = (str(tmp_path / n) for n in ("logs", "songs", "fact", "progress"))
    _write_day(logs, 0, DAYS[0], 0)
    load_late_catalog_songplays(spark, logs, songs, fact, progress)
    _write_songs(songs, "one", SONGS["one"])
    load_late_catalog_songplays(spark, logs, songs, fact, progress)
    before = _bag(LateCatalogFact(spark, fact).songplays())
    os.remove(f"{progress}/commits/1")
    for name in os.listdir(f"{progress}/commits"):
        if name.startswith(".1."):
            os.remove(f"{progress}/commits/{name}")
    load_late_catalog_songplays(spark, logs, songs, fact, progress)
    assert _bag(LateCatalogFact(spark, fact).songplays()) == before


def test_schema_of_a_growing_tree(spark, tmp_path):
    lines = [['{"a": 1, "b": "x", "c": 2.0}', '{"a": 1.5, "b": 2, "A": null}', ""],
             ['{"a": 3, "d": true, "c": 1e3}', "{}"], ['{"e": [1]}']]
    store, progress = str(tmp_path / "store"), str(tmp_path / "progress")
    for i, rows in enumerate([*lines, None]):
        if rows:
            (tmp_path / "tree").mkdir(exist_ok=True)
            (tmp_path / "tree" / f"{i}.json").write_text("\n".join(rows), encoding="utf-8")
        observe_json_tree(spark, f"{tmp_path}/tree/*.json", store, progress)
    assert _bag(json_tree_schema(spark, store)) == Counter([
        ("a", "double", 0, 1, 2, 2), ("b", "string", 1, 0, 1, 3), ("c", "bigint", 0, 0, 2, 3),
        ("d", "string", 1, 0, 0, 4), ("e", "string", 1, 0, 0, 4)])
