"""Loads month by month against whole rebuilds."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.operators.loads import read_stored
from starweave.plans import event_log, monthly, stays
from starweave.plans.music import read_events, read_songs
from starweave.plans.warehouse import matched_plays
from tests.compare import assert_same_bag
from tests.conftest import data_root, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_match_statements(spark, folder):
    root = os.path.join(data_root(), folder)
    for run, sql in ((monthly.run_arrivals_to_date, monthly.ARRIVALS_TO_DATE_SQL),
                     (event_log.run_event_log_by_day, event_log.EVENT_LOG_BY_DAY_SQL),
                     (stays.run_overstays_by_month, stays.OVERSTAYS_BY_MONTH_SQL)):
        assert assert_same_bag(run(spark, root), duck(root), sql)


def test_adding_a_month_again_changes_nothing(spark, tmp_path):
    schema = "visatype string, arrdate double, depdate double"
    first = spark.createDataFrame([("A", 1.0, 3.0), ("A", 5.0, 4.0), (None, 1.0, None)], schema)
    second = spark.createDataFrame([("A", 1.0, 10.0), ("B", 2.0, 2.0)], schema)
    for records, month in ((first, 11), (second, 12), (second, 12)):
        monthly.add_arrivals(spark, records, 2015, month, str(tmp_path))
    found = monthly.to_date(read_stored(spark, str(tmp_path), monthly.STAYS)).collect()
    assert {tuple(r)[1:] for r in found} == {
        (11, "A", 2, 1, 2.0, 2, 2), (11, None, 1, 0, None, None, None),
        (12, "A", 3, 2, 5.5, 2, 9), (12, "B", 1, 1, 0.0, 0, 0), (12, None, 1, 0, None, None, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_keys_last_over_loads(spark, folder, tmp_path):
    root = os.path.join(data_root(), folder)
    rows = monthly.run_stable_songplay_keys(spark, root).collect()
    events, songs = read_events(spark, root), read_songs(spark, root)
    assert Counter(tuple(r)[2:] for r in rows) == Counter(map(tuple, matched_plays(events, songs).collect()))
    assert sorted(r.songplay_id for r in rows) == list(range(len(rows)))
    ranges = {n: [r.songplay_id for r in rows if r.load == n] for n in {r.load for r in rows}}
    assert len(ranges) > 1 and all(max(ranges[n]) < min(ranges[n + 1]) for n in ranges if n + 1 in ranges)

    months = sorted(r[0] for r in events.select(monthly.log_month()).distinct().collect())
    monthly.load_songplays(spark, events.where(monthly.log_month() == months[0]), songs, str(tmp_path))
    before = {tuple(r) for r in read_stored(spark, str(tmp_path), monthly.SONGPLAYS).collect()}
    monthly.load_songplays(spark, events, songs, str(tmp_path))
    after = {tuple(r) for r in read_stored(spark, str(tmp_path), monthly.SONGPLAYS).collect()}
    assert before < after and len(after) == len(rows)


def test_a_new_file_rewrites_only_its_days(spark, odd, tmp_path):
    events, path = read_events(spark, odd), str(tmp_path / "log")
    first, second = (f"log_data/2026/{d}-events.json" for d in ("03/2026-03-10", "04/2026-04-20"))
    event_log.add_log_files(spark, events.where(F.col("log_file") == first), path)
    files = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part")}
    event_log.add_log_files(spark, events.where(F.col("log_file") == second), path)
    after = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part")}
    assert files < after
    rows = read_stored(spark, path, event_log.EVENT_LOG).agg(F.sum(F.size("files"))).first()[0]
    assert rows == events.where(F.col("log_file").isin(first, second)).distinct().count()


def test_whole_events_are_moved_once(spark, odd):
    rows = read_events(spark, odd).withColumns({
        "event_date": F.to_date(F.timestamp_millis("ts")), "day": event_log.file_day(), "copies": F.lit(1)})
    plan = event_log.one_row_per_event(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
