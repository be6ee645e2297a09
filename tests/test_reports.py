"""Results worked out by hand, for reports and for inputs that once lost rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest

from starweave.functions import columns as C
from starweave.functions.keys import key_identity
from starweave.operators import loads
from starweave.operators.loads import TableSpec
from starweave.operators.quality import constraint_report
from starweave.plans import activity, arrivals, keyed, matching, scheduled, stays, warehouse
from tests.compare import assert_same_bag
from tests.conftest import data_root, duck
from tests.test_jobs import EVENT, SONG, _json_day, _song_tree
from tests.test_streaming import DAYS, _write_day

DAY_ZERO = dt.date(1960, 1, 1)


def days(text: str | None) -> float | None:
    return text and float((dt.date.fromisoformat(text) - DAY_ZERO).days)


def test_truncation_does_not_round(spark):
    rows = spark.createDataFrame([(200.9999999, "200.9999999"), (-6.9999999, "-6.9999999"),
                                  (2.5, "2.5E0"), (None, "x")], "d double, t string")
    found = rows.select(C.whole_decimal("d"), C.whole_decimal("t"), C.whole_decimal("t", rounded=True),
                        C.text_to_long("t")).collect()
    assert [tuple(None if v is None else int(v) for v in r) for r in found] == [
        (200, 200, 201, 200), (-6, -6, -7, -6), (2, 2, 3, 2), (None,) * 4]


def test_nested_song_folders_are_loaded(spark):
    root = tempfile.mkdtemp(prefix="nested-")
    _json_day(f"{root}/logs", "2026-03-01", [EVENT])
    _song_tree(f"{root}/songs/A/B/C", [SONG])
    counts = dict(warehouse.run_warehouse_load(spark, f"{root}/logs", f"{root}/songs",
                                               "w_" + uuid.uuid4().hex[:8], f"{root}/db").collect())
    assert (counts["staging_songs"], counts["songplays"]) == (1, 1)


def test_no_run_dates_is_an_error(spark):
    with pytest.raises(ValueError, match="at least one run date"):
        scheduled.read_staged_events(spark, "/nowhere", run_dates=[])


def test_files_and_days_that_arrive_weeks_late_count(spark):
    from starweave.streaming import incremental
    root = tempfile.mkdtemp(prefix="late-")
    logs, partials, ckpt = f"{root}/logs", f"{root}/partials", f"{root}/ckpt"
    _write_day(logs, 25, [{**DAYS[4][0], "ts": DAYS[4][0]["ts"] + 21 * 86_400_000}], 0)
    incremental.run_daily_plays(spark, logs, partials, ckpt)
    _write_day(logs, 0, DAYS[0], -40 * 86_400)  # older than the file before by 40 days
    incremental.run_daily_plays(spark, logs, partials, ckpt)
    found = {str(r.play_date): r.plays for r in incremental.daily_plays_result(spark, partials).collect()}
    assert found == {"2026-03-26": 1, "2026-03-01": 3}


def test_column_names_come_from_the_tables(spark):
    root = tempfile.mkdtemp(prefix="names-")
    for name in ("city_demographics", "temperature_readings"):
        spark.createDataFrame([(1, 2)], "some_Name int, `some name` int").write.parquet(f"{root}/{name}.parquet")
    found = arrivals.run_normalize_column_names(spark, root).where("table = 'city_demographics'").collect()
    assert [(r.original, r.normalized, r.collides) for r in found] == [
        ("some_Name", "SomeName", True), ("some name", "SomeName", True)]


def test_dense_keys_of_repeated_rows(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr("starweave.functions.keys.COPY_BLOCK", 3)
    rows = spark.createDataFrame([(1,)] * 10 + [(2,)] * 4 + [(None,)], "x int")
    found = key_identity(rows, [F.col("x").asc_nulls_first()], [F.coalesce("x", F.lit(0))]).collect()
    assert sorted((r.id, r.x) for r in found) == [(1, None)] + [(i, 1) for i in range(2, 12)] + [
        (i, 2) for i in range(12, 16)]


def test_null_keys_count_as_one_value(spark):
    spec = TableSpec("t", "k int", not_null=("k",), key=("k",))
    table = spark.createDataFrame([(1,), (1,), (None,), (None,), (None,)], "k int")
    found = {r.rule: r.violations for r in constraint_report({"t": (table, spec)}).collect()}
    assert found == {"not_null": 3, "primary_key": 3}


def test_loads_take_the_text_of_a_query(spark):
    database, spec = "q_" + uuid.uuid4().hex[:8], TableSpec("t", "a int, b string")
    loads.reset_tables(spark, database, tempfile.mkdtemp(prefix="sql-"), [spec])
    for _ in range(2):
        loads.load_fact("SELECT '7' AS x, 1 AS y", f"{database}.t", spec)
    assert [tuple(r) for r in spark.table(f"{database}.t").collect()] == [(7, "1")] * 2
    loads.load_dimension("SELECT 1, 'z'", f"{database}.t", spec)
    assert [tuple(r) for r in spark.table(f"{database}.t").collect()] == [(1, "z")]
    with pytest.raises(ValueError, match="unknown load mode"):
        loads.load_dimension("SELECT 1, 'z'", f"{database}.t", spec, "merge")


def test_staging_follows_the_path_list(spark):
    root, database = tempfile.mkdtemp(prefix="paths-"), "p_" + uuid.uuid4().hex[:8]
    _json_day(f"{root}/logs", "2026-03-01", [EVENT])
    paths = list(scheduled.EVENT_JSON_PATHS)
    paths[0], paths[13] = paths[13], "$.nothing"

    def stage(listed: list[str]):
        scheduled.write_path_list(spark, f"{root}/list", listed)
        return scheduled.run_stage_events_by_paths(spark, f"{root}/logs", database, f"{root}/db",
                                                   f"{root}/list")

    row = stage(paths).first()
    assert (row.artist, row.song, row.userid) == (EVENT["song"], None, 1)
    with pytest.raises(ValueError, match="same length"):
        stage(paths[1:])
    assert spark.table(f"{database}.staging_events").count() == 1


def test_failed_rules_are_in_the_stored_report(spark, odd):
    report = {r.check: r.passed for r in scheduled.run_check_scalar_rules(spark, odd).collect()}
    assert report == {"users_count": True, "null_playid": False}


def test_lookup_filters_the_log_before_grouping(spark, sf0001):
    plan = keyed.run_lookup_session_item(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(sessionId" in plan


def test_presence_and_overstays_by_hand(spark):
    records = spark.createDataFrame(
        [(days("2015-12-30"), days("2016-01-02"), "01012016", "B2"), (days("2016-01-01"), None, "D/S", "B2"),
         (days("2016-01-02"), days("2016-01-01"), "13992016", "B2"),
         (days("2016-01-02"), days("2016-01-02"), "01052016", "B2"), (days("2016-01-01"), None, "01052016", "B1")],
        "arrdate double, depdate double, dtaddto string, visatype string")
    found = [(r.Day, r.arrivals, r.departures, r.present)
             for r in stays.daily_presence(records, "2016-01-01", "2016-01-03").orderBy("Date").collect()]
    assert found == [(1, 2, 1, 3), (2, 2, 2, 4), (3, 0, 0, 2)]
    visas = {r[0]: tuple(r)[1:] for r in stays.overstays_by_visa(records).collect()}
    assert visas == {"B2": (4, 1, 1, 1, 1, 0, 1.0), "B1": (1, 0, 0, 0, 0, 1, None)}


def test_median_stay_by_citizenship(spark):
    records = spark.createDataFrame(
        [(1.0, days("2016-04-01"), days("2016-04-03")), (1.0, days("2016-04-09"), days("2016-04-14")),
         (1.0, days("2016-04-09"), days("2016-04-01")), (9.0, days("2016-05-01"), None)],
        "i94cit double, arrdate double, depdate double")
    crosswalk = spark.createDataFrame([("X", "XXX", 1), ("X2", "XXX", 1), ("Y", "YYY", None)],
                                      "country string, alpha3 string, i94_code int")
    found = {tuple(r) for r in stays.arrivals_by_citizenship_month(records, crosswalk).collect()}
    assert found == {("XXX", 2016, 4, 3, 2, 3.5), (None, 2016, 5, 1, 0, None)}


def test_wrongly_decoded_plays_find_their_song(spark):
    wrong = "Café".encode().decode("latin-1")
    events = spark.createDataFrame(
        [("NextSong", wrong, "Band"), ("NextSong", wrong, "Band"), ("NextSong", "Café", "Band"),
         ("NextSong", "é", "Band"), ("NextSong", "日本", None), ("Home", wrong, "Band")],
        "page string, song string, artist string")
    songs = spark.createDataFrame([("S1", "Café", "Band"), ("S1", "Café", "Band"), ("S2", "Tea", "Band")],
                                  "song_id string, title string, artist_name string")
    found = [tuple(r) for r in matching.misencoded_play_matches(events, songs).collect()]
    assert found == [(wrong, "Band", "S1", "Café", "Band", 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("run", "sql"), [
    (stays.run_daily_presence, stays.DAILY_PRESENCE_SQL),
    (stays.run_overstays_by_visa, stays.OVERSTAYS_BY_VISA_SQL),
    (matching.run_weekly_listener_retention, matching.WEEKLY_LISTENER_RETENTION_SQL),
    (matching.run_staging_rounding_impact, matching.STAGING_ROUNDING_IMPACT_SQL),
], ids=lambda p: getattr(p, "__name__", ""))
def test_report_matches_statement(spark, folder, run, sql):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert_same_bag(run(spark, root), duck(root), sql)


def test_session_funnel_gathers_no_times_of_a_session(spark):
    from starweave.plans.activity import session_funnel
    rows = [(1, t, t, "free", page) for t, page in enumerate(
        ["Upgrade", "NextSong", "Submit Upgrade", "Upgrade", "Submit Upgrade"])]
    rows += [(2, 1, 1, "free", "Upgrade"), (2, 2, 2, "free", "NextSong")]
    funnel = session_funnel(spark.createDataFrame(
        rows, "sessionId long, ts long, itemInSession int, level string, page string"))
    assert [tuple(r)[:5] for r in funnel.collect()] == [("free", 2, 2, 1, 1)]
    assert "collect_" not in funnel._jdf.queryExecution().toString()


def test_sessions_are_told_apart_without_long_texts(spark, odd):
    events = spark.read.parquet(f"{odd}/app_events.parquet")
    plan = activity.session_play_stats(events)._jdf.queryExecution().executedPlan().toString()
    assert not any("userAgent" in line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line)


def test_rows_that_differ_only_in_where_a_value_is_missing_are_two_events(spark):
    # Made-up log rows; the last one repeats the first.
    rows = [(1, "7", "NextSong", 2.5, 1000, "x", None), (1, "7", "NextSong", 2.5, 1000, None, "x"),
            (1, "7", "NextSong", 2.5, 1000, "x", None)]
    events = spark.createDataFrame(rows, "sessionId bigint, userId string, page string, length double, ts bigint, "
                                         "artist string, song string")
    assert [tuple(r) for r in activity.session_play_stats(events).collect()] == [(1, "7", 2, 2, 5.0, 0.0)]
