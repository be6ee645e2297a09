"""Operators on small hand-built rows, each checked against a brute-force answer."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from starweave.functions import columns as C
from starweave.functions.keys import key_hash, key_identity
from starweave.operators import loads
from starweave.operators.clean import column_name_report, normalize_column_name
from starweave.operators.quality import (DataQualityError, ScalarRule, check_scalar,
                                         constraint_report, foreign_key_report,
                                         raise_on_failure)
from starweave.operators.reshape import latest_per_key, upsert_keyed
from starweave.plans import activity, arrivals


def test_key_identity_is_dense_ordered_and_repeatable(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        t = base + dt.timedelta(seconds=rng.randrange(3 * 86400) // 600 * 600)
        rows.append((t, rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None])))
    rows += rows[:20]  # exact repeats
    df = spark.createDataFrame(rows, "t timestamp, s bigint, x string")
    order = [F.col("t"), F.col("s").asc_nulls_first(), F.col("x").asc_nulls_first()]
    keyed = key_identity(df, order, [F.to_date("t"), F.col("t")], name="id")
    got = sorted((r["id"], r["t"], r["s"], r["x"]) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))

    def sort_key(r):
        return (r[0], r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")
    assert [g[1:] for g in got] == sorted([tuple(r) for r in rows], key=sort_key)

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted((r["id"], r["t"], r["s"], r["x"])
                       for r in key_identity(df.repartition(5), order,
                                             [F.to_date("t"), F.col("t")], name="id").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == got


def _level_changes_brute(rows):
    by_user = {}
    for user, ts, level in set((r[0], r[1], r[2]) for r in rows if r[0] != ""):
        by_user.setdefault(user, []).append((ts, level))
    out = set()
    for user, seq in by_user.items():
        seq.sort()
        for (t0, l0), (t1, l1) in zip(seq, seq[1:]):
            if l0 != l1:
                out.add((user, t1, l0, l1))
    return out


def test_user_level_changes_matches_a_plain_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        user = rng.choice(["1", "2", "77", "77", "77", ""])
        rows.append((user, 1_000_000 + rng.randrange(50) * 997, rng.choice(["free", "paid"])))
    rows += [("5", 10, "paid"), ("5", 10, "free"), ("5", 10, "free")]  # equal times
    df = spark.createDataFrame(rows, "userId string, ts bigint, level string")
    # Tiny buckets force many bucket boundaries.
    got = {tuple(r) for r in activity.user_level_changes(df, bucket_ms=3000).collect()}
    assert got == _level_changes_brute(rows)
    assert ("5", 10, "free", "paid") in got


def test_upsert_batch_wins_and_rerun_changes_nothing(spark):
    stored = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "s bigint, i int, v string")
    batch = spark.createDataFrame([(1, 2, "B"), (3, 1, "D")], "s bigint, i int, v string")
    once = upsert_keyed(stored, batch, ["s", "i"])
    assert sorted(map(tuple, once.collect())) == [(1, 1, "a"), (1, 2, "B"), (2, 1, "c"),
                                                   (3, 1, "D")]
    twice = upsert_keyed(once, batch, ["s", "i"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("op,value,expected,passed", [
    ("==", 5, 5, True), ("==", 5, 6, False), ("!=", 5, 6, True), ("!=", 5, 5, False),
    (">", 5, 4, True), (">", 5, 5, False), (">=", 5, 5, True), (">=", 4, 5, False),
    ("<", 4, 5, True), ("<", 5, 5, False), ("<=", 5, 5, True), ("<=", 6, 5, False),
])
def test_scalar_comparators_at_boundaries(spark, op, value, expected, passed):
    q = spark.createDataFrame([(value,)], "n bigint")
    report = check_scalar(spark, [ScalarRule("r", q, op, expected)]).collect()[0]
    assert report["passed"] is passed
    assert report["observed"] == str(value) and report["expected"] == str(expected)


def test_scalar_rules_fail_on_empty_or_null_and_reject_unknown_ops(spark):
    empty = spark.createDataFrame([], "n bigint")
    null = spark.createDataFrame([(None,)], "n bigint")
    report = check_scalar(spark, [ScalarRule("empty", empty, "!=", 1),
                                  ScalarRule("null", null, "!=", 1)])
    assert [r["passed"] for r in report.collect()] == [False, False]
    with pytest.raises(DataQualityError):
        raise_on_failure(report)
    with pytest.raises(ValueError):
        check_scalar(spark, [ScalarRule("typo", empty, "=>", 1)])


def test_constraint_report_counts_each_rule(spark):
    spec = loads.TableSpec("t", "k int, name string", not_null=("k",), key=("k",),
                           max_length=3)
    df = spark.createDataFrame([(1, "abc"), (1, "abcd"), (None, "é" * 3), (2, None)],
                               "k int, name string")
    got = {(r["column"], r["rule"]): (r["violations"], r["blocking"])
           for r in constraint_report({"t": (df, spec)}).collect()}
    assert got[("k", "not_null")] == (1, True)
    assert got[("name", "max_length_3")] == (1, True)  # characters, not bytes
    assert got[("k", "primary_key")] == (1, False)


def test_foreign_key_report_ignores_nulls(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("z",)], "c string")
    dim = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    r = foreign_key_report(fact, "c", dim, "k", "c->d.k").collect()[0]
    assert (r["orphan_values"], r["orphan_rows"], r["passed"]) == (1, 1, False)


def test_load_modes_are_checked(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        loads.load_table(df, "nowhere", loads.TableSpec("t", "a int"), "delete_load")


@pytest.mark.parametrize("name,expected", [
    ("StateCode", "Statecode"), ("Foreign-born", "ForeignBorn"), ("median age", "MedianAge"),
    ("dt", "Dt"), ("Number of Veterans", "NumberOfVeterans"), ("x1y", "X1Y"), ("a$b", "A$B"),
])
def test_normalize_column_name(name, expected):
    assert normalize_column_name(name) == expected


def test_column_name_report_flags_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)],
                               "`State Code` int, state_code int, StateCode int, City int")
    rows = {r["original"]: (r["normalized"], r["collides"])
            for r in column_name_report(spark, {"t": df}).collect()}
    assert rows == {"State Code": ("StateCode", True), "state_code": ("StateCode", True),
                    "StateCode": ("Statecode", False), "City": ("City", False)}


def test_column_expressions(spark):
    df = spark.createDataFrame(
        [(200.4, "-6.9", 1451606400000, 20545.0, "Congo (the Democratic Republic of the) \t"),
         (200.6, "1.5E+12", 1451606400999, None, "Korea [South]"),
         (None, "junk", 0, 0.0, "Plain")],
        "x double, t string, ms bigint, sas double, name string")
    out = df.select(C.whole_decimal("x").alias("w"), C.text_to_long("t").alias("l"),
                    C.epoch_ms_to_second("ms").alias("s"),
                    C.epoch_ms_to_timestamp("ms").alias("m"),
                    C.sas_days_to_date("sas").alias("d"), C.normalize_name("name").alias("n"),
                    C.weekday_from_sunday0(C.epoch_ms_to_second("ms")).alias("w0"),
                    C.weekday_from_monday1(C.epoch_ms_to_second("ms")).alias("w1"),
                    F.weekofyear(C.epoch_ms_to_second("ms")).alias("wk")).collect()
    assert [int(r["w"]) if r["w"] is not None else None for r in out] == [200, 200, None]
    assert [r["l"] for r in out] == [-6, 1_500_000_000_000, None]
    assert out[0]["s"] == out[1]["s"] == dt.datetime(2016, 1, 1)
    assert out[1]["m"] == dt.datetime(2016, 1, 1, 0, 0, 0, 999000)
    assert out[0]["d"] == dt.date(2016, 4, 1) and out[1]["d"] is None
    assert [r["n"] for r in out] == ["CONGO", "KOREA", "PLAIN"]
    assert (out[0]["w0"], out[0]["w1"], out[0]["wk"]) == (5, 5, 53)  # a Friday in week 53


def test_key_hash_matches_md5_of_session_and_second(spark):
    df = spark.createDataFrame([(338, dt.datetime(2026, 3, 1, 5, 6, 7)), (None, dt.datetime(2026, 3, 1))],
                               "s bigint, t timestamp")
    got = [r[0] for r in df.select(key_hash(F.col("s"), F.col("t"))).collect()]
    assert got == [hashlib.md5(b"3382026-03-01 05:06:07").hexdigest(), None]


def test_parse_value_labels_edge_cases(spark):
    lines = [
        "/* I94CIT & I94RES - codes */",
        "  value i94cntyl",
        "   582 =  'PADDED NAME   '",
        "\t236 = 'NA''QUOTED'",
        "   101 =  'LAST ONE' ;",
        "",
        "/* a comment with pairs: 999 = 'NOT A LABEL' */",
        "value i94prtl",
        "   'ALC' = 'ALCAN, AK'",
    ]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    got = sorted(map(tuple, arrivals.parse_value_labels(df).collect()))
    assert got == [("LAST ONE", 101), ("NA''QUOTED", 236), ("PADDED NAME", 582)]


def test_terminator_on_its_own_line(spark):
    lines = ["value i94cntyl", " 1 = 'A'", " 2 = 'B'", ";", "", " 3 = 'C'"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    got = sorted(map(tuple, arrivals.parse_value_labels(df).collect()), key=str)
    assert got == [("A", 1), ("B", 2), (None, None)]


def test_crosswalk_ambiguous_names(spark):
    countries = spark.createDataFrame(
        [("Congo (the)", "COG", "CG", "178"), ("Congo [Democratic Republic]", "COD", "CD", "180"),
         ("Korea (Republic of)", "KOR", "KR", "410"), ("Nowhere", "NWH", "NW", "999")],
        "Country string, Alpha3Code string, Alpha2Code string, NumericCode string")
    labels = spark.createDataFrame([("CONGO", 385), ("KOREA, REP", 213)], "label string, code int")
    overrides = spark.createDataFrame([("country_labels", "KOREA", "KOREA, REP")] * 2,
                                      "list string, source_name string, target_name string")
    fanout = sorted(map(tuple, arrivals.country_crosswalk(countries, labels, overrides).collect()),
                    key=str)
    assert fanout == sorted([("Congo (the)", "COG", 385), ("Congo [Democratic Republic]", "COD", 385),
                             ("Korea (Republic of)", "KOR", 213), ("Nowhere", "NWH", None)], key=str)
    assert arrivals.country_crosswalk(countries, labels, overrides, "null").count() == 4


def test_demographics_pivot_and_state_rollup(spark):
    rows = [
        # City A: two groups, one negative count, household size 2.5
        ("A", "S1", "30.5", "10", "10", "20", "1", "2", "2.5", "X1", "Andean", "5"),
        ("A", "S1", "30.5", "10", "10", "20", "1", "2", "2.5", "X1", "Boreal", "-3"),
        ("A", "S1", "30.5", "10", "10", "20", "1", "2", "2.5", "X1", "Boreal", "-3"),
        # City B: only a negative count; household size 0 gives no households
        ("B", "S1", "40", "5", "5", "10", None, "1", "0", "X1", "Boreal", "-4"),
        # City C: household size NULL; state not listed
        ("C", "S9", "20", "1", "1", "2", "0", "0", None, "X9", "Andean", "2"),
    ]
    cols = ("City, State, MedianAge, MalePopulation, FemalePopulation, TotalPopulation, "
            "NumberOfVeterans, ForeignBorn, AverageHouseholdSize, StateCode, Race, Count")
    demo = spark.createDataFrame(rows, ", ".join(f"{c.strip()} string" for c in cols.split(",")))
    wide = {r["City"]: r for r in arrivals.city_demographics_wide(demo).collect()}
    assert (wide["A"]["AndeanPopulation"], wide["A"]["BorealPopulation"]) == (5, 0)
    assert (wide["B"]["AndeanPopulation"], wide["B"]["BorealPopulation"]) == (0, -4)
    states = spark.createDataFrame([("One", "X1"), ("Empty", "X2")], "Name string, Code string")
    summary = {r["Code"]: r for r in arrivals.state_summary(arrivals.city_demographics_wide(demo),
                                                            states).collect()}
    assert set(summary) == {"X1", "X2"}
    assert summary["X1"]["TotalPopulation"] == 30 and summary["X1"]["NumberOfHouseholds"] == 8
    assert summary["X1"]["AverageHouseholdSize"] == pytest.approx(30 / 8)
    assert summary["X2"]["Name"] is None and summary["X2"]["TotalPopulation"] is None


def test_quoted_csv_round_trip(spark):
    # Made-up rows with commas, quotes, accents, blanks and both NULL and ''.
    rows = [("a, b", 'say "hi"', " padded ", 1), ("Beyoncé", "", None, None), ("", None, "x\ny", 3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    loads.write_csv_quoted(df, path)
    back = loads.read_csv_quoted(spark, path, "a string, b string, c string, n int")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in os.listdir(path) if f.endswith(".csv"))
    assert '"say ""hi"""' in text


def test_approximate_listeners_are_close(spark, sf001):
    from starweave.sources.tables import read_table
    events = read_table(spark, sf001, "app_events")
    approx = {r["song"]: (r["listeners"], r["plays"])
              for r in activity.approx_listeners_per_song(events).collect()}
    exact = {r["song"]: (r["n"], r["p"]) for r in
             events.where((F.col("page") == "NextSong") & F.col("song").isNotNull()
                          & (F.col("userId") != ""))
             .groupBy("song").agg(F.count_distinct("userId").alias("n"),
                                  F.count(F.lit(1)).alias("p")).collect()}
    assert approx.keys() == exact.keys()
    for song, (n, p) in exact.items():
        est, plays = approx[song]
        assert plays == p
        assert est == n if n < 100 else abs(est - n) <= 0.1 * n


def test_approximate_quantiles_rank_within_one_percent(spark, sf001):
    from starweave.sources.tables import read_table
    events = read_table(spark, sf001, "app_events")
    got = activity.approx_play_length_quantiles(events).collect()
    lengths = {}
    for r in events.where((F.col("page") == "NextSong") & F.col("length").isNotNull()) \
                   .select("level", "length").collect():
        lengths.setdefault(r["level"], []).append(r["length"])
    for r in got:
        values = sorted(lengths[r["level"]])
        n = len(values)
        assert r["plays"] == n and r["length"] in values
        lo = sum(v < r["length"] for v in values)
        hi = sum(v <= r["length"] for v in values)
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_population_sums_survive_the_state_rollup(spark, sf0001):
    from starweave.sources.tables import read_table
    demo = read_table(spark, sf0001, "city_demographics")
    states = read_table(spark, sf0001, "state_codes")
    wide = arrivals.city_demographics_wide(demo)
    listed = wide.join(states.select(F.col("Code").alias("StateCode")), "StateCode", "left_semi")
    cols = [c for c in wide.columns if c.endswith("Population")]
    want = listed.agg(*[F.sum(c).alias(c) for c in cols]).collect()[0]
    got = arrivals.state_summary(wide, states).agg(*[F.sum(c).alias(c) for c in cols]).collect()[0]
    assert want.asDict() == got.asDict()


def test_upsert_result_does_not_depend_on_partitioning(spark, sf0001):
    from starweave.plans import keyed
    from starweave.sources.tables import read_table
    events = read_table(spark, sf0001, "app_events")
    one = keyed.keyed_sessions(events.coalesce(1))
    many = keyed.keyed_sessions(events.repartition(7, "userId"))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_not_empty_and_null_checks_fail_when_they_should(spark):
    from starweave.operators.quality import check_not_empty, duplicate_profile, null_counts
    full = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    report = {r["check"]: (r["observed"], r["passed"])
              for r in check_not_empty({"full": full, "empty": empty}).collect()}
    assert report == {"not_empty:full": ("3", True), "not_empty:empty": ("0", False)}
    with pytest.raises(DataQualityError):
        raise_on_failure(check_not_empty({"empty": empty}))
    nulls = {r["column"]: (r["null_count"], r["rows"], r["passed"])
             for r in null_counts(full, "t", ["k", "v"]).collect()}
    assert nulls == {"k": (2, 3, False), "v": (0, 3, True)}
    dup = duplicate_profile(full, "t").collect()[0]
    assert (dup["rows"], dup["distinct_rows"], dup["duplicate_rows"]) == (3, 2, 1)


def test_lookups_with_explicit_keys(spark, sf0001):
    from starweave.plans import keyed
    from starweave.sources.tables import read_table
    events = read_table(spark, sf0001, "app_events")
    sessions = keyed.keyed_sessions(events)
    some = sessions.orderBy("session_id", "item_in_session").first()
    one = keyed.run_lookup_session_item(spark, sf0001, some["session_id"], some["item_in_session"])
    assert [tuple(r) for r in one.collect()] == [tuple(some)]
    assert keyed.run_lookup_session_item(spark, sf0001, -1, 0).count() == 0
    playlist = keyed.run_lookup_user_session(spark, sf0001, 77, None).collect()
    items = [r["item_in_session"] for r in playlist]
    assert items == sorted(items) and len(items) == len(set(items))
    title = keyed.keyed_song_listeners(events).first()["song_title"]
    listeners = keyed.run_lookup_song_listeners(spark, sf0001, title)
    assert listeners.count() >= 1 and listeners.columns == ["user_id", "user_first_name",
                                                            "user_last_name"]


def test_latest_rows_by_range_move_once(spark):
    rows = spark.createDataFrame([(k % 7, k, "ab"[k % 2]) for k in range(40)], "k int, t int, v string")
    by_range = latest_per_key(rows, ["k"], ["t", "v"], ["v"], by_range=True)
    plan = by_range._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan
    assert sorted(by_range.collect()) == sorted(latest_per_key(rows, ["k"], ["t", "v"], ["v"]).collect())
