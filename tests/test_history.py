"""Versions of users, joins as of a moment, and similar names."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starweave.functions.columns import normalize_name
from starweave.operators.history import join_as_of, state_versions
from starweave.operators.similar import similar_texts
from starweave.plans import history, overrides
from starweave.plans.arrivals import country_crosswalk, parse_value_labels
from tests.compare import assert_same_bag
from tests.conftest import data_root, duck


def test_versions_and_plays_equal_a_plain_walk(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(60), rng.choice(["free", "paid", None]), 1)
            for _ in range(400)]
    frame = spark.createDataFrame(rows, "user int, ts long, level string, version int")
    known = frame.where("user IS NOT NULL")
    for bucket in (1, 7, 1000):
        versions = state_versions(known, "user", "ts", ["level"], bucket)
        expected = set()
        for user in (1, 2):
            best = {}
            for _, ts, level, _ in (r for r in rows if r[0] == user):
                best[ts] = max(best.get(ts, ""), level or "")
            runs = [(ts, best[ts]) for i, ts in enumerate(sorted(best))
                    if not i or best[sorted(best)[i - 1]] != best[ts]]
            expected |= {(user, n, level or None, ts, runs[n][0] if n < len(runs) else None)
                         for n, (ts, level) in enumerate(runs, 1)}
        found = {tuple(r) for r in versions.collect()}
        assert found == expected
        joined = join_as_of(frame, versions.where("version > 1"), "user", "ts", "valid_from", ["version"], bucket)
        assert joined.columns == ["user", "ts", "level", "version"]
        as_of = Counter((u, ts, level, max((n for w, n, _, start, _ in found
                                            if w == u and n > 1 and start <= ts), default=None))
                        for u, ts, level, _ in rows)
        assert Counter(tuple(r) for r in joined.collect()) == as_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_history_matches_statement(spark, folder):
    root = os.path.join(data_root(), folder)
    assert assert_same_bag(history.run_user_history_load(spark, root), duck(root), history.USER_HISTORY_SQL)


def test_an_active_user_is_spread_over_buckets(spark):
    events = spark.range(5).selectExpr("CAST(id AS INT) AS user", "id AS ts", "'x' AS level")
    plan = state_versions(events, "user", "ts", ["level"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user" in plan and "__bucket" in plan


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("ratio", [0.2, 0.5])
def test_similar_texts_equal_brute_force(spark, ratio):
    rng = random.Random(4)
    words = ["".join(rng.choices("ABÉ 𝄞C", k=rng.randint(0, 9))) for _ in range(120)]
    left, right = [*words[:60], None, "ABAB"], [*words[50:], None, ""]
    found = similar_texts(*(spark.createDataFrame([(w,) for w in side], "text string")
                            for side in (left, right)), ratio)
    expected = {(a, b, edit_distance(a, b)) for a in left for b in right
                if a is not None and b is not None and edit_distance(a, b) <= ratio * max(len(a), len(b))}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_cover_every_unmatched_country(spark, folder):
    root = os.path.join(data_root(), folder)
    found = [tuple(r) for r in overrides.run_suggest_name_overrides(spark, root).collect()]
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet")
              for n in ("country_codes", "label_lines", "name_overrides")}
    labels = parse_value_labels(tables["label_lines"])
    listed = country_crosswalk(tables["country_codes"], labels.withColumn("code", F.lit(1)),
                               tables["name_overrides"])
    sources = {r[0] for r in listed.where("i94_code IS NULL").select(normalize_name("country")).collect()}
    targets = {(r[0], r[1]) for r in labels.where("label IS NOT NULL")
               .select("label", normalize_name("label")).collect()}
    expected = set()
    for name in sources:
        near = sorted((edit_distance(name, form), label) for label, form in targets
                      if 2 * edit_distance(name, form) <= max(len(name), len(form)))
        expected |= {("country_labels", name, label, d, n) for n, (d, label) in enumerate(near, 1)}
    assert {r for r in found if r[0] == "country_labels"} == expected


def test_suggestions_for_temperature_countries(spark):
    names = [("Testland (North)", "TLN"), ("Other Isles", "OIS"), ("Far", "FAR")]  # invented
    countries = spark.createDataFrame(names, "Country string, Alpha3Code string")
    labels = spark.createDataFrame([("TESTLAND", 1), ("OTHER ISLE", 2), (None, 3)], "label string, code int")
    readings = spark.createDataFrame([("Testlnd",), ("Far",), ("Farr",), ("Zzzzzz",), ("Farr",)], "Country string")
    fixes = spark.createDataFrame([("temperature_countries", "Farr", "Far")],
                                  "list string, source_name string, target_name string")
    found = overrides.suggest_name_overrides(countries, labels, readings, fixes)
    assert {tuple(r) for r in found.collect()} == {
        ("country_labels", "OTHER ISLES", "OTHER ISLE", 1, 1),
        ("temperature_countries", "Testlnd", "Testland (North)", 1, 1)}
