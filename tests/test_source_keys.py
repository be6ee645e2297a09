"""Minimal keys against a search over all sets of columns."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest

from starweave.operators import key_search
from starweave.operators.key_search import minimal_keys
from starweave.plans import source_keys
from tests.conftest import data_root


def plain_keys(names: list[str], rows: list[tuple]) -> set[tuple[str, ...]]:
    """All minimal keys, each set of columns tried in turn."""
    rows = list(set(rows))
    filled = [i for i in range(len(names)) if all(r[i] is not None for r in rows)]
    keys: list[set[int]] = []
    for size in range(1, len(filled) + 1):
        for some in combinations(filled, size):
            if not any(k <= set(some) for k in keys) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                keys.append(set(some))
    return {tuple(names[i] for i in sorted(k)) for k in keys}


@pytest.mark.parametrize("seed", range(6))
def test_keys_equal_plain_search(spark, seed, monkeypatch):
    monkeypatch.setattr(key_search, "SETS_AT_ONCE", 3 if seed % 2 else 16)
    monkeypatch.setattr(key_search, "LARGE", 0 if seed % 3 else 1000)
    rng = random.Random(seed)
    names = ["a", "B", "c.d", "e", "f", "g"]
    top = [rng.choice([2, 3, 6, 40]) for _ in names]
    rows = [(*(rng.randrange(n) for n in top[:4]), rng.choice("xyXY "), float(rng.randrange(top[5]))
             if seed else rng.choice([1.0, None])) for _ in range(40)]
    rows += rows[:5]
    table = spark.createDataFrame(rows, "a int, B int, `c.d` int, e int, f string, g double")
    assert set(minimal_keys(table)) == plain_keys(names, rows)


def test_whole_table_is_grouped_by_hashes_only(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 2), (3, "b", 2)], "row bigint, c0 string, c1 int")
    several = key_search.groups_of_several(rows, [1, 2, 3])
    assert sorted(r["set"] for r in several.collect()) == [1, 2]
    shuffled = several._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert "partial_min(row" in shuffled and "keys=[set" in shuffled and "keys=[c0" not in shuffled


def test_rows_that_differ_only_where_values_are_missing(spark):
    rows = [(1, None), (1, "x"), (2, "y")]
    assert minimal_keys(spark.createDataFrame(rows, "a int, b string")) == []
    assert minimal_keys(spark.createDataFrame([(1, 1), (1, 1)], "a int, b int")) == [("a",), ("b",)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_of_the_sources(spark, folder):
    root = os.path.join(data_root(), folder)
    found = source_keys.run_source_keys(spark, root).collect()
    for name in source_keys.SOURCES:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        expected = plain_keys(table.columns, [tuple(r) for r in table.collect()])
        assert {tuple(r.key_columns.split(",")) for r in found if r.table == name} == expected, name
