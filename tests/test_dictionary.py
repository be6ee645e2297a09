"""The dictionary of the arrivals star against counts in plain Python."""

from __future__ import annotations

import pytest

from starweave.plans import dictionary
from starweave.plans.arrivals import Star, read_raw


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_column_is_listed_with_its_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = {(r.table_name, r.position): r for r in dictionary.run_arrivals_data_dictionary(spark, root).collect()}
    for name, table in Star(read_raw(spark, root)).tables().items():
        rows = table.collect()
        for at, (column, kind) in enumerate(table.dtypes):
            r = found.pop((name, at + 1))
            filled = [row[at] for row in rows if row[at] is not None]
            assert (r.column_name, r.data_type, r.row_count) == (column, kind, len(rows))
            assert (r.null_count, r.distinct_count) == (len(rows) - len(filled), len(set(filled)))
            assert r.description
            assert r.refers_to is None or r.refers_to.split(".")[0] in dictionary.STAR_TABLES
    assert not found


def test_counts_of_odd_columns(spark):
    table = spark.createDataFrame([(0.0, "a"), (-0.0, "A"), (None, "a"), (float("nan"), None)], "`x.y` double, z string")
    assert sorted(tuple(r) for r in dictionary.column_counts(table).collect()) == [(1, 4, 1, 2), (2, 4, 1, 2)]
    assert dictionary.column_counts(table.limit(0)).count() == 0
