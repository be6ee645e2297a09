"""Finds every minimal set of columns that could be a table's primary key.

A key must tell any two different rows apart, so it needs a column out of each set in
which two rows differ.  From the sets known so far follow the smallest sets of columns
that may be keys; the table is grouped by each of them, and groups of several rows
give new differences.  The search ends when all that may be keys are.

Most sets that are no keys show it in a small part of their groups, so that is looked at
first.  Only hashes of rows are grouped over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.keys import row_hash

SETS_AT_ONCE = 16  # sets of columns that one pass groups by
WHOLE_SETS_AT_ONCE = 2  # the same over all groups of a large table, of which tasks hold many
FIRST_LOOK = 32  # one in so many groups of a large table is looked at first
LARGE = 50_000  # rows
GROUPS_AT_ONCE = 1000  # groups of different rows whose differences are taken at once


def smallest(sets: Iterable[int]) -> set[int]:
    """The sets (as bits) that contain no other one."""
    kept: list[int] = []
    for one in sorted(set(sets), key=int.bit_count):
        if not any(k & one == k for k in kept):
            kept.append(one)
    return set(kept)


def possible_keys(differences: Iterable[int], found: set[int]) -> set[int]:
    """The smallest sets that share a column with each difference, from those for earlier ones."""
    for difference in differences:
        missing = {k for k in found if not k & difference}
        if missing:
            columns = [1 << i for i in range(difference.bit_length()) if difference >> i & 1]
            found = smallest((found - missing) | {k | c for k in missing for c in columns})
    return found


def grouped(rows: DataFrame, sets: Sequence[int]) -> DataFrame:
    """The rows once for each set of columns, with the set and a hash of their values in it."""
    values = [F.xxhash64(*[F.col(c) for i, c in enumerate(rows.columns[1:]) if s >> i & 1]) for s in sets]
    return rows.select(F.inline(F.array(*[F.struct(F.lit(s).alias("set"), v.alias("group"))
                                          for s, v in zip(sets, values)])), "*")


def groups_of_several(rows: DataFrame, sets: Sequence[int]) -> DataFrame:
    """The (set, group) pairs that hold different rows."""
    return (grouped(rows, sets).groupBy("set", "group").agg(F.min("row").alias("low"), F.max("row").alias("high"))
            .where("low != high").select("set", "group"))


def differences_of_equals(rows: DataFrame, sets: Sequence[int], some: Column) -> list[tuple[int, int]]:
    """(set, difference) pairs for some groups of different rows that agree in one of the sets.

    A difference holds the columns that vary within the group, so a key needs one of
    them, too.
    """
    columns = rows.columns[1:]
    hashes = [F.xxhash64(c).alias(c) for c in columns]
    ends = [end(c).alias(f"{c}_{end.__name__}") for c in ["row", *columns] for end in (F.min, F.max)]
    difference = reduce(lambda a, b: a + b, [
        F.when(F.col(f"{c}_min") != F.col(f"{c}_max"), 1 << i).otherwise(0) for i, c in enumerate(columns)])
    found = (grouped(rows, sets).where(some).select("set", "group", "row", *hashes).groupBy("set", "group").agg(*ends)
             .where("row_min != row_max").select("set", difference.alias("difference")).distinct()
             # Rows that differ in the set's own columns only share a hash.
             .where("(set & difference) = 0").collect())
    return [tuple(row) for row in found]


def minimal_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """The minimal keys of a table, as names in its column order, shortest first.

    A key's columns hold no NULL, and no two different rows agree in all of them;
    repeated rows count once, with NULL equal to NULL.
    """
    count, *filled = table.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c}`").isNull()).alias(str(i))
                                                    for i, c in enumerate(table.columns)]).first()
    columns = [c for c, nulls in zip(table.columns, filled) if not nulls]
    if not columns:
        return []
    rows = table.select(row_hash(table.columns).alias("row"),
                        *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])
    part = FIRST_LOOK if count > LARGE else 1
    keys: set[int] = set()
    seen: set[int] = set()
    possible = {1 << i for i in range(len(columns))}
    while candidates := possible - keys:
        new = candidates - seen
        some = sorted(new or candidates, key=int.bit_count)[:SETS_AT_ONCE if new else WHOLE_SETS_AT_ONCE]
        if new:
            seen |= set(some)
            found = differences_of_equals(rows, some, F.col("group") % part == 0)
            if part == 1:
                keys |= set(some) - {s for s, _ in found}
        else:
            groups = groups_of_several(rows, some).limit(GROUPS_AT_ONCE).collect()
            found = differences_of_equals(rows, some, F.col("group").isin([g.group for g in groups])) if groups else []
            if len(groups) < GROUPS_AT_ONCE:
                keys |= set(some) - {s for s, _ in found}
        if any(difference == 0 for _, difference in found):
            return []  # different rows agree in every column without NULLs
        possible = possible_keys({difference for _, difference in found}, possible)
    found_keys = [tuple(c for i, c in enumerate(columns) if key >> i & 1) for key in possible]
    return sorted(found_keys, key=lambda key: (len(key), key))
