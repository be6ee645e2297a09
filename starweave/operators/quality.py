"""Declarative data-quality checks.

Checks return report DataFrames; raising on a failed row is a separate step
(:func:`raise_on_failure`), so every rule is reported before a run stops.
Counting checks are single aggregations per table; a foreign-key check is a
pre-aggregated anti-join, so no check collects table data to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from starweave.operators.loads import TableSpec


class DataQualityError(RuntimeError):
    """Raised after reporting when a check fails."""


COMPARATORS = {
    "==": operator.eq, "!=": operator.ne, ">": operator.gt,
    ">=": operator.ge, "<": operator.lt, "<=": operator.le,
}

REPORT_SCHEMA = StructType([
    StructField("check", StringType(), False),
    StructField("observed", StringType(), True),
    StructField("op", StringType(), False),
    StructField("expected", StringType(), False),
    StructField("passed", BooleanType(), False),
])


@dataclass(frozen=True)
class ScalarRule:
    """Compare the first value of ``query`` (SQL text or a DataFrame) with ``expected``."""

    name: str
    query: str | DataFrame
    op: str
    expected: object


def _decimal_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return str(int(v))
    if isinstance(v, float):
        return format(Decimal(repr(v)).normalize(), "f")
    return str(v)


def _as_number(v):
    if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool):
        return Decimal(str(v))
    return v


def check_scalar(spark: SparkSession, rules: Sequence[ScalarRule]) -> DataFrame:
    """Evaluate each rule's query and compare its first value with the expected one.

    An unknown comparator is an error; an empty or NULL result fails.  Only
    the first value of each query reaches the driver.
    """
    for r in rules:
        if r.op not in COMPARATORS:
            raise ValueError(f"rule {r.name!r}: unknown comparator {r.op!r}")
    rows = []
    for r in rules:
        df = spark.sql(r.query) if isinstance(r.query, str) else r.query
        first = df.limit(1).collect()
        observed = first[0][0] if first else None
        if observed is None:
            passed = False
        else:
            passed = bool(COMPARATORS[r.op](_as_number(observed), _as_number(r.expected)))
        rows.append((r.name, _decimal_text(observed), r.op, _decimal_text(r.expected), passed))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def raise_on_failure(report: DataFrame, what: str = "data quality") -> DataFrame:
    """Raise :class:`DataQualityError` if any report row did not pass; else return it."""
    failed = []
    for r in report.where(~F.col("passed")).collect():
        d = r.asDict()
        failed.append(d.get("check") or d.get("reference") or d)
    if failed:
        raise DataQualityError(f"{what} checks failed: {failed}")
    return report


def check_not_empty(tables: Mapping[str, DataFrame], prefix: str = "not_empty:") -> DataFrame:
    """One report row per table: passed when it has at least one row."""
    parts = []
    for name, df in tables.items():
        n = df.agg(F.count(F.lit(1)).alias("n"))
        parts.append(n.select(F.lit(prefix + name).alias("check"),
                              F.col("n").cast("string").alias("observed"),
                              F.lit(">").alias("op"), F.lit("0").alias("expected"),
                              (F.col("n") > 0).alias("passed")))
    return _union(parts)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL counts of several columns of one table in a single pass.

    One row per column: ``(table, column, null_count, rows, passed)``.
    """
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(columns)]))
    return (wide.select(F.col("__rows").alias("rows"), stacked.alias("s"))
            .select(F.lit(table).alias("table"), "s.column", "s.null_count", "rows",
                    (F.col("s.null_count") == 0).alias("passed")))


def duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and their difference for one table.

    Distinct rows come from a grouped count over all columns; Spark combines
    copies map-side before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table).alias("table"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def foreign_key_report(fact: DataFrame, column: str, dim: DataFrame, key: str,
                       reference: str) -> DataFrame:
    """Values of ``fact[column]`` missing from ``dim[key]``; NULLs never count.

    The fact is first reduced to one row per value with its row count, so the
    anti-join moves distinct values, not fact rows.
    """
    values = (fact.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__rows")))
    keys = dim.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    orphans = values.join(keys, values["__v"] == keys["__k"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_values"),
                       F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphan_rows")
                       ).select(F.lit(reference).alias("reference"), "orphan_values",
                                "orphan_rows", (F.col("orphan_values") == 0).alias("passed"))


def foreign_key_reports(fact: DataFrame,
                        references: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Several references of one fact checked in a single pass over it.

    ``references`` holds ``(column, dim, key, name)``.  The fact's reference
    columns are unpivoted into (reference, value) pairs and counted per pair,
    so the fact is read once and only distinct values meet the dimension keys.
    One report row per reference, in the given order of names.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("reference"), F.col(col).cast("string").alias("v"))
        for col, _, _, name in references]))
    values = (fact.select(pairs.alias("p")).select("p.*").where(F.col("v").isNotNull())
              .groupBy("reference", "v").agg(F.count(F.lit(1)).alias("__rows")))
    keys = _union([dim.select(F.lit(name).alias("reference"), F.col(key).cast("string").alias("v"))
                   .where(F.col("v").isNotNull()) for _, dim, key, name in references]).distinct()
    orphans = (values.join(keys, ["reference", "v"], "left_anti")
               .groupBy("reference").agg(F.count(F.lit(1)).alias("orphan_values"),
                                         F.sum("__rows").cast("bigint").alias("orphan_rows")))
    names = fact.sparkSession.createDataFrame([(n,) for _, _, _, n in references],
                                              "reference string")
    return names.join(F.broadcast(orphans), "reference", "left").select(
        "reference", F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        (F.coalesce("orphan_values", F.lit(0)) == 0).alias("passed"))


CONSTRAINT_SCHEMA = StructType([
    StructField("table", StringType(), False), StructField("column", StringType(), False),
    StructField("rule", StringType(), False), StructField("violations", LongType(), False),
    StructField("blocking", BooleanType(), False),
])


def constraint_report(tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Declared rules of each table, counted in one pass per table.

    ``not_null`` and ``max_length_<n>`` (characters) are blocking; primary-key
    uniqueness counts rows beyond the first per key value, NULL being one value as in
    GROUP BY, and is not blocking,
    because the storage does not enforce it.
    """
    parts = []
    for name, (df, spec) in tables.items():
        checks = [(c, "not_null", F.count_if(F.col(c).isNull()), True) for c in spec.not_null]
        if spec.max_length:
            rule = f"max_length_{spec.max_length}"
            checks += [(c, rule, F.count_if(F.char_length(c) > spec.max_length), True)
                       for c in spec.text_columns()]
        if checks:
            wide = df.agg(*[expr.alias(f"__c{i}") for i, (_, _, expr, _) in enumerate(checks)])
            stacked = F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.lit(rule).alias("rule"),
                         F.col(f"__c{i}").cast("bigint").alias("violations"),
                         F.lit(blocking).alias("blocking"))
                for i, (c, rule, _, blocking) in enumerate(checks)]))
            parts.append(wide.select(stacked.alias("s")).select(
                F.lit(name).alias("table"), "s.column", "s.rule", "s.violations", "s.blocking"))
        if spec.key:
            dup = (df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("__n"))
                   .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                        .alias("violations")))
            parts.append(dup.select(F.lit(name).alias("table"),
                                    F.lit(", ".join(spec.key)).alias("column"),
                                    F.lit("primary_key").alias("rule"), "violations",
                                    F.lit(False).alias("blocking")))
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
