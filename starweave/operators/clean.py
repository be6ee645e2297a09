"""Cleaning operators: column names, casts, value replacement and domain checks."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

_LETTER_RUN = re.compile(r"[^\W\d_]+")
_NOT_KEPT = re.compile(r"[^A-Za-z0-9$]")


def normalize_column_name(name: str) -> str:
    """Title-case each run of letters, then keep only ASCII letters, digits and ``$``.

    ``'StateCode'`` becomes ``'Statecode'``; ``'Foreign-born'`` becomes
    ``'ForeignBorn'``.  Not idempotent on mixed-case names.
    """
    titled = _LETTER_RUN.sub(lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), name)
    return _NOT_KEPT.sub("", titled)


NAME_REPORT_SCHEMA = StructType([
    StructField("table", StringType(), False),
    StructField("original", StringType(), False),
    StructField("normalized", StringType(), False),
    StructField("collides", BooleanType(), False),
])


def column_name_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column of every table: its normalised name and whether two
    columns of one table normalise to the same name.  Reads schemas only."""
    rows = []
    for table, df in tables.items():
        normalized = [normalize_column_name(c) for c in df.columns]
        for original, new in zip(df.columns, normalized):
            rows.append((table, original, new, normalized.count(new) > 1))
    return spark.createDataFrame(rows, NAME_REPORT_SCHEMA)


def replace_from_table(df: DataFrame, column: str, pairs: DataFrame,
                       source: str = "source_name", target: str = "target_name") -> DataFrame:
    """Replace exact values of ``column`` found in ``pairs[source]`` by ``pairs[target]``.

    ``pairs`` must hold at most one target per source value (copies are
    collapsed here); unmatched values pass through.  Works for override lists
    of any size: the lookup is an equi-join that Spark may broadcast.
    """
    lookup = (pairs.select(F.col(source).alias("__src"), F.col(target).alias("__dst"))
              .dropDuplicates(["__src"]))
    return (df.join(lookup, df[column] == lookup["__src"], "left")
            .withColumn(column, F.coalesce("__dst", column))
            .drop("__src", "__dst"))


def null_outside_domain(df: DataFrame, column: str, domain: DataFrame,
                        domain_column: str) -> DataFrame:
    """Set ``column`` to NULL unless ``domain[domain_column]`` lists the value; rows stay."""
    keys = domain.select(F.col(domain_column).alias("__dom")).distinct()
    return (df.join(keys, df[column] == keys["__dom"], "left")
            .withColumn(column, F.when(F.col("__dom").isNotNull(), F.col(column)))
            .drop("__dom"))
