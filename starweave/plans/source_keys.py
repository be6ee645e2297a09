"""The keys that each raw source could be given."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starweave import session as sw_session
from starweave.operators.key_search import minimal_keys
from starweave.sources.tables import read_table

SOURCES = ("arrival_records", "temperature_readings", "city_demographics", "airport_codes",
           "country_codes", "app_events", "song_files")


def source_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, key_columns, column_count): every minimal set of columns that identifies a row."""
    rows = [(name, ",".join(key), len(key)) for name, table in tables.items() for key in minimal_keys(table)]
    return spark.createDataFrame(rows, "table string, key_columns string, column_count int")


def run_source_keys(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return source_keys(spark, {name: read_table(spark, root, name) for name in SOURCES})
