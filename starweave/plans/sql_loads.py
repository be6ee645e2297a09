"""Loading tables from a list of SELECT texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.operators import loads
from starweave.operators.loads import LOAD_MODES, TableSpec
from starweave.plans.music import read_events
from starweave.plans.scheduled import STAGING_EVENTS, stage_events


@dataclass(frozen=True)
class SqlLoad:
    """A table and the SELECT that fills it, column by column in order.

    ``mode`` is 'delete-load' or 'append-only'; a fact appends.
    """

    spec: TableSpec
    query: str
    mode: str = "delete-load"


PAGE_LOADS = (
    SqlLoad(TableSpec("page_visits", "user_id int, session_id bigint, page string, method string, "
                      "location string, ts bigint"),
            "SELECT userid, sessionid, page, method, location, ts FROM staging_events", "append-only"),
    SqlLoad(TableSpec("pages", "page string, method string"),
            "SELECT DISTINCT page, method FROM staging_events"),
    SqlLoad(TableSpec("locations", "location string"),
            "SELECT DISTINCT location FROM staging_events WHERE location IS NOT NULL", "append-only"),
    SqlLoad(TableSpec("visit_days", "day date"),
            "SELECT DISTINCT to_date(timestamp_millis(ts)) FROM page_visits"),
)


def run_loads(spark: SparkSession, database: str, listed: Sequence[SqlLoad]) -> None:
    """Run the loads in order; a query may read the tables loaded before it.

    An unknown mode is an error before anything is written.
    """
    for load in listed:
        if load.mode not in LOAD_MODES:
            raise ValueError(f"{load.spec.name}: unknown load mode {load.mode!r}")
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        for load in listed:
            loads.load_dimension(load.query, f"`{database}`.`{load.spec.name}`", load.spec, load.mode)
    finally:
        spark.catalog.setCurrentDatabase(current)


def run_sql_text_load(spark: SparkSession, root: str,
                      listed: Sequence[SqlLoad] = PAGE_LOADS) -> DataFrame:
    """Run the loads twice over the staged log; each table's rows after either run."""
    location = sw_session.scratch_path(spark, "sql-loads")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    events = stage_events(read_events(spark, root))
    loads.reset_tables(spark, database, location, [STAGING_EVENTS, *[x.spec for x in listed]])
    loads.stage_table(events, f"`{database}`.`{STAGING_EVENTS.name}`", STAGING_EVENTS)
    reports = []
    for run in (1, 2):
        run_loads(spark, database, listed)
        counts = loads.count_report(spark, {x.spec.name: spark.table(f"`{database}`.`{x.spec.name}`")
                                            for x in listed})
        reports.append(counts.select(F.lit(run).alias("run"), "table_name", "row_count"))
    return reduce(DataFrame.union, reports)
