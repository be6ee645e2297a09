"""The data dictionary of the arrivals star, taken from its written tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starweave import session as sw_session
from starweave.operators import loads
from starweave.plans.arrivals import STAR_TABLES, Star, read_raw

REFERENCES = {("immigration", "Date"): "date.Date", ("immigration", "DateOfDeparture"): "date.Date",
              ("immigration", "State"): "us_state.Code",
              ("immigration", "CountryCitizenship"): "country.Code",
              ("immigration", "CountryResidence"): "country.Code"}

DESCRIPTIONS = {
    "immigration": {
        "Id": "number of the arrival record",
        "CountryCitizenship": "country whose citizen the traveller is, three-letter code",
        "CountryResidence": "country the traveller lives in, three-letter code",
        "Port": "port of entry, code of the border agency",
        "Date": "day of arrival",
        "ModeOfTravel": "Air, Sea, Land or Not Reported",
        "State": "state of the traveller's first address, if it is a listed one",
        "DateOfDeparture": "day of departure, if recorded",
        "Age": "age in years at arrival",
        "VisaCategory": "purpose of the visa: Business, Pleasure or Student",
        "YearOfBirth": "year of birth",
        "Gender": "gender as recorded at the border",
        "Airline": "airline that brought the traveller",
        "FlightNumber": "number of the flight",
        "VisaType": "class of admission"},
    "date": {
        "Date": "the day",
        "Day": "day of the month",
        "Month": "month, 1 to 12",
        "Year": "year",
        "DayOfWeek": "day of the week from Sunday = 1",
        "WeekOfYear": "ISO week of the year"},
    "us_state": {
        "Code": "two-letter code of the state",
        "Name": "name of the state",
        "NumberOfHouseholds": "households in the state's listed cities",
        "AverageHouseholdSize": "residents per household"},
    "country": {
        "Code": "three-letter code of the country",
        "Name": "name of the country",
        "AverageTemperature": "mean of the mean temperatures of its cities, degrees Celsius"},
}


def describe(table: str, column: str) -> str:
    """What a column means; population columns follow the groups that the census lists."""
    group = column.removesuffix("Population")
    return (DESCRIPTIONS[table].get(column) or (f"{group.lower()} residents of the listed cities" if group != column
            else re.sub(r"(?<=[a-z])(?=[A-Z])", " ", column).lower()))


def column_counts(table: DataFrame) -> DataFrame:
    """(position, row_count, null_count, distinct_count) of every column, from one pass.

    Each row becomes one (position, value) per column.  Equal ones are counted before
    the shuffle, so a value that most rows have is one row per task.  An empty table
    has no row here.
    """
    def text(field) -> F.Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 equals 0.0
        return value.cast("string")

    values = F.posexplode(F.array(*[text(field) for field in table.schema])).alias("position", "value")
    counts = table.select(values).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy((F.col("position") + 1).alias("position")).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))


def data_dictionary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of the star's tables: type, reference, counts and meaning."""
    listed = [(name, f.name, at, f.dataType.simpleString(), REFERENCES.get((name, f.name)), describe(name, f.name))
              for name, table in tables.items() for at, f in enumerate(table.schema, 1)]
    columns = spark.createDataFrame(listed, "table_name string, column_name string, position int, "
                                            "data_type string, refers_to string, description string")
    counts = None
    for name, table in tables.items():
        own = column_counts(table).withColumn("table_name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    return columns.join(counts, ["table_name", "position"], "left").select(
        "table_name", "column_name", "position", "data_type", "refers_to",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")],
        "description")


def write_dictionary(spark: SparkSession, star: str) -> DataFrame:
    """Write the dictionary of the star stored under `star` beside its tables, and read it back."""
    tables = {name: spark.read.parquet(f"{star}/{name}") for name in STAR_TABLES}
    loads.write_parquet(data_dictionary(spark, tables), f"{star}/data_dictionary")
    return spark.read.parquet(f"{star}/data_dictionary")


def run_arrivals_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    star = sw_session.scratch_path(spark, "arrivals-star")
    for name, table in Star(read_raw(spark, root)).tables().items():
        loads.write_parquet(table, f"{star}/{name}")
    return write_dictionary(spark, star)
