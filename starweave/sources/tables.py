"""Access to the input tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared shapes of the raw input tables, as their sources deliver them: the
# activity log and song catalog from JSON, arrival records from the monthly SAS
# dataset (every number a double), and the delimited code lists as text.
# Reading with a declared schema skips schema discovery and pins the types.
INPUT_SCHEMAS = {
    "app_events": (
        "artist string, auth string, firstName string, gender string, itemInSession int, "
        "lastName string, length double, level string, location string, method string, "
        "page string, registration double, sessionId bigint, song string, status int, "
        "ts bigint, userAgent string, userId string, log_file string"),
    "song_files": (
        "song_id string, num_songs int, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, title string, "
        "duration double, year int"),
    "arrival_records": (
        "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
        "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
        "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
        "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
        "biryear double, dtaddto string, gender string, insnum string, airline string, "
        "admnum double, fltno string, visatype string"),
    "temperature_readings": (
        "dt string, AverageTemperature string, AverageTemperatureUncertainty string, "
        "City string, Country string, Latitude string, Longitude string"),
    "city_demographics": (
        "City string, State string, MedianAge string, MalePopulation string, "
        "FemalePopulation string, TotalPopulation string, NumberOfVeterans string, "
        "ForeignBorn string, AverageHouseholdSize string, StateCode string, Race string, "
        "Count string"),
    "airport_codes": (
        "ident string, type string, name string, elevation_ft string, continent string, "
        "iso_country string, iso_region string, municipality string, gps_code string, "
        "iata_code string, local_code string, coordinates string"),
    "country_codes": "Country string, Alpha2Code string, Alpha3Code string, NumericCode string",
    "state_codes": "Name string, Code string",
    "label_lines": "line_no bigint, line string",
    "name_overrides": "list string, source_name string, target_name string",
}

# The raw tables the jobs read.
MUSIC_TABLES = ("app_events", "song_files")
ARRIVAL_TABLES = ("arrival_records", "temperature_readings", "city_demographics",
                  "airport_codes", "country_codes", "state_codes", "label_lines",
                  "name_overrides")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``, with its declared
    schema when it is one of the known inputs."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
