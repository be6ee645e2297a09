"""Dimensional ETL and activity analytics as composable Spark DataFrame functions.

The package ingests raw activity logs, song catalogs and travel-arrival records,
cleans and conforms them, builds star schemas and key-ordered lookup tables,
loads them by replacing, appending, upserting or picking up only new files, and
checks the results with declarative data-quality rules.

Layout:

* ``sources``   -- readers for CSV, JSON, text, Parquet and SAS inputs.
* ``functions`` -- column expressions (time parts, code decoding, keys).
* ``operators`` -- generic table operators: cleaning, reshaping, joins,
  loads and quality checks.
* ``plans``     -- the jobs: keyed tables, the warehouse, lake and scheduled
  music stars, activity analytics and the arrivals star.
* ``streaming`` -- incremental loads over arriving daily files.
"""

__all__ = ["session"]
