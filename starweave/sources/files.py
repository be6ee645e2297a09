"""Readers for the raw inputs: CSV trees, delimited code lists, JSON trees and text.

All readers return lazy DataFrames; file listing happens when the DataFrame is
created, so a missing input raises before any output is touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# One CSV field, and a line of whole fields.  Possessive, so that no line is tried twice.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_LINE = rf"\A{FIELD}(?:,{FIELD})*+\z"


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether some line under ``path`` isn't made of whole fields, as where a quoted one goes on."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    return not lines.where(F.col("value").contains('"') & ~F.col("value").rlike(WHOLE_LINE)).isEmpty()


def scan_csv_dir(spark: SparkSession, path: str, schema: StructType | None = None,
                 multi_line: bool | None = None) -> DataFrame:
    """Read every CSV file under ``path`` (all nested folders), skipping each header.

    Fields are quoted with ``"`` and a doubled quote inside a field is a literal
    quote.  With ``schema`` the columns are typed on read; without it every
    column is text.  ``multi_line`` accepts quoted fields that span lines, but then
    each file is one task; by default the lines are searched for such fields first, so
    that large files without them are split.
    """
    if multi_line is None:
        multi_line = spans_lines(spark, path)
    reader = (spark.read.option("header", True)
              .option("quote", '"').option("escape", '"')
              .option("multiLine", multi_line)
              .option("recursiveFileLookup", True)
              .option("encoding", "UTF-8"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a delimited file with a header row; every column is text.

    ``sep`` may be a comma, semicolon, tab or hyphen.  Values such as ``NA``
    stay text (no NULL markers besides an empty field).
    """
    return (spark.read.option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("inferSchema", False).csv(path))


def scan_json_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read JSON lines under a (possibly nested) wildcard, inferring the schema.

    Inference reads the whole input once before the job, so no key is missed.
    """
    return spark.read.json(pattern)


def add_absent_columns(df: DataFrame, ddl: str) -> DataFrame:
    """The frame with a NULL column for each declared one that it lacks, whatever the case
    of its name: an inferred schema has only the keys that some record holds."""
    present = {c.lower() for c in df.columns}
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in StructType.fromDDL(ddl).fields
                           if f.name.lower() not in present})


def all_text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def scan_json_by_name(spark: SparkSession, paths: str | Sequence[str],
                      keys: Sequence[str]) -> DataFrame:
    """Read JSON lines in files and all nested folders, keeping each listed key as text
    under its exact name.

    Typing happens afterwards with explicit casts, so a number written as a
    string, or a long written in exponent form, is not silently lost.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.schema(all_text_schema(keys))
            .option("recursiveFileLookup", True).json(paths))


def scan_json_by_paths(spark: SparkSession, paths: str | Sequence[str],
                       json_paths: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Read JSON lines through a path list: JSON path *i* feeds column *i*.

    ``json_paths`` use ``$.key`` / ``$.a.b`` / ``$['key']`` syntax.  Each value
    arrives as text (objects and arrays as their JSON text); cast afterwards.
    """
    if len(json_paths) != len(names):
        raise ValueError("json_paths and names must have the same length")
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths)
    return raw.select(*[F.get_json_object("value", p).alias(n)
                        for p, n in zip(json_paths, names)])


def day_file(prefix: str, day: dt.date, suffix: str = "-events.json") -> str:
    """The daily log file of ``day``: ``prefix/YYYY/MM/YYYY-MM-DD-events.json``."""
    return f"{prefix.rstrip('/')}/{day:%Y}/{day:%m}/{day:%Y-%m-%d}{suffix}"


def scan_run_dates(spark: SparkSession, prefix: str, days: Iterable[dt.date | str],
                   keys: Sequence[str], suffix: str = "-events.json") -> DataFrame:
    """Read only the daily files of the given run dates.

    A list of days gives a backfill.  Files are resolved here, when the
    DataFrame is created, so a missing day raises before any table is emptied.
    """
    days = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]
    if not days:
        raise ValueError("at least one run date is required")
    files = [day_file(prefix, d, suffix) for d in days]
    return scan_json_by_name(spark, files, keys)


def scan_parquet(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Read written Parquet tables by folder or glob.

    With a glob over partition folders, pass ``base_path`` so the partition
    columns are kept.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a small text file with their 1-based numbers, as (line_no, line).

    Meant for fixed description files such as value-label lists, where line
    order carries meaning.  Each file is one record, so use it only for files
    of bounded size.
    """
    whole = spark.read.text(path, wholetext=True)
    return (whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
            .select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))
