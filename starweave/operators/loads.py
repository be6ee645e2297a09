"""Sinks and loads: file writes, catalog tables, staged loads, appends and fan-out."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a stored table: its columns in order and its rules.

    ``ddl`` is a Spark DDL column list.  ``not_null`` columns must hold no
    NULL, ``max_length`` caps every text column's characters, ``key`` is the
    primary key (reported, not enforced), ``partition_by`` lays files out.
    """

    name: str
    ddl: str
    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    max_length: int | None = None
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, StringType)]


# ---------------------------------------------------------------- file sinks

# Text written for NULL in quoted CSV.  With every field quoted, an empty field
# cannot tell NULL from the empty string, so NULL gets a character that plain
# text does not contain.
CSV_NULL = "\u0000"


def write_csv_quoted(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV with a header, every field quoted and inner quotes doubled.

    Whitespace is kept as is.  The empty string is written as ``""`` and NULL
    as a quoted :data:`CSV_NULL`, so :func:`read_csv_quoted` gives both back.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("quoteAll", True)
     .option("quote", '"').option("escape", '"').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path, compression=compression))


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back what :func:`write_csv_quoted` wrote, with the given schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("nullValue", CSV_NULL)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").csv(path))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table under ``path``, or an empty one if nothing is stored yet."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
    return (spark.read.schema(schema).parquet(path) if exists
            else spark.createDataFrame([], schema))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace a Parquet table laid out in ``col=value`` folders.

    Rows are rebalanced by the partition columns before the write: adaptive
    execution keeps a folder's rows together where they are small and splits a
    large or skewed folder (say, one busy month) over several tasks, so no
    single task writes a whole partition of a large table.
    """
    (df.hint("rebalance", *columns).write.mode("overwrite")
     .partitionBy(*columns).parquet(path))


def write_small_folders(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Replace a Parquet table laid out in very many small ``col=value`` folders.

    Making the folders takes far longer than writing their rows, so they are dealt
    over all tasks however little data there is, each folder whole.  Every task moves
    its own folders into place when it ends, since one process would take long for all.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, *columns).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
     .partitionBy(*columns).parquet(path))


def write_clustered(df: DataFrame, path: str, partition: Sequence[str],
                    clustering: Sequence[str]) -> None:
    """Write a keyed table: rows of one partition key together, in clustering order.

    Rows are range-partitioned on the whole key (partition key, then
    clustering columns), so the files hold consecutive key ranges: equality
    lookups on the key, or on a leading part of it, skip most files and row
    groups through Parquet min/max statistics, and a partition key with very
    many rows still spreads over several tasks instead of one.
    """
    (df.repartitionByRange(*partition, *clustering)
     .sortWithinPartitions(*partition, *clustering)
     .write.mode("overwrite").parquet(path))


# ---------------------------------------------------------------- catalog tables

def reset_tables(spark: SparkSession, database: str, location: str,
                 specs: Sequence[TableSpec]) -> None:
    """Create the namespace if missing, then drop and recreate each table empty."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{spec.name}`")
        parts = ""
        if spec.partition_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in spec.partition_by) + ")"
        spark.sql(f"CREATE TABLE `{database}`.`{spec.name}` ({spec.ddl}) USING parquet{parts}")


def conform_to_table(df: DataFrame, spec: TableSpec, by: str = "position") -> DataFrame:
    """Match ``df``'s columns to a table's, by position or by name, and cast them.

    Casting uses ``try_cast``; a text value of the wrong form becomes NULL and
    is caught by the table's not-null check, not by a failed load.
    """
    fields = spec.schema.fields
    if by == "position":
        if len(df.columns) != len(fields):
            raise ValueError(f"{spec.name}: {len(df.columns)} columns for {len(fields)}")
        sources = [F.col(f"`{c}`") for c in df.columns]
    elif by == "name":
        lower = {c.lower(): c for c in df.columns}
        missing = [f.name for f in fields if f.name.lower() not in lower]
        if missing:
            raise ValueError(f"{spec.name}: missing columns {missing}")
        sources = [F.col(f"`{lower[f.name.lower()]}`") for f in fields]
    else:
        raise ValueError(f"unknown column matching {by!r}")
    return df.select(*[s.try_cast(f.dataType).alias(f.name) for s, f in zip(sources, fields)])


LOAD_MODES = ("delete-load", "append-only")


def load_table(df: DataFrame, table: str, spec: TableSpec, mode: str) -> None:
    """Load a catalog table: ``delete-load`` replaces its contents, ``append-only``
    adds to them.  Any other mode is rejected."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    conform_to_table(df, spec).write.insertInto(table, overwrite=(mode == "delete-load"))


def stage_table(df: DataFrame, table: str, spec: TableSpec, by: str = "name",
                append: bool = False) -> None:
    """Empty the staging table and bulk-load ``df`` (or add to it with ``append``)."""
    conform_to_table(df, spec, by=by).write.insertInto(table, overwrite=not append)


def query_result(query: DataFrame | str) -> DataFrame:
    """A query given as a DataFrame or as the text of a SELECT."""
    return SparkSession.active().sql(query) if isinstance(query, str) else query


def load_fact(query: DataFrame | str, table: str, spec: TableSpec) -> None:
    """Append a query's result to a fact table; a rerun appends the rows again."""
    load_table(query_result(query), table, spec, "append-only")


def load_dimension(query: DataFrame | str, table: str, spec: TableSpec,
                   mode: str = "delete-load") -> None:
    """Load a dimension from a query, replacing its contents by default."""
    load_table(query_result(query), table, spec, mode)


def load_fanout(df: DataFrame, path: str, targets: Mapping[str, Callable[[DataFrame], DataFrame]],
                write: Callable[[str, DataFrame], None]) -> None:
    """Feed several differently keyed tables from one pass over ``df``.

    ``df`` is written to ``path`` once; each target is built from what is stored
    there and written by ``write(name, table)``.
    """
    write_parquet(df, path)
    stored = df.sparkSession.read.parquet(path)
    for name, build in targets.items():
        write(name, build(stored))


def load_into_new_table(df: DataFrame, spec: TableSpec, location: str) -> DataFrame:
    """Load ``df`` into an empty table of ``spec``'s shape, stored in a folder of its
    own under ``location``; return the stored table."""
    path = f"{location}/{spec.name}"
    write_parquet(conform_to_table(df, spec), path)
    return df.sparkSession.read.schema(spec.schema).parquet(path)


COUNT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                           StructField("row_count", LongType(), False)])


def count_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """A ``(table_name, row_count)`` report from one distributed count per table;
    only the counts reach the driver."""
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA)

