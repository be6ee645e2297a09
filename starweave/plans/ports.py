"""The port dimension of the arrivals star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.operators import loads
from starweave.sources.tables import read_table

# The value-label block that lists ports of entry (quoted text codes).
PORT_BLOCK = "$i94prtl"

ENTRY = r"'([^']*)'\s*=\s*'(.*)'"  # 'CODE' = 'LABEL'


def port_labels(lines: DataFrame) -> DataFrame:
    """(Port, Name, State) of the ports that the value-label file lists.

    The block ends with the first line that ends in a semicolon.  State is what
    follows a label's last comma; a repeated code keeps its first line.
    """
    start = lines.where(F.col("line").contains(PORT_BLOCK)).agg(F.min("line_no")).scalar()
    after = lines.where(F.col("line_no") > start)
    end = after.where(F.col("line").rlike(r";\s*\z")).agg(F.min("line_no")).scalar()
    trimmed = [F.regexp_replace(F.regexp_extract("line", ENTRY, i), r"^\s+|\s+$", "") for i in (1, 2)]
    entries = (after.where((end.isNull() | (F.col("line_no") <= end)) & F.col("line").rlike(ENTRY))
               .select("line_no", trimmed[0].alias("Port"), trimmed[1].alias("label")))
    label = F.min(F.struct("line_no", "label"))["label"].alias("label")
    name, state = (F.regexp_replace(F.regexp_extract("label", r"\A(?s)(.*),([^,]*)\z", i),
                                    r"^\s+|\s+$", "") for i in (1, 2))
    comma = F.col("label").contains(",")
    return entries.groupBy("Port").agg(label).select(
        "Port", F.when(comma, name).otherwise(F.col("label")).alias("Name"),
        F.when(comma, state).alias("State"))


def port_dimension(records: DataFrame, lines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every listed or used port with its name, state and the airports of that code."""
    used = records.select(F.col("i94port").alias("Port")).where("Port IS NOT NULL").distinct()
    listed = port_labels(lines).withColumn("listed", F.lit(True))
    first = F.min(F.struct("ident", "name"))
    fields = airports.where("iata_code IS NOT NULL").groupBy(F.col("iata_code").alias("Port")).agg(
        F.count(F.lit(1)).alias("airports"), first["ident"].alias("airport_ident"),
        first["name"].alias("airport_name"))
    return (used.join(listed, "Port", "full").join(fields, "Port", "left")
            .select("Port", "Name", "State", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("airports", F.lit(0)).cast("bigint").alias("airports"),
                    "airport_ident", "airport_name"))


def run_port_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The port table, written and read back."""
    sw_session.configure(spark)
    ports = port_dimension(*[read_table(spark, root, name)
                             for name in ("arrival_records", "label_lines", "airport_codes")])
    path = f"{sw_session.scratch_path(spark, 'arrivals-star')}/port"
    loads.write_parquet(ports, path)
    return spark.read.parquet(path)
