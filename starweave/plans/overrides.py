"""Suggestions for the name-override list: names without a partner, and whom they may stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import normalize_name
from starweave.operators.clean import replace_from_table
from starweave.operators.similar import similar_texts
from starweave.plans.arrivals import (LABEL_OVERRIDES, TEMPERATURE_OVERRIDES, parse_value_labels,
                                      read_raw)


def candidates(sources: DataFrame, targets: DataFrame, ratio: float) -> DataFrame:
    """(source_name, target_name, distance, candidate_rank) of each source's similar targets.

    Both inputs have a column name; distances are taken between the normalised names.
    """
    sources, targets = (side.select("name", normalize_name("name").alias("form"))
                        .where("name IS NOT NULL").distinct() for side in (sources, targets))
    found = similar_texts(sources.select(F.col("form").alias("text")),
                          targets.select(F.col("form").alias("text")), ratio)
    best = Window.partitionBy("source_name").orderBy("distance", "target_name")
    return (found.join(sources.toDF("source_name", "left"), "left")
            .join(targets.toDF("target_name", "right"), "right")
            .select("source_name", "target_name", "distance",
                    F.row_number().over(best).alias("candidate_rank")))


def suggest_name_overrides(countries: DataFrame, labels: DataFrame, readings: DataFrame,
                           overrides: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Similar names for every country that the crosswalk or the temperatures leave unmatched.

    List 'country_labels' has the normalised names that match no label, list
    'temperature_countries' the spellings of the temperature readings that match no
    standard country, each after the overrides there are.
    """
    def corrected(names: DataFrame, which: str) -> DataFrame:
        pairs = overrides.where(F.col("list") == which).select("source_name", "target_name")
        return replace_from_table(names.withColumn("fixed", F.col("name")), "fixed", F.broadcast(pairs))

    forms = countries.select(normalize_name("Country").alias("name")).distinct()
    labelled = labels.select(F.col("label").alias("fixed")).where("fixed IS NOT NULL").distinct()
    unlabelled = corrected(forms, LABEL_OVERRIDES).join(F.broadcast(labelled), "fixed", "left_anti")
    known = countries.select(F.col("Country").alias("fixed")).distinct()
    unknown = (corrected(readings.select(F.col("Country").alias("name")).distinct(), TEMPERATURE_OVERRIDES)
               .join(F.broadcast(known), "fixed", "left_anti"))
    lists = {LABEL_OVERRIDES: candidates(unlabelled, labels.select(F.col("label").alias("name")), ratio),
             TEMPERATURE_OVERRIDES: candidates(unknown, known.toDF("name"), ratio)}
    first, second = (found.select(F.lit(name).alias("list"), "*") for name, found in lists.items())
    return first.unionByName(second)


def run_suggest_name_overrides(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    raw = read_raw(spark, root)
    return suggest_name_overrides(raw["country_codes"], parse_value_labels(raw["label_lines"]),
                                  raw["temperature_readings"], raw["name_overrides"])
