"""Prepares a corpus for training: language, quality, near copies, packing.

Each stage reads the documents that the one before it kept.  `run` writes every
stage's result under the folder named by spark.checkpoint.dir and reads it again,
so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starweave import session
from starweave.llm.jobs import packed_pieces, send_few_rows
from starweave.llm.languages import UNDETERMINED, language, learn_references
from starweave.llm.near_copies import near_copies
from starweave.llm.quality_rules import learn_bands, quality_profile


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language; those that are empty or have no letter go.

    Without labelled documents to learn from, every document with a letter stays.
    """
    send_few_rows(spark)
    references = learn_references(docs)
    if not references:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language(F.col("text"), references)
    return docs.where(found["lang_pred"] != UNDETERMINED)


def of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    send_few_rows(spark)
    return docs.where(quality_profile(F.col("text"), learn_bands(docs))["kept"])


def hashable(field: StructField) -> Column:
    """A column for a hash; Spark hashes no maps, so types that hold one go as JSON."""
    column = F.col("`" + field.name.replace("`", "``") + "`")
    return F.to_json(F.struct(column)) if "map<" in field.dataType.simpleString() else column


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Rows are told apart by their whole contents, so rows that share a doc_id are
    judged separately and of equal rows one stays.
    """
    send_few_rows(spark)
    row = "_row"
    while row in map(str.lower, docs.columns):
        row = f"_{row}"
    rows = docs.withColumn(row, F.struct("doc_id", F.xxhash64(*map(hashable, docs.schema))))
    groups = near_copies(rows.select(row, "text"), id_column=row, shingle_words=4, max_bits=4)
    first = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return rows.join(first, row, "left_semi").dropDuplicates([row]).drop(row)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences, one row per piece."""
    send_few_rows(spark)
    return packed_pieces(docs)


STAGES = [
    ("language", with_language),
    ("quality", of_quality),
    ("near copies", without_near_copies),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = session.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
