"""Whole-table jobs over the corpus tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.byte_bpe import token_bytes, token_ids
from starweave.llm.languages import language, learn_references
from starweave.llm.near_copies import near_copies
from starweave.llm.near_vectors import near_vectors
from starweave.llm.packing import pack, token_pieces
from starweave.llm.page_text import main_texts
from starweave.llm.quality_model import learn_quality, quality
from starweave.llm.quality_rules import learn_bands, quality_profile
from starweave.llm.resampling import resample
from starweave.llm.source_audit import source_audit
from starweave.llm.token_counts import token_count
from starweave.llm.toxicity import learn_toxicity, toxicity
from starweave.llm.vector_search import top_products, usable

CONTEXT_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def send_few_rows(spark: SparkSession) -> None:
    """Let Spark pass 1,000 rows at a time to Python, as texts are long and memory is not."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, root: str) -> DataFrame:
    send_few_rows(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    text = F.coalesce("text", F.lit(""))
    return (documents(spark, root)
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count(text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def run_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = documents(spark, root).select("doc_id", token_ids(F.col("text"), ranks).alias("ids"))
    return (encoded.withColumn("decoded", token_bytes(F.col("ids"), ranks))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    found = near_copies(documents(spark, root), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, root).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    references = learn_references(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language(F.col("text"), references).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document and whether the quality rules keep it."""
    docs = documents(spark, root)
    found = quality_profile(F.col("text"), learn_bands(docs))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Every document's token pieces, with their places in sequences of one context."""
    end_of_text = 2
    pieces = token_pieces(F.col("text"), tokenizer_file("byte_bpe_50k.json"), end_of_text,
                          CONTEXT_TOKENS)
    cut = (documents.select("doc_id", F.posexplode(pieces).alias("piece", "cut"))
           .select("doc_id", "piece", "cut.start",
                   (F.octet_length("cut.ids") / 4).cast("long").alias("length"),
                   F.crc32("cut.ids").alias("ids_crc32")))
    return pack(cut, capacity=CONTEXT_TOKENS)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_pieces(documents(spark, root))


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet").where(usable(F.col("embedding")))
               .select(F.col("vec_id").alias("id"), whole.alias("vector")))
    return top_products(vectors, F.col("id") % 100 == 0, k=10)


def scored(spark: SparkSession, root: str, learn: Callable, score: Callable,
           threshold: float) -> DataFrame:
    """Every document's score by a model learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    docs = documents(spark, root)
    model = learn(docs, labels)
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; 0.3 parts good from bad, as good ones are to be kept."""
    return scored(spark, root, learn_quality, quality, 0.3)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity."""
    return scored(spark, root, learn_toxicity, toxicity, 0.5)


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return (main_texts(spark.read.parquet(f"{root}/pages.parquet"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def run_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """What sets each source apart from the others of its language."""
    return source_audit(documents(spark, root))


def run_resampling(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents that most resembles the benchmark texts."""
    return resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links with a cosine of 0.9 or more, and its group."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), least=0.9)
