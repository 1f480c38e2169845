"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and returns the documents that it keeps,
with their columns; the last returns the sequences.  ``run`` writes each stage's
result to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.decontamination import find_benchmark_passages
from faultline.llm.language_id import identify_languages
from faultline.llm.minhash import near_duplicates
from faultline.llm.packing import pack_sequences
from faultline.llm.queries import with_packing_columns
from faultline.llm.secret_scan import redact_secrets, scan_secrets
from faultline.llm.staging import row_digest, staged


def _without(docs: DataFrame, found: DataFrame, dropped: Column | str) -> DataFrame:
    """The rows of ``docs`` that an operator's result does not mark as dropped."""
    marked = found.where(dropped).select("row_digest").distinct()
    return docs.join(marked, row_digest("doc_id", "text") == marked["row_digest"], "left_anti")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that fit none of the corpus's languages."""
    return _without(docs, identify_languages(docs, F.lit(True)), "not accepted")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8."""
    found = staged(near_duplicates(docs, width=5, percent=80), "groups")
    left = _without(docs, found, "not kept")
    if found.groupBy("row_digest").count().where("count > 1").take(1):
        rows = left.select(F.struct(*left.columns).alias("row"), row_digest("doc_id", "text").alias("row_digest"))
        left = rows.dropDuplicates(["row_digest"]).select("row.*")
    return left


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten-word windows of benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, find_benchmark_passages(docs, benchmark), "contaminated")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the secrets in the texts; every document stays."""
    found = scan_secrets(docs, "doc_id", "text", "doc_id", "source")
    masked = redact_secrets(docs, found, "doc_id", "text")
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_sequences(with_packing_columns(docs), "tokens", "source", "copies")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
